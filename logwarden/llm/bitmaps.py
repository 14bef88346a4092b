"""Bitmaps of hashed keys: small enough to broadcast, whatever the number of keys."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Bitmap:
    """A set of 64-bit keys by their leading bits: it holds all that were put in, and perhaps a few more."""

    def __init__(self, keys: DataFrame):
        """From a column ``key``. The size follows the number of keys up to 64 MB."""
        bits = int(np.clip(np.ceil(np.log2(16 * max(keys.count(), 1))), 16, 29))
        self.shift, self.map = np.uint64(64 - bits), np.zeros(1 << bits - 3, np.uint8)
        part = 1 << max(bits - 10, 3)
        slot = F.shiftrightunsigned("key", 64 - bits)
        for r in keys.groupBy(F.floor(slot / part).alias("part")).agg(F.collect_set((slot % part).cast("int")).alias("at")).toLocalIterator():
            own = np.zeros(part, np.uint8)
            own[r["at"]] = 1
            self.map[r.part * part >> 3: (r.part + 1) * part >> 3] = np.packbits(own, bitorder="little")

    def holds(self, keys: np.ndarray) -> np.ndarray:
        slot = (keys >> self.shift).astype(np.int64)
        return self.map[slot >> 3] >> (slot & 7).astype(np.uint8) & 1 == 1


def may_match(others: DataFrame, *columns: str) -> Column:
    """Whether a row may have a match in ``others`` by ``columns``; never false for one that has.

    Rows without a match can so be kept out of a join's shuffle.
    """
    found = Bitmap(others.select(F.xxhash64(*columns).alias("key")))
    handle = others.sparkSession.sparkContext.broadcast(found)

    @F.pandas_udf("boolean")
    def held(key: pd.Series) -> pd.Series:
        return pd.Series(handle.value.holds(key.to_numpy().view(np.uint64)))

    return held(F.xxhash64(*columns))
