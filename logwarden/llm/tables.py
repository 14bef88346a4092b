"""Intermediate tables in the shared folder, and helpers the corpus operators share."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.session import keep_table as store

#: A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once for each row."""
    return F.transform(F.array(value), body)[0]


def word_count(text: str | Column) -> Column:
    """Words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def with_place(df: DataFrame, extra: Column | None = None) -> DataFrame:
    """``row``, a struct of all columns, and its ``place``: the file it is stored in and its number there.

    The place names a row for good, however often the table is read. Tables that don't come
    straight from Parquet files are stored first. ``extra`` adds a column of that name, worked out from the table's own.
    """
    more = [] if extra is None else [extra.alias("extra")]

    def placed(stored: DataFrame) -> DataFrame:
        return stored.select(F.struct(*[stored[c] for c in stored.columns]).alias("row"), F.struct(
            F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("nth")).alias("place"), *more)

    try:
        return placed(df)
    except AnalysisException:
        return placed(store(df, "placed-rows"))
