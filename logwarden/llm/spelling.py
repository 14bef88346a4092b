"""Group spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced letter turns one into the
other. Every word's edits are generated and looked up in blocked Bloom filters of the
vocabulary, one filter for each word length. Only the few edits that a filter lets through are
shuffled, to a join with the vocabulary that tells words from false alarms. The filters
are broadcast in pieces of at most ``PASS_REGIONS`` regions, however large the vocabulary is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.llm import fingerprints as fp
from logwarden.llm.tables import store

LEAST_LENGTH = 7
#: A maximal run of letters that can give a word of the least length. Greedy runs never split.
RUN = "[A-Za-zÀ-ÿ]{%d,}+" % LEAST_LENGTH
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Words of this length or more share one filter; a word's hash tells lengths apart.
LONG = 64
WORDS_PER_BLOCK = 32          # 512 bits for 32 words
REGION_BLOCKS = 1 << 15       # 2 MB, made by one task
PASS_REGIONS = 32             # 64 MB, broadcast at once
BITS = 6


def word_counts(docs: DataFrame, drop_one_in: int = 31) -> DataFrame:
    """``word, n`` of all words of at least ``LEAST_LENGTH`` letters that occur twice or more.

    One in ``drop_one_in`` pairs of document and word, chosen by checksum, loses a letter, as if
    mistyped. Null texts have no words.
    """
    runs = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc"),
                       F.explode(F.regexp_extract_all("text", F.lit(RUN), F.lit(0))).alias("run"))
    low = runs.select("doc", F.when(F.lower("run") == F.col("run"), F.col("run")).otherwise(
        F.translate("run", UPPER, LOWER)).alias("run"))
    hashed = low.select("run", F.crc32(F.concat("doc", F.lit(":"), "run").cast("binary")).alias("h"))
    at = (F.col("h") % F.length("run")).cast("int")
    typed = F.when(F.col("h") % drop_one_in == 0, F.concat(
        F.substring("run", F.lit(1), at), F.substr("run", at + 2))).otherwise(F.col("run"))
    return hashed.select(typed.alias("word")).where(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(
        F.count("*").alias("n")).where("n >= 2")


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and letters (one row each) of words of equal length."""
    text = [w.encode("latin-1") for w in words.to_pylist()]
    sizes = np.array([len(w) for w in text])
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        step = max(1, (1 << 20) // int(size))
        for k in range(0, len(rows), step):
            part = rows[k: k + step]
            yield part, np.frombuffer(b"".join(text[r] for r in part), np.uint8).reshape(len(part), size)


def _sums(letters: np.ndarray) -> np.ndarray:
    return (letters.astype(np.uint64) + np.uint64(1)) * fp.powers(fp.BASE, letters.shape[1])


class Filter:
    """Where words of each length have their blocks, and the blocks of some regions."""

    def __init__(self, counts: dict[int, int], region: int = REGION_BLOCKS):
        self.blocks = np.ones(LONG + 1, np.uint64)
        for size, n in counts.items():
            self.blocks[size] = n // WORDS_PER_BLOCK + 1
        self.first = np.r_[np.uint64(0), np.cumsum(self.blocks)[:-1]]
        self.region, self.regions = region, int(self.blocks.sum()) // region + 1
        self.start, self.bits = 0, np.empty((0, 8), np.uint64)

    def places(self, sums: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Block and hash of words of one length, given their sums."""
        h = fp.mixed(sums + np.uint64(size))
        k = min(size, LONG)
        return self.first[k] + (h >> np.uint64(20)) % self.blocks[k], h * np.uint64(fp.ORDER)

    def holds(self, sums: np.ndarray, size: int) -> np.ndarray:
        """Numbers of the sums whose word may be in the regions at hand."""
        block, h = self.places(sums, size)
        at = np.flatnonzero((block >= self.start) & (block < self.start + len(self.bits)))
        own = (block[at] - np.uint64(self.start)).astype(np.int64)
        for k in range(BITS):
            bit = (h[at] >> np.uint64(64 - 9 * (k + 1))) & np.uint64(511)
            found = (self.bits[own, (bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
            at, own = at[found], own[found]
        return at


def _region_bits(found: Filter):
    """Makes the blocks of one region from the places of its words."""
    def build(key: tuple, table: pa.Table) -> pa.Table:
        block, h = (table.column(c).to_numpy().view(np.uint64) for c in ("block", "h"))
        bits = np.zeros((found.region, 8), np.uint64)
        own = (block % np.uint64(found.region)).astype(np.int64)
        for k in range(BITS):
            bit = (h >> np.uint64(64 - 9 * (k + 1))) & np.uint64(511)
            np.bitwise_or.at(bits, (own, (bit >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (bit & np.uint64(63)))
        return pa.table({"region": pa.array([key[0].as_py()], pa.int32()), "bits": pa.array([bits.tobytes()], pa.binary())})

    return build


def _word_places(words: DataFrame, found: Filter) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for _, letters in _by_length(b.column("word")):
                block, h = found.places(_sums(letters).sum(1, dtype=np.uint64), letters.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array((block // np.uint64(found.region)).astype(np.int32)), pa.array(
                    block.view(np.int64)), pa.array(h.view(np.int64))], ["region", "block", "h"])

    return words.select("word").mapInArrow(run, "region int, block long, h long")


def _edits(letters: np.ndarray, alphabet: np.ndarray, found: Filter) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and letters of edited words that may be in the vocabulary.

    Each pair of near words is met once: from its longer word, or from the one with the lower letter.
    """
    size = letters.shape[1]
    sums, powers = _sums(letters), fp.powers(fp.BASE, size)
    whole = sums.sum(1, dtype=np.uint64)
    for letter in alphabet:
        row, at = np.nonzero(letters < letter)
        hit = found.holds(whole[row] + (letter - letters[row, at]).astype(np.uint64) * powers[at], size)
        row, at = row[hit], at[hit]
        edited = letters[row]
        edited[np.arange(len(row)), at] = letter
        yield row, edited
    if size > LEAST_LENGTH:
        upto = np.cumsum(sums, 1, dtype=np.uint64)
        # Of equal letters in a row, deleting the first is enough.
        row, at = np.nonzero(np.c_[np.ones(len(letters), bool), letters[:, 1:] != letters[:, :-1]])
        hit = found.holds(upto[row, at] - sums[row, at] + (whole[row] - upto[row, at]) * np.uint64(fp.INVERSE), size - 1)
        row, at = row[hit], at[hit]
        keep = np.arange(size) != at[:, None]
        yield row, letters[row][keep].reshape(len(row), size - 1)


def near_words(words: DataFrame, region: int = REGION_BLOCKS, at_once: int = PASS_REGIONS) -> DataFrame:
    """``word, n, other, other_n`` for each word and each near word, from ``word, n``.

    Each pass broadcasts ``at_once`` regions of the filters, of ``region`` blocks each.
    """
    counts = {r["size"]: r["count"] for r in words.groupBy(F.least(F.length("word"), F.lit(LONG)).alias("size")).count().collect()}
    alphabet = np.array(sorted(ord(r[0]) for r in words.select(F.explode(F.array_distinct(F.split("word", "")))).distinct()
                               .collect() if r[0]), np.uint8)  # at most 90 letters
    plan = Filter(counts, region)
    regions = store(_word_places(words, plan).groupBy("region").applyInArrow(_region_bits(plan), "region int, bits binary"),
                    "word-filters")
    pairs = None
    for start in range(0, plan.regions, at_once):
        part = Filter(counts, region)
        part.start = start * region
        part.bits = np.zeros((min(at_once, plan.regions - start) * region, 8), np.uint64)
        for r in regions.where(F.col("region").between(start, start + at_once - 1)).toLocalIterator():
            at = (r.region - start) * region
            part.bits[at: at + region] = np.frombuffer(r.bits, np.uint64).reshape(-1, 8)
        handle = words.sparkSession.sparkContext.broadcast(part)

        def run(batches: Iterator[pa.RecordBatch], handle=handle) -> Iterator[pa.RecordBatch]:
            for b in batches:
                for rows, letters in _by_length(b.column("word")):
                    for row, edited in _edits(letters, alphabet, handle.value):
                        if len(row):
                            said, size = edited.tobytes().decode("latin-1"), edited.shape[1]
                            texts = [said[k: k + size] for k in range(0, len(said), size)]
                            own = b.take(pa.array(rows[row]))
                            yield pa.RecordBatch.from_arrays([own.column("word"), own.column("n"), pa.array(texts)], ["word", "n", "other"])

        # Few words fill a partition of the table, but each has hundreds of edits.
        spread = words.select("word", "n").repartition(words.sparkSession.sparkContext.defaultParallelism * 4, "word")
        maybe = spread.mapInArrow(run, "word string, n long, other string")
        known = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
        found = store(maybe.join(known, "other").select("word", "n", "other", "other_n"), "near-words")
        pairs = found if pairs is None else pairs.unionByName(found)
    return pairs.unionByName(pairs.select(F.col("other").alias("word"), F.col("other_n").alias("n"),
                                          F.col("word").alias("other"), F.col("n").alias("other_n")))


def spelling_variants(docs: DataFrame, times: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each word of ``docs`` (``doc_id, text``).

    ``form`` is the most frequent near word (of equals the first in code point order) if it
    occurs at least ``times`` as often as the word, else null; ``root`` is where the forms lead
    to in the end. Every step leads to a word far more frequent, so chains are short.
    Tables without words give no rows.
    """
    words = store(word_counts(docs), "words")
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    found = store(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(-F.col("best.less") >= times * F.col("n"), F.struct(F.col("best.other").alias("form"), (
            -F.col("best.less")).alias("form_n"))).alias("f")), "word-forms")
    up = found.where("f is not null").select("word", F.col("f.form").alias("root"))
    while True:
        above = up.select(F.col("word").alias("root"), F.col("root").alias("above"))
        after = store(up.join(above, "root", "left").select("word", F.coalesce("above", "root").alias("root"), "above"), "word-roots")
        up = after.select("word", "root")
        if after.where("above is not null").isEmpty():
            break
    return found.join(up, "word", "left").select(
        "word", F.col("f.form").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near", F.col("f.form_n").alias("form_n"))
