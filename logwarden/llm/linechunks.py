"""Remove runs of lines that repeat across a corpus.

Three kinds of runs are looked for:

- passages: from every line on, and up to every line, the fewest whole lines that have 50 words.
  They depend on their own lines alone, and together they cover every repeated passage of whole
  lines with 50 words or more, whatever stands around it;
- shorter runs: a hash rolls over the lines of each text, and a run ends where the hash is lower
  than at the lines beside it. Borders thus depend on the lines nearby alone;
- stretches of one line repeated in a row, of which the first line stays.
Of runs that occur more than once, anywhere, the first stays, and the others go if their bytes are the same.
Cryptographic digests tell that, so no text moves to be compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwarden.llm import fingerprints as fp
from logwarden.llm.bitmaps import may_match
from logwarden.llm.tables import let, store, with_place

LONG_WORDS = 50
#: Shorter runs, such as blank lines, are left alone.
LEAST_BYTES = 40


@dataclass
class Lines:
    """Lines of consecutive texts: text ``k`` has those from ``first[k]`` to ``first[k + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    begins: np.ndarray
    ends: np.ndarray


def lines_of(data: np.ndarray, offsets: np.ndarray) -> Lines:
    n = len(data)
    newline = np.zeros(n + 1, bool)
    newline[:-1] = data == 10
    breaks = np.r_[0, np.flatnonzero(newline) + 1]
    begins = np.unique(np.r_[breaks[breaks < n], offsets[:-1]])
    begins = begins[begins < n]
    ends = np.r_[begins[1:], n][: len(begins)]
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * fp.powers(fp.BASE, n), out=sums[1:])
    # A text's last line has no line feed; it is hashed as if it had one.
    tail = data[ends - 1] != 10 if n else np.empty(0, bool)
    whole = (sums[ends] - sums[begins]) * fp.powers(fp.INVERSE, n + 1)[begins]
    whole = fp.mixed(whole + np.where(tail, np.uint64(11) * fp.powers(fp.BASE, n + 2)[ends - begins], np.uint64(0)))
    return Lines(whole, np.searchsorted(begins, offsets), begins, ends)


def run_hashes(hashes: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hashes of the runs of lines from ``start`` to before ``stop``, the same wherever the lines stand."""
    weighted = np.r_[np.uint64(0), np.cumsum(hashes * fp.powers(fp.ORDER, len(hashes)), dtype=np.uint64)]
    back = fp.powers(pow(fp.ORDER, -1, 2**64), len(hashes) + 1)
    return fp.mixed((weighted[stop] - weighted[start]) * back[start] + (stop - start).astype(np.uint64))


def passages(data: np.ndarray, offsets: np.ndarray, lines: Lines) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first line, line after the last, and hash of the shortest runs of ``LONG_WORDS`` words from and up to each line."""
    n = len(lines.begins)
    inside = fp.SPACED[data]
    opens = inside & ~np.r_[False, inside[:-1]][: len(data)]
    opens[lines.begins] = inside[lines.begins]
    words = np.r_[0, np.cumsum(opens)][np.r_[lines.begins, len(data)]]
    text = np.searchsorted(offsets, lines.begins, "right") - 1
    at = np.arange(n)
    stop = np.searchsorted(words, words[:-1] + LONG_WORDS)
    start = np.searchsorted(words, words[1:] - LONG_WORDS, "right") - 1
    onward, back = stop <= lines.first[text + 1], start >= lines.first[text]
    start, stop = np.divmod(np.unique(np.r_[at[onward], start[back]] * (n + 1) + np.r_[stop[onward], at[back] + 1]), n + 1)
    own = lines.first[text[start]]
    # Another hash than that of the same lines as a shorter run: each kind is counted by itself.
    return text[start], start - own, stop - own, fp.mixed(run_hashes(lines.hashes, start, stop) + np.uint64(1))


def stretches(data: np.ndarray, offsets: np.ndarray, lines: Lines) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, second line, and line after the last of each stretch of equal lines; blank lines and a few bytes don't count."""
    n = len(lines.begins)
    new = np.r_[True, lines.hashes[1:] != lines.hashes[:-1]][:n]
    new[lines.first[:-1][np.diff(lines.first) > 0]] = True
    start = np.flatnonzero(new)
    stop = np.r_[start[1:], n][: len(start)]
    filled = np.r_[0, np.cumsum(fp.SPACED[data])]
    begins, ends = lines.begins[start], lines.ends[stop - 1]
    able = (stop - start > 1) & (ends - begins >= LEAST_BYTES) & (filled[ends] > filled[begins])
    for k in np.flatnonzero(able):
        # Equal lines are the same bytes one line further on; the last may lack its line feed.
        begin, end, size = begins[k], ends[k], lines.ends[start[k]] - begins[k]
        able[k] = (end - begin) % size in (0, size - 1) and np.array_equal(data[begin: end - size], data[begin + size: end])
    start, stop = start[able], stop[able]
    text = np.searchsorted(offsets, lines.begins[start], "right") - 1
    own = lines.first[text]
    return text, start + 1 - own, stop - own


def runs_of_lines(data: np.ndarray, offsets: np.ndarray, lines: Lines) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each text the first lines, the lines after the last, and the hashes of its runs that may be removed."""
    whole, first, begins, ends = lines.hashes, lines.first, lines.begins, lines.ends
    spaces = np.r_[0, np.cumsum(data == 32)]
    words = spaces[ends] - spaces[begins] + 1
    for k in range(len(offsets) - 1):
        h, long, size = whole[first[k]: first[k + 1]], words[first[k]: first[k + 1]] >= LONG_WORDS, (ends - begins)[first[k]: first[k + 1]]
        rolling = fp.mixed(h * np.uint64(3) + np.r_[h[:1], h[:-1]])
        low = np.ones(len(h), bool)
        low[1:] &= rolling[1:] < rolling[:-1]
        low[:-1] &= rolling[:-1] < rolling[1:]
        after = low | long | np.r_[long[1:], np.ones(min(len(h), 1), bool)]
        stop = np.flatnonzero(after) + 1
        start = np.r_[0, stop[:-1]][: len(stop)]
        hashes = run_hashes(h, start, stop)
        length = np.r_[0, np.cumsum(size)]
        able = ((stop - start > 1) | long[start]) & (length[stop] - length[start] >= LEAST_BYTES) if len(stop) else np.empty(0, bool)
        yield start[able], stop[able], hashes[able]


def digests(data: np.ndarray, lines: Lines, text: np.ndarray, start: np.ndarray, stop: np.ndarray) -> list[bytes]:
    """Digests of the bytes of runs of lines, without the last line feed."""
    begins, ends = lines.begins[lines.first[text] + start], lines.ends[lines.first[text] + stop - 1]
    view = memoryview(np.ascontiguousarray(data))
    return [blake2b(view[x:y], digest_size=16).digest() for x, y in zip(begins.tolist(), (ends - (data[ends - 1] == 10)).tolist())]


def _runs(rows: DataFrame) -> DataFrame:
    """``place, start, stop, hash, digest`` of all runs in ``place, text``; without a hash, each line equals the one before it."""
    names = ["place", "start", "stop", "hash", "digest"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row, data, offsets in fp.blocks(b.column("text")):
                lines = lines_of(data, offsets)
                start, stop, hashes = (list(x) for x in zip(*runs_of_lines(data, offsets, lines)))
                short = np.repeat(np.arange(len(start)), [len(x) for x in start]), *map(np.concatenate, (start, stop, hashes))
                text, start, stop, hashes = (np.concatenate(x) for x in zip(short, passages(data, offsets, lines)))
                said = digests(data, lines, text, start, stop)
                in_row = stretches(data, offsets, lines)
                text, start, stop = (np.concatenate(x) for x in zip((text, start, stop), in_row))
                none = len(in_row[0])
                yield pa.RecordBatch.from_arrays([
                    b.column("place").slice(row, len(offsets) - 1).take(pa.array(text)), pa.array(start.astype(np.int32)),
                    pa.array(stop.astype(np.int32)), pa.concat_arrays([pa.array(hashes.view(np.int64)), pa.nulls(none, pa.int64())]),
                    pa.array(said + [None] * none, pa.binary())], names)

    return rows.mapInArrow(run, f"place {rows.schema['place'].dataType.simpleString()}, start int, stop int, hash long, digest binary")


def recurring(runs: DataFrame) -> DataFrame:
    """The runs whose hash occurs more than once, and perhaps a few others.

    Most runs occur once. Their hashes tell, so their places needn't be shuffled.
    """
    hashed = runs.where("hash is not null")
    twice = store(hashed.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"), "recurring-hashes")
    return hashed.where(may_match(twice, "hash"))


def _cut_lines(copies: DataFrame) -> DataFrame:
    """``place, cut``: the numbers of all lines in the runs of ``place, start, stop``, each once."""
    before = F.max("stop").over(Window.partitionBy("place").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1))
    return copies.select("place", F.greatest("start", before).alias("start"), "stop").where("start < stop").groupBy("place").agg(
        F.flatten(F.collect_list(F.sequence("start", F.col("stop") - 1))).alias("cut"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated runs of lines cut from ``text``, and ``cut_lines``, how many.

    The first occurrence by stored order stays, also within one text. Null and empty texts stay as
    they are; a text of which everything repeats becomes empty. A column named ``cut_lines`` is replaced.
    """
    rows = with_place(docs)
    runs = store(_runs(rows.select("place", "row.text")), "line-runs")
    again = store(recurring(runs), "recurring-runs")
    first = again.groupBy("hash", "digest").agg(F.min(F.struct("place", "start")).alias("first"))
    later = again.join(first, ["hash", "digest"]).where(F.struct("place", "start") != F.col("first"))
    found = ["place", "start", "stop"]
    cuts = store(_cut_lines(later.select(found).unionByName(runs.where("hash is null").select(found))), "line-cuts")

    text = F.col("row.text")
    kept = let(F.split(text, "\n"), lambda lines: F.array_join(F.transform(F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), F.col("cut")), lambda i: F.get(lines, i)), "\n"))
    columns = [c for c in docs.columns if c.lower() != "cut_lines"]
    touched = may_match(cuts, "place")
    # Only texts that lose lines are shuffled.
    return rows.where(~touched).select(*[F.col("row")[c].alias(c) for c in columns], F.lit(0).alias("cut_lines")).unionByName(
        rows.where(touched).join(cuts, "place", "left").select(
            *[(F.when(F.col("cut").isNull(), text).otherwise(kept) if c == "text" else F.col("row")[c]).alias(c) for c in columns],
            F.coalesce(F.size("cut"), F.lit(0)).alias("cut_lines")))
