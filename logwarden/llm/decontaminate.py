"""Find the passages of a test set in a corpus.

Every batch of documents gets an FM-index over its words. Words that no test
phrase has end a run, and runs shorter than the shortest phrase are left out: they can't
hold a phrase. All phrases are then searched backwards through the index at
once, their places located, and overlapping places merged into spans to remove.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.llm import fingerprints as fp
from logwarden.llm.fmindex import FmIndex

LENGTH = 10
#: Test texts sent to the executors at once, in bytes; a larger test set is searched for part by part.
PART_BYTES = 16_000_000

SPANS = "array<struct<start:int,end:int>>"


def _phrases(texts: list[str], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Vocabulary, distinct phrases as word numbers, their lengths, and for each the texts that have it."""
    rows, of_text = [], []
    for first, data, offsets in fp.blocks(pa.array(texts, pa.string())):
        w = fp.words(data, offsets, fp.ALNUM)
        for k in range(len(offsets) - 1):
            own = w.hashes[w.first[k]: w.first[k + 1]]
            for at in range(max(1, len(own) - length + 1) if len(own) else 0):
                rows.append(np.pad(own[at: at + length], (0, max(0, length - len(own)))))
                of_text.append(first + k)
    table = np.array(rows, np.uint64).reshape(-1, length)
    lengths = np.array([min(length, np.count_nonzero(x)) for x in table], np.int64)
    vocabulary = np.unique(table[table != 0])
    numbers = np.where(table == 0, 0, np.searchsorted(vocabulary, table) + 1)
    phrases, same, = np.unique(numbers, axis=0, return_inverse=True)
    same = same.reshape(-1)
    own_lengths = np.zeros(len(phrases), np.int64)
    own_lengths[same] = lengths
    order = np.argsort(same, kind="stable")
    texts_of = np.split(np.array(of_text, np.int64)[order], np.flatnonzero(np.diff(same[order])) + 1)
    return vocabulary, phrases, own_lengths, texts_of


def _runs(numbers: np.ndarray, first: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of at least ``least`` words of the vocabulary within one text, each ended by a 0, and their places."""
    n = len(numbers)
    cut = np.zeros(n + 1, bool)
    cut[first] = True
    known = numbers > 0
    begins = np.flatnonzero(known & (np.r_[True, ~known[:-1]] | cut[:-1]))
    ends = np.flatnonzero(known & (np.r_[~known[1:], True] | cut[1:])) + 1
    long = ends - begins >= least
    begins, ends = begins[long], ends[long]
    sizes = ends - begins + 1
    places = np.repeat(begins - np.r_[0, np.cumsum(sizes)[:-1]].astype(np.int64), sizes) + np.arange(sizes.sum())
    text = np.where(np.isin(places, ends) & (np.arange(len(places)) + 1 == np.repeat(np.cumsum(sizes), sizes)), 0,
                    numbers[np.minimum(places, n - 1)])
    return text, places


def mark_passages(docs: DataFrame, tests: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with ``n_words``, the merged ``spans`` of words to remove and the ``items`` found.

    ``docs`` has a ``text``, ``tests`` has ``item_id`` and ``text``. A phrase is any ``length``
    consecutive words of a test text, or all of a shorter one; words are runs
    of digits, letters and characters beyond ASCII, compared with A-Z as a-z. Null texts have
    no words, and an item without words or without an id is never found. Columns of the new names are replaced.
    """
    # Text alone is sent, so its bytes bound what an executor gets.
    tests = tests.select(F.col("item_id").cast("string").alias("item_id"), "text").where(
        "item_id is not null and text is not null").distinct()
    parts = int((tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES) + 1
    out = docs.select(*[docs[c] for c in docs.columns if c.lower() not in ("n_words", "spans", "items")],
                      F.lit(0).cast("long").alias("n_words"), F.array().cast(SPANS).alias("spans"),
                      F.array().cast("array<string>").alias("items"))
    for part in range(parts):
        rows = tests.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        out = _search(out, [r.item_id for r in rows], [r.text for r in rows], length)
    return out


def _search(docs: DataFrame, item_ids: list[str], texts: list[str], length: int) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast((item_ids, *_phrases(texts, length)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vocabulary, phrases, lengths, texts_of = sent.value
        for b in batches:
            n_words, spans, items = _find(b.column("text"), b.column("spans"), b.column("items"),
                                          ids, vocabulary, phrases, lengths, texts_of)
            for name, x in (("n_words", n_words), ("spans", spans), ("items", items)):
                k = b.schema.get_field_index(name)
                b = b.set_column(k, b.schema.field(k), pa.array(x, b.schema.field(k).type))
            yield b

    return docs.mapInArrow(run, docs.schema)


def _find(texts, spans, items, ids, vocabulary, phrases, lengths, texts_of):
    """Words, merged spans and items of each text, with those that earlier parts have found."""
    counts, numbers = [np.zeros(1, np.int64)], []
    for _, data, offsets in fp.blocks(texts):
        w = fp.words(data, offsets, fp.ALNUM)
        at = np.minimum(np.searchsorted(vocabulary, w.hashes), max(len(vocabulary) - 1, 0))
        known = vocabulary[at] == w.hashes if len(vocabulary) else np.zeros(len(w.hashes), bool)
        numbers.append(np.where(known, at + 1, 0))
        counts.append(np.diff(w.first))
    first = np.cumsum(np.concatenate(counts))
    numbers = np.concatenate(numbers) if numbers else np.empty(0, np.int64)
    n_words, spans, items = np.diff(first).tolist(), spans.to_pylist(), items.to_pylist()
    if not len(phrases) or not len(numbers):
        return n_words, spans, items
    text, places = _runs(numbers, first, int(lengths.min()))
    if not len(text):
        return n_words, spans, items
    phrase, position = FmIndex(text, len(vocabulary)).find(phrases, lengths)
    begin = places[position]
    doc = np.searchsorted(first, begin, "right") - 1
    edge = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(edge, begin, 1)
    np.add.at(edge, begin + lengths[phrase], -1)
    hit = np.cumsum(edge)[:-1] > 0
    for k in np.unique(doc):
        lo, hi = first[k], first[k + 1]
        own = hit[lo:hi].copy()
        for s in spans[k]:
            own[s["start"]: s["end"]] = True
        turns = np.flatnonzero(np.diff(np.r_[False, own, False]))
        spans[k] = [{"start": int(a), "end": int(z)} for a, z in turns.reshape(-1, 2)]
    for k, p in np.unique(np.stack([doc, phrase], 1), axis=0):
        items[k] = items[k] + [ids[t] for t in texts_of[p]]
    return n_words, spans, [sorted(set(x)) for x in items]
