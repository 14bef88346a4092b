"""Mine phrases whose words stand together more often than chance has it.

Phrases are counted in depth-truncated suffix trees. A suffix is what follows from a word on, at
most ``DEPTH`` words, up to the end of its piece of text. Suffixes are partitioned by their first
words: two for most, more where all of these are so frequent that their suffixes may not fit into
the memory of a task. Each group of prefixes then gets its own subtree, built by one sort, and the count of
every node is the total of the leaves below it.

Suffixes end early where no frequent phrase can go on: at rare words, and at pairs of words that are rare
together. Bitmaps tell these; a bitmap that is too small for a corpus only leaves more suffixes in.
Words are told apart by 64-bit hashes. Two words of equal hash raise an error, so they can't spoil a count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwarden.llm import fingerprints as fp
from logwarden.llm.bitmaps import Bitmap
from logwarden.llm.tables import store

DEPTH = 5
_bytes = np.arange(256)
#: Bytes that end a piece of text, and those that belong to words.
ENDS = np.isin(_bytes, [ord(c) for c in ".,;:!?\n\v\f\r"])
INSIDE = ~(ENDS | np.isin(_bytes, [9, 32]))
#: Suffixes that one task holds at once.
BUDGET = 1 << 21
BLOCK = 1 << 23
#: Pairs of words are counted in 2**32 slots, so many in one task.
SLOTS = 1 << 24


def _corpus(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))


def _by_lang(b: pa.RecordBatch) -> Iterator[tuple[str, pa.Array]]:
    """The texts of each language in a batch."""
    langs = b.column("lang").dictionary_encode()
    for k, lang in enumerate(langs.dictionary.to_pylist()):
        yield lang, b.column("text").filter(pa.array(np.asarray(langs.indices) == k))


def word_counts(corpus: DataFrame) -> DataFrame:
    """``lang, word, hash, n`` of all words, with A-Z as a-z."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for lang, texts in _by_lang(b):
                for _, data, offsets in fp.blocks(texts, BLOCK):
                    w = fp.words(data, offsets, INSIDE)
                    hashes, at, n = np.unique(w.hashes, return_index=True, return_counts=True)
                    if not len(at):
                        continue
                    # Every second slice of the bytes is a word, those between are gaps.
                    slices = np.empty(2 * len(w.begins), np.int64)
                    slices[::2], slices[1::2] = w.begins, w.ends
                    said = pa.LargeStringArray.from_buffers(len(slices) - 1, pa.py_buffer(slices), pa.py_buffer(fp.LOWER[data]))
                    yield pa.RecordBatch.from_arrays([
                        pa.array([lang]).take(pa.array(np.zeros(len(at), np.int8))), said.take(pa.array(2 * at)).cast(pa.string()),
                        pa.array(hashes.view(np.int64)), pa.array(n)], ["lang", "word", "hash", "n"])

    return corpus.mapInArrow(run, "lang string, word string, hash long, n long").groupBy("lang", "word", "hash").agg(F.sum("n").alias("n"))


def _key(lang: str, hashes: np.ndarray) -> np.ndarray:
    """Hashes of words that differ by language too."""
    return fp.mixed(hashes + np.uint64(int.from_bytes(lang.encode()[-8:], "little") * fp.ORDER % 2**64))


def word_keys(words: DataFrame) -> DataFrame:
    """``key`` of each row of ``lang, hash``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            langs = b.column("lang").dictionary_encode()
            hashes, of = b.column("hash").to_numpy().view(np.uint64), np.asarray(langs.indices)
            keys = np.zeros(len(b), np.uint64)
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                keys[of == k] = _key(lang, hashes[of == k])
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64))], ["key"])

    return words.select("lang", "hash").mapInArrow(run, "key long")


def _pairs(data: np.ndarray, offsets: np.ndarray, lang: str, known: Bitmap) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and keys of all words, the key of each word with the next one, and whether both are frequent and in one piece."""
    w = fp.words(data, offsets, INSIDE)
    keys = _key(lang, w.hashes)
    ends = np.r_[0, np.cumsum(ENDS[data])][w.begins]
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(w.first))
    often = known.holds(keys)
    on = np.r_[(ends[1:] == ends[:-1]) & (text[1:] == text[:-1]) & often[1:] & often[:-1], False][: len(keys)]
    return w.hashes, keys, fp.mixed(fp.mixed(keys) * np.uint64(3) + np.r_[w.hashes[1:], np.uint64(0)][: len(keys)]), on


def frequent_pairs(corpus: DataFrame, known: Bitmap, least: int) -> DataFrame:
    """``key`` of the slots of all pairs of words that occur ``least`` times or more."""
    handle = corpus.sparkSession.sparkContext.broadcast(known)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for lang, texts in _by_lang(b):
                for _, data, offsets in fp.blocks(texts, BLOCK):
                    _, _, pair, on = _pairs(data, offsets, lang, handle.value)
                    slots, n = np.unique(pair[on] >> np.uint64(32), return_counts=True)
                    part = (slots // SLOTS).astype(np.int64)
                    own, first = np.unique(part, return_index=True)
                    cut = list(zip(first, np.r_[first[1:], len(part)]))
                    # Steps between sorted slots are small numbers, and so are most counts.
                    yield pa.RecordBatch.from_arrays([pa.array(own), pa.array([_squeezed(
                        np.diff(slots[i:j] % SLOTS, prepend=np.uint64(0)).astype(np.uint32), n[i:j].astype(np.uint32)) for i, j in cut], pa.binary())],
                        ["part", "packed"])

    def count(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, total, waiting = np.empty(0, np.int64), np.empty(0, np.int64), []

        def summed() -> tuple[np.ndarray, np.ndarray]:
            every = np.concatenate([slots, *(np.cumsum(steps, dtype=np.int64) for steps, _ in waiting)])
            own, at = np.unique(every, return_inverse=True)
            return own, np.bincount(at, np.concatenate([total, *(n for _, n in waiting)]), len(own)).astype(np.int64)

        for b in batches:
            for packed in b.column("packed").to_pylist():
                waiting.append(np.frombuffer(_unsqueezed(packed), np.uint32).reshape(2, -1))
                if sum(w.shape[1] for w in waiting) > BUDGET:
                    (slots, total), waiting = summed(), []
        slots, total = summed()
        slots = slots[total >= least] + key[0].as_py() * SLOTS
        yield pa.RecordBatch.from_arrays([pa.array((slots.astype(np.uint64) << np.uint64(32)).view(np.int64))], ["key"])

    return corpus.mapInArrow(gather, "part long, packed binary").groupBy("part").applyInArrow(count, "key long")


def _squeezed(*parts: np.ndarray) -> bytes:
    """Arrays in a row, their bytes sorted by significance and compressed."""
    data = b"".join(np.ascontiguousarray(p.reshape(-1).view(np.uint8).reshape(-1, p.itemsize).T).tobytes() for p in parts)
    sizes = np.array([len(data), len(parts), *[x for p in parts for x in (p.size, p.itemsize)]], np.int64)
    return sizes.tobytes() + pa.compress(data, codec="zstd", asbytes=True)


def _unsqueezed(packed: bytes) -> bytes:
    """The bytes of the arrays."""
    size, n = np.frombuffer(packed, np.int64, 2)
    shapes = np.frombuffer(packed, np.int64, 2 * n, 16).reshape(-1, 2)
    data, at, parts = np.frombuffer(pa.decompress(packed[16 + 16 * n:], int(size), "zstd"), np.uint8), 0, []
    for length, width in shapes:
        parts.append(data[at: at + length * width].reshape(width, length).T.tobytes())
        at += length * width
    return b"".join(parts)


def _suffixes(data: np.ndarray, offsets: np.ndarray, lang: str, known: Bitmap, together: Bitmap,
              heavy: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct suffixes of two words or more as word hashes (0 beyond the end), how often each occurs, and the hash of its prefix."""
    hashes, _, pair, on = _pairs(data, offsets, lang, known)
    on[on] = together.holds(pair[on] & np.uint64(0xFFFFFFFF00000000))
    n, start = len(hashes), np.flatnonzero(on)
    found = np.zeros((len(start), DEPTH), np.uint64)
    found[:, 0], found[:, 1] = hashes[start], hashes[np.minimum(start + 1, n - 1)]
    is_heavy = np.isin(hashes, heavy)
    # The prefix has two words, and one more for each further word if all before it are heavy.
    more, prefix = np.ones(len(start), bool), pair[start]
    deeper = is_heavy[start]
    for k in range(2, DEPTH):
        at = np.minimum(start + k, n - 1)
        more &= on[np.minimum(start + k - 1, n - 1)]
        found[more, k] = hashes[at[more]]
        deeper &= more & is_heavy[np.minimum(start + k - 1, n - 1)]
        prefix[deeper] = fp.mixed(prefix[deeper] * np.uint64(3) + hashes[at[deeper]])
    whole = (found * fp.powers(fp.ORDER, DEPTH + 1)[1:]).sum(1, dtype=np.uint64)
    _, first, times = np.unique(whole, return_index=True, return_counts=True)
    return found[first], times, prefix[first]


def _packed(found: np.ndarray, times: np.ndarray) -> bytes:
    """Sorted suffixes as numbers of their words in a list of those words, column by column."""
    words, numbers = np.unique(found, return_inverse=True)
    numbers = numbers.reshape(found.shape).T.astype(np.uint32)
    order = np.lexsort(numbers[::-1])
    return len(words).to_bytes(8, "little") + _squeezed(words, times[order].astype(np.uint32), numbers[:, order])


def _unpacked(packed: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, times and word numbers of packed suffixes."""
    words, data = int.from_bytes(packed[:8], "little"), _unsqueezed(packed[8:])
    rest = np.frombuffer(data, np.uint32, -1, 8 * words).reshape(DEPTH + 1, -1)
    return np.frombuffer(data, np.uint64, words), rest[0], rest[1:]


def subtree_counts(packed: list[bytes], least: int, heavy: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words and counts of the nodes of one group's subtree, from two words on.

    Nodes that other groups may count too are given whatever their count, others from ``least`` on.
    """
    parts = [_unpacked(p) for p in packed]
    words = np.unique(np.concatenate([p[0] for p in parts] + [np.zeros(1, np.uint64)]))
    numbers = np.concatenate([np.searchsorted(words, p[0]).astype(np.uint32)[p[2]] for p in parts], 1)
    times = np.concatenate([p[1] for p in parts]).astype(np.int64)
    order = np.lexsort(numbers[::-1])
    numbers, times = numbers[:, order], times[order]
    is_heavy = np.isin(words, heavy)
    new = np.r_[True, numbers[0, 1:] != numbers[0, :-1]]
    shared = is_heavy[numbers[0]]
    for k in range(1, DEPTH):
        new |= np.r_[True, numbers[k, 1:] != numbers[k, :-1]]
        shared = shared & is_heavy[numbers[k]]
        start = np.flatnonzero(new)
        total = np.add.reduceat(times, start)
        keep = (numbers[k, start] > 0) & ((total >= least) | shared[start])
        yield words[numbers[: k + 1, start[keep]]].T, total[keep]


def phrase_counts(corpus: DataFrame, words: DataFrame, least: int, budget: int = BUDGET) -> DataFrame:
    """``lang, words, n``: phrases of 2 to ``DEPTH`` words, as lists of word hashes, that occur ``least`` times or more."""
    context = corpus.sparkSession.sparkContext
    known = Bitmap(store(word_keys(words.where(F.col("n") >= least)), "frequent-words"))
    together = Bitmap(store(frequent_pairs(corpus, known, least), "frequent-pairs"))
    # At most one word for each ``budget`` words of the corpus.
    heavy = np.array([r.hash for r in words.where(F.col("n") > budget).select("hash").distinct().collect()], np.int64).view(np.uint64)
    total = words.agg(F.sum("n")).first()[0] or 0
    groups = int(total // budget + context.defaultParallelism)
    handle = context.broadcast((known, together, heavy))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for lang, texts in _by_lang(b):
                for _, data, offsets in fp.blocks(texts, BLOCK):
                    found, times, prefix = _suffixes(data, offsets, lang, *handle.value)
                    group = (prefix % np.uint64(groups)).astype(np.int64)
                    order = np.argsort(group, kind="stable")
                    own, first = np.unique(group[order], return_index=True)
                    cut = np.split(order, first[1:]) if len(own) else []
                    yield pa.RecordBatch.from_arrays([
                        pa.array([lang] * len(own), pa.string()), pa.array(own),
                        pa.array([_packed(found[c], times[c]) for c in cut], pa.binary())], ["lang", "group", "packed"])

    def count(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = [p for b in batches for p in b.column("packed").to_pylist()]
        for found, n in subtree_counts(packed, least, handle.value[2]):
            flat = pa.array(np.ascontiguousarray(found).reshape(-1).view(np.int64))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1, dtype=np.int32) * found.shape[1]), flat)
            yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()] * len(n), pa.string()), lists, pa.array(n)], ["lang", "words", "n"])

    gathered = corpus.mapInArrow(gather, "lang string, group long, packed binary")
    return gathered.groupBy("lang", "group").applyInArrow(count, "lang string, words array<long>, n long") \
        .groupBy("lang", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, budget: int = BUDGET) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``top`` phrases of 2 to ``DEPTH`` words.

    ``a`` counts the phrase, ``n`` all words of its language. Cut in two, the phrase's parts occur ``l``
    and ``r`` times, and it scores 1000 * a * n / (l * r), rounded down; the cut with the lowest score counts.
    Phrases that never occur outside a longer one are left out. Null languages count as ``und``,
    null texts as empty. Tables without frequent phrases give no rows.
    """
    corpus = _corpus(docs)
    words = store(word_counts(corpus), "phrase-words")
    if not words.groupBy("hash").agg(F.count_distinct("word").alias("n")).where("n > 1").isEmpty():
        raise ValueError("two words have the same hash")
    counts = store(phrase_counts(corpus, words, least, budget), "phrase-counts")

    size = F.size("words")
    inner = counts.where(size > 2).select("lang", "n", F.explode(F.array(
        F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1))).alias("words"))
    longer = inner.groupBy("lang", "words").agg(F.max("n").alias("longer"))
    alone = counts.join(longer, ["lang", "words"], "left").where("longer is null or longer < n").select("lang", "words", F.col("n").alias("a"))

    # A part occurs at least as often as the phrase, so it is a counted phrase or a frequent word.
    often = words.where(F.col("n") >= least)
    parts = store(counts.unionByName(often.select("lang", F.array("hash").alias("words"), "n")), "phrase-parts")
    cuts = alone.withColumn("size", size).select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "words", "a", "k", F.slice("words", F.lit(1), F.col("k")).alias("left"),
        F.slice("words", F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    side = lambda part, name: parts.select("lang", F.col("words").alias(part), F.col("n").alias(name))
    whole = lambda c, digits: F.col(c).cast(f"decimal({digits},0)")
    exact = (F.lit(1000).cast("decimal(4,0)") * whole("a", 15)) * whole("n", 17)
    scored = cuts.join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"]).join(totals, "lang") \
        .withColumns({"up": exact, "down": whole("l", 17) * whole("r", 17)}).withColumn("score", F.expr("up div down"))
    best = store(scored.groupBy("lang", "words").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"), F.first("a").alias("a"),
                                                     F.first("n").alias("n")), "phrase-scores")

    said = best.select("lang", "words", F.posexplode("words").alias("at", "hash")).join(
        often.select("lang", "hash", "word"), ["lang", "hash"]).groupBy("lang", "words").agg(F.array_join(F.transform(
            F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("phrase"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return best.join(said, ["lang", "words"]).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn(
        "rank", rank.cast("long")).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
