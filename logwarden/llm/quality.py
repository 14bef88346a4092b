"""Quality rules whose limits follow the corpus.

Each text gets a few measures, all from built-in functions. One quantile sketch
per language, source and measure summarises the corpus; sketches merge, so sources
are judged by their language too, and small languages by the whole corpus.
A document is kept if none of its measures lies far above what is usual for
documents like it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwarden.llm.tables import WORD, let, store

SPACE = " \t\n\u000b\f\r"
WINDOW = 8
#: Measures with an upper limit, and the least distance from the median that counts as unusual.
MEASURES = {"mark_share": 0.04, "symbol_share": 0.01, "dup_line_share": 0.5, "echo_share": 0.3, "mean_word": 4.0}
#: In short texts a few marks or symbols say nothing: so many don't count.
FREE_MARKS = 5
#: Buckets of the quantile sketches grow by this factor; ``ZERO`` is the bucket of 0.
STEP = 1.01
ZERO = -1_000_000
MEASURED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")


def repeated_words(words: Column, length: int = WINDOW) -> Column:
    """Words inside windows of ``length`` words that occur at least twice in ``words``.

    Windows are compared by 64-bit hashes, sorted together with their places, so
    the work stays near-linear in the text's length.
    """
    def places(windows: Column) -> Column:
        def twice(s: Column) -> Column:
            same = lambda j, k: F.coalesce(F.get(s, j)["h"] == F.get(s, k)["h"], F.lit(False))
            return F.transform(F.filter(s, lambda x, j: same(j, j - 1) | same(j, j + 1)), lambda x: x["i"])

        return F.sort_array(let(F.sort_array(F.transform(
            windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), twice))

    def covered(at: Column) -> Column:
        gaps = F.transform(at, lambda p, k: F.least(F.lit(length), p - F.coalesce(F.get(at, k - 1), p - length)))
        return F.aggregate(gaps, F.lit(0), lambda n, g: n + g)

    def count(hashes: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(hashes) - length),
                              lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(length)]))
        return F.when(F.size(hashes) <= length, 0).otherwise(let(windows, lambda w: F.when(
            F.size(F.array_distinct(w)) < F.size(w), let(places(w), covered)).otherwise(0)))

    return let(F.transform(words, lambda w: F.xxhash64(w)), count)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measures of each text; columns of the same names are replaced.

    ``n_dup_lines`` counts lines with a word that equal an earlier line. Null and
    empty texts have 0 of everything. ``base_failed`` marks texts under 20 words
    and those of which over 30 % of the words repeat.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACE))) > 0)
    counts = let(F.regexp_extract_all(body, F.lit(WORD), F.lit(0)), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).cast("long").alias("n_repeat_words"),
        F.size(F.filter(w, lambda x, i: x == F.get(w, i - 1))).alias("echoes")))
    line_counts = let(lines, lambda x: F.struct(
        F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup")))
    kept = [docs[c] for c in docs.columns if c.lower() not in {*MEASURED, *MEASURES}]
    marks = F.regexp_count(body, F.lit(r"[^\p{L}\p{M}\p{N}\x20\x09-\x0D]"))
    beyond = lambda n: F.greatest(n - FREE_MARKS, F.lit(0))
    symbols = F.regexp_count(body, F.lit("[#*$%&|<>]")).cast("long")
    # Exploding one struct keeps later filters from counting everything a second time.
    found = docs.select(*kept, F.explode(F.array(F.struct(
        counts.alias("words"), line_counts.alias("lines"), marks.alias("marks"), symbols.alias("symbols")))).alias("_of"))
    share = lambda x, y: F.when(y > 0, x / y).otherwise(0.0)
    n, chars, dup = F.col("_of.words.n_words"), F.col("_of.words.word_chars"), F.col("_of.lines.dup")
    return found.select(
        *[found[c] for c in found.columns if c != "_of"],
        n.alias("n_words"), chars.alias("word_chars"), F.col("_of.symbols").alias("n_symbols"), F.col("_of.words.n_repeat_words"), dup.alias("n_dup_lines"),
        ((n < 20) | (100 * F.col("_of.words.n_repeat_words") > 30 * n)).alias("base_failed"),
        share(beyond(F.col("_of.marks")), chars).alias("mark_share"),
        share(beyond(F.col("_of.symbols")), chars).alias("symbol_share"),
        share(dup, F.col("_of.lines.n")).alias("dup_line_share"),
        share(F.col("_of.words.echoes"), n).alias("echo_share"), share(chars, n).alias("mean_word"))


def sketches(measured: DataFrame) -> DataFrame:
    """``lang, source, measure, bucket, n``: how many usable documents have a measure in each bucket.

    The sketch of a quantile: bucket borders grow by ``STEP``, so a quantile is off by at most that
    part of its value, and sketches merge by adding up counts, in any order and with the same result.
    """
    bucket = lambda m: F.when(F.col(m) > 0, F.ceil(F.log(F.col(m)) / F.lit(math.log(STEP))).cast("int")).otherwise(ZERO)
    each = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), bucket(m).alias("bucket")) for m in MEASURES])).alias("_m")
    return measured.where("not base_failed").select(measured["lang"].alias("lang"), measured["source"].alias("source"), each).groupBy(
        "lang", "source", "_m.measure", "_m.bucket").agg(F.count("*").alias("n"))


def _usual(found: DataFrame, keys: list[str], half: int, width: float) -> DataFrame:
    """``keys, measure, most, weight`` from sketches: each group's own limit, and how much it counts."""
    merged = found.groupBy(*keys, "measure", "bucket").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*keys, "measure")  # as many rows as buckets at most
    upto = F.sum("n").over(group.orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0))
    ranked = merged.select(*keys, "measure", "bucket", upto.alias("upto"), F.sum("n").over(group).alias("all"))
    value = lambda b: F.when(b > ZERO, F.pow(F.lit(STEP), b)).otherwise(0.0)
    at = lambda q: value(F.min(F.when(F.col("upto") >= q * F.col("all"), F.col("bucket"))))
    margin = F.create_map(*[F.lit(x) for pair in MEASURES.items() for x in pair])
    return ranked.groupBy(*keys, "measure").agg(at(0.1).alias("low"), at(0.5).alias("mid"), F.max("all").alias("all")).select(
        *keys, "measure", (F.col("mid") + F.greatest(margin[F.col("measure")], width * (F.col("mid") - F.col("low")))).alias("most"),
        (F.col("all") / (F.col("all") + half)).alias("weight"))


def limits(measured: DataFrame, half: int = 500, width: float = 8.0) -> DataFrame:
    """For each ``lang`` and ``source`` the upper limit ``most_...`` of each measure.

    A limit lies above the median by ``width`` times the distance between the
    median and the tenth percentile: the lower half of a group tells its normal
    spread even where much of the upper half is junk. The limit of a language moves
    from that of all documents to its own as it grows, and lies midway at ``half``
    documents. A source moves likewise from its language's limit to its own, but only to
    a stricter one: a source that is mostly junk doesn't make junk usual.
    Without a usable document there are no limits.
    """
    found = store(sketches(measured), "quality-sketches")
    own = _usual(found, ["lang", "source"], half, width).alias("g")
    langs, every = _usual(found, ["lang"], half, width).alias("l"), _usual(found, [], half, width).alias("c")
    toward = lambda wide, of: F.col(wide) + F.col(f"{of}.weight") * (F.col(f"{of}.most") - F.col(wide))
    usual = langs.join(every, "measure").select("lang", "measure", toward("c.most", "l").alias("most")).alias("u")
    strict = own.join(usual, F.col("g.lang").eqNullSafe(F.col("u.lang")) & (F.col("g.measure") == F.col("u.measure"))).select(
        "g.lang", "g.source", "g.measure", F.least("u.most", toward("u.most", "g")).alias("most"))
    return store(strict.groupBy("lang", "source").agg(*[
        F.max(F.when(F.col("measure") == m, F.col("most"))).alias(f"most_{m}") for m in MEASURES]), "quality-limits")


def judge(measured: DataFrame, found: DataFrame) -> DataFrame:
    """Add ``kept``: not ``base_failed``, and every measure within the limit of its language and source.

    Columns of ``measured`` may have any names. Groups without limits have no document that passes the base rules.
    """
    most = found.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), F.struct(*[f"most_{m}" for m in MEASURES]).alias("_most"))
    within = F.lit(True)
    for m in MEASURES:
        within &= F.coalesce(measured[m] <= most["_most"][f"most_{m}"], F.lit(True))
    joined = measured.join(most, measured["lang"].eqNullSafe(most["_lang"])
                           & measured["source"].eqNullSafe(most["_source"]), "left")
    return joined.select(*[measured[c] for c in measured.columns if c.lower() != "kept"],
                         (~measured["base_failed"] & within).alias("kept"))
