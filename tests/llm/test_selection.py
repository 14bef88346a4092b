"""Mixing, quality rules and sharding against plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from logwarden.llm import mixing, quality, sharding
from logwarden.llm.tables import word_count

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _mixed(docs):
    rows = docs.select("doc_id", "source", word_count("text").alias("size"), mixing.document_hash("doc_id", "text").alias("hash"))
    plan = mixing.plan_mix(rows, mixing.source_weights(rows))
    return mixing.apply_mix(rows, plan, F.col("hash")).collect()


def test_mix_comes_near_its_targets_and_repeats(docs, rows):
    got = _mixed(docs)
    assert len(got) == len(rows)
    size = defaultdict(int)
    for r in rows:
        size[r[3]] += len(WORD.findall(r[1] or ""))
    order = sorted((s for s in size if s is not None)) + [None]
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    # Raise the common level until the targets add up to all words.
    low, high = 0.0, 3.0 * sum(size.values())
    for _ in range(200):
        level = (low + high) / 2
        low, high = (level, high) if sum(min(3 * size[s], level * weight[s]) for s in size) < sum(size.values()) else (low, level)
    taken, largest = defaultdict(int), defaultdict(int)
    for r in got:
        assert r.source_size == size[r.source] and r.times <= 3
        assert abs(r.target - min(3 * size[r.source], high * weight[r.source])) < 1e-3
        taken[r.source] += r.times * r["size"]
        largest[r.source] = max(largest[r.source], r["size"])
    assert all(abs(taken[r.source] - r.target) <= largest[r.source] for r in got)
    assert Counter(got) == Counter(_mixed(docs))


def test_mix_of_no_rows_is_empty(docs):
    assert _mixed(docs.limit(0)) == []


def test_quality_measures_equal_a_plain_count(docs, rows):
    def counts(text):
        words = WORD.findall(text or "")
        seen = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        hit = {i + k for i in range(len(words) - 7) if seen[tuple(words[i:i + 8])] > 1 for k in range(8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(hit))

    got = quality.measure(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert Counter(map(tuple, got.collect())) == Counter((r[0], *counts(r[1])) for r in rows)


def test_quality_limits_follow_the_corpus(spark, docs):
    # Made-up junk: the same prose with a sign behind every word.
    from tests.llm.conftest import prose
    junk = [(1000 + k, prose(200 + k, 60).replace(" ", "!! ").replace("\n", "!! "), "en", "s0") for k in range(3)]
    both = docs.select("doc_id", "text", "lang", "source").union(spark.createDataFrame(junk, "doc_id long, text string, lang string, source string"))
    measured = quality.measure(both)
    kept = {r.doc_id: r.kept for r in quality.judge(measured, quality.limits(measured)).collect()}
    assert not any(kept[1000 + k] for k in range(3)) and all(kept[k] for k in range(8, 40))
    assert not kept[44] and not kept[49]


def test_a_source_of_mostly_junk_does_not_make_junk_usual(spark, docs):
    # Made-up junk: prose with signs behind every word, most of a source of its own.
    from tests.llm.conftest import prose
    texts = [prose(600 + k, 60) for k in range(20)]
    made = [(2000 + k, t.replace(" ", "!! ") if k < 12 else t, "en", "junk") for k, t in enumerate(texts)]
    both = docs.select("doc_id", "text", "lang", "source").union(spark.createDataFrame(made, "doc_id long, text string, lang string, source string"))
    measured = quality.measure(both)
    kept = {r.doc_id: r.kept for r in quality.judge(measured, quality.limits(measured, 5)).collect()}
    assert [kept[2000 + k] for k in range(20)] == [False] * 12 + [True] * 8


def test_shards_are_contiguous_and_even(docs, rows):
    size = F.octet_length("text") + 1
    for table in (docs, docs.where("doc_id % 2 = 0"), docs.select("*", F.lit(5).alias("slot"))):
        got = sharding.shard_by_bytes(table, size, 4).withColumn("bytes", F.coalesce(size, F.lit(0))).collect()
        assert len(got) == table.count()
        by = defaultdict(list)
        for r in got:
            by[r.shard].append(r)
        for shard in by.values():
            assert sorted(r.slot for r in shard) == list(range(len(shard)))
            assert abs(sum(r.bytes for r in shard) - sum(r.bytes for r in got) / 4) <= max(r.bytes for r in got)
    assert sharding.shard_by_bytes(docs.limit(0), size).count() == 0


def test_clashing_column_names_change_nothing(docs):
    names = ["target", "source_size", "copies", "cut", "place", "row", "file", "nth", "extra", "shard", "most_mark_share", "_plan", "measure", "n", "weight"]
    more = docs.select("*", *[F.lit(3).alias(n) for n in names if n != "n"])
    assert Counter((r.doc_id, r.times) for r in _all_mixed(more)) == Counter((r.doc_id, r.times) for r in _mixed(docs))
    size = F.octet_length("text") + 1
    assert Counter(sharding.shard_by_bytes(more, size, 4).select("doc_id", "text").collect()) == Counter(docs.select("doc_id", "text").collect())
    judged = [quality.judge(m, quality.limits(m)).select("doc_id", "kept") for m in (quality.measure(more), quality.measure(docs))]
    assert Counter(judged[0].collect()) == Counter(judged[1].collect())


def _all_mixed(docs):
    rows = docs.select("source", word_count("text").alias("size"), mixing.document_hash("doc_id", "text").alias("hash"))
    plan = mixing.plan_mix(rows, mixing.source_weights(rows))
    return mixing.apply_mix(docs, plan, mixing.document_hash("doc_id", "text")).collect()


def test_quality_without_a_usable_document_keeps_none(spark, docs, tmp_path):
    # Stored tables, so that nothing is known to be empty beforehand.
    for k, table in enumerate((docs.limit(0), docs.where("length(text) < 9 or text is null"))):
        quality.measure(table).write.parquet(str(tmp_path / str(k)))
        measured = spark.read.parquet(str(tmp_path / str(k)))
        found = quality.limits(measured)
        assert found.collect() == [] and quality.judge(measured, found).where("kept").count() == 0
        assert quality.judge(measured, found).count() == table.count()


def test_quality_limits_are_near_the_quantiles_and_repeat(spark):
    rows = [(k, "en", "s", False, (k * 7919 % 1000) / 1000, 0.0, 0.0, 0.0, 3.0 + k % 10 / 10) for k in range(3000)]
    measured = spark.createDataFrame(rows, "doc_id long, lang string, source string, base_failed boolean, " + ", ".join(f"{m} double" for m in quality.MEASURES))
    first = quality.limits(measured.repartition(7)).collect()
    assert first == quality.limits(measured.repartition(3)).collect()
    assert abs(first[0].most_mark_share - (0.5 + 8 * 0.4)) < 0.08 and first[0].most_symbol_share == 0.01
