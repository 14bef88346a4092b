"""Near copies, benchmark passages, repeated lines and licenses against plain Python."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from logwarden.llm import decontaminate, jaccard, licenses, linechunks
from tests.llm.conftest import prose


def test_groups_equal_those_of_all_pairs(docs, rows):
    sets = []
    for r in rows:
        w = re.findall(rb"[^\x20\x09-\x0D]+", (r[1] or "").encode().lower())
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for _ in rows:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    least = {}
    for k, r in enumerate(rows):
        if r[0] is not None:
            least[group[k]] = min(least.get(group[k], r[0]), r[0])
    want = Counter((r[0], len(sets[k]), least.get(group[k]) if sets[k] else r[0]) for k, r in enumerate(rows))
    got = jaccard.similar_documents(docs).select("doc_id", "n_shingles", "component_id")
    assert Counter(map(tuple, got.collect())) == want
    kept = jaccard.one_of_each_group(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group[k] for k in range(len(rows)) if sets[k])) + sum(not s for s in sets)


def test_large_families_are_compared_group_by_group(spark, monkeypatch, tmp_path):
    """Notices made up from a few templates: those of one template differ in a number, the longer ones are linked."""
    monkeypatch.setattr(jaccard, "GROUP_SETS", 12)
    opened = []
    compare = jaccard._opened
    monkeypatch.setattr(jaccard, "_opened", lambda grouped, sets: opened.append((grouped, compare(grouped, sets))) or opened[-1][1])
    texts = []
    for k in range(160):
        words = prose(k % 5, 200).split()[:47 + k % 5]
        # Neighbours in the chain of one template share its ends.
        texts.append(" ".join(words[:20] + [f"number{k}"] + words[20:] + prose(50 + k % 3, 3).split()))
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for _ in range(12):
        for a, x in enumerate(sets):
            group[a] = min(group[b] for b, y in enumerate(sets) if 100 * len(x & y) >= 80 * len(x | y))
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "notices"))
    found = jaccard.similar_documents(spark.read.parquet(str(tmp_path / "notices")))
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == dict(enumerate(group))
    grouped, pairs = opened[0]
    assert grouped.selectExpr("max(size(groups))").first()[0] > 1
    assert pairs.groupBy("component", "i", "j").count().selectExpr("max(count)").first()[0] <= 4 * jaccard.GROUP_SETS


def test_passages_equal_a_plain_search(spark, docs, rows):
    word = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [("a", prose(3, 51)[40:200]), ("b", "one two"), ("c", None), ("d", ""), ("e", prose(3, 51)[90:260].upper()),
             (None, prose(4, 58)), ("f", "word word word"), ("b", "one two"), ("g", prose(777, 40))]
    phrases = {}
    for name, text in items:
        w = word.findall((text or "").encode().lower())
        for i in range(max(1, len(w) - 9) if w and name else 0):
            phrases.setdefault(tuple(w[i:i + 10]), set()).add(name)
    want = Counter()
    for r in rows:
        w, hit, found = word.findall((r[1] or "").encode().lower()), set(), set()
        for p, names in phrases.items():
            for i in range(len(w) - len(p) + 1):
                if tuple(w[i:i + len(p)]) == p:
                    hit |= set(range(i, i + len(p)))
                    found |= names
        want[(r[0], len(w), len(hit), ",".join(sorted(found)))] += 1
    tests = spark.createDataFrame(items, "item_id string, text string")
    got = Counter()
    for r in decontaminate.mark_passages(docs, tests).collect():
        got[(r.doc_id, r.n_words, sum(s.end - s.start for s in r.spans), ",".join(r["items"]))] += 1
    assert got == want
    assert decontaminate.mark_passages(docs, tests.limit(0)).where(F.size("spans") > 0).isEmpty()


def test_a_large_test_set_is_searched_in_parts(spark, docs, monkeypatch):
    tests = spark.createDataFrame([(k, prose(k, 40)) for k in range(20)], "item_id long, text string")
    whole = {(r.doc_id, str(r.spans), str(r["items"])) for r in decontaminate.mark_passages(docs, tests).collect()}
    monkeypatch.setattr(decontaminate, "PART_BYTES", 1500)
    assert {(r.doc_id, str(r.spans), str(r["items"])) for r in decontaminate.mark_passages(docs, tests).collect()} == whole


def test_repeated_runs_of_lines_go_and_no_line_is_lost(spark):
    shared, long_line = prose(1, 120), prose(2, 60).replace("\n", " ")
    texts = [f"{prose(10 + k, 30)}\n{shared}\n{prose(50 + k, 30)}\n{long_line}\nend {k}" for k in range(12)] + [None, "", "\n\n", "a\nb"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in linechunks.drop_repeated_lines(docs).collect()}
    lines = Counter(x for r in got.values() for x in (r.text or "").split("\n"))
    assert set(lines) == {x for t in texts for x in (t or "").split("\n")}
    assert lines[long_line] == 1
    assert all(lines[x] == 1 for x in shared.split("\n"))
    assert [got[k].text for k in range(12, 16)] == texts[12:]
    assert linechunks.drop_repeated_lines(docs.limit(0)).count() == 0


def test_passages_of_short_lines_go_whole(spark):
    passages = [prose(300 + k, 60) for k in range(20)]
    texts = [f"{prose(400 + 2 * k + n, 40)}\n{p}\n{prose(500 + 2 * k + n, 40)}" for k, p in enumerate(passages) for n in range(2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    lines = Counter(x for r in linechunks.drop_repeated_lines(docs).collect() for x in r.text.split("\n"))
    assert [sum(lines[x] == 1 for x in p.split("\n")) for p in passages] == [5] * 20
    assert set(lines) == {x for t in texts for x in t.split("\n")}


def test_runs_that_occur_once_stay_out_of_the_comparison(spark):
    rows = [(k, 0, 2, k) for k in range(2000)] + [(3000 + k, 1, 3, k) for k in range(0, 2000, 100)] + [(9, 4, 5, None)]
    runs = spark.createDataFrame(rows, "place long, start int, stop int, hash long")
    found = Counter(r.hash for r in linechunks.recurring(runs).collect())
    assert {h for h, n in found.items() if n > 1} == set(range(0, 2000, 100))
    assert len(found) < 200 and None not in found


def test_runs_are_compared_without_moving_texts(spark, monkeypatch):
    stored, store = [], linechunks.store
    monkeypatch.setattr(linechunks, "store", lambda df, name: stored.append(df) or store(df, name))
    shared = prose(700, 80)
    docs = spark.createDataFrame([(1, f"one\n{shared}\nend"), (2, f"two\n{shared}")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in linechunks.drop_repeated_lines(docs).collect()} == {1: f"one\n{shared}\nend", 2: "two"}
    assert stored and not [name for df in stored for name, kind in df.dtypes if kind == "string"]


def test_digests_tell_whether_lines_are_the_same_bytes():
    texts = [b"a b\nc\nd", b"x\na b\nc", b"a b\nC\n"]
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    found = linechunks.digests(data, linechunks.lines_of(data, offsets), np.arange(3), np.array([0, 1, 0]), np.array([2, 3, 2]))
    assert found[0] == found[1] != found[2]


def test_lines_repeated_in_a_row_stay_once(spark):
    texts = ["\n".join([f"start {k}", *[f"Read thing {k}."] * 12, f"end {k}"]) for k in range(5)] + ["a" + "\n" * 90 + "b", "x\nx\nx\ny"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.text, r.cut_lines) for r in linechunks.drop_repeated_lines(docs).collect()}
    assert [got[k] for k in range(5)] == [(f"start {k}\nRead thing {k}.\nend {k}", 11) for k in range(5)]
    assert [got[k] for k in (5, 6)] == [(texts[k], 0) for k in (5, 6)]


def test_licenses_are_found_anywhere_in_a_text(spark):
    cases = {
        prose(1, 50) + " Released under the MIT License. " + prose(2, 50): ["MIT"],
        "LICENSED UNDER THE GNU GENERAL PUBLIC LICENSE, VERSION 3.": ["GPL-3.0"],
        "Licensed under the Apache License, Version 2.0\nLicensed under CC BY 4.0": ["Apache-2.0", "CC-BY-4.0"],
        "": [], "License": [], prose(3, 3000): [],
        prose(3, 2000) + " available\nunder the terms of the GNU General\n# Public License v2": ["GPL-2.0"],
        "SPDX-License-Identifier: BSD-3-Clause */ released under BSD 2-Clause 'Simplified' License": ["BSD-2-Clause", "BSD-3-Clause"],
        "published under LGPL-2.1 and distributed under the Unlicense": ["LGPL-2.1", "Unlicense"],
        "licensed under Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International": ["CC-BY-NC-SA-4.0"],
        "licensed under CC-BY-NC-4.0": ["CC-BY-NC-4.0"], "available under CC0 1.0, zlib": ["CC0-1.0"],
        "licensed under GPL 2.1": [], "licensed under the Apache License 2.0.1": [], "licensed under terms of MIT": [],
        "We like the MIT License. All rights reserved.": [], "unlicensed under MIT": [], "licensed under MITx": [],
        "under MIT licensed, licensed under the": [], "1.1" * 40_000 + " licensed under Zlib": ["Zlib"]}
    texts = [*cases, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.licenses for r in licenses.find_licenses(docs, licenses.notices(spark)).collect()}
    for k, text in enumerate(texts):
        assert got[k] == cases.get(text, []), text
    assert licenses.find_licenses(docs.limit(0), licenses.notices(spark)).count() == 0


def test_every_license_is_found_by_identifier_and_name(spark):
    texts = [(license, f"{prose(k, 30)} distributed under the {name}, {prose(k + 1, 30)}")
             for k, (license, names) in enumerate(licenses.NAMES.items()) for name in [license, *names]]
    found = licenses.find_licenses(spark.createDataFrame(texts, "doc_id string, text string"), licenses.notices(spark))
    assert found.count() == len(texts) and [(r.doc_id, r.licenses) for r in found.where("licenses <> array(doc_id)").collect()] == []


def test_standard_headers_and_long_notices_are_found(spark):
    texts = {
        "GPL-3.0": "it under the terms of the GNU General Public License as published by\n# the Free Software Foundation, either version 3 of the License, or",
        "LGPL-2.1": "modify it under the terms of the GNU Lesser General Public\nLicense as published by the Free Software Foundation; either\nversion 2.1 of",
        "AGPL-3.0": "GNU AFFERO GENERAL PUBLIC LICENSE\n   Version 3, 19 November 2007",
        "ISC": "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided",
        "CC-BY-SA-3.0": "under a Creative Commons Attribution-ShareAlike 3.0 Unported License"}
    docs = spark.createDataFrame([(k, f"{prose(1, 40)} {t} {prose(2, 40)}") for k, t in texts.items()], "doc_id string, text string")
    got = {r.doc_id: r.licenses for r in licenses.find_licenses(docs, licenses.headers(spark)).collect()}
    assert got == {k: [k] for k in texts}
    # A notice with many repeated shingles is longer than the number of its different ones.
    long = "free for all " * 20 + "and for ever"
    docs = spark.createDataFrame([(k, f"{prose(3, k)} {long}") for k in range(1, 30)], "doc_id long, text string")
    found = licenses.find_licenses(docs, spark.createDataFrame([("Long", long)], "license string, text string"))
    assert found.where("size(licenses) = 1").count() == 29
