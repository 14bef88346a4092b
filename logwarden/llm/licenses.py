"""Find license notices in texts.

A text is cut into windows that overlap by half, each twice as long as the longest
notice, so every notice lies whole in some window. The hashes of a window's three-word shingles fall into
bands, and the lowest of each band is a key by which notices are looked
up. A notice of ``n`` shingles in a window of ``w`` is missed with a chance of at most
``(w / bands / 2) ** n``. There are over 20 bands to each shingle of a window, so for the shortest
notices of 3 this is about one in 80,000, and less for each shingle more. What is found counts only if the
window holds every shingle of the notice and the text its words in the same order.

Shingles pass over numbers and words such as ``the`` and ``license``, so all versions and wordings of
a notice share one entry; the words in order tell them apart.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.llm.tables import let, store, with_place

SHINGLE = 3

GRANTS = ("licensed", "released", "distributed", "published", "available")
GNU = {"GPL": "General", "LGPL": "Lesser General", "AGPL": "Affero General"}
CC = {"BY": "Attribution", "BY-SA": "Attribution Share Alike", "BY-NC": "Attribution Non Commercial",
      "BY-ND": "Attribution No Derivatives", "BY-NC-SA": "Attribution Non Commercial Share Alike",
      "BY-NC-ND": "Attribution Non Commercial No Derivatives"}

#: Names of each license besides its SPDX identifier.
NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License 2.0"],
    "BSD-2-Clause": ['BSD 2-Clause "Simplified" License'],
    "BSD-3-Clause": ['BSD 3-Clause "New" or "Revised" License'],
    "MPL-2.0": ["Mozilla Public License 2.0"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "BSL-1.0": ["Boost Software License 1.0"],
    "Zlib": ["zlib License"],
    "Unlicense": ["The Unlicense"],
    "CC0-1.0": ["Creative Commons Zero v1.0 Universal"],
    **{f"{short}-{v}": [f"GNU {GNU[short]} Public License v{v} only", f"{short}v{v}"]
       for short, v in [("GPL", "2.0"), ("GPL", "3.0"), ("LGPL", "2.1"), ("LGPL", "3.0"), ("AGPL", "3.0")]},
    **{f"CC-{short}-{v}": [f"Creative Commons {n} {v} {where}" for n in (name, re.sub("(Non|Share|No) ", r"\1", name))]
       for short, name in CC.items() for v, where in (("3.0", "Unported"), ("4.0", "International"))},
}

_FSF = "as published by the Free Software Foundation"
_CC = {"BY": ["Attribution"], "BY-SA": ["Attribution-ShareAlike", "Attribution-Share Alike"],
       "BY-ND": ["Attribution-NoDerivatives", "Attribution-NoDerivs", "Attribution-No Derivative Works"],
       "BY-NC": ["Attribution-NonCommercial", "Attribution-Non-Commercial"],
       "BY-NC-SA": ["Attribution-NonCommercial-ShareAlike", "Attribution-Non-Commercial-Share Alike"],
       "BY-NC-ND": ["Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs"]}

#: What standard file headers and full license texts always hold: the words that name the license, its title, or its
#: first sentence. Parts are enough, so a header or text is found whatever is left out or filled in around them.
HEADERS = [
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    *[(f"{short}-{version}", f"GNU {name} {words}")
      for short, name, versions in [("GPL", "General Public License", ["2", "3"]), ("LGPL", "Lesser General Public License", ["2.1", "3"]),
                                    ("LGPL", "Library General Public License", ["2"]), ("AGPL", "Affero General Public License", ["3"])]
      for v in versions for version in [v if "." in v else f"{v}.0"]
      for words in [f"{_FSF}, either version {v}", f"{_FSF}, version {v}", f"version {v} {_FSF}", f"version {v} or later"]],
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-3.0", "The GNU General Public License is a free, copyleft license for software and other kinds of works"),
    ("LGPL-2.0", "GNU Library General Public License Version 2, June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("AGPL-3.0", "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    ("CC0-1.0", "creativecommons.org/publicdomain/zero/1.0"),
    *[(f"CC-{short}-{v}", f"{words} {v}") for short, names in _CC.items() for v in ("1.0", "2.0", "2.5", "3.0", "4.0")
      for words in [*[f"Creative Commons {name}" for name in names], f"creativecommons.org/licenses/{short}", f"under CC {short}"]],
]


def notices(spark: SparkSession) -> DataFrame:
    """``license, text`` of the notices that put a text under a license, in all their wordings."""
    under = [f"{grant} under {more}" for grant in GRANTS for more in ("", "the ", "the terms of ", "the terms of the ")]
    return spark.createDataFrame([(license, f"{start} {name}") for license, names in NAMES.items() for name in [license, *names]
                                  for start in [*under, "SPDX-License-Identifier:"]], "license string, text string")


def headers(spark: SparkSession) -> DataFrame:
    """``license, text`` of what standard file headers and full license texts hold."""
    return spark.createDataFrame(HEADERS, "license string, text string")


LETTER = r"\p{L}\p{M}\p{N}"
SHINGLE_WORD = rf"(?<![{LETTER}])(?!(?:license|version|v\p{{N}}*|only|the|terms|of)(?![{LETTER}]))\p{{L}}[{LETTER}]*"


def shingles(text: Column) -> Column:
    """Hashes of all runs of three words, in order; punctuation, case, numbers and filling words don't count."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(SHINGLE_WORD), F.lit(0))
    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.when(F.size(h) < SHINGLE, F.array().cast(
        "array<bigint>")).otherwise(F.transform(F.sequence(F.lit(0), F.size(h) - SHINGLE),
                                                lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(SHINGLE)]))))


def plain_words(text: Column) -> Column:
    """All words in order, each between spaces; ``version 2.0``, ``v2`` and ``2`` are the same."""
    plain = F.translate(F.lower(F.coalesce(text, F.lit(""))), "_", " ")
    for pattern, new in ((rf"(?<=\p{{N}})\.0(?![{LETTER}]|\.\p{{N}})", ""), (r"(?<=\p{N})\.(?=\p{N})", "_"), (rf"[^{LETTER}_]+", " "),
                         (r"(?<![^ ])v(?=\p{N})", ""), (r"(?<![^ ])(?:license|version|v|only)(?: |$)", "")):
        plain = F.regexp_replace(plain, pattern, new)
    return F.concat(F.lit(" "), F.trim(plain), F.lit(" "))


def band_keys(hashes: Column, bits: int) -> Column:
    """The lowest hash in each of ``2 ** bits`` bands; a hash's leading bits tell its band."""
    band = lambda h: F.shiftrightunsigned(h, 64 - bits)
    return let(F.sort_array(hashes), lambda s: F.filter(
        s, lambda h, i: (i == 0) | (band(h) != band(F.coalesce(F.get(s, i - 1), F.lit(0))))))


def find_licenses(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """``docs`` with ``licenses``, the sorted names of the notices in each ``text``.

    ``templates`` has ``license`` and ``text``; those of under three words that count in shingles are never found. Null
    and empty texts have no licenses. A column named ``licenses`` is replaced.
    """
    wordings = templates.select(shingles(F.col("text")).alias("in_order"), F.struct(
        "license", plain_words(F.col("text")).alias("words")).alias("wording")).where(F.size("in_order") > 0)
    known = store(wordings.groupBy("in_order").agg(F.collect_set("wording").alias("wordings")).select(
        F.xxhash64("in_order").alias("notice"), F.size("in_order").alias("length"),
        F.array_distinct("in_order").alias("of_notice"), "wordings"), "notices")
    step = known.agg(F.max("length")).first()[0] or 1  # repeated shingles take room in a window too
    bits = (128 * step // 3 - 1).bit_length()
    keys = store(known.select("notice", F.explode(band_keys(F.col("of_notice"), bits)).alias("key")), "notice-keys")

    rows = with_place(docs)
    starts = lambda h: F.when(F.size(h) > 0, F.sequence(F.lit(0), F.size(h) - 1, F.lit(step)))
    windows = let(shingles(F.col("row.text")), lambda h: F.transform(starts(h), lambda at: F.struct(
        at.alias("at"), band_keys(F.slice(h, at + 1, 2 * step), bits).alias("keys"))))
    cut = rows.select("place", F.explode(windows).alias("w")).select("place", "w.at", F.explode("w.keys").alias("key"))
    met = store(cut.join(keys, "key").select("place", "at", "notice").distinct().join(known, "notice"), "notice-candidates")

    by_text = met.groupBy("place").agg(F.collect_list(F.struct("at", "of_notice", "wordings")).alias("met"))
    held = lambda h, m: F.size(F.array_intersect(m["of_notice"], F.slice(h, m["at"] + 1, 2 * step))) == F.size(m["of_notice"])
    whole = let(shingles(F.col("row.text")), lambda h: F.array_distinct(F.flatten(F.transform(
        F.filter("met", lambda m: held(h, m)), lambda m: m["wordings"]))))
    in_order = let(plain_words(F.col("row.text")), lambda text: F.filter(whole, lambda w: F.contains(text, w["words"])))
    found = store(rows.join(store(by_text, "texts-to-check"), "place").select("place", F.array_sort(F.array_distinct(
        F.transform(in_order, lambda w: w["license"]))).alias("licenses")), "licenses")
    return rows.join(found, "place", "left").select(
        *[F.col("row")[c].alias(c) for c in docs.columns if c.lower() != "licenses"],
        F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"))
