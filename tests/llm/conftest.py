"""Small documents, made up for these tests, with the odd rows that every operator must bear."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, hash string"


def prose(seed: int, n: int) -> str:
    """``n`` invented words in lines of about a dozen."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeionrst", k=rng.randint(2, 7))) for _ in range(n)]
    return "".join(w + ("\n" if k % 12 == 11 else " ") for k, w in enumerate(words)).strip()


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    texts = [prose(k, 30 + 7 * k) for k in range(40)]
    near = texts[5].split(" ")
    near[20] = "changed"
    texts += [texts[5], texts[5], " ".join(near), texts[5].upper(), None, "", " \t\n", "one two", "one two",
              "word " * 300, prose(99, 6000), "é\u0301 Ünï 漢字 \u0001 </s>"]
    made = [(k, t, "en", f"s{k % 4}" if k % 9 else None, len(t or ""), "x", None) for k, t in enumerate(texts)]
    return made + [made[3], made[3], (None, texts[7], None, None, None, None, None), (7, "another text", "en", "s1", 12, "", "")]


@pytest.fixture(scope="session")
def docs(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)
