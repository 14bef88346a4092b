"""Spelling variants, collocations and languages against plain Python."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from logwarden.llm import languages, phrases, spelling

LOW = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
LETTERS = "".join(map(chr, [*range(97, 123), *range(0xC0, 0x100)]))
SCHEMA = "doc_id long, text string, lang string, n long, word string, hash string"


@pytest.fixture(scope="module")
def texts(spark):
    """Made-up prose of few words, some of them mistyped, with odd rows and clashing column names."""
    rng = random.Random(5)
    stems = ["question", "Zürichsee", "elephant", "aaaaaaaa", "neighbour", "neighbor", "über", "of", "the", "x" * 70, "naïveté!"]
    rows = []
    for k in range(300):
        words = rng.choices(stems, [9, 4, 5, 2, 3, 8, 9, 20, 30, 1, 4], k=40)
        for i in rng.sample(range(40), 2):
            at = rng.randrange(len(words[i]))
            words[i] = words[i][:at] + rng.choice(["", "q", "ë", words[i][at] * 2]) + words[i][at + 1:]
        rows.append((k, " ".join(words).replace("of the", "of the big, red\tfox of the", 1) + rng.choice([".", "\n", " the"]), rng.choice(["en", "de", None])))
    rows += [(None, rows[0][1], "en"), (900, None, "en"), (901, "", None), (902, "of the " * 3000, "de"), (3, rows[3][1], "de"), (3, rows[3][1], "de")]
    return [(*r, 1, "word", "h") for r in rows]


@pytest.fixture(scope="module")
def table(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(5)


def test_spelling_variants_equal_all_edits(table, texts):
    count = Counter()
    for doc, text, *_ in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(LOW)
            h = zlib.crc32(f"{'' if doc is None else doc}:{run}".encode())
            at = h % len(run)
            word = run[:at] + run[at + 1:] if h % 31 == 0 else run
            count[word] += len(word) >= 7
    known = {w: n for w, n in count.items() if n >= 2}

    def near(w):
        edits = {w[:k] + w[k + 1:] for k in range(len(w))} | {w[:k] + a + w[k + 1:] for k in range(len(w)) for a in LETTERS}
        return (edits | {w[:k] + a + w[k:] for k in range(len(w) + 1) for a in LETTERS}) & set(known) - {w}

    around = {w: near(w) for w in known}
    best = {w: min(x, key=lambda o: (-known[o], o)) for w, x in around.items() if x}
    form = {w: f for w, f in best.items() if known[f] >= 10 * known[w]}

    def root(w):
        return root(form[w]) if w in form else w

    want = {(w, form.get(w), root(w), n, len(around[w]), known[form[w]] if w in form else None) for w, n in known.items()}
    got = [tuple(r) for r in spelling.spelling_variants(table).collect()]
    assert len(form) > 10 and len(got) == len(want) and set(got) == want
    assert spelling.spelling_variants(table.limit(0)).count() == 0


def test_filters_in_several_passes_find_the_same_words(table):
    words = spelling.word_counts(table).persist()
    once = sorted(map(tuple, spelling.near_words(words).collect()))
    assert len(once) > 100 and sorted(map(tuple, spelling.near_words(words, region=16, at_once=2).collect())) == once


@pytest.mark.parametrize("budget", [200, 1 << 21])
def test_collocations_equal_a_plain_count(table, texts, budget):
    count, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in texts:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOW)):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(w)
            count[lang].update(tuple(w[i:i + k]) for i in range(len(w)) for k in range(1, 6) if i + k <= len(w))
    want = []
    for lang, c in count.items():
        often = {p: a for p, a in c.items() if len(p) > 1 and a >= 30}
        inner = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if j - i < len(p) and a >= often[p[i:j]]}
        rows = []
        for p in set(often) - inner:
            score, k = min((1000 * often[p] * total[lang] // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -often[p], " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        want += [(lang, k + 1, p.decode(), -a, left, right, total[lang], -s) for k, (s, a, p, left, right) in enumerate(sorted(rows)[:50])]
    got = [tuple(r) for r in phrases.collocations(table, 30, 50, budget).collect()]
    assert len(want) > 50 and sorted(got) == sorted(want)


def test_no_documents_have_no_collocations(table):
    assert phrases.collocations(table.limit(0)).count() == 0


def test_scores_stay_exact_beyond_64_bits(spark):
    big = 9_007_199_254_740_993
    row = spark.createDataFrame([(big // 10, big)], "a long, n long").selectExpr(
        "(cast(1000 as decimal(4,0)) * cast(a as decimal(15,0))) * cast(n as decimal(17,0)) div cast(a as decimal(17,0)) as s").first()
    assert row.s == 1000 * big


def _speech(rng: random.Random, syllables: list[str], n: int) -> str:
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n)).capitalize() + "."


def test_languages_of_held_out_texts(spark):
    # Invented languages: relatives share most syllables.
    rng = random.Random(3)
    german, roman = ["en", "er", "st", "an", "in"], ["io", "la", "re", "os", "ta"]
    sounds = {"de": german + ["ch", "ü", "sch"], "en": german + ["th", "wh", "ing"], "nl": german + ["ij", "oe", "aa"],
              "fr": roman + ["eau", "é", "oi"], "es": roman + ["ñ", "ció", "ll"], "xx": ["ка", "то", "ли"]}
    rows = [(k, _speech(rng, sounds[x], rng.choice([4, 20, 200])), x) for k, x in enumerate(rng.choices(list(sounds), k=900))]
    rows += [(2000, None, "en"), (2001, " 123 !?", "de"), (2002, "", None), (2003, _speech(rng, sounds["fr"], 30), None)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, lang string, score string")
    model = languages.fit_languages(docs.where(~languages.held_out("doc_id")), per_lang=80)
    assert set(model.machines) == {("germanic",), ("romance",), ("xx",), ("de", "en"), ("de", "nl"), ("en", "nl"), ("es", "fr")}
    got = {r.doc_id: r for r in languages.predict_languages(docs, model).collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got.values())
    assert {got[k].lang_pred for k in (2000, 2001, 2002)} == {"und"} and got[2003].lang_pred == "fr"
    tested = [r for r in rows if r[0] < 2000 and zlib.crc32(str(r[0]).encode()) % 4 == 2]
    assert sum(got[k].lang_pred == lang for k, _, lang in tested) >= 0.95 * len(tested)
    alone = languages.predict_languages(docs.drop("lang", "score"), model).where("doc_id = 5").first()
    assert alone.lang_pred == got[5].lang_pred and abs(alone.score - got[5].score) < 1e-5


def test_languages_without_labelled_texts(spark):
    docs = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    nothing = languages.predict_languages(docs, languages.fit_languages(docs)).first()
    assert (nothing.lang_pred, nothing.score) == ("und", 0.0)
    one = languages.fit_languages(spark.createDataFrame([(1, "some words", "en")], docs.schema))
    assert languages.predict_languages(docs, one).first().lang_pred == "en"
    assert languages.predict_languages(docs.limit(0), one).count() == 0
