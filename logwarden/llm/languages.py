"""Tell the language of texts: first its family, then the language within the family.

Texts are profiles of hashed two- and three-byte sequences of letters. One linear support vector
machine per family tells it from all others, and one for each two languages of a family tells
these apart; they vote. The machines are fitted side by side, each by one task on a bounded
sample of labelled texts, and are small, so every task scores texts with its own copy.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.llm import fingerprints as fp
from logwarden.llm.tables import store

#: Families of related languages, by ISO 639-1 codes. Any other language is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "turkic": "az kk ky tk tr tt uz",
    "indo-aryan": "bn gu hi mr ne pa si ur",
}
UNKNOWN = "und"
FEATURES = 1 << 13
SCALE = 8.0

_bytes = np.arange(256, dtype=np.uint8)
LETTER = np.where(fp.ALNUM[fp.LOWER] & ((_bytes < 48) | (_bytes > 57)), fp.LOWER, 32).astype(np.uint32)


def family_of(lang: str) -> str:
    """The family of a language code such as ``de`` or ``de-AT``."""
    code = lang.lower().replace("_", "-").split("-")[0]
    return next((name for name, codes in FAMILIES.items() if code in codes.split()), lang)


def sequences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of the two- and three-byte sequences of each text, and where each text's begin in both rows.

    A space stands before each text and behind the last, and everything but letters counts as a space.
    """
    c = LETTER[np.insert(data, np.r_[offsets[:-1], len(data)], 32)]
    starts = offsets[:-1] + np.arange(len(offsets) - 1)
    two = c[:-1] * np.uint32(256) + c[1:]
    three = two[:-1] * np.uint32(256) + c[2:]
    spread = lambda x, by: x * np.uint32(by) >> np.uint32(32 - 13)
    found = np.stack([spread(two, 2654435761), np.r_[spread(three, 2246822519), np.uint32(0)]]).astype(np.int32)
    # A sequence over three bytes that begins with a text's last letter would reach into the next text.
    found[1, starts[1:] - 1] = found[0, starts[1:] - 1]
    return found, starts


def profiles(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text the features that it has and their shares."""
    for _, data, offsets in fp.blocks(texts):
        found, starts = sequences(data, offsets)
        for own in np.split(found, starts[1:], axis=1):
            at, n = np.unique(own, return_counts=True)
            yield at.astype(np.uint16), (n * (SCALE / own.size)).astype(np.float32)


def fit_machine(x: np.ndarray, y: np.ndarray, cost: float = 10.0, rounds: int = 30, seed: int = 7) -> tuple[np.ndarray, float]:
    """Weights and offset of a linear support vector machine with squared hinge loss, by dual coordinate descent."""
    x = np.c_[x, np.ones(len(x), np.float32)]
    w, alpha = np.zeros(x.shape[1]), np.zeros(len(x))
    norm, rng = (x.astype(np.float64) ** 2).sum(1) + 0.5 / cost, np.random.default_rng(seed)
    for _ in range(rounds):
        largest = 0.0
        for i in rng.permutation(len(x)):
            slope = y[i] * (x[i] @ w) - 1 + alpha[i] * 0.5 / cost
            after = max(alpha[i] - slope / norm[i], 0.0)
            if after != alpha[i]:
                largest = max(largest, abs(after - alpha[i]))
                w += (after - alpha[i]) * y[i] * x[i]
                alpha[i] = after
        if largest < 1e-3:
            break
    return w[:-1].astype(np.float32), float(w[-1])


@dataclass
class Model:
    """Machines by name: ``(family,)`` tells a family from all others, ``(a, b)`` language ``a`` from ``b``."""

    langs: list[str]
    machines: dict[tuple[str, ...], tuple[np.ndarray, float]]

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language of each text and how sure that is, from 0 to 1."""
        names, sure = [], []
        for _, data, offsets in fp.blocks(texts):
            found, starts = sequences(data, offsets)
            size = 2.0 * np.diff(np.r_[starts, found.shape[1]])
            margin = {k: np.add.reduceat(w[found[0]] + w[found[1]], starts) * SCALE / size + b for k, (w, b) in self.machines.items()}
            families = sorted({family_of(x) for x in self.langs})
            of_family = np.stack([margin.get((f,), np.zeros(len(starts))) for f in families])
            best = of_family.argmax(0)
            beaten = np.sort(of_family, 0)
            lead = beaten[-1] - beaten[-2] if len(families) > 1 else np.full(len(starts), 8.0)
            lang, within = np.empty(len(starts), object), np.full(len(starts), 8.0)
            for k, family in enumerate(families):
                own = [x for x in self.langs if family_of(x) == family]
                wins = np.zeros((len(own), len(starts)))
                least = np.full((len(own), len(starts)), 8.0)
                for a, b in itertools.combinations(range(len(own)), 2):
                    m = margin[own[a], own[b]]
                    # Votes count first; the margins only settle ties.
                    wins[a] += (m > 0) + 1e-3 * np.tanh(m)
                    wins[b] += (m <= 0) - 1e-3 * np.tanh(m)
                    least[a], least[b] = np.minimum(least[a], m), np.minimum(least[b], -m)
                won, here = wins.argmax(0), best == k
                lang[here] = np.array(own, object)[won[here]]
                within[here] = least[won, np.arange(len(starts))][here]
            names += lang.tolist()
            sure.append(1 / (1 + np.exp(-np.clip(lead, -30, 30))) / (1 + np.exp(-2 * np.clip(within, -15, 15))))
        return names, np.concatenate(sure) if sure else np.empty(0)


def _sample(labelled: DataFrame, per_lang: int) -> DataFrame:
    """``lang, nth, at, share``: profiles of the ``per_lang`` texts of each language with the lowest hashes."""
    from pyspark.sql import Window
    hashed = labelled.withColumn("h", F.xxhash64("doc_id"))
    lowest = Window.partitionBy("lang").orderBy("h")
    cut = hashed.select("lang", "h").distinct().withColumn("nth", F.row_number().over(lowest)).where(F.col("nth") <= per_lang)
    texts = hashed.join(F.broadcast(store(cut, "language-sample")), ["lang", "h"]).groupBy("lang", "nth").agg(F.min("text").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at, share = zip(*((a.tobytes(), s.tobytes()) for a, s in profiles(b.column("text")))) if len(b) else ((), ())
            yield pa.RecordBatch.from_arrays([b.column("lang"), b.column("nth"), pa.array(at, pa.binary()), pa.array(share, pa.binary())],
                                             ["lang", "nth", "at", "share"])

    return texts.mapInArrow(run, "lang string, nth int, at binary, share binary")


def fit_languages(labelled: DataFrame, per_lang: int = 1500) -> Model:
    """Fit the machines on ``doc_id, text, lang``, with at most ``per_lang`` texts of each language and side.

    Rows without text or language teach nothing. Without any others the model knows no language.
    """
    sample = store(_sample(labelled.where("text is not null and lang is not null"), per_lang), "language-profiles")
    langs = sorted(r.lang for r in sample.select("lang").distinct().collect())
    families: dict[str, list[str]] = {}
    for x in langs:
        families.setdefault(family_of(x), []).append(x)
    sides = [(f, "", own, [x for x in langs if x not in own]) for f, own in families.items() if len(families) > 1]
    sides += [(a, b, [a], [b]) for own in families.values() for a, b in itertools.combinations(own, 2)]
    if not sides:
        return Model(langs, {})
    # Each language gives its part of a side.
    tasks = [(a, b, x, y, per_lang // len(side) + 1) for a, b, yes, no in sides for y, side in ((1, yes), (-1, no)) for x in side]
    tasks = labelled.sparkSession.createDataFrame(tasks, "a string, b string, lang string, y int, upto int")

    def fit(key: tuple, t: pa.Table) -> pa.Table:
        t = t.sort_by([("lang", "ascending"), ("nth", "ascending")])
        x = np.zeros((len(t), FEATURES), np.float32)
        for k, (at, share) in enumerate(zip(t.column("at").to_pylist(), t.column("share").to_pylist())):
            x[k, np.frombuffer(at, np.uint16)] = np.frombuffer(share, np.float32)
        w, b = fit_machine(x, t.column("y").to_numpy())
        return pa.table({"a": [key[0].as_py()], "b": [key[1].as_py()], "w": [w.tobytes()], "c": [b]})

    fitted = sample.join(F.broadcast(tasks), "lang").where("nth <= upto").groupBy("a", "b").applyInArrow(
        fit, "a string, b string, w binary, c double").collect()
    return Model(langs, {(r.a, r.b) if r.b else (r.a,): (np.frombuffer(r.w, np.float32), r.c) for r in fitted})


def predict_languages(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), in place of columns of these names.

    Null texts, texts without a letter, and all texts if the model knows no language are ``und`` with score 0.
    """
    handle = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    rows = docs.select(F.struct(*[docs[c] for c in kept]).alias("row"), F.when(
        docs["text"].rlike(r"\p{L}"), docs["text"]).alias("said"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            said = b.column("said")
            known = np.asarray(said.is_valid()) & bool(handle.value.langs)
            names, score = np.full(len(b), UNKNOWN, object), np.zeros(len(b))
            if known.any():
                names[known], score[known] = handle.value.predict(said.filter(pa.array(known)))
            yield pa.RecordBatch.from_arrays([b.column("row"), pa.array(names, pa.string()), pa.array(score)], ["row", "lang_pred", "score"])

    row = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(run, f"row {row}, lang_pred string, score double").select(
        *[F.col("row")[c].alias(c) for c in kept], "lang_pred", "score")


def held_out(doc_id: str | Column, parts: int = 4, part: int = 2) -> Column:
    """Whether a document is kept out of the fit, by the checksum of its id. A null id counts as empty text."""
    return F.crc32(F.coalesce((F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string"), F.lit("")).cast("binary")) % parts == part
