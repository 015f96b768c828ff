"""Predicts the language of texts from their character n-grams.

A multinomial logistic regression on TF-IDF weights of hashed n-grams. It is
trained with follow-the-regularised-leader steps and an elastic-net penalty,
which keeps most weights at zero, on a bounded sample of labelled rows; the
document frequencies come from all of them. A part of the sample is held back to
calibrate the scores with a temperature.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.llm.batches import add_found

#: Places that n-grams are hashed to, and the lengths of n-grams in characters.
FEATURES = 1 << 15
GRAMS = (1, 2, 3)

#: The answer for texts without a letter.
UNKNOWN = "und"


@dataclass
class Training:
    """Settings of the training: sampled rows of each language, and the steps' rates and penalties."""

    rows_per_language: int = 800
    epochs: int = 3
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.002
    l2: float = 0.01
    held_back: float = 0.2


@dataclass
class LanguageModel:
    """Weights (feature x language), inverse document frequencies, languages and temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray = field(repr=False)
    temperature: float = 1.0


def count_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of a whole text and how often each occurs; letter case is ignored."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    counts = np.zeros(FEATURES, dtype=np.int64)
    value = np.zeros(len(codes), dtype=np.uint32)
    for n in range(1, max(GRAMS) + 1):
        if len(codes) < n:
            break
        value = value[:len(codes) - n + 1] * np.uint32(0x01000193) + codes[n - 1:] + np.uint32(n)
        if n in GRAMS:
            counts += np.bincount((value * np.uint32(0x9E3779B1)) >> np.uint32(17), minlength=FEATURES)
    at = np.flatnonzero(counts)
    return at, counts[at]


def weigh(at: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF weights of unit length."""
    x = (1 + np.log(counts)) * idf[at]
    return x / (np.linalg.norm(x) or 1.0)


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def fit_weights(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, how: Training) -> np.ndarray:
    """Weights after passes over (features, values, class) rows in a fixed shuffled order."""
    z, n = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))

    def weights(at):
        lead = np.sign(z[at]) * np.maximum(np.abs(z[at]) - how.l1, 0)
        return -lead / ((how.beta + np.sqrt(n[at])) / how.alpha + how.l2)

    order = np.random.default_rng(0)
    for _ in range(how.epochs):
        for k in order.permutation(len(rows)):
            at, x, label = rows[k]
            w = weights(at)
            error = _softmax(x @ w)
            error[label] -= 1
            gradient = x[:, None] * error
            rate = (np.sqrt(n[at] + gradient ** 2) - np.sqrt(n[at])) / how.alpha
            z[at] += gradient - rate * w
            n[at] += gradient ** 2
    return weights(np.arange(FEATURES))


def calibrate(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the labels of held-back rows are likeliest."""
    options = np.geomspace(0.02, 5, 60)
    losses = [-np.log(_softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in options]
    return float(options[int(np.argmin(losses))])


def fit(labelled: DataFrame, how: Training | None = None) -> LanguageModel:
    """Learn from the rows of ``labelled`` (text, lang) that have both.

    At most about ``rows_per_language`` rows of each language are trained on,
    chosen by a hash of their text; repeated texts count once there. Without any
    labelled row the model knows no language.
    """
    how = how or Training()
    rows = labelled.select("text", "lang").dropna()
    totals = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(totals)
    if not languages:
        return LanguageModel([], np.zeros(FEATURES), np.zeros((FEATURES, 0)))

    def seen():
        def work(texts):
            present = np.zeros(FEATURES, dtype=np.int64)
            for text in texts:
                present[count_grams(text)[0]] += 1
            # One row of sums for each group of texts; the others stay empty.
            return {"seen": [present, *[None] * (len(texts) - 1)]}
        return work

    sums = (add_found(rows.select("text"), "seen array<long>", seen, rows=4096).filter("seen IS NOT NULL")
            .select(F.posexplode("seen").alias("feature", "n")).groupBy("feature").agg(F.sum("n").alias("n")).collect())
    frequency = np.zeros(FEATURES)
    frequency[[r["feature"] for r in sums]] = [r["n"] for r in sums]
    idf = np.log((1 + sum(totals.values())) / (1 + frequency)) + 1

    def grams():
        def work(texts):
            found = [count_grams(t) for t in texts]
            return {"at": [a for a, _ in found], "n": [c for _, c in found]}
        return work

    share = F.create_map(*[F.lit(x) for lang, n in totals.items()
                           for x in (lang, min(1.0, how.rows_per_language / n))])[F.col("lang")]
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    sample = rows.filter(place < share).dropDuplicates(["text", "lang"])
    found = sorted(((r["lang"], r["at"], r["n"]) for r in add_found(sample, "at array<long>, n array<long>", grams)
                   .select("row.lang", "at", "n").toLocalIterator()), key=lambda r: (r[0], r[1], r[2]))
    data = [(np.array(at, dtype=np.int64), np.array(n), languages.index(lang)) for lang, at, n in found]
    data = [(at, weigh(at, n, idf), label) for at, n, label in data if len(at)]
    back = np.random.default_rng(1).random(len(data)) < how.held_back
    weights = fit_weights([d for d, b in zip(data, back) if not b], len(languages), how)
    test = [d for d, b in zip(data, back) if b]
    temperature = calibrate(np.array([x @ weights[at] for at, x, _ in test]),
                            np.array([label for *_, label in test])) if test else 1.0
    return LanguageModel(languages, idf, weights, temperature)


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` (as ``row``) with lang_pred and its score, from the whole text.

    A null text, one without a letter, and any text if the model knows no
    language get ``und`` with score 0.
    """
    def make():
        def work(texts):
            out = {"lang_pred": [], "score": []}
            for text in texts:
                lang, score = UNKNOWN, 0.0
                if text and model.languages and any(map(str.isalpha, text)):
                    at, counts = count_grams(text)
                    chances = _softmax(weigh(at, counts, model.idf) @ model.weights[at] / model.temperature)
                    best = int(chances.argmax())
                    lang, score = model.languages[best], float(chances[best])
                out["lang_pred"].append(lang)
                out["score"].append(score)
            return out
        return work

    return add_found(docs, "lang_pred string, score double", make)


def identify_documents(docs: DataFrame, how: Training | None = None) -> DataFrame:
    """Predict the language of every row of ``docs`` (doc_id, text, lang), learning from three quarters of them.

    Returns doc_id, held_out (the row's label was not learnt from: the CRC-32 of
    its doc_id leaves 2 when divided by 4), lang_pred and score. Rows without a
    doc_id are held out. Repeated rows get equal results; an empty table gives an
    empty result.
    """
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(True))
    model = fit(docs.filter(~held_out), how)
    return (predict(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
            .select("row.doc_id", "row.held_out", "lang_pred", "score"))
