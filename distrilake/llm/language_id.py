"""Language identification by sparse logistic regression on character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from distrilake.llm.common import stored

#: Character n-grams of these lengths are hashed into this many features.
ORDERS = (1, 2, 3)
FEATURE_BITS = 14
UNKNOWN = "und"
#: Share of the training sample that the temperature is fitted on.
CALIBRATION_EVERY = 5


def ngram_counts(text: str) -> np.ndarray:
    """How often each hashed n-gram occurs in the whole lower-cased text."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), "<u4").astype(np.uint64)
    counts = np.zeros(1 << FEATURE_BITS)
    gram = np.zeros(len(codes), np.uint64)
    for order in range(1, max(ORDERS) + 1):
        if len(codes) < order:
            break
        gram = gram[: len(codes) - order + 1] * np.uint64(1_000_003) + codes[order - 1 :] + np.uint64(1)
        if order in ORDERS:
            mixed = gram * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - FEATURE_BITS)
            counts += np.bincount(mixed.astype(np.int64), minlength=len(counts))
    return counts


@dataclass
class LanguageModel:
    """Weights of one logistic regression; no languages if nothing was labelled."""

    languages: list[str]
    idf: np.ndarray  #: inverse document frequency of each feature
    weights: np.ndarray  #: features x languages
    temperature: float

    def probabilities(self, text: str) -> np.ndarray:
        """Calibrated probability of each language."""
        at, value = tf_idf(ngram_counts(text), self.idf)
        return softmax(value @ self.weights[at] / self.temperature)


def tf_idf(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features present and their damped, weighted frequencies at unit length."""
    at = np.flatnonzero(counts)
    value = np.log1p(counts[at]) * idf[at]
    return at, value / max(np.linalg.norm(value), 1e-12)


def softmax(scores: np.ndarray) -> np.ndarray:
    exp = np.exp(scores - scores.max(-1, keepdims=True))
    return exp / exp.sum(-1, keepdims=True)


def follow_the_leader(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int,
    epochs: int = 5, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.01,
) -> np.ndarray:
    """Follow-the-regularised-leader fit with an elastic-net penalty.

    The weights of a feature follow from its summed gradients ``z`` and their
    squares ``n`` whenever it occurs; ``l1`` keeps those of weak features at
    exactly zero.
    """
    z = np.zeros((1 << FEATURE_BITS, classes))
    n = np.zeros_like(z)

    def leader(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((beta + np.sqrt(n)) / alpha + l2)

    for _ in range(epochs):
        for (at, value), label in zip(rows, labels):
            own_z, own_n = z[at], n[at]
            weights = leader(own_z, own_n)
            error = softmax(value @ weights)
            error[label] -= 1
            gradient = value[:, None] * error
            root = np.sqrt(own_n + gradient**2)
            z[at] = own_z + gradient - (root - np.sqrt(own_n)) / alpha * weights
            n[at] = own_n + gradient**2
    return leader(z, n)


def best_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the least log loss on held-back rows; 1 without any."""
    if not len(labels):
        return 1.0
    grid = np.geomspace(0.05, 20, 121)
    loss = [-np.log(np.maximum(softmax(scores / t)[np.arange(len(labels)), labels], 1e-12)).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """Number of non-null texts, and of those that hold each feature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, found = 0, np.zeros(1 << FEATURE_BITS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += 1
                found += ngram_counts(text.as_py()) > 0
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1)), pa.array(np.append(found[at], total))], ["at", "n"])

    sums = texts.mapInArrow(run, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    found = np.zeros((1 << FEATURE_BITS) + 1, np.int64)
    found[sums["at"]] = sums["n"]
    return int(found[-1]), found[:-1]


def train_language_model(labelled: DataFrame, sample_docs: int = 2000, id_col: str = "doc_id") -> LanguageModel:
    """Learn to tell the values of ``lang`` apart from ``text``.

    Document frequencies are counted over all rows.  The regression is fitted
    by one task on a sample of about ``sample_docs`` whole documents, spread
    evenly over the languages and chosen by a hash of ``id_col``.  Rows with
    a null text or language are not learnt from.
    """
    rows = labelled.filter("text is not null and lang is not null").select(F.col(id_col).alias("id"), "text", "lang")
    total, found = document_frequencies(rows.select("text"))
    idf = np.log((1 + total) / (1 + found)) + 1
    counts = stored(rows.groupBy("lang").agg(F.count("*").alias("n")), "languages")
    rates = counts.select("lang", (F.lit(sample_docs / max(1, counts.count())) / F.col("n")).alias("rate"))
    ticket = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    sample = rows.join(rates, "lang").filter(ticket < F.col("rate")).select("id", "text", "lang")

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [tf_idf(ngram_counts(t.as_py()), idf) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([p[0] for p in pairs], pa.list_(pa.int64())),
                 pa.array([p[1] for p in pairs], pa.list_(pa.float64()))],
                ["id", "lang", "at", "value"],
            )

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["id", "lang"], key=lambda c: c if c.name == "lang" else pd.util.hash_array(c.to_numpy()))
        languages, labels = np.unique(frame["lang"].to_numpy(str), return_inverse=True)
        pairs = list(zip(frame["at"], frame["value"]))
        back = np.arange(len(pairs)) % CALIBRATION_EVERY == CALIBRATION_EVERY - 1
        weights = follow_the_leader([p for p, b in zip(pairs, back) if not b], labels[~back], len(languages))
        scores = np.array([v @ weights[at] for (at, v), b in zip(pairs, back) if b])
        heat = best_temperature(scores, labels[back])
        return pd.DataFrame({"lang": languages, "weights": list(weights.T), "temperature": heat})

    model = (
        sample.mapInArrow(vectors, f"id {dict(rows.dtypes)['id']}, lang string, at array<long>, value array<double>")
        .withColumn("all", F.lit(0))
        .groupBy("all")
        .applyInPandas(fit, "lang string, weights array<double>, temperature double")
        .toPandas()
        .sort_values("lang")
    )
    if model.empty:
        return LanguageModel([], idf, np.zeros((len(idf), 0)), 1.0)
    return LanguageModel(list(model["lang"]), idf, np.array(model["weights"].to_list()).T, float(model["temperature"].iloc[0]))


def predict_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row, from its whole text.

    A null text, a text without a letter, and any text under a model that was
    given no labels, are ``und`` with score 0.  Nothing but the text is read.
    """

    def judge(text: str | None) -> tuple[str, float]:
        if not text or not model.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        chance = model.probabilities(text)
        best = int(chance.argmax())
        return model.languages[best], float(chance[best])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [judge(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")
