"""Scoring texts for toxicity with a sparse logistic regression.

Features are hashed word 1-grams, 2-grams and skip-grams (two words with one
between), and word beginnings, each counted once per text.  FTRL-proximal gives
every coordinate its own rate and keeps most weights at exactly zero, so the
model is a short list of weights that is sent to every task.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import PandasUDFType

from gatewaylens.llm.licenses import text_words
from gatewaylens.llm.workers import lean

BITS = 22
STEM = 4
MOST_ROWS = 16_384  # labelled texts a model is fitted on at most, each with all its features
ROUNDS = 3
REJECTED_FROM = 0.3


def features(text: bytes | None) -> np.ndarray:
    """The hashed features of a text, with repeats."""
    words = text_words(text)
    if not words:
        return np.zeros(0, np.int64)
    one = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    stem = np.fromiter((zlib.crc32(w[:STEM], 7) for w in words), np.uint64, len(words))
    odd = np.uint64(0x9E3779B97F4A7C15)
    two = one[:-1] * odd + one[1:]
    skip = (one[:-2] * odd + one[2:]) * odd + np.uint64(1)
    every = np.concatenate([one, stem, two, skip]) * odd
    return (every >> np.uint64(64 - BITS)).astype(np.int64)


class FollowTheRegularizedLeader:
    """Logistic regression on binary features, one text at a time (FTRL-proximal)."""

    def __init__(self, alpha: float = 0.3, beta: float = 1.0, l1: float = 1.5, l2: float = 1.0):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(1 << BITS), np.zeros(1 << BITS)
        self.bias = 0.0
        self._bias_n = 0.0

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * self.l1 - z
        return np.where(np.abs(z) <= self.l1, 0.0, shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def learn(self, at: np.ndarray, label: int) -> None:
        w = self.weights(at)
        slope = sigmoid(w.sum() + self.bias) - label
        n = self.n[at]
        self.z[at] += slope - (np.sqrt(n + slope * slope) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + slope * slope
        self._bias_n += slope * slope
        self.bias -= self.alpha / (self.beta + np.sqrt(self._bias_n)) * slope


def sigmoid(x: float) -> float:
    return float(1.0 / (1.0 + np.exp(-np.clip(x, -35.0, 35.0))))


def fit(texts: Iterable[tuple[np.ndarray, int]]) -> tuple[np.ndarray, np.ndarray, float]:
    """The non-zero weights of a model, as (features, weights, bias).

    With nothing to learn from, the model calls nothing toxic.
    """
    model, texts = FollowTheRegularizedLeader(), list(texts)
    if not texts:
        return np.zeros(0, np.int64), np.zeros(0), -np.inf
    for _ in range(ROUNDS):
        for at, label in texts:
            model.learn(at, label)
    kept = np.flatnonzero(np.abs(model.z) > model.l1)
    return kept, model.weights(kept), model.bias


def train(docs: DataFrame, labels: DataFrame, most_rows: int = MOST_ROWS) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit a model on at most ``most_rows`` labelled texts, chosen by a hash of their id.

    ``labels`` holds ``doc_id`` and ``toxic``; rows with a null in either are
    left out, and a document labelled twice counts as toxic if either says so.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))

    @lean
    def extract(batches):
        for batch in batches:
            found = [np.unique(features(t)) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"],
                                "at": [x.astype("<u4").tobytes() for x in found]})

    @lean
    def learn(batches):
        rows = sorted((zlib.crc32(str(i).encode()), i, at, y) for b in batches for i, at, y in zip(b["doc_id"], b["at"], b["toxic"]))
        at, weights, bias = fit([(np.frombuffer(at, "<u4"), y) for _, _, at, y in rows])
        yield pd.DataFrame({"at": [at.astype("<u4").tobytes()], "weights": [weights.astype("<f4").tobytes()], "bias": [bias]})

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")
    found = texts.mapInPandas(extract, "doc_id long, toxic int, at binary")
    model = found.repartition(1).mapInPandas(learn, "at binary, weights binary, bias double").first()
    return np.frombuffer(model.at, "<u4").astype(np.int64), np.frombuffer(model.weights, "<f4").astype(float), model.bias


def toxicity_score(spark: SparkSession, model: tuple[np.ndarray, np.ndarray, float]) -> Callable[[Column], Column]:
    """A column function that scores texts from 0 to 1; higher is likelier toxic.

    Null and empty texts have no features and get the model's base rate.
    """
    sent = spark.sparkContext.broadcast(model)

    @lean
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        kept, weights, bias = sent.value
        dense = np.zeros(1 << BITS, np.float32)
        dense[kept] = weights
        for batch in batches:
            scores = []
            for text in batch:
                at = features(text)
                at = np.unique(at[dense[at] != 0])
                scores.append(sigmoid(float(dense[at].sum()) + bias))
            yield pd.Series(scores, dtype=float)

    scored = F.pandas_udf(score, "double", PandasUDFType.SCALAR_ITER)
    return lambda text: scored(text.cast("binary"))


def held_out(doc_id: str = "doc_id"):
    """Documents never trained on: a quarter, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every text with a model fitted on the labelled documents that are not held out.

    Without any such document all scores are 0.  Repeated rows are scored one by one.
    """
    score = toxicity_score(docs.sparkSession, train(docs, labels.where(~held_out())))
    scored = docs.select("doc_id", score(F.col("text")).alias("score"))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= REJECTED_FROM).cast("int").alias("predicted"))
