"""Toxicity scores: logistic regression over hashed word n-grams, trained by FTRL-proximal.

Features are words, pairs of neighbouring words and pairs with one word between
them, hashed to a fixed number of weights. FTRL-proximal gives every weight its
own learning rate and, by its L1 penalty, leaves most at exactly zero, so the
model that goes to every task is small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketminer.llm.text_arrays import LETTERS, Texts, mix, run_hashes, text_slices, words
from basketminer.llm.text_rows import fold, map_batches, map_texts
from basketminer.sources.tables import read_table

# Labelled documents that a model is fitted on, at most; they are drawn by the hash of their id.
TRAINING_DOCUMENTS = 12_000
REJECT_FROM = 0.3
HASH_BITS = 20
# A feature counts at most so often in a text, in fitting and in scoring: repeated words must not outweigh all others.
MOST_COUNTED = 3


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights by feature number, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: Texts) -> np.ndarray:
        dense = np.zeros(1 << HASH_BITS)
        dense[self.features] = self.weights
        numbers, counts, bounds = counted_features(texts)
        owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
        sums = np.bincount(owner, dense[numbers] * counts, len(texts))
        return 1 / (1 + np.exp(-np.clip(sums + self.bias, -35, 35)))


def text_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of the texts' words, word pairs and skip pairs, and the text of each."""
    found = words(texts, LETTERS)
    text = found.texts()
    hashes, owners = [found.hash], [text]
    for gap in (1, 2):
        near = np.flatnonzero(text[gap:] == text[:-gap]) if len(text) > gap else np.zeros(0, np.int64)
        pair = run_hashes(np.stack([found.hash[near], found.hash[near + gap]], 1).ravel(), 2 * np.arange(len(near)), 2)
        hashes.append(mix(pair + np.uint64(gap)))
        owners.append(text[near])
    return (np.concatenate(hashes) >> np.uint64(64 - HASH_BITS)).astype(np.int64), np.concatenate(owners)


def counted_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct feature numbers, their counts up to MOST_COUNTED, and the texts' bounds in both."""
    numbers, owner = text_features(texts)
    found, counts = np.unique(owner << HASH_BITS | numbers, return_counts=True)
    bounds = np.searchsorted(found >> HASH_BITS, np.arange(len(texts) + 1))
    # Five bytes a feature, as a whole training sample is held at once.
    return (found & (1 << HASH_BITS) - 1).astype(np.int32), np.minimum(counts, MOST_COUNTED).astype(np.uint8), bounds


def fit_ftrl(documents: list[tuple[np.ndarray, np.ndarray, int]], passes: int = 6, alpha: float = 2.0, beta: float = 1.0,
             l1: float = 5.0, l2: float = 0.0) -> ToxicityModel:
    """Fits the weights on documents (distinct feature numbers, their counts, label), one after another."""
    size = 1 << HASH_BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    penalty = np.full(size + 1, l1)
    penalty[size] = 0  # the bias

    def weights(at: np.ndarray | slice) -> np.ndarray:
        free = np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty[at], 0)
        return -free / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(passes):
        for numbers, counts, label in documents:
            at, value = np.append(numbers, size), np.append(counts, 1).astype(float)
            w = weights(at)
            p = 1 / (1 + np.exp(-np.clip(w @ value, -35, 35)))
            g = (p - label) * value
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    w = weights(slice(None))
    kept = np.flatnonzero(w[:size])
    return ToxicityModel(kept, w[kept], float(w[size]))


def train_toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """A model of ``labels``, fitted in one task on at most ``most`` labelled documents.

    Rows without an id or label are ignored; of repeated ids the largest label
    counts. Without any labelled document every score is 0.5.
    """
    spark = docs.sparkSession
    drawn = (
        labels.dropna(subset=[id_col, label_col])
        .groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).cast("int").alias("_label"))
        .orderBy(F.xxhash64("_id"), "_id").limit(most)
    )
    sample = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(drawn), "_id")
    sample = sample.dropDuplicates(["_id"]).select("_id", "_text", "_label")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = []
        for batch in batches:
            for first, last, texts in text_slices(batch.column(1)):
                at, n, bounds = counted_features(texts)
                ids, labelled = (batch.column(k).slice(first, last - first).to_pylist() for k in (0, 2))
                documents += [(doc_id, at[a:b], n[a:b], label)
                              for doc_id, a, b, label in zip(ids, bounds[:-1], bounds[1:], labelled)]
        documents.sort(key=lambda d: d[0])
        np.random.default_rng(0).shuffle(documents)
        model = fit_ftrl([d[1:] for d in documents])
        yield pa.RecordBatch.from_arrays(
            [pa.array([*model.features, -1], pa.int64()), pa.array([*model.weights, model.bias], pa.float64())],
            ["feature", "weight"])

    table = map_batches(sample.coalesce(1), fit, "feature long, weight double").toArrow()
    feature, weight = table["feature"].to_numpy(), table["weight"].to_numpy()
    bias = weight[feature < 0]
    return ToxicityModel(feature[feature >= 0], weight[feature >= 0], float(bias[0]) if len(bias) else 0.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel, kept: list[str], text_col: str = "text") -> DataFrame:
    """The ``kept`` columns with each whole text's ``score``, 0 to 1; null and empty texts get the bias's score."""
    return map_texts(docs, lambda texts: [model.scores(texts)], "score double", kept, text_col)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, held_out, score, predicted for every document; fold 2 of 4 is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(fold("doc_id", 4) != 2)
    scored = score_toxicity(docs, train_toxicity(docs, labels), ["doc_id"])
    return scored.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= REJECT_FROM).cast("int").alias("predicted"))
