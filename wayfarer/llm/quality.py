"""Quality classifier: logistic regression on hashed word n-grams, trained with FTRL.

Features are single words, pairs of neighbouring words (one shared feature
for a word that repeats itself) and runs of punctuation, each hashed to one of ``BUCKETS`` weights.  Follow-the-regularised-leader keeps
per-weight step sizes and leaves rare features at exactly zero.  At most
``TRAINING_ROWS`` labelled documents are used, dealt by hash to ``LEARNERS``
independent learners whose weights are averaged.  Scoring is one pass over the
whole texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.words import ALPHANUMERIC, SPACED, runs, slices, whole_runs

TRAINING_ROWS = 20_000
LEARNERS = 8
EPOCHS = 3
BITS = 18
BUCKETS = 1 << BITS
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.05, 0.01
_PUNCTUATION = SPACED & ~ALPHANUMERIC
# any word followed by itself is one and the same feature
_SAME_TWICE = np.uint64(0x5DEECE66D5DEECE6)


def features(texts: pa.Array) -> Iterator[tuple[int, list[tuple[np.ndarray, np.ndarray]]]]:
    """Per slice of texts: its first row, and weight numbers with the bounds of each text."""
    number = lambda hashes: (hashes >> np.uint64(64 - BITS)).astype(np.int64)
    for words, marks in zip(slices(texts, SPACED), slices(texts, _PUNCTUATION)):
        single = words.hashes(1)
        pairs = runs(single, 2)
        pairs[single[1:][:len(pairs)] == single[:-1][:len(pairs)]] = _SAME_TWICE
        inside = whole_runs(words, 2)
        before = np.r_[0, np.cumsum(inside)] if len(inside) else np.zeros(1, int)
        yield words.row, [
            (number(single), words.first),
            (number(pairs[inside]), before[np.minimum(words.first, len(inside))]),
            (number(marks.hashes(2)), marks.first)]


class Ftrl:
    """Follow-the-regularised-leader for one stream of examples; weight 0 is the bias."""

    def __init__(self):
        self.z, self.n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(self, at=slice(None)) -> np.ndarray:
        z = self.z[at]
        kept = np.sign(z) * np.maximum(np.abs(z) - L1, 0)
        return -kept / ((BETA + np.sqrt(self.n[at])) / ALPHA + L2)

    def learn(self, at: np.ndarray, value: np.ndarray, label: float) -> None:
        weight = self.weights(at)
        slope = (1 / (1 + np.exp(-np.clip(weight @ value, -35, 35))) - label) * value
        grown = self.n[at] + slope ** 2
        self.z[at] += slope - (np.sqrt(grown) - np.sqrt(self.n[at])) / ALPHA * weight
        self.n[at] = grown


def _train(rows: pd.DataFrame) -> pd.DataFrame:
    """Weights learned from the texts and labels of one learner."""
    rows = rows.sort_values(["order", "text"])
    examples = []
    for _, parts in features(pa.array(rows["text"], pa.string())):
        for i in range(len(parts[0][1]) - 1):
            found = np.concatenate([at[b[i]:b[i + 1]] for at, b in parts])
            at, count = np.unique(found, return_counts=True)
            examples.append((np.r_[0, at + 1], np.r_[1, count / np.sqrt(max(1, len(found)))]))
    model = Ftrl()
    for _ in range(EPOCHS):
        for (at, value), label in zip(examples, rows["label"]):
            model.learn(at, value, label)
    weights = model.weights()
    at = np.flatnonzero(weights)
    return pd.DataFrame({"at": at, "weight": weights[at]})


def learn_quality(docs: DataFrame, labels: DataFrame, label: str = "quality",
                  doc_id: str = "doc_id", text: str = "text") -> np.ndarray:
    """Weights (bias first) from the labelled documents with the smallest id hashes.

    Null labels are passed over and a null text counts as empty.  Repeated ids
    are used once.  Without labelled documents all weights are 0 and every
    score is 0.5.
    """
    order = F.xxhash64(F.col(doc_id).cast("string"))
    chosen = (labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull())
              .groupBy(F.col(doc_id).alias("id")).agg(F.max(label).cast("double").alias("label"))
              .withColumn("order", F.xxhash64(F.col("id").cast("string")))
              .orderBy("order", "id").limit(TRAINING_ROWS))
    texts = docs.select(order.alias("order"), F.col(doc_id).alias("id"),
                        F.coalesce(F.col(text), F.lit("")).alias("text"))
    examples = (texts.join(F.broadcast(chosen.drop("order")), "id")
                .groupBy("id", "order").agg(F.min("text").alias("text"),
                                            F.min("label").alias("label")))
    learned = (examples.withColumn("learner", F.pmod("order", F.lit(LEARNERS)))
               .groupBy("learner").applyInPandas(_train, "at long, weight double")
               .groupBy("at").agg((F.sum("weight") / LEARNERS).alias("weight")).toPandas())
    weights = np.zeros(BUCKETS + 1)
    weights[learned["at"].to_numpy(int)] = learned["weight"]
    return weights


def score_texts(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Probability of label 1 for every text."""
    out = np.zeros(len(texts))
    for row, parts in features(texts):
        total, size = 0.0, 0
        for at, bounds in parts:
            total = total + np.diff(np.r_[0.0, np.cumsum(weights[at + 1])][bounds])
            size = size + np.diff(bounds)
        out[row:row + len(size)] = total / np.sqrt(np.maximum(1, size))
    return 1 / (1 + np.exp(-np.clip(out + weights[0], -35, 35)))


def score_quality(docs: DataFrame, weights: np.ndarray, text: str = "text",
                  into: str = "quality_score") -> DataFrame:
    """Add ``into``, the probability (0 to 1) that a text has quality label 1.

    Null and empty texts get the score of the bias alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(score_texts(column, shared.value))

    return docs.withColumn(into, score(F.col(text)))
