"""A quality classifier: logistic regression on hashed word n-grams.

Features are the words and marks of a text and their pairs, hashed to `DIMENSIONS` places and divided
by their number, so that long and short texts compare. All pairs of a word with itself are one
feature, as stuttering is alike for every word. The weights are trained with
follow-the-regularised-leader updates (FTRL-Proximal), which leave rare features at zero. A text's
score is the sparse dot product of its features with the weights, as a probability.

The model is fitted on about `SAMPLE_DOCUMENTS` labelled documents, chosen by a hash of their id; every
text is then scored whole. Defined results: null and empty texts have no features and get the score
of the bias alone; without any label every score is 0.5. Labels that are null are left out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from svodka.llm.words import WORDS_AND_MARKS, hash_words, mix

BITS = 18
DIMENSIONS = 1 << BITS
SAMPLE_DOCUMENTS = 4000
EPOCHS = 4
GOOD_SCORE = 0.3

SCALE = 20.0
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.05, 0.01


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed places of all words and pairs of words, and where each text's begin."""
    words, bounds = hash_words(texts, lower=False, kinds=WORDS_AND_MARKS)
    pairs = mix(np.where(words[:-1] == words[1:], np.uint64(1), words[:-1] * np.uint64(3) + words[1:]))
    text_of = np.repeat(np.arange(len(texts)), np.diff(bounds))
    inside = text_of[:-1] == text_of[1:]
    places = np.concatenate([words, pairs[inside]]) >> np.uint64(64 - BITS)
    order = np.argsort(np.concatenate([text_of, text_of[:-1][inside]]), kind="stable")
    counts = np.diff(bounds)
    return places[order].astype(np.int32), np.concatenate([[0], np.cumsum(counts + np.maximum(counts - 1, 0))])


def _probability(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def train(examples: list[tuple[np.ndarray, int]], epochs: int = EPOCHS) -> np.ndarray:
    """Weights, the bias last, from (hashed places, label 0 or 1), taken in the given order."""
    z, n = np.zeros(DIMENSIONS + 1), np.zeros(DIMENSIONS + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    prepared = []
    for places, label in examples:
        at, counts = np.unique(places, return_counts=True)
        prepared.append((np.append(at, DIMENSIONS), np.append(SCALE * counts / max(len(places), 1), 1.0), label))
    for _ in range(epochs):
        for at, values, label in prepared:
            now = weights(at)
            gradient = (_probability(now @ values) - label) * values
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / ALPHA * now
            n[at] += gradient**2
    return weights(slice(None))


def score_texts(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    places, bounds = features(texts)
    sums = np.concatenate([[0.0], np.cumsum(weights[places], dtype=np.float64)])
    return _probability(SCALE * (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(np.diff(bounds), 1) + weights[-1])


@F.arrow_udf(T.BinaryType())
def _places(texts: pa.Array) -> pa.Array:
    places, bounds = features(texts)
    return pa.array((places[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)), pa.binary())


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
        label_column: str = "quality") -> np.ndarray:
    """Weights learned from the documents that have a 0 or 1 in `labels`."""
    labels = labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("label")).where("id is not null and label in (0, 1)")
    draw = F.shiftrightunsigned(F.xxhash64("id"), 11) / float(2**53)
    chosen = labels.where(draw < SAMPLE_DOCUMENTS / max(labels.count(), 1))
    sample = (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "id")
              .select(F.xxhash64("id").alias("place"), "label", _places("text").alias("places")).collect())
    return train([(np.frombuffer(r["places"], np.int32), r["label"]) for r in sorted(sample)])


def score(text: Column | str, weights: np.ndarray) -> Column:
    """The probability that a text is of good quality."""
    weights = weights.astype(np.float32)

    @F.arrow_udf(T.DoubleType())
    def score_column(texts: pa.Array) -> pa.Array:
        return pa.array(score_texts(texts, weights), pa.float64())

    return score_column(text)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document; a fifth of them, by id, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = spark.read.parquet(f"{root}/documents.parquet")
    weights = fit(docs, spark.read.parquet(f"{root}/labels.parquet").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), score("text", weights).alias("score")) \
        .withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))
