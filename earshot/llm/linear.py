"""Hashed n-gram features and ordered regression, shared by the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Parts in which a label's documents are ordered before the first ones are picked.
_SHARES = 200


def gram_buckets(body: np.ndarray, offsets: np.ndarray, size: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """``(last byte, bucket)`` of every run of ``size`` bytes that lies in one text; at most 8 bytes."""
    wide = body.astype(np.uint64)
    grams = wide.copy()
    for k in range(1, size):
        grams[k:] |= wide[:-k] << np.uint64(8 * k)
    whole = np.ones(len(body), bool)
    for k in range(size - 1):
        at = offsets[:-1] + k
        whole[at[at < offsets[1:]]] = False
    last = np.flatnonzero(whole)
    mixed = (grams[last] + np.uint64(size << 56)) * np.uint64(0x9E3779B97F4A7C15)
    return last, (mixed >> np.uint64(64 - bits)).astype(np.int64)


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, each: int) -> DataFrame:
    """``doc_id, label, text`` for at most ``each`` documents of every label value.

    They are picked by a hash of their id.  Rows without a label are ignored;
    of several labels the highest counts, and of several texts the first in
    alphabetical order.
    """
    rated = labels.select("doc_id", F.col(label).alias("label")).where("doc_id is not null and label is not null")
    rated = rated.groupBy("doc_id").agg(F.max("label").alias("label"))
    rated = rated.withColumn("_share", F.pmod(F.xxhash64("doc_id"), F.lit(_SHARES)))
    for keys in (["label", "_share"], ["label"]):  # first in shares, so that no task orders all ids of a label
        nth = F.row_number().over(Window.partitionBy(*keys).orderBy(F.hash("doc_id"), "doc_id"))
        rated = rated.withColumn("_nth", nth).where(F.col("_nth") <= each)
    chosen = F.broadcast(rated.select("doc_id", "label"))  # at most ``each`` ids for every label value
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(chosen, "doc_id")
    return texts.groupBy("doc_id", "label").agg(F.coalesce(F.min("text"), F.lit("")).alias("text"))


def fold(divisor: int, key: str = "doc_id") -> Column:
    """The fold of a row: its id's checksum modulo ``divisor``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class SparseRows:
    """A matrix of ``rows`` by ``len(values)`` that holds its column's value at every given place, and 0 elsewhere."""

    __array_ufunc__ = None  # lets ``array @ matrix`` reach the method below

    def __init__(self, row: np.ndarray, column: np.ndarray, values: np.ndarray, rows: int) -> None:
        self.row, self.column, self.values = row, column, values
        self.shape, self.dtype = (rows, len(values)), values.dtype

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, (weights * self.values)[self.column], minlength=self.shape[0])

    def __rmatmul__(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, weights[self.row], minlength=self.shape[1]) * self.values


class OrderedModel:
    """Weights of the features, and the thresholds between consecutive grades."""

    def __init__(self, weights: np.ndarray, thresholds: np.ndarray) -> None:
        self.weights, self.thresholds = weights, thresholds

    def above(self, scores: np.ndarray) -> np.ndarray:
        """By row and threshold: the probability of a grade above the threshold."""
        return _sigmoid(scores[:, None] - self.thresholds[None, :])


def fit_ordered(features: np.ndarray, grades: np.ndarray, levels: int, penalty: float, steps: int = 300, rate: float = 0.05) -> OrderedModel:
    """Cumulative-link regression: the log-odds of a grade above ``k`` are ``features @ weights - thresholds[k]``.

    ``grades`` run from 0 to ``levels - 1``; with two levels this is logistic
    regression.  ``penalty`` weighs the squared weights.  Adam's steps shrink
    towards the end; thresholds stay in order because their gaps are
    exponentials.
    """
    n, width = features.shape
    counts = np.bincount(grades, minlength=levels) + 1.0
    share = np.cumsum(counts)[:-1] / counts.sum()
    start = np.log(share / (1 - share))
    x = np.concatenate((np.zeros(width), start[:1], np.log(np.diff(start))))
    mean, square = np.zeros_like(x), np.zeros_like(x)
    row = np.arange(n)
    for step in range(1, steps + 1):
        gaps = np.exp(x[width + 1 :])
        bounds = np.concatenate(([-np.inf], x[width] + np.concatenate(([0.0], np.cumsum(gaps))), [np.inf]))
        below = _sigmoid(bounds[None, :] - (features @ x[:width].astype(features.dtype))[:, None])
        low, high = below[row, grades], below[row, grades + 1]
        of_score = 1 - low - high  # minus the log-likelihood's slope
        slope = below * (1 - below) / np.maximum(high - low, 1e-12)[:, None]
        of_bound = np.zeros(levels + 1)
        np.add.at(of_bound, grades, slope[row, grades])
        np.add.at(of_bound, grades + 1, -slope[row, grades + 1])
        tails = np.cumsum(of_bound[1:-1][::-1])[::-1]  # a gap moves all thresholds after it
        gradient = np.concatenate(
            ((of_score.astype(features.dtype) @ features) / n + penalty * x[:width], tails[:1] / n, tails[1:] * gaps / n)
        )
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient**2 - square)
        x -= rate * (1 - step / (steps + 1)) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return OrderedModel(x[:width], x[width] + np.concatenate(([0.0], np.cumsum(np.exp(x[width + 1 :])))))
