"""Score toxicity with a linear classifier over character n-grams.

A text's features are the runs of three, five and seven bytes that it
contains, in lower case, however often.  Each is scaled by its naive Bayes log-count ratio:
how much more usual it is in toxic than in other texts.  A logistic regression
over the scaled features then sets the weights.  N-grams whose frequency does
not differ significantly between the labels are left out, so a long clean text
gathers no noise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.linear import SparseRows, fit_ordered, gram_buckets, labelled_texts
from earshot.llm.textbuf import LOWER, steps, written

SIZES = (3, 5, 7)
BUCKET_BITS = 22

# Standard errors by which a feature's frequencies must differ: among four million n-grams, some 30 do so by chance.
SIGNIFICANT = 4.5

# Texts of each label that the model learns from.
TEXTS_EACH = 4000


def _present(body: np.ndarray, offsets: np.ndarray, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """``(row, bucket)`` of the n-grams that each text contains, each once; of the wanted buckets only."""
    body = LOWER[body]
    rows = len(offsets) - 1
    keys = []
    for size in SIZES:
        last, buckets = gram_buckets(body, offsets, size, BUCKET_BITS)
        if wanted is not None:
            chosen = wanted[buckets]
            last, buckets = last[chosen], buckets[chosen]
        row = np.searchsorted(offsets, last, side="right") - 1 if rows > 1 else np.zeros(len(last), np.int64)
        keys.append(row << BUCKET_BITS | buckets)
    both = np.unique(np.concatenate(keys))
    return both >> BUCKET_BITS, both & ((1 << BUCKET_BITS) - 1)


class ToxicityModel:
    """A weight for each n-gram bucket, and the log-odds of a text without any."""

    def __init__(self, buckets: np.ndarray, weights: np.ndarray, bias: float) -> None:
        self.weights = np.zeros(1 << BUCKET_BITS, np.float32)
        self.weights[buckets] = weights
        self.wanted, self.bias = self.weights != 0, bias

    def score(self, body: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        row, bucket = _present(body, offsets, self.wanted)
        odds = self.bias + np.bincount(row, self.weights[bucket], minlength=len(offsets) - 1)
        return 0.5 + 0.5 * np.tanh(0.5 * odds)


def learn_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic", texts_each: int = TEXTS_EACH) -> ToxicityModel:
    """A model of ``labels`` (``doc_id`` and a ``label`` of 0 or 1) over ``documents``.

    It learns from at most ``texts_each`` whole texts of each label.  Without
    a toxic or without a clean text no n-gram gets a weight.
    """
    rated = labels.where(F.col(label).isin(0, 1)).withColumn(label, F.col(label).cast("int"))
    sample = written(labelled_texts(documents, rated, label, texts_each), "toxicity-sample").select("label", "text")
    size = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = size.get(1, 0), size.get(0, 0)
    nothing = ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log((toxic + 1) / (clean + 1))))
    if not toxic or not clean:
        return nothing

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, body, offsets in steps(batch.column(1), 1 << 20):
                label = batch.column(0).slice(row, len(offsets) - 1).to_numpy()
                row, bucket = _present(body, offsets)
                seen, at = np.unique(bucket, return_inverse=True)
                hits = np.bincount(at, label[row])
                arrays = [seen, hits.astype(np.int64), np.bincount(at) - hits.astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in arrays], ["bucket", "toxic", "clean"])

    counts = sample.mapInArrow(count, "bucket long, toxic long, clean long").groupBy("bucket")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    p1, p0, p = F.col("toxic") / toxic, F.col("clean") / clean, (F.col("toxic") + F.col("clean") + 1) / (toxic + clean + 2)
    error = F.sqrt(p * (1 - p) * (1 / toxic + 1 / clean))
    kept = counts.where(F.abs(p1 - p0) / error >= SIGNIFICANT).toArrow()
    if not kept.num_rows:
        return nothing
    buckets = kept.column("bucket").to_numpy()
    ratio = np.log((kept.column("toxic").to_numpy() + 1) / (toxic + 2)) - np.log((kept.column("clean").to_numpy() + 1) / (clean + 2))
    wanted = np.zeros(1 << BUCKET_BITS, bool)
    wanted[buckets] = True
    order = np.argsort(buckets)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, body, offsets in steps(batch.column(1), 1 << 20):
                row, bucket = _present(body, offsets, wanted)
                feature = order[np.searchsorted(buckets, bucket, sorter=order)].astype(np.int32)
                bounds = np.searchsorted(row, np.arange(len(offsets))).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(feature))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(offsets) - 1), lists], ["label", "features"])

    rows = sample.mapInArrow(describe, "label int, features array<int>").toArrow().combine_chunks()
    lists = rows.column("features").combine_chunks()
    at = np.repeat(np.arange(rows.num_rows), lists.value_lengths().to_numpy(zero_copy_only=False))
    features = SparseRows(at, lists.flatten().to_numpy(), ratio, rows.num_rows)
    fitted = fit_ordered(features, rows.column("label").to_numpy(), 2, penalty=1e-4)
    return ToxicityModel(buckets, fitted.weights * ratio, -float(fitted.thresholds[0]))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score``: how likely each whole text is toxic, from 0 to 1.

    A null or empty text gets the score of a text without any telling n-gram.
    Repeated documents each get their row.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [sent.value.score(body, offsets) for _, body, offsets in steps(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([*scores, np.zeros(0)]))], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(score, f"doc_id {kind}, score double")
