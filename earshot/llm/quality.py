"""Grade the quality of texts by cumulative-link regression.

Ratings come in ordered grades.  All grades share one weight for each hashed
three-byte run of the text; ordered thresholds on the weighted sum part the
grades.  The model gives the expected grade, for ranking, and the probability
of reaching a grade, for selection.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.linear import OrderedModel, fit_ordered, gram_buckets, labelled_texts
from earshot.llm.textbuf import row_sums, steps, written

SIZE = 3
BUCKET_BITS = 12

# Texts of each grade that the model learns from.
TEXTS_EACH = 2000

# Shares of a text are small numbers; this brings them near 1, where the fit's steps suit them.
_SCALE = 100.0


class QualityModel:
    """The grades in order, and the regression that tells them apart."""

    def __init__(self, grades: list[int], fitted: OrderedModel) -> None:
        self.grades, self.fitted = grades, fitted
        self.weights = (fitted.weights * _SCALE).astype(np.float32)

    def above(self, body: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """By text and grade, the lowest left out: the probability of that grade or a higher one."""
        last, buckets = gram_buckets(body, offsets, SIZE, BUCKET_BITS)
        bounds = np.searchsorted(last, offsets)
        total = row_sums(self.weights[buckets], bounds)
        return self.fitted.above(total / np.maximum(np.diff(bounds), 1))


def learn_quality(documents: DataFrame, ratings: DataFrame, rating: str = "quality", texts_each: int = TEXTS_EACH) -> QualityModel:
    """A model of the whole-number grades in ``ratings`` (``doc_id`` and a ``rating``).

    It learns from at most ``texts_each`` whole texts of each grade.  Grades
    may have gaps.  With a single grade or none there is nothing to tell apart.
    """
    ratings = ratings.withColumn(rating, F.col(rating).cast("int"))
    sample = written(labelled_texts(documents, ratings, rating, texts_each), "quality-sample").select("label", "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, body, offsets in steps(batch.column(1)):
                rows = len(offsets) - 1
                last, buckets = gram_buckets(body, offsets, SIZE, BUCKET_BITS)
                row = np.searchsorted(offsets, last, side="right") - 1
                counts = np.bincount(row << BUCKET_BITS | buckets, minlength=rows << BUCKET_BITS).reshape(rows, -1)
                shares = (counts * (_SCALE / np.maximum(counts.sum(1, keepdims=True), 1))).astype(np.float32)
                data = pa.array([x.tobytes() for x in shares], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, rows), data], ["label", "features"])

    rows = sample.mapInArrow(describe, "label int, features binary").toArrow()
    labels = rows.column("label").to_numpy()
    grades = np.unique(labels)
    if len(grades) < 2:
        return QualityModel(grades.tolist(), OrderedModel(np.zeros(1 << BUCKET_BITS), np.zeros(0)))
    features = np.frombuffer(b"".join(rows.column("features").to_pylist()), np.float32).reshape(len(labels), -1)
    fitted = fit_ordered(features, np.searchsorted(grades, labels), len(grades), penalty=1e-5)
    return QualityModel(grades.tolist(), fitted)


def grade_quality(documents: DataFrame, model: QualityModel, wanted: int | None = None) -> DataFrame:
    """``doc_id, expected_grade, p_wanted``: each whole text's mean grade and its chance of ``wanted`` or better.

    ``wanted`` is the highest known grade by default.  A null text or one of
    fewer than three bytes is judged by the thresholds alone.  A model of one
    grade expects that grade, and one without any gives nulls.  Repeated
    documents each get their row.
    """
    grades = np.array(model.grades, float)
    wanted = model.grades[-1] if wanted is None and model.grades else wanted
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(grades):
                nothing = pa.nulls(len(batch), pa.float64())
                yield pa.RecordBatch.from_arrays([batch.column(0), nothing, nothing], ["doc_id", "expected_grade", "p_wanted"])
                continue
            above = [sent.value.above(body, offsets) for _, body, offsets in steps(batch.column(1))]
            above = np.concatenate([*above, np.zeros((0, len(grades) - 1))])
            reached = np.concatenate((np.ones((len(above), 1)), above, np.zeros((len(above), 1))), 1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(grades[0] + above @ np.diff(grades)),
                    pa.array(reached[:, np.searchsorted(grades, wanted)]),
                ],
                ["doc_id", "expected_grade", "p_wanted"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(grade, f"doc_id {kind}, expected_grade double, p_wanted double")
