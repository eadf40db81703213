"""Exact nearest vectors by inner product, with the threshold algorithm.

Each task keeps its vectors in blocks with one sorted list per dimension.  For
a query, the values at some depth of all lists bound the score of every vector
not yet met above that depth.  So a block is read only as deep as that bound
can still reach the query's k-th best score, and what was met is scored in
full.  Where the bound falls slowly the lists are read to their end, so the
result is exact on any data.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.llm.textbuf import written

K = 10

# Vectors with one set of sorted lists, queries sent to the tasks at a time, and scores held at a time.
BLOCK_ROWS = 1 << 14
BLOCK_QUERIES = 1 << 13
_SCORES = 1 << 22

_NONE = np.iinfo(np.int64).min


def whole_vectors(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id, vector``: components times ``scale``, rounded down to whole numbers.

    Vectors that are null or hold a null or non-finite component are left out.
    Inner products must stay below 2**49.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return embeddings.where(F.col("vec_id").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(x, lambda v: F.floor(v * scale)).alias("vector")
    )


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros, and longer ones are cut, as a query has nothing there."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(lengths)), lengths)
    column = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = np.zeros((len(lengths), width))
    own = column < width
    out[row[own], column[own]] = vectors.flatten().to_numpy()[own]
    return out


class _Best:
    """The best scores of each query so far; ties go to the smaller id."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int, least: np.ndarray | None = None) -> None:
        self.ids, self.queries, self.k = ids, queries, k
        self.least = np.full(len(ids), _NONE) if least is None else least  # the k-th best score is no lower
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max), np.full((len(ids), k), _NONE)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Look through a block of vectors."""
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        n = len(ids)
        lists = np.argsort(vectors, axis=0)
        sorted_values = np.take_along_axis(vectors, lists, 0)
        up, down = np.maximum(self.queries, 0), np.minimum(self.queries, 0)
        depth = np.full(len(self.ids), n)
        at = 1
        while at < n:  # what lies deeper than ``at`` in all lists can't reach more than this bound
            bound = up @ sorted_values[n - 1 - at] + down @ sorted_values[at]
            depth = np.where((bound < self.least) & (depth == n), at, depth)
            at *= 2
        all_rows = np.arange(n)
        for d in np.unique(depth):
            own = np.flatnonzero(depth == d)
            if d * vectors.shape[1] >= n:
                step = max(1, _SCORES // n)
                for i in range(0, len(own), step):
                    self._score(own[i : i + step], all_rows, ids, vectors)
            else:
                for q in own:
                    rising = self.queries[q] > 0
                    met = np.unique(np.concatenate((lists[n - d :, rising].ravel(), lists[:d, ~rising].ravel())))
                    self._score(np.array([q]), met, ids, vectors)

    def _score(self, q: np.ndarray, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        n = len(rows)
        scores = (self.queries[q] @ vectors[rows].T).astype(np.int64)
        ranked = scores * n + (n - 1 - np.arange(n))  # rows are in the order of their ids
        ranked[self.ids[q][:, None] == ids[rows][None, :]] = _NONE
        top = np.argpartition(ranked, n - self.k, axis=1)[:, n - self.k :] if n > self.k else np.tile(np.arange(n), (len(q), 1))
        real = np.take_along_axis(ranked, top, 1) != _NONE
        new_ids = np.where(real, ids[rows][top], np.iinfo(np.int64).max)
        new_scores = np.where(real, np.take_along_axis(scores, top, 1), _NONE)
        both = np.concatenate((self.found[0][q], new_ids), 1), np.concatenate((self.found[1][q], new_scores), 1)
        best = np.lexsort((both[0], -np.maximum(both[1], _NONE + 1)), axis=1)[:, : self.k]
        for found, x in zip(self.found, both):
            found[q] = np.take_along_axis(x, best, 1)
        self.least[q] = np.maximum(self.least[q], self.found[1][q, -1])


def top_k(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` highest inner products with other vectors.

    Both tables hold ``vec_id`` and whole-number ``vector``.  A query meets
    every vector but those of its own id; ties go to the smaller id.  Repeated
    rows count as often as they occur, repeated queries are answered once per
    row, and with fewer than ``k`` others all are returned.  Missing
    components of shorter vectors count as zero.
    """
    spark = vectors.sparkSession
    numbered = queries.select("vec_id", "vector", F.monotonically_increasing_id().alias("query"))
    numbered = written(numbered, "queries")
    blocks = max(1, -(-numbered.count() // BLOCK_QUERIES))
    some = vectors.select("vec_id", "vector").limit(BLOCK_QUERIES).toArrow()
    found = None
    for block in range(blocks):
        own = numbered.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).toArrow().combine_chunks()
        lists = _lists(own)
        width = max(1, int(max(lists.value_lengths().to_pylist(), default=1)))
        ids, points = own.column("vec_id").to_numpy(), _matrix(lists, width)
        least = _first_bounds(ids, points, some.column("vec_id").to_numpy(), _matrix(_lists(some), width), k)
        sent = spark.sparkContext.broadcast((own.column("query").to_numpy(), ids, points, least))

        def search(batches: Iterator[pa.RecordBatch], sent=sent, width=width) -> Iterator[pa.RecordBatch]:
            number, ids, points, least = sent.value
            best, held, rows = _Best(ids, points, k, least.copy()), [], 0
            for batch in chain(batches, [None]):
                if batch is not None and len(batch):
                    held.append((batch.column(0).to_numpy(), _matrix(batch.column(1), width)))
                    rows += len(batch)
                if rows and len(ids) and (batch is None or rows >= BLOCK_ROWS):
                    best.add(np.concatenate([x for x, _ in held]), np.concatenate([x for _, x in held]))
                    held, rows = [], 0
            near, scores = best.found
            q, nth = np.nonzero((scores != _NONE) & (scores >= least[:, None]))
            arrays = [number[q], ids[q], near[q, nth], scores[q, nth]]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in arrays], ["query", "query_id", "vec_id", "score"])

        part = vectors.select("vec_id", "vector").mapInArrow(search, "query long, query_id long, vec_id long, score long")
        found = part if found is None else found.unionByName(part)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _lists(table: pa.Table) -> pa.Array:
    return pa.chunked_array(table.column("vector").chunks, pa.list_(pa.int64())).combine_chunks()


def _first_bounds(ids: np.ndarray, points: np.ndarray, some_ids: np.ndarray, some: np.ndarray, k: int) -> np.ndarray:
    """What the k-th best score of each query is at least, from some of the vectors."""
    best = _Best(ids, points, k)
    for i in range(0, len(some_ids) if len(ids) else 0, BLOCK_ROWS):
        best.add(some_ids[i : i + BLOCK_ROWS], some[i : i + BLOCK_ROWS])
    return best.least
