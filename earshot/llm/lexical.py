"""Rank documents by the words that they share with a query.

The texts are read once, into a table of term counts that keeps only terms of
some query.  Its documents are dealt into shards, and a task searches one shard
for all queries.  Each term's posting list is cut into blocks of similar
documents, and the summary of a block holds the highest value of every
coordinate in it.  So the summary's score for a query is no lower than that of
any document in the block, and the block is read only if that score reaches the
query's k-th best so far.  No block is ever skipped on an estimate, so the
result is exact.

Terms are runs of ASCII digits, letters (A-Z read as a-z) and non-ASCII
characters.  They are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.llm.textbuf import LOWER, ranges, steps, written

K = 20

# Documents of a shard, queries that one task takes at a time, and documents of a block.
SHARD_DOCUMENTS = 1 << 13
BLOCK_QUERIES = 1 << 12
BLOCK_DOCUMENTS = 32

# Texts are counted only for terms whose first hash bits occur in a query.  One byte for each possible value is sent to the tasks.
_FILTER_BITS = 22

# Queries and coordinates of one step of the search.
_STEP_QUERIES = 64
_STEP_VALUES = 1 << 22

_TERM_BYTE = np.zeros(256, bool)
_TERM_BYTE[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _terms(body: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct terms of some texts, which of them each term is, and the number of terms in each text."""
    body = LOWER[body]
    inside = _TERM_BYTE[body]
    before = np.concatenate((np.zeros(1, bool), inside[:-1]))[: len(inside)]
    before[offsets[:-1][offsets[:-1] < len(body)]] = False
    first = inside & ~before
    counts = np.diff(np.concatenate((np.zeros(1, np.int64), np.cumsum(first)))[offsets])
    letters = body[inside]
    bounds = np.append(np.flatnonzero(first[inside]), len(letters))
    words = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
    words = words.dictionary_encode()
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in words.dictionary.to_pylist()], np.uint64)
    return hashes, words.indices.to_numpy(), counts


def term_counts(texts: DataFrame, wanted: np.ndarray | None = None) -> DataFrame:
    """``id, n, terms, tfs``: each text's number of terms, and how often each distinct one occurs.

    ``texts`` holds an id and a text.  Texts without a term are left out, as
    are terms that the filter ``wanted`` doesn't let through.
    """
    key, text = texts.columns
    kind = texts.schema[key].dataType.simpleString()
    sent = texts.sparkSession.sparkContext.broadcast(wanted) if wanted is not None else None

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, body, offsets in steps(batch.column(1)):
                hashes, codes, n = _terms(body, offsets)
                doc = np.repeat(np.arange(len(n)), n)
                if sent is not None:
                    kept = sent.value[(hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)][codes]
                    doc, codes = doc[kept], codes[kept]
                cells, tfs = np.unique(doc * max(1, len(hashes)) + codes, return_counts=True)
                doc, codes = np.divmod(cells, max(1, len(hashes)))
                bounds = pa.array(np.searchsorted(doc, np.arange(len(n) + 1)), pa.int32())
                found = pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(n)),
                        pa.array(n, pa.int64()),
                        pa.ListArray.from_arrays(bounds, pa.array(hashes.view(np.int64)[codes])),
                        pa.ListArray.from_arrays(bounds, pa.array(tfs, pa.int64())),
                    ],
                    names=["id", "n", "terms", "tfs"],
                )
                yield found.filter(pa.array(n > 0))

    columns = texts.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    return columns.mapInArrow(count, f"id {kind}, n long, terms array<long>, tfs array<long>")


def _filter(queries: DataFrame) -> np.ndarray:
    """Which first hash bits occur among the terms of the queries."""
    bits = queries.select(F.explode("terms").alias("term")).select(F.shiftrightunsigned("term", 64 - _FILTER_BITS).alias("bits"))
    wanted = np.zeros(1 << _FILTER_BITS, bool)
    wanted[bits.distinct().toArrow().column("bits").to_numpy()] = True
    return wanted


def _flat(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of lists, and the row of each."""
    lists = lists.combine_chunks()
    counts = lists.value_lengths().to_numpy(zero_copy_only=False)
    return lists.flatten().to_numpy(), np.repeat(np.arange(len(counts)), counts)


class _Shard:
    """The posting lists of some documents, and the best documents of each query so far."""

    def __init__(self, documents: pa.Table, queries: pa.Table, n_documents: int, n_terms: int, k: int) -> None:
        self.k = k
        terms, self.query = _flat(queries.column("terms"))
        self.weight, _ = _flat(queries.column("weights"))
        vocabulary, self.query_term = np.unique(terms, return_inverse=True)
        terms, doc = _flat(documents.column("terms"))
        tf, _ = _flat(documents.column("tfs"))
        long = 100 - 25 + 25 * documents.column("n").to_numpy() * n_documents // n_terms
        term = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
        known = vocabulary[term] == terms
        self.term, doc, tf = term[known], doc[known], tf[known]
        self.value = 1_000_000_000 * tf // (1000 * tf + 12 * long[doc])
        self.first = np.searchsorted(doc, np.arange(len(documents) + 1))
        order = np.argsort(self.term, kind="stable")
        self.posting = doc[order]
        self.list = np.searchsorted(self.term[order], np.arange(len(vocabulary) + 1))
        self.column = np.full(len(vocabulary), -1)
        self.least = np.ones(len(queries), np.int64)  # a score below this is of no use to the query
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)

    def search(self) -> None:
        """Go through the lists from the shortest on, until what is left can't lift a new document into a query's best."""
        highest = np.zeros(len(self.column), np.int64)
        np.maximum.at(highest, self.term, self.value)
        share = self.weight * highest[self.query_term]
        rest = np.bincount(self.query, share, len(self.least)).astype(np.int64)
        by_term = np.argsort(self.query_term, kind="stable")
        users = np.searchsorted(self.query_term[by_term], np.arange(len(self.column) + 1))
        sizes = np.diff(self.list)
        for t in np.argsort(sizes, kind="stable")[np.count_nonzero(sizes == 0) :]:
            uses = by_term[users[t] : users[t + 1]]
            own = self.query[uses]
            open_ = own[rest[own] >= self.least[own]]
            rest[own] -= share[uses]
            for i in range(0, len(open_), _STEP_QUERIES):
                self._read_list(self.posting[self.list[t] : self.list[t + 1]], open_[i : i + _STEP_QUERIES])

    def _read_list(self, docs: np.ndarray, own: np.ndarray) -> None:
        uses = np.flatnonzero(np.isin(self.query, own))
        terms = np.unique(self.query_term[uses])
        self.column[terms] = np.arange(len(terms))
        weights = np.zeros((len(terms), len(own)))
        place = np.argsort(own)
        weights[self.column[self.query_term[uses]], place[np.searchsorted(own[place], self.query[uses])]] = self.weight[uses]
        step = max(BLOCK_DOCUMENTS, _STEP_VALUES // len(terms))
        for i in range(0, len(docs), step):
            self._read_blocks(docs[i : i + step], own, weights)
        self.column[terms] = -1

    def _read_blocks(self, docs: np.ndarray, own: np.ndarray, weights: np.ndarray) -> None:
        counts = self.first[docs + 1] - self.first[docs]
        cells = ranges(self.first[docs], counts)
        column, row = self.column[self.term[cells]], np.repeat(np.arange(len(docs)), counts)
        used = column >= 0
        values = np.zeros((len(docs), len(weights)))
        values[row[used], column[used]] = self.value[cells[used]]

        # Every document goes to the most similar of some documents of the list.
        heads = values[::BLOCK_DOCUMENTS]
        block = np.argmax(values @ (heads / np.linalg.norm(heads, axis=1, keepdims=True)).T, axis=1)
        order = np.argsort(block, kind="stable")
        starts = np.flatnonzero(np.diff(block[order], prepend=-1))
        summaries = np.maximum.reduceat(values[order], starts)

        reached = summaries @ weights >= self.least[own]
        read = order[np.repeat(reached.any(axis=1), np.diff(np.append(starts, len(order))))]
        if len(read):
            self._score(docs[read], values[read] @ weights, own)

    def _score(self, docs: np.ndarray, scores: np.ndarray, own: np.ndarray) -> None:
        for j in np.flatnonzero(scores.max(axis=0) >= self.least[own]):
            q = own[j]
            good = np.flatnonzero(scores[:, j] >= self.least[q])
            known, score = self.best[q]
            found, at = np.unique(np.concatenate((known, docs[good])), return_index=True)
            score = np.concatenate((score, scores[good, j].astype(np.int64)))[at]
            top = np.lexsort((found, -score))[: self.k]
            self.best[q] = found[top], score[top]
            if len(top) == self.k:
                self.least[q] = score[top[-1]]


def ranked_search(documents: DataFrame, items: DataFrame, k: int = K) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents of every item, fewer where fewer score above 0.

    With N documents that hold a term, L terms in all, n terms in a document,
    df documents holding a term and tf occurrences of it in the document, the
    document's length counts as ``m = 75 + 25*n*N div L`` and its score sums
    ``floor(1000*ln((2*N+2)/(2*df+1))) * (10**9*tf div (1000*tf+12*m))`` over
    the item's terms, repeats included.

    Equal scores are ranked by ``doc_id``, rows without one last.  Texts that
    are null or hold no term take no part.  Repeated rows of ``documents`` are
    documents of their own, and each row of ``items`` is answered by itself.
    """
    spark = documents.sparkSession
    numbered = written(items.select("item_id", "text", F.monotonically_increasing_id().alias("query")), "search-items")
    queries = written(term_counts(numbered.select("query", "text")), "search-terms")
    index = written(term_counts(documents.select("doc_id", "text"), _filter(queries)), "term-counts")
    n_documents, n_terms = index.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()

    held = index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    rarity = F.floor(1000.0 * F.log((2 * F.lit(n_documents) + 2) / (2 * F.col("df") + 1)))
    uses = queries.select(F.col("id").alias("query"), F.explode(F.arrays_zip("terms", "tfs")).alias("use"))
    weighted = uses.select("query", F.col("use.terms").alias("term"), F.col("use.tfs").alias("uses")).join(held, "term")
    use = F.struct("term", (rarity * F.col("uses")).alias("weight"))
    queries = weighted.groupBy("query").agg(F.collect_list(use).alias("use")).select(
        "query", F.col("use.term").alias("terms"), F.col("use.weight").alias("weights")
    )
    queries = written(queries, "search-weights")

    shards = n_documents // SHARD_DOCUMENTS + 1
    blocks = queries.count() // BLOCK_QUERIES + 1
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    own_shard = F.pmod(F.xxhash64("id", "n", "terms"), F.lit(shards)).cast("int").alias("shard")
    own_block = F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int").alias("block")
    by_shard = index.select(F.col("id").alias("doc_id"), "n", "terms", "tfs", own_shard, every(blocks, "block"))
    for_shard = queries.select("query", "terms", "weights", own_block, every(shards, "shard"))

    def search(own: pa.Table, asked: pa.Table) -> pa.Table:
        own = own.take(pc.sort_indices(own, sort_keys=[("doc_id", "ascending")]))
        best: list[tuple[np.ndarray, np.ndarray]] = []
        if len(own) and len(asked):
            shard = _Shard(own, asked, n_documents, n_terms, k)
            shard.search()
            best = shard.best
        found = np.concatenate([np.zeros(0, np.int64), *(docs for docs, _ in best)])
        scores = np.concatenate([np.zeros(0, np.int64), *(score for _, score in best)])
        query = np.repeat(np.arange(len(best)), [len(docs) for docs, _ in best])
        return pa.table(
            {"query": asked.column("query").take(pa.array(query)), "doc_id": own.column("doc_id").take(pa.array(found)), "score": scores}
        )

    kind = documents.schema["doc_id"].dataType.simpleString()
    found = by_shard.groupBy("shard", "block").cogroup(for_shard.groupBy("shard", "block")).applyInArrow(
        search, f"query long, doc_id {kind}, score long"
    )
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    best = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.join(numbered.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")
