"""Find and remove benchmark passages in training documents.

The windows of ``WINDOW`` consecutive words of every benchmark item form a
hash set that is sent to all tasks.  A task hashes every word window of its
documents, looks the hashes up, and compares the words themselves where a hash
is found, so a hit is never a mere hash collision.  Documents are only read,
never shuffled.

Words are runs of ASCII digits, letters (A-Z read as a-z) and non-ASCII
characters.  An item of fewer than ``WINDOW`` words, but not none, is one
window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earshot.llm.textbuf import LOWER, STEP_BYTES, flat, free_name, row_sums, steps, written

WINDOW = 10

# Windows sent to the tasks at a time; a larger benchmark takes several passes over the documents.
BLOCK_WINDOWS = 250_000

_WORD_BYTE = np.zeros(256, bool)
_WORD_BYTE[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

# Odd multipliers, so that every power has an inverse modulo 2**64.
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F

_HITS = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("n_hit", T.LongType()),
        T.StructField("items", T.ArrayType(T.StringType())),
        T.StructField("spans", T.ArrayType(T.LongType())),
    ]
)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP = _powers(_BYTE_BASE, STEP_BYTES)
_DOWN = _powers(pow(_BYTE_BASE, -1, 1 << 64), STEP_BYTES)


def _words(body: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word; ``body`` is lower-cased already."""
    inside = _WORD_BYTE[body]
    before = np.concatenate((np.zeros(1, bool), inside[:-1]))
    before[offsets[:-1][offsets[:-1] < len(body)]] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.concatenate((inside[1:], np.zeros(1, bool)))[: len(body)]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):  # long texts are hashed piece by piece
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + len(_UP), side="right")))
        a, b = int(starts[first]), int(ends[last - 1])
        if b - a > len(_UP):  # a single word longer than the table of powers
            hashes[first] = xxhash.xxh64_intdigest(body[a:b].tobytes())
        else:
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((body[a:b] + np.uint64(1)) * _UP[: b - a])))
            s, e = starts[first:last] - a, ends[first:last] - a
            hashes[first:last] = (sums[e] - sums[s]) * _DOWN[s]
        first = last
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return starts, ends, hashes ^ (hashes >> np.uint64(29))


def _window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    n = max(0, len(hashes) - size + 1)
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = out * np.uint64(_WORD_BASE) + hashes[k : k + n]
    return out


def _window_text(body: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    return b" ".join(body[a:b].tobytes() for a, b in zip(starts, ends))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``hash, size, text, items``: every distinct word window with the ids of its items, as strings.

    A null text has no words.  Items of the same id count as one; an item
    without an id marks words as hits but adds no id to ``items``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            body, offsets = flat(batch.column(1))
            body = LOWER[body]
            starts, ends, hashes = _words(body, offsets)
            bounds = np.searchsorted(starts, offsets)
            rows: dict[str, list] = {"hash": [], "size": [], "text": [], "item": []}
            for row, item in enumerate(batch.column(0).to_pylist()):
                a, b = int(bounds[row]), int(bounds[row + 1])
                size = min(window, b - a)
                for i, h in enumerate(_window_hashes(hashes[a:b], size) if size else []):
                    rows["hash"].append(int(h.astype(np.int64)))
                    rows["size"].append(size)
                    rows["text"].append(_window_text(body, starts[a + i : a + i + size], ends[a + i : a + i + size]))
                    rows["item"].append(item)
            yield pa.RecordBatch.from_pydict(
                rows, pa.schema({"hash": pa.int64(), "size": pa.int32(), "text": pa.binary(), "item": pa.string()})
            )

    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string").alias("text"))
    windows = items.mapInArrow(cut, "hash long, size int, text binary, item string")
    return windows.groupBy("hash", "size", "text").agg(F.sort_array(F.collect_set("item")).alias("items"))


class _WindowSet:
    """A block of benchmark windows that tasks look hashes up in."""

    def __init__(self, table: pa.Table) -> None:
        table = table.combine_chunks()
        hashes = table.column("hash").to_numpy().astype(np.uint64)
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.sizes = sorted(set(table.column("size").to_pylist()))
        self.rows = table.take(pa.array(order))

    def find(self, body: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray, row: np.ndarray) -> Iterator[tuple[int, int, list[str]]]:
        """``(first word, words, items)`` of every verified window."""
        if not hasattr(self, "filter"):  # most windows fall through this table of 22 hash bits
            self.filter = np.zeros(1 << 22, bool)
            self.filter[(self.hashes >> np.uint64(42)).astype(np.int64)] = True
        for size in self.sizes:
            found = _window_hashes(hashes, size)
            at = np.flatnonzero(self.filter[(found >> np.uint64(42)).astype(np.int64)])
            at = at[row[at] == row[at + size - 1]]
            low = np.searchsorted(self.hashes, found[at], side="left")
            high = np.searchsorted(self.hashes, found[at], side="right")
            hit = high > low
            for i, a, b in zip(at[hit].tolist(), low[hit].tolist(), high[hit].tolist()):
                text = _window_text(body, starts[i : i + size], ends[i : i + size])
                for k in range(a, b):
                    if self.rows.column("text")[k].as_py() == text:
                        yield i, size, self.rows.column("items")[k].as_py()


def _scan_step(
    body: np.ndarray, offsets: np.ndarray, windows: _WindowSet, spans: list[list[int]], items: list[set[str]]
) -> tuple[np.ndarray, np.ndarray]:
    """Words and hit words of each row; adds to the rows' spans (byte ranges) and items."""
    body = LOWER[body]
    starts, ends, hashes = _words(body, offsets)
    bounds = np.searchsorted(starts, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    hit = np.zeros(len(starts), bool)
    for first, size, names in windows.find(body, starts, ends, hashes, row):
        hit[first : first + size] = True
        items[row[first]].update(names)
    for r, old in enumerate(spans):  # found with earlier blocks of windows
        for a, b in zip(old[::2], old[1::2]):
            hit[np.searchsorted(starts, a + offsets[r]) : np.searchsorted(starts, b + offsets[r])] = True
    for r in np.unique(row[hit]):
        own = bounds[r] + np.flatnonzero(hit[bounds[r] : bounds[r + 1]])
        cut = np.flatnonzero(np.diff(own) > 1)
        opens, closes = own[np.append(0, cut + 1)], own[np.append(cut, len(own) - 1)]
        spans[r] = (np.stack((starts[opens], ends[closes]), 1).ravel() - offsets[r]).tolist()
    return np.diff(bounds), row_sums(hit, bounds)


def _scan(documents: DataFrame, benchmark: DataFrame, window: int) -> tuple[DataFrame, str]:
    """``documents`` with a struct of hits, and that column's name."""
    spark = documents.sparkSession
    name = free_name(documents, "hits")
    windows = written(benchmark_windows(benchmark, window), "benchmark-windows")
    blocks = max(1, -(-windows.count() // BLOCK_WINDOWS))
    found = documents.withColumn(name, F.lit(None).cast(_HITS))
    text_at, hits_at = documents.columns.index("text"), len(documents.columns)
    for block in range(blocks):
        part = windows.where(F.pmod("hash", F.lit(blocks)) == block).toArrow()
        sent = spark.sparkContext.broadcast(_WindowSet(part))

        def scan(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                old = [h or {} for h in batch.column(hits_at).to_pylist()]
                spans = [h.get("spans") or [] for h in old]
                items = [set(h.get("items") or ()) for h in old]
                words, hit = [], []
                for row, body, offsets in steps(batch.column(text_at)):
                    rows = slice(row, row + len(offsets) - 1)
                    own = spans[rows]
                    n, h = _scan_step(body, offsets, sent.value, own, items[rows])
                    spans[rows] = own
                    words.append(n)
                    hit.append(h)
                hits = pa.StructArray.from_arrays(
                    [
                        pa.array(np.concatenate([*words, np.zeros(0, np.int64)]), pa.int64()),
                        pa.array(np.concatenate([*hit, np.zeros(0, np.int64)]), pa.int64()),
                        pa.array([sorted(x) for x in items], pa.list_(pa.string())),
                        pa.array(spans, pa.list_(pa.int64())),
                    ],
                    names=_HITS.names,
                )
                yield pa.RecordBatch.from_arrays([*batch.columns[:hits_at], hits], names=batch.schema.names)

        found = found.mapInArrow(scan, found.schema)
    return found, name


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_hit, items, spans``: what each document shares with the benchmark.

    ``n_hit`` counts the words inside any occurrence of a benchmark window,
    ``items`` lists the ids (as strings, sorted) of the items with such a
    window, and ``spans`` holds the byte ranges of the hit words as start and
    end in turn.  A null or empty text has no words; an empty benchmark hits
    nothing; repeated documents each get their row.
    """
    found, name = _scan(documents.select("doc_id", F.col("text").cast("string").alias("text")), benchmark, window)
    return found.select("doc_id", f"{name}.*")


def remove_benchmark(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, drop_share: float = 0.5) -> DataFrame:
    """``documents`` without benchmark passages, all columns kept.

    Hit words are cut out of the texts, with what stands between them.  A
    document is left out if at least ``drop_share`` of its words are hit.
    Texts without a hit stay as they are, null and empty ones included.
    """
    found, name = _scan(documents, benchmark, window)
    spans, body = F.col(f"{name}.spans"), F.col("text").cast("binary")
    bounds = F.concat(F.array(F.lit(0).cast("long")), spans, F.array(F.octet_length("text").cast("long")))

    def piece(i):
        start = F.get(bounds, 2 * i)
        return F.decode(F.substring(body, (start + 1).cast("int"), (F.get(bounds, 2 * i + 1) - start).cast("int")), "UTF-8")

    kept = F.array_join(F.transform(F.sequence(F.lit(0), (F.size(spans) / 2).cast("int")), piece), "")
    n_hit = F.col(f"{name}.n_hit")
    return (
        found.where((n_hit == 0) | (n_hit < drop_share * F.col(f"{name}.n_words")))
        .withColumn("text", F.when(n_hit > 0, kept).otherwise(F.col("text")))
        .select(*[F.col(f"`{c}`") for c in documents.columns])
    )
