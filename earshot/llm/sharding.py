"""Deal documents into shards of nearly equal size without parting equal texts.

Texts are put into groups by their hash, in hash order, so that equal texts
stay together and every shard is an even mix of the corpus.  Only the groups'
sizes leave the tasks.  A binary search finds the smallest capacity at which
the groups, taken in order, fill no more shards than asked for, and the shards
are cut there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.llm.textbuf import free_name, written

# There are at most 2**GROUP_BITS groups, whatever the number of texts.
GROUP_BITS = 20

# Bytes that a row takes beside its text.
ROW_BYTES = 16


def _fill(ends: np.ndarray, capacity: int, shards: int) -> np.ndarray:
    """Where each shard ends if it takes as many of the groups as its capacity allows."""
    cuts, full = [], 0
    for _ in range(shards):
        cuts.append(int(np.searchsorted(ends, full + capacity, side="right")))
        full = int(ends[cuts[-1] - 1]) if cuts[-1] else 0
    return np.array(cuts)


def contiguous_cuts(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Where each of ``shards`` runs of groups ends, so that the largest run is as small as it can be.

    Of the cuts that keep to this capacity, those nearest to even shares are taken.
    """
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    low, high = max(-(-total // shards), int(sizes.max(initial=0))), total
    while low < high:
        capacity = (low + high) // 2
        if _fill(ends, capacity, shards)[-1] == len(ends):
            high = capacity
        else:
            low = capacity + 1
    last = _fill(ends, low, shards)
    backwards = np.cumsum(sizes[::-1])
    first = np.append((len(ends) - _fill(backwards, low, shards))[::-1][1:], len(ends))
    even = np.searchsorted(ends, total * np.arange(1, shards + 1) / shards, side="right")
    cuts = np.clip(even, first, last)
    filled = np.diff(np.concatenate((np.zeros(1, np.int64), ends))[cuts], prepend=0)
    return cuts if filled.max(initial=0) <= low else last


def _plan(sizes: np.ndarray, shards: int) -> tuple[list[int], np.ndarray]:
    """Groups that need a shard each, and where the runs of the other groups end.

    A group larger than an even share of what is left gets a shard of its own, or it would leave others empty.
    """
    own: list[int] = []
    left = int(sizes.sum())
    for group in np.argsort(-sizes, kind="stable")[: shards - 1].tolist():
        if sizes[group] * (shards - len(own)) <= left:
            break
        own.append(group)
        left -= int(sizes[group])
    rest = sizes.copy()
    rest[own] = 0
    return own, contiguous_cuts(rest, shards - len(own))


def text_size(text: Column) -> Column:
    """Bytes of a text in UTF-8 and of its row; a null has no text."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def assign_shards(documents: DataFrame, shards: int) -> DataFrame:
    """``documents`` with ``size`` and ``shard``, from 0 to ``shards - 1``, in place of columns of these names.

    Equal texts share a shard, null and empty ones too.  A group of equal
    texts that is larger than an even share fills a shard alone, and the
    others share what is left.  No row is moved; the texts are read once for
    the sizes and once when the result is used.  Fewer groups than shards
    leave shards empty.
    """
    text = F.col("text").cast("string")
    group = F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 64 - GROUP_BITS)
    table = documents.groupBy(group.alias("group")).agg(F.sum(text_size(text)).alias("size")).toArrow()
    order = np.argsort(table.column("group").to_numpy())
    groups, sizes = table.column("group").to_numpy()[order], table.column("size").to_numpy()[order]
    own, cuts = _plan(sizes, shards)
    ends = np.append(groups, 1 << GROUP_BITS)[cuts[:-1]].tolist()  # the first group after each run
    shard = F.size(F.filter(F.array(*map(F.lit, ends)).cast("array<long>"), lambda end: end <= group)) + len(own)
    for i, place in enumerate(own):
        shard = F.when(group == int(groups[place]), i).otherwise(shard)
    return documents.withColumns({"size": text_size(text), "shard": shard.cast("int")})


def number_rows(sharded: DataFrame) -> DataFrame:
    """``sharded`` with ``slot``, each row's place in its shard, counted from 0 without gaps.

    The rows are written first, as they are read more than once.  They are
    ordered by ``doc_id`` within buckets and numbered per bucket, so that no
    task sees a whole shard.  Rows with equal ``doc_id`` are numbered in any
    order.
    """
    sharded = written(sharded, "sharded-rows")
    bucket, before, count = (free_name(sharded, name) for name in ("bucket", "before", "count"))
    buckets = int(sharded.count() ** 0.5) + 1
    keyed = sharded.drop("slot").withColumn(bucket, F.pmod(F.xxhash64("doc_id"), F.lit(buckets)))
    counts = keyed.groupBy("shard", bucket).agg(F.count(F.lit(1)).alias(count))
    so_far = F.sum(count).over(Window.partitionBy("shard").orderBy(bucket)) - F.col(count)
    nth = F.row_number().over(Window.partitionBy("shard", bucket).orderBy("doc_id")) - 1
    joined = keyed.withColumn("slot", nth).join(counts.select("shard", bucket, so_far.alias(before)), ["shard", bucket])
    return joined.withColumn("slot", F.col("slot") + F.col(before)).select(*keyed.drop(bucket).columns, "slot")


def write_shards(documents: DataFrame, path: str, shards: int, files: int = 1) -> DataFrame:
    """Write ``documents`` to a new folder ``path``, with a folder ``shard=N`` of ``files`` files for each shard, and read them back.

    Equal texts are spread over the files of their shard.
    """
    sharded = assign_shards(documents, shards)
    part = free_name(sharded, "part")
    spread = sharded.withColumn(part, F.floor(F.rand(0) * files)).repartition(shards * files, "shard", part).drop(part)
    spread.write.partitionBy("shard").parquet(path)
    return documents.sparkSession.read.schema(sharded.schema).parquet(path)
