"""Group near-duplicate documents by the bit distance of their SimHash fingerprints.

Two 64-bit fingerprints that differ in at most three bits differ in at most
one bit of their upper or of their lower half.  So each fingerprint is indexed
under both halves with every single bit struck out, 64 keys in all, and two
close fingerprints share a key.  Fingerprints that share a key are compared in
full.  Exact copies have one fingerprint and are indexed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.textbuf import LOWER, written
from earshot.operators.pairs import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3

# Fingerprints of one key that are compared pair by pair; larger groups are first indexed by their other bits.
CROWD = 4096

# Shingles whose bits are counted at a time.
_COUNTED = 1 << 14


def _fingerprint(text: bytes, size: int) -> int:
    words = text.translate(LOWER.tobytes()).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(size, len(words))
    starts, ends = starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(starts), _COUNTED):
        hashes = [digest(joined[a:b], 42) for a, b in zip(starts[i : i + _COUNTED], ends[i : i + _COUNTED])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.uint16)
    return int(np.packbits(ones * 2 > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint``: a 64-bit number for each whole text.

    Words are what white space separates, with A-Z in lower case.  A bit is
    set if it is set in the hashes of more than half of all shingles, repeats
    included.  A text of fewer words is one shingle; a null or empty text has
    fingerprint 0.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).fill_null("").cast(pa.large_binary())
            marks = [_fingerprint(t.as_py(), shingle_words) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks, pa.int64())], ["doc_id", "fingerprint"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(digest, f"doc_id {kind}, fingerprint long")


def _struck(bits: range, max_bits: int) -> list[tuple[int, int]]:
    """``(bit, mask)`` for every bit: the mask selects the rest of its segment.

    There are so many segments that ``max_bits`` differences leave one with a single difference at most.
    """
    segments = max_bits // 2 + 1
    out = []
    for k in range(segments):
        own = bits[len(bits) * k // segments : len(bits) * (k + 1) // segments]
        whole = sum(1 << b for b in own)
        out += [(b, whole & ~(1 << b)) for b in own]
    return out


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _masks(struck: list[tuple[int, int]]) -> Column:
    return F.array(*[F.struct(F.lit(b).alias("bit"), F.lit(_signed(m)).cast("long").alias("mask")) for b, m in struck])


def _pairs_by_key(keyed: DataFrame, max_bits: int, crowd: int | None) -> DataFrame:
    """``a, b, key`` of close fingerprints that share a key; a crowded key's rows come back with null ``b``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, marks = np.zeros(0, np.int64), np.zeros(0, np.int64)
        crowded = None  # the key whose rows are being handed back
        for batch in chain(batches, [None]):
            end = len(keys)
            if batch is not None:
                keys = np.concatenate((keys, batch.column(0).to_numpy()))
                marks = np.concatenate((marks, batch.column(1).to_numpy()))
                end = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last key may go on
                if crowd and len(keys) - end > crowd:
                    end = len(keys)
            own, fp = keys[:end], marks[:end]
            keys, marks = keys[end:], marks[end:]
            if crowd and len(own):
                first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
                size = np.diff(np.append(first, len(own)))
                large = np.repeat((size > crowd) | (own[first] == crowded), size)
                crowded = own[-1] if large[-1] else None
                if large.any():
                    back = pa.nulls(int(large.sum()), pa.int64())
                    yield pa.RecordBatch.from_arrays([pa.array(fp[large]), back, pa.array(own[large])], ["a", "b", "key"])
                    own, fp = own[~large], fp[~large]
            at, step = np.arange(len(own)), 1
            while len(at):
                at = at[at + step < len(own)]
                at = at[own[at] == own[at + step]]
                near = at[np.bitwise_count((fp[at] ^ fp[at + step]).view(np.uint64)) <= max_bits]
                if len(near):
                    a, b = fp[near], fp[near + step]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(own[near])], ["a", "b", "key"]
                    )
                step += 1

    spread = keyed.repartition("key").sortWithinPartitions("key")
    return spread.select("key", "fingerprint").mapInArrow(compare, "a long, b long, key long")


def close_fingerprints(marks: DataFrame, max_bits: int = MAX_BITS, crowd: int = CROWD) -> DataFrame:
    """``a, b``: every pair of different fingerprints at most ``max_bits`` bits apart, ``a`` below ``b``.

    ``marks`` holds each fingerprint once.  A key that more than ``crowd``
    fingerprints share is split by the bits outside its segment in the same
    way, which bounds the group of a key by the few bits that are left.
    """
    struck = _struck(range(64), max_bits)
    fp = F.col("fingerprint")
    # The key's low six bits tell which bit is struck out.
    keyed = marks.select("fingerprint", F.explode(_masks(struck)).alias("s")).select(
        F.xxhash64("s.bit", fp.bitwiseAND(F.col("s.mask"))).bitwiseAND(F.lit(-64)).bitwiseOR(F.col("s.bit")).alias("key"),
        "fingerprint",
    )
    found = written(_pairs_by_key(keyed, max_bits, crowd), "close-fingerprints")
    others = {}
    for bit, mask in struck:
        outside = [b for b in range(64) if not (mask | 1 << bit) >> b & 1]
        others[bit] = _masks(_struck(outside, max_bits)) if outside else _masks([(0, 0)])
    again = found.where(F.col("b").isNull()).select("key", F.col("a").alias("fingerprint"))
    by_bit = F.array(*[others[b] for b in range(64)])
    rekeyed = again.select("key", "fingerprint", F.explode(F.get(by_bit, F.col("key").bitwiseAND(F.lit(63)).cast("int"))).alias("s"))
    rekeyed = rekeyed.select(F.xxhash64("key", "s.bit", fp.bitwiseAND(F.col("s.mask"))).alias("key"), "fingerprint")
    rest = _pairs_by_key(rekeyed, max_bits, None)
    return found.where(F.col("b").isNotNull()).select("a", "b").unionByName(rest.select("a", "b")).distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id``: documents grouped over chains of close fingerprints.

    ``component_id`` is the smallest ``doc_id`` of the group, a document alone
    being its own group.  Null and empty texts are copies of each other.
    """
    own = written(fingerprints(documents, shingle_words), "fingerprints")
    marks = written(own.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    links = written(close_fingerprints(marks.select("fingerprint"), max_bits).toDF("src", "dst"), "fingerprint-links")
    nodes = links.select(F.col("src").alias("node")).unionByName(links.select(F.col("dst").alias("node"))).distinct()
    groups = connected_components(nodes, links).withColumnRenamed("node", "fingerprint")
    linked = marks.join(groups, "fingerprint")
    smallest = linked.groupBy("component").agg(F.min("first").alias("smallest"))
    found = linked.join(smallest, "component").select("fingerprint", "smallest")
    all_marks = marks.join(found, "fingerprint", "left").select(
        "fingerprint", F.coalesce("smallest", "first").alias("component_id")
    )
    return own.join(all_marks, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``documents`` with the first document, by ``doc_id``, of each group of near duplicates.

    Rows with the same ``doc_id`` are one document, of which one row stays.
    Rows without a ``doc_id`` can't be told apart and all stay.
    """
    groups = near_duplicates(documents, shingle_words, max_bits)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"))
    kept = written(kept, "kept-documents")
    once, again = kept.where(F.col("rows") == 1), kept.where(F.col("rows") > 1)
    found = documents.join(once, "doc_id", "left_semi").unionByName(documents.where(F.col("doc_id").isNull()))
    if not again.isEmpty():
        found = found.unionByName(documents.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    return found.select(*documents.columns)
