"""Pack tokenized documents into sequences of a fixed length.

Documents are cut into pieces of at most ``sequence_tokens`` ids.  Packing
looks only at the histogram of piece lengths: lengths are placed longest
first, always into the shortest packs that still have room, and a placement
changes the counts of whole packing patterns at once.  The plan therefore
takes the same work for a thousand pieces as for a trillion.  A piece finds
its place by its rank among the pieces of its length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.llm.textbuf import steps, written
from earshot.llm.tokens import chunk_tokenizer

SEQUENCE_TOKENS = 2048

# Id that closes every document.
END_OF_DOCUMENT = 1


def token_pieces(documents: DataFrame, tokenizer: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id, start, length, ids, doc_tokens``: each document's ids in pieces.

    ``ids`` holds little-endian unsigned 32-bit numbers.  A document's last id
    is ``END_OF_DOCUMENT``, so that null and empty texts have one id.  Repeated
    documents are each cut.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = chunk_tokenizer(tokenizer)
        for batch in batches:
            for row, _, offsets in steps(batch.column(1), 1 << 20):
                rows = len(offsets) - 1
                ids, ends = encode(batch.column(1).slice(row, rows))
                ids = np.insert(ids, ends[1:], END_OF_DOCUMENT).astype("<u4")
                ends = ends + np.arange(rows + 1)
                tokens = np.diff(ends)
                pieces = -(-tokens // sequence_tokens)
                doc = np.repeat(np.arange(rows), pieces)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * sequence_tokens
                length = np.minimum(tokens[doc] - start, sequence_tokens)
                data = pa.py_buffer(ids.tobytes())
                bounds = np.append(ends[doc] + start, len(ids)) * 4
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, rows).take(pa.array(doc)),
                        pa.array(start, pa.int64()),
                        pa.array(length, pa.int64()),
                        pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(bounds.astype(np.int32)), data]),
                        pa.array(tokens[doc], pa.int64()),
                    ],
                    names=["doc_id", "start", "length", "ids", "doc_tokens"],
                )
        pa.default_memory_pool().release_unused()  # the worker process lives on

    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(cut, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long")


def packing_patterns(histogram: dict[int, int], sequence_tokens: int = SEQUENCE_TOKENS) -> list[tuple[int, dict[int, int]]]:
    """``(sequences, {length: pieces in each})`` for pieces counted by length.

    Longest lengths first; each goes into the shortest packs that it fits
    into, one piece a pack, and into new packs where none is left.
    """
    packs: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)  # by tokens so far
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            used = min((u for u in packs if u + length <= sequence_tokens), default=0)
            if not used:
                each = sequence_tokens // length  # new packs take as many as fit
                if left >= each:
                    packs[each * length].append((left // each, (length,) * each))
                    left %= each
                else:
                    packs[left * length].append((1, (length,) * left))
                    left = 0
                continue
            count, pack = packs[used].pop()
            if not packs[used]:
                del packs[used]
            if count > left:
                packs[used].append((count - left, pack))
                count = left
            packs[used + length].append((count, (*pack, length)))
            left -= count
    return [
        (count, {n: pack.count(n) for n in dict.fromkeys(pack)}) for used in packs.values() for count, pack in used
    ]


def pack_pieces(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in the packed sequences.

    ``pieces`` has a ``length`` from 1 to ``sequence_tokens`` and a ``doc_id``
    and ``start`` that tell its rows apart; it should be a written table, as it
    is read more than once.  Sequences are numbered from 0 and filled from
    offset 0 without gaps.  An empty table gives an empty table.
    """
    spark = pieces.sparkSession
    # Ranks within a length are counted per bucket and then over the buckets, so that a length that many
    # pieces share is spread over tasks; each of both counts sees about the root of all rows.
    buckets = int(pieces.count() ** 0.5) + 1
    keyed = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "start"), F.lit(buckets)))
    cells = written(keyed.groupBy("length", "_bucket").agg(F.count(F.lit(1)).alias("_n")), "length-counts")

    histogram = {r["length"]: r["n"] for r in cells.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    slots, sequence, taken = [], 0, defaultdict(int)
    for count, pattern in packing_patterns(histogram, sequence_tokens):
        offset = 0
        for length, each in pattern.items():
            slots.append((length, taken[length], taken[length] + count * each, each, sequence, offset))
            taken[length] += count * each
            offset += length * each
        sequence += count
    # At most a few rows for each possible length.
    places = F.broadcast(
        spark.createDataFrame(slots, "length long, _from long, _to long, _each long, _sequence long, _offset long")
    )

    before = F.sum("_n").over(Window.partitionBy("length").orderBy("_bucket")) - F.col("_n")
    nth = F.row_number().over(Window.partitionBy("length", "_bucket").orderBy("doc_id", "start")) - 1
    ranked = (
        keyed.withColumn("_nth", nth)
        .join(cells.select("length", "_bucket", before.alias("_before")), ["length", "_bucket"])
        .withColumn("_rank", F.col("_before") + F.col("_nth"))
    )
    own = F.col("_rank") - F.col("_from")
    return (
        ranked.join(places, "length")
        .where((F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
        .select(
            *pieces.columns,
            (F.col("_sequence") + F.floor(own / F.col("_each"))).alias("sequence_id"),
            (F.col("_offset") + own % F.col("_each") * F.col("length")).alias("offset"),
        )
    )
