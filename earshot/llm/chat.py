"""Write conversations as training text, and read that text back.

A turn becomes ``<s>role``, a line end, the text and ``</s>``.  Whatever looks
like one of these marks inside a role or text gets a backslash after its
``<``, and one more if it has some already, so every conversation can be read
back exactly.  The loss mask covers the assistant's texts.

The text is assembled column by column: the lengths of all segments give their
places, and each column's bytes are copied there in one step.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.textbuf import ranges, steps

OPEN, CLOSE, ASSISTANT = "<s>", "</s>", "assistant"

# ``<n>`` stands for a line end within a role.
_MARKS = r"<(\\*)(s>|/s>|n>)"
_ESCAPED = re.compile(r"<(\\*)\\(s>|/s>|n>)")


def escape(texts: pa.Array) -> pa.Array:
    """Texts with no mark in them; nulls become empty."""
    return pc.replace_substring_regex(texts.fill_null(""), pattern=_MARKS, replacement=r"<\1\\\2")


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return _ESCAPED.sub(r"<\1\2", text)


def assemble(columns: list[pa.Array | str]) -> tuple[np.ndarray, np.ndarray]:
    """``(bytes, places)``: rows of all columns' strings in turn, as one array.

    ``places`` has a row's segment starts, one for each column; a plain string
    is the same in every row.
    """
    rows = next(len(c) for c in columns if not isinstance(c, str))
    lengths = np.empty((rows, len(columns)), np.int64)
    for k, column in enumerate(columns):
        lengths[:, k] = len(column.encode()) if isinstance(column, str) else pc.binary_length(column).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths.ravel())
    places = (ends - lengths.ravel()).reshape(lengths.shape)
    out = np.empty(int(ends[-1]) if rows else 0, np.uint8)
    for k, column in enumerate(columns):
        if isinstance(column, str):
            mark = np.frombuffer(column.encode(), np.uint8)
            out[places[:, k, None] + np.arange(len(mark))] = mark
            continue
        for row, body, offsets in steps(column):
            out[ranges(places[row : row + len(offsets) - 1, k], np.diff(offsets))] = body
    return out, places


def format_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id, part, text, loss``: each conversation's turns as one text.

    ``conversations`` holds ``conv_id, turn, role, text``.  Turns go by
    ``turn``, those of the same number by role and text; repeated rows stay.
    Null roles and texts are empty, and rows without a ``conv_id`` are one
    conversation.  ``loss`` lists the start and end, in bytes, of what a model
    shall learn to write.  A conversation too long for one batch goes on in
    further parts, numbered from 0, so memory stays bounded; the parts of a
    conversation follow each other in one partition.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, part = (), 0
        for batch in batches:
            if not len(batch):
                continue
            ids = batch.column(0).to_pylist()
            roles = pc.replace_substring(escape(batch.column(1)), "\n", "<n>")
            out, places = assemble([OPEN, roles, "\n", escape(batch.column(2)), CLOSE])
            first = np.array([0, *(i for i in range(1, len(ids)) if ids[i] != ids[i - 1])])
            parts = np.zeros(len(first), np.int64)
            parts[0] = part = part + 1 if last == (ids[0],) else 0
            part, last = int(parts[-1]), (ids[-1],)
            bounds = np.append(places[first, 0], len(out))
            learnt = np.flatnonzero(pc.equal(batch.column(1), ASSISTANT).fill_null(False).to_numpy(zero_copy_only=False))
            of = np.searchsorted(first, learnt, side="right") - 1
            loss = np.stack((places[learnt, 3], places[learnt, 4]), 1) - bounds[of, None]
            ends = np.searchsorted(of, np.arange(len(first) + 1)) * 2
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(first)),
                    pa.array(parts),
                    pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(bounds), pa.py_buffer(out)).cast(pa.string()),
                    pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(loss.ravel())),
                ],
                names=["conv_id", "part", "text", "loss"],
            )

    kind = conversations.schema["conv_id"].dataType.simpleString()
    turns = conversations.select("conv_id", "turn", *(F.col(c).cast("string").alias(c) for c in ("role", "text")))
    turns = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return turns.select("conv_id", "role", "text").mapInArrow(write, f"conv_id {kind}, part long, text string, loss array<long>")


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """``(role, text)`` of every turn of a formatted text."""
    for turn in text.split(CLOSE)[:-1]:
        role, _, said = turn.removeprefix(OPEN).partition("\n")
        yield unescape(role.replace("<n>", "\n")), unescape(said)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What the formatted conversations say when read back, as one row of counts and checksums each.

    ``turns_sha256`` covers role and text of each turn, each with a line end;
    ``loss_chars`` and ``loss_sha256`` cover all text under the loss mask.
    Takes the direct result of :func:`format_conversations`, whose parts of a
    conversation follow each other.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = None
        done, now = [], None
        for batch in batches:
            kind = batch.schema.field(0).type
            for conv, part, text, loss in zip(*(c.to_pylist() for c in batch.columns)):
                if part == 0:
                    if now:
                        done.append(now)
                    now = [conv, 0, sha256(), 0, sha256(), 0]
                for role, said in read_turns(text):
                    now[1] += 1
                    now[2].update(f"{role}\n{said}\n".encode())
                raw = text.encode()
                for a, b in zip(loss[::2], loss[1::2]):
                    learnt = unescape(raw[a:b].decode())
                    now[3] += len(learnt)
                    now[4].update(learnt.encode())
                now[5] += len(text)
            yield _digest_rows(done, kind, names)
            done = []
        if now:
            yield _digest_rows([now], kind, names)

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "part", "text", "loss").mapInArrow(
        read, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


def _digest_rows(rows: list[list], kind: pa.DataType, names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [()] * 6
    kinds = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    values = [[x.hexdigest() for x in c] if k == pa.string() and i else c for i, (c, k) in enumerate(zip(columns, kinds))]
    return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds)], names)
