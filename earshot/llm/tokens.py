"""Tokenize whole columns of text with a word cache.

For lower-casing BPE vocabularies whose pre-tokenizer drops white space and
keeps letters and punctuation apart.  The ids of a text are then those of its
white-space separated chunks in order.  Each worker process keeps the ids of
the chunks that it has seen and runs the tokenizer on new chunks only; new
chunks of plain letters go straight to the tokenizer's BPE model.
"""

from __future__ import annotations

import functools
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from earshot.llm.textbuf import ranges

# Chunks that a worker remembers before it starts afresh (some 200 bytes each).
REMEMBERED_CHUNKS = 800_000

# Chunks that are tokenized in one call, set apart by a control character that gets an id of its own.
_CALL_CHUNKS = 5_000
_MARK = "\x01"

# Letters and then punctuation, of which the pre-tokenizer makes two pieces.  Not the apostrophe, which joins both.
_PLAIN = re.compile(r"([A-Za-z]+)([!-&(-/:-@\[-`{-~]*)")


class ChunkTokenizer:
    """Ids of texts by a tokenizer file whose pre-tokenizer drops white space."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        mark = self._ids(_MARK)
        self.mark = mark[0] if len(mark) == 1 else None
        self._forget()

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.tails: dict[str, list[int]] = {"": []}
        self.begins, self.counts, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _encode(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the chunks, and how many each has."""
        if self.mark is not None and not any(_MARK in c for c in chunks):
            ids = self._ids(f" {_MARK} ".join(chunks))
            marks = np.flatnonzero(ids == self.mark)
            if len(marks) == len(chunks) - 1:
                return np.delete(ids, marks), np.diff(np.concatenate(([-1], marks, [len(ids)]))) - 1
        parts = [self._ids(c) for c in chunks]
        return np.concatenate(parts), np.array([len(x) for x in parts])

    def _encode_plain(self, chunks: list[re.Match]) -> tuple[np.ndarray, np.ndarray]:
        """The same for chunks that match ``_PLAIN``."""
        ids, counts, model = [], [], self.tokenizer.model
        for chunk in chunks:
            letters, tail = chunk.groups()
            if tail not in self.tails:
                self.tails[tail] = self._ids(tail).tolist()
            own = [t.id for t in model.tokenize(letters.lower())] + self.tails[tail]
            ids += own
            counts.append(len(own))
        return np.array(ids, np.uint32), np.array(counts, np.int64)

    def _learn(self, chunks: list[str]) -> None:
        plain = [m for m in map(_PLAIN.fullmatch, chunks) if m]
        rest = [c for c in chunks if not _PLAIN.fullmatch(c)]
        parts = [self._encode_plain(plain)]
        parts += [self._encode(rest[i : i + _CALL_CHUNKS]) for i in range(0, len(rest), _CALL_CHUNKS)]
        for chunk in [*(m[0] for m in plain), *rest]:
            self.known[chunk] = len(self.known)
        self.ids = np.concatenate((self.ids, *(ids for ids, _ in parts)))
        self.counts = np.concatenate((self.counts, *(counts for _, counts in parts)))
        self.begins = np.cumsum(self.counts) - self.counts

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, offsets)``: the ids of all texts and where each text's ids begin and end."""
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        coded = split.flatten().dictionary_encode()
        chunks = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [c for c in chunks if c not in self.known]
        if len(self.known) + len(new) > REMEMBERED_CHUNKS:
            self._forget()
            new = chunks
        if new:
            self._learn(new)
        rows = np.fromiter(map(self.known.__getitem__, chunks), np.int64, len(chunks))[coded.indices.to_numpy()]
        counts = self.counts[rows]
        ends = np.concatenate(([0], np.cumsum(counts)))
        return self.ids[ranges(self.begins[rows], counts)], ends[split.offsets.to_numpy() - split.offsets[0].as_py()]


@functools.cache
def chunk_tokenizer(path: str) -> ChunkTokenizer:
    """The worker process's tokenizer for ``path``, with its memory."""
    return ChunkTokenizer(path)
