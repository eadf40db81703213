"""Identify languages by prediction by partial matching.

Each language gets a tree of byte contexts of up to ``ORDER`` bytes with the
counts of the bytes that follow them.  A text is scored by the number of bits
that an adaptive coder with these frozen counts would need: a byte seen after
the longest context costs its share there, otherwise an escape is paid and the
next shorter context is tried, down to all 256 bytes alike.  Escapes are as
likely as the number of different bytes that a context has seen (method C).
The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.linear import labelled_texts
from earshot.llm.textbuf import free_name, row_sums, steps

ORDER = 3

# A text is scored as if it followed this many line ends, so that first bytes have a context as well.
_START = 0x0A0A0A00

UNDETERMINED = "und"

# Slots of a worker's table of byte sequences whose costs are known already.
_SLOTS = 1 << 18


def _grams(body: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For every byte, its last ``ORDER`` predecessors in the text and itself as one number."""
    b = body.astype(np.uint32)
    grams = b.copy()
    for k in range(1, ORDER + 1):
        grams[k:] |= b[:-k] << np.uint32(8 * k)
    for k in range(ORDER):  # bytes that the text before must not reach into
        at = offsets[:-1][np.diff(offsets) > k] + k
        own = np.uint32((1 << 8 * (k + 1)) - 1)
        grams[at] = (grams[at] & own) | (np.uint32(_START << 8 * k & 0xFFFFFFFF) & ~own)
    return grams


class ContextTree:
    """Frozen counts of one language, and the code lengths that follow from them."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray) -> None:
        self.levels = []
        for order in range(ORDER, -1, -1):
            seen, at = np.unique(grams & np.uint32((1 << 8 * (order + 1)) - 1), return_inverse=True)
            n = np.bincount(at, counts)
            contexts, of = np.unique(seen >> np.uint32(8), return_inverse=True)
            total, different = np.bincount(of, n), np.bincount(of)
            cost = np.log2((total + different)[of] / n).astype(np.float32)
            escape = np.log2((total + different) / different).astype(np.float32)
            self.levels.append((order, seen, cost, contexts, escape))

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """The code length of each number's last byte after its other bytes."""
        out = np.zeros(len(grams), np.float32)
        left = np.arange(len(grams))
        for order, seen, cost, contexts, escape in self.levels:
            own = grams[left] & np.uint32((1 << 8 * (order + 1)) - 1)
            at = np.minimum(np.searchsorted(seen, own), len(seen) - 1)
            found = seen[at] == own
            out[left[found]] += cost[at[found]]
            left, context = left[~found], own[~found] >> np.uint32(8)
            at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            out[left] += np.where(contexts[at] == context, escape[at], 0)
        out[left] += 8
        return out


class LanguageModel:
    """The context trees of all languages."""

    def __init__(self, trees: dict[str, ContextTree]) -> None:
        self.languages, self.trees = list(trees), list(trees.values())
        self.keys = None

    def bits(self, body: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Code length in bits, by row and language."""
        if self.keys is None:  # slot 0 can't hold 0, which hashes there
            self.keys = np.zeros(_SLOTS, np.uint32)
            self.keys[0] = 1
            self.known = np.zeros((len(self.trees), _SLOTS), np.float32)
        grams = _grams(body, offsets)
        slots = (grams * np.uint32(2654435769)) >> np.uint32(32 - 18)
        costs = [known[slots] for known in self.known]
        new = np.flatnonzero(self.keys[slots] != grams)
        if len(new):
            own, at = np.unique(grams[new], return_inverse=True)
            put = (own * np.uint32(2654435769)) >> np.uint32(32 - 18)
            order = np.unique(put, return_index=True)[1]  # one of those that share a slot
            self.keys[put[order]] = own[order]
            for tree, known, cost in zip(self.trees, self.known, costs):
                exact = tree.bits(own)
                cost[new] = exact[at]
                known[put[order]] = exact[order]
        return np.stack([row_sums(cost, offsets) for cost in costs], 1)


def gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, gram, n`` for batches of ``label, text``; a number may come several times, so that no large arrays are needed."""
    for batch in batches:
        for row, body, offsets in steps(batch.column(1)):
            langs = batch.column(0).slice(row, len(offsets) - 1).dictionary_encode()
            of = np.repeat(langs.indices.to_numpy(), np.diff(offsets)).astype(np.uint64)
            both, n = np.unique(of << np.uint64(32) | _grams(body, offsets), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [
                    langs.dictionary.take(pa.array((both >> np.uint64(32)).astype(np.int64))),
                    pa.array((both & np.uint64(0xFFFFFFFF)).astype(np.int64)),
                    pa.array(n, pa.int64()),
                ],
                names=["lang", "gram", "n"],
            )


def learn_languages(labelled: DataFrame, documents_each: int = 2000) -> LanguageModel:
    """A model of the languages in ``labelled`` (``doc_id, text, lang``).

    It learns from at most ``documents_each`` whole texts of each language,
    picked by a hash of their id, and keeps every sequence of ``ORDER + 1``
    bytes in them.  Rows without a text or language are ignored.
    """
    rows = labelled.where(F.length(F.col("text").cast("string")) > 0)
    chosen = labelled_texts(rows, rows, "lang", documents_each)

    counts = chosen.select("label", "text").mapInArrow(gram_counts, "lang string, gram long, n long")
    kept = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    lang, gram = np.array(kept.column("lang").to_pylist(), object), kept.column("gram").to_numpy().astype(np.uint32)
    n = kept.column("n").to_numpy()
    return LanguageModel({x: ContextTree(gram[lang == x], n[lang == x]) for x in sorted(set(lang))})


def scored_rows(batches: Iterator[pa.RecordBatch], model: LanguageModel, text_at: int) -> Iterator[pa.RecordBatch]:
    """The rows with language and score in place of their last column, which tells whether a text has a letter.

    Few rows leave at a time, since a whole batch of texts takes much memory on its way back.
    """
    names = np.array([*model.languages, UNDETERMINED], object)
    for batch in batches:
        for row, body, offsets in steps(batch.column(text_at)):
            rows = batch.slice(row, len(offsets) - 1)
            at, score = np.full(rows.num_rows, len(names) - 1), np.zeros(rows.num_rows)
            if model.languages:
                bits = model.bits(body, offsets)
                letters = rows.column(rows.num_columns - 1).to_numpy(zero_copy_only=False)
                at = np.where(letters, bits.argmin(1), at)
                share = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
                score = np.where(letters, share, score)
            found = [*rows.columns[:-1], pa.array(names[at], pa.string()), pa.array(score)]
            yield pa.RecordBatch.from_arrays(found, names=[*rows.schema.names[:-1], "lang", "score"])


def predict_language(documents: DataFrame, model: LanguageModel, label: str = "lang_pred", score: str = "score") -> DataFrame:
    """``documents`` with the language of each whole text and how sure that is.

    The score is the language's share of the likelihood, all languages being
    alike beforehand.  A text that is null or has no letter is ``und`` with
    score 0, as is every text if the model knows no language.  Columns named
    like the two new ones are replaced.
    """
    kept = documents.drop(label, score)
    columns = kept.columns
    text_at = columns.index("text")
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in scored_rows(batches, sent.value, text_at):
            yield found.rename_columns([*columns, label, score])
        pa.default_memory_pool().release_unused()  # the worker process lives on

    letters = F.coalesce(F.col("text").cast("string").rlike(r"\p{L}"), F.lit(False))
    schema = kept.withColumns({label: F.lit("").cast("string"), score: F.lit(0.0)}).schema
    for field in schema:
        field.nullable = True
    return kept.withColumn(free_name(kept, "letters"), letters).mapInArrow(predict, schema)
