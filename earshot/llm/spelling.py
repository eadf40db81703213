"""Group the spelling variants of a corpus's words.

Two words are near if they differ by one inserted, deleted or replaced
character.  Near words are found through grams of variable length: a gram that
many words hold is extended by its next letter until it is rare or as long as
allowed.  The dictionary of common grams is all that a task needs to cut a
word.  Each start in a word gives one gram, and a gram depends on nothing but
its own letters, so an edit changes only those grams that contain it.  Hence a
word is listed under its rarest grams, and under no more of them than it takes
until no single edit can touch them all: near words share one of these lists.
Words that share a list are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.textbuf import written

# Words of fewer letters or occurrences are left out.  Grams have no more letters than the shortest word,
# so that an edit can't touch both the first and the last gram of a word.
MIN_LETTERS = 5
MIN_COUNT = 3

# A gram is common if more words hold it than the larger of a fixed number and a share of all words; the
# share bounds the dictionary by the letters of so many words.
_COMMON_WORDS = 50
_COMMON_SHARE = 20_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def count_words(documents: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n``: words of at least ``min_letters`` letters that occur ``min_count`` times or more in all texts.

    A word is a run of A-Z, a-z and the characters from U+00C0 to U+00FF; only A-Z are lower-cased.  Null texts have none.
    """
    runs = F.regexp_extract_all(F.col("text").cast("string"), F.lit(rf"([A-Za-zÀ-ÿ]{{{min_letters},}})"))
    as_written = documents.select(F.explode(runs).alias("run")).groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    lowered = as_written.groupBy(F.translate("run", _UPPER, _LOWER).alias("word")).agg(F.sum("n").alias("n"))
    return lowered.where(F.col("n") >= min_count)


def common_grams(words: DataFrame, longest: int = MIN_LETTERS) -> dict[str, int]:
    """The grams of 2 to ``longest`` characters that many words hold, with the number of words; ``^`` and ``$`` mark a word's ends."""
    marked = F.concat(F.lit("^"), "word", F.lit("$"))
    of_size = lambda size: F.transform(
        F.sequence(F.lit(1), F.length(marked) - size + 1), lambda at: F.substring(marked, at, F.lit(size))
    )
    grams = F.array_distinct(F.concat(*[of_size(size) for size in range(2, longest + 1)]))
    counts = words.select(F.explode(grams).alias("gram")).groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    limit = max(_COMMON_WORDS, words.count() // _COMMON_SHARE)
    return dict(counts.where(F.col("n") > limit).collect())


def _lists(word: str, common: dict[str, int], longest: int) -> list[str]:
    """The rarest grams of a word, until no single edit can touch them all."""
    marked = f"^{word}$"
    spans: dict[str, tuple[int, int]] = {}
    for start in range(len(marked) - 1):
        end = start + 2
        while end < len(marked) and end - start < longest and marked[start:end] in common:
            end += 1
        gram = marked[start:end]
        first, last = spans.get(gram, (start, end))
        spans[gram] = max(first, start), min(last, end)  # an edit must touch every occurrence
    first, last, lists = 1, len(marked) - 1, []
    for gram in sorted(spans, key=lambda gram: (common.get(gram, 0), gram)):
        lists.append(gram)
        first, last = max(first, spans[gram][0]), min(last, spans[gram][1])
        if first >= last:
            break
    return lists


def near_words(words: DataFrame, longest: int = MIN_LETTERS) -> DataFrame:
    """``a, b, a_n, b_n``: all pairs of words one edit apart, ``a`` before ``b``, with their counts.

    ``words`` holds each ``word`` once, of at least ``longest`` letters, with its count ``n``.
    """
    sent = words.sparkSession.sparkContext.broadcast(common_grams(words, longest))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_pylist()
            lists = [_lists(word, sent.value, longest) for word in own]
            letters = [sum(1 << bit for bit in {ord(c) % 63 for c in word}) for word in own]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(letters, pa.int64()), pa.array(lists, pa.list_(pa.string()))],
                names=["word", "n", "letters", "lists"],
            )

    cut_words = words.select("word", "n").mapInArrow(cut, "word string, n long, letters long, lists array<string>")
    listed = written(cut_words.select("word", "n", "letters", F.explode("lists").alias("gram")), "word-lists")
    a = listed.select("gram", F.col("word").alias("a"), F.col("n").alias("a_n"), F.col("letters").alias("a_letters"))
    b = listed.select("gram", F.col("word").alias("b"), F.col("n").alias("b_n"), F.col("letters").alias("b_letters"))
    # One edit changes at most two letters of a word's set of letters.
    alike = F.bit_count(F.col("a_letters").bitwiseXOR(F.col("b_letters"))) <= 2
    met = a.join(b, "gram").where((F.col("a") < F.col("b")) & alike)
    return met.where(F.levenshtein("a", "b", 1) == 1).select("a", "b", "a_n", "b_n").distinct()


def group_variants(documents: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word that :func:`count_words` finds in ``documents``.

    ``form`` is the most frequent near word (of equally frequent ones the first in code-point order) if it is at
    least twice as frequent as the word, and else null.  ``root`` is where following the forms ends, the word itself
    if it has none.  ``n_near`` counts the near words.
    """
    words = written(count_words(documents, min_letters, min_count), "words")
    pairs = written(near_words(words, min_letters), "near-words")
    near = pairs.toDF("word", "near", "n", "near_n").unionByName(pairs.toDF("near", "word", "near_n", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    met = near.groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best)
    frequent = -F.col("best.n") >= 2 * F.col("n")
    met = written(
        met.select("word", "n_near", F.when(frequent, F.col("best.word")).alias("form"), F.when(frequent, -F.col("best.n")).alias("form_n")),
        "word-forms",
    )
    found = words.join(met, "word", "left").join(_roots(met), "word", "left")
    return found.select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` of every word with a form.

    Each round doubles the steps taken.  Counts at least double with every step, so there are no circles and few rounds.
    """
    reached = forms.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = written(reached.join(further, "root", "left"), "word-roots")
        reached = joined.select("word", F.coalesce("further", "root").alias("root"))
        if joined.where(F.col("further").isNotNull()).isEmpty():
            return reached
