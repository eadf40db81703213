"""Word counts over text lines.

Tokens split on runs of space, tab, CR and LF and are otherwise unchanged,
so ``La``, ``la`` and ``la,`` are three words.  The count uses a map-side
partial aggregate, so a word that makes a tenth of all tokens is combined in
every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.tuples import tuple_line
from earshot.functions.words import tokens
from earshot.operators.plays import top_k


def word_tokens(lines: DataFrame, text_col: str = "line") -> DataFrame:
    return lines.select(F.explode(tokens(F.col(text_col))).alias("word"))


def word_counts(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """``word, n`` over every line of ``text_col``."""
    return word_tokens(lines, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_lines(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """``word, n, line`` with line = ``(word,n)``."""
    counts = word_counts(lines, text_col)
    return counts.select("word", "n", tuple_line("count", "word", "n"))


def top_words(lines: DataFrame, k: int = 20, text_col: str = "line") -> DataFrame:
    """``rank, word, n`` for the ``k`` most frequent words."""
    return top_k(word_counts(lines, text_col), k, "n", "word")


# Reference SQL (DuckDB, tables as views) for the reports above.
WORD_COUNTS_SQL = """
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_split_to_array(line, '[ \\t\\r\\n]+')) AS word FROM text_lines)
WHERE word <> '' GROUP BY word
"""
TOP_WORDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM (SELECT word, count(*)::BIGINT AS n
      FROM (SELECT unnest(regexp_split_to_array(line, '[ \\t\\r\\n]+')) AS word FROM text_lines)
      WHERE word <> '' GROUP BY word)
ORDER BY n DESC, word LIMIT 20
"""
