"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, documents, tables_dir)`` and returns the documents
that it kept, with all their columns; the last one returns the packed pieces
with their token ids.
:func:`run` writes every stage's result to the shared folder before the next
stage reads it, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm import decontamination, language, lines, packing, simhash
from earshot.llm.queries import tokenizer_file
from earshot.llm.textbuf import free_name, written
from earshot.sources.tables import read_table


def identify_language(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that have a letter, and set ``lang`` to what the text says.

    Without any labelled document there is nothing to learn from, and ``lang`` stays as it is.
    """
    model = language.learn_languages(documents)
    if not model.languages:
        return documents.where(F.col("text").cast("string").rlike(r"\p{L}"))
    predicted, score = free_name(documents, "predicted"), free_name(documents, "score")
    found = language.predict_language(documents, model, predicted, score)
    found = found.where(F.col(predicted) != language.UNDETERMINED)
    return found.withColumn("lang", F.col(predicted)).select(*documents.columns)


def remove_shared_lines(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Take out lines that many sites share."""
    return lines.remove_spread_lines(documents)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(documents)


def remove_benchmark_passages(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Cut benchmark passages out, and drop documents that are mostly benchmark text."""
    return decontamination.remove_benchmark(documents, read_table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the texts and place their pieces, with their ids, in training sequences."""
    return packing.pack_pieces(written(packing.token_pieces(documents, tokenizer_file()), "pieces"))


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", remove_shared_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder of tables."""
    documents = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        documents = written(stage(spark, documents, tables_dir), name.replace(" ", "-"))
    return documents
