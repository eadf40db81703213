"""The operators with production settings over a folder of tables.

Each function takes ``(spark, tables_dir)`` and returns one row per document,
page, piece or query, so that results can be compared, joined and audited
without carrying the texts themselves.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm import chat, decontamination, language, lexical, lines, packing, quality, sharding, simhash, sites, topk, toxicity
from earshot.llm.linear import fold
from earshot.llm.textbuf import written
from earshot.sources.tables import read_table


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents contain benchmark passages, and of which items."""
    hits = decontamination.benchmark_hits(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def tokenizer_file() -> str:
    """The tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document's ids lies in the training sequences."""
    pieces = packing.token_pieces(read_table(spark, tables_dir, "documents"), tokenizer_file())
    pieces = written(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"), "pieces")
    return packing.pack_pieces(pieces)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = fold(3) == 1
    model = language.learn_languages(documents.where(~held_out))
    predicted = language.predict_language(documents.select("doc_id", "text"), model)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest document of its group of near duplicates."""
    groups = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def site_specific_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the lines that many sites share, and how many lines went."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return lines.remove_spread_lines(documents, removed="removed_lines").select("doc_id", "removed_lines", "text")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page, and its length in characters."""
    texts = sites.extract_main_text(read_table(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from four fifths of the labelled ones."""
    documents, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = fold(5) == 0
    model = toxicity.learn_toxicity(documents, labels.where(~held_out))
    scored = toxicity.score_toxicity(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's expected quality grade and whether it likely reaches the best grade."""
    documents, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = fold(5) == 0
    model = quality.learn_quality(documents, labels.where(~held_out))
    graded = quality.grade_quality(documents, model)
    return graded.select("doc_id", held_out.alias("held_out"), "expected_grade", "p_wanted", (F.col("p_wanted") >= 0.5).alias("selected"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, by inner product."""
    vectors = topk.whole_vectors(read_table(spark, tables_dir, "embeddings"))
    return topk.top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that rank highest for every benchmark item."""
    return lexical.ranked_search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document lies in forty shards of nearly equal size in bytes."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    sharded = sharding.assign_shards(documents, 40)
    rows = sharded.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"), "shard")
    slots = sharding.number_rows(rows)
    return slots.select("doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Turns, learnt text and length of every conversation, read back from its formatted text."""
    return chat.conversation_digests(chat.format_conversations(conversations))
