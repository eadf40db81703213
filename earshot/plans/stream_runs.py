"""The streaming queries run over a table folder: ``query(spark, tables_dir)``.

Each run reads the table as a stream into a fresh output folder under the
session's checkpoint root and returns the result once all rows are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.session import DEFAULT_ANCHOR, new_output_dir
from earshot.streaming import queries as sq


def streaming_play_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running play counts over the raw drop lines."""
    return sq.streaming_play_counts(spark, sq.table_source(tables_dir, "listen_lines"), new_output_dir(spark, "streaming_play_counts"))


def streaming_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running 20-slot signatures over the play log."""
    return sq.streaming_signatures(spark, sq.table_source(tables_dir, "listens"), new_output_dir(spark, "streaming_signatures"))


def streaming_listener_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running plays and listeners per artist over the play log."""
    out = new_output_dir(spark, "streaming_listener_counts")
    return sq.streaming_listener_counts(spark, sq.table_source(tables_dir, "listens"), out)


def streaming_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running word counts over the text lines."""
    return sq.streaming_word_counts(spark, sq.table_source(tables_dir, "text_lines"), new_output_dir(spark, "streaming_word_counts"))


def streaming_hourly_plays(spark: SparkSession, tables_dir: str, lateness: str = "2 hours") -> DataFrame:
    """Plays per hour over the play log, and which hours are closed."""
    out = new_output_dir(spark, "streaming_hourly_plays")
    return sq.streaming_hourly_plays(spark, sq.table_source(tables_dir, "listens"), out, lateness)


def streaming_close_to_anchor(
    spark: SparkSession, tables_dir: str, anchor: str = DEFAULT_ANCHOR, limit: float = 0.65
) -> DataFrame:
    """Artists within a MinHash distance of the anchor, kept current."""
    out = new_output_dir(spark, "streaming_close_to_anchor")
    return sq.streaming_close_to_anchor(spark, sq.table_source(tables_dir, "listens"), out, anchor, limit)
