"""The batch jobs run over a table folder: ``job(spark, tables_dir) -> DataFrame``.

Each run writes into a fresh folder under the session's checkpoint root
(``spark.checkpoint.dir``) and returns the written result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.plans import jobs
from earshot.session import DEFAULT_ANCHOR, new_output_dir
from earshot.sources.tables import read_table


def play_count_job(spark: SparkSession, tables_dir: str, anchor: str = DEFAULT_ANCHOR) -> DataFrame:
    """Plays per artist from the raw drops, written as text lines."""
    lines = read_table(spark, tables_dir, "listen_lines")
    return jobs.play_count_job(spark, lines, new_output_dir(spark, "play_count_job"), anchor).table


def listener_set_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listener sets from the raw drops, written as text lines."""
    lines = read_table(spark, tables_dir, "listen_lines")
    return jobs.listener_set_job(spark, lines, new_output_dir(spark, "listener_set_job")).table


def set_reload_signature_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signatures of the saved set lines, written as text lines."""
    lines = read_table(spark, tables_dir, "set_lines")
    return jobs.set_reload_signature_job(spark, lines, new_output_dir(spark, "set_reload_signature_job")).table


def close_to_anchor_exact_job(
    spark: SparkSession, tables_dir: str, anchor: str = DEFAULT_ANCHOR, limit: float = 0.85
) -> DataFrame:
    """Artists close to the anchor by exact distance, from the raw drops."""
    lines = read_table(spark, tables_dir, "listen_lines")
    out = new_output_dir(spark, "close_to_anchor_exact_job")
    return jobs.close_to_anchor_exact_job(spark, lines, out, anchor, limit).table


def close_to_anchor_minhash_job(
    spark: SparkSession, tables_dir: str, anchor: str = DEFAULT_ANCHOR, limit: float = 0.65
) -> DataFrame:
    """Artists close to the anchor by MinHash estimate, from the raw drops."""
    lines = read_table(spark, tables_dir, "listen_lines")
    out = new_output_dir(spark, "close_to_anchor_minhash_job")
    return jobs.close_to_anchor_minhash_job(spark, lines, out, anchor, limit).table


def centers_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Center files as integer text per key."""
    lines = read_table(spark, tables_dir, "center_lines")
    return jobs.centers_load_job(spark, lines, new_output_dir(spark, "centers_load_job")).table


def center_refinement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Center files refined by k-means over their members' play counts, written as new center files."""
    inputs = [read_table(spark, tables_dir, name) for name in ("center_lines", "center_members", "center_columns", "listens")]
    return jobs.center_refinement_job(spark, *inputs, new_output_dir(spark, "center_refinement_job")).table


def artist_recommendations_job(spark: SparkSession, tables_dir: str, k: int = 10, limit: float = 0.85) -> DataFrame:
    """Artists new to each listener whose audiences are like those of the artists they play."""
    listens = read_table(spark, tables_dir, "listens")
    return jobs.artist_recommendations_job(spark, listens, new_output_dir(spark, "artist_recommendations_job"), k, limit).table


def recommendation_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommendations from earlier plays against what listeners took up later."""
    listens = read_table(spark, tables_dir, "listens")
    return jobs.recommendation_backtest_job(spark, listens, new_output_dir(spark, "recommendation_backtest_job")).table


def clean_play_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The play log with repaired listener ids and repeated plays once; unusable rows are set aside."""
    listens = read_table(spark, tables_dir, "listens")
    return jobs.clean_play_log_job(spark, listens, new_output_dir(spark, "clean_play_log_job")).table


def year_in_review_job(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Each listener's plays, favorite and new artists and longest run of days, year by year."""
    listens = read_table(spark, tables_dir, "listens")
    return jobs.year_in_review_job(spark, listens, new_output_dir(spark, "year_in_review_job"), k).table


def collaboration_credits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays credited to every artist that a collaboration's name lists."""
    listens = read_table(spark, tables_dir, "listens")
    return jobs.collaboration_credits_job(spark, listens, new_output_dir(spark, "collaboration_credits_job")).table


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of the text lines, written as text lines."""
    lines = read_table(spark, tables_dir, "text_lines")
    return jobs.word_count_job(spark, lines, new_output_dir(spark, "word_count_job")).table


def ingest_listen_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw drops loaded into a fresh play table."""
    lines = read_table(spark, tables_dir, "listen_lines")
    return jobs.ingest_listen_lines(spark, lines, new_output_dir(spark, "ingest_listen_lines")).table


def incremental_listener_sets(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Stored sets merged with the raw drops' listeners.  ``table_dir`` names a table to continue."""
    stored = read_table(spark, tables_dir, "set_lines")
    lines = read_table(spark, tables_dir, "listen_lines")
    return jobs.incremental_listener_sets(spark, stored, lines, table_dir or new_output_dir(spark, "incremental_listener_sets")).table


def incremental_signatures(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Stored signatures folded with the raw drops' signatures.  ``table_dir`` names a table to continue."""
    stored = read_table(spark, tables_dir, "signature_lines")
    lines = read_table(spark, tables_dir, "listen_lines")
    return jobs.incremental_signatures(spark, stored, lines, table_dir or new_output_dir(spark, "incremental_signatures")).table
