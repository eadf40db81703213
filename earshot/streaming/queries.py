"""Streaming queries over folders of Parquet files.

Every function takes a source path (a folder that files are added to, or a
glob), an output folder, and returns the current result table after processing
everything available.  Calling it again with the same output folder resumes
from the checkpoint and folds in only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.minhash import matching_slots, min_signature_slots, minhash_distance, slots_to_signature
from earshot.functions.words import tokens
from earshot.operators.minhash import minhash_signatures
from earshot.sources import drops
from earshot.sources.tables import LINES_SCHEMA, LISTENS_SCHEMA
from earshot.streaming.runner import folded_updates, latest_per_key, run_append_files, run_updates


def _read(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None) -> DataFrame:
    """Stream the Parquet files of a folder or glob."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def streaming_play_counts(
    spark: SparkSession, lines_path: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running plays per artist over raw drop lines; invalid lines go to ``quarantine/``."""
    lines = _read(spark, lines_path, LINES_SCHEMA, max_files_per_trigger)
    run_append_files(drops.invalid_drop_lines(lines), out_dir, "quarantine")
    counts = drops.drop_edges(lines).groupBy("artist").agg(F.count(F.lit(1)).alias("plays"))
    run_updates(counts, out_dir)
    return latest_per_key(spark, out_dir, ["artist"], ["plays"])


def streaming_signatures(
    spark: SparkSession, listens_path: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Every artist's 20-slot signature.

    Each batch gives the signatures of its own plays, with a user hashed once
    per batch.  The slot-wise minimum with the stored signatures makes them
    current; it is the same in any order, so the stream needs no state.
    """
    listens = _read(spark, listens_path, LISTENS_SCHEMA, max_files_per_trigger)
    run_updates(listens.select("artist", "user_id"), out_dir, "append", of_batch=minhash_signatures)

    def smallest(signatures: DataFrame) -> DataFrame:
        slots = [*min_signature_slots(), F.max("batch_id").alias("batch_id")]
        return signatures.groupBy("artist").agg(*slots).select("artist", slots_to_signature(), "batch_id")

    return folded_updates(spark, out_dir, smallest).select("artist", "signature")


def streaming_listener_counts(
    spark: SparkSession, listens_path: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running plays and exact distinct listeners per artist.

    The state holds one counter per (artist, user) edge - what an exact
    distinct count needs - and the per-artist totals are summed from the
    latest edge counts.  Late rows count like any other.
    """
    listens = _read(spark, listens_path, LISTENS_SCHEMA, max_files_per_trigger)
    edges = listens.where(F.col("artist").isNotNull()).groupBy("artist", "user_id").agg(F.count(F.lit(1)).alias("plays"))
    run_updates(edges, out_dir)
    latest = latest_per_key(spark, out_dir, ["artist", "user_id"], ["plays"])
    return latest.groupBy("artist").agg(
        F.sum("plays").cast("bigint").alias("plays"), F.count(F.lit(1)).alias("n_users")
    )


def streaming_word_counts(
    spark: SparkSession, lines_path: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running word counts over text lines."""
    lines = _read(spark, lines_path, LINES_SCHEMA, max_files_per_trigger)
    counts = lines.select(F.explode(tokens(F.col("line"))).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    run_updates(counts, out_dir)
    return latest_per_key(spark, out_dir, ["word"], ["n"])


def streaming_hourly_plays(
    spark: SparkSession,
    listens_path: str,
    out_dir: str,
    lateness: str = "2 hours",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """``hour, plays, closed``: plays per hour of played_at, and whether more are expected.

    An hour is closed once the latest play seen is later than its end by
    ``lateness``.  A play that comes later still is counted, so the counts do
    not depend on the order of the files; the state is one row per hour.
    Plays without a time or from the future go to ``implausible/``.
    """
    listens = _read(spark, listens_path, LISTENS_SCHEMA, max_files_per_trigger)
    plausible = F.coalesce(F.col("played_at") <= F.current_timestamp(), F.lit(False))
    run_append_files(listens.where(~plausible), out_dir, "implausible")
    hourly = listens.where(plausible).groupBy(F.date_trunc("hour", "played_at").alias("hour"))
    run_updates(hourly.agg(F.count(F.lit(1)).alias("plays"), F.max("played_at").alias("last")), out_dir)
    hours = latest_per_key(spark, out_dir, ["hour"], ["plays", "last"])
    latest = hours.agg(F.max("last")).scalar()
    closed = F.col("hour") + F.expr("interval 1 hour") + F.expr(f"interval {lateness}") <= latest
    return hours.select("hour", "plays", closed.alias("closed"))


def streaming_close_to_anchor(
    spark: SparkSession,
    listens_path: str,
    out_dir: str,
    anchor: str,
    max_distance: float = 0.65,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Artists within ``max_distance`` of the anchor's current signature.

    Empty while the anchor has not played.
    """
    sigs = streaming_signatures(spark, listens_path, out_dir, max_files_per_trigger)
    anchor_sig = sigs.where(F.col("artist") == F.lit(anchor)).agg(F.first("signature")).scalar()
    with_anchor = sigs.where(anchor_sig.isNotNull()).select("artist", "signature", anchor_sig.alias("_a"))
    d = minhash_distance(matching_slots(F.col("signature"), F.col("_a")))
    return with_anchor.select("artist", d.alias("distance")).where(F.col("distance") <= F.lit(max_distance))


def table_source(tables_dir: str, name: str) -> str:
    """A table of a table folder as a stream's source, whether it is one file or a folder of files.

    A stream takes no path of a single file, but it does take a glob that matches one.
    """
    return f"{tables_dir}/{name}.parque[t]"


# Reference SQL (DuckDB, tables as views): once every row is read, each
# streaming result equals the batch answer.
def _final_results_sql() -> dict[str, str]:
    from earshot.operators.minhash import MINHASH_SIGNATURES_SQL
    from earshot.operators.plays import LISTENER_COUNTS_SQL
    from earshot.operators.similarity import CLOSE_ARTISTS_MINHASH_SQL
    from earshot.operators.words import WORD_COUNTS_SQL
    from earshot.plans.jobs import PLAY_COUNT_JOB_SQL

    return {
        "streaming_play_counts": f"SELECT artist, plays FROM ({PLAY_COUNT_JOB_SQL})",
        "streaming_signatures": MINHASH_SIGNATURES_SQL,
        "streaming_listener_counts": LISTENER_COUNTS_SQL,
        "streaming_word_counts": WORD_COUNTS_SQL,
        "streaming_close_to_anchor": CLOSE_ARTISTS_MINHASH_SQL,
    }


_FINAL = _final_results_sql()
STREAMING_PLAY_COUNTS_SQL = _FINAL["streaming_play_counts"]
STREAMING_SIGNATURES_SQL = _FINAL["streaming_signatures"]
STREAMING_LISTENER_COUNTS_SQL = _FINAL["streaming_listener_counts"]
STREAMING_WORD_COUNTS_SQL = _FINAL["streaming_word_counts"]
STREAMING_CLOSE_TO_ANCHOR_SQL = _FINAL["streaming_close_to_anchor"]
