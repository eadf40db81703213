"""Plays, audiences and per-key activity over the play log.

An artist is its exact, case-sensitive name (not its id); rows with a null
artist are ignored and the empty name ``''`` is an artist.  Users are kept
as stored on the exact paths; the MinHash paths Java-trim them.

Distinct counts are computed in two levels - first per ``(key, user)``, then
per key - so the first shuffle is keyed on both columns and spreads a hot
artist or a heavy user over many tasks, and the second shuffle only moves
one partial row per key and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.javaish import java_trim


def _user(trim: bool) -> Column:
    return java_trim(F.col("user_id")) if trim else F.col("user_id")


def artist_user_pairs(listens: DataFrame, trim: bool = False) -> DataFrame:
    """One ``(artist, user_id)`` edge per play with an artist; repeats kept."""
    return listens.where(F.col("artist").isNotNull()).select("artist", _user(trim).alias("user_id"))


def listener_edges(listens: DataFrame, trim: bool = False) -> DataFrame:
    """Distinct ``(artist, user_id)`` edges."""
    return artist_user_pairs(listens, trim).distinct()


def play_counts(listens: DataFrame) -> DataFrame:
    """``artist, plays``: rows per non-null artist, repeats included."""
    return (
        listens.where(F.col("artist").isNotNull())
        .groupBy("artist")
        .agg(F.count(F.lit(1)).alias("plays"))
    )


def sets_from_edges(edges: DataFrame) -> DataFrame:
    """``artist, users, n_users`` from distinct edges; users in code-point order."""
    return (
        edges.groupBy("artist")
        .agg(F.array_sort(F.collect_list("user_id")).alias("users"))
        .withColumn("n_users", F.size("users").cast("bigint"))
    )


def listener_sets(listens: DataFrame, trim: bool = False) -> DataFrame:
    """Each artist's distinct listeners as a sorted array, with their number.

    Edges are made distinct first, on a shuffle keyed by artist and user, so
    the final per-artist collect only ever sees each listener once.
    """
    return sets_from_edges(listener_edges(listens, trim))


def _edge_counts(listens: DataFrame, trim: bool = False) -> DataFrame:
    return artist_user_pairs(listens, trim).groupBy("artist", "user_id").agg(F.count(F.lit(1)).alias("_c"))


def listener_counts(listens: DataFrame) -> DataFrame:
    """``artist, plays, n_users`` (distinct untrimmed listeners)."""
    return _edge_counts(listens).groupBy("artist").agg(
        F.sum("_c").cast("bigint").alias("plays"), F.count(F.lit(1)).alias("n_users")
    )


def count_rows(df: DataFrame) -> DataFrame:
    """One row: ``n`` = number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def count_artists(listens: DataFrame) -> DataFrame:
    """One row: ``n`` = distinct non-null artist names."""
    return count_rows(listens.where(F.col("artist").isNotNull()).select("artist").distinct())


def lookup_artist(df: DataFrame, artist: str) -> DataFrame:
    """Rows of ``df`` whose artist equals ``artist`` exactly (none if absent)."""
    return df.where(F.col("artist") == F.lit(artist))


def lookup_artist_plays(listens: DataFrame, artist: str) -> DataFrame:
    """``artist, plays`` for one artist; the filter reaches the Parquet scan."""
    return play_counts(lookup_artist(listens, artist))


def lookup_artist_listeners(listens: DataFrame, artist: str) -> DataFrame:
    """``artist, users, n_users`` for one artist."""
    return listener_sets(lookup_artist(listens, artist))


def user_artist_plays(listens: DataFrame) -> DataFrame:
    """Plays of each (user as stored, artist) with first and last play time."""
    return (
        listens.where(F.col("artist").isNotNull())
        .groupBy("user_id", "artist")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.min("played_at").alias("first_played"),
            F.max("played_at").alias("last_played"),
        )
    )


def track_play_counts(listens: DataFrame) -> DataFrame:
    """Plays and distinct listeners per (artist, track title)."""
    keyed = listens.where(F.col("artist").isNotNull() & F.col("track").isNotNull())
    return (
        keyed.groupBy("artist", "track", "user_id")
        .agg(F.count(F.lit(1)).alias("_c"))
        .groupBy("artist", "track")
        .agg(F.sum("_c").cast("bigint").alias("plays"), F.count(F.lit(1)).alias("n_users"))
    )


def user_play_counts(listens: DataFrame) -> DataFrame:
    """Per user as stored: plays, distinct artists, first and last play."""
    per_edge = listens.groupBy("user_id", "artist").agg(
        F.count(F.lit(1)).alias("_c"), F.min("played_at").alias("_lo"), F.max("played_at").alias("_hi")
    )
    return per_edge.groupBy("user_id").agg(
        F.sum("_c").cast("bigint").alias("plays"),
        F.count("artist").alias("n_artists"),
        F.min("_lo").alias("first_played"),
        F.max("_hi").alias("last_played"),
    )


def artist_play_span(listens: DataFrame) -> DataFrame:
    """Per artist: plays and first and last non-null play time."""
    return (
        listens.where(F.col("artist").isNotNull())
        .groupBy("artist")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.min("played_at").alias("first_played"),
            F.max("played_at").alias("last_played"),
        )
    )


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def daily_plays(listens: DataFrame) -> DataFrame:
    """Plays and distinct listeners (as stored) per UTC day of played_at."""
    dated = listens.where(F.col("played_at").isNotNull()).select(utc_day(F.col("played_at")).alias("day"), "user_id")
    return (
        dated.groupBy("day", "user_id")
        .agg(F.count(F.lit(1)).alias("_c"))
        .groupBy("day")
        .agg(F.sum("_c").cast("bigint").alias("plays"), F.count(F.lit(1)).alias("n_users"))
    )


def play_count_histogram(listens: DataFrame) -> DataFrame:
    """How many artists have each play count."""
    return play_counts(listens).groupBy("plays").agg(F.count(F.lit(1)).alias("n_artists"))


def top_k(df: DataFrame, k: int, value: str, key: str) -> DataFrame:
    """The ``k`` rows with the largest ``value``, ties to the smaller ``key``.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by one
    merge of at most ``k`` rows per partition, so no task sees more than
    that; ranks are then numbered over the ``k`` survivors only.
    """
    if k < 0:
        raise ValueError("k must be non-negative")
    best = df.orderBy(F.col(value).desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col(value).desc(), F.col(key).asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), key, value)


def top_artists_by_plays(listens: DataFrame, k: int = 10) -> DataFrame:
    return top_k(play_counts(listens), k, "plays", "artist")


def top_artists_by_listeners(listens: DataFrame, k: int = 10) -> DataFrame:
    counts = listener_counts(listens).select("artist", "n_users")
    return top_k(counts, k, "n_users", "artist")


# Reference SQL (DuckDB, tables as views) for the reports above.
PLAY_COUNTS_SQL = """
SELECT artist, count(*)::BIGINT AS plays FROM listens WHERE artist IS NOT NULL GROUP BY artist
"""
LISTENER_SETS_SQL = """
SELECT artist, list_sort(list(DISTINCT user_id)) AS users, count(DISTINCT user_id)::BIGINT AS n_users
FROM listens WHERE artist IS NOT NULL GROUP BY artist
"""
LISTENER_COUNTS_SQL = """
SELECT artist, count(*)::BIGINT AS plays, count(DISTINCT user_id)::BIGINT AS n_users
FROM listens WHERE artist IS NOT NULL GROUP BY artist
"""
ARTIST_USER_PAIRS_SQL = """
SELECT artist, user_id FROM listens WHERE artist IS NOT NULL
"""
COUNT_ARTISTS_SQL = """
SELECT count(DISTINCT artist)::BIGINT AS n FROM listens
"""
LOOKUP_ARTIST_PLAYS_SQL = """
SELECT artist, count(*)::BIGINT AS plays FROM listens WHERE artist = 'Orrin Saltmarsh' GROUP BY artist
"""
LOOKUP_ARTIST_LISTENERS_SQL = """
SELECT artist, list_sort(list(DISTINCT user_id)) AS users, count(DISTINCT user_id)::BIGINT AS n_users
FROM listens WHERE artist = 'Orrin Saltmarsh' GROUP BY artist
"""
USER_ARTIST_PLAYS_SQL = """
SELECT user_id, artist, count(*)::BIGINT AS plays, min(played_at) AS first_played, max(played_at) AS last_played
FROM listens WHERE artist IS NOT NULL GROUP BY user_id, artist
"""
TRACK_PLAY_COUNTS_SQL = """
SELECT artist, track, count(*)::BIGINT AS plays, count(DISTINCT user_id)::BIGINT AS n_users
FROM listens WHERE artist IS NOT NULL AND track IS NOT NULL GROUP BY artist, track
"""
USER_PLAY_COUNTS_SQL = """
SELECT user_id, count(*)::BIGINT AS plays, count(DISTINCT artist)::BIGINT AS n_artists,
       min(played_at) AS first_played, max(played_at) AS last_played
FROM listens GROUP BY user_id
"""
ARTIST_PLAY_SPAN_SQL = """
SELECT artist, count(*)::BIGINT AS plays, min(played_at) AS first_played, max(played_at) AS last_played
FROM listens WHERE artist IS NOT NULL GROUP BY artist
"""
DAILY_PLAYS_SQL = """
SELECT CAST(played_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*)::BIGINT AS plays,
       count(DISTINCT user_id)::BIGINT AS n_users
FROM listens WHERE played_at IS NOT NULL GROUP BY 1
"""
PLAY_COUNT_HISTOGRAM_SQL = """
SELECT plays, count(*)::BIGINT AS n_artists
FROM (SELECT count(*)::BIGINT AS plays FROM listens WHERE artist IS NOT NULL GROUP BY artist) GROUP BY plays
"""
TOP_ARTISTS_BY_PLAYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY plays DESC, artist) AS INTEGER) AS rank, artist, plays
FROM (SELECT artist, count(*)::BIGINT AS plays FROM listens WHERE artist IS NOT NULL GROUP BY artist)
ORDER BY plays DESC, artist LIMIT 10
"""
TOP_ARTISTS_BY_LISTENERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_users DESC, artist) AS INTEGER) AS rank, artist, n_users
FROM (SELECT artist, count(DISTINCT user_id)::BIGINT AS n_users FROM listens WHERE artist IS NOT NULL GROUP BY artist)
ORDER BY n_users DESC, artist LIMIT 10
"""
