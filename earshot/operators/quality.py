"""Data-quality reports over the play log.

They surface the cases where keying on exact text merges or splits what a
reader would call one artist or one user, and rows whose time is unusable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.javaish import JAVA_TRIM_DUCKDB, java_trim
from earshot.sources.tables import LISTEN_COLUMNS

PLAIN_USER_PATTERN = r"^user_[0-9]{6,}\z"

# The Unicode White_Space characters: tab to carriage return, space, next line,
# no-break space, ogham space mark, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic
# space.
UNICODE_WHITE_SPACE = (
    r"\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
_UNICODE_EDGE_SPACE = f"^[{UNICODE_WHITE_SPACE}]+|[{UNICODE_WHITE_SPACE}]+\\z"


def duplicate_plays(listens: DataFrame) -> DataFrame:
    """Groups of identical rows (nulls match) occurring at least twice."""
    cols = list(LISTEN_COLUMNS)
    return (
        listens.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select(*cols, "copies")
    )


def implausible_timestamps(
    listens: DataFrame, lo: str = "2000-01-01T00:00:00Z", hi: str = "2009-06-20T00:00:00Z"
) -> DataFrame:
    """Rows whose played_at is missing, before ``lo`` or at/after ``hi``."""
    at, first, end = F.col("played_at"), F.lit(lo).cast("timestamp"), F.lit(hi).cast("timestamp")
    reason = F.when(at.isNull(), F.lit("missing")).when(at < first, F.lit("too_early")).otherwise(F.lit("too_late"))
    return listens.where(at.isNull() | (at < first) | (at >= end)).select(*LISTEN_COLUMNS, reason.alias("reason"))


def unusable_plays(
    listens: DataFrame, lo: str = "2000-01-01T00:00:00Z", hi: str = "2009-06-20T00:00:00Z"
) -> DataFrame:
    """Rows without an artist, a listener or a plausible time, with the first reason that holds."""
    return listens.select(*LISTEN_COLUMNS, _unusable(lo, hi).alias("reason")).where(F.col("reason").isNotNull())


def clean_plays(
    listens: DataFrame, lo: str = "2000-01-01T00:00:00Z", hi: str = "2009-06-20T00:00:00Z"
) -> DataFrame:
    """The usable plays with trimmed listener ids, repeated ones once with their number as ``copies``.

    Plays are one if all six columns agree, nulls included.
    """
    usable = listens.where(_unusable(lo, hi).isNull()).withColumn("user_id", java_trim("user_id"))
    return usable.groupBy(*LISTEN_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def _unusable(lo: str, hi: str) -> Column:
    at = F.col("played_at")
    return (
        F.when(F.col("artist").isNull(), F.lit("missing_artist"))
        .when(at.isNull(), F.lit("missing_time"))
        .when(at < F.lit(lo).cast("timestamp"), F.lit("too_early"))
        .when(at >= F.lit(hi).cast("timestamp"), F.lit("too_late"))
        .when(F.coalesce(java_trim("user_id"), F.lit("")) == "", F.lit("empty_user"))
    )


def artist_id_name_conflicts(listens: DataFrame) -> DataFrame:
    """Names carried by two or more artist ids, with the ids and their plays."""
    pairs = (
        listens.where(F.col("artist").isNotNull() & F.col("artist_id").isNotNull())
        .groupBy("artist", "artist_id")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    return (
        pairs.groupBy("artist")
        .agg(
            F.count(F.lit(1)).alias("n_ids"),
            F.array_sort(F.collect_list("artist_id")).alias("artist_ids"),
            F.sum("_c").cast("bigint").alias("plays"),
        )
        .where(F.col("n_ids") >= 2)
    )


def folded_name(col: str = "artist"):
    """Name without surrounding Unicode white space, lower-cased."""
    return F.lower(F.regexp_replace(F.col(col), _UNICODE_EDGE_SPACE, ""))


def artist_name_variants(listens: DataFrame) -> DataFrame:
    """Folded forms shared by two or more exact names."""
    names = (
        listens.where(F.col("artist").isNotNull())
        .groupBy("artist")
        .agg(F.count(F.lit(1)).alias("_c"))
        .withColumn("folded", folded_name())
    )
    return (
        names.groupBy("folded")
        .agg(
            F.array_sort(F.collect_list("artist")).alias("names"),
            F.sum("_c").cast("bigint").alias("plays"),
        )
        .where(F.size("names") >= 2)
    )


def user_id_anomalies(listens: DataFrame) -> DataFrame:
    """User ids that are not ``user_`` plus six or more ASCII digits."""
    return (
        listens.where(~F.col("user_id").rlike(PLAIN_USER_PATTERN))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("plays"))
        .select("user_id", java_trim(F.col("user_id")).alias("trimmed"), "plays")
    )


# Reference SQL (DuckDB, tables as views) for the reports above.
DUPLICATE_PLAYS_SQL = """
SELECT user_id, played_at, artist_id, artist, track_id, track, count(*)::BIGINT AS copies
FROM listens GROUP BY ALL HAVING count(*) >= 2
"""
IMPLAUSIBLE_TIMESTAMPS_SQL = """
SELECT user_id, played_at, artist_id, artist, track_id, track,
       CASE WHEN played_at IS NULL THEN 'missing'
            WHEN played_at < TIMESTAMPTZ '2000-01-01 00:00:00+00' THEN 'too_early'
            ELSE 'too_late' END AS reason
FROM listens
WHERE played_at IS NULL OR played_at < TIMESTAMPTZ '2000-01-01 00:00:00+00'
   OR played_at >= TIMESTAMPTZ '2009-06-20 00:00:00+00'
"""
CLEAN_PLAYS_SQL = f"""
SELECT {JAVA_TRIM_DUCKDB.format(u="user_id")} AS user_id, played_at, artist_id, artist, track_id, track, count(*)::BIGINT AS copies
FROM listens
WHERE artist IS NOT NULL AND played_at >= TIMESTAMPTZ '2000-01-01 00:00:00+00' AND played_at < TIMESTAMPTZ '2009-06-20 00:00:00+00'
  AND {JAVA_TRIM_DUCKDB.format(u="user_id")} <> ''
GROUP BY ALL
"""
ARTIST_ID_NAME_CONFLICTS_SQL = """
SELECT artist, count(DISTINCT artist_id)::BIGINT AS n_ids, list_sort(list(DISTINCT artist_id)) AS artist_ids,
       count(*)::BIGINT AS plays
FROM listens WHERE artist IS NOT NULL AND artist_id IS NOT NULL
GROUP BY artist HAVING count(DISTINCT artist_id) >= 2
"""
USER_ID_ANOMALIES_SQL = """
SELECT user_id, regexp_replace(user_id, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS trimmed, count(*)::BIGINT AS plays
FROM listens WHERE NOT regexp_full_match(user_id, 'user_[0-9]{6,}') GROUP BY user_id
"""
ARTIST_NAME_VARIANTS_SQL = f"""
WITH n AS (
  SELECT artist, count(*) AS c,
         lower(regexp_replace(artist, '^[{UNICODE_WHITE_SPACE}]+|[{UNICODE_WHITE_SPACE}]+$', '', 'g')) AS folded
  FROM listens WHERE artist IS NOT NULL GROUP BY artist)
SELECT folded, list_sort(list(artist)) AS names, sum(c)::BIGINT AS plays
FROM n GROUP BY folded HAVING count(*) >= 2
"""
