"""Raw tab-separated drop files of new plays, one row per text line.

A line, minus one trailing carriage return, splits on every tab with no
quoting.  Trailing empty fields are dropped (as Java's ``split`` does) and a
line left with fewer than four fields cannot be loaded.  Fields are user_id,
played_at, artist_id, artist, track_id, track; extra fields are ignored.
User and artist stay verbatim: an empty artist is the artist ``''``, and a
padded user or a byte-order mark stays part of the value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_FIELDS = 4

# yyyy-MM-ddTHH:mm:ssZ, UTC.  The regex pins the exact shape; the parser then
# rejects impossible dates such as February 30.
_TIMESTAMP_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"
_TIMESTAMP_PATTERN = "yyyy-MM-dd'T'HH:mm:ssX"


def drop_fields(line: Column) -> Column:
    """Tab-split fields of a drop line with trailing empty fields removed."""
    no_cr = F.regexp_replace(line, r"\r\z", "")
    no_trailing = F.regexp_replace(no_cr, r"\t+\z", "")
    return F.split(no_trailing, "\t", -1)


def parse_utc_timestamp(text: Column) -> Column:
    """Timestamp of a ``yyyy-MM-ddTHH:mm:ssZ`` text, null for anything else.

    The zone comes from the text's ``Z``, so the result does not depend on
    the session time zone.
    """
    parsed = F.try_to_timestamp(text, F.lit(_TIMESTAMP_PATTERN))
    return F.when(text.rlike(_TIMESTAMP_SHAPE), parsed)


def _with_fields(lines: DataFrame) -> DataFrame:
    return lines.select("file", "line_no", "line", drop_fields(F.col("line")).alias("_f")).withColumn(
        "_n", F.size("_f")
    )


def _nullable_field(i: int) -> Column:
    v = F.get(F.col("_f"), i)
    return F.when(v != F.lit(""), v)


def parse_drop_lines(lines: DataFrame) -> DataFrame:
    """Loadable lines as ``file, line_no`` plus the six play-log columns.

    played_at is null when its text is not a valid UTC time (the row stays);
    artist_id, track_id and track are null when empty or missing.
    """
    f = _with_fields(lines).where(F.col("_n") >= MIN_FIELDS)
    return f.select(
        "file",
        "line_no",
        F.get(F.col("_f"), 0).alias("user_id"),
        parse_utc_timestamp(F.get(F.col("_f"), 1)).alias("played_at"),
        _nullable_field(2).alias("artist_id"),
        F.get(F.col("_f"), 3).alias("artist"),
        _nullable_field(4).alias("track_id"),
        _nullable_field(5).alias("track"),
    )


def drop_edges(lines: DataFrame) -> DataFrame:
    """Loadable lines projected to ``artist, user_id`` (verbatim)."""
    f = _with_fields(lines).where(F.col("_n") >= MIN_FIELDS)
    return f.select(F.get(F.col("_f"), 3).alias("artist"), F.get(F.col("_f"), 0).alias("user_id"))


def drop_lines_quarantine(lines: DataFrame) -> DataFrame:
    """Lines that cannot be loaded or whose timestamp is unreadable.

    reason is ``too_few_fields`` (empty lines included) or, for otherwise
    loadable lines, ``bad_timestamp``.
    """
    f = _with_fields(lines)
    ts_text = F.get(F.col("_f"), 1)
    reason = F.when(F.col("_n") < MIN_FIELDS, F.lit("too_few_fields")).when(
        parse_utc_timestamp(ts_text).isNull(), F.lit("bad_timestamp")
    )
    return f.select("file", "line_no", reason.alias("reason"), "line").where(F.col("reason").isNotNull())


def invalid_drop_lines(lines: DataFrame) -> DataFrame:
    """Lines that count nowhere: fewer than four fields after the split."""
    return (
        _with_fields(lines)
        .where(F.col("_n") < MIN_FIELDS)
        .select("file", "line_no", F.lit("too_few_fields").alias("reason"), "line")
    )


# Reference SQL (DuckDB, tables as views) for the parsers above.
DROP_FIELDS_DUCKDB = (
    "string_split(regexp_replace(regexp_replace(line, '\\r$', ''), '\\t+$', ''), chr(9))"
)
VALID_TIMESTAMP_DUCKDB = (
    "(regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z') "
    "AND try_strptime({t}, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL)"
)
LISTEN_LINES_QUARANTINE_SQL = f"""
SELECT file, line_no, CASE WHEN len(f) < 4 THEN 'too_few_fields' ELSE 'bad_timestamp' END AS reason, line
FROM (SELECT file, line_no, line, {DROP_FIELDS_DUCKDB} AS f FROM listen_lines)
WHERE len(f) < 4 OR NOT coalesce({VALID_TIMESTAMP_DUCKDB.format(t='f[2]')}, false)
"""
