"""Saved listener-set and signature lines from earlier runs.

Set lines look like ``(Artist,[u1, u2, u3])``.  The artist is everything
before the last ``,[`` that starts a bracket-free list closed by ``])``, so
names with commas, brackets or parentheses come back whole.  The list splits
on commas; each piece is Java-trimmed, empty pieces are dropped and repeats
collapse, so ``[]`` is the empty set.

Signature lines look like ``(Artist,v0,...,v19)`` with ``,`` or ``, `` as the
separator.  The text between the parentheses splits on commas; the last 20
pieces, trimmed of spaces, must be 64-bit integers and the rest, rejoined by
commas, is the artist.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.javaish import java_trim
from earshot.functions.minhash import NUM_SLOTS

# (?s) lets the artist hold any character, line terminators included.
SET_LINE_PATTERN = r"(?s)^\((.*),\[([^\[\]]*)\]\)\z"

_INTEGER = r"^[+-]?[0-9]+\z"


def set_members(list_text: Column) -> Column:
    """Sorted distinct Java-trimmed users of a comma-separated list text."""
    pieces = F.transform(F.split(list_text, ",", -1), lambda p: java_trim(p))
    return F.array_sort(F.array_distinct(F.filter(pieces, lambda p: p != F.lit(""))))


def parse_set_lines(lines: DataFrame) -> DataFrame:
    """Loadable set lines as ``file, line_no, artist, users, n_users``."""
    ok = lines.where(F.col("line").rlike(SET_LINE_PATTERN))
    users = set_members(F.regexp_extract("line", SET_LINE_PATTERN, 2))
    return ok.select(
        "file",
        "line_no",
        F.regexp_extract("line", SET_LINE_PATTERN, 1).alias("artist"),
        users.alias("users"),
    ).withColumn("n_users", F.size("users").cast("bigint"))


def set_lines_quarantine(lines: DataFrame) -> DataFrame:
    """Set lines that do not match the layout, as stored."""
    return lines.where(~F.col("line").rlike(SET_LINE_PATTERN)).select("file", "line_no", "line")


def _signature_parts(lines: DataFrame) -> DataFrame:
    inner = F.expr("substring(line, 2, char_length(line) - 2)")
    framed = F.col("line").startswith("(") & F.col("line").endswith(")") & (F.length("line") >= 2)
    return lines.select(
        "file",
        "line_no",
        "line",
        framed.alias("_framed"),
        F.when(framed, F.split(inner, ",", -1)).alias("_p"),
    ).withColumn("_n", F.size("_p"))


def _tail_values(parts: Column, n: Column) -> Column:
    tail = F.slice(parts, n - (NUM_SLOTS - 1), NUM_SLOTS)
    return F.transform(tail, lambda v: F.trim(v))


def _tail_ok(values: Column) -> Column:
    return F.forall(values, lambda v: v.rlike(_INTEGER) & v.try_cast("bigint").isNotNull())


def _signature_checked(lines: DataFrame) -> DataFrame:
    p = _signature_parts(lines)
    enough = F.col("_framed") & (F.col("_n") >= NUM_SLOTS + 1)
    values = F.when(enough, _tail_values(F.col("_p"), F.col("_n")))
    return p.withColumn("_v", values).withColumn("_ok", F.coalesce(enough & _tail_ok(F.col("_v")), F.lit(False)))


def parse_signature_lines(lines: DataFrame) -> DataFrame:
    """Loadable signature lines as ``file, line_no, artist, signature``."""
    c = _signature_checked(lines).where("_ok")
    artist = F.array_join(F.slice(F.col("_p"), 1, F.col("_n") - NUM_SLOTS), ",")
    sig = F.transform(F.col("_v"), lambda v: v.try_cast("bigint"))
    return c.select("file", "line_no", artist.alias("artist"), sig.alias("signature"))


def signature_lines_quarantine(lines: DataFrame) -> DataFrame:
    """Signature lines that do not reload as 20-slot signatures, as stored."""
    return _signature_checked(lines).where(~F.col("_ok")).select("file", "line_no", "line")


# Reference SQL (DuckDB, tables as views) for the parsers above.
def _set_lines_sql() -> str:
    from earshot.functions.javaish import JAVA_TRIM_DUCKDB

    p = "'(?s)^\\((.*),\\[([^\\[\\]]*)\\]\\)$'"
    trim = JAVA_TRIM_DUCKDB.format(u="x")
    return f"""
SELECT file, line_no, regexp_extract(line, {p}, 1) AS artist,
       list_sort(list_distinct(list_filter(list_transform(string_split(regexp_extract(line, {p}, 2), ','),
                                                          lambda x: {trim}), lambda x: x <> ''))) AS users
FROM set_lines WHERE regexp_matches(line, {p})
"""


READ_LISTENER_SETS_SQL = f"SELECT file, line_no, artist, users, len(users)::BIGINT AS n_users FROM ({_set_lines_sql()})"
SET_LINES_QUARANTINE_SQL = (
    "SELECT file, line_no, line FROM set_lines WHERE NOT regexp_matches(line, '(?s)^\\((.*),\\[([^\\[\\]]*)\\]\\)$')"
)

_SIGNATURE_CHECK_SQL = """
WITH p AS (SELECT file, line_no, line,
                  CASE WHEN starts_with(line, '(') AND ends_with(line, ')') AND length(line) >= 2
                       THEN string_split(substr(line, 2, length(line) - 2), ',') END AS parts
           FROM signature_lines),
q AS (SELECT *, len(parts) AS n,
             CASE WHEN len(parts) >= 21 THEN list_transform(parts[len(parts) - 19:], lambda v: trim(v)) END AS vals
      FROM p)
SELECT *, coalesce(list_bool_and(list_transform(vals, lambda v: regexp_full_match(v, '[+-]?[0-9]+')
                                                     AND TRY_CAST(v AS BIGINT) IS NOT NULL)), false) AS ok
FROM q
"""
READ_SIGNATURE_LINES_SQL = f"""
SELECT file, line_no, array_to_string(parts[1:n - 20], ',') AS artist,
       list_transform(vals, lambda v: CAST(v AS BIGINT)) AS signature
FROM ({_SIGNATURE_CHECK_SQL}) WHERE ok
"""
SIGNATURE_LINES_QUARANTINE_SQL = f"SELECT file, line_no, line FROM ({_SIGNATURE_CHECK_SQL}) WHERE NOT ok"
