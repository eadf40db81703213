"""Cluster-center tables: ``file, center_key, coords array<double>``.

A center file maps keys to coordinate vectors.  Instead of a driver-side
map, centers are a table keyed by ``(file, center_key)``: lookups are left
joins, upserts are a per-key "latest file wins" aggregate, and the integer
text form is a per-row array transform.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.sources.centers import center_file_status, parse_center_lines

INT_MAX = 2147483647
INT_MIN = -2147483648


def read_centers(lines: DataFrame) -> DataFrame:
    """Centers of accepted files; see :mod:`earshot.sources.centers`."""
    return parse_center_lines(lines)


def center_file_validation(lines: DataFrame) -> DataFrame:
    """Per file: width, data rows, accepted or rejected and why."""
    return center_file_status(lines)


def center_keys(centers: DataFrame) -> DataFrame:
    """Distinct ``(file, center_key)`` of a center table, quotes kept."""
    return centers.select("file", "center_key").distinct()


def lookup_centers(rows: DataFrame, centers: DataFrame, key_col: str = "center_key") -> DataFrame:
    """Attach ``coords`` to each row by file and exact key text; null if absent.

    A left join: rows are never dropped or repeated because centers are
    unique per ``(file, center_key)``.  Adaptive execution broadcasts the
    center table when its measured size allows.
    """
    c = centers.select("file", F.col("center_key").alias("_key"), "coords")
    cond = (rows["file"] == c["file"]) & (rows[key_col] == c["_key"])
    return rows.join(c, cond, "left").select(rows["*"], c["coords"])


def upsert_centers(centers: DataFrame, order_col: str = "file") -> DataFrame:
    """Apply files in ascending ``order_col`` order: the latest file holding a key wins."""
    latest = F.max_by(F.struct(F.col(order_col).alias("file"), F.col("coords").alias("coords")), F.col(order_col))
    return centers.groupBy("center_key").agg(latest.alias("_w")).select(
        "center_key", F.col("_w.file").alias("file"), F.col("_w.coords").alias("coords")
    )


def upsert_center_updates(centers: DataFrame, updates: DataFrame) -> DataFrame:
    """Insert or replace centers by ``(file, center_key)``: the update wins."""
    kept = centers.join(updates.select("file", "center_key"), ["file", "center_key"], "left_anti")
    return kept.unionByName(updates.select("file", "center_key", "coords"))


def truncate_to_int(v: Column) -> Column:
    """Java's ``(int) double``: toward zero, NaN to 0, saturating at the int range."""
    return (
        F.when(F.isnan(v), F.lit(0))
        .when(v >= F.lit(float(INT_MAX)), F.lit(INT_MAX))
        .when(v <= F.lit(float(INT_MIN)), F.lit(INT_MIN))
        .otherwise(v.cast("int"))
    )


def quantize_centers(centers: DataFrame) -> DataFrame:
    """``file, center_key, center_text``: truncated integers joined by spaces."""
    text = F.array_join(F.transform("coords", lambda v: truncate_to_int(v).cast("string")), " ")
    return centers.select("file", "center_key", text.alias("center_text"))


# Reference SQL (DuckDB, tables as views) for the operators above.
_NUMBER_RE2 = "' *(?:NaN|-?Infinity|[+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?) *'"
CENTER_FILE_VALIDATION_SQL = f"""
WITH h AS (SELECT file, len(string_split(line, ',')) AS hn FROM center_lines WHERE line_no = 1),
b AS (SELECT c.file, string_split(c.line, ',') AS f, h.hn FROM center_lines c JOIN h USING (file) WHERE c.line_no <> 1),
pf AS (SELECT file, count(*) AS n_rows, bool_or(len(f) <> hn) AS ragged,
              bool_or(NOT coalesce(list_bool_and(list_transform(f[2:], lambda v: regexp_full_match(v, {_NUMBER_RE2}))), true)) AS nan
       FROM b GROUP BY file)
SELECT h.file, CAST(h.hn - 1 AS INTEGER) AS width, coalesce(pf.n_rows, 0)::BIGINT AS n_rows,
       CASE WHEN coalesce(ragged, false) OR coalesce(nan, false) THEN 'rejected' ELSE 'accepted' END AS status,
       CASE WHEN coalesce(ragged, false) THEN 'ragged_row' WHEN coalesce(nan, false) THEN 'not_a_number' END AS reason
FROM h LEFT JOIN pf USING (file)
"""
READ_CENTERS_SQL = f"""
WITH ok AS (SELECT file FROM ({CENTER_FILE_VALIDATION_SQL}) WHERE status = 'accepted'),
r AS (SELECT c.file, c.line_no, string_split(c.line, ',') AS f FROM center_lines c JOIN ok USING (file) WHERE c.line_no <> 1)
SELECT file, f[1] AS center_key,
       arg_max(list_transform(f[2:], lambda v: TRY_CAST(trim(v) AS DOUBLE)), line_no) AS coords
FROM r GROUP BY file, f[1]
"""
CENTER_KEYS_SQL = f"SELECT DISTINCT file, center_key FROM ({READ_CENTERS_SQL})"
UPSERT_CENTERS_SQL = f"""
SELECT center_key, arg_max(file, file) AS file, arg_max(coords, file) AS coords
FROM ({READ_CENTERS_SQL}) GROUP BY center_key
"""
LOOKUP_CENTERS_SQL = f"""
SELECT m.user_id, m.file, m.center_key, c.coords
FROM center_members m LEFT JOIN ({READ_CENTERS_SQL}) c ON m.file = c.file AND m.center_key = c.center_key
"""
CENTERS_LOAD_JOB_SQL = f"""
SELECT file, center_key,
       array_to_string(list_transform(coords, lambda v: CASE WHEN isnan(v) THEN 0
                                                        WHEN v >= 2147483647 THEN 2147483647
                                                        WHEN v <= -2147483648 THEN -2147483648
                                                        ELSE CAST(trunc(v) AS BIGINT) END), ' ') AS center_text
FROM ({READ_CENTERS_SQL})
"""
