"""Cluster-center CSV files, one row per text line (``file, line_no, line``).

Line 1 of a file is its header (``"","V4","V5",...``).  Every other line
splits on every comma with no quoting; field 0 is the center key verbatim
(quotes included, so ``"7"`` and ``7`` are different keys) and the rest are
the values.  A file is rejected whole when a row's field count differs from
the header's (``ragged_row``) or a value is not a decimal or scientific
number, NaN or an infinity (``not_a_number``); ragged rows win when both
occur.  Within a file a key written twice takes its later line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER_LINE_NO = 1

# Decimal or scientific number, NaN or an infinity, optionally surrounded by
# spaces (the grammar Java's Double.parseDouble accepts for these files).
NUMBER_PATTERN = r"^ *(?:NaN|-?Infinity|[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?) *\z"


def _fields(line: Column) -> Column:
    return F.split(line, ",", -1)


def _values(fields: Column) -> Column:
    return F.slice(fields, 2, F.size(fields) - 1)


def center_file_status(lines: DataFrame) -> DataFrame:
    """One row per file: ``file, width, n_rows, status, reason``."""
    headers = lines.where(F.col("line_no") == HEADER_LINE_NO).select(
        "file", F.size(_fields(F.col("line"))).alias("_header_n")
    )
    body = (
        lines.where(F.col("line_no") != HEADER_LINE_NO)
        .select("file", _fields(F.col("line")).alias("_f"))
        .join(headers, "file", "inner")
    )
    per_file = body.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.bool_or(F.size("_f") != F.col("_header_n")).alias("_ragged"),
        F.bool_or(~F.forall(_values(F.col("_f")), lambda v: v.rlike(NUMBER_PATTERN))).alias("_nan"),
    )
    joined = headers.join(per_file, "file", "left")
    reason = F.when(F.coalesce(F.col("_ragged"), F.lit(False)), F.lit("ragged_row")).when(
        F.coalesce(F.col("_nan"), F.lit(False)), F.lit("not_a_number")
    )
    return joined.select(
        "file",
        (F.col("_header_n") - 1).cast("int").alias("width"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
    )


def parse_center_lines(lines: DataFrame) -> DataFrame:
    """Centers of accepted files: ``file, center_key, coords array<double>``.

    NaN and infinities are kept; a key written twice takes its later line.
    """
    accepted = center_file_status(lines).where(F.col("status") == "accepted").select("file")
    rows = (
        lines.where(F.col("line_no") != HEADER_LINE_NO)
        .join(accepted, "file", "left_semi")
        .select("file", "line_no", _fields(F.col("line")).alias("_f"))
    )
    coords = F.transform(_values(F.col("_f")), lambda v: F.trim(v).try_cast("double"))
    keyed = rows.select("file", "line_no", F.get(F.col("_f"), 0).alias("center_key"), coords.alias("coords"))
    return keyed.groupBy("file", "center_key").agg(F.max_by("coords", "line_no").alias("coords"))


def rejected_center_files(lines: DataFrame) -> DataFrame:
    """Quarantine of rejected files: ``file, reason``."""
    return center_file_status(lines).where(F.col("status") == "rejected").select("file", "reason")
