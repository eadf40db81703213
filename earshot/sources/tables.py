"""Read the Parquet tables of a table folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The six columns of the play log, in file order.
LISTEN_COLUMNS = ("user_id", "played_at", "artist_id", "artist", "track_id", "track")

LISTENS_SCHEMA = (
    "user_id string, played_at timestamp, artist_id string, artist string, "
    "track_id string, track string"
)

LINES_SCHEMA = "file string, line_no bigint, line string"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_listens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listens")
