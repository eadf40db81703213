"""Tables that jobs replace as a whole, kept as numbered versions.

``versions/`` has a folder for each version and ``recorded/`` their numbers.  A
version counts once its number is recorded, which is the last step, so readers
never see a half-written one.  A stopped run leaves a folder without a number,
which the next run overwrites.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def current_version(spark: SparkSession, table_dir: str) -> int:
    """The number of the newest version, 0 if there is none."""
    recorded = os.path.join(table_dir, "recorded")
    if not path_exists(spark, recorded):
        return 0
    return spark.read.schema("version bigint").parquet(recorded).agg(F.max("version")).first()[0] or 0


def version_path(table_dir: str, version: int, part: str = "table") -> str:
    return os.path.join(table_dir, "versions", str(version), part)


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest version, None if there is none."""
    version = current_version(spark, table_dir)
    return spark.read.parquet(version_path(table_dir, version)) if version else None


def record_version(spark: SparkSession, table_dir: str, version: int) -> None:
    """Make a fully written version the current one."""
    spark.range(version, version + 1, 1, 1).toDF("version").write.mode("append").parquet(os.path.join(table_dir, "recorded"))
