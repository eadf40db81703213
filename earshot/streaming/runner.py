"""Run a streaming aggregation into a batch-keyed update table."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.plans import versions


def updates_dir(out_dir: str) -> str:
    return os.path.join(out_dir, "updates")


def checkpoint_dir(out_dir: str, name: str = "state") -> str:
    return os.path.join(out_dir, "_checkpoints", name)


def run_updates(
    stream: DataFrame,
    out_dir: str,
    output_mode: str = "update",
    name: str = "state",
    of_batch: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> None:
    """Run ``stream`` over all data available now and write each batch's rows.

    Returns when every input file present at start has been processed; a
    later call with the same ``out_dir`` picks up files that arrived since.
    ``of_batch`` computes a batch's rows from those of ``stream``, as any
    batch query would.
    """

    # A first batch without rows gives the table its columns, should no data come.
    nothing = stream.sparkSession.createDataFrame([], stream.schema)
    of_batch(nothing).write.mode("overwrite").parquet(os.path.join(updates_dir(out_dir), "batch_id=-1"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        target = os.path.join(updates_dir(out_dir), f"batch_id={batch_id}")
        of_batch(batch).write.mode("overwrite").parquet(target)

    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir(out_dir, name))
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_append_files(stream: DataFrame, out_dir: str, name: str) -> None:
    """Append ``stream`` to a Parquet folder with the exactly-once file sink."""
    query = (
        stream.writeStream.outputMode("append")
        .format("parquet")
        .option("path", os.path.join(out_dir, name))
        .option("checkpointLocation", checkpoint_dir(out_dir, name))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def folded_updates(spark: SparkSession, out_dir: str, fold: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The update table folded into one result, which is kept for the next call.

    ``fold`` takes and returns rows with their ``batch_id``, and must give the
    same result for rows that it folded before.  Only batches that came since
    the last call are read with the kept result, so a call's work does not
    grow with the number of batches behind it.
    """
    kept = os.path.join(out_dir, "result")
    first_new = versions.current_version(spark, kept)  # a version has the number of the first batch not in it
    result = versions.read_current(spark, kept)
    new = spark.read.parquet(updates_dir(out_dir)).where(F.col("batch_id") >= first_new)
    last = new.agg(F.max("batch_id")).first()[0]
    if last is None:
        return fold(new) if result is None else result
    path = versions.version_path(kept, last + 1)
    fold(new if result is None else result.unionByName(new)).write.mode("overwrite").parquet(path)
    versions.record_version(spark, kept, last + 1)
    return spark.read.parquet(path)


def latest_per_key(spark: SparkSession, out_dir: str, keys: list[str], values: list[str]) -> DataFrame:
    """The row of the highest batch for every key in the update table."""

    def fold(rows: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct(*values), "batch_id").alias("_v")
        return rows.groupBy(*keys).agg(latest, F.max("batch_id").alias("batch_id")).select(*keys, "_v.*", "batch_id")

    return folded_updates(spark, out_dir, fold).drop("batch_id")
