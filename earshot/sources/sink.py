"""The text sink: a folder of unordered ``(key,value)`` lines.

Like ``saveAsTextFile`` it refuses a folder that already exists unless the
caller passes another save mode.  Lines are written unescaped; compare
outputs as multisets of lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earshot.functions.tuples import tuple_line


def write_lines(df: DataFrame, path: str, mode: str = "errorifexists", line_col: str = "line") -> None:
    """Write one text line per row of ``df[line_col]`` into a new folder."""
    df.select(line_col).write.mode(mode).text(path)


def write_tuples(df: DataFrame, path: str, layout: str, key: str, value: str, mode: str = "errorifexists") -> None:
    """Format ``(key,value)`` in a tuple layout and write the lines."""
    write_lines(df.select(tuple_line(layout, key, value)), path, mode)


def _decoded(path: Column) -> Column:
    """A path without its percent escapes; a plus sign is no escape."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as ``file, line_no, line`` rows, the form that all line parsers take.

    ``path`` is a file, a folder or a glob.  A line feed, a carriage return or
    both together end a line, and a byte-order mark at a file's start is
    dropped.  Tasks read large files in blocks, so a line's number is its
    place within its block plus the lines of the blocks before.
    """
    raw = spark.read.option("recursiveFileLookup", "true").text(path).select(
        _decoded(F.col("_metadata.file_path")).alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_at"),
        F.col("value").alias("line"),
    )
    blocks = raw.groupBy("file", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("file").orderBy("_block")) - F.col("_n")
    nth = F.row_number().over(Window.partitionBy("file", "_block").orderBy("_at"))
    numbered = raw.withColumn("_nth", nth).join(blocks.withColumn("_before", before), ["file", "_block"])
    return numbered.select("file", (F.col("_before") + F.col("_nth")).alias("line_no"), "line")


def write_line_files(lines: DataFrame, path: str) -> None:
    """Write ``file, line_no, line`` rows to a new folder, as one text file for each ``file`` in a folder named after it."""
    in_order = lines.select("file", "line_no", "line").repartition("file").sortWithinPartitions("file", "line_no")
    in_order.select("file", "line").write.partitionBy("file").text(path)


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """``file, line_no, line`` rows of the files that :func:`write_line_files` wrote, under the names they had."""
    lines = read_lines(spark, path)
    return lines.withColumn("file", _decoded(F.regexp_extract("file", "/file=([^/]*)/[^/]*$", 1)))


def read_text_folders(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """``source, file, line_no, line`` of several folders of line files, ``folders`` giving the path of each source."""
    parts = [read_line_files(spark, path).select(F.lit(source).alias("source"), "*") for source, path in folders.items()]
    return reduce(DataFrame.unionByName, parts)
