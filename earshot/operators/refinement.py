"""Refine cluster centers by k-means over the play counts of their listeners.

A listener's point for a center file has one coordinate for each value column
of the file: how often the listener played that column's artist.  Points are
kept sparse and never leave the tasks.  In each round, tasks hold some points
of a file beside all of its centers, and return how many points each center
got and their sums; play counts are whole numbers, so the sums are exact and
don't depend on how the points are dealt.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.session import checkpoint_root

# Points that one task holds beside the centers of their file, and points that are measured at a time.
TASK_POINTS = 1 << 13
_STEP = 256

# Squared distances this close count as equal.
TIE = 1e-9


def artist_plays(listens: DataFrame) -> DataFrame:
    """``user_id, artist, plays``: how often each listener played each artist."""
    named = listens.where(F.col("artist").isNotNull())
    return named.groupBy("user_id", "artist").agg(F.count(F.lit(1)).alias("plays"))


def member_profiles(members: DataFrame, centers: DataFrame, columns: DataFrame, listens: DataFrame) -> DataFrame:
    """``file, center_key, user_id, artist, plays, positions`` for each artist that a member of a center played.

    Members are the distinct listeners given with a center's file and exact
    key.  ``positions`` are the artist's places in the file's value columns,
    empty if it has none.  Members without plays have no rows.
    """
    own = members.select("file", "center_key", "user_id").distinct()
    own = own.join(centers.select("file", "center_key"), ["file", "center_key"], "left_semi")
    places = columns.groupBy("file", "artist").agg(F.sort_array(F.collect_list("position")).alias("positions"))
    played = own.join(artist_plays(listens), "user_id").join(places, ["file", "artist"], "left")
    none = F.array().cast("array<bigint>")
    return played.select("file", "center_key", "user_id", "artist", "plays", F.coalesce("positions", none).alias("positions"))


def member_points(members: DataFrame, columns: DataFrame, listens: DataFrame) -> DataFrame:
    """``file, user_id, positions, plays``: each member's point for a file, without its zeros.

    Every distinct listener of a file is a point, whatever the center given.
    """
    own = members.select("file", "user_id").distinct()
    counted = artist_plays(listens.join(columns.select("artist").distinct(), "artist", "left_semi"))
    values = own.join(counted, "user_id").join(columns.select("file", "artist", "position"), ["file", "artist"])
    sparse = values.groupBy("file", "user_id").agg(F.collect_list(F.struct("position", "plays")).alias("_values"))
    return own.join(sparse, ["file", "user_id"], "left").select(
        "file",
        "user_id",
        F.coalesce(F.col("_values.position"), F.array().cast("array<bigint>")).alias("positions"),
        F.coalesce(F.col("_values.plays"), F.array().cast("array<bigint>")).alias("plays"),
    )


def _nearest(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """The first center, of those at the least distance, for each point."""
    distances = np.stack([np.square(points - center).sum(axis=1) for center in centers], axis=1)
    return np.argmax(distances <= distances.min(axis=1, keepdims=True) + TIE, axis=1)


def _point_sums(points: pa.Table, centers: pa.Table) -> pa.Table:
    """``file, center_key, position, total`` over some points of one file; position 0 holds their number."""
    keys = centers.column("center_key").to_pylist()
    values = np.array(centers.column("coords").to_pylist(), np.float64).reshape(len(keys), -1)
    usable = [i for i in sorted(range(len(keys)), key=keys.__getitem__) if np.isfinite(values[i]).all()]
    values, width = values[usable], values.shape[1]
    totals = np.zeros((len(usable), width + 1))
    for start in range(0, len(points) if usable else 0, _STEP):
        some = points.slice(start, _STEP).combine_chunks()
        positions = some.column("positions").combine_chunks()
        row = np.repeat(np.arange(len(some)), positions.value_lengths().to_numpy(zero_copy_only=False))
        place = positions.flatten().to_numpy() - 1
        plays = some.column("plays").combine_chunks().flatten().to_numpy()
        known = (place >= 0) & (place < width)  # a column beyond the file's width has no value
        dense = np.zeros((len(some), width))
        dense[row[known], place[known]] = plays[known]
        np.add.at(totals, _nearest(dense, values), np.column_stack((np.ones(len(some)), dense)))
    met = np.flatnonzero(totals[:, 0])
    return pa.table(
        {
            "file": pa.array([centers.column("file")[0].as_py()] * (len(met) * (width + 1)) if len(met) else [], pa.string()),
            "center_key": pa.array([keys[usable[i]] for i in met for _ in range(width + 1)], pa.string()),
            "position": pa.array(np.tile(np.arange(width + 1), len(met)), pa.int64()),
            "total": pa.array(totals[met].ravel(), pa.float64()),
        }
    )


def _one_round(centers: DataFrame, points: DataFrame) -> DataFrame:
    """Centers with points at their mean, the others where they were, and whether nothing of their file moved."""
    spread = F.explode(F.sequence(F.lit(0), F.col("buckets") - 1)).alias("bucket")
    own = centers.join(points.select("file", "buckets").distinct(), "file").select("file", "center_key", "coords", spread)
    totals = (
        points.join(centers.select("file").distinct(), "file", "left_semi").groupBy("file", "bucket")
        .cogroup(own.groupBy("file", "bucket"))
        .applyInArrow(_point_sums, "file string, center_key string, position long, total double")
        .groupBy("file", "center_key", "position").agg(F.sum("total").alias("total"))
    )
    sums = totals.groupBy("file", "center_key").agg(F.sort_array(F.collect_list(F.struct("position", "total"))).alias("_sums"))
    n = F.col("_sums")[0]["total"]
    mean = F.transform(F.slice("_sums", 2, F.size("_sums") - 1), lambda s: s["total"] / n)
    moved = centers.join(sums, ["file", "center_key"], "left").select(
        "file",
        "center_key",
        F.coalesce(mean, "coords").alias("coords"),
        F.coalesce(n, F.lit(0.0)).cast("bigint").alias("n_points"),
        (~F.coalesce(mean, "coords").eqNullSafe(F.col("coords"))).alias("_moved"),
    )
    at_rest = moved.groupBy("file").agg((~F.bool_or("_moved")).alias("settled"))
    return moved.drop("_moved").join(at_rest, "file")


def refine_centers(centers: DataFrame, points: DataFrame) -> DataFrame:
    """``file, center_key, coords, n_points``: the centers once no point of their file changes its center.

    Every point joins the center at the least squared distance, of equally
    near ones the first key in code-point order; then each center with points
    moves to their mean.  Centers with a NaN or infinite value get no points
    and stay, as do centers without points.  Files that have settled take no
    part in later rounds.
    """
    checkpoint_root(centers.sparkSession)
    counted = points.groupBy("file").agg((F.floor(F.count(F.lit(1)) / TASK_POINTS) + 1).cast("int").alias("buckets"))
    bucket = F.pmod(F.xxhash64("user_id"), F.col("buckets")).cast("int").alias("bucket")
    points = points.join(counted, "file").select("file", "positions", "plays", "buckets", bucket).checkpoint()
    found = centers.select("file", "center_key", "coords", F.lit(0).cast("bigint").alias("n_points"), F.lit(False).alias("settled"))
    found = found.checkpoint()
    while True:
        open_ = found.where(~F.col("settled"))
        if open_.isEmpty():
            return found.drop("settled")
        found = found.where("settled").unionByName(_one_round(open_.drop("n_points", "settled"), points)).checkpoint()
