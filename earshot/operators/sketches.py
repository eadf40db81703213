"""Approximate answers from fixed-size sketches.

* Distinct listeners per artist: a HyperLogLog sketch, a few kilobytes of
  state per artist whatever its audience.
* Jaccard distance to an anchor: MinHash with 128 xxhash64 slots per
  artist; the estimate's standard error is at most ``0.5 / sqrt(128)``
  (about 0.044), whatever the audience sizes.
* Quantiles of plays per listener: Greenwald-Khanna summaries
  (``percentile_approx``) with a rank error of ``1 / accuracy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators.minhash import user_codes
from earshot.operators.plays import listener_edges

SKETCH_SLOTS = 128


def approx_listener_counts(listens: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """``artist, est_users``: estimated distinct untrimmed listeners.

    One HyperLogLog sketch per artist, of ``2**sketch_bits`` registers at
    most.  Small audiences are kept as a short list of hashes, so their
    estimates are all but exact; large ones err by about 1 %.
    """
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(sketch_bits)))
    named = listens.where(F.col("artist").isNotNull())
    return named.groupBy("artist").agg(sketch.cast("double").alias("est_users"))


def wide_signatures(edges: DataFrame, slots: int = SKETCH_SLOTS) -> DataFrame:
    """``artist, sketch array<bigint>``: per-slot minimum of seeded xxhash64 values.

    The hashes are computed once per distinct user, then joined to the edges
    and reduced with ``slots`` plain ``min`` aggregates.
    """
    users = user_codes(edges.select("user_id")).select(
        "user_id", *[F.xxhash64(F.lit(i), F.col("user_id")).alias(f"x{i}") for i in range(slots)]
    )
    mins = [F.min(f"x{i}").alias(f"x{i}") for i in range(slots)]
    return (
        edges.join(users, "user_id")
        .groupBy("artist")
        .agg(*mins)
        .select("artist", F.array(*[F.col(f"x{i}") for i in range(slots)]).alias("sketch"))
    )


def estimated_jaccard_to_anchor(listens: DataFrame, anchor: str, slots: int = SKETCH_SLOTS) -> DataFrame:
    """``artist, est_distance``: MinHash estimate over distinct trimmed listeners.

    Fails if the anchor has no play.
    """
    sk = wide_signatures(listener_edges(listens, trim=True), slots)
    missing = F.raise_error(F.lit(f"anchor artist not found: {anchor!r}"))
    anchor_sk = sk.where(F.col("artist") == F.lit(anchor)).agg(F.coalesce(F.first("sketch"), missing)).scalar()
    # The condition keeps the check alive where no one reads the distance.
    with_anchor = sk.where(F.size(anchor_sk) > 0).select("artist", "sketch", anchor_sk.alias("_a"))
    equal = F.zip_with("sketch", "_a", lambda x, y: F.when(x == y, F.lit(1)).otherwise(F.lit(0)))
    matches = F.aggregate(equal, F.lit(0), lambda acc, e: acc + e)
    return with_anchor.select("artist", (F.lit(1.0) - matches.cast("double") / F.lit(float(slots))).alias("est_distance"))


QUANTILES = (0.5, 0.9, 0.99)


def approx_plays_per_user_quantiles(listens: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``q, plays`` for q in 0.5, 0.9, 0.99 over plays per user as stored."""
    per_user = listens.groupBy("user_id").agg(F.count(F.lit(1)).alias("plays"))
    qs = F.percentile_approx("plays", list(QUANTILES), accuracy)
    arr = per_user.agg(qs.alias("_v"))
    return arr.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("_v").alias("plays"))).alias("_z")
    ).select(F.col("_z.q").cast("double").alias("q"), F.col("_z.plays").cast("bigint").alias("plays"))
