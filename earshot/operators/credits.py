"""Plays of collaborations credited to the artists that their names list."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEPARATORS = (" & ", " feat. ")


def name_parts(names: DataFrame, separators: tuple[str, ...] = SEPARATORS) -> DataFrame:
    """``artist, part``: every stretch of a name from one separator to another, without the whole name.

    A stretch may hold separators itself: ``A & B feat. C`` has the parts
    ``A``, ``B``, ``C``, ``A & B`` and ``B feat. C``.
    """
    ahead = "|".join("\\Q" + s + "\\E" for s in separators)
    joint = names.where(F.col("artist").rlike("|".join(map(re.escape, separators)))).select("artist").distinct()
    # Cut before each separator, so a piece starts with the separator that precedes it.
    pieces = joint.select("artist", F.split("artist", f"(?={ahead})").alias("_pieces"))
    count = F.size("_pieces")
    begins = pieces.select("artist", "_pieces", F.explode(F.sequence(F.lit(1), count)).alias("_from"))
    rest = F.array_join(F.slice("_pieces", F.col("_from"), count), "")
    skips = [F.when(F.col("_from") == 1, F.lit(0)), *[F.when(F.startswith(rest, F.lit(s)), F.lit(len(s))) for s in separators]]
    begins = begins.select("*", F.explode(F.array_compact(F.array(*skips))).alias("_skip"))
    ends = begins.select("*", F.explode(F.sequence(F.col("_from"), count)).alias("_to"))
    stretch = F.array_join(F.slice("_pieces", F.col("_from"), F.col("_to") - F.col("_from") + 1), "")
    parts = ends.select("artist", F.substring(stretch, F.col("_skip") + 1, F.length(stretch)).alias("part"))
    return parts.where((F.col("part") != "") & (F.col("part") != F.col("artist"))).distinct()


def collaboration_credits(listens: DataFrame, separators: tuple[str, ...] = SEPARATORS) -> DataFrame:
    """``artist, own_plays, shared_plays, listeners``: plays of each name and of the collaborations that list it.

    A play is shared with every artist whose whole name is a part of the
    played name, see :func:`name_parts`.  Names and listener ids match
    exactly; listeners are counted once over both kinds of plays.  Plays are
    counted per artist and listener first, so a much played collaboration is
    joined with its parts once for each listener and not for each play.
    """
    played = listens.where(F.col("artist").isNotNull()).groupBy("artist", "user_id").agg(F.count(F.lit(1)).alias("own"))
    names = listens.where(F.col("artist").isNotNull()).select("artist").distinct()
    known = name_parts(names, separators).join(names.withColumnRenamed("artist", "part"), "part", "left_semi")
    shared = played.join(known, "artist").select(F.col("part").alias("artist"), "user_id", F.lit(0).alias("own"), F.col("own").alias("shared"))
    both = played.withColumn("shared", F.lit(0)).unionByName(shared)
    listeners = both.groupBy("artist", "user_id").agg(F.sum("own").alias("own"), F.sum("shared").alias("shared"))
    return listeners.groupBy("artist").agg(
        F.sum("own").alias("own_plays"), F.sum("shared").alias("shared_plays"), F.count(F.lit(1)).alias("listeners")
    )
