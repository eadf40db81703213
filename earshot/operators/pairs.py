"""Similar artist pairs without comparing all pairs.

* :func:`all_pairs_jaccard` and the reports of nearest artists count exact
  overlaps where two audiences meet, see :mod:`earshot.operators.overlaps`.
* :func:`all_pairs_minhash` is exact as well: if two signatures agree in at
  least ``m`` slots and the slots are split into ``m - 1`` bands, some band
  holds two agreeing slots (pigeonhole), so keys made of every pair of
  slots within a band find every qualifying pair.
* :func:`lsh_candidate_pairs` is the approximate variant: banded LSH over
  xxhash64 signatures, then exact verification.
* :func:`connected_components` labels each node with the smallest name of
  its component by iterated min-label propagation with pointer jumping,
  checkpointing the labels every round to cut the lineage.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.minhash import NUM_SLOTS, matching_slots, minhash_distance
from earshot.operators.minhash import minhash_signatures
from earshot.operators.overlaps import (
    agreeing_pairs,
    audience_groups,
    audiences,
    group_links,
    in_name_order,
    listener_numbers,
    named_pairs,
    nearest_groups,
    numbered_audiences,
)
from earshot.operators.plays import listener_edges
from earshot.operators.similarity import jaccard_distance
from earshot.operators.sketches import wide_signatures
from earshot.session import checkpoint_root

# Slack for float rounding when turning a distance limit into set sizes.
_EPS = 1e-9


def all_pairs_jaccard(listens: DataFrame, max_distance: float = 0.85) -> DataFrame:
    """``artist_a, artist_b, shared, distance`` of artists sharing an untrimmed listener at exact distance below ``max_distance``."""
    return named_pairs(audiences(listener_edges(listens)), max_distance)


def _band_keys(min_matches: int) -> list[list[int]]:
    """Slots, or pairs of slots, of which two signatures share one if they agree in ``min_matches`` slots."""
    if min_matches <= 1:
        return [[i] for i in range(NUM_SLOTS)]
    bands = min(min_matches - 1, NUM_SLOTS // 2)
    size, extra = divmod(NUM_SLOTS, bands)
    out, start = [], 0
    for b in range(bands):
        width = size + (1 if b < extra else 0)
        slots = list(range(start, start + width))
        start += width
        out.extend([[i, j] for k, i in enumerate(slots) for j in slots[k + 1:]])
    return out


def _min_matches(max_distance: float) -> int:
    return max(0, math.ceil(NUM_SLOTS * (1.0 - max_distance) - _EPS))


def _signature_sets(listens: DataFrame, min_matches: int) -> DataFrame:
    """``artist, signature`` with slots as small integers."""
    if min_matches <= 0:
        raise ValueError("a limit that every pair meets would list all pairs; use a smaller limit")
    return minhash_signatures(listens).select("artist", F.col("signature").cast("array<smallint>").alias("signature"))


def all_pairs_minhash(listens: DataFrame, max_distance: float = 0.65) -> DataFrame:
    """``artist_a, artist_b, matches, distance`` over classic 20-slot signatures."""
    checkpoint_root(listens.sparkSession)
    m = _min_matches(max_distance)
    found = agreeing_pairs(_signature_sets(listens, m).checkpoint(), m, _band_keys(m))
    return found.withColumn("distance", minhash_distance(F.col("matches"))).where(F.col("distance") <= max_distance)


def jaccard_for_pairs(listens: DataFrame, min_matches: int = 7) -> DataFrame:
    """Exact distance for every pair whose signatures agree in ``min_matches`` slots."""
    sets = _signature_sets(listens, min_matches).join(audiences(listener_edges(listens)), "artist").checkpoint()
    return agreeing_pairs(sets, min_matches, _band_keys(min_matches))


def minhash_for_pairs(listens: DataFrame, max_distance: float = 0.85) -> DataFrame:
    """MinHash estimate for every pair below an exact distance, to measure its error."""
    slots = minhash_signatures(listens).select("artist", F.col("signature").cast("array<smallint>").alias("signature"))
    sets = audiences(listener_edges(listens)).join(slots, "artist").checkpoint()
    return named_pairs(sets, max_distance).select(
        "artist_a", "artist_b", F.col("distance").alias("exact_distance"), minhash_distance(F.col("matches")).alias("minhash_distance")
    )


def lsh_candidate_pairs(
    listens: DataFrame, max_distance: float = 0.85, bands: int = 16, rows_per_band: int = 4
) -> DataFrame:
    """Approximate similar pairs: banded LSH on xxhash64 signatures, verified exactly.

    A pair at Jaccard similarity ``s`` becomes a candidate with probability
    ``1 - (1 - s**rows_per_band) ** bands``: with the defaults 0.988 at 0.7
    and 0.12 at 0.3.  Every returned row is an exact distance below
    ``max_distance``; some qualifying low-similarity pairs may be missing.
    Identical audiences, which would meet in every band, are compared as one.
    """
    edges = listener_edges(listens)
    numbers = listener_numbers(edges)
    members, groups = audience_groups(numbered_audiences(edges, numbers))
    listeners = groups.select(F.col("id").alias("artist"), F.explode("users").alias("_user")).join(numbers, "_user")
    slots = [F.col("sketch").getItem(i) for i in range(bands * rows_per_band)]
    keys = [F.xxhash64(F.lit(b), *slots[b * rows_per_band:(b + 1) * rows_per_band]) for b in range(bands)]
    signed = wide_signatures(listeners, bands * rows_per_band).select(F.col("artist").alias("id"), F.array(*keys).alias("_keys"))

    # Audiences travel with the keys, so only near pairs leave the join; one that met in several bands leaves it repeatedly.
    sets = groups.join(signed, "id").select(F.struct("size", "id").alias("_group"), "users", F.explode("_keys").alias("_key"))
    a, b = (sets.select("_key", F.col("_group").alias(f"_{x}"), F.col("users").alias(f"_users_{x}")) for x in "ab")
    shared = F.size(F.array_intersect("_users_a", "_users_b"))
    distance = jaccard_distance(shared, F.size("_users_a"), F.size("_users_b"))
    met = a.join(b, "_key").where((F.col("_a") < F.col("_b")) & (shared > 0) & (distance < F.lit(max_distance)))
    near = met.select(F.col("_a.id").alias("_a"), F.col("_b.id").alias("_b"), distance.alias("distance")).distinct()

    # The smaller group is spelled out first, which keeps the rows between the joins few.
    x, y = (members.select(F.col("id").alias(f"_{g}"), F.col("artist").alias(n)) for g, n in (("a", "_x"), ("b", "_y")))
    across = near.join(x, "_a").join(y, "_b").select(*in_name_order("_x", "_y"), "distance")
    inside = x.join(y, F.col("_a") == F.col("_b")).where((F.col("_x") < F.col("_y")) & (F.lit(0.0) < F.lit(max_distance)))
    return across.unionByName(inside.select(F.col("_x").alias("artist_a"), F.col("_y").alias("artist_b"), F.lit(0.0).alias("distance")))


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``node, component`` where component is the smallest node of its component.

    ``nodes`` has a ``node`` column; ``links`` has ``src, dst``.  Each round
    takes, for every node, the smallest label among itself and its
    neighbours, then jumps each label to its own label; labels only
    decrease, so the loop ends when a round changes nothing.  The labels
    are checkpointed each round so the plan does not grow, and the links are
    checkpointed once up front so no round recomputes them.
    """
    checkpoint_root(nodes.sparkSession)
    und = links.select("src", "dst").unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    # Materialize the links once; every round joins them again.
    und = und.checkpoint()
    labels = nodes.select("node", F.col("node").alias("label")).distinct().checkpoint()
    moved = True
    while moved:
        via = und.join(labels.select(F.col("node").alias("src"), F.col("label").alias("_nl")), "src").groupBy("dst").agg(
            F.min("_nl").alias("_m")
        )
        step = labels.join(via.withColumnRenamed("dst", "node"), "node", "left").select(
            "node", F.col("label").alias("_old"), F.least("label", F.coalesce("_m", "label")).alias("label")
        )
        parents = step.select(F.col("node").alias("label"), F.col("label").alias("_j"))
        jumped = step.join(parents, "label", "left").select(
            "node", "_old", F.least("label", F.coalesce("_j", "label")).alias("label")
        )
        jumped = jumped.checkpoint()
        moved = not jumped.where(F.col("label") != F.col("_old")).isEmpty()
        labels = jumped.select("node", "label")
    return labels.select("node", F.col("label").alias("component"))


def artist_similarity_components(listens: DataFrame, max_distance: float = 0.85) -> DataFrame:
    """``artist, component, size``: components of the exact-distance links.

    Artists with identical audiences are at distance 0.0 and always linked,
    so the components are computed over groups of them, which go by their
    first name; members inherit their group's component.
    """
    members, groups = audience_groups(audiences(listener_edges(listens)))
    cc = connected_components(groups.select(F.col("id").alias("node")), group_links(groups, max_distance))
    named = cc.join(groups.select(F.col("id").alias("component"), F.col("artist").alias("_name")), "component")
    members = members.join(named.select(F.col("node").alias("id"), F.col("_name").alias("component")), "id")
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return members.join(sizes, "component").select("artist", "component", "size")


def top_similar_artists_within(listens: DataFrame, k: int = 10, max_distance: float = 0.85) -> DataFrame:
    """For each artist, its ``k`` nearest artists at an exact distance below ``max_distance``.

    Works on groups of identical audiences, as all members of a group are
    equally far from everyone.  Ties go to the neighbor first in code-point
    order.
    """
    members, groups = audience_groups(audiences(listener_edges(listens)))
    itself = groups.select("id", F.col("id").alias("near"), F.lit(0.0).alias("distance"), F.lit(-1).cast("long").alias("nearer"))
    near = nearest_groups(groups, k, max_distance).unionByName(itself).where(F.col("distance") < max_distance)

    # A group goes by its first name, so the k + 1 nearest groups hold the k + 1 nearest artists.
    by_name = F.row_number().over(Window.partitionBy("id").orderBy("artist"))
    names = members.withColumn("_nth", by_name).where(F.col("_nth") <= k + 1)
    # Of a near group's artists, only so many are listed as the nearer ones leave places for.
    named = near.join(names.select(F.col("id").alias("near"), F.col("artist").alias("neighbor"), "_nth"), "near")
    named = named.where(F.col("_nth") <= k - F.col("nearer"))
    listed = F.slice(F.array_sort(F.collect_list(F.struct("distance", "neighbor"))), 1, k + 1).alias("_listed")
    # All members of a group share its list, each without itself.
    lists = members.join(named.groupBy("id").agg(listed), "id")
    others = F.slice(F.filter("_listed", lambda x: x["neighbor"] != F.col("artist")), 1, k)
    return lists.select("artist", F.posexplode(others).alias("_place", "_near")).select(
        "artist", (F.col("_place") + 1).alias("rank"), "_near.neighbor", "_near.distance"
    )


def top_similar_artists(listens: DataFrame, k: int = 10) -> DataFrame:
    """For each artist, its ``k`` nearest artists among those sharing a listener.

    Sharing a listener means being nearer than 1.0, see :func:`top_similar_artists_within`.
    """
    return top_similar_artists_within(listens, k, 1.0)


# Reference SQL (DuckDB, tables as views): brute-force pair enumeration.
_PAIR_OVERLAP_SQL = """
WITH e AS (SELECT DISTINCT artist, user_id FROM listens WHERE artist IS NOT NULL),
n AS (SELECT artist, count(*) AS n FROM e GROUP BY artist),
s AS (SELECT a.artist AS artist_a, b.artist AS artist_b, count(*) AS shared
      FROM e a JOIN e b ON a.user_id = b.user_id AND a.artist < b.artist GROUP BY 1, 2)
SELECT s.artist_a, s.artist_b, s.shared::BIGINT AS shared,
       1.0 - s.shared::DOUBLE / (na.n + nb.n - s.shared)::DOUBLE AS distance
FROM s JOIN n na ON na.artist = s.artist_a JOIN n nb ON nb.artist = s.artist_b
"""
ALL_PAIRS_JACCARD_SQL = f"SELECT artist_a, artist_b, shared, distance FROM ({_PAIR_OVERLAP_SQL}) WHERE distance < 0.85"


def _all_pairs_minhash_sql(min_matches: int = 7) -> str:
    from earshot.operators.minhash import MINHASH_SIGNATURES_SQL

    eq = " + ".join(f"(a.signature[{i + 1}] = b.signature[{i + 1}])::INTEGER" for i in range(NUM_SLOTS))
    return f"""
WITH s AS ({MINHASH_SIGNATURES_SQL}),
m AS (SELECT a.artist AS artist_a, b.artist AS artist_b, CAST({eq} AS INTEGER) AS matches
      FROM s a JOIN s b ON a.artist < b.artist)
SELECT artist_a, artist_b, matches, 1.0 - matches::DOUBLE / 20.0 AS distance FROM m WHERE matches >= {min_matches}
"""


ALL_PAIRS_MINHASH_SQL = _all_pairs_minhash_sql()
JACCARD_FOR_PAIRS_SQL = f"""
WITH c AS ({ALL_PAIRS_MINHASH_SQL}),
e AS (SELECT DISTINCT artist, user_id FROM listens WHERE artist IS NOT NULL),
n AS (SELECT artist, count(*) AS n FROM e GROUP BY artist),
s AS (SELECT c.artist_a, c.artist_b, count(b.user_id) AS shared
      FROM c JOIN e a ON a.artist = c.artist_a LEFT JOIN e b ON b.artist = c.artist_b AND b.user_id = a.user_id
      GROUP BY 1, 2)
SELECT c.artist_a, c.artist_b, c.matches, 1.0 - s.shared::DOUBLE / (na.n + nb.n - s.shared)::DOUBLE AS distance
FROM c JOIN s USING (artist_a, artist_b) JOIN n na ON na.artist = c.artist_a JOIN n nb ON nb.artist = c.artist_b
"""


def _minhash_for_pairs_sql() -> str:
    from earshot.operators.minhash import MINHASH_SIGNATURES_SQL

    eq = " + ".join(f"(sa.signature[{i + 1}] = sb.signature[{i + 1}])::INTEGER" for i in range(NUM_SLOTS))
    return f"""
WITH g AS ({MINHASH_SIGNATURES_SQL})
SELECT p.artist_a, p.artist_b, p.distance AS exact_distance, 1.0 - CAST({eq} AS DOUBLE) / 20.0 AS minhash_distance
FROM ({ALL_PAIRS_JACCARD_SQL}) p JOIN g sa ON sa.artist = p.artist_a JOIN g sb ON sb.artist = p.artist_b
"""


MINHASH_FOR_PAIRS_SQL = _minhash_for_pairs_sql()
