"""Distances from every artist's audience to one anchor artist's.

Exact Jaccard distance is ``1.0 - |A∩B| / |A∪B|`` in doubles, computed as
one minus the quotient (so ``1 - 2/11`` prints 0.8181818181818181); two
empty sets are at 1.0.  The exact path builds no sets: it marks the edges of
the anchor's listeners with a join, counts per artist, and takes the
anchor's audience size as a scalar subquery.  The MinHash estimate is
``1 - matches / 20``, comparing slots with the anchor's signature, which is
also a scalar subquery.  A missing anchor fails the query lazily with an
error instead of returning rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.minhash import matching_slots, minhash_distance
from earshot.operators.minhash import minhash_signatures
from earshot.operators.plays import listener_edges


def _missing_anchor(anchor: str) -> Column:
    return F.raise_error(F.lit(f"anchor artist not found: {anchor!r}"))


def jaccard_distance(shared: Column, n_a: Column, n_b: Column) -> Column:
    """``1.0 - shared / (n_a + n_b - shared)``; 1.0 when both sets are empty."""
    union = n_a + n_b - shared
    return F.when(union == 0, F.lit(1.0)).otherwise(F.lit(1.0) - shared.cast("double") / union.cast("double"))


def anchor_overlap(edges: DataFrame, anchor: str) -> DataFrame:
    """``artist, shared, n_users, anchor_users`` for every artist of ``edges``.

    ``edges`` must be distinct ``(artist, user_id)`` pairs.  The anchor's
    listeners are joined to all edges on the user; adaptive execution
    broadcasts them when the measured size allows, otherwise it shuffles and
    splits skewed user partitions.
    """
    anchor_users = edges.where(F.col("artist") == F.lit(anchor)).select("user_id")
    n = F.count(F.lit(1))
    # The check runs inside the one-row subquery, which is evaluated once.
    n_anchor = anchor_users.agg(F.when(n > 0, n).otherwise(_missing_anchor(anchor))).scalar()
    marked = edges.join(anchor_users.withColumn("_hit", F.lit(1)), "user_id", "left")
    per_artist = marked.groupBy("artist").agg(
        F.count("_hit").alias("shared"), F.count(F.lit(1)).alias("n_users")
    )
    # The condition keeps the check alive where no one reads ``anchor_users``.
    return per_artist.where(n_anchor > 0).select("artist", "shared", "n_users", n_anchor.alias("anchor_users"))


def jaccard_to_anchor(listens: DataFrame, anchor: str) -> DataFrame:
    """``artist, distance``: exact distance of every artist to the anchor."""
    o = anchor_overlap(listener_edges(listens), anchor)
    return o.select("artist", jaccard_distance(F.col("shared"), F.col("n_users"), F.col("anchor_users")).alias("distance"))


def close_artists_exact(listens: DataFrame, anchor: str, max_distance: float = 0.85) -> DataFrame:
    """Artists strictly below ``max_distance``; the anchor is kept at 0.0."""
    return jaccard_to_anchor(listens, anchor).where(F.col("distance") < F.lit(max_distance))


def count_close_artists(listens: DataFrame, anchor: str, max_distance: float = 0.85) -> DataFrame:
    """One row: ``n`` close artists, the anchor counted."""
    return close_artists_exact(listens, anchor, max_distance).agg(F.count(F.lit(1)).alias("n"))


def anchor_shared_listeners(listens: DataFrame, anchor: str) -> DataFrame:
    """Artists sharing at least one listener with the anchor, anchor included."""
    return anchor_overlap(listener_edges(listens), anchor).where(F.col("shared") > 0)


def minhash_to_signature(signatures: DataFrame, anchor: str) -> DataFrame:
    """``artist, matches, distance`` against the anchor's signature."""
    anchor_sig = (
        signatures.where(F.col("artist") == F.lit(anchor))
        .agg(F.coalesce(F.first("signature"), _missing_anchor(anchor)))
        .scalar()
    )
    with_anchor = signatures.where(F.size(anchor_sig) > 0).select("artist", "signature", anchor_sig.alias("_anchor"))
    matches = matching_slots(F.col("signature"), F.col("_anchor"))
    return with_anchor.select("artist", matches.alias("matches")).withColumn(
        "distance", minhash_distance(F.col("matches"))
    )


def minhash_to_anchor(listens: DataFrame, anchor: str, family: str = "classic") -> DataFrame:
    """Estimated distance of every artist's signature to the anchor's."""
    return minhash_to_signature(minhash_signatures(listens, family), anchor)


def close_artists_minhash(
    listens: DataFrame, anchor: str, max_distance: float = 0.65, family: str = "classic"
) -> DataFrame:
    """Artists at estimated distance at most ``max_distance`` (7 of 20 slots)."""
    return (
        minhash_to_anchor(listens, anchor, family)
        .where(F.col("distance") <= F.lit(max_distance))
        .select("artist", "distance")
    )


def exact_vs_minhash_to_anchor(listens: DataFrame, anchor: str) -> DataFrame:
    """Exact distance, MinHash estimate and their difference, per artist."""
    exact = jaccard_to_anchor(listens, anchor).withColumnRenamed("distance", "exact_distance")
    est = minhash_to_anchor(listens, anchor).select("artist", F.col("distance").alias("minhash_distance"))
    return exact.join(est, "artist", "full_outer").select(
        "artist",
        "exact_distance",
        "minhash_distance",
        (F.col("minhash_distance") - F.col("exact_distance")).alias("error"),
    )


# Reference SQL (DuckDB, tables as views) for the reports above, with the
# default anchor.
def _anchor_overlap_sql(anchor: str = "Orrin Saltmarsh") -> str:
    a = anchor.replace("'", "''")
    return f"""
WITH e AS (SELECT DISTINCT artist, user_id FROM listens WHERE artist IS NOT NULL),
b AS (SELECT user_id FROM e WHERE artist = '{a}'),
nb AS (SELECT count(*) AS nb FROM b),
o AS (SELECT e.artist, count(b.user_id) AS shared, count(*) AS n_users
      FROM e LEFT JOIN b ON e.user_id = b.user_id GROUP BY e.artist)
SELECT o.artist, o.shared::BIGINT AS shared, o.n_users::BIGINT AS n_users,
       (CASE WHEN nb.nb = 0 THEN error('anchor artist not found') ELSE nb.nb END)::BIGINT AS anchor_users,
       1.0 - o.shared::DOUBLE / (o.n_users + nb.nb - o.shared)::DOUBLE AS distance
FROM o, nb
"""


def _minhash_anchor_sql(anchor: str = "Orrin Saltmarsh") -> str:
    from earshot.operators.minhash import MINHASH_SIGNATURES_SQL

    a = anchor.replace("'", "''")
    eq = " + ".join(f"(s.signature[{i + 1}] = t.signature[{i + 1}])::INTEGER" for i in range(20))
    return f"""
WITH s AS ({MINHASH_SIGNATURES_SQL}),
t AS (SELECT CASE WHEN count(*) = 0 THEN error('anchor artist not found') ELSE first(signature) END AS signature
      FROM s WHERE artist = '{a}')
SELECT s.artist, CAST({eq} AS INTEGER) AS matches, 1.0 - CAST({eq} AS DOUBLE) / 20.0 AS distance FROM s, t
"""


JACCARD_TO_ANCHOR_SQL = f"SELECT artist, distance FROM ({_anchor_overlap_sql()})"
CLOSE_ARTISTS_EXACT_SQL = f"SELECT artist, distance FROM ({_anchor_overlap_sql()}) WHERE distance < 0.85"
COUNT_CLOSE_ARTISTS_SQL = f"SELECT count(*)::BIGINT AS n FROM ({_anchor_overlap_sql()}) WHERE distance < 0.85"
ANCHOR_SHARED_LISTENERS_SQL = (
    f"SELECT artist, shared, n_users, anchor_users FROM ({_anchor_overlap_sql()}) WHERE shared > 0"
)
MINHASH_TO_ANCHOR_SQL = _minhash_anchor_sql()
CLOSE_ARTISTS_MINHASH_SQL = f"SELECT artist, distance FROM ({_minhash_anchor_sql()}) WHERE distance <= 0.65"
EXACT_VS_MINHASH_TO_ANCHOR_SQL = f"""
SELECT x.artist, x.distance AS exact_distance, m.distance AS minhash_distance, m.distance - x.distance AS error
FROM ({_anchor_overlap_sql()}) x FULL JOIN ({_minhash_anchor_sql()}) m USING (artist)
"""
