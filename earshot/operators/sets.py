"""Merging stored audiences and signatures with new plays.

Stored listener sets and signatures come from earlier runs (see
:mod:`earshot.sources.saved`); merging is a per-artist set union or a
slot-wise minimum, so it is idempotent and independent of input order.
Unions are computed on exploded ``(artist, user)`` edges, made distinct on
a shuffle keyed by both columns, so no task merges whole arrays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators.minhash import merge_signatures as merge_signature_tables
from earshot.operators.minhash import minhash_signatures, signatures_from_edges
from earshot.operators.plays import artist_user_pairs


def set_edges(sets: DataFrame) -> DataFrame:
    """``artist, user_id`` edges of stored sets; an empty set gives a null user."""
    return sets.select("artist", F.explode_outer("users").alias("user_id"))


def sets_from_nullable_edges(edges: DataFrame) -> DataFrame:
    """``artist, users, n_users``; null users keep an artist with an empty set."""
    return (
        edges.distinct()
        .groupBy("artist")
        .agg(F.array_sort(F.collect_list("user_id")).alias("users"))
        .withColumn("n_users", F.size("users").cast("bigint"))
    )


def merge_listener_sets(*edge_tables: DataFrame) -> DataFrame:
    """Per-artist union of any number of ``artist, user_id`` edge tables."""
    if not edge_tables:
        raise ValueError("merge_listener_sets needs at least one table")
    union = edge_tables[0].select("artist", "user_id")
    for t in edge_tables[1:]:
        union = union.unionByName(t.select("artist", "user_id"))
    return sets_from_nullable_edges(union)


def merge_sets_with_plays(stored_sets: DataFrame, listens: DataFrame) -> DataFrame:
    """Stored sets united with the Java-trimmed listeners of the play log."""
    return merge_listener_sets(set_edges(stored_sets), artist_user_pairs(listens, trim=True))


def merge_signatures_with_plays(stored_signatures: DataFrame, listens: DataFrame) -> DataFrame:
    """Stored signatures folded with the play log's signatures (slot-wise min)."""
    return merge_signature_tables(stored_signatures, minhash_signatures(listens))


def merge_signatures_with_edges(stored_signatures: DataFrame, edges: DataFrame) -> DataFrame:
    """Stored signatures folded with signatures of new ``artist, user_id`` edges."""
    return merge_signature_tables(stored_signatures, signatures_from_edges(edges))


# Reference SQL (DuckDB, tables as views) for the merges above.
def _merge_sets_sql() -> str:
    from earshot.functions.javaish import JAVA_TRIM_DUCKDB
    from earshot.sources.saved import READ_LISTENER_SETS_SQL

    return f"""
WITH s AS ({READ_LISTENER_SETS_SQL}),
e AS (SELECT artist, unnest(users) AS u FROM s
      UNION ALL SELECT artist, NULL FROM s
      UNION ALL SELECT artist, {JAVA_TRIM_DUCKDB.format(u='user_id')} FROM listens WHERE artist IS NOT NULL)
SELECT artist, coalesce(list_sort(list(DISTINCT u) FILTER (WHERE u IS NOT NULL)), []::VARCHAR[]) AS users,
       count(DISTINCT u)::BIGINT AS n_users
FROM e GROUP BY artist
"""


def _merge_signatures_sql() -> str:
    from earshot.operators.minhash import MINHASH_SIGNATURES_SQL
    from earshot.sources.saved import READ_SIGNATURE_LINES_SQL

    mins = ", ".join(f"min(signature[{i + 1}])" for i in range(20))
    return f"""
WITH u AS (SELECT artist, signature FROM ({READ_SIGNATURE_LINES_SQL})
           UNION ALL SELECT artist, signature FROM ({MINHASH_SIGNATURES_SQL}))
SELECT artist, [{mins}]::BIGINT[] AS signature FROM u GROUP BY artist
"""


def _signatures_from_sets_sql() -> str:
    from earshot.functions.minhash import EMPTY_SLOT, duckdb_signature_sql
    from earshot.sources.saved import READ_LISTENER_SETS_SQL

    empty = ", ".join([str(EMPTY_SLOT)] * 20)
    edges = f"SELECT artist, unnest(users) AS u FROM ({READ_LISTENER_SETS_SQL})"
    return f"""
SELECT a.artist, coalesce(g.signature, [{empty}]::BIGINT[]) AS signature
FROM (SELECT DISTINCT artist FROM ({READ_LISTENER_SETS_SQL})) a
LEFT JOIN ({duckdb_signature_sql(edges)}) g USING (artist)
"""


MERGE_LISTENER_SETS_SQL = _merge_sets_sql()
MERGE_SIGNATURES_SQL = _merge_signatures_sql()
SIGNATURES_FROM_SETS_SQL = _signatures_from_sets_sql()
