"""20-slot MinHash signatures of artist audiences.

The Java hash code is an interpreted expression costing microseconds per
row, so it is computed once per distinct user (:func:`user_codes`) and
joined to the distinct edges.  Adaptive execution measures the user table at
run time and broadcasts it when it is small; beyond that it shuffles both
sides and splits partitions of heavy users.  The per-artist minimum is a
plain ``HashAggregate`` of 20 ``min``s with a map-side partial step, so each
task ships one fixed-size row per artist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.javaish import java_hash_code, java_trim
from earshot.functions.minhash import (
    NUM_SLOTS,
    duckdb_signature_sql,
    min_signature_slots,
    min_slots,
    slot_column,
    slot_hashes,
    slots_to_signature,
)
from earshot.operators.plays import listener_edges


def user_codes(users: DataFrame, user_col: str = "user_id") -> DataFrame:
    """Distinct users with their Java hash code ``code`` (int)."""
    distinct_users = users.select(F.col(user_col).alias("user_id")).distinct()
    return distinct_users.select("user_id", java_hash_code("user_id").alias("code"))


def user_hash_vectors(users: DataFrame, family: str = "classic") -> DataFrame:
    """Distinct users with ``code`` and the slot columns ``h0 .. h19``."""
    return user_codes(users).select("user_id", "code", *slot_hashes("code", "user_id", family))


def trimmed_users(listens: DataFrame) -> DataFrame:
    return listens.select(java_trim(F.col("user_id")).alias("user_id"))


def user_hashes(listens: DataFrame, family: str = "classic") -> DataFrame:
    """The user-by-slot matrix: ``user_id, slot, hash`` for distinct trimmed users."""
    vectors = user_hash_vectors(trimmed_users(listens), family)
    slots = F.array(*[F.col(slot_column(i)) for i in range(NUM_SLOTS)])
    return vectors.select("user_id", F.posexplode(slots).alias("slot", "hash")).select(
        "user_id", F.col("slot").cast("int"), F.col("hash").cast("bigint")
    )


def signatures_from_edges(edges: DataFrame, family: str = "classic") -> DataFrame:
    """``artist, signature`` from ``(artist, user_id)`` edges (repeats harmless)."""
    vectors = user_hash_vectors(edges.select("user_id"), family).drop("code")
    return (
        edges.join(vectors, "user_id", "inner")
        .groupBy("artist")
        .agg(*min_slots())
        .select("artist", slots_to_signature())
    )


def minhash_signatures(listens: DataFrame, family: str = "classic") -> DataFrame:
    """Every non-null artist's signature over its distinct Java-trimmed users."""
    return signatures_from_edges(listener_edges(listens, trim=True), family)


def lookup_artist_signature(listens: DataFrame, artist: str, family: str = "classic") -> DataFrame:
    """One artist's signature; the name filter reaches the Parquet scan."""
    return minhash_signatures(listens.where(F.col("artist") == F.lit(artist)), family)


def signatures_from_sets(sets: DataFrame, family: str = "classic") -> DataFrame:
    """Signatures from stored ``artist, users`` rows, unioned per artist.

    An artist whose sets are all empty gets the empty signature (every slot
    ``Long.MAX_VALUE``).
    """
    edges = sets.select("artist", F.explode_outer("users").alias("user_id"))
    vectors = user_hash_vectors(edges.where(F.col("user_id").isNotNull()).select("user_id"), family).drop("code")
    return (
        edges.join(vectors, "user_id", "left")
        .groupBy("artist")
        .agg(*min_slots())
        .select("artist", slots_to_signature(empty_if_null=True))
    )


def signature_per_set(sets: DataFrame, key_cols: list[str], family: str = "classic") -> DataFrame:
    """One signature per stored set row (keyed by ``key_cols``), not per artist."""
    edges = sets.select(*key_cols, "artist", F.explode_outer("users").alias("user_id"))
    vectors = user_hash_vectors(edges.where(F.col("user_id").isNotNull()).select("user_id"), family).drop("code")
    return (
        edges.join(vectors, "user_id", "left")
        .groupBy(*key_cols, "artist")
        .agg(*min_slots())
        .select(*key_cols, "artist", slots_to_signature(empty_if_null=True))
    )


def merge_signatures(*signature_tables: DataFrame) -> DataFrame:
    """Slot-wise minimum per artist over any number of signature tables.

    Equals the signature of the union of the underlying audiences; the
    merge is idempotent and independent of order.
    """
    if not signature_tables:
        raise ValueError("merge_signatures needs at least one table")
    union = signature_tables[0].select("artist", "signature")
    for t in signature_tables[1:]:
        union = union.unionByName(t.select("artist", "signature"))
    return union.groupBy("artist").agg(*min_signature_slots()).select("artist", slots_to_signature())


def hash_collision_classes(listens: DataFrame) -> DataFrame:
    """Per distinct trimmed user: ``user_id, hash_code, class_size``.

    class_size counts users with the identical 20-slot vector.  Each slot
    depends on the code only through its remainder modulo 1009, so there are
    at most 2 * 1009 - 1 classes: the class table has a proven size bound and
    is broadcast.
    """
    vectors = user_hash_vectors(trimmed_users(listens))
    vec = F.array(*[F.col(slot_column(i)) for i in range(NUM_SLOTS)]).alias("_v")
    keyed = vectors.select("user_id", F.col("code").alias("hash_code"), vec)
    classes = keyed.groupBy("_v").agg(F.count(F.lit(1)).alias("class_size"))
    return keyed.join(F.broadcast(classes), "_v", "inner").select("user_id", "hash_code", "class_size")


# Reference SQL (DuckDB, tables as views) for the reports above.
def _trimmed_edges_sql(where: str = "artist IS NOT NULL") -> str:
    from earshot.functions.javaish import JAVA_TRIM_DUCKDB

    return f"SELECT DISTINCT artist, {JAVA_TRIM_DUCKDB.format(u='user_id')} AS u FROM listens WHERE {where}"


def _user_vectors_sql() -> str:
    from earshot.functions.javaish import JAVA_HASH_DUCKDB, JAVA_TRIM_DUCKDB
    from earshot.functions.minhash import A, B

    slots = ", ".join(f"((({a} * x + {b}) % 1009) % 1000)" for a, b in zip(A, B))
    return (
        f"WITH u AS (SELECT DISTINCT {JAVA_TRIM_DUCKDB.format(u='user_id')} AS user_id FROM listens), "
        f"c AS (SELECT user_id, {JAVA_HASH_DUCKDB.format(u='user_id')} AS x FROM u) "
        f"SELECT user_id, CAST(x AS INTEGER) AS hash_code, [{slots}]::BIGINT[] AS v FROM c"
    )


MINHASH_SIGNATURES_SQL = duckdb_signature_sql(_trimmed_edges_sql())
LOOKUP_ARTIST_SIGNATURE_SQL = duckdb_signature_sql(_trimmed_edges_sql("artist = 'Orrin Saltmarsh'"))
USER_HASHES_SQL = (
    f"SELECT user_id, CAST(s - 1 AS INTEGER) AS slot, v[s] AS hash "
    f"FROM ({_user_vectors_sql()}) CROSS JOIN range(1, {NUM_SLOTS + 1}) t(s)"
)
HASH_COLLISION_CLASSES_SQL = (
    f"SELECT user_id, hash_code, count(*) OVER (PARTITION BY v)::BIGINT AS class_size FROM ({_user_vectors_sql()})"
)
