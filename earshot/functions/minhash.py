"""MinHash slot expressions for the 20-slot "classic" family.

Slot ``i`` of a user's hash vector is ``((A[i] * x + B[i]) % 1009) % 1000``
where ``x`` is the user's Java hash code and ``%`` keeps the sign of the
dividend (Spark's ``%`` does, ``pmod`` would not).  An artist's signature is
the slot-wise minimum over its users; the empty set is ``EMPTY_SLOT`` in
every slot.  Values of non-empty signatures lie in -999..999.

A second family, ``xxhash64``, seeds Spark's xxhash64 with the slot number.
It does not collapse users whose hash codes agree modulo 1009, so it is the
better estimator on large audiences; it cannot reproduce saved signatures.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUM_SLOTS = 20

# Multipliers: the first 20 primes (2 .. 71).
A = [2, 3, 5, 7, 11, 13, 17, 19, 23, 29, 31, 37, 41, 43, 47, 53, 59, 61, 67, 71]
# Offsets: the next 20 primes (73 .. 173).
B = [73, 79, 83, 89, 97, 101, 103, 107, 109, 113, 127, 131, 137, 139, 149, 151, 157, 163, 167, 173]

PRIME_MOD = 1009
RANGE_MOD = 1000

# Long.MAX_VALUE: the value of every slot of an empty set's signature.
EMPTY_SLOT = 9223372036854775807

FAMILIES = ("classic", "xxhash64")


def slot_column(i: int) -> str:
    return f"h{i}"


def slot_hash(code: Column, i: int) -> Column:
    """Slot ``i`` of the classic family for a bigint hash-code column."""
    return ((F.lit(A[i]) * code + F.lit(B[i])) % PRIME_MOD) % RANGE_MOD


def slot_hashes(code_col: str = "code", user_col: str = "user_id", family: str = "classic") -> list[Column]:
    """The ``NUM_SLOTS`` hash columns ``h0 .. h19`` for one user row."""
    if family == "classic":
        code = F.col(code_col).cast("bigint")
        return [slot_hash(code, i).alias(slot_column(i)) for i in range(NUM_SLOTS)]
    if family == "xxhash64":
        return [F.xxhash64(F.lit(i), F.col(user_col)).alias(slot_column(i)) for i in range(NUM_SLOTS)]
    raise ValueError(f"unknown hash family {family!r}; expected one of {FAMILIES}")


def min_slots() -> list[Column]:
    """Aggregate expressions: the minimum of each slot column."""
    return [F.min(slot_column(i)).alias(slot_column(i)) for i in range(NUM_SLOTS)]


def slots_to_signature(empty_if_null: bool = False) -> Column:
    """Pack ``h0 .. h19`` into one ``array<bigint>`` column named signature."""
    parts = []
    for i in range(NUM_SLOTS):
        c = F.col(slot_column(i)).cast("bigint")
        if empty_if_null:
            c = F.coalesce(c, F.lit(EMPTY_SLOT))
        parts.append(c)
    return F.array(*parts).alias("signature")


def signature_slots(sig: str = "signature") -> list[Column]:
    """Unpack a signature array into ``h0 .. h19``."""
    return [F.col(sig).getItem(i).alias(slot_column(i)) for i in range(NUM_SLOTS)]


def min_signature_slots(sig: str = "signature") -> list[Column]:
    """Aggregate expressions: slot-wise minimum of a signature column."""
    return [F.min(F.col(sig).getItem(i)).alias(slot_column(i)) for i in range(NUM_SLOTS)]


def matching_slots(left: Column, right: Column) -> Column:
    """Number of positions where two 20-slot signatures agree (an int).

    Unrolled into plain comparisons so it stays in generated code.
    """
    total = None
    for i in range(NUM_SLOTS):
        term = F.when(left.getItem(i) == right.getItem(i), F.lit(1)).otherwise(F.lit(0))
        total = term if total is None else total + term
    return total.cast("int")


def minhash_distance(matches: Column) -> Column:
    """``1 - matches / 20`` as a double."""
    return F.lit(1.0) - matches.cast("double") / F.lit(float(NUM_SLOTS))


def duckdb_signature_sql(edges_sql: str) -> str:
    """Reference SQL (DuckDB): ``artist, signature`` from an edge query.

    ``edges_sql`` selects ``artist, u`` with users already trimmed.
    """
    from earshot.functions.javaish import JAVA_HASH_DUCKDB

    mins = ", ".join(f"min((({a} * x + {b}) % 1009) % 1000) AS h{i}" for i, (a, b) in enumerate(zip(A, B)))
    sig = ", ".join(f"h{i}" for i in range(NUM_SLOTS))
    return (
        f"WITH e AS ({edges_sql}), "
        f"c AS (SELECT u, {JAVA_HASH_DUCKDB.format(u='u')} AS x FROM (SELECT DISTINCT u FROM e)), "
        f"s AS (SELECT e.artist, {mins} FROM e JOIN c USING (u) GROUP BY e.artist) "
        f"SELECT artist, [{sig}]::BIGINT[] AS signature FROM s"
    )
