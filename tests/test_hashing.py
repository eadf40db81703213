from pyspark.sql import functions as F

from earshot.functions.javaish import java_hash_code, java_trim
from earshot.operators import minhash
from earshot.functions.minhash import EMPTY_SLOT
from tests.conftest import listens_df

HASH_CODES = {
    "": 0,
    "user": 3599307,
    "user_000002": -2133010186,
    "坂本龍一": 692139453,
    "😀": 1772899,
    "polygenelubricants": -2147483648,
}

ANCHOR_USERS = ["user_000002", "user_000095", "user_000348", "user_000603", "user_000906", "user_000934"]


def test_java_hash_code_matches_string_hash(spark):
    df = spark.createDataFrame([(k,) for k in HASH_CODES], "user_id string")
    got = {r[0]: r[1] for r in df.select("user_id", java_hash_code("user_id")).collect()}
    assert got == HASH_CODES


def test_java_trim_keeps_no_break_space(spark):
    df = spark.createDataFrame([(" \tuser_1\r ",), (" user_2",), ("   ",)], "u string")
    got = [r[0] for r in df.select(java_trim(F.col("u"))).collect()]
    assert got == ["user_1", " user_2", ""]


def _signature(spark, users):
    df = listens_df(spark, [(u, "A") for u in users])
    return minhash.minhash_signatures(df).collect()[0]["signature"]


def test_signature_of_single_bracketed_token(spark):
    # The hash vector of the one string "[user_000603".
    assert _signature(spark, ["[user_000603"]) == [
        665, 967, 554, 143, 326, 922, 90, 686, 863, 625, 222, 993, 165, 759, 944, 704, 468, 57, 828, 0
    ]


def test_signature_of_six_listeners(spark):
    assert _signature(spark, ANCHOR_USERS * 2) == [
        -615, -953, -984, -544, -660, -857, -713, -805, -995, -782, -838, -980, -976, -934, -930, -928, -968, -796, -812, -770
    ]


def test_single_user_vectors(spark):
    assert _signature(spark, ["user_000001"]) == [
        -589, -914, -563, -210, -517, -166, -479, -128, -441, -405, -44, -8, -317, -977, -273, -239, -201, -857, -821, -121
    ]
    assert _signature(spark, [" user_001000 "]) == [
        -540, -336, -945, -543, -752, -352, -567, -167, -382, -199, -798, -615, -826, -428, -635, -454, -269, -876, -693, -904
    ]


def test_sets_path_equals_plays_path_and_empty_set(spark):
    df = listens_df(spark, [(u, "A") for u in ANCHOR_USERS] + [("user_000001", "B")])
    from_plays = {r["artist"]: r["signature"] for r in minhash.minhash_signatures(df).collect()}
    sets = spark.createDataFrame(
        [("A", ANCHOR_USERS[:3]), ("A", ANCHOR_USERS[3:]), ("B", ["user_000001"]), ("E", [])],
        "artist string, users array<string>",
    )
    from_sets = {r["artist"]: r["signature"] for r in minhash.signatures_from_sets(sets).collect()}
    assert from_sets["A"] == from_plays["A"]
    assert from_sets["B"] == from_plays["B"]
    assert from_sets["E"] == [EMPTY_SLOT] * 20


def test_merge_is_idempotent_and_equals_union(spark):
    left = listens_df(spark, [(u, "A") for u in ANCHOR_USERS[:2]])
    right = listens_df(spark, [(u, "A") for u in ANCHOR_USERS[2:]])
    merged = minhash.merge_signatures(minhash.minhash_signatures(left), minhash.minhash_signatures(right))
    twice = minhash.merge_signatures(merged, merged)
    assert merged.collect()[0]["signature"] == _signature(spark, ANCHOR_USERS)
    assert twice.collect() == merged.collect()


def test_user_hashes_rows_and_collision_classes(spark):
    df = listens_df(spark, [(f"user_{i:06d}", "A") for i in range(1, 1001)])
    rows = minhash.user_hashes(df)
    assert rows.count() == 20 * 1000
    assert rows.where("hash > 0").count() == 0
    classes = minhash.hash_collision_classes(df)
    assert classes.select("hash_code").distinct().count() == 1000
    # Users whose hash codes agree modulo 1009 collapse into one class.
    assert classes.where("class_size > 1").count() > 0
