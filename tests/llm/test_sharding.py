from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from earshot.llm import sharding


def _runs(sizes, cuts):
    return [int(sum(sizes[a:b])) for a, b in zip([0, *cuts], cuts)]


@pytest.mark.parametrize("seed", range(30))
def test_no_partition_has_a_smaller_largest_shard(seed):
    rng = np.random.default_rng(seed)
    sizes, shards = rng.integers(0, 50, rng.integers(1, 11)), int(rng.integers(1, 6))
    best = min(
        max(_runs(sizes, [*cut, len(sizes)]))
        for n in range(shards)
        for cut in combinations(range(len(sizes) + 1), n)
    )
    cuts = sharding.contiguous_cuts(sizes, shards).tolist()
    assert len(cuts) == shards and cuts[-1] == len(sizes) and cuts == sorted(cuts)
    assert max(_runs(sizes, cuts)) == best


def _placed(df, shards):
    rows = sharding.number_rows(sharding.assign_shards(df, shards)).collect()
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r["shard"], []).append(r)
    for own in by_shard.values():
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
    return rows, by_shard


def test_even_shards_keep_equal_texts_together(spark, texts):
    df = texts([f"text {i} " + "x" * (i * 37 % 400) for i in range(3000)] + ["the same"] * 50 + ["Ä" * 99, None, ""])
    rows, by_shard = _placed(df, 8)
    sizes = [sum(r["size"] for r in own) for own in by_shard.values()]
    assert len(rows) == 3053 and set(by_shard) == set(range(8))
    assert max(sizes) - min(sizes) < 2500  # the copies alone take 1,200
    assert all(r["size"] == len((r["text"] or "").encode()) + 16 for r in rows)
    assert len({r["shard"] for r in rows if r["text"] == "the same"}) == 1
    assert len({r["shard"] for r in rows if not r["text"]}) == 1


def test_a_third_of_all_rows_are_copies(texts):
    rows, by_shard = _placed(texts(["copy"] * 1000 + [f"{i:04}" for i in range(2000)]), 5)
    sizes = sorted(len(own) for own in by_shard.values())
    assert sizes[-1] == 1000 and len(sizes) == 5 and sizes[0] > 480


def test_odd_tables(spark, texts):
    assert _placed(texts([]), 4)[0] == []
    assert {len(own) for own in _placed(texts(["a", "b"]), 4)[1].values()} <= {1, 2}
    clash = spark.createDataFrame([(None, "a", 7, 8, 9, 1), (1, "a", 7, 8, 9, 2), (1, "b", 7, 8, 9, 3)], "doc_id long, text string, shard int, slot int, bucket int, group int")
    rows, _ = _placed(clash, 2)
    assert sorted((r["bucket"], r["group"]) for r in rows) == [(9, 1), (9, 2), (9, 3)]


def test_written_shards(spark, texts, tmp_path):
    df = texts([f"text {i % 90}" for i in range(300)] + [None])
    got = sharding.write_shards(df, str(tmp_path / "shards"), 3, files=2)
    want = sharding.assign_shards(df, 3)
    assert sorted(map(str, got.select(*want.columns).collect())) == sorted(map(str, want.collect()))
    files = got.select("shard", F.input_file_name().alias("file")).distinct().groupBy("shard").count()
    assert files.where("count > 2").isEmpty()
