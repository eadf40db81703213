import random

import pytest

from earshot.llm import topk

SCHEMA = "vec_id long, embedding array<float>, label int"


def _brute(rows, k):
    whole = [(i, [int(x * 1024 // 1) for x in v]) for i, v in rows]
    out = []
    for q, a in whole:
        if q % 10 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in whole if i != q)
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def _search(spark, rows, k=5):
    vectors = topk.whole_vectors(spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA))
    return sorted(map(tuple, topk.top_k(vectors, vectors.where("vec_id % 10 = 0"), k).collect()))


@pytest.mark.parametrize("block_rows, spread", [(1 << 14, 1.0), (64, 0.02), (64, 1.0)])
def test_against_all_scores(spark, monkeypatch, block_rows, spread):
    monkeypatch.setattr(topk, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(topk, "BLOCK_QUERIES", 30)
    rng = random.Random(4)
    points = [[rng.choice([-1, 1]) * (1.0 if k == c else 0.0) for k in range(8)] for c in range(8) for _ in range(3)]
    rows = [(i, [x + spread * rng.randrange(-512, 512) / 1024 for x in rng.choice(points)]) for i in range(700)]
    rows += [(700 + i, rows[10][1]) for i in range(150)]  # ties
    assert _search(spark, rows) == _brute(rows, 5)


def test_sorted_lists_are_left_early(monkeypatch):
    import numpy as np

    rng = np.random.default_rng(5)
    points = np.floor(np.abs(rng.standard_cauchy((5000, 4))) * 100)
    scored = []
    score = topk._Best._score
    monkeypatch.setattr(topk._Best, "_score", lambda self, q, rows, *a: (scored.append(len(q) * len(rows)), score(self, q, rows, *a))[1])
    best = topk._Best(np.array([-1]), np.ones((1, 4)), 10)
    best.add(np.arange(2500), points[:2500])
    scored.clear()
    best.add(np.arange(2500, 5000), points[2500:])
    assert sum(scored) < 1500
    assert best.found[1][0].tolist() == sorted(points.sum(1).astype(int), reverse=True)[:10]


def test_odd_vectors(spark):
    odd = [(1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]), (None, [1.0, 1.0])]
    few = [(0, [0.5, -0.25]), (5, [0.5, 0.5]), (6, [-1.0])]
    assert _search(spark, few + odd) == [(0, 1, 5, 131072), (0, 2, 6, -524288)]
    assert _search(spark, odd) == [] and _search(spark, [(10, [1.0])]) == []


def test_queries_from_another_table(spark):
    vectors = spark.createDataFrame([(i, [i, 1]) for i in range(20)], "vec_id long, vector array<long>")
    queries = spark.createDataFrame([(100 + i, [1000, i]) for i in range(8)], "vec_id long, vector array<long>")
    got = sorted(map(tuple, topk.top_k(vectors, queries, 3).collect()))
    assert got == [(100 + q, n + 1, 19 - n, 1000 * (19 - n) + q) for q in range(8) for n in range(3)]
