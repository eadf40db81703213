import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from earshot.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall((text or "").encode().lower().decode())


def _brute(documents, items, k):
    """Score every document for every item."""
    counts = [(i, Counter(_terms(t))) for i, t in documents if _terms(t)]
    total = len(counts)
    length = sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in counts:
            m = 100 - 25 + 25 * sum(c.values()) * total // length
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t in _terms(text)
                if c[t]
            )
            if score > 0:
                scored.append((-score, i))
        out += [(item, n + 1, i, -s) for n, (s, i) in enumerate(sorted(scored)[:k])]
    return sorted(out)


def _search(spark, documents, items, k):
    docs = spark.createDataFrame([(i, t, 0) for i, t in documents], "doc_id long, text string, score int")
    asked = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, query string")
    return sorted(map(tuple, lexical.ranked_search(docs, asked, k).collect()))


@pytest.mark.parametrize("shard, queries, step", [(1 << 13, 1 << 12, 1 << 22), (70, 8, 256)])
def test_against_all_scores(spark, monkeypatch, shard, queries, step):
    monkeypatch.setattr(lexical, "SHARD_DOCUMENTS", shard)
    monkeypatch.setattr(lexical, "BLOCK_QUERIES", queries)
    monkeypatch.setattr(lexical, "_STEP_VALUES", step)
    rng = random.Random(3)
    words = [f"w{int(rng.paretovariate(0.7)) % 400}" for _ in range(6000)]
    documents = [(i, " ".join(rng.choices(words, k=rng.choice([1, 5, 30, 200])))) for i in range(400)]
    documents += [(400 + i, documents[7][1]) for i in range(60)]  # copies tie
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(20)] + [(20, documents[7][1])]
    assert _search(spark, documents, items, 7) == _brute(documents, items, 7)


def test_odd_texts(spark):
    documents = [(1, None), (2, ""), (3, "-- !"), (4, "Été ÉTÉ été"), (5, "A_b a-B\x00c"), (6, "x " * 200_000), (7, "é" * 300_000), (8, "b")]
    items = [(1, "a B b"), (2, None), (3, "?"), (4, "ÉTÉ x unknown"), (5, "é" * 300_000), (6, "b " * 5000)]
    assert _search(spark, documents, items, 3) == _brute(documents, items, 3)
    assert _search(spark, [], items, 3) == [] and _search(spark, documents, [], 3) == []


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "rare word"), (2, "rare word"), (2, "rare word"), (3, "a"), (4, "b")], "doc_id long, text string")
    items = spark.createDataFrame([(9, "rare"), (9, "rare")], "item_id long, text string")
    got = sorted(tuple(r)[:3] for r in lexical.ranked_search(docs, items, 5).collect())
    assert got == sorted([(9, 1, 2), (9, 2, 2), (9, 3, None)] * 2, key=lambda r: r[1])


def test_blocks_are_skipped_by_their_summaries(monkeypatch):
    """Once the best documents are known, the other blocks of a list aren't scored."""
    import pyarrow as pa

    rng = np.random.default_rng(1)
    near = rng.integers(0, 2, 2000)  # half of the documents hold the terms 1 to 5 too, the others 6 to 10
    terms = [[0, *(range(1, 6) if a else range(6, 11))] for a in near]
    documents = pa.table({"n": [6] * 2000, "terms": terms, "tfs": [[1] * 6] * 2000})
    asked = pa.table({"terms": [list(range(6))], "weights": [[100] * 6]})
    shard = lexical._Shard(documents, asked, 2000, 12000, 5)
    scored = []
    score = shard._score
    monkeypatch.setattr(shard, "_score", lambda docs, *a: (scored.append(len(docs)), score(docs, *a))[1])
    shard.least[0] = 100 * 6 * int(shard.value[0])
    shard.search()
    assert shard.best[0][0].tolist() == np.flatnonzero(near)[:5].tolist()
    assert max(scored) <= near.sum()
