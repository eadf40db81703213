import random

import xxhash

from earshot.llm import simhash


def _mark(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(texts):
    rows = ["One two  THREE four\tfive", "one two", "É é É", "", None, "a " * 40000, "x"]
    got = {r.doc_id: r.fingerprint % (1 << 64) for r in simhash.fingerprints(texts(rows)).collect()}
    assert got == {i: _mark(t) for i, t in enumerate(rows)}


def test_close_fingerprints_against_all_pairs(spark):
    rng = random.Random(7)
    marks = {rng.getrandbits(64) for _ in range(30)}
    for m in list(marks):
        for _ in range(12):
            marks.add(m ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 5))))
    marks |= {(5 << 32) + rng.getrandbits(20) for _ in range(300)}  # one half in common
    signed = sorted(m - (1 << 64) if m >> 63 else m for m in marks)
    expected = [(a, b) for i, a in enumerate(signed) for b in signed[i + 1 :] if ((a ^ b) % (1 << 64)).bit_count() <= 3]
    table = spark.createDataFrame([(m,) for m in signed], "fingerprint long")
    for crowd in (4096, 50):
        assert sorted(map(tuple, simhash.close_fingerprints(table, crowd=crowd).collect())) == expected


def test_groups(texts):
    rng = random.Random(8)
    long = [rng.choice("abcdefghij") + str(rng.randrange(500)) for _ in range(900)]
    near = [*long[:450], "changed", *long[451:]]
    rows = ["alone here now", " ".join(long), " ".join(near), " ".join(long).upper(), None, "", " \n"]
    documents = texts(rows)
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicates(documents).collect()}
    assert groups == {0: 0, 1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 4}
    assert sorted(r.doc_id for r in simhash.drop_near_duplicates(documents).collect()) == [0, 1, 4]
    assert simhash.near_duplicates(documents.limit(0)).collect() == []


def test_repeated_and_missing_ids(spark):
    one, other = "the first text has these words", "another document says something else entirely"
    rows = [(1, one), (1, one), (2, one), (3, other), (None, one), (None, other)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.text) for r in simhash.drop_near_duplicates(documents).collect()))
    assert got == sorted([(1, one), (3, other), (0, one), (0, other)])
