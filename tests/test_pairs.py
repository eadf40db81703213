import itertools
import random

import pytest

from earshot.operators import minhash, pairs
from tests.conftest import listens_df


def _random_log(spark, seed=7, artists=60, users=25):
    rnd = random.Random(seed)
    rows = []
    for a in range(artists):
        name = f"artist {a:02d}" if a % 7 else f"Artist, {a} (Live)"
        k = rnd.choice([1, 1, 2, 3, 5, 8])
        for u in rnd.sample(range(users), k):
            rows += [(f"user_{u:06d}", name)] * rnd.choice([1, 1, 2])
    # Heavy listener of many artists, a padded id and the empty artist name.
    rows += [("user_000099", f"artist {a:02d}") for a in range(1, 40)]
    rows += [(" user_000001", "artist 01"), ("user_000002", "")]
    return listens_df(spark, rows)


def _sets(log):
    out = {}
    for r in log.where("artist IS NOT NULL").collect():
        out.setdefault(r["artist"], set()).add(r["user_id"])
    return out


def _brute_jaccard(sets, limit):
    res = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        s = len(sets[a] & sets[b])
        if s == 0:
            continue
        d = 1.0 - s / len(sets[a] | sets[b])
        if d < limit:
            res[(a, b)] = (s, d)
    return res


def test_all_pairs_jaccard_matches_brute_force(spark):
    log = _random_log(spark)
    sets = _sets(log)
    for limit in (0.85, 0.5, 0.2):
        got = {(r[0], r[1]): (r[2], r[3]) for r in pairs.all_pairs_jaccard(log, limit).collect()}
        assert got == _brute_jaccard(sets, limit)


def test_all_pairs_minhash_matches_brute_force(spark):
    log = _random_log(spark)
    sigs = {r["artist"]: r["signature"] for r in minhash.minhash_signatures(log).collect()}
    for limit in (0.65, 0.3, 0.9):
        want = {}
        for a, b in itertools.combinations(sorted(sigs), 2):
            m = sum(x == y for x, y in zip(sigs[a], sigs[b]))
            if 1 - m / 20 <= limit:
                want[(a, b)] = m
        got = {(r[0], r[1]): r[2] for r in pairs.all_pairs_minhash(log, limit).collect()}
        assert got == want


def test_lsh_pairs_are_exact_and_find_near_duplicates(spark):
    log = _random_log(spark)
    sets = _sets(log)
    want = _brute_jaccard(sets, 0.85)
    got = {(r[0], r[1]): r[2] for r in pairs.lsh_candidate_pairs(log).collect()}
    assert all(want[k][1] == d for k, d in got.items())
    close = [k for k, (_, d) in want.items() if d <= 0.3]
    assert sum(k in got for k in close) >= 0.9 * len(close)


def test_lsh_candidates_are_measured_in_the_join_that_finds_them(spark):
    plan = pairs.lsh_candidate_pairs(_random_log(spark))._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join Inner" in line and "(_key#" in line]
    assert joins and all("array_intersect" in line for line in joins)


def test_connected_components_match_union_find(spark):
    log = _random_log(spark, seed=3)
    sets = _sets(log)
    parent = {a: a for a in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in _brute_jaccard(sets, 0.6):
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for a in sets:
        groups.setdefault(find(a), []).append(a)
    want = {a: (min(g), len(g)) for g in groups.values() for a in g}
    got = {r[0]: (r[1], r[2]) for r in pairs.artist_similarity_components(log, 0.6).collect()}
    assert got == want


@pytest.mark.parametrize("k, limit", [(3, 1.0), (10, 1.0), (2, 0.6)])
def test_top_similar_matches_brute_force(spark, k, limit):
    log = _random_log(spark, seed=11)
    # Classes of identical audiences, smaller and larger than k.
    twins = listens_df(spark, [(u, f"{name}{i}") for name, n in (("p", 14), ("Q", 3)) for i in range(n) for u in ("user_1", name)])
    log = log.unionByName(twins)
    sets = _sets(log)
    want = {}
    for a in sets:
        near = [(1.0 - len(sets[a] & sets[b]) / len(sets[a] | sets[b]), b) for b in sets if b != a]
        for r, (d, b) in enumerate(sorted(x for x in near if x[0] < limit)[:k], start=1):
            want[(a, r)] = (b, d)
    got = {(r[0], r[1]): (r[2], r[3]) for r in pairs.top_similar_artists_within(log, k, limit).collect()}
    assert got == want
    if limit == 1.0:
        assert {(r[0], r[1]): (r[2], r[3]) for r in pairs.top_similar_artists(log, k).collect()} == want


def test_estimates_and_distances_of_pairs(spark):
    """Both reports list the pairs that a comparison of all artists gives."""
    rng = random.Random(12)
    rows = [(f"user_{rng.randrange(25):06}", f"a{int(rng.paretovariate(0.8)) % 30:02}") for _ in range(300)] + [("user_000001", None)]
    log = listens_df(spark, rows)
    audience = {}
    for user, artist in rows:
        if artist is not None:
            audience.setdefault(artist, set()).add(user)
    slots = {r.artist: r.signature for r in minhash.minhash_signatures(log).collect()}
    matches, exact = {}, {}
    for a in audience:
        for b in (b for b in audience if a < b):
            matches[a, b] = sum(x == y for x, y in zip(slots[a], slots[b]))
            exact[a, b] = 1.0 - len(audience[a] & audience[b]) / len(audience[a] | audience[b])
    got = pairs.jaccard_for_pairs(log, 7).select("artist_a", "artist_b", "matches", "distance").collect()
    assert sorted(map(tuple, got)) == sorted((*p, n, exact[p]) for p, n in matches.items() if n >= 7)
    got = pairs.minhash_for_pairs(log, 0.85).select("artist_a", "artist_b", "exact_distance", "minhash_distance").collect()
    assert sorted(map(tuple, got)) == sorted((*p, d, 1.0 - matches[p] / 20) for p, d in exact.items() if d < 0.85)
