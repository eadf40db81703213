import math

import pytest
from pyspark.sql import functions as F

from earshot.operators import plays, similarity
from tests.conftest import listens_df


ANCHOR = "Quiet Harbour"

# Audiences that share 8, 6, 3, 1 and 0 of the anchor's eight listeners.
AUDIENCES = {
    ANCHOR: range(8),
    "Same Crowd": range(8),
    "Most of Them": range(2, 8),
    "Half, and Others": range(5, 12),
    "One in Common": range(7, 20),
    "Strangers": range(20, 25),
}


def _log(spark):
    """Every listener plays an artist once more for each digit of their number."""
    return listens_df(spark, [(f"listener {u}", a) for a, users in AUDIENCES.items() for u in users for _ in str(u)])


def _exact(name):
    one, other = set(AUDIENCES[ANCHOR]), set(AUDIENCES[name])
    return 1.0 - len(one & other) / len(one | other)


def _matches(name):
    """Agreeing slots of two signatures, computed from the slots' definition."""
    primes = [n for n in range(2, 174) if all(n % d for d in range(2, n))]

    def java_hash(text):
        h = 0
        for c in text:
            h = (31 * h + ord(c)) & 0xFFFFFFFF
        return h - (h >> 31 << 32)

    def slot(artist, i):
        values = [primes[i] * java_hash(f"listener {u}") + primes[i + 20] for u in AUDIENCES[artist]]
        return min(int(math.fmod(math.fmod(v, 1009), 1000)) for v in values)

    return sum(slot(ANCHOR, i) == slot(name, i) for i in range(20))


def test_exact_and_minhash_distances_to_anchor(spark):
    log = _log(spark)
    assert dict(similarity.jaccard_to_anchor(log, ANCHOR).collect()) == {a: _exact(a) for a in AUDIENCES}
    estimates = {r.artist: (r.matches, r.distance) for r in similarity.minhash_to_anchor(log, ANCHOR).collect()}
    assert estimates == {a: (_matches(a), 1.0 - _matches(a) / 20) for a in AUDIENCES}


def test_distances_subtract_the_similarity(spark):
    """``1 - 2/11`` and ``9/11`` differ in their last digit."""
    log = listens_df(spark, [(f"u{i}", "A") for i in range(6)] + [(f"u{i}", "B") for i in range(4, 11)])
    assert dict(similarity.jaccard_to_anchor(log, "A").collect())["B"] == 0.8181818181818181


def test_jaccard_cases(spark):
    log = listens_df(spark, [("user", "X"), ("user2", "X"), ("user", "Y"), ("user3", "Y")])
    d = dict(similarity.jaccard_to_anchor(log, "X").collect())
    assert d["Y"] == 0.6666666666666667


def test_limits_strict_and_inclusive(spark):
    # Anchor with 20 listeners; B shares 3 of a union of 20 -> exactly 0.85, dropped.
    anchor = [(f"u{i:02d}", "A") for i in range(17)]
    b = [(f"u{i:02d}", "B") for i in range(14, 20)]
    log = listens_df(spark, anchor + b)
    rows = dict(similarity.jaccard_to_anchor(log, "A").collect())
    assert rows["B"] == 0.85
    close = dict(similarity.close_artists_exact(log, "A", 0.85).collect())
    assert "B" not in close and close["A"] == 0.0
    assert similarity.count_close_artists(log, "A").collect()[0]["n"] == 1


def test_minhash_limit_is_inclusive(spark):
    log = _log(spark)
    limit = 1.0 - _matches("Half, and Others") / 20
    kept = dict(similarity.close_artists_minhash(log, ANCHOR, limit).collect())
    assert kept == {a: 1.0 - _matches(a) / 20 for a in AUDIENCES if 1.0 - _matches(a) / 20 <= limit}
    assert "Half, and Others" in kept


def test_missing_anchor_fails_but_lookup_is_empty(spark):
    log = _log(spark)
    assert plays.lookup_artist_plays(log, ANCHOR.lower()).count() == 0
    for distance in (similarity.jaccard_to_anchor, similarity.minhash_to_anchor):
        with pytest.raises(Exception, match="anchor artist not found"):
            distance(log, ANCHOR.lower()).collect()


def test_shared_listeners(spark):
    got = {r.artist: (r.shared, r.n_users, r.anchor_users) for r in similarity.anchor_shared_listeners(_log(spark), ANCHOR).collect()}
    shared = {a: len(set(users) & set(range(8))) for a, users in AUDIENCES.items()}
    assert got == {a: (n, len(AUDIENCES[a]), 8) for a, n in shared.items() if n}


def test_padded_user_is_separate_on_exact_path(spark):
    log = listens_df(spark, [("user_1", "A"), ("user_1 ", "A"), ("user_1", "B")])
    sets = {r["artist"]: r["n_users"] for r in plays.listener_sets(log).collect()}
    assert sets["A"] == 2
    trimmed = plays.artist_user_pairs(log, trim=True).where(F.col("artist") == "A").distinct().count()
    assert trimmed == 1
