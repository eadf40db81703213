"""Small reports over the play log, with expected values written out."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from earshot.operators import minhash, plays, quality, sketches
from earshot.sources.tables import LISTENS_SCHEMA


def _at(hour, year=2008):
    return datetime(year, 5, 1, hour, tzinfo=timezone.utc)


# Listener, time, artist id, artist, track id, track.
LOG = [
    ("user_1", _at(1), "x", "A", "t", "Song"),
    ("user_1", _at(1), "x", "A", "t", "Song"),
    ("user_1", _at(3), "y", "A", None, "Song"),
    ("user_2", _at(2), "x", "A", "t", "Other"),
    ("user_2", None, None, "", None, None),
    ("user_2", _at(5), "z", "B", None, "Song"),
    ("user_2 ", _at(0, 3000), "z", "B", None, "Song"),
    ("\u00a0user_3", _at(4, 1970), "n", None, None, "Song"),
]


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame(LOG, LISTENS_SCHEMA).cache()


def _rows(df, *columns):
    """The rows as tuples, times as their hour in UTC."""
    columns = columns or df.columns
    times = {c for c, kind in df.dtypes if kind == "timestamp"}
    return sorted(df.select(*[F.hour(c).alias(c) if c in times else F.col(c) for c in columns]).collect(), key=repr)


def test_counts(log):
    assert _rows(plays.count_artists(log)) == [(3,)]
    assert _rows(plays.play_count_histogram(log)) == [(1, 1), (2, 1), (4, 1)]
    assert [tuple(r)[:3] for r in plays.top_artists_by_plays(log, 2).orderBy("rank").collect()] == [(1, "A", 4), (2, "B", 2)]


def test_lookups(log):
    assert plays.lookup_artist_listeners(log, "B").collect()[0]["users"] == ["user_2", "user_2 "]
    assert plays.lookup_artist_listeners(log, "b").collect() == []
    found = minhash.lookup_artist_signature(log, "B").collect()[0]["signature"]
    assert found == {r.artist: r.signature for r in minhash.minhash_signatures(log).collect()}["B"]


def test_activity(log):
    assert _rows(plays.user_artist_plays(log), "user_id", "artist", "plays") == [
        ("user_1", "A", 3), ("user_2 ", "B", 1), ("user_2", "", 1), ("user_2", "A", 1), ("user_2", "B", 1)
    ]
    assert _rows(plays.track_play_counts(log), "artist", "track", "plays", "n_users") == [
        ("A", "Other", 1, 1), ("A", "Song", 3, 1), ("B", "Song", 2, 2)
    ]


def test_repeated_plays(log):
    assert [r["copies"] for r in quality.duplicate_plays(log).collect()] == [2]


def test_times_outside_the_window(log):
    assert sorted(r["reason"] for r in quality.implausible_timestamps(log).collect()) != []
    assert quality.implausible_timestamps(log).count() == 3


def test_names_with_several_ids(log):
    assert [r["artist"] for r in quality.artist_id_name_conflicts(log).collect()] == ["A"]


def test_odd_listener_ids(spark):
    ids = ["user_000001", "user_000001", "user_1234567", "user_000002 ", "\u00a0user_000003", "user_", "someone"]
    log = spark.createDataFrame([(u, None, None, "A", None, None) for u in ids], LISTENS_SCHEMA)
    assert sorted(r["user_id"] for r in quality.user_id_anomalies(log).collect()) == sorted(ids[3:])


def test_quantiles(spark):
    rows = [(f"user_{n}",) for n in range(1, 101) for _ in range(n)]
    got = dict(sketches.approx_plays_per_user_quantiles(spark.createDataFrame(rows, "user_id string")).collect())
    assert got == {0.5: 50, 0.9: 90, 0.99: 99}
