"""k-means over play counts against a plain version."""

import os
import random
from math import inf, isfinite, nan

from earshot.operators import centers, refinement
from earshot.plans import jobs
from earshot.sources import sink
from tests.conftest import listens_df


def _brute(start, points):
    """``{key: (coords, n)}`` after plain k-means."""
    at = {key: list(c) for key, c in start.items()}
    own = None
    while True:
        new = {}
        for user, point in points.items():
            d = {k: sum((x - y) ** 2 for x, y in zip(point, c)) for k, c in at.items() if all(map(isfinite, c))}
            new[user] = min(k for k in d if d[k] <= min(d.values()) + 1e-9) if d else None
        if new == own:
            return {k: (c, sum(o == k for o in own.values())) for k, c in at.items()}
        own = new
        for key in set(own.values()) - {None}:
            met = [points[u] for u in own if own[u] == key]
            at[key] = [sum(x) / len(met) for x in zip(*met)]


def _tables(spark):
    rng = random.Random(8)
    artists = ["A", "B", "C", "A", None]  # an artist in two columns, and a column without one
    starts = {
        "one": {'"1"': [0, 0, 0, 0, 0], '"2"': [3, 1, 0, 3, 0], "2": [3, 1, 0, 3, 0], '"3"': [nan] * 5, '"4"': [9, 9, inf, 9, 9], "far": [-900] * 5},
        "two": {"a": [1, 0, 0, 1, 0], "b": [0, 2, 2, 0, 0]},
        "none": {"x": [nan] * 5},
    }
    plays = [(f"u{u}", rng.choice("ABCD")) for u in range(60) for _ in range(rng.randrange(7))]
    members = [(f"u{rng.randrange(66)}", file, rng.choice(["a", None, "?"])) for file in starts for _ in range(90)]
    lines = []
    for file, own in starts.items():
        text = lambda v: "NaN" if v != v else "Infinity" if v == inf else str(v)
        lines += [(file, 1, ',"V4","V5","V6","V7","V8"')] + [(file, i, ",".join([k, *map(text, c)])) for i, (k, c) in enumerate(own.items(), 2)]
    lines += [("bad", 1, ",V4"), ("bad", 2, "1,NA")]
    places = [(f, i + 1, a) for f in starts for i, a in enumerate(artists)] + [("one", 9, "B")]
    want = {}
    for file, own in starts.items():
        count = lambda u, a: sum(p == (u, a) for p in plays)
        users = {u for u, f, _ in members if f == file}
        found = _brute(own, {u: [count(u, a) if a else 0 for a in artists] for u in users})
        want |= {(file, key): (list(map(str, map(float, c))), n) for key, (c, n) in found.items()}
    return (
        spark.createDataFrame(lines, "file string, line_no bigint, line string"),
        spark.createDataFrame(members, "user_id string, file string, center_key string"),
        spark.createDataFrame(places, "file string, position bigint, artist string"),
        listens_df(spark, plays + [("u1", None)]),
    ), want


def _rows(df):
    return {(r.file, r.center_key): (list(map(str, r.coords)), r.n_points) for r in df.collect()}


def test_equals_plain_k_means(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(refinement, "TASK_POINTS", 10)
    tables, want = _tables(spark)
    out = str(tmp_path / "job")
    table = jobs.center_refinement_job(spark, *tables, out).table
    assert _rows(table) == want
    assert [tuple(r) for r in spark.read.parquet(os.path.join(out, "quarantine")).collect()] == [("bad", "not_a_number")]
    files = sink.read_line_files(spark, os.path.join(out, "files"))
    again = centers.read_centers(files).join(table.select("file", "center_key", "n_points"), ["file", "center_key"])
    assert _rows(again) == want


def test_member_profiles(spark):
    loaded = spark.createDataFrame([("f", '"1"', [0.0]), ("f", "2", [0.0])], "file string, center_key string, coords array<double>")
    members = [("u1", "f", '"1"'), ("u1", "f", '"1"'), ("u1", "f", "2"), ("u2", "f", "1"), ("u3", "f", "2"), ("u1", "g", "2"), ("u1", "f", None)]
    places = [("f", 3, "A"), ("f", 1, "A"), ("f", 2, None), ("g", 1, "B")]
    plays = [("u1", "A"), ("u1", "A"), ("u1", "B"), ("u1", None), ("u2", "A"), (" u1", "A"), ("u1", "")]
    got = refinement.member_profiles(
        spark.createDataFrame(members, "user_id string, file string, center_key string"),
        loaded,
        spark.createDataFrame(places, "file string, position bigint, artist string"),
        listens_df(spark, plays),
    )
    want = [("f", key, "u1", *rest) for key in ('"1"', "2") for rest in (("", 1, []), ("A", 2, [1, 3]), ("B", 1, []))]
    assert sorted(map(tuple, got.collect())) == want
