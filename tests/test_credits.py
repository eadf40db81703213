"""Credits of collaborations, and the cleaned play log."""

import itertools
from collections import defaultdict
from datetime import datetime, timezone

from earshot.operators.credits import SEPARATORS, collaboration_credits
from earshot.plans import jobs
from earshot.session import new_output_dir
from tests.conftest import listens_df


def _parts(name):
    cuts = [(i, i + len(s)) for s in SEPARATORS for i in range(len(name)) if name.startswith(s, i)]
    starts, ends = [0] + [b for _, b in cuts], [a for a, _ in cuts] + [len(name)]
    return {name[a:b] for a, b in itertools.product(starts, ends) if a < b} - {name}


def test_credits(spark):
    names = [
        "A & B feat. C", "A & B", "B feat. C", "A", "B", "C", "", "A & A", " & A", "A & ", "A & & B", "& B", "A &", "a", "A&B", " & ", "X & Y", None,
    ]
    rows = [(f"u{i % 5}", n) for i, n in enumerate(names)] + [("u1", "A & B"), ("u1 ", "A & B"), ("u1", "A")]
    own, shared, listeners = defaultdict(int), defaultdict(int), defaultdict(set)
    for user, name in rows:
        if name is not None:
            own[name] += 1
            for artist in {name} | (_parts(name) & set(names)):
                shared[artist] += artist != name
                listeners[artist].add(user)
    got = sorted(map(tuple, collaboration_credits(listens_df(spark, rows)).collect()))
    assert got == sorted((a, own[a], shared[a], len(listeners[a])) for a in own)
    assert collaboration_credits(listens_df(spark, [("u", None)])).collect() == []


def test_clean_log(spark):
    at = datetime(2008, 1, 1, tzinfo=timezone.utc)
    play = ("u1", at, None, "A", "t1", "T")
    late, early = datetime(2009, 6, 20, tzinfo=timezone.utc), datetime(1999, 12, 31, tzinfo=timezone.utc)
    rows = [play, ("\tu1 ", *play[1:]), ("u1", at, "id", "A", "t1", "T"), ("u1\u00a0", *play[1:]), ("u1", at, None, "", None, None)]
    bad = [(" ", *play[1:]), ("u1", None, None, "A", None, None), ("u1", at, None, None, None, None)]
    bad += [("u1", t, None, "A", None, None) for t in (late, early)]
    out = new_output_dir(spark, "clean")
    done = jobs.clean_play_log_job(spark, listens_df(spark, rows + bad), out)
    assert done.report == {"clean_rows": 5, "plays": 4, "unusable_rows": 5}
    assert sorted((r.user_id, r.artist_id or "", r.artist, r.copies) for r in done.table.collect()) == [
        ("u1", "", "", 1), ("u1", "", "A", 2), ("u1", "id", "A", 1), ("u1\u00a0", "", "A", 1),
    ]
    reasons = [r.reason for r in spark.read.parquet(out + "/quarantine").collect()]
    assert sorted(reasons) == ["empty_user", "missing_artist", "missing_time", "too_early", "too_late"]
