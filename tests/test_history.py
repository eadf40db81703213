"""Sessions and charts against plain versions."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone

import pytest

from earshot.operators import history
from earshot.sources.tables import LISTENS_SCHEMA

START = datetime(2008, 12, 28, 23, 50, tzinfo=timezone.utc)


@pytest.fixture(params=["UTC", "Pacific/Kiritimati"])
def zone(spark, request):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _listens(spark, rows):
    return spark.createDataFrame([(u, t, None, a, None, None) for u, t, a in rows], LISTENS_SCHEMA)


def _log():
    rng = random.Random(2)
    rows = []
    for user in ("u1", " u1", "u2"):
        at = START
        for _ in range(400):
            at += timedelta(seconds=rng.choice([0, 60, 1799, 1800, 1801, 40_000]))
            rows.append((user, at, rng.choice(["A", "B", "", None])))
    rows += [("u2", datetime(1969, 12, 31, 23, 59, tzinfo=timezone.utc), "A"), ("u2", None, "A"), ("u3", None, "B")]
    rows += [("u4", datetime(3000, 1, 1, tzinfo=timezone.utc), None)] * 3
    rng.shuffle(rows)
    return rows


def _sessions(rows, pause):
    by_user = defaultdict(list)
    for user, at, artist in rows:
        if at:
            by_user[user].append((at, artist))
    out = []
    for user, plays in by_user.items():
        plays.sort(key=lambda p: p[0])
        own = []
        for play in plays:
            if own and play[0] - own[-1][0] > pause:
                out.append((user, own))
                own = []
            own.append(play)
        out.append((user, own))
    return Counter((u, s[0][0], s[-1][0], len(s), len({a for _, a in s if a is not None})) for u, s in out)


@pytest.mark.parametrize("minutes", [30, 0, 3000])
def test_sessions(spark, zone, minutes):
    rows, pause = _log(), timedelta(minutes=minutes)
    got = history.listening_sessions(_listens(spark, rows), pause).collect()
    utc = lambda t: t.astimezone(timezone.utc)
    assert Counter((r[0], utc(r[1]), utc(r[2]), r[3], r[4]) for r in got) == _sessions(rows, pause)


def test_sessions_over_midnight(spark, zone):
    half, step = timedelta(minutes=30), timedelta(microseconds=1)
    midnight = datetime(2009, 1, 2, tzinfo=timezone.utc)
    rows = [("just", midnight - half, "A"), ("just", midnight, "B"), ("late", midnight - half - step, "A"), ("late", midnight, "B")]
    rows += [("end", midnight - step, "A"), ("end", midnight + half - step, "A"), ("apart", midnight - step, "A"), ("apart", midnight + half, "A")]
    rows += [("days", midnight + i * half, f"artist {i % 7}") for i in range(150)]
    rows += [("noon", midnight + timedelta(hours=12), "A"), ("noon", midnight + timedelta(hours=12), None)]
    frame = history.listening_sessions(_listens(spark, rows))
    utc = lambda t: t.astimezone(timezone.utc)
    assert Counter((r[0], utc(r[1]), utc(r[2]), r[3], r[4]) for r in frame.collect()) == _sessions(rows, half)
    # Days are joined from their sessions at midnight alone, so the other sessions are final after one shuffle.
    plan = frame._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.count("Union") == 1


def test_sessions_without_listener_id(spark):
    noon = datetime(2009, 1, 1, 12, tzinfo=timezone.utc)
    rows = [(None, noon, "A"), (None, noon, "B"), (None, noon + timedelta(hours=12), "A")]
    listens = _listens(spark, rows + [("", noon, "A")])
    assert sorted((r.user_id or "", r.plays, r.artists) for r in history.listening_sessions(listens).collect()) == [("", 1, 0), ("", 1, 1), ("", 2, 0)]


def test_chart(spark, zone):
    rows = _log() + [("u", START + timedelta(days=7 * (i % 5), hours=i), f"artist {i % 23}") for i in range(700)]
    weeks = defaultdict(Counter)
    for _, at, artist in rows:
        if at and artist is not None:
            weeks[at.date() - timedelta(days=at.weekday())][artist] += 1
    charts = {w: sorted(c, key=lambda a: (-c[a], a))[:4] for w, c in weeks.items()}
    want = []
    for week, chart in charts.items():
        before = charts.get(week - timedelta(days=7), [])
        want += [(week, i + 1, a, weeks[week][a], before.index(a) + 1 if a in before else None) for i, a in enumerate(chart)]
    got = list(map(tuple, history.weekly_artist_chart(_listens(spark, rows), 4).collect()))
    assert sorted(got, key=lambda r: r[:2]) == sorted(want, key=lambda r: r[:2])
    assert date(1969, 12, 29) in charts


def test_transitions(spark, zone):
    rows, pause = _log(), timedelta(minutes=30)
    rows += [(" u2 ", at, artist) for user, at, artist in rows if user == "u2"]  # the same plays under a padded id
    plays = defaultdict(set)
    for user, at, artist in rows:
        if at and artist is not None:
            plays[user.strip()].add((at, artist))
    want = Counter()
    for own in map(sorted, plays.values()):
        want.update((a, b) for (t, a), (u, b) in zip(own, own[1:]) if u - t <= pause)
    totals = Counter()
    for (a, _), n in want.items():
        totals[a] += n
    got = history.artist_transitions(_listens(spark, rows), pause).collect()
    assert sorted(map(tuple, got)) == sorted((a, b, n, n / totals[a]) for (a, b), n in want.items())


def test_retention(spark, zone):
    at = lambda year, month, day, hour=0: datetime(year, month, day, hour, tzinfo=timezone.utc)
    rows = [
        ("a", at(2007, 12, 31, 23), "X"), ("a ", at(2008, 2, 1), None), ("b", at(2007, 12, 1), "X"), ("b", at(2007, 12, 2), "X"),
        ("c", at(2008, 2, 29), "X"), ("c", at(1999, 12, 31), "X"), ("c", at(2009, 6, 20), "X"), ("d", None, "X"),
    ]
    got = [tuple(r) for r in history.listener_retention(_listens(spark, rows)).orderBy("cohort", "months_since").collect()]
    assert got == [
        (date(2007, 12, 1), 0, 2, 2, 1.0), (date(2007, 12, 1), 1, 2, 0, 0.0), (date(2007, 12, 1), 2, 2, 1, 0.5),
        (date(2008, 2, 1), 0, 1, 1, 1.0),
    ]
    assert history.listener_retention(_listens(spark, rows[-1:])).collect() == []


def test_years(spark, zone):
    rows = _log() + [("u5", START, None)]
    plays = defaultdict(list)
    for user, at, artist in rows:
        if at:
            plays[user.strip(), at.year].append((at.date().toordinal(), artist))
    want, seen = [], defaultdict(set)
    for (user, year), own in sorted(plays.items()):
        counts = Counter(a for _, a in own if a is not None)
        days = {d for d, _ in own}
        streak = max(next(n for n in range(1, 400) if d + n not in days) for d in days)
        top = sorted(counts, key=lambda a: (-counts[a], a))[:2]
        want.append((user, year, len(own), len(counts), top, len(set(counts) - seen[user]), streak))
        seen[user] |= set(counts)
    got = history.year_in_review(_listens(spark, rows), 2).orderBy("user_id", "year").collect()
    assert list(map(tuple, got)) == want
