"""Listening over time: sessions, charts, what follows what, who stays, and each listener's years.

Times are compared in microseconds of UTC, so the session's time zone changes nothing.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.javaish import JAVA_TRIM_DUCKDB, java_trim

MICROS_PER_DAY = 86_400_000_000


def _utc_day(micros: str):
    """Days since 1970-01-01, rounded down before it too."""
    return ((F.col(micros) - F.pmod(micros, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("int")


def listening_sessions(listens: DataFrame, pause: timedelta = timedelta(minutes=30)) -> DataFrame:
    """``user_id, started_at, last_played_at, plays, artists``: plays without a pause longer than ``pause`` between them.

    Plays without a time are ignored; listeners are told apart by their exact
    id.  Each day of a listener is first cut by itself, so a heavy listener is
    spread over tasks.  Only sessions within ``pause`` of midnight can go on in
    another day, so only they are brought together by listener and joined.
    Artists of plays without a listener id are not counted.
    """
    longest = pause // timedelta(microseconds=1)
    timed = listens.where(F.col("played_at").isNotNull()).select("user_id", "artist", F.unix_micros("played_at").alias("_at"))
    timed = timed.withColumn("_day", _utc_day("_at"))

    in_day = Window.partitionBy("user_id", "_day").orderBy("_at")
    opens = F.coalesce(F.col("_at") - F.lag("_at").over(in_day) > longest, F.lit(True))
    first = F.max(F.when(F.col("_opens"), F.col("_at"))).over(in_day)
    by_day = timed.withColumn("_opens", opens).withColumn("_first", first).groupBy("user_id", "_day", "_first").agg(
        F.max("_at").alias("_last"), F.count(F.lit(1)).alias("plays"), F.collect_set("artist").alias("_artists")
    )
    since_midnight, to_midnight = F.pmod("_first", F.lit(MICROS_PER_DAY)), MICROS_PER_DAY - F.pmod("_last", F.lit(MICROS_PER_DAY))
    at_midnight = (since_midnight < longest) | (to_midnight <= longest)
    whole = by_day.where(~at_midnight).select("user_id", "_first", "_last", "plays", F.size("_artists").cast("bigint").alias("artists"))

    in_order = Window.partitionBy("user_id").orderBy("_first")
    goes_on = F.col("_first") - F.lag("_last").over(in_order) <= longest
    start = F.max(F.when(~F.coalesce("_goes_on", F.lit(False)), F.col("_first"))).over(in_order)
    parts = by_day.where(at_midnight).withColumn("_goes_on", goes_on).withColumn("_start", start)
    # One row per artist of a part; the first one counts the part's plays.
    names = parts.select("user_id", "_start", "_last", "plays", F.posexplode_outer("_artists").alias("_nth", "_artist"))
    joined = names.groupBy("user_id", F.col("_start").alias("_first")).agg(
        F.max("_last").alias("_last"),
        F.sum(F.when(F.coalesce("_nth", F.lit(0)) == 0, F.col("plays"))).alias("plays"),
        F.count_distinct("_artist").alias("artists"),
    )
    return whole.unionByName(joined).select(
        "user_id",
        F.timestamp_micros("_first").alias("started_at"),
        F.timestamp_micros("_last").alias("last_played_at"),
        "plays",
        F.when(F.col("user_id").isNull(), F.lit(0)).otherwise(F.col("artists")).alias("artists"),
    )


def weekly_artist_chart(listens: DataFrame, k: int = 10) -> DataFrame:
    """``week_start, rank, artist, plays, previous_rank``: the ``k`` most played artists of each week.

    Weeks start on Monday in UTC.  Equally played artists are ranked by name.
    ``previous_rank`` is the artist's place in the calendar week before, null
    if it had none among the first ``k``.
    """
    timed = listens.where(F.col("artist").isNotNull() & F.col("played_at").isNotNull())
    days = timed.select("artist", F.unix_micros("played_at").alias("_at")).select("artist", _utc_day("_at").alias("_day"))
    monday = F.col("_day") - F.pmod(F.col("_day") + 3, F.lit(7))  # 1970-01-01 was a Thursday
    counts = days.groupBy(monday.alias("_monday"), "artist").agg(F.count(F.lit(1)).alias("plays"))
    rank = F.row_number().over(Window.partitionBy("_monday").orderBy(F.desc("plays"), "artist"))
    chart = counts.withColumn("rank", rank).where(F.col("rank") <= k)
    by_week = Window.partitionBy("artist").orderBy("_monday")
    followed = F.lag("_monday").over(by_week) == F.col("_monday") - 7
    return chart.select(
        F.date_from_unix_date("_monday").alias("week_start"),
        "rank",
        "artist",
        "plays",
        F.when(followed, F.lag("rank").over(by_week)).alias("previous_rank"),
    )


def artist_transitions(listens: DataFrame, pause: timedelta = timedelta(minutes=30)) -> DataFrame:
    """``artist, next_artist, transitions, share``: which artist listeners play right after each artist.

    A play leads to the listener's next one if that starts at most ``pause``
    later.  Listeners are told apart by trimmed id; plays of one artist by one
    listener at one time are one play, and plays at the same time follow the
    artists' names.  ``share`` is out of all transitions from ``artist``.

    The plays of a listener are put in order day by day, and the last play of
    a day is then led to the first of the next, so a heavy listener is spread
    over tasks.
    """
    longest = pause // timedelta(microseconds=1)
    timed = listens.where(F.col("artist").isNotNull() & F.col("played_at").isNotNull())
    timed = timed.select(java_trim("user_id").alias("user_id"), F.unix_micros("played_at").alias("_at"), "artist").distinct()
    play = F.struct("_at", "artist")
    timed = timed.select("user_id", _utc_day("_at").alias("_day"), play.alias("_play"))

    in_day = Window.partitionBy("user_id", "_day").orderBy("_play")
    within = timed.select("_play", F.lead("_play").over(in_day).alias("_next"))
    days = timed.groupBy("user_id", "_day").agg(F.min("_play").alias("_first"), F.max("_play").alias("_play"))
    between = days.select("_play", F.lead("_first").over(Window.partitionBy("user_id").orderBy("_day")).alias("_next"))

    follows = within.unionByName(between).where(F.col("_next._at") - F.col("_play._at") <= longest)
    counts = follows.groupBy(F.col("_play.artist").alias("artist"), F.col("_next.artist").alias("next_artist")).agg(
        F.count(F.lit(1)).alias("transitions")
    )
    totals = counts.groupBy("artist").agg(F.sum("transitions").alias("_all"))
    return counts.join(totals, "artist").select(
        "artist", "next_artist", "transitions", (F.col("transitions").cast("double") / F.col("_all")).alias("share")
    )


def listener_retention(
    listens: DataFrame, lo: str = "2000-01-01T00:00:00Z", hi: str = "2009-06-20T00:00:00Z"
) -> DataFrame:
    """``cohort, months_since, size, active, retention``: how many listeners who started in a month play in later ones.

    A listener starts in the UTC month of the first play.  Plays before
    ``lo`` or from ``hi`` on are left out, as one misdated play would move a
    start.  Each cohort has a row for every month up to the last one in which
    anyone played, months without a play included.  A listener is reduced to
    the set of active months before anything is shuffled.
    """
    at = F.col("played_at")
    plausible = listens.where((at >= F.lit(lo).cast("timestamp")) & (at < F.lit(hi).cast("timestamp")))
    days = plausible.select(java_trim("user_id").alias("user_id"), F.unix_micros("played_at").alias("_at"))
    day = F.date_from_unix_date(_utc_day("_at"))
    months = days.select("user_id", (F.year(day) * 12 + F.month(day) - 1).alias("_month"))
    listeners = months.groupBy("user_id").agg(F.collect_set("_month").alias("_months"))
    listeners = listeners.select(F.array_min("_months").alias("_start"), F.explode("_months").alias("_month"))
    active = listeners.groupBy("_start", "_month").agg(F.count(F.lit(1)).alias("active"))

    # From here on there is one row for each pair of months.
    last = F.max(F.max("_month")).over(Window.partitionBy())
    sizes = active.groupBy("_start").agg(F.max(F.when(F.col("_month") == F.col("_start"), F.col("active"))).alias("size"), last.alias("_last"))
    grid = sizes.select("_start", "size", F.explode(F.sequence("_start", "_last")).alias("_month"))
    present = F.coalesce("active", F.lit(0)).cast("bigint")
    return grid.join(active, ["_start", "_month"], "left").select(
        F.make_date(F.floor(F.col("_start") / 12).cast("int"), F.col("_start") % 12 + 1, F.lit(1)).alias("cohort"),
        (F.col("_month") - F.col("_start")).alias("months_since"),
        "size",
        present.alias("active"),
        (present.cast("double") / F.col("size")).alias("retention"),
    )


def year_in_review(listens: DataFrame, k: int = 5) -> DataFrame:
    """``user_id, year, plays, artists, top_artists, new_artists, longest_streak``: each listener's years.

    ``top_artists`` are the ``k`` most played, ties by name; ``new_artists``
    counts those not played in an earlier year; ``longest_streak`` is the
    longest run of days of that year with a play each.  Years and days are in
    UTC and listeners are told apart by trimmed id.  Plays without an artist
    count as plays; those without a time are left out.

    Plays are counted per artist and per day before a listener's year comes
    together, so a year holds 366 days and one row per artist at most.
    """
    timed = listens.where(F.col("played_at").isNotNull())
    timed = timed.select(java_trim("user_id").alias("user_id"), "artist", F.unix_micros("played_at").alias("_at"))
    timed = timed.select("user_id", "artist", _utc_day("_at").alias("_day"))
    timed = timed.withColumn("year", F.year(F.date_from_unix_date("_day")))
    own = ["user_id", "year"]

    days = timed.groupBy(*own, "_day").agg(F.count(F.lit(1)).alias("_plays"))
    # Days in a row keep their distance from their place in the year's list.
    run = F.col("_day") - F.row_number().over(Window.partitionBy(*own).orderBy("_day"))
    runs = days.withColumn("_run", run).groupBy(*own, "_run").agg(F.count(F.lit(1)).alias("_days"), F.sum("_plays").alias("_plays"))
    years = runs.groupBy(*own).agg(F.sum("_plays").alias("plays"), F.max("_days").alias("longest_streak"))

    played = timed.where(F.col("artist").isNotNull()).groupBy(*own, "artist").agg(F.count(F.lit(1)).alias("_plays"))
    artists = played.groupBy(*own).agg(F.count(F.lit(1)).alias("artists"))
    place = F.row_number().over(Window.partitionBy(*own).orderBy(F.desc("_plays"), "artist"))
    top = played.withColumn("_place", place).where(F.col("_place") <= k)
    top = top.groupBy(*own).agg(F.array_sort(F.collect_list(F.struct("_place", "artist")))["artist"].alias("top_artists"))
    new = played.groupBy("user_id", "artist").agg(F.min("year").alias("year"))
    new = new.groupBy(*own).agg(F.count(F.lit(1)).alias("new_artists"))

    joined = years.join(artists, own, "left").join(top, own, "left").join(new, own, "left")
    return joined.select(
        *own,
        "plays",
        F.coalesce("artists", F.lit(0)).cast("bigint").alias("artists"),
        F.coalesce("top_artists", F.array().cast("array<string>")).alias("top_artists"),
        F.coalesce("new_artists", F.lit(0)).cast("bigint").alias("new_artists"),
        "longest_streak",
    )


# Reference SQL (DuckDB, tables as views).
LISTENING_SESSIONS_SQL = """
WITH o AS (SELECT user_id, played_at, artist,
                  coalesce(played_at - lag(played_at) OVER u > INTERVAL 30 MINUTE, true) AS opens
           FROM listens WHERE played_at IS NOT NULL WINDOW u AS (PARTITION BY user_id ORDER BY played_at)),
s AS (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY user_id ORDER BY played_at) AS nth FROM o)
SELECT user_id, min(played_at) AS started_at, max(played_at) AS last_played_at, count(*)::BIGINT AS plays,
       count(DISTINCT artist)::BIGINT AS artists
FROM s GROUP BY user_id, nth
"""
WEEKLY_ARTIST_CHART_SQL = """
WITH p AS (SELECT date_trunc('week', played_at AT TIME ZONE 'UTC')::DATE AS week_start, artist, count(*)::BIGINT AS plays
           FROM listens WHERE artist IS NOT NULL AND played_at IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, artist)::INTEGER AS rank FROM p),
c AS (SELECT * FROM r WHERE rank <= 10)
SELECT c.week_start, c.rank, c.artist, c.plays, b.rank AS previous_rank
FROM c LEFT JOIN c b ON b.artist = c.artist AND b.week_start = c.week_start - 7
"""
_TRIMMED_USER = JAVA_TRIM_DUCKDB.format(u="user_id")
ARTIST_TRANSITIONS_SQL = f"""
WITH p AS (SELECT DISTINCT {_TRIMMED_USER} AS u, played_at, artist FROM listens WHERE artist IS NOT NULL AND played_at IS NOT NULL),
n AS (SELECT artist, played_at, lead(artist) OVER w AS next_artist, lead(played_at) OVER w AS next_at
      FROM p WINDOW w AS (PARTITION BY u ORDER BY played_at, artist)),
c AS (SELECT artist, next_artist, count(*)::BIGINT AS transitions FROM n WHERE next_at - played_at <= INTERVAL 30 MINUTE GROUP BY 1, 2)
SELECT artist, next_artist, transitions, transitions::DOUBLE / sum(transitions) OVER (PARTITION BY artist) AS share FROM c
"""
LISTENER_RETENTION_SQL = f"""
WITH p AS (SELECT DISTINCT {_TRIMMED_USER} AS u, date_trunc('month', played_at AT TIME ZONE 'UTC')::DATE AS m FROM listens
           WHERE played_at >= TIMESTAMPTZ '2000-01-01 00:00:00+00' AND played_at < TIMESTAMPTZ '2009-06-20 00:00:00+00'),
s AS (SELECT u, min(m) AS cohort FROM p GROUP BY u),
z AS (SELECT cohort, count(*)::BIGINT AS size FROM s GROUP BY cohort),
g AS (SELECT cohort, size, unnest(range(0, 1 + date_diff('month', cohort, (SELECT max(m) FROM p)))) AS months_since FROM z),
a AS (SELECT cohort, date_diff('month', cohort, m) AS months_since, count(*)::BIGINT AS active FROM p JOIN s USING (u) GROUP BY 1, 2)
SELECT cohort, months_since::INTEGER AS months_since, size, coalesce(active, 0)::BIGINT AS active, coalesce(active, 0)::DOUBLE / size AS retention
FROM g LEFT JOIN a USING (cohort, months_since)
"""
YEAR_IN_REVIEW_SQL = f"""
WITH p AS (SELECT {_TRIMMED_USER} AS user_id, artist, (played_at AT TIME ZONE 'UTC')::DATE AS d FROM listens WHERE played_at IS NOT NULL),
y AS (SELECT user_id, year(d)::INTEGER AS year, count(*)::BIGINT AS plays, count(DISTINCT artist)::BIGINT AS artists FROM p GROUP BY 1, 2),
c AS (SELECT user_id, year(d)::INTEGER AS year, artist, count(*) AS n FROM p WHERE artist IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, year ORDER BY n DESC, artist) AS place,
             min(year) OVER (PARTITION BY user_id, artist) = year AS new FROM c),
t AS (SELECT user_id, year, list(artist ORDER BY place) FILTER (place <= 5) AS top_artists, count(*) FILTER (new)::BIGINT AS new_artists
      FROM r GROUP BY 1, 2),
d AS (SELECT DISTINCT user_id, year(d)::INTEGER AS year, d FROM p),
i AS (SELECT user_id, year, d - (row_number() OVER (PARTITION BY user_id, year ORDER BY d))::INTEGER AS run FROM d),
l AS (SELECT user_id, year, max(n)::BIGINT AS longest_streak FROM (SELECT user_id, year, run, count(*) AS n FROM i GROUP BY 1, 2, 3) GROUP BY 1, 2)
SELECT user_id, year, plays, artists, coalesce(top_artists, []) AS top_artists, coalesce(new_artists, 0) AS new_artists, longest_streak
FROM y LEFT JOIN t USING (user_id, year) JOIN l USING (user_id, year)
"""
