"""Reports on the shared sample tables against their reference SQL in DuckDB."""

import math
import os
from collections import Counter
from datetime import date, datetime, timezone

import duckdb
import pytest

from earshot.operators import centers, history, minhash, pairs, plays, quality, sets, similarity, words
from earshot.plans import job_runs, reports
from earshot.sources import drops, saved

CASES = [
    (reports.play_counts, plays.PLAY_COUNTS_SQL),
    (reports.listener_sets, plays.LISTENER_SETS_SQL),
    (reports.daily_plays, plays.DAILY_PLAYS_SQL),
    (reports.top_artists_by_listeners, plays.TOP_ARTISTS_BY_LISTENERS_SQL),
    (reports.artist_name_variants, quality.ARTIST_NAME_VARIANTS_SQL),
    (reports.hash_collision_classes, minhash.HASH_COLLISION_CLASSES_SQL),
    (reports.close_artists_exact, similarity.CLOSE_ARTISTS_EXACT_SQL),
    (reports.exact_vs_minhash_to_anchor, similarity.EXACT_VS_MINHASH_TO_ANCHOR_SQL),
    (reports.read_signature_lines, saved.READ_SIGNATURE_LINES_SQL),
    (reports.merge_listener_sets, sets.MERGE_LISTENER_SETS_SQL),
    (reports.listen_lines_quarantine, drops.LISTEN_LINES_QUARANTINE_SQL),
    (reports.lookup_centers, centers.LOOKUP_CENTERS_SQL),
    (reports.center_file_validation, centers.CENTER_FILE_VALIDATION_SQL),
    (reports.top_words, words.TOP_WORDS_SQL),
    (reports.all_pairs_minhash, pairs.ALL_PAIRS_MINHASH_SQL),
    (reports.listening_sessions, history.LISTENING_SESSIONS_SQL),
    (reports.weekly_artist_chart, history.WEEKLY_ARTIST_CHART_SQL),
    (reports.artist_transitions, history.ARTIST_TRANSITIONS_SQL),
    (reports.listener_retention, history.LISTENER_RETENTION_SQL),
    (job_runs.year_in_review_job, history.YEAR_IN_REVIEW_SQL),
    (job_runs.clean_play_log_job, quality.CLEAN_PLAYS_SQL),
]

TABLES = ["listens", "listen_lines", "set_lines", "signature_lines", "center_lines", "center_members", "text_lines"]


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime):
        return (v.astimezone(timezone.utc).replace(tzinfo=None) if v.tzinfo else v).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    d = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(d, t + '.parquet')}')")
    return d, con


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, tables, report, sql):
    d, con = tables
    got = Counter(_norm(tuple(r)) for r in report(spark, d).collect())
    want = Counter(_norm(tuple(r)) for r in con.execute(sql).fetchall())
    assert got == want
