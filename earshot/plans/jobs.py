"""Batch jobs that read raw or saved lines and write their results.

Most jobs write into a new output folder and refuse an existing one:

* ``table/``       the result as Parquet; the returned DataFrame reads it
                   back, so later actions do not recompute the job
* ``lines/``       the ``(key,value)`` text lines, when the job has a text form
* ``quarantine/``  input lines (or files) that could not be loaded, with why
* ``report/``      the small figures that the job announces

The report holds the small figures the job announces (a count, the
anchor's plays).  Inputs are DataFrames of ``file, line_no, line`` rows, so
the same jobs run on any reader of text files.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earshot.functions.javaish import java_trim
from earshot.functions.tuples import tuple_line
from earshot.operators import centers as center_ops
from earshot.operators import credits, history, minhash, plays, quality, recommend, refinement, sets, similarity, words
from earshot.plans import versions
from earshot.plans.versions import path_exists
from earshot.sources import drops, saved
from earshot.sources.centers import HEADER_LINE_NO, rejected_center_files
from earshot.sources.sink import write_line_files, write_lines
from earshot.sources.tables import LISTENS_SCHEMA


@dataclass
class JobResult:
    table: DataFrame
    output_dir: str
    report: dict = field(default_factory=dict)


def _new_folder(spark: SparkSession, out_dir: str) -> None:
    if path_exists(spark, out_dir):
        raise FileExistsError(f"output folder already exists: {out_dir}")


def _save_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _finished(table: DataFrame, out_dir: str, report: dict) -> JobResult:
    """Write the report as a row of ``name, value`` for each figure."""
    rows = [(name, None if value is None else str(value)) for name, value in report.items()]
    figures = table.sparkSession.createDataFrame(rows, "name string, value string")
    figures.coalesce(1).write.parquet(os.path.join(out_dir, "report"))
    return JobResult(table, out_dir, report)


def play_count_job(spark: SparkSession, listen_lines: DataFrame, out_dir: str, anchor: str) -> JobResult:
    """Plays per artist from raw drops, written as ``(artist,plays)`` lines.

    Reports the anchor's plays (None when it has none).
    """
    _new_folder(spark, out_dir)
    drops.invalid_drop_lines(listen_lines).write.parquet(os.path.join(out_dir, "quarantine"))
    counts = drops.drop_edges(listen_lines).groupBy("artist").agg(F.count(F.lit(1)).alias("plays"))
    table = _save_table(
        spark, counts.select("artist", "plays", tuple_line("count", "artist", "plays")), os.path.join(out_dir, "table")
    )
    write_lines(table, os.path.join(out_dir, "lines"))
    hit = table.where(F.col("artist") == F.lit(anchor)).select("plays").first()
    return _finished(table, out_dir, {"anchor": anchor, "anchor_plays": hit["plays"] if hit else None})


def listener_set_job(spark: SparkSession, listen_lines: DataFrame, out_dir: str) -> JobResult:
    """Distinct untrimmed listeners per artist from raw drops, as ``(artist,[u1, u2])``.

    Reports the number of artists.
    """
    _new_folder(spark, out_dir)
    drops.invalid_drop_lines(listen_lines).write.parquet(os.path.join(out_dir, "quarantine"))
    result = plays.sets_from_edges(drops.drop_edges(listen_lines).distinct())
    table = _save_table(
        spark, result.select("artist", "users", "n_users", tuple_line("set", "artist", "users")), os.path.join(out_dir, "table")
    )
    write_lines(table, os.path.join(out_dir, "lines"))
    return _finished(table, out_dir, {"artists": table.count()})


def set_reload_signature_job(spark: SparkSession, set_lines: DataFrame, out_dir: str) -> JobResult:
    """One signature per saved set line, written as ``(artist,v0, v1, ...)``.

    Starts from the saved lines alone; the same artist on several lines
    gives several rows.
    """
    _new_folder(spark, out_dir)
    saved.set_lines_quarantine(set_lines).write.parquet(os.path.join(out_dir, "quarantine"))
    parsed = saved.parse_set_lines(set_lines)
    sigs = minhash.signature_per_set(parsed, ["file", "line_no"])
    table = _save_table(
        spark,
        sigs.select("file", "line_no", "artist", "signature", tuple_line("signature_spaced", "artist", "signature")),
        os.path.join(out_dir, "table"),
    )
    write_lines(table, os.path.join(out_dir, "lines"))
    return _finished(table, out_dir, {"signatures": table.count()})


def _require_anchor(edges: DataFrame, anchor: str) -> None:
    if edges.where(F.col("artist") == F.lit(anchor)).limit(1).count() == 0:
        raise ValueError(f"anchor artist not found: {anchor!r}")


def close_to_anchor_exact_job(
    spark: SparkSession, listen_lines: DataFrame, out_dir: str, anchor: str, max_distance: float = 0.85
) -> JobResult:
    """Artists strictly below ``max_distance`` from the anchor, as ``(artist,distance)``.

    Fails before writing anything when the anchor has no valid line;
    reports the number of rows kept.
    """
    _new_folder(spark, out_dir)
    edges = drops.drop_edges(listen_lines).distinct()
    _require_anchor(edges, anchor)
    drops.invalid_drop_lines(listen_lines).write.parquet(os.path.join(out_dir, "quarantine"))
    o = similarity.anchor_overlap(edges, anchor)
    dist = o.select(
        "artist", similarity.jaccard_distance(F.col("shared"), F.col("n_users"), F.col("anchor_users")).alias("distance")
    ).where(F.col("distance") < F.lit(max_distance))
    table = _save_table(
        spark, dist.select("artist", "distance", tuple_line("distance", "artist", "distance")), os.path.join(out_dir, "table")
    )
    write_lines(table, os.path.join(out_dir, "lines"))
    return _finished(table, out_dir, {"kept": table.count()})


def close_to_anchor_minhash_job(
    spark: SparkSession, listen_lines: DataFrame, out_dir: str, anchor: str, max_distance: float = 0.65
) -> JobResult:
    """Every artist's signature from raw drops, then artists within ``max_distance``.

    Writes ``signatures/`` as ``(artist,v0,...,v19)`` lines for all artists
    first, then fails if the anchor is absent, then writes the distances.
    """
    _new_folder(spark, out_dir)
    drops.invalid_drop_lines(listen_lines).write.parquet(os.path.join(out_dir, "quarantine"))
    edges = drops.drop_edges(listen_lines).select("artist", F.col("user_id"))
    trimmed = edges.select("artist", java_trim(F.col("user_id")).alias("user_id")).distinct()
    sigs = _save_table(spark, minhash.signatures_from_edges(trimmed), os.path.join(out_dir, "signature_table"))
    write_lines(sigs.select(tuple_line("signature", "artist", "signature")), os.path.join(out_dir, "signatures"))
    _require_anchor(sigs, anchor)
    dist = similarity.minhash_to_signature(sigs, anchor).where(F.col("distance") <= F.lit(max_distance))
    table = _save_table(
        spark, dist.select("artist", "distance", tuple_line("distance", "artist", "distance")), os.path.join(out_dir, "table")
    )
    write_lines(table, os.path.join(out_dir, "lines"))
    return _finished(table, out_dir, {"kept": table.count()})


def centers_load_job(spark: SparkSession, center_lines: DataFrame, out_dir: str) -> JobResult:
    """Per file, each center key with its values truncated to integers as text."""
    _new_folder(spark, out_dir)
    rejected_center_files(center_lines).write.parquet(os.path.join(out_dir, "quarantine"))
    table = _save_table(
        spark, center_ops.quantize_centers(center_ops.read_centers(center_lines)), os.path.join(out_dir, "table")
    )
    return _finished(table, out_dir, {"centers": table.count()})


def center_refinement_job(
    spark: SparkSession, center_lines: DataFrame, members: DataFrame, columns: DataFrame, listens: DataFrame, out_dir: str
) -> JobResult:
    """Centers refined by k-means over their members' play counts, also written as center files with their old headers.

    Rejected center files go to the quarantine.  ``files/`` holds the new
    center files; :func:`earshot.sources.sink.read_line_files` reads them back.
    """
    _new_folder(spark, out_dir)
    rejected_center_files(center_lines).write.parquet(os.path.join(out_dir, "quarantine"))
    points = refinement.member_points(members, columns, listens)
    table = _save_table(
        spark, refinement.refine_centers(center_ops.read_centers(center_lines), points), os.path.join(out_dir, "table")
    )
    headers = center_lines.where(F.col("line_no") == HEADER_LINE_NO).join(table.select("file").distinct(), "file", "left_semi")
    place = F.row_number().over(Window.partitionBy("file").orderBy("center_key")) + HEADER_LINE_NO
    rows = table.select("file", place.cast("bigint").alias("line_no"), F.concat_ws(",", "center_key", F.col("coords").cast("array<string>")).alias("line"))
    write_line_files(headers.select("file", "line_no", "line").unionByName(rows), os.path.join(out_dir, "files"))
    return _finished(table, out_dir, {"centers": table.count()})


def artist_recommendations_job(
    spark: SparkSession, listens: DataFrame, out_dir: str, k: int = 10, max_distance: float = 0.85
) -> JobResult:
    """Each listener's ``k`` recommended artists; reports how many listeners have any."""
    _new_folder(spark, out_dir)
    table = _save_table(spark, recommend.artist_recommendations(listens, k, max_distance), os.path.join(out_dir, "table"))
    return _finished(table, out_dir, {"listeners": table.select("user_id").distinct().count()})


def recommendation_backtest_job(
    spark: SparkSession, listens: DataFrame, out_dir: str, cutoff: str = "2009-01-01T00:00:00Z", k: int = 10, max_distance: float = 0.85
) -> JobResult:
    """How many artists that listeners took up after ``cutoff`` earlier plays would have recommended.

    Reports the sums over all listeners, to compare recommended with popular artists.
    """
    _new_folder(spark, out_dir)
    table = _save_table(spark, recommend.recommendation_backtest(listens, cutoff, k, max_distance), os.path.join(out_dir, "table"))
    sums = table.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("new_artists", "recommended", "hits", "popular_hits")])
    return _finished(table, out_dir, sums.first().asDict())


def clean_play_log_job(
    spark: SparkSession, listens: DataFrame, out_dir: str, lo: str = "2000-01-01T00:00:00Z", hi: str = "2009-06-20T00:00:00Z"
) -> JobResult:
    """The play log with trimmed listener ids and each repeated play once.

    Rows without an artist, a listener or a time from ``lo`` to before ``hi``
    go to ``quarantine/`` with the reason.  Reports how many rows became
    clean plays and how many were set aside; both add up to the log.
    """
    _new_folder(spark, out_dir)
    unusable = _save_table(spark, quality.unusable_plays(listens, lo, hi), os.path.join(out_dir, "quarantine"))
    table = _save_table(spark, quality.clean_plays(listens, lo, hi), os.path.join(out_dir, "table"))
    rows = table.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
    return _finished(table, out_dir, {"clean_rows": rows, "plays": table.count(), "unusable_rows": unusable.count()})


def year_in_review_job(spark: SparkSession, listens: DataFrame, out_dir: str, k: int = 5) -> JobResult:
    """Each listener's years, see :func:`earshot.operators.history.year_in_review`."""
    _new_folder(spark, out_dir)
    table = _save_table(spark, history.year_in_review(listens, k), os.path.join(out_dir, "table"))
    return _finished(table, out_dir, {"rows": table.count()})


def collaboration_credits_job(
    spark: SparkSession, listens: DataFrame, out_dir: str, separators: tuple[str, ...] = credits.SEPARATORS
) -> JobResult:
    """Plays per artist, those of its collaborations apart; reports the artists with any shared play."""
    _new_folder(spark, out_dir)
    table = _save_table(spark, credits.collaboration_credits(listens, separators), os.path.join(out_dir, "table"))
    return _finished(table, out_dir, {"artists_with_shared_plays": table.where(F.col("shared_plays") > 0).count()})


def word_count_job(spark: SparkSession, text_lines: DataFrame, out_dir: str, text_col: str = "line") -> JobResult:
    """Occurrences of each word, written as ``(word,n)`` lines."""
    _new_folder(spark, out_dir)
    table = _save_table(spark, words.word_count_lines(text_lines, text_col), os.path.join(out_dir, "table"))
    write_lines(table, os.path.join(out_dir, "lines"))
    return _finished(table, out_dir, {"words": table.count()})


# -- restartable ingest and incremental tables --------------------------------


_PLAYS = "file string, line_no bigint, " + LISTENS_SCHEMA


def _loads(spark: SparkSession, path: str, schema: str, last: int) -> DataFrame:
    """The rows of the first ``last`` loads, each of which has its own folder."""
    if not last:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, load_id bigint").parquet(path)
    return rows.where(F.col("load_id") <= last).drop("load_id")


def ingest_listen_lines(spark: SparkSession, listen_lines: DataFrame, table_dir: str, batch_files: int = 0) -> JobResult:
    """Append the plays of raw drop files not yet loaded to the play table.

    Each load writes its file list, plays and invalid lines to folders of its
    own number, and its number to ``recorded/`` last.  Only recorded loads
    count: a restart after a stop at any point takes the same number again
    and overwrites what was left, so the result equals one uninterrupted run.
    ``batch_files`` > 0 loads at most that many new files per call (the rest
    wait for the next call).
    """
    at = {name: os.path.join(table_dir, name) for name in ("files", "plays", "quarantine", "recorded")}
    last = 0
    if path_exists(spark, at["recorded"]):
        last = spark.read.schema("load_id bigint").parquet(at["recorded"]).agg(F.max("load_id")).first()[0] or 0
    own = {name: os.path.join(path, f"load_id={last + 1}") for name, path in at.items()}
    files = listen_lines.select("file").distinct().join(_loads(spark, at["files"], "file string", last), "file", "left_anti")
    if batch_files > 0:
        files = files.orderBy("file").limit(batch_files)
    files.write.mode("overwrite").parquet(own["files"])
    files = spark.read.schema("file string").parquet(own["files"])
    loaded = files.count()
    if loaded:
        new = listen_lines.join(files, "file", "left_semi")
        drops.parse_drop_lines(new).write.mode("overwrite").parquet(own["plays"])
        drops.invalid_drop_lines(new).write.mode("overwrite").parquet(own["quarantine"])
        last += 1
        spark.range(last, last + 1, 1, 1).toDF("load_id").write.mode("append").parquet(at["recorded"])
    return JobResult(_loads(spark, at["plays"], _PLAYS, last), table_dir, {"loaded_files": loaded})


def _next_version(table: DataFrame, quarantines: dict[str, DataFrame], table_dir: str) -> JobResult:
    """Write a table and what could not be loaded for it as the next version, then make it the current one."""
    spark = table.sparkSession
    version = versions.current_version(spark, table_dir) + 1
    for name, lines in quarantines.items():
        lines.write.mode("overwrite").parquet(versions.version_path(table_dir, version, name))
    path = versions.version_path(table_dir, version)
    table.write.mode("overwrite").parquet(path)
    versions.record_version(spark, table_dir, version)
    written = spark.read.parquet(path)
    return JobResult(written, table_dir, {"version": version, "artists": written.count()})


def incremental_listener_sets(
    spark: SparkSession, stored_set_lines: DataFrame, listen_lines: DataFrame, table_dir: str
) -> JobResult:
    """Stored sets united with the trimmed listeners of new drops, as the next version of the table.

    The first version starts from the saved set lines, every later one from
    the version before and any set lines given.  Empty users are dropped on
    all sides; an artist only stored keeps its set.  Running again on the same
    inputs gives the same table.
    """
    stored = saved.parse_set_lines(stored_set_lines).select("artist", "users")
    before = versions.read_current(spark, table_dir)
    if before is not None:
        stored = stored.unionByName(before.select("artist", "users"))
    new = drops.drop_edges(listen_lines).select("artist", java_trim(F.col("user_id")).alias("user_id"))
    merged = sets.merge_listener_sets(sets.set_edges(stored), new.where(F.col("user_id") != F.lit("")))
    quarantines = {
        "quarantine_sets": saved.set_lines_quarantine(stored_set_lines),
        "quarantine_drops": drops.invalid_drop_lines(listen_lines),
    }
    return _next_version(merged, quarantines, table_dir)


def incremental_signatures(
    spark: SparkSession, stored_signature_lines: DataFrame, listen_lines: DataFrame, table_dir: str
) -> JobResult:
    """Stored signatures folded with the plays of new drops, as the next version of the table.

    Starts from the version before, like :func:`incremental_listener_sets`.
    """
    stored = saved.parse_signature_lines(stored_signature_lines).select("artist", "signature")
    before = versions.read_current(spark, table_dir)
    if before is not None:
        stored = stored.unionByName(before.select("artist", "signature"))
    new = drops.drop_edges(listen_lines).select("artist", java_trim(F.col("user_id")).alias("user_id"))
    quarantines = {
        "quarantine_signatures": saved.signature_lines_quarantine(stored_signature_lines),
        "quarantine_drops": drops.invalid_drop_lines(listen_lines),
    }
    return _next_version(sets.merge_signatures_with_edges(stored, new.distinct()), quarantines, table_dir)


# Reference SQL (DuckDB, tables as views) for the jobs' result tables.
def _valid_drops_sql() -> str:
    return f"SELECT file, line_no, f FROM (SELECT file, line_no, {drops.DROP_FIELDS_DUCKDB} AS f FROM listen_lines) WHERE len(f) >= 4"


def _drop_reference_sql():
    from earshot.functions.javaish import JAVA_TRIM_DUCKDB
    from earshot.functions.minhash import EMPTY_SLOT, duckdb_signature_sql
    from earshot.sources.saved import READ_LISTENER_SETS_SQL, READ_SIGNATURE_LINES_SQL

    v = _valid_drops_sql()
    trim_u = JAVA_TRIM_DUCKDB.format(u="f[1]")
    out = {}
    out["play_count_job"] = f"""
SELECT f[4] AS artist, count(*)::BIGINT AS plays, '(' || f[4] || ',' || count(*) || ')' AS line FROM ({v}) GROUP BY f[4]
"""
    out["listener_set_job"] = f"""
SELECT artist, users, len(users)::BIGINT AS n_users, '(' || artist || ',[' || array_to_string(users, ', ') || '])' AS line
FROM (SELECT f[4] AS artist, list_sort(list(DISTINCT f[1])) AS users FROM ({v}) GROUP BY f[4])
"""
    empty = ", ".join([str(EMPTY_SLOT)] * 20)
    per_line_edges = (
        f"SELECT file || chr(1) || line_no::VARCHAR AS artist, unnest(users) AS u FROM ({READ_LISTENER_SETS_SQL})"
    )
    out["set_reload_signature_job"] = f"""
SELECT s.file, s.line_no, s.artist, sig AS signature, '(' || s.artist || ',' || array_to_string(sig, ', ') || ')' AS line
FROM (SELECT s.*, coalesce(g.signature, [{empty}]::BIGINT[]) AS sig
      FROM ({READ_LISTENER_SETS_SQL}) s
      LEFT JOIN ({duckdb_signature_sql(per_line_edges)}) g ON g.artist = s.file || chr(1) || s.line_no::VARCHAR) s
"""
    out["close_to_anchor_exact_job"] = f"""
WITH e AS (SELECT DISTINCT f[4] AS artist, f[1] AS user_id FROM ({v})),
b AS (SELECT user_id FROM e WHERE artist = 'Orrin Saltmarsh'),
nb AS (SELECT CASE WHEN count(*) = 0 THEN error('anchor artist not found') ELSE count(*) END AS nb FROM b),
o AS (SELECT e.artist, count(b.user_id) AS shared, count(*) AS n FROM e LEFT JOIN b ON e.user_id = b.user_id GROUP BY e.artist),
d AS (SELECT o.artist, 1.0 - o.shared::DOUBLE / (o.n + nb.nb - o.shared)::DOUBLE AS distance FROM o, nb)
SELECT artist, distance, '(' || artist || ',' || distance::VARCHAR || ')' AS line FROM d WHERE distance < 0.85
"""
    sigs = duckdb_signature_sql(f"SELECT DISTINCT f[4] AS artist, {trim_u} AS u FROM ({v})")
    eq = " + ".join(f"(s.signature[{i + 1}] = t.signature[{i + 1}])::INTEGER" for i in range(20))
    out["close_to_anchor_minhash_job"] = f"""
WITH s AS ({sigs}),
t AS (SELECT CASE WHEN count(*) = 0 THEN error('anchor artist not found') ELSE first(signature) END AS signature
      FROM s WHERE artist = 'Orrin Saltmarsh'),
d AS (SELECT s.artist, 1.0 - CAST({eq} AS DOUBLE) / 20.0 AS distance FROM s, t)
SELECT artist, distance, '(' || artist || ',' || distance::VARCHAR || ')' AS line FROM d WHERE distance <= 0.65
"""
    out["word_count_job"] = f"SELECT word, n, '(' || word || ',' || n || ')' AS line FROM ({words.WORD_COUNTS_SQL})"
    ts = drops.VALID_TIMESTAMP_DUCKDB.format(t="f[2]")
    out["ingest_listen_lines"] = f"""
SELECT file, line_no, f[1] AS user_id,
       CASE WHEN {ts} THEN CAST(strptime(f[2], '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMPTZ) END AS played_at,
       nullif(f[3], '') AS artist_id, f[4] AS artist, nullif(f[5], '') AS track_id, nullif(f[6], '') AS track
FROM ({v})
"""
    out["incremental_listener_sets"] = f"""
WITH s AS ({READ_LISTENER_SETS_SQL}),
e AS (SELECT artist, unnest(users) AS u FROM s
      UNION ALL SELECT artist, NULL FROM s
      UNION ALL SELECT f[4], {trim_u} FROM ({v}) WHERE {trim_u} <> '')
SELECT artist, coalesce(list_sort(list(DISTINCT u) FILTER (WHERE u IS NOT NULL)), []::VARCHAR[]) AS users,
       count(DISTINCT u)::BIGINT AS n_users
FROM e GROUP BY artist
"""
    mins = ", ".join(f"min(signature[{i + 1}])" for i in range(20))
    out["incremental_signatures"] = f"""
WITH u AS (SELECT artist, signature FROM ({READ_SIGNATURE_LINES_SQL})
           UNION ALL SELECT artist, signature FROM ({sigs}))
SELECT artist, [{mins}]::BIGINT[] AS signature FROM u GROUP BY artist
"""
    return out


_JOB_SQL = _drop_reference_sql()
PLAY_COUNT_JOB_SQL = _JOB_SQL["play_count_job"]
LISTENER_SET_JOB_SQL = _JOB_SQL["listener_set_job"]
SET_RELOAD_SIGNATURE_JOB_SQL = _JOB_SQL["set_reload_signature_job"]
CLOSE_TO_ANCHOR_EXACT_JOB_SQL = _JOB_SQL["close_to_anchor_exact_job"]
CLOSE_TO_ANCHOR_MINHASH_JOB_SQL = _JOB_SQL["close_to_anchor_minhash_job"]
WORD_COUNT_JOB_SQL = _JOB_SQL["word_count_job"]
INGEST_LISTEN_LINES_SQL = _JOB_SQL["ingest_listen_lines"]
INCREMENTAL_LISTENER_SETS_SQL = _JOB_SQL["incremental_listener_sets"]
INCREMENTAL_SIGNATURES_SQL = _JOB_SQL["incremental_signatures"]
CENTERS_LOAD_JOB_SQL = center_ops.CENTERS_LOAD_JOB_SQL
