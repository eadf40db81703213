"""Restarts, folder tables, text files and missing anchors."""

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from earshot.operators import similarity, sketches
from earshot.plans import jobs, stream_runs
from earshot.sources import centers, saved, sink
from earshot.sources.tables import LISTENS_SCHEMA
from earshot.streaming import queries as sq
from tests.conftest import lines_df, listens_df


def _at(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


PLAYS = [
    ("u1", _at("2015-03-01T10:10:00"), None, "A", None, None),
    ("u2", _at("2015-03-01T15:00:00"), None, "A", None, None),
    ("u1", _at("2015-03-01T10:50:00"), None, "B", None, None),
    ("u1", None, None, "A", None, None),
    ("u3", _at("2999-01-01T00:00:00"), None, "A", None, None),
    ("u3", _at("1970-01-01T00:00:00"), None, None, None, None),
    ("u4", _at("2015-03-01T14:30:00"), None, "B", None, None),
]


@pytest.mark.parametrize("files", [1, 4])
def test_streams_take_tables_of_one_or_many_files(spark, tmp_path, files):
    spark.createDataFrame(PLAYS, LISTENS_SCHEMA).repartition(files).write.parquet(str(tmp_path / "made"))
    made = tmp_path / "made"
    if files == 1:
        next(made.glob("part-*.parquet")).rename(tmp_path / "listens.parquet")
    else:
        made.rename(tmp_path / "listens.parquet")
    spark.createDataFrame([("f", 1, "a b a")], "file string, line_no bigint, line string").write.parquet(str(tmp_path / "text_lines.parquet"))
    tables = str(tmp_path)
    counts = {r.artist: (r.plays, r.n_users) for r in stream_runs.streaming_listener_counts(spark, tables).collect()}
    assert counts == {"A": (4, 3), "B": (2, 2)}
    assert {tuple(r) for r in stream_runs.streaming_word_counts(spark, tables).collect()} == {("a", 2), ("b", 1)}
    assert stream_runs.streaming_close_to_anchor(spark, tables, "Nobody", 1.0).count() == 0
    assert {r.artist for r in stream_runs.streaming_close_to_anchor(spark, tables, "A", 1.0).collect()} == {"A", "B"}


@pytest.mark.parametrize("order", [1, -1])
def test_hourly_plays_do_not_depend_on_file_order(spark, tmp_path, order):
    source, out = tmp_path / "source", str(tmp_path / "out")
    source.mkdir()
    assert sq.streaming_hourly_plays(spark, str(source), out).collect() == []
    for k, row in enumerate(PLAYS[::order]):
        spark.createDataFrame([row], LISTENS_SCHEMA).coalesce(1).write.parquet(str(source / f"p{k}"))
    got = sq.streaming_hourly_plays(spark, f"{source}/*", str(tmp_path / "all"), max_files_per_trigger=1)
    got = {(r.h, r.plays, r.closed) for r in got.select(F.unix_seconds("hour").alias("h"), "plays", "closed").collect()}
    hour = lambda text: int(_at(text).timestamp())
    assert got == {
        (0, 1, True),
        (hour("2015-03-01T10:00:00"), 2, True),
        (hour("2015-03-01T14:00:00"), 1, False),
        (hour("2015-03-01T15:00:00"), 1, False),
    }


def test_missing_anchor_fails_even_a_count(spark):
    listens = listens_df(spark, [("u1", "A"), ("u2", "B")])
    for query in (
        similarity.jaccard_to_anchor,
        similarity.minhash_to_anchor,
        similarity.exact_vs_minhash_to_anchor,
        similarity.anchor_shared_listeners,
        sketches.estimated_jaccard_to_anchor,
    ):
        with pytest.raises(Exception, match="anchor artist not found"):
            query(listens, "Nobody").count()
        assert query(listens, "A").count() >= 1


def test_sketched_audiences(spark):
    sizes = {"one": 1, "two": 2, "some": 300, "many": 30000}
    rows = spark.range(30000).select(F.explode(F.array(*map(F.lit, sizes))).alias("artist"), F.col("id").cast("string").alias("user_id"), "id")
    bound = F.element_at(F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair]), F.col("artist"))
    got = {r.artist: r.est_users for r in sketches.approx_listener_counts(rows.where(F.col("id") < bound)).collect()}
    assert got.keys() == sizes.keys() and all(abs(got[a] / n - 1) < 0.05 for a, n in sizes.items())


@pytest.mark.parametrize("end", ["\n", "\r\n", "\r"])
@pytest.mark.parametrize("block", [97, 10000])
def test_text_files_keep_their_line_numbers(spark, tmp_path, end, block):
    lines = [f"user_{i}\t2009-05-01T10:00:00Z\ta\tÄrtist {i % 3}" if i % 7 else f"bad {i}" * (i % 2) for i in range(300)]
    folder = tmp_path / "in" / "a b+c%41"
    folder.mkdir(parents=True)
    (folder / "drop.tsv").write_text("\ufeff" + end.join(lines) + end, newline="")
    (folder / "short.tsv").write_text("bad", newline="")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(block))
    try:
        got = sink.read_lines(spark, str(tmp_path / "in")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert {"/" + r.file.removeprefix("file:").lstrip("/") for r in got} == {f"{folder}/{name}" for name in ("drop.tsv", "short.tsv")}
    assert sorted((r.line_no, r.line) for r in got if r.file.endswith("drop.tsv")) == list(enumerate(lines, 1))


def test_line_files_keep_their_names(spark, tmp_path):
    rows = [("in/a b=c%2F+é.tsv", 1, " x\t\"\\ "), ("in/a b=c%2F+é.tsv", 2, ""), ("7", 2, "late"), ("7", 1, "\ufeffone\rtwo\r")]
    sink.write_line_files(spark.createDataFrame(rows, "file string, line_no bigint, line string"), str(tmp_path / "out"))
    got = sink.read_text_folders(spark, {"some": str(tmp_path / "out"), "again": str(tmp_path / "out")})
    want = [*rows[:2], ("7", 1, "one"), ("7", 2, "two"), ("7", 3, "late")]
    assert sorted(map(tuple, got.collect())) == sorted((source, *r) for source in ("some", "again") for r in want)


def test_saved_files_with_other_line_ends_load(spark, tmp_path):
    (tmp_path / "sets").write_text("(A, B,[u1, u2])\r\n(C,[])\r\n", newline="")
    (tmp_path / "centers").write_text('"","V4"\r\n"1",0.5\r\n', newline="")
    sets = saved.parse_set_lines(sink.read_lines(spark, str(tmp_path / "sets"))).collect()
    assert sorted((r.artist, r.users) for r in sets) == [("A, B", ["u1", "u2"]), ("C", [])]
    assert [r.coords for r in centers.parse_center_lines(sink.read_lines(spark, str(tmp_path / "centers"))).collect()] == [[0.5]]


@pytest.mark.parametrize("stopped_at", [0, 1, 2, 3])
def test_ingest_survives_a_stop_after_any_write(spark, tmp_path, monkeypatch, stopped_at):
    from pyspark.sql.readwriter import DataFrameWriter

    good = "u\t2009-05-01T10:00:00Z\ta\tArtist"
    lines = lines_df(spark, [good, "bad"], "f1").unionByName(lines_df(spark, ["bad"], "f2"))
    table, write, writes = str(tmp_path / "plays"), DataFrameWriter.parquet, []

    def stop(self, path, *args, **kwargs):
        if len(writes) == stopped_at:
            raise KeyboardInterrupt
        writes.append(path)
        write(self, path, *args, **kwargs)

    with monkeypatch.context() as patched:
        patched.setattr(DataFrameWriter, "parquet", stop)
        with pytest.raises(KeyboardInterrupt):
            jobs.ingest_listen_lines(spark, lines, table)
    more = lines.unionByName(lines_df(spark, [good], "f3"))
    for loaded in (3, 0):
        result = jobs.ingest_listen_lines(spark, more, table)
        assert result.report["loaded_files"] == loaded
        assert sorted((r.file, r.line_no, r.user_id) for r in result.table.collect()) == [("f1", 1, "u"), ("f3", 1, "u")]


def test_ingest_of_invalid_lines_alone(spark, tmp_path):
    for _ in range(2):
        assert jobs.ingest_listen_lines(spark, lines_df(spark, ["bad"]), str(tmp_path / "plays")).table.collect() == []


def test_job_reports_are_written(spark, tmp_path):
    jobs.word_count_job(spark, lines_df(spark, ["a b a"]), str(tmp_path / "out"))
    assert [tuple(r) for r in spark.read.parquet(os.path.join(tmp_path, "out", "report")).collect()] == [("words", "2")]


def test_signs_stand_on_numbers_only(spark):
    values = {"1": 1, "-1.5e-3": 1, "+2": 1, ".5": 1, "NaN": 1, "-Infinity": 1, "-NaN": 0, "+NaN": 0, "+Infinity": 0, "NA": 0}
    rows = [(v, n, line) for v in values for n, line in ((1, '"","V4"'), (2, f'"1",{v}'))]
    table = spark.createDataFrame(rows, "file string, line_no bigint, line string")
    got = {r.file: int(r.status == "accepted") for r in centers.center_file_status(table).collect()}
    assert got == values
