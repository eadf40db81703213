import os

import pytest

from earshot.operators import minhash, plays
from earshot.plans import jobs, versions
from earshot.sources.tables import LISTENS_SCHEMA
from earshot.streaming import queries as sq
from tests.conftest import lines_df, listens_df

DROP = [
    "user_1\t2009-05-01T10:00:00Z\ta1\tArtist, One\tt1\tSong",
    "user_2\t2009-05-01T11:00:00Z\ta1\tArtist, One\t\tSong",
    " user_1\t2009-05-01T12:00:00Z\ta2\tOther\tt2\tSong",
    "user_3\tbad\ta2",
]


def test_play_count_job_writes_lines_and_refuses_existing(spark, tmp_path):
    out = str(tmp_path / "counts")
    res = jobs.play_count_job(spark, lines_df(spark, DROP), out, "Artist, One")
    assert res.report["anchor_plays"] == 2
    lines = sorted(r[0] for r in spark.read.text(os.path.join(out, "lines")).collect())
    assert lines == ["(Artist, One,2)", "(Other,1)"]
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() == 1
    with pytest.raises(FileExistsError):
        jobs.play_count_job(spark, lines_df(spark, DROP), out, "Artist, One")


def test_exact_job_fails_before_writing_without_anchor(spark, tmp_path):
    out = str(tmp_path / "close")
    with pytest.raises(ValueError):
        jobs.close_to_anchor_exact_job(spark, lines_df(spark, DROP), out, "Nobody")
    assert not os.path.exists(out)


def test_ingest_restart_loads_each_line_once(spark, tmp_path):
    rows = [(f"f{i}", j + 1, line) for i in range(3) for j, line in enumerate(DROP)]
    lines = spark.createDataFrame(rows, "file string, line_no bigint, line string")
    table = str(tmp_path / "plays")
    first = jobs.ingest_listen_lines(spark, lines, table, batch_files=1)
    assert first.report["loaded_files"] == 1
    jobs.ingest_listen_lines(spark, lines, table, batch_files=1)
    final = jobs.ingest_listen_lines(spark, lines, table)
    again = jobs.ingest_listen_lines(spark, lines, table)
    assert again.report["loaded_files"] == 0
    got = sorted((r["file"], r["line_no"]) for r in final.table.collect())
    assert got == sorted((f"f{i}", j) for i in range(3) for j in (1, 2, 3))


def _write_parts(spark, rows, folder, start):
    for k, chunk in enumerate(rows):
        spark.createDataFrame(chunk, LISTENS_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"part{start + k}"))


def test_streaming_resumes_from_checkpoint(spark, tmp_path):
    src = str(tmp_path / "src")
    out = str(tmp_path / "out")
    batches = [
        [("user_1", None, None, "A", None, None), ("user_2", None, None, "A", None, None)],
        [("user_1", None, None, "A", None, None), (" user_3", None, None, "B", None, None)],
        [("user_2", None, None, "B", None, None), ("user_4", None, None, None, None, None)],
        [("user_1", None, None, "A", None, None)],
    ]
    _write_parts(spark, batches[:2], src, 0)
    sq.streaming_listener_counts(spark, src + "/*", out, max_files_per_trigger=1)
    _write_parts(spark, batches[2:], src, 2)
    got = {r["artist"]: (r["plays"], r["n_users"]) for r in sq.streaming_listener_counts(spark, src + "/*", out, 1).collect()}
    assert got == {"A": (4, 2), "B": (2, 2)}
    everything = spark.createDataFrame([r for b in batches for r in b], LISTENS_SCHEMA)
    want = {r["artist"]: (r["plays"], r["n_users"]) for r in plays.listener_counts(everything).collect()}
    assert got == want
    sig_out = str(tmp_path / "sig")
    sigs = {r["artist"]: r["signature"] for r in sq.streaming_signatures(spark, src + "/*", sig_out, 1).collect()}
    batch = {r["artist"]: r["signature"] for r in minhash.minhash_signatures(everything).collect()}
    assert sigs == batch


def test_streams_continue_from_the_kept_result(spark, tmp_path):
    """Batches that are in the kept result are not read again, and the result stays that of all plays."""
    src, out, sig_out = (str(tmp_path / name) for name in ("src", "out", "sigs"))
    rows = []
    for call in range(3):
        new = [(f"user_{i % (call + 2)}", f"artist {i % 3}") for i in range(9)] + [(" user_7 ", f"only {call}"), ("user_8", None)]
        rows += new
        listens_df(spark, new).coalesce(1).write.mode("append").parquet(src)
        got = {tuple(r) for r in sq.streaming_listener_counts(spark, src, out).collect()}
        sigs = {(r.artist, tuple(r.signature)) for r in sq.streaming_signatures(spark, src, sig_out).collect()}
        assert got == {tuple(r) for r in plays.listener_counts(listens_df(spark, rows)).collect()}
        assert sigs == {(r.artist, tuple(r.signature)) for r in minhash.minhash_signatures(listens_df(spark, rows)).collect()}
        for folder in (out, sig_out):  # an emptied batch shows whether anyone still reads it
            batch = f"{folder}/updates/batch_id={call}"
            assert versions.current_version(spark, f"{folder}/result") == call + 1
            spark.createDataFrame([], spark.read.parquet(batch).schema).write.mode("overwrite").parquet(batch)
    assert {tuple(r) for r in sq.streaming_listener_counts(spark, src, out).collect()} == got
