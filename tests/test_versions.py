"""Jobs that replace a table as a whole."""

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from earshot.plans import jobs, versions
from tests.conftest import lines_df


def _play(user, artist):
    return f"{user}\t2009-05-01T10:00:00Z\tid\t{artist}\tt\tSong"


def _sets(spark, table):
    return {r.artist: r.users for r in versions.read_current(spark, table).collect()}


def test_listener_sets_continue_from_the_version_before(spark, tmp_path):
    table, none = str(tmp_path / "sets"), lines_df(spark, [])
    assert versions.read_current(spark, table) is None
    stored = lines_df(spark, ["(A,[u2, u1])", "(Stored, only,[])", "(cut off,[u"])
    first = jobs.incremental_listener_sets(spark, stored, lines_df(spark, [_play(" u3", "A"), _play(" ", "New"), "bad"]), table)
    want = {"A": ["u1", "u2", "u3"], "Stored, only": []}
    assert {r.artist: r.users for r in first.table.collect()} == _sets(spark, table) == want
    assert spark.read.parquet(versions.version_path(table, 1, "quarantine_sets")).count() == 1

    more = lines_df(spark, [_play("u0", "A"), _play("u9", "B")])
    for version in (2, 3):  # the same drops again change nothing
        assert jobs.incremental_listener_sets(spark, none, more, table).report["version"] == version
        assert _sets(spark, table) == want | {"A": ["u0", "u1", "u2", "u3"], "B": ["u9"]}


@pytest.mark.parametrize("stopped_at", range(4))
def test_a_stopped_run_leaves_the_version_before(spark, tmp_path, monkeypatch, stopped_at):
    table, none, writes = str(tmp_path / "sets"), lines_df(spark, []), []
    jobs.incremental_listener_sets(spark, none, lines_df(spark, [_play("u1", "A")]), table)
    write, more = DataFrameWriter.parquet, lines_df(spark, [_play("u2", "A")])

    def stop(self, path, *args, **kwargs):
        if len(writes) == stopped_at:
            raise KeyboardInterrupt
        writes.append(path)
        write(self, path, *args, **kwargs)

    with monkeypatch.context() as patched:
        patched.setattr(DataFrameWriter, "parquet", stop)
        with pytest.raises(KeyboardInterrupt):
            jobs.incremental_listener_sets(spark, none, more, table)
    assert _sets(spark, table) == {"A": ["u1"]}
    assert jobs.incremental_listener_sets(spark, none, more, table).report["version"] == 2
    assert _sets(spark, table) == {"A": ["u1", "u2"]}


def test_signatures_continue_from_the_version_before(spark, tmp_path):
    one, two, whole = (str(tmp_path / name) for name in ("one", "two", "whole"))
    none, a, b = lines_df(spark, []), [_play("u1", "A"), _play("u2", "B")], [_play("u3", "A"), _play("u4", "C")]
    stored = lines_df(spark, ["(A," + ",".join(["-999", *["999"] * 19]) + ")"])
    jobs.incremental_signatures(spark, stored, lines_df(spark, a), two)
    rows = lambda table: sorted(map(tuple, versions.read_current(spark, table).select("artist", "signature").collect()))
    jobs.incremental_signatures(spark, none, lines_df(spark, b), two)
    jobs.incremental_signatures(spark, stored, lines_df(spark, a + b), whole)
    assert rows(two) == rows(whole) and rows(two)[0][1][0] == -999
    jobs.incremental_signatures(spark, none, lines_df(spark, b), one)
    assert [artist for artist, _ in rows(one)] == ["A", "C"]
