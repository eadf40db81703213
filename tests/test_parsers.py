from earshot.sources import drops, saved
from tests.conftest import lines_df


def test_set_lines_round_trip_awkward_names(spark):
    lines = [
        "(Calder, Vey, and Brine,[user_2, user_1,  user_2])",
        "(Hello (Live) [x],[ user_9])",
        '("Quoted,[])',
        "(Empty,[])",
        "(Cut Off,[user_1, user_2",
        "(Inner,[a],[user_3])",
    ]
    df = lines_df(spark, lines)
    got = {r["artist"]: (r["users"], r["n_users"]) for r in saved.parse_set_lines(df).collect()}
    assert got["Calder, Vey, and Brine"] == (["user_1", "user_2"], 2)
    assert got["Hello (Live) [x]"] == (["user_9"], 1)
    assert got['"Quoted'] == ([], 0)
    assert got["Empty"] == ([], 0)
    assert got["Inner,[a]"] == (["user_3"], 1)
    bad = [r["line"] for r in saved.set_lines_quarantine(df).collect()]
    assert bad == ["(Cut Off,[user_1, user_2"]


def test_signature_lines_both_separators_and_short_lines(spark):
    v = list(range(-10, 10))
    lines = [
        "(A, B," + ",".join(map(str, v)) + ")",
        "(C," + ", ".join(map(str, v)) + ")",
        "(Empty," + ",".join(["9223372036854775807"] * 20) + ")",
        "(Short," + ",".join(map(str, v[:19])) + ")",
        "(Band 7," + ",".join(map(str, v[:19])) + ")".replace("(", ""),
        "(Big," + ",".join(["99999999999999999999"] * 20) + ")",
    ]
    lines[4] = "(Band,7," + ",".join(map(str, v[:19])) + ")"
    df = lines_df(spark, lines)
    got = {r["artist"]: r["signature"] for r in saved.parse_signature_lines(df).collect()}
    assert got["A, B"] == v and got["C"] == v
    assert got["Empty"] == [9223372036854775807] * 20
    assert got["Band"] == [7] + v[:19]
    quarantined = {r["line_no"] for r in saved.signature_lines_quarantine(df).collect()}
    assert quarantined == {4, 6}


def test_drop_lines_split_and_quarantine(spark):
    lines = [
        "﻿user_1\t2008-01-27T21:43:14Z\tid1\tArtist\t\tTrack\r",
        "user_2\t2008-02-30T10:00:00Z\tid2\tArtist\ttid\tT",
        "user_3\t2008-01-27T21:43:14Z\tid3",
        "user_4\tyesterday\t\t\ttid4\t\t\t",
        "",
        "user_5\t2008-01-27T21:43:14Z\tid5\t\t\t",
        "user_6\t2008-01-27T21:43:14Z\t\tA\tt\tT\textra",
    ]
    df = lines_df(spark, lines)
    rows = {r["line_no"]: r for r in drops.parse_drop_lines(df).collect()}
    assert rows[1]["user_id"] == "﻿user_1" and rows[1]["track"] == "Track" and rows[1]["track_id"] is None
    assert rows[1]["played_at"] is not None
    assert rows[2]["played_at"] is None
    assert rows[4]["artist"] == "" and rows[4]["track_id"] == "tid4" and rows[4]["artist_id"] is None
    assert 3 not in rows and 5 not in rows and 6 not in rows
    assert rows[7]["track"] == "T"
    q = {r["line_no"]: r["reason"] for r in drops.drop_lines_quarantine(df).collect()}
    assert q == {2: "bad_timestamp", 3: "too_few_fields", 4: "bad_timestamp", 5: "too_few_fields", 6: "too_few_fields"}
