import math

from earshot.operators import centers, words
from tests.conftest import lines_df


def _center_lines(spark):
    good = ['"","V4","V5","V6"', '"1",0,1,0.9', '"2",-4.33680868994202e-19,1,-1.9', '"1",1,0,2.5']
    odd = ["k,a,b", "7, NaN ,Infinity", "8,1e12,-Infinity", "9,3e10,-3e10"]
    ragged = ["k,a,b", "1,2,3", "2,3"]
    nan = ["k,a,b", "1,NA,3"]
    rows = []
    for name, ls in [("a.csv", good), ("b.csv", odd), ("c.csv", ragged), ("d.csv", nan)]:
        rows += [(name, i + 1, s) for i, s in enumerate(ls)]
    return spark.createDataFrame(rows, "file string, line_no bigint, line string")


def test_load_and_quantize(spark):
    lines = _center_lines(spark)
    text = {(r["file"], r["center_key"]): r["center_text"] for r in centers.quantize_centers(centers.read_centers(lines)).collect()}
    assert text[("a.csv", '"1"')] == "1 0 2"
    assert text[("a.csv", '"2"')] == "0 1 -1"
    assert text[("b.csv", "7")] == "0 2147483647"
    assert text[("b.csv", "8")] == "2147483647 -2147483648"
    coords = {r["center_key"]: r["coords"] for r in centers.read_centers(lines).where("file = 'b.csv'").collect()}
    assert math.isnan(coords["7"][0]) and coords["8"][0] == 1.0e12


def test_validation_and_rejection(spark):
    lines = _center_lines(spark)
    v = {r["file"]: (r["width"], r["n_rows"], r["status"], r["reason"]) for r in centers.center_file_validation(lines).collect()}
    assert v["a.csv"] == (3, 3, "accepted", None)
    assert v["c.csv"] == (2, 2, "rejected", "ragged_row")
    assert v["d.csv"] == (2, 1, "rejected", "not_a_number")
    files = {r["file"] for r in centers.read_centers(lines).collect()}
    assert files == {"a.csv", "b.csv"}


def test_lookup_and_upsert(spark):
    loaded = centers.read_centers(_center_lines(spark))
    members = spark.createDataFrame(
        [("u1", "a.csv", '"1"'), ("u2", "a.csv", "1"), ("u3", "a.csv", None), ("u1", "a.csv", '"1"')],
        "user_id string, file string, center_key string",
    )
    got = centers.lookup_centers(members, loaded).collect()
    assert len(got) == 4
    assert sorted(r["coords"] is not None for r in got) == [False, False, True, True]
    two = loaded.unionByName(loaded.where("file = 'a.csv'").selectExpr("'z.csv' AS file", "center_key", "coords"))
    up = {r["center_key"]: r["file"] for r in centers.upsert_centers(two).collect()}
    assert up['"1"'] == "z.csv" and up["7"] == "b.csv"


def test_word_counts(spark):
    # Made-up notes with "hello" eight times and "world" twice.
    text = ["hello world hello", "hello\thello  again", "hello there hello", "world of hello\r", "a b c hello"]
    df = lines_df(spark, text + ["", "La la la, caf\u00e9\u00a0bar"])
    got = dict((r["word"], r["n"]) for r in words.word_counts(df).collect())
    assert got["hello"] == 8 and got["world"] == 2
    assert got["La"] == 1 and got["la"] == 1 and got["la,"] == 1 and got["caf\u00e9\u00a0bar"] == 1
    top = words.top_words(df, 2).collect()
    assert [(r["rank"], r["word"]) for r in top] == [(1, "hello"), (2, "world")]
