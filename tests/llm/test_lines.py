import random
from collections import defaultdict

from earshot.llm.lines import remove_spread_lines, spread_lines


def test_lines_on_many_sites_stay_once(texts):
    shared, near, local = "Read our terms", "Nearly everywhere", "Only on one site"
    rows = [(f"own {i}\n {shared} \n\n{local if i >= 30 else near if i < 7 else i}", f"s{min(i, 30)}") for i in range(60)]
    documents = texts([*rows, (None, "x"), ("", "y"), (shared, None), (f"{shared}\n{shared}", "z")])
    got = {r.doc_id: r.text for r in remove_spread_lines(documents).collect()}
    assert len(got) == 64
    assert got[0] == rows[0][0]  # the first place stays
    assert got[5] == f"own 5\n\n{near}" and got[40] == f"own 40\n\n{local}"
    assert (got[60], got[61], got[62], got[63]) == (None, "", "", "")
    assert spread_lines(documents.limit(0)).collect() == []


def test_estimates_near_the_limit_are_counted(texts):
    rows = [(f"line {n}", f"s{i}") for n in range(5, 16) for i in range(n) for _ in range(3)]
    assert spread_lines(texts(rows)).count() == len(range(8, 16))


def test_repeated_documents(spark):
    rows = [(i % 15, "menu\nown", f"s{i % 15}", 7) for i in range(30)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, cut int")
    got = remove_spread_lines(documents, removed="gone")
    assert got.columns == ["doc_id", "text", "source", "cut", "gone"] and got.count() == 30


def test_length_does_not_matter(texts):
    passage = "a passage of many words " * 10
    rows = [(f"{passage}{n}\nshort {n}", f"s{i}") for n in range(6, 10) for i in range(n)]
    got = [r.text for r in remove_spread_lines(texts(rows)).collect()]
    for line in (passage, "short "):
        assert [sum(f"{line}{n}" in t.split("\n") for t in got) for n in range(6, 10)] == [6, 7, 1, 1]


def test_rows_that_share_an_id_or_have_none(spark):
    rows = [(1, "only here\nmenu", "a"), (1, "menu\nelsewhere", "b"), (None, "menu", "c"), (None, "none\nmenu", "d")]
    rows += [(i, f"{i}\nmenu", f"s{i}") for i in range(2, 9)]
    got = remove_spread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    lines = sorted(line for r in got for line in r.text.split("\n") if line)
    assert len(got) == 11 and lines == sorted(["menu", "only here", "elsewhere", "none", *map(str, range(2, 9))])


def test_against_a_plain_count(texts):
    rng = random.Random(5)
    rows = [("\n".join(f"{' ' * rng.randrange(2)}line {int(rng.paretovariate(0.5)) % 60}" for _ in range(rng.randrange(6))), f"s{rng.randrange(14)}") for _ in range(250)]
    sites, first = defaultdict(set), {}
    places = [(i, n, line.strip()) for i, (text, _) in enumerate(rows) for n, line in enumerate(text.split("\n")) if line.strip()]
    for i, n, line in places:
        sites[line].add(rows[i][1])
        first.setdefault(line, (i, n))
    gone = {(i, n) for i, n, line in places if len(sites[line]) >= 8 and first[line] != (i, n)}
    want = ["\n".join(line for n, line in enumerate(text.split("\n")) if (i, n) not in gone) for i, (text, _) in enumerate(rows)]
    assert gone and [r.text for r in remove_spread_lines(texts(rows)).orderBy("doc_id").collect()] == want
