import random
import re

from earshot.llm import decontamination as d

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def _brute(text, items):
    words, hit, found = _words(text), set(), set()
    for item, said in items:
        own = _words(said)
        size = min(10, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1 if size else 0):
            if tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_hits_against_every_window(spark, texts, monkeypatch):
    rng = random.Random(9)
    vocabulary = ["alpha", "beta", "Ünder", "x1", "delta", "in", "of"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([2, 9, 10, 14, 30])))) for i in range(25)] + [(30, ""), (31, None), (2, "of of of")]
    rows = [" ".join(rng.choices(vocabulary, k=rng.choice([0, 3, 60, 900]))) for _ in range(60)]
    rows += [items[5][1].upper().replace(" ", "--"), f"before {items[7][1]}, after", None, "", "z" * 400_000 + " " + items[3][1]]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (250_000, 40):
        monkeypatch.setattr(d, "BLOCK_WINDOWS", block)
        got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in d.benchmark_hits(texts(rows), benchmark).collect()}
        assert got == {i: _brute(t, items) for i, t in enumerate(rows)}


def test_passages_are_cut_out(spark, texts):
    passage = "one two three four five six seven eight nine ten eleven"
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    rest = "é and so on, with many other words that nobody has ever asked about anywhere"
    documents = texts([f"{rest}: {passage}. {rest}", passage, rest, None, ""]).withColumnRenamed("n_chars", "hits")
    got = d.remove_benchmark(documents, benchmark)
    assert got.columns == documents.columns
    assert {r.doc_id: r.text for r in got.collect()} == {0: f"{rest}: . {rest}", 2: rest, 3: None, 4: ""}
    assert d.benchmark_hits(documents, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert d.remove_benchmark(documents.limit(0), benchmark).collect() == []
