import random
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from earshot.llm.language import UNDETERMINED, LanguageModel, gram_counts, learn_languages, predict_language, scored_rows
from earshot.llm.textbuf import row_sums

# Made-up languages that share their letters but not their order.
SYLLABLES = {"aa": ["ka", "to", "mi", "re"], "bb": ["ak", "ot", "im", "er"], "cc": ["kot", "mir", "tak"]}


def _said(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n))


def test_languages_of_held_out_texts(texts):
    rng = random.Random(6)
    langs = [rng.choice(list(SYLLABLES)) for _ in range(300)]
    rows = [_said(rng, lang, rng.choice([2, 20, 2000 if i % 50 == 0 else 5])) for i, lang in enumerate(langs)]
    documents = texts([*rows, None, "", "123 !?", "tomi"])
    known = F.when(F.col("doc_id") < 200, F.element_at(F.array(*map(F.lit, langs)), F.least(F.col("doc_id") + 1, F.lit(300)).cast("int")))
    documents = documents.withColumn("lang", known).withColumn("score", F.lit("x"))
    got = {r.doc_id: r for r in predict_language(documents, learn_languages(documents)).collect()}
    assert len(got) == 304 and all(0 <= r.score <= 1 for r in got.values())
    assert sum(got[i].lang_pred == langs[i] for i in range(200, 300)) >= 98
    assert [got[i].lang_pred for i in range(300, 303)] == [UNDETERMINED] * 3


def test_nothing_to_learn_from(texts):
    documents = texts(["some text", None])
    got = predict_language(documents, learn_languages(documents)).collect()
    assert [(r.lang_pred, r.score) for r in got] == [(UNDETERMINED, 0.0)] * 2
    assert predict_language(documents.limit(0), learn_languages(documents)).collect() == []


def test_sums_of_long_texts_keep_growing():
    costs = np.array([1 << 25, 1, 1, 1, 1], np.float32)
    assert row_sums(costs, np.array([0, 1, 5])).tolist() == [1 << 25, 4]


def test_many_texts_are_counted_in_little_memory():
    rng = random.Random(3)
    texts = [_said(rng, "aa", 500) for _ in range(1000)]
    batch = pa.RecordBatch.from_pydict({"label": ["aa", "bb"] * 500, "text": texts})
    tracemalloc.start()
    counted = sum(sum(found.column("n").to_pylist()) for found in gram_counts([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counted == sum(map(len, texts)) > 3_000_000
    assert peak < 40 << 20


def test_scored_texts_leave_a_few_at_a_time():
    texts = ["a made-up text " * 100] * 2000 + [None, ""]
    batch = pa.RecordBatch.from_pydict({"id": list(range(2002)), "text": texts, "letters": [True] * 2000 + [False] * 2})
    found = list(scored_rows([batch], LanguageModel({}), 1))
    assert [i for part in found for i in part.column("id").to_pylist()] == list(range(2002))
    assert {x for part in found for x in part.column("lang").to_pylist()} == {UNDETERMINED}
    assert max(part.nbytes for part in found) < 1 << 19 < batch.nbytes
