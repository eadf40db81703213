import random

import numpy as np
from pyspark.sql import functions as F

from earshot.llm.linear import fit_ordered
from earshot.llm.quality import grade_quality, learn_quality
from earshot.llm.toxicity import learn_toxicity, score_toxicity

WORDS = "river stone window garden paper summer letter bridge market winter candle forest".split()


def _said(rng, n, extra=()):
    words = [rng.choice(WORDS) for _ in range(n)]
    for word in extra:
        words.insert(rng.randrange(len(words) + 1), word)
    return " ".join(words)


def test_ordered_regression_recovers_its_thresholds():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(20000, 2)).astype(np.float32)
    true = x @ np.array([1.0, -2.0]) + rng.logistic(size=len(x))
    model = fit_ordered(x, np.digitize(true, [-1.0, 0.5, 2.0]), 4, penalty=0)
    assert np.allclose(model.weights, [1, -2], atol=0.1)
    assert np.allclose(model.thresholds, [-1, 0.5, 2], atol=0.1)


def test_toxicity_on_held_out_texts(spark, texts):
    rng = random.Random(2)
    # Made-up insults stand in for toxic words.
    rows = [_said(rng, rng.choice([5, 40, 400]), ["Grumblenose"] if i % 4 == 0 else []) for i in range(400)]
    documents = texts([*rows, None, "", "é", "GRUMBLENOSE!", _said(rng, 50000, ["grumblenose"]), _said(rng, 50000)])
    labels = documents.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    labels = labels.unionByName(spark.createDataFrame([(None, 1), (5, None), (7, 3), (0, 1)], "doc_id long, toxic int"))
    got = {r.doc_id: r.score for r in score_toxicity(documents, learn_toxicity(documents, labels)).collect()}
    assert len(got) == 406 and all(0 <= s <= 1 for s in got.values())
    assert all((got[i] >= 0.5) == (i % 4 == 0) for i in range(400))
    assert got[400] == got[401] == got[402] < 0.5 <= min(got[403], got[404]) and got[405] < 0.5


def test_toxicity_without_labels(texts):
    documents = texts(["a text", None])
    none = documents.where("false").select("doc_id", F.lit(1).alias("toxic"))
    assert {r.score for r in score_toxicity(documents, learn_toxicity(documents, none)).collect()} == {0.5}
    assert score_toxicity(documents.limit(0), learn_toxicity(documents.limit(0), none)).collect() == []


def test_quality_grades_in_order(spark, texts):
    rng = random.Random(3)
    share = [0.0, 0.3, 0.7, 1.0]
    rows = [" ".join("!!#" if rng.random() < share[i % 4] else rng.choice(WORDS) for _ in range(200)) for i in range(400)]
    documents = texts([*rows, None, "", "ab"])
    grade = (5 - F.col("doc_id") % 4).cast("int")  # grades 2 to 5
    labels = documents.where("doc_id < 300").select("doc_id", grade.alias("stars"))
    graded = grade_quality(documents, learn_quality(documents, labels, "stars"), wanted=4)
    got = {r.doc_id: r for r in graded.collect()}
    held = range(300, 400)
    assert np.mean([round(got[i].expected_grade) == 5 - i % 4 for i in held]) > 0.9
    assert np.mean([(got[i].p_wanted >= 0.5) == (i % 4 < 2) for i in held]) > 0.95
    assert got[400].expected_grade == got[401].expected_grade == got[402].expected_grade


def test_quality_with_one_grade_or_none(texts):
    documents = texts(["a text", None])
    labels = documents.select("doc_id", F.lit(3).alias("quality"))
    assert {tuple(r)[1:] for r in grade_quality(documents, learn_quality(documents, labels)).collect()} == {(3.0, 1.0)}
    none = learn_quality(documents, labels.limit(0))
    assert {tuple(r)[1:] for r in grade_quality(documents, none).collect()} == {(None, None)}
