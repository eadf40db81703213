import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from earshot.llm.packing import END_OF_DOCUMENT
from earshot.llm.queries import tokenizer_file


def test_every_stage_takes_what_the_one_before_kept(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(13)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    bodies = [" ".join(word() for _ in range(80)) for _ in range(40)]
    passage = " ".join(word() for _ in range(15))
    rows = [(i, f"{b}\nAccept our cookies", "en", f"s{i % 20}", 1) for i, b in enumerate(bodies)]
    rows += [(100, rows[3][1], "en", "s3", 1), (101, f"{bodies[0][::-1]} {passage} {bodies[1][::-1]}", "en", "s1", 1)]
    rows += [(102, None, "en", "s1", 1), (103, "123", None, None, None), (104, passage, "en", "s1", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == documents.columns
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert set(texts) == {*range(40), 101}
    assert texts[5] == bodies[5] and passage not in texts[101] and bodies[1][::-1] in texts[101]
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(texts)
    own, ids = Tokenizer.from_file(tokenizer_file()), defaultdict(list)
    for r in sorted(packed, key=lambda r: (r.doc_id, r.start)):
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert ids == {i: [*own.encode(t, add_special_tokens=False).ids, END_OF_DOCUMENT] for i, t in texts.items()}
    assert len({(r.sequence_id, r.offset) for r in packed}) == len(packed)


def test_documents_without_any_label_stay(texts, spark):
    documents = texts(["Some words", None, "123", "Noch ein Text"])
    kept = corpus_pipeline.identify_language(spark, documents, "")
    assert kept.columns == documents.columns
    assert sorted((r.doc_id, r.lang) for r in kept.collect()) == [(0, None), (3, None)]
