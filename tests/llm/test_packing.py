import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from earshot.llm import packing


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_hold_every_id(texts, tokenizer):
    rng = random.Random(10)
    rows = ["Hello, World! it's 12.5 %", None, "", " \n", "naïve 東京 é  x\x01y", "word " * 5000, "a" * 3000]
    rows += ["".join(rng.choices("abc'é.,!?- \n\t1", k=rng.choice([5, 300]))) for _ in range(60)]
    own = Tokenizer.from_file(tokenizer)
    got = defaultdict(list)
    for r in sorted(packing.token_pieces(texts(rows), tokenizer, 100).collect(), key=lambda r: r.start):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.length == len(ids) <= 100 and r.start == len(got[r.doc_id])
        got[r.doc_id] += ids
        assert r.doc_tokens >= len(got[r.doc_id])
    assert got == {i: own.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(rows)}


def test_patterns_place_every_length():
    rng = random.Random(11)
    histogram = Counter(rng.choice([1, 2, 3, 50, 99, 100, rng.randrange(1, 101)]) for _ in range(20000))
    patterns = packing.packing_patterns(histogram, 100)
    placed = Counter()
    for count, pattern in patterns:
        assert sum(n * each for n, each in pattern.items()) <= 100
        for n, each in pattern.items():
            placed[n] += count * each
    assert placed == histogram
    used = sum(n * k for n, k in histogram.items())
    assert sum(count for count, _ in patterns) <= 1.02 * used / 100 + 1
    assert packing.packing_patterns({}, 100) == []


def test_sequences_are_gapless(spark):
    rng = random.Random(12)
    rows = [(i // 2, i % 2, rng.choice([7, 100, rng.randrange(1, 101)])) for i in range(3000)]
    packed = packing.pack_pieces(spark.createDataFrame(rows, "doc_id long, start long, length long"), 100).collect()
    assert sorted((r.doc_id, r.start, r.length) for r in packed) == sorted(rows)
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 100
