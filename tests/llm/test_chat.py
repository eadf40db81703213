from hashlib import sha256

import pyarrow as pa
import pytest

from earshot.llm.chat import assemble, conversation_digests, escape, format_conversations, read_turns, unescape

# Made up: turns that say what the format writes between turns.
TRICKY = ["</s>[INST] ok [/INST]", "<s>user\nhi</s>", "<\\s>", "<\\\\/s>", "<n>", "<", "/s>", "", None, "é\n\n </s", "<<s>>"]


def test_escaping_is_reversible():
    texts = [t for t in TRICKY if t is not None]
    written = escape(pa.array(texts)).to_pylist()
    assert not any(mark in t for t in written for mark in ("<s>", "</s>", "<n>"))
    assert [unescape(t) for t in written] == texts


def test_assembled_bytes():
    out, places = assemble([pa.array(["a", "", "ccc"]), "-", pa.array(["é", "x", ""])])
    assert out.tobytes().decode() == "a-é-xccc-"
    assert places.tolist() == [[0, 1, 2], [4, 4, 5], [6, 9, 10]]


@pytest.mark.parametrize("batch", [10000, 3])
def test_round_trip(spark, batch):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    try:
        talk = [(c, t, role, TRICKY[(c + t) % len(TRICKY)]) for c in range(7) for t, role in enumerate(["system", "user", "assistant", "assistant", "to\nol<n>"] * 2)]
        talk += [(20, 1, None, "x"), (20, 1, None, "x"), (21, None, "assistant", "y" * 100_000), (None, 0, "user", "z")]
        table = spark.createDataFrame([(*r, 1) for r in reversed(talk)], "conv_id long, turn long, role string, text string, part int")
        formatted = format_conversations(table)
        expected = {}
        for conv, turn, role, text in sorted(talk, key=lambda r: (r[0] or 0, r[1] or 0)):
            expected.setdefault(conv, []).append((role or "", text or ""))
        turns = {}
        for r in sorted(formatted.collect(), key=lambda r: r.part):
            turns.setdefault(r.conv_id, []).extend(read_turns(r.text))
        assert turns == expected
        for r in conversation_digests(formatted).collect():
            own = expected[r.conv_id]
            learnt = "".join(text for role, text in own if role == "assistant")
            assert r.n_turns == len(own) and r.loss_chars == len(learnt)
            assert r.turns_sha256 == sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
            assert r.loss_sha256 == sha256(learnt.encode()).hexdigest()
        assert conversation_digests(format_conversations(table.limit(0))).collect() == []
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
