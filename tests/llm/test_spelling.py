import random
import re
from collections import Counter, defaultdict

import pytest

from earshot.llm import spelling


def _near(a, b):
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _brute(documents, least=3):
    counts = Counter()
    for text in documents:
        counts.update(re.findall("[a-zÀ-ÿ]+", (text or "").encode().lower().decode()))
    n = {w: c for w, c in counts.items() if len(w) >= 5 and c >= least}
    near = defaultdict(list)
    for a in n:
        near[a] = [b for b in n if _near(a, b)]
    form = {}
    for w in n:
        best = min(near[w], key=lambda b: (-n[b], b), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
    out = []
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n[w], len(near[w]), n[form[w]] if form[w] else None))
    return sorted(out)


@pytest.mark.parametrize("common", [1, 5, 50])
def test_against_all_pairs(spark, monkeypatch, texts, common):
    monkeypatch.setattr(spelling, "_COMMON_WORDS", common)
    rng = random.Random(common)
    syllables = ["an", "ti", "on", "re", "a", "e", "é", "aa"]
    words = ["".join(rng.choices(syllables, k=rng.randint(2, 6))) for _ in range(900)]
    documents = [" ".join(rng.choice([w, w.upper()]) for w in words for _ in range(int(rng.paretovariate(0.6)) % 40)) for _ in range(3)]
    assert sorted(map(tuple, spelling.group_variants(texts(documents)).collect())) == _brute(documents)


def test_repeated_letters_and_ends(texts):
    words = ["aaaaa", "aaaaaa", "aaaab", "baaaa", "aabaa", "ababab", "bababa", "abababa", "xaaaaa", "aaaaax", "a" * 300, "a" * 301]
    documents = [" ".join(w for i, w in enumerate(words) for _ in range(3 + 7 * i))]
    assert sorted(map(tuple, spelling.group_variants(texts(documents)).collect())) == _brute(documents)


def test_forms_lead_to_the_root(texts):
    steps = ["letters", "lettersx", "lettersxy", "lettersxyz", "lettersxyzw", "lettersxyzwv"]
    documents = [" ".join(w for i, w in enumerate(steps) for _ in range(3 * 2**i))]
    found = {r["word"]: r for r in spelling.group_variants(texts(documents)).collect()}
    assert {r["root"] for r in found.values()} == {"lettersxyzwv"}
    assert found["letters"]["form"] == "lettersx" and found["lettersxyzwv"]["form"] is None


def test_odd_texts(texts):
    odd = [None, "", "1234567 -----", "Ünder ünder Ünder", "straße STRASSE straße-straße", "日本語日本語"]
    assert sorted(map(tuple, spelling.group_variants(texts(odd)).collect())) == _brute(odd)
    assert spelling.group_variants(texts([])).collect() == []
