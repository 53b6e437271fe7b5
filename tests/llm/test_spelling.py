"""Spelling variants against comparing all words with one another."""

import random
import re
from collections import Counter

import pytest

from meshrank.llm import spelling
from rows import documents, odd_texts


def _near(a, b):
    """Whether one inserted, deleted or replaced letter turns `a` into `b`."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _variants(texts, shortest, least, times):
    counts = Counter()
    for t in texts:
        counts.update(re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    n = {w: c for w, c in counts.items() if len(w) >= shortest and c >= least}
    near = {w: [v for v in n if _near(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= times * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def _texts():
    pick = random.Random(3)
    stems = ["letter", "ballena", "straße", "Überall", "mississippi", "aaaaaaa", "ÀÉÎÕÜýþ"]
    texts = odd_texts() + ["longword" * 900 + " " + "longword" * 900 + "s"] * 3
    for _ in range(900):
        word, changes = pick.choice(stems), 0
        while pick.random() < 0.45 and changes < 4:
            at, changes = pick.randrange(len(word)), changes + 1
            word = word[:at] + pick.choice(["", pick.choice("abeiß"), pick.choice("abÿ") + word[at]]) + word[at + 1:]
        texts.append(f"{word} x{word}, {word}2" * pick.choice([1, 1, 1, 6]))
    return texts


@pytest.mark.parametrize("filter_bytes, times", [(32 << 20, 5), (300, 2)])
def test_variants_equal_comparing_all_words(spark, monkeypatch, filter_bytes, times):
    monkeypatch.setattr(spelling, "FILTER_BYTES", filter_bytes)
    docs = documents(spark, _texts(), extra=True).repartition(4)
    want = _variants([r.text for r in docs.collect()], 6, 3, times)
    got = spelling.spelling_variants(docs, 6, 3, times)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == want
    assert any(form and root != form for _, form, root, *_ in rows)


def test_no_words(spark):
    docs = documents(spark, [None, "", "short", "lonely words here"])
    assert spelling.spelling_variants(docs).count() == 0
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_variants(docs, times=1)
