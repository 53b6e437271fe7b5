"""Ranked search against scoring every document for every query."""

import math
import re
from collections import Counter

import pytest

from meshrank.llm import lexical_search
from rows import documents, odd_texts, prose


def _terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _ranked(rows, queries, k):
    held = [(i, Counter(_terms(t))) for i, t in rows if i is not None]
    documents_, words = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    found = []
    for item, text in queries:
        scores = []
        for i, counts in held:
            m, score = 50 + 50 * sum(counts.values()) * documents_ // max(words, 1), 0
            for term in set(_terms(text)) & counts.keys():
                df = sum(term in c for _, c in held)
                w = math.floor(1000 * math.log((2 * documents_ + 2) / (2 * df + 1)))
                score += w * (1_000_000_000 * counts[term] // (1000 * counts[term] + 20 * m))
            scores += [(-score, i)] * (score > 0)
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("passes, short_share, block", [(1, 0.05, 8 << 20), (3, 0.3, 20_000), (1, 0.0, 1), (1, 1.0, 1)])
def test_search_equals_scoring_everything(spark, monkeypatch, passes, short_share, block):
    texts = odd_texts() + [f"w1 {prose(i, 3 + i % 90, 60 + i)}" for i in range(300)] + ["Rare WORD ünï"] + ["w1"] * 20
    queries = [(1, prose(7, 12, 60)), (2, "w1"), (3, None), (4, ""), (5, "nowhere"), (6, "rare word ÜNÏ ünï w1 w2"), (None, "word one"),
               (8, prose(9, 40, 300)), (9, "w1 W1 w1 w5 w6")]
    monkeypatch.setattr(lexical_search, "SHORT_SHARE", short_share)
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block)
    if passes > 1:
        monkeypatch.setattr(lexical_search, "PASS_BYTES", sum(len((t or "").encode()) for _, t in queries) // (passes - 1))
    docs = documents(spark, texts, extra=True).repartition(3)
    got = lexical_search.search(docs, spark.createDataFrame(queries, "item_id long, text string"), 7)
    want = _ranked([(r.doc_id, r.text) for r in docs.collect()], queries, 7)
    assert sorted(map(tuple, got.select("item_id", "rank", "doc_id", "score").collect()), key=str) == want


def test_search_without_documents_or_queries(spark):
    docs, items = documents(spark, ["a b"]), spark.createDataFrame([("x", "a")], "item_id string, text string")
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
