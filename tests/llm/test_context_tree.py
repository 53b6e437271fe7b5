"""The byte model against a plain recursive computation, and word frequencies."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meshrank.llm import context_tree
from meshrank.llm.context_tree import DEPTH, score_texts
from rows import documents, odd_texts, prose, words


def _plain_scorer(training):
    """Context-tree weighting by dictionaries: all contexts of the training texts."""
    marked = lambda t: [255] * DEPTH + list((t or "").encode().lower()) + [255]
    counts = {}
    for t in training:
        b = marked(t)
        for i in range(DEPTH, len(b)):
            for d in range(DEPTH + 1):
                context = tuple(b[i - d:i][::-1])
                for bit in range(8):
                    counts.setdefault((context, bit, b[i] >> (8 - bit)), [0, 0])[b[i] >> (7 - bit) & 1] += 1
    children = {}
    for context, bit, u in counts:
        if context:
            children.setdefault((context[:-1], bit, u), []).append(context)
    estimate = lambda n: math.lgamma(n[0] + .5) + math.lgamma(n[1] + .5) - math.lgamma(sum(n) + 1) - math.log(math.pi)
    known = {}

    def weighted(context, bit, u):
        key = (context, bit, u)
        if key not in counts:
            return 0.0
        if key not in known:
            own = estimate(counts[key])
            if len(context) < DEPTH:
                low = sum(weighted(c, bit, u) for c in children[key])
                high = max(own, low)
                known[key] = high + math.log(math.exp(own - high) + math.exp(low - high)) - math.log(2)
            else:
                known[key] = own
        return known[key]

    def one(back, bit, u, d=0):
        key = (tuple(back[:d]), bit, u)
        n = counts.get(key, [0, 0])
        p = (n[1] + .5) / (sum(n) + 1)
        if d == DEPTH or (key[0], 0, 0) not in counts:  # a leaf, or a context never seen
            return p
        share = math.exp(estimate(n) - math.log(2) - weighted(*key)) if key in counts else 0.5
        return share * p + (1 - share) * one(back, bit, u, d + 1)

    def score(t):
        b, total = marked(t), 0.0
        for i in range(DEPTH, len(b)):
            back = b[i - DEPTH:i][::-1]
            for bit in range(8):
                p = one(back, bit, b[i] >> (8 - bit))
                total += math.log10(p if b[i] >> (7 - bit) & 1 else 1 - p)
        return total

    return score


def test_scores_equal_plain_computation(spark):
    texts = [None, "", "abracadabra", "Abra cadabra\n", "über ä", "abab" * 6, "zz top", "x y  z"]
    docs = documents(spark, texts, extra=True).withColumn("score", F.lit("own"))
    training = docs.where("doc_id < 6 or doc_id is null")
    trained = [r.text for r in training.collect()]
    plain = _plain_scorer(trained)
    seen = Counter(w for t in trained for w in [*words(t), None])
    n, v = sum(seen.values()), len(seen)
    rows = score_texts(docs.withColumn("copy", F.col("text")), training).collect()
    assert len(rows) == docs.count()
    for r in rows:
        own = [*words(r.copy), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in seen for w in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (n + v + 1)) for w in own))
        assert r.score == pytest.approx(plain(r.copy), rel=1e-4)


def test_contexts_that_are_rare_in_a_large_corpus_count(spark):
    texts = ["a" * 140_000, "quick brown foxes", "quick brown foxes", "quick brown boxes"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    plain = _plain_scorer(texts[:3])
    for r in score_texts(docs.where("doc_id > 0").withColumn("copy", F.col("text")), docs.where("doc_id < 3")).collect():
        assert r.score == pytest.approx(plain(r.copy), rel=1e-4)


def test_model_beats_word_frequencies_on_new_text(spark):
    make = lambda i: prose(i, 120, 90).replace("w", "the wor").replace("5", "five")
    docs = spark.createDataFrame([(i, make(i)) for i in range(400)], "doc_id long, text string")
    held = score_texts(docs.where("doc_id % 4 = 0"), docs.where("doc_id % 4 != 0"))
    assert held.where("score > base_score").count() >= 90


def test_long_and_odd_texts_and_no_training_rows(spark):
    docs = documents(spark, odd_texts())
    assert score_texts(docs, docs).where("score < 0 and base_score < 0").count() == docs.count()
    untrained = score_texts(docs, docs.limit(0))
    assert untrained.where("score < 0 and train_tokens = 0").count() == docs.count()
    assert score_texts(docs.limit(0), docs).count() == 0


def test_only_rare_runs_are_joined(spark, monkeypatch):
    """Tasks hold the frequent runs; however few those are, scores stay the same."""
    docs = spark.createDataFrame([(i, prose(i, 60, 40)) for i in range(60)], "doc_id long, text string").cache()
    saved = []
    save = context_tree.WorkTables.save
    monkeypatch.setattr(context_tree.WorkTables, "save", lambda *a: saved.append(save(*a)) or saved[-1])
    scores = {r.doc_id: r.score for r in score_texts(docs, docs).collect()}
    assert sum(t.count() for t in saved[2:] if "_s" in t.columns or "key" in t.columns) == docs.count()
    monkeypatch.setattr(context_tree, "HELD_RUNS", 50)
    for r in score_texts(docs, docs).collect():
        assert r.score == pytest.approx(scores[r.doc_id], rel=1e-6)
