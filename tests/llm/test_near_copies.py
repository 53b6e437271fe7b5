"""Groups of near copies against a comparison of all pairs."""

import random
import tracemalloc

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from meshrank.llm import near_copies
from meshrank.llm.near_copies import first_tokens, near_copy_groups, without_near_copies
from rows import documents, odd_texts, prose, words


def _groups(rows):
    sets = []
    for _, text in rows:
        w = words(text)
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (key, _) in enumerate(rows):
        if key is not None:
            least[find(i)] = min(key, least.get(find(i), key))
    return [(key, len(s), least.get(find(i)) if s else key) for i, ((key, _), s) in enumerate(zip(rows, sets))]


def _edited(text, edits, seed):
    pick, w = random.Random(seed), text.split(" ")
    for _ in range(edits):
        w[pick.randrange(len(w))] = f"new{pick.randrange(10**6)}"
    return " ".join(w)


def test_groups_equal_all_pairs(spark):
    texts = odd_texts() + ["one", "ONE", "a b c d e", "a b c d e f", "a b c d"]
    for base in range(8):
        original = prose(1000 + base, 60 + 40 * base, 5000)
        texts += [original, original.upper(), original + " " + prose(base, 5)]
        texts += [_edited(original, 1 + k % 6, k) for k in range(12)]
    passage = prose(7, 55)
    texts += [prose(2000 + i, 20 + i, 5000) + " " + passage for i in range(60)]
    chain = prose(3000, 200, 9000).split(" ")  # each is near the next only
    texts += [" ".join(chain[i * 8:i * 8 + 100]) for i in range(12)]
    docs = documents(spark, texts, extra=True)
    got = near_copy_groups(docs)
    assert set(got.columns) == {*docs.columns, "n_shingles", "component_id"}
    want = _groups([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])
    mine = [(r.doc_id, r.n_shingles, r.component_id) for r in got.collect()]
    assert sorted(mine, key=str) == sorted(want, key=str)
    assert len({c for _, _, c in mine}) < len(mine) - 60

    kept = without_near_copies(docs)
    assert kept.columns == docs.columns
    groups = {c for _, n, c in mine if n}
    empty = {k for k, n, _ in mine if not n}
    assert sorted(r.doc_id for r in kept.select("doc_id").where("doc_id is not null").collect()) == sorted((groups | empty) - {None})


def test_long_texts_with_a_common_passage(spark):
    """Large sets that share first tokens but not enough of them, beside some that do."""
    passage = prose(5, 80)
    texts = [prose(4000 + i, 900 + 60 * i, 9000) + " " + passage for i in range(40)]
    texts += [_edited(t, 4 + 9 * (i % 9), i) for i, t in enumerate(texts[::2])]
    docs = documents(spark, texts)
    got = [(r.doc_id, r.n_shingles, r.component_id) for r in near_copy_groups(docs).collect()]
    assert sorted(got, key=str) == sorted(_groups([(r.doc_id, r.text) for r in docs.collect()]), key=str)


def test_nothing_to_join(spark):
    docs = documents(spark, [prose(i, 30, 9000) for i in range(5)])
    assert near_copy_groups(docs.limit(0)).count() == 0
    assert near_copy_groups(docs.where("doc_id > 2")).where("component_id = doc_id").count() == 2


@given(st.integers(1, 300), st.integers(1, 300), st.integers(1, 300))
def test_similar_sets_share_a_first_token(a, b, both):
    """In the worst order, all tokens that only one set has come first."""
    both = min(a, b, both)
    if 100 * both >= 75 * (a + b - both):
        assert first_tokens(a) > a - both and first_tokens(b) > b - both


def test_copies_of_one_text_meet_it_first(spark, monkeypatch):
    """Edited copies that are similar to their original only are no longer compared pair by pair."""
    compared = []
    links = near_copies._links

    def counted(work, docs, nodes, pairs, sets, one_each):
        if not one_each:
            compared.append(pairs.count())
        return links(work, docs, nodes, pairs, sets, one_each)

    monkeypatch.setattr(near_copies, "_links", counted)
    original = prose(77, 400, 9000)
    texts = [original] + [_edited(original, 9, i) for i in range(60)]
    docs = documents(spark, texts)
    got = [(r.doc_id, r.n_shingles, r.component_id) for r in near_copy_groups(docs).collect()]
    assert sorted(got, key=str) == sorted(_groups([(r.doc_id, r.text) for r in docs.collect()]), key=str)
    assert compared == [0]


def test_comparing_long_batches_takes_little_memory():
    texts = pa.array([prose(i, 300, 9000).encode() for i in range(1000)])
    tracemalloc.start()
    try:
        assert near_copies._similar.func(texts, texts.take(pa.array([0] * len(texts)))).to_pylist() == [True] + [False] * 999
        assert tracemalloc.get_traced_memory()[1] < 20_000_000
    finally:
        tracemalloc.stop()
