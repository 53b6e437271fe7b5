"""Suffix order and removed bytes against direct computation."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meshrank.llm import repeats
from meshrank.llm.suffixes import suffix_ranks
from rows import documents, odd_texts, prose


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 3), min_size=1, max_size=60))
def test_suffix_ranks_order_all_suffixes(s):
    ranks = suffix_ranks(np.array(s), 10**6)
    assert sorted(range(len(s)), key=lambda i: ranks[i]) == sorted(range(len(s)), key=lambda i: s[i:])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 3), min_size=1, max_size=40), st.integers(1, 3), st.integers(1, 40))
def test_suffix_ranks_order_suffixes_up_to_a_depth(s, times, depth):
    s = s * times
    ranks = suffix_ranks(np.array(s), depth).tolist()
    assert sorted(ranks) == list(range(len(s)))
    starts = [s[i:i + depth] for i in np.argsort(ranks)]
    assert starts == sorted(starts)


@given(st.lists(st.integers(0, 5), min_size=8, max_size=60), st.integers(1, 8))
def test_least_in_windows_equal_direct_search(values, width):
    runs = [values[i:i + width] for i in range(len(values) - width + 1)]
    places = [max(i + k for k, v in enumerate(run) if v == min(run)) for i, run in enumerate(runs)]
    want = [(i, p) for i, p in enumerate(places) if i == 0 or p != places[i - 1]]
    first, place = repeats._least_in_windows(np.array(values, np.uint64), width)
    assert list(zip(first.tolist(), place.tolist())) == want


def test_texts_searched_together_keep_their_own_landmarks():
    texts = [t.encode() for t in ("", prose(1, 300), "ab" * 600, "short", prose(2, 90), "", prose(1, 300), "z" * 400, "z" * 399)]
    at = np.cumsum([0, *map(len, texts)])
    together = list(zip(*repeats._stretches(np.frombuffer(b"".join(texts), np.uint8), at)))
    alone = [(i, mark, *(at[i] + x for x in rest)) for i, t in enumerate(texts)
             for _, mark, *rest in zip(*repeats._stretches(np.frombuffer(t, np.uint8), np.array([0, len(t)])))]
    assert together == alone and {r[0] for r in together} == {i for i, t in enumerate(texts) if len(t) >= repeats.LENGTH}
    for i, t in enumerate(texts):
        assert sum(r[3] - r[2] for r in together if r[0] == i) == max(len(t) - repeats.LENGTH + 1, 0)


def _plain(texts):
    data = [(t or "").encode() for t in texts]
    size = repeats.LENGTH
    seen = Counter(d[i:i + size] for d in data for i in range(len(d) - size + 1))
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - size + 1):
            if seen[d[i:i + size]] > 1:
                gone[i:i + size] = b"\1" * size
        yield len(d), bytes(gone), bytes(c for c, g in zip(d, gone) if not g)


@pytest.mark.parametrize("known, together", [(4_000_000, 2_000_000), (1, 2_000_000), (4_000_000, 3_000)])
def test_removed_bytes_equal_direct_search(spark, monkeypatch, known, together):
    monkeypatch.setattr(repeats, "_KNOWN_LANDMARKS", known)
    monkeypatch.setattr(repeats, "_SORT_BYTES", together)
    long = prose(1, 500, 10**6)
    texts = [t for t in odd_texts() if len(t or "") < 10_000]
    texts += [long, long, long[:400], long[5:404], "é" + long[100:499] + "x", "é" + long[100:500] + "y", "ab" * 350, "z" * 401]
    texts += [prose(i, 40) + long[i * 20:i * 20 + 390 + i] + prose(-i, 30) for i in range(2, 40)]
    texts += [long[:700] + f" edit{i} " + long[700:1500] + f" new{i % 3} " + long[1500:] for i in range(8)]
    docs = documents(spark, texts, extra=True)
    got = repeats.remove_repeats(docs)
    assert set(got.columns) == {*docs.columns, "repeats"}
    rows = docs.select("doc_id", "text").collect()
    want = Counter()
    for (key, _), (n, gone, kept) in zip(rows, _plain([t for _, t in rows])):
        edges = np.flatnonzero(np.diff(np.concatenate([[0], np.frombuffer(gone, np.int8), [0]]))).tolist()
        want[key, n, tuple(edges), kept] += 1
    assert Counter((r.doc_id, r.n_bytes, tuple(r.removed), bytes(r.kept)) for r in got.select("doc_id", "repeats.*").collect()) == want
    assert sum(1 for k in want if k[2]) > 30


def test_covered_bytes_of_many_texts_at_once():
    def run(place, starts, found):
        mask = np.zeros(starts, bool)
        mask[found] = True
        return {"place": place, "starts": starts, "mask": np.packbits(mask).tobytes()}

    sizes = [0, 900, 10, 400, 1000, 400]
    runs = [None, [run(0, 3, [2]), run(300, 201, [0, 200])], [], [run(0, 1, [0])], [run(7, 9, [])], None]
    kind = pa.list_(pa.struct([("place", pa.int32()), ("starts", pa.int32()), ("mask", pa.binary())]))
    at = np.cumsum([0, *sizes])
    want = np.zeros(at[-1], bool)
    want[2:900] = want[910:1310] = True
    for skipped in range(3):
        # The runs may be a part of a longer array.
        part = pa.array([[run(0, 1, [0])]] * skipped + runs, kind)[skipped:]
        assert (repeats._covered(np.zeros(at[-1], np.uint8), at, part) == want).all()
    assert not repeats._covered(np.zeros(5, np.uint8), np.array([0, 5]), pa.array([None], kind)).any()


def test_no_task_sorts_a_large_landmark(spark, monkeypatch):
    limit, sort = 20_000, repeats._sorted_stretches

    def bounded(batches):
        sizes = Counter()
        for batch in batches:
            for landmark, data in zip(batch.column("landmark").to_pylist(), batch.column("bytes").to_pylist()):
                sizes[landmark] += len(data)
            assert max(sizes.values()) <= limit
            yield from sort(iter([batch]))

    monkeypatch.setattr(repeats, "_SORT_BYTES", limit)
    monkeypatch.setattr(repeats, "_sorted_stretches", bounded)
    passage = prose(1, 120, 10**6)[:450]
    docs = documents(spark, [prose(i + 2, 60, 10**6) + passage + prose(-i - 2, 60, 10**6) for i in range(200)])
    assert repeats.remove_repeats(docs.where("doc_id > 2")).where("repeats.removed[1] - repeats.removed[0] >= 450").count() == 197


def test_nothing_repeated(spark):
    docs = documents(spark, [prose(9, 300), "a"])
    assert repeats.remove_repeats(docs.where("doc_id = 0").limit(1)).where("size(repeats.removed) = 0").count() == 1
    assert repeats.remove_repeats(docs.limit(0)).count() == 0
