"""Mixing, placement on shards, benchmark search and nearest codes against plain versions."""

import hashlib
import itertools
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from meshrank.llm import decontamination, hamming, mixing, sharding
from meshrank.llm.hamming import nearest_codes, sign_code
from rows import SCHEMA, documents, odd_texts, prose, words


def test_mix_reaches_targets_and_repeats(spark):
    docs = documents(spark, odd_texts() + [prose(i, 5 + i % 60) for i in range(900)])
    got = mixing.mix_sources(docs).collect()
    assert len(got) == docs.count()
    again = mixing.mix_sources(docs.repartition(5)).collect()
    key = lambda r: (r.doc_id is None, r.doc_id or 0, r.draw)
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, again), key=str)
    sizes, taken, target = Counter(), Counter(), {}
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    assert {r.doc_id: r.size for r in got}[6] == 1
    assert all(r.source_size == sizes[r.source] for r in got)
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    want, full = {}, set()
    while True:  # share by weight, cut at three times the size, share what is above again
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        weight = {s: i % 3 + 1 for i, s in enumerate(order) if s not in full}
        want = {s: rest * w / sum(weight.values()) for s, w in weight.items()} | {s: 3 * sizes[s] for s in full}
        over = {s for s in weight if want[s] > 3 * sizes[s]}
        if not over:
            break
        full |= over
    for s in order:
        assert target[s] == pytest.approx(want[s])
        assert abs(taken[s] - target[s]) <= 60 or max(r.size for r in got if r.source == s) > 1000


def test_mix_of_nothing_and_of_one_source(spark):
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    one = mixing.mix_sources(spark.createDataFrame([(1, "a b", "en", "s", 3), (2, None, None, "s", None)], SCHEMA))
    assert {r.doc_id: r.copies for r in one.collect()} == {1: 1, 2: 0}


def test_mixed_documents_repeat_as_counted(spark):
    docs = documents(spark, [prose(i, 20) for i in range(200)], extra=True)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    copies = Counter({})
    for r in mixing.mix_sources(docs).collect():
        copies[r.doc_id] += r.copies
    assert Counter(r.doc_id for r in mixed.select("doc_id").collect()) == +copies


def test_lookup_table_is_even_and_stable():
    names = [f"n{i}" for i in range(10)]
    table = sharding.lookup_table(names, 1009)
    counts = Counter(table)
    assert max(counts.values()) - min(counts.values()) <= 1 and len(counts) == 10
    fewer = sharding.lookup_table(names[:-1], 1009)
    moved = sum(names[a] != names[b] for a, b in zip(table, fewer) if a != 9)
    assert moved < 0.25 * 1009
    with pytest.raises(ValueError):
        sharding.lookup_table(["a", "a"])


def test_place_keeps_rows_and_spreads_rows_without_id(spark):
    docs = documents(spark, odd_texts(), extra=True)
    placed = sharding.place(docs, ["a", "b"])
    assert sorted(placed.columns) == sorted(docs.columns) and placed.count() == docs.count()
    assert {r.shard for r in placed.collect()} <= {"a", "b"}
    nameless = spark.range(300).select(F.lit(None).cast("long").alias("doc_id"), F.col("id").alias("n_chars"))
    assert sharding.place(nameless, ["a", "b"]).select("shard").distinct().count() == 2


def _leaks(text, items, window):
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    doc, hit, found = cut(text), set(), set()
    for item, t in items:
        w = cut(t)
        for run in {tuple(w[i:i + min(window, len(w))]) for i in range(max(1, len(w) - window + 1))} - {()}:
            for i in range(len(doc) - len(run) + 1):
                if tuple(doc[i:i + len(run)]) == run:
                    hit |= set(range(i, i + len(run)))
                    found |= {str(item)} - {"None"}
    return len(doc), sorted(hit), sorted(found)


@pytest.mark.parametrize("passes", [1, 3])
def test_benchmark_search_equals_direct_search(spark, monkeypatch, passes):
    items = [(0, prose(50, 30, 40)), (11, "Lone"), (2, "two WORDS"), (3, None), (4, ""), (5, prose(50, 30, 40)),
             (None, prose(51, 12)), (6, "a b a b a b a b a b a b"), (2, "two WORDS")]
    texts = odd_texts() + ["lone wolf, two words.", "a b " * 40, prose(50, 30, 40), "x " + prose(50, 30, 40)[10:].upper(),
                           prose(51, 12) + " z", prose(50, 9, 40), "two"] + [prose(i, 50, 8) for i in range(30)]
    if passes > 1:
        monkeypatch.setattr(decontamination, "PASS_BYTES", sum(len(t or "") for _, t in items) // (passes - 1))
    docs = documents(spark, texts, extra=True)
    got = decontamination.find_benchmark(docs, spark.createDataFrame(items, "item_id long, text string"), 10)
    assert sorted(got.columns) == sorted(docs.columns) and got.count() == docs.count()
    seen = 0
    for r in got.select("text", "leak.*").collect():
        assert (r.n_words, sorted(r.hit_words), r["items"]) == _leaks(r.text, items, 10)
        seen += bool(r["items"])
    assert seen >= 4
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_benchmark(docs, none).where("size(leak.hit_words) > 0").count() == 0


def _nearest(rows, queries, k):
    """Every query's k nearest other rows by a full comparison."""
    gap = lambda a, b: sum(bin((x ^ y) & (2**64 - 1)).count("1") for x, y in itertools.zip_longest(a, b, fillvalue=0))
    known = {(i, tuple(c)) for i, c in rows if i is not None and c is not None}
    return {i: sorted((gap(c, d), j) for j, d in known if j != i)[:k] for i, c in known if queries(i)}


def _found(spark, rows, queries, k):
    codes = spark.createDataFrame(rows, "id long, code array<long>")
    got = defaultdict(list)
    for r in nearest_codes(codes.where(queries), codes, k).orderBy("id", "rank").collect():
        got[r.id].append((r.distance, r.neighbor))
    return got


def _code(i):
    return int.from_bytes(hashlib.sha256(str(i).encode()).digest()[:8], "little", signed=True)


def test_nearest_codes_equal_a_full_comparison(spark):
    rows = [(i, [_code(i)]) for i in range(400)] + [(1000 + i, [_code(7)]) for i in range(30)]
    rows += [(2000 + i, [_code(3) ^ (1 << i)]) for i in range(60)] + [(None, [5]), (9999, None), (5, [_code(5)])]
    assert _found(spark, rows, "id % 20 = 0", 5) == _nearest(rows, lambda i: i % 20 == 0, 5)


def test_large_buckets_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(hamming, "PART_CODES", 7)
    monkeypatch.setattr(hamming, "COMPARED_AT_ONCE", 10)
    rows = [(i, [_code(i) & 0xFFFF]) for i in range(300)]
    assert _found(spark, rows, "id % 60 = 0", 3) == _nearest(rows, lambda i: i % 60 == 0, 3)


def test_codes_of_several_words(spark):
    rows = [(i, [_code(i), _code(i % 50), 1]) for i in range(200)] + [(300, [_code(1)]), (301, [])]
    assert _found(spark, rows, "id % 50 = 0", 4) == _nearest(rows, lambda i: i % 50 == 0, 4)


def test_repeated_rows_leave_room_for_other_neighbours(spark):
    rows = [(1, [0])] + [(2, [3])] * 5 + [(3, [3]), (4, [7])]
    assert _found(spark, rows, "id = 1", 3) == {1: [(2, 2), (2, 3), (3, 4)]}


def test_few_codes_and_sign_codes(spark):
    assert _found(spark, [(1, [0]), (2, [3])], "id = 1", 10) == {1: [(2, 2)]}
    few = spark.createDataFrame([], "id long, code array<long>")
    assert nearest_codes(few, few).count() == 0
    v = spark.createDataFrame([([1.0, -1.0, 0.5],), (None,), ([],), ([0.0] * 64 + [2.0, 1.0],), ([-1.0] * 63 + [1.0],)], "v array<float>")
    assert [r[0] for r in v.select(sign_code("v")).collect()] == [[5], None, [0], [0, 3], [-2**63]]
