"""The relation store: versions of lines, and what a merge writes."""

import random

import pytest

from meshrank.plans import store as stores

ROWS = "rel string, row_id long, src long, dst long, weight double"


def _set(df):
    return sorted((tuple(repr(x) for x in r) for r in df.collect()))


def test_history_equals_keeping_every_state(spark, scratch, monkeypatch):
    monkeypatch.setattr(stores, "LINES_PER_BUCKET", 10)
    pick, state, states = random.Random(8), {}, []
    for number in range(1, 5):
        rows, gone = [], []
        for line in {(pick.choice(["cites", "wrote"]), pick.randrange(60)) for _ in range(40)}:
            if pick.random() < 0.25:
                gone.append(line)
                state.pop(line, None)
            else:
                content = (pick.randrange(2), 7, pick.choice([1.0, float("nan")]))
                copies = pick.choice([1, 1, 2])
                rows += [(*line, *content)] * copies
                state[line] = (*content, copies)
        stores.merge_delivery(spark, scratch, spark.createDataFrame(rows, ROWS), spark.createDataFrame(gone, "rel string, row_id long"), number)
        states.append(sorted(tuple(repr(x) for x in (*k, *v)) for k, v in state.items()))
    for number, want in enumerate(states, 1):
        assert _set(stores.store_lines(spark, scratch, number)) == want
    assert _set(stores.store_lines(spark, scratch)) == states[-1]
    assert stores.read_store(spark, scratch).count() == sum(v[-1] for v in state.values())
    versions = {}
    for r in stores.line_history(spark, scratch).collect():
        versions.setdefault((r.rel, r.row_id), []).append((r.from_delivery, r.to_delivery or 99, repr((r.src, r.dst, r.weight, r.copies))))
    for spans in versions.values():
        for (_, end, old), (start, _, new) in zip(sorted(spans), sorted(spans)[1:]):
            assert end < start and (old != new or end + 1 < start)


def test_a_merge_writes_only_buckets_with_changes(spark, scratch, monkeypatch):
    monkeypatch.setattr(stores, "LINES_PER_BUCKET", 10)
    rows = [("cites", i, i, 0, 1.0) for i in range(50)]
    stores.merge_delivery(spark, scratch, spark.createDataFrame(rows, ROWS))
    first = stores.bucket_folders(spark, scratch)
    assert len(first) == 5
    small = spark.createDataFrame([("cites", 12, 12, 1, 1.0), ("cites", 25, 25, 0, 1.0)], ROWS)
    assert stores.merge_delivery(spark, scratch, small) == 2
    second = stores.bucket_folders(spark, scratch)
    assert {b for b in first if first[b] != second[b]} == {"cites-1"}
    assert stores.merge_delivery(spark, scratch, small, delivery=2) == 2  # the latest again
    assert stores.merge_delivery(spark, scratch, small) == 3  # a further one with the same lines
    assert stores.bucket_folders(spark, scratch) == second and stores.store_versions(spark, scratch) == [1, 2, 3]
    assert stores.bucket_folders(spark, scratch, 1) == first
    with pytest.raises(ValueError):
        stores.merge_delivery(spark, scratch, small, delivery=9)


def test_a_first_delivery_is_joined_with_nothing(spark, scratch, monkeypatch):
    frame, plans = type(spark.range(1)), []
    write = frame.write.fget

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df)

    monkeypatch.setattr(frame, "write", property(noted))
    rows = spark.createDataFrame([("cites", 1, 1, 2, 1.0)], ROWS)
    stores.merge_delivery(spark, scratch, rows)
    assert plans and not any("Join" in plan for plan in plans)
    stores.merge_delivery(spark, scratch, rows)
    assert any("Join" in plan for plan in plans)


def test_lines_with_nulls_and_lines_both_delivered_and_withdrawn(spark, scratch):
    rows = spark.createDataFrame([("cites", 1, None, 2, None), (None, 1, 1, 1, 1.0), ("wrote", 3, 3, 3, 1.0), ("wrote", 3, 3, 3, 1.0)], ROWS)
    stores.merge_delivery(spark, scratch, rows)
    both = spark.createDataFrame([("cites", 1), ("wrote", 4)], "rel string, row_id long")
    stores.merge_delivery(spark, scratch, rows.unionByName(spark.createDataFrame([("wrote", 4, 4, 4, 1.0)], ROWS)), both)
    # A line of no named relation equals no earlier one; null contents are equal.
    assert _set(stores.line_history(spark, scratch).select("rel", "row_id", "copies", "from_delivery", "to_delivery")) == sorted(
        tuple(repr(x) for x in r) for r in [("cites", 1, 1, 1, 1), (None, 1, 1, 1, None), (None, 1, 1, 2, None), ("wrote", 3, 2, 1, None), ("wrote", 4, 1, 2, None)])


def test_empty_deliveries_and_rows_without_id(spark, scratch):
    assert stores.read_store(spark, scratch) is None
    stores.merge_delivery(spark, scratch, spark.createDataFrame([], ROWS))
    assert stores.read_store(spark, scratch).count() == 0
    with pytest.raises(Exception, match="without row_id"):
        stores.merge_delivery(spark, scratch, spark.createDataFrame([("cites", None, 1, 2, 1.0)], ROWS))
