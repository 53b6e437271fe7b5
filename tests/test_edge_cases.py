"""Decided edge cases of the round rule, each a one-change variant of the small network."""

import copy

import pytest
from pyspark.sql import functions as F

from meshrank.operators.graph import with_type_name
from meshrank.plans.network import load_network
from meshrank.plans.rank_jobs import rank_tables_with_global_ids
from meshrank.plans.ranking import attach_scores, run_rounds

from golden import GOLDEN_ROWS, make_tables


def _rows(**changes):
    rows = copy.deepcopy(GOLDEN_ROWS)
    for table, extra in changes.items():
        rows[table] = rows[table] + extra
    return rows


def _round1(spark, scratch, rows, name="r"):
    net = load_network(spark, make_tables(spark, rows), f"{scratch}/{name}-net")
    res = run_rounds(net, f"{scratch}/{name}-run", 1)
    return {(r.vtype, r.local_id): r.score for r in with_type_name(res.scores(spark)).collect()}


def test_vertex_without_in_edges_keeps_its_share(spark, scratch):
    s = _round1(spark, scratch, GOLDEN_ROWS)
    assert s[("author", 4)] == pytest.approx(2 / 29, abs=1e-12)


def test_local_id_zero_is_ordinary_unless_boundary_ids_are_skipped(spark, scratch):
    rows = _rows(venues=[(0, "Zero Venue")], publications=[(4, 1, 0), (5, 2, 0)])
    s = _round1(spark, scratch, rows)
    assert [s[("venue", i)] for i in (0, 1, 2)] == pytest.approx([2 / 5, 2 / 5, 1 / 5], abs=1e-12)
    ref = rank_tables_with_global_ids(spark, make_tables(spark, rows), rounds=1, skip_boundary_ids=True)
    got = {r.id: r.score for r in ref.collect()}
    # Reported scores carry nine significant digits.
    assert [got[40000000], got[40000001], got[40000002]] == pytest.approx([2, 2 / 3, 1 / 3], rel=1e-8)


def test_ids_outside_the_original_blocks_fail_in_global_id_output(spark):
    rows = _rows(authors=[(10_000_001, "Big", None, 0, 0, 0, 0.0, 0.0, None)])
    with pytest.raises(ValueError, match="outside"):
        rank_tables_with_global_ids(spark, make_tables(spark, rows), rounds=1)


def test_dangling_end_becomes_a_vertex(spark, scratch):
    s = _round1(spark, scratch, _rows(citations=[(4, 9, 1)]))
    assert len(s) == 12
    assert [s[("paper", i)] for i in (1, 2, 3, 9)] == pytest.approx([11 / 25, 7 / 25, 1 / 5, 2 / 25], abs=1e-12)


def test_repeated_vertex_rows_are_one_vertex(spark, scratch):
    base = _round1(spark, scratch, GOLDEN_ROWS, "a")
    s = _round1(spark, scratch, _rows(authors=[(1, "A. Lovelace", None, 0, 0, 0, 0.0, 0.0, None)]), "b")
    assert s.keys() == base.keys()
    assert all(s[k] == pytest.approx(base[k], abs=1e-12) for k in s)


@pytest.mark.parametrize("table,extra,vtype,ids,want", [
    ("citations", [(4, 2, 1)], "paper", (1, 2, 3), [11 / 23, 7 / 23, 5 / 23]),
    ("coauthorships", [(3, 2, 1, 2.0)], "author", (1, 2, 3, 4), [13 / 37, 16 / 37, 6 / 37, 2 / 37]),
    ("coauthorships", [(3, 3, 3, 2.0)], "author", (1, 2, 3, 4), [9 / 37, 12 / 37, 14 / 37, 2 / 37]),
    ("coauthorships", [(3, 3, 4, 0.0)], "author", (1, 2, 3, 4), [1 / 3, 4 / 9, 2 / 9, 0.0]),
])
def test_every_copy_and_loop_counts(spark, scratch, table, extra, vtype, ids, want):
    s = _round1(spark, scratch, _rows(**{table: extra}))
    assert [s[(vtype, i)] for i in ids] == pytest.approx(want, abs=1e-12)


def test_zero_position_fails_the_load(spark, scratch):
    rows = copy.deepcopy(GOLDEN_ROWS)
    rows["authorships"][0] = (1, 1, 1, 0.0)
    with pytest.raises(Exception, match="zero_position"):
        load_network(spark, make_tables(spark, rows), f"{scratch}/net")


def test_nan_weight_fails_the_load(spark, scratch):
    rows = _rows(coauthorships=[(3, 1, 3, float("nan"))])
    with pytest.raises(Exception, match="bad_weight"):
        load_network(spark, make_tables(spark, rows), f"{scratch}/net")


def test_empty_type_does_not_stop_the_others(spark, scratch):
    rows = copy.deepcopy(GOLDEN_ROWS)
    rows["venues"], rows["publications"] = [], []
    s = _round1(spark, scratch, rows)
    assert len(s) == 9
    for t in ("author", "paper", "org"):
        assert sum(v for (vt, _), v in s.items() if vt == t) == pytest.approx(1.0)


def _snapshot(spark, items):
    return spark.createDataFrame(items, "vt int, local_id bigint, score double")


def _golden_keys():
    codes = {"author": 1, "paper": 2, "org": 3, "venue": 4}
    from golden import GOLDEN_KEYS
    return [(codes[t], i) for t, i in GOLDEN_KEYS]


def test_snapshot_of_zeros_fails(spark, golden, scratch):
    net = load_network(spark, golden, f"{scratch}/net")
    start = attach_scores(net, _snapshot(spark, [(vt, i, 0.0) for vt, i in _golden_keys()]))
    with pytest.raises(Exception, match="cannot rescale"):
        run_rounds(net, f"{scratch}/run", 1, start=start)


def test_snapshot_missing_or_repeated_vertex_fails_and_unknown_is_ignored(spark, golden, scratch):
    net = load_network(spark, golden, f"{scratch}/net")
    keys = _golden_keys()
    with pytest.raises(Exception, match="missing"):
        attach_scores(net, _snapshot(spark, [(vt, i, 1.0) for vt, i in keys[1:]])).collect()
    with pytest.raises(Exception, match="repeated"):
        attach_scores(net, _snapshot(spark, [(vt, i, 1.0) for vt, i in keys + keys[:1]])).collect()
    ok = attach_scores(net, _snapshot(spark, [(vt, i, 1.0) for vt, i in keys] + [(1, 99, 5.0)]))
    assert ok.count() == 11 and ok.where(F.col("score") != 1.0).count() == 0


def test_existing_snapshot_folder_is_refused(spark, golden, scratch):
    net = load_network(spark, golden, f"{scratch}/net")
    run_rounds(net, f"{scratch}/run", 1)
    with pytest.raises(FileExistsError):
        run_rounds(net, f"{scratch}/run", 1)
