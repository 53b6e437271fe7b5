import pytest
from pyspark.sql import functions as F

from meshrank.operators.graph import with_type_name
from meshrank.plans.network import load_network
from meshrank.plans.ranking import run_rounds

from golden import GOLDEN_KEYS, GOLDEN_SCORES


def _scores(spark, result):
    rows = with_type_name(result.scores(spark)).collect()
    return {(r.vtype, r.local_id): r.score for r in rows}


def test_golden_three_rounds(spark, golden, scratch):
    net = load_network(spark, golden, f"{scratch}/net")
    got = {}

    def keep(r, scores):
        got[r] = {(row.vtype, row.local_id): row.score for row in with_type_name(scores).collect()}

    run_rounds(net, f"{scratch}/run", 3, on_round=keep)
    for r in (1, 2, 3):
        assert set(got[r]) == set(GOLDEN_KEYS)
        for key, want in zip(GOLDEN_KEYS, GOLDEN_SCORES[r]):
            assert got[r][key] == pytest.approx(want, abs=1e-9), (r, key)


def test_salted_hot_sources_give_same_scores(spark, golden, scratch):
    plain = load_network(spark, golden, f"{scratch}/plain")
    salted = load_network(spark, golden, f"{scratch}/salted", buckets=16, min_hot_edges=1)
    assert salted.hot is not None and salted.hot.count() > 0
    a = _scores(spark, run_rounds(plain, f"{scratch}/r1", 3))
    b = _scores(spark, run_rounds(salted, f"{scratch}/r2", 3))
    assert set(a) == set(b)
    for k in a:
        assert b[k] == pytest.approx(a[k], rel=1e-12)
