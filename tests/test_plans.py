"""Plan checks: no Python in the hot path, no cartesian products, and a round that
moves only message sums: edges and scores are read from their buckets in place."""

import re
from meshrank.plans.network import load_network
from meshrank.plans.ranking import initial_scores, round_scores


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_round_plan_is_jvm_only_and_shuffles_only_message_sums(spark, golden, scratch):
    net = load_network(spark, golden, f"{scratch}/net")
    plan = _plan(round_scores(net, initial_scores(net)))
    for word in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert word not in plan
    assert plan.count("Bucketed: true") >= 2
    shuffles = [ln.strip() for ln in plan.splitlines() if "Exchange hashpartitioning" in ln]
    assert shuffles and all("Exchange hashpartitioning(vt#" in s for s in shuffles), shuffles
    assert not any("src_vt" in s for s in shuffles)


def test_salted_round_keeps_edges_in_place(spark, golden, scratch):
    net = load_network(spark, golden, f"{scratch}/net", buckets=16, min_hot_edges=1)
    assert net.hot is not None
    plan = _plan(round_scores(net, initial_scores(net)))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    shuffles = [ln.strip() for ln in plan.splitlines() if "Exchange hashpartitioning" in ln]
    # The expanded scores go to the salted edge buckets; the edges themselves never move.
    assert any("src_vt" in s and "salt" in s for s in shuffles), shuffles
    assert not any("dst_vt" in s or "dst#" in s for s in shuffles), shuffles
