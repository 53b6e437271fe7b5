"""Laws of the chained rounds, checked on the delivered sf0.001 tables."""

import pytest
from pyspark.sql import functions as F

from meshrank.operators.graph import with_type_name
from meshrank.plans.network import load_network
from meshrank.plans.ranking import read_snapshot, restart_rounds, round_path, run_rounds
from meshrank.sources.tables import load_tables


def _dict(df):
    return {(r.vt, r.local_id): r.score for r in df.collect()}


@pytest.fixture(scope="module")
def network(spark, sf001, tmp_path_factory):
    return load_network(spark, load_tables(spark, sf001), str(tmp_path_factory.mktemp("net") / "n"))


def test_types_sum_to_one_after_every_round(spark, network, scratch):
    res = run_rounds(network, f"{scratch}/run", 3)
    for r in (1, 2, 3):
        sums = read_snapshot(spark, round_path(res.run_dir, r)).groupBy("vt").agg(F.sum("score").alias("s"))
        assert all(abs(row.s - 1.0) < 1e-9 for row in sums.collect())


def test_resume_equals_uninterrupted(spark, network, scratch):
    whole = _dict(run_rounds(network, f"{scratch}/a", 3).scores(spark))
    first = run_rounds(network, f"{scratch}/b", 1)
    rest = run_rounds(network, f"{scratch}/b", 2, start=first.scores(spark), first_round=2)
    resumed = _dict(rest.scores(spark))
    assert whole.keys() == resumed.keys()
    assert all(resumed[k] == pytest.approx(whole[k], rel=1e-12) for k in whole)


def test_restart_skips_finished_rounds(spark, network, scratch):
    run_rounds(network, f"{scratch}/c", 1)
    done = restart_rounds(network, f"{scratch}/c", 3)
    whole = _dict(run_rounds(network, f"{scratch}/d", 3).scores(spark))
    again = _dict(done.scores(spark))
    assert all(again[k] == pytest.approx(whole[k], rel=1e-12) for k in whole)


def test_scaling_start_scores_changes_nothing(spark, network, scratch):
    base = run_rounds(network, f"{scratch}/e", 1)
    scaled = base.scores(spark).withColumn("score", F.col("score") * 7.5)
    a = _dict(run_rounds(network, f"{scratch}/f", 1, start=base.scores(spark), first_round=2).scores(spark))
    b = _dict(run_rounds(network, f"{scratch}/g", 1, start=scaled, first_round=2).scores(spark))
    assert all(b[k] == pytest.approx(a[k], rel=1e-12) for k in a)


def test_partitioning_of_inputs_does_not_matter(spark, sf001, scratch):
    tables = load_tables(spark, sf001)
    shuffled = tables.with_tables(**{t: tables.table(t).repartition(5) for t in ("citations", "authorships")})
    a = _dict(run_rounds(load_network(spark, tables, f"{scratch}/n1", buckets=3), f"{scratch}/h", 2).scores(spark))
    b = _dict(run_rounds(load_network(spark, shuffled, f"{scratch}/n2", buckets=11), f"{scratch}/i", 2)
              .scores(spark))
    assert all(b[k] == pytest.approx(a[k], rel=1e-12) for k in a)
    assert with_type_name(read_snapshot(spark, round_path(f"{scratch}/h", 2))).count() == len(a)
