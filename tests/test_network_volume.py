"""What a ranking stores and moves: edges once, and no messages where equal scores tell the sums."""

import pytest
from pyspark.sql import functions as F

from meshrank.plans import rank_jobs, yearly
from meshrank.plans.network import load_network
from meshrank.plans.ranking import initial_scores, round_scores
from meshrank.sources.tables import load_tables
from meshrank.sources.work import WorkTables


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(vt#")


def test_first_round_moves_no_messages_and_equals_a_round_from_equal_scores(spark, sf001, scratch):
    net = load_network(spark, load_tables(spark, sf001), f"{scratch}/net")
    first, full = round_scores(net, None), round_scores(net, initial_scores(net))
    assert "src_vt" not in first._jdf.queryExecution().executedPlan().toString() and _shuffles(first) < _shuffles(full)
    want = {(r.vt, r.local_id): r.score for r in full.collect()}
    assert {(r.vt, r.local_id): r.score for r in first.collect()} == pytest.approx(want, rel=1e-12)


def test_each_edge_is_stored_once_for_all_years(spark, sf001, scratch):
    years = (1990, 2008, 2030)
    dated = yearly.dated_tables(WorkTables(spark, "years"), load_tables(spark, sf001), years)
    net = load_network(spark, yearly._YearTables(dated), f"{scratch}/net", network=yearly.yearly_description(years))
    both = sum(dated[t].count() for t in ("coauthorships", "publications", "affiliations", "authorships"))
    assert net.edges.count() == 2 * both + dated["citations"].count()
    assert net.edges.groupBy("stage").count().count() > 1
    assert net.vertices.groupBy("vt", "local_id").count().where(F.col("count") > 1).isEmpty()


def test_chained_launches_load_their_folder_once(spark, sf001, scratch, monkeypatch):
    loads = []
    monkeypatch.setattr(rank_jobs, "load_network", lambda *a, **k: loads.append(1) or load_network(*a, **k))
    rank_jobs.export_reference_layout(spark, sf001, f"{scratch}/text")
    rank_jobs.rank_text_folder(spark, f"{scratch}/text", rounds=2, run_dir=f"{scratch}/runs")
    assert len(loads) == 1
