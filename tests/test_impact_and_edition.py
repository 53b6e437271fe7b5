"""Forecasts that see no later year, and a published edition that can be ranked."""

import math

import pytest
from pyspark.sql import functions as F

from meshrank.plans import edition, impact
from meshrank.plans.rank_jobs import rank_iterate
from meshrank.sources.tables import load_tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_beats_the_mean(spark, data_dir, folder):
    rows = impact.forecast_citations(spark, f"{data_dir}/{folder}").collect()
    assert len(rows) == len({r.paper for r in rows}) and all(r.forecast >= 0 and math.isfinite(r.forecast) for r in rows)
    error = lambda guess: sum((math.sqrt(guess(r)) - math.sqrt(r.later)) ** 2 for r in rows)
    mean = sum(r.later for r in rows) / len(rows)
    assert error(lambda r: r.forecast) < 0.7 * error(lambda r: mean)


def test_forecast_knows_no_later_year(spark, sf001, scratch):
    tables = load_tables(spark, sf001)
    late = tables.papers.where(F.col("year") > impact.LAST_YEAR).select("local_id").distinct()
    earlier = tables.with_tables(papers=tables.papers.join(late, "local_id", "left_anti"),
                                 citations=tables.citations.join(late.withColumnRenamed("local_id", "citing_paper"), "citing_paper", "left_anti"))
    found = []
    for i, t in enumerate((tables, earlier)):
        impact.fit_citation_model(t, impact.LAST_YEAR, f"{scratch}/{i}")
        found.append({r.paper: (r.past, r.forecast, r.later) for r in impact.forecast_with(t, impact.LAST_YEAR, f"{scratch}/{i}").collect()})
    whole, cut = found
    for paper, (past, forecast, later) in cut.items():
        assert (past, later) == (whole[paper][0], 0) and math.isclose(forecast, whole[paper][1], rel_tol=1e-6)
    assert sum(later for _, _, later in whole.values()) > 0


def test_nothing_to_learn_from(spark, sf001, scratch):
    tables = load_tables(spark, sf001)
    with pytest.raises(ValueError, match="to learn from"):
        impact.fit_citation_model(tables.with_tables(papers=tables.papers.limit(0)), 2023, f"{scratch}/model")


def test_edition_merges_chains_and_sets_rows_aside(spark, golden, scratch):
    # Names made up for the test: 11 and 12 meet through the second name of 13.
    orgs = [(11, "North  Lab", None), (13, "north lab", None), (13, "South Lab ", None), (12, "SOUTH LAB", None), (14, " ", None), (15, "", None)]
    links = [(1, 1, 12), (2, 1, 13), (2, 1, 13), (3, 2, 14), (4, None, 11)]
    pairs = [(1, 1, 2, 3.0), (2, 2, 1, 5.0), (3, 4, 4, 1.0), (4, 1, 3, float("nan"))]
    tables = golden.with_tables(orgs=spark.createDataFrame(orgs, golden.orgs.schema),
                                affiliations=spark.createDataFrame(links, golden.affiliations.schema),
                                coauthorships=spark.createDataFrame(pairs, golden.coauthorships.schema))
    rows = edition.publish_edition(spark, tables, f"{scratch}/out").collect()
    assert sorted(tuple(r)[1:] for r in rows if r.rel == "works_at") == [(1, 11, 1.0, 2), (2, 14, 1.0, 1)]
    assert [tuple(r)[1:] for r in rows if r.rel == "coauthor"] == [(1, 2, 5.0, 2)]
    read = lambda name: spark.read.parquet(f"{scratch}/out/{name}.parquet")
    assert sorted(map(tuple, read("merged_ids").where("vtype = 'org'").collect())) == [("org", 12, 11), ("org", 13, 11)]
    aside = {(r.rel, r.row_id, r.problem) for r in read("left_out").collect()}
    assert {("affiliations", 4, "null_end"), ("coauthorships", 3, "self_pair"), ("coauthorships", 4, "bad_weight")} <= aside
    scores = rank_iterate(spark, f"{scratch}/out").where("vtype = 'org'").collect()
    assert sorted(r.local_id for r in scores) == [11, 14, 15]
    with pytest.raises(FileExistsError):
        edition.publish_edition(spark, tables, f"{scratch}/out")
