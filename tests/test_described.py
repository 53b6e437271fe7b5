"""Networks described as data, and the network of several years ranked in one run."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from golden import GOLDEN_KEYS, GOLDEN_SCORES
from meshrank.plans.metrics import derive_coauthorships_of
from meshrank.plans.network import load_network
from meshrank.plans.rank_jobs import flagship_run, rank_described
from meshrank.plans.ranking import restart_rounds, run_rounds
from meshrank.plans.yearly import influence_by_year_of
from meshrank.schema import SCHOLARLY, NetworkDescription
from meshrank.sources.tables import load_tables

LIBRARY = {
    "vertices": {"author": ["authors", "local_id"], "paper": ["papers", "local_id"], "org": ["orgs", "local_id"], "venue": ["venues", "local_id"]},
    "relations": {
        "coauthor": {"table": "coauthorships", "from": ["author", "author_a"], "to": ["author", "author_b"],
                     "weight": "joint_papers", "rule": "multiply", "both_ways": True},
        "cites": {"table": "citations", "from": ["paper", "citing_paper"], "to": ["paper", "cited_paper"]},
        "published": {"table": "publications", "from": ["paper", "paper"], "to": ["venue", "venue"], "both_ways": True},
        "works_at": {"table": "affiliations", "from": ["author", "author"], "to": ["org", "org"], "both_ways": True},
        "wrote": {"table": "authorships", "from": ["author", "author"], "to": ["paper", "paper"],
                  "weight": "position", "rule": "divide", "both_ways": True}}}


def test_described_scholarly_network_has_the_known_scores(spark, golden):
    rows = rank_described(spark, golden, NetworkDescription.from_dict(LIBRARY)).collect()
    assert {(r.vtype, r.local_id): pytest.approx(r.score, abs=1e-9) for r in rows} == dict(zip(GOLDEN_KEYS, GOLDEN_SCORES[3]))


def test_lenient_relations_leave_rows_out_and_runs_restart(spark, scratch):
    class Tables:
        def table(self, name):
            rows = [(1, 7, 2.0), (2, 7, 0.0), (3, 7, float("nan")), (None, 7, 1.0), (4, None, 1.0), (5, 8, None), (6, 8, -1.0), (1, 7, 2.0)]
            return spark.createDataFrame(rows, "who int, what long, weight double")

    likes = {"table": "likes", "from": ["user", "who"], "to": ["thing", "what"], "weight": "weight", "rule": "multiply", "lenient": True}
    network = NetworkDescription.from_dict({"vertices": {}, "relations": {"likes": likes}})
    net = load_network(spark, Tables(), f"{scratch}/net", network=network)
    assert {(r.vt, r.local_id, r.in_edges, r.out_edges) for r in net.vertices.collect()} == {(1, 1, 0, 2), (2, 7, 2, 0)}
    run_rounds(net, f"{scratch}/run", 1)
    assert {(r.vt, r.score) for r in restart_rounds(net, f"{scratch}/run", 2).scores(spark).collect()} == {(1, 1.0), (2, 1.0)}
    strict = replace(network, relations=tuple(replace(r, lenient=False) for r in network.relations))
    with pytest.raises(Exception, match="likes: "):
        load_network(spark, Tables(), f"{scratch}/strict", network=strict)


def test_descriptions_that_make_no_sense():
    bad = dict(LIBRARY, relations={"x": {"table": "t", "from": ["a", "a"], "to": ["b", "b"], "rule": "multiply"}})
    with pytest.raises(ValueError):
        NetworkDescription.from_dict(bad)
    with pytest.raises(ValueError):
        NetworkDescription(("author",), SCHOLARLY.vertices, SCHOLARLY.relations)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_year_equals_a_run_on_that_years_tables(spark, data_dir, folder):
    tables = load_tables(spark, f"{data_dir}/{folder}")
    got = {(r.year, r.author): (r.score, r.papers) for r in influence_by_year_of(spark, tables, (1900, 2008, 2030)).collect()}
    assert not any(y == 1900 for y, _ in got)
    years = tables.papers.where("year > 0").groupBy("local_id").agg(F.min("year").alias("year"))
    for year in (2008, 2030):
        ids = {r.local_id for r in years.where(F.col("year") <= year).collect()}
        papers = spark.createDataFrame([(i,) for i in ids], "paper long")
        keep = lambda df, end: df.join(papers.withColumnRenamed("paper", end), end, "left_semi")
        wrote = keep(tables.authorships, "paper")
        some = tables.with_tables(
            authors=tables.authors.limit(0), orgs=tables.orgs.limit(0), venues=tables.venues.limit(0),
            papers=keep(tables.papers, "local_id"), authorships=wrote, publications=keep(tables.publications, "paper"),
            citations=keep(keep(tables.citations, "citing_paper"), "cited_paper"),
            affiliations=tables.affiliations.join(wrote, "author", "left_semi"))
        some = some.with_tables(coauthorships=derive_coauthorships_of(some).withColumn("row_id", F.lit(0)))
        want = {r.local_id: r.score for r in flagship_run(spark, some)[1].scores(spark).where("vt = 1").collect()}
        counts = {r.author: r.n for r in wrote.groupBy("author").agg(F.countDistinct("paper").alias("n")).collect()}
        mine = {a: v for (y, a), v in got.items() if y == year}
        assert mine.keys() == want.keys() and mine
        assert all(mine[a] == (pytest.approx(want[a], rel=1e-9), counts[a]) for a in mine)
