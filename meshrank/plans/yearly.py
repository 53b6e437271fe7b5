"""Ranking the network as it stood at the end of several years, in one run.

Each year is a stage of one growing network. An edge is stored once, with the first year that
has it, and every vertex has a score for each year. So all years are loaded together, every
round is one job for all of them, and each type's scores still sum to 1 per year.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshrank.functions.ids import type_name
from meshrank.plans.metrics import shared_papers
from meshrank.plans.network import load_network
from meshrank.plans.ranking import run_rounds
from meshrank.schema import SCHOLARLY, NetworkDescription
from meshrank.sources import fs
from meshrank.sources.tables import NetworkTables, load_tables
from meshrank.sources.work import WorkTables

YEARS = (2006, 2016, 2026)


class _YearTables:
    """The rows that each year adds to the network, in tables named ``<table>@<year>``."""

    def __init__(self, dated: dict[str, DataFrame]):
        self._dated = dated

    def table(self, name: str) -> DataFrame:
        name, year = name.split("@")
        return self._dated[name].where(F.col("since") == int(year))


def dated_tables(work: WorkTables, tables: NetworkTables, years: tuple[int, ...]) -> dict[str, DataFrame]:
    """Papers and relation rows with ``since``, the first of the ``years`` (ascending) whose
    network holds them. Rows of no such network are left out.

    A paper's year is the least one above 0 that any of its rows gives; papers without one
    are left out. Co-authorships are derived from the authorships: a row counts the papers that
    a pair shares and that a year adds, so a pair's rows up to a year sum to its weight then."""
    first = F.coalesce(*[F.when(F.col("year") <= y, F.lit(y)) for y in years])
    papers = work.save(tables.papers.groupBy("local_id").agg(F.min(F.when(F.col("year") > 0, F.col("year"))).alias("year"))
                       .select("local_id", first.alias("since")).where("since is not null"))
    by_paper = papers.withColumnRenamed("local_id", "paper")
    wrote = work.save(tables.authorships.join(by_paper, "paper"))
    pairs = shared_papers(wrote.select("author", "paper", "since").distinct(), ("since",)).withColumn("row_id", F.lit(None).cast("long"))
    ends = [papers.select(F.col("local_id").alias(c), F.col("since").alias(f"{c}_since")) for c in ("citing_paper", "cited_paper")]
    cited = tables.citations.join(ends[0], "citing_paper").join(ends[1], "cited_paper").withColumn(
        "since", F.greatest("citing_paper_since", "cited_paper_since"))
    starts = wrote.groupBy("author").agg(F.min("since").alias("since"))
    return {"papers": papers, "authorships": wrote, "coauthorships": work.save(pairs), "citations": work.save(cited),
            "publications": work.save(tables.publications.join(by_paper, "paper")),
            "affiliations": work.save(tables.affiliations.join(starts, "author"))}


def yearly_description(years: tuple[int, ...]) -> NetworkDescription:
    """The scholarly network with a stage per year; only papers come from a vertex table."""
    papers = next(v for v in SCHOLARLY.vertices if v.vtype == "paper")
    return NetworkDescription(
        SCHOLARLY.types, tuple(replace(papers, table=f"papers@{y}", stage=i) for i, y in enumerate(years)),
        tuple(replace(r, name=f"{r.name}@{y}", table=f"{r.table}@{y}", stage=i)
              for i, y in enumerate(years) for r in SCHOLARLY.relations))


def influence_by_year_of(spark: SparkSession, tables: NetworkTables, years: tuple[int, ...] = YEARS, rounds: int = 3) -> DataFrame:
    """``year, author, score, papers`` for every author of each year's network: the score
    after ``rounds`` rounds and the number of the author's papers by then."""
    years = tuple(sorted(set(years)))
    dated = dated_tables(WorkTables(spark, "years"), tables, years)
    network = yearly_description(years)
    net = load_network(spark, _YearTables(dated), network=network)
    scores = run_rounds(net, fs.fresh_dir(spark, "run"), rounds).scores(spark)
    by_year = F.array(*[F.struct(F.lit(y).alias("year"), F.col(c).alias("score")) for y, c in zip(years, network.score_columns)])
    authors = (scores.where(type_name("vt") == "author").select(F.col("local_id").alias("author"), F.inline(by_year))
               .where("score is not null"))
    written = dated["authorships"].select("author", "paper", "since").distinct()
    counts = reduce(DataFrame.unionByName, [
        written.where(F.col("since") <= y).groupBy("author").agg(F.count(F.lit(1)).alias("papers")).withColumn("year", F.lit(y))
        for y in years])
    return (authors.join(counts, ["year", "author"], "left")
            .select("year", "author", "score", F.coalesce("papers", F.lit(0)).cast("long").alias("papers")))


def influence_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """How each author's influence grew from 2006 to 2016 and 2026."""
    return influence_by_year_of(spark, load_tables(spark, folder))
