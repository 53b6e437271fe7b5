"""Citation impact: institutions compared by it, and a forecast of the citations to come."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meshrank.functions.skew import join_by_key
from meshrank.plans.metrics import author_papers, paper_citations
from meshrank.sources import fs
from meshrank.sources.tables import NetworkTables, load_tables

#: Years that a forecast looks ahead, and the last year it may learn from.
AHEAD, LAST_YEAR = 3, 2023


def dated_papers(tables: NetworkTables) -> DataFrame:
    """``paper, year`` for listed papers with a year: the smallest above 0 among their rows."""
    return (tables.papers.where("local_id is not null and year > 0")
            .groupBy(F.col("local_id").alias("paper")).agg(F.min("year").alias("year")))


def org_citation_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Institutions by the citations of their papers, set against papers of the same year.

    A paper counts 1, shared equally by its authors and by the orgs of each author, so that
    large collaborations do not count in full for everyone. ``impact`` is 1 for an org whose
    papers are cited like the mean paper of their year; ``top_share`` is the part of its work
    among the most cited tenth."""
    t = load_tables(spark, folder)
    papers = (dated_papers(t).join(paper_citations(t), "paper", "left")
              .select("paper", "year", F.coalesce("citations", F.lit(0)).alias("c")))
    # A year has few distinct citation counts, so its ranks come from their histogram.
    above = Window.partitionBy("year").orderBy(F.desc("c")).rowsBetween(Window.unboundedPreceding, -1)
    year = Window.partitionBy("year")
    levels = (papers.groupBy("year", "c").agg(F.count(F.lit(1)).alias("n"))
              .select("year", "c", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("more"), F.sum("n").over(year).alias("papers"),
                      F.sum(F.col("n") * F.col("c")).over(year).alias("total"))
              .select("year", "c", (10 * F.col("more") < F.col("papers")).cast("double").alias("top"),
                      F.when(F.col("total") == 0, 0.0).otherwise(F.col("c") * F.col("papers") / F.col("total")).alias("impact")))

    wrote = author_papers(t).dropna()
    at = t.affiliations.select("author", "org").dropna().distinct()
    authors = wrote.groupBy("paper").agg(F.count(F.lit(1)).alias("authors"))
    orgs = at.groupBy("author").agg(F.count(F.lit(1)).alias("orgs"))
    parts = (wrote.join(papers.join(authors, "paper"), "paper").join(join_by_key(at, orgs, ["author"]), "author")
             .groupBy("org", "paper", "year", "c").agg(F.sum(1 / (F.col("authors") * F.col("orgs"))).alias("part")))
    # Summed per org and level first: at most one row of an org meets each level.
    summed = parts.groupBy("org", "year", "c").agg(F.count(F.lit(1)).alias("n"), F.sum("part").alias("part"))
    mean = lambda c: F.sum(F.col("part") * F.col(c)) / F.sum("part")
    return summed.join(levels, ["year", "c"]).groupBy("org").agg(
        F.sum("n").alias("papers"), F.sum("part").alias("paper_share"), mean("impact").alias("impact"), mean("top").alias("top_share"))


def citation_windows(tables: NetworkTables, year: int) -> DataFrame:
    """What is known at the end of ``year`` about every paper that is out by then.

    ``paper``; ``fresh``, from 1 for a new paper towards 0 for an old one; ``past``, the papers
    that cite it so far, and ``recent``, those of the last AHEAD years; ``later``, those of the
    AHEAD years to come."""
    dated = dated_papers(tables)
    cites = tables.citations.where("citing_paper != cited_paper").select("citing_paper", F.col("cited_paper").alias("paper")).distinct()
    count = lambda low, high: F.count(F.when(F.col("year").between(low, high), 1))
    counts = (cites.join(dated.withColumnRenamed("paper", "citing_paper"), "citing_paper").groupBy("paper")
              .agg(count(0, year).alias("past"), count(year - AHEAD + 1, year).alias("recent"), count(year + 1, year + AHEAD).alias("later")))
    return (dated.where(F.col("year") <= year).join(counts, "paper", "left")
            .select("paper", (1 / (year + 1 - F.col("year"))).alias("fresh"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("past", "recent", "later")]))


def _features(windows: DataFrame) -> DataFrame:
    return windows.select("*", F.sqrt("past").alias("root_past"), F.sqrt("recent").alias("root_recent"))


def _volume(windows: DataFrame) -> float:
    """All citations of the last years, by which forecasts grow as the literature grows."""
    return float(max(windows.agg(F.sum("recent")).first()[0] or 0, 1))


def fit_citation_model(tables: NetworkTables, year: int, path: str) -> None:
    """Learns from the AHEAD years up to ``year`` how citations go on, and saves the model.

    It is a linear model of the square root of a paper's share in the citations to come, as a
    few papers get most of them."""
    known = citation_windows(tables, year - AHEAD)
    rows = _features(known).withColumn("root_share", F.sqrt(F.col("later") / _volume(known)))
    if rows.isEmpty():
        raise ValueError(f"no paper of {year - AHEAD} or earlier to learn from")
    columns = VectorAssembler(inputCols=["root_past", "root_recent", "fresh"], outputCol="features")
    line = LinearRegression(labelCol="root_share", predictionCol="root_forecast", solver="normal")
    Pipeline(stages=[columns, line]).fit(rows).save(path)


def forecast_with(tables: NetworkTables, year: int, path: str) -> DataFrame:
    """``paper, past, forecast, later`` at the end of ``year`` by the model saved at ``path``."""
    known = citation_windows(tables, year)
    share = F.pow(F.greatest("root_forecast", F.lit(0.0)), F.lit(2.0))
    return PipelineModel.load(path).transform(_features(known)).select("paper", "past", (share * _volume(known)).alias("forecast"), "later")


def forecast_citations(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """How often each paper will be cited in the three years after LAST_YEAR, beside what came.

    The model is learned from the years before and kept at ``model``."""
    tables, model = load_tables(spark, folder), model or fs.fresh_dir(spark, "citation-model")
    fit_citation_model(tables, LAST_YEAR, model)
    return forecast_with(tables, LAST_YEAR, model)
