"""Bibliometric jobs recomputed from the relations: co-author counts, citation
counts, and per-author paper count, citation count and h-index.

The author table only stores these attributes as delivered; here they are derived
from authorships and citations with joins and aggregations keyed by paper and by
author.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meshrank.sources.tables import NetworkTables, load_tables


def author_papers(tables: NetworkTables) -> DataFrame:
    """Distinct ``author, paper`` pairs of the authorships."""
    return tables.authorships.select("author", "paper").distinct()


def derive_coauthorships_of(tables: NetworkTables) -> DataFrame:
    """``author_a < author_b, joint_papers``: the number of distinct shared papers."""
    return shared_papers(author_papers(tables))


def shared_papers(ap: DataFrame, kept: tuple[str, ...] = ()) -> DataFrame:
    """Pairs ``author_a < author_b`` with the number of papers they share in ``ap`` (distinct
    ``author, paper``), counted apart for each value of a paper's ``kept`` columns.

    The pairs of a paper come from a self-join on paper; the pair count of a paper
    with n authors is n(n-1)/2 by definition of the result. A paper with a very long
    byline makes a skewed join key, which adaptive execution splits on both sides.
    """
    x, y = ap.alias("x"), ap.alias("y")
    pairs = x.join(y, (F.col("x.paper") == F.col("y.paper")) & (F.col("x.author") < F.col("y.author")))
    return (pairs.groupBy(F.col("x.author").alias("author_a"), F.col("y.author").alias("author_b"),
                          *[F.col(f"x.{c}").alias(c) for c in kept])
            .agg(F.count(F.lit(1)).cast("double").alias("joint_papers")))


def derive_coauthorships(spark: SparkSession, folder: str) -> DataFrame:
    return derive_coauthorships_of(load_tables(spark, folder))


def coauthor_weight_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Co-author pairs whose delivered weight differs from the count derived from
    authorships, or that only one of the two sources knows."""
    t = load_tables(spark, folder)
    listed = (t.coauthorships.where(F.col("author_a") != F.col("author_b"))
              .groupBy(F.least("author_a", "author_b").alias("author_lo"),
                       F.greatest("author_a", "author_b").alias("author_hi"))
              .agg(F.max("joint_papers").alias("listed_weight")))
    derived = derive_coauthorships_of(t).select(F.col("author_a").alias("author_lo"),
                                                F.col("author_b").alias("author_hi"),
                                                F.col("joint_papers").alias("derived_weight"))
    both = listed.join(derived, ["author_lo", "author_hi"], "full")
    return both.where(~F.col("listed_weight").eqNullSafe(F.col("derived_weight"))).select(
        "author_lo", "author_hi", "listed_weight", "derived_weight")


def citation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per cited paper: citation rows, distinct citing papers and self-citations."""
    c = load_tables(spark, folder).citations
    return c.groupBy(F.col("cited_paper").alias("local_id")).agg(
        F.count(F.lit(1)).alias("citing_rows"),
        F.countDistinct("citing_paper").alias("citing_papers"),
        F.count(F.when(F.col("citing_paper") == F.col("cited_paper"), 1)).alias("self_citations"))


def paper_citations(tables: NetworkTables) -> DataFrame:
    """``paper, citations``: distinct other papers citing each paper."""
    c = tables.citations.where(F.col("citing_paper") != F.col("cited_paper"))
    return (c.select("citing_paper", "cited_paper").distinct()
            .groupBy(F.col("cited_paper").alias("paper")).agg(F.count(F.lit(1)).alias("citations")))


def author_citation_metrics_of(tables: NetworkTables) -> DataFrame:
    """``author, paper_count, citation_count, h_index`` per author with authorships.

    The h-index is the largest h such that h papers have h or more citations. It is
    found from a per-author histogram of citation counts: with the distinct counts
    c in descending order and N(c) the papers with at least c citations, h is the
    largest min(c, N(c)). A window runs over the distinct counts of one author only,
    so even a prolific author is a short window partition.
    """
    per_paper = author_papers(tables).join(paper_citations(tables), "paper", "left").select(
        "author", F.coalesce("citations", F.lit(0)).cast("long").alias("c"))
    hist = per_paper.groupBy("author", "c").agg(F.count(F.lit(1)).alias("papers"))
    w = Window.partitionBy("author").orderBy(F.col("c").desc()).rowsBetween(Window.unboundedPreceding, 0)
    h = (hist.withColumn("at_least", F.sum("papers").over(w))
         .groupBy("author").agg(
             F.sum("papers").alias("paper_count"),
             F.sum(F.col("c") * F.col("papers")).alias("citation_count"),
             F.max(F.least(F.col("c"), F.col("at_least"))).cast("int").alias("h_index")))
    return h.select("author", F.col("paper_count").cast("long"), F.col("citation_count").cast("long"), "h_index")


def author_citation_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return author_citation_metrics_of(load_tables(spark, folder))
