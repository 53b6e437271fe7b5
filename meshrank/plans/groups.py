"""Groups of authors held together by their work, and links that names suggest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meshrank.functions.skew import join_by_key
from meshrank.functions.text import name_form
from meshrank.operators.components import connected_components
from meshrank.sources.tables import NetworkTables, load_tables
from meshrank.sources.work import WorkTables


def collaboration_groups_of(spark: SparkSession, tables: NetworkTables, least: float = 3) -> DataFrame:
    """``author, first_author, authors``: the least author id of each author's group, and
    the group's size. One co-author row with a weight of ``least`` or more links two authors;
    a group is what chains of links hold together. An author without links is a group."""
    work, pairs = WorkTables(spark, "groups"), tables.coauthorships
    links = pairs.where((F.col("joint_papers") >= least) & ~F.isnan("joint_papers"))
    rooted = connected_components(work, links.select(F.col("author_a").alias("a"), F.col("author_b").alias("b")))
    authors = (tables.authors.select(F.col("local_id").alias("author")).union(pairs.select("author_a"))
               .union(pairs.select("author_b")).where("author is not null").distinct())
    placed = work.save(authors.join(rooted, authors.author == rooted.node, "left")
                       .select("author", F.coalesce("root", "author").alias("first_author")))
    sizes = placed.groupBy("first_author").agg(F.count(F.lit(1)).alias("authors"))
    return join_by_key(placed, sizes, ["first_author"]).select("author", "first_author", "authors")


def collaboration_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The groups of authors with three joint papers or more from link to link."""
    return collaboration_groups_of(spark, load_tables(spark, folder))


def recover_missing_relations(spark: SparkSession, folder: str) -> DataFrame:
    """Venues for papers and orgs for authors that no relation row places, by name.

    ``rel, src, dst, candidates``: one row per match of a listed paper's venue name with a
    venue's, or of an author's affiliation with an org's. Case and spacing do not matter.
    ``candidates`` counts the matches of ``src``; 1 means that the proposal is unambiguous."""
    t = load_tables(spark, folder)

    def named(df: DataFrame, name: str, end: str) -> DataFrame:
        return df.select(F.col("local_id").alias(end), name_form(F.col(name)).alias("form")).where("form != ''").distinct()

    def matches(rel: str, listed: DataFrame, name: str, placed: DataFrame, targets: DataFrame, label: str) -> DataFrame:
        loose = listed.join(placed, "local_id", "left_anti")
        return (named(loose, name, "src").join(named(targets, label, "dst"), "form")
                .select(F.lit(rel).alias("rel"), "src", "dst").distinct())

    found = (matches("published", t.papers, "venue", t.publications.select(F.col("paper").alias("local_id")), t.venues, "vname")
             .unionByName(matches("works_at", t.authors, "author_affi", t.affiliations.select(F.col("author").alias("local_id")),
                                  t.orgs, "oname")))
    return found.withColumn("candidates", F.count(F.lit(1)).over(Window.partitionBy("rel", "src")))
