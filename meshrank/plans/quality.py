"""Data-quality jobs over the delivered tables: rows that stop a run, dangling and
repeated ids, repeated, reciprocal and self-looping relation rows, name variants
and the hottest relation ends.

Each is an aggregation keyed by ids, partial before the shuffle, so a hot id or a
row copied many times collapses map-side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshrank.functions.text import name_form
from meshrank.functions.topk import top_k
from meshrank.operators import graph
from meshrank.schema import RELATIONS, TABLE_SCHEMAS, TYPE_CODE, VERTEX_TABLES
from meshrank.sources.tables import NetworkTables, load_tables


def validate_relation_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every relation row that would stop a ranking run: ``rel, row_id, problem``."""
    return graph.relation_problems(load_tables(spark, folder))


def _relation_ends(tables: NetworkTables) -> DataFrame:
    """``rel, end_column, vt, local_id`` for both ends of every relation row."""
    parts = []
    for rel in RELATIONS:
        a = F.struct(F.lit(rel.src_col).alias("end_column"), F.lit(TYPE_CODE[rel.src_type]).alias("vt"),
                     F.col(rel.src_col).alias("local_id"))
        b = F.struct(F.lit(rel.dst_col).alias("end_column"), F.lit(TYPE_CODE[rel.dst_type]).alias("vt"),
                     F.col(rel.dst_col).alias("local_id"))
        parts.append(tables.table(rel.table).select(F.lit(rel.table).alias("rel"), F.inline(F.array(a, b))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dangling_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Relation ends naming a vertex without a row in its vertex table, with counts."""
    tables = load_tables(spark, folder)
    counts = _relation_ends(tables).groupBy("rel", "end_column", "vt", "local_id").agg(
        F.count(F.lit(1)).alias("rows"))
    listed = graph.listed_counts(tables).select("vt", "local_id").distinct()
    return counts.join(listed, ["vt", "local_id"], "left_anti").select("rel", "end_column", "local_id", "rows")


def repeated_vertex_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Vertex ids with two or more rows: ``vtype, local_id, rows, variants``.

    Only ids with several rows are compared in full, so the wide text columns of
    the vast majority of rows are never shuffled.
    """
    tables = load_tables(spark, folder)
    parts = []
    for v in VERTEX_TABLES:
        df = tables.table(v.table)
        cols = [f.name for f in TABLE_SCHEMAS[v.table].fields]
        repeated = df.groupBy("local_id").count().where(F.col("count") > 1).select("local_id")
        rows = df.join(repeated, "local_id", "left_semi")
        per_variant = rows.groupBy(*cols).count()
        parts.append(per_variant.groupBy("local_id").agg(
            F.sum("count").cast("long").alias("rows"), F.count(F.lit(1)).alias("variants"))
            .select(F.lit(v.vtype).alias("vtype"), "local_id", "rows", "variants"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def repeated_edges(spark: SparkSession, folder: str) -> DataFrame:
    """End pairs listed in two or more rows of a relation table.

    ``rows`` counts the rows with the pair; ``copies`` the rows beyond the first
    that repeat another row exactly.
    """
    tables = load_tables(spark, folder)
    parts = []
    for rel in RELATIONS:
        df = tables.table(rel.table)
        cols = list(rel.columns)
        per_row = df.groupBy(*cols).count()
        pairs = per_row.groupBy(F.col(rel.src_col).alias("first_end"), F.col(rel.dst_col).alias("second_end")).agg(
            F.sum("count").cast("long").alias("rows"), F.count(F.lit(1)).alias("variants"))
        parts.append(pairs.where(F.col("rows") >= 2).select(
            F.lit(rel.table).alias("rel"), "first_end", "second_end", "rows",
            (F.col("rows") - F.col("variants")).alias("copies")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reciprocal_coauthor_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Co-author pairs listed in both orders, with rows and weights per order."""
    c = load_tables(spark, folder).coauthorships.where(F.col("author_a") != F.col("author_b"))
    fwd = F.col("author_a") < F.col("author_b")
    w = F.col("joint_papers")
    pairs = c.groupBy(F.least("author_a", "author_b").alias("author_lo"),
                      F.greatest("author_a", "author_b").alias("author_hi")).agg(
        F.count(F.when(fwd, 1)).alias("forward_rows"), F.count(F.when(~fwd, 1)).alias("backward_rows"),
        F.sum(F.when(fwd, w)).alias("forward_weight"), F.sum(F.when(~fwd, w)).alias("backward_weight"))
    return pairs.where((F.col("forward_rows") > 0) & (F.col("backward_rows") > 0))


def self_loops(spark: SparkSession, folder: str) -> DataFrame:
    """Co-author self-pairs and self-citations: ``rel, local_id, rows``."""
    t = load_tables(spark, folder)
    co = (t.coauthorships.where(F.col("author_a") == F.col("author_b"))
          .groupBy(F.col("author_a").alias("local_id")).agg(F.count(F.lit(1)).alias("rows"))
          .select(F.lit("coauthorships").alias("rel"), "local_id", "rows"))
    ci = (t.citations.where(F.col("citing_paper") == F.col("cited_paper"))
          .groupBy(F.col("cited_paper").alias("local_id")).agg(F.count(F.lit(1)).alias("rows"))
          .select(F.lit("citations").alias("rel"), "local_id", "rows"))
    return co.unionByName(ci)


def snapshot_coverage(tables: NetworkTables, snapshot: DataFrame) -> DataFrame:
    """Problems of a snapshot (``vtype, local_id, score``) against the network.

    ``missing``: a vertex without a snapshot row; ``repeated``: a vertex with two or
    more; ``unknown``: a snapshot row naming no vertex.
    """
    vertices = graph.with_type_name(graph.vertex_stats(tables, checked=False)).select(
        "vtype", "local_id", F.lit(True).alias("known"))
    snap = snapshot.groupBy("vtype", "local_id").agg(F.count(F.lit(1)).alias("n"))
    both = vertices.join(snap, ["vtype", "local_id"], "full")
    problem = (F.when(F.col("known").isNull(), F.lit("unknown"))
               .when(F.col("n").isNull(), F.lit("missing"))
               .when(F.col("n") > 1, F.lit("repeated")))
    return both.select("vtype", "local_id", problem.alias("problem")).where(F.col("problem").isNotNull())


def name_variant_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Orgs and venues whose names differ only in case or spacing from another id's.

    One row per type and name form held by two or more ids: ``ids``, ``first_id``
    (the smallest) and ``names``, the distinct exact spellings.
    """
    t = load_tables(spark, folder)
    parts = []
    for vtype, df, col in (("org", t.orgs, "oname"), ("venue", t.venues, "vname")):
        named = df.select("local_id", F.col(col).alias("name")).where(F.col("name").isNotNull())
        named = named.withColumn("form", name_form(F.col("name"))).where(F.col("form") != "")
        groups = named.groupBy("form").agg(
            F.countDistinct("local_id").alias("ids"), F.min("local_id").alias("first_id"),
            F.countDistinct("name").alias("names"))
        parts.append(groups.where(F.col("ids") >= 2).select(F.lit(vtype).alias("vtype"), "form", "ids",
                                                            "first_id", "names"))
    return parts[0].unionByName(parts[1])


def heaviest_endpoints(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent ids of every relation end column, with their share."""
    tables = load_tables(spark, folder)
    ends = _relation_ends(tables)
    counts = ends.groupBy("rel", "end_column", "local_id").agg(F.count(F.lit(1)).alias("rows"))
    # Every row has one value per end column, so a column's counts sum to the
    # table's row count; no second scan of the tables is needed.
    first_end = F.lit(False)
    for r in RELATIONS:
        first_end = first_end | ((F.col("rel") == r.table) & (F.col("end_column") == r.src_col))
    totals = counts.where(first_end).groupBy("rel").agg(F.sum("rows").alias("table_rows"))
    top = top_k(counts, ["rel", "end_column"], [F.col("rows").desc(), F.col("local_id").asc()], k, "place")
    return (top.join(F.broadcast(totals), "rel")
            .select("rel", "end_column", "place", "local_id", "rows",
                    (F.col("rows") / F.col("table_rows")).alias("share")))
