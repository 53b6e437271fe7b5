"""Publishes a cleaned edition of a network: one id per org and venue, one row per relation."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshrank.functions.skew import join_by_key
from meshrank.functions.text import name_form
from meshrank.operators.components import connected_components
from meshrank.operators.graph import row_problem
from meshrank.schema import RELATIONS, VERTEX_TABLES, Relation
from meshrank.sources import fs
from meshrank.sources.tables import NetworkTables, load_tables
from meshrank.sources.work import WorkTables

#: Vertex types whose ids are merged where names agree.
MERGED_TYPES = ("org", "venue")


def same_names(work: WorkTables, listed: DataFrame, label: str) -> DataFrame:
    """``local_id, kept_id`` for every id that shares a name with a smaller one, directly or
    through further ids. Case and spacing of names do not matter."""
    named = listed.select("local_id", name_form(F.col(label)).alias("form")).where("local_id is not null and form != ''").distinct()
    first = named.groupBy("form").agg(F.min("local_id").alias("first"))
    links = join_by_key(named, first, ["form"]).select(F.col("local_id").alias("a"), F.col("first").alias("b"))
    return connected_components(work, links).select(F.col("node").alias("local_id"), F.col("root").alias("kept_id"))


def _kept(rows: DataFrame, column: str, merged: DataFrame | None) -> DataFrame:
    """``rows`` with the ids in ``column`` replaced by those they were merged into."""
    if merged is None:
        return rows
    found = rows.join(merged.select(F.col("local_id").alias(column), "kept_id"), column, "left")
    return found.withColumn(column, F.coalesce("kept_id", column)).select(*rows.columns)


def _judged(tables: NetworkTables, rel: Relation) -> DataFrame:
    """``row_id, src, dst, weight`` of a relation's rows and the ``problem`` that keeps a row out."""
    problem = row_problem(rel)
    if rel.src_type == rel.dst_type:
        problem = F.coalesce(problem, F.when(F.col(rel.src_col) == F.col(rel.dst_col), F.lit("self_pair")))
    weight = F.col(rel.weight_col) if rel.weight_col else F.lit(1.0)
    return tables.table(rel.table).select("row_id", F.col(rel.src_col).alias("src"), F.col(rel.dst_col).alias("dst"),
                                          weight.alias("weight"), problem.alias("problem"))


def _one_each(rows: DataFrame, rel: Relation) -> DataFrame:
    """One row per pair of ends, named by the least of its delivered lines. Co-author pairs
    count in either order and keep their largest weight, authorships their first position."""
    if rel.name == "coauthor":
        rows = rows.select("row_id", F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"), "weight")
    weight = F.min("weight") if rel.rule == "divide" else F.max("weight")
    return rows.groupBy("src", "dst").agg(F.min("row_id").alias("row_id"), weight.alias("weight"), F.countDistinct("row_id").alias("lines"))


def publish_edition(spark: SparkSession, tables: NetworkTables, output: str) -> DataFrame:
    """Writes the cleaned edition to the new folder ``output`` and returns its relations.

    The folder holds the nine tables, ready for a ranking run; ``merged_ids``, the id kept for
    every org and venue that was merged; and ``left_out``, the relation rows that are not in
    the edition, with the reason. It appears under its name only once it is complete."""
    if fs.exists(spark, output):
        raise FileExistsError(f"{output} already exists")
    work, unfinished = WorkTables(spark, "edition"), f"{output.rstrip('/')}-{uuid.uuid4().hex[:12]}"
    write = lambda df, name: df.write.parquet(f"{unfinished}/{name}.parquet")
    merged = {v.vtype: work.save(same_names(work, tables.table(v.table), v.label)) for v in VERTEX_TABLES if v.vtype in MERGED_TYPES}
    write(reduce(DataFrame.unionByName, [m.select(F.lit(t).alias("vtype"), "local_id", "kept_id") for t, m in merged.items()]), "merged_ids")
    for v in VERTEX_TABLES:
        rows = tables.table(v.table)
        write(_kept(rows, "local_id", merged[v.vtype]).distinct() if v.vtype in merged else rows, v.table)
    left_out = []
    for rel in RELATIONS:
        judged = _judged(tables, rel)
        left_out.append(judged.where("problem is not null").select(F.lit(rel.table).alias("rel"), "*"))
        clean = _one_each(_kept(judged.where("problem is null").drop("problem"), "dst", merged.get(rel.dst_type)), rel)
        weight = [F.col("weight").alias(rel.weight_col)] if rel.weight_col else []
        write(clean.select("row_id", F.col("src").alias(rel.src_col), F.col("dst").alias(rel.dst_col), *weight, "lines"), rel.table)
    write(reduce(DataFrame.unionByName, left_out), "left_out")
    fs.rename(spark, unfinished, output)
    return edition_relations(spark, output)


def edition_relations(spark: SparkSession, edition: str) -> DataFrame:
    """``rel, src, dst, weight, lines`` of a published edition; ``lines`` counts the delivered
    lines behind a row."""
    return reduce(DataFrame.unionByName, [
        spark.read.parquet(f"{edition.rstrip('/')}/{r.table}.parquet")
        .select(F.lit(r.name).alias("rel"), F.col(r.src_col).alias("src"), F.col(r.dst_col).alias("dst"),
                (F.col(r.weight_col) if r.weight_col else F.lit(1.0)).alias("weight"), "lines") for r in RELATIONS])


def publish_clean_network(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Publishes the cleaned edition of the tables in ``folder``."""
    return publish_edition(spark, load_tables(spark, folder), output or fs.fresh_dir(spark, "edition"))
