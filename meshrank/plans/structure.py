"""Jobs that describe the network's structure: vertex sets, edge sets, ids, degrees.

The vertex set of a network is every distinct (type, local id) among the four
vertex tables and all relation ends; a relation end takes its type from the
relation. All of these are aggregations and unions that Spark partitions by
vertex key; none of them gathers a type or a table in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshrank.functions.ids import code_of_global_id, type_name
from meshrank.operators import graph
from meshrank.operators.rounds import apply_messages, message, sum_messages, type_totals
from meshrank.schema import TYPE_CODE
from meshrank.sources.tables import NetworkTables, load_tables

GLOBAL_ID_BLOCK = 1_000_000_000_000


def network_vertices(tables: NetworkTables, checked: bool = False) -> DataFrame:
    """``vtype, local_id, listed, rows, in_edges, out_edges`` per vertex of the network."""
    stats = graph.vertex_stats(tables, checked=checked)
    return graph.with_type_name(stats.withColumn("listed", F.col("rows") > 0)).select(
        "vtype", "local_id", "listed", "rows", "in_edges", "out_edges")


def union_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Bag union of the four vertex tables with each row's name column as label."""
    return graph.vertex_rows(load_tables(spark, folder))


def union_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The nine directed edge sets: five relations forward, four reversed."""
    return graph.directed_edges(load_tables(spark, folder))


def reverse_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The reversed direction of every co-author, publication, affiliation and
    authorship row; citations flow one way only."""
    return graph.reversed_edges(load_tables(spark, folder))


def build_graph_of(tables: NetworkTables) -> DataFrame:
    """``vtype, local_id, listed, label, rows``: the complete, unique vertex set."""
    stats = graph.vertex_stats(tables, checked=False).select("vt", "local_id", "rows")
    labels = graph.vertex_labels(tables)
    out = stats.join(labels, ["vt", "local_id"], "left").select(
        "vt", "local_id", (F.col("rows") > 0).alias("listed"), "label", "rows")
    return graph.with_type_name(out)


def build_graph(spark: SparkSession, folder: str) -> DataFrame:
    return build_graph_of(load_tables(spark, folder))


def init_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every vertex of the network with the cold-start score 1.0."""
    v = network_vertices(load_tables(spark, folder))
    return v.select("vtype", "local_id", F.lit(1.0).alias("score"))


def assign_global_ids_of(tables: NetworkTables, block: int = GLOBAL_ID_BLOCK) -> DataFrame:
    """``vtype, local_id, id`` with ``id = local_id + k * block`` (k = 1..4 by type).

    Fails if a local id is negative or not below ``block``, since two types'
    ids would then meet.
    """
    stats = graph.vertex_stats(tables, checked=False).select("vt", "local_id")
    return graph.with_type_name(graph.with_global_ids(stats, block)).select("vtype", "local_id", "id")


def assign_global_ids(spark: SparkSession, folder: str, block: int = GLOBAL_ID_BLOCK) -> DataFrame:
    return assign_global_ids_of(load_tables(spark, folder), block)


def filter_by_type(ids: DataFrame, vtype: str = "org", block: int = GLOBAL_ID_BLOCK) -> DataFrame:
    """Global ids of one type, recovered from the id's block: ``id, local_id``.

    Ids outside ``[block, 5 * block)`` belong to no type and are never returned.
    """
    k = TYPE_CODE[vtype]
    lo, hi = k * block, (k + 1) * block
    return ids.where((F.col("id") >= lo) & (F.col("id") < hi)).select(
        "id", (F.col("id") - F.lit(lo)).alias("local_id"))


def vertex_type_of(ids: DataFrame, block: int = GLOBAL_ID_BLOCK) -> DataFrame:
    """``id, vtype, local_id`` for global ids; null type outside the blocks."""
    vt = code_of_global_id("id", block)
    return ids.select("id", type_name(vt).alias("vtype"),
                      (F.col("id") - vt.cast("long") * F.lit(block)).alias("local_id"))


def vertex_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """In- and out-degree of every vertex in the directed ranking network."""
    return network_vertices(load_tables(spark, folder)).select("vtype", "local_id", "in_edges", "out_edges")


def type_summary_of(tables: NetworkTables) -> DataFrame:
    v = graph.vertex_stats(tables, checked=False)
    out = v.groupBy("vt").agg(
        F.count(F.lit(1)).alias("vertices"),
        F.count(F.when(F.col("rows") > 0, 1)).alias("listed"),
        F.count(F.when(F.col("rows") == 0, 1)).alias("unlisted"),
        F.sum("in_edges").cast("long").alias("in_edges"),
        F.count(F.when(F.col("in_edges") == 0, 1)).alias("isolated"))
    return graph.with_type_name(out)


def type_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per vertex type: vertices, listed, unlisted, edges received, vertices with none."""
    return type_summary_of(load_tables(spark, folder))


def vertices_without_in_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Vertices that receive no message in a round and so keep their score."""
    v = network_vertices(load_tables(spark, folder))
    return v.where(F.col("in_edges") == 0).select("vtype", "local_id", "listed")


def first_round_raw(tables: NetworkTables) -> DataFrame:
    """Unscaled scores of a cold-start round: ``vt, local_id, raw``."""
    edges = graph.ranking_edges(tables)
    msgs = edges.select("dst_vt", "dst", message(F.lit(1.0), F.col("weight"), F.col("divide")).alias("msg"))
    start = graph.vertex_stats(tables).select("vt", "local_id", F.lit(1.0).alias("score"))
    return apply_messages(start, sum_messages(msgs))


def type_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per type, the sum of the unscaled cold-start round and the vertex count."""
    raw = first_round_raw(load_tables(spark, folder))
    return graph.with_type_name(type_totals(raw)).select("vtype", "total", "vertices")


def reference_id_range_violations(spark: SparkSession, folder: str, block: int = 10_000_000) -> DataFrame:
    """Vertices the classic id-range scheme mis-ranks.

    ``boundary_zero``: a paper, org or venue with local id 0 (left out of its
    type's rescaling); ``out_of_block``: local id of ``block`` or more;
    ``negative``: local id below 0.
    """
    v = graph.vertex_stats(load_tables(spark, folder), checked=False).select("vt", "local_id")
    lid = F.col("local_id")
    problems = F.array_compact(F.array(
        F.when((lid == 0) & (F.col("vt") != TYPE_CODE["author"]), F.lit("boundary_zero")),
        F.when(lid >= block, F.lit("out_of_block")),
        F.when(lid < 0, F.lit("negative"))))
    out = v.select("vt", "local_id", F.explode(problems).alias("problem"))
    return graph.with_type_name(out)


def hot_sources(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Vertices sending at least ``share`` of all directed edges of a round.

    These are the sources whose edges a network load spreads over several salt
    values on a large cluster; the report shows them before a run. ``share`` is
    the vertex's out-degree divided by the number of directed edges.
    """
    v = graph.vertex_stats(load_tables(spark, folder), checked=False)
    # The total is a single row, attached to every vertex by a broadcast.
    total = v.agg(F.sum("out_edges").alias("_edges"))
    out = (v.crossJoin(F.broadcast(total))
           .where(F.col("out_edges") >= F.lit(share) * F.col("_edges"))
           .select("vt", "local_id", "out_edges", (F.col("out_edges") / F.col("_edges")).alias("share")))
    return graph.with_type_name(out)
