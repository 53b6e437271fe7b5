"""The parts of a ranking round, run on their own over given scores.

These expose each step of a round (messages per edge, sums per destination,
keeping or replacing scores, per-type rescaling, attaching a snapshot) as a job,
for checking a round step by step. Scores are ``vtype, local_id, score`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshrank.functions.ids import type_code
from meshrank.operators import graph, rounds
from meshrank.plans.structure import build_graph_of
from meshrank.schema import RELATION, SCHOLARLY
from meshrank.sources.tables import NetworkTables


def _coded(scores: DataFrame) -> DataFrame:
    return scores.select(type_code("vtype").alias("vt"), "local_id", "score")


def edge_messages_of(tables: NetworkTables, scores: DataFrame) -> DataFrame:
    """Every directed edge with the message its source sends under ``scores``."""
    msgs = rounds.edge_messages(graph.directed_edges(tables), _coded(scores))
    return msgs.select("rel", "is_reverse", "src", "dst", "msg")


def sum_messages_of(tables: NetworkTables, scores: DataFrame) -> DataFrame:
    """Per destination vertex, the sum of the messages it receives under ``scores``."""
    msgs = rounds.edge_messages(graph.directed_edges(tables), _coded(scores))
    return graph.with_type_name(rounds.sum_messages(msgs)).select("vtype", "local_id",
                                                                  "msg_sum")


def apply_citation_messages(tables: NetworkTables, scores: DataFrame) -> DataFrame:
    """On the citation relation alone: each paper's raw value under ``scores``,
    the sum of its citing papers' scores or, if nothing cites it, its own score."""
    papers = graph.vertex_stats(tables, SCHOLARLY.only("cites"), checked=False).select("vt", "local_id")
    start = papers.join(_coded(scores), ["vt", "local_id"], "left")
    msgs = rounds.edge_messages(graph.directed_edges(tables, (RELATION["cites"],)), start)
    return rounds.apply_messages(start, rounds.sum_messages(msgs)).select("local_id", "raw")


def normalize_scores(scores: DataFrame) -> DataFrame:
    """``scores`` divided by their type's sum; fails if a type sums to 0."""
    out = rounds.normalize_by_type(_coded(scores), "score")
    return graph.with_type_name(out).select("vtype", "local_id", "score")


def attach_snapshot(tables: NetworkTables, snapshot: DataFrame) -> DataFrame:
    """The network's vertices with their snapshot score and label.

    Snapshot rows naming no vertex are ignored; a vertex with no snapshot row or
    with several fails the job.
    """
    vertices = build_graph_of(tables).select("vtype", "local_id", "label")
    counted = snapshot.groupBy("vtype", "local_id").agg(F.count(F.lit(1)).alias("_n"),
                                                         F.first("score").alias("score"))
    joined = vertices.join(counted, ["vtype", "local_id"], "left")
    where = F.concat(F.col("vtype"), F.lit(" "), F.col("local_id").cast("string"))
    score = (F.when(F.col("_n").isNull(), F.raise_error(F.concat(F.lit("vertex missing from the snapshot: "), where)))
             .when(F.col("_n") > 1, F.raise_error(F.concat(F.lit("vertex repeated in the snapshot: "), where)))
             .otherwise(F.col("score")))
    return joined.select("vtype", "local_id", "label", score.alias("score"))
