"""Quantile and heavy-hitter summaries for sizing and reporting.

Quantiles use Spark's mergeable quantile sketch (``percentile_approx``), which
aggregates partially on every task; the result is bounded by the requested
quantiles, whatever the number of vertices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshrank.operators import graph
from meshrank.plans.rank_jobs import FLAGSHIP_ROUNDS, flagship_run
from meshrank.sources.tables import load_tables

SCORE_QUANTILES = (0.5, 0.9, 0.99, 0.999)
DEGREE_QUANTILES = (0.5, 0.9, 0.99)
# Relative rank error 1 / ACCURACY; well inside one percent.
ACCURACY = 10_000


def _quantiles(df: DataFrame, group: str, value: str, qs: tuple[float, ...]) -> DataFrame:
    """``group, q, value`` rows from one sketch per group."""
    sketch = df.groupBy(group).agg(F.percentile_approx(value, list(qs), ACCURACY).alias("_v"))
    return sketch.select(group, F.posexplode("_v").alias("_i", value)).select(
        group, F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"), value)


def approx_score_quantiles(spark: SparkSession, folder: str, rounds: int = FLAGSHIP_ROUNDS, run=None) -> DataFrame:
    """Approximate 0.5, 0.9, 0.99 and 0.999 score quantiles per vertex type."""
    _, result = run or flagship_run(spark, load_tables(spark, folder), rounds)
    scores = graph.with_type_name(result.scores(spark))
    return _quantiles(scores, "vtype", "score", SCORE_QUANTILES)


def approx_degree_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate in-degree quantiles per type, with the exact maximum as q = 1.0."""
    v = graph.with_type_name(graph.vertex_stats(load_tables(spark, folder), checked=False)).select(
        "vtype", F.col("in_edges").alias("in_degree"))
    approx = _quantiles(v, "vtype", "in_degree", DEGREE_QUANTILES)
    top = v.groupBy("vtype").agg(F.max("in_degree").alias("in_degree")).select(
        "vtype", F.lit(1.0).alias("q"), "in_degree")
    return approx.unionByName(top).select("vtype", "q", F.col("in_degree").cast("long"))


def approx_distinct_coauthors(spark: SparkSession, folder: str) -> DataFrame:
    """Per author, the number of different co-authors, as a double.

    The count is exact: distinct (author, co-author) pairs are formed with a
    partial aggregation, then counted per author. That costs the same shuffle as
    a per-author sketch but no sketch memory per author, so the error is zero.
    """
    c = load_tables(spark, folder).coauthorships.where(F.col("author_a") != F.col("author_b"))
    both = c.select(F.inline(F.array(F.struct(F.col("author_a").alias("author"), F.col("author_b").alias("other")),
                                     F.struct(F.col("author_b").alias("author"), F.col("author_a").alias("other")))))
    pairs = both.distinct()
    return pairs.groupBy("author").agg(F.count(F.lit(1)).cast("double").alias("coauthors_est"))


def approx_top_cited_papers(spark: SparkSession, folder: str, share: float = 0.001) -> DataFrame:
    """Papers cited by at least ``share`` of all citation rows, with their counts.

    One pass over the rows: the per-paper counts are aggregated once, and the row
    total is the sum of those counts (a one-row table) rather than a second scan.
    """
    c = load_tables(spark, folder).citations
    counts = c.groupBy(F.col("cited_paper").alias("local_id")).agg(F.count(F.lit(1)).alias("citations_est"))
    total = counts.agg(F.sum("citations_est").alias("_n"))
    # The total is a single row, attached to every count by a broadcast.
    return (counts.crossJoin(F.broadcast(total))
            .where(F.col("citations_est") >= F.lit(share) * F.col("_n"))
            .select("local_id", "citations_est"))
