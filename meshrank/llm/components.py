"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshrank.llm.common import WorkTables


def connected(work: WorkTables, edges: DataFrame) -> DataFrame:
    """`node` and `root`, the smallest node of its component, for all ends of `edges`
    (`a`, `b`). Every round hands the smallest label on to the neighbours and then
    replaces each label by its own label, which shortens long chains by half."""
    both = work.save(edges.select("a", "b").union(edges.select("b", "a")).where("a != b").distinct())
    labels = work.save(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("root")))
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("root").alias("near")))
        lower = labels.join(near, labels.node == near.a).select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        lower = work.save(lower)
        jump = lower.select(F.col("node").alias("root"), F.col("root").alias("next"))
        new = work.save(lower.join(jump, "root").select("node", "old", F.col("next").alias("root")))
        work.drop(labels, lower)
        labels = new.select("node", "root")
        labels.work_path = new.work_path
        if new.where("old != root").isEmpty():
            work.drop(both)
            return labels
