"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshrank.functions.skew import join_by_key
from meshrank.sources.work import WorkTables


def _linked(nodes: DataFrame) -> DataFrame:
    return nodes.where("a != b").distinct()


def _large_star(work: WorkTables, links: DataFrame) -> DataFrame:
    """Links every node's greater neighbours to the least node around it."""
    both = work.save(links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    least = work.save(both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")))
    new = work.save(_linked(join_by_key(both.where("b > a"), least, ["a"]).select(F.col("b").alias("a"), F.col("least").alias("b"))))
    work.drop(both, least)
    return new


def _small_star(work: WorkTables, links: DataFrame) -> DataFrame:
    """Links every node and its smaller neighbours to the least of them."""
    down = work.save(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    least = work.save(down.groupBy("a").agg(F.min("b").alias("least")))
    new = join_by_key(down, least, ["a"]).select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
    new = work.save(_linked(new))
    work.drop(down, least)
    return new


def connected_components(work: WorkTables, links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for every node of ``links``
    (``a, b``) that is linked with another and is not itself the root.

    Two steps alternate until nothing changes: each pulls nodes towards the least node
    they can see, so a chain of any length folds up in a number of rounds that grows with
    its logarithm only.
    """
    links, before = work.save(_linked(links.select("a", "b"))), None
    while True:
        large = _large_star(work, links)
        small = _small_star(work, large)
        work.drop(links, large)
        links = small
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
