"""Mixes sources to target weights by thresholds on a hash of each document.

Every source gets a budget of words. As many whole copies of the source as fit are
taken, and the rest of the budget comes from the documents whose hash lies below a
threshold. Histograms of words by source and hash bucket show in which bucket the
budget ends; only that bucket is split further, until a single hash is left. No
document is sorted, and a rerun takes the same documents.

Null and empty texts have size 0 and are never counted. A null source is a source of
its own. Rows with the same id and text share a hash and are taken together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meshrank.llm.common import WorkTables, numbered

#: Bits of the hash, and how many of them a histogram resolves.
DRAW_BITS, LEVEL_BITS = 60, 12


def word_count(text: str = "text"):
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(work: WorkTables, sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Targets of all sources (`source`, `source_size`): they share the sum of the
    sizes by weight, the weights being dealt in turn to the sources in code-point
    order, null last. No target exceeds `most` times its source; what is above goes to
    the other sources by weight."""
    n = len(weights)
    sources = numbered(work, sizes, [F.col("source").asc_nulls_last()], "place")
    sources = work.save(sources.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("place") % n + 1).cast("int"))))
    cap = F.col("source_size") * float(most)
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    rate = capped = None
    while True:
        full = F.lit(False) if rate is None else cap <= F.col("weight") * rate
        now, taken, open_weight = sources.agg(
            F.count(F.when(full, 1)), F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))).first()
        if now == capped or not open_weight:
            break
        capped, rate = now, (total - taken) / open_weight
    return sources.select("source", "source_size", F.least(cap, F.col("weight") * (rate or 0.0)).alias("target"))


def _thresholds(work: WorkTables, sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole copies of every document, and below which hash one more is taken."""
    size, target = F.col("source_size"), F.col("target")
    copies = F.when(size > 0, F.floor(target / size)).otherwise(0).cast("long")
    state = work.save(targets.select("*", copies.alias("copies"), (target - copies * size).alias("left"),
                                     F.lit(0).cast("long").alias("low")))
    closed = None
    for shift in range(DRAW_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        above = shift + LEVEL_BITS
        bounds = state.select(F.col("source").alias("_source"), "low", "left")
        inside = sized.join(bounds, F.col("source").eqNullSafe(F.col("_source"))
                            & (F.shiftright("draw", above) == F.shiftright("low", above)) & (F.col("left") > 0))
        buckets = (inside.groupBy("source", "left", F.shiftright("draw", shift).alias("bucket"))
                   .agg(F.sum("size").alias("words"), F.min("draw").alias("first"), F.max("draw").alias("last")))
        # At most 2**LEVEL_BITS rows of a source meet in a window.
        upto = F.expr("sum(words) over (partition by source order by bucket)")
        ends = (buckets.select("*", upto.alias("upto")).where("upto > left")
                .groupBy("source").agg(F.min_by(F.struct("bucket", "words", "upto", "first", "last"), "bucket").alias("b")))
        rest = F.col("left") - F.col("b.upto") + F.col("b.words")
        found = state.join(ends.withColumnRenamed("source", "_source"),
                           F.col("source").eqNullSafe(F.col("_source")), "left")
        single = F.col("b.first") == F.col("b.last")
        # A source whose bucket holds one hash is settled: that document comes too if
        # the sum is nearer to the target with it.
        settled = F.col("b.first") + F.when(rest * 2 >= F.col("b.words"), 1).otherwise(0)
        state = work.save(found.select(
            "source", "source_size", "target", "copies",
            F.when(F.col("b").isNull() | single, 0.0).otherwise(rest).alias("left"),
            F.when(F.col("b").isNull(), F.col("low")).when(single, settled)
            .otherwise(F.shiftleft("b.bucket", shift)).alias("low")))
        if state.where("left > 0").isEmpty():
            break
    return state


def _limits(work: WorkTables, docs: DataFrame, weights: tuple[float, ...], most: float) -> tuple[DataFrame, DataFrame]:
    """The short columns of all documents, and per source how much of it the mix takes."""
    sized = work.save(docs.select("doc_id", "source", word_count().alias("size"), draw().alias("draw")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    limits = _thresholds(work, sized, source_targets(work, sizes, weights, most))
    return sized, limits.select(F.col("source").alias("_source"), "source_size", "target", F.col("copies").alias("whole"), "low")


def _copies() -> Column:
    return F.when(F.col("size") > 0, F.col("whole") + F.when(F.col("draw") < F.col("low"), 1).otherwise(0)).otherwise(0).cast("long")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3) -> DataFrame:
    """One row per document: `doc_id`, `draw` (its hash), `source`, `size`,
    `source_size`, `target` (of its source) and `copies`, how often the mix takes it."""
    sized, limits = _limits(WorkTables(docs.sparkSession, "mixing"), docs, weights, most)
    return (sized.join(limits, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("copies", _copies()).drop("_source", "whole", "low"))


def draw():
    """The hash of a document that decides whether the mix takes it."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - DRAW_BITS)


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3) -> DataFrame:
    """The documents of the mix with all their columns, each as often as it is taken.

    How often follows from a document's source and hash, so texts only meet the limits of
    their source."""
    _, limits = _limits(WorkTables(docs.sparkSession, "mixing"), docs, weights, most)
    rows = docs.select(F.struct("*").alias("doc"), "source", word_count().alias("size"), draw().alias("draw")).where("size > 0")
    taken = rows.join(limits, F.col("source").eqNullSafe(F.col("_source"))).select("doc", _copies().alias("copies")).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
