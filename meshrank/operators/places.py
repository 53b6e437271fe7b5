"""Places within a group (1 + the number of strictly higher values), computed
without putting a whole group into one task.

A window partitioned by vertex type alone would send every paper to a single
task. Here the distinct values of each group are range-partitioned in descending
order; each range partition counts its own higher values with a window that sees
only that partition, and adds the totals of the partitions before it. Those
totals form a table of at most (partitions + groups) rows. Equal values share
a place, as ties are collapsed to one row before any window runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meshrank.functions.ties import tie_magnitude, tie_sign
from meshrank.sources import fs


def with_places(spark: SparkSession, df: DataFrame, group_cols: list[str], value: str,
                place: str = "place", partitions: int | None = None) -> DataFrame:
    """``df`` with ``place`` = 1 + the number of rows of its group with a higher ``value``.

    Values within about 1e-12 relative of each other count as equal (see
    :mod:`meshrank.functions.ties`), so rounding noise does not split ties.
    """
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumns({"_sign": tie_sign(F.col(value)), "_mag": tie_magnitude(F.col(value))})
    distinct = keyed.groupBy(*group_cols, "_sign", "_mag").agg(F.count(F.lit(1)).alias("_n"))
    # Materialize the range partitioning so that partition ids stay fixed below.
    folder = fs.fresh_dir(spark, "places")
    (distinct.repartitionByRange(partitions, *[F.col(c) for c in group_cols], F.col("_sign").desc(),
                                 F.col("_mag").desc())
     .withColumn("_pid", F.spark_partition_id())
     .write.parquet(folder))
    ranged = spark.read.parquet(folder)
    totals = ranged.groupBy("_pid", *group_cols).agg(F.sum("_n").alias("_part_n"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_part_n").over(before), F.lit(0))).drop("_part_n")
    higher = (Window.partitionBy("_pid", *group_cols).orderBy(F.col("_sign").desc(), F.col("_mag").desc())
              .rowsBetween(Window.unboundedPreceding, -1))
    local = ranged.withColumn("_local", F.coalesce(F.sum("_n").over(higher), F.lit(0)))
    placed = (local.join(F.broadcast(offsets), ["_pid", *group_cols])
              .select(*group_cols, "_sign", "_mag",
                      (F.lit(1) + F.col("_offset") + F.col("_local")).cast("long").alias(place)))
    return keyed.join(placed, [*group_cols, "_sign", "_mag"]).drop("_sign", "_mag")
