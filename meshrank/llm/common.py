"""Work tables and numbering shared by the corpus operators."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meshrank.sources import work


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


class WorkTables(work.WorkTables):
    """Work tables whose Python stages take small batches, as one text can be very long."""

    _BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"
    _ROWS = 1000

    def save(self, df: DataFrame) -> DataFrame:
        before = self.spark.conf.get(self._BATCH)
        self.spark.conf.set(self._BATCH, str(min(int(before), self._ROWS) if int(before) > 0 else self._ROWS))
        try:
            return super().save(df)
        finally:
            self.spark.conf.set(self._BATCH, before)


def numbered(tables: WorkTables, df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """`df` with its rows numbered from 0 in the given order, without bringing them
    into one task: ranges are sorted side by side, then shifted by the sizes of the
    ranges before them (one number per partition)."""
    sorted_ = tables.save(df.repartitionByRange(*order).sortWithinPartitions(*order)
                        .select("*", F.spark_partition_id().alias("_part"),
                                F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("_row")))
    sizes = sorted_.groupBy("_part").count().orderBy("_part").collect()
    before = itertools.accumulate((r["count"] for r in sizes), initial=0)
    shifts = tables.spark.createDataFrame([(r["_part"], b) for r, b in zip(sizes, before)], "_part int, _before long")
    return (sorted_.join(F.broadcast(shifts), "_part")
            .withColumn(name, F.col("_row") + F.col("_before")).drop("_part", "_row", "_before"))
