"""Work tables: intermediate results of one run, kept in the shared folder."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession

from meshrank.sources import fs


class WorkTables:
    """Intermediate tables of one run, written as Parquet to the shared folder.

    A table cuts the plan: what follows reads files that survive the loss of an
    executor, and nothing upstream runs twice. `drop` removes a table of this run
    that no later step reads. What a write shuffled goes with it, as nobody reads it again.
    """

    _CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = fs.fresh_dir(spark, purpose)
        self._n = itertools.count()

    def save(self, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{next(self._n)}"
        before = self.spark.conf.get(self._CLEANUP)
        self.spark.conf.set(self._CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(self._CLEANUP, before)
        saved = self.spark.read.schema(df.schema).parquet(path)
        saved.work_path = path
        return saved

    def drop(self, *tables: DataFrame) -> None:
        for table in tables:
            fs.delete(self.spark, table.work_path)
