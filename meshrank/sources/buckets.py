"""Bucketed Parquet tables in folders of the shared file system.

A bucketed table records how its rows are hash-partitioned, so a later join or
aggregation on the bucket keys reads each bucket in place instead of shuffling
it. Edges are bucketed by source vertex and scores by vertex, with the same key
types and bucket count, so joining them needs no shuffle on either side.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def _name(prefix: str) -> str:
    return f"meshrank_{prefix}_{uuid.uuid4().hex[:12]}"


@contextmanager
def _settings(spark: SparkSession, **values: int) -> Iterator[None]:
    """``spark.sql`` settings for what is written meanwhile."""
    before = {f"spark.sql.{name}": spark.conf.get(f"spark.sql.{name}") for name in values}
    for name, value in values.items():
        spark.conf.set(f"spark.sql.{name}", str(value))
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def write_bucketed(df: DataFrame, path: str, keys: list[str], buckets: int, shuffle: bool = True) -> None:
    """Write ``df`` to a new folder as ``buckets`` buckets on ``keys``.

    With ``shuffle``, rows are first hash-partitioned on the keys, so every task
    writes one bucket file; leave it off when ``df`` is already partitioned so. Sums that lead
    to ``df`` are shuffled to as many partitions, so they meet bucketed tables in place.
    """
    spark = df.sparkSession
    if shuffle:
        df = df.repartition(buckets, *keys)
    name = _name("w")
    # A task with one file to write needs no sort by bucket.
    with _settings(spark, **{"shuffle.partitions": buckets, "maxConcurrentOutputFileWriters": 1}):
        df.write.mode("errorifexists").option("compression", "zstd").bucketBy(buckets, *keys).option("path", path).saveAsTable(name)
    spark.sql(f"DROP TABLE IF EXISTS {name}")  # the table is external: its files stay


def open_bucketed(spark: SparkSession, path: str, schema_ddl: str, keys: list[str], buckets: int) -> DataFrame:
    """Read a folder written by :func:`write_bucketed` with its bucketing known."""
    name = _name("r")
    location = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({schema_ddl}) USING parquet "
              f"CLUSTERED BY ({', '.join(keys)}) INTO {buckets} BUCKETS LOCATION '{location}'")
    opened = spark.table(name)
    spark.sql(f"DROP TABLE IF EXISTS {name}")  # external too; the opened table keeps its bucketing
    return opened
