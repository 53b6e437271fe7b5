"""File system helpers through Hadoop's FileSystem API, so they work on any store
Spark can write to (local, HDFS, object stores)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty if it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def is_complete(spark: SparkSession, path: str) -> bool:
    """True if ``path`` holds a committed Spark write (its ``_SUCCESS`` marker)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def claim(spark: SparkSession, path: str) -> None:
    """Creates an empty file; fails if it exists, also when two runs try at once."""
    fs, p = _fs(spark, path)
    if not fs.createNewFile(p):
        raise FileExistsError(f"{path} already exists")


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Publish ``src`` under the name ``dst``; fails if ``dst`` exists."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if fs.exists(d):
        raise FileExistsError(f"{dst} already exists")
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"could not publish {src} as {dst}")


def delete(spark: SparkSession, path: str) -> None:
    """Removes a folder that the calling run made itself."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Work tables that cut lineage between rounds go here, so that they survive the
    loss of an executor. Fails if the session names no such folder.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
        if not conf:
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        sc.setCheckpointDir(conf)
        d = sc.getCheckpointDir()
    return d.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/meshrank/{purpose}-{uuid.uuid4().hex[:12]}"
