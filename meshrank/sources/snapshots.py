"""Score snapshots: the state that one ranking round hands to the next.

Two layouts are supported:

* ``parquet``: records ``vtype, local_id, score`` (the default; exact and typed);
* ``text``: one ``(id,score)`` line per vertex with the global ids of the classic
  layout (``local_id + k * block``, by default 10,000,000). It needs every local id in
  ``[0, block)``. Spark writes a double as its shortest round-tripping
  decimal or exponent form (``1.234E-5``), so scores read back bit for bit.

A snapshot is published atomically: it is written into a hidden staging folder
and renamed into place after the write committed, so a folder under its final name
is always complete and a stopped write leaves nothing that readers would pick up.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshrank.functions.ids import code_of_global_id, global_id, outside_block, type_code, type_name
from meshrank.schema import ID_BLOCK, VERTEX_TYPES
from meshrank.sources import fs
from meshrank.sources.buckets import open_bucketed, write_bucketed

SNAPSHOT_COLUMNS = ("vtype", "local_id", "score")
_LINE = r"^\((-?[0-9]+),([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\)$"


def fits_text_layout(scores: DataFrame, block: int = ID_BLOCK) -> bool:
    """True if every local id fits the classic id blocks (one small aggregate)."""
    row = scores.agg(F.max(outside_block("local_id", block).cast("int")).alias("bad")).first()
    return not row["bad"]


def _text_lines(scores: DataFrame, block: int) -> DataFrame:
    vt = type_code("vtype")
    bad = outside_block("local_id", block) | vt.isNull()
    gid = F.when(bad, F.raise_error(F.concat(F.lit("vertex does not fit the text layout: "),
                                             F.col("vtype"), F.lit(" "), F.col("local_id").cast("string"))))\
        .otherwise(global_id(vt, "local_id", block))
    return scores.select(F.concat(F.lit("("), gid.cast("string"), F.lit(","),
                                  F.col("score").cast("string"), F.lit(")")).alias("value"))


def write_scores(scores: DataFrame, path: str, layout: str = "parquet", block: int = ID_BLOCK) -> str:
    """Write ``vtype, local_id, score`` rows to a new folder; refuses an existing one.

    ``layout`` is ``parquet``, ``text`` or ``auto`` (text when every local id fits
    the classic blocks, else parquet). Returns the layout used.
    """
    scores = scores.select(*SNAPSHOT_COLUMNS)
    if layout == "auto":
        layout = "text" if fits_text_layout(scores, block) else "parquet"
    if layout == "text":
        _text_lines(scores, block).write.mode("errorifexists").text(path)
    elif layout == "parquet":
        scores.write.mode("errorifexists").parquet(path)
    else:
        raise ValueError(f"unknown snapshot layout {layout!r}")
    return layout


def publish_scores(spark: SparkSession, scores: DataFrame, path: str, layout: str = "parquet",
                   block: int = ID_BLOCK) -> str:
    """Write a snapshot under a staging name, then rename it to ``path`` once committed."""
    if fs.exists(spark, path):
        raise FileExistsError(f"snapshot folder {path} already exists")
    parent, name = path.rstrip("/").rsplit("/", 1)
    staging = f"{parent}/_staging/{name}-{uuid.uuid4().hex[:12]}"
    used = write_scores(scores, staging, layout, block)
    fs.rename(spark, staging, path)
    return used


SCORE_DDL = "vt INT, vtype STRING, local_id BIGINT"
SCORE_KEYS = ["vt", "local_id"]


def publish_bucketed_scores(spark: SparkSession, scores: DataFrame, path: str, buckets: int,
                            types: tuple[str, ...] = VERTEX_TYPES, columns: tuple[str, ...] = ("score",)) -> DataFrame:
    """Publish round scores (``vt, local_id`` and the score ``columns``) as a Parquet snapshot bucketed
    by vertex, and return it opened with its bucketing known.

    The files hold ``vtype`` too; readers of plain Parquet see an
    ordinary snapshot, while the next round reads each bucket in place.
    """
    if fs.exists(spark, path):
        raise FileExistsError(f"snapshot folder {path} already exists")
    parent, name = path.rstrip("/").rsplit("/", 1)
    staging = f"{parent}/_staging/{name}-{uuid.uuid4().hex[:12]}"
    rows = scores.select("vt", type_name("vt", types).alias("vtype"), "local_id", *columns)
    write_bucketed(rows, staging, SCORE_KEYS, buckets)
    fs.rename(spark, staging, path)
    ddl = ", ".join([SCORE_DDL] + [f"{c} DOUBLE" for c in columns])
    return open_bucketed(spark, path, ddl, SCORE_KEYS, buckets)


def scan_scores(spark: SparkSession, path: str, block: int = ID_BLOCK) -> DataFrame:
    """Read a text snapshot of ``(id,score)`` lines into ``vtype, local_id, score``.

    The type comes from the id's block. A line of any other form, or an id outside
    the four blocks, fails the job.
    """
    lines = spark.read.text(path)
    ok = F.col("value").rlike(_LINE)
    gid = F.regexp_extract("value", _LINE, 1)
    num = F.regexp_extract("value", _LINE, 2)
    parsed = lines.select(
        F.when(ok, gid).otherwise(F.raise_error(F.concat(F.lit("not a score line: "), F.col("value"))))
        .cast("long").alias("id"),
        num.cast("double").alias("score"))
    vt = code_of_global_id("id", block)
    checked_vt = F.when(vt.isNull(), F.raise_error(F.concat(F.lit("id outside the vertex blocks: "),
                                                            F.col("id").cast("string")))).otherwise(vt)
    return parsed.select(type_name(checked_vt).alias("vtype"),
                         (F.col("id") - vt.cast("long") * F.lit(block)).alias("local_id"),
                         "score")


def snapshot_layout(spark: SparkSession, path: str) -> str:
    names = fs.list_names(spark, path)
    return "parquet" if any(n.endswith(".parquet") for n in names) else "text"


def read_scores(spark: SparkSession, path: str, block: int = ID_BLOCK) -> DataFrame:
    """Read a snapshot in either layout as ``vtype, local_id, score``."""
    if snapshot_layout(spark, path) == "parquet":
        return spark.read.parquet(path).select(*SNAPSHOT_COLUMNS)
    return scan_scores(spark, path, block)
