"""A kept store of relation lines with every version that later deliveries made of them.

A line is a ``row_id`` of one relation; its content is ``src, dst, weight`` and the number of
``copies`` delivered (copies of a line are identical). A delivery replaces the content of its
lines and may withdraw others; all further lines stay. The store can be read as it stood
after any delivery.

Lines lie in buckets of neighbouring row ids. A merge writes only the buckets in which a
line changed, each to a new folder, and then publishes a list of the folders that hold
the buckets now. So a small correction of a large store writes little, a stopped merge leaves
no trace, and earlier lists stay readable.
"""

from __future__ import annotations

import re
import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meshrank.schema import RELATIONS
from meshrank.sources import fs
from meshrank.sources.tables import NetworkTables
from meshrank.sources.work import WorkTables

STORE_COLUMNS = ("rel", "row_id", "src", "dst", "weight")
LINE_COLUMNS = (*STORE_COLUMNS, "copies")
HISTORY = "rel string, row_id long, src long, dst long, weight double, copies long, from_delivery int, to_delivery int"
#: Row ids per bucket. It is fixed for the life of a store.
LINES_PER_BUCKET = 1_000_000
_VERSION = re.compile(r"^v=(\d+)$")


def relation_rows(tables: NetworkTables) -> DataFrame:
    """Every relation row as ``rel, row_id, src, dst, weight`` (weight 1.0 where none)."""
    return reduce(DataFrame.unionByName, [
        tables.table(r.table).select(
            F.lit(r.name).alias("rel"), "row_id", F.col(r.src_col).alias("src"), F.col(r.dst_col).alias("dst"),
            (F.col(r.weight_col).cast("double") if r.weight_col else F.lit(1.0)).alias("weight"))
        for r in RELATIONS])


def store_versions(spark: SparkSession, store: str) -> list[int]:
    """The numbers of the deliveries merged so far."""
    lists = f"{store.rstrip('/')}/lists"
    return sorted(int(m.group(1)) for n in fs.list_names(spark, lists)
                  if (m := _VERSION.match(n)) and fs.is_complete(spark, f"{lists}/{n}"))


def bucket_folders(spark: SparkSession, store: str, version: int | None = None) -> dict[str, str]:
    """Where each bucket lies after a delivery (default: the latest)."""
    versions = store_versions(spark, store)
    if not versions:
        return {}
    held = spark.read.parquet(f"{store.rstrip('/')}/lists/v={version or versions[-1]}")
    return {r["bucket"]: r["folder"] for r in held.collect()}  # one row for a million lines


def line_history(spark: SparkSession, store: str, buckets: list[str] | None = None) -> DataFrame:
    """Every version of every line: its content, ``from_delivery``, which began it, and
    ``to_delivery``, the last one after which it held (null if it still holds)."""
    return _versions(spark, store, bucket_folders(spark, store), buckets)


def _versions(spark: SparkSession, store: str, folders: dict[str, str], buckets: list[str] | None = None) -> DataFrame:
    paths = [f"{store.rstrip('/')}/{f}" for b, f in folders.items() if buckets is None or b in buckets]
    # With the limit, Spark knows before it runs that there is nothing to join with.
    return spark.read.schema(HISTORY).parquet(*paths) if paths else spark.createDataFrame([], HISTORY).limit(0)


def store_lines(spark: SparkSession, store: str, delivery: int | None = None) -> DataFrame:
    """The lines as they stood after a delivery (default: the latest), with their ``copies``."""
    versions = line_history(spark, store)
    if delivery is None:
        return versions.where("to_delivery is null").select(*LINE_COLUMNS)
    return versions.where((F.col("from_delivery") <= delivery) & (F.coalesce("to_delivery", F.lit(delivery)) >= delivery)).select(*LINE_COLUMNS)


def read_store(spark: SparkSession, store: str) -> DataFrame | None:
    """The relation rows that the store holds, every copy; None if nothing was merged yet."""
    if not store_versions(spark, store):
        return None
    copies = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return store_lines(spark, store).withColumn("_copy", copies).select(*STORE_COLUMNS)


def merge_delivery(spark: SparkSession, store: str, rows: DataFrame, withdrawn: DataFrame | None = None,
                   delivery: int | None = None) -> int:
    """Merges the relation rows of a delivery and withdraws the lines of ``withdrawn`` (``rel,
    row_id``). Returns the delivery's number.

    With ``delivery``, the number is given: merging the latest one again does nothing, so a job
    that was stopped can simply be repeated."""
    store, last = store.rstrip("/"), (store_versions(spark, store) or [0])[-1]
    number = delivery or last + 1
    if number == last:
        return last
    if number != last + 1:
        raise ValueError(f"delivery {number} cannot follow delivery {last}")
    work = WorkTables(spark, "merge")
    lines = rows.groupBy("rel", "row_id").agg(*[F.min(c).alias(c) for c in ("src", "dst", "weight")], F.count(F.lit(1)).alias("copies"))
    lines = lines.withColumn("gone", F.lit(False))
    if withdrawn is not None:
        lines = lines.unionByName(withdrawn.select("rel", "row_id").distinct().withColumn("gone", F.lit(True)), allowMissingColumns=True)
    lines, touched = _saved(work, _bucketed(lines))
    folders = bucket_folders(spark, store)
    held = _versions(spark, store, folders, touched).where("to_delivery is null").withColumn("held", F.lit(True)).alias("old")
    differs = reduce(lambda a, b: a | b, [~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in ("src", "dst", "weight", "copies")])
    changes, changed = _saved(work, lines.alias("new")
                              .join(held, (F.col("new.rel") == F.col("old.rel")) & (F.col("new.row_id") == F.col("old.row_id")), "left")
                              .where(F.when(F.col("gone"), F.col("held")).otherwise(F.col("held").isNull() | differs)).select("new.*", "held"))
    if changed:
        ended = changes.where("held").select("rel", "row_id", F.lit(True).alias("ended"))
        before = _versions(spark, store, folders, changed).join(ended, ["rel", "row_id"], "left").withColumn(
            "to_delivery", F.coalesce("to_delivery", F.when(F.col("ended"), F.lit(number - 1)))).drop("ended")
        begun = changes.where("not gone").select(*LINE_COLUMNS, F.lit(number).alias("from_delivery"), F.lit(None).cast("int").alias("to_delivery"))
        folder = f"lines/{number}-{uuid.uuid4().hex[:12]}"
        _bucketed(before.unionByName(begun)).repartition("bucket").write.partitionBy("bucket").parquet(f"{store}/{folder}")
        folders |= {b: f"{folder}/bucket={b}" for b in changed}
    listed = spark.createDataFrame(list(folders.items()), "bucket string, folder string")
    staging = f"{store}/_staging/{uuid.uuid4().hex[:12]}"
    listed.coalesce(1).write.parquet(staging)
    fs.rename(spark, staging, f"{store}/lists/v={number}")
    work.drop(lines, changes)
    return number


def _saved(work: WorkTables, lines: DataFrame) -> tuple[DataFrame, list[str]]:
    """The lines as a work table, and their buckets, gathered while the table is written."""
    seen = Observation()
    saved = work.save(lines.observe(seen, F.collect_set("bucket").alias("buckets")))
    return saved, seen.get["buckets"]  # one name for a million lines


def _bucketed(lines: DataFrame) -> DataFrame:
    """``lines`` with the name of their bucket; a line without a row id fails the job."""
    row_id = F.coalesce("row_id", F.raise_error(F.lit("a relation row without row_id")).cast("long"))
    return lines.withColumn("bucket", F.concat_ws("-", "rel", F.floor(row_id / LINES_PER_BUCKET).cast("string")))


def store_summary(spark: SparkSession, store: str) -> DataFrame:
    """One row per relation and row_id: its values and the number of stored copies."""
    return store_lines(spark, store)
