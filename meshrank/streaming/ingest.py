"""Structured Streaming jobs: relation rows and score snapshots as they arrive.

Each job reads a folder as a file stream and keeps its progress in a checkpoint
folder, so a stopped job resumes from the first unprocessed file. Results are
published per micro-batch under ``batch=<id>`` by writing to a hidden staging
folder and renaming it into place; a batch that is replayed after a failure
finds its folder already published and is skipped. Readers therefore see every
batch exactly once, and never a half-written one.
"""

from __future__ import annotations

import uuid
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meshrank.operators.graph import directed_edges, with_type_name
from meshrank.plans.rank_jobs import flagship_run
from meshrank.schema import RELATION_BY_TABLE, TABLE_SCHEMAS
from meshrank.sources import fs
from meshrank.sources.snapshots import SNAPSHOT_COLUMNS
from meshrank.sources.tables import NetworkTables, load_tables

EDGE_COLUMNS = ("rel", "is_reverse", "src", "dst", "weight")


def publish_batch(spark: SparkSession, df: DataFrame, folder: str, batch_id: int) -> bool:
    """Write one micro-batch's rows as ``<folder>/batch=<id>`` unless already there."""
    target = f"{folder.rstrip('/')}/batch={batch_id}"
    if fs.exists(spark, target):
        return False
    staging = f"{folder.rstrip('/')}/_staging/batch={batch_id}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(staging)
    fs.rename(spark, staging, target)
    return True


#: Files older than this against the newest one are skipped by Spark's file streams; far
#: beyond any delivery delay, so that late files count.
MAX_FILE_AGE = "36500d"


def read_batches(spark: SparkSession, folder: str) -> DataFrame | None:
    """All published batches of a folder, with their ``batch`` number; None if none."""
    if not any(n.startswith("batch=") for n in fs.list_names(spark, folder)):
        return None
    return spark.read.parquet(folder)


def relation_stream(spark: SparkSession, table: str, source: str) -> DataFrame:
    """A relation table's delivery folder as a stream of rows, in file order."""
    return spark.readStream.schema(TABLE_SCHEMAS[table]).options(maxFilesPerTrigger=64, maxFileAge=MAX_FILE_AGE).parquet(source)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def ingest_relations(spark: SparkSession, sources: dict[str, str], edges: str, checkpoint: str) -> None:
    """Append arriving relation rows to the directed edge table at ``edges``.

    ``sources`` maps relation table names to delivery folders. Every row gives its
    forward edge and, for relations that flow both ways, its reversed edge; copies
    stay. A batch holding a row with a null end or an unusable weight is rejected
    as a whole: it is written under ``<edges>/../rejected`` instead. Runs until the
    files present have been processed.
    """
    parts = []
    for table, source in sources.items():
        rel = RELATION_BY_TABLE[table]
        stream = relation_stream(spark, table, source).withColumn("_bad", unusable(table))
        tables = NetworkTables(**{t: stream if t == table else None for t in TABLE_SCHEMAS})
        parts.append(directed_edges(tables, (rel,), carry=("_bad",)))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    rejected = f"{edges.rstrip('/')}_rejected"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if batch.where(F.col("_bad")).limit(1).count():
                publish_batch(spark, batch.drop("_bad"), rejected, batch_id)
            else:
                publish_batch(spark, batch.select(*EDGE_COLUMNS), edges, batch_id)
        finally:
            batch.unpersist()

    _run(union.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())


def unusable(table: str):
    """Column: true where a relation row could not be ranked."""
    rel = RELATION_BY_TABLE[table]
    bad = F.col(rel.src_col).isNull() | F.col(rel.dst_col).isNull()
    if rel.weight_col:
        w = F.col(rel.weight_col)
        bad = bad | w.isNull() | F.isnan(w) | (F.abs(w) == float("inf"))
        if rel.rule == "divide":
            bad = bad | (w == 0)
    return bad


def read_edge_table(spark: SparkSession, edges: str) -> DataFrame:
    df = read_batches(spark, edges)
    if df is None:
        return spark.createDataFrame([], "rel string, is_reverse boolean, src bigint, dst bigint, weight double")
    return df.select(*EDGE_COLUMNS)


def stream_citation_counts(spark: SparkSession, source: str, updates: str, checkpoint: str) -> None:
    """Keep per-paper citation counts while citation rows arrive.

    A stateful aggregation holds the running count per cited paper across restarts
    (in the checkpoint's state store); each micro-batch publishes the counts that
    changed. Runs until the files present have been processed.
    """
    counts = (relation_stream(spark, "citations", source)
              .groupBy(F.col("cited_paper").alias("local_id"))
              .agg(F.count(F.lit(1)).alias("citing_rows")))
    _run(counts.writeStream.outputMode("update")
         .foreachBatch(lambda df, batch_id: publish_batch(spark, df, updates, batch_id))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def current_citation_counts(spark: SparkSession, updates: str) -> DataFrame:
    """The latest published count of every paper: ``local_id, citing_rows``."""
    df = read_batches(spark, updates)
    if df is None:
        return spark.createDataFrame([], "local_id bigint, citing_rows bigint")
    return df.groupBy("local_id").agg(F.max_by("citing_rows", "batch").alias("citing_rows"))


def stream_round_snapshots(spark: SparkSession, run_dir: str, history: str, checkpoint: str) -> None:
    """Append every snapshot that lands in a run folder to the history table.

    Snapshots appear under ``round=<r>`` only once complete, so each arrives as a
    whole; the file sink's log keeps each file in the history exactly once, across
    restarts. Runs until the files present have been processed.
    """
    schema = "vtype string, local_id bigint, score double"
    snaps = (spark.readStream.schema(schema).options(recursiveFileLookup="true", maxFileAge=MAX_FILE_AGE)
             .option("pathGlobFilter", "*.parquet").parquet(run_dir)
             .select(F.regexp_extract(F.col("_metadata.file_path"), r"/round=(\d+)/", 1).cast("int").alias("round"),
                     *SNAPSHOT_COLUMNS))
    _run(snaps.writeStream.format("parquet").option("path", history)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_history(spark: SparkSession, history: str) -> DataFrame:
    return spark.read.parquet(history).select("round", "vtype", "local_id", "score")


def _arrivals(spark: SparkSession, table: str, source: str) -> DataFrame:
    """Rows of a relation stream in one shape: ``table, row_id, a, b, w``."""
    rel = RELATION_BY_TABLE[table]
    w = F.col(rel.weight_col).cast("double") if rel.weight_col else F.lit(None).cast("double")
    return relation_stream(spark, table, source).select(
        F.lit(table).alias("table"), "row_id", F.col(rel.src_col).alias("a"), F.col(rel.dst_col).alias("b"),
        w.alias("w"))


def _as_table(rows: DataFrame, table: str) -> DataFrame:
    rel = RELATION_BY_TABLE[table]
    cols = [F.col("row_id"), F.col("a").alias(rel.src_col), F.col("b").alias(rel.dst_col)]
    if rel.weight_col:
        cols.append(F.col("w").alias(rel.weight_col))
    return rows.where(F.col("table") == table).select(*cols)


def incremental_rank(spark: SparkSession, folder: str, sources: dict[str, str], work: str,
                     rounds: int = 3) -> None:
    """Refresh the flagship ranking as relation rows arrive.

    ``sources`` maps streamed relation tables (citations and authorships) to
    delivery folders; the other tables are read whole from ``folder``. Each
    micro-batch's rows are published under ``<work>/arrived``, then the ranking
    runs over every row seen so far and its scores are published under
    ``<work>/scores`` with the batch's number. A restarted job resumes from the
    rows already published. Runs until the files present have been processed.
    """
    base = load_tables(spark, folder)
    arrived = f"{work.rstrip('/')}/arrived"
    scores_dir = f"{work.rstrip('/')}/scores"

    def refresh(batch: DataFrame, batch_id: int) -> None:
        publish_batch(spark, batch, arrived, batch_id)
        if fs.exists(spark, f"{scores_dir}/batch={batch_id}"):
            return
        seen = read_batches(spark, arrived)
        tables = base.with_tables(**{t: _as_table(seen, t) for t in sources})
        _, result = flagship_run(spark, tables, rounds)
        publish_batch(spark, with_type_name(result.scores(spark)).select(*SNAPSHOT_COLUMNS), scores_dir, batch_id)

    streams = [_arrivals(spark, t, src) for t, src in sources.items()]
    union = streams[0]
    for s_ in streams[1:]:
        union = union.unionByName(s_)
    _run(union.writeStream.foreachBatch(refresh)
         .option("checkpointLocation", f"{work.rstrip('/')}/checkpoint")
         .trigger(availableNow=True).start())


def _next_scores_batch(spark: SparkSession, scores_dir: str) -> int:
    ids = [int(n.split("=", 1)[1]) for n in fs.list_names(spark, scores_dir) if n.startswith("batch=")]
    return max(ids, default=-1) + 1


def latest_scores(spark: SparkSession, work: str) -> DataFrame:
    """The most recently published scores of an incremental ranking."""
    scores_dir = f"{work.rstrip('/')}/scores"
    last = _next_scores_batch(spark, scores_dir) - 1
    return spark.read.parquet(f"{scores_dir}/batch={last}").select("vtype", "local_id",
                                                                   "score")
