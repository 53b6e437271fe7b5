"""Loading the ranking network once for all rounds.

The load validates the relation rows, derives the complete vertex set, and stores
the directed edges as a table bucketed by their source vertex. Every round then
joins the edges with the current scores: only the scores (one row per vertex) are
shuffled to the edge buckets; the edges, by far the larger side, stay where they are.

Skew: a vertex with very many out-edges (a large venue, a prolific author) would
put all of them into one bucket. Such hot sources are found from the out-degrees
at load time; their edges are spread over several salt values, and each round the
hot vertex's score is repeated once per salt value. A vertex counts as hot when its
out-degree exceeds the average bucket size, so there are at most as many hot
vertices as buckets, which bounds the broadcast table of hot vertices.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshrank.operators.graph import ranking_edges, vertex_stats
from meshrank.schema import SCHOLARLY, NetworkDescription
from meshrank.sources import fs
from meshrank.sources.buckets import open_bucketed, write_bucketed
from meshrank.sources.tables import NetworkTables

# Out-degree below which a source vertex is never split, whatever the bucket count.
MIN_HOT_EDGES = 100_000

# Vertex-keyed tables (vertices, round scores) are bucketed on these keys, with the
# same types as the edges' source keys, so both hash alike.
VERTEX_KEYS = ["vt", "local_id"]
VERTEX_DDL = "vt INT, local_id BIGINT, rows BIGINT, in_edges BIGINT, out_edges BIGINT, stage INT"
EDGE_DDL = "src_vt INT, src BIGINT, salt INT, dst_vt INT, dst BIGINT, weight DOUBLE, divide BOOLEAN, kind INT, stage INT"


def _vertex_ddl(network: NetworkDescription) -> str:
    return ", ".join([VERTEX_DDL] + [f"in_{c} DOUBLE" for c in network.score_columns])


@dataclass(frozen=True)
class Network:
    """A loaded ranking network.

    ``vertices``: ``vt, local_id, rows, in_edges, out_edges, stage``, one row per vertex, and
    what it receives when all scores are 1.0 (``in_<column>`` for each score column).
    ``edges``: ``src_vt, src, salt, dst_vt, dst, weight, divide, kind, stage``, bucketed by
    ``join_keys``. ``hot``: ``vt, local_id, fanout`` for split sources, or None.
    ``description`` gives the codes in ``vt`` and ``kind`` their meaning.
    """

    spark: SparkSession
    vertices: DataFrame
    edges: DataFrame
    hot: DataFrame | None
    buckets: int
    folder: str
    description: NetworkDescription = SCHOLARLY

    @property
    def scores(self) -> tuple[str, ...]:
        return self.description.score_columns

    @property
    def join_keys(self) -> list[str]:
        return ["src_vt", "src", "salt"] if self.hot is not None else ["src_vt", "src"]


def open_network(spark: SparkSession, folder: str, buckets: int, network: NetworkDescription = SCHOLARLY) -> Network:
    """Opens the vertex and edge tables that :func:`load_network` left in ``folder``."""
    folder = folder.rstrip("/")
    hot = spark.read.parquet(f"{folder}/hot") if fs.exists(spark, f"{folder}/hot") else None
    keys = ["src_vt", "src", "salt"] if hot is not None else ["src_vt", "src"]
    return Network(spark, open_bucketed(spark, f"{folder}/vertices", _vertex_ddl(network), VERTEX_KEYS, buckets),
                   open_bucketed(spark, f"{folder}/edges", EDGE_DDL, keys, buckets), hot, buckets, folder, network)


# Directed edges per bucket that a bucket count aims for. A round sums messages within each
# bucket before it shuffles them, so fewer buckets move fewer sums; a task holds its sums in memory.
EDGES_PER_BUCKET = 4_000_000


def default_buckets(spark: SparkSession, tables: NetworkTables, network: NetworkDescription = SCHOLARLY) -> int:
    """Buckets for a network: about EDGES_PER_BUCKET directed edges each, at least
    the default parallelism and at most ``spark.sql.shuffle.partitions``.

    The edge count comes from the relation tables' row counts (one job that reads
    no column data).
    """
    parts = [tables.table(r.table).select(F.lit(2 if r.both_ways else 1).alias("d")) for r in network.relations]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    edges = union.agg(F.sum("d").alias("edges")).first()["edges"] or 0
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    least = spark.sparkContext.defaultParallelism
    return max(1, min(most, max(least, math.ceil(edges / EDGES_PER_BUCKET))))


def load_network(spark: SparkSession, tables: NetworkTables, folder: str | None = None,
                 buckets: int | None = None, network: NetworkDescription = SCHOLARLY,
                 min_hot_edges: int = MIN_HOT_EDGES) -> Network:
    """Validate the tables and store the vertex and edge tables of the network.

    ``folder`` must not exist yet; by default a new folder under the shared
    checkpoint folder. A relation row with a null end, a null, NaN or infinite
    weight, or an authorship position of 0 fails the load before anything is
    written there; lenient relations leave such rows out.
    """
    folder = (folder or fs.fresh_dir(spark, "network")).rstrip("/")
    if fs.exists(spark, folder):
        raise FileExistsError(f"network folder {folder} already exists")
    buckets = buckets or default_buckets(spark, tables, network)

    # Vertex set and degrees; relation rows are validated in this first pass. The
    # vertices are bucketed like the scores of every round, so the first round's
    # scores need no shuffle either.
    write_bucketed(vertex_stats(tables, network, strengths=True), f"{folder}/vertices", VERTEX_KEYS, buckets)
    vertices = open_bucketed(spark, f"{folder}/vertices", _vertex_ddl(network), VERTEX_KEYS, buckets)

    stats = vertices.agg(F.sum("out_edges").alias("edges"), F.max("out_edges").alias("max_out")).first()
    total_edges, max_out = int(stats["edges"] or 0), int(stats["max_out"] or 0)
    threshold = max(min_hot_edges, math.ceil(total_edges / buckets))

    edges = ranking_edges(tables, network)
    hot = None
    if max_out > threshold:
        # At most total_edges / threshold <= buckets rows: safe to broadcast. The
        # salt is a hash of the edge's other end, so a retried task salts alike.
        (vertices.where(F.col("out_edges") > threshold)
         .select("vt", "local_id", F.ceil(F.col("out_edges") / threshold).cast("int").alias("fanout"))
         .write.mode("errorifexists").parquet(f"{folder}/hot"))
        hot = spark.read.parquet(f"{folder}/hot")
        edges = (edges.join(F.broadcast(hot.withColumnRenamed("vt", "src_vt").withColumnRenamed("local_id", "src")),
                            ["src_vt", "src"], "left")
                 .withColumn("salt", F.when(F.col("fanout").isNull(), F.lit(0))
                             .otherwise(F.pmod(F.xxhash64("dst_vt", "dst"), F.col("fanout")).cast("int")))
                 .drop("fanout"))

    keys = ["src_vt", "src", "salt"] if hot is not None else ["src_vt", "src"]
    # What an edge's kind tells is added after the shuffle. Edges lie in the order of their far
    # ends, so that a round sums the messages of a vertex one after the other.
    narrow = edges.select("src_vt", "kind", *keys[2:], "weight", "src", "dst").repartition(buckets, *keys).sortWithinPartitions("dst")
    both = [r for r in network.relations for _ in range(2)]
    ends = [network.code(t) for r in network.relations for t in (r.dst_type, r.src_type)]
    told = lambda values: F.get(F.array(*[F.lit(v) for v in values]), F.col("kind"))
    write_bucketed(narrow.select("src_vt", "src", F.col("salt") if hot is not None else F.lit(0).alias("salt"), told(ends).alias("dst_vt"), "dst",
                                 "weight", told([r.rule == "divide" for r in both]).alias("divide"), "kind",
                                 told([r.stage for r in both]).alias("stage")),
                   f"{folder}/edges", keys, buckets, shuffle=False)
    return open_network(spark, folder, buckets, network)
