"""Ranking jobs: cold start, resume, chained rounds, restart and convergence.

The first round from equal scores takes its sums from the load. Any other round is one
Spark job: the scores are shuffled to the edge buckets, messages
are summed per destination (partial sums before the shuffle), every vertex keeps
its old score where nothing arrived, the per-type totals (at most four rows) are
broadcast back, and the rescaled scores are written as the round's snapshot. The
snapshot is the only state handed to the next round, so the plan of every round
has the same size, and a lost executor costs at most the current round's tasks.
Run folders hold one snapshot per round, ``<run>/round=<r>``.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meshrank.functions.ids import type_code
from meshrank.operators.graph import with_type_name
from meshrank.operators.rounds import message, normalize_by_type
from meshrank.plans.network import Network
from meshrank.schema import ID_BLOCK, TYPE_CODE, VERTEX_TYPES
from meshrank.sources import fs
from meshrank.sources.snapshots import publish_bucketed_scores, publish_scores, read_scores

_ROUND_DIR = re.compile(r"^round=(\d+)$")


def initial_scores(net: Network) -> DataFrame:
    """Every vertex of the network with score 1.0: ``vt, local_id, score``, or a score for
    each stage, null before the vertex's first."""
    return net.vertices.select("vt", "local_id", *[_from_stage(net, i, F.lit(1.0)).alias(c) for i, c in enumerate(net.scores)])


def _from_stage(net: Network, stage: int, value: Column) -> Column:
    """``value`` for rows that the network has at a stage."""
    return value if len(net.scores) == 1 else F.when(F.col("stage") <= stage, value)


def _boundary_keep():
    """False for paper, org and venue vertices with local id 0, which the classic
    id-range scheme leaves out of rescaling."""
    return ~((F.col("local_id") == 0) & (F.col("vt") != F.lit(TYPE_CODE["author"])))


def sent_messages(net: Network, scores: DataFrame) -> DataFrame:
    """What every edge sends in a round: ``vt, local_id`` of the receiver, ``kind`` and
    the message in each score column."""
    src = scores
    if net.hot is not None:
        # Hot sources have their edges spread over `fanout` salts; send their score
        # to each of them. The hot table is bounded by the bucket count.
        src = (scores.join(F.broadcast(net.hot), ["vt", "local_id"], "left")
               .withColumn("salt", F.explode(F.sequence(F.lit(0), F.coalesce("fanout", F.lit(1)) - 1))))
    keys = [F.col("vt").alias("src_vt"), F.col("local_id").alias("src")]
    if net.hot is not None:
        keys.append(F.col("salt").cast("int").alias("salt"))
    src = src.select(*keys, *[F.col(c).alias(f"src_{c}") for c in net.scores])
    return (net.edges.join(src.hint("shuffle_hash"), net.join_keys)
            .select(F.col("dst_vt").alias("vt"), F.col("dst").alias("local_id"), "kind",
                    *[_from_stage(net, i, message(F.col(f"src_{c}"), F.col("weight"), F.col("divide"))).alias(c) for i, c in enumerate(net.scores)]))


def raw_scores(net: Network, scores: DataFrame) -> DataFrame:
    """Unscaled result of one round: ``vt, local_id, score``.

    That is the sum of the messages a vertex receives, or its previous score if it
    receives none.
    """
    # Partial sums before the shuffle: a vertex receiving from many edges costs
    # one row per task.
    sums = sent_messages(net, scores).groupBy("vt", "local_id").agg(*[F.sum(c).alias(f"in_{c}") for c in net.scores])
    # Scores are bucketed by vertex and the sums are shuffled by vertex, so this
    # join reads both in place.
    return (scores.join(sums.hint("shuffle_hash"), ["vt", "local_id"], "left")
            .select("vt", "local_id", *[F.coalesce(f"in_{c}", c).alias(c) for c in net.scores]))


def first_raw_scores(net: Network) -> DataFrame:
    """:func:`raw_scores` of :func:`initial_scores`. What equal scores bring is known from the
    load, so no message moves."""
    return net.vertices.select("vt", "local_id", *[
        _from_stage(net, i, F.coalesce(f"in_{c}", F.lit(1.0))).alias(c) for i, c in enumerate(net.scores)])


def round_scores(net: Network, scores: DataFrame | None, skip_boundary_ids: bool = False) -> DataFrame:
    """Scores after one round, rescaled per type: ``vt, local_id, score``. Without ``scores``,
    every vertex has 1.0 before it.

    With ``skip_boundary_ids``, paper, org and venue vertices with local id 0 send
    and receive as usual but are left out of their type's total and keep their raw
    value, as the classic id-range scheme did.
    """
    raw = first_raw_scores(net) if scores is None else raw_scores(net, scores)
    keep = _boundary_keep() if skip_boundary_ids else None
    return normalize_by_type(raw, net.scores, keep, net.description.types).select("vt", "local_id", *net.scores)


def score_parts(net: Network, scores: DataFrame) -> DataFrame:
    """Where the scores after one round come from: ``vt, local_id, kind, edges, score_part``.

    One row per vertex and kind of edge ending at it: how many there are, and what they
    brought, rescaled like the score. A vertex that receives nothing has one row without a
    kind, for the score it keeps.
    """
    sums = sent_messages(net, scores).groupBy("vt", "local_id", "kind").agg(
        F.count(F.lit(1)).alias("edges"), F.sum("score").alias("score_part"))
    kept = (net.vertices.where(F.col("in_edges") == 0).join(scores, ["vt", "local_id"])
            .select("vt", "local_id", F.lit(None).cast("int").alias("kind"), F.lit(0).cast("long").alias("edges"),
                    F.col("score").alias("score_part")))
    # The parts of a type add up to its raw total, so they are rescaled by the same divisor.
    return normalize_by_type(sums.unionByName(kept), "score_part", types=net.description.types).select(
        "vt", "local_id", "kind", "edges", "score_part")


def round_path(run_dir: str, r: int) -> str:
    return f"{run_dir.rstrip('/')}/round={r}"


def completed_rounds(spark: SparkSession, run_dir: str) -> list[int]:
    """Round numbers with a committed snapshot in the run folder, ascending."""
    rounds = []
    for name in fs.list_names(spark, run_dir):
        m = _ROUND_DIR.match(name)
        if m and fs.is_complete(spark, f"{run_dir.rstrip('/')}/{name}"):
            rounds.append(int(m.group(1)))
    return sorted(rounds)


def read_snapshot(spark: SparkSession, path: str, block: int = ID_BLOCK,
                  types: tuple[str, ...] = VERTEX_TYPES) -> DataFrame:
    """A snapshot folder as ``vt, local_id, score``."""
    return read_scores(spark, path, block).select(type_code("vtype", types).alias("vt"), "local_id", "score")


def attach_scores(net: Network, snapshot: DataFrame) -> DataFrame:
    """The network's vertices with their snapshot scores: ``vt, local_id, score``.

    Snapshot rows that name no vertex are ignored. A vertex without a snapshot row,
    or with more than one, fails the job.
    """
    snap = snapshot.groupBy("vt", "local_id").agg(F.count(F.lit(1)).alias("n"), F.first("score").alias("score"))
    joined = net.vertices.select("vt", "local_id").join(snap, ["vt", "local_id"], "left")
    where = F.concat(F.col("vt").cast("string"), F.lit(":"), F.col("local_id").cast("string"))
    score = (F.when(F.col("n").isNull(), F.raise_error(F.concat(F.lit("vertex missing from the snapshot: "), where)))
             .when(F.col("n") > 1, F.raise_error(F.concat(F.lit("vertex repeated in the snapshot: "), where)))
             .otherwise(F.col("score")))
    return joined.select("vt", "local_id", score.alias("score"))


def _set_aside_incomplete(spark: SparkSession, run_dir: str, path: str) -> None:
    """Move an uncommitted folder at a round's place out of the way, keeping it.

    A writer that stopped part way may leave a round folder without its commit
    marker. It is never read; it is kept under ``_incomplete`` for inspection,
    and the round is written anew.
    """
    if fs.exists(spark, path) and not fs.is_complete(spark, path):
        name = path.rstrip("/").rsplit("/", 1)[1]
        fs.rename(spark, path, f"{run_dir.rstrip('/')}/_incomplete/{name}-{uuid.uuid4().hex[:12]}")


@dataclass(frozen=True)
class RunResult:
    run_dir: str
    last_round: int
    table: DataFrame | None = None  # the last snapshot opened with its bucketing, if known

    def scores(self, spark: SparkSession) -> DataFrame:
        """Scores after the last round: ``vt, local_id, score``."""
        if self.table is not None:
            return self.table
        return read_snapshot(spark, round_path(self.run_dir, self.last_round))


def run_rounds(net: Network, run_dir: str, rounds: int, start: DataFrame | None = None,
               first_round: int = 1, skip_boundary_ids: bool = False, layout: str = "parquet",
               on_round=None) -> RunResult:
    """Run ``rounds`` rounds, numbered from ``first_round``, publishing each snapshot.

    ``start`` holds the scores before the first of them (``vt, local_id, score``);
    by default every vertex starts at 1.0. ``on_round(r, scores)`` is called after
    each round's snapshot is published.
    """
    spark = net.spark
    scores = start
    last = first_round - 1
    for r in range(first_round, first_round + rounds):
        path = round_path(run_dir, r)
        _set_aside_incomplete(spark, run_dir, path)
        new = round_scores(net, scores, skip_boundary_ids)
        if layout == "parquet":
            scores = publish_bucketed_scores(spark, new, path, net.buckets, net.description.types, net.scores).select("vt", "local_id", *net.scores)
        else:
            publish_scores(spark, with_type_name(new), path, layout)
            scores = read_snapshot(spark, path)
        last = r
        if on_round is not None:
            on_round(r, scores)
    return RunResult(run_dir, last, scores if layout == "parquet" and last >= first_round else None)


def restart_rounds(net: Network, run_dir: str, rounds: int, skip_boundary_ids: bool = False) -> RunResult:
    """Continue a run of ``rounds`` rounds from its last complete snapshot.

    Rounds with a committed snapshot are not run again. A snapshot that was being
    written when the run stopped was never published under its round's name, so it
    is not read, and the round is written anew.
    """
    done = set(completed_rounds(net.spark, run_dir))
    last = 0
    while last + 1 in done and last < rounds:
        last += 1
    if last == rounds:
        return RunResult(run_dir, rounds)
    start = attach_scores(net, read_snapshot(net.spark, round_path(run_dir, last), types=net.description.types)) if last else None
    return run_rounds(net, run_dir, rounds - last, start=start, first_round=last + 1,
                      skip_boundary_ids=skip_boundary_ids)


def score_change(before: DataFrame, after: DataFrame) -> float:
    """Sum over all vertices of |score after - score before|.

    Consecutive snapshots of a run are bucketed alike, so the join reads both in
    place.
    """
    joined = after.join(before.withColumnRenamed("score", "before"), ["vt", "local_id"])
    row = joined.agg(F.sum(F.abs(F.col("score") - F.col("before"))).alias("d")).first()
    return float(row["d"] or 0.0)


def run_until_converged(net: Network, run_dir: str, tol: float = 1e-6, cap: int = 50) -> RunResult:
    """Run rounds until the summed absolute change of a round is below ``tol``, or
    ``cap`` rounds have run; the change is measured from round 2 on."""
    spark = net.spark
    result = run_rounds(net, run_dir, 1)
    while result.last_round < cap:
        before = result.scores(spark)
        result = run_rounds(net, run_dir, 1, start=before, first_round=result.last_round + 1)
        if score_change(before, result.scores(spark)) < tol:
            break
    return result
