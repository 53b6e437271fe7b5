"""Finished ranking runs as sources: kept under a name, opened without ranking again.

A run's folder holds its network, one score snapshot per round and, written last, a
record of what they are. Any number of reports can read one run, and two runs can be
compared long after they ended.
"""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshrank.operators.places import with_places
from meshrank.plans.network import Network, load_network, open_network
from meshrank.plans.rank_jobs import FLAGSHIP_ROUNDS
from meshrank.plans.ranking import RunResult, run_rounds
from meshrank.schema import SCHOLARLY, NetworkDescription, Relation, VertexTable
from meshrank.sources import fs


def _folder(spark: SparkSession, name: str, runs: str | None) -> str:
    if not name or "/" in name:
        raise ValueError(f"not a run name: {name!r}")
    return f"{(runs or fs.shared_dir(spark) + '/meshrank/runs').rstrip('/')}/{name}"


def keep_run(spark: SparkSession, tables, name: str, runs: str | None = None, rounds: int = FLAGSHIP_ROUNDS,
             network: NetworkDescription = SCHOLARLY) -> tuple[Network, RunResult]:
    """Ranks ``tables`` in ``rounds`` rounds from 1.0 and keeps the run as ``name`` in the folder
    ``runs`` (default: one in the shared folder). A name can be used once only."""
    folder = _folder(spark, name, runs)
    fs.claim(spark, f"{folder}/claim")
    net = load_network(spark, tables, f"{folder}/network", network=network)
    result = run_rounds(net, f"{folder}/scores", rounds)
    record = json.dumps({"rounds": rounds, "buckets": net.buckets, "network": asdict(network)})
    spark.createDataFrame([(record,)], "value string").coalesce(1).write.text(f"{folder}/record")
    return net, result


def open_run(spark: SparkSession, name: str, runs: str | None = None) -> tuple[Network, RunResult]:
    """The network and scores of a run that :func:`keep_run` finished."""
    folder = _folder(spark, name, runs)
    if not fs.is_complete(spark, f"{folder}/record"):
        raise FileNotFoundError(f"no finished run {name!r}")
    record = json.loads(spark.read.text(f"{folder}/record").first()["value"])
    described = record["network"]
    network = NetworkDescription(tuple(described["types"]), tuple(VertexTable(**v) for v in described["vertices"]),
                                 tuple(Relation(**r) for r in described["relations"]))
    return open_network(spark, f"{folder}/network", record["buckets"], network), RunResult(f"{folder}/scores", record["rounds"])


def compare_runs(spark: SparkSession, old: str, new: str, runs: str | None = None) -> DataFrame:
    """How scores and places within a type differ between two kept runs.

    ``vtype, local_id, old_score, new_score, old_place, new_place, rise``: one row per vertex of
    either network; ``rise`` is positive where the place got better. What a run lacks is null."""

    def placed(name: str, prefix: str) -> DataFrame:
        _, result = open_run(spark, name, runs)
        scores = spark.read.parquet(f"{result.run_dir}/round={result.last_round}").select("vtype", "local_id", "score")
        return with_places(spark, scores, ["vtype"], "score").select(
            "vtype", "local_id", F.col("score").alias(f"{prefix}_score"), F.col("place").alias(f"{prefix}_place"))

    return placed(old, "old").join(placed(new, "new"), ["vtype", "local_id"], "full").select(
        "vtype", "local_id", "old_score", "new_score", "old_place", "new_place", (F.col("old_place") - F.col("new_place")).alias("rise"))
