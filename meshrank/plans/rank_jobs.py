"""Ranking jobs as users launch them: from a table folder to scores.

Every job reads the nine tables of a folder, loads the network once, and runs the
rounds it needs. Snapshots and work tables go to a new folder under the shared
checkpoint folder unless the caller names one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshrank.functions.ids import global_id, outside_block, type_name
from meshrank.operators.graph import with_type_name
from meshrank.plans.network import Network, load_network
from meshrank.plans.ranking import (RunResult, attach_scores, read_snapshot, restart_rounds, round_path,
                                    round_scores, run_rounds, run_until_converged)
from meshrank.schema import ID_BLOCK, SCHOLARLY, NetworkDescription
from meshrank.sources import fs
from meshrank.sources.snapshots import publish_scores
from meshrank.sources.tables import FolderTables, NetworkTables, load_tables
from meshrank.sources.tsv import read_ranking_tables

FLAGSHIP_ROUNDS = 3


def _named(scores: DataFrame) -> DataFrame:
    return with_type_name(scores).select("vtype", "local_id", "score")


def flagship_run(spark: SparkSession, tables: NetworkTables, rounds: int = FLAGSHIP_ROUNDS,
                 run_dir: str | None = None) -> tuple[Network, RunResult]:
    """Load the network and run ``rounds`` rounds from 1.0, one snapshot per round."""
    net = load_network(spark, tables)
    run_dir = run_dir or fs.fresh_dir(spark, "run")
    return net, run_rounds(net, run_dir, rounds)


def load_folder(spark: SparkSession, table_folder: str, table_layout: str = "parquet") -> Network:
    """The network of a table folder, as a launch ranks it. Text is parsed once, although a
    load reads the tables several times."""
    return load_network(spark, read_ranking_tables(spark, table_folder).saved(spark) if table_layout == "tsv"
                        else load_tables(spark, table_folder, table_layout))


def launch(spark: SparkSession, table_folder: str, previous: str | None, output: str, round_number: int,
           table_layout: str = "parquet", snapshot_layout: str = "parquet",
           block: int = ID_BLOCK, net: Network | None = None) -> DataFrame:
    """One round as one launch, the way chained launches run a ranking.

    Round 1 starts every vertex at 1.0 and ignores ``previous``; any other round
    number resumes from the snapshot folder ``previous``. The new snapshot is
    written to ``output``, which must not exist. Text snapshots number the vertices in
    id blocks of size ``block``. Chained launches may hand on ``net``, the network loaded
    from the folder. Returns the new scores.
    """
    if fs.exists(spark, output):
        raise FileExistsError(f"snapshot folder {output} already exists")
    net = net or load_folder(spark, table_folder, table_layout)
    start = None
    if round_number != 1:
        if previous is None:
            raise ValueError("a round other than 1 needs the previous snapshot folder")
        start = attach_scores(net, read_snapshot(spark, previous, block))
    publish_scores(spark, with_type_name(round_scores(net, start)), output, snapshot_layout, block)
    return _named(read_snapshot(spark, output, block))


def rank_cold_start(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Round 1 from uniform scores, rescaled per type, saved as a snapshot."""
    return launch(spark, folder, None, output or fs.fresh_dir(spark, "snapshot"), 1)


def rank_resume(spark: SparkSession, folder: str, previous: str, output: str | None = None,
                round_number: int = 2) -> DataFrame:
    """One further round from the snapshot in ``previous``."""
    return launch(spark, folder, previous, output or fs.fresh_dir(spark, "snapshot"), round_number)


def rank_text_folder(spark: SparkSession, folder: str, rounds: int = FLAGSHIP_ROUNDS, block: int = ID_BLOCK,
                     run_dir: str | None = None) -> DataFrame:
    """Chained launches over a folder in the tab-separated layout, one round each.

    Every launch writes a text snapshot, ``launch-1`` and so on in ``run_dir``, from
    which the next one starts. The folder's files are read once for all launches. Returns the
    last snapshot."""
    run_dir = (run_dir or fs.fresh_dir(spark, "launches")).rstrip("/")
    scores = previous = None
    net = load_folder(spark, folder, "tsv")
    for r in range(1, rounds + 1):
        output = f"{run_dir}/launch-{r}"
        scores = launch(spark, folder, previous, output, r, "tsv", "text", block, net)
        previous = output
    return scores


def rank_iterate(spark: SparkSession, folder: str, rounds: int = FLAGSHIP_ROUNDS,
                 run_dir: str | None = None) -> DataFrame:
    """``rounds`` chained rounds from 1.0; returns the scores after the last one."""
    _, result = flagship_run(spark, load_tables(spark, folder), rounds, run_dir)
    return _named(result.scores(spark))


def rank_restart_after_stop(spark: SparkSession, folder: str, run_dir: str,
                            rounds: int = FLAGSHIP_ROUNDS) -> DataFrame:
    """Finish a stopped run in ``run_dir`` from its last complete snapshot."""
    net = load_network(spark, load_tables(spark, folder))
    return _named(restart_rounds(net, run_dir, rounds).scores(spark))


def rank_until_converged(spark: SparkSession, folder: str, tol: float = 1e-6, cap: int = 50,
                         run_dir: str | None = None) -> DataFrame:
    """Rounds until the summed absolute change drops below ``tol`` (at most ``cap``)."""
    net = load_network(spark, load_tables(spark, folder))
    result = run_until_converged(net, run_dir or fs.fresh_dir(spark, "run"), tol, cap)
    return _named(result.scores(spark)).withColumn("rounds", F.lit(result.last_round).cast("int"))


def rank_citations_only(spark: SparkSession, folder: str, rounds: int = FLAGSHIP_ROUNDS) -> DataFrame:
    """Papers ranked on the citation relation alone with the same round rule."""
    net = load_network(spark, load_tables(spark, folder), network=SCHOLARLY.only("cites"))
    result = run_rounds(net, fs.fresh_dir(spark, "run"), rounds)
    return result.scores(spark).select("local_id", "score")


def rank_described(spark: SparkSession, tables, network: NetworkDescription, rounds: int = FLAGSHIP_ROUNDS) -> DataFrame:
    """Chained rounds from 1.0 over any described network: ``vtype, local_id, score``.

    ``tables.table(name)`` gives the tables that the description names."""
    net = load_network(spark, tables, network=network)
    result = run_rounds(net, fs.fresh_dir(spark, "run"), rounds)
    return with_type_name(result.scores(spark), types=network.types).select("vtype", "local_id", "score")


#: A trade network: customers, orders, parts and suppliers, linked by order lines. More of a
#: part in an order counts more; a supplier of a later line counts less.
TRADE = NetworkDescription.from_dict({
    "vertices": {"customer": ["customer", "c_custkey"], "order": ["orders", "o_orderkey"], "part": ["part", "p_partkey"],
                 "supplier": ["supplier", "s_suppkey"]},
    "relations": {
        "placed": {"table": "orders", "from": ["customer", "o_custkey"], "to": ["order", "o_orderkey"],
                   "both_ways": True, "lenient": True},
        "contains": {"table": "lineitem", "from": ["order", "l_orderkey"], "to": ["part", "l_partkey"],
                     "weight": "l_quantity", "rule": "multiply", "both_ways": True, "lenient": True},
        "supplied": {"table": "lineitem", "from": ["supplier", "l_suppkey"], "to": ["part", "l_partkey"],
                     "weight": "l_linenumber", "rule": "divide", "both_ways": True, "lenient": True}}})


def rank_trade_network(spark: SparkSession, folder: str) -> DataFrame:
    """How customers, orders, parts and suppliers lift one another, from the order tables."""
    return rank_described(spark, FolderTables(spark, folder), TRADE)


def rank_distinct_deliveries(spark: SparkSession, folder: str, rounds: int = FLAGSHIP_ROUNDS) -> DataFrame:
    """The flagship ranking with every delivered relation line (row_id) counted once."""
    _, result = flagship_run(spark, load_tables(spark, folder).distinct_deliveries().saved(spark), rounds)
    return _named(result.scores(spark))


def rank_tables_with_global_ids(spark: SparkSession, tables: NetworkTables, rounds: int = FLAGSHIP_ROUNDS,
                                skip_boundary_ids: bool = False) -> DataFrame:
    """Chained rounds with output keyed by the classic global ids (``id, score``).

    Fails if a local id does not fit the classic 10,000,000-wide blocks, since
    global ids would then clash.
    """
    net = load_network(spark, tables)
    bad = net.vertices.where(outside_block("local_id", ID_BLOCK)).select(
        type_name("vt").alias("vtype"), "local_id").limit(1).collect()
    if bad:
        raise ValueError(f"local id outside [0, {ID_BLOCK}): {bad[0]['vtype']} {bad[0]['local_id']}")
    result = run_rounds(net, fs.fresh_dir(spark, "run"), rounds, skip_boundary_ids=skip_boundary_ids)
    return result.scores(spark).select(global_id("vt", "local_id", ID_BLOCK).alias("id"),
                                       "score")


def rank_reference_bounds(spark: SparkSession, folder: str, rounds: int = FLAGSHIP_ROUNDS) -> DataFrame:
    """The classic id-range quirk: paper, org and venue vertices with local id 0
    take part in every round but are left out of their type's rescaling."""
    return rank_tables_with_global_ids(spark, load_tables(spark, folder), rounds, skip_boundary_ids=True)


def load_network_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Ingest the nine tables once: validate them and write the vertex and directed
    edge tables. Returns the vertex table ``vtype, local_id, listed``."""
    net = load_network(spark, load_tables(spark, folder), output)
    return with_type_name(net.vertices).select("vtype", "local_id", (F.col("rows") > 0).alias("listed"))


def export_reference_layout(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the nine tables as a folder in the classic tab-separated layout."""
    from meshrank.sources.tsv import export_text_layout as export

    return export(spark, load_tables(spark, folder), output or fs.fresh_dir(spark, "export"))
