"""Reports over the scores of a ranking run.

Every report reads the snapshots of a chained run (one per round) and joins them
with the delivered tables by vertex key. ``run`` names a finished run (see
:mod:`meshrank.plans.runs`); without one, the report ranks the tables itself. Per-type rankings use the distributed
top-k and place operators, so no report gathers a whole vertex type in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshrank.functions.text import name_form
from meshrank.functions.ties import descending, tie_magnitude, tie_sign
from meshrank.functions.topk import top_k
from meshrank.operators.graph import vertex_labels, with_type_name
from meshrank.operators.places import with_places
from meshrank.plans.metrics import author_citation_metrics_of
from meshrank.plans.network import Network, load_network
from meshrank.plans.rank_jobs import FLAGSHIP_ROUNDS, flagship_run
from meshrank.plans.ranking import RunResult, initial_scores, read_snapshot, round_path, run_rounds, score_parts
from meshrank.sources import fs
from meshrank.sources.tables import NetworkTables, load_tables

Run = tuple[Network, RunResult]


def _final_scores(spark: SparkSession, tables: NetworkTables, run: Run | None) -> DataFrame:
    """``vtype, local_id, score`` after the run's last round."""
    _, result = run or flagship_run(spark, tables)
    return with_type_name(result.scores(spark)).select("vtype", "local_id", "score")


def _labels(tables: NetworkTables) -> DataFrame:
    """``vtype, local_id, label`` for listed vertices (smallest non-null name)."""
    return with_type_name(vertex_labels(tables)).select("vtype", "local_id", "label")


def round_history(spark: SparkSession, result: RunResult, first: int = 1) -> DataFrame:
    """``round, vtype, local_id, score`` for every round of a run."""
    parts = [with_type_name(read_snapshot(spark, round_path(result.run_dir, r)))
             .select(F.lit(r).alias("round"), "vtype", "local_id", "score")
             for r in range(first, result.last_round + 1)]
    return reduce(DataFrame.unionByName, parts)


def top_vertices_per_type(spark: SparkSession, folder: str, k: int = 10, run: Run | None = None) -> DataFrame:
    """The ``k`` highest-scored vertices of each type after the flagship run, named."""
    tables = load_tables(spark, folder)
    scores = _final_scores(spark, tables, run)
    top = top_k(scores, ["vtype"], [*descending(F.col("score")), F.col("local_id").asc()], k, "rank")
    labels = _labels(tables)
    # At most k rows per type: broadcast them to the labels instead of shuffling labels.
    return (labels.join(F.broadcast(top), ["vtype", "local_id"], "right")
            .select("vtype", F.col("rank").cast("int"), "local_id", "score", "label"))


def _label_rows(tables: NetworkTables, vtype: str, label: str, extra: str) -> DataFrame:
    """Per id, ``extra`` from the row holding the smallest non-null label."""
    df = tables.table({"author": "authors", "paper": "papers"}[vtype])
    pick = F.min(F.struct(F.col(label).isNull().alias("_no_label"), F.col(label).alias("_label"),
                          F.col(extra).isNull().alias("_no_extra"), F.col(extra).alias("_extra")))
    return (df.groupBy("local_id").agg(pick.alias("_p"))
            .select(F.lit(vtype).alias("vtype"), "local_id", F.col("_p._extra").alias(extra)))


def scores_with_payload(spark: SparkSession, folder: str, run: Run | None = None) -> DataFrame:
    """Final flagship scores joined back to each vertex's stored attributes."""
    tables = load_tables(spark, folder)
    net, result = run or flagship_run(spark, tables)
    scores = result.scores(spark).join(net.vertices.select("vt", "local_id", (F.col("rows") > 0).alias("listed")),
                                       ["vt", "local_id"])
    scores = with_type_name(scores).select("vtype", "local_id", "score", "listed")
    affi = _label_rows(tables, "author", "name", "author_affi")
    year = _label_rows(tables, "paper", "title", "year")
    return (scores.join(_labels(tables), ["vtype", "local_id"], "left")
            .join(affi, ["vtype", "local_id"], "left")
            .join(year, ["vtype", "local_id"], "left")
            .select("vtype", "local_id", "score", "listed", "label", "author_affi", "year"))


def org_author_influence(spark: SparkSession, folder: str, run: Run | None = None) -> DataFrame:
    """Each org's own score next to the scores of its affiliated authors."""
    tables = load_tables(spark, folder)
    scores = _final_scores(spark, tables, run)
    authors = scores.where(F.col("vtype") == "author").select(F.col("local_id").alias("author"),
                                                              F.col("score").alias("a_score"))
    orgs = scores.where(F.col("vtype") == "org").select(F.col("local_id").alias("org"),
                                                        F.col("score").alias("org_score"))
    links = tables.affiliations.select("org", "author").distinct().join(authors, "author", "left")
    best = F.min(F.struct((-tie_sign(F.col("a_score"))).alias("s"), (-tie_magnitude(F.col("a_score"))).alias("m"),
                          F.col("author").alias("author")))
    per_org = links.groupBy("org").agg(
        F.count(F.lit(1)).alias("authors"), F.sum("a_score").alias("author_score_sum"),
        best.alias("_best"))
    otype = tables.orgs.groupBy(F.col("local_id").alias("org")).agg(F.min("otype").alias("otype"))
    return (per_org.join(otype, "org", "left").join(orgs, "org", "left")
            .select("org", "otype", "authors", "author_score_sum",
                    F.col("_best.author").alias("top_author"), "org_score"))


def venue_year_influence(spark: SparkSession, folder: str, run: Run | None = None) -> DataFrame:
    """Per venue and publication year: papers, their summed score, the venue's score."""
    tables = load_tables(spark, folder)
    scores = _final_scores(spark, tables, run)
    papers = scores.where(F.col("vtype") == "paper").select(F.col("local_id").alias("paper"),
                                                            F.col("score").alias("p_score"))
    venues = scores.where(F.col("vtype") == "venue").select(F.col("local_id").alias("venue"),
                                                            F.col("score").alias("venue_score"))
    years = tables.papers.groupBy(F.col("local_id").alias("paper")).agg(
        F.min(F.when(F.col("year") > 0, F.col("year"))).alias("year"))
    pubs = (tables.publications.select("venue", "paper").distinct()
            .join(years, "paper", "left").join(papers, "paper", "left"))
    per = pubs.groupBy("venue", "year").agg(F.count(F.lit(1)).alias("papers"),
                                            F.sum("p_score").alias("paper_score_sum"))
    return per.join(venues, "venue", "left").select("venue", "year", "papers",
                                                    "paper_score_sum",
                                                    "venue_score")


def author_influence_report(spark: SparkSession, folder: str, output: str | None = None, run: Run | None = None) -> DataFrame:
    """One profile row per author vertex, written as a table and read back.

    Score and place after the flagship rounds, paper and citation counts and
    h-index recomputed from the relations, number of orgs, and name.
    """
    tables = load_tables(spark, folder)
    _, result = run or flagship_run(spark, tables)
    scores = with_type_name(result.scores(spark)).where(F.col("vtype") == "author")
    placed = with_places(spark, scores, ["vtype"], "score").select("local_id", "score", "place")
    metrics = author_citation_metrics_of(tables).withColumnRenamed("author", "local_id")
    orgs = (tables.affiliations.groupBy(F.col("author").alias("local_id"))
            .agg(F.countDistinct("org").alias("orgs")))
    names = _labels(tables).where(F.col("vtype") == "author").select("local_id", F.col("label").alias("name"))
    report = (placed.join(names, "local_id", "left").join(metrics, "local_id", "left").join(orgs, "local_id", "left")
              .select("local_id", "name", "score", "place",
                      F.coalesce("paper_count", F.lit(0)).cast("long").alias("paper_count"),
                      F.coalesce("citation_count", F.lit(0)).cast("long").alias("citation_count"),
                      F.coalesce("h_index", F.lit(0)).cast("int").alias("h_index"),
                      F.coalesce("orgs", F.lit(0)).cast("long").alias("orgs")))
    output = output or fs.fresh_dir(spark, "author_report")
    report.write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


def score_history(spark: SparkSession, folder: str, rounds: int = FLAGSHIP_ROUNDS,
                  run: Run | None = None) -> DataFrame:
    """Every vertex's score and place within its type after each round."""
    _, result = run or flagship_run(spark, load_tables(spark, folder), rounds)
    history = round_history(spark, result)
    return with_places(spark, history, ["round", "vtype"], "score").select(
        "round", "vtype", "local_id", "score", "place")


def score_by_relation(spark: SparkSession, folder: str, rounds: int = FLAGSHIP_ROUNDS) -> DataFrame:
    """How much of every vertex's score came through each kind of edge in the last round.

    One row per vertex and kind of edge ending at it. A vertex that received nothing has
    one row with ``rel`` ``kept`` instead. A vertex's parts add up to its score."""
    net = load_network(spark, load_tables(spark, folder))
    before = run_rounds(net, fs.fresh_dir(spark, "run"), rounds - 1).scores(spark) if rounds > 1 else initial_scores(net)
    kinds = F.create_map(*[F.lit(x) for i, r in enumerate(net.description.relations) for x in (i, r.name)])
    parts = with_type_name(score_parts(net, before))
    rel = F.when(F.col("kind").isNull(), F.lit("kept")).otherwise(kinds[F.floor(F.col("kind") / 2).cast("int")])
    return parts.select("vtype", "local_id", rel.alias("rel"), (F.coalesce("kind", F.lit(0)) % 2 == 1).alias("is_reverse"),
                        "edges", "score_part")


def topic_experts(spark: SparkSession, folder: str, k: int = 10, run: Run | None = None) -> DataFrame:
    """The ``k`` highest-scored authors of every key term after the flagship run, named.

    Terms stand between semicolons; case and spacing do not matter."""
    tables = load_tables(spark, folder)
    scores = _final_scores(spark, tables, run).where("vtype = 'author'")
    terms = (tables.authors.select("local_id", F.explode(F.split("keyterms", ";")).alias("term"))
             .select("local_id", name_form(F.col("term")).alias("term")).where("term != ''").distinct())
    top = top_k(terms.join(scores, "local_id"), ["term"], [F.desc("score"), F.asc("local_id")], k, "place")
    names = _labels(tables).where("vtype = 'author'").select("local_id", F.col("label").alias("name"))
    return top.join(names, "local_id", "left").select("term", "place", "local_id", "name", "score")


def round_changes(spark: SparkSession, result: RunResult) -> DataFrame:
    """Per round and type, summed and largest |score after - score before|."""
    parts = []
    for r in range(1, result.last_round + 1):
        now = read_snapshot(spark, round_path(result.run_dir, r))
        if r == 1:
            diff = now.select("vt", F.abs(F.col("score") - F.lit(1.0)).alias("d"))
        else:
            before = read_snapshot(spark, round_path(result.run_dir, r - 1)).withColumnRenamed("score", "b")
            diff = now.join(before, ["vt", "local_id"]).select("vt", F.abs(F.col("score") - F.col("b")).alias("d"))
        parts.append(diff.groupBy("vt").agg(F.sum("d").alias("total_change"), F.max("d").alias("max_change"))
                     .select(F.lit(r).alias("round"), "vt", "total_change", "max_change"))
    out = reduce(DataFrame.unionByName, parts)
    return with_type_name(out).select("round", "vtype", "total_change",
                                      "max_change")


def round_score_changes(spark: SparkSession, folder: str, rounds: int = FLAGSHIP_ROUNDS,
                        run: Run | None = None) -> DataFrame:
    """How much the scores moved in each round, per vertex type."""
    _, result = run or flagship_run(spark, load_tables(spark, folder), rounds)
    return round_changes(spark, result)


def type_score_summary(spark: SparkSession, folder: str, rounds: int = FLAGSHIP_ROUNDS,
                       run: Run | None = None) -> DataFrame:
    """Per round and type: vertex count and the sum, least and greatest score."""
    _, result = run or flagship_run(spark, load_tables(spark, folder), rounds)
    history = round_history(spark, result)
    return history.groupBy("round", "vtype").agg(
        F.count(F.lit(1)).alias("vertices"), F.sum("score").alias("total"),
        F.min("score").alias("min_score"), F.max("score").alias("max_score"))

