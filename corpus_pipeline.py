"""Prepares a corpus for training: five stages, each over all that the one before kept.

    toxicity         documents that the learned lexicon finds toxic go
    near_copies      one document of each group of near copies stays
    decontamination  documents that hold a passage of a benchmark item go
    mixing           sources are taken to their target weights; some documents repeat
    sharding         every document gets a shard

`run` writes each stage's result as Parquet to the shared folder and reads it again, so a
lost executor costs at most the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meshrank.llm.common import WorkTables, read_table
from meshrank.llm.decontamination import find_benchmark
from meshrank.llm.mixing import mixed_documents
from meshrank.llm.near_copies import without_near_copies
from meshrank.llm.sharding import place
from meshrank.llm.toxicity import learn_lexicon, score_toxicity

#: Probability from which a document counts as toxic.
TOXIC = 0.3
SHARDS = [f"shard-{i:03d}" for i in range(64)]


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    lexicon = learn_lexicon(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, lexicon).where(f"toxicity < {TOXIC}").select(*docs.columns)


def reject_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_near_copies(docs)


def reject_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    found = find_benchmark(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where("size(leak.hit_words) = 0").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return place(docs, SHARDS)


STAGES = [
    ("toxicity", reject_toxic),
    ("near_copies", reject_near_copies),
    ("decontamination", reject_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of `sf_dir` after all stages, with their shards."""
    work = WorkTables(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        done = work.save(stage(spark, docs, sf_dir))
        if hasattr(docs, "work_path"):
            work.drop(docs)
        docs = done
    return docs
