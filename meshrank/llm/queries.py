"""Corpus jobs over the delivered tables: each takes a session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshrank.llm.chat import example_text, parsed_turns, reply_examples, unescaped
from meshrank.llm.common import read_table
from meshrank.llm.context_tree import score_texts
from meshrank.llm.decontamination import find_benchmark
from meshrank.llm.hamming import nearest_codes, sign_code
from meshrank.llm.lexical_search import search
from meshrank.llm.mixing import mix_sources
from meshrank.llm.near_copies import near_copy_groups
from meshrank.llm.packing import read_sequences, write_sequences
from meshrank.llm.repeats import remove_repeats
from meshrank.llm.sharding import place
from meshrank.llm.token_store import read_tokens, write_tokens
from meshrank.llm.toxicity import learn_lexicon, score_toxicity
from meshrank.sources import fs

SHARDS = [f"shard-{i:03d}" for i in range(64)]


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest rows by sign code for every vector whose id is divisible by 20."""
    codes = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), sign_code("embedding").alias("code"))
    return nearest_codes(codes.where("id % 20 = 0"), codes).withColumnRenamed("id", "vec_id")


def mix_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix with source weights 1, 2, 3 takes."""
    return mix_sources(read_table(spark, folder, "documents")).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat ten words or more of a benchmark item."""
    found = find_benchmark(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    hits = F.size("leak.hit_words").cast("long")
    return found.select("doc_id", "leak.n_words", hits.alias("n_hit"), F.size("leak.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("leak.items", ","), 256).alias("items_sha256"), (hits > 0).alias("contaminated"))


def score_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document's text is to a byte model learned from six sevenths of the
    documents, beside word frequencies from the same part."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = docs.withColumn("held_out", held_out)
    return score_texts(docs, docs.where("not held_out")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def tokenize_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the token ids of all documents to a new store in the shared folder and
    returns where each document's ids lie, with their checksum. The tokenizer file is
    `byte_bpe_50k.json` in the folder that TOKENIZER_DIR names."""
    store = fs.fresh_dir(spark, "tokens")
    write_tokens(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), store)
    return read_tokens(spark, store).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that suit each benchmark item best."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), 50)


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Packs the token ids of all documents into sequences of at most 2048 in a new store in
    the shared folder and returns where each piece of a document lies, with its checksum."""
    store = fs.fresh_dir(spark, "sequences")
    write_sequences(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), store)
    return read_sequences(spark, store).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is toxic, learned from the labels of three
    quarters of the documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    lexicon = learn_lexicon(docs, read_table(spark, folder, "labels").where(~held_out))
    return score_toxicity(docs, lexicon).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        F.when(F.col("toxicity") >= 0.3, 1).otherwise(0).alias("predicted"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return near_copy_groups(docs).select("doc_id", "n_shingles", "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without strings of 400 bytes that occur elsewhere."""
    found = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    kept = F.octet_length("repeats.kept").cast("long")
    return found.select("doc_id", "repeats.n_bytes", (F.col("repeats.n_bytes") - kept).alias("n_removed"),
                        (F.size("repeats.removed") / 2).cast("long").alias("n_spans"), F.sha2("repeats.kept", 256).alias("kept_sha256"))


def shard_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "source", "n_chars")
    return place(docs, SHARDS).select("doc_id", "shard")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Per conversation of `turns` (`conv_id`, `turn`, `role`, `text`), digests of what its
    training examples hold, read back from the examples' texts."""
    examples = reply_examples(turns)
    text = example_text(F.col("context"), F.col("reply"))
    read = examples.groupBy("conv_id").agg(
        parsed_turns(F.max_by(text, "example")).alias("turns"),
        F.array_sort(F.collect_list(F.when(F.col("reply").isNotNull(), F.struct("example", "reply")))).alias("replies"),
        F.sum(F.length(text)).alias("formatted_chars"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join(F.transform("replies", lambda r: unescaped(r["reply"])), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
                       F.length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"), "formatted_chars")
