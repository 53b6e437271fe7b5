"""Ranked lexical search: the best documents for many queries in one run over the corpus.

First an index of the queries' terms is written, in blocks of documents. Every block is
then searched for every query in two ways that meet:

* term at a time: the lists of rare terms are short. They are summed into accumulators.
* document at a time: the accumulators now count as one more list, beside the long lists of
  frequent terms. Each list has a bound, the most that it adds to any document of the
  block. Lists that even together cannot lift a document to the k-th best score name no
  candidates; they are only looked up for the candidates of the others, and only as long as
  a candidate can still get that far.

The k-th best score is known from the start: the k-th greatest accumulator of the whole
corpus can only be lower. So a task reports few documents besides the final ones.

Terms are runs of digits, ASCII letters and characters beyond ASCII, with A-Z lowered, and
are compared as 64-bit hashes. A document's score for a query is the sum, over the query's
different terms, of ``w * ((10**9 * tf) // (1000 * tf + 20 * m))``: ``tf`` is the term's count in the
document, ``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` is higher for rare terms, and
``m = 50 + 50 * n * N // L`` grows with the document's number of terms ``n``. ``N`` documents hold
a term at all, ``df`` of them this one, and ``L`` terms stand in all of them.

A null text has no terms. Documents without an id are left out. Repeated documents are
ranked one by one, and so are repeated queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meshrank.llm.common import WorkTables
from meshrank.llm.words import ALPHANUMERIC, sliced, word_hashes

#: Text of queries that one run over the corpus serves; more queries take further runs.
PASS_BYTES = 2 << 20
#: Text bytes of the documents in one block of the index.
BLOCK_BYTES = 8 << 20
#: A term's list is short if at most this share of the documents holds the term.
SHORT_SHARE = 0.01

_INDEX = "doc_ids array<long>, n array<long>, terms array<int>, sizes array<int>, docs array<int>, tf array<int>"


def _index_blocks(vocabulary: np.ndarray):
    """A function that turns texts into blocks of the index. `vocabulary`: sorted hashes."""

    def block(parts: list) -> pa.RecordBatch:
        shift = np.cumsum([0] + [len(ids) for ids, *_ in parts])
        term = np.concatenate([t for _, _, t, _, _ in parts])
        doc = np.concatenate([d + s for (_, _, _, d, _), s in zip(parts, shift)])
        tf = np.concatenate([c for *_, c in parts])
        order = np.argsort(term, kind="stable")
        terms, sizes = np.unique(term, return_counts=True)
        columns = [np.concatenate([ids for ids, *_ in parts]), np.concatenate([n for _, n, *_ in parts]),
                   terms.astype(np.int32), sizes.astype(np.int32), doc[order].astype(np.int32), tf[order].astype(np.int32)]
        return pa.record_batch([pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c)) for c in columns],
                               ["doc_ids", "n", "terms", "sizes", "docs", "tf"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for part in sliced(batch, "text"):
                words, at = word_hashes(part.column("text"), ALPHANUMERIC)
                counts = np.diff(at)
                term = np.searchsorted(vocabulary, words)
                known = np.flatnonzero(vocabulary[np.minimum(term, len(vocabulary) - 1)] == words)
                doc = np.repeat(np.arange(len(counts)), counts)[known]
                keys, tf = np.unique(term[known] * len(counts) + doc, return_counts=True)
                parts.append((part.column("doc_id").to_numpy(), counts, keys // len(counts), keys % len(counts), tf))
                held += int(at[-1]) * 6
                if held >= BLOCK_BYTES:
                    yield block(parts)
                    parts, held = [], 0
        if parts:
            yield block(parts)

    return blocks


@dataclass(frozen=True)
class _Search:
    """What a task needs to know about the queries and the corpus."""

    weights: np.ndarray  # of each term of the vocabulary
    queries: list[tuple[list[int], list[int]]]  # terms with short lists, terms with long ones
    documents: int
    words: int
    k: int
    least: np.ndarray  # a score that each query's k-th best document reaches

    def _lists(self, row) -> tuple[int, dict[int, tuple[np.ndarray, np.ndarray, int]]]:
        """The number of documents in a block, and per term its documents, what it adds to
        their scores and the most that it adds."""
        n, terms, sizes, docs, tf = (row[c].values.to_numpy() for c in ("n", "terms", "sizes", "docs", "tf"))
        tf = tf.astype(np.int64)
        m = 50 + 50 * n * self.documents // max(self.words, 1)
        gain = np.repeat(self.weights[terms], sizes) * (1_000_000_000 * tf // (1000 * tf + 20 * m[docs]))
        ends = np.cumsum(sizes)
        starts = ends - sizes
        most = np.maximum.reduceat(gain, starts) if len(gain) else gain
        return len(n), {t: (docs[a:b], gain[a:b], g) for t, a, b, g in zip(*(x.tolist() for x in (terms, starts, ends, most)))}

    def _sums(self, size: int, lists: dict, terms: list[int]) -> np.ndarray:
        """Accumulators: what the given terms add to each document of the block."""
        total = np.zeros(size, np.int64)
        for term in terms:
            if term in lists:
                docs, gain, _ = lists[term]
                total[docs] += gain
        return total

    def first_scores(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The k greatest accumulators of every query among a task's documents."""
        best = [np.zeros(0, np.int64)] * len(self.queries)
        for row in _rows(batches):
            size, lists = self._lists(row)
            for q, (short, _) in enumerate(self.queries):
                total = self._sums(size, lists, short)
                best[q] = np.sort(np.concatenate([best[q], total[total > 0]]))[-self.k:]
        yield pa.record_batch([pa.array(np.repeat(np.arange(len(best)), [len(b) for b in best]).astype(np.int32)),
                               pa.array(np.concatenate(best))], ["query", "score"])

    def best_documents(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best k documents of every query among a task's documents, if they may be
        among the best of all."""
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(self.queries)
        least = np.maximum(self.least, 1)
        for row in _rows(batches):
            ids = row["doc_ids"].values.to_numpy()
            size, lists = self._lists(row)
            for q, (short, long) in enumerate(self.queries):
                total, found = self._candidates(size, lists, short, long, least[q])
                if len(found):
                    score, doc = np.concatenate([best[q][0], total[found]]), np.concatenate([best[q][1], ids[found]])
                    top = np.lexsort((doc, -score))[:self.k]
                    best[q] = score[top], doc[top]
                    if len(top) == self.k:
                        least[q] = max(least[q], score[top[-1]])
        yield pa.record_batch([pa.array(np.repeat(np.arange(len(best)), [len(s) for s, _ in best]).astype(np.int32)),
                               pa.array(np.concatenate([d for _, d in best])), pa.array(np.concatenate([s for s, _ in best]))],
                              ["query", "doc_id", "score"])

    def _candidates(self, size: int, lists: dict, short: list[int], long: list[int], least: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores by document, and the documents of a block that reach `least`."""
        summed = self._sums(size, lists, short)
        held = np.flatnonzero(summed)
        by_bound = [lists[t] for t in long if t in lists]
        if len(held):
            by_bound.append((held, summed[held], int(summed.max())))
        by_bound.sort(key=lambda x: x[2])
        reach, aside = 0, 0  # the lists before `aside` add at most `reach` together
        while aside < len(by_bound) and reach + by_bound[aside][2] < least:
            reach += by_bound[aside][2]
            aside += 1
        total = np.zeros(size, np.int64)
        for docs, gain, _ in by_bound[aside:]:
            total[docs] += gain
        found = np.flatnonzero(total)
        for docs, gain, bound in reversed(by_bound[:aside]):
            found = found[total[found] + reach >= least]
            if not len(found):
                break
            at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
            same = docs[at] == found
            total[found[same]] += gain[at[same]]
            reach -= bound
        return total, found[total[found] >= least]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield {name: batch.column(name)[i] for name in batch.schema.names}


def search(docs: DataFrame, queries: DataFrame, k: int = 50, item: str = "item_id") -> DataFrame:
    """The `k` best documents of `docs` (`doc_id`, `text`) for each row of `queries` (the column
    `item` names it, `text`) by score, then `doc_id`: `item`, `rank` from 1, `doc_id`, `score`.
    Documents without a common term are not listed."""
    work = WorkTables(docs.sparkSession, "search")
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    queries = queries.select(item, F.col("text").cast("binary").alias("text")).where("text is not null")
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // PASS_BYTES) or 1
    found = None
    for p in range(passes):
        some = _search_pass(work, docs, queries.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == p), k, item)
        found = some if found is None else found.unionByName(some)
    return found


def _search_pass(work: WorkTables, docs: DataFrame, queries: DataFrame, k: int, item: str) -> DataFrame:
    spark = work.spark
    asked = queries.collect()  # about PASS_BYTES of text
    words, at = word_hashes(pa.array([r["text"] for r in asked], pa.binary()), ALPHANUMERIC)
    vocabulary = np.unique(words)
    if not len(vocabulary):
        return queries.limit(0).select(item, F.lit(0).alias("rank"), *[F.lit(0).cast("long").alias(c) for c in ("doc_id", "score")])
    index = work.save(docs.mapInArrow(_index_blocks(vocabulary), _INDEX))
    corpus = index.select(F.explode("n").alias("n")).agg(F.count_if(F.col("n") > 0).alias("documents"), F.sum("n").alias("words")).first()
    counts = np.zeros(len(vocabulary), np.int64)
    held = index.select(F.inline(F.arrays_zip("terms", "sizes"))).groupBy("terms").agg(F.sum("sizes").alias("n"))
    for r in held.collect():  # at most one row for each term of the queries
        counts[r["terms"]] = r["n"]
    weights = np.array([math.floor(1000 * math.log((2 * corpus.documents + 2) / (2 * df + 1))) for df in counts.tolist()])
    terms = [np.unique(np.searchsorted(vocabulary, words[a:b])) for a, b in zip(at, at[1:])]
    rare = counts <= SHORT_SHARE * corpus.documents
    plan = _Search(weights, [(t[rare[t]].tolist(), t[~rare[t]].tolist()) for t in terms], corpus.documents, corpus.words or 0, k,
                   np.zeros(len(asked), np.int64))

    greatest = Window.partitionBy("query").orderBy(F.desc("score"))
    first = (index.mapInArrow(plan.first_scores, "query int, score long")
             .withColumn("_n", F.row_number().over(greatest)).where(F.col("_n") <= k).where(F.col("_n") == k))
    for r in first.collect():  # one row for each query
        plan.least[r["query"]] = r["score"]
    in_order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    best = (index.mapInArrow(plan.best_documents, "query int, doc_id long, score long")
            .withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= k))
    names = spark.createDataFrame([(i, r[item]) for i, r in enumerate(asked)],
                                  "query int, named " + queries.schema[item].dataType.simpleString())
    return best.join(F.broadcast(names), "query").select(F.col("named").alias(item), "rank", "doc_id", "score")
