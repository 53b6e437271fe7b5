"""Exact nearest neighbours among binary codes by multi-index hashing.

A code is an array of 64-bit words, cut into segments; every segment's value is an index
key. Two codes at distance d agree to within d / segments bits in at least one segment. So
a query first looks up its own segment values, then those one bit off, then two, and so on.
After radius r, all codes within segments * (r + 1) - 1 bits have been seen and compared; a
query is done once its k-th neighbour lies within that distance. Segments are so wide that a
value holds some thousand codes: all queries that look it up are compared with them at once.

Rows without a vector or id are left out, and repeated rows count once. Of codes with fewer
words than others, the missing words count as zero. Equal codes are one index entry per row
up to the k + 1 smallest ids, which is all that a list of k neighbours can hold. Up to
`FEW_CODES` codes are compared with every query directly.
"""

from __future__ import annotations

import itertools
import math
from functools import partial, reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meshrank.llm.common import WorkTables

WORD_BITS = 64
FEW_CODES = 128
#: Codes that a segment value should hold; with more codes in all, segments grow wider.
BUCKET_CODES = 2000
LEAST_BITS = 4
#: Codes of one segment value that are compared in one task.
PART_CODES = 50_000
COMPARED_AT_ONCE = 4_000_000


def sign_code(vector: str) -> Column:
    """A vector's signs as bits, one for each dimension, in words of 64."""
    bit = F.transform(vector, lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.expr("1L"), (i % WORD_BITS).cast("int")))
                      .otherwise(F.expr("0L")))
    starts = F.sequence(F.lit(1), F.greatest(F.size(vector), F.lit(1)), F.lit(WORD_BITS))
    return F.when(F.col(vector).isNotNull(), F.transform(starts, lambda at: F.aggregate(
        F.slice(bit, at, F.lit(WORD_BITS)), F.expr("0L"), lambda a, b: a.bitwiseOR(b))))


def nearest_codes(queries: DataFrame, codes: DataFrame, k: int = 10) -> DataFrame:
    """For every query (`id`, `code`), its `k` nearest other rows of `codes` (`id`, `code`)
    by Hamming distance, then id: `id`, `rank` from 1, `neighbor`, `distance`."""
    work = WorkTables(codes.sparkSession, "hamming")
    codes = codes.where("id is not null and code is not null").select("id", "code")
    queries = queries.where("id is not null and code is not null").select("id", "code")
    words = codes.union(queries).agg(F.max(F.size("code"))).first()[0] or 1
    even = F.concat("code", F.array_repeat(F.expr("0L"), F.lit(words) - F.size("code")))
    codes, queries = (df.withColumn("code", even).distinct() for df in (codes, queries))
    by_code = Window.partitionBy("code").orderBy("id")
    kept = work.save(codes.withColumn("_n", F.row_number().over(by_code)).where(F.col("_n") <= k + 1).drop("_n"))
    asked = work.save(queries.select(F.col("code").alias("query")).distinct())
    rows = kept.count()
    best = _compared(asked, kept, words) if rows <= FEW_CODES else _searched(work, asked, kept, words, rows, k)
    own = Window.partitionBy("_row").orderBy("distance", "neighbor")
    found = best.select(F.col("query").alias("code"), F.col("id").alias("neighbor"), "distance")
    return (queries.withColumn("_row", F.struct("id", "code")).join(found, "code").where(F.col("neighbor") != F.col("id"))
            .withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k)
            .select("id", "rank", "neighbor", "distance"))


def _off(words: int) -> list[Column]:
    """The bits in which `query` and `code` differ, word by word."""
    return [F.col("query")[w].bitwiseXOR(F.col("code")[w]) for w in range(words)]


def _compared(asked: DataFrame, kept: DataFrame, words: int) -> DataFrame:
    """Every query with every one of a few codes: `query`, `id`, `distance`."""
    distance = reduce(add, [F.bit_count(x) for x in _off(words)])
    return asked.join(F.broadcast(kept)).select("query", "id", distance.alias("distance"))


def _searched(work: WorkTables, asked: DataFrame, kept: DataFrame, words: int, rows: int, k: int) -> DataFrame:
    """The k + 1 nearest codes of every query: `query`, `id`, `distance`."""
    per_word = WORD_BITS // max(LEAST_BITS, round(math.log2(rows / BUCKET_CODES)))
    cuts = [round(WORD_BITS * s / per_word) for s in range(per_word + 1)]
    spans = [(w, a, b - a) for w in range(words) for a, b in zip(cuts, cuts[1:])]
    key, names = ["s", "v", "part"], [f"w{w}" for w in range(words)]

    def keyed(df: DataFrame) -> DataFrame:
        values = [F.shiftrightunsigned(names[w], at).bitwiseAND(F.lit((1 << width) - 1)) for w, at, width in spans]
        return df.select("*", F.posexplode(F.array(*values)).alias("s", "v"))

    def split(df: DataFrame, code: str) -> DataFrame:
        return df.select(*[c for c in df.columns if c != code], *[F.col(code)[w].alias(n) for w, n in enumerate(names)])

    # A bucket of very many codes is cut into parts, and each part meets the bucket's queries on its own.
    index = keyed(split(kept, "code"))
    parts = work.save(index.groupBy("s", "v").agg(F.ceil(F.count("*") / PART_CODES).alias("parts")))
    index = work.save(index.join(F.broadcast(parts), ["s", "v"]).withColumn("part", F.pmod(F.xxhash64("id", *names), "parts")).drop("parts"))
    found = T.StructType([*(T.StructField(n, T.LongType()) for n in names), kept.schema["id"], T.StructField("distance", T.IntegerType())])
    closest = Window.partitionBy("query").orderBy("distance", "id")
    best, open_ = None, split(asked, "query").withColumn("far", F.lit(WORD_BITS * words))
    for radius in range(max(width for _, _, width in spans) + 1):
        masks = kept.sparkSession.createDataFrame(
            [(s, sum(1 << b for b in on)) for s, (_, _, width) in enumerate(spans) for on in itertools.combinations(range(width), radius)],
            "s int, flip long")
        probes = (keyed(open_).join(F.broadcast(masks), "s").withColumn("v", F.col("v").bitwiseXOR(F.col("flip"))).drop("flip")
                  .join(F.broadcast(parts), ["s", "v"]).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts"))
        new = (index.groupBy(*key).cogroup(probes.groupBy(*key)).applyInPandas(partial(_bucket_nearest, spans=spans, radius=radius, k=k), found)
               .select(F.array(*names).alias("query"), "id", "distance"))
        new = new if best is None else best.unionByName(new)
        best = work.save(new.withColumn("_n", F.row_number().over(closest)).where(F.col("_n") <= k + 1).drop("_n"))
        covered = len(spans) * (radius + 1) - 1
        if covered >= WORD_BITS * words:
            break
        # A query with k + 1 codes goes on only for codes as near as the last of them.
        full = best.groupBy("query").agg(F.count("*").alias("n"), F.max("distance").alias("_far")).where(F.col("n") > k)
        left = asked.join(full, "query", "left").where(F.col("_far").isNull() | (F.col("_far") > covered))
        open_ = work.save(split(left.select("query", F.coalesce("_far", F.lit(WORD_BITS * words)).alias("far")), "query"))
        if open_.isEmpty():
            break
    return best


def _bucket_nearest(codes: pd.DataFrame, probes: pd.DataFrame, spans: list[tuple[int, int, int]], radius: int, k: int) -> pd.DataFrame:
    """The k + 1 codes of a bucket nearest to each query that looks it up, no farther than `far`.

    A code is returned only where it is first met: in the first of its nearest segments."""
    names = [f"w{w}" for w in range(spans[-1][0] + 1)]
    out = [pd.DataFrame({**{n: np.empty(0, np.int64) for n in names}, "id": codes["id"].iloc[:0], "distance": np.empty(0, np.int32)})]
    if len(codes) and len(probes):
        codes, segment = codes.sort_values("id"), probes["s"].iloc[0]
        known = [codes[n].to_numpy(np.int64).view(np.uint64) for n in names]
        step = max(1, COMPARED_AT_ONCE // len(codes))
        for start in range(0, len(probes), step):
            some = probes.iloc[start:start + step]
            asked = [some[n].to_numpy(np.int64).view(np.uint64) for n in names]
            gap = sum(np.bitwise_count(q[:, None] ^ c).astype(np.uint8 if len(names) < 4 else np.int32) for q, c in zip(asked, known))
            far = some["far"].to_numpy(np.int64)
            many = np.flatnonzero(np.count_nonzero(gap <= far[:, None], axis=1) > k + 1)
            far[many] = np.partition(gap[many], k, axis=1)[:, k] if len(many) else far[many]
            query, code = np.nonzero(gap <= far[:, None])
            distance = gap[query, code]
            order = np.lexsort((code, distance, query))
            query, code, distance = query[order], code[order], distance[order]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            off = [q[query] ^ c[code] for q, c in zip(asked, known)]
            apart = np.array([np.bitwise_count((off[w] >> np.uint64(at)) & np.uint64((1 << width) - 1)) for w, at, width in spans])
            first = (place <= k) & (apart.min(axis=0) == radius) & (apart.argmin(axis=0) == segment)
            out.append(pd.DataFrame({**{n: some[n].to_numpy()[query[first]] for n in names}, "id": codes["id"].to_numpy()[code[first]],
                                     "distance": distance[first].astype(np.int32)}))
    return pd.concat(out[1:] or out, ignore_index=True)
