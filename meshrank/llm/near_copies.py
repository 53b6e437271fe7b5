"""Joins texts whose sets of five-word runs are similar, under several token orders.

Two sets with a Jaccard similarity of 0.75 share one of the first quarter of their tokens,
whatever the order in which all tokens are put. So texts meet only at shared first tokens
of one order, and are compared in full only if they also share first tokens under the
other orders. The first order puts tokens that many texts hold last, so that a common
passage brings few texts together; the others are plain hashes.

Equal sets are one node of the graph. At a shared token, not all pairs are compared: every
node first meets the pivots of its tokens, and nodes found similar become one group. Only
nodes that share a first token and are still in different groups are then compared pair by
pair. So every link between two groups is found, and groups of copies cost what they hold.

A text with fewer than five words is one token; a text without words links with nothing.
Sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType

from meshrank.llm.common import WorkTables
from meshrank.llm.components import connected
from meshrank.llm.words import NOT_SPACE, mixed, shingle_hashes, sliced, word_hashes

#: Similarity in percent, and words in a token.
SIMILAR, WORDS = 75, 5
#: Least length of the parities that are compared before whole sets; a power of two.
PARITY_BITS = 1 << 11
#: 64-bit integers of the shorter parities that rule pairs out where they meet. Of sets with
#: more than _WIDE tokens, which would all look alike there, wider ones meet too.
_SHORT, _WIDE = 8, 700
#: Tokens in at least one of so many texts count as common.
COMMON_SHARE = 1 << 14
#: Tokens that a task counts at once to find common ones.
_RUN_TOKENS = 4_000_000
#: Text bytes whose sets are built at once. Every Python worker keeps what its arrays once took.
_SET_BYTES = 1 << 18
#: Seeds of the orders that the pairs found by the first must also pass.
_ORDERS = (np.uint64(0x51ED270B), np.uint64(0x2545F491))
#: Rounds in which nodes meet pivots before the rest is compared pair by pair, and pivots
#: that a node meets in a round.
_PIVOT_ROUNDS, _PIVOTS = 2, 6
#: Nodes whose texts or sets are fetched by a broadcast of their keys; more are fetched by a
#: shuffle.
_BROADCAST_KEYS = 1_000_000


def first_tokens(size: np.ndarray | int):
    """How many first tokens a set of that size has: what two similar sets can't both miss."""
    return size - -(-SIMILAR * size // 100) + 1


def _sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return shingle_hashes(*word_hashes(texts, NOT_SPACE), WORDS)


def _common_tokens(work: WorkTables, docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Tokens that many texts hold, sorted, with a class that grows with their number.

    A token that is common in all texts is common in some run of texts; of each run, what
    occurs once is left out. At most COMMON_SHARE times the mean set size come out."""

    def often(held: list[np.ndarray], texts: int) -> pa.RecordBatch:
        tokens = np.concatenate(held)
        held.clear()
        tokens.sort()
        # Nearly all tokens occur once; only the others are counted.
        tokens, n = np.unique(tokens[1:][tokens[1:] == tokens[:-1]], return_counts=True)
        n += 1
        keep = n * (2 * COMMON_SHARE) >= texts
        return pa.record_batch([pa.array(tokens[keep].view(np.int64)), pa.array(n[keep])], ["token", "n"])

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, texts = [], 0
        for batch in batches:
            for part in sliced(batch, "text", _SET_BYTES):
                held.append(_sets(part.column("text"))[0])
                texts += len(part)
                if sum(map(len, held)) > _RUN_TOKENS:
                    yield often(held, texts)
                    held, texts = [], 0
        if held:
            yield often(held, texts)

    n_docs = docs.count()
    found = work.save(docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(repeated, "token long, n long")
                      .groupBy("token").agg(F.sum("n").alias("n")).where(F.col("n") * COMMON_SHARE >= n_docs))
    rows = found.toArrow()
    work.drop(found)
    tokens = rows["token"].to_numpy().view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], np.ceil(np.log2(rows["n"].to_numpy()[order] * COMMON_SHARE / max(n_docs, 1) + 1)).astype(np.uint64)


_SET = "struct<size:int,node:long,firsts:array<long>>"


def _digests(work: WorkTables, docs: DataFrame) -> DataFrame:
    """`docs` with `_s`: the size of its set, the set's hash (null if empty) and its first
    tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(_common_tokens(work, docs))

    @F.arrow_udf(_SET)
    def digest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        common, place = shared.value
        for batch in batches:
            parts = []
            for part in sliced(pa.record_batch([batch], ["text"]), "text", _SET_BYTES):
                tokens, at = _sets(part.column(0))
                size = np.diff(at)
                rank = mixed(tokens) >> np.uint64(6)
                if len(common):
                    found = np.minimum(np.searchsorted(common, tokens), len(common) - 1)
                    rank |= np.where(common[found] == tokens, place[found], np.uint64(0)) << np.uint64(58)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(tokens + np.uint64(1)))])
                node = mixed(sums[at[1:]] - sums[at[:-1]] + size.astype(np.uint64))
                taken = np.where(size > 0, first_tokens(size), 0)
                firsts = [tokens[a:b][np.argpartition(rank[a:b], k - 1)[:k]] for a, b, k in zip(at.tolist(), at[1:].tolist(), taken.tolist()) if k]
                flat = np.concatenate(firsts) if firsts else np.zeros(0, np.uint64)
                parts.append(pa.StructArray.from_arrays([
                    pa.array(size.astype(np.int32)), pa.array(node.view(np.int64), mask=size == 0),
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(taken)]).astype(np.int32)), pa.array(flat.view(np.int64)))],
                    ["size", "node", "firsts"]))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct([
                ("size", pa.int32()), ("node", pa.int64()), ("firsts", pa.list_(pa.int64()))]))

    return docs.withColumn("_s", digest.asNondeterministic()(F.col("text").cast("binary")))


def _parities(tokens: np.ndarray) -> bytes:
    """For each place, whether an odd number of the tokens falls there. A token that only
    one of two sets holds changes one bit, so two sets differ in at least as many tokens as
    their parities in bits. There are at least as many places as tokens: with fewer, the
    parities of long texts would hardly differ."""
    places = max(PARITY_BITS, 1 << (len(tokens) - 1).bit_length())
    counts = np.bincount((tokens & np.uint64(places - 1)).astype(np.int64), minlength=places)
    return np.packbits((counts & 1).astype(bool)).tobytes()


def _folded(parities: bytes, size: int) -> bytes:
    """The parities of the same tokens over fewer places, `size` bytes of them."""
    return np.bitwise_xor.reduce(np.frombuffer(parities, np.uint64).reshape(-1, size // 8)).tobytes()


def _wide_bytes(size: int) -> int:
    """Bytes of the wider parities: a place for three in four tokens or more, a power of two.
    Unlike sets then still differ in more places than similar ones may."""
    return max(_SHORT * 8, (1 << (3 * size // 4 - 1).bit_length()) // 8)


def _bits_apart(x: str, y: str) -> Column:
    """In how many bits two `wide` parities differ. The sizes of similar sets are so close
    that one has at most twice the places of the other; then its halves are put together."""
    places = F.least(F.size(x), F.size(y))
    at = lambda c, i: F.when(F.size(c) > places, F.get(c, i).bitwiseXOR(F.get(c, i + places))).otherwise(F.get(c, i))
    return F.aggregate(F.sequence(F.lit(0), places - 1), F.lit(0), lambda n, i: n + F.bit_count(at(x, i).bitwiseXOR(at(y, i))))


@F.arrow_udf(DoubleType())
def _apart(left: pa.Array, right: pa.Array, size_left: pa.Array, size_right: pa.Array) -> pa.Array:
    """The least share of the tokens of two sets that only one of them can hold, as parities
    tell; null if the sets can't be similar."""
    if not len(left):
        return pa.array([], pa.float64())
    pairs = [(x, y) if len(x) == len(y) else tuple(_folded(z, min(len(x), len(y))) for z in (x, y))
             for x, y in zip(left.to_pylist(), right.to_pylist())]
    a, b = (np.frombuffer(b"".join(x), np.uint64) for x in zip(*pairs))
    starts = np.cumsum([0] + [len(x) // 8 for x, _ in pairs[:-1]])
    apart = np.add.reduceat(np.bitwise_count(a ^ b), starts, dtype=np.int64)
    m, n = (x.to_numpy().astype(np.int64) for x in (size_left, size_right))
    may = ((100 + SIMILAR) * apart <= (100 - SIMILAR) * (m + n)) & (100 * np.minimum(m, n) >= SIMILAR * np.maximum(m, n))
    return pa.array(apart / (m + n), mask=~may)


def _summaries(docs: DataFrame, nodes: DataFrame, n: int) -> DataFrame:
    """`node`, the `size` of its set, its `parities` and the parities of fewer, larger places
    (`short`, and `wide` for large sets) for `nodes` (`node`, `key`: the hash of one row whose
    text has the set, `rows`: how often that row occurs)."""

    @F.arrow_udf("struct<size:long,parities:binary,short:array<long>,wide:array<long>>")
    def summary(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = []
            for part in sliced(pa.record_batch([batch], ["text"]), "text", _SET_BYTES):
                flat, at = _sets(part.column(0))
                for a, b in zip(at.tolist(), at[1:].tolist()):
                    parities = _parities(flat[a:b])
                    short = np.bitwise_xor.reduce(np.frombuffer(parities, np.int64).reshape(-1, _SHORT))
                    wide = np.frombuffer(_folded(parities, _wide_bytes(b - a)), np.int64) if b - a > _WIDE else None
                    found.append((b - a, parities, short, wide))
            yield pa.StructArray.from_arrays([
                pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())))],
                ["size", "parities", "short", "wide"])

    texts = docs.select(_row_key().alias("key"), "text")
    found = texts.join(F.broadcast(nodes) if n <= _BROADCAST_KEYS else nodes, "key").select("node", "rows", "text")
    # Only repeated rows have to meet before one of them is taken; all others stay where they are.
    found = found.where("rows = 1").unionByName(found.where("rows > 1").dropDuplicates(["node"]))
    return found.select("node", summary.asNondeterministic()(F.col("text").cast("binary")).alias("_t")).select("node", "_t.*")


@F.arrow_udf(BooleanType())
def _similar(left: pa.Array, right: pa.Array) -> pa.Array:
    """Whether the sets of two texts are similar. Many texts of a batch have the same partner,
    whose set is built once."""
    if not len(left):
        return pa.array([], pa.bool_())
    partners = right.dictionary_encode()
    sets = []
    for part in sliced(pa.record_batch([partners.dictionary], ["text"]), "text", _SET_BYTES):
        flat, at = _sets(part.column(0))
        sets += [flat[a:b] for a, b in zip(at.tolist(), at[1:].tolist())]
    out, partner = [], iter(partners.indices.to_pylist())
    for part in sliced(pa.record_batch([left], ["text"]), "text", _SET_BYTES):
        flat, at = _sets(part.column(0))
        out += [_close(flat[a:b], sets[next(partner)]) for a, b in zip(at.tolist(), at[1:].tolist())]
    return pa.array(out, pa.bool_())


def _close(a: np.ndarray, b: np.ndarray) -> bool:
    most, least = max(len(a), len(b)), min(len(a), len(b))
    if 100 * least < SIMILAR * most or not all(_meet(a, b, seed) for seed in _ORDERS):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= SIMILAR * (len(a) + len(b) - both)


def _meet(a: np.ndarray, b: np.ndarray, seed: np.uint64) -> bool:
    """Whether the sets share a first token under the order that the seed gives."""
    firsts = [np.partition(mixed(x ^ seed), first_tokens(len(x)) - 1)[:first_tokens(len(x))] for x in (a, b)]
    return len(np.intersect1d(*firsts, assume_unique=True)) > 0


def _links(work: WorkTables, docs: DataFrame, nodes: DataFrame, pairs: DataFrame, sets: DataFrame, one_each: bool) -> DataFrame:
    """The similar ones among `pairs` (`a`, `b`). Parities rule most others out before
    any text moves. `one_each`: of the partners that parities leave a node, only the
    nearest is looked at, as that is the likeliest to be similar."""
    side = lambda c: sets.select(F.col("node").alias(c), F.col("size").alias(f"size_{c}"), F.col("parities").alias(f"parities_{c}"))
    near = (pairs.join(side("a"), "a").join(side("b"), "b")
            .select("a", "b", _apart("parities_a", "parities_b", "size_a", "size_b").alias("apart")).where("apart is not null"))
    near = work.save(near.groupBy("a").agg(F.min(F.struct("apart", "b")).alias("_n")).select("a", "_n.b") if one_each else near.drop("apart"))
    few = near.count() <= _BROADCAST_KEYS

    def texts(asked: DataFrame, of: str) -> DataFrame:
        keys = asked.join(nodes.select(F.col("node").alias(of), "key"), of)
        rows = docs.select(_row_key().alias("key"), F.col("text").cast("binary").alias(f"text_{of}"))
        return rows.join(F.broadcast(keys) if few else keys, "key").drop("key")

    # Many nodes meet the same few pivots, whose texts are read once each.
    partners = work.save(texts(near.select("b").distinct(), "b").dropDuplicates(["b"]))
    links = work.save(texts(near, "a").join(partners, "b").where(_similar("text_a", "text_b")).select("a", "b").distinct())
    work.drop(near, partners)
    return links


def _grouped(work: WorkTables, docs: DataFrame) -> DataFrame:
    """Per row of `docs`: `key` (see `_row_key`), `doc_id`, `size` of its set and `root`, the
    same for all texts of a group and null for texts without words."""
    rows = work.save(_digests(work, docs.select("doc_id", "text")).select("doc_id", _row_key().alias("key"), "_s.*"))
    firsts = rows.select("node", F.explode("firsts").alias("token"))
    # Saved apart, so that the files of two large shuffles never lie on disk together.
    shared = work.save(firsts.groupBy("token").agg(F.min("node").alias("low"), F.max("node").alias("high"))
                       .where("low != high").select("token"))
    # `met`: at how many tokens a node meets others.
    lists = work.save(firsts.join(shared, "token").groupBy("node").agg(F.collect_set("token").alias("tokens"))
                      .select("node", F.size("tokens").cast("long").alias("met"), F.explode("tokens").alias("token")))
    digests, rows = rows, work.save(rows.drop("firsts"))
    work.drop(digests, shared)
    nodes = work.save(rows.join(lists.select("node").distinct(), "node").groupBy("node", "key").agg(F.count("*").alias("rows"))
                      .groupBy("node").agg(F.min(F.struct("key", "rows")).alias("_first")).select("node", "_first.*"))
    sets = work.save(_summaries(docs, nodes, nodes.count()))

    links, groups = None, None
    for turn in range(_PIVOT_ROUNDS + 1):
        member = lists.select("token", "node", "met", F.col("node").alias("root")) if groups is None else (
            lists.join(groups, "node", "left").select("token", "node", "met", F.coalesce("root", "node").alias("root")))
        member = work.save(member)
        seeds = [turn * _PIVOTS + i for i in range(_PIVOTS)] if turn < _PIVOT_ROUNDS else []
        # Edited copies of a text may all be similar to it but not to each other. It meets others
        # at more tokens than they do, so that the first pivot is likely to be that text.
        drawn = [F.min(F.struct(F.xxhash64("node", F.lit(s)) if s % _PIVOTS else -F.col("met"), "root", "node")).alias(f"p{s}") for s in seeds]
        if seeds:
            ends = member.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias("high"), *drawn).where("low != high")
            # Texts with many tokens in common draw the same pivots at most of them.
            pivots = F.array(*[F.struct(F.lit(s).alias("seed"), f"p{s}.root", f"p{s}.node") for s in seeds])
            met = (member.join(ends.select("token", pivots.alias("_p")), "token").select("node", "root", F.explode("_p").alias("p"))
                   .where("root != p.root").groupBy("node", "p.seed", F.col("p.node").alias("pivot")).count())
            pairs = met.groupBy(F.col("node").alias("a"), "seed").agg(F.max_by("pivot", F.struct("count", "pivot")).alias("b")).select("a", "b").distinct()
        else:
            short = [F.get("short", F.lit(i)).alias(f"q{i}") for i in range(_SHORT)]
            # A pair may share hundreds of tokens. Of tokens that the same nodes hold, one is enough.
            same = [F.bit_xor(F.xxhash64("node", F.lit(i))).alias(f"same{i}") for i in range(2)]
            ends = (member.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias("high"), *same).where("low != high")
                    .groupBy("same0", "same1").agg(F.min("token").alias("token")))
            open_ = work.save(member.drop("met").join(ends.select("token"), "token").join(sets.select("node", "size", "wide", *short), "node"))
            other = open_.select("token", *[F.col(c).alias(f"_{c}") for c in open_.columns if c != "token"])
            apart = sum(F.bit_count(F.col(f"q{i}").bitwiseXOR(F.col(f"_q{i}"))).cast("long") for i in range(_SHORT))
            most = (100 - SIMILAR) * (F.col("size") + F.col("_size"))
            near = ((F.col("root") < F.col("_root")) & (SIMILAR * F.greatest("size", "_size") <= 100 * F.least("size", "_size"))
                    & ((100 + SIMILAR) * apart <= most)
                    & (F.col("wide").isNull() | F.col("_wide").isNull() | ((100 + SIMILAR) * _bits_apart("wide", "_wide") <= most)))
            pairs = open_.join(other, (open_.token == other.token) & near).select(F.col("node").alias("a"), F.col("_node").alias("b")).distinct()
        new = _links(work, docs, nodes, pairs, sets, one_each=turn < _PIVOT_ROUNDS)
        work.drop(member)
        if new.isEmpty():
            continue
        links = new if links is None else links.unionByName(new)
        groups = connected(work, links)
    if groups is None:
        groups = docs.sparkSession.createDataFrame([], "node long, root long")
    return rows.join(groups, "node", "left").select("key", "doc_id", "size", F.coalesce("root", "node").alias("root"))


def _row_key():
    return F.xxhash64("doc_id", "text")


def _keyed(docs: DataFrame) -> DataFrame:
    """Whole rows as `doc` beside their `key`, so that no column name can clash."""
    return docs.select(F.struct("*").alias("doc"), _row_key().alias("key"))


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """`docs` with `n_shingles`, the size of its set, and `component_id`, the smallest
    `doc_id` that links lead to, its own included. Columns of these names are replaced."""
    docs = docs.drop("n_shingles", "component_id")
    found = _grouped(WorkTables(docs.sparkSession, "near-copies"), docs)
    least = found.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    found = (found.join(least, "root", "left").groupBy("key")
             .agg(F.max("size").cast("long").alias("n_shingles"), F.max(F.coalesce("least", "doc_id")).alias("component_id")))
    return _keyed(docs).join(found, "key").select("doc.*", "n_shingles", "component_id")


def without_near_copies(docs: DataFrame) -> DataFrame:
    """`docs` with one row of each group of near copies: that with the smallest `doc_id`.
    Texts without words belong to no group; of their rows, only repeated ones go."""
    found = _grouped(WorkTables(docs.sparkSession, "near-copies"), docs)
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    kept = found.where("root is not null").groupBy("root").agg(F.min(first).alias("first")).select("first.key")
    kept = kept.unionByName(found.where("root is null").select("key")).distinct()
    return _keyed(docs).join(kept, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")
