"""Scores texts with a byte model: context-tree weighting over all context depths.

Every byte is eight binary decisions. For each decision, each context (the bytes before,
up to DEPTH of them) has a Krichevsky-Trofimov estimate, and the estimates of all depths
are mixed with the weights that context-tree weighting gives them: a deeper context counts
as far as it told the training texts better than the shallower one.

Counts cover all training texts, and every context that occurs in them is kept. A byte run
(a context of DEPTH bytes and the next byte) has one probability. Runs whose latest
SUBTREE context bytes agree form a subtree, and subtrees are weighed side by side in tasks;
only the contexts shorter than that, whose number doesn't depend on the corpus, are mixed on
the driver. Tasks that score texts hold the probabilities of the most frequent runs; only the
places in a text where another run stands are joined with its probability.

Texts are modelled with A-Z lower-cased and with an end mark, so probabilities of all texts
sum to 1. Null texts count as empty; an empty text costs its end mark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meshrank.llm.common import WorkTables
from meshrank.llm.words import NOT_SPACE, sliced, text_bytes, word_hashes

DEPTH = 6
SUBTREE = 3
#: Words that make up at least one in WORD_SHARE training words are looked up in the
#: tasks; rarer ones go through a join.
WORD_SHARE = 1 << 20
#: Ends a text; no UTF-8 text holds this byte.
_END = 255
#: Text bytes counted at once; every byte takes about 50 while it is worked on. Fewer are scored
#: at once, as the held runs take room too.
_SLICE_BYTES, _SCORED_BYTES = 2 << 20, 1 << 19
#: Byte runs whose probabilities every task holds; rarer ones go through a join.
HELD_RUNS = 1 << 21
#: Stands for no byte run; runs have seven bytes.
_NO_RUN = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Byte runs weighed at once; a subtree stays together.
_WEIGHED_RUNS = 400_000
_END_WORD = np.uint64(0)


def _marked(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes with DEPTH end marks before, between and after them, and where
    each text starts."""
    data, at = text_bytes(texts, lower=True)
    n = len(at) - 1
    out = np.full(len(data) + DEPTH * (n + 1), _END, np.uint8)
    out[np.arange(len(data)) + DEPTH * (1 + np.repeat(np.arange(n), np.diff(at)))] = data
    return out, at[:-1] + DEPTH * np.arange(1, n + 1)


def _coded(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions that the model predicts: each text's bytes and its end mark."""
    n = sizes + 1
    return np.arange(n.sum()) + np.repeat(starts - np.cumsum(n) + n, n)


def _runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The byte run at every predicted position (the context from its latest byte to its
    earliest, then the next byte), and how many each text has."""
    data, starts = _marked(texts)
    sizes = np.diff(np.append(starts, len(data))) - DEPTH
    spots = _coded(data, starts, sizes)
    runs = data[spots].astype(np.uint64)
    for back in range(1, DEPTH + 1):
        runs |= data[spots - back].astype(np.uint64) << np.uint64(8 * (DEPTH + 1 - back))
    return runs, sizes + 1


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of byte runs and of words."""
    held = {False: [], True: []}

    def merged(word: bool) -> tuple[np.ndarray, np.ndarray]:
        keys, n = (np.concatenate(x) for x in zip(*held[word]))
        order = np.argsort(keys, kind="stable")
        keys, n = keys[order], n[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        return keys[first], np.add.reduceat(n, first)

    def out(word: bool) -> pa.RecordBatch:
        keys, n = merged(word)
        held[word] = []
        return pa.record_batch([pa.array(np.full(len(keys), word)), pa.array(keys.view(np.int64)), pa.array(n)], ["word", "key", "n"])

    for batch in batches:
        for part in sliced(batch, "text", _SLICE_BYTES):
            texts = part.column("text")
            grams, _ = _runs(texts)
            words, _ = word_hashes(texts, NOT_SPACE)
            words = np.append(words, np.full(len(texts), _END_WORD))
            for word, keys in ((False, grams), (True, words)):
                keys, n = np.unique(keys, return_counts=True)
                held[word].append((keys, n))
                if len(held[word]) > 4:
                    held[word] = [merged(word)]
                    if len(held[word][0][0]) > 2_000_000:
                        yield out(word)
    for word in held:
        if held[word]:
            yield out(word)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    shift = np.ones_like(x)
    for k in range(6):
        shift *= x + k
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3) - np.log(shift)


def _levels(keys: np.ndarray, n: np.ndarray, count: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray | None]]:
    """Sorted byte runs and their counts, then the same with one context byte less each time,
    and the place of each run's shorter form in the next level."""
    keys, n, out = keys.astype(np.int64), n.astype(np.float64), []
    for _ in range(count - 1):
        shorter, up = np.unique(keys >> 16 << 8 | keys & 255, return_inverse=True)
        out.append((keys, n, up))
        keys, n = shorter, np.bincount(up, n)
    return [*out, (keys, n, None)]


def _weighed(levels: list, bit: int, below: np.ndarray | None = None) -> list[dict[str, np.ndarray]]:
    """The nodes that decide on `bit`, level by level from the longest contexts: the bits
    before it, with a context. `below`: what the first level's longer contexts told."""
    out: list[dict[str, np.ndarray]] = []
    for level, (keys, n, _) in enumerate(levels):
        names = keys >> (8 - bit)
        new = np.concatenate([[True], names[1:] != names[:-1]])
        first, own = np.flatnonzero(new), np.cumsum(new) - 1
        every = np.add.reduceat(n, first)
        one = np.add.reduceat(n * (keys >> (7 - bit) & 1), first)
        if out:
            out[-1]["up"] = own[levels[level - 1][2][out[-1]["first"]]]
            below = np.bincount(out[-1]["up"], out[-1]["weighted"], len(first))
        estimate = _log_gamma(every - one + 0.5) + _log_gamma(one + 0.5) - _log_gamma(every + 1) - np.log(np.pi)
        weighted, share = estimate, np.ones(len(first))
        if below is not None:
            weighted = np.logaddexp(estimate, below) - np.log(2)
            share = np.exp(estimate - np.log(2) - weighted)
        out.append({"names": names[first], "first": first, "own": own, "weighted": weighted, "share": share, "p": (one + 0.5) / (every + 1)})
    return out


def _mixed(nodes: list[dict[str, np.ndarray]], found: np.ndarray | float, left: np.ndarray | float) -> tuple[np.ndarray, np.ndarray]:
    """At each node of the longest contexts, the probability of a one as far as mixed and the
    weight that is left for longer contexts; `found` and `left` are the same above the
    shortest ones."""
    for level in reversed(nodes):
        if "up" in level:
            found, left = found[level["up"]], left[level["up"]]
        found, left = found + left * level["share"] * level["p"], left * (1 - level["share"])
    return found, left


def _shorter_names(names: np.ndarray, bit: int) -> np.ndarray:
    return names >> (8 + bit) << bit | names & ((1 << bit) - 1)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted byte runs as rows of whole subtrees."""
    held, size = [], 0

    def out(keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array([keys.tobytes()], pa.binary()), pa.array([n.tobytes()], pa.binary())], ["keys", "n"])

    for batch in batches:
        held.append((batch.column("key").to_numpy(), batch.column("n").to_numpy()))
        size += batch.num_rows
        if size > _WEIGHED_RUNS:
            keys, n = (np.concatenate(x) for x in zip(*held))
            tree = keys >> 8 * (DEPTH + 1 - SUBTREE)
            cut = np.searchsorted(tree, tree[-1])
            if cut:
                yield out(keys[:cut], n[:cut])
            held, size = [(keys[cut:], n[cut:])], len(keys) - cut if cut else 0
    if held:
        keys, n = (np.concatenate(x) for x in zip(*held))
        if len(keys):
            yield out(keys, n)


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list]]:
    for batch in batches:
        for keys, n in zip(batch.column("keys"), batch.column("n")):
            keys, n = (np.frombuffer(x.as_buffer(), np.int64) for x in (keys, n))
            yield keys, _levels(keys, n, DEPTH - SUBTREE + 1)


def _told(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the subtrees told the nodes right above them."""
    for _, levels in _unpacked(batches):
        for bit in range(8):
            top = _weighed(levels, bit)[-1]
            names, up = np.unique(_shorter_names(top["names"], bit), return_inverse=True)
            yield pa.record_batch([pa.array(np.full(len(names), bit, np.int32)), pa.array(names), pa.array(np.bincount(up, top["weighted"]))],
                                  ["bit", "name", "told"])


def _probabilities(work: WorkTables, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The work table that the result reads, and `key`, `n` and `log10`, the logarithm of its last byte's probability, for all
    byte runs (`key`, `n`); runs that no training text holds have n = 0."""
    tree = F.shiftright("key", 8 * (DEPTH + 1 - SUBTREE))
    packed = work.save(runs.groupBy("key").agg(F.sum("n").alias("n")).repartition(tree).sortWithinPartitions("key")
                       .mapInArrow(_packed, "keys binary, n binary"))
    told = packed.mapInArrow(_told, "bit int, name long, told double").groupBy("bit", "name").agg(F.sum("told").alias("told")).toArrow()

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, levels in _unpacked(batches):
            last, n, _ = levels[-1]
            found, up = np.unique(last >> 16 << 8 | last & 255, return_inverse=True)
            yield pa.record_batch([pa.array(found), pa.array(np.bincount(up, n))], ["key", "n"])

    top = packed.mapInArrow(short, "key long, n double").groupBy("key").agg(F.sum("n").alias("n")).toArrow().sort_by("key")
    above = []
    if top.num_rows:
        levels = _levels(top["key"].to_numpy(), top["n"].to_numpy(), SUBTREE)
        for bit in range(8):
            own = told.filter(pc.equal(told["bit"], bit)).sort_by("name")
            nodes = _weighed(levels, bit, own["told"].to_numpy())
            above.append((nodes[0]["names"], *_mixed(nodes, 0.0, 1.0)))
    shared = work.spark.sparkContext.broadcast(above)

    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, levels in _unpacked(batches):
            n, log10 = levels[0][1].astype(np.int64), np.zeros(len(keys))
            for bit, (names, found, left) in enumerate(shared.value):
                nodes = _weighed(levels, bit)
                up = np.searchsorted(names, _shorter_names(nodes[-1]["names"], bit))
                one = _mixed(nodes, found[up], left[up])[0][nodes[0]["own"]]
                log10 += np.log10(np.where(keys >> (7 - bit) & 1, one, 1 - one))
            for start in range(0, len(keys), 100_000):
                part = slice(start, start + 100_000)
                yield pa.record_batch([pa.array(keys[part]), pa.array(n[part]), pa.array(log10[part].astype(np.float32))], ["key", "n", "log10"])

    return packed, packed.mapInArrow(finished, "key long, n long, log10 float")


def _frequent(runs: DataFrame) -> Column:
    """A condition on `n` that the most frequent of the byte runs meet, at most HELD_RUNS."""
    size = F.floor(8 * F.log2("n"))
    held, least = 0, None
    for row in sorted(runs.groupBy(size.alias("size")).count().collect(), reverse=True):
        held += row["count"]
        if held > HELD_RUNS:
            break
        least = row["size"]
    return F.lit(False) if least is None else size >= least


def _table(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash table of distinct byte runs: each lies at the first place free from its hash on,
    earlier ones first."""
    places = 1 << (2 * len(keys) + 1).bit_length()
    held, value = np.full(places, _NO_RUN), np.zeros(places, np.float32)
    left, at = np.arange(len(keys)), _place(keys, places)
    while len(left):
        free = np.flatnonzero(held[at] == _NO_RUN)
        _, first = np.unique(at[free], return_index=True)
        put = free[first]
        held[at[put]], value[at[put]] = keys[left[put]], values[left[put]]
        left, at = np.delete(left, put), (np.delete(at, put) + 1) & (places - 1)
    return held, value


def _place(keys: np.ndarray, places: int) -> np.ndarray:
    return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(65 - places.bit_length())).astype(np.int64)


def _looked_up(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The value of each byte run, 0 if the table doesn't hold it, and where those stand."""
    held, value = table
    at = _place(keys, len(held))
    found = held[at]
    out = value[at].astype(np.float64)
    left, missing = np.flatnonzero(found != keys), []
    at, found = at[left], found[left]
    while len(left):
        none = found == _NO_RUN
        missing.append(left[none])
        left, at = left[~none], (at[~none] + 1) & (len(held) - 1)
        found = held[at]
        hit = found == keys[left]
        out[left[hit]] = value[at[hit]]
        left, at, found = left[~hit], at[~hit], found[~hit]
    missing = np.sort(np.concatenate(missing)) if missing else np.zeros(0, np.int64)
    out[missing] = 0
    return out, missing


_SCORED = "struct<n_bytes:long,n_tokens:long,n_known:long,usual:double,rare:array<long>,score:double,runs:array<long>>"


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """`docs` with what the model learned from `training` (both have a `text`) says:
    `n_tokens`, `n_known`, `train_tokens`, `base_score` (word frequencies with one added),
    `score` (the byte model's log10 probability) and `bits_per_byte`. Columns of these names in
    `docs` are replaced."""
    spark = docs.sparkSession
    work = WorkTables(spark, "context-tree")
    text = F.col("text").cast("binary")
    counts = work.save(training.select(text.alias("text")).mapInArrow(_statistics, "word boolean, key long, n long")
                       .groupBy("word", "key").agg(F.sum("n").alias("n")))
    words = counts.where("word").select("key", "n")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    usual = words.where(F.col("n") * WORD_SHARE >= tokens).toArrow()
    order = np.argsort(usual["key"].to_numpy().view(np.uint64))
    shared = spark.sparkContext.broadcast((
        usual["key"].to_numpy().view(np.uint64)[order], np.log10(usual["n"].to_numpy()[order] + 1.0)))
    runs = counts.where("not word").select("key", "n")
    packed, probabilities = _probabilities(work, runs)
    held = probabilities.where(_frequent(runs)).toArrow().sort_by([("n", "descending"), ("key", "ascending")])
    table = spark.sparkContext.broadcast(_table(held["key"].to_numpy().view(np.uint64), held["log10"].to_numpy()))
    work.drop(packed)

    @F.arrow_udf(_SCORED)
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known, weight = shared.value
        for batch in batches:
            parts = []
            for part in sliced(pa.record_batch([batch], ["text"]), "text", _SCORED_BYTES):
                texts = part.column(0)
                hashes, at = word_hashes(texts, NOT_SPACE)
                n = np.diff(at)
                sizes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
                at = at + np.arange(len(at))
                hashes = np.insert(hashes, np.cumsum(n), _END_WORD)
                place = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
                found = known[place] == hashes if len(known) else np.zeros(len(hashes), bool)
                value = np.where(found, weight[place], 0.0) if len(known) else np.zeros(len(hashes))
                rare = np.flatnonzero(~found)
                coded, n_coded = _runs(texts)
                coded_at = np.concatenate([[0], np.cumsum(n_coded)])
                log10, unheld = _looked_up(table.value, coded)
                parts.append(pa.StructArray.from_arrays([
                    sizes, pa.array(n + 1), pa.array(np.add.reduceat(found, at[:-1], dtype=np.int64)),
                    pa.array(np.add.reduceat(value, at[:-1])),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, at).astype(np.int32)), pa.array(hashes[rare].view(np.int64))),
                    pa.array(np.add.reduceat(log10, coded_at[:-1])),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(unheld, coded_at).astype(np.int32)), pa.array(coded[unheld].view(np.int64)))],
                    ["n_bytes", "n_tokens", "n_known", "usual", "rare", "score", "runs"]))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct([
                ("n_bytes", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                ("usual", pa.float64()), ("rare", pa.list_(pa.int64())), ("score", pa.float64()), ("runs", pa.list_(pa.int64()))]))

    names = ["n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"]
    rows = work.save(docs.drop(*names).withColumn("_s", scored.asNondeterministic()(text)).drop("text")
                     .withColumn("_row", F.monotonically_increasing_id()))
    asked = rows.select("_row", F.explode("_s.runs").alias("key"))
    packed, probabilities = _probabilities(work, runs.unionByName(asked.select("key", F.lit(0).cast("long").alias("n"))))
    scores = work.save(asked.join(probabilities, "key").groupBy("_row").agg(F.sum("log10").alias("_score")))
    work.drop(packed)
    rare = (rows.select("_row", F.explode("_s.rare").alias("key")).join(words, "key")
            .groupBy("_row").agg(F.count("*").alias("_known"), F.sum(F.log10(F.col("n") + 1.0)).alias("_rare")))
    n_known = F.coalesce("_known", F.lit(0))
    score = F.col("_s.score") + F.coalesce("_score", F.lit(0.0))
    every = float(np.log10(tokens + distinct + 1))
    return rows.join(scores, "_row", "left").join(rare, "_row", "left").select(
        *[c for c in rows.columns if c not in ("_row", "_s")], "_s.n_tokens", (F.col("_s.n_known") + n_known).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("_s.usual") + F.coalesce("_rare", F.lit(0.0)) - F.col("_s.n_tokens") * every).alias("base_score"), score.alias("score"),
        (-score * float(np.log2(10)) / F.greatest("_s.n_bytes", F.lit(1))).alias("bits_per_byte"))
