"""Removes long strings that occur more than once, by suffix sorting.

Every string of LENGTH bytes has a landmark: the run of GRAM bytes in it with the smallest
hash. Equal strings have equal landmarks, so strings meet only where their landmarks do,
and text whose landmarks occur once is never moved. All strings with the same landmark
occurrence form one stretch of text. Equal stretches are kept once with their count. The
others are put into suffix order by the difference-cover method, landmark by landmark, and
neighbours in that order are compared byte by byte. Stretches that agree with no other around
their landmark are left out of the sort. Where the stretches of one landmark are
too many to be sorted together, their strings are counted by 128-bit hashes instead, which
spreads them over all tasks.

Null texts count as empty. Texts shorter than LENGTH hold no such string and stay whole.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshrank.llm.common import WorkTables
from meshrank.llm.suffixes import suffix_ranks
from meshrank.llm.words import mixed, sliced, text_bytes

LENGTH, GRAM = 400, 48
#: Repeated landmarks that tasks keep at hand to leave other text out; if there are more,
#: all stretches go to the sort.
_KNOWN_LANDMARKS = 4_000_000
#: Bytes that are put into suffix order at once. A landmark's stretches stay together; if they
#: alone are more than this, their strings are counted by hash.
_SORT_BYTES = 2_000_000
#: Text bytes whose landmarks are looked for at once, so that their arrays stay small.
_SLICE_BYTES = 1 << 18
#: Step between the runs of text around a landmark that are compared before the sort.
_STEP = (LENGTH - GRAM) // 8


def _least_in_windows(x: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The last place of the smallest value in every run of `width` values: the first run
    with each place, and the places."""
    least, span = x, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    rest = width - span
    least = np.minimum(least[:len(least) - rest], least[rest:])
    newest = least == x[width - 1:]
    first = np.flatnonzero(newest | np.concatenate([[True], least[1:] != least[:-1]]))
    place = first + width - 1
    # Only where the smallest value has left the run, the next one is looked for.
    left = np.flatnonzero(~newest[first])
    place[left] -= np.lib.stride_tricks.sliding_window_view(x, width)[first[left], ::-1].argmin(axis=1)
    return first, place


def _gram_hashes(data: np.ndarray, width: int = GRAM, seed: int = 1) -> np.ndarray:
    """Hashes of all runs of `width` bytes (8 or more), built by doubling."""
    eights = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    h, span = mixed(eights + np.uint64(seed)), 8
    while span * 2 <= width:
        h = mixed(h[:-span] * np.uint64(3) + h[span:])
        span *= 2
    rest = width - span
    return mixed(h[:len(h) - rest] * np.uint64(5) + h[rest:]) if rest else h


def _stretches(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """The landmarks of texts that lie one after the other and start at `at`: the text's
    number, the landmark's hash, the first and one past the last start of the strings that
    have it, and its place."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), *np.zeros((3, 0), np.int64)
    hashes = _gram_hashes(data)
    change, place = _least_in_windows(hashes, LENGTH - GRAM + 1)
    first = np.union1d(change, at[:-1][np.diff(at) >= LENGTH])
    place = place[np.searchsorted(change, first, side="right") - 1]
    text = np.searchsorted(at, first, side="right") - 1
    # No string reaches into the next text.
    last = at[text + 1] - LENGTH + 1
    end = np.minimum(np.append(first[1:], len(data)), last)
    own = first < last
    return text[own], hashes[place[own]], first[own], end[own], place[own]


def _landmarks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in sliced(batch, "text", _SLICE_BYTES):
            yield pa.record_batch([pa.array(_stretches(*text_bytes(part.column("text")))[1].view(np.int64))], ["landmark"])


def _repeated_starts(stretches: list[bytes], starts: list[int]) -> list[np.ndarray]:
    """For each stretch, which of its strings occur elsewhere in these stretches."""
    joined = np.frombuffer(b"".join(s + bytes(8) for s in stretches), np.uint8)
    begin = np.concatenate([[0], np.cumsum([len(s) + 8 for s in stretches])])
    ranks = suffix_ranks(joined.astype(np.int64) + 1, LENGTH)
    n = np.array(starts)
    spots = np.arange(n.sum()) + np.repeat(begin[:-1] - np.cumsum(n) + n, n)
    order = np.argsort(ranks[spots], kind="stable")
    a, b = spots[order[:-1]], spots[order[1:]]
    eights = np.ndarray((len(joined) - 7,), "<u8", joined, strides=(1,))
    same = np.arange(len(a))
    for k in range(0, LENGTH, 8):
        same = same[eights[a[same] + k] == eights[b[same] + k]]
    found = np.zeros(len(spots), bool)
    found[order[same]] = found[order[same + 1]] = True
    return np.split(found, np.cumsum(n)[:-1])


def _around(landmark: int, data: bytes, mark: int) -> list[int]:
    """Hashes of the runs around the landmark, one of which lies in each string of the
    stretch. Equal strings have their landmark in the same place, so they share that run."""
    begins = [mark - k * _STEP for k in range((LENGTH - GRAM) // _STEP)]
    return [hash((landmark, k, data[a:a + LENGTH - _STEP])) for k, a in enumerate(begins) if 0 <= a <= len(data) - LENGTH + _STEP]


def _sorted_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come landmark by landmark. Landmarks are gathered until there is enough to sort."""
    held: list[tuple[int, int, int, bytes, list[int]]] = []
    size, last = 0, None

    def out() -> pa.RecordBatch:
        # Strings of one stretch differ (their landmark lies elsewhere in each), so a
        # stretch that shares no run with another needs no sort.
        alike = Counter(run for h in held for run in h[4])
        several = [i for i, h in enumerate(held) if any(alike[run] > 1 for run in h[4])]
        masks = [np.zeros(h[1], bool) for h in held]
        if several:
            found = _repeated_starts([held[i][3] for i in several], [held[i][1] for i in several])
            for i, mask in zip(several, found):
                masks[i] = mask
        packed = [np.packbits(m | (h[2] > 1)).tobytes() for m, h in zip(masks, held)]
        return pa.record_batch([pa.array([h[0] for h in held], pa.int64()), pa.array(packed, pa.binary())], ["stretch", "mask"])

    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("landmark", "stretch", "starts", "n", "bytes", "mark")]
        for landmark, stretch, starts, n, data, mark in zip(*columns):
            if landmark != last and size > _SORT_BYTES:
                yield out()
                held, size = [], 0
            held.append((stretch, starts, n, data, _around(landmark, data, mark)))
            size, last = size + len(data), landmark
    if held:
        yield out()


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two hashes of every string of the stretches."""
    for batch in batches:
        for stretch, starts, n, data in zip(*(batch.column(c).to_pylist() for c in ("stretch", "starts", "n", "bytes"))):
            text = np.frombuffer(data, np.uint8)
            a, b = (_gram_hashes(text, LENGTH, seed).view(np.int64) for seed in (1, 1 << 40))
            yield pa.record_batch([pa.array(a), pa.array(b), pa.array(np.full(starts, stretch)), pa.array(np.arange(starts, dtype=np.int32)),
                                   pa.array(np.full(starts, starts, np.int32)), pa.array(np.full(starts, n))], ["a", "b", "stretch", "start", "starts", "n"])


def _masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = []
        for starts, found in zip(batch.column("starts").to_pylist(), batch.column("found").to_pylist()):
            mask = np.zeros(starts, bool)
            mask[found] = True
            packed.append(np.packbits(mask).tobytes())
        yield pa.record_batch([batch.column("stretch"), pa.array(packed, pa.binary())], ["stretch", "mask"])


def _counted(work: WorkTables, once: DataFrame) -> DataFrame:
    """Masks of stretches with a repeated string, without bringing a landmark's stretches together."""
    strings = work.save(once.select("stretch", "starts", "n", "bytes")
                        .mapInArrow(_strings, "a long, b long, stretch long, start int, starts int, n long"))
    repeated = strings.groupBy("a", "b").agg(F.sum("n").alias("n")).where("n > 1").select("a", "b")
    masks = work.save(strings.join(repeated, ["a", "b"], "left_semi").groupBy("stretch")
                      .agg(F.first("starts").alias("starts"), F.collect_list("start").alias("found"))
                      .mapInArrow(_masks, "stretch long, mask binary"))
    work.drop(strings)
    return masks


def _covered(data: np.ndarray, at: np.ndarray, runs: pa.ListArray) -> np.ndarray:
    """Which bytes of the texts, which start at `at`, are covered by a repeated string of
    their runs (`place`, `starts`, `mask`)."""
    text = pc.list_parent_indices(runs).to_numpy()
    place, _, mask = runs.flatten().flatten()
    packed, begin = text_bytes(mask)
    # Masks are filled up with zeros, so every bit that is set is the start of a string.
    bits = np.flatnonzero(np.unpackbits(packed))
    run = np.searchsorted(begin, bits // 8, side="right") - 1
    starts = (at[text] + place.to_numpy())[run] + bits - begin[run] * 8
    change = np.zeros(len(data) + 1, np.int64)
    change[starts] += 1
    change[starts + LENGTH] -= 1
    return np.cumsum(change[:-1]) > 0


def remove_repeats(docs: DataFrame) -> DataFrame:
    """`docs` with `repeats`: `n_bytes`, `removed` (starts and ends of the removed runs, in
    bytes, one after the other) and `kept` (the remaining bytes). A byte is removed if a
    string of LENGTH bytes that covers it also starts elsewhere in any text. A column named
    `repeats` is replaced."""
    spark = docs.sparkSession
    work = WorkTables(spark, "repeats")
    key = F.xxhash64("text")
    texts = docs.select(key.alias("key"), F.col("text").cast("binary").alias("text"))
    known = work.save(texts.mapInArrow(_landmarks, "landmark long").groupBy("landmark").count().where("count > 1").select("landmark"))
    few = known.count() <= _KNOWN_LANDMARKS
    shared = spark.sparkContext.broadcast(np.sort(known.toArrow()["landmark"].to_numpy().view(np.uint64)) if few else None)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "place", "landmark", "stretch", "starts", "bytes", "mark"]
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.int32()]
        rows, repeated = [], shared.value

        def out() -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for part in (p for batch in batches for p in sliced(batch, "text", _SLICE_BYTES)):
            joined, at = text_bytes(part.column("text"))
            text, marks, first, end, place = _stretches(joined, at)
            if repeated is not None:
                spot = np.minimum(np.searchsorted(repeated, marks), max(len(repeated) - 1, 0))
                own = repeated[spot] == marks if len(repeated) else np.zeros(len(marks), bool)
                text, marks, first, end, place = text[own], marks[own], first[own], end[own], place[own]
            keys = part.column("key").to_numpy()[text]
            for key, a, b, start, mark, offset in zip(*(c.tolist() for c in (keys, first, end, first - at[text], marks.view(np.int64), place - first))):
                data = joined[a:b + LENGTH - 1].tobytes()
                name = int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "little", signed=True)
                rows.append((key, start, mark, name, b - a, data, offset))
            if len(rows) > 10_000:
                yield out()
                rows = []
        if rows:
            yield out()

    found = work.save(texts.mapInArrow(cut, "key long, place int, landmark long, stretch long, starts int, bytes binary, mark int"))
    large = work.save(found.select("landmark", "stretch", "starts").distinct().groupBy("landmark")
                      .agg(F.sum(F.col("starts") + LENGTH - 1).alias("size")).where(F.col("size") > _SORT_BYTES).select("landmark"))

    def once(rows: DataFrame) -> DataFrame:
        return rows.groupBy("landmark", "stretch").agg(F.count("*").alias("n"), F.first("starts").alias("starts"), F.first("bytes").alias("bytes"), F.first("mark").alias("mark"))

    # Every large landmark has more than _SORT_BYTES of text, so they are few.
    small = found.join(F.broadcast(large), "landmark", "left_anti")
    masks = work.save(once(small).repartition("landmark").sortWithinPartitions("landmark")
                      .select("landmark", "stretch", "starts", "n", "bytes", "mark").mapInArrow(_sorted_stretches, "stretch long, mask binary"))
    if not large.isEmpty():
        masks = masks.unionByName(_counted(work, once(found.join(F.broadcast(large), "landmark"))))
    runs = (found.select("key", "place", "starts", "stretch").distinct().join(masks, "stretch")
            .groupBy("key").agg(F.collect_list(F.struct("place", "starts", "mask")).alias("_runs")))

    @F.arrow_udf("struct<n_bytes:long,removed:array<int>,kept:binary>")
    def apart(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kind = pa.struct([("n_bytes", pa.int64()), ("removed", pa.list_(pa.int32())), ("kept", pa.binary())])
        for texts, runs in batches:
            rows = []
            for part in sliced(pa.record_batch([texts, runs], ["text", "runs"]), "text", _SLICE_BYTES):
                data, at = text_bytes(part.column("text"))
                gone = _covered(data, at, part.column("runs"))
                for a, b in zip(at.tolist(), at[1:].tolist()):
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone[a:b], [False]])))
                    rows.append((b - a, edges.astype(np.int32), data[a:b][~gone[a:b]].tobytes()))
            yield pa.array([dict(zip(("n_bytes", "removed", "kept"), r)) for r in rows], kind)

    # Whole rows travel as one column, so that no name in `docs` can clash.
    return (docs.drop("repeats").select(F.struct("*").alias("doc"), key.alias("key")).join(runs, "key", "left")
            .select("doc.*", apart.asNondeterministic()(F.col("doc.text").cast("binary"), F.col("_runs")).alias("repeats")))
