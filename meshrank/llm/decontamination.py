"""Finds benchmark passages in documents with a Wu-Manber search over words.

A passage is a run of `window` words of a benchmark item, or the whole item if it is
shorter. The search reads the document's words through a window of the passages'
length. A table tells for each pair of words at the window's end how far the window may
move without missing a passage; most pairs occur in no passage and let it move by
almost its own length. Where the pair ends a passage, the passages with that ending are
compared word by word.

Words are 64-bit hashes of runs of digits, lower-cased ASCII letters and characters
beyond ASCII. Null texts have no words. Items without an id mark words but are not named.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshrank.llm.common import WorkTables
from meshrank.llm.words import ALPHANUMERIC, mixed, word_hashes

#: Text of benchmark items that is searched for in one pass over the documents; a larger
#: benchmark takes more passes.
PASS_BYTES = 32 << 20

_TABLE_BITS = 20
#: Words that one cursor of the search covers; all cursors of a batch move together.
_LANE = 64


class Passages:
    """Passages of one length with their shift table and ending buckets."""

    def __init__(self, words: np.ndarray, items: np.ndarray):
        """`words`: a row per passage; `items`: the position of its item."""
        self.length = words.shape[1]
        self.block = min(2, self.length)
        order = np.argsort(self._ends(words, self.length - 1), kind="stable")
        self.words, self.items = words[order], items[order]
        self.endings = self._ends(self.words, self.length - 1)
        most = self.length - self.block + 1
        self.shift = np.full(1 << _TABLE_BITS, most, np.int64)
        for end in range(self.block - 1, self.length):
            slots = self._slots(self._ends(self.words, end))
            np.minimum.at(self.shift, slots, self.length - 1 - end)

    def _ends(self, words: np.ndarray, end: int) -> np.ndarray:
        return self._pair(words[:, end - self.block + 1], words[:, end])

    @staticmethod
    def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return mixed(a * np.uint64(3) + b)

    @staticmethod
    def _slots(h: np.ndarray) -> np.ndarray:
        return (h >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    def search(self, words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First words of the occurrences, and the passages found there. `at`: where
        each text's words start."""
        lanes = np.arange(self.length - 1, len(words), _LANE)
        ends = np.minimum(lanes + _LANE, len(words))
        spots, keys = [], []
        while len(lanes):
            h = self._pair(words[lanes - self.block + 1], words[lanes])
            step = self.shift[self._slots(h)]
            hit = step == 0
            spots.append(lanes[hit])
            keys.append(h[hit])
            lanes = lanes + np.maximum(step, 1)
            live = lanes < ends
            lanes, ends = lanes[live], ends[live]
        spot = np.concatenate(spots) if spots else np.zeros(0, np.int64)
        key = np.concatenate(keys) if keys else np.zeros(0, np.uint64)
        low, high = np.searchsorted(self.endings, key), np.searchsorted(self.endings, key, side="right")
        n = high - low
        first = np.repeat(spot, n) - self.length + 1
        passage = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
        same = np.ones(len(first), bool)
        for k in range(self.length):
            same[same] = words[first[same] + k] == self.words[passage[same], k]
        first, passage = first[same], passage[same]
        text = np.searchsorted(at, first, side="right") - 1
        whole = first + self.length <= at[text + 1]
        return first[whole], passage[whole]


def build_passages(texts: list[bytes | None], window: int) -> list[Passages]:
    words, at = word_hashes(pa.array(texts, pa.binary()), ALPHANUMERIC)
    by_length: dict[int, list] = {}
    for item, (a, b) in enumerate(zip(at, at[1:])):
        if b > a:
            runs = np.lib.stride_tricks.sliding_window_view(words[a:b], min(window, b - a))
            by_length.setdefault(runs.shape[1], []).append((runs, np.full(len(runs), item)))
    return [Passages(np.concatenate([r for r, _ in x]), np.concatenate([i for _, i in x])) for x in by_length.values()]


_RESULT = "struct<n_words:long,hit_words:array<int>,items:array<string>>"


def _finder(ids: list[str | None], passages: list[Passages]):
    found_type = pa.struct([("n_words", pa.int64()), ("hit_words", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))])

    def find(texts: pa.Array) -> pa.Array:
        words, at = word_hashes(texts, ALPHANUMERIC)
        cover, pairs = np.zeros(len(words) + 1, np.int64), []
        for group in passages:
            first, passage = group.search(words, at)
            np.add.at(cover, first, 1)
            np.add.at(cover, first + group.length, -1)
            pairs.append(np.stack([np.searchsorted(at, first, side="right") - 1, group.items[passage]], 1))
        hit = np.flatnonzero(np.cumsum(cover[:-1]) > 0)
        cuts = np.searchsorted(hit, at)
        pairs = np.unique(np.concatenate(pairs), axis=0) if pairs else np.zeros((0, 2), np.int64)
        edges = np.searchsorted(pairs[:, 0], np.arange(len(at)))
        return pa.array([
            {"n_words": int(at[i + 1] - at[i]), "hit_words": (hit[cuts[i]:cuts[i + 1]] - at[i]).astype(np.int32),
             "items": sorted({ids[j] for j in pairs[edges[i]:edges[i + 1], 1] if ids[j] is not None})}
            for i in range(len(texts))], found_type)

    return find


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """`docs` with a column `leak`: `n_words`, `hit_words` (positions of the words that
    lie in an occurrence of a passage) and `items` (ids of the items found, sorted as
    strings). A column of that name in `docs` is replaced."""
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), F.col("text").cast("binary").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // PASS_BYTES + 1
    sc, work, out = docs.sparkSession.sparkContext, None, docs.drop("leak")
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == k).collect()
        shared = sc.broadcast(([r.id for r in part], build_passages([r.text for r in part], window)))

        @F.arrow_udf(_RESULT)
        def leak(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            find = _finder(*shared.value)
            for batch in texts:
                yield by_slices(batch, find)

        found = leak.asNondeterministic()(F.col("text").cast("binary"))
        if passes == 1:
            return out.withColumn("leak", found)
        out = out.withColumn("_now", found)
        if k:
            out = out.withColumn("leak", F.struct(
                "leak.n_words", F.array_sort(F.array_union("leak.hit_words", "_now.hit_words")).alias("hit_words"),
                F.array_sort(F.array_union("leak.items", "_now.items")).alias("items"))).drop("_now")
        else:
            out = out.withColumnRenamed("_now", "leak")
        work = work or WorkTables(docs.sparkSession, "decontamination")
        out = work.save(out)
    return out


def by_slices(texts: pa.Array, function) -> pa.Array:
    """Applies `function` to the texts in runs of bounded size."""
    from meshrank.llm.words import sliced

    parts = [function(b.column(0)) for b in sliced(pa.record_batch([texts], ["text"]), "text")]
    return pa.concat_arrays(parts) if parts else function(texts)
