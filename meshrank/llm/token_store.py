"""Token ids in directly addressable codes: any token is read without decoding others.

The ids of a block are cut into 8-bit chunks. Level 0 holds the lowest chunk of every id
and a bit that says whether more follow; level 1 holds the next chunk of those that go on,
and so forth. To follow an id to the next level, one counts the set bits before its own,
which a directory of counts makes a constant effort.

A store is a Parquet folder. Each row is a block: a run of whole documents in ascending id
order (ties by text, rows without an id first), with the documents' ids, the ends of their
tokens in the block, the codes, and how many ids stand before the block in its partition.

A null text counts as empty. Every document ends with END_ID. A control string of the
tokenizer inside a text becomes its id, as the tokenizers library does by itself.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshrank.llm.words import sliced

END_ID = 0
#: Set bits are counted in advance for every so many bytes of a bitmap.
_STEP = 64
#: Text that goes into one block.
_BLOCK_BYTES = 2 << 20
#: Words whose ids are at hand; as many again are held from before, until room is needed.
_HELD_WORDS = 400_000
_ONES = np.array([bin(i).count("1") for i in range(256)], np.uint8)


def pack_ids(ids: np.ndarray) -> bytes:
    """Directly addressable codes of the ids (below 2**32)."""
    parts, rest = [], ids.astype(np.uint32)
    while len(rest):
        goes_on = rest > 255
        bits = np.packbits(goes_on, bitorder="little")
        ranks = np.concatenate([[0], np.cumsum(np.add.reduceat(_ONES[bits], np.arange(0, len(bits), _STEP), dtype=np.uint32))[:-1]])
        parts += [np.uint32(len(rest)).tobytes(), rest.astype(np.uint8).tobytes(), bits.tobytes(), ranks.astype("<u4").tobytes()]
        rest = rest[goes_on] >> np.uint32(8)
    return b"".join(parts)


class PackedIds:
    """Reads codes that `pack_ids` made."""

    def __init__(self, codes: bytes):
        self.levels, at = [], 0
        while at < len(codes):
            n = int.from_bytes(codes[at:at + 4], "little")
            size = -(-n // 8)
            chunks = np.frombuffer(codes, np.uint8, n, at + 4)
            bits = np.frombuffer(codes, np.uint8, size, at + 4 + n)
            ranks = np.frombuffer(codes, "<u4", -(-size // _STEP), at + 4 + n + size)
            self.levels.append((chunks, bits, ranks))
            at += 4 + n + size + 4 * len(ranks)

    def __len__(self) -> int:
        return len(self.levels[0][0]) if self.levels else 0

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = 0
        for level, (chunks, bits, ranks) in enumerate(self.levels):
            value |= int(chunks[i]) << 8 * level
            byte, bit = divmod(i, 8)
            if not bits[byte] >> bit & 1:
                break
            step = byte // _STEP
            i = int(ranks[step]) + int(_ONES[bits[step * _STEP:byte]].sum()) + int(_ONES[bits[byte] & ((1 << bit) - 1)])
        return value

    def all(self) -> np.ndarray:
        """Every id, as unsigned 32-bit integers."""
        value = np.zeros(0, np.uint32)
        for chunks, bits, _ in reversed(self.levels):
            low = chunks.astype(np.uint32)
            low[np.unpackbits(bits, count=len(chunks), bitorder="little").astype(bool)] |= value << np.uint32(8)
            value = low
        return value


class _Words(dict):
    """Ids of pieces of text that follow a space. A piece that is looked up for the first time
    gets room for its ids, which is filled once all `new` ones are known."""

    def __init__(self, older: dict[str, bytes | None]):
        self.older, self.new = older, {}

    def __missing__(self, word: str) -> bytes | bytearray | None:
        if word in self.new:
            return self.new[word]
        if word in self.older:
            ids = self[word] = self.older[word]
        elif word and not word[0].isspace() and not word[-1].isspace():
            ids = self.new[word] = bytearray()
        else:
            ids = self[word] = None  # next to other white space, a space is no place to cut
        return ids


class _Encoder:
    """The tokenizer's ids of whole texts, with the ids of frequent words kept.

    No token of a byte-level tokenizer spans a space between two other characters, so a
    text may be cut there, and most words have been seen before."""

    _CUT = re.compile(r"(?<=\S) (?=\S)")

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._controls = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Only the first token of a word that follows a space holds that space.
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self._opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self._opens[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self.words = _Words({})

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _learn(self, new: Iterable[str]) -> None:
        words = list(new)
        for at in range(0, len(words), 20_000):
            some = words[at:at + 20_000]
            ids = np.array(self.tokenizer.encode_batch_fast([" " + " ".join(some)], add_special_tokens=False)[0].ids, "<u4")
            starts = (np.append(np.flatnonzero(self._opens[ids]), len(ids)) * 4).tolist()
            ids = ids.tobytes()
            self.words.update(zip(some, (ids[a:b] for a, b in zip(starts, starts[1:])), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        whole = [i for i, t in enumerate(texts) if any(c in t for c in self._controls)]
        if whole:
            found = iter(self.encode([t for i, t in enumerate(texts) if i not in set(whole)]))
            apart = dict(zip(whole, self._ids([texts[i] for i in whole])))
            return [apart[i] if i in apart else next(found) for i in range(len(texts))]
        cut = [t.split(" ") for t in texts]
        if len(self.words) > _HELD_WORDS:
            self.words = _Words(dict(self.words))
        firsts, found = self._ids([words[0] for words in cut]), []
        parts = [[first, *map(self.words.__getitem__, words[1:])] for first, words in zip(firsts, cut)]
        self._learn(self.words.new)
        for word, room in self.words.new.items():
            room[:] = self.words[word]
        self.words.new = {}
        for text, words, ids in zip(texts, cut, parts):
            try:
                if len(words) > 1 and (not words[0] or words[0][-1].isspace()):
                    raise TypeError
                found.append(b"".join(ids))
            except TypeError:
                found.append(b"".join(self._ids([w if not i else " " + w for i, w in enumerate(self._CUT.split(text))])))
        return found


@functools.cache
def text_encoder(path: str) -> _Encoder:
    """The encoder of a tokenizer file. A worker process keeps it, with the words it
    knows, for all of its tasks."""
    return _Encoder(path)


_BLOCK = "part int, before long, doc_ids array<long>, ends array<long>, codes binary"


def write_tokens(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Encodes the texts of `docs` (`doc_id`, `text`) into a new store at `path`.
    `tokenizer`: a file of the tokenizers library that every executor can read."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, before = text_encoder(tokenizer), 0
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            for part in sliced(batch, "text", _BLOCK_BYTES):
                coded = [ids + end for ids in encoder.encode([t or "" for t in part.column("text").to_pylist()])]
                ids = np.frombuffer(b"".join(coded), "<u4")
                yield pa.record_batch([
                    pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([before], pa.int64()),
                    pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                    pa.array([np.cumsum([len(c) // 4 for c in coded])], pa.list_(pa.int64())),
                    pa.array([pack_ids(ids)], pa.binary())], ["part", "before", "doc_ids", "ends", "codes"])
                before += len(ids)

    (docs.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInArrow(blocks, _BLOCK).write.option("compression", "zstd").parquet(path))


def token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of a store with `start`, the number of ids before each."""
    blocks = spark.read.schema(_BLOCK).parquet(path)
    # One number per partition comes to the driver.
    parts = blocks.groupBy("part").agg(F.max(F.col("before") + F.element_at("ends", -1)).alias("n")).orderBy("part").collect()
    shifts = spark.createDataFrame([(r.part, b) for r, b in zip(parts, itertools.accumulate((r.n for r in parts), initial=0))],
                                   "part int, _shift long")
    return blocks.join(F.broadcast(shifts), "part").withColumn("start", F.col("before") + F.col("_shift")).drop("_shift")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a store: `doc_id`, `start` (ids of all documents before it),
    `n_tokens` with the end id, and `ids` (little-endian unsigned 32-bit integers)."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                one = {c: batch.column(c)[row] for c in ("doc_ids", "ends", "codes", "start")}
                ids = PackedIds(one["codes"].as_py()).all().astype("<u4")
                ends = one["ends"].values.to_numpy()
                starts = np.concatenate([[0], ends[:-1]])
                for at in range(0, len(ends), 1000):
                    some = slice(at, at + 1000)
                    yield pa.record_batch([
                        one["doc_ids"].values[some], pa.array(one["start"].as_py() + starts[some]), pa.array(ends[some] - starts[some]),
                        pa.array([ids[a:b].tobytes() for a, b in zip(starts[some], ends[some])], pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])

    return token_blocks(spark, path).mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
