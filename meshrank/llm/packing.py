"""Packing documents into training sequences by power-of-two decomposition.

A document's token ids are cut into pieces as long as the powers of two that add up to
their number: first as many of the greatest length as fit, then one for every bit of the
rest. Each piece is a sequence of its own. So no sequence holds two documents, none needs
padding, and a batch is drawn from the sequences of one length.

A store of sequences is a Parquet folder. Each file is sorted by length, so that a reader
of one length skips the row groups of all others. A null text counts as an empty one.
Repeated rows are documents of their own, and an id may be missing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshrank.llm.token_store import text_encoder
from meshrank.llm.words import sliced

END_ID = 1
_PIECE = "doc_id long, start long, length long, doc_tokens long, ids binary"


def power_pieces(counts: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pieces of documents with so many ids each: the document's place in `counts`,
    where the piece starts in it, and its length, long pieces first."""
    sizes = 1 << np.arange(longest.bit_length() - 1, -1, -1)
    times = (counts[:, None] & sizes) // sizes
    times[:, 0] = counts // longest
    owner = np.repeat(np.repeat(np.arange(len(counts)), len(sizes)), times.ravel())
    length = np.repeat(np.tile(sizes, len(counts)), times.ravel())
    ends = np.cumsum(length)
    before = np.cumsum(counts) - counts
    return owner, ends - length - before[owner], length


def write_sequences(docs: DataFrame, tokenizer: str, path: str, longest: int = 2048, end_id: int = END_ID) -> None:
    """Writes the sequences of `docs` (`doc_id`, `text`) to a new store at `path`. No
    sequence is longer than `longest`, a power of two, and `end_id` ends every document.
    `tokenizer`: a file of the tokenizers library that every executor can read."""
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the greatest length must be a power of two")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for part in sliced(batch, "text"):
                coded = [ids + end for ids in encoder.encode([t or "" for t in part.column("text").to_pylist()])]
                counts = np.array([len(c) // 4 for c in coded])
                owner, start, length = power_pieces(counts, longest)
                at, to = (start * 4).tolist(), ((start + length) * 4).tolist()
                ids = [coded[o][a:b] for o, a, b in zip(owner.tolist(), at, to)]
                yield pa.record_batch([part.column("doc_id").take(pa.array(owner)), pa.array(start), pa.array(length),
                                       pa.array(counts[owner]), pa.array(ids, pa.binary())],
                                      ["doc_id", "start", "length", "doc_tokens", "ids"])

    (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, _PIECE).sortWithinPartitions("length")
     .withColumn("sequence_id", F.monotonically_increasing_id())
     .write.option("compression", "zstd").parquet(path))


def read_sequences(spark: SparkSession, path: str) -> DataFrame:
    """The sequences of a store: `sequence_id`, `length`, `ids` (little-endian unsigned 32-bit
    integers), and where they come from: `doc_id`, `start` in it and its `doc_tokens`."""
    return spark.read.schema(_PIECE + ", sequence_id long").parquet(path)
