"""Words of UTF-8 texts as 64-bit hashes, for whole Arrow batches at a time.

The functions run inside Spark tasks. They work on the bytes of a text column
(cast to binary), so that a batch is hashed with a few array operations instead
of a Python step per word. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that belong to words when words are whatever stands between white space
#: (space, tab, line feed, vertical tab, form feed, carriage return).
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: Bytes that belong to words made of digits, lower-case ASCII letters and every
#: character beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

#: Text bytes handled at once; bounds the memory that the arrays of a task take.
SLICE_BYTES = 2 << 20

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits; one to one."""
    h = h ^ (h >> np.uint64(32))
    h = h * _B
    h = h ^ (h >> np.uint64(32))
    h = h * _B
    return h ^ (h >> np.uint64(32))


def sliced(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in runs whose texts hold about `size` bytes; a longer text
    is a run of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    runs = np.cumsum(sizes, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(runs)) + 1).tolist(), len(sizes)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts one after the other, and where each text starts (with
    the end of the last). `lower` maps A-Z to a-z and nothing else."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    at = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=at[1:])
    joined = b"".join(x for x in texts.to_pylist() if x)
    return np.frombuffer(joined.lower() if lower else joined, np.uint8), at


def word_hashes(texts: pa.Array, inside: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, text by text, and where each text's words start (with
    the end of the last). `inside` says which bytes belong to words."""
    data, at = text_bytes(texts, lower)
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    own = inside[data]
    first = own.copy()
    first[1:] &= ~own[:-1]
    edges = at[:-1][np.diff(at) > 0]
    first[edges] = own[edges]
    last = own.copy()
    last[:-1] &= ~own[1:]
    last[edges[1:] - 1] = own[edges[1:] - 1]
    starts = np.flatnonzero(first)
    left = np.flatnonzero(last) + 1 - starts
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray((n + 1,), "<u8", padded, strides=(1,))
    h = left.astype(np.uint64) * _A
    rows, begin, rest = np.arange(len(starts)), starts, left
    while len(rows):
        part = eights[begin]
        short = np.minimum(rest, 8).astype(np.uint64)
        part &= np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - short * np.uint64(8))
        h[rows] = mixed(h[rows] ^ part) + _A
        more = rest > 8
        rows, begin, rest = rows[more], begin[more] + 8, rest[more] - 8
    return h, np.searchsorted(starts, at)


def shingle_hashes(words: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of `size` words of each text, sorted within the text, and
    where each text's runs start. A text with fewer words, but not none, has one run
    of all its words, which equals no longer run."""
    counts = np.diff(at)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), n)
    out_at = np.concatenate([[0], np.cumsum(n)])
    begin = np.arange(len(text)) - out_at[:-1][text] + at[:-1][text]
    h = np.zeros(len(text), np.uint64)
    taken = np.minimum(counts[text], size)
    for k in range(size):
        live = k < taken
        h[live] = mixed(h[live] * _A + words[begin[live] + k] + np.uint64(k + 1))
    keep = np.ones(len(h), bool)
    for a, b in zip(out_at[:-1].tolist(), out_at[1:].tolist()):
        h[a:b].sort()
    keep[1:] = h[1:] != h[:-1]
    keep[out_at[:-1][n > 0]] = True
    return h[keep], np.concatenate([[0], np.cumsum(keep)])[out_at]
