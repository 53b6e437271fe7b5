"""Suffix order of a sequence of integers by the difference-cover method (period 3).

Suffixes at two of every three places are sorted by their first three symbols and named by
rank. If names repeat, the sequence of names is sorted the same way. The order of the other
third follows from one symbol and a known rank, and both parts are merged.
"""

from __future__ import annotations

import numpy as np


def _keys(*columns: np.ndarray) -> np.ndarray:
    """One number per row, ordered like the rows that the columns form, the first column
    counting most."""
    key = columns[0].astype(np.uint64)
    for column in columns[1:]:
        width = int(column.max(initial=0)).bit_length()
        if int(key.max(initial=0)).bit_length() + width > 64:
            key = np.unique(key, return_inverse=True)[1].astype(np.uint64)
        key = key << np.uint64(width) | column.astype(np.uint64)
    return key


def suffix_ranks(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Places of all suffixes of `symbols` (all above 0) in their order, as far as at least their
    first `depth` symbols tell; suffixes that agree so far stand side by side."""
    n = len(symbols)
    s = np.concatenate([symbols, np.zeros(5, symbols.dtype)]).astype(np.int64)
    sample = np.concatenate([np.arange(1, n + 1, 3), np.arange(2, n + 2, 3)])
    keys = _keys(s[sample], s[sample + 1], s[sample + 2])
    order = np.argsort(keys)
    keys = keys[order]
    names = np.empty(len(sample), np.int64)
    names[order] = np.cumsum(np.concatenate([[True], keys[1:] != keys[:-1]]))
    if depth > 3 and names.max() < len(names):
        names = suffix_ranks(names, -(-depth // 3) + 1) + 1
        order[names - 1] = np.arange(len(names))
    rank = np.zeros(n + 5, np.int64)
    rank[sample] = names
    sampled = sample[order]
    sampled = sampled[sampled < n]
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(_keys(s[rest], rank[rest + 1]))]
    # How many sampled suffixes of either kind are smaller than each of the rest.
    m = len(rest)
    ones, twos = (np.concatenate([rest, sampled[sampled % 3 == r]]) for r in (1, 2))
    first, second = _keys(s[ones], rank[ones + 1]), _keys(s[twos], s[twos + 1], rank[twos + 2])
    below = np.searchsorted(np.sort(first[m:]), first[:m]) + np.searchsorted(np.sort(second[m:]), second[:m])
    # Suffixes that agree may be ordered differently by both; none may take another's place.
    places = np.arange(m) + np.maximum.accumulate(below)
    free = np.ones(n, bool)
    free[places] = False
    out = np.zeros(n, np.int64)
    out[rest] = places
    out[sampled] = np.flatnonzero(free)
    return out
