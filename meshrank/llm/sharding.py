"""Places documents on shards through a lookup table filled by permutations.

The shards take turns in claiming slots of a table of prime size, each in its own
order of preference. Every shard ends up with the same number of slots, give or take
one, and when a shard joins or leaves, few slots change hands. A document's slot is a
hash of its id, so its place is one lookup in a small broadcast table.

Rows with the same id share a shard. Rows without an id are spread by their other
short columns, so that they don't pile up on one shard.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A prime well above the number of shards times 100, which keeps shares within 1%.
SLOTS = 65_537


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """For every slot, the position of its shard in `shards`."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct, at least one, and no more than the slots")
    starts, steps = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        starts.append(int.from_bytes(digest[:8], "little") % slots)
        steps.append(int.from_bytes(digest[8:16], "little") % (slots - 1) + 1)
    table, free = [-1] * slots, slots
    while free:
        for shard in range(len(shards)):
            while table[starts[shard]] >= 0:
                starts[shard] = (starts[shard] + steps[shard]) % slots
            table[starts[shard]] = shard
            free -= 1
            if not free:
                break
    return table


def place(docs: DataFrame, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """`docs` with the column `shard`, the name of each row's shard; a column of that
    name in `docs` is replaced."""
    spread = [c for c in ("lang", "source", "n_chars") if c in docs.columns]
    key = F.xxhash64("doc_id", *[F.when(F.col("doc_id").isNull(), F.col(c)) for c in spread])
    table = docs.sparkSession.createDataFrame(
        [(slot, shards[s]) for slot, s in enumerate(lookup_table(shards, slots))], "slot long, shard string")
    return (docs.drop("shard").select(F.struct("*").alias("doc"), F.pmod(key, F.lit(slots)).alias("slot"))
            .join(F.broadcast(table), "slot").select("doc.*", "shard"))
