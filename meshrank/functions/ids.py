"""Column expressions for vertex types and global ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meshrank.schema import VERTEX_TYPES


def type_name(code: Column | str, types: tuple[str, ...] = VERTEX_TYPES) -> Column:
    """Type code (from 1) to type name; anything else, null included, to null."""
    code = F.col(code) if isinstance(code, str) else code
    expr = None
    for c, n in enumerate(types, 1):
        expr = F.when(code == c, F.lit(n)) if expr is None else expr.when(code == c, F.lit(n))
    return expr


def type_code(name: Column | str, types: tuple[str, ...] = VERTEX_TYPES) -> Column:
    """Type name to type code; unknown names to null."""
    name = F.col(name) if isinstance(name, str) else name
    expr = None
    for c, n in enumerate(types, 1):
        expr = (F.when(name == n, F.lit(c)) if expr is None else expr.when(name == n, F.lit(c)))
    return expr


def global_id(vt: Column | str, local_id: Column | str, block: int) -> Column:
    """local_id + k * block, where k is the type code."""
    vt = F.col(vt) if isinstance(vt, str) else vt
    local_id = F.col(local_id) if isinstance(local_id, str) else local_id
    return local_id + vt.cast("long") * F.lit(block).cast("long")


def code_of_global_id(gid: Column | str, block: int) -> Column:
    """Type code recovered from a global id's block; null outside [block, 5 * block)."""
    gid = F.col(gid) if isinstance(gid, str) else gid
    k = F.floor(gid / F.lit(block)).cast("int")
    return F.when((gid >= F.lit(block)) & (gid < F.lit(block * (len(VERTEX_TYPES) + 1))), k)


def outside_block(local_id: Column | str, block: int) -> Column:
    """True where a local id cannot be placed in a block of the given size."""
    local_id = F.col(local_id) if isinstance(local_id, str) else local_id
    return (local_id < 0) | (local_id >= F.lit(block))
