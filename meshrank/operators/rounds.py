"""The parts of one ranking round, as DataFrame operators.

A round maps scores ``s`` to ``s2``:

* every directed edge sends ``s(src) * w`` (co-author), ``s(src) / w`` (authorship,
  both directions) or ``s(src)`` (all other relations);
* ``raw(v)`` is the sum of what ``v`` receives, or ``s(v)`` if nothing arrives
  (a received sum of 0 still replaces ``s(v)``);
* ``s2(v) = raw(v) / sum of raw over v's type``.

Scores here are keyed by ``vt`` (type code) and ``local_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meshrank.functions.ids import type_name
from meshrank.functions.skew import join_by_key
from meshrank.schema import RELATIONS, TYPE_CODE, VERTEX_TYPES


def message(score: Column, weight: Column, divide: Column) -> Column:
    """What one edge sends: the source's score divided by or multiplied by the weight."""
    return F.when(divide, score / weight).otherwise(score * weight)


def typed_directed_edges(edges: DataFrame) -> DataFrame:
    """Add ``src_vt, dst_vt, divide`` to ``rel, is_reverse, src, dst, weight`` edges."""
    src_vt, dst_vt, divide = None, None, None
    for rel in RELATIONS:
        fwd = (F.col("rel") == rel.name) & ~F.col("is_reverse")
        rev = (F.col("rel") == rel.name) & F.col("is_reverse")
        s, d = F.lit(TYPE_CODE[rel.src_type]), F.lit(TYPE_CODE[rel.dst_type])
        src_vt = (F.when(fwd, s) if src_vt is None else src_vt.when(fwd, s)).when(rev, d)
        dst_vt = (F.when(fwd, d) if dst_vt is None else dst_vt.when(fwd, d)).when(rev, s)
        is_div = F.col("rel") == rel.name
        if rel.rule == "divide":
            divide = is_div if divide is None else divide | is_div
    return edges.withColumns({"src_vt": src_vt, "dst_vt": dst_vt, "divide": divide})


def edge_messages(edges: DataFrame, scores: DataFrame) -> DataFrame:
    """Each directed edge with the message its source sends.

    ``edges``: ``rel, is_reverse, src, dst, weight``; ``scores``: ``vt, local_id,
    score``. Returns ``rel, is_reverse, src, dst, msg``; an authorship edge of
    weight 0 fails the job. Edges whose source has no score are dropped. Edges of a
    source that sends very many are not gathered in one task.
    """
    typed = typed_directed_edges(edges)
    s = scores.select(F.col("vt").alias("src_vt"), F.col("local_id").alias("src"), "score")
    zero = F.col("divide") & (F.col("weight") == 0)
    msg = F.when(zero, F.raise_error(F.lit("authorship edge with position 0"))) \
        .otherwise(message(F.col("score"), F.col("weight"), F.col("divide")))
    return join_by_key(typed, s, ["src_vt", "src"]).select("rel", "is_reverse", "src", "dst", "dst_vt", msg.alias("msg"))


def sum_messages(messages: DataFrame) -> DataFrame:
    """Sum of messages per destination: ``vt, local_id, msg_sum``.

    Partial sums are formed before the shuffle, so a destination that receives a
    large share of all edges costs one row per task, not one per edge.
    """
    return (messages.groupBy(F.col("dst_vt").alias("vt"), F.col("dst").alias("local_id"))
            .agg(F.sum("msg").alias("msg_sum")))


def apply_messages(scores: DataFrame, sums: DataFrame) -> DataFrame:
    """``raw`` per vertex: its message sum if anything arrived, else its old score."""
    return (scores.join(sums, ["vt", "local_id"], "left")
            .select("vt", "local_id", F.coalesce("msg_sum", "score").alias("raw")))


def type_totals(raw: DataFrame, value: str = "raw") -> DataFrame:
    """Per vertex type: ``vt, total, vertices``. Types without vertices give no row."""
    return raw.groupBy("vt").agg(F.sum(value).alias("total"), F.count(F.lit(1)).alias("vertices"))


def divide_by_total(value: Column, total: Column, vt: Column, types: tuple[str, ...] = VERTEX_TYPES) -> Column:
    """``value / total``, failing the job if the type's total is 0 or not finite."""
    bad = total.isNull() | (total == 0) | F.isnan(total) | (F.abs(total) == float("inf"))
    msg = F.concat(F.lit("cannot rescale: the score total of type "), type_name(vt, types),
                   F.lit(" is "), total.cast("string"))
    return F.when(bad, F.raise_error(msg)).otherwise(value / total)


def normalize_by_type(scores: DataFrame, value: str | tuple[str, ...] = "score", keep: Column | None = None,
                      types: tuple[str, ...] = VERTEX_TYPES) -> DataFrame:
    """Divide each value by the sum of its type's values.

    The per-type totals form a table of one row per vertex type, named by ``types``, so
    it is broadcast to the scores instead of shuffling them. Rows where ``keep`` is
    false are left out of the totals and keep their value unscaled. Several value columns are
    rescaled each by its own totals; there, a null stays null.
    """
    values = (value,) if isinstance(value, str) else value
    counted = lambda v: F.col(v) if keep is None else F.when(keep, F.col(v))
    totals = scores.groupBy("vt").agg(*[F.sum(counted(v)).alias(f"_total_{v}") for v in values])

    def scaled(v: str) -> Column:
        out = divide_by_total(F.col(v), F.col(f"_total_{v}"), F.col("vt"), types)
        out = out if keep is None else F.when(keep, out).otherwise(F.col(v))
        return out if len(values) == 1 else F.when(F.col(v).isNotNull(), out)

    return (scores.join(F.broadcast(totals), "vt").withColumns({v: scaled(v) for v in values})
            .drop(*[f"_total_{v}" for v in values]))
