"""Vertex and edge tables of the ranking network, built from the delivered tables.

Every relation row gives one forward edge and, for relations that flow both ways,
one reversed edge. Both directions are produced from a single scan of the relation
table with ``inline(array(struct(forward), struct(reverse)))``, so no table is read
twice. Nothing here removes repeated rows: every delivered copy is an edge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meshrank.functions.ids import global_id, outside_block, type_name
from meshrank.schema import RELATIONS, SCHOLARLY, TYPE_CODE, VERTEX_TABLES, VERTEX_TYPES, NetworkDescription, Relation
from meshrank.sources.tables import NetworkTables


def row_problem(rel: Relation) -> Column:
    """Why a relation row cannot be ranked, or null if it can."""
    a, b = F.col(rel.src_col), F.col(rel.dst_col)
    expr = F.when(a.isNull() | b.isNull(), F.lit("null_end"))
    if rel.weight_col:
        w = F.col(rel.weight_col)
        expr = expr.when(w.isNull() | F.isnan(w) | (F.abs(w) == float("inf")), F.lit("bad_weight"))
        if rel.rule == "divide":
            expr = expr.when(w == 0, F.lit("zero_position"))
    return expr


def _checked(rel: Relation, col: Column) -> Column:
    """``col``, or a job failure naming the table and row if the row cannot be ranked."""
    problem = row_problem(rel)
    message = F.concat(F.lit(f"{rel.table}: "), problem, F.lit(" in row_id "),
                       F.coalesce(F.col("row_id").cast("string"), F.lit("null")))
    return F.when(problem.isNotNull(), F.raise_error(message)).otherwise(col)


def _relation_rows(tables: NetworkTables, rel: Relation, checked: bool = True) -> tuple[DataFrame, Column, Column]:
    """A relation's rows that give edges, with their two ends as columns."""
    df, src, dst = tables.table(rel.table), F.col(rel.src_col).cast("long"), F.col(rel.dst_col).cast("long")
    if rel.lenient:
        usable = row_problem(rel).isNull()
        return df.where(usable & (F.col(rel.weight_col) > 0) if rel.weight_col else usable), src, dst
    return df, _checked(rel, src) if checked else src, dst


def _weight(rel: Relation) -> Column:
    return F.col(rel.weight_col).cast("double") if rel.weight_col else F.lit(1.0)


def relation_problems(tables: NetworkTables) -> DataFrame:
    """Every relation row that would stop a ranking run, once per copy and problem.

    Columns ``rel`` (table name), ``row_id`` and ``problem``: ``null_end``,
    ``bad_weight`` (null, NaN or infinite weight) or ``zero_position``.
    """
    parts = []
    for rel in RELATIONS:
        df = tables.table(rel.table)
        a, b = F.col(rel.src_col), F.col(rel.dst_col)
        checks = [F.when(a.isNull() | b.isNull(), F.lit("null_end"))]
        if rel.weight_col:
            w = F.col(rel.weight_col)
            checks.append(F.when(w.isNull() | F.isnan(w) | (F.abs(w) == float("inf")), F.lit("bad_weight")))
            if rel.rule == "divide":
                checks.append(F.when(w == 0, F.lit("zero_position")))
        parts.append(df.select(F.lit(rel.table).alias("rel"), "row_id",
                               F.explode(F.array_compact(F.array(*checks))).alias("problem")))
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def vertex_rows(tables: NetworkTables) -> DataFrame:
    """Bag union of the four vertex tables: ``vtype, local_id, label``, repeats kept."""
    return _union([
        tables.table(v.table).select(F.lit(v.vtype).alias("vtype"), "local_id", F.col(v.label).alias("label"))
        for v in VERTEX_TABLES
    ])


def directed_edges(tables: NetworkTables, relations=RELATIONS, checked: bool = False,
                   carry: tuple[str, ...] = ()) -> DataFrame:
    """The directed edge sets of the given relations, forward and reversed.

    Columns ``rel, is_reverse, src, dst, weight`` with local ids, plus the relation
    table columns named in ``carry``. With ``checked``, a row that cannot be
    ranked fails the job.
    """
    parts = []
    for rel in relations:
        df = tables.table(rel.table)
        src, dst, w = F.col(rel.src_col), F.col(rel.dst_col), _weight(rel)
        if checked:
            src = _checked(rel, src)
        fwd = F.struct(F.lit(False).alias("is_reverse"), src.alias("src"), dst.alias("dst"), w.alias("weight"))
        if rel.both_ways:
            rev = F.struct(F.lit(True).alias("is_reverse"), dst.alias("src"), src.alias("dst"), w.alias("weight"))
            sel = df.select(F.lit(rel.name).alias("rel"), *carry, F.inline(F.array(fwd, rev)))
        else:
            sel = df.select(F.lit(rel.name).alias("rel"), *carry, fwd.alias("e")).select("rel", *carry, "e.*")
        parts.append(sel.select("rel", "is_reverse", "src", "dst", "weight", *carry))
    return _union(parts)


def reversed_edges(tables: NetworkTables) -> DataFrame:
    """The reverse direction of every row of the relations that flow both ways."""
    parts = []
    for rel in RELATIONS:
        if not rel.both_ways:
            continue
        parts.append(tables.table(rel.table).select(
            F.lit(rel.name).alias("rel"), F.col(rel.dst_col).alias("src"),
            F.col(rel.src_col).alias("dst"), _weight(rel).alias("weight")))
    return _union(parts)


def ranking_edges(tables: NetworkTables, network: NetworkDescription = SCHOLARLY) -> DataFrame:
    """Edges as the ranking round uses them, validated.

    Columns ``src_vt, src, dst_vt, dst, weight, divide, kind``: the message along an edge
    is ``score(src) / weight`` where ``divide`` is set and ``score(src) * weight``
    otherwise (weight 1.0 for relations without weights). ``kind`` is twice the relation's
    position in the description, plus one for reversed edges.
    """
    parts = []
    for i, rel in enumerate(network.relations):
        df, src, dst = _relation_rows(tables, rel)
        s_vt, d_vt, w = F.lit(network.code(rel.src_type)), F.lit(network.code(rel.dst_type)), _weight(rel)
        divide = F.lit(rel.rule == "divide")

        def edge(a_vt, a, b_vt, b, kind):
            return F.struct(a_vt.alias("src_vt"), a.alias("src"), b_vt.alias("dst_vt"), b.alias("dst"),
                            w.alias("weight"), divide.alias("divide"), F.lit(kind).alias("kind"))

        if rel.both_ways:
            parts.append(df.select(F.inline(F.array(edge(s_vt, src, d_vt, dst, 2 * i), edge(d_vt, dst, s_vt, src, 2 * i + 1)))))
        else:
            parts.append(df.select(edge(s_vt, src, d_vt, dst, 2 * i).alias("e")).select("e.*"))
    return _union(parts)


def end_counts(tables: NetworkTables, network: NetworkDescription = SCHOLARLY, checked: bool = True,
               strengths: bool = False) -> DataFrame:
    """One row per relation end: ``vt, local_id, in_edges, out_edges`` contributions.

    A relation row adds one out-edge to its first end and one in-edge to its second;
    if it flows both ways, also the reverse. Rows that cannot be ranked fail the job.
    With ``strengths``, also the ``stage`` of the row and what its edge brings to this end
    from a score of 1.0 (``strength``, null without such an edge).
    """
    parts = []
    for rel in network.relations:
        df, src, dst = _relation_rows(tables, rel, checked)
        back = 1 if rel.both_ways else 0
        brought = F.try_divide(F.lit(1.0), _weight(rel)) if strengths and rel.rule == "divide" else _weight(rel)

        def more(received: bool) -> list[Column]:
            strength = brought if received else F.lit(None).cast("double")
            return [F.lit(rel.stage).alias("stage"), strength.alias("strength")] if strengths else []

        a = F.struct(F.lit(network.code(rel.src_type)).alias("vt"), src.alias("local_id"),
                     F.lit(back).alias("in_edges"), F.lit(1).alias("out_edges"), *more(rel.both_ways))
        b = F.struct(F.lit(network.code(rel.dst_type)).alias("vt"), dst.alias("local_id"),
                     F.lit(1).alias("in_edges"), F.lit(back).alias("out_edges"), *more(True))
        parts.append(df.select(F.inline(F.array(a, b))))
    return _union(parts)


def listed_counts(tables: NetworkTables, network: NetworkDescription = SCHOLARLY) -> DataFrame:
    """One row per vertex table row: ``vt, local_id, rows = 1, stage``."""
    return _union([
        tables.table(v.table).select(F.lit(network.code(v.vtype)).alias("vt"), F.col(v.key).cast("long").alias("local_id"),
                                     F.lit(1).alias("rows"), F.lit(v.stage).alias("stage"))
        for v in network.vertices
    ])


def vertex_stats(tables: NetworkTables, network: NetworkDescription = SCHOLARLY, checked: bool = True,
                 strengths: bool = False) -> DataFrame:
    """The complete vertex set with its counts, in one aggregation.

    One row per distinct ``(vt, local_id)`` among the vertex tables and the relation
    ends: ``rows`` (rows in its vertex table, 0 if it is known only from relations),
    ``in_edges`` and ``out_edges`` (directed edges, repeats and self-loops counted).
    The aggregation is partial before the shuffle, so a hot id costs one row per task.
    With ``strengths``, also the first ``stage`` that has the vertex and, for each stage's score
    column, what the vertex receives when all scores are 1.0 (``in_<column>``, null if nothing).
    """
    more = ["stage", "strength"] if strengths else []
    rows = end_counts(tables, network, checked, strengths).select("vt", "local_id", F.lit(0).alias("rows"), "in_edges", "out_edges", *more)
    if network.vertices:
        listed = listed_counts(tables, network).withColumns({
            "in_edges": F.lit(0), "out_edges": F.lit(0), "strength": F.lit(None).cast("double")})
        rows = listed.select(*rows.columns).unionByName(rows)
    stages = [F.sum(F.when(F.col("stage") <= i, F.col("strength"))).alias(f"in_{c}") for i, c in enumerate(network.score_columns)]
    return (rows
            .groupBy("vt", "local_id")
            .agg(F.sum("rows").cast("long").alias("rows"),
                 F.sum("in_edges").cast("long").alias("in_edges"),
                 F.sum("out_edges").cast("long").alias("out_edges"),
                 *([F.min("stage").alias("stage"), *stages] if strengths else [])))


def vertex_labels(tables: NetworkTables) -> DataFrame:
    """Per listed vertex, the smallest non-null name (binary order): ``vt, local_id, label``."""
    return _union([
        tables.table(v.table).groupBy("local_id").agg(F.min(v.label).alias("label"))
        .select(F.lit(TYPE_CODE[v.vtype]).alias("vt"), "local_id", "label")
        for v in VERTEX_TABLES
    ])


def with_type_name(df: DataFrame, code: str = "vt", types: tuple[str, ...] = VERTEX_TYPES) -> DataFrame:
    """Replace the type code column by the ``vtype`` name column, in first place."""
    rest = [c for c in df.columns if c != code]
    return df.select(type_name(code, types).alias("vtype"), *rest)


def with_global_ids(df: DataFrame, block: int) -> DataFrame:
    """Add ``id = local_id + k * block``; fail if a local id does not fit in a block."""
    bad = outside_block("local_id", block)
    msg = F.concat(F.lit("local id outside the id block: "), type_name("vt"), F.lit(" "),
                   F.col("local_id").cast("string"))
    return df.withColumn("id", F.when(bad, F.raise_error(msg)).otherwise(global_id("vt", "local_id", block)))
