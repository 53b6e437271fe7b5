"""The classic input layout: one folder of tab-separated text files without header
or quoting, one line per row, null as the empty string.

Vertex files are ``author``, ``paper``, ``org`` and ``venue``; relation files are
``coauth_vertex``, ``citate_vertex``, ``publish_vertex``, ``work_vertex`` and
``wrote_vertex`` with fields ``row_id``, first end, second end and, for the
weighted relations, the weight. Lines are split on tabs only, so a stray double
quote in a title stays part of the title. Every parse is strict: a line that does
not fit fails the job instead of turning into nulls.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meshrank.functions.text import tsv_field
from meshrank.schema import RELATION_BY_TABLE, RELATIONS, TABLE_SCHEMAS, VERTEX_TABLES
from meshrank.sources import fs
from meshrank.sources.tables import NetworkTables

#: How integers and finite numbers are written.
INTEGER = r"^-?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

FILE_OF_TABLE = {v.table: v.file for v in VERTEX_TABLES} | {r.table: r.file for r in RELATIONS}


def _path(folder: str, file: str) -> str:
    return f"{folder.rstrip('/')}/{file}"


def _fields(path: str, spark: SparkSession) -> DataFrame:
    return spark.read.text(path).select("value", F.split("value", "\t", -1).alias("f"))


def _fail(reason: str) -> Column:
    return F.raise_error(F.concat(F.lit(reason + ": "), F.col("value")))


def _strict_long(field: Column, reason: str) -> Column:
    ok = field.rlike(INTEGER)
    return F.when(ok, field).otherwise(_fail(reason)).cast("long")


def _number(field: Column, reason: str) -> Column:
    """A finite number in decimal or exponent form; anything else fails the job."""
    ok = field.rlike(DECIMAL)
    return F.when(ok, field).otherwise(_fail(reason)).cast("double")


def scan_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """The four vertex files as ``vtype, local_id, payload`` (the whole line)."""
    parts = []
    for v in VERTEX_TABLES:
        lines = spark.read.text(_path(folder, v.file))
        first = F.substring_index("value", "\t", 1)
        parts.append(lines.select(F.lit(v.vtype).alias("vtype"),
                                  _strict_long(first, f"{v.file}: field 0 is not an integer").alias("local_id"),
                                  F.col("value").alias("payload")))
    return reduce(DataFrame.unionByName, parts)


def _edges(spark: SparkSession, folder: str, relations) -> DataFrame:
    parts = []
    for rel in relations:
        df = _fields(_path(folder, rel.file), spark)
        need = 4 if rel.weight_col else 3
        short = F.size("f") < need
        src = F.when(short, _fail(f"{rel.file}: fewer than {need} fields")).otherwise(F.col("f")[1])
        cols = [F.lit(rel.name).alias("rel"),
                _strict_long(src, f"{rel.file}: end is not an integer").alias("src"),
                _strict_long(F.col("f")[2], f"{rel.file}: end is not an integer").alias("dst")]
        if rel.weight_col:
            cols.append(_number(F.col("f")[3], f"{rel.file}: weight is not a number").alias("weight"))
        else:
            cols.append(F.lit(1.0).alias("weight"))
        parts.append(df.select(*cols))
    return reduce(DataFrame.unionByName, parts)


def scan_weighted_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Co-authorship and authorship files as forward edges ``rel, src, dst, weight``."""
    return _edges(spark, folder, [r for r in RELATIONS if r.weight_col])


def scan_unweighted_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Citation, publication and affiliation files as forward edges of weight 1.0."""
    return _edges(spark, folder, [r for r in RELATIONS if not r.weight_col])


def read_typed(spark: SparkSession, path: str, schema: T.StructType, extra_fields_allowed: bool = False) -> DataFrame:
    """A tab-separated file as a typed table with the given columns, in order.

    An empty field is null. The field count must match the schema (or exceed it
    where ``extra_fields_allowed``); numbers must parse; otherwise the job fails.
    """
    n = len(schema.fields)
    df = _fields(path, spark)
    wrong = (F.size("f") < n) if extra_fields_allowed else (F.size("f") != n)
    checked = df.withColumn("f", F.when(wrong, _fail(f"{path}: expected {n} fields")).otherwise(F.col("f")))
    cols = []
    for i, field in enumerate(schema.fields):
        raw = F.col("f")[i]
        value = F.when(raw == "", F.lit(None)).otherwise(raw)
        kind = field.dataType.typeName()
        if kind in ("long", "integer"):
            ok = value.isNull() | value.rlike(INTEGER)
            value = F.when(ok, value).otherwise(_fail(f"{path}: {field.name} is not an integer"))
        elif kind in ("float", "double"):
            ok = value.isNull() | value.rlike(DECIMAL) | value.isin("NaN", "Infinity", "-Infinity")
            value = F.when(ok, value).otherwise(_fail(f"{path}: {field.name} is not a number"))
        cols.append(value.cast(field.dataType).alias(field.name))
    return checked.select(*cols)


def scan_authors(spark: SparkSession, folder: str, schema: T.StructType = TABLE_SCHEMAS["authors"]) -> DataFrame:
    """The ``author`` file as a typed table; ``schema`` gives its columns in order."""
    return read_typed(spark, _path(folder, "author"), schema)


def scan_papers(spark: SparkSession, folder: str, schema: T.StructType = TABLE_SCHEMAS["papers"]) -> DataFrame:
    """The ``paper`` file as a typed table; ``schema`` gives its columns in order."""
    return read_typed(spark, _path(folder, "paper"), schema)


def scan_orgs(spark: SparkSession, folder: str, schema: T.StructType = TABLE_SCHEMAS["orgs"]) -> DataFrame:
    """The ``org`` file as a typed table; ``schema`` gives its columns in order."""
    return read_typed(spark, _path(folder, "org"), schema)


def scan_venues(spark: SparkSession, folder: str, schema: T.StructType = TABLE_SCHEMAS["venues"]) -> DataFrame:
    """The ``venue`` file as a typed table; ``schema`` gives its columns in order."""
    return read_typed(spark, _path(folder, "venue"), schema)


def read_tsv_tables(spark: SparkSession, folder: str) -> NetworkTables:
    """All nine tables from a folder in the classic layout."""
    relation_tables = {r.table for r in RELATIONS}
    return NetworkTables(lambda t: read_typed(spark, _path(folder, FILE_OF_TABLE[t]), TABLE_SCHEMAS[t],
                                              extra_fields_allowed=t in relation_tables))


def read_ranking_tables(spark: SparkSession, folder: str) -> NetworkTables:
    """What a ranking needs of a folder in the classic layout: field 0 of vertex lines, and
    the ends and weights (fields 1 to 3) of relation lines. All other fields may hold
    anything or be missing; ``row_id`` is null."""

    def load(table: str) -> DataFrame:
        file = FILE_OF_TABLE[table]
        if table not in RELATION_BY_TABLE:
            first = F.substring_index("value", "\t", 1)
            return spark.read.text(_path(folder, file)).select(
                _strict_long(first, f"{file}: field 0 is not an integer").alias("local_id"))
        rel = RELATION_BY_TABLE[table]
        weight = [F.col("weight").alias(rel.weight_col)] if rel.weight_col else []
        return _edges(spark, folder, [rel]).select(F.lit(None).cast("long").alias("row_id"), F.col("src").alias(rel.src_col),
                                                   F.col("dst").alias(rel.dst_col), *weight)

    return NetworkTables(load)


def tsv_lines(df: DataFrame) -> DataFrame:
    """Rows as tab-joined lines (``value``), fields in column order."""
    return df.select(F.concat_ws("\t", *[tsv_field(F.col(c)) for c in df.columns]).alias("value"))


def export_text_layout(spark: SparkSession, tables: NetworkTables, output: str) -> DataFrame:
    """Write the nine tables as one new folder in the classic layout.

    Returns ``file, source_table, lines``, the lines counted from the written
    files. Refuses an existing folder.
    """
    output = output.rstrip("/")
    if fs.exists(spark, output):
        raise FileExistsError(f"{output} already exists")
    for table, file in FILE_OF_TABLE.items():
        tsv_lines(tables.table(table)).write.mode("errorifexists").text(_path(output, file))
    written = reduce(DataFrame.unionByName, [
        spark.read.text(_path(output, file)).select(F.lit(file).alias("file"))
        for file in FILE_OF_TABLE.values()])
    counts = written.groupBy("file").agg(F.count(F.lit(1)).alias("lines"))
    files = spark.createDataFrame([(f, t) for t, f in FILE_OF_TABLE.items()], "file string, source_table string")
    return (files.join(counts, "file", "left")
            .select("file", "source_table", F.coalesce("lines", F.lit(0)).cast("long").alias("lines")))
