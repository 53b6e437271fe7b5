"""Loading a delivered tab-separated folder without stopping at its broken lines.

Every line lands in exactly one place: in its typed table, or unchanged in a quarantine
table that says what is wrong with it. A delivery can so be ranked at once, and its sender
can mend the rest.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meshrank.schema import RELATION_BY_TABLE, TABLE_SCHEMAS
from meshrank.sources import fs
from meshrank.sources.tsv import DECIMAL, FILE_OF_TABLE, INTEGER

QUARANTINE = "quarantine"


def _is_number(field: Column, kind: T.DataType) -> Column:
    """Whether a field is a number that fits the type; false for an empty one."""
    if isinstance(kind, (T.LongType, T.IntegerType)):
        return field.rlike(INTEGER) & field.try_cast(kind).isNotNull()
    return field.rlike(DECIMAL) | field.isin("NaN", "Infinity", "-Infinity")


def judged_lines(lines: DataFrame, table: str, schema: T.StructType) -> DataFrame:
    """Text lines (``value``) of one file as ``line, problem`` and the typed columns of ``schema``.

    ``problem`` is ``fields`` if a vertex line has another number of fields than the schema, or
    a relation line fewer; ``number`` if a filled numeric field is no number of its type, or a
    vertex id, relation end or weight is no number; else null. The first field of a relation
    line only names the line, so it is null where it is no number, and fields beyond
    the schema's are ignored there.
    """
    relation = RELATION_BY_TABLE.get(table)
    fields = F.split("value", "\t", -1)
    judged, bad = lines.select(F.col("value").alias("line"), fields.alias("f")), []
    for i, column in enumerate(schema.fields):
        field = F.get("f", F.lit(i))
        if column.dataType == T.StringType() or (relation and i == 0):
            continue
        right = _is_number(field, column.dataType)
        if relation and column.name == relation.weight_col:
            right = field.rlike(DECIMAL)
        needed = relation or column.name == "local_id"
        bad.append(~right if needed else (field != "") & ~right)
    count = F.size("f")
    wrong_count = count < len(schema) if relation else count != len(schema)
    problem = F.when(wrong_count, "fields").when(reduce(or_, bad), "number")
    typed = [F.nullif(F.get("f", F.lit(i)), F.lit("")).try_cast(c.dataType).alias(c.name) for i, c in enumerate(schema.fields)]
    return judged.select("line", problem.alias("problem"), *typed)


def ingest_folder(spark: SparkSession, folder: str, output: str, columns: dict[str, T.StructType] | None = None) -> DataFrame:
    """Loads the nine files of ``folder`` into a new folder ``output`` of Parquet tables.

    ``columns`` gives the columns of vertex tables that come in another order or with others
    than usual. Sound lines go to ``<output>/<table>.parquet``. Broken lines go to
    ``quarantine.parquet``, which is returned: ``file, first_field, problem, line``, once per line.
    """
    if fs.exists(spark, output):
        raise FileExistsError(f"{output} already exists")
    broken = []
    for table, file in FILE_OF_TABLE.items():
        schema = (columns or {}).get(table, TABLE_SCHEMAS[table])
        # Broken lines are counted while sound ones are written; a file without any is not read again.
        seen = Observation()
        judged = judged_lines(spark.read.text(f"{folder.rstrip('/')}/{file}"), table, schema).observe(seen, F.count("problem").alias("broken"))
        judged.where("problem is null").drop("line", "problem").write.parquet(f"{output}/{table}.parquet")
        rest = judged.where("problem is not null").select(
            F.lit(file).alias("file"), F.substring_index("line", "\t", 1).alias("first_field"), "problem", "line")
        broken.append(rest if seen.get["broken"] else rest.limit(0))
    reduce(DataFrame.unionByName, broken).write.parquet(f"{output}/{QUARANTINE}.parquet")
    return spark.read.parquet(f"{output}/{QUARANTINE}.parquet")
