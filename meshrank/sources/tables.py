"""Reading the nine delivered tables with fixed schemas.

Tables come either as Parquet (``<folder>/<table>.parquet``, the default) or in the
classic tab-separated layout (files ``author``, ``paper``, ... ``wrote_vertex``),
see :mod:`meshrank.sources.tsv`. Columns are selected and cast to the fixed schema,
so later plans prune down to the columns they use.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshrank.schema import ALL_TABLE_NAMES, RELATION_TABLE_NAMES, TABLE_SCHEMAS
from meshrank.sources.work import WorkTables


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One delivered Parquet table, cast to its fixed schema."""
    path = f"{folder.rstrip('/')}/{table}.parquet"
    df = spark.read.parquet(path)
    return conform(df, table)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the table's columns in schema order and cast them to the schema's types."""
    schema = TABLE_SCHEMAS[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class NetworkTables:
    """The four vertex and five relation tables of one delivery.

    Tables are given directly or read on first use by ``loader`` (a function of
    the table name), so a job that needs one table never opens the other eight.
    """

    def __init__(self, loader: Callable[[str], DataFrame] | None = None, **tables: DataFrame | None):
        unknown = set(tables) - set(ALL_TABLE_NAMES)
        if unknown:
            raise ValueError(f"unknown tables: {sorted(unknown)}")
        self._loader = loader
        self._tables = dict(tables)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self._loader is None or name not in ALL_TABLE_NAMES:
                raise KeyError(name)
            self._tables[name] = self._loader(name)
        return self._tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in ALL_TABLE_NAMES:
            return self.table(name)
        raise AttributeError(name)

    def with_tables(self, **tables: DataFrame) -> "NetworkTables":
        return NetworkTables(self._loader, **{**self._tables, **tables})

    def saved(self, spark: SparkSession) -> "NetworkTables":
        """The tables written to the shared folder, so that tables which are derived from others
        are computed once, although a network load reads them several times."""
        work = WorkTables(spark, "tables")
        return NetworkTables(**{t: work.save(self.table(t)) for t in ALL_TABLE_NAMES})

    def distinct_deliveries(self) -> "NetworkTables":
        """Keep one row per row_id in every relation table.

        Rows with the same row_id are identical copies of one delivered line, so any
        one of them represents the line. ``dropDuplicates`` aggregates partially before
        the shuffle, so a row copied many times is collapsed map-side.
        """
        return self.with_tables(**{t: self.table(t).dropDuplicates(["row_id"]) for t in RELATION_TABLE_NAMES})


class FolderTables:
    """The Parquet tables of a folder with whatever columns they have."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._folder}/{name}.parquet")


def load_tables(spark: SparkSession, folder: str, layout: str = "parquet") -> NetworkTables:
    """Read the nine tables from ``folder``; ``layout`` is ``parquet`` or ``tsv``."""
    if layout == "parquet":
        return NetworkTables(lambda t: read_table(spark, folder, t))
    if layout == "tsv":
        from meshrank.sources.tsv import read_tsv_tables

        return read_tsv_tables(spark, folder)
    raise ValueError(f"unknown table layout {layout!r}; use 'parquet' or 'tsv'")
