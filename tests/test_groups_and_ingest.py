"""Components, joins on hot keys, and folders with broken lines."""

import random

import pytest
from pyspark.sql import types as T
from meshrank.schema import TABLE_SCHEMAS
from meshrank.sources.ingest import ingest_folder
from meshrank.sources.tables import load_tables
from meshrank.sources.tsv import FILE_OF_TABLE, scan_papers
from meshrank.sources.work import WorkTables


def _roots(pairs):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root if find(x) != x}


# Lines made up for the test; some are broken on purpose.
LINES = {
    "author": ["1\tAda\t\t3\t\t\t1.5\tNaN\tgraphs", "2\tBo\t\tthree\t\t\t\t\t", "x\tCy\t\t\t\t\t\t\t", "3\tshort", "", "4\tDi\t\t99999999999\t\t\t\t\t"],
    "paper": ["2010\t1\tA title", "\t2\t\"B", "20x0\t3\tC", "2010\t\tno id", "2010\t5\tD\tmore"],
    "org": ["1\tNorth\t", "1\tNorth\t"], "venue": [],
    "coauth_vertex": ["a\t1\t2\t1e0", "2\t1\t2", "3\t1\t\t1.0", "4\t1\t2\tNaN", "5\t1\t2\t3\tnote"],
    "citate_vertex": ["1\t1\t2", "2\t1"], "publish_vertex": ["1\t1\t1"], "work_vertex": ["1\t1\t1.5"], "wrote_vertex": ["1\t1\t1\t1.0"]}
BROKEN = {("author", "number"): 3, ("author", "fields"): 2, ("paper", "number"): 2, ("paper", "fields"): 1, ("coauth_vertex", "fields"): 1,
          ("coauth_vertex", "number"): 2, ("citate_vertex", "fields"): 1, ("work_vertex", "number"): 1}


def test_every_line_lands_in_one_place(spark, scratch):
    for file, lines in LINES.items():
        spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(f"{scratch}/in/{file}")
    papers = T.StructType().add("year", T.IntegerType()).add("local_id", T.LongType()).add("title", T.StringType())
    broken = ingest_folder(spark, f"{scratch}/in", f"{scratch}/out", {"papers": papers}).collect()
    counts = {}
    for r in broken:
        counts[r.file, r.problem] = counts.get((r.file, r.problem), 0) + 1
        assert r.line in LINES[r.file] and r.first_field == r.line.split("\t")[0]
    assert counts == BROKEN
    loaded = {t: spark.read.parquet(f"{scratch}/out/{t}.parquet").collect() for t in FILE_OF_TABLE}
    for table, file in FILE_OF_TABLE.items():
        assert len(loaded[table]) == len(LINES[file]) - sum(r.file == file for r in broken)
    assert [tuple(r) for r in loaded["coauthorships"]] == [(None, 1, 2, 1.0), (5, 1, 2, 3.0)]
    assert load_tables(spark, f"{scratch}/out").orgs.schema == TABLE_SCHEMAS["orgs"]
    with pytest.raises(FileExistsError):
        ingest_folder(spark, f"{scratch}/in", f"{scratch}/out")


def test_only_files_with_broken_lines_are_read_again(spark, scratch, monkeypatch):
    for file, lines in LINES.items():
        kept = lines if file == "citate_vertex" else []
        spark.createDataFrame([(x,) for x in kept], "value string").coalesce(1).write.text(f"{scratch}/in/{file}")
    frame, plans = type(spark.range(1)), []
    write = frame.write.fget

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df)

    monkeypatch.setattr(frame, "write", property(noted))
    assert [r.line for r in ingest_folder(spark, f"{scratch}/in", f"{scratch}/out").collect()] == ["2\t1"]
    assert len(plans) == len(FILE_OF_TABLE) + 1 and all(plan.count("FileScan text") == 1 for plan in plans)
    assert "citate_vertex" in plans[-1]
    # Every line is taken apart once, not once per check of a field.
    assert all(plan.count("split(") == 1 for plan in plans)


def test_a_folder_without_broken_lines_gives_an_empty_quarantine(spark, scratch):
    for file in LINES:
        spark.createDataFrame([], "value string").write.text(f"{scratch}/in/{file}")
    broken = ingest_folder(spark, f"{scratch}/in", f"{scratch}/out")
    assert broken.columns == ["file", "first_field", "problem", "line"] and broken.count() == 0


def test_typed_scan_takes_another_column_order(spark, scratch):
    spark.createDataFrame([("2010\t1\t\"T",)], "value string").write.text(f"{scratch}/paper")
    schema = T.StructType().add("year", T.IntegerType()).add("local_id", T.LongType()).add("title", T.StringType())
    assert [tuple(r) for r in scan_papers(spark, scratch, schema).collect()] == [(2010, 1, '"T')]
