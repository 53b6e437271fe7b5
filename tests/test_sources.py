"""Text layout and snapshot round trips."""

import math

import pytest
from pyspark.sql import functions as F

from meshrank.sources import snapshots, tsv
from meshrank.sources.tables import load_tables
from meshrank.schema import TABLE_SCHEMAS


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_export_then_read_gives_the_same_tables(spark, golden, scratch):
    out = f"{scratch}/export"
    counts = {r.file: r.lines for r in tsv.export_text_layout(spark, golden, out).collect()}
    assert counts["author"] == 4 and counts["wrote_vertex"] == 6
    back = load_tables(spark, out + "/", layout="tsv")
    for t in TABLE_SCHEMAS:
        assert _bag(back.table(t)) == _bag(golden.table(t)), t
    # The stray quote stays in the title and does not swallow the next field.
    titles = {r.local_id: r.title for r in back.papers.collect()}
    assert titles[2] == '"Open questions'


def test_scan_vertices_keeps_whole_lines_and_fails_on_a_header(spark, golden, scratch):
    out = f"{scratch}/export"
    tsv.export_text_layout(spark, golden, out)
    rows = tsv.scan_vertices(spark, out)
    assert rows.count() == 11
    line = rows.where((F.col("vtype") == "paper") & (F.col("local_id") == 2)).first().payload
    assert line.split("\t")[1] == '"Open questions'
    bad = f"{scratch}/bad"
    spark.createDataFrame([("local_id\tname",)], "value string").write.text(f"{bad}/author")
    for f in ("paper", "org", "venue"):
        spark.createDataFrame([], "value string").write.text(f"{bad}/{f}")
    with pytest.raises(Exception, match="not an integer"):
        tsv.scan_vertices(spark, bad).collect()


def test_weighted_edges_reject_a_bad_weight(spark, scratch):
    folder = f"{scratch}/edges"
    spark.createDataFrame([("1\t1\t2\t2E0",), ("2\t2\t3\t2.0",)], "value string").write.text(f"{folder}/coauth_vertex")
    spark.createDataFrame([("1\t1\t1\tx",)], "value string").write.text(f"{folder}/wrote_vertex")
    with pytest.raises(Exception, match="not a number"):
        tsv.scan_weighted_edges(spark, folder).collect()


def test_unweighted_edges_ignore_extra_fields(spark, scratch):
    folder = f"{scratch}/edges"
    spark.createDataFrame([("1\t2\t1",), ("10\t3\t1\ta note",)], "value string").write.text(f"{folder}/citate_vertex")
    for f in ("publish_vertex", "work_vertex"):
        spark.createDataFrame([], "value string").write.text(f"{folder}/{f}")
    rows = _bag(tsv.scan_unweighted_edges(spark, folder))
    assert rows == [("cites", 2, 1, 1.0), ("cites", 3, 1, 1.0)]


def test_text_snapshot_reads_back_bit_for_bit(spark, scratch):
    values = [("author", 1, 1.234e-5), ("paper", 2, 1 / 3), ("org", 0, 0.1 + 0.2), ("venue", 9_999_999, 5e-324)]
    df = spark.createDataFrame(values, "vtype string, local_id bigint, score double")
    assert snapshots.write_scores(df, f"{scratch}/s", layout="auto") == "text"
    back = {(r.vtype, r.local_id): r.score for r in snapshots.read_scores(spark, f"{scratch}/s").collect()}
    for t, i, v in values:
        assert back[(t, i)] == v and math.copysign(1, back[(t, i)]) == math.copysign(1, v)


def test_large_ids_are_written_as_records(spark, scratch):
    df = spark.createDataFrame([("paper", 10_000_000, 0.5)], "vtype string, local_id bigint, score double")
    assert snapshots.write_scores(df, f"{scratch}/s", layout="auto") == "parquet"
    assert _bag(snapshots.read_scores(spark, f"{scratch}/s")) == [("paper", 10_000_000, 0.5)]
    with pytest.raises(Exception):
        snapshots.write_scores(df, f"{scratch}/s")


def test_bad_snapshot_line_fails(spark, scratch):
    spark.createDataFrame([("(10000001,0.5)",), ("10000002,0.5",)], "value string").write.text(f"{scratch}/s")
    with pytest.raises(Exception, match="not a score line"):
        snapshots.scan_scores(spark, f"{scratch}/s").collect()
