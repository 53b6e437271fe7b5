"""Chained launches from the command line over a folder in the tab-separated layout."""

import pytest
from pyspark.sql import functions as F

from meshrank.__main__ import main
from meshrank.plans.rank_jobs import rank_text_folder
from meshrank.sources.snapshots import read_scores
from meshrank.sources.tsv import FILE_OF_TABLE, export_text_layout, tsv_lines

from golden import GOLDEN_KEYS, GOLDEN_SCORES


def test_two_launches_reproduce_two_rounds(spark, golden, scratch):
    export_text_layout(spark, golden, f"{scratch}/input")
    assert main([f"{scratch}/input", "-", f"{scratch}/r1", "1", "--tsv"]) == 0
    assert main([f"{scratch}/input", f"{scratch}/r1", f"{scratch}/r2", "2", "--tsv"]) == 0
    got = {(r.vtype, r.local_id): r.score for r in read_scores(spark, f"{scratch}/r2").collect()}
    for key, want in zip(GOLDEN_KEYS, GOLDEN_SCORES[2]):
        assert got[key] == pytest.approx(want, abs=1e-9)
    with pytest.raises(FileExistsError):
        main([f"{scratch}/input", f"{scratch}/r1", f"{scratch}/r2", "2", "--tsv"])


def test_wrong_argument_count_prints_usage(capsys):
    assert main(["only-one"]) == 2
    assert "python -m meshrank" in capsys.readouterr().err


def test_only_ids_ends_and_weights_matter(spark, golden, scratch):
    """Author lines have two fields, and relation lines start with a text (both made up)."""
    for table, file in FILE_OF_TABLE.items():
        df = golden.table(table)
        df = df.select("local_id", "name") if table == "authors" else df
        df = df.withColumn("row_id", F.lit("x")) if "row_id" in df.columns else df
        tsv_lines(df).write.text(f"{scratch}/odd-lines/{file}")
    scores = rank_text_folder(spark, f"{scratch}/odd-lines/", rounds=2, block=10**12, run_dir=f"{scratch}/launches")
    got = {(r.vtype, r.local_id): r.score for r in scores.collect()}
    assert got == {key: pytest.approx(want, abs=1e-9) for key, want in zip(GOLDEN_KEYS, GOLDEN_SCORES[2])}
