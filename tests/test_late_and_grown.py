"""Late deliveries, restarts on a grown network, strict score lines, folded names."""

import os
import time

import pytest
from pyspark.sql import functions as F

from meshrank.functions.text import name_form
from meshrank.sources.snapshots import scan_scores
from meshrank.streaming.ingest import relation_stream


def test_file_dated_ten_days_back_is_read(spark, scratch):
    source = f"{scratch}/in"
    for i in range(2):
        spark.createDataFrame([(i, 1, 2)], "row_id long, citing_paper long, cited_paper long").coalesce(1).write.mode("append").parquet(source)
    old = time.time() - 10 * 86400
    first = sorted(f for f in os.listdir(source) if f.endswith(".parquet"))[0]
    os.utime(f"{source}/{first}", (old, old))
    query = (relation_stream(spark, "citations", source).writeStream.format("parquet").option("path", f"{scratch}/out")
             .option("checkpointLocation", f"{scratch}/c").trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.read.parquet(f"{scratch}/out").count() == 2


@pytest.mark.parametrize("line, good", [("(10000002,NaN)", False), ("(10000001,1.0d)", False), ("(10000001,1.5E-7)", True)])
def test_score_lines_hold_plain_numbers(spark, scratch, line, good):
    spark.createDataFrame([(line,)], "value string").write.text(f"{scratch}/s")
    if good:
        assert scan_scores(spark, f"{scratch}/s").first().score == 1.5e-7
    else:
        with pytest.raises(Exception, match="not a score line"):
            scan_scores(spark, f"{scratch}/s").collect()


def test_names_fold_letter_by_letter(spark):
    rows = spark.createDataFrame([("İzmir", "izmir"), ("ΟΣ", "οσ")], "a string, b string")
    assert rows.where(name_form(F.col("a")) == name_form(F.col("b"))).count() == 2
