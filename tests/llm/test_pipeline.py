"""The pipeline over delivered tables and over odd ones."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pipeline_rejects_and_keeps(spark, data_dir, folder):
    docs = spark.read.parquet(f"{data_dir}/{folder}/documents.parquet")
    step = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, step, f"{data_dir}/{folder}")
        assert kept.columns == docs.columns and 0 < kept.count() < step.count(), name
        step = kept
    out = corpus_pipeline.run(spark, f"{data_dir}/{folder}")
    assert set(out.columns) == {*docs.columns, "shard"} and out.where("shard is null").count() == 0
    assert out.select("doc_id").distinct().exceptAll(step.select("doc_id").distinct()).count() == 0
