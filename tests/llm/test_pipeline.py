"""The corpus pipeline end to end on the small tables."""

from __future__ import annotations

import corpus_pipeline


def test_long_benchmark_passages_are_cut_from_documents_that_stay(spark, tmp_path):
    item, short = (" ".join(f"{name}{i}" for i in range(n)) for name, n in (("long", 400), ("short", 20)))
    spark.createDataFrame([(1, item), (2, short)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = " ".join(f"c{i}" for i in range(9600))
    docs = spark.createDataFrame([(1, f"{clean} {item}"), (2, f"{clean}  {short}"), (3, item), (4, "a  b ")], "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_copies(spark, docs, str(tmp_path))
    assert {r["doc_id"]: r["text"] for r in kept.collect()} == {1: clean, 2: f"{clean}  {short}", 4: "a  b "}


def test_stages_keep_columns_and_take_effect(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = corpus_pipeline.written(stage(spark, docs, small_dir), "stage")
        assert out.columns == docs.columns, name
        assert 0 < out.count() != docs.count() or name == "benchmark decontamination"
        docs = out
    index = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert index.count() == docs.count()
