"""The corpus pipeline over delivered tables and over odd rows."""

from __future__ import annotations

import os

import corpus_pipeline as pipeline


def test_each_stage_keeps_columns_and_acts(spark, data_dir):
    for name in ("sf0.001", "odd"):
        folder = os.path.join(data_dir, name)
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        before = docs.count()
        for step, (label, stage) in enumerate(pipeline.STAGES, 1):
            out = pipeline.cut_lineage(stage(spark, docs, folder))
            if step < len(pipeline.STAGES):
                assert out.columns == docs.columns
            if step <= 3:
                assert 0 < out.count() < before or label == "toxicity", label
                before = out.count()
            docs = out
        assert {"shard", "shard_bytes"} <= set(docs.columns)


def test_toxic_documents_go_and_clean_ones_stay(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").join(docs.select("doc_id"), "doc_id")
    kept = labels.join(pipeline.drop_toxic(spark, docs, folder).select("doc_id"), "doc_id")
    count = lambda rows: {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    before, after = count(labels), count(kept)
    assert after.get(1, 0) < 0.2 * before[1] and after[0] > 0.98 * before[0]


def test_stages_take_empty_tables_and_other_columns(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("*", "'a' score", "'b' shard_bytes", "1 block")
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).collect() == []
    assert pipeline.drop_toxic(spark, docs, folder).columns == docs.columns


def test_rows_without_ids_or_with_equal_ids_are_judged_by_their_text(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    leak = next(r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect() if len(r.text.split()) > 12)
    one, two, three = (" ".join(f"{name}{i}" for i in range(60)) for name in ("one", "two", "three"))
    rows = [(1, one), (1, two), (1, two), (10, three), (9, three), (None, one), (None, "four " + leak), (None, "five"),
            (1, "six " + leak), (None, None), (2, None), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs = pipeline.cut_lineage(pipeline.drop_near_duplicates(spark, docs, folder))
    left = [(1, one), (1, two), (9, three), (None, "five"), (None, None), (2, None), (3, "")]
    order = lambda found: sorted(map(tuple, found), key=repr)
    assert order(r for r in docs.collect() if leak not in (r.text or "")) == order(left)
    assert order(pipeline.drop_benchmark_leaks(spark, docs, folder).collect()) == order(left)
