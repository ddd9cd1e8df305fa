"""Sources, caches and streams, on small tables written by the tests themselves."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F
from parcelflow.sources.cache import cached
from parcelflow.sources.csv import read_csv_folder, write_csv_folder
from parcelflow.sources.tables import SCHEMAS, read_sales
from parcelflow.streaming import sales as S
from parcelflow.operators.relational import latest_per_key

SALES_SCHEMA = SCHEMAS["predictions_2017"]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_csv_round_trip_keeps_text_nulls_and_doubles(spark, scratch_dir):
    # Made-up values that stress CSV quoting: spaces, quotes, commas, new lines, accents.
    rows = [(1, "  ZR-1, \"x\"  ", float("nan"), 0.1 + 0.2), (2, "", None, 1e300),
            (3, None, 2.5, -0.0), (4, "é\nligne" + "z" * 1200, 1.0, 5e-324),
            (5, "\\N", 1.0, 1.0), (6, "\\\\N \\", 1.0, 1.0)]
    df = spark.createDataFrame(rows, "k long, s string, d double, e double")
    folder = os.path.join(scratch_dir, "csv")
    write_csv_folder(df, folder)
    write_csv_folder(df, folder)  # writing again replaces the folder
    back = sorted(read_csv_folder(spark, folder, df.schema).collect(), key=lambda r: r["k"])
    assert len(back) == len(rows)
    for want, got in zip(rows, back):
        assert all(_same(a, b) for a, b in zip(want, tuple(got))), (want, got)


def test_a_table_with_a_missing_or_retyped_column_is_refused(spark, scratch_dir):
    sales = spark.createDataFrame([(1, 2, 0.5, "2017-01-01", 9)],
                                  "id long, parcelid long, logerror double, transactiondate string, extra int")
    path = os.path.join(scratch_dir, "predictions_2017.parquet")
    sales.write.parquet(path)
    assert read_sales(spark, scratch_dir).columns == ["id", "parcelid", "logerror", "transactiondate"]
    for changed in (sales.drop("logerror"), sales.withColumn("id", F.col("id").cast("int"))):
        changed.write.mode("overwrite").parquet(path)
        with pytest.raises(ValueError, match="lacks columns"):
            read_sales(spark, scratch_dir)


def test_cache_hit_does_not_read_sources_and_partial_cache_is_a_miss(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "cache")
    calls = []

    def compute(value):
        def run():
            calls.append(value)
            return spark.createDataFrame([(value,)], "v int")
        return run

    partial = os.path.join(scratch_dir, "partial")
    os.makedirs(partial)
    # A made-up leftover of a failed write: data file present, no success marker.
    with open(os.path.join(partial, "part-00000.parquet"), "wb") as fh:
        fh.write(b"truncated")
    assert [r["v"] for r in cached(spark, partial, compute(0)).collect()] == [0]
    first = cached(spark, folder, compute(1)).collect()
    second = cached(spark, folder, compute(2)).collect()
    assert first == second and [r["v"] for r in first] == [1] and calls == [0, 1]


def _split_sales(spark, data_dir, folder, parts=3, only=None):
    """Write the sales feed as ``parts`` files in load order, like a feed arriving in pieces
    (``only`` limits which pieces are written now)."""
    sales = read_sales(spark, data_dir).toPandas()
    os.makedirs(folder, exist_ok=True)
    size = math.ceil(len(sales) / parts)
    paths = []
    for i in (only if only is not None else range(parts)):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        sales.iloc[i * size:(i + 1) * size].to_parquet(path, index=False)
        paths.append(path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return paths


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_stream_latest_and_monthly_match_batch(spark, data_dir, scratch_dir):
    odd = os.path.join(data_dir, "odd")
    feed = os.path.join(scratch_dir, "feed")
    latest_out, latest_ckpt = os.path.join(scratch_dir, "l"), os.path.join(scratch_dir, "lc")
    _split_sales(spark, odd, feed, parts=4, only=[0, 1])
    S.latest_sale_stream(spark, S.sales_stream(spark, feed), latest_out, latest_ckpt)
    _split_sales(spark, odd, feed, parts=4, only=[2, 3])  # the rest arrives after a stop
    S.latest_sale_stream(spark, S.sales_stream(spark, feed), latest_out, latest_ckpt)
    streamed = S.read_latest_table(spark, latest_out)
    valid = S.checked_sales(read_sales(spark, odd).dropDuplicates(["id"])).where(
        F.col("reason").isNull()).select("parcelid", F.col("id").alias("sale_id"), "sale_date",
                                         "logerror")
    want = latest_per_key(valid, "parcelid", "sale_date")
    cols = ["parcelid", "sale_id", "sale_date", "logerror"]
    assert _rows(streamed, cols) == _rows(want, cols)

    month_out, month_ckpt = os.path.join(scratch_dir, "m"), os.path.join(scratch_dir, "mc")
    S.monthly_stream(spark, S.sales_stream(spark, feed), month_out, month_ckpt)
    got = {r["month"]: (r["n_sales"], r["mean_logerror"])
           for r in S.read_monthly_table(spark, month_out).collect()}
    expect = {r["m"]: (r["n"], r["mean"]) for r in valid.groupBy(
        F.trunc("sale_date", "month").alias("m")).agg(F.count(F.lit(1)).alias("n"),
                                                      F.avg("logerror").alias("mean")).collect()}
    assert got.keys() == expect.keys()
    for k in got:
        assert got[k][0] == expect[k][0] and math.isclose(got[k][1], expect[k][1], rel_tol=1e-9)


def test_latest_table_rewrites_only_touched_buckets_and_survives_a_replay(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(S, "BUCKETS", 8)
    feed, out = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "out")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    read = lambda: sorted(map(tuple, S.read_latest_table(spark, out).select("parcelid", "sale_id").collect()))

    def arrive(rows: list[tuple]) -> None:
        spark.createDataFrame(rows, SALES_SCHEMA).coalesce(1).write.mode("append").parquet(feed)
        S.latest_sale_stream(spark, S.sales_stream(spark, feed), out, checkpoint)

    arrive([(i, i, 0.5, "2017-05-01") for i in range(40)])
    before = S.newest_buckets(spark, out)
    assert read() == [(i, i) for i in range(40)] and len(before) > 4
    # A newer, an equal, a late and an invalid record, all for two parcels.
    arrive([(100, 3, 0.1, "2017-06-01"), (101, 4, 0.1, "2017-05-01"), (102, 4, 0.1, "2017-01-01"), (103, 4, 0.1, "soon")])
    want = sorted([(i, i) for i in range(40) if i != 3] + [(3, 100), (4, 101)])
    after = S.newest_buckets(spark, out)
    assert read() == want
    assert 1 <= sum(after[b] != before[b] for b in before) <= 2

    # A stop after the write and before its commit: Spark sends the same batch again.
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    os.remove(os.path.join(out, f"version={last}", "_SUCCESS"))  # as if the write itself had been cut off
    assert read() == [(i, i) for i in range(40)]
    S.latest_sale_stream(spark, S.sales_stream(spark, feed), out, checkpoint)
    assert read() == want and S.newest_buckets(spark, out) == after


def test_merge_is_idempotent_and_independent_of_cutoff(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    sales = read_sales(spark, odd)
    full = latest_per_key(S.dated_distinct(sales), "parcelid", "sale_date")
    cols = ["parcelid", "sale_id", "sale_date", "logerror"]
    want = _rows(full, cols)
    for cutoff in (500, 2500):
        first = latest_per_key(S.dated_distinct(sales.where(F.col("id") <= cutoff)), "parcelid",
                               "sale_date")
        later = S.dated_distinct(sales.where(F.col("id") > cutoff))
        merged = S.merge_latest(first, later)
        assert _rows(merged, cols) == want
        assert _rows(S.merge_latest(merged, later), cols) == want


def test_stream_scores_equal_batch_predictions(spark, data_dir, scratch_dir):
    from parcelflow.plans.modeling import fit_candidate, model_rows, parcel_features
    from parcelflow.sources.tables import read_properties
    odd = os.path.join(data_dir, "odd")
    feed = os.path.join(scratch_dir, "feed")
    _split_sales(spark, odd, feed, parts=2)
    model = fit_candidate(model_rows(spark, odd), "linear")
    model_path = os.path.join(scratch_dir, "model")
    model.pipeline.write().overwrite().save(model_path)
    feats = parcel_features(read_properties(spark, odd))
    out, ckpt = os.path.join(scratch_dir, "scores"), os.path.join(scratch_dir, "sc")
    S.score_stream(spark, S.sales_stream(spark, feed), model_path, feats, out, ckpt)
    streamed = S.read_batches(spark, out, S.SCORED_SCHEMA).toPandas()
    assert streamed.sale_id.is_unique
    sales = read_sales(spark, odd).where(F.col("parcelid").isNotNull()).select(
        F.col("id").alias("sale_id"), "parcelid").distinct()
    batch = model.transform(sales.join(feats, "parcelid"), name="p").toPandas()
    merged = streamed.merge(batch[["sale_id", "p"]], on="sale_id")
    assert len(merged) == len(batch) == len(streamed)
    assert ((merged.predicted_logerror - merged.p).abs() < 1e-9).all()
