"""Operators on small frames built here, with the edge cases that decide their semantics."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelflow.functions.ranking import ordered_positions
from parcelflow.operators.features import (MinMaxScaler, OneHot, exact_split, polynomial_terms,
                                           split_sizes)
from parcelflow.operators.relational import (dedupe_columns, drop_rare_levels, latest_per_key)


def test_latest_per_key_keeps_ties_and_drops_nulls(spark):
    d = dt.date
    df = spark.createDataFrame([(1, d(2017, 1, 1), "a"), (1, d(2017, 3, 1), "b"),
                                (1, d(2017, 3, 1), "c"), (2, None, "d"), (None, d(2017, 5, 1), "e")],
                               "k int, day date, tag string")
    got = sorted(r["tag"] for r in latest_per_key(df, "k", "day").collect())
    assert got == ["b", "c"]


def test_dedupe_columns_keeps_first(spark):
    df = spark.createDataFrame([(2, 1, 3)], "k int, id int, x int").toDF("k", "id", "id")
    out = dedupe_columns(df)
    assert out.columns == ["k", "id"] and tuple(out.first()) == (2, 1)


def test_drop_rare_levels_treats_null_as_level(spark):
    rows = [(i, z) for i, z in enumerate([1.0, 1.0, 1.0, 2.0, None, None, None])]
    df = spark.createDataFrame(rows, "id int, z double")
    kept = sorted(r["id"] for r in drop_rare_levels(df, "z", 3).collect())
    assert kept == [0, 1, 2, 4, 5, 6]


def test_ordered_positions_are_a_permutation(spark):
    df = spark.range(0, 5000).withColumn("k", (F.col("id") * 7919) % 5000)
    pos = ordered_positions(df, [F.col("k").asc()], partitions=7)
    rows = pos.select("k", "position").collect()
    assert sorted(r["position"] for r in rows) == list(range(1, 5001))
    assert all(r["position"] == r["k"] + 1 for r in rows)


@pytest.mark.parametrize("n,sizes", [(10, (5, 3, 2)), (100, (56, 24, 20)), (13, (7, 3, 3))])
def test_exact_split_sizes_and_stability(spark, n, sizes):
    assert split_sizes(n) == sizes
    df = spark.range(n).withColumnRenamed("id", "key")
    first = {r["key"]: r["split"] for r in exact_split(df, F.col("key"), 123).collect()}
    again = {r["key"]: r["split"] for r in
             exact_split(df.repartition(5).orderBy(F.desc("key")), F.col("key"), 123).collect()}
    assert first == again
    counts = [list(first.values()).count(s) for s in ("train", "validate", "test")]
    assert tuple(counts) == sizes


def test_minmax_scaler_fits_on_train_only(spark):
    train = spark.createDataFrame([(10.0, 5.0), (20.0, 5.0)], "x double, c double")
    test = spark.createDataFrame([(25.0, 7.0)], "x double, c double")
    scaler = MinMaxScaler.fit(train, ["x", "c"])
    assert [tuple(r) for r in scaler.transform(train).collect()] == [(0.0, 0.0), (1.0, 0.0)]
    assert tuple(scaler.transform(test).first()) == (1.5, 2.0)


def test_one_hot_learns_levels_on_train(spark):
    train = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "v double")
    test = spark.createDataFrame([(3.0,), (4.0,)], "v double")
    enc = OneHot.fit(train, "v")
    assert enc.names() == ["v_2", "v_3"]
    assert [tuple(r)[1:] for r in enc.transform(test).collect()] == [(0, 1), (0, 0)]


def test_polynomial_terms_order(spark):
    df = spark.createDataFrame([(2.0, 3.0)], "a double, b double")
    terms = polynomial_terms({"a": F.col("a"), "b": F.col("b")}, 2)
    assert list(terms) == ["1", "a", "b", "aa", "ab", "bb"]
    assert tuple(df.select(*terms.values()).first()) == (1.0, 2.0, 3.0, 4.0, 6.0, 9.0)


def test_previous_in_key_spans_partitions_for_a_hot_key(spark):
    from parcelflow.functions.ranking import previous_in_key
    # One key holds most rows, so it is cut across several range partitions.
    rows = [(1, i, float(i)) for i in range(300)] + [(k, 0, 0.0) for k in range(2, 40)] + \
        [(50, 5, 1.0), (50, 2, 2.0)]
    df = spark.createDataFrame(rows, "k int, o int, v double")
    out = previous_in_key(df, "k", ["o"], ["v"], partitions=7).collect()
    got = {(r["k"], r["o"]): (r["number_in_key"], r["prev_v"]) for r in out}
    assert got[(1, 0)] == (1, None) and got[(1, 299)] == (300, 298.0)
    assert all(got[(1, i)] == (i + 1, float(i - 1)) for i in range(1, 300))
    assert got[(2, 0)] == (1, None) and got[(50, 2)] == (1, None) and got[(50, 5)] == (2, 2.0)
    assert len(out) == len(rows)
