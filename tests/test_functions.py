"""Column expressions and numeric helpers on small frames built here."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelflow.functions import derived
from parcelflow.functions.quantiles import approx_quantiles, exact_quantiles, grouped_exact_quantiles


def test_sale_date_is_strict_and_trims_spaces(spark):
    rows = [(" 2017-03-01 ",), ("2017-02-29",), ("2017-3-1",), (None,), ("20170301",),
            ("2018-01-05",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(derived.sale_date("t")).collect()]
    assert [None if g is None else g.isoformat() for g in got] == [
        "2017-03-01", None, None, None, None, "2018-01-05"]


def test_county_text_rules_last_match_wins(spark):
    df = spark.createDataFrame([(6037.0,), (6059.0,), (6111.0,), (111037.0,), (9999.0,),
                                (None,)], "fips double")
    text = derived.fips_text("fips")
    got = df.select(derived.county_from_fips_text(text), derived.state_from_fips_text(text))
    assert [tuple(r) for r in got.collect()] == [
        ("Los Angeles", "California"), ("Orange", "California"), ("Ventura", "California"),
        ("Los Angeles", None), (None, None), (None, None)]


def test_price_rounding_is_half_even_and_zero_divisor_is_null(spark):
    df = spark.createDataFrame([(0.125, 1.0), (1.015, 1.0), (5.0, 0.0), (float("nan"), 2.0)],
                               "v double, a double")
    got = [r[0] for r in df.select(derived.price_per_sqft("v", "a")).collect()]
    assert got == [0.12, 1.01, None, None]


def test_quadrimester_bins_are_right_closed(spark):
    keys = [20170430, 20170501, 20170831, 20170901, 20171230, 20171231, 20161215]
    df = spark.createDataFrame([(k,) for k in keys], "k int")
    got = [r[0] for r in df.select(derived.quadrimester(F.col("k"))).collect()]
    assert got == [1, 2, 2, 3, 3, None, None]


def test_date_key_ignores_validity(spark):
    df = spark.createDataFrame([(" 2017-02-29",), ("2017-1-1",), (None,)], "t string")
    assert [r[0] for r in df.select(derived.date_key("t")).collect()] == [20170229, None, None]


def test_room_flags_missing_counts_give_zero(spark):
    df = spark.createDataFrame([(3.0, 2.5), (4.0, 3.0), (None, float("nan"))],
                               "bedroomcnt double, bathroomcnt double")
    flags = derived.room_flags()
    got = [tuple(r) for r in df.select(*flags.values()).collect()]
    assert got == [(1, 0, 1, 0), (0, 1, 0, 1), (0, 0, 0, 0)]


def _numpy_quantiles(values, probs):
    return list(np.quantile(np.array(values, dtype=float), probs))


@pytest.mark.parametrize("bits", [12, 20, 7])
def test_grouped_quantiles_match_numpy(spark, bits):
    rng = np.random.default_rng(7)
    rows = []
    # Made-up groups: one tiny, one with a hot value holding most rows, one wide, one NULL key.
    groups = {1: rng.normal(size=3), 2: np.concatenate([np.full(3000, 0.5), rng.normal(size=900)]),
              3: rng.exponential(size=2500), None: rng.normal(size=11)}
    for key, vals in groups.items():
        rows += [(key, float(round(v, 4))) for v in vals]
    df = spark.createDataFrame(rows, "g int, v double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    out = grouped_exact_quantiles(df, ["g"], "v", probs, bits=bits)
    got = {r["g"]: [r[f"q{i}"] for i in range(len(probs))] for r in out.collect()}
    for key, vals in groups.items():
        want = _numpy_quantiles([round(v, 4) for v in vals], probs)
        assert np.allclose(got[key], want), (key, got[key], want)


def test_exact_quantiles_fixture(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)],
                               "x double")
    q = exact_quantiles(df, ["x"], [0.25, 0.5, 0.75])
    assert q["x"] == [1.75, 2.5, 4.75]


@pytest.mark.parametrize("bits", [12, 5])
def test_quantiles_of_several_columns_match_numpy(spark, bits):
    rng = np.random.default_rng(11)
    spread = rng.choice([-1, 1], 4000) * 10.0 ** rng.uniform(-300, 300, 4000)
    near = 1.0 + rng.integers(0, 50, 4000) * 2.0 ** -52  # differ in their last bits only
    zeros = rng.choice([0.0, -0.0, 5e-324, -5e-324], 4000)
    rows = [(float(a), float(b), float(c), None, int(a > 0)) for a, b, c in zip(spread, near, zeros)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, e int").repartition(5)
    probs = [0.0, 0.1, 0.5, 0.77, 1.0]
    got = exact_quantiles(df, ["a", "b", "c", "d", "e"], probs, bits=bits)
    place = [p * 3999 for p in probs]
    for name, values in (("a", spread), ("b", near), ("c", zeros), ("e", (spread > 0).astype(float))):
        ordered = np.sort(values)
        want = [lo if lo == hi else lo + (x % 1) * (hi - lo)
                for x, lo, hi in ((x, ordered[math.floor(x)], ordered[math.ceil(x)]) for x in place)]
        assert got[name] == want, name
    assert got["d"] == [None] * 5


@pytest.mark.parametrize("rows", [1, 2, 96, 5000])
def test_approximate_quantiles_keep_their_rank_bound(spark, rows):
    values = np.random.default_rng(rows).permutation(rows) * 2.0
    df = spark.createDataFrame([(float(v), None) for v in values], "x double, y double")
    got = approx_quantiles(df, ["x", "y"], [0.25, 0.5, 0.9])
    for p, q in zip([0.25, 0.5, 0.9], got["x"]):
        assert abs(q / 2 - (rows - 1) * p) <= 0.001 * rows + 1e-9  # the value is twice its rank
    assert got["y"] == [None] * 3


def test_grouped_quantiles_match_one_buffer_on_real_groups(spark, data_dir):
    import os
    from parcelflow.sources.tables import read_properties
    parcels = read_properties(spark, os.path.join(data_dir, "odd"))
    values = parcels.select("regionidcity", F.col("taxvaluedollarcnt").alias("v")).where(
        F.col("v").isNotNull() & ~F.isnan("v"))
    probs = [0.1, 0.5, 0.9]
    buffered = {r["regionidcity"]: r["q"] for r in
                values.groupBy("regionidcity").agg(F.percentile("v", probs).alias("q")).collect()}
    searched = {r["regionidcity"]: [r[f"q{i}"] for i in range(3)] for r in
                grouped_exact_quantiles(values, ["regionidcity"], "v", probs).collect()}
    assert buffered.keys() == searched.keys()
    for key in buffered:
        assert np.allclose(buffered[key], searched[key]), key
