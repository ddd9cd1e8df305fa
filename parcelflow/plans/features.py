"""Feature jobs: random exact-size splits, scaling, indicators, polynomial terms, and the full
preparation of raw tables into scaled train, validate and test splits."""

from __future__ import annotations

from parcelflow.plans import sqlparts as q
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.functions.missing import clean_value
from parcelflow.operators import clean
from parcelflow.operators.features import MinMaxScaler, OneHot, exact_split, polynomial_terms
from parcelflow.plans.acquire import build_latest_sales
from parcelflow.plans.cleaning import (ANALYSIS_COLUMNS, MEDIAN_COLUMNS, MODE_COLUMNS,
                                       SPARSE_PROPORTION, analysis_table)
from parcelflow.plans.profiling import FENCE_COLUMNS
from parcelflow.sources.storage import cut_lineage, output_path, write_table
from parcelflow.sources.tables import read_lookups, read_properties, read_sales

SPLIT_SEED = 123
# Eight parcel measures scaled to 0-1 with train minimum and maximum.
SCALED_COLUMNS = ["calculatedfinishedsquarefeet", "lotsizesquarefeet",
                  "structuretaxvaluedollarcnt", "taxvaluedollarcnt", "taxamount", "latitude",
                  "longitude", "yearbuilt"]
# Numeric analysis-table measures scaled by the preparation job.
ANALYSIS_SCALED = ["num_bedroom", "num_bathroom", "finished_sqft", "total_lot_sqft", "latitude",
                   "longitude", "structure_tax_value", "tax_value", "tax_amount", "tax_rate",
                   "price_per_sqft", "home_age"]


def parcel_mod_split(parcelid: Column | str = "parcelid") -> Column:
    """Deterministic stand-in split by the last digit of the parcel id: 0-5 train, 6-7
    validate, 8-9 test.  Used where a split must be reproducible without a seed."""
    col = F.col(parcelid) if isinstance(parcelid, str) else parcelid
    digit = F.pmod(col, F.lit(10))
    return (F.when(digit <= 5, F.lit("train")).when(digit <= 7, F.lit("validate"))
            .otherwise(F.lit("test")))


def split_rows(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    parcels = read_properties(spark, data_dir).select("parcelid")
    return exact_split(parcels, F.col("parcelid"), seed).select("parcelid", "split")


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    parcels = read_properties(spark, data_dir).select("parcelid", *SCALED_COLUMNS).withColumn(
        "split", parcel_mod_split())
    scaler = MinMaxScaler.fit(parcels.where(F.col("split") == "train"), SCALED_COLUMNS)
    return scaler.transform(parcels).select("parcelid", "split", *SCALED_COLUMNS)


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    parcels = read_properties(spark, data_dir).select("parcelid", "fips").withColumn(
        "split", parcel_mod_split())
    encoder = OneHot.fit(parcels.where(F.col("split") == "train"), "fips")
    return encoder.transform(parcels).select("parcelid", *encoder.names())


def polynomial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    parcels = read_properties(spark, data_dir)
    inputs = {name: F.when(~F.isnan(src), F.col(src)) for name, src in
              (("a", "bedroomcnt"), ("b", "bathroomcnt"), ("c", "roomcnt"))}
    terms = polynomial_terms(inputs, 2)
    return parcels.select("parcelid", *[col.alias(f"p_{name}") for name, col in terms.items()])


def prepared_splits(parcels: DataFrame, sales: DataFrame, lookups: dict[str, DataFrame], *,
                    seed: int = SPLIT_SEED) -> DataFrame:
    """Raw tables to one frame of cleaned, trimmed, derived rows with a ``split`` column and
    ``<measure>_scaled`` columns scaled with train minimum and maximum.

    Order of steps: acquire; drop columns under 70% filled and rows under 70% of the kept
    columns; fill mode and median columns; trim 1.5-IQR outliers column by column; derive the
    analysis table; split 56/24/20 at random with exact sizes; scale on train.
    """
    # Every fit below reads these rows; materialise them once instead of re-running the joins.
    acquired = cut_lineage(build_latest_sales(parcels, sales, lookups))
    rows, kept = clean.drop_sparse_rows(acquired, SPARSE_PROPORTION, SPARSE_PROPORTION)
    keep = set(kept) | {"parcelid", "sale_id", "transactiondate", "logerror",
                        "propertylandusedesc", "fips", "yearbuilt"}
    rows = rows.select(*[c for c in acquired.columns if c in keep])
    mode_cols = [c for c in MODE_COLUMNS if c in rows.columns]
    median_cols = [c for c in MEDIAN_COLUMNS if c in rows.columns]
    rows = clean.fit_imputer(rows, mode_cols, "most_frequent").transform(rows)
    rows = clean.fit_imputer(rows, median_cols, "median").transform(rows)
    fence_cols = [c for c in FENCE_COLUMNS if c in rows.columns]
    trimmed, _ = clean.remove_outliers(rows, fence_cols, 1.5)
    for c in ("calculatedfinishedsquarefeet", "lotsizesquarefeet", "bedroomcnt", "bathroomcnt",
              "latitude", "longitude", "structuretaxvaluedollarcnt", "taxvaluedollarcnt",
              "taxamount"):
        if c not in trimmed.columns:
            trimmed = trimmed.withColumn(c, F.lit(None).cast("double"))
    table = analysis_table(trimmed)
    split = exact_split(table, F.concat_ws(":", "parcelid", "sale_id"), seed)
    scaler = MinMaxScaler.fit(split.where(F.col("split") == "train"), ANALYSIS_SCALED)
    return scaler.transform(split, suffix="_scaled").select(
        *ANALYSIS_COLUMNS, "split", *[f"{c}_scaled" for c in ANALYSIS_SCALED])


def prepare_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw parcels and sales to scaled train, validate and test rows, written as a table."""
    df = prepared_splits(read_properties(spark, data_dir), read_sales(spark, data_dir),
                         read_lookups(spark, data_dir))
    return write_table(df, output_path(spark, "prepare_splits", data_dir))


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements of what the jobs above return, over views named like the tables.
SEEDED_SPLIT = """
WITH h AS (
  SELECT parcelid, ('0x' || substr(md5('123:' || parcelid::VARCHAR), 1, 15))::BIGINT AS h
  FROM properties_2017),
sized AS (SELECT count(*) AS n, ceil(0.2 * count(*)) AS n_test FROM h),
cuts AS (SELECT n_test, n_test + ceil(0.3 * (n - n_test)) AS n_first FROM sized),
ranked AS (SELECT parcelid, row_number() OVER (ORDER BY h, parcelid::VARCHAR) - 1 AS pos FROM h)
SELECT parcelid, CASE WHEN pos < n_test THEN 'test' WHEN pos < n_first THEN 'validate'
                      ELSE 'train' END AS split
FROM ranked, cuts
"""

_SCALED = ", ".join(
    f"({q.present(c)} - lo_{c}) / CASE WHEN hi_{c} = lo_{c} THEN 1 ELSE hi_{c} - lo_{c} END AS {c}"
    for c in SCALED_COLUMNS)
_RANGES = ", ".join(f"min({q.present(c)}) AS lo_{c}, max({q.present(c)}) AS hi_{c}"
                    for c in SCALED_COLUMNS)
MINMAX_SCALED = f"""
SELECT parcelid, {q.split_case()} AS split, {_SCALED}
FROM properties_2017,
     (SELECT {_RANGES} FROM properties_2017 WHERE {q.split_case()} = 'train') r
"""

FIPS_INDICATORS = """
SELECT parcelid, coalesce(fips = 6059, false)::INTEGER AS fips_6059,
       coalesce(fips = 6111, false)::INTEGER AS fips_6111
FROM properties_2017
"""

ROOM_POLYNOMIAL_TERMS = f"""
SELECT parcelid, 1.0 AS p_1, a AS p_a, b AS p_b, c AS p_c, a * a AS p_aa, a * b AS p_ab,
       a * c AS p_ac, b * b AS p_bb, b * c AS p_bc, c * c AS p_cc
FROM (SELECT parcelid, {q.present("bedroomcnt")} AS a, {q.present("bathroomcnt")} AS b,
             {q.present("roomcnt")} AS c FROM properties_2017)
"""
