"""Acquisition: each parcel with its latest sale and lookup descriptions, and its relatives.

The sales feed repeats some records as exact copies (same ``id``), may carry dates with
surrounding spaces or impossible dates, and refers to a few parcels the extract lacks.  Every
job here first reduces it to one row per sale ``id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.functions.derived import RESIDENTIAL_LAND_USE, sale_date
from parcelflow.plans.sqlparts import (DISTINCT_SALES, RESIDENTIAL_CODES, SALE_DATE,
                                       lookup_descriptions, lookup_joins)
from parcelflow.operators.relational import (dedupe_columns, latest_per_key, lookup_join,
                                             unmatched_codes)
from parcelflow.sources.cache import cached, cached_csv
from parcelflow.sources.storage import output_path, write_table
from parcelflow.sources.tables import (LOOKUPS, PROPERTY_COLUMNS, read_lookups, read_properties,
                                       read_sales, read_table)
PROPERTY_NAMES = [name for name, _ in PROPERTY_COLUMNS]
LOOKUP_DESCRIPTIONS = [desc for _, desc in LOOKUPS.values()]
ACQUIRED_COLUMNS = PROPERTY_NAMES + ["sale_id", "logerror", "transactiondate"] + LOOKUP_DESCRIPTIONS

ACQUIRED_SCHEMA = ", ".join([*(f"{name} {kind}" for name, kind in PROPERTY_COLUMNS), "sale_id bigint", "logerror double",
                             "transactiondate string", *(f"{desc} string" for desc in LOOKUP_DESCRIPTIONS)])


def distinct_sales(sales: DataFrame) -> DataFrame:
    """One row per sale ``id``.  Repeated records are exact copies, so de-duplicating whole
    rows gives one row per id; it plans as a hash aggregate on all columns (partially
    aggregated, spread by the whole row, so no key can concentrate in one task)."""
    return sales.distinct()


def dated_sales(sales: DataFrame) -> DataFrame:
    """Distinct sale records with a parsed ``sale_date`` (NULL when missing or impossible)."""
    return distinct_sales(sales).withColumn("sale_date", sale_date("transactiondate"))


def latest_sales(sales: DataFrame) -> DataFrame:
    """Each parcel's records on its greatest real sale date over all years, ties kept."""
    return latest_per_key(dated_sales(sales), "parcelid", "sale_date")


def with_lookups(df: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    out = df
    for name, (code, desc) in LOOKUPS.items():
        out = lookup_join(out, lookups[name], code, [desc])
    return out


def _acquired(parcels: DataFrame, sales: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    sold = sales.select(F.col("parcelid").alias("_sale_parcel"), F.col("id").alias("sale_id"),
                        "logerror", "transactiondate", *(["sale_date"] if "sale_date" in
                                                          sales.columns else []))
    joined = parcels.join(sold, parcels["parcelid"] == sold["_sale_parcel"], "inner")
    return with_lookups(joined.drop("_sale_parcel"), lookups)


def build_latest_sales(parcels: DataFrame, sales: DataFrame,
                       lookups: dict[str, DataFrame]) -> DataFrame:
    """Located residential parcels with their latest 2017 sale records and descriptions."""
    located = parcels.where(
        (F.col("latitude").isNotNull() | F.col("longitude").isNotNull())
        & F.col("propertylandusetypeid").isin(RESIDENTIAL_LAND_USE))
    latest = latest_sales(sales).where(F.year("sale_date") == 2017)
    out = _acquired(located, latest, lookups)
    return dedupe_columns(out.select(*ACQUIRED_COLUMNS))


def build_latest_sales_as_written(parcels: DataFrame, sales: DataFrame,
                                  lookups: dict[str, DataFrame]) -> DataFrame:
    """The acquisition filter grouped as first written: ``a OR (b AND c AND d)``.

    The latest sale is the greatest ``transactiondate`` text as stored, and any parcel with a
    latitude passes whatever its land use or sale year.
    """
    latest = latest_per_key(distinct_sales(sales), "parcelid", "transactiondate")
    out = _acquired(parcels, latest, lookups)
    cond = F.col("latitude").isNotNull() | (
        F.col("longitude").isNotNull()
        & F.col("propertylandusetypeid").isin(RESIDENTIAL_LAND_USE)
        & F.col("transactiondate").like("2017%"))
    return dedupe_columns(out.where(cond).select(*ACQUIRED_COLUMNS))


def _sources(spark: SparkSession, data_dir: str):
    return read_properties(spark, data_dir), read_sales(spark, data_dir), read_lookups(spark,
                                                                                       data_dir)


def acquire_latest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acquisition job: build the table and write it under the session's work root."""
    df = build_latest_sales(*_sources(spark, data_dir))
    return write_table(df, output_path(spark, "acquire_latest_sales", data_dir))


def acquire_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_latest_sales_as_written(*_sources(spark, data_dir))


def cached_acquire(spark: SparkSession, data_dir: str, cache_dir: str | None = None) -> DataFrame:
    """The acquisition result served from ``cache_dir``; computed and written only on a miss."""
    folder = cache_dir or output_path(spark, "acquire_cache", data_dir)
    return cached(spark, folder, lambda: build_latest_sales(*_sources(spark, data_dir)))


def cached_acquire_csv(spark: SparkSession, data_dir: str, cache_dir: str | None = None) -> DataFrame:
    """The acquisition result served from a CSV folder that other tools can open, written only on a miss."""
    folder = cache_dir or output_path(spark, "acquire_cache_csv", data_dir)
    return cached_csv(spark, folder, ACQUIRED_SCHEMA, lambda: build_latest_sales(*_sources(spark, data_dir)))


def lookup_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parcel with the descriptions of its seven codes (NULL when unknown)."""
    parcels = read_properties(spark, data_dir)
    codes = [code for code, _ in LOOKUPS.values()]
    out = with_lookups(parcels.select("parcelid", *codes), read_lookups(spark, data_dir))
    ordered = [c for code, desc in LOOKUPS.values() for c in (code, desc)]
    return out.select("parcelid", *ordered)


def unmatched_lookup_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes parcels use that their lookup table lacks, with parcel counts."""
    parcels = read_properties(spark, data_dir)
    parts = []
    for name, (code, _) in LOOKUPS.items():
        missing = unmatched_codes(parcels.select(code), read_table(spark, data_dir, name), code)
        parts.append(missing.select(F.lit(name).alias("lookup"),
                                    F.col(code).cast("int").alias("code"),
                                    F.col("n").alias("n_parcels")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def latest_sale_per_parcel(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = latest_sales(read_sales(spark, data_dir))
    return latest.select("parcelid", F.col("id").alias("sale_id"), "sale_date", "logerror")


def latest_sale_date_per_parcel(spark: SparkSession, data_dir: str) -> DataFrame:
    dated = dated_sales(read_sales(spark, data_dir)).where(
        F.col("parcelid").isNotNull() & F.col("sale_date").isNotNull())
    return dated.groupBy("parcelid").agg(F.max("sale_date").alias("latest_sale_date"),
                                         F.count(F.lit(1)).alias("n_sales"))


def parcel_sales_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct sale record with its parcel's main attributes (unknown parcels drop)."""
    parcels = read_properties(spark, data_dir).select(
        F.col("parcelid").alias("_pid"), "fips", "regionidcity", "bedroomcnt", "bathroomcnt",
        "calculatedfinishedsquarefeet", "taxvaluedollarcnt", "yearbuilt")
    sales = distinct_sales(read_sales(spark, data_dir))
    joined = sales.join(parcels, sales["parcelid"] == parcels["_pid"], "inner")
    return joined.select(F.col("id").alias("sale_id"), "parcelid", "transactiondate", "logerror",
                         "fips", "regionidcity", "bedroomcnt", "bathroomcnt",
                         "calculatedfinishedsquarefeet", "taxvaluedollarcnt", "yearbuilt")


def orphan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sale records whose parcel is missing from the extract."""
    parcels = read_properties(spark, data_dir).select(F.col("parcelid").alias("_pid"))
    sales = distinct_sales(read_sales(spark, data_dir))
    orphans = sales.join(parcels, sales["parcelid"] == parcels["_pid"], "left_anti")
    return orphans.select(F.col("id").alias("sale_id"), "parcelid", "transactiondate", "logerror")


def latest_order_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same acquisition shape on the shared customer/order tables."""
    orders = read_table(spark, data_dir, "orders")
    customers = read_table(spark, data_dir, "customer")
    nations = read_table(spark, data_dir, "nation")
    regions = read_table(spark, data_dir, "region")
    latest = latest_per_key(orders, "o_custkey", "o_orderdate").where(
        F.year("o_orderdate") == 2001)
    kept = customers.where(F.col("c_mktsegment").isin("AUTOMOBILE", "BUILDING", "HOUSEHOLD"))
    joined = latest.join(kept, latest["o_custkey"] == kept["c_custkey"], "inner")
    joined = lookup_join(joined.withColumnRenamed("c_nationkey", "n_nationkey"), nations,
                         "n_nationkey", ["n_name", "n_regionkey"])
    joined = lookup_join(joined.withColumnRenamed("n_regionkey", "r_regionkey"), regions,
                         "r_regionkey", ["r_name"])
    return joined.select("c_custkey", "o_orderkey", "o_orderdate", "o_totalprice",
                         "c_mktsegment", "n_name", "r_name")


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements of what the jobs above return, over views named like the tables.

LATEST_SALE_PER_PARCEL = f"""
SELECT parcelid, id AS sale_id, sale_date, logerror
FROM (SELECT *, {SALE_DATE} AS sale_date FROM {DISTINCT_SALES})
WHERE parcelid IS NOT NULL AND sale_date IS NOT NULL
QUALIFY sale_date = max(sale_date) OVER (PARTITION BY parcelid)
"""

LATEST_SALE_DATE_PER_PARCEL = f"""
SELECT parcelid, max(sale_date) AS latest_sale_date, count(*) AS n_sales
FROM (SELECT *, {SALE_DATE} AS sale_date FROM {DISTINCT_SALES})
WHERE parcelid IS NOT NULL AND sale_date IS NOT NULL
GROUP BY parcelid
"""

LATEST_2017_SALES_WITH_LOOKUPS = f"""
WITH latest AS (
  SELECT * FROM (SELECT *, {SALE_DATE} AS sale_date FROM {DISTINCT_SALES})
  WHERE parcelid IS NOT NULL AND sale_date IS NOT NULL
  QUALIFY sale_date = max(sale_date) OVER (PARTITION BY parcelid))
SELECT p.*, s.id AS sale_id, s.logerror, s.transactiondate, {lookup_descriptions()}
FROM latest s JOIN properties_2017 p ON p.parcelid = s.parcelid
{lookup_joins()}
WHERE (p.latitude IS NOT NULL OR p.longitude IS NOT NULL)
  AND p.propertylandusetypeid IN ({RESIDENTIAL_CODES}) AND year(s.sale_date) = 2017
"""

LATEST_SALES_FILTERED_AS_WRITTEN = f"""
WITH latest AS (
  SELECT * FROM {DISTINCT_SALES}
  WHERE parcelid IS NOT NULL AND transactiondate IS NOT NULL
  QUALIFY transactiondate = max(transactiondate) OVER (PARTITION BY parcelid))
SELECT p.*, s.id AS sale_id, s.logerror, s.transactiondate, {lookup_descriptions()}
FROM latest s JOIN properties_2017 p ON p.parcelid = s.parcelid
{lookup_joins()}
WHERE p.latitude IS NOT NULL
   OR (p.longitude IS NOT NULL AND p.propertylandusetypeid IN ({RESIDENTIAL_CODES})
       AND s.transactiondate LIKE '2017%')
"""

SALES_WITH_PARCEL_ATTRIBUTES = f"""
SELECT s.id AS sale_id, s.parcelid, s.transactiondate, s.logerror, p.fips, p.regionidcity,
       p.bedroomcnt, p.bathroomcnt, p.calculatedfinishedsquarefeet, p.taxvaluedollarcnt,
       p.yearbuilt
FROM {DISTINCT_SALES} s JOIN properties_2017 p ON p.parcelid = s.parcelid
"""

PARCEL_LOOKUP_LABELS = f"""
SELECT p.parcelid, {", ".join(f"p.{code}, {name}.{desc}" for name, (code, desc) in LOOKUPS.items())}
FROM properties_2017 p
{lookup_joins()}
"""

UNMATCHED_LOOKUP_CODES = "\nUNION ALL\n".join(f"""
SELECT '{name}' AS lookup, p.{code}::INTEGER AS code, count(*) AS n_parcels
FROM properties_2017 p
WHERE p.{code} IS NOT NULL AND p.{code} NOT IN (SELECT {code} FROM {name})
GROUP BY p.{code}""" for name, (code, _) in LOOKUPS.items())

ORPHAN_SALES = f"""
SELECT id AS sale_id, parcelid, transactiondate, logerror FROM {DISTINCT_SALES} s
WHERE NOT EXISTS (SELECT 1 FROM properties_2017 p WHERE p.parcelid = s.parcelid)
"""

LATEST_ORDERS_PER_CUSTOMER = """
WITH latest AS (
  SELECT * FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
  QUALIFY o_orderdate = max(o_orderdate) OVER (PARTITION BY o_custkey))
SELECT c.c_custkey, o.o_orderkey, o.o_orderdate, o.o_totalprice, c.c_mktsegment, n.n_name,
       r.r_name
FROM latest o JOIN customer c ON c.c_custkey = o.o_custkey
LEFT JOIN nation n ON n.n_nationkey = c.c_nationkey
LEFT JOIN region r ON r.r_regionkey = n.n_regionkey
WHERE c.c_mktsegment IN ('AUTOMOBILE', 'BUILDING', 'HOUSEHOLD') AND year(o.o_orderdate) = 2001
"""
