"""Sale and parcel reports: duplicates, county-month and land-use summaries, city values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelflow.functions.derived import county_from_fips
from parcelflow.functions.missing import clean_value, finite
from parcelflow.functions.quantiles import grouped_exact_quantiles
from parcelflow.functions.ranking import previous_in_key
from parcelflow.operators.profile import duplicate_summary
from parcelflow.operators.relational import lookup_join
from parcelflow.plans.acquire import dated_sales, distinct_sales
from parcelflow.sources.storage import cut_lineage
from parcelflow.sources.tables import read_properties, read_sales, read_table
from parcelflow.plans.sqlparts import DISTINCT_SALES, SALE_DATE, county_case


def duplicate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether any sale row repeats exactly, and how many extra copies there are."""
    return duplicate_summary(read_sales(spark, data_dir))


def distinct_sale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sale table without exact repeated rows (NULL equals NULL, text compared exactly)."""
    return read_sales(spark, data_dir).distinct()


def _known_parcels(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    parcels = read_properties(spark, data_dir)
    return parcels.select(F.col("parcelid").alias("_pid"), *columns)


def sales_by_county_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, mean signed and mean absolute log error per county and calendar month."""
    sales = dated_sales(read_sales(spark, data_dir)).where(F.col("sale_date").isNotNull())
    parcels = _known_parcels(spark, data_dir, "fips")
    joined = sales.join(parcels, sales["parcelid"] == parcels["_pid"], "inner")
    return (joined
            .withColumn("county", county_from_fips("fips"))
            .withColumn("month", F.trunc("sale_date", "month"))
            .groupBy("county", "month")
            .agg(F.count(F.lit(1)).alias("n_sales"),
                 F.avg("logerror").alias("mean_logerror"),
                 F.avg(F.abs("logerror")).alias("mean_abs_logerror")))


def logerror_by_land_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log error summary per land-use description; unknown codes form one NULL group."""
    sales = distinct_sales(read_sales(spark, data_dir)).where(F.col("logerror").isNotNull())
    parcels = _known_parcels(spark, data_dir, "propertylandusetypeid")
    joined = sales.join(parcels, sales["parcelid"] == parcels["_pid"], "inner")
    labelled = lookup_join(joined, read_table(spark, data_dir, "propertylandusetype"),
                           "propertylandusetypeid", ["propertylandusedesc"])
    return (labelled.groupBy("propertylandusedesc")
            .agg(F.count(F.lit(1)).alias("n_sales"),
                 F.avg("logerror").alias("mean_logerror"),
                 F.stddev_samp("logerror").alias("sd_logerror"),
                 F.avg(F.abs("logerror")).alias("mean_abs_logerror")))


def city_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcels, valued parcels, exact median and mean assessed value per city.

    The median is computed with bounded memory per group (see
    :func:`~parcelflow.functions.quantiles.grouped_exact_quantiles`), so the city holding a
    large share of all parcels is never gathered into one buffer.
    """
    parcels = read_properties(spark, data_dir).select(
        "regionidcity", clean_value("taxvaluedollarcnt",
                                    read_properties(spark, data_dir).schema["taxvaluedollarcnt"]
                                    .dataType).alias("value"))
    counts = parcels.groupBy("regionidcity").agg(
        F.count(F.lit(1)).alias("n_parcels"),
        F.count("value").alias("n_valued"),
        F.avg("value").alias("mean_value"))
    medians = grouped_exact_quantiles(parcels.where(F.col("value").isNotNull()),
                                      ["regionidcity"], "value", [0.5])
    medians = medians.select(F.col("regionidcity").alias("_city"),
                             F.col("q0").alias("median_value"))
    joined = counts.join(medians, counts["regionidcity"].eqNullSafe(medians["_city"]), "left")
    return joined.select("regionidcity", "n_parcels", "n_valued", "median_value", "mean_value")


def _sales_with_parcel(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Distinct sale records with a log error whose parcel exists, with parcel columns."""
    sales = distinct_sales(read_sales(spark, data_dir)).where(F.col("logerror").isNotNull())
    parcels = _known_parcels(spark, data_dir, *columns)
    return sales.join(parcels, sales["parcelid"] == parcels["_pid"], "inner").drop("_pid")


# Absolute log error above which a valuation counts as a large miss.
LARGE_MISS = 0.1


def zip_error_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ZIP code (NULL is a group): sales, mean and exact median absolute log error, and the
    share of sales whose absolute error exceeds 0.1 - where the valuation misses most."""
    # Joined once for both the averages and the medians.
    sold = cut_lineage(_sales_with_parcel(spark, data_dir, "regionidzip").select(
        "regionidzip", F.abs("logerror").alias("abs_err")))
    stats = sold.groupBy("regionidzip").agg(
        F.count(F.lit(1)).alias("n_sales"), F.avg("abs_err").alias("mean_abs_logerror"),
        F.avg(F.when(F.col("abs_err") > LARGE_MISS, 1.0).otherwise(0.0)).alias(
            "share_large_miss"))
    medians = grouped_exact_quantiles(sold.where(~F.isnan("abs_err")), ["regionidzip"],
                                      "abs_err", [0.5])
    medians = medians.select(F.col("regionidzip").alias("_zip"),
                             F.col("q0").alias("median_abs_logerror"))
    joined = stats.join(medians, stats["regionidzip"].eqNullSafe(medians["_zip"]), "left")
    return joined.select("regionidzip", "n_sales", "mean_abs_logerror", "median_abs_logerror",
                         "share_large_miss")


DECILES = [i / 10 for i in range(1, 10)]


def county_error_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact deciles of the signed log error per county (unknown FIPS form a NULL group).

    One county holds most parcels; the deciles are computed without gathering any county's
    errors into one buffer.
    """
    sold = _sales_with_parcel(spark, data_dir, "fips").withColumn(
        "county", county_from_fips("fips"))
    sold = sold.where(~F.isnan("logerror"))
    q = grouped_exact_quantiles(sold, ["county"], "logerror", DECILES)
    return q.select("county", F.col("n").alias("n_sales"),
                    *[F.col(f"q{i}").alias(f"p{int(round(p * 100))}")
                      for i, p in enumerate(DECILES)])


def error_by_period_and_home_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, mean signed and mean absolute log error of the analysis table per four-month
    sale period and home type."""
    from parcelflow.plans.cleaning import build_analysis_table

    table = build_analysis_table(spark, data_dir)
    return table.groupBy("quadrimester", "home_type").agg(
        F.count(F.lit(1)).alias("n_sales"), F.avg("log_error").alias("mean_logerror"),
        F.avg("abs_logerr").alias("mean_abs_logerror"))


def parcel_sale_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dated sale of each parcel in date order (ties by sale id), numbered within the
    parcel, with the days since the parcel's previous sale - repeat sales and resale gaps."""
    sales = dated_sales(read_sales(spark, data_dir)).where(
        F.col("parcelid").isNotNull() & F.col("sale_date").isNotNull())
    rows = sales.select("parcelid", F.col("id").alias("sale_id"), "sale_date", "logerror")
    hist = previous_in_key(rows, "parcelid", ["sale_date", "sale_id"], ["sale_date"])
    return hist.select("parcelid", "sale_id", "sale_date", "logerror",
                       F.col("number_in_key").alias("sale_number"),
                       F.datediff("sale_date", "prev_sale_date").alias("days_since_previous"))


def local_error_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale with the mean errors of all earlier sales in its map cell of 0.01 degree.

    Sales are first summed by cell and day, so the running sums of even the busiest cell go over
    no more rows than there are days; sales on the same day don't count as earlier.
    """
    sales = dated_sales(read_sales(spark, data_dir)).where(
        finite(F.col("logerror")) & F.col("sale_date").isNotNull())
    cells = read_properties(spark, data_dir).where(
        finite(F.col("latitude")) & finite(F.col("longitude"))).select(
        "parcelid", F.floor(F.col("latitude") / 10000).alias("cell_lat"),
        F.floor(F.col("longitude") / 10000).alias("cell_lon"))
    located = sales.join(cells, "parcelid")
    day = ["cell_lat", "cell_lon", "sale_date"]
    daily = located.groupBy(*day).agg(F.count("*").alias("n"), F.sum("logerror").alias("error"),
                                      F.sum(F.abs("logerror")).alias("size"))
    before = Window.partitionBy("cell_lat", "cell_lon").orderBy("sale_date").rowsBetween(
        Window.unboundedPreceding, -1)
    earlier = daily.select(*day, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_earlier"),
                           F.sum("error").over(before).alias("error"),
                           F.sum("size").over(before).alias("size"))
    return located.join(earlier, day).select(
        F.col("id").alias("sale_id"), "parcelid", *day[2:], *day[:2], "n_earlier",
        (F.col("error") / F.col("n_earlier")).alias("mean_earlier_logerror"),
        (F.col("size") / F.col("n_earlier")).alias("mean_earlier_abs_logerror"))


# --------------------------------------------------------------------------- reference SQL
LOCAL_ERROR_HISTORY = f"""
SELECT id AS sale_id, parcelid, sale_date, cell_lat, cell_lon, count(*) OVER w AS n_earlier,
       avg(logerror) OVER w AS mean_earlier_logerror,
       avg(abs(logerror)) OVER w AS mean_earlier_abs_logerror
FROM (SELECT s.*, floor(p.latitude / 10000)::BIGINT AS cell_lat,
             floor(p.longitude / 10000)::BIGINT AS cell_lon
      FROM (SELECT *, {SALE_DATE} AS sale_date FROM {DISTINCT_SALES}) s
      JOIN properties_2017 p ON p.parcelid = s.parcelid
      WHERE isfinite(s.logerror) AND sale_date IS NOT NULL
        AND isfinite(p.latitude) AND isfinite(p.longitude))
WINDOW w AS (PARTITION BY cell_lat, cell_lon ORDER BY sale_date
             RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""


DUPLICATE_SALE_SUMMARY = f"""
SELECT n_rows, n_distinct, n_rows - n_distinct AS extra_copies,
       n_rows > n_distinct AS has_duplicates
FROM (SELECT (SELECT count(*) FROM predictions_2017) AS n_rows,
             (SELECT count(*) FROM {DISTINCT_SALES}) AS n_distinct)
"""

DISTINCT_SALE_ROWS = f"SELECT * FROM {DISTINCT_SALES}"

SALES_BY_COUNTY_MONTH = f"""
SELECT {county_case('p.fips')} AS county, date_trunc('month', s.sale_date)::DATE AS month,
       count(*) AS n_sales, avg(s.logerror) AS mean_logerror,
       avg(abs(s.logerror)) AS mean_abs_logerror
FROM (SELECT *, {SALE_DATE} AS sale_date FROM {DISTINCT_SALES}) s
JOIN properties_2017 p ON p.parcelid = s.parcelid
WHERE s.sale_date IS NOT NULL
GROUP BY ALL
"""

LOGERROR_BY_LAND_USE = f"""
SELECT l.propertylandusedesc, count(*) AS n_sales, avg(s.logerror) AS mean_logerror,
       stddev_samp(s.logerror) AS sd_logerror, avg(abs(s.logerror)) AS mean_abs_logerror
FROM {DISTINCT_SALES} s JOIN properties_2017 p ON p.parcelid = s.parcelid
LEFT JOIN propertylandusetype l ON l.propertylandusetypeid = p.propertylandusetypeid
WHERE s.logerror IS NOT NULL
GROUP BY l.propertylandusedesc
"""

CITY_VALUE_PROFILE = """
SELECT regionidcity, count(*) AS n_parcels, count(v) AS n_valued,
       quantile_cont(v, 0.5) AS median_value, avg(v) AS mean_value
FROM (SELECT regionidcity,
             CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END AS v
      FROM properties_2017)
GROUP BY regionidcity
"""

ZIP_ERROR_PROFILE = f"""
SELECT p.regionidzip, count(*) AS n_sales, avg(abs(s.logerror)) AS mean_abs_logerror,
       quantile_cont(abs(s.logerror), 0.5) AS median_abs_logerror,
       avg(CASE WHEN abs(s.logerror) > 0.1 THEN 1.0 ELSE 0.0 END) AS share_large_miss
FROM {DISTINCT_SALES} s JOIN properties_2017 p ON p.parcelid = s.parcelid
WHERE s.logerror IS NOT NULL
GROUP BY p.regionidzip
"""

COUNTY_ERROR_DECILES = f"""
SELECT {county_case('p.fips')} AS county, count(*) AS n_sales,
       """ + ", ".join(f"quantile_cont(s.logerror, {i / 10}) AS p{i * 10}" for i in range(1, 10)) + f"""
FROM {DISTINCT_SALES} s JOIN properties_2017 p ON p.parcelid = s.parcelid
WHERE s.logerror IS NOT NULL AND NOT isnan(s.logerror)
GROUP BY 1
"""

PARCEL_SALE_HISTORY = f"""
SELECT parcelid, id AS sale_id, sale_date, logerror,
       row_number() OVER w::INTEGER AS sale_number,
       (sale_date - lag(sale_date) OVER w)::INTEGER AS days_since_previous
FROM (SELECT *, {SALE_DATE} AS sale_date FROM {DISTINCT_SALES})
WHERE parcelid IS NOT NULL AND sale_date IS NOT NULL
WINDOW w AS (PARTITION BY parcelid ORDER BY sale_date, id)
"""
