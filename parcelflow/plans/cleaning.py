"""Cleaning and derivation jobs: sparse data, imputation, outliers, derived measures, the
analysis table and its CSV export."""

from __future__ import annotations

from parcelflow.plans.acquire import LATEST_2017_SALES_WITH_LOOKUPS
from parcelflow.plans import sqlparts as q
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelflow.functions import derived
from parcelflow.operators import clean
from parcelflow.operators.relational import drop_columns, drop_keys, drop_rare_levels, rename_columns
from parcelflow.plans.acquire import build_latest_sales, distinct_sales
from parcelflow.plans.profiling import FENCE_COLUMNS
from parcelflow.sources.csv import read_csv_folder, write_csv_folder
from parcelflow.sources.storage import output_path, write_table
from parcelflow.sources.tables import read_lookups, read_properties, read_sales

SPARSE_PROPORTION = 0.70
# Columns filled with their most frequent value.
MODE_COLUMNS = ["calculatedfinishedsquarefeet", "calculatedbathnbr", "fullbathcnt",
                "regionidcity", "regionidzip", "yearbuilt", "censustractandblock"]
# Area and tax columns filled with their median (or mean).
MEDIAN_COLUMNS = ["finishedsquarefeet12", "lotsizesquarefeet", "structuretaxvaluedollarcnt",
                  "taxvaluedollarcnt", "landtaxvaluedollarcnt", "taxamount"]
RARE_LEVEL_MIN = 3

ANALYSIS_RENAMES = [
    ("bedroomcnt", "num_bedroom"), ("bathroomcnt", "num_bathroom"),
    ("calculatedfinishedsquarefeet", "finished_sqft"), ("lotsizesquarefeet", "total_lot_sqft"),
    ("latitude", "latitude"), ("longitude", "longitude"),
    ("structuretaxvaluedollarcnt", "structure_tax_value"), ("taxvaluedollarcnt", "tax_value"),
    ("taxamount", "tax_amount"),
]
ANALYSIS_COLUMNS = ["parcelid", "sale_id", "num_bedroom", "num_bathroom", "finished_sqft",
                    "total_lot_sqft", "latitude", "longitude", "structure_tax_value", "tax_value",
                    "tax_amount", "tax_rate", "price_per_sqft", "home_age", "log_error",
                    "abs_logerr", "home_type", "county", "quadrimester"]
ANALYSIS_SCHEMA = (
    "parcelid bigint, sale_id bigint, num_bedroom double, num_bathroom double, "
    "finished_sqft double, total_lot_sqft double, latitude double, longitude double, "
    "structure_tax_value double, tax_value double, tax_amount double, tax_rate double, "
    "price_per_sqft double, home_age double, log_error double, abs_logerr double, "
    "home_type string, county string, quadrimester int")


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.sparse_column_report(read_properties(spark, data_dir), SPARSE_PROPORTION)


def drop_sparse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    kept, _ = clean.drop_sparse_rows(read_properties(spark, data_dir), SPARSE_PROPORTION,
                                     SPARSE_PROPORTION)
    return kept.select("parcelid", F.col("n_present").cast("int"))


def _imputed(spark: SparkSession, data_dir: str, columns: list[str], strategy: str) -> DataFrame:
    parcels = read_properties(spark, data_dir).select("parcelid", *columns)
    imputer = clean.fit_imputer(parcels, columns, strategy)
    return imputer.transform(parcels)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return _imputed(spark, data_dir, MODE_COLUMNS, "most_frequent")


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return _imputed(spark, data_dir, MEDIAN_COLUMNS, "median")


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _imputed(spark, data_dir, MEDIAN_COLUMNS, "mean")


def approx_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    parcels = read_properties(spark, data_dir).select("parcelid", *MEDIAN_COLUMNS)
    return clean.fit_approx_median_imputer(parcels, MEDIAN_COLUMNS).transform(parcels)


def remove_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    parcels = read_properties(spark, data_dir).select("parcelid", *FENCE_COLUMNS)
    kept, _ = clean.remove_outliers(parcels, FENCE_COLUMNS, 1.5)
    return kept.select("parcelid")


def approx_remove_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequential trimming with sketch quartiles (rank error under 0.1% of n); returns each
    surviving parcel."""
    parcels = read_properties(spark, data_dir).select("parcelid", *FENCE_COLUMNS)
    kept, _ = clean.remove_outliers(parcels, FENCE_COLUMNS, 1.5, approx_rank_error=0.0005)
    return kept.select("parcelid")


def county_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    text = derived.fips_text("fips")
    return read_properties(spark, data_dir).select(
        "parcelid", derived.state_from_fips_text(text).alias("state"),
        derived.county_from_fips_text(text).alias("county"))


def parcel_derived_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_properties(spark, data_dir).select(
        "parcelid", derived.tax_rate().alias("tax_rate"),
        derived.price_per_sqft().alias("price_per_sqft"), derived.home_age().alias("home_age"))


def sale_period(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = distinct_sales(read_sales(spark, data_dir))
    key = derived.date_key("transactiondate")
    return sales.select(F.col("id").alias("sale_id"), key.alias("date_key"),
                        derived.quadrimester(key).alias("quadrimester"))


def room_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    flags = derived.room_flags()
    return read_properties(spark, data_dir).select(
        "parcelid", *[col.alias(name) for name, col in flags.items()])


def drop_rare_zip_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    parcels = read_properties(spark, data_dir).select("parcelid", "regionidzip")
    return drop_rare_levels(parcels, "regionidzip", RARE_LEVEL_MIN)


def homes_with_measures(parcels: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Single-unit homes with the columns of the analysis table; of parcels without a sale those of the sale are null.

    Columns named in ``keep`` stay too.
    """
    sale = {"sale_id": "bigint", "logerror": "double", "transactiondate": "string"}
    parcels = parcels.withColumns({c: F.lit(None).cast(t) for c, t in sale.items() if c not in parcels.columns})
    homes = parcels.where(F.col("propertylandusedesc").isin(derived.SINGLE_UNIT_HOMES))
    copies = {new: derived._num(old) for old, new in ANALYSIS_RENAMES}
    key = derived.date_key(F.trim(F.col("transactiondate")))
    return homes.select(
        "parcelid", "sale_id", *[col.alias(name) for name, col in copies.items()],
        derived.tax_rate().alias("tax_rate"), derived.price_per_sqft().alias("price_per_sqft"),
        derived.home_age().alias("home_age"), derived._num("logerror").alias("log_error"),
        F.abs(derived._num("logerror")).alias("abs_logerr"),
        F.col("propertylandusedesc").alias("home_type"),
        derived.county_from_fips("fips").alias("county"),
        derived.quadrimester(key).alias("quadrimester"), *keep)


def analysis_table(acquired: DataFrame) -> DataFrame:
    """Acquired rows to the analysis table of single-unit homes with derived measures, without rare counties."""
    return drop_rare_levels(homes_with_measures(acquired), "county", RARE_LEVEL_MIN)


def build_analysis_table(spark: SparkSession, data_dir: str) -> DataFrame:
    acquired = build_latest_sales(read_properties(spark, data_dir), read_sales(spark, data_dir),
                                  read_lookups(spark, data_dir))
    return analysis_table(acquired)


def clean_analysis_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analysis table and write it under the session's work root."""
    return write_table(build_analysis_table(spark, data_dir),
                       output_path(spark, "clean_analysis_table", data_dir))


def preview_analysis_table(spark: SparkSession, data_dir: str, seen: tuple[int, ...] = (), rows: int = 5) -> DataFrame:
    """The homes that the valuation misses most, one column per sale, for reading on a screen.

    Sales whose ``sale_id`` is in ``seen`` are left out, so a reader who has gone through one page gets the next.
    """
    table = drop_columns(build_analysis_table(spark, data_dir), ["parcelid"])
    table = rename_columns(table, {"num_bedroom": "num_bedrooms", "num_bathroom": "num_bathrooms"})
    table = drop_keys(table, spark.createDataFrame([(i,) for i in seen], "sale_id bigint"), "sale_id")
    worst = table.orderBy(F.col("abs_logerr").desc_nulls_last(), "sale_id").limit(rows)
    number = F.row_number().over(Window.orderBy(F.col("abs_logerr").desc_nulls_last(), "sale_id"))  # of these few rows
    # Adding 0.0 takes the sign off a zero, also of one that rounding makes.
    text = lambda name, kind: (F.format_string("%.6f", F.round(name, 6) + F.lit(0.0)) if kind == "double"
                               else F.col(name).cast("string"))
    cells = F.array(*[F.struct(F.lit(place).alias("position"), F.lit(name).alias("column_name"),
                               F.when(F.col(name).isNotNull(), text(name, kind)).alias("value"))
                      for place, (name, kind) in enumerate(table.dtypes, 1)])
    names = spark.createDataFrame(list(enumerate(table.columns, 1)), "position int, column_name string")
    cells_by_row = worst.select(number.alias("row"), cells.alias("cells"))
    long = cells_by_row.select("row", F.explode("cells").alias("c")).select("row", "c.position", "c.value")
    wide = long.groupBy("position").agg(*[F.max(F.when(F.col("row") == i, F.col("value"))).alias(f"row_{i}")
                                          for i in range(1, rows + 1)])
    return names.join(wide, "position", "left")


def csv_export_analysis(spark: SparkSession, data_dir: str, folder: str | None = None
                        ) -> DataFrame:
    """Write the analysis table as a CSV folder with a header and return it read back."""
    target = folder or output_path(spark, "analysis_csv", data_dir)
    write_csv_folder(build_analysis_table(spark, data_dir), target)
    return read_csv_folder(spark, target, ANALYSIS_SCHEMA)



# --------------------------------------------------------------------------- reference SQL
# DuckDB statements of what the jobs above return, over views named like the tables.
_COLUMNS = q.PROPERTY_COLUMNS

SPARSE_COLUMN_REPORT = "SELECT column_name, n_present, threshold, n_present >= threshold AS kept " \
    "FROM (" + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE NOT {q.missing(c, t)}) AS n_present, "
        f"round_even(0.7 * count(*), 0)::BIGINT AS threshold FROM properties_2017"
        for c, t in _COLUMNS) + ")"

_KEPT = ", ".join(
    f"(count(*) FILTER (WHERE NOT {q.missing(c, t)}) >= round_even(0.7 * count(*), 0))::INTEGER "
    f"AS k_{c}" for c, t in _COLUMNS)
DENSE_ROWS = f"""
WITH kept AS (SELECT {_KEPT} FROM properties_2017),
counted AS (
  SELECT p.parcelid,
         ({" + ".join(f"k_{c} * (NOT {q.missing('p.' + c, t)})::INTEGER" for c, t in _COLUMNS)})
           AS n_present,
         round_even(0.7 * ({" + ".join(f"k_{c}" for c, _ in _COLUMNS)}), 0) AS threshold
  FROM properties_2017 p, kept)
SELECT parcelid, n_present::INTEGER AS n_present FROM counted WHERE n_present >= threshold
"""

MODE_IMPUTED = "SELECT parcelid, " + ", ".join(
    f"coalesce({q.present(c)}, (SELECT v FROM (SELECT {q.present(c)} AS v FROM properties_2017) "
    f"WHERE v IS NOT NULL GROUP BY v ORDER BY count(*) DESC, v LIMIT 1)) AS {c}"
    for c in MODE_COLUMNS) + " FROM properties_2017"

MEDIAN_IMPUTED = "SELECT parcelid, " + ", ".join(
    f"coalesce({q.present(c)}, (SELECT quantile_cont({q.present(c)}, 0.5) FROM properties_2017)) "
    f"AS {c}" for c in MEDIAN_COLUMNS) + " FROM properties_2017"

MEAN_IMPUTED = "SELECT parcelid, " + ", ".join(
    f"coalesce({q.present(c)}, (SELECT avg({q.present(c)}) FROM properties_2017)) AS {c}"
    for c in MEDIAN_COLUMNS) + " FROM properties_2017"


def _fence_chain() -> str:
    steps = ["s0 AS (SELECT parcelid, " + ", ".join(f"{q.present(c)} AS {c}" for c in FENCE_COLUMNS)
             + " FROM properties_2017)"]
    for i, c in enumerate(FENCE_COLUMNS):
        steps.append(
            f"s{i + 1} AS (SELECT s{i}.* FROM s{i}, (SELECT quantile_cont({c}, 0.25) AS q1, "
            f"quantile_cont({c}, 0.75) AS q3 FROM s{i}) f WHERE {c} >= q1 - 1.5 * (q3 - q1) "
            f"AND {c} <= q3 + 1.5 * (q3 - q1))")
    return "WITH " + ",\n".join(steps) + f"\nSELECT parcelid FROM s{len(FENCE_COLUMNS)}"


SEQUENTIAL_FENCE_SURVIVORS = _fence_chain()

_FIPS_TEXT = "printf('%.1f', (CASE WHEN isnan(fips) THEN NULL ELSE fips END))"
COUNTY_LABELS = f"""
SELECT parcelid, CASE WHEN starts_with({_FIPS_TEXT}, '6') THEN 'California' END AS state,
       CASE WHEN contains({_FIPS_TEXT}, '059') THEN 'Orange'
            WHEN contains({_FIPS_TEXT}, '037') THEN 'Los Angeles'
            WHEN contains({_FIPS_TEXT}, '111') THEN 'Ventura' END AS county
FROM properties_2017
"""

_TV, _AREA, _TAX = q.present("taxvaluedollarcnt"), q.present("calculatedfinishedsquarefeet"), \
    q.present("taxamount")
PARCEL_DERIVED_MEASURES = f"""
SELECT parcelid, {_TAX} / NULLIF({_TV}, 0) * 100 AS tax_rate,
       round_even({_TV} / NULLIF({_AREA}, 0), 2) AS price_per_sqft,
       2017 - {q.present("yearbuilt")} AS home_age
FROM properties_2017
"""

_DIGITS = "replace(replace(transactiondate, ' ', ''), '-', '')"
_KEY = f"(CASE WHEN regexp_full_match({_DIGITS}, '[0-9]{{8}}') THEN {_DIGITS}::INTEGER END)"


def _quadrimester(key: str) -> str:
    return (f"(CASE WHEN {key} > 20170100 AND {key} <= 20170500 THEN 1 "
            f"WHEN {key} > 20170500 AND {key} <= 20170900 THEN 2 "
            f"WHEN {key} > 20170900 AND {key} <= 20171230 THEN 3 END)")


SALE_PERIOD = f"""
SELECT id AS sale_id, {_KEY} AS date_key, {_quadrimester(_KEY)} AS quadrimester
FROM {q.DISTINCT_SALES}
"""

ROOM_FLAGS = f"""
SELECT parcelid, coalesce(b < 4, false)::INTEGER AS three_bed_less,
       coalesce(b > 3, false)::INTEGER AS four_bed_more,
       coalesce(t < 3, false)::INTEGER AS twohalf_bath_less,
       coalesce(t >= 3, false)::INTEGER AS three_bath_more
FROM (SELECT parcelid, {q.present("bedroomcnt")} AS b, {q.present("bathroomcnt")} AS t
      FROM properties_2017)
"""

COMMON_ZIP_PARCELS = """
SELECT parcelid, regionidzip FROM properties_2017
QUALIFY count(*) OVER (PARTITION BY regionidzip) >= 3
"""

ANALYSIS_TABLE = f"""
WITH acquired AS ({LATEST_2017_SALES_WITH_LOOKUPS}),
derived AS (
  SELECT parcelid, sale_id, {q.present("bedroomcnt")} AS num_bedroom,
         {q.present("bathroomcnt")} AS num_bathroom,
         {q.present("calculatedfinishedsquarefeet")} AS finished_sqft,
         {q.present("lotsizesquarefeet")} AS total_lot_sqft,
         {q.present("latitude")} AS latitude, {q.present("longitude")} AS longitude,
         {q.present("structuretaxvaluedollarcnt")} AS structure_tax_value,
         {_TV} AS tax_value, {_TAX} AS tax_amount,
         {_TAX} / NULLIF({_TV}, 0) * 100 AS tax_rate,
         round_even({_TV} / NULLIF({_AREA}, 0), 2) AS price_per_sqft,
         2017 - {q.present("yearbuilt")} AS home_age,
         {q.present("logerror")} AS log_error, abs({q.present("logerror")}) AS abs_logerr,
         propertylandusedesc AS home_type, {q.county_case()} AS county,
         {_quadrimester(_KEY.replace("transactiondate", "trim(transactiondate)"))} AS quadrimester
  FROM acquired
  WHERE propertylandusedesc IN ('Single Family Residential',
                                'Manufactured, Modular, Prefabricated Homes', 'Condominium'))
SELECT * FROM derived QUALIFY count(*) OVER (PARTITION BY county) >= 3
"""

ERROR_BY_PERIOD_AND_HOME_TYPE = f"""
SELECT quadrimester, home_type, count(*) AS n_sales, avg(log_error) AS mean_logerror,
       avg(abs_logerr) AS mean_abs_logerror
FROM ({ANALYSIS_TABLE})
GROUP BY quadrimester, home_type
"""
