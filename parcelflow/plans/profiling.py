"""Profiling jobs over the parcel extract: shape, missing values, summaries, fences, histograms."""

from __future__ import annotations

from parcelflow.plans import sqlparts as q
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.operators import profile
from parcelflow.operators.distributions import histograms
from parcelflow.sources.tables import read_properties

# The seventeen measures whose outliers the workflow trims, in trimming order.
FENCE_COLUMNS = [
    "calculatedfinishedsquarefeet", "calculatedbathnbr", "fullbathcnt", "bathroomcnt",
    "bedroomcnt", "latitude", "longitude", "regionidcity", "regionidzip", "yearbuilt",
    "censustractandblock", "finishedsquarefeet12", "lotsizesquarefeet",
    "structuretaxvaluedollarcnt", "taxvaluedollarcnt", "landtaxvaluedollarcnt", "taxamount",
]
# Seven parcel measures whose distributions are inspected.
DISTRIBUTION_COLUMNS = [
    "taxvaluedollarcnt", "calculatedfinishedsquarefeet", "lotsizesquarefeet", "yearbuilt",
    "bedroomcnt", "bathroomcnt", "taxamount",
]
# Column pairs that may duplicate each other.
REDUNDANT_PAIRS = [
    ("calculatedfinishedsquarefeet", "finishedsquarefeet12"),
    ("bathroomcnt", "calculatedbathnbr"),
    ("fullbathcnt", "bathroomcnt"),
    ("taxvaluedollarcnt", "structuretaxvaluedollarcnt"),
    ("taxvaluedollarcnt", "landtaxvaluedollarcnt"),
    ("regionidcity", "regionidzip"),
]
APPROX_RANK_ERROR = 0.001


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.table_info(read_properties(spark, data_dir))


def describe_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe(read_properties(spark, data_dir))


def approx_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """As describe_properties, with sketch quartiles within 0.1% of n ranks."""
    return profile.describe(read_properties(spark, data_dir),
                            approx_rank_error=APPROX_RANK_ERROR / 2)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.value_counts(read_properties(spark, data_dir))


def nulls_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.nulls_by_column(read_properties(spark, data_dir))


def nulls_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.nulls_by_row(read_properties(spark, data_dir))


def iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.iqr_bounds(read_properties(spark, data_dir), FENCE_COLUMNS)


def approx_iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.iqr_bounds(read_properties(spark, data_dir), FENCE_COLUMNS,
                              approx_rank_error=APPROX_RANK_ERROR / 2)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.box_stats(read_properties(spark, data_dir), DISTRIBUTION_COLUMNS)


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return histograms(read_properties(spark, data_dir), DISTRIBUTION_COLUMNS)


def compare_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms of each column of each redundant pair, each column on its own bins."""
    parcels = read_properties(spark, data_dir)
    columns = sorted({c for pair in REDUNDANT_PAIRS for c in pair})
    hist = histograms(parcels, columns)
    sides = spark.createDataFrame(
        [(i + 1, s + 1, c) for i, pair in enumerate(REDUNDANT_PAIRS) for s, c in enumerate(pair)],
        "pair int, side int, column_name string")
    return sides.join(hist, "column_name").select("pair", "side", "column_name", "bin", "lower",
                                                   "upper", "n")


def sample_rows(spark: SparkSession, data_dir: str, n: int = 3, seed: int = 123) -> DataFrame:
    return profile.sample_rows(read_properties(spark, data_dir), "parcelid", n, seed)


def numeric_property_columns(spark: SparkSession, data_dir: str) -> list[str]:
    return profile.numeric_columns(read_properties(spark, data_dir))




# --------------------------------------------------------------------------- reference SQL
# DuckDB statements of what the jobs above return, over views named like the tables.
_NUMERIC = [c for c, t in q.PROPERTY_COLUMNS if t != "string"]
_DUCK_TYPES = {"bigint": "bigint", "int": "int", "double": "double", "string": "string"}

TABLE_INFO = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, '{_DUCK_TYPES[t]}' AS data_type, "
    f"count(*) AS n_rows, count(*) FILTER (WHERE {q.missing(c, t)}) AS n_missing, "
    f"count(*) FILTER (WHERE NOT {q.missing(c, t)}) AS n_present FROM properties_2017"
    for i, (c, t) in enumerate(q.PROPERTY_COLUMNS))

DESCRIBE_NUMERIC_COLUMNS = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS sd, "
    f"min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, "
    f"quantile_cont(v, 0.75) AS p75, max(v) AS max "
    f"FROM (SELECT {q.present(c)} AS v FROM properties_2017)"
    for c in _NUMERIC)

VALUE_COUNTS = "SELECT column_name, value_num, value_text, n, row_number() OVER (" \
    "PARTITION BY column_name ORDER BY n DESC, value_num, value_text)::INTEGER AS position " \
    "FROM (" + "\nUNION ALL\n".join(
        (f"SELECT '{c}' AS column_name, NULL::DOUBLE AS value_num, {c} AS value_text, "
         f"count(*) AS n FROM properties_2017 WHERE {c} IS NOT NULL GROUP BY {c}")
        if t == "string" else
        (f"SELECT '{c}' AS column_name, v AS value_num, NULL::VARCHAR AS value_text, "
         f"count(*) AS n FROM (SELECT {q.present(c, t)} AS v FROM properties_2017) "
         f"WHERE v IS NOT NULL GROUP BY v")
        for c, t in q.PROPERTY_COLUMNS) + ")"

NULLS_BY_COLUMN = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {q.missing(c, t)}) AS num_rows_missing, "
    f"count(*) FILTER (WHERE {q.missing(c, t)}) / count(*) AS pct_rows_missing FROM properties_2017"
    for c, t in q.PROPERTY_COLUMNS)

NULLS_BY_ROW = (
    "SELECT num_cols_missing, num_cols_missing / " + str(len(q.PROPERTY_COLUMNS)) +
    " * 100.0 AS pct_cols_missing, count(*) AS num_rows FROM (SELECT (" +
    " + ".join(f"{q.missing(c, t)}::INTEGER" for c, t in q.PROPERTY_COLUMNS) +
    ") AS num_cols_missing FROM properties_2017) GROUP BY num_cols_missing")

IQR_BOUNDS = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column_name, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower,
       q3 + 1.5 * (q3 - q1) AS upper,
       (SELECT count(*) FROM properties_2017 WHERE {q.present(c)} < q1 - 1.5 * (q3 - q1)) AS n_below,
       (SELECT count(*) FROM properties_2017 WHERE {q.present(c)} > q3 + 1.5 * (q3 - q1)) AS n_above
FROM (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
      FROM (SELECT {q.present(c)} AS v FROM properties_2017))""" for c in FENCE_COLUMNS)

BOX_STATS = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column_name, q1, med AS median, q3,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1)) AS lower_whisker,
       max(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1)) AS n_low,
       count(*) FILTER (WHERE v > q3 + 1.5 * (q3 - q1)) AS n_high
FROM (SELECT {q.present(c)} AS v FROM properties_2017) t,
     (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS med,
             quantile_cont(v, 0.75) AS q3
      FROM (SELECT {q.present(c)} AS v FROM properties_2017)) s
GROUP BY q1, med, q3""" for c in DISTRIBUTION_COLUMNS)

HISTOGRAMS = q.histogram_sql(DISTRIBUTION_COLUMNS)

PAIRED_HISTOGRAMS = "SELECT s.pair, s.side, h.column_name, h.bin, h.lower, h.upper, h.n FROM (" + \
    q.histogram_sql(sorted({c for pair in REDUNDANT_PAIRS for c in pair})) + ") h JOIN (" + \
    " UNION ALL ".join(f"SELECT {i + 1} AS pair, {s + 1} AS side, '{c}' AS column_name"
                       for i, pair in enumerate(REDUNDANT_PAIRS) for s, c in enumerate(pair)) + \
    ") s ON s.column_name = h.column_name"

SEEDED_SAMPLE = """
SELECT * EXCLUDE (h) FROM (
  SELECT *, ('0x' || substr(md5('123:' || parcelid::VARCHAR), 1, 15))::BIGINT AS h
  FROM properties_2017)
ORDER BY h, parcelid LIMIT 3
"""
