"""Checks on the choices behind the valuation-error model: does it hold over time, which measures does it
need, where is a measure best cut in two, and can the size of the error be predicted.

Least squares needs no more than sums of products of the columns.  One aggregate gathers these per
month or split, and every model is solved from them, so no fit reads the sales again.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelflow.functions import derived
from parcelflow.functions.missing import finite
from parcelflow.plans.acquire import distinct_sales
from parcelflow.plans.features import parcel_mod_split
from parcelflow.plans.modeling import FEATURES, SPLITS
from parcelflow.sources.storage import cut_lineage
from parcelflow.sources.tables import read_properties, read_sales

LABEL = "logerror"
LEAST_SHARE = 20  # each side of a cut holds at least one sale in so many
COLLINEAR = 1e-11  # smallest eigenvalue of a correlation matrix that counts as full rank


def parcel_measures() -> dict[str, Column]:
    """Parcel measures that the questions below draw on; NaN and zero divisors give NULL."""
    plain = ["structuretaxvaluedollarcnt", "taxvaluedollarcnt", "taxamount", "latitude", "longitude",
             "calculatedfinishedsquarefeet", "lotsizesquarefeet", "bedroomcnt", "bathroomcnt"]
    return {
        **{name: derived._num(name) for name in plain},
        # A parcel without a recorded garage or pool has none.
        **{name: F.coalesce(derived._num(name), F.lit(0.0)) for name in ("garagecarcnt", "poolcnt")},
        "home_age": derived.home_age(), "tax_rate": derived.tax_rate(),
        "price_per_sqft": derived.safe_ratio("taxvaluedollarcnt", "calculatedfinishedsquarefeet"),
    }


def sales_with(spark: SparkSession, data_dir: str, measures: list[str]) -> DataFrame:
    """Distinct sales with a finite log error, with their sale date, split and parcel measures."""
    known = parcel_measures()
    parcels = read_properties(spark, data_dir).select("parcelid", *[known[m].alias(m) for m in measures])
    sales = distinct_sales(read_sales(spark, data_dir)).where(finite(F.col(LABEL))).select(
        "parcelid", LABEL, derived.sale_date("transactiondate").alias("sale_date"))
    return sales.join(parcels, "parcelid").withColumn("split", parcel_mod_split())


def complete_sales(spark: SparkSession, data_dir: str, measures: list[str]) -> DataFrame:
    """Sales of 2017 in which every measure is present and finite."""
    rows = sales_with(spark, data_dir, measures).where(F.year("sale_date") == 2017)
    for m in measures:
        rows = rows.where(finite(F.col(m)))
    return rows


# ------------------------------------------------------------------ least squares from sums
def product_sums(rows: DataFrame, columns: list[str], by: Column) -> tuple[dict, float]:
    """``({group: matrix}, unit)``: sums of products of 1 and the columns per group of ``by``.

    Columns are centred and scaled over all rows first, which changes no prediction and keeps the sums
    exact enough; ``unit`` is the scale of the last column.
    """
    rows = rows.select(by.alias("_by"), *columns).persist(StorageLevel.MEMORY_AND_DISK)
    shape = rows.agg(*[f(c).alias(f"{n}{i}") for i, c in enumerate(columns)
                       for n, f in (("m", F.avg), ("s", F.stddev_pop))]).first()
    units = [shape[f"s{i}"] or 1.0 for i in range(len(columns))]
    terms = [F.lit(1.0), *[(F.col(c) - F.lit(shape[f"m{i}"])) / F.lit(units[i]) for i, c in enumerate(columns)]]
    pairs = [(i, j) for i in range(len(terms)) for j in range(i + 1)]
    found = rows.groupBy("_by").agg(*[F.sum(terms[i] * terms[j]).alias(f"p{i}_{j}") for i, j in pairs]).collect()
    rows.unpersist()
    out = {}
    for row in found:
        matrix = np.zeros((len(terms), len(terms)))
        for i, j in pairs:
            matrix[i, j] = matrix[j, i] = row[f"p{i}_{j}"]
        out[row["_by"]] = matrix
    return out, units[-1]


def solve(sums: np.ndarray, chosen: list[int]) -> np.ndarray:
    """Least-squares weights of 1 and the ``chosen`` columns for the last column."""
    at = [0, *chosen]
    return np.linalg.lstsq(sums[np.ix_(at, at)], sums[at, -1], rcond=1e-13)[0]


def determined(sums: np.ndarray) -> bool:
    """Whether the rows behind ``sums`` determine an intercept and a weight for each column."""
    n = sums[0, 0]
    mean = sums[0, 1:-1] / max(n, 1)
    spread = sums[1:-1, 1:-1] - n * np.outer(mean, mean)
    size = np.diag(spread)
    if n <= len(mean) or (size <= 1e-12 * n * (1 + mean ** 2)).any():
        return False
    return np.linalg.eigvalsh(spread / np.sqrt(np.outer(size, size)))[0] > COLLINEAR


def rmse(sums: np.ndarray, chosen: list[int], weights: np.ndarray, unit: float) -> float | None:
    """Root mean squared error of the weights on the rows behind ``sums``."""
    at = [0, *chosen, -1]
    error = np.append(weights, -1.0)
    total = error @ sums[np.ix_(at, at)] @ error
    return float(np.sqrt(max(total, 0.0) / sums[0, 0]) * unit) if sums[0, 0] else None


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the linear model and of the mean in each month, both learned from all earlier months.

    The linear error is NULL while earlier sales do not determine the model.
    """
    months, unit = product_sums(complete_sales(spark, data_dir, FEATURES), [*FEATURES, LABEL], F.month("sale_date"))
    everything, out = list(range(1, len(FEATURES) + 1)), []
    earlier = np.zeros((len(FEATURES) + 2, len(FEATURES) + 2))
    for month, own in sorted(months.items()):
        if month > 1:
            linear = rmse(own, everything, solve(earlier, everything), unit) if determined(earlier) else None
            mean = rmse(own, [], solve(earlier, []), unit) if earlier[0, 0] else None
            out.append((dt.date(2017, month, 1), round(earlier[0, 0]), round(own[0, 0]), linear, mean))
        earlier = earlier + own
    return spark.createDataFrame(out, "month date, n_train long, n_scored long, rmse_linear double, rmse_baseline double")


# The measures that forward selection may choose from.
SELECTABLE = ["home_age", "price_per_sqft", "structuretaxvaluedollarcnt", "taxvaluedollarcnt", "taxamount",
              "latitude", "longitude", "calculatedfinishedsquarefeet", "lotsizesquarefeet", "bedroomcnt",
              "bathroomcnt", "garagecarcnt", "poolcnt"]


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward selection: each step adds the measure that lowers the validate error most."""
    splits, unit = product_sums(complete_sales(spark, data_dir, SELECTABLE), [*SELECTABLE, LABEL], F.col("split"))
    nothing = np.zeros((len(SELECTABLE) + 2, len(SELECTABLE) + 2))
    train, validate = (splits.get(name, nothing) for name in SPLITS[:2])

    def scored(columns: list[int]) -> tuple[float | None, float | None]:
        if not train[0, 0]:
            return None, None
        weights = solve(train, columns)
        return rmse(train, columns, weights, unit), rmse(validate, columns, weights, unit)

    chosen: list[int] = []
    steps = [(None, *scored(chosen))]
    while len(chosen) < len(SELECTABLE):
        tried = {i: scored([*chosen, i]) for i in range(1, len(SELECTABLE) + 1) if i not in chosen}
        # Errors that differ by rounding alone are ties.
        best = min(tried, key=lambda i: (round(tried[i][1] or 0.0, 13), SELECTABLE[i - 1]))
        chosen.append(best)
        steps.append((SELECTABLE[best - 1], *tried[best]))
    errors = [round(e or 0.0, 13) for _, _, e in steps]
    last = errors.index(min(errors))
    return spark.createDataFrame([(i, *step, i <= last) for i, step in enumerate(steps)],
                                 "step int, feature string, rmse_train double, rmse_validate double, selected boolean")


# ----------------------------------------------------------------------- size of the error
def absolute_error_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweedie regression (power 1.5, log link) of the absolute log error against its train mean, per split."""
    rows = complete_sales(spark, data_dir, FEATURES).withColumn("size", F.abs(LABEL)).persist(
        StorageLevel.MEMORY_AND_DISK)
    train = rows.where(F.col("split") == "train")
    shape = train.agg(F.avg("size").alias("mean"), *[f(c).alias(n + c) for c in FEATURES
                                                   for n, f in (("m_", F.avg), ("s_", F.stddev_pop))]).first()
    scored = rows.withColumn("prediction", F.lit(None).cast("double"))
    if shape["mean"]:  # without a train row, or with errors of 0 alone, the model has no minimum
        scaled = {f"_{c}": (F.col(c) - F.lit(shape[f"m_{c}"])) / F.lit(shape[f"s_{c}"] or 1.0) for c in FEATURES}
        inputs = VectorAssembler(inputCols=list(scaled), outputCol="_features")
        model = GeneralizedLinearRegression(family="tweedie", variancePower=1.5, linkPower=0.0, labelCol="size",
                                            featuresCol="_features", maxIter=200, tol=1e-10).fit(
            inputs.transform(train.withColumns(scaled)))
        scored = model.transform(inputs.transform(rows.withColumns(scaled)))
    off = lambda guess: F.sqrt(F.avg((guess - F.col("size")) ** 2))
    return scored.groupBy("split").agg(F.count("*").alias("n"), off(F.col("prediction")).alias("rmse_model"),
                                       off(F.lit(shape["mean"]).cast("double")).alias("rmse_baseline"))


# ------------------------------------------------------------------------------ cut points
CUT_MEASURES = ["bedroomcnt", "bathroomcnt", "calculatedfinishedsquarefeet", "lotsizesquarefeet", "latitude",
                "longitude", "structuretaxvaluedollarcnt", "taxvaluedollarcnt", "taxamount", "home_age", "tax_rate"]


def best_cut_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each measure the value that cuts sales in two so that the flag correlates most with absolute log error.

    Every distinct value is tried.  Values are sorted into ranges over the whole cluster; running sums
    within a range plus the sums of the ranges before it give both sides of each cut.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(m).alias("column_name"), F.col(m).alias("value")) for m in CUT_MEASURES]))
    long = (sales_with(spark, data_dir, CUT_MEASURES).select(F.abs(LABEL).alias("y"), pairs.alias("p"))
            .select("p.*", "y").where(finite(F.col("value"))))
    counted = long.groupBy("column_name", "value").agg(
        F.count("*").alias("n"), F.sum("y").alias("s"), F.sum(F.col("y") ** 2).alias("ss"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(counted.repartitionByRange(parts, "column_name", "value")
                         .withColumn("part", F.spark_partition_id()))

    sums = ranged.groupBy("column_name", "part").agg(*[F.sum(c).alias(f"part_{c}") for c in ("n", "s", "ss")])
    of_column, so_far = Window.partitionBy("column_name"), Window.partitionBy("column_name").orderBy("part")
    sums = sums.select(  # one row for each range of a measure
        "column_name", "part",
        *[(F.sum(f"part_{c}").over(so_far) - F.col(f"part_{c}")).alias(f"before_{c}") for c in ("n", "s")],
        *[F.sum(f"part_{c}").over(of_column).alias(f"all_{c}") for c in ("n", "s", "ss")])
    running = Window.partitionBy("column_name", "part").orderBy("value")
    cuts = ranged.withColumns({f"low_{c}": F.sum(c).over(running) for c in ("n", "s")}).join(
        sums, ["column_name", "part"]).select(
        "column_name", F.col("value").alias("cut"), (F.col("low_n") + F.col("before_n")).alias("n_low"),
        (F.col("low_s") + F.col("before_s")).alias("s_low"), "all_n", "all_s", "all_ss")
    cuts = cuts.withColumn("n_high", F.col("all_n") - F.col("n_low")).where(
        f"{LEAST_SHARE} * n_low >= all_n and {LEAST_SHARE} * n_high >= all_n")
    spread = F.sqrt(F.col("all_ss") / F.col("all_n") - (F.col("all_s") / F.col("all_n")) ** 2)
    cuts = cuts.withColumns({
        "mean_low": F.col("s_low") / F.col("n_low"),
        "mean_high": (F.col("all_s") - F.col("s_low")) / F.col("n_high"), "spread": spread}).where("spread > 0")
    r = ((F.col("mean_high") - F.col("mean_low")) * F.sqrt(F.col("n_low").cast("double") * F.col("n_high"))
         / F.col("all_n") / F.col("spread"))
    # Correlations that differ by rounding alone are ties, which go to the smallest cut.
    best = cuts.withColumn("r", r).groupBy("column_name").agg(F.max_by(
        F.struct("cut", "n_low", "n_high", "mean_low", "mean_high", "r"),
        F.struct(F.round(F.abs("r"), 13), -F.col("cut"))).alias("best"))
    names = spark.createDataFrame([(m,) for m in CUT_MEASURES], "column_name string")
    return names.join(best, "column_name", "left").select("column_name", "best.*")
