"""Modelling jobs: a train-mean baseline, least squares, lasso and polynomial regressions of
the signed log error, their comparison, the hold-out score of the winner, residuals and
scoring of every parcel.

Model rows are distinct sale records with a log error and a real 2017 sale date whose parcel
has six present, finite features.  The split is the deterministic parcel-id digit split, so a
parcel's sales all fall in the same split.
"""

from __future__ import annotations

from parcelflow.plans import sqlparts as q
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.functions import derived
from parcelflow.functions.missing import finite
from parcelflow.operators.distributions import binned_means, histograms
from parcelflow.operators.features import MinMaxScaler
from parcelflow.operators.regression import (LinearModel, MeanBaseline, coefficient_table, fit_lasso,
                                             fit_least_squares, rmse_by_split)
from parcelflow.plans.acquire import distinct_sales
from parcelflow.plans.features import parcel_mod_split
from parcelflow.sources.storage import output_path, write_table
from parcelflow.sources.tables import read_properties, read_sales

FEATURES = ["home_age", "structuretaxvaluedollarcnt", "taxamount", "taxvaluedollarcnt",
            "longitude", "price_per_sqft"]
LABEL = "logerror"
CANDIDATES = ["linear", "lasso", "poly2", "poly3"]
LASSO_ALPHA = 1.0
SPLITS = ["train", "validate", "test"]


def parcel_features(parcels: DataFrame) -> DataFrame:
    """Parcels with the six model features, keeping only those with all six present and
    finite."""
    feats = parcels.select(
        "parcelid", derived.home_age().alias("home_age"),
        derived._num("structuretaxvaluedollarcnt").alias("structuretaxvaluedollarcnt"),
        derived._num("taxamount").alias("taxamount"),
        derived._num("taxvaluedollarcnt").alias("taxvaluedollarcnt"),
        derived._num("longitude").alias("longitude"),
        derived.safe_ratio("taxvaluedollarcnt", "calculatedfinishedsquarefeet")
        .alias("price_per_sqft"))
    cond = None
    for f in FEATURES:
        c = finite(F.col(f))
        cond = c if cond is None else cond & c
    return feats.where(cond)


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = distinct_sales(read_sales(spark, data_dir))
    sales = sales.where(F.col("logerror").isNotNull()
                        & (F.year(derived.sale_date("transactiondate")) == 2017))
    feats = parcel_features(read_properties(spark, data_dir)).withColumnRenamed("parcelid",
                                                                                "_fpid")
    joined = sales.select(F.col("id").alias("sale_id"), "parcelid", "logerror").join(
        feats, F.col("parcelid") == F.col("_fpid"), "inner").drop("_fpid")
    return joined.withColumn("split", parcel_mod_split())


def _train(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("split") == "train")


def fit_candidate(rows: DataFrame, name: str, features: list[str] = FEATURES,
                  label: str = LABEL, ridge: float = 0.0) -> LinearModel:
    """Fit one candidate on the train rows: 'linear', 'lasso', 'poly2' or 'poly3'."""
    train = _train(rows)
    if name == "linear":
        return fit_least_squares(train, features, label, name="linear", ridge=ridge)
    if name == "lasso":
        return fit_lasso(train, features, label, LASSO_ALPHA)[0]
    if name in ("poly2", "poly3"):
        scaler = MinMaxScaler.fit(train, features)
        return fit_least_squares(train, features, label, degree=int(name[-1]), scaler=scaler,
                                 name=name, ridge=ridge)
    raise ValueError(name)


def _scores(scored: DataFrame, pred: str | Column, splits: list[str]) -> DataFrame:
    out = rmse_by_split(scored.where(F.col("split").isin(splits)), LABEL, pred)
    return out


def _persisted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_rows(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)


def mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _persisted_rows(spark, data_dir)
    base = MeanBaseline.fit(_train(rows), LABEL)
    scores = _scores(rows, base.prediction(), SPLITS)
    return scores.select("split", "n", F.lit(base.mean).cast("double").alias("baseline"), "rmse")


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _persisted_rows(spark, data_dir)
    model = fit_candidate(rows, "linear")
    return _scores(model.transform(rows), "prediction", SPLITS).select("split", "n", "rmse")


def linear_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each term of the linear model: its coefficient, uncertainty, weight, and overlap with the other features."""
    train = _train(model_rows(spark, data_dir)).where(finite(F.col(LABEL))).persist(StorageLevel.MEMORY_AND_DISK)
    table = coefficient_table(train, FEATURES, LABEL)
    train.unpersist()
    return table


def lasso_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _persisted_rows(spark, data_dir)
    model = fit_candidate(rows, "lasso")
    nonzero = sum(1 for c in model.coefficients() if c != 0.0)
    return _scores(model.transform(rows), "prediction", SPLITS).select(
        "split", "n", "rmse", F.lit(nonzero).cast("int").alias("n_nonzero"))


def polynomial_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _persisted_rows(spark, data_dir)
    parts = []
    with ThreadPoolExecutor(max_workers=2) as pool:
        fitted = list(pool.map(lambda d: fit_candidate(rows, f"poly{d}"), (2, 3)))
    for degree, model in zip((2, 3), fitted):
        parts.append(_scores(model.transform(rows), "prediction", SPLITS).select(
            F.lit(degree).alias("degree"), "split", "n", "rmse"))
    return parts[0].unionByName(parts[1])


def _compare(rows: DataFrame, splits: list[str], features: list[str] = FEATURES,
             label: str = LABEL, ridge: float = 0.0
             ) -> tuple[DataFrame, dict[str, LinearModel]]:
    base = MeanBaseline.fit(_train(rows), label)
    scored = rows.withColumn("pred_baseline", base.prediction())
    # The candidates are independent fits over the same persisted rows; run them at once.
    with ThreadPoolExecutor(max_workers=len(CANDIDATES)) as pool:
        fitted = pool.map(lambda name: fit_candidate(rows, name, features, label, ridge),
                          CANDIDATES)
        models = dict(zip(CANDIDATES, fitted))
    for name in CANDIDATES:
        scored = models[name].transform(scored, name=f"pred_{name}")
    scored = scored.where(F.col("split").isin(splits))
    # One aggregate scores every model on every split.
    names = ["baseline", *CANDIDATES]
    agg = scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sqrt(F.avg((F.col(f"pred_{m}") - F.col(label)) ** 2)).alias(m) for m in names])
    long = agg.select("split", "n", F.explode(F.array(*[
        F.struct(F.lit(m).alias("model"), F.col(m).alias("rmse")) for m in names])).alias("_m"))
    return long.select("_m.model", "split", "n", "_m.rmse"), models


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _persisted_rows(spark, data_dir)
    table, _ = _compare(rows, ["train", "validate"])
    return table


def holdout_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the candidate with the lowest validate RMSE on train and score all three splits."""
    rows = _persisted_rows(spark, data_dir)
    table, models = _compare(rows, ["validate"])
    scores = {r["model"]: r["rmse"] for r in table.collect() if r["model"] in CANDIDATES}
    winner = min(CANDIDATES, key=lambda m: (scores[m] if scores[m] is not None else float("inf"),
                                            CANDIDATES.index(m)))
    refit = fit_candidate(rows, winner)
    return _scores(refit.transform(rows), "prediction", SPLITS).select(
        F.lit(winner).alias("model"), "split", "n", "rmse")


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _persisted_rows(spark, data_dir)
    base = MeanBaseline.fit(_train(rows), LABEL)
    model = fit_candidate(rows, "linear")
    scored = model.transform(rows.where(F.col("split") == "validate"), name="predicted")
    return scored.select("sale_id", "parcelid", "logerror", "predicted",
                         (F.col("predicted") - F.col("logerror")).alias("residual"),
                         (base.prediction() - F.col("logerror")).alias("baseline_residual"))


def residual_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train residuals of the degree-2 polynomial model and of the mean baseline, ten bins each."""
    rows = model_rows(spark, data_dir).where(finite(F.col(LABEL))).persist(StorageLevel.MEMORY_AND_DISK)
    train = fit_candidate(rows, "poly2").transform(_train(rows), name="predicted")
    base = MeanBaseline.fit(_train(rows), LABEL)
    errors = train.select((F.col("predicted") - F.col(LABEL)).alias("model"),
                          (base.prediction() - F.col(LABEL)).alias("baseline"))
    return histograms(errors, ["model", "baseline"]).withColumnRenamed("column_name", "series")


def score_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted log error of every parcel with the six features, written as a table."""
    rows = _persisted_rows(spark, data_dir)
    model = fit_candidate(rows, "linear")
    parcels = parcel_features(read_properties(spark, data_dir))
    scored = model.transform(parcels, name="predicted_logerror").select("parcelid",
                                                                        "predicted_logerror")
    return write_table(scored, output_path(spark, "score_parcels", data_dir))


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _persisted_rows(spark, data_dir)
    base = MeanBaseline.fit(_train(rows), LABEL)
    model = fit_candidate(rows, "linear")
    validate = model.transform(rows.where(F.col("split") == "validate"), name="predicted")
    table = binned_means(validate, LABEL, [LABEL, "predicted"])
    return table.select("bin", "lower", "upper", "n",
                        F.col(f"mean_{LABEL}").alias("mean_actual"),
                        F.col("mean_predicted"),
                        F.lit(base.mean).cast("double").alias("baseline"))


# Model report: six scaled measures, four room flags and indicators of sale period and of the
# age / tax-rate cluster, predicting the signed log error of the prepared analysis rows.
REPORT_SCALED = ["home_age", "structure_tax_value", "longitude", "tax_amount", "tax_value",
                 "price_per_sqft"]
REPORT_FLAGS = ["three_bed_less", "four_bed_more", "twohalf_bath_less", "three_bath_more"]
REPORT_LABEL = "log_error"
# Complementary flags make the design singular; a negligible ridge keeps the solve direct.
REPORT_RIDGE = 1e-9


def report_rows(prepared: DataFrame) -> DataFrame:
    """Prepared splits to the report's model matrix (rows with any missing input dropped)."""
    from parcelflow.operators.features import OneHot
    from parcelflow.plans.exploration import KMEANS_SEED
    from parcelflow.operators.cluster import fit_kmeans

    rows = prepared.withColumns({
        "three_bed_less": derived.flag(F.col("num_bedroom") < 4),
        "four_bed_more": derived.flag(F.col("num_bedroom") > 3),
        "twohalf_bath_less": derived.flag(F.col("num_bathroom") < 3),
        "three_bath_more": derived.flag(F.col("num_bathroom") >= 3),
    })
    train = rows.where(F.col("split") == "train")
    clustering = fit_kmeans(train.where(F.col("home_age").isNotNull()
                                        & F.col("tax_rate").isNotNull()),
                            ["home_age", "tax_rate"], 4, seed=KMEANS_SEED)
    rows = clustering.transform(rows, "age_tr_cluster")
    train = rows.where(F.col("split") == "train")
    period = OneHot.fit(train, "quadrimester")
    cluster = OneHot.fit(train, "age_tr_cluster")
    rows = cluster.transform(period.transform(rows))
    features = [f"{c}_scaled" for c in REPORT_SCALED] + REPORT_FLAGS + period.names() + \
        cluster.names()
    cond = F.col(REPORT_LABEL).isNotNull()
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return rows.where(cond).select("parcelid", "sale_id", "split", REPORT_LABEL, *features), \
        features


def model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline and four regressions on the prepared splits; the candidate with the lowest
    validate RMSE is also scored on test.  Rows: (model, split, n, rmse, chosen)."""
    from parcelflow.plans.features import prepared_splits
    from parcelflow.sources.tables import read_lookups

    prepared = prepared_splits(read_properties(spark, data_dir), read_sales(spark, data_dir),
                               read_lookups(spark, data_dir))
    prepared = write_table(prepared, output_path(spark, "model_report", data_dir, "prepared"))
    rows, features = report_rows(prepared)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    table, models = _compare(rows, ["train", "validate"], features, REPORT_LABEL, REPORT_RIDGE)
    scores = {r["model"]: r["rmse"] for r in table.where(F.col("split") == "validate").collect()}
    winner = min(CANDIDATES, key=lambda m: (scores.get(m) if scores.get(m) is not None
                                            else float("inf"), CANDIDATES.index(m)))
    test = rmse_by_split(models[winner].transform(rows.where(F.col("split") == "test")),
                         REPORT_LABEL, "prediction").select(
        F.lit(winner).alias("model"), "split", "n", "rmse")
    report = table.unionByName(test).withColumn("chosen", F.col("model") == F.lit(winner))
    written = write_table(report, output_path(spark, "model_report", data_dir, "report"))
    rows.unpersist()
    return written


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements of what the jobs above return, over views named like the tables.
MODEL_ROWS = f"""(
  SELECT s.id AS sale_id, s.parcelid, s.logerror, {q.split_case("s.parcelid")} AS split
  FROM {q.DISTINCT_SALES} s JOIN properties_2017 p ON p.parcelid = s.parcelid
  WHERE s.logerror IS NOT NULL AND year({q.SALE_DATE.replace("transactiondate", "s.transactiondate")}) = 2017
    AND isfinite(2017 - p.yearbuilt) AND isfinite(p.structuretaxvaluedollarcnt)
    AND isfinite(p.taxamount) AND isfinite(p.taxvaluedollarcnt) AND isfinite(p.longitude)
    AND isfinite(p.taxvaluedollarcnt / NULLIF(p.calculatedfinishedsquarefeet, 0)))"""

MEAN_BASELINE_SCORES = f"""
WITH m AS {MODEL_ROWS},
b AS (SELECT avg(logerror) AS baseline FROM m WHERE split = 'train')
SELECT split, count(*) AS n, any_value(baseline) AS baseline,
       sqrt(avg((baseline - logerror) * (baseline - logerror))) AS rmse
FROM m, b GROUP BY split
"""

# At penalty 1 on unit-norm features every lasso weight is zero, so it predicts the train mean.
LASSO_AT_FULL_PENALTY = f"""
WITH m AS {MODEL_ROWS},
b AS (SELECT avg(logerror) AS baseline FROM m WHERE split = 'train')
SELECT split, count(*) AS n, sqrt(avg((baseline - logerror) * (baseline - logerror))) AS rmse,
       0 AS n_nonzero
FROM m, b GROUP BY split
"""
