"""Exploration jobs: correlations with the valuation error, cohort tests and k-means cluster
features over parcels and their sales."""

from __future__ import annotations

from parcelflow.plans import sqlparts as q
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concurrent.futures import ThreadPoolExecutor

from parcelflow.functions import derived
from parcelflow.functions.missing import finite
from parcelflow.operators import profile, stats
from parcelflow.operators.cluster import (KMeansModel, fit_kmeans, mllib_cost_curve,
                                         silhouette_curve)
from parcelflow.operators.distributions import bin_of, column_ranges, joint_bins
from parcelflow.operators.features import MinMaxScaler
from parcelflow.operators.zones import divide, zone_of
from parcelflow.plans.acquire import distinct_sales
from parcelflow.plans.features import parcel_mod_split
from parcelflow.plans.preparation import prepare_splits_train_fit
from parcelflow.sources.storage import output_path, write_table
from parcelflow.sources.tables import read_properties, read_sales, table_path

# Measures ranked by their correlation with the absolute log error.
TARGET_MEASURES = ["bedroomcnt", "bathroomcnt", "calculatedfinishedsquarefeet",
                   "lotsizesquarefeet", "latitude", "longitude", "structuretaxvaluedollarcnt",
                   "taxvaluedollarcnt", "taxamount", "home_age", "logerror", "abs_logerr"]
# Measures whose ranks are compared with those of the absolute log error.
RANKED_MEASURES = [*TARGET_MEASURES[:-2], "tax_rate"]
# Measures of the pairwise correlation matrix, in order.
MATRIX_COLUMNS = ["bedroomcnt", "bathroomcnt", "calculatedfinishedsquarefeet",
                  "lotsizesquarefeet", "yearbuilt", "structuretaxvaluedollarcnt",
                  "taxvaluedollarcnt", "landtaxvaluedollarcnt", "taxamount"]
# The three clusterings: name -> (first input, second input, k).
CLUSTERINGS = {
    "age_tr_cluster": ("home_age", "tax_rate", 4),
    "lat_ppsqft_cluster": ("latitude", "price_per_sqft", 3),
    "tx_amount_val_cluster": ("taxamount", "structuretaxvaluedollarcnt", 5),
}
KMEANS_SEED = 42
ALPHA = 0.05


def sold_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sale records with a log error, joined to their parcel's columns."""
    sales = distinct_sales(read_sales(spark, data_dir)).where(F.col("logerror").isNotNull())
    parcels = read_properties(spark, data_dir)
    joined = sales.select(F.col("id").alias("sale_id"), F.col("parcelid").alias("_spid"),
                          "logerror", "transactiondate").join(
        parcels, F.col("_spid") == parcels["parcelid"], "inner").drop("_spid")
    return joined.withColumns({"abs_logerr": F.abs("logerror"),
                               "home_age": derived.home_age()})


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.correlation_pairs(read_properties(spark, data_dir), MATRIX_COLUMNS)


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.target_correlations(sold_parcels(spark, data_dir), TARGET_MEASURES,
                                     "abs_logerr")


def driver_rank_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the absolute log error rises or falls with size, age, rooms, location and tax values, by rank."""
    sold = sold_parcels(spark, data_dir).withColumn("tax_rate", derived.tax_rate())
    return stats.rank_tests(sold, RANKED_MEASURES, "abs_logerr", ALPHA)


def error_zones(spark: SparkSession, data_dir: str, cuts: int = 7, least_share: float = 0.05) -> DataFrame:
    """Zones of the map that differ most in absolute log error, and whether they still do on unseen sales.

    Zones are cut by latitude and longitude on the train sales; the validate sales show what of the differences holds.
    """
    axes = ("latitude", "longitude")
    sold = sold_parcels(spark, data_dir).where(finite(F.col("logerror")) & finite(F.col(axes[0])) & finite(F.col(axes[1])))
    sold = sold.select(*axes, "abs_logerr", parcel_mod_split().alias("split")).where("split <> 'test'").persist()
    zones = divide(sold.where("split = 'train'"), axes, "abs_logerr", cuts, least_share)
    of = lambda split: F.when(F.col("split") == split, F.col("abs_logerr"))
    found = {r[0]: tuple(r[1:]) for r in sold.groupBy(zone_of(zones, axes)).agg(*[
        f(of(split)) for split in ("train", "validate") for f in (F.count, F.avg)]).collect()}
    sold.unpersist()
    return spark.createDataFrame(
        [(zone.above[0], zone.upto[0], zone.above[1], zone.upto[1], *found.get(i, (0, None, 0, None))) for i, zone in enumerate(zones)],
        "lat_above double, lat_upto double, lon_above double, lon_upto double, n_train bigint, mean_train double, "
        "n_validate bigint, mean_validate double")


def cohort_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    sold = sold_parcels(spark, data_dir).where(finite(F.col("bedroomcnt")))
    out = stats.cohort_moments(sold, "abs_logerr", {"lt4": F.col("bedroomcnt") < 4,
                                                    "gt3": F.col("bedroomcnt") > 3})
    return out.select("cohort", "n", F.col("mean").alias("mean_abs"),
                      F.col("var").alias("var_abs"))


def _ttest(spark, data_dir, sample1, sample2, equal_var, rule):
    sold = sold_parcels(spark, data_dir)
    result = stats.ttest(sold, "abs_logerr", sample1, sample2, equal_var=equal_var,
                         alpha=ALPHA, rule=rule)
    return stats.ttest_frame(spark, result)


def county_welch_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Los Angeles against Orange and Ventura; rejects when LA's error is larger."""
    return _ttest(spark, data_dir, F.col("fips") == 6037, F.col("fips").isin(6059, 6111),
                  equal_var=False, rule="two_sided_positive")


def bedroom_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    bed = F.when(~F.isnan("bedroomcnt"), F.col("bedroomcnt"))
    return _ttest(spark, data_dir, bed < 4, bed > 3, equal_var=True, rule="half_p_positive")


def bathroom_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    bath = F.when(~F.isnan("bathroomcnt"), F.col("bathroomcnt"))
    return _ttest(spark, data_dir, bath < 3, bath > 2.5, equal_var=True, rule="half_p_positive")


def joint_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home age against absolute log error: 2-D bins with marginals and total."""
    sold = sold_parcels(spark, data_dir).select(F.col("home_age").alias("x"),
                                               F.col("abs_logerr").alias("y"))
    return joint_bins(sold, "x", "y")


def cluster_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcels with the stand-in split and every clustering input (NaN and zero divisors NULL)."""
    parcels = read_properties(spark, data_dir)
    return parcels.select(
        "parcelid", parcel_mod_split().alias("split"),
        derived.home_age().alias("home_age"), derived.tax_rate().alias("tax_rate"),
        derived._num("latitude").alias("latitude"),
        derived.safe_ratio("taxvaluedollarcnt", "calculatedfinishedsquarefeet")
        .alias("price_per_sqft"),
        derived._num("taxamount").alias("taxamount"),
        derived._num("structuretaxvaluedollarcnt").alias("structuretaxvaluedollarcnt"))


def _eligible(df: DataFrame, features: list[str]) -> DataFrame:
    cond = None
    for f in features:
        c = finite(F.col(f))
        cond = c if cond is None else cond & c
    return df.where(cond)


def fit_clustering(inputs: DataFrame, name: str, k: int | None = None) -> tuple[KMeansModel, DataFrame]:
    """Fit one clustering on the train rows of its eligible parcels."""
    x, y, k_default = CLUSTERINGS[name]
    k = k or k_default
    eligible = _eligible(inputs, [x, y])
    train = eligible.where(F.col("split") == "train")
    scaler = MinMaxScaler.fit(train, [x, y])
    model = fit_kmeans(train, [x, y], k, seed=KMEANS_SEED, scaler=scaler)
    return model, eligible


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = cluster_inputs(spark, data_dir)
    model, eligible = fit_clustering(inputs, "age_tr_cluster")
    return model.transform(eligible, "cluster").select("parcelid", "split", "cluster")


def kmeans_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centroids in original units (means of train members) with their train sizes."""
    inputs = cluster_inputs(spark, data_dir)
    model, eligible = fit_clustering(inputs, "age_tr_cluster")
    train = model.transform(eligible.where(F.col("split") == "train"), "cluster")
    return train.groupBy("cluster").agg(F.avg("home_age").alias("home_age"),
                                        F.avg("tax_rate").alias("tax_rate"),
                                        F.count(F.lit(1)).alias("n_train"))


def cluster_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three cluster labels per parcel; each is a column expression with literal
    centroids, so the three labels cost one projection."""
    inputs = cluster_inputs(spark, data_dir)
    labels = {}
    for name in CLUSTERINGS:
        model, _ = fit_clustering(inputs, name)
        labels[name] = model.label()
    return inputs.select("parcelid", "split", *[col.alias(n) for n, col in labels.items()])


def kmeans_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster sum of squares for k = 2..11 on train age and tax rate (scaled)."""
    inputs = _eligible(cluster_inputs(spark, data_dir), ["home_age", "tax_rate"])
    train = inputs.where(F.col("split") == "train")
    curve = mllib_cost_curve(train, ["home_age", "tax_rate"], list(range(2, 12)),
                             seed=KMEANS_SEED)
    return spark.createDataFrame(curve, "k int, within_ss double")


def kmeans_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette of the age and tax-rate clustering for k = 2..11 on train rows (scaled
    with train minimum and maximum): a second view beside the elbow curve for choosing k."""
    inputs = _eligible(cluster_inputs(spark, data_dir), ["home_age", "tax_rate"])
    train = inputs.where(F.col("split") == "train")
    curve = silhouette_curve(train, ["home_age", "tax_rate"], list(range(2, 12)),
                             seed=KMEANS_SEED)
    return spark.createDataFrame(curve, "k int, silhouette double")


def kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels for k = 2..5 side by side on every eligible parcel, fitted on train (the four
    fits run concurrently)."""
    inputs = cluster_inputs(spark, data_dir)
    ks = list(range(2, 6))
    with ThreadPoolExecutor(max_workers=4) as pool:
        fitted = list(pool.map(lambda k: fit_clustering(inputs, "age_tr_cluster", k),
                               ks))
    eligible = fitted[0][1]
    return eligible.select("parcelid", "split",
                           *[m.label().alias(f"k{k}") for k, (m, _) in zip(ks, fitted)])


def cluster_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clustering and cluster: 2-D bin counts of its train members on its two inputs
    (ten bins per axis over all train members), with the cluster's centroid."""
    inputs = cluster_inputs(spark, data_dir)
    parts = []
    for name, (x, y, _) in CLUSTERINGS.items():
        model, eligible = fit_clustering(inputs, name)
        train = model.transform(eligible.where(F.col("split") == "train"), "cluster")
        ranges = column_ranges(train, [x, y])
        (xlo, xhi), (ylo, yhi) = ranges[x], ranges[y]
        binned = train.select("cluster", bin_of(F.col(x), xlo, xhi, 10).alias("x_bin"),
                              bin_of(F.col(y), ylo, yhi, 10).alias("y_bin"))
        counts = binned.groupBy("cluster", "x_bin", "y_bin").agg(F.count(F.lit(1)).alias("n"))
        cents = spark.createDataFrame(
            [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.centroids_original())],
            "cluster int, centroid_x double, centroid_y double")
        parts.append(counts.join(cents, "cluster").select(
            F.lit(name).alias("clustering"), F.lit(x).alias("x_name"), F.lit(y).alias("y_name"),
            "cluster", "x_bin", "y_bin", "n", "centroid_x", "centroid_y"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _sales_with_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    features = cluster_features(spark, data_dir).withColumnRenamed("parcelid", "_cpid")
    sold = sold_parcels(spark, data_dir).select("parcelid", "abs_logerr")
    return sold.join(features, sold["parcelid"] == features["_cpid"], "inner")


def cluster_cohort_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each clustering and cluster: Welch test of absolute log error of its sales (train
    parcels) against the sales of the other clusters; rejects when the cluster's mean error is
    larger at 95% confidence.  One grouped aggregate per clustering gives every test."""
    sold = _sales_with_clusters(spark, data_dir).where(F.col("split") == "train").persist()
    rows = []
    for name in CLUSTERINGS:
        tests = stats.one_vs_rest_tests(sold, "abs_logerr", F.col(name), alpha=ALPHA)
        rows += [(name, int(c)) + tests[c].as_row() for c in sorted(tests)]
    sold.unpersist()
    return spark.createDataFrame(rows, "clustering string, cluster int, " + stats.TTEST_SCHEMA)


# The three clusterings on the columns of the prepared rows.
PREPARED_CLUSTERINGS = {
    "age_tr_cluster": ("home_age", "tax_rate", 4),
    "lat_ppsqft_cluster": ("latitude", "price_per_sqft", 3),
    "tx_amount_val_cluster": ("tax_amount", "structure_tax_value", 5),
}


def train_measures(rows: DataFrame) -> tuple[DataFrame, list[str]]:
    """Prepared train rows with room flags, and the names of their numeric measures."""
    flags = derived.room_flags("num_bedroom", "num_bathroom")
    rows = rows.where(F.col("split") == "train").drop("split").select("*", *[c.alias(n) for n, c in flags.items()])
    return rows, [name for name, kind in rows.dtypes
                  if kind in ("double", "int") and name not in ("parcelid", "sale_id")]


def driver_report(prepared: DataFrame) -> DataFrame:
    """What drives the absolute log error of the train rows: (section, item, statistic, value).

    Measures ranked by correlation, three cohort tests, and for three k-means clusterings a test of each
    cluster against the others.
    """
    train, measures = train_measures(prepared)
    train = train.persist()
    rows = []
    for r in stats.target_correlations(train, measures, "abs_logerr").collect():
        rows += [("target_correlation", r["column_name"], "r", r["r"]),
                 ("target_correlation", r["column_name"], "position", float(r["position"]))]
    bed, bath, county = F.col("num_bedroom"), F.col("num_bathroom"), F.col("county")
    tests = {"county_welch_ttest": (county == "Los Angeles", county.isin("Orange", "Ventura"), False, "two_sided_positive"),
             "bedroom_ttest": (bed < 4, bed > 3, True, "half_p_positive"),
             "bathroom_ttest": (bath < 3, bath > 2.5, True, "half_p_positive")}
    moments = stats.many_two_sample_moments(train, "abs_logerr", {n: t[:2] for n, t in tests.items()})
    for name, (_, _, equal_var, rule) in tests.items():
        res = stats.tests_from_moments(moments[name], equal_var=equal_var, alpha=ALPHA, rule=rule)
        rows += [(name, "all", "t", res.t), (name, "all", "df", res.df), (name, "all", "p_value", res.p_value),
                 (name, "all", "reject", None if res.reject is None else float(res.reject))]
    for name, (x, y, k) in PREPARED_CLUSTERINGS.items():
        label = fit_kmeans(_eligible(train, [x, y]), [x, y], k, seed=KMEANS_SEED).label()
        for level, res in sorted(stats.one_vs_rest_tests(train.withColumn(name, label).where(F.col(name).isNotNull()),
                                                         "abs_logerr", F.col(name), alpha=ALPHA).items()):
            rows += [("cluster_ttest", f"{name}={level}", "t", res.t),
                     ("cluster_ttest", f"{name}={level}", "p_value", res.p_value)]
    train.unpersist()
    return prepared.sparkSession.createDataFrame(rows, "section string, item string, statistic string, value double")


def driver_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploration of the prepared train rows in one report, written as a table."""
    report = driver_report(prepare_splits_train_fit(spark, data_dir))
    return write_table(report, output_path(spark, "driver_analysis", data_dir))


def train_driver_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each numeric measure of the prepared train rows, room flags included: its summary and its
    correlation with the absolute log error, ranked."""
    rows, measures = train_measures(prepare_splits_train_fit(spark, data_dir))
    ranked = stats.target_correlations(rows, measures, "abs_logerr", also=profile.MOMENTS)
    return profile.describe(rows, measures, moments=ranked).join(
        ranked.select("column_name", "r", "position"), "column_name")


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements of what the jobs above return, over views named like the tables.
_SOLD = f"""(SELECT s.id AS sale_id, s.logerror, abs(s.logerror) AS abs_logerr,
       2017 - {q.present("p.yearbuilt", "double")} AS home_age, p.*
     FROM {q.DISTINCT_SALES} s JOIN properties_2017 p ON p.parcelid = s.parcelid
     WHERE s.logerror IS NOT NULL)"""


def _pearson(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return (f"count(*) FILTER (WHERE {both}) AS n, CASE WHEN count(*) FILTER (WHERE {both}) >= 2 "
            f"THEN regr_sxy({a}, {b}) / NULLIF(sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})), 0) "
            f"END AS r")


CORRELATION_LOWER_TRIANGLE = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, {_pearson('x', 'y')} "
    f"FROM (SELECT {q.present(a)} AS x, {q.present(b)} AS y FROM properties_2017)"
    for i, a in enumerate(MATRIX_COLUMNS) for b in MATRIX_COLUMNS[:i])

TARGET_CORRELATION = "SELECT column_name, n, r, row_number() OVER (ORDER BY r ASC NULLS LAST, " \
    "column_name)::INTEGER AS position FROM (" + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, {_pearson('x', 'y')} FROM (SELECT "
        f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END) AS x, abs_logerr AS y FROM {_SOLD})"
        for c in TARGET_MEASURES) + ")"

BEDROOM_COHORT_MOMENTS = f"""
SELECT cohort, count(*) AS n, avg(abs_logerr) AS mean_abs, var_samp(abs_logerr) AS var_abs
FROM (SELECT CASE WHEN bedroomcnt < 4 THEN 'lt4' ELSE 'gt3' END AS cohort, abs_logerr
      FROM {_SOLD} WHERE bedroomcnt IS NOT NULL AND NOT isnan(bedroomcnt))
GROUP BY cohort
"""


def _bin(v: str, lo: str, w: str) -> str:
    b = f"least(greatest(floor(({v} - {lo}) / {w})::INTEGER + 1, 1), 10)"
    return (f"(CASE WHEN {v} < {lo} + ({b} - 1) * {w} AND {b} > 1 THEN {b} - 1 "
            f"WHEN {v} >= {lo} + {b} * {w} AND {b} < 10 THEN {b} + 1 ELSE {b} END)")


AGE_ERROR_JOINT_BINS = f"""
WITH pts AS (SELECT home_age AS x, abs_logerr AS y FROM {_SOLD}
             WHERE home_age IS NOT NULL AND NOT isnan(home_age)),
rng AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS xlo,
               CASE WHEN min(x) = max(x) THEN 1.0 / 10 ELSE (max(x) - min(x)) / 10 END AS xw,
               CASE WHEN min(y) = max(y) THEN min(y) - 0.5 ELSE min(y) END AS ylo,
               CASE WHEN min(y) = max(y) THEN 1.0 / 10 ELSE (max(y) - min(y)) / 10 END AS yw
        FROM pts)
SELECT x_bin, y_bin, count(*) AS n
FROM (SELECT {_bin("x", "xlo", "xw")} AS x_bin, {_bin("y", "ylo", "yw")} AS y_bin FROM pts, rng)
GROUP BY CUBE (x_bin, y_bin)
"""
