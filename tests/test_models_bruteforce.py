"""Jobs without a reference statement, checked against brute-force NumPy/pandas versions on
the odd-rows tables."""

from __future__ import annotations

import itertools
import math
import os

import numpy as np
import pandas as pd
import pytest

from parcelflow.plans import exploration, features, modeling


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def _rmse(y, p):
    return float(np.sqrt(np.mean((np.asarray(p) - np.asarray(y)) ** 2)))


@pytest.fixture(scope="module")
def model_frame(spark, odd):
    return modeling.model_rows(spark, odd).toPandas()


def _design(frame, degree=1, lo=None, hi=None):
    x = frame[modeling.FEATURES].to_numpy(float)
    if lo is not None:
        x = (x - lo) / np.where(hi > lo, hi - lo, 1.0)
    cols = [np.ones(len(x))]
    for d in range(1, degree + 1):
        for combo in itertools.combinations_with_replacement(range(x.shape[1]), d):
            cols.append(np.prod(x[:, combo], axis=1))
    return np.column_stack(cols)


def test_linear_regression_matches_least_squares(spark, odd, model_frame):
    train = model_frame[model_frame.split == "train"]
    beta, *_ = np.linalg.lstsq(_design(train), train.logerror.to_numpy(), rcond=None)
    got = {r["split"]: (r["n"], r["rmse"]) for r in
           modeling.linear_regression(spark, odd).collect()}
    for split, part in model_frame.groupby("split"):
        want = _rmse(part.logerror, _design(part) @ beta)
        assert got[split][0] == len(part)
        assert math.isclose(got[split][1], want, rel_tol=1e-6), (split, got[split], want)


def test_residual_histograms_match_least_squares(spark, odd, model_frame):
    train = model_frame[(model_frame.split == "train") & np.isfinite(model_frame.logerror)]
    x, y = train[modeling.FEATURES].to_numpy(float), train.logerror.to_numpy()
    design = _design(train, 2, x.min(axis=0), x.max(axis=0))
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    got = modeling.residual_histograms(spark, odd).toPandas().sort_values(["series", "bin"])
    for series, residual in (("model", design @ beta - y), ("baseline", y.mean() - y)):
        n, edges = np.histogram(residual, 10)
        own = got[got.series == series]
        assert own.n.sum() == len(y) and np.abs(own.n.to_numpy() - n).sum() <= 2  # values on an edge
        assert np.allclose(own.lower, edges[:-1], atol=1e-5) and np.allclose(own.upper, edges[1:], atol=1e-5)


def test_polynomial_regression_matches_least_squares(spark, odd, model_frame):
    train = model_frame[model_frame.split == "train"]
    x = train[modeling.FEATURES].to_numpy(float)
    lo, hi = x.min(axis=0), x.max(axis=0)
    got = {(r["degree"], r["split"]): r["rmse"] for r in
           modeling.polynomial_regression(spark, odd).collect()}
    for degree in (2, 3):
        beta, *_ = np.linalg.lstsq(_design(train, degree, lo, hi), train.logerror.to_numpy(),
                                   rcond=None)
        want = _rmse(train.logerror, _design(train, degree, lo, hi) @ beta)
        assert math.isclose(got[(degree, "train")], want, rel_tol=1e-4), (degree, want)


def test_baseline_lasso_and_residuals(spark, odd, model_frame):
    mean = model_frame[model_frame.split == "train"].logerror.mean()
    lasso = {r["split"]: r for r in modeling.lasso_regression(spark, odd).collect()}
    for split, part in model_frame.groupby("split"):
        assert lasso[split]["n_nonzero"] == 0
        assert math.isclose(lasso[split]["rmse"], _rmse(part.logerror, [mean] * len(part)),
                            rel_tol=1e-9)
    res = modeling.residuals(spark, odd).toPandas()
    validate = model_frame[model_frame.split == "validate"]
    assert sorted(res.sale_id) == sorted(validate.sale_id)
    assert np.allclose(res.residual, res.predicted - res.logerror)
    assert np.allclose(res.baseline_residual, mean - res.logerror)


def test_holdout_picks_lowest_validate_rmse(spark, odd):
    compare = modeling.compare_models(spark, odd).toPandas()
    cand = compare[(compare.split == "validate") & compare.model.isin(modeling.CANDIDATES)]
    best = min(modeling.CANDIDATES, key=lambda m: (cand[cand.model == m].rmse.iloc[0],
                                                   modeling.CANDIDATES.index(m)))
    hold = modeling.holdout_score(spark, odd).toPandas()
    assert set(hold.model) == {best} and sorted(hold.split) == ["test", "train", "validate"]


def test_kmeans_assignment_is_a_stable_solution(spark, odd):
    assign = exploration.kmeans_assign(spark, odd).toPandas()
    cents = exploration.kmeans_centroids(spark, odd).toPandas().sort_values("cluster")
    inputs = exploration.cluster_inputs(spark, odd).toPandas().set_index("parcelid")
    frame = assign.join(inputs[["home_age", "tax_rate"]], on="parcelid")
    train = frame[frame.split == "train"]
    lo = train[["home_age", "tax_rate"]].min().to_numpy()
    hi = train[["home_age", "tax_rate"]].max().to_numpy()
    scaled = (frame[["home_age", "tax_rate"]].to_numpy() - lo) / (hi - lo)
    centroid_scaled = (cents[["home_age", "tax_rate"]].to_numpy() - lo) / (hi - lo)
    dist = ((scaled[:, None, :] - centroid_scaled[None, :, :]) ** 2).sum(axis=2)
    assert (dist.argmin(axis=1) == frame.cluster.to_numpy()).all()
    assert list(cents.cluster) == [0, 1, 2, 3] and cents.n_train.min() > 0
    assert list(cents.home_age) == sorted(cents.home_age)
    means = train.groupby("cluster")[["home_age", "tax_rate"]].mean().sort_index()
    assert np.allclose(means.to_numpy(), cents[["home_age", "tax_rate"]].to_numpy())


def test_score_parcels_and_actual_vs_predicted(spark, odd, model_frame):
    train = model_frame[model_frame.split == "train"]
    beta, *_ = np.linalg.lstsq(_design(train), train.logerror.to_numpy(), rcond=None)
    scored = modeling.score_parcels(spark, odd).toPandas()
    feats = modeling.parcel_features(modeling.read_properties(spark, odd)).toPandas()
    merged = scored.merge(feats, on="parcelid")
    assert len(merged) == len(feats) == len(scored)
    assert np.allclose(merged.predicted_logerror, _design(merged) @ beta, atol=1e-9)
    bins = modeling.actual_vs_predicted(spark, odd).toPandas().sort_values("bin")
    validate = model_frame[model_frame.split == "validate"]
    assert list(bins.bin) == list(range(1, 11)) and bins.n.sum() == len(validate)
