"""Model checks, cut points and the driver report against NumPy and pandas on the same rows."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from parcelflow.plans import exploration
from parcelflow.plans import model_choice as M


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def sold(folder: str) -> pd.DataFrame:
    """Distinct sales with a finite error beside their parcel's measures."""
    sales = pd.read_parquet(f"{folder}/predictions_2017.parquet").drop_duplicates()
    p = pd.read_parquet(f"{folder}/properties_2017.parquet")
    p["home_age"] = 2017 - p.yearbuilt
    p["price_per_sqft"] = p.taxvaluedollarcnt / p.calculatedfinishedsquarefeet.replace(0, np.nan)
    p["tax_rate"] = p.taxamount / p.taxvaluedollarcnt.replace(0, np.nan) * 100
    p[["garagecarcnt", "poolcnt"]] = p[["garagecarcnt", "poolcnt"]].fillna(0)
    text = sales.transactiondate.str.strip(" ")
    sales["day"] = pd.to_datetime(text.where(text.str.fullmatch(r"\d{4}-\d\d-\d\d", na=False)), format="%Y-%m-%d", errors="coerce")
    rows = sales[np.isfinite(sales.logerror)].drop(columns="id").merge(p, on="parcelid")
    rows["split"] = np.select([rows.parcelid % 10 < 6, rows.parcelid % 10 < 8], ["train", "validate"], "test")
    return rows


def complete(folder: str, columns: list[str]) -> pd.DataFrame:
    rows = sold(folder)
    return rows[(rows.day.dt.year == 2017) & np.isfinite(rows[columns].astype(float)).all(axis=1)]


def design(rows: pd.DataFrame, columns: list[str], like: pd.DataFrame) -> np.ndarray:
    spread = like[columns].std(ddof=0).replace(0, 1)
    return np.column_stack([np.ones(len(rows)), ((rows[columns] - like[columns].mean()) / spread).to_numpy(float)])


def errors(train: pd.DataFrame, other: pd.DataFrame, columns: list[str]) -> float:
    w = np.linalg.lstsq(design(train, columns, train), train.logerror, rcond=None)[0]
    return float(np.sqrt(np.mean((design(other, columns, train) @ w - other.logerror) ** 2)))


def test_monthly_backtest(spark, folder):
    rows = complete(folder, M.FEATURES)
    got = M.monthly_backtest(spark, folder).collect()
    assert [r.month.month for r in got] == sorted(m for m in rows.day.dt.month.unique() if m > 1)
    for r in got:
        earlier, own = rows[rows.day.dt.month < r.month.month], rows[rows.day.dt.month == r.month.month]
        assert (r.n_train, r.n_scored) == (len(earlier), len(own))
        assert r.rmse_baseline == pytest.approx(np.sqrt(np.mean((earlier.logerror.mean() - own.logerror) ** 2)))
        if len(earlier) > 20:
            assert r.rmse_linear == pytest.approx(errors(earlier, own, M.FEATURES), rel=1e-6)


def test_few_or_collinear_rows_do_not_determine_a_model():
    x = np.random.default_rng(1).normal(size=(9, 4))
    sums = lambda a: (b := np.column_stack([np.ones(len(a)), a])).T @ b
    assert M.determined(sums(x)) and not M.determined(sums(x[:3])) and not M.determined(np.zeros((5, 5)))
    x[:, 1] = 2 - 3 * x[:, 0]
    assert not M.determined(sums(x))


def test_forward_selection(spark, folder):
    rows = complete(folder, M.SELECTABLE)
    train, validate = rows[rows.split == "train"], rows[rows.split == "validate"]
    got = M.select_features(spark, folder).orderBy("step").collect()
    assert sorted(r.feature for r in got[1:]) == sorted(M.SELECTABLE) and got[0].feature is None
    for i, r in enumerate(got[:5]):
        chosen = [x.feature for x in got[1:i + 1]]
        assert r.rmse_train == pytest.approx(errors(train, train, chosen), rel=1e-6)
        assert r.rmse_validate == pytest.approx(errors(train, validate, chosen), rel=1e-6)
        if i:
            assert r.rmse_validate <= min(errors(train, validate, [*chosen[:-1], f]) for f in M.SELECTABLE
                                          if f not in chosen[:-1]) + 1e-9
    lowest = min(range(14), key=lambda i: got[i].rmse_validate)
    assert [r.selected for r in got] == [i <= lowest for i in range(14)]


def test_absolute_error_regression(spark, folder):
    rows = complete(folder, M.FEATURES)
    train = rows[rows.split == "train"]
    x, y = design(train, M.FEATURES, train), train.logerror.abs().to_numpy()
    w = np.zeros(x.shape[1])
    w[0] = np.log(y.mean())
    for _ in range(200):  # scoring steps on the deviance of variance power 1.5 and log link
        mu = np.exp(x @ w)
        w += np.linalg.solve(x.T @ (x * np.sqrt(mu)[:, None]), x.T @ ((y - mu) / np.sqrt(mu)))
    for r in M.absolute_error_regression(spark, folder).collect():
        own = rows[rows.split == r.split]
        size = own.logerror.abs()
        assert r.n == len(own)
        assert r.rmse_baseline == pytest.approx(np.sqrt(np.mean((y.mean() - size) ** 2)))
        assert r.rmse_model == pytest.approx(
            np.sqrt(np.mean((np.exp(design(own, M.FEATURES, train) @ w) - size) ** 2)), rel=1e-5)


def test_best_cut_points(spark, folder):
    rows = sold(folder)
    for r in M.best_cut_points(spark, folder).collect():
        own = rows[np.isfinite(rows[r.column_name].astype(float))]
        v, y = own[r.column_name].to_numpy(float), own.logerror.abs().to_numpy()
        tried = [(round(abs(np.corrcoef(v > c, y)[0, 1]), 10), -c) for c in np.unique(v)
                 if min((v <= c).sum(), (v > c).sum()) * 20 >= len(v)]
        if not tried:
            assert r.cut is None and r.r is None
            continue
        assert (round(abs(r.r), 10), -r.cut) == pytest.approx(max(tried))
        assert (r.n_low, r.n_high) == ((v <= r.cut).sum(), (v > r.cut).sum())
        assert (r.mean_low, r.mean_high) == pytest.approx((y[v <= r.cut].mean(), y[v > r.cut].mean()))


def test_driver_report_looks_at_train_rows_alone(spark):
    rng = np.random.default_rng(5)
    n = 400  # made-up prepared rows
    rows = pd.DataFrame({
        "parcelid": np.arange(n), "split": np.where(np.arange(n) % 4, "train", "test"),
        "num_bedroom": rng.integers(1, 7, n).astype(float), "num_bathroom": rng.integers(2, 8, n) / 2,
        **{c: rng.random(n) for c in ("home_age", "tax_rate", "latitude", "price_per_sqft", "tax_amount",
                                      "structure_tax_value", "abs_logerr")},
        "county": rng.choice(["Los Angeles", "Orange", "Ventura"], n)})
    got = {(r.section, r.item, r.statistic): r.value for r in exploration.driver_report(spark.createDataFrame(rows)).collect()}
    train = rows[rows.split == "train"]
    y = train.abs_logerr
    assert got["target_correlation", "tax_rate", "r"] == pytest.approx(np.corrcoef(train.tax_rate, y)[0, 1])
    assert got["target_correlation", "three_bed_less", "r"] == pytest.approx(np.corrcoef(train.num_bedroom < 4, y)[0, 1])
    a, b = y[train.county == "Los Angeles"], y[train.county != "Los Angeles"]
    assert got["county_welch_ttest", "all", "t"] == pytest.approx(
        (a.mean() - b.mean()) / np.sqrt(a.var() / len(a) + b.var() / len(b)))
    a, b = y[train.num_bedroom < 4], y[train.num_bedroom > 3]
    pooled = ((len(a) - 1) * a.var() + (len(b) - 1) * b.var()) / (len(y) - 2)
    assert got["bedroom_ttest", "all", "t"] == pytest.approx((a.mean() - b.mean()) / np.sqrt(pooled * (1 / len(a) + 1 / len(b))))
    assert sum(k[0] == "cluster_ttest" and k[2] == "t" for k in got) == 4 + 3 + 5
