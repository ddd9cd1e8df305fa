"""What drives the valuation error: rank tests, map zones and model coefficients against NumPy and pandas."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from parcelflow.plans import exploration


@pytest.fixture(params=["odd", "sf0.001"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture
def sold(folder):
    sales = pd.read_parquet(f"{folder}/predictions_2017.parquet").drop_duplicates()
    sold = sales[np.isfinite(sales.logerror)].merge(pd.read_parquet(f"{folder}/properties_2017.parquet"), on="parcelid")
    return sold.assign(y=sold.logerror.abs(), home_age=2017 - sold.yearbuilt,
                       tax_rate=sold.taxamount / sold.taxvaluedollarcnt.replace(0, np.nan) * 100)


def divided(train: pd.DataFrame, cuts: int = 7) -> set[tuple]:
    """Bounds of the zones, found by trying every cut of every zone."""
    deviation = lambda y: ((y - y.mean()) ** 2).sum()
    zones = [((-np.inf, np.inf), (-np.inf, np.inf))]
    for _ in range(cuts):
        best = None
        for zone in zones:
            (a, b), (c, d) = zone
            rows = train[(train.latitude > a) & (train.latitude <= b) & (train.longitude > c) & (train.longitude <= d)]
            for axis, name in enumerate(("latitude", "longitude")):
                for at in np.unique(rows[name]):
                    left, right = rows.y[rows[name] <= at], rows.y[rows[name] > at]
                    if min(len(left), len(right)) >= 0.05 * len(train) and len(right):
                        gain = deviation(rows.y) - deviation(left) - deviation(right)
                        if gain > 1e-12 and (best is None or gain > best[0] + 1e-12):
                            best = gain, zone, axis, at
        if best is None:
            break
        _, zone, axis, at = best
        zones.remove(zone)
        for side in ((zone[axis][0], at), (at, zone[axis][1])):
            zones.append((side, zone[1]) if axis == 0 else (zone[0], side))
    return {(*lat, *lon) for lat, lon in zones}


def test_error_zones_match_trying_every_cut(spark, folder, sold):
    sold = sold[np.isfinite(sold.latitude) & np.isfinite(sold.longitude)]
    got = exploration.error_zones(spark, folder).toPandas()
    train, validate = sold[sold.parcelid % 10 < 6], sold[(sold.parcelid % 10).isin([6, 7])]
    bounds = [tuple(-np.inf if pd.isna(v) and i % 2 == 0 else np.inf if pd.isna(v) else v for i, v in enumerate(row))
              for row in got.iloc[:, :4].itertuples(index=False)]
    assert set(bounds) == divided(train) and len(got) == len(set(bounds))
    for (a, b, c, d), row in zip(bounds, got.itertuples()):
        for rows, n, mean in ((train, row.n_train, row.mean_train), (validate, row.n_validate, row.mean_validate)):
            y = rows.y[(rows.latitude > a) & (rows.latitude <= b) & (rows.longitude > c) & (rows.longitude <= d)]
            assert n == len(y) and (n == 0 or np.isclose(mean, y.mean()))
