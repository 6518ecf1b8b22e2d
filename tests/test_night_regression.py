"""Least squares on midnight readings.  All readings are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from skywatts.operators.night_regression import regression
from skywatts.operators.weather import weather_at
from skywatts.plans import study

MIDNIGHT = datetime(2024, 1, 1, tzinfo=timezone.utc)
TERMS = ["a", "b", "c"]
ROWS = "site_id long, when_recorded_rounded timestamp, a double, b double, c double, watts double"


def direct(x, y, night):
    """Coefficients and errors from the whole table of one site."""
    x = np.column_stack([np.ones(len(y)), x])
    inverse = np.linalg.inv(x.T @ x)
    slopes = inverse @ x.T @ y
    u = np.stack([x[night == k].T @ (y - x @ slopes)[night == k] for k in np.unique(night)])
    return slopes, np.sqrt(np.diag(inverse @ u.T @ u @ inverse))


def test_regression_equals_a_direct_solution(spark):
    rng = np.random.default_rng(3)
    night = np.sort(rng.integers(0, 25, 200))
    x = rng.normal(size=(200, 3)) * [30, 1, 5] + [10, 500, -3]
    y = 4 + x @ [0.1, -2, 0] + rng.normal(size=25)[night] + rng.normal(size=200)
    minutes = rng.integers(-12, 12, 200) * 5
    times = [MIDNIGHT + timedelta(days=int(k), minutes=int(m)) for k, m in zip(night, minutes, strict=True)]
    table = lambda site, x, y, some=slice(None): [(site, t, *map(float, r), float(w)) for t, r, w in list(zip(times, x, y, strict=True))[some]]
    constant, collinear = x.copy(), x.copy()
    constant[:, 1] = 0.1
    collinear[:, 2] = 3 * x[:, 0] - x[:, 1]
    few = slice(0, int((night <= np.unique(night)[3]).sum()))
    rows = table(1, x, y) + table(2, constant, y) + table(3, collinear, y) + table(4, x, y, few) + table(5, np.ones((200, 3)), y)
    odd = [None, float("nan"), float("inf")]
    rows += [(1, MIDNIGHT, *(v if k == j else 1.0 for k in range(4))) for v in odd for j in range(4)]
    sites = spark.createDataFrame([(k, "UTC") for k in range(9)], "site_id long, zone string")
    found = {(r.site_id, r.term): tuple(r)[2:] for r in regression(spark.createDataFrame(rows, ROWS), sites, TERMS).collect()}
    assert len(found) == 20
    nights = len(np.unique(night))

    def check(site, names, x):
        for name, slope, error in zip(["intercept", *names], *direct(x, y, night), strict=True):
            assert found[site, name] == pytest.approx((200, nights, slope, error), rel=1e-6)

    check(1, TERMS, x)
    check(2, ["a", "c"], constant[:, [0, 2]])
    check(5, [], np.empty((200, 0)))
    assert found[2, "b"] == (200, nights, None, None)
    assert {found[3, name] for name in ["intercept", *TERMS]} == {(200, nights, None, None)}
    assert {found[4, name] for name in ["intercept", *TERMS]} == {(few.stop, 4, None, None)}


def test_weather_with_all_columns(spark):
    at = lambda m: MIDNIGHT + timedelta(minutes=m)
    seen = [(1, at(0), 5.0, 10.0), (1, at(0), 7.0, 1.0), (1, at(0), 7.0, 2.0), (1, at(9), 50.0, None), (1, at(9), float("nan"), 1.0)]
    weather = spark.createDataFrame(seen, "site_id long, when_recorded timestamp, temperature double, clouds double")
    labels = spark.createDataFrame([(1, at(m)) for m in (-5, 10, 60, 65)], "site_id long, label timestamp")
    found = weather_at(labels, weather, ["temperature", "clouds"]).selectExpr("unix_seconds(label)", "temperature", "clouds")
    assert sorted(map(tuple, found.collect())) == [(int(at(m).timestamp()), 7.0, 2.0) for m in (10, 60)]


def test_report_on_data(spark, data_root):
    found = study.midnight_watts_regression(spark, f"{data_root}/sf0.001").collect()
    assert found and len(found) % 5 == 0
    assert any(r.coefficient is not None and r.std_error > 0 for r in found)
