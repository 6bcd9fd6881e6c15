"""Models of any order against the small-order ones and against direct loops."""

import datetime as dt

import numpy as np
import pytest

from sluice.operators import arma_orders as A
from sluice.operators import series as S
from sluice.plans import forecast_jobs
from tests.test_forecast import DAILY, EXPECTED

RNG = np.random.default_rng(5)
SERIES = RNG.normal(size=90).cumsum() / 4


@pytest.mark.parametrize("order", EXPECTED)
def test_small_orders_equal_the_known_models(order):
    y = np.array(DAILY[:20], float)
    d = y[7:] - y[:-7]
    aic, phi, theta, e = A.fit(d - d.mean(), *order, first=2)
    want_phi, want_theta, want_aic, want_forecast = EXPECTED[order]
    assert phi == pytest.approx(want_phi, abs=1e-5) and theta == pytest.approx(want_theta, abs=1e-5) and aic == pytest.approx(want_aic, abs=1e-3)
    assert y[-7] + d.mean() + A.ahead(d - d.mean(), phi, theta, e, 1)[0] == pytest.approx(want_forecast, abs=1e-5)


@pytest.mark.parametrize("p, shift", [(1, 0), (3, 0), (5, 0), (3, 2), (5, 5)])
def test_autoregression_solves_its_system(p, shift):
    z = SERIES - SERIES.mean()
    rho = lambda k: sum(z[j] * z[j + abs(k)] for j in range(len(z) - abs(k))) / sum(z * z)
    phi = A.fit_ar(z, p, shift)
    for i in range(1, p + 1):
        assert sum(phi[j - 1] * rho(shift + i - j) for j in range(1, p + 1)) == pytest.approx(rho(shift + i))


@pytest.mark.parametrize("q", range(1, 6))
def test_moving_average_sweeps_equal_a_direct_loop(q):
    n, theta = len(SERIES), [0.0] * q
    g = [sum(SERIES[j] * SERIES[j + k] for j in range(n - k)) / (n - k) for k in range(q + 1)]
    for _ in range(4):
        variance = g[0] / (1 + sum(t * t for t in theta))
        theta = [sum(theta[i] * theta[i + k] for i in range(q - k)) - g[k] / variance for k in range(1, q + 1)]
    found = A.fit_ma(SERIES, q, sweeps=4)
    assert found[0] == pytest.approx(variance) and list(found[1]) == pytest.approx(theta)


def test_week_ahead_copes_with_short_and_constant_series(spark):
    start = dt.date(2025, 3, 3)
    rows = [(name, start + dt.timedelta(days=i), float(y)) for name, ys in {"long": SERIES, "short": SERIES[:17], "flat": [3.0] * 40}.items() for i, y in enumerate(ys)]
    series = S.series_arrays(spark.createDataFrame(rows, "sensor_id string, day date, y double"))
    found = {}
    for r in A.forecast_period(series, [(p, q) for p in range(6) for q in range(6) if p + q]).collect():
        found.setdefault(r["sensor_id"], {})[r["day"]] = (r["p"], r["q"], r["forecast"])
    assert set(found["short"].values()) == {(None, None, None)}
    assert set(found["flat"].values()) == {(0, 0, 3.0)}
    assert sorted(found["long"]) == [start + dt.timedelta(days=90 + h) for h in range(7)]
    assert all(np.isfinite(v[2]) for v in found["long"].values())


def test_week_ahead_of_all_sensors(spark, sf001):
    found = forecast_jobs.gas_forecast_week_ahead_job(spark, sf001)
    known = {r["sensor_id"]: r["last_day"] for r in forecast_jobs.sensor_forecast_next(spark, sf001).collect()}
    rows = found.collect()
    assert len(rows) == 7 * len(known)
    assert all(1 <= (r["day"] - known[r["sensor_id"]]).days <= 7 for r in rows)
