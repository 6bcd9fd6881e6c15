"""The seasonal ARMA definitions checked on a 21-day series and against NumPy."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.operators import arma
from sluice.operators import series as S

# Daily maxima of a 21-day series (hundredths of a percent).
DAILY = [16, 17, 15, 19, 18, 19, 16, 18, 18, 18, 18, 19, 17, 17, 16, 17, 19, 18, 18, 17, 17]

# (p, q) -> (phi, theta, aic, forecast) for training on the first 20 days.
EXPECTED = {
    (0, 1): ([], [0.157407], 14.0701, 17.206875),
    (1, 0): ([-0.145299], [], 13.8508, 17.176200),
    (1, 1): ([-2.722059], [-0.311068], 37.9315, 16.764001),
    (0, 2): ([], [0.157407, -0.467424], 14.3230, 16.542900),
    (2, 0): ([-0.089726, 0.382476], [], 13.7328, 16.726332),
    (2, 2): ([-0.450433, 0.168011], [-0.168105, 0.039716], 18.8907, 17.013813),
    (1, 2): ([-0.512156], [-0.451431, -0.119925], 16.1862, 17.012363),
    (2, 1): ([-0.387543, 0.339203], [-0.077285], 16.2694, 16.788841),
}


def _daily_df(spark, values, key="s1", start=dt.date(2025, 3, 3)):
    rows = [(key, start + dt.timedelta(days=i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "sensor_id string, day date, y double")


def numpy_candidate(y, p, q):
    """Independent evaluation of one candidate, straight from the definitions."""
    d = np.array([y[i + 7] - y[i] for i in range(len(y) - 7)], dtype=float)
    n = len(d)
    mu = d.mean()
    z = d - mu
    ssz = float(z @ z)
    rho = [float(z[: n - k] @ z[k:]) / ssz for k in range(6)]
    phi = np.zeros(p)
    if p:
        A = np.array([[rho[abs(q + i - j)] for j in range(1, p + 1)] for i in range(1, p + 1)])
        b = np.array([rho[q + i] for i in range(1, p + 1)])
        phi = np.linalg.solve(A, b)
    r = np.array([z[t] - sum(phi[j - 1] * z[t - j] for j in range(1, p + 1)) for t in range(p, n)])
    g = [float(r[: len(r) - k] @ r[k:]) / (len(r) - k) for k in range(3)]
    theta = np.array([-g[i] / g[0] for i in range(1, q + 1)])
    e = np.zeros(n)
    for t in range(p, n):
        e[t] = r[t - p] + sum(theta[j - 1] * e[t - j] for j in range(1, q + 1) if t - j >= 0)
    sse = float((e[2:] ** 2).sum())
    m = n - 2
    aic = m * np.log(sse / m) + 2 * (p + q + 2)
    dhat = mu + sum(phi[i - 1] * z[n - i] for i in range(1, p + 1)) - sum(theta[j - 1] * e[n - j] for j in range(1, q + 1))
    return list(phi), list(theta), aic, y[len(y) - 7] + dhat


def _candidates(spark, values):
    prepared = arma.prepare(S.series_arrays(_daily_df(spark, values)))
    return arma.candidate_rows(prepared).filter(F.col("position").isNotNull())


def test_moments_of_fixture(spark):
    prepared = arma.prepare(S.series_arrays(_daily_df(spark, DAILY))).collect()[0]
    assert prepared["d"] == [2, 1, 3, -1, 1, -2, 1, -2, -1, 1, 0, -1, 0]
    assert prepared["mu"] == pytest.approx(0.153846, abs=1e-6)
    assert prepared["rho"][1:5] == pytest.approx([-0.145299, 0.395513, -0.202564, 0.157692], abs=1e-6)
    assert prepared["base"] == 17
    assert prepared["actual"] == 17


def test_candidate_table_matches_fixture(spark):
    rows = {(r["p"], r["q"]): r for r in _candidates(spark, DAILY).collect()}
    assert set(rows) == set(EXPECTED)
    for (p, q), (phi, theta, aic, forecast) in EXPECTED.items():
        r = rows[(p, q)]
        assert [r["phi1"], r["phi2"]][:p] == pytest.approx(phi, abs=1e-6)
        assert [r["theta1"], r["theta2"]][:q] == pytest.approx(theta, abs=1e-6)
        assert r["aic"] == pytest.approx(aic, abs=1e-4)
        assert r["base"] + r["dhat"] == pytest.approx(forecast, abs=1e-6)


def test_choice_is_lowest_aic(spark):
    chosen = arma.choose(arma.candidate_rows(arma.prepare(S.series_arrays(_daily_df(spark, DAILY)))), keep=("base",))
    r = chosen.collect()[0]
    assert (r["p"], r["q"]) == (2, 0)
    assert r["base"] + r["dhat"] == pytest.approx(16.726332, abs=1e-6)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_candidates_equal_numpy(spark, seed):
    rng = np.random.default_rng(seed)
    values = list(np.round(rng.normal(20, 3, size=40), 2))
    rows = {(r["p"], r["q"]): r for r in _candidates(spark, values).collect()}
    y = values[:-1]
    for p, q in arma.CANDIDATE_ORDERS:
        phi, theta, aic, forecast = numpy_candidate(y, p, q)
        r = rows[(p, q)]
        assert [r["phi1"], r["phi2"]][:p] == pytest.approx(phi, rel=1e-9, abs=1e-9)
        assert [r["theta1"], r["theta2"]][:q] == pytest.approx(theta, rel=1e-9, abs=1e-9)
        assert r["aic"] == pytest.approx(aic, rel=1e-9)
        assert r["base"] + r["dhat"] == pytest.approx(forecast, rel=1e-9)


def test_constant_and_short_series(spark):
    df = _daily_df(spark, [5.0] * 20, "flat").unionByName(_daily_df(spark, [1.0, 2.0, 3.0], "short"))
    chosen = arma.choose(arma.candidate_rows(arma.prepare(S.series_arrays(df))), keep=("base", "actual"))
    rows = {r["sensor_id"]: r for r in chosen.collect()}
    assert (rows["flat"]["p"], rows["flat"]["q"]) == (0, 0)
    assert rows["flat"]["base"] + rows["flat"]["dhat"] == 5.0
    assert rows["short"]["p"] is None and rows["short"]["dhat"] is None
    assert rows["short"]["actual"] == 3.0


def test_series_keys_are_independent(spark):
    one = _daily_df(spark, DAILY, "a")
    many = one.unionByName(_daily_df(spark, [v + 1 for v in DAILY], "b")).unionByName(_daily_df(spark, DAILY, "c"))
    chosen = arma.choose(arma.candidate_rows(arma.prepare(S.series_arrays(many.repartition(5)))), keep=("base",))
    rows = {r["sensor_id"]: r for r in chosen.collect()}
    assert rows["a"]["base"] + rows["a"]["dhat"] == pytest.approx(16.726332, abs=1e-6)
    assert rows["c"]["dhat"] == rows["a"]["dhat"]
    assert (rows["b"]["p"], rows["b"]["q"]) == (2, 0)


def test_reference_noise_variant_is_repeatable(spark):
    prepared = arma.prepare(S.series_arrays(_daily_df(spark, DAILY)))
    a = arma.candidate_rows(prepared, noise_seed=3).filter(F.col("position").isNotNull()).orderBy("position").collect()
    b = arma.candidate_rows(prepared, noise_seed=3).filter(F.col("position").isNotNull()).orderBy("position").collect()
    assert [r["aic"] for r in a] == [r["aic"] for r in b]
    exact = {(r["p"], r["q"]): r for r in _candidates(spark, DAILY).collect()}
    for r in a:
        if r["q"] == 0:
            assert r["aic"] == pytest.approx(exact[(r["p"], 0)]["aic"])
    chosen = arma.choose(arma.candidate_rows(prepared, noise_seed=3), keep=("base",)).collect()[0]
    assert chosen["p"] is not None and math.isfinite(chosen["dhat"])


def test_error_summary_agrees_with_backtest(spark, sf001):
    from sluice.plans import forecast_jobs

    rows = forecast_jobs.gas_forecast_job(spark, sf001).collect()
    s = forecast_jobs.forecast_error_summary(spark, sf001).collect()[0]
    errs = [abs(r["error_pct"]) for r in rows if r["error_pct"] is not None]
    assert s["n_sensors"] == len(rows)
    assert s["n_forecast"] == sum(r["forecast"] is not None for r in rows)
    assert s["mean_abs_error_pct"] == pytest.approx(sum(errs) / len(errs))
    assert s["share_within"] == pytest.approx(sum(e <= 5.0 for e in errs) / len(errs))
    # Backtest rows follow the definitions: forecast sensors have n >= 6, so an order.
    assert all((r["p"] is None) == (r["forecast"] is None) for r in rows)


def test_integer_mode_truncates_toward_zero(spark):
    chosen = arma.choose(arma.candidate_rows(arma.prepare(S.series_arrays(_daily_df(spark, DAILY)))), keep=("base",))
    r = chosen.select(arma.integer_forecast(F.col("dhat"), F.col("base")).alias("f")).collect()[0]
    assert r["f"] == 17
    df = spark.createDataFrame([(-2.7, 10.9), (2.7, -10.9), (0.5, 3.0)], "dhat double, base double")
    got = [x[0] for x in df.select(arma.integer_forecast(F.col("dhat"), F.col("base"))).collect()]
    assert got == [8, -8, 3]


def test_ma_sweeps_follow_the_iteration(spark):
    rng = np.random.default_rng(9)
    z = [float(v) for v in rng.normal(size=30)]
    df = spark.createDataFrame([(z,)], "z array<double>")
    for sweeps in (1, 10):
        got = df.select(arma.fit_ma_sweeps(F.col("z"), sweeps).alias("f")).collect()[0]["f"]
        zz = np.array(z)
        g = [float(zz[: len(zz) - k] @ zz[k:]) / (len(zz) - k) for k in range(3)]
        t1 = t2 = 0.0
        for _ in range(sweeps):
            s2 = g[0] / (1 + t1 * t1 + t2 * t2)
            t1, t2 = -(g[1] / s2 - t1 * t2), -g[2] / s2
        assert (got["sigma2"], got["theta1"], got["theta2"]) == pytest.approx((s2, t1, t2), rel=1e-9)
        if sweeps == 1:
            assert got["theta1"] == pytest.approx(-g[1] / g[0])


def test_zero_actual_gives_null_error(spark):
    from sluice.plans.forecast_jobs import _error_pct

    values = DAILY[:-1] + [0]
    chosen = arma.choose(arma.candidate_rows(arma.prepare(S.series_arrays(_daily_df(spark, values)))), keep=("base", "actual"))
    r = chosen.select((F.col("base") + F.col("dhat")).alias("f"), F.col("actual")).collect()[0]
    assert r["actual"] == 0 and r["f"] is not None
    out = chosen.select(_error_pct(F.col("base") + F.col("dhat"), F.col("actual")).alias("e")).collect()[0]
    assert out["e"] is None


def test_gaps_shift_the_season_by_position(spark):
    days = [dt.date(2025, 3, 1) + dt.timedelta(days=i) for i in range(12) if i != 3]
    df = spark.createDataFrame([("g", d, float(i)) for i, d in enumerate(days)], "sensor_id string, day date, y double")
    rows = S.seasonal_diff(df).orderBy("t").collect()
    # Lags are by position in the series, so the missing day does not change the differences.
    assert [r["d"] for r in rows] == [7.0] * 4


def test_orders_fitted_together_equal_single_fits(spark):
    """Series of many lengths, constant ones included; none of their residuals are filtered within a lag sum."""
    rng = np.random.default_rng(5)
    values = {f"s{n}": rng.random(n).round(n % 4 + 1).tolist() for n in (0, 1, 7, 13, 14, 15, 21, 60)} | {"flat": [2.0] * 30}
    rows = [(k, list(range(len(ys))), ys) for k, ys in values.items()]
    prepared = arma.prepare(spark.createDataFrame(rows, "sensor_id string, days array<int>, ys array<double>"))
    together = arma.candidate_rows(prepared).where("position is not null")
    parts = ["sensor_id", "p", "q", "phi1", "phi2", "theta1", "theta2", "sigma2", "aic", "dhat"]
    found = sorted(map(tuple, together.select(parts).collect()))
    single = [arma.fit_order(prepared, p, q) for p, q in arma.CANDIDATE_ORDERS]
    assert found == sorted(tuple(r) for df in single for r in df.select(parts).collect()) and len(found) == 8 * 5
    assert all(df._jdf.queryExecution().optimizedPlan().toString().count("filter(_rfull") == 1 for df in single)
