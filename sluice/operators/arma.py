"""Seasonal ARMA models fitted to every series of a table at once.

Input: one row per key with its value array ``ys`` in time order (see
``series.series_arrays``).  Everything below is a column expression over that
row - built-in higher-order array functions evaluated on the executors - so
fitting thousands of series is one narrow stage after the group-by.

Definitions (signs of Box and Jenkins):

* ``d[i] = y[i+7] - y[i]`` (n values), ``mu = mean(d)``, ``z = d - mu``,
  ``rho(k) = sum z[j] z[j+k] / sum z^2``.
* AR part: ``phi`` solves ``sum_j phi_j rho(|q+i-j|) = rho(q+i)``, i = 1..p.
* Residuals ``r[t] = z[t] - sum phi_j z[t-j]`` for t >= p; MA part by one
  moment sweep on them: ``theta_i = -g(i)/g(0)``,
  ``g(k) = sum r[j] r[j+k] / (count - k)``.
* Errors ``e[t] = r[t] + sum theta_j e[t-j]`` for t >= p, else 0; the AIC
  ``m ln(SSE/m) + 2(p+q+2)`` sums ``e[t]^2`` over t >= 2 with m = n - 2, so
  every candidate is scored on the same points.
* One-step prediction ``d_hat = mu + sum phi_i z[n-i] - sum theta_j e[n-j]``,
  returned to levels as ``y[N-7] + d_hat``.

Orders are at most 2, so the Yule-Walker systems are solved in closed form.
A singular system or a non-finite score makes a candidate ineligible; a
series with no eligible candidate predicts ``mu``.  One bad series never
fails the job.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, DoubleType

from sluice.operators.series import (
    PERIOD,
    arr_sum,
    autocorrelations,
    centred,
    finite,
    lag_sum,
    seasonal_diff_array,
)

# The candidate (p, q) orders in the order they are tried; on equal scores
# the earlier one wins.
CANDIDATE_ORDERS = [(0, 1), (1, 0), (1, 1), (0, 2), (2, 0), (2, 2), (1, 2), (2, 1)]
# Fewer differences than this give no model.
MIN_POINTS = 6
# Correlations are kept up to this lag: q + p <= 4 is what the fits read.
_MAX_RHO_LAG = 4
# What the fit of a candidate is made of, in the order of ``_fits``.
_FIT_PARTS = ["_phi1", "_phi2", "_theta1", "_theta2", "_g0", "_e1", "_e2", "_sse"]
# Residuals of all candidates that are worked on at once, about.
_RESIDUALS_AT_ONCE = 1_000_000


def prepare(series: DataFrame, key: str = "sensor_id", holdout: bool = True, period: int = PERIOD) -> DataFrame:
    """Training arrays and moments per key.

    With ``holdout`` the last value is withheld as ``actual`` and the model
    trains on the rest; otherwise it trains on everything.  Adds ``y`` (the
    training array), ``N``, ``base = y[N - period]``, ``d``, ``n``, ``mu``,
    ``z`` and ``rho``.
    """
    ys = F.col("ys")
    total = F.size(ys)
    if holdout:
        y = F.slice(ys, 1, F.greatest(total - 1, F.lit(0)))
        actual = F.get(ys, total - 1)
    else:
        y = ys
        actual = F.lit(None).cast("double")
    df = series.select(
        key,
        F.element_at("days", -1).alias("last_day"),
        y.alias("y"),
        actual.alias("actual"),
    )
    df = df.withColumns(
        {
            "N": F.size("y"),
            "base": F.get(F.col("y"), F.size("y") - period),
            "d": seasonal_diff_array(F.col("y"), period),
        }
    )
    df = df.withColumns(
        {"n": F.size("d"), "mu": F.try_divide(arr_sum(F.col("d")), F.size("d").cast("double"))}
    )
    df = df.withColumn("z", centred(F.col("d"), F.col("mu")))
    return df.withColumn("rho", autocorrelations(F.col("z"), _MAX_RHO_LAG))


def _ar_coefficients(rho: Column, p: Column, q: Column) -> tuple[Column, Column]:
    """Closed-form solution of the shifted Yule-Walker system for p <= 2."""
    a = F.get(rho, q)
    b = F.get(rho, F.abs(q - 1))
    c = F.get(rho, q + 1)
    e = F.get(rho, q + 2)
    det = a * a - b * c
    phi1 = (
        F.when(p == 0, F.lit(0.0))
        .when(p == 1, F.try_divide(c, a))
        .otherwise(F.try_divide(c * a - b * e, det))
    )
    phi2 = F.when(p == 2, F.try_divide(a * e - c * c, det)).otherwise(F.lit(0.0))
    return phi1, phi2


def _residuals_full(z: Column, p: Column, phi1: Column, phi2: Column) -> Column:
    """``r[t]`` at positions t >= p of ``z``; NULL before p."""
    return F.transform(
        z,
        lambda x, t: F.when(
            t >= p,
            x - phi1 * F.coalesce(F.get(z, t - 1), F.lit(0.0)) - phi2 * F.coalesce(F.get(z, t - 2), F.lit(0.0)),
        ),
    )


def _moment_g(r: Column, k: int) -> Column:
    return F.try_divide(lag_sum(r, k), (F.size(r) - k).cast("double"))


def _errors(z: Column, rfull: Column, p: Column, theta1: Column, theta2: Column) -> Column:
    """Run the MA error recursion once: struct(e1 = e[n-1], e2 = e[n-2], sse)."""
    init = F.struct(F.lit(0.0).alias("e1"), F.lit(0.0).alias("e2"), F.lit(0.0).alias("sse"))

    def step(acc: Column, t: Column) -> Column:
        e = F.when(t < p, F.lit(0.0)).otherwise(F.get(rfull, t) + theta1 * acc["e1"] + theta2 * acc["e2"])
        return F.struct(
            e.alias("e1"),
            acc["e1"].alias("e2"),
            (acc["sse"] + F.when(t >= 2, e * e).otherwise(F.lit(0.0))).alias("sse"),
        )

    positions = F.transform(z, lambda x, t: t)
    return F.aggregate(positions, init, step)


def gaussian_noise(seed: int, *keys: Column) -> Column:
    """Standard normal draw fixed by ``seed`` and ``keys`` (Box-Muller on two hashes)."""
    span = float(1 << 52)
    u1 = (F.pmod(F.xxhash64(F.lit(seed), F.lit(1), *keys), F.lit(1 << 52)).cast("double") + 1.0) / span
    u2 = F.pmod(F.xxhash64(F.lit(seed), F.lit(2), *keys), F.lit(1 << 52)).cast("double") / span
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * 3.141592653589793) * u2)


def _noise_errors(z: Column, rfull: Column, p: Column, theta1: Column, theta2: Column, eps) -> Column:
    """Errors when MA terms multiply noise: ``e[t] = r[t] + sum theta_j eps[t-j]``.

    Returns struct(e1 = eps[n-1], e2 = eps[n-2], sse) so the forecast applies
    the same noise terms.
    """
    init = F.struct(F.lit(0.0).alias("e1"), F.lit(0.0).alias("e2"), F.lit(0.0).alias("sse"))

    def step(acc: Column, t: Column) -> Column:
        e = F.when(t < p, F.lit(0.0)).otherwise(
            F.get(rfull, t) + theta1 * F.coalesce(eps(t - 1), F.lit(0.0)) + theta2 * F.coalesce(eps(t - 2), F.lit(0.0))
        )
        return F.struct(
            eps(t).alias("e1"),
            acc["e1"].alias("e2"),
            (acc["sse"] + F.when(t >= 2, e * e).otherwise(F.lit(0.0))).alias("sse"),
        )

    positions = F.transform(z, lambda x, t: t)
    return F.aggregate(positions, init, step)


def _candidate_literals() -> Column:
    return F.array(
        *[
            F.struct(F.lit(i).alias("position"), F.lit(p).alias("p"), F.lit(q).alias("q"))
            for i, (p, q) in enumerate(CANDIDATE_ORDERS)
        ]
    )


def fit(df: DataFrame, noise_seed: int | None = None, key: str = "sensor_id") -> DataFrame:
    """Fit order ``(p, q)`` (columns of ``df``) to the row's training arrays.

    Adds ``phi1, phi2, theta1, theta2, sigma2, aic, dhat``; all NULL for a
    singular candidate, ``aic`` also NULL when not finite.  Each step is its
    own column so no array expression is evaluated more than once.

    With ``noise_seed`` the moving-average terms multiply Gaussian noise of
    variance ``g(0)`` instead of past errors, as the method was first
    written; the draws are fixed by the seed, the key and the position.
    """
    p, q = F.col("p"), F.col("q")
    phi1, phi2 = _ar_coefficients(F.col("rho"), p, q)
    df = df.withColumns({"_phi1": phi1, "_phi2": phi2})
    df = df.withColumn("_rfull", _residuals_full(F.col("z"), p, F.col("_phi1"), F.col("_phi2")))
    # A lag sum reads the residuals at every position: they must be a column by then,
    # or they would be filtered anew for each.
    df = df.withColumn("_r", F.filter("_rfull", lambda x: x.isNotNull()))
    df = df.withColumns({f"_g{k}": _moment_g(F.col("_r"), k) for k in range(3)})
    df = df.withColumns(
        {
            "_theta1": F.when(q >= 1, -F.try_divide(F.col("_g1"), F.col("_g0"))).otherwise(F.lit(0.0)),
            "_theta2": F.when(q >= 2, -F.try_divide(F.col("_g2"), F.col("_g0"))).otherwise(F.lit(0.0)),
        }
    )
    if noise_seed is None:
        err = _errors(F.col("z"), F.col("_rfull"), p, F.col("_theta1"), F.col("_theta2"))
    else:
        scale = F.sqrt(F.col("_g0"))

        def eps(t: Column) -> Column:
            return F.when(t >= 0, scale * gaussian_noise(noise_seed, F.col(key), F.col("position"), t))

        err = _noise_errors(F.col("z"), F.col("_rfull"), p, F.col("_theta1"), F.col("_theta2"), eps)
    df = df.withColumn("_err", err)
    return _scored(df.withColumns({f"_{part}": F.col(f"_err.{part}") for part in ("e1", "e2", "sse")}))


def _scored(df: DataFrame) -> DataFrame:
    """The columns of ``_FIT_PARTS`` as a fit: see :func:`fit`."""
    p, q, n = F.col("p"), F.col("q"), F.col("n")
    m = (n - 2).cast("double")
    aic = m * F.log(F.try_divide(F.col("_sse"), m)) + F.lit(2.0) * (p + q + 2)
    dhat = (
        F.col("mu")
        + F.col("_phi1") * F.get(F.col("z"), n - 1)
        + F.col("_phi2") * F.get(F.col("z"), n - 2)
        - F.col("_theta1") * F.col("_e1")
        - F.col("_theta2") * F.col("_e2")
    )
    regular = (
        finite(F.col("_phi1"))
        & finite(F.col("_phi2"))
        & finite(F.col("_theta1"))
        & finite(F.col("_theta2"))
        & finite(F.col("_sse"))
    )
    df = df.withColumns({"_aic": aic, "_dhat": dhat, "_regular": regular})
    out = {
        "phi1": F.col("_phi1"),
        "phi2": F.col("_phi2"),
        "theta1": F.col("_theta1"),
        "theta2": F.col("_theta2"),
        "sigma2": F.col("_g0"),
    }
    cols = [F.when(F.col("_regular"), c).alias(k) for k, c in out.items()]
    cols.append(F.when(F.col("_regular") & finite(F.col("_aic")), F.col("_aic")).alias("aic"))
    cols.append(F.when(F.col("_regular") & finite(F.col("_dhat")), F.col("_dhat")).alias("dhat"))
    helper = [c for c in df.columns if c.startswith("_")]
    return df.select(*[c for c in df.columns if c not in helper], *cols)


def _fit_together(series: list[np.ndarray]) -> np.ndarray:
    """``_FIT_PARTS`` of every candidate for every centred series: ``(series, candidates, parts)``.

    Series end in the same row, with zeros before shorter ones, so each step in
    time is one operation on all of them.
    """
    p, q = np.array(CANDIDATE_ORDERS).T[:, :, None]
    size = np.array([len(z) for z in series])
    steps = max(size.max(), MIN_POINTS)
    z = np.zeros((steps + 2, 1, len(series)))  # two rows of zeros stand before the longest
    for i, own in enumerate(series):
        z[len(z) - len(own) :, 0, i] = own
    at = np.arange(-2, steps)[:, None, None] - (steps - size)  # position in its own series

    def lag_sums(x: np.ndarray, lags: int) -> np.ndarray:
        return np.array([(x[: len(x) - k] * x[k:]).sum(axis=0) for k in range(lags)])

    with np.errstate(all="ignore"):
        rho = lag_sums(z, _MAX_RHO_LAG + 1)[:, 0]
        rho = rho / rho[0]
        a, b, c, e = (rho[lag[:, 0]] for lag in (q, abs(q - 1), q + 1, q + 2))
        det = a * a - b * c
        phi1 = np.where(p == 0, 0.0, np.where(p == 1, c / a, (c * a - b * e) / det))
        phi2 = np.where(p == 2, (a * e - c * c) / det, 0.0)
        r = np.where(at[2:] >= p, z[2:] - phi1 * z[1:-1] - phi2 * z[:-2], 0.0)
        g = lag_sums(r, 3) / (size - p - np.arange(3)[:, None, None])
        theta1 = np.where(q >= 1, -(g[1] / g[0]), 0.0)
        theta2 = np.where(q >= 2, -(g[2] / g[0]), 0.0)
        e1, e2, sse = np.zeros((3, *phi1.shape))
        for now, scored in zip(r, at[2:] >= 2):
            e1, e2 = now + theta1 * e1 + theta2 * e2, e1
            sse += np.where(scored, e1 * e1, 0.0)
    return np.array([phi1, phi2, theta1, theta2, g[0], e1, e2, sse]).transpose(2, 1, 0)


@F.pandas_udf(ArrayType(DoubleType()))
def _fits(z: pd.Series) -> pd.Series:
    """The fits of all candidates to each centred series, part by part."""
    found, longest = [], max(z.map(len).max(), MIN_POINTS)
    rows = max(_RESIDUALS_AT_ONCE // (longest * len(CANDIDATE_ORDERS)), 1)
    for start in range(0, len(z), rows):
        found.extend(_fit_together(list(z[start : start + rows])).reshape(-1, len(CANDIDATE_ORDERS) * len(_FIT_PARTS)))
    return pd.Series(found)


def fit_order(prepared: DataFrame, p: int, q: int) -> DataFrame:
    """One fitted order per row of ``prepared`` (rows with enough points)."""
    df = prepared.filter(F.col("n") >= MIN_POINTS).withColumn("p", F.lit(p)).withColumn("q", F.lit(q))
    return fit(df)


def candidate_rows(prepared: DataFrame, noise_seed: int | None = None, key: str = "sensor_id", together: bool = True) -> DataFrame:
    """One row per key and candidate order, with its fit; keys with too few
    points keep one row whose ``position``, ``p`` and ``q`` are NULL.

    The fits are those of :func:`fit`.  Without noise they are made for many
    series and all candidates at once, unless ``together`` is false: then the plan
    has built-in expressions only."""
    lits = F.when(F.col("n") >= MIN_POINTS, _candidate_literals())
    if noise_seed is not None or not together:
        return fit(prepared.select("*", F.inline_outer(lits)), noise_seed, key)
    df = prepared.withColumn("_fits", _fits("z")).select("*", F.inline_outer(lits))
    first = F.col("position") * len(_FIT_PARTS)
    return _scored(df.withColumns({part: F.get("_fits", first + i) for i, part in enumerate(_FIT_PARTS)}))


def choose(cands: DataFrame, key: str = "sensor_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """Per key: the lowest finite AIC, earlier position on ties.

    Without an eligible candidate the order is (0, 0) and ``dhat = mu``; keys
    with too few points get NULL ``p``, ``q`` and ``dhat``.  The candidates of
    a key are rows of one partition after the series group-by, so this
    aggregation needs no further exchange.
    """
    order = F.struct(F.col("aic").isNull(), F.col("aic"), F.col("position"))
    best = F.min_by(F.struct("p", "q", "aic", "dhat"), order)
    g = cands.groupBy(key, *keep, "mu", "n").agg(best.alias("_best"))
    enough = F.col("n") >= MIN_POINTS
    has = F.col("_best.aic").isNotNull()
    return g.select(
        key,
        *keep,
        F.when(enough, F.when(has, F.col("_best.p")).otherwise(F.lit(0))).alias("p"),
        F.when(enough, F.when(has, F.col("_best.q")).otherwise(F.lit(0))).alias("q"),
        F.when(enough & has, F.col("_best.aic")).alias("aic"),
        F.when(enough, F.when(has, F.col("_best.dhat")).otherwise(F.col("mu"))).alias("dhat"),
    )


def integer_forecast(dhat: Column, base: Column) -> Column:
    """``trunc(trunc(d_hat) + base)`` toward zero, as integer arithmetic gives."""
    return (dhat.cast("long") + base).cast("long")


def fit_ma_sweeps(z: Column, q_sweeps: int) -> Column:
    """MA(2) moment iteration on ``z``: struct(sigma2, theta1, theta2).

    Each sweep uses the previous sweep's thetas; the first sweep gives
    ``sigma2 = g(0)``, ``theta_i = -g(i)/g(0)``.
    """
    n = F.size(z)
    g0, g1, g2 = (F.try_divide(lag_sum(z, k), (n - k).cast("double")) for k in range(3))
    init = F.struct(
        F.lit(None).cast("double").alias("sigma2"), F.lit(0.0).alias("theta1"), F.lit(0.0).alias("theta2")
    )

    def sweep(acc: Column, _i: Column) -> Column:
        t1, t2 = acc["theta1"], acc["theta2"]
        s2 = F.try_divide(g0, F.lit(1.0) + t1 * t1 + t2 * t2)
        return F.struct(
            s2.alias("sigma2"),
            (-(F.try_divide(g1, s2) - t1 * t2)).alias("theta1"),
            (-F.try_divide(g2, s2)).alias("theta2"),
        )

    return F.aggregate(F.sequence(F.lit(1), F.lit(q_sweeps)), init, sweep)


__all__ = [
    "CANDIDATE_ORDERS",
    "MIN_POINTS",
    "candidate_rows",
    "choose",
    "fit",
    "fit_ma_sweeps",
    "fit_order",
    "integer_forecast",
    "prepare",
]
