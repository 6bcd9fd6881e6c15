"""Seasonal ARMA models of any order, fitted and forecast series by series.

The definitions are those of ``arma``, which spells out orders up to 2 as column
expressions.  Higher ones need a linear system for each candidate; the table
stays one row per series, and the steps below are small array computations on it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sluice.operators.series import PERIOD


def fit_ar(z: np.ndarray, p: int, shift: int = 0) -> np.ndarray | None:
    """Coefficients of the Yule-Walker system shifted by ``shift`` lags; None if it is singular.

    The system is Toeplitz, and symmetric only without a shift.
    """
    size = len(z)
    if p + shift >= size:
        return None
    square = z @ z
    rho = np.array([z[: size - k] @ z[k:] for k in range(p + shift + 1)]) / square if square else np.full(p + shift + 1, np.nan)
    lags = np.arange(1, p + 1)
    system = rho[np.abs(shift + lags[:, None] - lags)]
    try:
        phi = np.linalg.solve(system, rho[shift + lags])
    except np.linalg.LinAlgError:
        return None
    return phi if np.isfinite(phi).all() and np.isfinite(rho).all() else None


def fit_ma(r: np.ndarray, q: int, sweeps: int = 1) -> tuple[float, np.ndarray]:
    """Variance and coefficients of a moving average by moments.

    Each sweep solves ``g(k) = s2 (-theta_k + sum_i theta_i theta_{i+k})`` for the variance and each
    coefficient, with the coefficients of the sweep before in the sum.
    """
    g = np.array([r[: len(r) - k] @ r[k:] / (len(r) - k) if len(r) > k else np.nan for k in range(q + 1)])
    theta, variance = np.zeros(q), np.nan
    with np.errstate(all="ignore"):
        for _ in range(sweeps):
            variance = g[0] / (1 + theta @ theta)
            cross = np.array([theta[: q - k] @ theta[k:] for k in range(1, q + 1)])
            theta = cross - g[1:] / variance
    return variance, theta


def errors(z: np.ndarray, phi: np.ndarray, theta: np.ndarray) -> np.ndarray:
    """One-step errors; zero before the autoregressive part can start."""
    p, e = len(phi), np.zeros(len(z))
    with np.errstate(all="ignore"):
        for t in range(p, len(z)):
            past = e[max(t - len(theta), 0) : t][::-1]
            e[t] = z[t] - phi @ z[t - p : t][::-1] + theta[: len(past)] @ past
    return e


def fit(z: np.ndarray, p: int, q: int, first: int) -> tuple[float, np.ndarray, np.ndarray, np.ndarray] | None:
    """``(aic, phi, theta, errors)`` of one order, scored from position ``first`` on; None if it has no fit."""
    phi = fit_ar(z, p, q)
    if phi is None:
        return None
    residuals = np.array([z[t] - phi @ z[t - p : t][::-1] for t in range(p, len(z))])
    theta = fit_ma(residuals, q)[1]
    if not np.isfinite(theta).all():
        return None
    e, m = errors(z, phi, theta), len(z) - first
    with np.errstate(all="ignore"):
        aic = m * np.log(e[first:] @ e[first:] / m) + 2 * (p + q + 2)
    return (aic, phi, theta, e) if np.isfinite(aic) else None


def ahead(z: np.ndarray, phi: np.ndarray, theta: np.ndarray, e: np.ndarray, steps: int) -> np.ndarray:
    """The next ``steps`` values, with errors to come taken as zero."""
    z, e = list(z), list(e)
    for _ in range(steps):
        z.append(sum(f * x for f, x in zip(phi, reversed(z))) - sum(f * x for f, x in zip(theta, reversed(e))))
        e.append(0.0)
    return np.array(z[-steps:])


def forecast_period(
    series: DataFrame, orders: Sequence[tuple[int, int]], key: str = "sensor_id", period: int = PERIOD
) -> DataFrame:
    """``(key, day, p, q, forecast)``: the next ``period`` values of every series.

    ``series`` holds the arrays ``days`` and ``ys`` per key, in time order.  The order with the lowest AIC
    wins, ties go to the earlier one; without any fit the mean seasonal difference is carried on
    and ``p = q = 0``.  All orders are scored on the same points.  Series with fewer differences
    than these need, 6 beyond the highest order, get NULL.
    """
    first = max(max(order) for order in orders)

    def forecast(ys: np.ndarray) -> tuple[int | None, int | None, np.ndarray]:
        d = ys[period:] - ys[:-period]
        if len(d) < first + 6:
            return None, None, np.full(period, np.nan)
        z = d - d.mean()
        fits = [(order, found) for order in orders if (found := fit(z, *order, first))]
        (p, q), best = min(fits, key=lambda f: f[1][0]) if fits else ((0, 0), None)
        more = ahead(z, *best[1:], period) if best else np.zeros(period)
        return p, q, ys[-period:] + d.mean() + more

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, ys in enumerate(batch.column("ys")):
                p, q, values = forecast(np.array(ys.as_py(), float))
                kept = [pa.array([batch.column(c)[i].as_py()] * period, batch.column(c).type) for c in (key, "last_day")]
                found = [pa.array(range(1, period + 1), pa.int32()), pa.array([p] * period, pa.int32()), pa.array([q] * period, pa.int32())]
                yield pa.RecordBatch.from_arrays([*kept, *found, pa.array(values, mask=~np.isfinite(values))], [key, "last_day", "h", "p", "q", "forecast"])

    ends = series.select(key, F.element_at("days", -1).alias("last_day"), "ys")
    types = {f.name: f.dataType.simpleString() for f in ends.schema}
    found = ends.mapInArrow(run, f"{key} {types[key]}, last_day {types['last_day']}, h int, p int, q int, forecast double")
    return found.select(key, F.date_add("last_day", F.col("h")).alias("day"), "p", "q", "forecast")
