"""Per-key time series: daily maxima, series arrays and their statistics.

A series is one row per key holding its values in time order as an array.
Arrays are built after the daily aggregation, so a series holds at most one
value per calendar day of the data's span; that bound, not the number of raw
readings, limits the array size, and a hot sensor costs no more than others.
Lags are by position in the series, as in the models built on them: a missing
day shifts the season.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

PERIOD = 7


def finite(col: Column) -> Column:
    """True for a value that is neither NULL, NaN nor infinite."""
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))


def daily_max(
    readings: DataFrame, key: str = "sensor_id", ts: str = "read_at", value: str = "value", scale: float | None = None
) -> DataFrame:
    """``(key, day, y)``: the largest reading per key and calendar day.

    NULL and NaN readings are ignored; repeated and late rows count like any
    other, so the result does not depend on arrival order.  ``scale``
    multiplies readings first (e.g. 100 for hundredths).
    """
    v = F.col(value) if scale is None else F.col(value) * F.lit(scale)
    return (
        readings.filter(F.col(value).isNotNull() & ~F.isnan(value))
        .groupBy(key, F.to_date(ts).alias("day"))
        .agg(F.max(v).alias("y"))
    )


def number_days(daily: DataFrame, key: str = "sensor_id") -> DataFrame:
    """Add ``t`` = 0, 1, 2, ... over each key's days in date order."""
    w = Window.partitionBy(key).orderBy("day")
    return daily.withColumn("t", (F.row_number().over(w) - 1).cast("int"))


def series_arrays(daily: DataFrame, key: str = "sensor_id") -> DataFrame:
    """``(key, days, ys)``: each key's days and values as date-ordered arrays."""
    pts = F.array_sort(F.collect_list(F.struct("day", "y")))
    return daily.groupBy(key).agg(pts.alias("_pts")).select(
        key,
        F.transform("_pts", lambda p: p["day"]).alias("days"),
        F.transform("_pts", lambda p: p["y"]).alias("ys"),
    )


def series_stats(daily: DataFrame, key: str = "sensor_id") -> DataFrame:
    """Count, sum, mean and population variance and deviation per key."""
    return daily.groupBy(key).agg(
        F.count("y").alias("n"),
        F.sum("y").alias("sum"),
        F.avg("y").alias("mean"),
        F.var_pop("y").alias("variance"),
        F.stddev_pop("y").alias("stddev"),
    )


def zscore(daily: DataFrame, key: str = "sensor_id") -> DataFrame:
    """``(key, day, z)``: values standardised by their key's population moments."""
    w = Window.partitionBy(key)
    return daily.select(
        key, "day", F.try_divide(F.col("y") - F.avg("y").over(w), F.stddev_pop("y").over(w)).alias("z")
    )


def holdout_last(daily: DataFrame, key: str = "sensor_id") -> DataFrame:
    """Mark each key's latest day as the test point (``is_test``)."""
    w = Window.partitionBy(key)
    return daily.select(key, "day", "y", (F.col("day") == F.max("day").over(w)).alias("is_test"))


def seasonal_diff(daily: DataFrame, key: str = "sensor_id", period: int = PERIOD) -> DataFrame:
    """``(key, t, d)`` with ``d = y[t] - y[t - period]`` by position."""
    w = Window.partitionBy(key).orderBy("day")
    return (
        daily.select(
            key,
            (F.row_number().over(w) - 1).cast("int").alias("t"),
            (F.col("y") - F.lag("y", period).over(w)).alias("d"),
        )
        .filter(F.col("d").isNotNull())
    )


# --- array expressions --------------------------------------------------------


def arr_sum(arr: Column) -> Column:
    """Sum of a double array (0.0 for an empty one)."""
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)


def lag_sum(arr: Column, k: Column | int) -> Column:
    """``sum_j arr[j] * arr[j + k]`` over the pairs inside the array."""
    k = F.lit(k) if isinstance(k, int) else k
    return arr_sum(F.transform(arr, lambda x, j: x * F.coalesce(F.get(arr, j + k), F.lit(0.0))))


def seasonal_diff_array(ys: Column, period: int = PERIOD) -> Column:
    """``d[i] = ys[i + period] - ys[i]``, ``period`` values shorter."""
    return F.filter(
        F.transform(ys, lambda v, i: F.get(ys, i + period) - v), lambda x: x.isNotNull()
    )


def centred(arr: Column, mean: Column) -> Column:
    """The array minus ``mean``, element by element."""
    return F.transform(arr, lambda x: x - mean)


def lag_indices(max_lag: int) -> Column:
    """The lags 0..max_lag as an array column."""
    return F.sequence(F.lit(0), F.lit(max_lag))


def autocorrelations(z: Column, max_lag: int) -> Column:
    """``rho[k] = sum z[j] z[j+k] / sum z^2`` for k = 0..max_lag; NULLs if sum z^2 = 0."""
    ssz = lag_sum(z, 0)
    return F.transform(lag_indices(max_lag), lambda k: F.try_divide(lag_sum(z, k), ssz))


def autocovariances(x: Column, max_lag: int) -> Column:
    """``gamma[k] = sum x[j] x[j+k] / (n - k)``, not centred, for k = 0..max_lag."""
    n = F.size(x)
    return F.transform(lag_indices(max_lag), lambda k: F.try_divide(lag_sum(x, k), (n - k).cast("double")))


def pacf_levinson(rho: Column, max_lag: int) -> Column:
    """Partial autocorrelations 1..max_lag from ``rho`` by Durbin-Levinson.

    The state carries the AR(k-1) coefficients; a zero or NULL denominator
    (a singular system) makes that lag and the later ones NULL.
    """
    init = F.struct(
        F.array().cast("array<double>").alias("phi"), F.array().cast("array<double>").alias("out")
    )

    def step(acc: Column, k: Column) -> Column:
        phi = acc["phi"]
        num = F.get(rho, k) - arr_sum(F.transform(phi, lambda f, j: f * F.get(rho, k - j - 1)))
        den = F.lit(1.0) - arr_sum(F.transform(phi, lambda f, j: f * F.get(rho, j + 1)))
        kk = F.try_divide(num, den)
        new_phi = F.concat(
            F.transform(phi, lambda f, j: f - kk * F.get(phi, k - j - 2)), F.array(kk)
        )
        return F.struct(new_phi.alias("phi"), F.concat(acc["out"], F.array(kk)).alias("out"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(max_lag)), init, step)["out"]


def explode_lags(df: DataFrame, keep: Sequence[str], arr: str, start: int, out: str, limit: Column) -> DataFrame:
    """One row per array element ``k >= start`` with ``k < limit``.

    The outer form of the generator is used on purpose: the inner form makes
    the optimizer infer a ``size(arr) > 0`` filter and push it below the
    projection that computes ``arr``, evaluating the array twice.
    """
    return (
        df.select(*keep, limit.alias("_limit"), F.posexplode_outer(arr).alias("lag", out))
        .filter((F.col("lag") >= start) & (F.col("lag") < F.col("_limit")))
        .select(*keep, F.col("lag").cast("int").alias("lag"), out)
    )


def seasonal_undiff(pred: DataFrame, series: DataFrame, key: str = "sensor_id", period: int = PERIOD) -> DataFrame:
    """Levels from predicted differences: ``base = y[N - period]``, ``level = base + d_hat``.

    ``pred`` holds ``(key, dhat)``; ``series`` holds ``(key, ys)`` arrays.
    Keys with fewer than ``period`` values get no row.
    """
    base = F.get(F.col("ys"), F.size("ys") - period)
    s = series.filter(F.size("ys") >= period).select(key, base.alias("base"))
    return s.join(pred, key).select(key, "base", (F.col("base") + F.col("dhat")).alias("level"))
