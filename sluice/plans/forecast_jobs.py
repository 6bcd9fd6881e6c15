"""Seasonal ARMA backtests, forecasts and model fits for every gas sensor.

All jobs share one plan: readings -> daily max per (sensor, day) with a
partial max before the shuffle -> one series array per sensor -> column
expressions over that row.  Nothing is collected and no side file is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sluice.operators import arma
from sluice.operators import series as S
from sluice.operators.arma_orders import forecast_period
from sluice.plans.gas_jobs import DANGER_THRESHOLD, sensor_series
from sluice.session import fresh_path
from sluice.sources.records import parse_day_values, read_text_folder

# Reference SQL: the training differences of every sensor (all days but the
# last), centred, with n >= 6; then lag sums of z up to lag 2.
_TRAIN_Z_TEMPLATE = """
daily as (
  select sensor_id, read_at::date as day, max(value{scale}) as y from gas_readings
  where value is not null and not isnan(value) group by all
), s as (
  select sensor_id, day, y, row_number() over w - 1 as t, count(*) over (partition by sensor_id) as total
  from daily window w as (partition by sensor_id order by day)
), dd as (
  select sensor_id, t - 7 as j, y - lag(y, 7) over (partition by sensor_id order by t) as d
  from s where t < total - {held}
), x as (
  select sensor_id, j, d, count(*) over (partition by sensor_id) as n,
         avg(d) over (partition by sensor_id) as mu, d - avg(d) over (partition by sensor_id) as z
  from dd where d is not null
), lags as (
  select a.sensor_id, a.n, a.mu,
    sum(a.z * a.z) as s0,
    sum(a.z * b1.z) as s1,
    sum(a.z * b2.z) as s2
  from x a left join x b1 on b1.sensor_id = a.sensor_id and b1.j = a.j + 1
           left join x b2 on b2.sensor_id = a.sensor_id and b2.j = a.j + 2
  where a.n >= 6
  group by a.sensor_id, a.n, a.mu
)"""


def _train_z_sql(holdout: bool = True, scale: str = "") -> str:
    return _TRAIN_Z_TEMPLATE.replace("{scale}", scale).replace("{held}", "1" if holdout else "0")


_TRAIN_Z_SQL = _train_z_sql()

FIT_MA_SQL = f"""with {_TRAIN_Z_SQL}
select sensor_id, s0 / n as sigma2,
  case when s0 = 0 then null else -(s1 / (n - 1)) / (s0 / n) end as theta1,
  case when s0 = 0 then null else -(s2 / (n - 2)) / (s0 / n) end as theta2
from lags
"""

FIT_AR_SQL = f"""with {_TRAIN_Z_SQL}, r as (
  select *, case when s0 = 0 then null else s1 / s0 end as r1, case when s0 = 0 then null else s2 / s0 end as r2
  from lags
), f as (
  select *, case when 1 - r1 * r1 = 0 then null else (r1 - r1 * r2) / (1 - r1 * r1) end as phi1,
            case when 1 - r1 * r1 = 0 then null else (r2 - r1 * r1) / (1 - r1 * r1) end as phi2
  from r
)
select sensor_id, mu as mean, phi1, phi2,
  s0 / n - (phi1 * phi1 * (s0 / n) + 2 * phi1 * phi2 * (s1 / (n - 1)) + phi2 * phi2 * (s0 / n)) as sigma2
from f
"""

FIT_ARMA_SQL = f"""with {_TRAIN_Z_SQL}, ph as (
  select sensor_id, case when s0 = 0 or s1 = 0 then null else (s2 / s0) / (s1 / s0) end as phi1 from lags
), r as (
  select x.sensor_id, x.j, x.z - ph.phi1 * p.z as r
  from x join ph on ph.sensor_id = x.sensor_id join x p on p.sensor_id = x.sensor_id and p.j = x.j - 1
), g as (
  select a.sensor_id, count(*) as c, sum(a.r * a.r) as q0, sum(a.r * b.r) as q1
  from r a left join r b on b.sensor_id = a.sensor_id and b.j = a.j + 1 group by a.sensor_id
)
select ph.sensor_id,
  case when ph.phi1 is null or g.q0 = 0 then null else ph.phi1 end as phi1,
  case when ph.phi1 is null or g.q0 = 0 then null else -(g.q1 / (g.c - 1)) / (g.q0 / g.c) end as theta1,
  case when ph.phi1 is null or g.q0 = 0 then null else g.q0 / g.c end as sigma2
from ph left join g on g.sensor_id = ph.sensor_id
"""

AR_RESIDUALS_SQL = f"""with {_TRAIN_Z_SQL}, f as (
  select sensor_id,
    (s1 / s0 - (s1 / s0) * (s2 / s0)) / (1 - (s1 / s0) * (s1 / s0)) as phi1,
    (s2 / s0 - (s1 / s0) * (s1 / s0)) / (1 - (s1 / s0) * (s1 / s0)) as phi2
  from lags where s0 <> 0 and 1 - (s1 / s0) * (s1 / s0) <> 0
)
select x.sensor_id, x.j::int as t, x.z - f.phi1 * p1.z - f.phi2 * p2.z as residual
from x join f on f.sensor_id = x.sensor_id
join x p1 on p1.sensor_id = x.sensor_id and p1.j = x.j - 1
join x p2 on p2.sensor_id = x.sensor_id and p2.j = x.j - 2
"""


def _prepared(spark: SparkSession, tables_dir: str, holdout: bool = True, scale: float | None = None) -> DataFrame:
    return arma.prepare(sensor_series(spark, tables_dir, scale), holdout=holdout)


def _chosen(spark: SparkSession, tables_dir: str, holdout: bool = True, scale: float | None = None) -> DataFrame:
    cands = arma.candidate_rows(_prepared(spark, tables_dir, holdout, scale), together=False)
    return arma.choose(cands, keep=("last_day", "base", "actual"))


def _error_pct(forecast, actual):
    return F.try_divide(forecast - actual, actual) * F.lit(100.0)


def gas_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backtest each sensor: fit on all days but the last, forecast the last.

    ``(sensor_id, p, q, forecast, actual, error_pct)``; the error is signed
    and NULL when the actual value is 0.  Sensors with fewer than six
    differences get NULL order and forecast.
    """
    df = _chosen(spark, tables_dir)
    forecast = F.col("base") + F.col("dhat")
    return df.select(
        "sensor_id",
        "p",
        "q",
        forecast.alias("forecast"),
        "actual",
        _error_pct(forecast, F.col("actual")).alias("error_pct"),
    )


def gas_forecast_rolling_backtest_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The backtest of :func:`gas_forecast_job` on every day that has enough days before it.

    ``(sensor_id, day, forecast, naive, actual)``; ``naive`` repeats the value
    one period back.  ``out_dir`` (replaced) gets these rows in ``days`` and each
    sensor's mean absolute errors in ``sensors``.
    """
    out_dir = out_dir or fresh_path(spark, "rolling_backtest")
    series = sensor_series(spark, tables_dir)
    first = arma.MIN_POINTS + S.PERIOD + 1  # days of the shortest split, the withheld one included
    lengths = F.when(F.size("ys") >= first, F.sequence(F.lit(first), F.size("ys")))
    # Each split is a series of its own.  They are small but take long to fit, so
    # the number of partitions is given: else few tasks would get them all.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    splits = series.select("sensor_id", "days", "ys", F.explode(lengths).alias("n_days")).select(
        F.struct("sensor_id", F.get("days", F.col("n_days") - 1).alias("day")).alias("split"),
        F.slice("days", 1, F.col("n_days")).alias("days"), F.slice("ys", 1, F.col("n_days")).alias("ys"),
    ).repartition(tasks, "split")
    chosen = arma.choose(arma.candidate_rows(arma.prepare(splits, "split"), key="split"), "split", ("base", "actual"))
    chosen.select(
        "split.sensor_id", "split.day", (F.col("base") + F.col("dhat")).alias("forecast"), F.col("base").alias("naive"), "actual"
    ).write.mode("overwrite").parquet(f"{out_dir}/days")
    back = spark.read.parquet(f"{out_dir}/days")
    error = lambda c: F.avg(F.abs(F.col(c) - F.col("actual"))).alias(f"{c}_error")
    back.groupBy("sensor_id").agg(error("forecast"), error("naive")).write.mode("overwrite").parquet(f"{out_dir}/sensors")
    return back


def gas_forecast_from_text_job(
    spark: SparkSession, source: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """The backtest on text files of ``day,value`` lines, one series per file of ``source``.

    ``day`` is a day number, ``value`` a concentration in hundredths of a percent.
    Malformed lines go to ``out_dir`` (replaced) with their file and text;
    ``strict`` fails on the first one.  ``(file_name, p, q, forecast, actual,
    error_pct)``.
    """
    out_dir = out_dir or fresh_path(spark, "forecast_malformed")
    readings = parse_day_values(read_text_folder(spark, source), strict=strict)
    readings.where("day is null").select("file_name", "value").write.mode("overwrite").parquet(out_dir)
    good = readings.where("day is not null").groupBy("file_name", "day").agg(F.max("y").alias("y"))
    prepared = arma.prepare(S.series_arrays(good, "file_name"), "file_name")
    df = arma.choose(arma.candidate_rows(prepared, key="file_name"), "file_name", ("base", "actual"))
    forecast = F.col("base") + F.col("dhat")
    return df.select(
        "file_name", "p", "q", forecast.alias("forecast"), "actual", _error_pct(forecast, F.col("actual")).alias("error_pct")
    )


def gas_forecast_integer_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The backtest on readings in hundredths, truncating as integer arithmetic would.

    ``forecast = trunc(trunc(d_hat) + y[N-7])`` toward zero, as a whole
    number of hundredths of a percent.
    """
    df = _chosen(spark, tables_dir, scale=100.0)
    forecast = arma.integer_forecast(F.col("dhat"), F.col("base"))
    return df.select(
        "sensor_id",
        "p",
        "q",
        forecast.alias("forecast"),
        "actual",
        _error_pct(forecast.cast("double"), F.col("actual")).alias("error_pct"),
    )


def gas_forecast_reference_noise(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """The backtest as the method was first written: MA terms use noise.

    Moving-average terms multiply Gaussian draws with the variance of the MA
    fit instead of the model's own errors, in scoring and in the forecast.
    Kept to compare against :func:`gas_forecast_job`; the draws are fixed by
    ``seed`` so a run can be repeated.
    """
    cands = arma.candidate_rows(_prepared(spark, tables_dir), noise_seed=seed)
    df = arma.choose(cands, keep=("last_day", "base", "actual"))
    forecast = F.col("base") + F.col("dhat")
    return df.select(
        "sensor_id", "p", "q", forecast.alias("forecast"), "actual",
        _error_pct(forecast, F.col("actual")).alias("error_pct"),
    )


def sensor_forecast_next(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast the day after each sensor's last day from its whole history."""
    df = _chosen(spark, tables_dir, holdout=False)
    return df.select("sensor_id", "last_day", "p", "q", (F.col("base") + F.col("dhat")).alias("forecast"))


def gas_forecast_week_ahead_job(spark: SparkSession, tables_dir: str, highest: int = 5) -> DataFrame:
    """``(sensor_id, day, p, q, forecast)``: every sensor's daily maximum for the coming seven days.

    All orders up to ``highest`` compete, from the lowest up.
    """
    orders = [(p, q) for p in range(highest + 1) for q in range(highest + 1) if p + q]
    return forecast_period(sensor_series(spark, tables_dir), orders)


def forecast_danger_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensors whose next-day forecast is above the danger threshold."""
    return sensor_forecast_next(spark, tables_dir).filter(F.col("forecast") > DANGER_THRESHOLD)


def _candidate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arma.candidate_rows(_prepared(spark, tables_dir)).filter(F.col("position").isNotNull())


def sensor_model_aic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AIC of the eight candidate orders per sensor, scored on the same points."""
    return _candidate_rows(spark, tables_dir).select("sensor_id", "position", "p", "q", "aic")


def sensor_candidate_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backtest forecast of every candidate order, not only the chosen one."""
    return _candidate_rows(spark, tables_dir).select(
        "sensor_id", "p", "q", "aic", (F.col("base") + F.col("dhat")).alias("forecast"), "actual"
    )


def sensor_select_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order with the lowest finite AIC per sensor; (0, 0) when none is finite."""
    df = _chosen(spark, tables_dir).filter(F.col("p").isNotNull())
    return df.select("sensor_id", "p", "q", "aic")


def _trained(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _prepared(spark, tables_dir).filter(F.col("n") >= arma.MIN_POINTS)


def sensor_fit_ar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yule-Walker AR(2) on each sensor's centred training differences.

    ``sigma2 = gamma(0) - sum_i sum_j phi_i phi_j gamma(|i-j|)`` with
    ``gamma(k) = sum z[j] z[j+k] / (n - k)``.
    """
    df = arma.fit_order(_prepared(spark, tables_dir), 2, 0)
    g0 = F.try_divide(S.lag_sum(F.col("z"), 0), F.col("n").cast("double"))
    g1 = F.try_divide(S.lag_sum(F.col("z"), 1), (F.col("n") - 1).cast("double"))
    df = df.withColumn("g0", g0).withColumn("g1", g1)
    phi1, phi2, g0, g1 = F.col("phi1"), F.col("phi2"), F.col("g0"), F.col("g1")
    sigma2 = g0 - (phi1 * phi1 * g0 + F.lit(2.0) * phi1 * phi2 * g1 + phi2 * phi2 * g0)
    return df.select("sensor_id", F.col("mu").alias("mean"), "phi1", "phi2", sigma2.alias("sigma2"))


def sensor_ar_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-step AR(2) residuals ``z[t] - phi1 z[t-1] - phi2 z[t-2]`` for t >= 2."""
    df = arma.fit_order(_prepared(spark, tables_dir), 2, 0)
    z, phi1, phi2 = F.col("z"), F.col("phi1"), F.col("phi2")
    res = F.when(phi1.isNotNull(), F.transform(z, lambda x, t: x - phi1 * F.get(z, t - 1) - phi2 * F.get(z, t - 2)))
    return (
        df.select("sensor_id", F.posexplode_outer(res).alias("t", "residual"))
        .filter(F.col("t") >= 2)
        .select("sensor_id", F.col("t").cast("int"), "residual")
    )


def sensor_fit_ma(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One moment sweep of MA(2) on each sensor's centred training differences."""
    return sensor_fit_ma_sweeps(spark, tables_dir, sweeps=1)


def sensor_fit_ma_sweeps(spark: SparkSession, tables_dir: str, sweeps: int = 10) -> DataFrame:
    """MA(2) moment estimates after ``sweeps`` sweeps; all NULL if any diverges."""
    df = _trained(spark, tables_dir).withColumn("fit", arma.fit_ma_sweeps(F.col("z"), sweeps))
    ok = S.finite(F.col("fit.sigma2")) & S.finite(F.col("fit.theta1")) & S.finite(F.col("fit.theta2"))
    if sweeps == 1:
        # One sweep: sigma2 = g(0) is kept even when the thetas are undefined.
        return df.select(
            "sensor_id",
            F.col("fit.sigma2").alias("sigma2"),
            F.when(ok, F.col("fit.theta1")).alias("theta1"),
            F.when(ok, F.col("fit.theta2")).alias("theta2"),
        )
    return df.select(
        "sensor_id",
        F.when(ok, F.col("fit.sigma2")).alias("sigma2"),
        F.when(ok, F.col("fit.theta1")).alias("theta1"),
        F.when(ok, F.col("fit.theta2")).alias("theta2"),
    )


def sensor_fit_arma(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ARMA(1,1): shifted Yule-Walker AR part, one moment sweep on the residuals."""
    df = arma.fit_order(_prepared(spark, tables_dir), 1, 1)
    return df.select("sensor_id", "phi1", "theta1", "sigma2")


def forecast_error_summary(spark: SparkSession, tables_dir: str, tolerance_pct: float = 5.0) -> DataFrame:
    """One row on the flagship backtest: how many sensors were forecast and how well.

    ``n_sensors``, ``n_forecast`` (sensors with a forecast), ``n_scored``
    (with a nonzero actual), ``mean_abs_error_pct`` and ``share_within``
    (share of scored sensors within ``tolerance_pct``).
    """
    b = gas_forecast_job(spark, tables_dir)
    err = F.abs(F.col("error_pct"))
    return b.agg(
        F.count(F.lit(1)).alias("n_sensors"),
        F.count("forecast").alias("n_forecast"),
        F.count("error_pct").alias("n_scored"),
        F.avg(err).alias("mean_abs_error_pct"),
        F.try_divide(F.count_if(err <= tolerance_pct).cast("double"), F.count("error_pct").cast("double")).alias("share_within"),
    )


# Reference SQL for the backtest: every candidate order per sensor, with the
# moving-average error recursion written as a recursive query.
_CANDIDATES_TEMPLATE = """with recursive {train},
meta as (
  select sensor_id, max(case when t = total - 1 then y end) as actual,
         max(case when t = total - {base_back} then y end) as base, max(day) as last_day
  from s group by sensor_id
), ks as (select unnest(range(0, 5)) as k),
lagsum as (
  select a.sensor_id, k, sum(a.z * b.z) as sk
  from x a cross join ks join x b on b.sensor_id = a.sensor_id and b.j = a.j + k
  group by a.sensor_id, k
), mom as (select sensor_id, any_value(n) as n, any_value(mu) as mu from x group by sensor_id),
rw as (
  select l.sensor_id,
    max(case when l.k = 0 and s0.sk <> 0 then l.sk / s0.sk end) as r0,
    max(case when l.k = 1 and s0.sk <> 0 then l.sk / s0.sk end) as r1,
    max(case when l.k = 2 and s0.sk <> 0 then l.sk / s0.sk end) as r2,
    max(case when l.k = 3 and s0.sk <> 0 then l.sk / s0.sk end) as r3,
    max(case when l.k = 4 and s0.sk <> 0 then l.sk / s0.sk end) as r4
  from lagsum l join lagsum s0 on s0.sensor_id = l.sensor_id and s0.k = 0
  group by l.sensor_id
), cand as (
  select * from (values (0, 0, 1), (1, 1, 0), (2, 1, 1), (3, 0, 2), (4, 2, 0), (5, 2, 2), (6, 1, 2), (7, 2, 1)) v(pos, p, q)
), cr as (
  select m.sensor_id, m.n, m.mu, c.pos, c.p, c.q,
    case c.q when 0 then rw.r0 when 1 then rw.r1 else rw.r2 end as ra,
    case c.q when 1 then rw.r0 else rw.r1 end as rb,
    case c.q when 0 then rw.r1 when 1 then rw.r2 else rw.r3 end as rc,
    case c.q when 0 then rw.r2 when 1 then rw.r3 else rw.r4 end as re
  from mom m join rw on rw.sensor_id = m.sensor_id cross join cand c where m.n >= 6
), ph as (
  select *,
    case when p = 0 then 0.0 when p = 1 then (case when ra <> 0 then rc / ra end)
         else (case when ra * ra - rb * rc <> 0 then (rc * ra - rb * re) / (ra * ra - rb * rc) end) end as phi1,
    case when p = 2 then (case when ra * ra - rb * rc <> 0 then (ra * re - rc * rc) / (ra * ra - rb * rc) end) else 0.0 end as phi2
  from cr
), rr as (
  select ph.sensor_id, ph.pos, x.j as t,
    case when x.j >= ph.p then x.z - ph.phi1 * coalesce(z1.z, 0) - ph.phi2 * coalesce(z2.z, 0) end as r
  from ph join x on x.sensor_id = ph.sensor_id
  left join x z1 on z1.sensor_id = x.sensor_id and z1.j = x.j - 1
  left join x z2 on z2.sensor_id = x.sensor_id and z2.j = x.j - 2
), g as (
  select a.sensor_id, a.pos, count(*) as cnt, sum(a.r * a.r) as q0,
    coalesce(sum(a.r * b.r), 0) as q1, coalesce(sum(a.r * c.r), 0) as q2
  from rr a left join rr b on b.sensor_id = a.sensor_id and b.pos = a.pos and b.t = a.t + 1
            left join rr c on c.sensor_id = a.sensor_id and c.pos = a.pos and c.t = a.t + 2
  where a.r is not null group by a.sensor_id, a.pos
), th as (
  select ph.*,
    case when ph.q >= 1 then (case when g.q0 <> 0 then -(g.q1 / (g.cnt - 1)) / (g.q0 / g.cnt) end) else 0.0 end as theta1,
    case when ph.q >= 2 then (case when g.q0 <> 0 then -(g.q2 / (g.cnt - 2)) / (g.q0 / g.cnt) end) else 0.0 end as theta2
  from ph left join g on g.sensor_id = ph.sensor_id and g.pos = ph.pos
), rec as (
  select th.sensor_id, th.pos, 0 as t, case when th.p > 0 then 0.0::double else r0.r end as e, 0.0::double as e1, 0.0::double as sse
  from th join rr r0 on r0.sensor_id = th.sensor_id and r0.pos = th.pos and r0.t = 0
  union all
  select rec.sensor_id, rec.pos, rec.t + 1,
    case when rec.t + 1 < th.p then 0.0::double else rn.r + th.theta1 * rec.e + th.theta2 * rec.e1 end,
    rec.e,
    rec.sse + case when rec.t + 1 >= 2 then
      (case when rec.t + 1 < th.p then 0.0::double else rn.r + th.theta1 * rec.e + th.theta2 * rec.e1 end) ** 2 else 0.0::double end
  from rec join th on th.sensor_id = rec.sensor_id and th.pos = rec.pos
  join rr rn on rn.sensor_id = rec.sensor_id and rn.pos = rec.pos and rn.t = rec.t + 1
), sc as (
  select th.sensor_id, th.pos, th.p, th.q, th.n, th.mu,
    case when th.phi1 is null or th.theta1 is null or th.theta2 is null or th.phi2 is null or rec.sse is null or rec.sse = 0 then null
         else (th.n - 2) * ln(rec.sse / (th.n - 2)) + 2 * (th.p + th.q + 2) end as aic,
    case when th.phi1 is null or th.theta1 is null or th.theta2 is null or th.phi2 is null or rec.sse is null then null
         else th.mu + th.phi1 * zn1.z + th.phi2 * zn2.z - th.theta1 * rec.e - th.theta2 * rec.e1 end as dhat
  from th join rec on rec.sensor_id = th.sensor_id and rec.pos = th.pos and rec.t = th.n - 1
  join x zn1 on zn1.sensor_id = th.sensor_id and zn1.j = th.n - 1
  join x zn2 on zn2.sensor_id = th.sensor_id and zn2.j = th.n - 2
), best as (
  select * from (
    select *, row_number() over (partition by sensor_id order by aic, pos) as rn from sc where aic is not null
  ) where rn = 1
)"""


def _candidates_sql(holdout: bool = True, scale: str = "") -> str:
    base_back = "8" if holdout else "7"
    return _CANDIDATES_TEMPLATE.replace("{train}", _train_z_sql(holdout, scale)).replace("{base_back}", base_back)


_CANDIDATES_SQL = _candidates_sql()

MODEL_AIC_SQL = _CANDIDATES_SQL + "\nselect sensor_id, pos::int as position, p, q, aic from sc\n"

CANDIDATE_FORECASTS_SQL = _CANDIDATES_SQL + """
select sc.sensor_id, sc.p, sc.q, sc.aic, meta.base + sc.dhat as forecast, meta.actual
from sc join meta on meta.sensor_id = sc.sensor_id
"""

SELECT_ORDER_SQL = _CANDIDATES_SQL + """
select mom.sensor_id, coalesce(best.p, 0) as p, coalesce(best.q, 0) as q, best.aic
from mom left join best on best.sensor_id = mom.sensor_id where mom.n >= 6
"""

GAS_FORECAST_SQL = _CANDIDATES_SQL + """
select meta.sensor_id,
  case when mom.n >= 6 then coalesce(best.p, 0) end as p,
  case when mom.n >= 6 then coalesce(best.q, 0) end as q,
  case when mom.n >= 6 then meta.base + coalesce(best.dhat, mom.mu) end as forecast,
  meta.actual,
  case when mom.n >= 6 and meta.actual <> 0
       then (meta.base + coalesce(best.dhat, mom.mu) - meta.actual) / meta.actual * 100 end as error_pct
from meta left join mom on mom.sensor_id = meta.sensor_id left join best on best.sensor_id = meta.sensor_id
"""

FORECAST_NEXT_SQL = _candidates_sql(holdout=False) + """
select meta.sensor_id, meta.last_day,
  case when mom.n >= 6 then coalesce(best.p, 0) end as p,
  case when mom.n >= 6 then coalesce(best.q, 0) end as q,
  case when mom.n >= 6 then meta.base + coalesce(best.dhat, mom.mu) end as forecast
from meta left join mom on mom.sensor_id = meta.sensor_id left join best on best.sensor_id = meta.sensor_id
"""

FORECAST_DANGER_ALERT_SQL = f"select * from ({FORECAST_NEXT_SQL}) where forecast > 0.18"

INTEGER_MODE_SQL = _candidates_sql(scale=" * 100") + """
select meta.sensor_id,
  case when mom.n >= 6 then coalesce(best.p, 0) end as p,
  case when mom.n >= 6 then coalesce(best.q, 0) end as q,
  case when mom.n >= 6 then trunc(trunc(coalesce(best.dhat, mom.mu)) + meta.base)::bigint end as forecast,
  meta.actual,
  case when mom.n >= 6 and meta.actual <> 0
       then (trunc(trunc(coalesce(best.dhat, mom.mu)) + meta.base) - meta.actual) / meta.actual * 100 end as error_pct
from meta left join mom on mom.sensor_id = meta.sensor_id left join best on best.sensor_id = meta.sensor_id
"""

FIT_MA_SWEEPS_SQL = "with recursive " + _TRAIN_Z_SQL.strip() + """, gg as (
  select sensor_id, s0 / n as g0, s1 / (n - 1) as g1, s2 / (n - 2) as g2 from lags
), it as (
  select sensor_id, 0 as i, null::double as s2, 0.0::double as t1, 0.0::double as t2, g0, g1, g2 from gg
  union all
  select sensor_id, i + 1, g0 / (1 + t1 * t1 + t2 * t2),
    case when g0 <> 0 then -(g1 / (g0 / (1 + t1 * t1 + t2 * t2)) - t1 * t2) end,
    case when g0 <> 0 then -g2 / (g0 / (1 + t1 * t1 + t2 * t2)) end,
    g0, g1, g2
  from it where i < 10
)
select sensor_id,
  case when isfinite(s2) and isfinite(t1) and isfinite(t2) then s2 end as sigma2,
  case when isfinite(s2) and isfinite(t1) and isfinite(t2) then t1 end as theta1,
  case when isfinite(s2) and isfinite(t1) and isfinite(t2) then t2 end as theta2
from it where i = 10
"""

ERROR_SUMMARY_SQL = f"""
select count(*)::bigint as n_sensors, count(forecast)::bigint as n_forecast, count(error_pct)::bigint as n_scored,
  avg(abs(error_pct)) as mean_abs_error_pct,
  (count(*) filter (where abs(error_pct) <= 5))::double / count(error_pct) as share_within
from ({GAS_FORECAST_SQL}) b
"""
