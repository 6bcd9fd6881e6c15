"""Jobs over raw gas readings: daily series, their statistics, validation, ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sluice.operators import series as S
from sluice.operators.numbering import number_rows
from sluice.operators.ordered import nearest
from sluice.operators.relational import top_n
from sluice.session import fresh_path
from sluice.sources.sinks import write_delimited
from sluice.sources.tables import read_table

# Concentration, in percent, above which a reading or day is dangerous.
DANGER_THRESHOLD = 0.18

_DAILY_SQL = """
daily as (
  select sensor_id, read_at::date as day, max(value) as y from gas_readings
  where value is not null and not isnan(value) group by sensor_id, read_at::date
)"""

DAILY_MAX_SERIES_SQL = f"""with {_DAILY_SQL}
select sensor_id, day, (row_number() over (partition by sensor_id order by day) - 1)::int as t, y from daily
"""

DANGER_DAYS_SQL = f"""with {_DAILY_SQL}
select sensor_id, day, y, case when y > 0.18 then 'YES' else 'NO' end as danger from daily
"""

DANGER_LABEL_SQL = """
select reading_id, value,
  case when value is null then null when isnan(value) then 'NO' when value > 0.18 then 'YES' else 'NO' end as DangerOrNot
from gas_readings
"""

SERIES_STATS_SQL = f"""with {_DAILY_SQL}
select sensor_id, count(*)::bigint as n, sum(y) as sum, avg(y) as mean, var_pop(y) as variance, stddev_pop(y) as stddev
from daily group by sensor_id
"""

SEASONAL_DIFF_SQL = f"""with {_DAILY_SQL}, s as (
  select sensor_id, (row_number() over w - 1)::int as t, y - lag(y, 7) over w as d
  from daily window w as (partition by sensor_id order by day)
)
select sensor_id, t, d from s where d is not null
"""

ZSCORE_SQL = f"""with {_DAILY_SQL}
select sensor_id, day,
  case when stddev_pop(y) over (partition by sensor_id) = 0 then null
       else (y - avg(y) over (partition by sensor_id)) / stddev_pop(y) over (partition by sensor_id) end as z
from daily
"""

HOLDOUT_LAST_SQL = f"""with {_DAILY_SQL}
select sensor_id, day, y, day = max(day) over (partition by sensor_id) as is_test from daily
"""

_DIFF_SQL = f"""with {_DAILY_SQL}, s as (
  select sensor_id, (row_number() over w - 1)::int as t, y - lag(y, 7) over w as d
  from daily window w as (partition by sensor_id order by day)
), x as (
  select sensor_id, (t - 7) as j, d, count(*) over (partition by sensor_id) as n,
         d - avg(d) over (partition by sensor_id) as z
  from s where d is not null
), lags as (select unnest(range(0, 11)) as k)"""

AUTOCOVARIANCE_SQL = f"""{_DIFF_SQL}
select a.sensor_id, k::int as lag, sum(a.d * b.d) / (a.n - k) as gamma
from x a cross join lags join x b on a.sensor_id = b.sensor_id and b.j = a.j + k
where k < a.n
group by a.sensor_id, k, a.n
"""

ACF_SQL = f"""{_DIFF_SQL}, ss as (select sensor_id, sum(z * z) as ssz from x group by sensor_id)
select a.sensor_id, k::int as lag, case when ss.ssz = 0 then null else sum(a.z * b.z) / ss.ssz end as rho
from x a cross join lags join x b on a.sensor_id = b.sensor_id and b.j = a.j + k
join ss on ss.sensor_id = a.sensor_id
where k between 1 and 10 and k < a.n
group by a.sensor_id, k, ss.ssz
"""

LAG_MATRIX_SQL = f"""{_DIFF_SQL}, ss as (select sensor_id, sum(z * z) as ssz, any_value(n) as n from x group by sensor_id),
acf as (
  select a.sensor_id, k, case when ss.ssz = 0 then null else sum(a.z * b.z) / ss.ssz end as rho
  from x a cross join lags join x b on a.sensor_id = b.sensor_id and b.j = a.j + k
  join ss on ss.sensor_id = a.sensor_id
  where k between 1 and 3 group by a.sensor_id, k, ss.ssz
), idx as (select unnest(range(0, 4)) as i), cells as (
  select ss.sensor_id, a.i::int as i, b.i::int as j from ss, idx a, idx b where ss.n > 3
)
select c.sensor_id, c.i, c.j, case when c.i = c.j then 1.0 else acf.rho end as rho
from cells c left join acf on acf.sensor_id = c.sensor_id and acf.k = abs(c.i - c.j)
"""

VALIDATION_SQL = """
select distinct reading_id,
  case when value is null then 'null_value' when isnan(value) then 'nan_value'
       when value < 0 or value > 100 then 'out_of_range' when loaded_at < read_at then 'loaded_before_read' end is null as valid,
  case when value is null then 'null_value' when isnan(value) then 'nan_value'
       when value < 0 or value > 100 then 'out_of_range' when loaded_at < read_at then 'loaded_before_read' end as reason
from gas_readings
"""

GLOBAL_RANK_READINGS_SQL = """
select reading_id, value, row_number() over (order by value, reading_id) as rank
from (select distinct reading_id, value from gas_readings where value is not null and not isnan(value))
"""

TOP_READINGS_SQL = """
select sensor_id, rank::int as rank, reading_id, value, read_at from (
  select *, row_number() over (partition by sensor_id order by value desc, reading_id) as rank
  from (select distinct reading_id, sensor_id, value, read_at from gas_readings where value is not null and not isnan(value))
) where rank <= 10
"""


def readings(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    """The raw gas readings, pruned to ``cols`` when given."""
    return read_table(spark, tables_dir, "gas_readings", list(cols) or None)


def daily(spark: SparkSession, tables_dir: str, scale: float | None = None) -> DataFrame:
    """``(sensor_id, day, y)``: the daily max series of every sensor."""
    return S.daily_max(readings(spark, tables_dir, "sensor_id", "read_at", "value"), scale=scale)


def sensor_series(spark: SparkSession, tables_dir: str, scale: float | None = None) -> DataFrame:
    """``(sensor_id, days, ys)``: each sensor's daily series as arrays."""
    return S.series_arrays(daily(spark, tables_dir, scale))


def daily_max_series_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily max per sensor, numbered by day, written as one ordered series per sensor.

    The raw readings are aggregated by (sensor, day) with a map-side partial
    max, so the hot sensor is reduced before any shuffle.  The series is
    written as CSV (header ``sensor_id,day,t,y``), hash-partitioned by sensor
    and sorted by day within each file; the folder is replaced.  Returns
    ``(sensor_id, day, t, y)`` read back.
    """
    out_dir = out_dir or fresh_path(spark, "daily_max_series")
    series = S.number_days(daily(spark, tables_dir)).select("sensor_id", "day", "t", "y")
    write_delimited(series.repartition("sensor_id").sortWithinPartitions("sensor_id", "t"), out_dir)
    return spark.read.schema("sensor_id string, day date, t int, y double").option("header", "true").csv(out_dir)


def danger_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(sensor_id, day, y, danger)``: YES where the day's max is above 0.18."""
    d = daily(spark, tables_dir)
    return d.select("sensor_id", "day", "y", F.when(F.col("y") > DANGER_THRESHOLD, "YES").otherwise("NO").alias("danger"))


def threshold_label(col: str, threshold: float = DANGER_THRESHOLD, yes: str = "YES", no: str = "NO"):
    """``yes`` when strictly above ``threshold``, else ``no``; NaN is ``no``, NULL stays NULL."""
    c = F.col(col)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(~F.isnan(c) & (c > threshold), yes).otherwise(no)


def danger_label_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Label every reading YES/NO against 0.18 % and write ``value,DangerOrNot`` CSV.

    Returns ``(reading_id, value, DangerOrNot)`` for every row, repeats kept.
    """
    out_dir = out_dir or fresh_path(spark, "danger_label")
    labelled = readings(spark, tables_dir, "reading_id", "value").withColumn("DangerOrNot", threshold_label("value"))
    write_delimited(labelled.select("value", "DangerOrNot"), out_dir)
    return labelled


def sensor_series_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(sensor_id, n, sum, mean, variance, stddev)`` of each daily max series."""
    return S.series_stats(daily(spark, tables_dir))


def sensor_seasonal_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(sensor_id, t, d)``: lag-7 differences of each daily series, by position."""
    return S.seasonal_diff(daily(spark, tables_dir))


def sensor_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(sensor_id, day, z)``: each daily max standardised by its sensor's moments."""
    return S.zscore(daily(spark, tables_dir))


def sensor_holdout_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(sensor_id, day, y, is_test)``: the latest day of each sensor is the test point."""
    return S.holdout_last(daily(spark, tables_dir))


def _full_diffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lag-7 differences of each sensor's whole series, centred as ``z``."""
    s = sensor_series(spark, tables_dir)
    d = S.seasonal_diff_array(F.col("ys"))
    s = s.select("sensor_id", d.alias("d")).withColumn("n", F.size("d"))
    s = s.withColumn("mu", F.try_divide(S.arr_sum(F.col("d")), F.col("n").cast("double")))
    return s.withColumn("z", S.centred(F.col("d"), F.col("mu")))


def sensor_autocovariance(spark: SparkSession, tables_dir: str, max_lag: int = 10) -> DataFrame:
    """Uncentred autocovariance of each sensor's differences, lags 0..10."""
    df = _full_diffs(spark, tables_dir).withColumn("gammas", S.autocovariances(F.col("d"), max_lag))
    return S.explode_lags(df, ["sensor_id"], "gammas", 0, "gamma", F.col("n"))


def sensor_acf(spark: SparkSession, tables_dir: str, max_lag: int = 10) -> DataFrame:
    """Centred autocorrelation (divisor: the full sum of squares), lags 1..10."""
    df = _full_diffs(spark, tables_dir).withColumn("rhos", S.autocorrelations(F.col("z"), max_lag))
    return S.explode_lags(df, ["sensor_id"], "rhos", 1, "rho", F.col("n"))


def sensor_pacf(spark: SparkSession, tables_dir: str, max_lag: int = 5) -> DataFrame:
    """Partial autocorrelation, lags 1..5, by Durbin-Levinson on the ACF."""
    df = _full_diffs(spark, tables_dir).withColumn("rhos", S.autocorrelations(F.col("z"), max_lag))
    df = df.withColumn("pacfs", F.concat(F.array(F.lit(None).cast("double")), S.pacf_levinson(F.col("rhos"), max_lag)))
    return S.explode_lags(df, ["sensor_id"], "pacfs", 1, "pacf", F.col("n"))


def sensor_lag_correlation_matrix(spark: SparkSession, tables_dir: str, order: int = 3) -> DataFrame:
    """Toeplitz matrix ``rho(|i-j|)`` for i, j in 0..order, per sensor with n > order."""
    df = _full_diffs(spark, tables_dir).filter(F.col("n") > order)
    df = df.withColumn("rhos", S.autocorrelations(F.col("z"), order))
    idx = F.sequence(F.lit(0), F.lit(order))
    cells = F.flatten(
        F.transform(
            idx,
            lambda i: F.transform(
                idx,
                lambda j: F.struct(
                    i.alias("i"),
                    j.alias("j"),
                    F.when(i == j, F.lit(1.0)).otherwise(F.get(F.col("rhos"), F.abs(i - j))).alias("rho"),
                ),
            ),
        )
    )
    return df.select("sensor_id", F.inline_outer(cells))


def readings_validation_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate each distinct reading; valid ones form the clean table, others the quarantine.

    The reason is the first fault found: ``null_value``, ``nan_value``,
    ``out_of_range`` (below 0 or above 100) or ``loaded_before_read``.  One
    pass writes ``out_dir`` (parquet, replaced) partitioned by ``valid``: the
    ``valid=true`` folder is the clean table and ``valid=false`` the
    quarantine, with its reason.  Returns ``(reading_id, valid, reason)``
    read back.
    """
    out_dir = out_dir or fresh_path(spark, "readings_validation")
    v = F.col("value")
    reason = (
        F.when(v.isNull(), "null_value")
        .when(F.isnan(v), "nan_value")
        .when((v < 0) | (v > 100), "out_of_range")
        .when(F.col("loaded_at") < F.col("read_at"), "loaded_before_read")
    )
    # Rows equal in reading_id are copies, so one row per id is the reading.
    checked = (
        readings(spark, tables_dir)
        .dropDuplicates(["reading_id"])
        .withColumn("reason", reason)
        .withColumn("valid", F.col("reason").isNull())
    )
    checked.write.mode("overwrite").partitionBy("valid").parquet(out_dir)
    back = spark.read.parquet(out_dir)
    return back.select("reading_id", F.col("valid").cast("boolean").alias("valid"), "reason")


def _distinct_valid_readings(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    df = readings(spark, tables_dir, "reading_id", *cols)
    return df.filter(F.col("value").isNotNull() & ~F.isnan("value")).dropDuplicates(["reading_id"])


def global_rank_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number all valid readings 1..n by (value, reading_id) across all sensors."""
    df = _distinct_valid_readings(spark, tables_dir, "value")
    return number_rows(df, [F.col("value"), F.col("reading_id")], "rank")


def top_readings_per_sensor(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` highest readings of each sensor, ties to the lower reading_id."""
    df = _distinct_valid_readings(spark, tables_dir, "sensor_id", "value", "read_at")
    ranked = top_n(df, ["sensor_id"], [F.col("value").desc(), F.col("reading_id")], n)
    return ranked.select("sensor_id", F.col("rank").cast("int"), "reading_id", "value", "read_at")


def approx_sensor_value_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of each sensor's valid readings.

    ``percentile_approx`` keeps a mergeable quantile summary per sensor and
    task (relative rank error 1/accuracy), so a sensor holding a large share
    of the rows is summarised, not gathered.
    """
    df = _distinct_valid_readings(spark, tables_dir, "sensor_id", "value")
    qs = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return df.groupBy("sensor_id").agg(qs.alias("q")).select(
        "sensor_id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


SENSOR_GAP_REPORT_SQL = f"""with {_DAILY_SQL}
select sensor_id, count(*)::bigint as n_days, min(day) as first_day, max(day) as last_day,
  (date_diff('day', min(day), max(day)) + 1 - count(*))::bigint as missing_days
from daily group by sensor_id
"""


def sensor_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(sensor_id, n_days, first_day, last_day, missing_days)`` per sensor.

    Seasonal lags are taken by position in the daily series, so every
    missing day between a sensor's first and last day shifts its season; this
    report says how far each sensor's series is from a full calendar.
    """
    d = daily(spark, tables_dir)
    g = d.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n_days"), F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )
    return g.withColumn(
        "missing_days", (F.datediff("last_day", "first_day") + 1 - F.col("n_days")).cast("long")
    )


PACF_SQL = "with recursive " + _DIFF_SQL.strip()[len("with "):] + """, ss as (
  select sensor_id, sum(z * z) as ssz, any_value(n) as n from x group by sensor_id
), acf as (
  select a.sensor_id, k, sum(a.z * b.z) as sk
  from x a cross join lags join x b on a.sensor_id = b.sensor_id and b.j = a.j + k
  where k between 1 and 5 group by a.sensor_id, k
), grid as (
  select ss.sensor_id, ss.n, ss.ssz, g.k from ss, (select unnest(range(1, 6)) as k) g
), rl as (
  select grid.sensor_id, any_value(grid.n) as n,
    list(case when grid.ssz <> 0 then coalesce(acf.sk, 0) / grid.ssz end order by grid.k) as rho
  from grid left join acf on acf.sensor_id = grid.sensor_id and acf.k = grid.k
  group by grid.sensor_id
), dl as (
  select sensor_id, n, rho, 1 as k, rho[1] as kk, [rho[1]] as phi from rl
  union all
  select sensor_id, n, rho, k, kk, list_concat(list_transform(phi, lambda f, j: f - kk * phi[k - j]), [kk])
  from (
    select sensor_id, n, rho, k + 1 as k, phi,
      case when 1 - list_sum(list_transform(phi, lambda f, j: f * rho[j])) <> 0
           then (rho[k + 1] - list_sum(list_transform(phi, lambda f, j: f * rho[k + 1 - j])))
                / (1 - list_sum(list_transform(phi, lambda f, j: f * rho[j]))) end as kk
    from dl where k < 5
  )
)
select sensor_id, k::int as lag, kk as pacf from dl where k < n
"""


ARRIVAL_LAG_SQL = """
with r as (
  select distinct reading_id, sensor_id, read_at, loaded_at from gas_readings
)
select sensor_id, count(*)::bigint as n,
  count(*) filter (where loaded_at > read_at + interval 1 day)::bigint as n_over_1d,
  count(*) filter (where loaded_at > (read_at::date + 3)::timestamp)::bigint as n_after_deadline,
  max(date_diff('microsecond', read_at, loaded_at)) / 3.6e9 as max_lag_hours
from r group by sensor_id
"""


def reading_arrival_lag(spark: SparkSession, tables_dir: str, lateness_days: int = 2) -> DataFrame:
    """How late readings arrive, per sensor, to size the allowed lateness of the stream.

    Per sensor over distinct readings: ``n``, ``n_over_1d`` (loaded more than a
    day after reading), ``n_after_deadline`` (loaded after the start of the day
    after the reading's date plus ``lateness_days``, i.e. set aside by the
    bounded-lateness daily max) and ``max_lag_hours``.
    """
    r = readings(spark, tables_dir, "reading_id", "sensor_id", "read_at", "loaded_at").dropDuplicates(["reading_id"])
    deadline = F.to_timestamp_ntz(F.date_add(F.to_date("read_at"), 1 + lateness_days))
    lag_us = F.timestamp_diff("MICROSECOND", F.col("read_at"), F.col("loaded_at"))
    return r.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("loaded_at") > F.col("read_at") + F.expr("INTERVAL 1 DAY")).alias("n_over_1d"),
        F.count_if(F.col("loaded_at") > deadline).alias("n_after_deadline"),
        (F.max(lag_us) / F.lit(3.6e9)).alias("max_lag_hours"),
    )


DANGER_EPISODES_SQL = """
with r as (
  select distinct reading_id, sensor_id, read_at, value from gas_readings where value is not null and not isnan(value)
), n as (
  select *, lead(read_at) over w as next_at, row_number() over w
    - row_number() over (partition by sensor_id, value > 0.18 order by read_at, reading_id) as run
  from r window w as (partition by sensor_id order by read_at, reading_id)
)
select sensor_id, arg_min(reading_id, (read_at, reading_id)) as first_reading_id, min(read_at) as started_at,
  max(read_at) as last_above_at, max_by(struct_pack(a := next_at), (read_at, reading_id)).a as cleared_at,
  max(value) as peak, count(*)::bigint as n
from n where value > 0.18 group by sensor_id, run
"""


def danger_episodes_job(spark: SparkSession, tables_dir: str, threshold: float = DANGER_THRESHOLD) -> DataFrame:
    """Every unbroken run of readings above the threshold, with its length, peak and end.

    ``cleared_at`` is the time of the reading that ended the run, NULL while it
    lasts.  A run may go on for any number of days.
    """
    order, day = ["read_at", "reading_id"], F.to_date("read_at")
    above = F.col("value") > threshold
    df = _distinct_valid_readings(spark, tables_dir, "sensor_id", "read_at", "value")
    df = nearest(df, ["sensor_id"], order, above, "was_above", day).where(above | F.col("was_above"))
    # What is left is every run and the reading that ended it; both belong to the latest start.
    start = F.when(above & ~F.coalesce("was_above", F.lit(False)), F.struct(*order))
    df = nearest(df, ["sensor_id"], order, start, "start", day, own=True)
    return df.groupBy("sensor_id", "start").agg(
        F.max(F.when(above, F.col("read_at"))).alias("last_above_at"),
        F.min(F.when(~above, F.col("read_at"))).alias("cleared_at"),
        F.max("value").alias("peak"),
        F.count_if(above).alias("n"),
    ).select(
        "sensor_id", F.col("start.reading_id").alias("first_reading_id"), F.col("start.read_at").alias("started_at"),
        "last_above_at", "cleared_at", "peak", "n",
    )


SENSOR_CALIBRATION_SQL = """
with r as (
  select sensor_id, read_at, max(reading_id) as reading_id, arg_max(value, reading_id) as value
  from gas_readings where value is not null and not isnan(value) group by all
)
select s.sample_id, s.sensor_id, s.value as sample_value, r.reading_id, r.read_at, r.value as reading_value,
  r.value - s.value as difference
from gas_samples s asof left join r on s.sensor_id = r.sensor_id and s.taken_at >= r.read_at
"""


def sensor_calibration_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each hand-taken sample beside the last usable reading of its sensor until then.

    ``out_dir`` (replaced) gets the comparison in ``samples`` and, per sensor, the
    number of matched samples and their mean difference in ``sensors``.
    """
    out_dir = out_dir or fresh_path(spark, "sensor_calibration")
    samples = read_table(spark, tables_dir, "gas_samples", ["sample_id", "sensor_id", "taken_at", "value"])
    found = _distinct_valid_readings(spark, tables_dir, "sensor_id", "read_at", "value")
    # One line of events per sensor; a reading comes before a sample of the same time.
    events = found.select(
        "sensor_id", F.col("read_at").alias("at"), F.lit(0).alias("kind"), F.col("reading_id").alias("id"), "value",
        F.struct("reading_id", "read_at", "value").alias("reading"),
    ).unionByName(
        samples.select("sensor_id", F.col("taken_at").alias("at"), F.lit(1).alias("kind"), F.col("sample_id").alias("id"), "value"),
        allowMissingColumns=True,
    )
    matched = nearest(events, ["sensor_id"], ["at", "kind", "id"], F.col("reading"), "match", F.to_date("at")).where("kind = 1")
    matched.select(
        F.col("id").alias("sample_id"), "sensor_id", F.col("value").alias("sample_value"), "match.reading_id", "match.read_at",
        F.col("match.value").alias("reading_value"), (F.col("match.value") - F.col("value")).alias("difference"),
    ).write.mode("overwrite").parquet(f"{out_dir}/samples")
    back = spark.read.parquet(f"{out_dir}/samples")
    back.groupBy("sensor_id").agg(F.count("reading_id").alias("matched"), F.avg("difference").alias("mean_difference")).write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/sensors")
    return back
