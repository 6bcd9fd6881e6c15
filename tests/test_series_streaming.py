"""Series statistics and streaming jobs (restart, late data, repeats)."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.operators import series as S
from sluice.streaming import jobs

DAILY = [16, 17, 15, 19, 18, 19, 16, 18, 18, 18, 18, 19, 17, 17, 16, 17, 19, 18, 18, 17, 17]


def _daily(spark, values, key="s"):
    start = dt.date(2025, 3, 3)
    return spark.createDataFrame([(key, start + dt.timedelta(days=i), float(v)) for i, v in enumerate(values)],
                                 "sensor_id string, day date, y double")


def test_stats_of_differences(spark):
    d = [DAILY[i + 7] - DAILY[i] for i in range(13)]
    df = _daily(spark, d)
    r = S.series_stats(df).collect()[0]
    assert (r["mean"], r["variance"], r["stddev"]) == pytest.approx((0.153846, 2.130178, 1.459513), abs=1e-6)


def test_pacf_equals_direct_solve(spark):
    rng = np.random.default_rng(5)
    x = [float(v) for v in rng.normal(size=60)]
    df = spark.createDataFrame([(x,)], "z array<double>")
    z = np.array(x)
    got = df.select(S.pacf_levinson(S.autocorrelations(F.col("z"), 5), 5).alias("p")).collect()[0]["p"]
    rho = [float(z[: len(z) - k] @ z[k:]) / float(z @ z) for k in range(6)]
    for k in range(1, 6):
        A = np.array([[rho[abs(i - j)] for j in range(k)] for i in range(k)])
        assert got[k - 1] == pytest.approx(np.linalg.solve(A, rho[1 : k + 1])[-1], abs=1e-10)


def test_zscore_null_for_constant(spark):
    rows = S.zscore(_daily(spark, [3.0] * 5)).collect()
    assert all(r["z"] is None for r in rows)


def test_seasonal_diff_by_position(spark):
    rows = S.seasonal_diff(_daily(spark, DAILY)).orderBy("t").collect()
    assert [r["d"] for r in rows] == [DAILY[i + 7] - DAILY[i] for i in range(14)]
    assert rows[0]["t"] == 7


def _readings(spark, rows):
    return spark.createDataFrame(rows, jobs.READINGS_SCHEMA)


def _ts(day, hour=0):
    return dt.datetime(2025, 3, day, hour)


def test_streaming_daily_max_late_rows_and_restart(spark, tmp_path):
    src, table, cp = str(tmp_path / "src"), str(tmp_path / "t"), str(tmp_path / "cp")
    files = f"{src}/*"
    first = [(1, "a", _ts(3, 1), 0.10, _ts(3, 2)), (2, "a", _ts(4, 1), 0.20, _ts(4, 2)), (3, "a", _ts(4, 3), float("nan"), _ts(4, 4))]
    _readings(spark, first).write.parquet(f"{src}/b1")
    got = {r["day"].day: r["y"] for r in jobs.daily_max(spark, files, table, cp).collect()}
    assert got == {3: 0.10, 4: 0.20}
    # A reading of day 3 arriving days late, and a resent copy of reading 2.
    late = [(4, "a", _ts(3, 5), 0.30, _ts(9, 1)), (2, "a", _ts(4, 1), 0.20, _ts(4, 2)), (5, "a", _ts(5, 1), None, _ts(9, 2))]
    _readings(spark, late).write.parquet(f"{src}/b2")
    got = {r["day"].day: r["y"] for r in jobs.daily_max(spark, files, table, cp).collect()}
    assert got == {3: 0.30, 4: 0.20}


def test_streaming_alerts_once_across_restarts(spark, tmp_path):
    src, table, cp = str(tmp_path / "src"), str(tmp_path / "t"), str(tmp_path / "cp")
    files = f"{src}/*"
    row = (7, "a", _ts(3, 1), 0.5, _ts(3, 2))
    _readings(spark, [row, (8, "a", _ts(3, 1), 0.18, _ts(3, 2))]).write.parquet(f"{src}/b1")
    assert jobs.danger_alerts(spark, files, table, cp).count() == 1
    _readings(spark, [row]).write.parquet(f"{src}/b2")
    assert [r["reading_id"] for r in jobs.danger_alerts(spark, files, table, cp).collect()] == [7]


def test_streaming_word_count_batches(spark, tmp_path):
    src, table, cp = str(tmp_path / "src"), str(tmp_path / "t"), str(tmp_path / "cp")
    files = f"{src}/*"
    schema = jobs.TEXT_SCHEMA
    spark.createDataFrame([(1, "f", "a b a")], schema).write.parquet(f"{src}/b1")
    jobs.word_counts(spark, files, table, cp)
    spark.createDataFrame([(2, "f", "b\tc"), (3, "f", None)], schema).write.parquet(f"{src}/b2")
    got = {r["word"]: r["count"] for r in jobs.word_counts(spark, files, table, cp).collect()}
    assert got == {"a": 2, "b": 2, "c": 1}


def test_bounded_lateness_sets_aside_late_readings(spark, tmp_path):
    src, table, late, cp = (str(tmp_path / n) for n in ("src", "t", "late", "cp"))
    files = f"{src}/*"
    rows = [
        (1, "a", _ts(3, 1), 0.10, _ts(3, 2)),
        (1, "a", _ts(3, 1), 0.10, _ts(3, 2)),  # a resent copy
        (2, "a", _ts(3, 5), float("nan"), _ts(5, 23)),  # in time (deadline is day 6, 00:00)
        (3, "a", _ts(3, 6), 0.90, _ts(6, 1)),  # after the deadline: set aside
    ]
    _readings(spark, rows[:2]).write.parquet(f"{src}/b1")
    _readings(spark, rows[2:]).write.parquet(f"{src}/b2")
    got = [tuple(r) for r in jobs.daily_max_bounded(spark, files, table, late, cp).collect()]
    assert got == [("a", dt.date(2025, 3, 3), 0.10, 2)]
    assert [r["reading_id"] for r in spark.read.parquet(late).collect()] == [3]


def test_merges_are_idempotent(spark, tmp_path):
    src, table, cp = str(tmp_path / "src"), str(tmp_path / "t"), str(tmp_path / "cp")
    files = f"{src}/*"
    batch = [(1, "a", _ts(3, 1), 0.1, _ts(3, 2)), (2, "a", _ts(3, 1), None, _ts(3, 3))]
    _readings(spark, batch).write.parquet(f"{src}/b1")
    first = sorted(tuple(r) for r in jobs.readings_merge(spark, files, table, cp).collect())
    _readings(spark, batch).write.parquet(f"{src}/b1-again")
    again = sorted(tuple(r) for r in jobs.readings_merge(spark, files, table, cp).collect())
    assert first == again and len(again) == 2


def test_latest_rating_rules(spark, tmp_path):
    src, table, cp = str(tmp_path / "src"), str(tmp_path / "t"), str(tmp_path / "cp")
    schema = jobs.RATINGS_SCHEMA
    spark.createDataFrame([(1, 1, 3.0, 10), (1, 1, None, 20), (2, 1, 4.0, 5)], schema).write.parquet(f"{src}/b1")
    spark.createDataFrame([(1, 1, 2.0, 20), (2, 1, 1.0, 4), (2, 1, 4.0, 5)], schema).write.parquet(f"{src}/b2")
    got = {(r["user_id"], r["item_id"]): (r["rating"], r["ts"]) for r in jobs.ratings_latest(spark, f"{src}/*", table, cp).collect()}
    assert got == {(1, 1): (2.0, 20), (2, 1): (4.0, 5)}


def test_compaction_keeps_the_current_table(spark, tmp_path):
    from sluice.streaming.tables import compact, current

    src, table, cp = str(tmp_path / "src"), str(tmp_path / "t"), str(tmp_path / "cp")
    schema = jobs.TEXT_SCHEMA
    spark.createDataFrame([(1, "f", "a b a")], schema).write.parquet(f"{src}/b1")
    jobs.word_counts(spark, f"{src}/*", table, cp)
    first = compact(spark, table, ["word"])
    assert first >= 0
    spark.createDataFrame([(2, "f", "b c")], schema).write.parquet(f"{src}/b2")
    got = {r["word"]: r["count"] for r in jobs.word_counts(spark, f"{src}/*", table, cp).collect()}
    assert got == {"a": 2, "b": 2, "c": 1}
    assert compact(spark, table, ["word"]) > first
    assert {r["word"]: r["count"] for r in current(spark, table, ["word"]).collect()} == got


def test_closed_days_are_emitted_once(spark, tmp_path):
    src, table, late, closed, cp = (str(tmp_path / n) for n in ("src", "t", "late", "closed", "cp"))
    files = f"{src}/*"
    _readings(spark, [(1, "a", _ts(3, 1), 0.10, _ts(3, 2)), (2, "a", _ts(4, 1), 0.20, _ts(4, 2))]).write.parquet(f"{src}/b1")
    jobs.daily_max_bounded(spark, files, table, late, cp, closed=closed)
    # Readings loaded many days later move the watermark past days 3 and 4.
    _readings(spark, [(3, "a", _ts(20, 1), 0.30, _ts(20, 2))]).write.parquet(f"{src}/b2")
    jobs.daily_max_bounded(spark, files, table, late, cp, closed=closed)
    _readings(spark, [(4, "a", _ts(21, 1), 0.40, _ts(21, 2))]).write.parquet(f"{src}/b3")
    jobs.daily_max_bounded(spark, files, table, late, cp, closed=closed)
    rows = sorted((r["day"].day, r["y"]) for r in spark.read.parquet(closed).collect())
    assert rows == [(3, 0.10), (4, 0.20)]


@pytest.mark.parametrize("files_per_batch", [1, 100])
def test_readings_survive_any_order_and_split_of_files(spark, tmp_path, files_per_batch):
    """The newest readings arrive first; older and resent ones follow in later files."""
    src = str(tmp_path / "src")
    rows = [(i, f"s{i % 3}", _ts(3 + i % 20, 1), 0.1 + i / 100, _ts(3 + i % 20, 5)) for i in range(60)]
    for n, part in enumerate([rows[40:], rows[:20], rows[20:40] + rows[50:]]):
        _readings(spark, part).repartition(2).write.parquet(f"{src}/b{n}")
    run = lambda job, *side: job(spark, f"{src}/*", str(tmp_path / job.__name__), *side, str(tmp_path / f"cp-{job.__name__}"), files_per_batch=files_per_batch)
    assert sorted(r["reading_id"] for r in run(jobs.readings_merge).collect()) == list(range(60))
    assert sorted(r["reading_id"] for r in run(jobs.danger_alerts).collect()) == [i for i in range(60) if 0.1 + i / 100 > 0.18]
    daily = run(jobs.daily_max_bounded, str(tmp_path / "late")).collect()
    assert sum(r["n"] for r in daily) == 60
    assert max(r["y"] for r in daily) == rows[-1][3]


def test_a_broken_table_is_no_empty_table(spark, tmp_path):
    from sluice.streaming.tables import read_log

    assert read_log(spark, str(tmp_path / "none"), "a int").count() == 0
    broken = tmp_path / "t" / "batch_id=0"
    broken.mkdir(parents=True)
    (broken / "part-0.parquet").write_bytes(b"made up for the test: no parquet file")
    with pytest.raises(Exception):
        read_log(spark, str(tmp_path / "t"), "a int").count()
