"""Physical-plan properties the jobs rely on at scale."""

from pyspark.sql import functions as F

from sluice.operators import cells as C
from sluice.operators.numbering import number_rows
from sluice.operators.relational import top_n
from sluice.plans import file_jobs, forecast_jobs, gas_jobs, text_jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_numbering_has_no_single_partition_step(spark):
    df = spark.range(0, 1000).select(F.col("id").alias("line_id"), (F.col("id") % 7).alias("value"))
    p = plan(number_rows(df, [F.col("value"), F.col("line_id")], "rank"))
    assert "SinglePartition" not in p


def test_top_n_limits_before_the_shuffle(spark):
    df = spark.range(0, 1000).select((F.col("id") % 5).alias("g"), F.col("id").alias("v"))
    p = plan(top_n(df, ["g"], [F.col("v").desc()], 10))
    assert "WindowGroupLimit" in p


def test_cell_scan_prunes_family_partitions(spark, sf001, tmp_path):
    from sluice.plans.cell_jobs import create_cell_table_job

    table = create_cell_table_job(spark, sf001, "plan_cells", str(tmp_path / "cells"))
    p = plan(C.scan_cells(table, "info"))
    assert "PartitionFilters: [isnotnull(family" in p and "(family" in p and "= info)" in p


def test_scans_are_pruned_and_filtered(spark, sf001):
    p = plan(text_jobs.word_count_by_file(spark, sf001))
    assert "ReadSchema: struct<file_name:string,value:string>" in p
    p = plan(gas_jobs.daily(spark, sf001))
    assert "ReadSchema: struct<sensor_id:string,read_at:timestamp_ntz,value:double>" in p
    assert "PushedFilters: [IsNotNull(value)]" in p


def test_relational_and_forecast_plans_run_no_python(spark, sf001):
    for df in (
        text_jobs.word_count_by_file(spark, sf001),
        file_jobs.weather_station_year_max(spark, sf001),
        file_jobs.route_registry_records(spark, sf001),
        forecast_jobs.gas_forecast_job(spark, sf001),
    ):
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_forecast_shuffles_once_after_the_daily_max(spark, sf001):
    p = plan(forecast_jobs.gas_forecast_job(spark, sf001))
    # One exchange for the (sensor, day) aggregation, one for the series group-by.
    assert p.count("Exchange hashpartitioning") == 2
