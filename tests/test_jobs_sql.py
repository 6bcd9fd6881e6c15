"""Each job with reference SQL is compared with that SQL run by DuckDB at sf0.01."""

import glob
import math
import os

import duckdb
import pytest

from sluice.plans import cell_jobs, danger_jobs, file_jobs, forecast_jobs, gas_jobs, rating_jobs, text_jobs

CASES = [
    (text_jobs.word_count_job, text_jobs.WORD_COUNT_SQL),
    (text_jobs.word_count_by_file, text_jobs.WORD_COUNT_BY_FILE_SQL),
    (text_jobs.tokenize_lines, text_jobs.TOKENIZE_LINES_SQL),
    (text_jobs.word_frequency_rank, text_jobs.WORD_FREQUENCY_RANK_SQL),
    (text_jobs.approx_word_heavy_hitters, text_jobs.HEAVY_HITTERS_SQL),
    (file_jobs.number_parse, file_jobs.NUMBER_PARSE_SQL),
    (file_jobs.global_sort_job, file_jobs.GLOBAL_SORT_SQL),
    (file_jobs.grandparent_job, file_jobs.GRANDPARENT_SQL),
    (file_jobs.route_registry_records, file_jobs.ROUTE_REGISTRY_SQL),
    (file_jobs.factory_address_job, file_jobs.FACTORY_ADDRESS_SQL),
    (file_jobs.weather_parse_quarantine, file_jobs.WEATHER_PARSE_SQL),
    (file_jobs.max_temperature_job, file_jobs.MAX_TEMPERATURE_SQL),
    (file_jobs.weather_station_year_max, file_jobs.STATION_YEAR_MAX_SQL),
    (file_jobs.weather_quality_summary, file_jobs.WEATHER_QUALITY_SQL),
    (gas_jobs.daily_max_series_job, gas_jobs.DAILY_MAX_SERIES_SQL),
    (gas_jobs.danger_days, gas_jobs.DANGER_DAYS_SQL),
    (gas_jobs.danger_label_job, gas_jobs.DANGER_LABEL_SQL),
    (gas_jobs.sensor_series_stats, gas_jobs.SERIES_STATS_SQL),
    (gas_jobs.sensor_seasonal_diff, gas_jobs.SEASONAL_DIFF_SQL),
    (gas_jobs.sensor_zscore, gas_jobs.ZSCORE_SQL),
    (gas_jobs.sensor_holdout_last, gas_jobs.HOLDOUT_LAST_SQL),
    (gas_jobs.sensor_autocovariance, gas_jobs.AUTOCOVARIANCE_SQL),
    (gas_jobs.sensor_acf, gas_jobs.ACF_SQL),
    (gas_jobs.sensor_pacf, gas_jobs.PACF_SQL),
    (gas_jobs.sensor_lag_correlation_matrix, gas_jobs.LAG_MATRIX_SQL),
    (forecast_jobs.sensor_fit_ma, forecast_jobs.FIT_MA_SQL),
    (forecast_jobs.sensor_fit_ar, forecast_jobs.FIT_AR_SQL),
    (forecast_jobs.sensor_ar_residuals, forecast_jobs.AR_RESIDUALS_SQL),
    (forecast_jobs.sensor_fit_arma, forecast_jobs.FIT_ARMA_SQL),
    (forecast_jobs.gas_forecast_job, forecast_jobs.GAS_FORECAST_SQL),
    (forecast_jobs.gas_forecast_integer_mode, forecast_jobs.INTEGER_MODE_SQL),
    (forecast_jobs.sensor_model_aic, forecast_jobs.MODEL_AIC_SQL),
    (forecast_jobs.sensor_candidate_forecasts, forecast_jobs.CANDIDATE_FORECASTS_SQL),
    (forecast_jobs.sensor_select_order, forecast_jobs.SELECT_ORDER_SQL),
    (forecast_jobs.sensor_forecast_next, forecast_jobs.FORECAST_NEXT_SQL),
    (forecast_jobs.forecast_danger_alert, forecast_jobs.FORECAST_DANGER_ALERT_SQL),
    (forecast_jobs.sensor_fit_ma_sweeps, forecast_jobs.FIT_MA_SWEEPS_SQL),
    (forecast_jobs.forecast_error_summary, forecast_jobs.ERROR_SUMMARY_SQL),
    (gas_jobs.readings_validation_quarantine, gas_jobs.VALIDATION_SQL),
    (gas_jobs.global_rank_readings, gas_jobs.GLOBAL_RANK_READINGS_SQL),
    (gas_jobs.top_readings_per_sensor, gas_jobs.TOP_READINGS_SQL),
    (gas_jobs.sensor_gap_report, gas_jobs.SENSOR_GAP_REPORT_SQL),
    (gas_jobs.reading_arrival_lag, gas_jobs.ARRIVAL_LAG_SQL),
    (gas_jobs.danger_episodes_job, gas_jobs.DANGER_EPISODES_SQL),
    (gas_jobs.sensor_calibration_job, gas_jobs.SENSOR_CALIBRATION_SQL),
    (cell_jobs.cell_history_job, cell_jobs.CELL_HISTORY_SQL),
    (rating_jobs.recommender_holdout_job, rating_jobs.HOLDOUT_SQL),
    (cell_jobs.create_cell_table_job, cell_jobs.CREATE_CELL_TABLE_SQL),
    (cell_jobs.row_counter_job, cell_jobs.ROW_COUNTER_SQL),
    (cell_jobs.scan_cells_selection, cell_jobs.SCAN_CELLS_SQL),
    (cell_jobs.cells_latest_version, cell_jobs.CELLS_LATEST_SQL),
    (cell_jobs.cell_family_map_view, cell_jobs.FAMILY_MAP_SQL),
    (rating_jobs.rating_preferences, rating_jobs.RATING_PREFERENCES_SQL),
    (rating_jobs.item_deviations, rating_jobs.ITEM_DEVIATIONS_SQL),
    (rating_jobs.predict_ratings_weighted, rating_jobs.PREDICT_WEIGHTED_SQL),
    (rating_jobs.predict_ratings_unweighted, rating_jobs.PREDICT_UNWEIGHTED_SQL),
    (rating_jobs.slope_one_recommend_job, rating_jobs.RECOMMEND_WEIGHTED_SQL),
    (rating_jobs.slope_one_recommend_unweighted, rating_jobs.RECOMMEND_UNWEIGHTED_SQL),
    (danger_jobs.danger_encode_target, danger_jobs.ENCODE_TARGET_SQL),
    (danger_jobs.danger_hash_features, danger_jobs.HASH_FEATURES_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    c = duckdb.connect()
    for p in glob.glob(os.path.join(sf001, "*.parquet")):
        c.execute(f"create view {os.path.basename(p)[:-8]} as select * from read_parquet('{p}')")
    return c


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, (int, float)) else (2, v) for v in row)


def same_rows(got, want):
    a = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-9):
                    return False
            elif u != v:
                return False
    return True


@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_job_equals_reference_sql(spark, con, sf001, job, sql):
    df = job(spark, sf001)
    rel = con.sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    assert same_rows(df.collect(), rel.fetchall())


def test_approx_distinct_words_within_bound(spark, con, sf001):
    est = text_jobs.approx_distinct_words(spark, sf001).collect()[0]["distinct_words"]
    exact = con.sql(f"select count(*) from ({text_jobs.WORD_COUNT_SQL})").fetchall()[0][0]
    assert abs(est - exact) <= 0.05 * exact
    assert text_jobs.approx_distinct_words(spark, sf001).collect()[0]["distinct_words"] == est


def test_approx_quantiles_rank_error(spark, con, sf001):
    import math

    got = {r["sensor_id"]: r for r in gas_jobs.approx_sensor_value_quantiles(spark, sf001).collect()}
    vals = {}
    for sensor, v in con.sql(
        "select sensor_id, value from (select distinct reading_id, sensor_id, value from gas_readings) "
        "where value is not null and not isnan(value)"
    ).fetchall():
        vals.setdefault(sensor, []).append(v)
    assert set(got) == set(vals)
    for sensor, vs in vals.items():
        vs.sort()
        n = len(vs)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(vs) if v == got[sensor][col]]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n
