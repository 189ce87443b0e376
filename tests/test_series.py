"""Tests for recurrences and forecasts over long series, checked against plain Python implementations."""

import statistics
from itertools import accumulate
from random import Random

import pytest

from spoolwatch.models.forecast import backtest_forecast
from spoolwatch.operators.drift import drift_onset
from spoolwatch.operators.trends import with_ewma, build_temperature_points
from spoolwatch.queries.series import (
    ROLLING_TEMPERATURE_STATS_SQL,
    rolling_temperature_stats,
    temperature_forecast,
)
from spoolwatch.scaling.lookup import BROADCAST_BYTES_SETTING, GROUP_ROWS_SETTING
from tests import plain
from tests.builders import INF, NAN, make_reading, make_df, write_tables
from tests.comparison import assert_matches_sql, assert_same_rows, to_tuples
from tests.plan_metrics import sum_plan_metric

POINT_SCHEMA = "engine_id BIGINT, regime BIGINT, cycle INT, temperature DOUBLE"


def make_points_df(spark, series):
    return make_df(
        spark,
        POINT_SCHEMA,
        [(engine, 0, *point) for engine, points in series.items() for point in points],
    )


@pytest.fixture(scope="module")
def series():
    """Return drifting series of varying density: many, few or one point per block."""
    rng = Random(9)
    shapes = [
        (9000, 1),
        (4000, 5000),
        *[(90, step) for step in (1, 300, 1100, 5000) for _ in range(10)],
    ]
    return {
        engine: [
            ((i - 10) * step, 642 + rng.gauss(0, 0.3) + 0.4 * i / length)
            for i in range(length)
        ]
        for engine, (length, step) in enumerate(shapes)
    }


def test_rolling_stats_shuffle_readings_only_once(spark, with_settings, tmp_path):
    data_dir = write_tables(
        tmp_path,
        silver_readings=[
            make_reading(engine, c) for engine in (1, 2) for c in range(5000)
        ],
    )
    with with_settings({"spark.sql.adaptive.enabled": False}):
        stats = rolling_temperature_stats(spark, data_dir)
        assert len(stats.collect()) == 10_000
        # A reused exchange reports its shuffle metrics again, so subtract them to avoid double counting.
        written, reused = (
            sum_plan_metric(stats, "shuffleRecordsWritten", node)
            for node in ("Exchange", "Reused")
        )
        assert 10_000 <= written - reused < 10_100


def test_heavily_duplicated_cycles_are_averaged_before_block_shuffle(
    spark, with_settings
):
    readings = spark.range(0, 4000, 1, 4).selectExpr(
        "1L AS engine_id",
        "int(id % 2) AS cycle",
        "0D AS op_setting_1",
        "double(640 + id % 4) AS temperature_sensor",
    )
    with with_settings({GROUP_ROWS_SETTING: 100, "spark.sql.adaptive.enabled": False}):
        points = build_temperature_points(readings, in_blocks=True)
        assert sorted(points.collect()) == [(1, 0, 0, 641.0), (1, 0, 1, 642.0)]
        assert sum_plan_metric(points, "shuffleRecordsWritten") < 20


@pytest.mark.parametrize(
    "settings",
    [{}, {GROUP_ROWS_SETTING: 5}, {GROUP_ROWS_SETTING: 5, BROADCAST_BYTES_SETTING: 0}],
)
def test_rolling_stats_handle_nulls_duplicates_and_gaps(
    spark, with_settings, tmp_path, settings
):
    cycles = [
        None,
        -(2**31),
        -1,
        0,
        8,
        9,
        4087,
        4095,
        4096,
        4104,
        4105,
        8190,
        8230,
        50_000,
        2**31 - 1,
    ]
    readings = [
        make_reading(
            engine, cycle, op_setting_1=setting, temperature_sensor=temperature
        )
        for engine in (None, 1)
        for setting in (None, NAN, 0.0, 10.0)
        for idx, cycle in enumerate(cycles)
        for temperature in (
            None,
            NAN,
            INF,
            *(640.0 + idx, 640.0 + idx, 650.5)[: 1 + idx % 3],
        )
    ]
    data_dir = write_tables(tmp_path, silver_readings=readings)
    with with_settings(settings):
        assert_matches_sql(
            rolling_temperature_stats(spark, data_dir),
            ROLLING_TEMPERATURE_STATS_SQL,
            data_dir,
        )


def test_rolling_stats_are_empty_for_empty_input(spark, empty_dir):
    assert_matches_sql(
        rolling_temperature_stats(spark, empty_dir),
        ROLLING_TEMPERATURE_STATS_SQL,
        empty_dir,
    )


@pytest.mark.parametrize("alpha", [0.2, 0.99])
def test_ewma_matches_sequential_recurrence(spark, series, alpha):
    expected = []
    for engine, points in series.items():
        smoothed = accumulate(
            (t for _, t in points), lambda acc, t: alpha * t + (1 - alpha) * acc
        )
        expected += [
            (engine, 0, *point, value) for point, value in zip(points, smoothed)
        ]
    assert_same_rows(with_ewma(make_points_df(spark, series), alpha), expected)


def test_ewma_preserves_constant_series(spark):
    smoothed = with_ewma(
        make_points_df(spark, {1: [(cycle, 642.37) for cycle in range(3000)]})
    )
    assert to_tuples(smoothed.select("smoothed").distinct()) == [(642.37,)]


def test_drift_onset_matches_sequential_cusum(spark, series):
    expected = []
    for engine, points in series.items():
        baseline = [t for _, t in points[:20]]
        mean = statistics.mean(baseline)
        stddev = statistics.stdev(baseline)
        cusum, onset = 0.0, None
        for cycle, temperature in points[20:]:
            cusum = max(0.0, cusum + temperature - mean - stddev / 2)
            if onset is None and cusum > 5 * stddev:
                onset = cycle
        expected.append((engine, 0, len(points), mean, stddev, onset))
    assert_same_rows(drift_onset(make_points_df(spark, series)), expected)


def test_forecast_beats_naive_last_value_baseline(spark, sample_dir):
    key = ["engine_id", "regime"]
    points = (
        plain.read_silver(sample_dir)
        .groupby([*key, "cycle"])
        .temperature_sensor.mean()
        .dropna()
        .reset_index()
    )
    eligible_series = (
        points.groupby(key).filter(lambda rows: len(rows) >= 40).groupby(key)
    )
    holdout = eligible_series.tail(10).assign(
        step=lambda rows: rows.groupby(key).cumcount() + 1
    )
    last_known = (
        eligible_series.nth(-11).set_index(key).temperature_sensor.rename("last_known")
    )
    forecast = temperature_forecast(spark, sample_dir).toPandas()
    joined = forecast.merge(holdout, on=[*key, "cycle"]).join(last_known, on=key)
    assert len(joined) == len(forecast) == len(holdout)
    assert (joined.step_no == joined.step).all()
    assert joined.actual_temperature.tolist() == pytest.approx(
        joined.temperature_sensor.tolist()
    )
    error, naive_error = (
        (joined[c] - joined.actual_temperature).abs().median()
        for c in ("forecast_temperature", "last_known")
    )
    assert error <= 0.8 * naive_error


def test_forecast_ignores_holdout_values_and_is_robust_to_sensor_dropout(spark):
    history = [
        (cycle, 0.0 if cycle == 15 else 640 + cycle / 100) for cycle in range(1, 31)
    ]
    series = {
        engine: history + [(c, holdout) for c in range(31, 41)]
        for engine, holdout in enumerate([0.0, 1e300])
    }
    forecast = (
        backtest_forecast(make_points_df(spark, series | {2: history}))
        .toPandas()
        .sort_values("step_no")
    )
    first, second = (
        rows.forecast_temperature.tolist() for _, rows in forecast.groupby("engine_id")
    )
    assert (
        first
        == second
        == pytest.approx([640 + cycle / 100 for cycle in range(31, 41)], abs=0.02)
    )
