"""Tests that sketch-based estimates stay within their documented error bounds."""

from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from spoolwatch.operators.daily import active_engines
from spoolwatch.operators.distributions import PERCENTILES
from spoolwatch.queries import sql
from spoolwatch.queries.fleet import approx_active_engines
from spoolwatch.queries.sensors import approx_sensor_quantiles
from spoolwatch.queries.streams import approx_flooding_engines
from spoolwatch.schemas import MONITORED_SENSORS
from spoolwatch.sources.topics import FolderTopic
from spoolwatch.streaming.sinks import StreamRun
from spoolwatch.streaming.windows import read_flooding_engines, start_flood_detection
from tests import plain
from tests.builders import START_TIME, add_parquet_file, make_message, make_payload
from tests.comparison import to_tuples, run_sql


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    silver_df = plain.read_silver(data_dir)
    groups = {
        (regime, sensor): np.sort(regime_df[sensor].dropna())
        for regime, regime_df in silver_df.groupby("regime")
        for sensor in MONITORED_SENSORS
    }
    result = sorted(to_tuples(approx_sensor_quantiles(spark, data_dir)))
    assert [row[:3] for row in result] == sorted(
        (*key, p) for key in groups for p in PERCENTILES
    )
    for regime, sensor, percentile, count, estimate in result:
        values = groups[regime, sensor]
        ranks = np.flatnonzero(values == estimate) + 1
        assert count == len(values)
        assert np.abs(ranks - count * percentile / 100).min() <= 0.001 * count + 1


def test_active_engine_estimates_are_close_to_exact_counts(spark, data_dir):
    statement = f"WITH {sql.SILVER_CTE} SELECT processed_at::DATE, engine_id, label <> 'NORMAL' FROM silver"
    readings = to_tuples(run_sql(statement, data_dir))
    result = to_tuples(approx_active_engines(spark, data_dir))
    assert {row[0]: row[1] for row in result} == Counter(day for day, _, _ in readings)
    for report_date, _, *estimates in result:
        exact_engine_sets = [
            {engine for day, engine, _ in readings if day == report_date},
            {
                engine
                for day, engine, is_anomalous in readings
                if day == report_date and is_anomalous
            },
            {
                engine
                for day, engine, _ in readings
                if report_date - timedelta(days=6) <= day <= report_date
            },
        ]
        assert estimates == pytest.approx(
            [len(engines - {None}) for engines in exact_engine_sets], rel=0.05, abs=2
        )


def test_active_engine_estimates_stay_accurate_at_high_cardinality(spark):
    silver_df = spark.range(400_000).selectExpr(
        "id AS engine_id",
        "TIMESTAMP_NTZ '2025-01-01' + make_dt_interval(int(id % 2)) AS processed_at",
        *(f"double(NULL) AS {sensor}" for sensor in MONITORED_SENSORS),
    )
    first_day, second_day = sorted(to_tuples(active_engines(silver_df)))
    assert first_day[2:] + second_day[2:] == pytest.approx(
        (200_000, 0, 200_000, 200_000, 0, 400_000), rel=0.03
    )


def assert_heavy_hitters(result_df, exact_counts):
    hourly_totals = Counter()
    for (hour, _), count in exact_counts.items():
        hourly_totals[hour] += count
    reported = {
        (hour, engine): (estimate, total)
        for hour, engine, estimate, total in to_tuples(result_df)
    }
    assert {
        key
        for key, count in exact_counts.items()
        if count > 0.01 * hourly_totals[key[0]]
    } <= set(reported)
    for key, (estimate, total) in reported.items():
        assert total == hourly_totals[key[0]]
        assert exact_counts[key] >= 0.005 * total >= abs(estimate - exact_counts[key])


def test_flooding_engines_are_reported(spark, data_dir):
    messages_with_engine_id = [
        row for row in plain.read_messages(data_dir) if row["engine_id"] is not None
    ]
    exact_counts = Counter(
        (row["sent_at"].replace(minute=0, second=0, microsecond=0), row["engine_id"])
        for row in messages_with_engine_id
    )
    assert_heavy_hitters(approx_flooding_engines(spark, data_dir), exact_counts)


def test_flood_sketch_stays_accurate_over_capacity_and_across_restart(spark, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    stream_config = StreamRun.backlog(f"{tmp_path}/checkpoint")
    batches = [
        [*range(100, 10_000), *[1] * 110, *[2] * 40],
        [*[1] * 110, *[2] * 40, *range(10_000, 20_000)],
    ]
    for engines in batches:
        add_parquet_file(
            topic.path,
            "topic_messages",
            [make_message(0, make_payload(engine)) for engine in engines],
        )
        start_flood_detection(
            topic.stream(), f"{tmp_path}/floods", stream_config
        ).awaitTermination()
    exact_counts = Counter(
        (START_TIME, engine) for engines in batches for engine in engines
    )
    assert_heavy_hitters(
        read_flooding_engines(spark, f"{tmp_path}/floods"), exact_counts
    )
