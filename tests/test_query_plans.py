"""Tests for physical plan properties that affect job scalability."""

import re

import pytest

from spoolwatch.operators import reports
from spoolwatch.operators.health import engine_health
from spoolwatch.operators.readings import HAS_KEY, decode_readings, to_silver
from spoolwatch.operators.records import get_latest_records, scan_records
from spoolwatch.queries import fleet, series, silver, topic
from spoolwatch.sources.dataset import Dataset


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def data(spark, sample_dir):
    return Dataset(spark, sample_dir)


def test_engine_health_uses_partial_aggregation_with_one_scan_and_one_shuffle(
    data, plan_of
):
    plan = plan_of(engine_health(data.silver))
    assert (
        plan.count("FileScan"),
        plan.count("Exchange"),
        plan.count("HashAggregate"),
    ) == (1, 1, 2)


def test_reports_prune_unused_columns(data, plan_of):
    (schema,) = re.findall(
        "ReadSchema: .*",
        plan_of(reports.fleet_totals(engine_health(data.silver)), "formatted"),
    )
    assert not re.search(
        "cycle|rpm_sensor|op_setting|anomaly_status|processed_at", schema
    )


def test_engine_filter_is_pushed_down_to_scan(data, plan_of):
    assert "EqualTo(engine_id,7)" in plan_of(
        reports.get_temperature_trend(data.silver, 7), "formatted"
    )


def test_top_n_limit_is_applied_before_shuffle(data, plan_of):
    assert "TakeOrderedAndProject" in plan_of(reports.recent_readings(data.silver))
    assert re.search(
        "WindowGroupLimit.*Partial", plan_of(reports.latest_snapshot(data.silver))
    )


def test_filters_do_not_duplicate_parsing_expressions(data, plan_of):
    readings_df = to_silver(decode_readings(data.topic.read()))
    filtered_df = readings_df.filter(HAS_KEY).filter("anomaly_status != 'NORMAL'")
    assert plan_of(filtered_df).count("from_json") == plan_of(readings_df).count(
        "from_json"
    )
    assert (
        plan_of(get_latest_records(scan_records(data.files, data.lines))).count(
            "regexp_extract_all"
        )
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        series.rolling_temperature_stats,
        series.smoothed_temperature,
        series.temperature_gap_fill,
        silver.cycle_gaps,
        silver.late_readings,
        silver.stuck_sensors,
        fleet.anomaly_episodes,
        topic.topic_offset_audit,
    ],
)
def test_window_queries_partition_by_block_and_run_in_jvm(
    spark, sample_dir, plan_of, query
):
    plan = plan_of(query(spark, sample_dir))
    outer_window_spec = re.search(
        r"windowspecdefinition\((.*?)specifiedwindowframe", plan
    )[1]
    assert re.search("_block|_part", outer_window_spec)
    assert not re.search(
        "Python|CartesianProduct|BroadcastNestedLoopJoin|SinglePartition", plan
    )
