"""Boundary tests for the queries, using small inputs with hand-computed expected results."""

import pytest

from spoolwatch.queries.catalogue import all_queries
from tests.builders import (
    INF,
    NAN,
    file,
    line,
    make_message,
    minutes_after_start,
    make_line_rows,
    make_payload,
    make_reading,
    write_tables,
)
from tests.comparison import assert_same_rows, to_tuples

MICROS_PER_MINUTE = 60_000_000


@pytest.fixture
def query(spark, tmp_path):
    """Return a function that runs a named query on the given readings and other tables."""

    def run_query(name, readings=(), **tables):
        return all_queries()[name](
            spark, write_tables(tmp_path, silver_readings=readings, **tables)
        )

    return run_query


def low(engine_id, cycle, minute=0, **columns):
    """Build a reading with low pressure."""
    return make_reading(engine_id, cycle, minute, pressure_sensor=500.0, **columns)


def make_threshold_rule(rule_id, priority, threshold, label, sensor="rpm_sensor"):
    """Build a rule in rule set "s" that matches values above ``threshold``."""
    columns = {
        "sensor": sensor,
        "comparison": ">",
        "threshold": threshold,
        "label": label,
    }
    return {"rule_id": rule_id, "rule_set": "s", "priority": priority, **columns}


def test_attention_list_ranks_by_distinct_recent_anomalous_cycles(query):
    readings = [
        *(low(1, cycle) for cycle in range(50, 72)),
        make_reading(1, 100),
        *[low(2, 5), low(2, 6)] * 3,
    ]
    readings += [*[low(3, 1)] * 5, *[low(None, 1)] * 30, *[low(4, None)] * 6]
    expected = [
        (1, 2, "WARNING", 6, 2, 6),
        (2, 1, "CRITICAL", 100, 1, 22),
        (3, 4, "WARNING", None, 0, 6),
    ]
    assert_same_rows(query("attention_list", readings), expected)


def test_engine_is_stale_after_more_than_a_day_without_readings_or_messages(query):
    readings = [
        make_reading(1, 1, 3000),
        make_reading(2, 1, 1560),
        make_reading(3, 7, 1559),
        make_reading(4, 1, 0),
        make_reading(None, 1, 0),
    ]
    result_df = query(
        "silent_engines", readings, topic_messages=[make_message(0, make_payload(4))]
    )
    assert_same_rows(result_df, [(3, minutes_after_start(1559), 24, 7, "HEALTHY")])


def test_anomaly_episodes_end_at_normal_or_missing_cycle(query):
    readings = [low(1, cycle) for cycle in (1, 2, 3, 5, 6, 8, 9)] + [make_reading(1, 4)]
    readings += [
        make_reading(1, 2, temperature_sensor=642.5),
        make_reading(1, 10, temperature_sensor=INF),
    ]
    assert_same_rows(
        query("anomaly_episodes", readings),
        [(1, 1, 3, 3, 642.5, False), (1, 8, 10, 3, 642.0, True)],
    )


def test_reports_gaps_only_between_observed_cycles(query):
    readings = [make_reading(1, cycle) for cycle in (5, 5, 6, 8, 9000, None)] + [
        make_reading(None, 1),
        make_reading(None, 9),
    ]
    assert_same_rows(query("cycle_gaps", readings), [(1, 7, 7, 1), (1, 9, 8999, 8991)])


def test_late_readings_exclude_replays_and_same_batch_cycles(query):
    readings = [
        make_reading(1, cycle, minute)
        for cycle, minute in [(1, 0), (1, 50), (2, 9), (3, 7), (4, 4), (5, 4)]
    ]
    expected = [
        (1, 2, minutes_after_start(9), minutes_after_start(4), 5 * MICROS_PER_MINUTE),
        (1, 3, minutes_after_start(7), minutes_after_start(4), 3 * MICROS_PER_MINUTE),
    ]
    assert_same_rows(query("late_readings", readings), expected)


def test_sensor_is_stuck_when_constant_for_five_consecutive_cycles(query):
    readings = [
        make_reading(1, cycle, temperature_sensor=600.0 + cycle, pressure_sensor=None)
        for cycle in (1, 2, 4, 5, 7, 8, 9, 10)
    ]
    readings += [
        make_reading(1, 3, fuel_flow_sensor=NAN, rpm_sensor=rpm)
        for rpm in (47.0, 46.0, INF)
    ]
    assert_same_rows(
        query("stuck_sensors", readings), [(1, "rpm_sensor", 1, 5, 5, 47.0)]
    )


def test_refresh_includes_only_strictly_earlier_readings(query):
    readings = [*[low(1, 1, 14)] * 6, make_reading(None, 1, 15), *[low(1, 2, 60)] * 15]
    expected = [
        (minutes_after_start(15), 6, 0, 1, 0),
        (minutes_after_start(30), 7, 0, 1, 1),
        (minutes_after_start(75), 22, 1, 0, 1),
    ]
    assert_same_rows(query("fleet_health_by_refresh", readings), expected)


def test_survival_curve_treats_running_units_as_censored(query):
    lines = make_line_rows(
        1, [line(1, 10), line(2, 20), line(2, 5), line(3, 0)]
    ) + make_line_rows(2, [line(1, 10), line(2, 30)])
    result_df = query(
        "survival_curve", source_files=[file(1), file(2, "test")], raw_lines=lines
    )
    assert_same_rows(result_df, [("a", 10, 4, 1, 0.75), ("a", 20, 2, 1, 0.375)])


def test_backtest_applies_first_matching_rule_in_large_rule_set(query):
    rules = [
        make_threshold_rule(rule_id, 0, 1000.0 + rule_id, "NEVER")
        for rule_id in range(10, 1010)
    ]
    rules += [
        make_threshold_rule(3, 1, 48.0, "LATER"),
        make_threshold_rule(2, 1, 49.0, "FIRST"),
        make_threshold_rule(1, 0, 0.0, "UNKNOWN", sensor="cycle"),
    ]
    readings = [
        *[make_reading(1, rpm_sensor=50.0)] * 20,
        make_reading(1, rpm_sensor=49.0),
        make_reading(2, rpm_sensor=48.0),
    ]
    result_df = query("rule_set_backtest", readings, threshold_rules=rules)
    assert_same_rows(
        result_df,
        [("s", "FIRST", 20, 1, 1), ("s", "LATER", 1, 1, 1), ("s", "NORMAL", 1, 1, 0)],
    )


def test_outage_requires_gap_over_15_minutes(query):
    result_df = query(
        "ingest_outages", [make_reading(at=minute) for minute in (0, 15, 31, 31)]
    )
    assert_same_rows(
        result_df,
        [(minutes_after_start(15), minutes_after_start(31), 16 * MICROS_PER_MINUTE, 2)],
    )


@pytest.mark.parametrize(
    ("ground", "adjusted"), [([make_reading(2)], (0, "HEALTHY")), ([], (None, None))]
)
def test_regime_adjustment_marks_steady_flight_healthy_only_with_ground_baseline(
    query, ground, adjusted
):
    result_df = query(
        "regime_adjusted_health", [*[low(1, 1, op_setting_1=20.0)] * 21, *ground]
    )
    assert_same_rows(
        result_df.filter("engine_id = 1"), [(1, 21, 21, "CRITICAL", *adjusted)]
    )


TIED_READINGS = [make_reading(1, 5, 1, rpm_sensor=rpm) for rpm in (None, NAN, 50.0)]
TIED_READINGS += [
    make_reading(1, 5, 0, temperature_sensor=700.0),
    make_reading(1, None, 1),
    make_reading(None, 9, 1),
]


def test_snapshot_breaks_ties_by_latest_timestamp_then_highest_value(query):
    assert_same_rows(
        query("latest_snapshot", TIED_READINGS),
        [(1, 5, 642.0, 554.0, NAN, 521.0, "NORMAL", minutes_after_start(1))],
    )


def test_recent_readings_sort_null_keys_last_within_batch(query):
    result_df = query("recent_readings", TIED_READINGS).select(
        "rank_no", "engine_id", "cycle", "rpm_sensor"
    )
    expected = [
        (1, 5, NAN),
        (1, 5, 50.0),
        (1, 5, None),
        (1, None, 47.0),
        (None, 9, 47.0),
        (1, 5, 47.0),
    ]
    assert_same_rows(
        result_df, [(rank, *row) for rank, row in enumerate(expected, start=1)]
    )


@pytest.mark.parametrize("size", [1e160, 5e307, 1e-170])
def test_correlations_and_pca_are_stable_at_extreme_magnitudes(query, size):
    texts = [
        line(sensor_1=n * size, sensor_3=-n * size, sensor_4=n) for n in (-3, 1, 2)
    ]
    tables = {"source_files": [file(1)], "raw_lines": make_line_rows(1, texts)}
    correlations_df = (
        query("sensor_correlations", **tables)
        .dropna()
        .select("sensor_a", "sensor_b", "correlation")
    )
    assert_same_rows(correlations_df, [(1, 3, -1.0), (1, 4, 1.0), (3, 4, -1.0)])
    first_component_df = query("sensor_principal_components", **tables).filter(
        "component_no = 1"
    )
    assert_same_rows(
        first_component_df.selectExpr("sensor_no", "loading * loading"),
        [(n, 1 / 3) for n in (1, 3, 4)],
    )


def test_every_finite_point_is_clustered(query):
    values = [-1.7e308, 0.0, 0.001, 1e150, 1.7e308]
    result_df = query(
        "operating_regime_clusters",
        [make_reading(op_setting_2=value) for value in values] * 3,
    )
    assert_same_rows(
        result_df,
        [(n, 0.0, value, 100.0, 3, 0.0) for n, value in enumerate(values, start=1)],
    )


def test_remaining_life_model_fits_long_lifetimes_despite_corrupt_cycle(query):
    training_lines = [
        line(unit, cycle) for unit in range(4) for cycle in range(10, 3001, 10)
    ] + [line(0, 2**31 - 1)]
    lines = make_line_rows(1, training_lines) + make_line_rows(
        2, [line(1, 100), line(2, 1000)]
    )
    predictions_df = query(
        "remaining_life_model", source_files=[file(1), file(2, "test")], raw_lines=lines
    )
    newer_unit, older_unit = sorted(to_tuples(predictions_df))
    assert 2000 < newer_unit[3] < 4000 and 1200 < older_unit[3] < 2500
