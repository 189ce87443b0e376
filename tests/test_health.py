"""Boundary tests for anomaly labels, health statuses and the engine health aggregation."""

from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest

from spoolwatch.operators import reports
from spoolwatch.operators.health import (
    engine_health,
    finalize_health,
    health_totals,
    merge_totals,
)
from spoolwatch.policy import DEFAULT_POLICY, HealthPolicy, Rule
from spoolwatch.sources.dataset import Dataset
from spoolwatch.sources.tables import read_silver
from tests.builders import INF, NAN, add_parquet_file, make_reading, make_silver_df
from tests.comparison import assert_same_rows, to_tuples

LABEL_CASES = [
    (643.0, 553.0, 522.0, "NORMAL"),
    (643.01, 552.0, 523.0, "HIGH_TEMPERATURE"),
    (643.0, 552.99, 523.0, "LOW_PRESSURE"),
    (643.0, 553.0, 522.01, "HIGH_FUEL_FLOW"),
    (None, 552.0, 521.0, "LOW_PRESSURE"),
    (None, None, None, "NORMAL"),
    (NAN, 554.0, 521.0, "HIGH_TEMPERATURE"),
    (-INF, NAN, 521.0, "NORMAL"),
]


def test_first_matching_rule_labels_a_reading(spark):
    readings = [
        make_reading(
            cycle=cycle,
            temperature_sensor=t,
            pressure_sensor=p,
            fuel_flow_sensor=f,
            anomaly_status="OLD",
        )
        for cycle, (t, p, f, _) in enumerate(LABEL_CASES)
    ]
    labelled_df = reports.get_reading_labels(make_silver_df(spark, readings)).select(
        "cycle", "display_anomaly_status"
    )
    assert_same_rows(
        labelled_df, [(cycle, case[-1]) for cycle, case in enumerate(LABEL_CASES)]
    )


def test_anomaly_filter_keeps_nan_rows_omitted_from_parquet_statistics(spark, tmp_path):
    path = add_parquet_file(
        tmp_path,
        "silver_readings",
        [make_reading(), make_reading(temperature_sensor=NAN)],
    )
    temperature_policy = HealthPolicy(DEFAULT_POLICY.rules[:1])
    assert read_silver(spark, path).filter(temperature_policy.is_anomaly()).count() == 1


def test_status_depends_on_anomaly_count_and_rounded_max_temperature(spark):
    cases = [
        (5, 643.5, "HEALTHY"),
        (1, 643.504, "HEALTHY"),
        (1, 643.505, "WARNING"),
        (1, NAN, "WARNING"),
        (6, 642.0, "WARNING"),
        (20, 650.0, "WARNING"),
        (21, 642.0, "CRITICAL"),
        (1, None, "HEALTHY"),
    ]
    readings = [
        make_reading(engine, temperature_sensor=max_temperature, pressure_sensor=500.0)
        for engine, (anomaly_count, max_temperature, _) in enumerate(cases)
        for _ in range(anomaly_count)
    ]
    health_df = engine_health(make_silver_df(spark, readings)).select(
        "engine_id", "health_status"
    )
    assert_same_rows(
        health_df, [(engine, case[-1]) for engine, case in enumerate(cases)]
    )


def test_means_match_exact_decimal_arithmetic(spark):
    rng = Random(3)
    groups = [
        [1.005],
        [-1.005],
        [642.1, 642.11],
        [0.1, 0.2, 0.015],
        [99999.995, 99999.995],
    ]
    groups += [
        [round(rng.uniform(-700, 700), rng.choice([1, 2, 3, 9])) for _ in range(2)]
        for _ in range(300)
    ]
    groups += [[100000093.86, 100000028.35], [1e19, 0.015, -1e19], [-1e8, 0.01]]
    groups += [
        [round(rng.uniform(-1, 9) * 10 ** rng.randint(8, 12), 2) for _ in range(2)]
        for _ in range(300)
    ]
    readings = [
        make_reading(engine, rpm_sensor=value)
        for engine, values in enumerate(groups)
        for value in values
    ]
    means = (
        sum(Decimal(repr(value)) for value in values) / len(values) for values in groups
    )
    expected = [float(mean.quantize(Decimal("0.01"), ROUND_HALF_UP)) for mean in means]
    health_df = engine_health(make_silver_df(spark, readings).repartition(5))
    assert sorted(to_tuples(health_df.select("engine_id", "avg_rpm"))) == list(
        enumerate(expected)
    )


def test_means_use_floating_point_semantics_for_extreme_values(spark):
    groups = [
        [1.0, NAN],
        [1.0, INF],
        [INF, -INF],
        [None, None],
        [None, 2.0],
        [1e300, 0.0],
        [1e20, 3.0, -1e20],
    ]
    readings = [
        make_reading(engine, rpm_sensor=value)
        for engine, values in enumerate(groups)
        for value in values
    ]
    health_df = engine_health(make_silver_df(spark, readings)).select(
        "engine_id", "avg_rpm"
    )
    assert_same_rows(health_df, enumerate([NAN, INF, NAN, None, 2.0, 5e299, 1.0]))


def test_merged_partial_totals_match_full_aggregation(spark, awkward_dir):
    silver_df = Dataset(spark, awkward_dir).silver
    partial_totals_df = health_totals(
        silver_df, by=["engine_id", "anomaly_status"]
    ).drop("anomaly_status")
    assert_same_rows(
        finalize_health(merge_totals(partial_totals_df)), engine_health(silver_df)
    )


def test_custom_policy_overrides_anomaly_rules_and_thresholds(spark):
    rpm_rules = (
        Rule("rpm_sensor", ">", 48, "OFF_BAND"),
        Rule("rpm_sensor", "<", 46, "OFF_BAND"),
    )
    policy = HealthPolicy(rpm_rules, critical_anomalies=1, warning_anomalies=0)
    gold_df = engine_health(
        make_silver_df(
            spark, [make_reading(rpm_sensor=rpm) for rpm in (45.0, 47.0, 49.0)]
        ),
        policy,
    )
    assert to_tuples(reports.build_anomaly_table(gold_df, policy)) == [
        (1, 1, 2, 2, "CRITICAL")
    ]
    assert to_tuples(reports.build_anomaly_series(gold_df, policy)) == [
        (1, "OFF_BAND", 2)
    ]


@pytest.mark.parametrize(
    ("sensor", "comparison"), [("cycle", ">"), ("rpm_sensor", ">=")]
)
def test_rule_rejects_unsupported_sensor_or_comparison(sensor, comparison):
    with pytest.raises(ValueError, match="must be one of"):
        Rule(sensor, comparison, 1.0, "ODD")


def test_reports_are_ordered_with_nulls_last(spark):
    silver_df = make_silver_df(
        spark, [make_reading(e, c) for e in (9, None, 4) for c in (2, None, 1)]
    ).repartition(3)
    gold_df = engine_health(silver_df)
    assert [row[0] for row in to_tuples(reports.health_table(gold_df))] == [4, 9, None]
    assert [row[0] for row in to_tuples(reports.build_anomaly_table(gold_df))] == [
        4,
        9,
        None,
    ]
    assert to_tuples(reports.list_engines(silver_df)) == [(4,), (9,)]
    assert [
        row[:2] for row in to_tuples(reports.get_temperature_trend(silver_df, 9))
    ] == [(9, 1), (9, 2), (9, None)]
