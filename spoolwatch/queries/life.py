"""Queries for degradation, survival and remaining useful life of the units in the raw files."""

from pyspark.sql import DataFrame, SparkSession

from spoolwatch.models import lifetimes, prognosis
from spoolwatch.models.fault_modes import discover_fault_modes
from spoolwatch.models.wear import health_index
from spoolwatch.operators.records import TRAIN, scan_records
from spoolwatch.operators.sensor_study import compute_wear_curves
from spoolwatch.queries import sql
from spoolwatch.sources.dataset import Dataset


def sensor_wear_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each of the 21 sensors by regime and bucketed cycles to failure."""
    dataset = Dataset(spark, data_dir)
    return compute_wear_curves(scan_records(dataset.files, dataset.lines, [TRAIN]))


SENSOR_WEAR_CURVES_SQL = f"""
    WITH {sql.HISTORIES_CTE}, cells AS (
        SELECT file_id, unit_no, regime, (last_cycle::BIGINT - cycle) // 10 * 10 AS life_band, {sql.UNPIVOT_SENSORS}
        FROM histories WHERE kind = 'train' AND regime IS NOT NULL
    )
    SELECT regime, sensor_no, life_band, count(*) AS value_count,
           count(DISTINCT (file_id, unit_no)) AS unit_count,
           min(value) AS min_value, avg(value) AS mean_value, max(value) AS max_value
    FROM cells WHERE value IS NOT NULL GROUP BY ALL
"""


def survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve over engine age for each subset."""
    dataset = Dataset(spark, data_dir)
    return lifetimes.survival_curve(scan_records(dataset.files, dataset.lines))


SURVIVAL_CURVE_SQL = f"""
    WITH {sql.RECORDS_CTE}, units AS (
        SELECT subset, kind, max(cycle) AS age FROM records WHERE unit_no IS NOT NULL
        GROUP BY subset, kind, file_id, unit_no HAVING age > 0
    ), ages AS (
        SELECT subset, age, sum(count(*)) OVER (PARTITION BY subset ORDER BY age DESC)::BIGINT AS at_risk,
               count(*) FILTER (kind = 'train') AS failure_count
        FROM units GROUP BY subset, age
    )
    SELECT *, product(1 - failure_count / at_risk) OVER (PARTITION BY subset ORDER BY age) AS survival
    FROM ages WHERE failure_count > 0
"""


def weibull_life_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Weibull lifetime distribution per subset to help schedule overhauls."""
    dataset = Dataset(spark, data_dir)
    return lifetimes.weibull_fit(scan_records(dataset.files, dataset.lines))


def health_index_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a regime-independent health index per unit and cycle, from 1 (new) to 0 (failed)."""
    dataset = Dataset(spark, data_dir)
    return health_index(scan_records(dataset.files, dataset.lines))


def remaining_life_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test unit's remaining useful life and include the actual value where known."""
    dataset = Dataset(spark, data_dir)
    return prognosis.remaining_life(
        scan_records(dataset.files, dataset.lines), dataset.life_labels
    )


def failure_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of failure within 30 cycles for each test unit and cycle."""
    dataset = Dataset(spark, data_dir)
    return prognosis.failure_risk(
        scan_records(dataset.files, dataset.lines), dataset.life_labels
    )


def fault_mode_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster run-to-failure units by sensor degradation pattern."""
    dataset = Dataset(spark, data_dir)
    return discover_fault_modes(scan_records(dataset.files, dataset.lines, [TRAIN]))
