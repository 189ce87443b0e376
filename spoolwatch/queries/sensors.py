"""Queries for sensor distributions, correlations and outlier detection."""

from pyspark.sql import DataFrame, SparkSession

from spoolwatch.models import regime_models
from spoolwatch.models.components import principal_components
from spoolwatch.models.conditions import cluster_conditions
from spoolwatch.models.peers import similar_engines
from spoolwatch.operators import distributions, sensor_study
from spoolwatch.operators.records import TRAIN, scan_records
from spoolwatch.queries import sql
from spoolwatch.sources.dataset import Dataset


def fleet_temperature_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet temperature percentile bands by regime and engine age."""
    return distributions.temperature_bands(Dataset(spark, data_dir).silver)


FLEET_TEMPERATURE_BANDS_SQL = f"""
    WITH {sql.FINITE_VALUES_CTE}
    SELECT regime, 10 * floor(cycle / 10)::BIGINT AS age_band, count(DISTINCT engine_id) AS engine_count,
           count(*) AS reading_count, quantile_cont(value, 0.05) AS p05, quantile_cont(value, 0.5) AS p50,
           quantile_cont(value, 0.95) AS p95
    FROM finite_values WHERE {sql.HAS_READING_KEY} AND regime IS NOT NULL AND sensor = 'temperature_sensor'
    GROUP BY ALL HAVING engine_count >= 5
"""


def regime_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensor outliers within each regime using the median absolute deviation (MAD)."""
    return distributions.regime_outliers(Dataset(spark, data_dir).silver)


REGIME_OUTLIERS_SQL = f"""
    WITH {sql.FINITE_VALUES_CTE}, centred AS (
        SELECT *, median(value) OVER (PARTITION BY regime, sensor) AS regime_median
        FROM finite_values WHERE regime IS NOT NULL
    ), spread AS (
        SELECT *, median(abs(value - regime_median)) OVER (PARTITION BY regime, sensor) AS mad FROM centred
    )
    SELECT engine_id, cycle, regime, sensor, value AS sensor_value, regime_median,
           (value - regime_median) / (1.4826 * mad) AS score
    FROM spread WHERE mad > 0 AND abs(score) > 5
"""


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles per sensor and regime to help set thresholds."""
    return distributions.approximate_quantiles(Dataset(spark, data_dir).silver)


def clipped_control_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three-sigma control limits per regime and sensor, iteratively removing outliers until none remain."""
    return distributions.control_limits(Dataset(spark, data_dir).silver)


def operating_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the six operating regimes by clustering the operating settings."""
    return cluster_conditions(Dataset(spark, data_dir).silver)


def similar_engine_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each engine's five nearest neighbours by sensor behaviour within each regime."""
    return similar_engines(Dataset(spark, data_dir).silver)


def sensor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all 21 sensors per subset and regime to show which are constant, missing or informative."""
    dataset = Dataset(spark, data_dir)
    return sensor_study.profile_sensors(scan_records(dataset.files, dataset.lines))


SENSOR_PROFILE_SQL = f"""
    WITH {sql.RECORDS_CTE}
    SELECT subset, regime, sensor_no, count(value) AS value_count, count(*) - count(value) AS null_count,
           count(DISTINCT value) AS distinct_count, min(value) AS min_value, max(value) AS max_value,
           avg(value) AS mean_value, stddev_samp(value) AS stddev_value
    FROM (SELECT subset, regime, {sql.UNPIVOT_SENSORS} FROM records WHERE regime IS NOT NULL) GROUP BY ALL
"""


def sensor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise sensor correlations within each regime to identify redundant sensors."""
    dataset = Dataset(spark, data_dir)
    return sensor_study.sensor_correlations(scan_records(dataset.files, dataset.lines))


SENSOR_CORRELATIONS_SQL = f"""
    WITH {sql.RECORDS_CTE}, cells AS (
        SELECT file_id, line_no, regime, {sql.UNPIVOT_SENSORS} FROM records WHERE regime IS NOT NULL
    )
    SELECT regime, a.sensor_no AS sensor_a, b.sensor_no AS sensor_b, count(a.value + b.value) AS pair_count,
           IF(regr_sxx(a.value, b.value) > 0 AND regr_syy(a.value, b.value) > 0, corr(a.value, b.value), NULL)
               AS correlation
    FROM cells a JOIN cells b USING (file_id, line_no, regime) WHERE a.sensor_no < b.sensor_no GROUP BY ALL
"""


def sensor_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top two principal components of within-regime sensor variation."""
    dataset = Dataset(spark, data_dir)
    return principal_components(scan_records(dataset.files, dataset.lines))


def multivariate_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each engine's readings for anomalies against the four sensors' early-life joint distribution."""
    dataset = Dataset(spark, data_dir)
    model = regime_models.fit_normal_behaviour(
        scan_records(dataset.files, dataset.lines, [TRAIN])
    )
    return regime_models.anomaly_scores(dataset.silver, model)
