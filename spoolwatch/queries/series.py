"""Per-engine time series queries, indexed by cycle."""

from pyspark.sql import DataFrame, SparkSession

from spoolwatch.models.forecast import backtest_forecast
from spoolwatch.operators import drift, trends
from spoolwatch.queries import sql
from spoolwatch.sources.dataset import Dataset


def rolling_temperature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean, rolling maximum and first difference of each temperature series."""
    return trends.compute_rolling_stats(
        _load_temperature_points(spark, data_dir, in_blocks=True)
    )


ROLLING_TEMPERATURE_STATS_SQL = f"""
    WITH {sql.POINTS_CTE}
    SELECT engine_id, regime, cycle, temperature, count(*) OVER recent AS window_count,
           avg(temperature) OVER recent AS moving_mean, max(temperature) OVER recent AS moving_max,
           temperature - lag(temperature) OVER series AS temperature_change
    FROM points
    WINDOW series AS (PARTITION BY engine_id, regime ORDER BY cycle::BIGINT),
           recent AS (series RANGE 9 PRECEDING)
"""


def temperature_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate temperatures for gaps of up to ten cycles."""
    return trends.interpolate_gaps(_load_temperature_points(spark, data_dir))


TEMPERATURE_GAP_FILL_SQL = f"""
    WITH {sql.POINTS_CTE}
    SELECT a.engine_id, a.regime, missing::INTEGER AS cycle, a.cycle AS cycle_before, b.cycle AS cycle_after,
           (a.temperature * (b.cycle - missing) + b.temperature * (missing - a.cycle)) / (b.cycle - a.cycle)
               AS temperature
    FROM (SELECT *, cycle + unnest(range(1, 11)) AS missing FROM points) a
    JOIN points b ON a.engine_id = b.engine_id AND a.regime = b.regime AND a.point_no + 1 = b.point_no
    WHERE missing < b.cycle AND b.cycle::BIGINT - a.cycle <= 11
"""


def temperature_trend_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each engine's temperature series to at most 50 chart points, preserving peaks."""
    return trends.downsample(Dataset(spark, data_dir).silver)


TEMPERATURE_TREND_DOWNSAMPLE_SQL = f"""
    WITH readings AS (
        SELECT *, min(cycle::BIGINT) OVER engine AS low, max(cycle::BIGINT) OVER engine AS high
        FROM silver_readings WHERE {sql.HAS_READING_KEY} AND isfinite(temperature_sensor)
        WINDOW engine AS (PARTITION BY engine_id)
    )
    SELECT engine_id, (50 * (cycle - low) // (high - low + 1))::INTEGER AS bucket_no,
           min(cycle) AS first_cycle, max(cycle) AS last_cycle, count(*) AS reading_count,
           min(temperature_sensor) AS min_temperature, avg(temperature_sensor) AS mean_temperature,
           max(temperature_sensor) AS max_temperature
    FROM readings GROUP BY ALL
"""


def smoothed_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing (EWMA) to each temperature series to reveal slow drift."""
    return trends.with_ewma(_load_temperature_points(spark, data_dir))


SMOOTHED_TEMPERATURE_SQL = f"""
    WITH {sql.POINTS_CTE}
    SELECT engine_id, regime, cycle, temperature,
           list_reduce(list(temperature) OVER (PARTITION BY engine_id, regime ORDER BY cycle),
                       lambda previous, t: 0.2 * t + 0.8 * previous) AS smoothed
    FROM points
"""


def degradation_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the linear drift per cycle of each of the four sensors, by engine and regime."""
    return drift.degradation_slopes(Dataset(spark, data_dir).silver)


DEGRADATION_SLOPES_SQL = f"""
    WITH {sql.FINITE_VALUES_CTE}
    SELECT engine_id, regime, sensor, count(*) AS reading_count, max(cycle) AS latest_cycle,
           regr_slope(value, cycle) AS slope, avg(value) + slope * (latest_cycle - avg(cycle)) AS fitted_latest
    FROM finite_values WHERE {sql.HAS_READING_KEY} AND regime IS NOT NULL
    GROUP BY engine_id, regime, sensor HAVING count(DISTINCT cycle) >= 10
"""


def temperature_drift_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use CUSUM to detect the cycle at which each engine's temperature drifts above its initial baseline."""
    return drift.drift_onset(_load_temperature_points(spark, data_dir))


TEMPERATURE_DRIFT_ONSET_SQL = f"""
    WITH {sql.POINTS_CTE}, baselines AS (
        SELECT engine_id, regime, count(*) AS point_count,
               avg(temperature) FILTER (point_no <= 20) AS baseline_mean,
               stddev_samp(temperature) FILTER (point_no <= 20) AS baseline_stddev
        FROM points GROUP BY ALL HAVING point_count > 20 AND baseline_stddev > 0.000001
    ), totals AS (
        SELECT *, sum(temperature - baseline_mean - baseline_stddev / 2)
                      OVER (PARTITION BY engine_id, regime ORDER BY cycle) AS total
        FROM points JOIN baselines USING (engine_id, regime) WHERE point_no > 20
    ), sums AS (
        SELECT *, total - least(0, min(total) OVER (PARTITION BY engine_id, regime ORDER BY cycle)) AS reset_sum
        FROM totals
    )
    SELECT engine_id, regime, point_count, baseline_mean, baseline_stddev,
           min(cycle) FILTER (reset_sum > 5 * baseline_stddev) AS onset_cycle
    FROM sums GROUP BY ALL
"""


def temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last ten points of each series from earlier points and return predicted and actual values."""
    return backtest_forecast(_load_temperature_points(spark, data_dir))


def _load_temperature_points(
    spark: SparkSession, data_dir: str, *, in_blocks: bool = False
) -> DataFrame:
    return trends.build_temperature_points(
        Dataset(spark, data_dir).silver, in_blocks=in_blocks
    )
