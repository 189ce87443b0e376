"""Queries for individual dashboard reports and the full report refresh."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spoolwatch.operators import reports
from spoolwatch.operators.health import engine_health
from spoolwatch.plans.dashboard import open_reports, refresh_reports, count_report_rows
from spoolwatch.plans.refresh import read_gold, write_gold
from spoolwatch.queries import sql
from spoolwatch.sources.dataset import Dataset
from spoolwatch.sources.storage import new_workspace_path

_SHOWN = f"engine_id, cycle, {sql.MONITORED_COLUMNS_SQL}, label AS display_anomaly_status, processed_at"


def fleet_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fleet-wide counts of engines, readings, and engines per health status."""
    return reports.fleet_totals(_build_gold(spark, data_dir))


FLEET_TOTALS_SQL = f"""
    WITH {sql.GOLD_CTE}
    SELECT count(DISTINCT engine_id) AS total_engines, (SELECT count(*) FROM silver) AS total_records,
           (SELECT format('{{:,}}', count(*)) FROM silver) AS total_records_text,
           count(*) FILTER (health_status = 'CRITICAL') AS critical_count,
           count(*) FILTER (health_status = 'WARNING') AS warning_count,
           count(*) FILTER (health_status = 'HEALTHY') AS healthy_count
    FROM gold
"""


def health_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count engines per health status, ranked by descending count."""
    return reports.compute_health_distribution(_build_gold(spark, data_dir))


HEALTH_DISTRIBUTION_SQL = f"""
    WITH {sql.GOLD_CTE}
    SELECT health_status, count(*) AS engine_count,
           row_number() OVER (ORDER BY engine_count DESC, health_status)::INTEGER AS rank_no
    FROM gold GROUP BY health_status
"""


def health_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each engine's record count, cycle range, sensor statistics, anomaly count and health status."""
    return reports.health_table(_build_gold(spark, data_dir))


HEALTH_TABLE_SQL = f"""
    WITH {sql.GOLD_CTE}
    SELECT engine_id, total_records, first_cycle, latest_cycle, avg_temperature, max_temperature, avg_pressure,
           avg_rpm, avg_fuel_flow, total_anomaly_count, health_status
    FROM gold ORDER BY engine_id NULLS LAST
"""


def anomaly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each engine's reading count per label, total anomaly count and health status."""
    return reports.build_anomaly_table(_build_gold(spark, data_dir))


ANOMALY_TABLE_SQL = f"""
    WITH {sql.GOLD_CTE}
    SELECT engine_id, normal_count, high_temperature_count, low_pressure_count, high_fuel_flow_count,
           total_anomaly_count, health_status
    FROM gold ORDER BY engine_id NULLS LAST
"""


def anomaly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each engine's three anomaly counts to long format."""
    return reports.build_anomaly_series(_build_gold(spark, data_dir))


ANOMALY_SERIES_SQL = f"""
    WITH {sql.GOLD_CTE}
    SELECT engine_id, unnest(['HIGH_TEMPERATURE', 'LOW_PRESSURE', 'HIGH_FUEL_FLOW']) AS anomaly_label,
           unnest([high_temperature_count, low_pressure_count, high_fuel_flow_count]) AS reading_count
    FROM gold
"""


def reading_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every silver reading using the current rules."""
    return reports.get_reading_labels(Dataset(spark, data_dir).silver)


READING_LABELS_SQL = f"WITH {sql.SILVER_CTE} SELECT {_SHOWN} FROM silver"


def engine_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct engine IDs in silver."""
    return reports.list_engines(Dataset(spark, data_dir).silver)


ENGINE_LIST_SQL = "SELECT DISTINCT engine_id FROM silver_readings WHERE engine_id IS NOT NULL ORDER BY 1"


def temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature by cycle for the engine with the lowest ID."""
    return reports.get_temperature_trend(Dataset(spark, data_dir).silver)


TEMPERATURE_TREND_SQL = """
    SELECT engine_id, cycle, temperature_sensor FROM silver_readings
    WHERE engine_id = (SELECT min(engine_id) FROM silver_readings) ORDER BY cycle NULLS LAST
"""


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reading with the highest cycle for each engine."""
    return reports.latest_snapshot(Dataset(spark, data_dir).silver)


LATEST_SNAPSHOT_SQL = f"""
    WITH {sql.SILVER_CTE} SELECT {_SHOWN} FROM silver WHERE engine_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY engine_id ORDER BY cycle DESC NULLS LAST, processed_at DESC, {sql.SENSORS_DESC_ORDER}
    ) = 1
"""


def recent_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 most recently processed readings."""
    return reports.recent_readings(Dataset(spark, data_dir).silver)


RECENT_READINGS_SQL = f"""
    WITH {sql.SILVER_CTE}
    SELECT row_number() OVER (
               ORDER BY processed_at DESC, engine_id NULLS LAST, cycle DESC NULLS LAST, {sql.SENSORS_DESC_ORDER}
           )::INTEGER AS rank_no, {_SHOWN}
    FROM silver QUALIFY rank_no <= 200
"""


def gold_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh gold and return the first 20 rows of the written table with its total row count."""
    return reports.preview_gold(read_gold(spark, _write_temp_gold(spark, data_dir)))


GOLD_PREVIEW_SQL = f"""
    WITH {sql.GOLD_CTE}
    SELECT row_number() OVER (ORDER BY engine_id NULLS FIRST)::INTEGER AS rank_no, engine_id, total_records,
           total_anomaly_count, health_status, count(*) OVER () AS gold_rows
    FROM gold QUALIFY rank_no <= 20
"""


def fleet_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh gold, write all nine reports and return their row counts."""
    silver_path = Dataset(spark, data_dir).silver_path
    gold_path = _write_temp_gold(spark, data_dir)
    return refresh_reports(
        spark,
        silver_path,
        gold_path,
        new_workspace_path(spark, "reports"),
        gold_is_current=True,
    )


_REPORT_SIZES = f"""{sql.GOLD_CTE}, sizes (report, row_count) AS (VALUES
    ('fleet_totals', 1),
    ('health_distribution', (SELECT count(DISTINCT health_status) FROM gold)),
    ('health_table', (SELECT count(*) FROM gold)),
    ('anomaly_table', (SELECT count(*) FROM gold)),
    ('anomaly_series', (SELECT 3 * count(*) FROM gold)),
    ('engine_list', (SELECT count(DISTINCT engine_id) FROM silver)),
    ('latest_snapshot', (SELECT count(DISTINCT engine_id) FROM silver)),
    ('temperature_trend', (SELECT count(*) FROM ({TEMPERATURE_TREND_SQL}))),
    ('recent_readings', (SELECT least(count(*), 200) FROM silver))
)"""

FLEET_REPORT_REFRESH_SQL = f"WITH {_REPORT_SIZES} SELECT * FROM sizes"


def reports_on_missing_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for four reports when silver and gold both exist, only gold exists, or neither exists."""
    gold_path = _write_temp_gold(spark, data_dir)
    missing_path = new_workspace_path(spark, "absent")
    scenarios = {
        "both": (Dataset(spark, data_dir).silver_path, gold_path),
        "gold_only": (missing_path, gold_path),
        "neither": (missing_path, missing_path),
    }
    report_names = (
        "health_table",
        "anomaly_series",
        "latest_snapshot",
        "recent_readings",
    )
    scenario_dfs = []
    for scenario, paths in scenarios.items():
        report_dfs = open_reports(spark, *paths)
        counts_df = count_report_rows({name: report_dfs[name] for name in report_names})
        scenario_dfs.append(counts_df.select(lit(scenario).alias("scenario"), "*"))
    return reduce(DataFrame.union, scenario_dfs)


REPORTS_ON_MISSING_TABLES_SQL = f"""
    WITH {_REPORT_SIZES}
    SELECT unnest(['both', 'gold_only', 'neither']) AS scenario, report,
           unnest([row_count, IF(report IN ('health_table', 'anomaly_series'), row_count, 0), 0]) AS row_count
    FROM sizes WHERE report IN ('health_table', 'anomaly_series', 'latest_snapshot', 'recent_readings')
"""


def _build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return engine_health(Dataset(spark, data_dir).silver)


def _write_temp_gold(spark: SparkSession, data_dir: str) -> str:
    gold_path = new_workspace_path(spark, "gold")
    write_gold(Dataset(spark, data_dir).silver, gold_path)
    return gold_path
