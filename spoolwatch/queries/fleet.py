"""Queries for fleet health history, engine triage and rule evaluation."""

from pyspark.sql import DataFrame, SparkSession

from spoolwatch.operators import daily, rule_analysis, status_history, triage
from spoolwatch.operators.readings import decode_readings
from spoolwatch.operators.records import TRAIN, scan_records
from spoolwatch.queries import sql
from spoolwatch.schemas import MONITORED_SENSORS
from spoolwatch.sources.dataset import Dataset


def health_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each engine's health status history as validity intervals."""
    return status_history.build_health_status_history(Dataset(spark, data_dir).silver)


HEALTH_STATUS_HISTORY_SQL = f"""
    WITH {sql.SILVER_CTE}, timeline AS (
        SELECT engine_id, processed_at, {sql.ANOMALY_COUNT} OVER so_far AS anomalies,
               {sql.status("anomalies", "max(temperature_sensor) OVER so_far")} AS health_status
        FROM silver WHERE engine_id IS NOT NULL WINDOW so_far AS (PARTITION BY engine_id ORDER BY processed_at)
    )
    SELECT engine_id, health_status, min(processed_at) AS valid_from,
           lead(valid_from) OVER (PARTITION BY engine_id ORDER BY valid_from) AS valid_to,
           min(anomalies) AS anomaly_count
    FROM timeline GROUP BY engine_id, health_status
"""


def fleet_health_by_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct fleet health metrics as of each 15-minute gold refresh."""
    return status_history.fleet_health_by_refresh(Dataset(spark, data_dir).silver)


FLEET_HEALTH_BY_REFRESH_SQL = f"""
    WITH {sql.SILVER_CTE}, states AS (
        SELECT DISTINCT engine_id,
               time_bucket(INTERVAL 15 MINUTE, processed_at) + INTERVAL 15 MINUTE AS since,
               count(*) OVER so_far AS records,
               {sql.status(f"{sql.ANOMALY_COUNT} OVER so_far", "max(temperature_sensor) OVER so_far")} AS status
        FROM silver WINDOW so_far AS (PARTITION BY engine_id ORDER BY since)
    ), periods AS (
        SELECT *, lead(since, 1, 'infinity') OVER (PARTITION BY engine_id ORDER BY since) AS until FROM states
    )
    SELECT refresh_at, sum(records)::BIGINT AS total_records,
           count(*) FILTER (status = 'CRITICAL') AS critical_count,
           count(*) FILTER (status = 'WARNING') AS warning_count,
           count(*) FILTER (status = 'HEALTHY') AS healthy_count
    FROM (SELECT DISTINCT since AS refresh_at FROM states)
    JOIN periods ON refresh_at >= since AND refresh_at < until GROUP BY refresh_at
"""


def attention_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 unhealthy engines by inspection priority."""
    return triage.attention_list(Dataset(spark, data_dir).silver)


ATTENTION_LIST_SQL = f"""
    WITH {sql.GOLD_CTE}, scored AS (
        SELECT engine_id, health_status, latest_cycle,
               count(DISTINCT cycle) FILTER (label <> 'NORMAL' AND cycle > latest_cycle::BIGINT - 30)
                   AS recent_anomalous_cycles,
               total_anomaly_count
        FROM gold JOIN silver USING (engine_id) WHERE health_status <> 'HEALTHY' GROUP BY ALL
    )
    SELECT row_number() OVER (
               ORDER BY recent_anomalous_cycles DESC, total_anomaly_count DESC, engine_id
           )::INTEGER AS rank_no, *
    FROM scored QUALIFY rank_no <= 100
"""


def silent_engines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return engines that have stopped reporting, with their last known status."""
    dataset = Dataset(spark, data_dir)
    return triage.silent_engines(dataset.silver, decode_readings(dataset.topic.read()))


SILENT_ENGINES_SQL = f"""
    WITH {sql.GOLD_CTE}, {sql.MESSAGES_CTE}, silences AS (
        SELECT *, epoch_us(max(last_processed_at) OVER ()) - epoch_us(last_processed_at) AS micros FROM gold
    )
    SELECT engine_id, last_processed_at, micros // 3600000000 AS silent_hours, latest_cycle, health_status
    FROM silences ANTI JOIN messages USING (engine_id) WHERE engine_id IS NOT NULL AND micros > 86400000000
"""


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive anomalous cycles."""
    return triage.anomaly_episodes(Dataset(spark, data_dir).silver)


ANOMALY_EPISODES_SQL = f"""
    WITH {sql.SILVER_CTE}, cycles AS (
        SELECT engine_id, cycle, bool_or(label <> 'NORMAL') AS anomalous,
               max(temperature_sensor) FILTER (isfinite(temperature_sensor)) AS peak,
               cycle = max(cycle) OVER (PARTITION BY engine_id) AS highest,
               cycle - row_number() OVER (PARTITION BY engine_id, anomalous ORDER BY cycle) AS run
        FROM silver WHERE {sql.HAS_READING_KEY} GROUP BY engine_id, cycle
    )
    SELECT engine_id, min(cycle) AS first_cycle, max(cycle) AS last_cycle, count(*) AS cycle_count,
           max(peak) AS peak_temperature, bool_or(highest) AS ongoing
    FROM cycles WHERE anomalous GROUP BY engine_id, run HAVING cycle_count >= 3
"""


def approx_active_engines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of reporting engines and engines with anomalies, per day and trailing week."""
    return daily.active_engines(Dataset(spark, data_dir).silver)


def rule_overlap_by_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often threshold rules fire together in each operating regime."""
    return rule_analysis.compute_overlap_by_regime(Dataset(spark, data_dir).silver)


RULE_OVERLAP_BY_REGIME_SQL = f"""
    WITH {sql.SILVER_CTE}
    SELECT regime, coalesce(temperature_sensor > 643, false) AS high_temperature,
           coalesce(pressure_sensor < 553, false) AS low_pressure,
           coalesce(fuel_flow_sensor > 522, false) AS high_fuel_flow,
           count(*) AS reading_count, count(DISTINCT engine_id) AS engine_count,
           reading_count / sum(reading_count) OVER (PARTITION BY regime) AS regime_share
    FROM silver GROUP BY 1, 2, 3, 4
"""


def regime_adjusted_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each engine's status with and without regime adjustment to identify false alarms."""
    return rule_analysis.regime_adjusted_health(Dataset(spark, data_dir).silver)


_AT_GROUND_LEVEL = ", ".join(
    f"""round({s} + coalesce(
        median({s}) FILTER (isfinite({s}) AND regime = 0) OVER ()
        - median({s}) FILTER (isfinite({s}) AND regime IS NOT NULL) OVER (PARTITION BY regime), 0), 6) AS {s}"""
    for s in MONITORED_SENSORS
)

REGIME_ADJUSTED_HEALTH_SQL = f"""
    WITH {sql.GOLD_CTE}, moved AS (SELECT engine_id, op_setting_1, {_AT_GROUND_LEVEL} FROM silver), adjusted AS (
        SELECT engine_id, {sql.ANOMALY_COUNT} AS adjusted_anomaly_count, {sql.status()} AS adjusted_status
        FROM (SELECT *, {sql.LABEL_AND_REGIME} FROM moved) GROUP BY engine_id
    )
    SELECT engine_id, total_records, total_anomaly_count, health_status, adjusted_anomaly_count, adjusted_status
    FROM gold JOIN adjusted USING (engine_id)
"""


def rule_set_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each candidate rule set against all historical readings."""
    dataset = Dataset(spark, data_dir)
    return rule_analysis.backtest_policies(
        dataset.silver, rule_analysis.load_policies(dataset.rules)
    )


RULE_SET_BACKTEST_SQL = f"""
    WITH readings AS MATERIALIZED (SELECT row_number() OVER () AS reading_no, * FROM silver_readings),
    matched AS (
        SELECT reading_no, rule_set, first(label ORDER BY priority, rule_id) AS first_label
        FROM readings UNPIVOT (value FOR sensor IN ({sql.MONITORED_COLUMNS_SQL})) JOIN threshold_rules USING (sensor)
        WHERE CASE comparison WHEN '>' THEN value > threshold WHEN '<' THEN value < threshold END GROUP BY ALL
    ), offered AS (
        SELECT reading_no, engine_id, unnest((SELECT list(DISTINCT rule_set) FROM threshold_rules)) AS rule_set
        FROM readings
    ), labelled AS (
        SELECT rule_set, engine_id, coalesce(first_label, 'NORMAL') AS label,
               {sql.ANOMALY_COUNT} OVER (PARTITION BY rule_set, engine_id) AS anomalies
        FROM offered LEFT JOIN matched USING (reading_no, rule_set)
    )
    SELECT rule_set, label, count(*) AS reading_count, count(DISTINCT engine_id) AS engine_count,
           count(DISTINCT engine_id) FILTER (anomalies > 20) AS critical_engine_count
    FROM labelled GROUP BY ALL
"""


def alert_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many cycles before failure the health rules would have raised an alert."""
    dataset = Dataset(spark, data_dir)
    return status_history.compute_alert_lead_time(
        scan_records(dataset.files, dataset.lines, [TRAIN])
    )


ALERT_LEAD_TIME_SQL = f"""
    WITH {sql.HISTORIES_CTE}, timeline AS (
        SELECT file_id, unit_no, cycle,
               {sql.status(f"{sql.ANOMALY_COUNT} OVER so_far", "max(temperature_sensor) OVER so_far")} AS status
        FROM histories WHERE kind = 'train' WINDOW so_far AS (PARTITION BY file_id, unit_no ORDER BY cycle)
    )
    SELECT file_id, unit_no, max(cycle) AS failure_cycle,
           min(cycle) FILTER (status <> 'HEALTHY') AS warning_cycle,
           min(cycle) FILTER (status = 'CRITICAL') AS critical_cycle,
           failure_cycle::BIGINT - warning_cycle AS warning_lead,
           failure_cycle::BIGINT - critical_cycle AS critical_lead
    FROM timeline GROUP BY file_id, unit_no
"""
