"""DuckDB SQL fragments shared by the queries."""

from spoolwatch.schemas import (
    MONITORED_SENSORS,
    MONITORED_SOURCES,
    RECORD_FIELDS,
    SENSOR_COLUMNS,
    SETTING_COLUMNS,
)

MONITORED_COLUMNS_SQL = ", ".join(MONITORED_SENSORS)
SENSORS_DESC_ORDER = ", ".join(
    f"{sensor} DESC NULLS LAST" for sensor in MONITORED_SENSORS
)
HAS_READING_KEY = "engine_id IS NOT NULL AND cycle IS NOT NULL"
ALL_FINITE = f"coalesce({' AND '.join(f'isfinite({sensor})' for sensor in MONITORED_SENSORS)}, false)"

ANOMALY_COUNT = "count(*) FILTER (label <> 'NORMAL')"
LABEL_COUNTS = """
    count(*) FILTER (label = 'NORMAL') AS normal_count,
    count(*) FILTER (label = 'HIGH_TEMPERATURE') AS high_temperature_count,
    count(*) FILTER (label = 'LOW_PRESSURE') AS low_pressure_count,
    count(*) FILTER (label = 'HIGH_FUEL_FLOW') AS high_fuel_flow_count
"""


def status(
    anomaly_count_sql: str = ANOMALY_COUNT,
    max_temperature_sql: str = "max(temperature_sensor)",
) -> str:
    """Build the health status expression, which by default aggregates a group of labelled readings."""
    return f"""
        CASE WHEN {anomaly_count_sql} > 20 THEN 'CRITICAL'
             WHEN {anomaly_count_sql} > 5 OR {max_temperature_sql} >= 643.505 THEN 'WARNING' ELSE 'HEALTHY' END
    """


def exact_mean_sql(column: str) -> str:
    """Build SQL for the mean of a column cast to decimal, rounded half up to two places in integer arithmetic."""
    scaled_sum_sql = f"sum(CAST(TRY_CAST({column}::VARCHAR AS DECIMAL(24, 13)) * 10000000000000 AS HUGEINT))"
    divisor_sql = f"(count({column})::HUGEINT * 100000000000)"
    return f"""
        CASE WHEN isfinite(sum({column})) THEN sign({scaled_sum_sql}) * ((2 * abs({scaled_sum_sql}) + {divisor_sql}) // (2 * {divisor_sql})) / 100
             ELSE sum({column}) END
    """


LABEL_AND_REGIME = """
    CASE WHEN temperature_sensor > 643 THEN 'HIGH_TEMPERATURE' WHEN pressure_sensor < 553 THEN 'LOW_PRESSURE'
         WHEN fuel_flow_sensor > 522 THEN 'HIGH_FUEL_FLOW' ELSE 'NORMAL' END AS label,
    TRY_CAST(round(op_setting_1) AS BIGINT) AS regime
"""
_SENSOR_ALIASES = ", ".join(
    f"{source} AS {name}" for name, source in MONITORED_SOURCES.items()
)

SILVER_CTE = f"silver AS (SELECT *, {LABEL_AND_REGIME} FROM silver_readings)"


def gold(readings_table: str) -> str:
    """Build the ``gold`` CTE, which aggregates labelled readings into one health row per engine."""
    max_temperature_sql = "max(temperature_sensor)"
    return f"""gold AS (
        SELECT engine_id, count(*) AS total_records, min(cycle) AS first_cycle, max(cycle) AS latest_cycle,
               {exact_mean_sql("temperature_sensor")} AS avg_temperature,
               coalesce(round(TRY_CAST({max_temperature_sql}::VARCHAR AS DECIMAL(30, 15)), 2)::DOUBLE, {max_temperature_sql})
                   AS max_temperature,
               {exact_mean_sql("pressure_sensor")} AS avg_pressure, {exact_mean_sql("rpm_sensor")} AS avg_rpm,
               {exact_mean_sql("fuel_flow_sensor")} AS avg_fuel_flow, {LABEL_COUNTS},
               max(processed_at) AS last_processed_at, {ANOMALY_COUNT} AS total_anomaly_count,
               {status()} AS health_status
        FROM {readings_table} GROUP BY engine_id
    )"""


GOLD_CTE = f"{SILVER_CTE}, {gold('silver')}"

POINTS_CTE = f"""{SILVER_CTE}, points AS (
    SELECT engine_id, regime, cycle, avg(temperature_sensor) AS temperature,
           row_number() OVER (PARTITION BY engine_id, regime ORDER BY cycle) AS point_no
    FROM silver WHERE {HAS_READING_KEY} AND regime IS NOT NULL AND isfinite(temperature_sensor)
    GROUP BY engine_id, regime, cycle
)"""

FINITE_VALUES_CTE = f"""{SILVER_CTE}, finite_values AS (
    SELECT engine_id, cycle, regime, sensor, value FROM silver UNPIVOT (value FOR sensor IN ({MONITORED_COLUMNS_SQL}))
    WHERE isfinite(value)
)"""

IS_NUMBER = r"""(
    regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND coalesce(isfinite(TRY_CAST(field AS DOUBLE)), false)
)"""

RECORDS_CTE = rf"""
    files AS (
        SELECT *, 1000 * (row_number() OVER (ORDER BY file_id) - 1) AS id_offset
        FROM source_files WHERE kind IN ('test', 'train')
    ),
    lines AS (
        SELECT *, regexp_extract_all(line, '[^ \t\r\n\f\v]+') AS fields,
               list_transform(fields, lambda field: IF({IS_NUMBER}, TRY_CAST(field AS DOUBLE), NULL)) AS numbers
        FROM raw_lines JOIN files USING (file_id)
    ),
    records AS (
        SELECT file_id, line_no, kind, subset, TRY_CAST(trunc(numbers[1]) AS INTEGER)::BIGINT AS unit_no,
               TRY_CAST(trunc(numbers[2]) AS INTEGER) AS cycle,
               {", ".join(f"numbers[{i}] AS {name}" for i, name in enumerate(RECORD_FIELDS[2:], start=3))},
               unit_no + id_offset AS engine_id, {_SENSOR_ALIASES}, {LABEL_AND_REGIME}
        FROM lines WHERE len(fields) > 0
    )
"""

HISTORIES_CTE = f"""{RECORDS_CTE}, histories AS (
    SELECT *, max(cycle) OVER (PARTITION BY file_id, unit_no) AS last_cycle
    FROM records WHERE unit_no IS NOT NULL AND cycle IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_id, unit_no, cycle ORDER BY line_no DESC) = 1
)"""

# SELECT expressions that unpivot a record into 21 (sensor_no, value) rows.
UNPIVOT_SENSORS = f"unnest(range(1, 22))::INTEGER AS sensor_no, unnest([{', '.join(SENSOR_COLUMNS)}]) AS value"


def _json_field_sql(path: str, data_type: str) -> str:
    json_types = "'UBIGINT', 'BIGINT'" + (", 'DOUBLE'" if data_type == "DOUBLE" else "")
    cast_sql = f"TRY_CAST(json_extract_string(body, '$.{path}') AS {data_type})"
    return f"IF(json_type(body, '$.{path}') IN ({json_types}), {cast_sql}, NULL) AS {path.rpartition('.')[2]}"


MESSAGES_CTE = f"""
    texts AS MATERIALIZED (SELECT *, TRY(decode(value)) AS text FROM topic_messages),
    bodies AS MATERIALIZED (SELECT *, IF(TRY(json_type(text)) = 'OBJECT', text, NULL) AS body FROM texts),
    messages AS MATERIALIZED (
        SELECT *, {_json_field_sql("engine_id", "BIGINT")}, {_json_field_sql("cycle", "INTEGER")},
               {", ".join(_json_field_sql(name, "DOUBLE") for name in SETTING_COLUMNS)},
               {", ".join(_json_field_sql(f"sensors.{name}", "DOUBLE") for name in SENSOR_COLUMNS)}, {_SENSOR_ALIASES}, {LABEL_AND_REGIME}
        FROM bodies
    )
"""
