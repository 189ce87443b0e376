"""Column names and table schemas. Timestamps are ``TIMESTAMP_NTZ`` values in UTC."""

SETTING_COLUMNS = ("op_setting_1", "op_setting_2", "op_setting_3")
SENSOR_COLUMNS = tuple(f"sensor_{number}" for number in range(1, 22))

# The four sensors kept in the silver table, mapped to their source columns.
MONITORED_SOURCES = {
    "temperature_sensor": "sensor_2",
    "pressure_sensor": "sensor_7",
    "rpm_sensor": "sensor_11",
    "fuel_flow_sensor": "sensor_12",
}
MONITORED_SENSORS = tuple(MONITORED_SOURCES)

RECORD_FIELDS = ("unit_no", "cycle", *SETTING_COLUMNS, *SENSOR_COLUMNS)

UNIT_KEY = ("file_id", "unit_no")
READING_KEY = ("engine_id", "cycle")
MESSAGE_KEY = ("partition_id", "log_offset")

READING_COLUMNS = (*READING_KEY, *SETTING_COLUMNS, *MONITORED_SENSORS)
SILVER_COLUMNS = (*READING_COLUMNS, "anomaly_status", "processed_at")

SOURCE_FILES_SCHEMA = "file_id BIGINT, file_name STRING, kind STRING, subset STRING"
RAW_LINES_SCHEMA = "file_id BIGINT, line_no BIGINT, line STRING"
LIFE_LABELS_SCHEMA = "file_id BIGINT, unit_no BIGINT, remaining_cycles INT"
TOPIC_SCHEMA = (
    "partition_id BIGINT, log_offset BIGINT, sent_at TIMESTAMP_NTZ, value BINARY"
)

THRESHOLD_RULES_SCHEMA = """
    rule_id BIGINT, rule_set STRING, priority INT, sensor STRING, comparison STRING, threshold DOUBLE,
    label STRING
"""

SILVER_SCHEMA = """
    engine_id BIGINT, cycle INT, op_setting_1 DOUBLE, op_setting_2 DOUBLE, op_setting_3 DOUBLE,
    temperature_sensor DOUBLE, pressure_sensor DOUBLE, rpm_sensor DOUBLE, fuel_flow_sensor DOUBLE,
    anomaly_status STRING, processed_at TIMESTAMP_NTZ
"""
