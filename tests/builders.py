"""Builders for small input tables. Rows are dictionaries, and omitted columns are null."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from spoolwatch.schemas import (
    MONITORED_SENSORS,
    MONITORED_SOURCES,
    SENSOR_COLUMNS,
    SETTING_COLUMNS,
)

START_TIME = datetime(2025, 3, 9)
NAN, INF = float("nan"), float("inf")

# Sensor values that trigger no threshold rule.
NORMAL_SENSOR_VALUES = dict(zip(MONITORED_SENSORS, (642.0, 554.0, 47.0, 521.0)))

_LONG = pa.int64()
_INT = pa.int32()
_REAL = pa.float64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
SCHEMAS = {
    "source_files": {
        "file_id": _LONG,
        "file_name": _TEXT,
        "kind": _TEXT,
        "subset": _TEXT,
    },
    "raw_lines": {"file_id": _LONG, "line_no": _LONG, "line": _TEXT},
    "life_labels": {"file_id": _LONG, "unit_no": _LONG, "remaining_cycles": _INT},
    "topic_messages": {
        "partition_id": _LONG,
        "log_offset": _LONG,
        "sent_at": _TIME,
        "value": pa.binary(),
    },
    "silver_readings": {
        "engine_id": _LONG,
        "cycle": _INT,
        **dict.fromkeys((*SETTING_COLUMNS, *MONITORED_SENSORS), _REAL),
        "anomaly_status": _TEXT,
        "processed_at": _TIME,
    },
    "threshold_rules": {
        "rule_id": _LONG,
        "rule_set": _TEXT,
        "priority": _INT,
        "sensor": _TEXT,
        "comparison": _TEXT,
        "threshold": _REAL,
        "label": _TEXT,
    },
}


def minutes_after_start(minutes):
    """Return ``START_TIME`` plus the given number of minutes."""
    return START_TIME + timedelta(minutes=minutes)


def make_reading(engine_id=1, cycle=1, at=0, **columns):
    """Build a silver reading with normal defaults, processed ``at`` minutes after ``START_TIME``."""
    settings = dict(zip(SETTING_COLUMNS, (0.0, 0.0, 100.0)))
    metadata = {"anomaly_status": "NORMAL", "processed_at": minutes_after_start(at)}
    return {
        "engine_id": engine_id,
        "cycle": cycle,
        **settings,
        **NORMAL_SENSOR_VALUES,
        **metadata,
        **columns,
    }


def make_payload(engine_id=1, cycle=1, op_setting_1=0.0, **sensors):
    """Build a JSON message payload as bytes. Sensors default to normal values."""
    values = {
        MONITORED_SOURCES[name]: value
        for name, value in {**NORMAL_SENSOR_VALUES, **sensors}.items()
    }
    fields = {
        "engine_id": engine_id,
        "cycle": cycle,
        "op_setting_1": op_setting_1,
        "sensors": values,
    }
    return json.dumps(fields).encode()


def make_message(log_offset, value, at=0, partition_id=0):
    """Build a topic message sent ``at`` minutes after ``START_TIME``."""
    return {
        "partition_id": partition_id,
        "log_offset": log_offset,
        "sent_at": minutes_after_start(at),
        "value": value,
    }


def line(unit_no=1, cycle=1, op_setting_1=0.0, **sensors):
    """Build a 26-field raw line. Monitored sensors default to normal values, the rest to their sensor number."""
    values = {name: number for number, name in enumerate(SENSOR_COLUMNS, start=1)}
    values |= {
        MONITORED_SOURCES[name]: value for name, value in NORMAL_SENSOR_VALUES.items()
    } | sensors
    return " ".join(
        map(str, [unit_no, cycle, op_setting_1, 0.0, 100.0, *values.values()])
    )


def file(file_id, kind="train", subset="a", name=None):
    """Build a row of the ``source_files`` manifest."""
    return {
        "file_id": file_id,
        "file_name": name or f"{file_id}.txt",
        "kind": kind,
        "subset": subset,
    }


def make_line_rows(file_id, lines):
    """Build the ``raw_lines`` rows for a file, numbered from 1."""
    return [
        {"file_id": file_id, "line_no": line_no, "line": text}
        for line_no, text in enumerate(lines, start=1)
    ]


def to_arrow(table_name, rows):
    """Convert rows to an Arrow table with the named table's schema."""
    return pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table_name]))


def make_table_df(spark, table_name, rows):
    """Create a DataFrame with the named table's schema."""
    arrow_table = to_arrow(table_name, rows)
    sql_types = {
        _LONG: "BIGINT",
        _INT: "INT",
        _REAL: "DOUBLE",
        _TEXT: "STRING",
        _TIME: "TIMESTAMP_NTZ",
    }
    columns = (
        f"{field.name} {sql_types.get(field.type, 'BINARY')}"
        for field in arrow_table.schema
    )
    return spark.createDataFrame(arrow_table, ", ".join(columns))


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples and a DDL schema string."""
    names = [column.split()[0] for column in schema.split(",")]
    return spark.createDataFrame(
        pa.table({name: [row[i] for row in rows] for i, name in enumerate(names)}),
        schema,
    )


def make_silver_df(spark, readings):
    """Create a ``silver_readings`` DataFrame."""
    return make_table_df(spark, "silver_readings", readings)


def write_tables(folder, **rows_by_table):
    """Write all input tables to a directory as Parquet; omitted tables are written empty."""
    Path(folder).mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            to_arrow(table_name, rows_by_table.get(table_name, [])),
            f"{folder}/{table_name}.parquet",
        )
    return str(folder)


def add_parquet_file(folder, table_name, rows):
    """Append one Parquet file to a table directory."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow(table_name, rows),
        f"{folder}/{len(list(Path(folder).iterdir())):04d}.parquet",
    )
    return str(folder)
