"""Plain Python and pandas readers for the input tables, used by brute-force reference implementations."""

import json
import math
import re

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from spoolwatch.schemas import (
    MONITORED_SOURCES,
    RECORD_FIELDS,
    SENSOR_COLUMNS,
    SETTING_COLUMNS,
)

UNIT_KEY = ["file_id", "unit_no"]

_NUMBER_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def parse_line(text):
    """Parse a line into its 26 field values, or return None if it is blank."""
    fields = re.findall(r"[^ \t\r\n\f\v]+", text)
    if not fields:
        return None
    numbers = [
        float(f) if _NUMBER_PATTERN.fullmatch(f) and math.isfinite(float(f)) else None
        for f in fields
    ]
    numbers = (numbers + [None] * 26)[:26]
    return [
        None if n is None else _int_or_none(math.trunc(n), 32) for n in numbers[:2]
    ] + numbers[2:]


def parse_object(value):
    """Decode a payload into a dict, or return None if it is not a valid JSON object."""
    try:
        parsed = json.loads((value or b"").decode())
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def parse_payload(value):
    """Parse a JSON payload into its 26 field values."""
    payload = parse_object(value) or {}
    sensors = payload["sensors"] if isinstance(payload.get("sensors"), dict) else {}
    numbers = [*map(payload.get, SETTING_COLUMNS), *map(sensors.get, SENSOR_COLUMNS)]
    keys = [
        _int_or_none(payload.get("engine_id"), 64),
        _int_or_none(payload.get("cycle"), 32),
    ]
    return keys + [float(n) if type(n) in (int, float) else None for n in numbers]


def compute_regime(setting):
    """Round operating settings half away from zero, returning NaN for non-finite values."""
    setting = np.asarray(setting, dtype=float)
    return np.where(
        np.isfinite(setting),
        np.sign(setting) * np.floor(np.abs(setting) + 0.5) + 0.0,
        np.nan,
    )


def read_silver(data_dir):
    """Read the silver table and add the regime column. Both infinities and nulls become NaN."""
    silver_df = pd.read_parquet(f"{data_dir}/silver_readings.parquet").replace(
        [np.inf, -np.inf], np.nan
    )
    return silver_df.assign(regime=compute_regime(silver_df.op_setting_1))


def read_messages(data_dir):
    """Read topic messages as dicts that include the decoded payload fields."""
    field_names = ("engine_id", *RECORD_FIELDS[1:])
    rows = pq.read_table(f"{data_dir}/topic_messages.parquet").to_pylist()
    return [row | dict(zip(field_names, parse_payload(row["value"]))) for row in rows]


def read_records(data_dir):
    """Parse raw lines into records with source file metadata, regime and monitored sensor aliases."""
    lines_df = pd.read_parquet(f"{data_dir}/raw_lines.parquet").merge(
        pd.read_parquet(f"{data_dir}/source_files.parquet")
    )
    lines_df = lines_df[lines_df.kind.isin(["test", "train"])].assign(
        values=lambda df: df.line.map(parse_line)
    )
    lines_df = lines_df.dropna(subset="values").reset_index(drop=True)
    records_df = lines_df.join(
        pd.DataFrame(lines_df["values"].tolist(), columns=RECORD_FIELDS, dtype=float)
    )
    monitored_columns = {
        name: records_df[source] for name, source in MONITORED_SOURCES.items()
    }
    return records_df.assign(
        regime=compute_regime(records_df.op_setting_1), **monitored_columns
    )


def read_histories(data_dir):
    """Deduplicate records by unit and cycle, and add remaining useful life (``life``) where known."""
    records_df = (
        read_records(data_dir)
        .dropna(subset=["unit_no", "cycle"])
        .sort_values("line_no")
    )
    records_df = records_df.drop_duplicates([*UNIT_KEY, "cycle"], keep="last")
    records_df = records_df.merge(
        pd.read_parquet(f"{data_dir}/life_labels.parquet"), how="left", on=UNIT_KEY
    )
    unobserved_cycles = records_df.remaining_cycles.where(records_df.kind == "test", 0)
    return records_df.assign(
        life=records_df.groupby(UNIT_KEY).cycle.transform("max")
        - records_df.cycle
        + unobserved_cycles
    )


def _int_or_none(value, bits):
    return (
        value
        if type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        else None
    )
