"""Synthetic test tables covering edge cases, including deliberately malformed text.

Values are sampled from small pools to produce frequent ties and duplicates. Keys span zero and block
boundaries, and reach the minimum and maximum values of their types.
"""

import math
import random
from datetime import timedelta

from spoolwatch.schemas import MONITORED_SENSORS, MONITORED_SOURCES, SENSOR_COLUMNS
from tests.builders import (
    NORMAL_SENSOR_VALUES,
    INF,
    NAN,
    SCHEMAS,
    file,
    line,
    make_message,
    minutes_after_start,
    make_line_rows,
    make_payload,
    make_reading,
)

_EDGE_CASE_VALUES = {
    "temperature_sensor": [
        643.0,
        643.01,
        643.5,
        643.504,
        643.505,
        650.0,
        642.125,
        -3.335,
    ],
    "pressure_sensor": [553.0, 552.99, 0.0, 554.005],
    "rpm_sensor": [47.005, 48.0, 0.0, 123456.785],
    "fuel_flow_sensor": [522.0, 522.01, 521.5],
}
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"null",
    b"[1]",
    b'"ping"',
    b"\xff\xfe{}",
    b"{}",
    b'{"engine_id": 1, "cy',
]
_MALFORMED_LINES = [
    "",
    " \t\r",
    "unit cycle s1",
    "3",
    "4 ERR 0.0",
    "1e10 5 0",
    "2 -3 NaN 1,5",
    "５ 1 0x1p3 1f 1e999",
]


def generate_tables(seed=7):
    """Generate rows for all six tables, keyed by table name."""
    rng = random.Random(seed)
    files, lines, labels = _generate_source_tables(rng)
    return {
        "source_files": files,
        "raw_lines": lines,
        "life_labels": labels,
        "silver_readings": _generate_silver_rows(rng),
        "topic_messages": _generate_topic_messages(rng),
        "threshold_rules": _make_threshold_rules(),
    }


def _generate_sensors(rng, edge_case_rate, invalid_rate):
    values = {}
    for name in MONITORED_SENSORS:
        draw = rng.random()
        if draw < invalid_rate:
            values[name] = rng.choice([None, None, NAN, INF, -INF])
        elif draw < invalid_rate + edge_case_rate:
            values[name] = rng.choice(_EDGE_CASE_VALUES[name])
        else:
            values[name] = round(
                NORMAL_SENSOR_VALUES[name]
                + (rng.gauss(0, 0.2) if name == "temperature_sensor" else 0),
                2,
            )
    return values


def _generate_op_setting(rng):
    return (
        rng.choice([0.5, -0.5, 0.49, 7.5, NAN, INF, None])
        if rng.random() < 0.15
        else 0.001
    )


def _generate_silver_rows(rng):
    cycles_by_engine = {
        None: range(1, 30),
        -5: range(-70, 70),
        1: [
            *range(4000, 4200),
            *range(8150, 8193),
            *range(20470, 20490),
            90000,
            90001,
            500000,
        ],
        2: range(0, 60 * 1500, 1500),
        3: [*range(-(2**31), -(2**31) + 15), *range(2**31 - 45, 2**31)],
        4: [None] * 8,
        2**62: range(1010, 1060),
        **{engine_id: range(1, rng.randint(2, 60)) for engine_id in range(10, 30)},
    }
    rows = []
    for engine_id, cycles in cycles_by_engine.items():
        edge_case_rate = rng.choice([0.01, 0.1, 0.6])
        invalid_rate = rng.choice([0, 0, 0.05])
        for cycle in cycles:
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 1, 1, 2, 3])):
                offset_minutes = rng.choice(
                    [0, 15, 135, 150, 1440, 9 * 1440 if (engine_id or 0) % 2 else 30]
                ) + rng.randint(0, 2)
                label = rng.choice(["NORMAL", "normal ", "LOW_PRESSURE"])
                values = _generate_sensors(rng, edge_case_rate, invalid_rate)
                rows.append(
                    make_reading(
                        engine_id,
                        cycle,
                        offset_minutes,
                        op_setting_1=_generate_op_setting(rng),
                        anomaly_status=label,
                        **values,
                    )
                )
    rows += [
        make_reading(5, cycle, temperature_sensor=644.0) for cycle in range(4090, 4101)
    ]
    rows += [make_reading(6, cycle, temperature_sensor=None) for cycle in range(3)]
    rows += rng.sample(rows, 40)
    rng.shuffle(rows)
    return rows


def _generate_topic_messages(rng):
    rows = []
    for partition, offset in {0: -20, 1: 65_400, 7: 2**40}.items():
        for _ in range(300):
            offset += rng.choice([1] * 30 + [2, 5, 200_000])
            engine_id = rng.choice(
                [None, 1, 1, 1, 6, 10, 11, 12, 13, 77, 77, 78, 2**62]
            )
            value = make_payload(
                engine_id,
                rng.choice([None, *range(1, 12)]),
                _generate_op_setting(rng),
                **_generate_sensors(rng, 0.3, 0.03),
            )
            draw = rng.random()
            if draw < 0.05:
                value = rng.choice(_MALFORMED_PAYLOADS)
            elif draw < 0.1:
                value = value[:-1] + rng.choice(
                    [b', "tags": [1, {}]}', ', "Öl": "7"}'.encode(), b', "ok": true}']
                )
            elif draw < 0.2 and rows:
                value = rng.choice(rows)["value"]
            row = make_message(offset, value, partition_id=partition)
            row["sent_at"] = minutes_after_start(5 * rng.randint(0, 120)) + timedelta(
                microseconds=rng.choice([-1, 0, 0, 1])
            )
            rows.append(row)
    return [
        *rows,
        make_message(
            3, make_payload(5, 4090, temperature_sensor=644.0), partition_id=9
        ),
    ]


def _generate_source_tables(rng):
    files = [
        file(-3, "train"),
        file(2, "test"),
        file(3, "notes", None),
        file(4, "train", "empty"),
        file(5, "Train"),
        file(4095, "train", None),
        file(4096, "test", None),
        file(2**40, "test", "A"),
    ]
    lines, labels = [], []
    for entry in files:
        if entry["subset"] == "empty":
            continue
        file_lines = [
            text for unit in (1, 2, 3, 1001) for text in _generate_unit_lines(rng, unit)
        ]
        if entry["file_id"] != 2:
            file_lines += [
                *_MALFORMED_LINES,
                line(1, 5.9) + " extra",
                line(2, 4095),
                line(2, 4097).replace(" ", "\t"),
            ]
        lines += make_line_rows(entry["file_id"], file_lines)
        labels += [
            dict(zip(SCHEMAS["life_labels"], (entry["file_id"], *label_values)))
            for label_values in [(1, 12), (3, None)]
        ]
    return files, lines + make_line_rows(99, [line()]), labels


def _generate_unit_lines(rng, unit):
    baselines = dict.fromkeys(SENSOR_COLUMNS[1:], 100.0) | {
        MONITORED_SOURCES[name]: NORMAL_SENSOR_VALUES[name]
        for name in MONITORED_SENSORS
    }
    max_cycle = rng.choice([25, 40, 40, 55])
    for cycle in [*range(1, max_cycle + 1), rng.randint(1, max_cycle)]:
        degradation = 2 * math.exp((cycle - max_cycle) / 30)
        sensors = {
            name: round(baseline + degradation + rng.gauss(0, 0.3), 2)
            for name, baseline in baselines.items()
        }
        if unit == 3 and rng.random() < 0.02:
            sensors[rng.choice(SENSOR_COLUMNS)] = "--"
        yield line(
            unit, cycle, rng.choice([0.0] * 8 + [7.5] * 4 + [20.0]), **sensors
        ) + rng.choice(["", "  \r"])


def _make_threshold_rules():
    rules = [
        (2, "tied", 1, "temperature_sensor", ">", 642.0, "SECOND"),
        (1, "tied", 1, "temperature_sensor", ">", 643.0, "it's first"),
        (3, "excused", 1, "rpm_sensor", ">", 47.0, "NORMAL"),
        (4, "excused", 2, "pressure_sensor", "<", INF, "normal"),
        (5, "void", 1, "op_setting_1", ">", 0.0, "NEVER"),
        (6, "void", 2, "rpm_sensor", ">=", 0.0, "NEVER"),
    ]
    return [dict(zip(SCHEMAS["threshold_rules"], rule)) for rule in rules]
