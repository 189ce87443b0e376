"""Tests for payload decoding and field audits, using Python's JSON parser as the reference."""

from collections import Counter
from random import Random

import pytest

from spoolwatch.operators.messages import decode
from spoolwatch.operators.topic_audit import audit_fields
from spoolwatch.queries.ingest import MESSAGE_ROUND_TRIP_SQL, publish_telemetry_files
from tests import plain
from tests.builders import make_table_df, make_message
from tests.comparison import assert_same_rows, to_tuples, run_sql

# Synthetic test values, many of them intentionally malformed.
JSON_VALUES = [
    *[
        "1",
        "-0",
        "1.0",
        "1e2",
        "1E+2",
        "-2.5e-3",
        "2147483648",
        "9223372036854775807",
        "9223372036854775808",
    ],
    *[
        "1e999",
        "NaN",
        "Infinity",
        "-Infinity",
        '"NaN"',
        '"Infinity"',
        '"1"',
        '""',
        '"~1"',
        r'"a\"]1"',
        '"INF"',
    ],
    *["null", "true", "[1]", "[]", "{}", '{"sensor_2": 5}', r'"{\"sensor_2\": 5}"'],
    *[
        "+Infinity",
        "-INF",
        "+INF",
        "INF",
        "nan",
        "01",
        "1.",
        ".5",
        "+1",
        "1e",
        "1.5.5",
        "'a'",
        "tru",
        r'"\x"',
        "",
    ],
]
EDGE_CASE_MESSAGES = [
    *[
        None,
        b"",
        b" ",
        b"null",
        b"17",
        b'""',
        b"[]",
        b'[{"cycle": 1}]',
        b"{}",
        b' \n{"cycle":\t1}\r\n',
    ],
    *[
        b'{"cycle": 1} x',
        b'{"cycle": 1}{"cycle": 2}',
        b'{"cycle": 1},{"cycle": 2}',
        b'{"cycle": 1}}',
        b'{"cycle": 1,}',
    ],
    *[
        b'{"cycle": 1}]}',
        b'{"cycle": 1},{"last":1}]}',
        b'{"cycle": 1}],"x":[1',
        b'{}],"items":[{"cycle": 1}',
    ],
    *[
        b'{"cycle": 1, "x": "\xff"}',
        b'\xef\xbb\xbf{"cycle": 1}',
        b'{"cycle": 1, "x": "a\nb"}',
        b"{cycle: 1}",
    ],
    *[
        b'{"CYCLE": 1, "~cycle": 2, "last": 3, "complaint": 4}',
        rb'{"cycle": 1}',
        b'{"cycle": 1 /* c */}',
    ],
    *[
        b'{"sensors": {"sensor_1": 1}, "sensors": {"sensor_2": 2}}',
        b'{"": 1, "a 1: 2,": 3, "x": [NaN]}',
    ],
]
VALID_MESSAGE = b'{"engine_id": 12, "cycle": 3, "op_setting_1": -0.5, "n": "a1", "sensors": {"sensor_2": 6.5e2, "x": 1}}'


@pytest.fixture(scope="module")
def payloads():
    templates = [
        '{"engine_id": %s, "cycle": 2}',
        '{"engine_id": 1, "cycle": %s}',
        '{"op_setting_1": %s, "cycle": 2}',
        '{"cycle": 7, "cycle": %s}',
        '{"cycle": %s, "cycle": 7}',
        '{"cycle": 2, "other": %s}',
        '{"sensors": %s, "cycle": 2}',
        '{"sensors": {"sensor_1": 4}, "sensors": %s}',
        '{"sensors": {"sensor_2": %s, "sensor_7": 1.5}, "cycle": 2}',
        '{"sensors": {"sensor_2": 9, "sensor_2": %s}}',
    ]
    rng = Random(11)
    fuzzed = []
    for _ in range(2000):
        payload = bytearray(VALID_MESSAGE)
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(payload))
            payload[index : index + rng.randint(0, 2)] = rng.choices(
                b'{}[]":,\\ 0-.eN', k=rng.randint(0, 1)
            )
        fuzzed.append(bytes(payload))
    rendered = [
        (template % value).encode() for template in templates for value in JSON_VALUES
    ]
    return [
        *EDGE_CASE_MESSAGES,
        *rendered,
        *(VALID_MESSAGE[:length] for length in range(len(VALID_MESSAGE) + 1)),
        *fuzzed,
    ]


@pytest.fixture(scope="module")
def messages(spark, payloads):
    return make_table_df(
        spark,
        "topic_messages",
        [make_message(offset, value) for offset, value in enumerate(payloads)],
    )


def test_decode_matches_reference_json_parser(messages, payloads):
    expected = [
        (value, plain.parse_object(value) is not None, *plain.parse_payload(value))
        for value in payloads
    ]
    assert_same_rows(
        decode(messages).drop("partition_id", "log_offset", "sent_at"), expected
    )


def test_audit_counts_json_type_of_last_value_per_key(messages, payloads):
    json_types = {
        int: "number",
        float: "number",
        str: "string",
        bool: "boolean",
        dict: "object",
        list: "array",
    }
    expected = Counter()
    for root_fields in filter(None, map(plain.parse_object, payloads)):
        sensor_fields = (
            root_fields["sensors"]
            if isinstance(root_fields.get("sensors"), dict)
            else {}
        )
        for level, fields in (("top", root_fields), ("sensors", sensor_fields)):
            expected.update(
                (level, key, json_types.get(type(value), "null"))
                for key, value in fields.items()
            )
    audit_df = audit_fields(messages).select(
        "place", "field_name", "json_type", "message_count"
    )
    assert_same_rows(audit_df, [(*key, count) for key, count in expected.items()])


def test_published_messages_round_trip_to_source_records(spark, data_dir):
    published = to_tuples(publish_telemetry_files(spark, data_dir))
    decoded = {
        row[:2]: tuple(plain.parse_payload(row[-1].encode())) for row in published
    }
    assert decoded == {
        row[:2]: row[2:] for row in to_tuples(run_sql(MESSAGE_ROUND_TRIP_SQL, data_dir))
    }
    assert [decoded[row[:2]][:2] for row in published] == [
        row[2:4] for row in published
    ]
    assert len(published) == len(decoded)
