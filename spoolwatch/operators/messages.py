"""Encode records as JSON messages and decode messages with strict validation.

A payload is readable if it is exactly one complete UTF-8 JSON object. Within a readable payload, a missing or
mistyped field becomes null without affecting other fields, quoted numbers count as mistyped, unquoted ``NaN``
and ``Infinity`` are numbers, and duplicate keys take their last value.

``from_json`` alone is more permissive: it ignores trailing text, returns partial results for truncated objects
and accepts a quoted ``"NaN"``. Decoding therefore has two paths. A single typed parse handles all unambiguous
messages; the few remaining ones fall back to being parsed as strings and cast field by field.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from spoolwatch.schemas import SENSOR_COLUMNS, SETTING_COLUMNS

TOP_LEVEL_FIELDS = {
    "engine_id": "BIGINT",
    "cycle": "INT",
    **dict.fromkeys(SETTING_COLUMNS, "DOUBLE"),
}

PAYLOAD_TEXT = "try_validate_utf8(string(value))"
JSON_STRING_BODY = r'(?:[^"\\]++|\\.)*+'

# Prefixed to every JSON string, including keys, to distinguish strings from numbers once both are parsed as text.
STRING_MARKER = "~"


def encode(records: DataFrame) -> DataFrame:
    """Add each record's JSON message as ``value``. Null fields are omitted and numbers round-trip exactly."""
    message_sql = f"struct({', '.join(TOP_LEVEL_FIELDS)}, struct({', '.join(SENSOR_COLUMNS)}) AS sensors)"
    return records.withColumn("value", expr(f"to_json({message_sql})"))


def decode(messages: DataFrame, sensors: Sequence[str] = SENSOR_COLUMNS) -> DataFrame:
    """Parse ``value`` and add columns for ``readable``, the top-level fields and the selected sensors."""
    # Wrapping the parse in a generator stops Catalyst from inlining it into every filter on a decoded field.
    decode_sql = f"explode(array(coalesce({_strict_parse_sql(sensors)}, {_fallback_parse_sql(sensors)}))) AS message"
    return messages.selectExpr("*", decode_sql).selectExpr(
        *messages.columns,
        "message IS NOT NULL AS readable",
        *(f"message.{name}" for name in TOP_LEVEL_FIELDS),
        *(f"message.sensors.{name}" for name in sensors),
    )


def parse_marked_fields(payload_sql: str) -> Column:
    """Parse a payload into a map with ``STRING_MARKER`` prefixed to keys and string values, or null if unreadable."""
    return expr(_marked_object_sql(payload_sql, "MAP<STRING, STRING>"))


def _strict_parse_sql(sensors: Sequence[str]) -> str:
    """Build SQL that parses a payload against the typed schema, yielding null on any parse error.

    The payload is wrapped in an array so that trailing text causes an error. This only works if the payload
    cannot close the array itself, so payloads containing ``]`` are left to the fallback.
    """
    top_level_ddl = ", ".join(
        f"{name}: {data_type}" for name, data_type in TOP_LEVEL_FIELDS.items()
    )
    message_schema = f"STRUCT<{top_level_ddl}, sensors: STRUCT<{', '.join(f'{name}: DOUBLE' for name in sensors)}>>"
    parse_sql = _first_element_sql(
        PAYLOAD_TEXT, message_schema, "size(parsed.items) = 1", non_finite=False
    )
    return f"IF(contains(string(value), ']'), NULL, {parse_sql})"


def _fallback_parse_sql(sensors: Sequence[str]) -> str:
    """Build SQL that parses fields as strings and casts each one, yielding null for an unreadable payload."""

    def string_fields_ddl(names: Iterable[str]) -> str:
        return ", ".join(f"`{STRING_MARKER}{name}`: STRING" for name in names)

    def cast_fields_sql(struct_name: str, fields: dict[str, str]) -> str:
        # The parser returns non-finite numbers in quotes but, unlike actual strings, without the marker.
        return ", ".join(
            f"try_cast(btrim({struct_name}.`{STRING_MARKER}{name}`, '\"') AS {data_type}) AS {name}"
            for name, data_type in fields.items()
        )

    root_sql = _marked_object_sql(
        PAYLOAD_TEXT,
        f"STRUCT<{string_fields_ddl([*TOP_LEVEL_FIELDS, 'sensors'])}, last: STRING>",
    )
    raw_sensors_sql = f"from_json(top.`{STRING_MARKER}sensors`, 'STRUCT<{string_fields_ddl(sensors)}>')"
    sensors_sql = f"transform(array({raw_sensors_sql}), own -> struct({cast_fields_sql('own', dict.fromkeys(sensors, 'DOUBLE'))}))[0]"
    message_sql = (
        f"struct({cast_fields_sql('top', TOP_LEVEL_FIELDS)}, {sensors_sql} AS sensors)"
    )
    return (
        f"transform(array({root_sql}), top -> IF(top IS NULL, NULL, {message_sql}))[0]"
    )


def _marked_object_sql(payload_sql: str, object_type: str) -> str:
    """Build SQL that marks a payload's strings and parses its fields as text, yielding null if it is unreadable.

    A string field accepts any value, so every parse error is a syntax error. A sentinel object with an unmarked
    key, which no payload can produce, is appended to detect trailing content after the first object. Marking
    also invalidates the literals ``-INF`` and ``+Infinity``, which the parser would otherwise accept.
    """
    marked_sql = rf"""regexp_replace({payload_sql}, r'"({JSON_STRING_BODY})"|IN|\+I', '"{STRING_MARKER}$1"')"""
    sentinel_check_sql = (
        "size(parsed.items) = 2 AND get(parsed.items, 1)['last'] IS NOT NULL"
    )
    return _first_element_sql(
        f"""{marked_sql} || ',{{"last":1}}'""",
        object_type,
        sentinel_check_sql,
        non_finite=True,
    )


def _first_element_sql(
    elements_sql: str, element_type: str, condition: str, *, non_finite: bool
) -> str:
    """Build SQL that parses comma-separated JSON values and returns the first.

    The result is null unless all values parse and ``condition``, which may reference ``parsed.items``, holds.
    """
    parse_sql = f"""
        from_json(
            '{{"items":[' || {elements_sql} || ']}}', 'items ARRAY<{element_type}>, complaint STRING',
            map('columnNameOfCorruptRecord', 'complaint', 'allowSingleQuotes', 'false',
                'allowNonNumericNumbers', '{str(non_finite).lower()}'))
    """
    return f"get(filter(array({parse_sql}), parsed -> parsed.complaint IS NULL AND {condition}), 0).items[0]"
