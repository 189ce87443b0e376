"""Topic audits for schema drift, missing offsets and late-arriving messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    from_json,
    inline,
    regexp_replace,
    when,
)

from spoolwatch.functions.times import MINUTE, micros_between
from spoolwatch.operators.messages import (
    JSON_STRING_BODY,
    PAYLOAD_TEXT,
    STRING_MARKER,
    TOP_LEVEL_FIELDS,
    parse_marked_fields,
)
from spoolwatch.scaling.ordered import block_id_sql, with_running_aggregates
from spoolwatch.schemas import SENSOR_COLUMNS

# Offsets run into the billions, so they use a larger block size than cycles.
_OFFSET_BLOCK_BITS = 16

# Captures everything up to the next digit outside a string, then matches the valid JSON number starting there.
_NEXT_NUMBER_PATTERN = rf'\G((?:"{JSON_STRING_BODY}"|[^"0-9]++)*+)(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+(?![.eE\d])'

_JSON_TYPE_SQL = f"""
    CASE left(content, 1) WHEN '{STRING_MARKER}' THEN 'string' WHEN '{{' THEN 'object' WHEN '[' THEN 'array'
         WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE nvl2(content, 'number', 'null') END
"""


def audit_fields(messages: DataFrame) -> DataFrame:
    """Profile the top-level and ``sensors`` fields of parseable messages: JSON type, count and send time range.

    Replacing numbers with zero reduces nearly all messages to a few distinct layouts, each parsed only once.
    """
    time_range_aggs = [
        F.min("first_sent_at").alias("first_sent_at"),
        F.max("last_sent_at").alias("last_sent_at"),
    ]
    layouts = (
        messages.select(
            regexp_replace(expr(PAYLOAD_TEXT), _NEXT_NUMBER_PATTERN, r"$1\0").alias(
                "layout"
            ),
            expr("sent_at AS first_sent_at"),
            expr("sent_at AS last_sent_at"),
        )
        .groupBy("layout")
        .agg(count("*").alias("messages"), *time_range_aggs)
    )
    sensors_sql = "get(filter(top, member -> member.field_name = 'sensors'), 0).content"
    is_known_field = when(
        expr("place = 'top'"), col("field_name").isin(*TOP_LEVEL_FIELDS, "sensors")
    )
    return (
        layouts.withColumn("members", parse_marked_fields("layout"))
        .withColumn("top", _deduplicate_map_entries("top"))
        .withColumn("members", from_json(expr(sensors_sql), "MAP<STRING, STRING>"))
        .select("*", inline(concat("top", _deduplicate_map_entries("sensors"))))
        .groupBy("place", "field_name", expr(_JSON_TYPE_SQL).alias("json_type"))
        .agg(F.sum("messages").alias("message_count"), *time_range_aggs)
        .withColumn(
            "known_field",
            is_known_field.otherwise(col("field_name").isin(*SENSOR_COLUMNS)),
        )
    )


def _deduplicate_map_entries(level: str) -> Column:
    """Return the entries of the ``members`` map with the last value per key, as parsing retains duplicate keys."""
    last_value_sql = "element_at(map_values(members), -int(array_position(reverse(map_keys(members)), key)))"
    entry_sql = f"struct('{level}' AS place, substring(key, 2) AS field_name, {last_value_sql} AS content)"
    return expr(
        f"coalesce(transform(array_distinct(map_keys(members)), key -> {entry_sql}), array())"
    )


def audit_offsets(
    messages: DataFrame, late_threshold_micros: int = MINUTE
) -> DataFrame:
    """Count missing offsets and late messages per partition, measuring lag from the latest preceding ``sent_at``."""
    preceding_aggs = {
        "previous_offset": (F.max, "log_offset"),
        "newest_sent_at": (F.max, "sent_at"),
    }
    ordered = with_running_aggregates(
        messages.drop("value"),
        ["partition_id"],
        "log_offset",
        preceding_aggs,
        inclusive=False,
        block=block_id_sql("log_offset", _OFFSET_BLOCK_BITS),
    )
    return (
        ordered.withColumn(
            "absent", expr("coalesce(log_offset - previous_offset - 1, 0)")
        )
        .withColumn(
            "lag", micros_between("sent_at", "greatest(sent_at, newest_sent_at)")
        )
        .groupBy("partition_id")
        .agg(
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
            count("*").alias("message_count"),
            F.sum("absent").alias("missing_offsets"),
            expr("count_if(absent > 0) AS gap_count"),
            expr(f"count_if(lag > {late_threshold_micros}) AS late_count"),
            F.max("lag").alias("max_lag_micros"),
        )
    )
