"""Publish telemetry files to the topic, or validate and load them."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from spoolwatch.errors import MalformedLineError
from spoolwatch.operators.file_audit import (
    bad_lines,
    file_verdicts,
    count_lines_by_error,
)
from spoolwatch.operators.messages import encode
from spoolwatch.operators.records import (
    ID_STRIDE,
    engine_records,
    take_first_record_lines,
    parse_lines,
)
from spoolwatch.scaling.lookup import lookup_join
from spoolwatch.sources.storage import materialize
from spoolwatch.sources.tables import create_table
from spoolwatch.sources.topics import Topic


def publish_files(
    files: DataFrame,
    lines: DataFrame,
    topic: Topic,
    *,
    cap: int | None = None,
    stride: int = ID_STRIDE,
) -> int:
    """Publish one message per record, optionally limited by ``cap``, and return the number of messages sent.

    Each message includes file, line, engine and cycle metadata, which a file-based topic stores with the payload.
    """
    lineage_cols = [name for name in lines.columns if name != "line"]
    if cap is not None:
        lines = take_first_record_lines(files, lines, cap)
    messages = encode(engine_records(files, lines, stride)).select(
        *lineage_cols, "engine_id", "cycle", "value"
    )
    observation = Observation()
    topic.publish(messages.observe(observation, count("*").alias("messages")))
    return observation.get["messages"]


def require_valid_lines(files: DataFrame, lines: DataFrame) -> None:
    """Raise ``MalformedLineError`` for the first record with too few fields or a non-numeric field."""
    first_invalid = (
        bad_lines(count_lines_by_error(files, lines))
        .orderBy("file_id", "line_no")
        .first()
    )
    if first_invalid is not None:
        raise MalformedLineError(
            f"line {first_invalid.line_no} of file {first_invalid.file_id} is not 26 numbers"
        )


def validate_files(
    files: DataFrame, lines: DataFrame, records_path: str, quarantine_path: str
) -> DataFrame:
    """Write the records of valid files, quarantine malformed lines and return each file's validation result."""
    line_counts = materialize(count_lines_by_error(files, lines))
    validation_results = materialize(file_verdicts(files, line_counts))
    create_table(bad_lines(line_counts), quarantine_path)
    accepted_files = validation_results.filter("accepted").select("file_id")
    create_table(
        lookup_join(parse_lines(lines), accepted_files, ["file_id"]), records_path
    )
    return validation_results
