"""CLI commands for streaming jobs. Each runs until stopped or, with ``--backlog``, until it has caught up."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from spoolwatch.cli.options import (
    RULE_OPTIONS,
    Command,
    load_input_files,
    policy_from_args,
)
from spoolwatch.operators.records import scan_records
from spoolwatch.schemas import LIFE_LABELS_SCHEMA
from spoolwatch.sources.tables import read_silver, read_table
from spoolwatch.sources.text_files import read_manifest
from spoolwatch.sources.topics import open_topic
from spoolwatch.streaming import (
    alerts,
    compound_faults,
    consumer,
    live_tables,
    scoring,
    windows,
)
from spoolwatch.streaming.sinks import StreamRun, await_streams


def consume(spark: SparkSession, args: Namespace) -> None:
    """Append a labelled reading per message to silver."""
    consumer_args = (
        _read_message_stream(spark, args),
        args.silver,
        _build_stream_run(args),
        policy_from_args(spark, args),
    )
    await_streams(
        (
            consumer.start_fan_out(*consumer_args)
            if args.monitor
            else [consumer.start_consumer(*consumer_args)]
        ),
        _build_stream_run(args),
    )


def consume_screened(spark: SparkSession, args: Namespace) -> None:
    """Like consume, but quarantine invalid messages."""
    messages = _read_message_stream(spark, args)
    policy = policy_from_args(spark, args)
    consumer.start_validated_ingest(
        messages, args.silver, args.quarantine, _build_stream_run(args), policy
    ).awaitTermination()


def consume_distinct(spark: SparkSession, args: Namespace) -> None:
    """Like consume, but deduplicate redelivered readings."""
    messages = _read_message_stream(spark, args)
    policy = policy_from_args(spark, args)
    consumer.start_deduplication(
        messages, args.silver, _build_stream_run(args), policy
    ).awaitTermination()


def ingest_files(spark: SparkSession, args: Namespace) -> None:
    """Load text files into silver as they arrive in a directory."""
    manifest = read_manifest(spark, args.manifest)
    policy = policy_from_args(spark, args)
    query = consumer.start_file_ingest(
        manifest, args.folder, args.silver, _build_stream_run(args), policy, args.stride
    )
    query.awaitTermination()


def watch_health(spark: SparkSession, args: Namespace) -> None:
    """Maintain each engine's current health in a keyed table."""
    messages = _read_message_stream(spark, args)
    policy = policy_from_args(spark, args)
    live_tables.start_live_health(
        messages, args.output, _build_stream_run(args), policy
    ).awaitTermination()


def watch_snapshot(spark: SparkSession, args: Namespace) -> None:
    """Maintain each engine's latest reading in a keyed table."""
    messages = _read_message_stream(spark, args)
    policy = policy_from_args(spark, args)
    live_tables.start_live_snapshot(
        messages, args.output, _build_stream_run(args), policy
    ).awaitTermination()


def watch_labels(spark: SparkSession, args: Namespace) -> None:
    """Count readings per label in 15-minute windows."""
    messages = _read_message_stream(spark, args)
    policy = policy_from_args(spark, args)
    windows.start_label_windows(
        messages, args.output, _build_stream_run(args), policy, args.lateness
    ).awaitTermination()


def watch_overheating(spark: SparkSession, args: Namespace) -> None:
    """Record the one-hour sliding windows in which an engine overheated repeatedly."""
    messages = _read_message_stream(spark, args)
    windows.start_overheat_windows(
        messages, args.output, _build_stream_run(args), lateness=args.lateness
    ).awaitTermination()


def watch_sessions(spark: SparkSession, args: Namespace) -> None:
    """Record each engine's activity sessions."""
    messages = _read_message_stream(spark, args)
    policy = policy_from_args(spark, args)
    windows.start_sessions(
        messages, args.output, _build_stream_run(args), policy, lateness=args.lateness
    ).awaitTermination()


def watch_floods(spark: SparkSession, args: Namespace) -> None:
    """Record the top senders by message volume for each hour."""
    windows.start_flood_detection(
        _read_message_stream(spark, args),
        args.output,
        _build_stream_run(args),
        args.lateness,
    ).awaitTermination()


def watch_status(spark: SparkSession, args: Namespace) -> None:
    """Raise an alert when new messages worsen an engine's status relative to its baseline in silver."""
    messages = _read_message_stream(spark, args)
    silver = read_silver(spark, args.silver)
    policy = policy_from_args(spark, args)
    alerts.start_status_alerts(
        messages, silver, args.output, _build_stream_run(args), policy
    ).awaitTermination()


def watch_deviations(spark: SparkSession, args: Namespace) -> None:
    """Record temperatures that deviate from the engine's history in silver."""
    messages = _read_message_stream(spark, args)
    silver = read_silver(spark, args.silver)
    scoring.start_deviation_watch(
        messages, silver, args.output, _build_stream_run(args)
    ).awaitTermination()


def watch_compound_faults(spark: SparkSession, args: Namespace) -> None:
    """Record pressure drops that follow overheating."""
    compound_faults.start_compound_fault_watch(
        _read_message_stream(spark, args), args.output, _build_stream_run(args)
    ).awaitTermination()


def score_life(spark: SparkSession, args: Namespace) -> None:
    """Train on the text files once, then predict the remaining useful life for every message."""
    records = scan_records(*load_input_files(spark, args, numbered=True))
    messages = _read_message_stream(spark, args)
    labels = read_table(spark, args.labels, LIFE_LABELS_SCHEMA)
    scoring.start_life_scoring(
        messages, records, labels, args.output, _build_stream_run(args)
    ).awaitTermination()


def _build_stream_run(args: Namespace) -> StreamRun:
    return StreamRun(args.checkpoint, None if args.backlog else args.interval)


def _read_message_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return consumer.subscribe(
        open_topic(spark, args.topic, args.batch_limit),
        _build_stream_run(args),
        args.starting,
    )


_SILVER_SINK_OPTIONS = ("topic", "silver", "checkpoint")
_TABLE_SINK_OPTIONS = ("topic", "output", "checkpoint")
_SCHEDULE_OPTIONS = ("interval", "backlog")
_SUBSCRIPTION_OPTIONS = ("starting", "batch-limit", *_SCHEDULE_OPTIONS)

COMMANDS = (
    Command(
        consume,
        _SILVER_SINK_OPTIONS,
        ("monitor", *_SUBSCRIPTION_OPTIONS, *RULE_OPTIONS),
    ),
    Command(
        consume_screened,
        (*_SILVER_SINK_OPTIONS, "quarantine"),
        (*_SUBSCRIPTION_OPTIONS, *RULE_OPTIONS),
    ),
    Command(
        consume_distinct, _SILVER_SINK_OPTIONS, (*_SUBSCRIPTION_OPTIONS, *RULE_OPTIONS)
    ),
    Command(
        ingest_files,
        ("manifest", "folder", "silver", "checkpoint"),
        ("stride", *_SCHEDULE_OPTIONS, *RULE_OPTIONS),
    ),
    Command(watch_health, _TABLE_SINK_OPTIONS, (*_SUBSCRIPTION_OPTIONS, *RULE_OPTIONS)),
    Command(
        watch_snapshot, _TABLE_SINK_OPTIONS, (*_SUBSCRIPTION_OPTIONS, *RULE_OPTIONS)
    ),
    Command(
        watch_labels,
        _TABLE_SINK_OPTIONS,
        ("lateness", *_SUBSCRIPTION_OPTIONS, *RULE_OPTIONS),
    ),
    Command(
        watch_overheating, _TABLE_SINK_OPTIONS, ("lateness", *_SUBSCRIPTION_OPTIONS)
    ),
    Command(
        watch_sessions,
        _TABLE_SINK_OPTIONS,
        ("lateness", *_SUBSCRIPTION_OPTIONS, *RULE_OPTIONS),
    ),
    Command(watch_floods, _TABLE_SINK_OPTIONS, ("lateness", *_SUBSCRIPTION_OPTIONS)),
    Command(
        watch_status,
        (*_TABLE_SINK_OPTIONS, "silver"),
        (*_SUBSCRIPTION_OPTIONS, *RULE_OPTIONS),
    ),
    Command(watch_deviations, (*_TABLE_SINK_OPTIONS, "silver"), _SUBSCRIPTION_OPTIONS),
    Command(watch_compound_faults, _TABLE_SINK_OPTIONS, _SUBSCRIPTION_OPTIONS),
    Command(
        score_life,
        (*_TABLE_SINK_OPTIONS, "manifest", "folder", "labels"),
        _SUBSCRIPTION_OPTIONS,
    ),
)
