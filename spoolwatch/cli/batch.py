"""CLI commands for batch jobs."""

from argparse import Namespace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from spoolwatch.cli.options import (
    RULE_OPTIONS,
    Command,
    load_input_files,
    policy_from_args,
)
from spoolwatch.operators.daily import describe_days
from spoolwatch.operators.reports import preview_gold
from spoolwatch.plans import maintenance
from spoolwatch.plans.chain import (
    WarehousePaths,
    ingest_and_compare_status,
    run_files_to_gold,
)
from spoolwatch.plans.dashboard import refresh_reports, serve_reports
from spoolwatch.plans.incremental import IncrementalGold
from spoolwatch.plans.publish import publish_files, require_valid_lines, validate_files
from spoolwatch.plans.refresh import read_gold, refresh_gold
from spoolwatch.plans.retention import Archive
from spoolwatch.plans.upsert import load_keyed_silver, merge_messages
from spoolwatch.queries.catalogue import all_queries
from spoolwatch.schemas import SILVER_SCHEMA
from spoolwatch.sources.tables import (
    create_table,
    read_silver,
    read_table,
    require_disjoint_paths,
)
from spoolwatch.sources.topics import open_topic


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish one JSON message per record in the text files."""
    manifest, lines = load_input_files(
        spark, args, numbered=args.strict or args.cap is not None
    )
    if args.strict:
        require_valid_lines(manifest, lines)
    message_count = publish_files(
        manifest, lines, open_topic(spark, args.topic), cap=args.cap, stride=args.stride
    )
    print(f"published {message_count:,} messages")


def validate(spark: SparkSession, args: Namespace) -> None:
    """Load the valid text files and quarantine malformed lines from the rest."""
    results_df = validate_files(
        *load_input_files(spark, args, numbered=True), args.output, args.quarantine
    )
    _show(results_df.orderBy("accepted", "file_id"))


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Check silver, rebuild gold and verify it."""
    refresh_gold(
        spark,
        args.silver,
        args.gold,
        policy_from_args(spark, args),
        archive=_get_archive(spark, args),
    )
    _show(preview_gold(read_gold(spark, args.gold)))


def merge_days(spark: SparkSession, args: Namespace) -> None:
    """Merge new, complete days from silver into an incremental gold table."""
    gold = IncrementalGold(spark, args.gold, policy_from_args(spark, args))
    days = gold.merge(
        read_table(spark, args.silver, SILVER_SCHEMA),
        args.before or datetime.now(timezone.utc).date(),
    )
    print(f"merged {len(days)} days")


def reports(spark: SparkSession, args: Namespace) -> None:
    """Rebuild gold, unless --stored is set, and write the nine dashboard reports."""
    policy = policy_from_args(spark, args)
    report_args = spark, args.silver, args.gold, args.output, policy, args.engine
    if args.stored:
        _show(serve_reports(*report_args))
    else:
        refresh_gold(
            spark, args.silver, args.gold, policy, archive=_get_archive(spark, args)
        )
        # With an archive, gold also includes engines that no longer have readings in silver.
        _show(refresh_reports(*report_args, gold_is_current=not args.archive))


def catch_up(spark: SparkSession, args: Namespace) -> None:
    """Append new messages to silver, refresh gold and show the engines whose status changed."""
    topic = open_topic(spark, args.topic)
    changes = ingest_and_compare_status(
        spark, topic, _build_warehouse(spark, args), policy_from_args(spark, args)
    )
    _show(changes.filter("health_status IS DISTINCT FROM previous_status"))


def chain(spark: SparkSession, args: Namespace) -> None:
    """Run the end-to-end pipeline from text files through the topic and silver to a verified gold table."""
    manifest, lines = load_input_files(spark, args, numbered=False)
    gold = run_files_to_gold(
        manifest,
        lines,
        open_topic(spark, args.topic),
        _build_warehouse(spark, args),
        policy_from_args(spark, args),
    )
    _show(preview_gold(gold))


def deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Write a copy of silver with one reading per engine and cycle."""
    deduplicated_df = maintenance.deduplicate_silver(
        read_silver(spark, args.silver), args.output, args.quarantine
    )
    print(f"kept {deduplicated_df.count():,} readings")


def relabel(spark: SparkSession, args: Namespace) -> None:
    """Write a copy of silver with the current labels."""
    changes = maintenance.relabel_silver(
        read_silver(spark, args.silver), args.output, policy_from_args(spark, args)
    )
    _show(changes.filter("changed"))


def compact(spark: SparkSession, args: Namespace) -> None:
    """Write a copy of silver partitioned by day and compacted into a few large files."""
    require_disjoint_paths(spark, args.silver, args.output)
    compacted_df = maintenance.compact_silver(
        read_silver(spark, args.silver), args.output
    )
    _show(describe_days(compacted_df).orderBy("processed_date", ascending=False))


def expire(spark: SparkSession, args: Namespace) -> None:
    """Move expired daily partitions from a compacted silver table to its archive."""
    days = Archive(spark, args.archive).take_expired(
        args.silver, args.keep_days, policy_from_args(spark, args)
    )
    print(f"archived {len(days)} days")


def upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert the topic's messages into a keyed table, initializing it from silver if it is new."""
    table = load_keyed_silver(read_silver(spark, args.silver), args.output)
    merge_messages(
        table, open_topic(spark, args.topic).read(), policy_from_args(spark, args)
    )
    print(f"merged as version {table.latest_version()}")


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a directory of input tables, and show or write its result."""
    queries = all_queries()
    if args.name not in queries:
        raise SystemExit(f"no query {args.name!r}; see list-queries")
    result = queries[args.name](spark, args.data)
    _show(result if args.output is None else create_table(result, args.output))


def list_queries(spark: SparkSession, args: Namespace) -> None:
    """List the named queries."""
    for name, query_fn in all_queries().items():
        print(f"{name}: {query_fn.__doc__}")


def _get_archive(spark: SparkSession, args: Namespace) -> Archive | None:
    return Archive(spark, args.archive) if args.archive else None


def _build_warehouse(spark: SparkSession, args: Namespace) -> WarehousePaths:
    return WarehousePaths(
        args.silver, args.gold, args.checkpoint, _get_archive(spark, args)
    )


def _show(df: DataFrame) -> None:
    df.show(truncate=False)


COMMANDS = (
    Command(publish, ("manifest", "folder", "topic"), ("cap", "stride", "strict")),
    Command(validate, ("manifest", "folder", "output", "quarantine")),
    Command(refresh, ("silver", "gold"), ("archive", *RULE_OPTIONS)),
    Command(merge_days, ("silver", "gold"), ("before", *RULE_OPTIONS)),
    Command(
        reports,
        ("silver", "gold", "output"),
        ("stored", "archive", "engine", *RULE_OPTIONS),
    ),
    Command(
        catch_up, ("topic", "silver", "gold", "checkpoint"), ("archive", *RULE_OPTIONS)
    ),
    Command(
        chain,
        ("manifest", "folder", "topic", "silver", "gold", "checkpoint"),
        ("archive", *RULE_OPTIONS),
    ),
    Command(deduplicate, ("silver", "output", "quarantine")),
    Command(relabel, ("silver", "output"), RULE_OPTIONS),
    Command(compact, ("silver", "output")),
    Command(expire, ("silver", "archive"), ("keep-days", *RULE_OPTIONS)),
    Command(upsert, ("silver", "topic", "output"), RULE_OPTIONS),
    Command(query, ("name", "data"), ("output",)),
    Command(list_queries),
)
