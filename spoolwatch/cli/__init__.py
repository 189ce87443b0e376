"""Run a telemetry job. Master, memory and connectors come from spark-submit or spark-defaults.conf."""

import sys
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from spoolwatch.cli import batch, streams
from spoolwatch.errors import CheckError
from spoolwatch.session import get_session


def build_parser() -> ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = ArgumentParser(prog="spoolwatch", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for command in (*batch.COMMANDS, *streams.COMMANDS):
        command.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. Return exit status 1 if a data quality check fails, so a scheduler can retry or alert."""
    args = build_parser().parse_args(argv)
    try:
        args.handler(spark or get_session(f"spoolwatch {args.command}"), args)
    except CheckError as error:
        print(f"{error.outcome}: {error}", file=sys.stderr)
        return 1
    return 0
