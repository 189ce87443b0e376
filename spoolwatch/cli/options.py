"""Shared CLI options and helpers that build objects from the parsed arguments."""

from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from spoolwatch import schemas
from spoolwatch.operators.records import ID_STRIDE
from spoolwatch.operators.rule_analysis import load_policies
from spoolwatch.policy import DEFAULT_POLICY, HealthPolicy
from spoolwatch.sources.tables import read_table
from spoolwatch.sources.text_files import read_lines, read_manifest
from spoolwatch.sources.topics import EARLIEST, LATEST
from spoolwatch.streaming.sinks import BATCH_INTERVAL

OPTIONS: dict[str, dict[str, Any]] = {
    "manifest": {
        "help": "list of the text files: Parquet or .csv with file_id, file_name, kind, subset"
    },
    "folder": {"help": "folder that the manifest's file names are relative to"},
    "topic": {
        "help": "kafka://host:port/name, or a folder that stands in for the topic"
    },
    "silver": {"help": "table of readings"},
    "gold": {"help": "table of health rows"},
    "archive": {
        "help": "table of the readings that have left silver; gold then covers both"
    },
    "keep-days": {
        "type": int,
        "default": 7,
        "help": "calendar days that stay in silver (default: %(default)s)",
    },
    "stored": {
        "action": "store_true",
        "help": "use gold as it is stored, without a rebuild",
    },
    "output": {"help": "where the result is written"},
    "quarantine": {"help": "table for refused rows"},
    "checkpoint": {"help": "folder for the stream's progress"},
    "labels": {"help": "table of the remaining life of test units"},
    "data": {"help": "folder of input tables"},
    "name": {"help": "name of the query, as shown by list-queries"},
    "rules": {"help": "table of threshold rules to use in place of the built-in ones"},
    "rule-set": {
        "default": "current",
        "help": "the set to take from --rules (default: %(default)s)",
    },
    "cap": {"type": int, "help": "send only this many records, in file and line order"},
    "strict": {
        "action": "store_true",
        "help": "send nothing if any line is short or not numeric",
    },
    "stride": {
        "type": int,
        "default": ID_STRIDE,
        "help": "engine ids per file (default: %(default)s)",
    },
    "engine": {
        "type": int,
        "help": "engine of the temperature trend (default: the lowest id)",
    },
    "before": {
        "type": date.fromisoformat,
        "help": "first day that is not complete (default: today in UTC)",
    },
    "starting": {
        "choices": (LATEST, EARLIEST),
        "default": LATEST,
        "help": "where a new stream begins",
    },
    "interval": {
        "default": BATCH_INTERVAL,
        "help": "time between batches (default: %(default)s)",
    },
    "backlog": {
        "action": "store_true",
        "help": "stop once everything that is there has been consumed",
    },
    "batch-limit": {
        "type": int,
        "help": "most messages (Kafka) or files (folder) in one batch",
    },
    "lateness": {
        "help": "drop messages later than this, such as '2 days', to bound the state"
    },
    "monitor": {
        "action": "store_true",
        "help": "also show the labelled readings on the console",
    },
}
RULE_OPTIONS = ("rules", "rule-set")


@dataclass(frozen=True)
class Command:
    """A subcommand whose name and help text come from its handler."""

    handler: Callable[[SparkSession, Namespace], None]
    required: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        """The subcommand name used on the command line."""
        return self.handler.__name__.replace("_", "-")

    def add_to(self, subparsers: Any) -> None:
        """Register this command with the subparsers of an ``ArgumentParser``."""
        parser = subparsers.add_parser(
            self.name, help=self.handler.__doc__, description=self.handler.__doc__
        )
        parser.set_defaults(handler=self.handler)
        for option in (*self.required, *self.optional):
            parser.add_argument(
                f"--{option}", required=option in self.required, **OPTIONS[option]
            )


def policy_from_args(spark: SparkSession, args: Namespace) -> HealthPolicy:
    """Return the policy selected by ``--rules`` and ``--rule-set``, or the default if ``--rules`` is not set."""
    if args.rules is None:
        return DEFAULT_POLICY
    policies = load_policies(
        read_table(spark, args.rules, schemas.THRESHOLD_RULES_SCHEMA)
    )
    if args.rule_set not in policies:
        raise SystemExit(
            f"no rule set {args.rule_set!r} in {args.rules}; it has {sorted(policies)}"
        )
    return policies[args.rule_set]


def load_input_files(
    spark: SparkSession, args: Namespace, *, numbered: bool
) -> tuple[DataFrame, DataFrame]:
    """Read the manifest at ``--manifest`` and the lines of its files under ``--folder``."""
    manifest = read_manifest(spark, args.manifest)
    return manifest, read_lines(manifest, args.folder, numbered=numbered)
