"""Integration tests that run the CLI commands against real files and directories."""

import shlex

import pytest

from spoolwatch.cli import main, streams
from spoolwatch.session import DEFAULTS, get_session
from tests.builders import (
    add_parquet_file,
    line,
    make_message,
    make_payload,
    make_reading,
)
from tests.comparison import assert_same_rows, to_tuples


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to a directory of sample inputs and returns the captured output."""
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "a.txt").write_text(
        "\n".join(line(1, cycle, sensor_2=650) for cycle in range(25))
    )
    (tmp_path / "files" / "b.txt").write_text(f"{line(1)}\n1 2\n")
    (tmp_path / "manifest.csv").write_text(
        "file_id,file_name,kind,subset\n1,a.txt,test,x\n2,b.txt,train,x\n"
    )
    add_parquet_file(
        tmp_path / "silver",
        "silver_readings",
        [make_reading(), make_reading(), make_reading(2, rpm_sensor=50.0)],
    )
    add_parquet_file(
        tmp_path / "topic",
        "topic_messages",
        [make_message(0, make_payload(2, 9, temperature_sensor=650.0))],
    )
    add_parquet_file(tmp_path / "labels", "life_labels", [])

    def run_command(command, status=0):
        assert (
            main(
                [arg.replace("@", str(tmp_path)) for arg in shlex.split(command)], spark
            )
            == status
        )
        return "".join(capsys.readouterr())

    return run_command


def test_individual_stages_match_chain_command(spark, run, tmp_path):
    input_args = "--manifest @/manifest.csv --folder @/files"
    assert "published 27 messages" in run(f"publish {input_args} --topic @/t1")
    run(
        "consume --topic @/t1 --silver @/s1 --checkpoint @/c1 --starting earliest --backlog"
    )
    assert "CRITICAL" in run("refresh --silver @/s1 --gold @/g1")
    run(f"chain {input_args} --topic @/t2 --silver @/s2 --gold @/g2 --checkpoint @/c2")
    for gold_dir in ("g1", "g2"):
        health_df = spark.read.parquet(f"{tmp_path}/{gold_dir}").select(
            "engine_id", "total_records", "health_status"
        )
        assert_same_rows(health_df, [(1, 25, "CRITICAL"), (1001, 2, "HEALTHY")])


def test_explicit_config_overrides_session_defaults(spark, with_settings):
    overridden_key, *other_keys = DEFAULTS
    with with_settings({**DEFAULTS, overridden_key: "1MB"}):
        for key in other_keys:
            spark.conf.unset(key)
        session = get_session("test")
        assert {key: session.conf.get(key) for key in DEFAULTS} == {
            **DEFAULTS,
            overridden_key: "1MB",
        }


def test_failed_check_reports_cause_and_exits_nonzero(run):
    assert "SILVER_MISSING" in run("refresh --silver @/absent --gold @/gold", status=1)


def test_strict_publish_writes_nothing_if_any_line_is_malformed(run, tmp_path):
    output = run(
        "publish --manifest @/manifest.csv --folder @/files --topic @/out --strict",
        status=1,
    )
    assert "line 2 of file 2" in output
    assert not (tmp_path / "out").exists()


def test_rule_table_overrides_built_in_rules(spark, run, tmp_path):
    rule = {
        "rule_set": "fast",
        "sensor": "rpm_sensor",
        "comparison": ">",
        "threshold": 48.0,
        "label": "RACING",
    }
    add_parquet_file(tmp_path / "rules", "threshold_rules", [rule])
    run(
        "reports --silver @/silver --gold @/gold --output @/reports --rules @/rules --rule-set fast --engine 2"
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/reports/anomaly_series"),
        [(1, "RACING", 0), (2, "RACING", 1)],
    )
    assert to_tuples(spark.read.parquet(f"{tmp_path}/reports/temperature_trend")) == [
        (2, 1, 642.0)
    ]


@pytest.mark.parametrize(
    ("command", "printed"),
    [
        (
            "publish --manifest @/manifest.csv --folder @/files --topic @/out --cap 26",
            "published 26",
        ),
        (
            "validate --manifest @/manifest.csv --folder @/files --output @/out --quarantine @/bad",
            "false",
        ),
        ("merge-days --silver @/silver --gold @/out", "merged 1 days"),
        (
            "catch-up --topic @/topic --silver @/silver --gold @/out --checkpoint @/progress",
            "WARNING",
        ),
        (
            "deduplicate --silver @/silver --output @/out --quarantine @/bad",
            "kept 2 readings",
        ),
        ("relabel --silver @/silver --output @/out", "new_label"),
        ("compact --silver @/silver --output @/out", "2025-03-09"),
        ("upsert --silver @/silver --topic @/topic --output @/out", "version 2"),
        ("list-queries", "cycle_gaps: The runs"),
    ],
)
def test_batch_command_prints_result(run, command, printed):
    assert printed in run(command)


def test_query_command_writes_result(spark, run, tmp_path, awkward_dir):
    run(f"query --name fleet_totals --data {awkward_dir} --output @/totals")
    assert spark.read.parquet(f"{tmp_path}/totals").count() == 1


@pytest.mark.parametrize("command", streams.COMMANDS, ids=lambda command: command.name)
def test_stream_command_consumes_backlog(run, tmp_path, command):
    paths_by_option = {"manifest": "manifest.csv", "folder": "files"}
    options = " ".join(
        f"--{option} @/{paths_by_option.get(option, option)}"
        for option in command.required
    )
    run(
        f"{command.name} {options} --backlog"
        + (" --starting earliest" if "starting" in command.optional else "")
    )
    assert (tmp_path / "checkpoint" / "commits" / "0").exists()


def test_compaction_rejects_output_overlapping_source(run):
    with pytest.raises(ValueError, match="overlaps"):
        run("compact --silver @/silver --output @/silver")


def test_stored_reports_require_gold_table(run):
    assert "not available yet" in run(
        "reports --stored --silver @/silver --gold @/gold --output @/out", status=1
    )


def test_expire_requires_compacted_table(run):
    with pytest.raises(ValueError, match="must be compacted"):
        run("expire --silver @/silver --archive @/archive")
    run("compact --silver @/silver --output @/days")
    assert "archived 0 days" in run(
        "expire --silver @/days --archive @/archive --keep-days 1"
    )
