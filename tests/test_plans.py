"""Tests for batch job output tables, including failure recovery and idempotency."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from spoolwatch.errors import GoldEmptyError, SilverEmptyError, SilverMissingError
from spoolwatch.operators.health import engine_health
from spoolwatch.operators.messages import decode
from spoolwatch.operators.repeats import deduplicate
from spoolwatch.plans.chain import WarehousePaths, ingest_and_compare_status
from spoolwatch.plans.dashboard import open_reports, refresh_reports, serve_reports
from spoolwatch.plans.incremental import IncrementalGold
from spoolwatch.plans.maintenance import (
    compact_silver,
    deduplicate_silver,
    relabel_silver,
)
from spoolwatch.plans.publish import publish_files, validate_files
from spoolwatch.plans.refresh import read_gold, refresh_gold, verify_gold
from spoolwatch.plans.retention import Archive
from spoolwatch.plans.upsert import load_keyed_silver, merge_messages
from spoolwatch.sources.storage import StoragePath
from spoolwatch.sources.tables import read_silver
from spoolwatch.sources.topics import FolderTopic
from tests.builders import (
    START_TIME,
    add_parquet_file,
    file,
    make_table_df,
    line,
    make_message,
    make_line_rows,
    make_payload,
    make_reading,
    make_silver_df,
)
from tests.comparison import assert_same_rows, to_tuples

MINUTES_PER_DAY = 1440


@pytest.fixture
def silver_path(tmp_path):
    return add_parquet_file(
        tmp_path / "silver",
        "silver_readings",
        [make_reading(1), make_reading(1, 2), make_reading(None)],
    )


def test_refresh_overwrites_gold_and_sets_update_timestamp(
    spark, silver_path, tmp_path
):
    assert [
        refresh_gold(spark, silver_path, f"{tmp_path}/gold", now=START_TIME)
        for _ in range(2)
    ] == [2, 2]
    gold_df = spark.read.parquet(f"{tmp_path}/gold")
    assert gold_df.schema == read_gold(spark, f"{tmp_path}/gold").schema
    actual_df = gold_df.select("engine_id", "total_records", "analytics_updated_at")
    assert_same_rows(actual_df, [(1, 2, START_TIME), (None, 1, START_TIME)])


def test_refresh_preserves_gold_when_silver_is_missing_or_empty(
    spark, silver_path, tmp_path
):
    refresh_gold(spark, silver_path, f"{tmp_path}/gold")
    files_before = sorted((tmp_path / "gold").iterdir())
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes" / "readme.txt").write_text("not a table")
    add_parquet_file(tmp_path / "empty", "silver_readings", [])
    for folder, error in [
        ("absent", SilverMissingError),
        ("notes", SilverMissingError),
        ("empty", SilverEmptyError),
    ]:
        with pytest.raises(error, match=folder):
            refresh_gold(spark, f"{tmp_path}/{folder}", f"{tmp_path}/gold")
    assert sorted((tmp_path / "gold").iterdir()) == files_before


def test_refresh_rejects_output_path_overlapping_silver(spark, silver_path, tmp_path):
    with pytest.raises(ValueError, match="overlaps"):
        refresh_gold(spark, silver_path, tmp_path.as_uri())
    assert read_silver(spark, silver_path).count() == 3


def test_verification_fails_without_gold_rows(spark, tmp_path):
    with pytest.raises(GoldEmptyError):
        verify_gold(spark, f"{tmp_path}/gold")


def test_reports_are_overwritten_with_same_schema_when_sources_are_missing(
    spark, silver_path, tmp_path
):
    gold_path, missing_path, output_path = (
        f"{tmp_path}/{name}" for name in ("gold", "absent", "reports")
    )
    refresh_gold(spark, silver_path, gold_path)
    assert all(
        count
        for _, count in to_tuples(
            refresh_reports(spark, silver_path, gold_path, output_path)
        )
    )
    row_counts = dict(
        to_tuples(refresh_reports(spark, missing_path, missing_path, output_path))
    )
    assert row_counts == dict.fromkeys(row_counts, 0) | {"fleet_totals": 1}
    for name, report_df in open_reports(spark, silver_path, gold_path).items():
        assert spark.read.parquet(f"{output_path}/{name}").dtypes == report_df.dtypes
    assert to_tuples(spark.read.parquet(f"{output_path}/fleet_totals")) == [
        (0, 0, "0", 0, 0, 0)
    ]


def test_publish_respects_record_limit_and_returns_message_count(spark, tmp_path):
    files_df = make_table_df(spark, "source_files", [file(1), file(2)])
    lines_df = make_table_df(
        spark,
        "raw_lines",
        make_line_rows(1, [line(1), "", line(2)])
        + make_line_rows(2, [line(1), line(2)]),
    )
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    assert [publish_files(files_df, lines_df, topic, cap=cap) for cap in (0, 3)] == [
        0,
        3,
    ]
    assert_same_rows(decode(topic.read()).select("engine_id"), [(1,), (2,), (1001,)])


def test_validation_loads_valid_files_and_quarantines_malformed_lines(spark, tmp_path):
    files_df = make_table_df(
        spark, "source_files", [file(1), file(2), file(3, "notes")]
    )
    # Synthetic record in which a sensor reports an error string instead of a number.
    malformed_line = line(sensor_3="ERR")
    rows = (
        make_line_rows(1, [line(), "", line() + " 5"])
        + make_line_rows(2, [line(), "1 2", malformed_line])
        + make_line_rows(3, ["x"])
    )
    validate_files(
        files_df,
        make_table_df(spark, "raw_lines", rows),
        f"{tmp_path}/records",
        f"{tmp_path}/bad",
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/records").select("file_id", "line_no"),
        [(1, 1), (1, 3)],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/bad"),
        [(2, 2, "1 2", True, False), (2, 3, malformed_line, False, True)],
    )


def test_deduplication_accounts_for_every_row_and_is_idempotent(spark, tmp_path):
    latest_reading = make_reading(at=5, op_setting_2=0.3)
    silver_df = make_silver_df(
        spark,
        [make_reading(), latest_reading, make_reading(None), make_reading(cycle=None)],
    )
    deduplicated_df = deduplicate_silver(
        silver_df, f"{tmp_path}/kept", f"{tmp_path}/keyless"
    )
    assert to_tuples(deduplicated_df) == [(*latest_reading.values(), 2)]
    assert to_tuples(deduplicate(read_silver(spark, f"{tmp_path}/kept"))) == [
        (*latest_reading.values(), 1)
    ]
    assert read_silver(spark, f"{tmp_path}/keyless").count() == 2


def test_relabelling_changes_only_the_label(spark, tmp_path):
    high_temp_reading = make_reading(temperature_sensor=644.0)
    relabel_silver(make_silver_df(spark, [high_temp_reading]), f"{tmp_path}/new")
    expected = high_temp_reading | {"anomaly_status": "HIGH_TEMPERATURE"}
    assert to_tuples(read_silver(spark, f"{tmp_path}/new")) == [
        tuple(expected.values())
    ]


def test_compaction_overwrites_only_input_date_partitions(spark, tmp_path):
    silver_df = make_silver_df(
        spark,
        [
            make_reading(cycle=c, at=day * MINUTES_PER_DAY)
            for c in range(20)
            for day in (0, 1)
        ],
    ).repartition(9)
    compact_silver(silver_df, f"{tmp_path}/days")
    compact_silver(silver_df.filter("day(processed_at) = 10"), f"{tmp_path}/days")
    assert_same_rows(read_silver(spark, f"{tmp_path}/days"), silver_df)
    partition_dirs = sorted(
        path.parent.name for path in (tmp_path / "days").rglob("*.parquet")
    )
    assert partition_dirs == ["processed_date=2025-03-09", "processed_date=2025-03-10"]


def test_upsert_is_idempotent_and_ignores_stale_messages(spark, tmp_path):
    table = load_keyed_silver(
        make_silver_df(spark, [make_reading(1, 1), make_reading(1, 2)]),
        f"{tmp_path}/keyed",
    )
    updates = [
        make_message(5, make_payload(1, 2, rpm_sensor=2.0), at=9),
        make_message(6, make_payload(1, 3, rpm_sensor=3.0), at=9),
    ]
    merge_messages(table, make_table_df(spark, "topic_messages", updates))
    merged_rows = to_tuples(table.read())
    merge_messages(
        table,
        make_table_df(
            spark,
            "topic_messages",
            [*updates, make_message(7, make_payload(1, 3), at=1)],
        ),
    )
    assert_same_rows(table.read(), merged_rows)
    actions_df = table.read().select("cycle", "rpm_sensor", "merge_action")
    assert_same_rows(
        actions_df, [(1, 47.0, "KEPT"), (2, 2.0, "REPLACED"), (3, 3.0, "INSERTED")]
    )


def test_incremental_merge_resumes_after_failure_and_skips_merged_days(
    spark, tmp_path, monkeypatch
):
    readings = [
        make_reading(e, day, day * MINUTES_PER_DAY, rpm_sensor=47.005 + day)
        for e in (1, None)
        for day in range(4)
    ]
    silver_df = make_silver_df(spark, readings)
    gold = IncrementalGold(spark, f"{tmp_path}/gold")
    assert gold.read().isEmpty()
    assert gold.merge(silver_df, before=date(2025, 3, 10)) == [date(2025, 3, 9)]
    original_write = DataFrameWriter.parquet

    def fail_on_third_day(writer, path, **options):
        original_write(writer, path, **options)
        if path.endswith("2025-03-11"):
            Path(path, "_SUCCESS").unlink()
            raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(DataFrameWriter, "parquet", fail_on_third_day)
        gold.merge(silver_df)
    assert gold.merged_days() == [date(2025, 3, 9), date(2025, 3, 10)]
    assert gold.merge(silver_df) == [date(2025, 3, 11), date(2025, 3, 12)]
    assert gold.merge(silver_df) == []
    assert_same_rows(gold.read(), engine_health(silver_df).selectExpr("*", "4"))


def test_incremental_ingest_preserves_history_and_is_idempotent(
    spark, silver_path, tmp_path
):
    warehouse = WarehousePaths(
        silver_path, f"{tmp_path}/gold", f"{tmp_path}/checkpoint"
    )
    messages = [
        make_message(0, make_payload(1, 3, temperature_sensor=650.0)),
        make_message(1, make_payload(2)),
    ]
    topic = FolderTopic(
        spark, add_parquet_file(tmp_path / "topic", "topic_messages", messages)
    )
    refresh_gold(spark, warehouse.silver, warehouse.gold)
    first_run_df = ingest_and_compare_status(spark, topic, warehouse).filter(
        "new_records > 0"
    )
    assert_same_rows(
        first_run_df,
        [(1, "HEALTHY", "WARNING", 3, 1, 1), (2, None, "HEALTHY", 1, 1, 0)],
    )
    assert (
        ingest_and_compare_status(spark, topic, warehouse)
        .filter("new_records != 0")
        .isEmpty()
    )
    assert spark.read.parquet(silver_path).count() == 5


def test_refresh_reads_parquet_files_regardless_of_extension(
    spark, silver_path, tmp_path
):
    Path(silver_path, "0000.parquet").rename(Path(silver_path, "000000_0"))
    assert refresh_gold(spark, silver_path, f"{tmp_path}/gold") == 2
    add_parquet_file(silver_path, "silver_readings", [make_reading(7)])
    assert refresh_gold(spark, silver_path, f"{tmp_path}/gold") == 3


def test_serve_reports_requires_gold_but_not_silver(spark, silver_path, tmp_path):
    gold_path = f"{tmp_path}/gold"
    output_path = f"{tmp_path}/reports"
    with pytest.raises(GoldEmptyError, match="not available yet"):
        serve_reports(spark, silver_path, gold_path, output_path)
    assert not Path(output_path).exists()
    refresh_gold(spark, silver_path, gold_path)
    row_counts = dict(
        to_tuples(serve_reports(spark, f"{tmp_path}/absent", gold_path, output_path))
    )
    assert (row_counts["health_table"], row_counts["latest_snapshot"]) == (2, 0)


def test_reports_scan_silver_three_times_when_gold_is_current(
    spark, with_settings, silver_path, tmp_path
):
    refresh_gold(spark, silver_path, f"{tmp_path}/gold")
    with with_settings({"spark.sql.maxMetadataStringLength": 1000}):
        reports = open_reports(
            spark, silver_path, f"{tmp_path}/gold", gold_is_current=True
        ).values()
        assert (
            sum(
                df._jdf.queryExecution().executedPlan().toString().count(silver_path)
                for df in reports
            )
            == 3
        )


def test_archiving_resumes_without_data_loss_and_refresh_skips_archived_files(
    spark, tmp_path, monkeypatch
):
    readings_df = make_silver_df(
        spark,
        [
            make_reading(day % 3 or None, day, day * MINUTES_PER_DAY)
            for day in range(10)
        ],
    )
    silver_dir = f"{tmp_path}/silver"
    gold_dir = f"{tmp_path}/gold"
    archive = Archive(spark, f"{tmp_path}/archive")
    compact_silver(readings_df, silver_dir)
    original_move = StoragePath.move_to

    def fail_on_second_day(source, target):
        if "2025-03-10" in source.path:
            raise OSError("connection lost")
        original_move(source, target)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="connection lost"
    ):
        patch.setattr(StoragePath, "move_to", fail_on_second_day)
        archive.take_expired(silver_dir)
    assert_same_rows(
        archive.lifetime_health(read_silver(spark, silver_dir)),
        engine_health(readings_df),
    )
    assert [len(archive.take_expired(silver_dir)) for _ in range(2)] == [2, 0]
    assert_same_rows(read_silver(spark, archive.path), readings_df.filter("cycle < 3"))
    for archived_file in Path(archive.path).glob("processed_date=*/*.parquet"):
        # Intentionally corrupt the archived file so that any attempt to reread it fails.
        archived_file.write_text("not a table")
    refresh_gold(spark, silver_dir, gold_dir, archive=archive)
    assert_same_rows(
        read_gold(spark, gold_dir).drop("analytics_updated_at"),
        engine_health(readings_df),
    )
