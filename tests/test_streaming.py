"""Streaming jobs produce the same results regardless of micro-batch boundaries and restarts."""

import os
from random import Random

import pyarrow.parquet as pq
import pytest

from spoolwatch.operators.records import scan_records
from spoolwatch.plans.maintenance import compact_silver
from spoolwatch.plans.refresh import read_gold, refresh_gold
from spoolwatch.queries import streams as expected
from spoolwatch.schemas import MESSAGE_KEY, SETTING_COLUMNS
from spoolwatch.sources.dataset import Dataset
from spoolwatch.sources.keyed_table import KeyedTable
from spoolwatch.sources.tables import read_silver
from spoolwatch.sources.topics import FolderTopic
from spoolwatch.streaming import (
    alerts,
    compound_faults,
    consumer,
    live_tables,
    scoring,
    windows,
)
from spoolwatch.streaming.sinks import StreamRun, await_streams
from tests.builders import (
    START_TIME,
    add_parquet_file,
    file,
    make_table_df,
    line,
    make_message,
    minutes_after_start,
    make_payload,
    make_reading,
    make_silver_df,
)
from tests.comparison import assert_matches_sql, assert_same_rows, to_tuples


class StreamHarness:
    """A topic, an output location and a checkpoint for one stream."""

    def __init__(self, spark, folder):
        self.folder = folder
        self.topic = FolderTopic(spark, f"{folder}/topic")
        self.output = f"{folder}/output"
        self.run = StreamRun.backlog(f"{folder}/checkpoint")

    def send(self, messages):
        add_parquet_file(self.topic.path, "topic_messages", messages)

    def deliver(self, messages, start_query):
        """Send messages and run the stream until the backlog is processed."""
        self.send(messages)
        start_query(self.topic.stream()).awaitTermination()

    def deliver_roughly(self, data_dir, start_query):
        """Send messages out of order over two runs, then replay the last batch to simulate a crash before commit."""
        messages = pq.read_table(f"{data_dir}/topic_messages.parquet").to_pylist()
        Random(1).shuffle(messages)
        for batch in (messages[:-60], messages[-60:]):
            self.deliver(batch, start_query)
        for commit_file in (self.folder / "checkpoint" / "commits").glob("*1*"):
            commit_file.unlink()
        start_query(self.topic.stream()).awaitTermination()


@pytest.fixture
def rig(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def read_keyed(spark, path):
    return KeyedTable.open(spark, path).read()


def make_reader_without_columns(*columns):
    return lambda spark, path: read_silver(spark, path).drop(*columns)


JOBS = [
    (
        consumer.start_consumer,
        make_reader_without_columns("processed_at"),
        expected.STREAM_TO_SILVER_SQL,
    ),
    (
        consumer.start_deduplication,
        make_reader_without_columns("processed_at", *SETTING_COLUMNS),
        expected.STREAM_DEDUP_SQL,
    ),
    (live_tables.start_live_health, read_keyed, expected.STREAM_ENGINE_HEALTH_SQL),
    (live_tables.start_live_snapshot, read_keyed, expected.STREAM_LATEST_SNAPSHOT_SQL),
    (windows.start_label_windows, read_keyed, expected.STREAM_LABEL_WINDOWS_SQL),
    (windows.start_overheat_windows, read_keyed, expected.STREAM_OVERHEAT_WINDOWS_SQL),
    (
        windows.start_sessions,
        windows.read_sessions,
        expected.STREAM_ENGINE_SESSIONS_SQL,
    ),
    (
        compound_faults.start_compound_fault_watch,
        read_keyed,
        expected.STREAM_HEAT_THEN_PRESSURE_DROP_SQL,
    ),
]


@pytest.mark.parametrize(
    ("start", "read", "statement"), JOBS, ids=[job[0].__name__ for job in JOBS]
)
def test_output_is_correct_after_late_messages_restarts_and_replay(
    spark, rig, awkward_dir, start, read, statement
):
    rig.deliver_roughly(
        awkward_dir, lambda messages: start(messages, rig.output, rig.run)
    )
    assert_matches_sql(read(spark, rig.output), statement, awkward_dir)


@pytest.mark.parametrize(
    ("start", "read", "statement"),
    [
        (
            alerts.start_status_alerts,
            alerts.read_alerts,
            expected.STREAM_STATUS_ALERTS_SQL,
        ),
        (
            scoring.start_deviation_watch,
            lambda s, path: s.read.parquet(path),
            expected.STREAM_BASELINE_DEVIATION_SQL,
        ),
    ],
    ids=["alerts", "deviations"],
)
def test_restarts_reuse_initial_history(
    spark, rig, awkward_dir, start, read, statement
):
    silver = Dataset(spark, awkward_dir).silver
    histories = iter([silver, silver.limit(0), silver.union(silver)])
    rig.deliver_roughly(
        awkward_dir,
        lambda messages: start(messages, next(histories), rig.output, rig.run),
    )
    assert_matches_sql(read(spark, rig.output), statement, awkward_dir)


def test_restarts_reuse_initial_model(spark, rig, awkward_dir):
    data = Dataset(spark, awkward_dir)
    records = scan_records(data.files, data.lines)
    train_dfs = iter([records, records.limit(0), records.limit(0)])
    rig.deliver_roughly(
        awkward_dir,
        lambda messages: scoring.start_life_scoring(
            messages, next(train_dfs), data.life_labels, rig.output, rig.run
        ),
    )
    assert_same_rows(
        spark.read.parquet(rig.output),
        expected.stream_remaining_life_scoring(spark, awkward_dir),
    )


def test_validated_ingest_routes_each_message_to_exactly_one_table(
    spark, rig, awkward_dir
):
    quarantine_path = f"{rig.folder}/quarantine"
    rig.deliver_roughly(
        awkward_dir,
        lambda messages: consumer.start_validated_ingest(
            messages, rig.output, quarantine_path, rig.run
        ),
    )
    quarantine_df = spark.read.parquet(quarantine_path)
    sent_df = rig.topic.read()
    assert (
        quarantine_df.count() + read_silver(spark, rig.output).count()
        == sent_df.count()
    )
    assert_same_rows(
        quarantine_df.select(sent_df.columns),
        sent_df.join(quarantine_df, list(MESSAGE_KEY), "left_semi"),
    )


def test_late_messages_backdate_alert_and_retract_skipped_warning(spark, rig):
    def deliver_and_read_alerts(messages):
        history = make_silver_df(spark, [make_reading(pressure_sensor=1.0)] * 5)
        rig.deliver(
            messages,
            lambda stream: alerts.start_status_alerts(
                stream, history, rig.output, rig.run
            ),
        )
        return to_tuples(alerts.read_alerts(spark, rig.output))

    low_pressure = make_payload(pressure_sensor=1.0)
    assert deliver_and_read_alerts([make_message(0, low_pressure, at=30)]) == [
        (1, "WARNING", "HEALTHY", minutes_after_start(30), 6)
    ]
    assert deliver_and_read_alerts([make_message(1, low_pressure, at=20)]) == [
        (1, "WARNING", "HEALTHY", minutes_after_start(20), 6)
    ]
    burst = [make_message(2 + i, low_pressure, at=10) for i in range(16)]
    assert deliver_and_read_alerts(burst) == [
        (1, "CRITICAL", "HEALTHY", minutes_after_start(10), 21)
    ]


def test_deduplication_treats_signed_zeros_as_equal(spark, rig):
    for offset, rpm in enumerate([0.0, -0.0]):
        rig.deliver(
            [make_message(offset, make_payload(rpm_sensor=rpm))],
            lambda messages: consumer.start_deduplication(
                messages, rig.output, rig.run
            ),
        )
    assert read_silver(spark, rig.output).count() == 1


def test_lateness_bound_drops_messages_behind_watermark(spark, rig):
    for batch in (
        [make_message(0, make_payload(), at=600)],
        [
            make_message(1, make_payload(), at=0),
            make_message(2, make_payload(), at=590),
        ],
    ):
        rig.deliver(
            batch,
            lambda messages: windows.start_label_windows(
                messages, rig.output, rig.run, lateness="1 hour"
            ),
        )
    assert_same_rows(
        read_keyed(spark, rig.output).select("window_start"),
        [(minutes_after_start(585),), (minutes_after_start(600),)],
    )


@pytest.mark.parametrize(
    ("starting", "cycles"), [("latest", [1, 2]), ("earliest", [0, 1, 2])]
)
def test_starting_offsets_apply_only_to_first_run(spark, rig, starting, cycles):
    for offset, starting_offsets in enumerate([starting, "latest", "earliest"]):
        rig.send([make_message(offset, make_payload(cycle=offset))])
        messages = consumer.subscribe(rig.topic, rig.run, starting_offsets)
        consumer.start_consumer(messages, rig.output, rig.run).awaitTermination()
    assert_same_rows(
        read_silver(spark, rig.output).select("cycle"), [(cycle,) for cycle in cycles]
    )


def test_consumer_can_start_before_first_message(spark, rig):
    def consume():
        consumer.start_consumer(
            consumer.subscribe(rig.topic, rig.run), rig.output, rig.run
        ).awaitTermination()

    consume()
    rig.send([make_message(0, make_payload())])
    consume()
    assert read_silver(spark, rig.output).count() == 1


def test_silver_has_one_timestamp_per_batch_and_ignores_uncommitted_files(spark, rig):
    for offset in (0, 2):
        rig.send([make_message(offset, make_payload()), make_message(offset + 1, None)])
    rate_limited_topic = FolderTopic(spark, rig.topic.path, files_per_batch=1)
    consumer.start_consumer(
        rate_limited_topic.stream(), rig.output, rig.run
    ).awaitTermination()
    add_parquet_file(rig.output, "silver_readings", [make_reading()])
    assert to_tuples(
        read_silver(spark, rig.output).groupBy("processed_at").count().select("count")
    ) == [(2,), (2,)]


@pytest.mark.parametrize(
    "start", [consumer.start_consumer, live_tables.start_live_snapshot]
)
def test_table_written_with_another_checkpoint_is_rejected(rig, start):
    rig.deliver(
        [make_message(0, make_payload())],
        lambda messages: start(messages, rig.output, rig.run),
    )
    with pytest.raises(ValueError, match="another checkpoint"):
        start(rig.topic.stream(), rig.output, StreamRun.backlog(f"{rig.folder}/other"))


@pytest.mark.parametrize("folder", ["subset=a", "_spark_metadata"])
def test_table_layout_that_would_hide_appended_rows_is_rejected(rig, folder):
    rig.send([make_message(0, make_payload())])
    add_parquet_file(f"{rig.output}/{folder}", "silver_readings", [make_reading()])
    with pytest.raises(ValueError, match="would hide"):
        consumer.start_deduplication(rig.topic.stream(), rig.output, rig.run)


def test_console_monitor_does_not_truncate_values(spark, rig, capsys):
    rig.send(
        [make_message(0, make_payload(temperature_sensor=-1.2345678901234567e-100))]
    )
    await_streams(
        consumer.start_fan_out(rig.topic.stream(), rig.output, rig.run), rig.run
    )
    assert "-1.2345678901234567E-100" in capsys.readouterr().out
    assert read_silver(spark, rig.output).count() == 1


def test_continuous_fan_out_ends_when_either_stream_stops(rig):
    rig.send([make_message(0, make_payload())])
    config = StreamRun(rig.run.checkpoint)
    silver_query, monitor_query = consumer.start_fan_out(
        rig.topic.stream(), rig.output, config, monitor_path=f"{rig.folder}/m"
    )
    assert silver_query.id != monitor_query.id
    monitor_query.stop()
    await_streams([silver_query, monitor_query], config)
    assert not silver_query.isActive


def test_new_files_are_ingested_once_regardless_of_mtime(spark, rig):
    manifest = make_table_df(
        spark, "source_files", [file(1), file(2, "notes"), file(3, "test")]
    )
    input_dir = rig.folder / "inbox"
    input_dir.mkdir()
    for new_file_ids in ([3, 2], [1, 4], []):
        for file_id in new_file_ids:
            (input_dir / f"{file_id}.txt").write_text(f"{line(5)}\r\n\n")
            os.utime(input_dir / f"{file_id}.txt", (0, file_id * 10**8))
        consumer.start_file_ingest(
            manifest, str(input_dir), rig.output, rig.run
        ).awaitTermination()
    assert_same_rows(
        spark.read.parquet(rig.output).select("file_id", "engine_id"),
        [(1, 5), (3, 1005)],
    )


def test_topic_file_with_month_old_mtime_is_consumed(spark, rig):
    for offset, age_seconds in enumerate([0, 30 * 86_400]):
        rig.send([make_message(offset, make_payload())])
        topic_file = rig.folder / "topic" / f"{offset:04d}.parquet"
        os.utime(topic_file, (0, topic_file.stat().st_mtime - age_seconds))
        consumer.start_consumer(
            rig.topic.stream(), rig.output, rig.run
        ).awaitTermination()
    assert read_silver(spark, rig.output).count() == 2


def test_skipped_backlog_files_are_never_read(spark, rig):
    rig.send([make_message(0, make_payload())])
    # Deliberately write a corrupt file so that any attempt to read it fails the stream.
    (rig.folder / "topic" / "it's old.parquet").write_text("not a table")
    for offset in (1, 2):
        consumer.start_consumer(
            consumer.subscribe(rig.topic, rig.run), rig.output, rig.run
        ).awaitTermination()
        rig.send([make_message(offset, make_payload(cycle=offset))])
    assert to_tuples(read_silver(spark, rig.output).select("cycle")) == [(1,)]


def test_deduplication_works_with_fixed_processing_time(spark, rig):
    for offset in range(2):
        rig.send([make_message(offset, make_payload())])
        consumer.start_deduplication(
            rig.topic.stream(), rig.output, rig.run, now=START_TIME
        ).awaitTermination()
    assert read_silver(spark, rig.output).count() == 1


def test_stream_resumes_on_compacted_table(spark, rig):
    compacted_path = f"{rig.folder}/compacted"
    gold_path = f"{rig.folder}/gold"
    rig.deliver(
        [make_message(0, make_payload())],
        lambda messages: consumer.start_consumer(messages, rig.output, rig.run),
    )
    compact_silver(read_silver(spark, rig.output), compacted_path)
    rig.deliver(
        [make_message(1, make_payload(1, 2))],
        lambda messages: consumer.start_consumer(messages, compacted_path, rig.run),
    )
    refresh_gold(spark, compacted_path, gold_path)
    assert to_tuples(
        read_gold(spark, gold_path).select("total_records", "latest_cycle")
    ) == [(2, 2)]
    files = [
        uri
        for table_path in (rig.output, compacted_path)
        for uri in read_silver(spark, table_path).inputFiles()
    ]
    assert all("/processed_date=" in uri for uri in files)
