"""Tests for text files, topics, tables and shared storage."""

from datetime import timezone
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from spoolwatch.errors import FileMissingError
from spoolwatch.scaling.lookup import build_key_filter
from spoolwatch.sources.keyed_table import KeyedTable
from spoolwatch.sources.storage import (
    StoragePath,
    materialize,
    new_workspace_path,
    get_shared_dir,
)
from spoolwatch.sources.tables import append_idempotent, read_silver, write_if_absent
from spoolwatch.sources.text_files import read_lines, stream_lines
from spoolwatch.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_rows,
    open_topic,
)
from tests.builders import START_TIME, file, make_table_df, make_df
from tests.comparison import assert_same_rows, to_tuples
from tests.plan_metrics import sum_plan_metric


def test_read_lines_numbers_across_splits_and_skips_unlisted_files(
    spark, with_settings, tmp_path
):
    input_dir = tmp_path / "in box+1"
    contents = {
        "a/long.txt": [f"{n} x\r" if n % 7 else "" for n in range(3000)],
        "b/ü +%20.txt": ["1\r2", "3"],
    }
    contents |= {
        "_b.txt": ["4", "5"],
        "_c/.d": ["6"],
        "sub/part-00001-x.txt": ["7"],
        "empty.txt": [],
    }
    for name, lines in {**contents, "a/unlisted.txt": ["9"]}.items():
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_bytes("\n".join(lines).encode())
    listed_files = [file(n, name=name) for n, name in enumerate(contents)]
    manifest = make_table_df(
        spark, "source_files", [*listed_files, file(99, "notes", name="absent.txt")]
    )
    expected = [
        (n, *numbered)
        for n, lines in enumerate(contents.values())
        for numbered in enumerate(lines, 1)
    ]
    with with_settings({"spark.sql.files.maxPartitionBytes": 2000}):
        assert_same_rows(read_lines(manifest, str(input_dir)), expected)


@pytest.mark.parametrize("folder", [".", "nowhere"])
def test_missing_telemetry_file_error_includes_file_name(spark, tmp_path, folder):
    with pytest.raises(FileMissingError, match="lost/a.txt"):
        read_lines(
            make_table_df(spark, "source_files", [file(1, name="lost/a.txt")]),
            str(tmp_path / folder),
        )


@pytest.mark.parametrize("read", [read_lines, stream_lines])
def test_listing_many_directories_uses_few_tasks(spark, with_settings, tmp_path, read):
    sc = spark.sparkContext
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    names = [f"{n}/a.txt" for n in range(200 + 2 * sc.defaultParallelism)]
    for name in names:
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text("1 1")
    manifest = make_table_df(
        spark, "source_files", [file(n, name=name) for n, name in enumerate(names)]
    )
    tracker = sc.statusTracker()
    prior_jobs = set(tracker.getJobIdsForGroup())
    with with_settings({conf_key: 3}):
        read(manifest, str(tmp_path))
        assert spark.conf.get(conf_key) == "3"
        spark.conf.unset(conf_key)
        read(manifest, str(tmp_path))
    stages = [
        stage
        for job in set(tracker.getJobIdsForGroup()) - prior_jobs
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert (
        max(info.numTasks for info in map(tracker.getStageInfo, stages) if info)
        < len(names) / 2
    )


def test_stream_lines_rejects_hidden_file_in_manifest(spark, tmp_path):
    with pytest.raises(FileMissingError, match="a/_b.txt"):
        stream_lines(
            make_table_df(spark, "source_files", [file(1, name="a/_b.txt")]),
            str(tmp_path),
        )


def test_kafka_publish_writes_one_unkeyed_utf8_value_per_row(spark, monkeypatch):
    save_calls = []
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: save_calls.append((writer._df, options)),
    )
    open_topic(spark, "kafka://one:9092/telemetry").publish(
        spark.sql("SELECT 7 AS key, 'é' AS value")
    )
    ((df, options),) = save_calls
    assert (df.columns, to_tuples(df)) == (["value"], [("é".encode(),)])
    assert options == {
        "format": "kafka",
        "mode": "append",
        "kafka.bootstrap.servers": "one:9092",
        "topic": "telemetry",
    }


def test_keyed_table_applies_key_filter_before_merging_versions(
    spark, with_settings, tmp_path
):
    table = KeyedTable.create(spark, str(tmp_path), "id BIGINT, version INT", ["id"])
    for version in (1, 2, 3):
        table.upsert(
            spark.range(0, 9000, version).selectExpr("id", f"{version} AS version"),
            version,
        )
    with with_settings(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    ):
        result = table.read(only=build_key_filter(spark.range(1, 4), "id"))
        assert_same_rows(result.collect(), [(1, 1), (2, 2), (3, 3)])
    assert sum_plan_metric(result, "shuffleRecordsWritten") < 20


def test_publishing_twice_keeps_offsets_unique_and_increasing(spark, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    for text in ("first", "second"):
        topic.publish(spark.range(0, 9, 1, 2).selectExpr(f"'{text}' AS value"))
    messages = to_tuples(topic.read())
    assert len({row[:2] for row in messages}) == 18
    assert [row[3] for row in sorted(messages, key=lambda row: row[1])] == [
        b"first"
    ] * 9 + [b"second"] * 9


def test_kafka_uri_is_parsed_into_connector_options(spark):
    topic = open_topic(spark, "kafka://one:9092,two:9092/telemetry", batch_limit=500)
    assert isinstance(topic, KafkaTopic)
    assert topic.source_options("latest") == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "telemetry",
        "maxOffsetsPerTrigger": "500",
        "startingOffsets": "latest",
        "maxRecordsPerPartition": "250000",
    }
    with pytest.raises(ValueError, match="host:port/topic"):
        open_topic(spark, "kafka://one:9092")


def test_kafka_rows_are_converted_to_topic_schema(spark):
    kafka_df = spark.sql(
        "SELECT 3 AS `partition`, 8L AS `offset`, TIMESTAMP '2025-03-09 00:00:00Z' AS `timestamp`, X'7B7D' AS value"
    )
    assert to_tuples(from_kafka_rows(kafka_df)) == [(3, 8, START_TIME, b"{}")]


def test_read_silver_accepts_int32_ids_and_int96_timestamps(spark, tmp_path):
    legacy_table = pa.table(
        {
            "engine_id": pa.array([7], pa.int32()),
            "processed_at": [START_TIME.replace(tzinfo=timezone.utc)],
        }
    )
    pq.write_table(
        legacy_table, tmp_path / "old.parquet", use_deprecated_int96_timestamps=True
    )
    assert to_tuples(
        read_silver(spark, str(tmp_path)).select("engine_id", "processed_at")
    ) == [(7, START_TIME)]


def test_interrupted_append_completes_on_retry_without_duplicates(
    spark, tmp_path, monkeypatch
):
    original_move = StoragePath.move_to
    completed_moves = []

    def fail_after_first_move(source, target):
        if completed_moves:
            raise OSError("connection lost")
        completed_moves.append(original_move(source, target))

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="connection lost"
    ):
        patch.setattr(StoragePath, "move_to", fail_after_first_move)
        append_idempotent(spark.range(0, 6, 1, 3), str(tmp_path), "first")
    for batch_name in ("first", "first", "second"):
        append_idempotent(spark.range(0, 6, 1, 2), str(tmp_path), batch_name)
    assert_same_rows(spark.read.parquet(str(tmp_path)), [(n,) for n in range(6)] * 2)


def test_write_if_absent_keeps_existing_data_with_success_markers_disabled(
    spark, with_settings, tmp_path
):
    with with_settings({"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}):
        write_if_absent(spark, f"{tmp_path}/model", lambda: spark.range(2))
    assert (
        write_if_absent(spark, f"{tmp_path}/model", lambda: spark.range(5)).count() == 2
    )


def test_keyed_table_upserts_match_dict_updates_across_compaction(spark, tmp_path):
    schema = "key INT, value INT"
    table = KeyedTable.create(spark, str(tmp_path), schema, ["key"])
    expected = {}
    assert table.read().isEmpty()
    for version in range(1, 12):
        changes = {
            version: version,
            version // 2 or None: -version,
            **({None: 0} if version == 10 else {}),
        }
        table.upsert(make_df(spark, schema, changes.items()), version)
        expected |= changes
    table.upsert(make_df(spark, schema, [(99, 99)]), 11)
    reopened = KeyedTable.open(spark, str(tmp_path))
    assert_same_rows(reopened.read(), expected.items())
    assert [
        int(Path(version_dir).name[1:]) for version_dir in reopened.folders_in_use()
    ] == [8, 9, 10, 11]


def test_keyed_table_ignores_uncommitted_version(spark, tmp_path):
    table = KeyedTable.create(spark, str(tmp_path), "id BIGINT", ["id"])
    (tmp_path / "v0000000001").mkdir()
    pq.write_table(pa.table({"id": [5]}), tmp_path / "v0000000001" / "part.parquet")
    assert table.read().isEmpty()
    table.upsert(spark.range(1), 1)
    assert to_tuples(table.read()) == [(0,)]


def test_publish_continues_offsets_without_rereading_its_own_files(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))

    def publish_messages(count):
        existing_files = set(tmp_path.glob("*.parquet"))
        topic.publish(
            spark.range(0, 9, 1, 1)
            .filter(f"id < {count}" if count else "false")
            .selectExpr("'x' AS value")
        )
        new_files = set(tmp_path.glob("*.parquet")) - existing_files
        offsets = [
            offset
            for path in new_files
            for offset in pq.read_table(path)["log_offset"].to_pylist()
        ]
        return new_files, offsets

    pq.write_table(pa.table({"log_offset": [9]}), tmp_path / "copied.parquet")
    assert publish_messages(2)[1] == [10, 11]
    pq.write_table(pa.table({"log_offset": [40]}), tmp_path / "copied-later.parquet")
    (path,), offsets = publish_messages(1)
    # Deliberately corrupt the file so that any attempt to read it fails.
    path.write_bytes(b"unreadable")
    assert [offsets, publish_messages(0)[1], publish_messages(2)[1]] == [
        [41],
        [],
        [42, 43],
    ]


def test_workspace_path_is_under_configured_checkpoint_dir(spark):
    assert new_workspace_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_materialize_writes_to_session_checkpoint_dir(spark, with_settings, tmp_path):
    with with_settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        with with_settings({"spark.checkpoint.dir": tmp_path}):
            assert materialize(spark.range(3)).count() == 3
    assert list(tmp_path.rglob("part-*"))


def test_cluster_without_shared_dir_is_rejected():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="all executors share"):
        get_shared_dir(cluster_session)
