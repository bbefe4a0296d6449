"""Topic and replay tests. With no broker available, Kafka tests use a dummy address and cover options and columns."""

import os

import pyarrow.parquet as pq

from rollcall.model import EVENT_COLUMNS, RECORD_COLUMNS
from rollcall.sources import tables
from rollcall.sources.replay import Replay
from rollcall.sources.topics import KafkaTopic, from_kafka, to_kafka
from rollcall.streaming import runner
from tests.support import (
    create_arrow_table,
    append_input_file,
    event,
    record,
    create_records_df,
    settings,
    count_row_tuples,
)


def collect_batch_offsets(stream_df, checkpoint_root):
    """Process all available input and return the sorted offsets of each micro-batch."""
    batches = []

    def capture_offsets(batch_df, _):
        batches.append(sorted(row.record_offset for row in batch_df.collect()))

    runner.await_all(
        runner.start(
            stream_df.writeStream.foreachBatch(capture_offsets),
            f"{checkpoint_root}/progress",
        )
    )
    return batches


def test_kafka_options_use_earliest_offsets_and_acks_all():
    topic = KafkaTopic(
        "broker.test:9092", "profiles", {"kafka.security.protocol": "SSL"}
    )
    common_options = {
        "kafka.bootstrap.servers": "broker.test:9092",
        "kafka.security.protocol": "SSL",
    }
    consumer_options = {
        "subscribe": "profiles",
        "startingOffsets": "earliest",
        "maxRecordsPerPartition": "500000",
    }
    assert topic.consumer_options() == common_options | consumer_options
    producer_options = common_options | {
        "topic": "profiles",
        "kafka.acks": "all",
        "kafka.retries": "5",
    }
    assert topic.producer_options().items() >= producer_options.items()


def test_kafka_columns_map_to_record_columns_and_back(spark):
    records_df = create_records_df(
        spark, [record(b"\xff", offset=7, time=1, partition=2)]
    )
    kafka_df = records_df.toDF(
        "key", "value", "topic", "partition", "offset", "timestamp", "timestampType"
    )
    assert from_kafka(kafka_df).columns == list(RECORD_COLUMNS)
    assert count_row_tuples(from_kafka(kafka_df)) == count_row_tuples(records_df)
    assert to_kafka(records_df).collect() == kafka_df.select("key", "value").collect()


def test_single_file_is_split_once_and_replayed_in_multiple_batches(spark, tmp_path):
    table_path = str(tmp_path / "events.parquet")
    pq.write_table(
        create_arrow_table(
            [event("a", 0, offset) for offset in range(8)], EVENT_COLUMNS
        ),
        table_path,
    )
    replay = Replay.of(
        spark, table_path, ["record_offset"], str(tmp_path / "workspace")
    )
    assert sorted(collect_batch_offsets(replay.stream(spark), tmp_path)) == [
        [0, 1, 2],
        [3, 4, 5],
        [6, 7],
    ]
    assert (
        Replay.of(spark, table_path, ["record_offset"], str(tmp_path / "workspace"))
        == replay
    )


def test_directory_is_replayed_in_place(spark, tmp_path):
    for offset in range(6):
        append_input_file(tmp_path, "profile_events", [event("a", 0, offset)])
    replay = Replay.of(
        spark,
        str(tmp_path / "profile_events.parquet"),
        ["record_offset"],
        str(tmp_path / "workspace"),
    )
    assert [
        len(batch) for batch in collect_batch_offsets(replay.stream(spark), tmp_path)
    ] == [2, 2, 2]
    assert not (tmp_path / "workspace").exists()


def test_replay_splits_single_file_directory_and_picks_up_new_files(spark, tmp_path):
    def run_replay():
        replay = Replay.of(
            spark,
            f"{tmp_path}/profile_events.parquet",
            ["record_offset"],
            f"{tmp_path}/workspace",
        )
        return sorted(collect_batch_offsets(replay.stream(spark), tmp_path))

    append_input_file(
        tmp_path, "profile_events", [event("a", 0, offset) for offset in range(6)]
    )
    assert run_replay() == [[0, 1], [2, 3], [4, 5]]
    for offset in (6, 7, 8):
        append_input_file(tmp_path, "profile_events", [event("a", 0, offset)])
    assert sorted(sum(run_replay(), [])) == [6, 7, 8]


def test_batch_size_limit_applies_regardless_of_backlog(spark, tmp_path):
    for _ in range(28):
        append_input_file(tmp_path, "profile_events", [event("a", 0, 0)])
    file_bytes = max((tmp_path / "profile_events.parquet").iterdir()).stat().st_size
    with settings(spark, {tables.BATCH_BYTES_SETTING: str(2 * file_bytes)}):
        assert (
            collect_batch_offsets(
                tables.stream_table(spark, tmp_path, "profile_events"), tmp_path
            )
            == [[0, 0]] * 14
        )


def test_reads_new_file_with_old_modification_time(spark, tmp_path):
    append_input_file(tmp_path, "profile_events", [event("a", 0, 0)])
    assert collect_batch_offsets(
        tables.stream_table(spark, tmp_path, "profile_events"), tmp_path
    ) == [[0]]
    append_input_file(tmp_path, "profile_events", [event("a", 0, 1)])
    os.utime(max((tmp_path / "profile_events.parquet").iterdir()), (1e9, 1e9))
    assert collect_batch_offsets(
        tables.stream_table(spark, tmp_path, "profile_events"), tmp_path
    ) == [[1]]
