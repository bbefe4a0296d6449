"""Tests for the remaining streaming flows across batches and restarts. All records, valid and malformed, are synthetic."""

import re
import shutil
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rollcall.model import ARRIVAL_ORDER, GEOGRAPHY
from rollcall.operators import joins
from rollcall.plans import counters, counters_sql, customers, ingest, monitoring
from rollcall.sources.dated import DatePartitionedTable
from rollcall.sources.tables import BATCH_BYTES_SETTING, stream_table
from rollcall.sources.versioned import VersionedTable
from rollcall.streaming.change_feed import ChangeFeedFlow
from rollcall.streaming.flow import Batch
from rollcall.streaming.messages import MESSAGE_KEY, MessageDeduplicationFlow
from tests.support import (
    assert_same_rows,
    at,
    append_input_file,
    event,
    get_executed_plan,
    payload,
    record,
    create_records_df,
    response,
    collect_dicts,
    run_sql,
    settings,
    count_row_tuples,
)

HALF_HOUR, DAY = 1_800, 86_400


def uncommit_last_batch(job_dir):
    """Delete the latest checkpoint commit to simulate a crash just before the last batch was committed."""
    (commits_dir,) = (job_dir / "progress").rglob("commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for file in [
        *commits_dir.glob(f"{last_batch_id}*"),
        *commits_dir.glob(f".{last_batch_id}*"),
    ]:
        file.unlink()


def run_city_feed(spark, flow, data_dir):
    """Run the city change feed over the input events and return all of its rows as a Counter."""
    flow.run(stream_table(spark, data_dir, "profile_events"))
    return count_row_tuples(flow.feed().select("record_offset", "delta", "city"))


def test_late_event_merges_sessions_and_batch_replay_is_idempotent(spark, tmp_path):
    def run_sessionization():
        return count_row_tuples(
            monitoring.stream_update_sessions(spark, tmp_path, tmp_path / "job")
        )

    initial_events = [
        event("a", 0, 0),
        event("a", 2 * HALF_HOUR, 1),
        event("a", None, 2),
        event("b", 0, 3),
    ]
    append_input_file(tmp_path, "profile_events", initial_events)
    assert len(run_sessionization()) == 3
    append_input_file(
        tmp_path,
        "profile_events",
        [event("a", HALF_HOUR, 4), event("a", 3 * HALF_HOUR + 0.000001, 5)],
    )
    expected = {
        ("a", at(0), at(2 * HALF_HOUR), 3): 1,
        ("a", at(3 * HALF_HOUR + 0.000001), at(3 * HALF_HOUR + 0.000001), 1): 1,
        ("b", at(0), at(0), 1): 1,
    }
    assert run_sessionization() == expected
    uncommit_last_batch(tmp_path / "job")
    assert run_sessionization() == expected


def test_additive_flow_rejects_existing_tables_without_checkpoint(spark, tmp_path):
    append_input_file(tmp_path, "profile_events", [event("a", 0, 0)])
    monitoring.stream_update_sessions(spark, tmp_path, tmp_path / "job")
    shutil.rmtree(tmp_path / "job" / "progress")
    with pytest.raises(RuntimeError, match="count rows twice"):
        monitoring.stream_update_sessions(spark, tmp_path, tmp_path / "job")


def test_deduplication_state_persists_across_restart(spark, tmp_path):
    def run_deduplication():
        flow = MessageDeduplicationFlow(spark, tmp_path / "job")
        flow.run(stream_table(spark, tmp_path, "topic_records"))
        return count_row_tuples(
            flow.messages().select("record_value", "record_timestamp", "record_offset")
        )

    append_input_file(
        tmp_path,
        "topic_records",
        [record(b"\xff", 1), record(b"\xff", 2), record(None, 3, time=None)],
    )
    expected_first_run = {(b"\xff", at(0), 1): 1, (None, None, 3): 1}
    assert run_deduplication() == expected_first_run
    second_batch = [
        record(b"\xff", 0),
        record(None, 5, time=None),
        record(b"", 6, time=None),
        record(b"\xff", 7, time=-1e9),
    ]
    append_input_file(tmp_path, "topic_records", second_batch)
    assert run_deduplication() == expected_first_run | {
        (b"", None, 6): 1,
        (b"\xff", at(-1e9), 7): 1,
    }


def test_deduplication_reads_only_date_partitions_in_batch(spark, tmp_path):
    flow = MessageDeduplicationFlow(spark, tmp_path / "job")
    append_input_file(
        tmp_path,
        "topic_records",
        [record("x", day, time=day * 86_400) for day in range(30)],
    )
    flow.run(stream_table(spark, tmp_path, "topic_records"))
    batch_df = flow.prepare(
        create_records_df(
            spark, [record("x", 98, time=0), record("y", 99, time=86_399)]
        )
    )
    unseen_df = flow.stored.unseen(batch_df, MESSAGE_KEY)
    assert [file.split("/")[-2] for file in unseen_df.inputFiles()] == [
        "day=2025-03-31"
    ]
    assert count_row_tuples(unseen_df.select("record_offset")) == {(99,): 1}


@pytest.mark.parametrize(("stored_times", "passes"), [([], 1), ([-DAY], 2), ([0], 3)])
def test_batch_is_rescanned_only_when_stored_messages_may_match(
    spark, tmp_path, stored_times, passes
):
    flow = MessageDeduplicationFlow(spark, tmp_path / "job")
    rows_read = spark.sparkContext.accumulator(0)
    flow.stored.append(
        flow.prepare(
            create_records_df(
                spark, [record("x", 0, time=time) for time in stored_times]
            )
        )
    )
    count_reads = F.udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    batch_df = flow.prepare(
        create_records_df(spark, [record("x", 1), record("y", 2), record("y", 3)])
    ).filter(count_reads())
    flow.apply(Batch(batch_df, 3, 1))
    assert rows_read.value == 3 * passes
    expected = {(b"x", at(time)): 1 for time in [*stored_times, 0]} | {(b"y", at(0)): 1}
    assert (
        count_row_tuples(flow.messages().select("record_value", "record_timestamp"))
        == expected
    )


def test_first_batch_deduplicates_before_shuffle_without_broadcast(spark, tmp_path):
    flow = MessageDeduplicationFlow(spark, tmp_path / "job")
    plan = get_executed_plan(
        flow.stored.unseen(
            flow.prepare(create_records_df(spark, [record("x")] * 20)), MESSAGE_KEY
        )
    )
    assert plan.count("Exchange") == 1 and "FileScan" not in plan
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


def test_deduplicates_null_and_empty_messages_in_new_and_existing_partitions(
    spark, tmp_path
):
    flow = MessageDeduplicationFlow(spark, tmp_path / "job")
    for version, times in enumerate([[], [0], [None], [0, None]], 1):
        rows = [
            record(value, 9 - version, time=time)
            for time in times
            for value in (None, b"")
        ]
        flow.process(flow.prepare(create_records_df(spark, rows * 2)), version)
    stored_df = flow.messages().select(
        "value_bytes", "record_timestamp", "record_offset"
    )
    assert count_row_tuples(stored_df) == {
        (None, at(0), 7): 1,
        (0, at(0), 7): 1,
        (None, None, 6): 1,
        (0, None, 6): 1,
    }


def test_change_feed_emits_each_change_exactly_once(spark, tmp_path):
    def run_feed():
        flow = ChangeFeedFlow(spark, tmp_path / "job", ["city"])
        flow.run(stream_table(spark, tmp_path, "profile_events"))
        return count_row_tuples(flow.feed().select("record_offset", "delta", "city"))

    history = [
        (None, "X"),
        (5, "Y"),
        (4, "late"),
        (6, "Y"),
        (5, "late"),
        (6, None),
        (None, "late"),
    ]
    rows = [
        event("a", time, offset, processed=offset, city=city)
        for offset, (time, city) in enumerate(history)
    ]
    append_input_file(tmp_path, "profile_events", rows[:4] * 2)
    assert run_feed() == {(0, 1, "X"): 1, (1, -1, "X"): 1, (1, 1, "Y"): 1}
    uncommit_last_batch(tmp_path / "job")
    append_input_file(tmp_path, "profile_events", rows[3:])
    assert run_feed() == {
        (0, 1, "X"): 1,
        (1, -1, "X"): 1,
        (1, 1, "Y"): 1,
        (5, -1, "Y"): 1,
        (5, 1, None): 1,
    }


def test_change_feed_is_independent_of_batch_boundaries(
    spark, odd_dir, tmp_path, as_if_large
):
    ordered_events = collect_dicts(
        run_sql(f"FROM profile_events ORDER BY {', '.join(ARRIVAL_ORDER)}", odd_dir)
    )
    for start, end in pairwise([0, 250, 500, len(ordered_events)]):
        append_input_file(
            tmp_path, "profile_events", reversed(ordered_events[start:end])
        )
        feed_df = counters.stream_change_feed(spark, tmp_path, tmp_path / "job")
    assert_same_rows(feed_df, run_sql(counters_sql.STREAM_CHANGE_FEED, odd_dir))


def test_out_of_order_files_in_bounded_batches_match_single_batch_feed(
    spark, odd_dir, tmp_path, as_if_large
):
    flow = ChangeFeedFlow(spark, tmp_path / "job", GEOGRAPHY)
    flow.run(stream_table(spark, odd_dir, "profile_events", files_per_batch=1))
    assert flow.batches() >= 3
    assert_same_rows(flow.feed(), run_sql(counters_sql.STREAM_CHANGE_FEED, odd_dir))


def test_new_changes_are_appended_without_rereading_feed(spark, tmp_path, monkeypatch):
    compared_tables = []
    original_unseen = DatePartitionedTable.unseen

    def spy_unseen(table, *args, **kwargs):
        compared_tables.append(table.path.rpartition("/")[2])
        return original_unseen(table, *args, **kwargs)

    monkeypatch.setattr(DatePartitionedTable, "unseen", spy_unseen)
    flow = ChangeFeedFlow(spark, tmp_path / "job", ["city"])
    for offset, city in enumerate("XY"):
        append_input_file(
            tmp_path, "profile_events", [event("a", offset, offset, city=city)] * 2
        )
        feed = run_city_feed(spark, flow, tmp_path)
    assert feed == {(0, 1, "X"): 1, (1, -1, "X"): 1, (1, 1, "Y"): 1}
    assert compared_tables == ["inbox", "inbox"]


def test_recovers_partially_written_range_without_duplicates(
    spark, tmp_path, monkeypatch
):
    original_append = DatePartitionedTable.append

    def fail_during_feed_append(table, df):
        if "delta" not in df.columns:
            return original_append(table, df)
        original_append(table, df.filter("delta = 1"))
        raise OSError("planned crash")

    append_input_file(
        tmp_path,
        "profile_events",
        [event("a", 0, 0, city="X"), event("a", 1, 1, processed=DAY, city=None)],
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="planned crash"):
        patch.setattr(DatePartitionedTable, "append", fail_during_feed_append)
        run_city_feed(
            spark, ChangeFeedFlow(spark, tmp_path / "job", ["city"]), tmp_path
        )
    append_input_file(
        tmp_path, "profile_events", [event("b", 2, 2, processed=DAY, city="Y")]
    )
    feed = run_city_feed(
        spark, ChangeFeedFlow(spark, tmp_path / "job", ["city"]), tmp_path
    )
    assert feed == {(0, 1, "X"): 1, (1, -1, "X"): 1, (1, 1, None): 1, (2, 1, "Y"): 1}


def test_change_feed_handles_empty_files_nulls_blanks_and_duplicates(spark, tmp_path):
    flow = ChangeFeedFlow(spark, tmp_path / "job", ["city"])
    append_input_file(tmp_path, "profile_events", [])
    assert not run_city_feed(spark, flow, tmp_path)
    valid_rows = [
        event("", None, 0, city=None),
        event("", None, 1, city=""),
        event("a", 0, None, city="X"),
    ]
    invalid_rows = [
        event(None, 0, 2, city="no customer"),
        event("b", 0, 3, processed=None, city="never processed"),
    ]
    for _ in range(2):
        append_input_file(tmp_path, "profile_events", (valid_rows + invalid_rows) * 2)
        assert run_city_feed(spark, flow, tmp_path) == {
            (0, 1, None): 1,
            (1, -1, None): 1,
            (1, 1, ""): 1,
            (None, 1, "X"): 1,
        }


def test_finds_backlog_end_without_reading_older_partitions(
    spark, tmp_path, monkeypatch
):
    partitions_read = []
    original_read = DatePartitionedTable.read

    def spy_read(table, days=None):
        stored_df = original_read(table, days)
        partitions_read.extend(
            {
                file.split("/")[-2]
                for file in stored_df.inputFiles()
                if "/inbox/" in file
            }
        )
        return stored_df

    monkeypatch.setattr(DatePartitionedTable, "read", spy_read)
    rows = [event(f"u{day}", 0, day, processed=day * DAY, city="X") for day in range(4)]
    append_input_file(
        tmp_path,
        "profile_events",
        [*rows, event("never processed", 0, 9, processed=None)],
    )
    flow = ChangeFeedFlow(spark, tmp_path / "job", ["city"])
    assert run_city_feed(spark, flow, tmp_path) == {
        (day, 1, "X"): 1 for day in range(4)
    }
    assert [
        partitions_read.count(f"day={at(day * DAY).date()}") for day in range(4)
    ] == [1, 1, 1, 2]


def test_backlog_is_still_batched_after_checkpoint_and_input_loss(
    spark, tmp_path, monkeypatch
):
    rows = [event(f"u{day}", 0, day, processed=day * DAY, city="X") for day in range(4)]
    append_input_file(tmp_path / "expired", "profile_events", rows[:3])
    append_input_file(tmp_path / "kept", "profile_events", rows[3:])
    flow = ChangeFeedFlow(spark, tmp_path / "job", ["city"])
    with monkeypatch.context() as patch:
        patch.setattr(flow, "_range_ends", lambda after: [])
        assert not run_city_feed(spark, flow, tmp_path / "expired")
    shutil.rmtree(tmp_path / "job" / "progress")
    with settings(spark, {BATCH_BYTES_SETTING: "128"}):
        assert run_city_feed(spark, flow, tmp_path / "kept") == {
            (day, 1, "X"): 1 for day in range(4)
        }
    assert flow.batches() == 2


def test_change_feed_counts_distinct_keys_only_when_state_exists(
    spark, tmp_path, monkeypatch
):
    key_counts = []
    original_look_up = VersionedTable.look_up

    def spy_look_up(table, key_filter):
        key_counts.append(key_filter.key_count)
        return original_look_up(table, key_filter)

    monkeypatch.setattr(VersionedTable, "look_up", spy_look_up)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 2)
    flow = ChangeFeedFlow(spark, tmp_path / "job", ["city"])
    for offsets in ([0, 1, 2], [3, 4, 5]):
        append_input_file(
            tmp_path,
            "profile_events",
            [event("a", 0, offset, city="X") for offset in offsets],
        )
        assert run_city_feed(spark, flow, tmp_path) == {(0, 1, "X"): 1}
    assert key_counts == [3, 1]


def test_incremental_run_scans_stored_events_once(spark, tmp_path, monkeypatch):
    flow = ChangeFeedFlow(spark, tmp_path / "job", ["city"])
    rows_read = spark.sparkContext.accumulator(0)
    append_input_file(tmp_path, "profile_events", [event("a", 0, 0, city="X")])
    run_city_feed(spark, flow, tmp_path)
    count_reads = F.udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    narrow = joins.KeyFilter.narrow
    monkeypatch.setattr(
        joins.KeyFilter,
        "narrow",
        lambda key_filter, df: narrow(key_filter, df.filter(count_reads())),
    )
    append_input_file(tmp_path, "profile_events", [event("b", 0, 1, city="Y")])
    assert run_city_feed(spark, flow, tmp_path) == {(0, 1, "X"): 1, (1, 1, "Y"): 1}
    assert rows_read.value == 1


def test_change_feed_rejects_new_event_before_high_water_mark(spark, tmp_path):
    append_input_file(tmp_path, "profile_events", [event("a", 5, 2, city="Y")])
    feed = count_row_tuples(
        counters.stream_change_feed(spark, tmp_path, tmp_path / "job")
    )
    append_input_file(tmp_path, "profile_events", [event("a", 4, 1, city="X")])
    with pytest.raises(StreamingQueryException, match="before the end of the feed"):
        counters.stream_change_feed(spark, tmp_path, tmp_path / "job")
    assert (
        count_row_tuples(ChangeFeedFlow(spark, tmp_path / "job", GEOGRAPHY).feed())
        == feed
    )


def test_second_refresh_appends_only_new_records(spark, tmp_path):
    append_input_file(
        tmp_path,
        "profile_events",
        [event("tied", 5, 9, city="history"), event("kept", 9, 8, city="history")],
    )
    for user in ("tied", "kept"):
        append_input_file(
            tmp_path,
            "topic_records",
            [record(payload(user, location={"city": "topic"}), time=5)],
        )
        customers_df = customers.refreshed_customers(spark, tmp_path, tmp_path / "job")
    assert count_row_tuples(customers_df.select("user_id", "city", "from_topic")) == {
        ("tied", "topic", True): 1,
        ("kept", "history", False): 1,
    }
    assert spark.read.parquet(f"{tmp_path}/job/silver/data").count() == 2


def test_new_customer_aggregates_accumulate_across_runs(spark, tmp_path):
    append_input_file(tmp_path, "customer_snapshot", [{"user_id": "in view"}])
    append_input_file(tmp_path, "profile_events", [event("in history", 0, 0)])
    for time in (5, None, 2):
        records = [
            record(payload(user), time=time)
            for user in ("in view", "in history", "In View")
        ]
        append_input_file(tmp_path, "topic_records", records)
        new_customers_df = customers.stream_new_customers(
            spark, tmp_path, tmp_path / "job"
        )
    assert count_row_tuples(new_customers_df) == {("In View", 3, at(2), at(5)): 1}


def test_running_totals_are_unchanged_by_batch_replay(spark, tmp_path):
    def run_ingest_totals():
        return count_row_tuples(ingest.ingest_totals(spark, tmp_path, tmp_path / "job"))

    first_batch = [
        response({"results": [None]}, 1, time=5),
        response(None, 2, run=2, status=None),
    ]
    append_input_file(tmp_path, "api_responses", first_batch)
    run_ingest_totals()
    append_input_file(tmp_path, "api_responses", [response("", 3, time=-1e6)])
    expected = {(1, 1, 1, 0, 1, at(-1e6), at(5)): 1, (2, 0, 1, 1, 0, at(0), at(0)): 1}
    assert run_ingest_totals() == expected
    uncommit_last_batch(tmp_path / "job")
    assert run_ingest_totals() == expected


def test_ingest_windows_limit_state_partitions_and_accept_very_late_records(
    spark, tmp_path
):
    with settings(spark, {"spark.sql.shuffle.partitions": "500"}):
        for times in ([0, 1e8], [0]):
            append_input_file(
                tmp_path, "topic_records", [record(None, time=time) for time in times]
            )
            windows_df = monitoring.stream_ingest_windows(
                spark, tmp_path, tmp_path / "job"
            )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "500"
    assert count_row_tuples(windows_df.select("record_count")) == {(2,): 4, (1,): 4}
    assert (
        spark.read.format("state-metadata")
        .load(f"{tmp_path}/job/progress")
        .first()
        .numPartitions
        == 16
    )


@pytest.mark.parametrize("job", [ingest.raw_landing, ingest.stream_clean_events])
def test_restart_preserves_appended_rows_and_timestamps_without_duplicating(
    spark, tmp_path, job
):
    append_input_file(tmp_path, "topic_records", [record(payload("a"), 1)] * 2)
    initial_rows = count_row_tuples(job(spark, tmp_path, tmp_path / "job"))
    assert list(initial_rows.values()) == [2]
    uncommit_last_batch(tmp_path / "job")
    assert count_row_tuples(job(spark, tmp_path, tmp_path / "job")) == initial_rows
    append_input_file(tmp_path, "topic_records", [record(payload("b"), 2)])
    final_rows = count_row_tuples(job(spark, tmp_path, tmp_path / "job"))
    assert final_rows >= initial_rows and final_rows.total() == 3
