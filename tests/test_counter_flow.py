"""Tests that streaming counters match a full recount after every batch, including after failures and replays."""

import shutil
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rollcall.model import TIMESTAMPS
from rollcall.operators import joins
from rollcall.sources import versioned
from rollcall.sources.tables import stream_table
from rollcall.streaming.counters import AgeStatisticsFlow, CounterFlow
from rollcall.streaming.drill import PartialWriteFlow
from tests.support import (
    at,
    append_input_file,
    event,
    create_events_df,
    create_df,
    count_row_tuples,
)


def read_counts(flow):
    rows = flow.counters().collect()
    assert len({row.city for row in rows}) == len(rows)
    return dict(rows)


def feed(flow, data_dir, *batches):
    """Write each batch of (user_id, city, time) tuples as an input file, then run the flow from its checkpoint."""
    for batch in batches:
        processing_time = len(list(data_dir.glob("profile_events.parquet/*")))
        rows = [
            event(user_id, time, offset, processing_time, city=city)
            for offset, (user_id, city, time) in enumerate(batch)
        ]
        append_input_file(data_dir, "profile_events", rows)
    flow.run(stream_table(flow.spark, data_dir, "profile_events", files_per_batch=1))


@pytest.fixture
def flow(spark, tmp_path):
    return CounterFlow(spark, tmp_path / "flow", ["city"])


def test_counts_track_dimension_changes_and_ignore_stale_events(flow, tmp_path):
    steps = [
        (
            [("a", "X", 10), ("b", "X", 10), ("c", "Z", 5), ("c", "Y", 10)],
            {"X": 2, "Y": 1},
        ),
        ([("a", "Y", 20), ("b", "Z", 5)], {"X": 1, "Y": 2}),
        ([("b", "X", 30)], {"X": 1, "Y": 2}),
        ([("b", "Z", 25), ("c", "Z", None)], {"X": 1, "Y": 2}),
        ([("b", None, 40)], {"X": 0, "Y": 2, None: 1}),
        ([("b", "Y", 50)], {"X": 0, "Y": 3, None: 0}),
        ([("a", "Z", 20)], {"X": 0, "Y": 2, "Z": 1, None: 0}),
    ]
    for batch, expected in steps:
        feed(flow, tmp_path, batch)
        assert read_counts(flow) == expected
    assert dict(flow.counters(drop_empty=True).collect()) == {"Y": 2, "Z": 1}
    assert count_row_tuples(flow.state()) == {
        ("a", "Z", at(20)): 1,
        ("b", "Y", at(50)): 1,
        ("c", "Y", at(10)): 1,
    }


def test_tables_start_empty_and_empty_batch_writes_nothing(flow, tmp_path):
    feed(flow, tmp_path, [])
    assert flow.state().isEmpty() and read_counts(flow) == {}
    feed(flow, tmp_path, [])
    assert flow.version() == 0
    assert not list((tmp_path / "flow").rglob("*.parquet"))


def test_skips_counter_write_when_dimensions_are_unchanged(flow, tmp_path):
    feed(flow, tmp_path, [("a", None, 10)], [("a", None, 20), ("a", "stale", 5)])
    assert [flow.tables[name].version() for name in ("state", "counters")] == [2, 1]
    assert read_counts(flow) == {None: 1}


def test_large_batch_with_few_keys_is_read_once_and_prunes_state_lookup(
    spark, flow, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 10)
    monkeypatch.setattr(versioned, "SMALL_TABLE_BYTES", 0)

    def build_batch(ids_df, num_customers, city, time):
        columns = {
            "user_id": (F.col("id") % num_customers).cast("string"),
            "record_offset": F.col("id"),
        }
        columns |= dict.fromkeys(TIMESTAMPS, F.lit(at(time))) | {
            "record_partition": F.lit(0),
            "city": F.lit(city),
        }
        return flow.prepare(ids_df.withColumns(columns))

    flow.process(build_batch(spark.range(5_000), 5_000, "X", 0), 1)
    state_table = flow.tables["state"]
    lookup_row_counts = []
    rows_read = spark.sparkContext.accumulator(0)
    original_look_up = state_table.look_up
    monkeypatch.setattr(
        state_table,
        "look_up",
        lambda keys: lookup_row_counts.append(original_look_up(keys).count())
        or original_look_up(keys),
    )
    instrumented_df = spark.range(1_000).select(
        F.udf(lambda row_id: rows_read.add(1) or row_id, "bigint")("id").alias("id")
    )
    flow.process(
        build_batch(
            instrumented_df.select(F.explode(F.array("id")).alias("id")), 3, "Y", 1
        ),
        2,
    )
    assert (rows_read.value, lookup_row_counts) == (1_000, [3])
    assert read_counts(flow) == {"X": 4_997, "Y": 3} and count_row_tuples(
        flow.intake()
    ) == {(6_000, at(1)): 1}


def test_retry_after_partial_write_does_not_double_count(flow, tmp_path):
    feed(flow, tmp_path, [("a", "X", 10), ("b", "X", 10), ("c", "Y", 10)])
    with pytest.raises(StreamingQueryException, match="on purpose"):
        feed(PartialWriteFlow(flow), tmp_path, [("a", "Y", 20)])
    assert read_counts(flow) == {"X": 2, "Y": 1}
    assert ("a", "X", at(10)) in count_row_tuples(flow.state())
    feed(flow, tmp_path)
    assert read_counts(flow) == {"X": 1, "Y": 2}


def test_replay_after_checkpoint_loss_is_idempotent_and_processes_new_batches(
    flow, tmp_path
):
    feed(flow, tmp_path, [("a", "X", 10)], [("a", "Y", 20)])
    shutil.rmtree(tmp_path / "flow" / "progress")
    append_input_file(tmp_path, "profile_events", [event("b", 0, 99, city="X")])
    flow.run(stream_table(flow.spark, tmp_path, "profile_events"))
    assert read_counts(flow) == {"X": 1, "Y": 1}
    assert count_row_tuples(flow.intake()) == {(3, at(20)): 1}


def test_new_flow_recovers_from_mid_batch_checkpoint_loss(spark, flow, tmp_path):
    feed(flow, tmp_path, [("a", "X", 10)])
    with pytest.raises(StreamingQueryException, match="on purpose"):
        feed(PartialWriteFlow(flow), tmp_path, [("a", "Y", 20)])
    shutil.rmtree(tmp_path / "flow" / "progress")
    with pytest.raises(RuntimeError, match="mid-batch"):
        feed(flow, tmp_path)
    new_flow = CounterFlow(spark, tmp_path / "successor", ["city"])
    new_flow.take_over(flow.state(), flow.counters())
    feed(new_flow, tmp_path)
    assert read_counts(new_flow) == {"X": 0, "Y": 1}


def test_rejects_dimension_with_undeclared_type_before_writing(spark, tmp_path):
    events_df = create_events_df(spark, []).selectExpr("*", "age >= 18 AS is_adult")
    with pytest.raises(TypeError, match="is_adult"):
        CounterFlow(spark, tmp_path, ["is_adult"]).prepare(events_df)


def test_take_over_prefers_existing_state_on_ties_and_preserves_counter_drift(
    spark, flow, tmp_path
):
    state_rows = [
        event(user_id, time, 0, city="X")
        for user_id, time in (("tied", 10), ("untimed", None), ("older", 10))
    ]
    state_df = create_df(spark, state_rows, ["user_id", "city", "injection_timestamp"])
    counters_df = create_df(
        spark, [{"city": "X", "customer_count": 2}] * 2, ["city", "customer_count"]
    )
    flow.take_over(state_df, counters_df)
    feed(
        flow,
        tmp_path,
        [("older", "Y", 11)],
        [("tied", "Y", 10), ("untimed", "Y", None), ("older", "Z", 11)],
    )
    flow.take_over(state_df, counters_df)
    assert read_counts(flow) == {"X": 3, "Y": 0, "Z": 1}


def test_max_age_decreases_when_oldest_customer_leaves_group(spark, tmp_path):
    append_input_file(
        tmp_path,
        "profile_events",
        [event("a", 0, 0, country="X", age=90), event("b", 0, 1, country="X", age=20)],
    )
    append_input_file(
        tmp_path, "profile_events", [event("a", 1, 2, country="Y", age=None)]
    )
    flow = AgeStatisticsFlow(spark, tmp_path / "flow")
    feed(flow, tmp_path)
    assert count_row_tuples(flow.statistics()).keys() == {
        ("X", 1, 1, 20.0, 20, 20),
        ("Y", 1, 0, None, None, None),
    }


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.data())
def test_counts_are_invariant_to_batching_ordering_and_duplicates(
    spark, tmp_path_factory, data
):
    event_strategy = st.tuples(
        st.sampled_from("abc"),
        st.sampled_from([None, 0, 1]),
        st.sampled_from([None, "X", "Y"]),
    )
    events = data.draw(st.lists(event_strategy, min_size=4, max_size=10))
    batches = data.draw(
        st.lists(
            st.lists(st.sampled_from(range(len(events))), max_size=6),
            min_size=2,
            max_size=3,
        )
    )

    data_dir = tmp_path_factory.mktemp("cuts")
    flow = CounterFlow(spark, data_dir / "flow", ["city"])
    feed(flow, data_dir, [])
    seen_offsets = set()
    for batch_id, offsets in enumerate(batches, 1):
        rows = [
            event(events[offset][0], events[offset][1], offset, city=events[offset][2])
            for offset in offsets
        ]
        flow.process(flow.prepare(create_events_df(spark, rows)), batch_id)
        seen_offsets |= set(offsets)
        ordered_offsets = sorted(
            seen_offsets,
            key=lambda offset: (
                -1 if events[offset][1] is None else events[offset][1],
                offset,
            ),
        )
        latest_city_by_user = {
            events[offset][0]: events[offset][2] for offset in ordered_offsets
        }
        assert Counter(read_counts(flow)) == Counter(latest_city_by_user.values())
