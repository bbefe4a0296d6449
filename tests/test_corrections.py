"""Tests for the stored results and idempotency of customer erasure and batch withdrawal."""

import pytest

from rollcall.model import (
    CUSTOMER_COLUMNS,
    EVENT_COLUMNS,
    INPUT_TABLES,
    build_ddl_schema,
)
from rollcall.operators.corrections import filter_by_customers, exclude_customers
from rollcall.plans import corrections
from rollcall.sources.scratch import materialize
from rollcall.sources.versioned import VersionedTable
from tests.support import (
    at,
    append_input_file,
    event,
    get_executed_plan,
    payload,
    record,
    count_row_tuples,
)


def table(spark, root, name, *columns):
    columns_by_table = {
        "silver": EVENT_COLUMNS,
        "quarantine": EVENT_COLUMNS,
        "customers": CUSTOMER_COLUMNS,
    } | INPUT_TABLES
    return count_row_tuples(
        VersionedTable(spark, root / name, build_ddl_schema(columns_by_table[name]))
        .read()
        .select(*columns)
    )


def test_erases_only_customers_last_seen_before_cutoff(spark, tmp_path):
    event_times = {
        "silent": 99,
        "on the cutoff": 100,
        "untimed": None,
        "back on the topic": 1,
    }
    rows = [
        event(user_id, time, offset, city="X", age_group="51+")
        for offset, (user_id, time) in enumerate(event_times.items())
    ]
    for name in (
        "profile_events",
        "profile_events",
        "customer_snapshot",
        "geography_state",
    ):
        append_input_file(tmp_path, name, rows)
    topic_records = [
        record(payload("silent"), 0, 5),
        record(payload("back on the topic"), 1, 200),
        record("{}", 2, 5),
    ]
    append_input_file(tmp_path, "topic_records", topic_records)
    append_input_file(
        tmp_path, "geography_counters", [{"city": "X", "customer_count": 3}] * 2
    )
    append_input_file(tmp_path, "demographic_state", [])
    append_input_file(tmp_path, "demographic_counters", [])

    for _ in range(2):
        report_df = corrections.erase_inactive_customers(
            spark, tmp_path, tmp_path / "job", cutoff=at(100)
        )
        assert count_row_tuples(report_df) == {("silent", at(99), 1, 2, 1, None, 5): 1}
    retained_users = [(user_id,) for user_id in event_times if user_id != "silent"]
    assert table(spark, tmp_path / "job", "profile_events", "user_id") == dict.fromkeys(
        retained_users, 2
    )
    assert table(
        spark, tmp_path / "job", "geography_state", "user_id"
    ) == dict.fromkeys(retained_users, 1)
    assert table(spark, tmp_path / "job", "topic_records", "record_offset") == {
        (1,): 1,
        (2,): 1,
    }
    assert table(
        spark, tmp_path / "job", "geography_counters", "city", "customer_count"
    ) == {("X", 5): 1}


@pytest.mark.parametrize(("listed", "is_broadcast"), [(10, True), (60_000, False)])
def test_broadcasts_only_small_customer_lists(spark, listed, is_broadcast):
    customers_df = materialize(
        spark.range(listed).selectExpr("string(nullif(id, 0)) AS user_id")
    )
    input_df = spark.createDataFrame(
        [("1",), ("1",), ("2",), ("other",), ("other",), (None,)], "user_id string"
    )
    matched_df = filter_by_customers(input_df, customers_df)
    unmatched_df = exclude_customers(input_df, customers_df)
    assert count_row_tuples(matched_df) == {("1",): 2, ("2",): 1}
    assert count_row_tuples(unmatched_df) == {("other",): 2, (None,): 1}
    assert [
        "BroadcastHashJoin [user_id" in get_executed_plan(df)
        for df in (matched_df, unmatched_df)
    ] == [is_broadcast] * 2


def test_prefilter_false_positives_are_not_treated_as_matches(spark, monkeypatch):
    monkeypatch.setattr("rollcall.operators.corrections.MAX_BROADCAST_CUSTOMERS", 0)
    monkeypatch.setattr("rollcall.operators.corrections.CUSTOMER_SIEVE_WORDS", 1)
    input_df, customers_df = (
        spark.range(count).selectExpr("string(nullif(id, 0)) AS user_id")
        for count in (200, 30)
    )
    assert count_row_tuples(filter_by_customers(input_df, customers_df)) == {
        (str(user_id),): 1 for user_id in range(1, 30)
    }
    assert count_row_tuples(exclude_customers(input_df, customers_df)) == {
        (user_id,): 1 for user_id in [None, *map(str, range(30, 200))]
    }


def test_withdrawals_are_cumulative_crash_safe_and_idempotent(
    spark, tmp_path, monkeypatch
):
    history = [
        ("a", "X", 0),
        ("a", "Y", 10),
        ("a", "Z", 20),
        ("b", "Z", 29),
        ("c", "Y", 25),
        ("c", "X", 30),
    ]
    append_input_file(
        tmp_path,
        "profile_events",
        [
            event(user_id, time, time, time, city=city)
            for user_id, city, time in history
        ],
    )
    root = tmp_path / "job"

    def withdraw(start, end):
        report_df = corrections.withdraw_bad_batches(
            spark, tmp_path, root, at(start), at(end)
        )
        return set(
            count_row_tuples(
                report_df.select("user_id", "outcome", "city", "geography_count")
            )
        )

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(corrections, "with_count", None)
        withdraw(20, 30)
    assert withdraw(10, 20) == {("a", "restored", "X", 2)}
    assert withdraw(20, 30) == {("a", "restored", "Y", 1), ("b", "removed", None, None)}
    assert table(spark, root, "customers", "user_id", "city") == {
        ("a", "X"): 1,
        ("c", "X"): 1,
    }
    assert table(spark, root, "geography_counters", "city", "customer_count") == {
        ("X", 2): 1,
        ("Y", 0): 1,
        ("Z", 0): 1,
    }
    assert table(spark, root, "demographic_counters", "customer_count") == {(2,): 1}
    assert table(spark, root, "silver", "record_offset") == {(0,): 1, (30,): 1}
    assert table(spark, root, "quarantine", "record_offset") == {
        (10,): 1,
        (20,): 1,
        (25,): 1,
        (29,): 1,
    }
