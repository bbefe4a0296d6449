"""Tests for columns derived from a single profile."""

from datetime import date

from rollcall.functions.clock import parse_date_prefix, utc_date, utc_hour, utc_monday
from rollcall.functions.profile import age_group
from rollcall.model import SCORED_FIELDS
from rollcall.operators.history import apply_retention
from rollcall.operators.latest import latest_per_key
from rollcall.operators.views import customer_view, latency_view, quality_view
from rollcall.plans.common import events
from tests.support import at, event, create_events_df, count_row_tuples


def collect_column(df, column):
    return [row[column] for row in df.collect()]


def test_age_group_boundaries(spark):
    ages = [-1, 17, 18, 25, 26, 35, 36, 50, 51, None]
    events_df = create_events_df(spark, [{"age": age} for age in ages])
    labels_df = events_df.select(
        age_group().alias("usual"), age_group(null_label="Unknown").alias("own")
    )
    default_labels = [
        label
        for label in ("Under 18", "18-25", "26-35", "36-50", "51+")
        for _ in range(2)
    ]
    assert collect_column(labels_df, "usual") == default_labels
    assert collect_column(labels_df, "own") == [*default_labels[:-1], "Unknown"]


def test_completeness_score_counts_empty_strings_and_ignores_unscored_fields(spark):
    values = [(name, -1 if name == "age" else "") for name in SCORED_FIELDS]
    profiles = [dict(values[:score], cell_number="1") for score in range(8)]
    view_df = quality_view(create_events_df(spark, profiles))
    assert collect_column(view_df, "profile_completeness_score") == list(range(8))
    expected_labels = (
        ["Poor"] * 3
        + ["Partially Complete"] * 2
        + ["Mostly Complete"] * 2
        + ["Complete"]
    )
    assert collect_column(view_df, "profile_quality") == expected_labels


def test_full_name_skips_nulls_but_keeps_empty_strings(spark):
    names = [("Mira", "Oka"), ("Mira", None), (None, None), ("", "Oka")]
    view_df = customer_view(
        create_events_df(
            spark, [{"first_name": first, "last_name": last} for first, last in names]
        )
    )
    assert collect_column(view_df, "full_name") == ["Mira Oka", "Mira", "", " Oka"]


def test_latency_truncates_timestamps_to_seconds_before_clamping(spark):
    times = [(10, 15), (10, 7), (0.9, 1.1), (0.1, 0.9), (None, 5)]
    view_df = latency_view(
        create_events_df(
            spark,
            [event("a", sent_at, 0, processed_at) for sent_at, processed_at in times],
        )
    )
    assert collect_column(view_df, "processing_latency_seconds") == [5, 0, 1, 0, None]


def test_latest_per_key_keeps_entire_row_and_applies_tiebreakers_in_order(spark):
    rows = [
        event("time", 2, 0, city=None),
        event("time", 1, 9, 9, city="older"),
        event("time", None, 9, 9, city="untimed"),
        event("clock", 1, 0, 2, city="won"),
        event("clock", 1, 9, 1, 9, city="lost"),
        event("partition", None, 0, partition=1, city="won"),
        event("partition", None, 9, city="lost"),
        event("offset", 1, 2**33, city="won"),
        event("offset", 1, 9, city="lost"),
        event("offset", 1, 2**33, city="won"),
    ]
    assert count_row_tuples(
        latest_per_key(create_events_df(spark, rows)).select("user_id", "city")
    ) == {
        ("time", None): 1,
        ("clock", "won"): 1,
        ("partition", "won"): 1,
        ("offset", "won"): 1,
    }


def test_retention_prunes_history_and_preserves_latest_records(spark, odd_dir):
    history_df = events(spark, odd_dir)
    retained_df = apply_retention(history_df, keep_days=13)
    assert retained_df.count() < history_df.count() / 2
    assert count_row_tuples(latest_per_key(retained_df)) == count_row_tuples(
        latest_per_key(history_df)
    )


def test_calendar_periods_are_utc(spark):
    time_col = "injection_timestamp"
    events_df = create_events_df(spark, [event("a", -0.000001, 0), event("a", 0, 0)])
    assert count_row_tuples(
        events_df.select(utc_hour(time_col), utc_date(time_col), utc_monday(time_col))
    ).keys() == {
        (at(-3_600), date(2025, 3, 30), date(2025, 3, 24)),
        (at(0), date(2025, 3, 31), date(2025, 3, 31)),
    }


def test_parses_only_valid_date_prefixes(spark):
    date_strings = [
        "2024-02-29T10:00:00Z",
        "2023-02-29",
        "2024-2-9",
        " 2024-02-29",
        "0000-01-01",
        "",
        None,
    ]
    events_df = create_events_df(spark, [{"birth_date": text} for text in date_strings])
    dates_df = events_df.select(parse_date_prefix("birth_date").alias("day"))
    assert collect_column(dates_df, "day") == [date(2024, 2, 29)] + [None] * 6
