"""Boundary tests for report, history and audit jobs, using small synthetic inputs and hand-computed results."""

import hashlib
from collections import Counter

import pytest

from rollcall.model import INPUT_TABLES, SCORED_FIELDS, build_ddl_schema
from rollcall.plans import audits, history, monitoring, reports
from rollcall.sources.versioned import VersionedTable
from tests.support import at, append_input_file, event, record, count_row_tuples

HOUR, DAY = 3_600, 86_400


def day(day_index):
    return at(day_index * DAY).date()


def make_events(*rows):
    """Build events from (user, record time, processing time, profile) tuples, with offsets starting at 0."""
    return [
        event(user, time, offset, processed_at, **profile)
        for offset, (user, time, processed_at, profile) in enumerate(rows)
    ]


def customers(*profiles):
    """Build one event per profile, with user IDs u0, u1 and so on."""
    return [
        event(f"u{index}", 0, index, **profile)
        for index, profile in enumerate(profiles)
    ]


def with_score(score):
    return {name: 1 if name == "age" else "" for name in SCORED_FIELDS[:score]}


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a job on the given tables and compares the selected output with the expected rows."""

    def run_and_compare(job, expected, columns="*", where="true", **tables):
        for name, rows in tables.items():
            append_input_file(tmp_path, name, rows)
        assert count_row_tuples(
            job(spark, tmp_path).filter(where).select(*columns.split())
        ) == Counter(expected)

    return run_and_compare


def test_hourly_percentiles_use_nearest_rank_without_interpolation(check):
    rows = [("a", HOUR - 1 - latency, HOUR - 1, {}) for latency in [-5, *range(1, 20)]]
    rows = make_events(*rows, ("a", HOUR - 0.1, HOUR, {}), ("a", None, 2 * HOUR, {}))
    expected = [(at(0), 20, 1, 9.5, 9, 18, 19, 19), (at(HOUR), 1, 0, 1.0, 1, 1, 1, 1)]
    check(monitoring.hourly_latency, expected, profile_events=rows + rows[:3])


def test_batch_throughput_counts_duplicates_as_rows_but_not_as_customers(check):
    rows = make_events(
        ("a", 0, 0, {}),
        ("A", 0, 0, {}),
        ("a", 0, 0.5, {}),
        ("a", 0, 4.5, {}),
        ("b", None, 4.5, {}),
    )
    expected = [
        (at(0), 3, 2, 2, 2, None, None),
        (at(0.5), 1, 1, 0, 2, 0.5, 2.0),
        (at(4.5), 2, 2, 1, 3, 4.0, 0.5),
    ]
    check(monitoring.batch_throughput, expected, profile_events=rows + rows[:1])


def test_latency_alert_requires_three_days_in_prior_week_and_over_twice_their_median(
    check,
):
    days = [
        (0, 10, None, False),
        (1, 20, None, False),
        (2, 500, None, False),
        (3, 40, 20.0, False),
        (7, 61, 30.0, True),
        (10, 900, None, False),
    ]
    rows = make_events(
        *(
            ("a", day_index * DAY - latency, day_index * DAY, {})
            for day_index, latency, *_ in days
        )
    )
    check(
        monitoring.latency_alerts,
        [(day(day_index), 1, *rest) for day_index, *rest in days],
        profile_events=rows,
    )


def test_quality_alert_requires_ten_nulls_and_over_twice_prior_week_null_rate(check):
    days = [
        (0, 5, None, False),
        (7, 10, 0.125, False),
        (14, 21, 0.25, True),
        (22, 0, None, False),
        (23, 9, 0.0, False),
    ]
    emails = [
        (day_index, None if i < null_count else "")
        for day_index, null_count, *_ in days
        for i in range(40)
    ]
    rows = make_events(
        *(("a", 0, day_index * DAY, {"email": email}) for day_index, email in emails)
    )
    expected = [
        (day(day_index), "email", 40, null_count, null_count / 40, *rest)
        for day_index, null_count, *rest in days
    ]
    check(
        monitoring.quality_alerts,
        expected,
        where="field_name = 'email'",
        profile_events=rows + rows[40:45],
    )


def test_history_adds_version_only_when_tracked_attributes_change_or_revert(check):
    updates = [
        (None, 17, "untimed"),
        (1, 18, "X"),
        (2, 25, "X"),
        (3, 25, "lost tie"),
        (3, 25, None),
        (4, 25, "X"),
    ]
    rows = make_events(
        *(
            ("a", time, 0, {"age": age, "city": city})
            for time, age, city in [*updates, (5, 26, "X")]
        )
    )
    expected = [
        (1, "18-25", "X", at(1), at(3)),
        (2, "18-25", None, at(3), at(4)),
        (3, "18-25", "X", at(4), at(5)),
        (4, "26-35", "X", at(5), None),
    ]
    check(
        history.customer_history,
        expected,
        "version_number age_group city valid_from valid_to",
        profile_events=rows,
    )


def test_daily_counts_carry_forward_and_ignore_late_events(check):
    updates = [
        ("a", 10, 0, "f"),
        ("b", 10, DAY - 1, "m"),
        ("a", 5, DAY, "m"),
        ("b", 20, 3 * DAY, "f"),
    ]
    rows = make_events(
        *(
            (user, time, processed_at, {"gender": gender})
            for user, time, processed_at, gender in updates
        )
    )
    expected = [
        (day(0), "f", 1),
        (day(0), "m", 1),
        (day(1), "f", 1),
        (day(1), "m", 1),
        (day(3), "f", 2),
    ]
    check(
        history.daily_demographic_counts,
        expected,
        "count_date gender customer_count",
        profile_events=rows,
    )


@pytest.mark.parametrize(
    ("times", "counted"),
    [
        ([5, 5, 5, 5], ["f", None, "", "m"]),
        ([None, None, 1, None], ["f", None, "", ""]),
        ([9, 1, 2, 9], ["f", "f", "f", "m"]),
    ],
)
def test_daily_counts_break_ties_by_later_day_and_handle_nulls_blanks_and_duplicates(
    check, times, counted
):
    updates = enumerate(zip(times, ["f", None, "", "m"]))
    rows = [
        event(user, time, 9 - day_index, day_index * DAY, partition, gender=gender)
        for day_index, (time, gender) in updates
        for partition, user in enumerate(["a", "", None])
    ]
    expected = [(day(day_index), gender, 3) for day_index, gender in enumerate(counted)]
    check(
        history.daily_demographic_counts,
        expected,
        "count_date gender customer_count",
        profile_events=rows * 2,
    )


def test_change_log_orders_by_record_time_and_is_case_sensitive_and_null_safe(check):
    rows = make_events(
        ("a", 2, 0, {"email": ""}),
        ("a", None, 0, {"city": "Ayr"}),
        ("a", 1, 0, {"city": "ayr", "age": 3}),
    )
    expected = [
        (2, "city", "Ayr", "ayr"),
        (0, "city", "ayr", None),
        (0, "email", None, ""),
    ]
    check(
        history.field_change_log,
        expected,
        "record_offset field_name old_value new_value",
        profile_events=rows * 2,
    )


def test_migration_flows_skip_null_countries_and_net_out_reverse_flows(check):
    countries_by_user = {"a": ["X", None, "Y", "X", "Y"], "b": ["X", "X", "Y", ""]}
    updates = [
        (user, time, country)
        for user, countries in countries_by_user.items()
        for time, country in enumerate(countries)
    ]
    rows = make_events(
        *((user, time, 0, {"country": country}) for user, time, country in updates)
    )
    check(
        history.migration_flows,
        [("X", "Y", 3, 2, 2), ("Y", "X", 1, 1, -2), ("Y", "", 1, 1, 1)],
        profile_events=rows,
    )


def test_snapshot_diff_compares_values_and_ignores_timestamps(check):
    rows = customers({"city": "X"}, {"city": "", "age": 1, "title": "Dr"}, {})
    snapshot = [
        event("u0", 99, 0, 99, city="X"),
        event("u1", 0, 1, title="Dr"),
        event("gone", 0, 2),
    ]
    expected = [
        ("u1", "changed", "age,city"),
        ("u2", "added", None),
        ("gone", "removed", None),
    ]
    check(
        history.snapshot_diff, expected, profile_events=rows, customer_snapshot=snapshot
    )


def test_last_known_values_use_latest_non_null_value_per_field(check):
    rows = make_events(
        ("a", 2, 0, {"age": 0}),
        ("a", 1, 0, {"city": " "}),
        ("a", None, 9, {"city": "old", "email": "e"}),
    )
    check(
        history.last_known_values,
        [("a", None, None, "e", None, None, " ", 0, 1, 3)],
        profile_events=rows,
    )


def test_cohort_week_starts_at_midnight_on_monday(check):
    times_by_user = {
        "a": [-0.000001, 0],
        "b": [0, 1, 14 * DAY],
        "c": [7 * DAY - 1],
        "d": [None],
    }
    rows = make_events(
        *(
            (user, time, 0, {})
            for user, times in times_by_user.items()
            for time in times
        )
    )
    expected = [
        (day(-7), 0, 1, 1, 1.0),
        (day(-7), 1, 1, 1, 1.0),
        (day(0), 0, 2, 2, 1.0),
        (day(0), 2, 1, 2, 0.5),
    ]
    check(history.signup_cohorts, expected, profile_events=rows)


def test_cube_distinguishes_subtotals_from_null_values(check):
    rows = customers(
        {"gender": "f", "age": 51, "nationality": "N"}, {"nationality": "N"}
    )
    groups = [("51+", "N"), ("51+", None), (None, "N"), (None, None)]
    by_gender = [
        (level, gender, *group, 1)
        for level, group in enumerate(groups)
        for gender in ("f", None)
    ]
    overall = [(4 + level, None, *group, 2) for level, group in enumerate(groups)]
    check(reports.demographic_cube, by_gender + overall, profile_events=rows)


def test_rollup_separates_cities_with_same_name_and_shares_sum_to_one(check):
    locations = [
        ("C", "S", "X"),
        ("C", "S", "Y"),
        ("C", "T", "X"),
        ("C", "T", "X"),
        (None, None, None),
    ]
    rows = customers(
        *(dict(zip(("country", "state", "city"), location)) for location in locations)
    )
    expected = [
        ("total", None, None, None, 5, None),
        ("country", "C", None, None, 4, 0.8),
        ("country", None, None, None, 1, 0.2),
        ("state", "C", "S", None, 2, 0.5),
        ("state", "C", "T", None, 2, 0.5),
        ("state", None, None, None, 1, 1.0),
        ("city", "C", "S", "X", 1, 0.5),
        ("city", "C", "S", "Y", 1, 0.5),
        ("city", "C", "T", "X", 2, 1.0),
        ("city", None, None, None, 1, 1.0),
    ]
    check(reports.geography_rollup, expected, profile_events=rows)


def test_top_cities_break_ties_by_state_and_byte_order_and_include_unranked_in_total(
    check,
):
    locations = [("S", "z")] * 3 + [
        ("S", "É"),
        ("S", "a"),
        ("S", "Z"),
        (None, "z"),
        ("T", "A"),
        ("S", None),
    ]
    rows = customers(
        *({"country": "C", "state": state, "city": city} for state, city in locations),
        {"city": "z"},
    )
    tied = [(None, "z"), ("S", "Z"), ("S", "a"), ("S", "É")]
    expected = [
        ("C", 1, "S", "z", 3, 3 / 8),
        *(("C", rank, *location, 1, 1 / 8) for rank, location in enumerate(tied, 2)),
    ]
    check(reports.top_cities, expected, profile_events=rows)


def test_every_score_maps_to_its_quality_band(check):
    rows = customers(*map(with_score, range(8)))
    check(
        reports.quality_by_country,
        [(None, 5, 0, 0, 2, 3, 2.0), ("", 3, 1, 2, 0, 0, 6.0)],
        profile_events=rows,
    )


def test_field_completeness_treats_only_spaces_as_blank_and_signed_zeros_as_equal(
    check,
):
    values = zip(["", "  ", "\t", "\t", None], [0.0, -0.0, None, None, None])
    rows = customers(
        *({"city": city, "latitude": latitude} for city, latitude in values)
    )
    expected = [
        ("city", 1, 2, 3, 0.8),
        ("latitude", 3, 0, 1, 0.4),
        ("email", 5, 0, 0, 0.0),
    ]
    field_filter = "field_name IN ('city', 'latitude', 'email')"
    check(reports.field_completeness, expected, where=field_filter, profile_events=rows)


def test_review_sample_keeps_ten_lowest_hashes_per_stratum(check):
    sampled_users = sorted(
        (f"u{index}" for index in range(11)),
        key=lambda user: hashlib.sha256(user.encode()).digest(),
    )[:10]
    expected = [
        *((user, None, "Poor", 11, 1.1) for user in sampled_users),
        ("u11", "", "Complete", 1, 1.0),
    ]
    check(
        reports.review_sample,
        expected,
        profile_events=customers(*[{}] * 11, with_score(7)),
    )


def test_drifted_and_duplicate_counters_are_reported_and_repaired(
    spark, tmp_path, check
):
    stored_counts = [
        ("right", 1),
        (None, 1),
        (None, 1),
        ("high", 3),
        ("ghost", -1),
        ("emptied", 0),
    ]
    check(
        lambda spark, data_dir: audits.counter_drift_repair(
            spark, data_dir, tmp_path / "job"
        ),
        [
            (None, 2, 2, 2, 0),
            ("high", 1, 3, 1, 2),
            ("ghost", 1, -1, 0, -1),
            ("missing", 0, 0, 1, -1),
        ],
        "dim3 stored_rows stored_count true_count drift",
        geography_state=customers(
            *({"city": city} for city in ("right", None, None, "high", "missing"))
        ),
        geography_counters=[
            {"city": city, "customer_count": count} for city, count in stored_counts
        ],
        demographic_state=[],
        demographic_counters=[],
    )
    repaired_table = VersionedTable(
        spark,
        tmp_path / "job/geography_counters",
        build_ddl_schema(INPUT_TABLES["geography_counters"]),
    )
    true_counts = {
        "right": 1,
        None: 2,
        "high": 1,
        "ghost": 0,
        "emptied": 0,
        "missing": 1,
    }
    assert count_row_tuples(
        repaired_table.read().select("city", "customer_count")
    ) == Counter(true_counts.items())


def test_state_audit_flags_value_mismatches_only_when_both_rows_exist(check):
    snapshot = customers(*[{"age": 50}] * 4, {"age": 51}, {"age": 50, "city": ""})
    states = customers(*[{"age_group": "36-50"}] * 6)
    states[1]["injection_timestamp"] = None
    expected = [
        ("u1", True, True, True, True, False, False),
        ("u2", False, True, True, False, False, False),
        ("u3", True, True, False, False, False, False),
        ("u4", True, True, True, False, True, False),
        ("u5", True, True, True, False, False, True),
    ]
    tables = {
        "customer_snapshot": snapshot[:2] + snapshot[3:],
        "geography_state": states[:3] + states[4:],
    }
    check(audits.state_agreement_audit, expected, demographic_state=states, **tables)


def test_value_rules_accept_boundary_values_and_flag_violations(check):
    violations = [
        ({"age": 121}, 0),
        ({"birth_date": "2023-02-29", "age": 90}, 1),
        ({"birth_date": ""}, 1),
        ({"birth_date": "2000-02-29T00", "age": 23}, 2),
        ({"longitude": -180.5}, 3),
        *(({"email": email}, 4) for email in ("", "@b", "a@b@c", "a @b")),
    ]
    valid_profiles = [
        {"age": 120, "latitude": -90.0, "longitude": 180.0, "email": "a@b"}
    ]
    valid_profiles += [{"birth_date": "2024-12-31", "age": 0}, {}]
    expected = [
        (f"u{index}", *(rule == failed_rule for rule in range(5)))
        for index, (_, failed_rule) in enumerate(violations)
    ]
    check(
        audits.value_rule_audit,
        expected,
        profile_events=customers(
            *(profile for profile, _ in violations), *valid_profiles
        ),
    )


def test_tie_conflict_requires_differing_events_at_latest_timestamp(check):
    updates = [
        ("a", 5, 9, "X"),
        ("a", 5, 1, None),
        ("a", 5, 1, "X"),
        ("a", 4, 0, "Z"),
        ("untimed", None, 0, "X"),
        ("untimed", None, 0, "Y"),
        ("agreed", 5, 0, "X"),
        ("agreed", 5, 0, "X"),
        ("settled", 5, 0, "X"),
        ("settled", 5, 0, "Y"),
        ("settled", 6, 0, "Y"),
    ]
    rows = make_events(
        *(
            (user, time, processed_at, {"city": city})
            for user, time, processed_at, city in updates
        )
    )
    expected = [("a", at(5), 3, 2, 0, 1, 0, 0), ("untimed", None, 2, 2, 0, 4, 0, 5)]
    check(audits.tie_conflict_audit, expected, profile_events=rows * 2)


def test_offset_gap_spanning_multiples_of_64_is_counted_once(check):
    offsets_by_partition = {0: [60, 62, 66, 66, 127, 128, 300], 1: [2**32 - 1, 2**32]}
    rows = [
        record(None, offset, partition=partition)
        for partition, offsets in offsets_by_partition.items()
        for offset in offsets
    ]
    expected = [
        (0, 60, 300, 7, 1, 4, 1 + 3 + 60 + 171, 171),
        (1, 2**32 - 1, 2**32, 2, 0, 0, 0, 0),
    ]
    check(audits.offset_gap_audit, expected, topic_records=rows)


def test_repeat_breakdown_assigns_each_repeat_to_exactly_one_category(check):
    original = event("a", 0, 0, city="X")
    reprocessed = event("a", 0, 0, processed=9, city="Y")
    rows = [
        original,
        original,
        original,
        reprocessed,
        event("a", 1, 1, city="Y"),
        event("a", 2, 2, state="Y"),
        event("b", 0, 3),
    ]
    check(audits.repeat_breakdown, [("a", 6, 2, 1, 1, 1)], profile_events=rows)


def test_event_is_late_only_if_earlier_batch_has_strictly_later_timestamp(check):
    times = [(10.1, 0), (5, 0), (10.1, 1), (9.9, 1), (None, 1), (50, 1)]
    rows = make_events(*(("a", time, processed_at, {}) for time, processed_at in times))
    expected = [(3, at(10.1), 1), (4, at(10.1), None)]
    check(
        audits.late_events,
        expected,
        "record_offset newest_known seconds_behind",
        profile_events=rows * 2,
    )
