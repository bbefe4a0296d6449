"""Historical and point-in-time analysis of the Silver event history."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from rollcall.model import DEMOGRAPHICS, GEOGRAPHY, SCORED_FIELDS, TIMESTAMPS
from rollcall.operators import history
from rollcall.operators.views import with_age_group, with_full_name
from rollcall.plans.common import current_events, events, stored
from rollcall.sources.tables import read_table

DEFAULT_MOMENT = datetime(2025, 4, 1, tzinfo=UTC)
LOGGED_FIELDS = (
    "first_name",
    "last_name",
    "email",
    "phone_number",
    "street_info",
    "city",
    "state",
    "country",
)


def customer_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 customer dimension for point-in-time joins of facts to demographics and geography.

    A new version starts whenever gender, age group, nationality, country, state or city changes. It is valid from
    ``valid_from`` (inclusive) to ``valid_to`` (exclusive), which is null for the current version.
    """
    versions = history.build_scd2_history(
        with_age_group(events(spark, data_dir)), (*DEMOGRAPHICS, *GEOGRAPHY)
    )
    return stored(versions, "customer_history", target)


def customers_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = DEFAULT_MOMENT
) -> DataFrame:
    """Return the customer view as of ``moment``, to explain or reproduce a past report.

    Only events processed by then are included, regardless of record time. ``superseded`` flags rows replaced since.
    """
    columns = ("full_name", "email", *GEOGRAPHY, "age", *TIMESTAMPS)
    return history.get_snapshot_as_of(
        with_full_name(events(spark, data_dir)), moment, columns
    )


def daily_demographic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per demographic group at the end of each processing day.

    Returns one row per UTC day and non-empty group, including days when the group did not change.
    """
    return history.compute_daily_counts(
        with_age_group(events(spark, data_dir)), DEMOGRAPHICS
    )


def field_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a field-level change log from events, which contain full profiles rather than deltas.

    Returns one row per event and name, contact or address field that differs from the customer's previous event.
    """
    return history.field_changes(events(spark, data_dir), LOGGED_FIELDS)


def migration_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer moves between countries, to explain changes in the geography counters.

    Returns one row per origin and destination: move count, distinct customers and moves net of the reverse direction.
    """
    return history.count_transitions(events(spark, data_dir), "country")


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a customer view rebuild by comparing the stored snapshot with the latest events.

    Returns one row per customer who would be 'added', 'changed' or 'removed'. Customers are removed when their events
    predate the retained history.
    """
    return history.diff_snapshots(
        read_table(spark, data_dir, "customer_snapshot"),
        current_events(spark, data_dir),
    )


def last_known_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much forward-filling nulls from older events would improve profile completeness.

    Each scored field takes the customer's latest non-null value. The score is reported before and after filling.
    """
    return history.fill_from_history(events(spark, data_dir), SCORED_FIELDS)


def signup_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure retention as the fraction of each weekly signup cohort that is active in each later week.

    Weeks are based on record time and start on Monday, UTC.
    """
    return history.compute_weekly_cohorts(events(spark, data_dir))


def trim_history(
    spark: SparkSession, data_dir: str, target: str | None = None, keep_days: int = 28
) -> DataFrame:
    """Write a compacted copy of the Silver history from which the same Gold tables can still be rebuilt.

    Dropping all old events would lose inactive customers, so the copy retains the last ``keep_days`` days by
    processing time plus each customer's latest event as of the start of that retention window.
    """
    return stored(
        history.apply_retention(events(spark, data_dir), keep_days),
        "profile_events",
        target,
    )
