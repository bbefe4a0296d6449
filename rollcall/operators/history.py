"""Historical views of customers and groups, derived from the Silver event history."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.clock import MICROS_PER_DAY, utc_date, utc_monday
from rollcall.functions.profile import completeness_score
from rollcall.model import ARRIVAL_ORDER, EVENT_ID, EVENT_ORDER, TIMESTAMPS, USER_KEY
from rollcall.operators.changes import (
    candidate_struct,
    find_group_transitions,
    compute_net_deltas,
    to_signed_deltas,
)
from rollcall.operators.latest import latest_per_key
from rollcall.operators.timeline import Timeline, lead_scan, sum_before
from rollcall.sources.scratch import materialize


def with_previous_event(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` for each distinct event, with the values from the customer's previous event in ``before``."""
    timeline = Timeline.fit(events, USER_KEY, EVENT_ORDER)
    collapsed = timeline.fold_copies(events.select(*USER_KEY, *EVENT_ORDER, *columns))
    event_id = F.struct(*EVENT_ID)
    paired = timeline.with_previous(collapsed, *columns, event_id.alias("event_id"))
    return paired.filter(~event_id.eqNullSafe(F.col("before.event_id")))


def build_scd2_history(events: DataFrame, tracked_cols: Sequence[str]) -> DataFrame:
    """Build SCD Type 2 history: one row per customer and record-time interval with unchanged ``tracked_cols``.

    Events with no record timestamp are excluded. When timestamps tie, the last event to arrive is used.
    """
    time_col = "injection_timestamp"
    timestamped = events.filter(F.col(time_col).isNotNull()).select(
        *USER_KEY, *EVENT_ORDER, *tracked_cols
    )
    timeline = Timeline.fit(timestamped, USER_KEY, [time_col])
    versions = (
        timeline.with_previous(timestamped, *tracked_cols, tie_breakers=ARRIVAL_ORDER)
        .filter(~F.struct(*tracked_cols).eqNullSafe(F.col("before")))
        .select(*USER_KEY, time_col, *tracked_cols)
    )
    if timeline.cuts is not None:
        # Materialize because numbering versions across timeline splits reads the input twice.
        versions = materialize(versions)
    return timeline.with_scans(
        versions, earlier=sum_before(F.lit(1)), after=lead_scan(time_col)
    ).select(
        *USER_KEY,
        (F.coalesce("earlier", F.lit(0)) + 1).alias("version_number"),
        *tracked_cols,
        F.col(time_col).alias("valid_from"),
        F.col("after")[time_col].alias("valid_to"),
    )


def get_snapshot_as_of(
    events: DataFrame, as_of: datetime, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from each customer's latest event processed by ``as_of``, with a ``superseded`` flag."""
    sort_key = F.struct(*EVENT_ORDER)
    is_processed = F.col("processing_timestamp") <= F.lit(as_of)
    return (
        events.groupBy(*USER_KEY)
        .agg(
            F.max_by(F.struct(*columns), F.when(is_processed, sort_key)).alias("then"),
            F.max_by(~is_processed, sort_key).alias("superseded"),
        )
        .filter(F.col("then").isNotNull())
        .select(*USER_KEY, "then.*", "superseded")
    )


def get_latest_processing_micros(events: DataFrame) -> int:
    """Return the timestamp of the latest cleaning batch in epoch microseconds, or 0 if there are no events."""
    return events.agg(F.max(F.unix_micros("processing_timestamp"))).first()[0] or 0


def apply_retention(events: DataFrame, keep_days: int) -> DataFrame:
    """Keep events processed within ``keep_days`` of the latest batch, plus each customer's latest event before that."""
    cutoff = F.timestamp_micros(
        F.lit(get_latest_processing_micros(events) - keep_days * MICROS_PER_DAY)
    )
    is_recent = F.col("processing_timestamp") > cutoff
    return events.filter(is_recent).unionByName(
        latest_per_key(events.filter(~is_recent))
    )


def compute_daily_counts(events: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Count the customers in each group at the end of every day on which events were processed.

    Counts are running sums of group transitions, so customers are not repeated for days with no change. The
    per-customer and per-group windows contain at most one row per calendar day.
    """
    dated = events.withColumn("day", utc_date("processing_timestamp"))
    days = dated.select(F.col("day").alias("count_date")).distinct()
    daily_latest = latest_per_key(dated, [*USER_KEY, "day"])
    deltas = to_signed_deltas(
        _find_daily_transitions(daily_latest, dimensions), dimensions, keep=["day"]
    )
    window = Window.partitionBy(*dimensions).orderBy("day")
    valid_through = F.coalesce(
        F.date_sub("next_change", 1), days.agg(F.max("count_date")).scalar()
    )
    return (
        compute_net_deltas(deltas, ["day", *dimensions])
        .withColumns(
            {
                "customer_count": F.sum("delta").over(window),
                "next_change": F.lead("day").over(window),
            }
        )
        .filter("customer_count > 0")
        .withColumn("holds_until", valid_through)
        .select(
            F.explode(F.sequence("day", "holds_until")).alias("count_date"),
            *dimensions,
            "customer_count",
        )
        .join(days, "count_date", "left_semi")
    )


def _find_daily_transitions(
    daily_latest: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Apply ``find_group_transitions`` to each customer's latest event per ``day``.

    Record timestamp ties go to the later day, so the other tie-breakers are not shuffled. The windows use plain columns
    because Spark would build a struct before the shuffle and shuffle it in addition to its source columns.
    """
    record_time = F.col("injection_timestamp")
    window = Window.partitionBy(*USER_KEY).orderBy("day")

    def lag_columns(*names: str) -> list[Column]:
        return [F.lag(name).over(window).alias(name) for name in names]

    running_max = F.max(record_time).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    accepted = daily_latest.withColumn(
        "_is_accepted", record_time.eqNullSafe(running_max)
    ).filter("_is_accepted")
    prev_state = F.when(
        F.row_number().over(window) > 1,
        candidate_struct(lag_columns("day"), lag_columns(*dimensions)),
    )
    return find_group_transitions(
        accepted.withColumn("incumbent", prev_state), ["day"], dimensions, "incumbent"
    )


def field_changes(events: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return one row per event and string field that changed since the customer's previous event."""
    before = F.col("before")
    comparisons = (
        F.struct(
            F.lit(name).alias("field_name"),
            before[name].alias("old_value"),
            F.col(name).alias("new_value"),
        )
        for name in fields
    )
    return (
        with_previous_event(events, fields)
        .filter(before.isNotNull())
        .select(*USER_KEY, *EVENT_ORDER, F.inline(F.array(*comparisons)))
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .select(
            *EVENT_ID,
            "field_name",
            *USER_KEY,
            "injection_timestamp",
            "old_value",
            "new_value",
        )
    )


def count_transitions(events: DataFrame, column: str) -> DataFrame:
    """Count transitions and distinct customers for each from/to pair of ``column`` values. Nulls are skipped."""
    from_col = f"from_{column}"
    to_col = f"to_{column}"
    pair_window = Window.partitionBy(
        F.least(from_col, to_col), F.greatest(from_col, to_col)
    )
    return (
        with_previous_event(events.filter(F.col(column).isNotNull()), [column])
        .select(
            *USER_KEY,
            F.col("before")[column].alias(from_col),
            F.col(column).alias(to_col),
        )
        .filter(F.col(from_col) != F.col(to_col))
        .groupBy(from_col, to_col)
        .agg(
            F.count("*").alias("move_count"),
            F.count_distinct(*USER_KEY).alias("customer_count"),
        )
        .withColumn(
            "net_moves", 2 * F.col("move_count") - F.sum("move_count").over(pair_window)
        )
    )


def diff_snapshots(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return customers added, removed or changed in ``rebuilt``, comparing all shared columns except timestamps."""
    compare_cols = sorted(
        set(stored.columns) & set(rebuilt.columns) - {*USER_KEY, *TIMESTAMPS}
    )
    old, new = F.col("old"), F.col("new")
    changed_columns = F.concat_ws(
        ",", *(F.when(~old[name].eqNullSafe(new[name]), name) for name in compare_cols)
    )
    return (
        stored.select(*USER_KEY, F.struct(*compare_cols).alias("old"))
        .join(
            rebuilt.select(*USER_KEY, F.struct(*compare_cols).alias("new")),
            list(USER_KEY),
            "full",
        )
        .filter(~old.eqNullSafe(new))
        .select(
            *USER_KEY,
            F.when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed")
            .alias("change_kind"),
            F.when(old.isNotNull() & new.isNotNull(), changed_columns).alias(
                "changed_columns"
            ),
        )
    )


def fill_from_history(events: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return each customer's last non-null value per field, with completeness scores before and after filling."""
    sort_key = F.struct(*EVENT_ORDER)
    last_non_null = (
        F.max_by(name, F.when(F.col(name).isNotNull(), sort_key)).alias(name)
        for name in fields
    )
    return (
        events.groupBy(*USER_KEY)
        .agg(
            *last_non_null,
            F.max_by(completeness_score(fields), sort_key).alias("current_score"),
        )
        .withColumn("filled_score", completeness_score(fields))
    )


def compute_weekly_cohorts(events: DataFrame) -> DataFrame:
    """Compute cohort retention: how many of each week's new customers are active in that week and each later one."""
    # The weeks per customer and the rows per cohort are bounded by the number of calendar weeks, not by event volume.
    active_weeks = events.groupBy(*USER_KEY).agg(
        F.collect_set(utc_monday("injection_timestamp")).alias("weeks")
    )
    return (
        active_weeks.withColumn("cohort_week", F.array_min("weeks"))
        .select("cohort_week", F.explode("weeks").alias("week"))
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        )
        .agg(F.count("*").alias("active_customers"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("active_share", F.col("active_customers") / F.col("cohort_size"))
    )
