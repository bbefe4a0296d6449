"""Jobs that count current customers per group: streaming, resumed from stored tables, or as individual batch steps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.model import (
    DEMOGRAPHICS,
    EVENT_ORDER,
    GEOGRAPHY,
    RECORD_ORDER,
    SCORED_FIELDS,
    USER_KEY,
)
from rollcall.operators.changes import (
    select_newer_updates,
    count_by,
    merge_counts,
    compute_net_deltas,
    to_signed_deltas,
    upsert_if_newer,
)
from rollcall.operators.joins import null_safe_join
from rollcall.operators.latest import latest_per_key
from rollcall.operators.records import flatten_records
from rollcall.operators.views import with_age_group, with_quality
from rollcall.plans.common import events, replayed_events, stored
from rollcall.sources.scratch import new_scratch_path
from rollcall.sources.tables import read_table, stream_table
from rollcall.streaming.change_feed import ChangeFeedFlow
from rollcall.streaming.counters import AgeStatisticsFlow, CounterFlow

_DEMOGRAPHIC_FIELDS = ("gender", "age", "nationality")


def demographic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current customers by gender, age group and nationality directly from Bronze.

    This needs no stored state, so it can also validate the streaming counters. Only the four required JSON fields are
    parsed.
    """
    profiles_df = flatten_records(
        read_table(spark, data_dir, "topic_records"), [*USER_KEY, *_DEMOGRAPHIC_FIELDS]
    )
    return count_by(
        with_age_group(latest_per_key(profiles_df, USER_KEY, RECORD_ORDER)),
        DEMOGRAPHICS,
    )


def incremental_demographics(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally maintain customer counts by gender, age group and nationality.

    Silver is read as a stream. When a customer's group changes, the old group is decremented and the new one is
    incremented; stale and duplicate events are ignored. Returns non-empty groups. Null is a valid grouping value.
    """
    flow = CounterFlow(
        spark, target or new_scratch_path(spark, "demographics"), DEMOGRAPHICS
    )
    flow.run(with_age_group(replayed_events(flow, data_dir, *_DEMOGRAPHIC_FIELDS)))
    return flow.counters(drop_empty=True)


def incremental_geography(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally maintain customer counts by country, state and city.

    Silver is read as a stream. When a customer moves, the old location is decremented and the new one is incremented.
    Returns locations that have customers. Names are not normalized, and null is a valid grouping value.
    """
    flow = CounterFlow(spark, target or new_scratch_path(spark, "geography"), GEOGRAPHY)
    flow.run(replayed_events(flow, data_dir, *GEOGRAPHY))
    return flow.counters(drop_empty=True)


def resume_demographics(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Bootstrap from the stored demographic state and counters after checkpoint loss, then catch up.

    All of Silver is replayed, but only events newer than a customer's state row affect the counts. Existing counter
    drift is preserved; ``counter_drift_repair`` removes it. Returns groups with a nonzero count.
    """
    flow = CounterFlow(
        spark, target or new_scratch_path(spark, "demographics"), DEMOGRAPHICS
    )
    flow.take_over(
        state=read_table(spark, data_dir, "demographic_state"),
        counters=read_table(spark, data_dir, "demographic_counters"),
    )
    flow.run(with_age_group(replayed_events(flow, data_dir, *_DEMOGRAPHIC_FIELDS)))
    return flow.counters(drop_empty=True)


def resume_geography(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Bootstrap from the stored geography state and counters after checkpoint loss, then catch up.

    Works like ``resume_demographics``, but returns one row per customer with their location and its customer count.
    """
    flow = CounterFlow(spark, target or new_scratch_path(spark, "geography"), GEOGRAPHY)
    flow.take_over(
        state=read_table(spark, data_dir, "geography_state"),
        counters=read_table(spark, data_dir, "geography_counters"),
    )
    flow.run(replayed_events(flow, data_dir, *GEOGRAPHY))
    return null_safe_join(flow.state(), flow.counters(), GEOGRAPHY).fillna(
        0, "customer_count"
    )


def stream_quality_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally maintain customer counts by nationality and profile quality label.

    Customers move between labels as their profile completeness changes.
    """
    flow = CounterFlow(
        spark,
        target or new_scratch_path(spark, "quality_counts"),
        ("nationality", "profile_quality"),
    )
    flow.run(
        with_quality(replayed_events(flow, data_dir, "nationality", *SCORED_FIELDS))
    )
    return flow.counters(drop_empty=True)


def stream_country_ages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally maintain the mean, minimum and maximum age of current customers per country.

    Superseded profiles are retracted: for example, the maximum age drops when the oldest customer leaves a country.
    """
    flow = AgeStatisticsFlow(spark, target or new_scratch_path(spark, "country_ages"))
    flow.run(replayed_events(flow, data_dir, *flow.columns))
    return flow.statistics()


def stream_change_feed(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish a change feed of signed location deltas that consumers can sum to get customer counts.

    A new customer emits ``delta`` +1, and a move emits -1 for the old location and +1 for the new one. Unprocessed
    files may be in any order: their events are staged first, then processed in bounded batches in arrival order.
    """
    flow = ChangeFeedFlow(
        spark, target or new_scratch_path(spark, "change_feed"), GEOGRAPHY
    )
    flow.run(stream_table(spark, data_dir, "profile_events"))
    return flow.feed()


def accepted_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that would update the geography state, with the old and new locations.

    The full history is treated as one batch. A customer's latest event is accepted if the customer is new or its
    record timestamp is strictly later than the stored one.
    """
    return _read_accepted_updates(
        spark, data_dir, "geography_state", [*GEOGRAPHY, "injection_timestamp"]
    ).select(
        "user_id",
        F.col("before").isNull().alias("is_new"),
        *(F.col("before")[column].alias(f"old_{column}") for column in GEOGRAPHY),
        F.col("before.injection_timestamp").alias("old_timestamp"),
        *GEOGRAPHY,
        "injection_timestamp",
    )


def signed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert accepted updates to signed deltas: -1 for the old location and +1 for the new one.

    The full history is compared with the geography state as one batch. A new customer has no -1 row, and a customer
    whose location is unchanged has both rows for the same location.
    """
    return to_signed_deltas(
        _read_accepted_updates(spark, data_dir, "geography_state", GEOGRAPHY),
        GEOGRAPHY,
        keep=USER_KEY,
    )


def net_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net delta that a batch would apply to each demographic counter.

    The full history is compared with the demographic state as one batch. Groups with a net delta of zero are omitted.
    """
    updates_df = _read_accepted_updates(
        spark, data_dir, "demographic_state", DEMOGRAPHICS
    )
    return compute_net_deltas(to_signed_deltas(updates_df, DEMOGRAPHICS), DEMOGRAPHICS)


def state_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert a batch into the demographic state and write the result without modifying the input.

    The full history is treated as one batch. New customers are inserted, newer events replace existing rows, and
    nothing is deleted.
    """
    state_df = read_table(spark, data_dir, "demographic_state")
    return stored(
        upsert_if_newer(
            state_df, with_age_group(events(spark, data_dir)), USER_KEY, EVENT_ORDER
        ),
        "state",
        target,
    )


def count_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge a batch's net deltas into the geography counters, producing one row per location.

    The full history is treated as one batch. Counter rows for the same location are summed, using null-safe key
    matching. The result overwrites a separate table and the inputs are not modified, so retries are idempotent.
    """
    counters_df = read_table(spark, data_dir, "geography_counters")
    return stored(
        merge_counts(counters_df, signed_changes(spark, data_dir), GEOGRAPHY),
        "counters",
        target,
    )


def _read_accepted_updates(
    spark: SparkSession, data_dir: str, state_table: str, remember: Sequence[str]
) -> DataFrame:
    batch_df = with_age_group(events(spark, data_dir))
    return select_newer_updates(
        batch_df,
        read_table(spark, data_dir, state_table),
        USER_KEY,
        EVENT_ORDER,
        remember,
    )
