"""Jobs that maintain the per-customer views by full rebuild, incremental refresh or streaming upsert."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.model import EVENT_COLUMNS, EVENT_ORDER, USER_KEY
from rollcall.operators.joins import union_all
from rollcall.operators.latest import latest_per_key
from rollcall.operators.records import clean_events
from rollcall.operators.views import (
    customer_view,
    latency_view,
    quality_view,
    with_age_group,
)
from rollcall.plans.common import current_events, events, stored
from rollcall.sources.scratch import new_scratch_path
from rollcall.sources.tables import read_table, stream_table
from rollcall.sources.versioned import VersionedTable
from rollcall.streaming.activity import NewCustomerFlow
from rollcall.streaming.customers import CustomerFlow
from rollcall.streaming.runner import await_all
from rollcall.streaming.sinks import AppendTable


def winning_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the source record of each customer's current profile, for lineage from Gold back to Bronze."""
    return current_events(spark, data_dir).select(*USER_KEY, *EVENT_ORDER)


def age_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's age and assigned age group.

    This exposes two edge cases: null ages are counted as '51+' and negative ages as 'Under 18'.
    """
    return with_age_group(current_events(spark, data_dir)).select(
        *USER_KEY, "age", "age_group"
    )


def current_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild and overwrite the customer view, with one row per customer.

    All fields come from the latest event, so a field missing from it is null even if an older event had a value.
    """
    return stored(customer_view(current_events(spark, data_dir)), "customers", target)


def profile_quality(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the quality view, which scores the completeness of each current profile.

    The score counts how many of seven core fields are non-null, and the label ranges from 'Poor' to 'Complete'. Only
    presence is checked; ``value_rule_audit`` validates the values.
    """
    return stored(quality_view(current_events(spark, data_dir)), "quality", target)


def processing_latency(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the latency view, which measures how long each current profile took to reach Silver.

    Latency is in whole seconds. Negative values caused by producer clock skew are clamped to 0, and latency is null
    if the record timestamp is missing.
    """
    return stored(latency_view(current_events(spark, data_dir)), "metrics", target)


def refreshed_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh the customer and quality views with topic records that arrived after the Silver history.

    The views are initialized from the history. New records are then cleaned and appended to a job-specific Silver
    table, and both views are overwritten. ``from_topic`` flags customers whose current profile comes from a new record.
    """
    root = target or new_scratch_path(spark, "refreshed")
    initial_df = _merge_customer_view(
        events(spark, data_dir).withColumn("from_topic", F.lit(False))
    )
    customer_table = VersionedTable(spark, f"{root}/customers", initial_df.schema)
    if not customer_table.version():
        stored(quality_view(customer_table.replace(initial_df)), "quality", root)

    silver_table = AppendTable(spark, f"{root}/silver", EVENT_COLUMNS)
    await_all(
        silver_table.start(clean_events(stream_table(spark, data_dir, "topic_records")))
    )
    appended_df = silver_table.read().withColumn("from_topic", F.lit(True))

    # A superseded event can never become the latest again, so merge with the stored view instead of the full history.
    customers_df = customer_table.replace(
        _merge_customer_view(union_all([customer_table.read(), appended_df]))
    )
    scores_df = stored(quality_view(customers_df), "quality", root).select(
        "user_id", "profile_completeness_score"
    )
    return customers_df.join(scores_df, "user_id").select(
        "user_id",
        "full_name",
        "email",
        "country",
        "city",
        "age",
        "profile_completeness_score",
        "injection_timestamp",
        "from_topic",
    )


def _merge_customer_view(events_df: DataFrame) -> DataFrame:
    """Build the customer view from historical and appended events, keeping the ordering columns for later merges.

    When record timestamps tie, appended events take precedence over historical ones. The processing timestamp of an
    appended event is not used as a tiebreaker.
    """
    events_df = events_df.withColumn(
        "history_clock", F.when(~F.col("from_topic"), F.col("processing_timestamp"))
    )
    order_columns = (
        "injection_timestamp",
        "from_topic",
        "history_clock",
        "record_partition",
        "record_offset",
    )
    latest_df = latest_per_key(events_df, USER_KEY, order_columns)
    return customer_view(latest_df, "from_topic", "record_partition", "record_offset")


def stream_customer_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert each micro-batch into a copy of the customer snapshot without rescanning the history.

    An event replaces a customer's entire row only if it is newer than that row. Customers without events are
    unchanged.
    """
    flow = CustomerFlow(spark, target or new_scratch_path(spark, "customers"))
    flow.take_over(read_table(spark, data_dir, "customer_snapshot"))
    flow.run(stream_table(spark, data_dir, "profile_events"))
    return flow.state()


def stream_new_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Detect customers in the topic stream who appear in neither the customer snapshot nor the Silver history.

    Returns one row per new customer with their valid record count and first and last record timestamps.
    """
    flow = NewCustomerFlow(spark, target or new_scratch_path(spark, "new_customers"))
    flow.exclude(
        read_table(spark, data_dir, "customer_snapshot"), events(spark, data_dir)
    )
    flow.run(stream_table(spark, data_dir, "topic_records"))
    return flow.summary()
