"""Audits of the stored tables and of record delivery and ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.clock import raw_latency
from rollcall.model import DEMOGRAPHICS, GEOGRAPHY
from rollcall.operators import audits, delivery
from rollcall.operators.joins import union_all
from rollcall.operators.reports import implausible_profiles
from rollcall.operators.responses import match_deliveries, detect_outages
from rollcall.operators.shapes import extract_json_fields
from rollcall.operators.views import latency_view, quality_view
from rollcall.plans.common import current_events, events, stored
from rollcall.sources.scratch import new_scratch_path
from rollcall.sources.tables import read_table

# Maps each counting flow to its (state table, counter table, dimensions).
_COUNTING_FLOWS = {
    "demographics": ("demographic_state", "demographic_counters", DEMOGRAPHICS),
    "geography": ("geography_state", "geography_counters", GEOGRAPHY),
}


def _read_layer_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Load the inputs as the nine Bronze, Silver and Gold tables, keyed by table name."""
    customers = read_table(spark, data_dir, "customer_snapshot")
    return {
        "users_bronze": read_table(spark, data_dir, "topic_records"),
        "users_silver": events(spark, data_dir),
        "gold_customers": customers,
        "gold_data_quality": quality_view(customers),
        "gold_metrics": latency_view(customers),
        "gold_demographic_state": read_table(spark, data_dir, "demographic_state"),
        "gold_demographics": read_table(spark, data_dir, "demographic_counters"),
        "gold_geography_state": read_table(spark, data_dir, "geography_state"),
        "gold_geography": read_table(spark, data_dir, "geography_counters"),
    }


def audit_inventory(spark: SparkSession, data_dir: str, min_rows: int = 0) -> DataFrame:
    """List the nine tables with their row counts and latest timestamps to detect empty or stale tables.

    A table passes if it has at least ``min_rows`` rows.
    """
    return audits.summarize_tables(
        _read_layer_tables(spark, data_dir), min_rows=min_rows
    )


def audit_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers who appear in Silver more than once.

    Every update repeats a customer key, so this is a metric to monitor, not an error. See ``repeat_breakdown``.
    """
    return audits.count_duplicate_keys(events(spark, data_dir))


def audit_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with a null customer key in Bronze, where some are expected, and in Silver, where none are."""
    bronze_metrics = audits.count_invalid_records(
        read_table(spark, data_dir, "topic_records")
    )
    return audits.combine_metrics(
        [bronze_metrics, audits.count_null_keys(events(spark, data_dir))]
    )


def audit_negative_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure producer clock skew, which the latency view hides by clamping at 0.

    Returns one row summarizing the current events whose processing time precedes their record time.
    """
    return audits.summarize_negative_latencies(
        current_events(spark, data_dir), raw_latency()
    )


def audit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile counts across the stored layers to detect a lagging Gold table.

    Returns one row. ``gold_in_sync`` is true if the views, the state tables and the counter totals all agree on the
    number of customers.
    """
    return audits.reconcile_layer_counts(_read_layer_tables(spark, data_dir))


def counter_drift_repair(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild both counter tables from their state tables and report the repaired groups.

    A group is reported if its stored count was wrong or split across multiple rows. ``dim1`` to ``dim3`` are the
    dimensions of its flow. The repaired counters are written to ``target``; the inputs are not modified.
    """
    output_dir = target or new_scratch_path(spark, "repaired")
    reports = []
    for flow, (state_table, counter_table, dimensions) in _COUNTING_FLOWS.items():
        state = read_table(spark, data_dir, state_table)
        counters = read_table(spark, data_dir, counter_table)
        drift = stored(
            audits.compute_counter_drift(state, counters, dimensions),
            f"{flow}_drift",
            output_dir,
        )
        stored(
            drift.selectExpr(*dimensions, "true_count AS customer_count"),
            counter_table,
            output_dir,
        )
        renamed = drift.withColumnsRenamed(
            {name: f"dim{index}" for index, name in enumerate(dimensions, 1)}
        )
        reports.append(renamed.select(F.lit(flow).alias("flow"), "*"))
    return union_all(reports).filter("drift != 0 OR stored_rows > 1")


def state_agreement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose data is inconsistent across the customer view and the two state tables.

    Returns one row per customer that is missing from a table or has a mismatched timestamp or group, with a flag for
    each case.
    """
    table_names = ("customer_snapshot", "demographic_state", "geography_state")
    return audits.find_state_mismatches(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def value_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current profiles that violate plausibility rules, regardless of completeness.

    Returns one row per affected customer, with flags for age, birth date, their consistency, coordinates and email.
    """
    return implausible_profiles(current_events(spark, data_dir))


def tie_conflict_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose groups depend on a tie-break because their latest events conflict.

    Returns one row per customer whose latest record time is shared by events with different demographics or locations.
    Each row identifies the first of those records to arrive and the one selected by the tie-break.
    """
    return delivery.find_tie_conflicts(
        events(spark, data_dir), ("gender", "age", "nationality", *GEOGRAPHY)
    )


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check offsets for records that were lost or duplicated during ingestion into Bronze.

    Returns one row per topic partition. Gaps can only be detected between a partition's first and last offsets.
    """
    return delivery.find_offset_gaps(read_table(spark, data_dir, "topic_records"))


def repeat_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each customer's repeated rows in Silver to distinguish real updates from duplicates.

    Each row after a customer's first is an exact duplicate, a reprocessed record, a resend of an unchanged profile,
    or a change.
    """
    return delivery.repeats(events(spark, data_dir))


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List late-arriving events and how late they were.

    An event is late if an earlier batch contained a newer record time for the same customer. The live counters ignore
    these events.
    """
    return delivery.find_late_arrivals(events(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields in Bronze to detect when producers add a field or change its type.

    Returns one row per path and JSON type, with its record count, when it was first and last seen, and whether it is
    in the declared payload schema.
    """
    return extract_json_fields(read_table(spark, data_dir, "topic_records"))


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the profiles that a poller counted as sent but that never reached the topic.

    Returns one row per valid response with a customer key. ``delivered`` is true if that customer has a valid record
    timestamped within a minute after the request.
    """
    return match_deliveries(
        read_table(spark, data_dir, "api_responses"),
        read_table(spark, data_dir, "topic_records"),
    )


def poller_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the profile service outages observed by each poller run.

    An outage is three or more consecutive invalid responses. ``recovered_at`` is null if the run ended during it.
    """
    return detect_outages(read_table(spark, data_dir, "api_responses"))
