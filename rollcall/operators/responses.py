"""Validation, payload extraction and delivery tracking for stored profile service responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.clock import seconds_between
from rollcall.functions.json_text import (
    extract_array_field,
    mask_decimals,
    quoted,
    unmask_decimals,
)
from rollcall.model import USER_KEY
from rollcall.operators.changes import select_newer_updates
from rollcall.operators.joins import union_all
from rollcall.operators.records import as_records, valid_records, with_payload_fields
from rollcall.operators.timeline import Timeline, min_after
from rollcall.sources.scratch import materialize

_REQUEST_ORDER = ("requested_at", "response_id")


def request_failed() -> Column:
    """Return whether the request timed out or received an HTTP error."""
    return F.col("status_code").isNull() | F.col("status_code").between(400, 599)


def with_payload(responses: DataFrame) -> DataFrame:
    """Add the validity flag ``is_good`` and, for valid responses, the first result as a JSON string in ``payload``.

    A response is valid if its request did not fail and its body is a JSON object with a non-empty ``results`` array.
    """
    body = F.col("response_body")
    is_valid = F.coalesce(F.array_size("_results") > 0, F.lit(False))
    first = F.get("_results", 0)
    # Parsing strips the quotes from a JSON string result. The regex check skips the second parse for nearly all bodies.
    is_string = body.rlike(r'\[\s*"') & F.get_json_object(body, "$.results").startswith(
        '["'
    )
    payload = (
        F.when(first.isNull(), "null")
        .when(is_string, quoted(first))
        .otherwise(unmask_decimals(first))
    )
    results = F.when(
        ~request_failed(), extract_array_field(mask_decimals(body), "results")
    )
    return (
        responses.withColumn("_results", F.explode(F.array(results)))
        .withColumns({"is_good": is_valid, "payload": F.when(is_valid, payload)})
        .drop("_results")
    )


def to_records(parsed: DataFrame, topic: str) -> DataFrame:
    """Convert valid ``with_payload`` rows to records, using the response ID as offset and request time as timestamp."""
    return as_records(
        parsed.filter("is_good"),
        topic,
        F.col("payload"),
        F.col("requested_at"),
        F.col("response_id"),
    )


def outcome_counts() -> list[Column]:
    """Return aggregates over ``with_payload`` output that count sent records, total errors and errors by cause."""
    return [
        F.count_if("is_good").alias("sent_count"),
        F.count_if(~F.col("is_good")).alias("error_count"),
        F.count_if(request_failed()).alias("request_errors"),
        F.count_if(~F.col("is_good") & ~request_failed()).alias("body_errors"),
    ]


def run_totals(responses: DataFrame) -> DataFrame:
    """Return the outcome counts and the first and last request times for each poller run."""
    time_bounds = F.min("requested_at").alias("started_at"), F.max(
        "requested_at"
    ).alias("ended_at")
    return (
        with_payload(responses).groupBy("run_id").agg(*outcome_counts(), *time_bounds)
    )


def detect_outages(responses: DataFrame, min_errors: int = 3) -> DataFrame:
    """Find streaks of at least ``min_errors`` errors in each poller run by grouping errors on their next success."""
    outcomes = materialize(
        with_payload(responses).select(
            "run_id", *_REQUEST_ORDER, "status_code", "is_good"
        )
    )
    sort_key = F.struct(*_REQUEST_ORDER)
    return (
        Timeline.fit(outcomes, ["run_id"], _REQUEST_ORDER)
        .with_scans(outcomes, recovery=min_after(F.when(F.col("is_good"), sort_key)))
        .filter(~F.col("is_good"))
        .groupBy("run_id", "recovery")
        .agg(
            F.min_by("response_id", sort_key).alias("first_response_id"),
            F.min("requested_at").alias("started_at"),
            F.max("requested_at").alias("ended_at"),
            F.count("*").alias("error_count"),
            F.count_if(F.col("status_code").isNull()).alias("timeout_count"),
        )
        .filter(F.col("error_count") >= min_errors)
        .select(
            "first_response_id",
            "run_id",
            "started_at",
            "ended_at",
            "error_count",
            "timeout_count",
            F.col("recovery.requested_at").alias("recovered_at"),
        )
    )


def missing_updates(responses: DataFrame, records: DataFrame, topic: str) -> DataFrame:
    """Return each customer's latest sent profile as a record with ``user_id``.

    Customers that already have an equally recent or newer record in ``records`` are excluded.
    """
    sent = with_payload_fields(to_records(with_payload(responses), topic)).filter(
        F.col("user_id").isNotNull()
    )
    received = (
        valid_records(records)
        .groupBy(*USER_KEY)
        .agg(F.max("injection_timestamp").alias("record_timestamp"))
    )
    return select_newer_updates(
        sent, received, USER_KEY, ("record_timestamp", "record_offset")
    )


def match_deliveries(
    responses: DataFrame, records: DataFrame, tolerance_seconds: int = 60
) -> DataFrame:
    """Match each sent profile to the time of the same customer's next record, if within ``tolerance_seconds``.

    This is a forward as-of join. Requests and records share one timeline per customer, which avoids join fan-out.
    """
    payloads = with_payload(responses).withColumnRenamed("payload", "record_value")
    sent = with_payload_fields(payloads).select(
        "user_id", F.col("requested_at").alias("at"), "response_id", "run_id"
    )
    received = valid_records(records).select(
        "user_id", F.col("injection_timestamp").alias("at")
    )
    events = materialize(
        union_all([sent, received.withColumn("arrived_at", F.col("at"))]).filter(
            "user_id IS NOT NULL AND at IS NOT NULL"
        )
    )
    is_on_time = seconds_between("at", "next_arrival") <= tolerance_seconds
    # Requests have a null arrived_at, so they sort before records with the same timestamp.
    timeline = Timeline.fit(events, USER_KEY, ["at", "arrived_at", "response_id"])
    return (
        timeline.with_scans(
            timeline.fold_copies(events), next_arrival=min_after(F.col("arrived_at"))
        )
        .filter(F.col("arrived_at").isNull())
        .select(
            "response_id",
            "run_id",
            "user_id",
            F.col("at").alias("requested_at"),
            F.when(is_on_time, F.col("next_arrival")).alias("delivered_at"),
            F.coalesce(is_on_time, F.lit(False)).alias("delivered"),
        )
    )
