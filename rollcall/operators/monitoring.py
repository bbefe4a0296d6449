"""Volume, latency and completeness metrics over time, with regression alerts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.clock import (
    clamped_latency,
    raw_latency,
    seconds_between,
    utc_date,
)
from rollcall.model import EVENT_ID, EVENT_ORDER, SCORED_FIELDS, USER_KEY
from rollcall.operators.joins import union_all
from rollcall.operators.records import with_payload_fields
from rollcall.operators.timeline import Timeline, max_before, sum_before
from rollcall.sources.scratch import materialize

BASELINE_DAYS = 7


def traffic_windows(
    records: DataFrame,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> DataFrame:
    """Count records, rejections and bytes in sliding record-time windows, for batch or streaming input."""
    rejected_count = F.count_if(F.col("user_id").isNull())
    return (
        with_payload_fields(records)
        .select(
            "record_timestamp",
            "user_id",
            F.coalesce(F.octet_length("record_value"), F.lit(0)).alias("bytes"),
        )
        .groupBy(F.window("record_timestamp", window_duration, slide_duration))
        .agg(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            F.count("*").alias("record_count"),
            rejected_count.alias("rejected_count"),
            (rejected_count / F.count("*")).alias("rejected_share"),
            F.sum("bytes").alias("value_bytes"),
        )
        .drop("window")
    )


def latency_summary(
    events: DataFrame, period: Column, percentiles: Sequence[int]
) -> DataFrame:
    """Return the count, mean, exact percentiles and maximum of clamped latency for distinct events per ``period``.

    Percentiles are computed from a histogram with one-second buckets to avoid sorting each period's events.
    """
    histogram = (
        events.filter(F.col("injection_timestamp").isNotNull())
        .select(*EVENT_ORDER)
        .distinct()
        .groupBy(period.alias("period"), clamped_latency().alias("latency"))
        .agg(
            F.count("*").alias("events"), F.count_if(raw_latency() < 0).alias("clamped")
        )
    )
    window = Window.partitionBy("period")
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("events").over(window.orderBy("latency")),
            "total": F.sum("events").over(window),
        }
    )
    percentile_exprs = (
        F.min(
            F.when(F.col("reached") * 100 >= F.col("total") * percent, F.col("latency"))
        ).alias(f"p{percent}_latency")
        for percent in percentiles
    )
    return cumulative.groupBy("period").agg(
        F.sum("events").alias("event_count"),
        F.sum("clamped").alias("clamped_count"),
        (
            F.sum(F.col("latency").cast("double") * F.col("events")) / F.sum("events")
        ).alias("mean_latency"),
        *percentile_exprs,
        F.max("latency").alias("max_latency"),
    )


def latency_regressions(
    events: DataFrame, factor: int = 2, min_days: int = 3
) -> DataFrame:
    """Compute daily p95 latency and flag days that exceed ``factor`` times the previous week's median p95."""
    daily = latency_summary(
        events, utc_date("processing_timestamp"), [95]
    ).withColumnRenamed("period", "process_date")
    return (
        _explode_baseline_dates(daily)
        .groupBy("process_date")
        .agg(
            F.max(_current_day_value("event_count")).alias("event_count"),
            F.max(_current_day_value("p95_latency")).alias("p95_latency"),
            F.when(
                F.count(_baseline_value("p95_latency")) >= min_days,
                F.median(_baseline_value("p95_latency")),
            ).alias("baseline"),
        )
        .filter(F.col("event_count").isNotNull())
        .withColumn(
            "alert",
            F.coalesce(F.col("p95_latency") > factor * F.col("baseline"), F.lit(False)),
        )
    )


def completeness_regressions(
    events: DataFrame,
    fields: Sequence[str] = SCORED_FIELDS,
    factor: int = 2,
    min_nulls: int = 10,
) -> DataFrame:
    """Compute daily null rates per field and flag those that exceed ``factor`` times the previous week's rate."""
    daily = (
        events.select(*EVENT_ID, *(F.col(name).isNull().alias(name) for name in fields))
        .distinct()
        .groupBy(utc_date("processing_timestamp").alias("process_date"))
        .agg(
            F.count("*").alias("event_count"),
            *(F.count_if(name).alias(name) for name in fields),
        )
        .unpivot(
            ["process_date", "event_count"], list(fields), "field_name", "null_count"
        )
    )

    def to_decimal(name: str) -> Column:
        return F.col(name).cast("decimal(18, 0)")

    # Cross-multiply the rates as decimals: doubles could make equal rates differ, and the products can exceed 64 bits.
    is_regression = (
        to_decimal("null_count") * to_decimal("earlier_events")
        > to_decimal("earlier_nulls") * to_decimal("event_count") * factor
    )
    return (
        _explode_baseline_dates(daily)
        .groupBy("process_date", "field_name")
        .agg(
            F.max(_current_day_value("event_count")).alias("event_count"),
            F.max(_current_day_value("null_count")).alias("null_count"),
            F.sum(_baseline_value("event_count")).alias("earlier_events"),
            F.sum(_baseline_value("null_count")).alias("earlier_nulls"),
        )
        .filter(F.col("event_count").isNotNull())
        .select(
            "process_date",
            "field_name",
            "event_count",
            "null_count",
            (F.col("null_count") / F.col("event_count")).alias("null_rate"),
            (F.col("earlier_nulls") / F.col("earlier_events")).alias("baseline_rate"),
            F.coalesce(
                (F.col("null_count") >= min_nulls) & is_regression, F.lit(False)
            ).alias("alert"),
        )
    )


def batch_statistics(events: DataFrame) -> DataFrame:
    """Return row, customer and new customer counts per cleaning batch, with the time since the previous batch."""
    batch_col = "processing_timestamp"
    sizes = events.groupBy(batch_col).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(*USER_KEY).alias("customer_count"),
    )
    first_seen = (
        events.groupBy(*USER_KEY)
        .agg(F.min(batch_col).alias(batch_col))
        .select(batch_col, F.lit(True).alias("is_debut"))
    )
    # All batches share one constant key, which the timeline splits like any other skewed key.
    batches = materialize(
        union_all([sizes, first_seen])
        .groupBy(batch_col)
        .agg(
            F.lit(0).alias("sequence"),
            F.sum("row_count").alias("row_count"),
            F.sum("customer_count").alias("customer_count"),
            F.count("is_debut").alias("new_customers"),
        )
    )
    batch_interval = seconds_between("batch_before", batch_col)
    return (
        Timeline.fit(batches, ["sequence"], [batch_col])
        .with_scans(
            batches,
            batch_before=max_before(F.col(batch_col)),
            known_before=sum_before(F.col("new_customers")),
        )
        .select(
            batch_col,
            "row_count",
            "customer_count",
            "new_customers",
            (F.coalesce("known_before", F.lit(0)) + F.col("new_customers")).alias(
                "known_customers"
            ),
            batch_interval.alias("pause_seconds"),
            (F.col("row_count") / batch_interval).alias("rows_per_second"),
        )
    )


def _explode_baseline_dates(daily: DataFrame) -> DataFrame:
    """Replicate each daily row for its own date and every later date whose baseline window includes it."""
    exploded = daily.withColumn(
        "days_ago", F.explode(F.sequence(F.lit(0), F.lit(BASELINE_DAYS)))
    )
    return exploded.withColumn("process_date", F.date_add("process_date", "days_ago"))


def _current_day_value(name: str) -> Column:
    return F.when(F.col("days_ago") == 0, F.col(name))


def _baseline_value(name: str) -> Column:
    return F.when(F.col("days_ago") > 0, F.col(name))
