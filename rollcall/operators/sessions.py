"""Sessionization using activity spans that can be merged in any order.

A span has ``first_event``, ``last_event`` and ``event_count``. Each key has at most one span per gap-sized time
bucket, regardless of event volume, which keeps the per-key window in ``merge_spans`` small.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.clock import period_number, seconds_between


def activity_spans(
    events: DataFrame, keys: Sequence[str], time_col: str, gap_seconds: int
) -> DataFrame:
    """Build one span per key and time bucket of ``gap_seconds``. Events in a bucket always belong to one session."""
    return (
        events.filter(F.col(time_col).isNotNull())
        .groupBy(*keys, period_number(time_col, gap_seconds).alias("_slot"))
        .agg(
            F.min(time_col).alias("first_event"),
            F.max(time_col).alias("last_event"),
            F.count("*").alias("event_count"),
        )
        .drop("_slot")
    )


def merge_spans(spans: DataFrame, keys: Sequence[str], gap_seconds: int) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``gap_seconds`` apart."""
    window = Window.partitionBy(*keys).orderBy("first_event")
    max_previous_end = F.max("last_event").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = F.coalesce(
        seconds_between(max_previous_end, "first_event") <= gap_seconds, F.lit(False)
    )
    return (
        spans.withColumn("_opens_at", F.when(~is_same_session, F.col("first_event")))
        .withColumn("first_event", F.max("_opens_at").over(window))
        .groupBy(*keys, "first_event")
        .agg(
            F.max("last_event").alias("last_event"),
            F.sum("event_count").alias("event_count"),
        )
    )
