"""Stream monitoring jobs for volume, latency, completeness and hot keys."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.functions.clock import utc_hour
from rollcall.operators import monitoring, sketches
from rollcall.plans.common import events
from rollcall.session import with_max_shuffle_partitions
from rollcall.sources.scratch import new_scratch_path
from rollcall.sources.tables import stream_table
from rollcall.streaming.activity import SessionFlow
from rollcall.streaming.runner import await_all
from rollcall.streaming.sinks import AggregateTable

REPORTED_PERCENTILES = (50, 95, 99)


def hourly_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize processing latency by hour, with exact percentiles over all distinct events.

    ``clamped_count`` is the number of events whose negative latency was clamped to 0.
    """
    hour = utc_hour("processing_timestamp")
    summary = monitoring.latency_summary(
        events(spark, data_dir), hour, REPORTED_PERCENTILES
    )
    return summary.withColumnRenamed("period", "hour_start")


def batch_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute throughput metrics for each Silver micro-batch, for capacity planning and stall detection.

    A batch is the set of events sharing a processing timestamp. Each row gives the batch size, new and cumulative
    customer counts, the interval since the previous batch, and rows per second over that interval.
    """
    return monitoring.batch_statistics(events(spark, data_dir))


def latency_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which processing latency regressed against the preceding week.

    Returns one row per day. A day is flagged if its p95 latency is more than twice the median daily p95 of the
    previous seven days, at least three of which must have events.
    """
    return monitoring.latency_regressions(events(spark, data_dir))


def quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag null-rate spikes in scored fields, such as after a faulty producer release.

    Returns one row per day and field. An alert needs at least ten nulls and over twice the prior seven days' null rate.
    """
    return monitoring.completeness_regressions(events(spark, data_dir))


def stream_ingest_windows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Track the topic's volume and rejection rate in one-hour windows that slide every 15 minutes.

    Windows are based on record time. There is no watermark, so late records are never dropped; state grows by one
    small row per 15 minutes.
    """
    traffic = monitoring.traffic_windows(
        stream_table(with_max_shuffle_partitions(spark, 16), data_dir, "topic_records")
    )
    root = target or new_scratch_path(spark, "ingest_windows")
    windows = AggregateTable(traffic, root, ["window_start"])
    await_all(windows.start())
    return windows.read(spark)


def stream_update_sessions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Sessionize each customer's updates, to distinguish manual edits from runaway producers.

    A gap of more than 30 minutes in record time ends a session. A late event may merge two sessions.
    """
    flow = SessionFlow(spark, target or new_scratch_path(spark, "sessions"))
    flow.run(stream_table(spark, data_dir, "profile_events"))
    return flow.summary()


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, rolling seven-day and cumulative active customer counts.

    Builds one sketch per record date in a single pass and merges them for longer windows. Typical error is about 1%.
    """
    return sketches.active_customers(events(spark, data_dir))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles for each topic partition, to identify lagging partitions.

    Each percentile is an observed latency with a rank error of at most 0.05% of the partition's event count.
    """
    return sketches.latency_quantiles(
        events(spark, data_dir), "record_partition", REPORTED_PERCENTILES
    )


def approx_hot_customers(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find hot keys that could cause data skew: customer IDs with at least ``share`` of all events.

    Uses a single-pass sketch instead of exact counts. IDs with half that share may appear as false positives.
    """
    return sketches.frequent_keys(events(spark, data_dir), "user_id", share)
