"""Single-pass approximate aggregations over events. Only fixed-size sketches are shuffled, never the input rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.clock import clamped_latency, utc_date

# 2**14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# A percentile's relative rank error is at most 1 / _PERCENTILE_ACCURACY.
_PERCENTILE_ACCURACY = 2_000
# Per-task top-k sketches are first merged in this many groups, so no single task has to read them all.
_MERGE_GROUPS = 256


def active_customers(events: DataFrame) -> DataFrame:
    """Count events and estimate daily, trailing 7-day and cumulative distinct customers for each record date."""
    # Hash IDs first because the HLL sketch ignores empty strings.
    daily = (
        events.filter(F.col("injection_timestamp").isNotNull())
        .groupBy(utc_date("injection_timestamp").alias("event_date"))
        .agg(
            F.count("*").alias("event_count"),
            F.hll_sketch_agg(F.xxhash64("user_id"), _HLL_PRECISION).alias("seen"),
        )
    )
    # The unpartitioned window processes only one sketch per calendar day.
    window = Window.orderBy(F.unix_date("event_date"))
    frame_starts = {
        "weekly_customers": -6,
        "total_customers": Window.unboundedPreceding,
    }
    return daily.select(
        "event_date",
        "event_count",
        F.hll_sketch_estimate("seen").alias("daily_customers"),
        *(
            F.hll_sketch_estimate(
                F.hll_union_agg("seen").over(window.rangeBetween(start, 0))
            ).alias(name)
            for name, start in frame_starts.items()
        ),
    )


def latency_quantiles(
    events: DataFrame, group_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute the exact count, exact maximum and approximate percentiles of the clamped latency per group."""
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx(clamped_latency(), quantiles, _PERCENTILE_ACCURACY)
    return (
        events.filter(F.col("injection_timestamp").isNotNull())
        .groupBy(group_col)
        .agg(
            F.count("*").alias("event_count"),
            *(
                estimates[index].alias(f"p{percentile}_latency")
                for index, percentile in enumerate(percentiles)
            ),
            F.max(clamped_latency()).alias("max_latency"),
        )
    )


def frequent_keys(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Find heavy hitters and estimate their row counts.

    The result includes every key with at least ``min_share`` of the rows, and none with less than half that share.
    """
    # A k-item sketch has an error of at most 3.5 / k of the row count, which here is under a quarter of min_share.
    max_items_tracked = F.lit(math.ceil(15 / min_share))
    threshold = 0.75 * min_share
    sketch = F.call_function("approx_top_k_accumulate", F.col(key), max_items_tracked)
    merged = F.call_function("approx_top_k_combine", F.col("sketch"), max_items_tracked)
    return (
        df.select(
            key,
            F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        # Group by a constant so empty input yields no rows. A global aggregate would fail to merge zero sketches.
        .groupBy(F.lit(True))
        .agg(merged.alias("sketch"), F.sum("rows").alias("total_rows"))
        .select(
            F.inline(
                F.call_function(
                    "approx_top_k_estimate",
                    F.col("sketch"),
                    F.lit(math.ceil(2 / min_share)),
                )
            ),
            "total_rows",
        )
        .toDF(key, "estimated_rows", "total_rows")
        .filter(F.col("estimated_rows") >= threshold * F.col("total_rows"))
    )
