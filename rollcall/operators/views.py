"""The three per-customer views. Each maps rows one-to-one, so it works on both full tables and incremental batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.clock import clamped_latency
from rollcall.functions.profile import (
    age_group,
    completeness_score,
    full_name,
    quality_label,
)
from rollcall.model import CUSTOMER_COLUMNS, SCORED_FIELDS, TIMESTAMPS


def with_full_name(profiles: DataFrame) -> DataFrame:
    """Add ``full_name``."""
    return profiles.withColumn("full_name", full_name())


def with_age_group(profiles: DataFrame) -> DataFrame:
    """Add ``age_group``."""
    return profiles.withColumn("age_group", age_group())


def with_quality(profiles: DataFrame) -> DataFrame:
    """Add ``profile_completeness_score`` and its label, ``profile_quality``."""
    scored = profiles.withColumn("profile_completeness_score", completeness_score())
    return scored.withColumn(
        "profile_quality", quality_label(F.col("profile_completeness_score"))
    )


def customer_view(current_events: DataFrame, *extra_cols: str) -> DataFrame:
    """Project current events onto the customer view columns, followed by any ``extra_cols``."""
    return with_full_name(current_events).select(*CUSTOMER_COLUMNS, *extra_cols)


def quality_view(customers: DataFrame) -> DataFrame:
    """Return each customer's scored fields, completeness score and quality label."""
    return with_quality(customers).select(
        "user_id",
        *SCORED_FIELDS,
        "profile_completeness_score",
        "profile_quality",
        *TIMESTAMPS
    )


def latency_view(customers: DataFrame) -> DataFrame:
    """Return the latency from record time to processing time for each customer's current event."""
    return customers.select(
        "user_id", *TIMESTAMPS, clamped_latency().alias("processing_latency_seconds")
    )
