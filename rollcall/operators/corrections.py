"""Correct stored layers by removing customers subject to erasure and events that were ingested in error."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.model import USER_KEY
from rollcall.operators.bloom import split_by_bloom_filter
from rollcall.operators.changes import merge_counts
from rollcall.operators.joins import null_safe_join, union_all

# Maximum number of customer keys to broadcast. Each join broadcasts them again.
MAX_BROADCAST_CUSTOMERS = 50_000
# Maximum size, in 64-bit words, of the Bloom filter that is broadcast instead of a larger key set.
CUSTOMER_SIEVE_WORDS = 1 << 19


def find_inactive_customers(
    tables: Mapping[str, DataFrame], cutoff: datetime
) -> DataFrame:
    """Return customers last seen before the cutoff across all tables, with ``last_seen`` and per-table row counts.

    Customers with no record timestamp are excluded.
    """
    activity = union_all(
        table.select(*USER_KEY, "injection_timestamp", F.lit(name).alias("seen_in"))
        for name, table in tables.items()
    )
    row_counts = (
        F.count_if(F.col("seen_in") == name).alias(f"{name}_rows") for name in tables
    )
    summary = activity.groupBy(*USER_KEY).agg(
        F.max("injection_timestamp").alias("last_seen"), *row_counts
    )
    return summary.filter(F.col("last_seen") < cutoff).dropna(subset=list(USER_KEY))


def filter_by_customers(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the rows for the given customers. ``customers`` is counted first, so it should be materialized."""
    return _join_customers(df, customers, "left_semi")


def exclude_customers(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Drop the rows for the given customers. Rows with a null customer key are kept."""
    return _join_customers(df, customers, "left_anti")


def apply_count_corrections(
    counts: DataFrame, removed: DataFrame, added: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Return one count per group, decremented for each ``removed`` state row and incremented for each ``added`` one."""
    deltas = union_all(
        [removed.withColumn("delta", F.lit(-1)), added.withColumn("delta", F.lit(1))]
    )
    return merge_counts(counts, deltas, dimensions).select(
        *dimensions, "customer_count"
    )


def with_count(
    df: DataFrame, counts: DataFrame, dimensions: Sequence[str], output_col: str
) -> DataFrame:
    """Add the customer count of each row's group as ``output_col``."""
    return null_safe_join(
        df, counts.withColumnRenamed("customer_count", output_col), dimensions
    )


def _join_customers(df: DataFrame, customers: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join on the customer key. For a large key set, only rows that pass a Bloom filter are shuffled.

    Without the merge hint, Spark broadcasts even a large key set because it estimates the ids as a small fraction of
    the compressed file size.
    """
    keys = customers.select(*USER_KEY)
    if keys.count() <= MAX_BROADCAST_CUSTOMERS:
        return df.join(keys, list(USER_KEY), how).select(*df.columns)
    candidates, unmatched = split_by_bloom_filter(
        df, F.col("user_id"), keys, CUSTOMER_SIEVE_WORDS
    )
    joined = candidates.join(keys.hint("merge"), list(USER_KEY), how).select(
        *df.columns
    )
    return joined.unionByName(unmatched) if how == "left_anti" else joined
