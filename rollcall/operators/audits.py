"""Data quality checks and cross-table reconciliation. ``tables`` maps the nine table names to their DataFrames."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.model import DEMOGRAPHICS, GEOGRAPHY
from rollcall.operators.joins import union_all
from rollcall.operators.records import with_payload_fields
from rollcall.operators.views import with_age_group

# The timestamp column used to measure each table's freshness. The counter tables have none.
FRESHNESS_COLUMNS = {
    "users_bronze": "record_timestamp",
    "users_silver": "processing_timestamp",
    "gold_customers": "processing_timestamp",
    "gold_data_quality": "processing_timestamp",
    "gold_metrics": "processing_timestamp",
    "gold_demographic_state": "injection_timestamp",
    "gold_geography_state": "injection_timestamp",
}

# Reconciliation metrics, each mapped to its source table.
_EVENT_COUNTS = {"bronze_count": "users_bronze", "silver_count": "users_silver"}
_CUSTOMER_COUNTS = {
    "gold_customer_count": "gold_customers",
    "quality_count": "gold_data_quality",
    "metrics_count": "gold_metrics",
    "demographic_state_count": "gold_demographic_state",
    "geography_state_count": "gold_geography_state",
}
_COUNTER_TOTALS = {
    "demographic_total": "gold_demographics",
    "geography_total": "gold_geography",
}
_GOLD_METRICS = (*_CUSTOMER_COUNTS, *_COUNTER_TOTALS)


def summarize_tables(
    tables: Mapping[str, DataFrame],
    time_columns: Mapping[str, str] = FRESHNESS_COLUMNS,
    min_rows: int = 0,
) -> DataFrame:
    """Return each table's row count and latest timestamp, sorted by name. Tables under ``min_rows`` rows fail."""

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        latest = (
            F.max(time_columns[name])
            if name in time_columns
            else F.lit(None).cast("timestamp")
        )
        return df.agg(F.lit(name), F.count("*"), latest).toDF(
            "table_name", "record_count", "latest_timestamp"
        )

    summary = union_all(summarize_table(name, df) for name, df in tables.items())
    return summary.withColumn(
        "status", _pass_fail_status(F.col("record_count") >= min_rows)
    ).orderBy("table_name")


def count_duplicate_keys(df: DataFrame, key: str = "user_id") -> DataFrame:
    """Return one row with the number of key values that occur more than once."""
    return (
        df.groupBy(key)
        .count()
        .agg(F.count_if(F.col("count") > 1).alias(f"duplicate_{key}_groups"))
    )


def count_null_keys(df: DataFrame, key: str = "user_id") -> DataFrame:
    """Return one row with the number of rows whose key is null."""
    return df.filter(F.col(key).isNull()).agg(
        F.count("*").alias("critical_null_records")
    )


def count_invalid_records(records: DataFrame) -> DataFrame:
    """Return one row with the total number of raw records and the number with no parsable customer key."""
    return with_payload_fields(records).agg(
        F.count("*").alias("raw_records"),
        F.count_if(F.col("user_id").isNull()).alias("raw_null_records"),
    )


def summarize_negative_latencies(df: DataFrame, latency: Column) -> DataFrame:
    """Return one row with the min, max, mean and count of the negative latencies."""
    return df.filter(latency < 0).agg(
        F.min(latency).alias("min_latency"),
        F.max(latency).alias("max_latency"),
        F.avg(latency).alias("avg_latency"),
        F.count("*").alias("negative_records"),
    )


def combine_metrics(results: Iterable[DataFrame]) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned_df = union_all(results)
    return unioned_df.agg(*(F.max(name).alias(name) for name in unioned_df.columns))


def reconcile_layer_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row with each layer's counts and whether all Gold tables agree on the number of customers."""
    counts = (
        tables[table].agg(F.count("*").alias(name))
        for name, table in (_EVENT_COUNTS | _CUSTOMER_COUNTS).items()
    )
    metrics = combine_metrics([*counts, *_sum_counters(tables)])
    return metrics.withColumn(
        "gold_in_sync", F.least(*_GOLD_METRICS) == F.greatest(*_GOLD_METRICS)
    )


def run_quality_gate(
    tables: Mapping[str, DataFrame], summary: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the status of each check on fully processed layers. ``summary`` is the output of ``summarize_tables``.

    Expected values are recomputed from the input ``records``. Duplicate customer keys are reported as INFO only,
    since every update repeats a key.
    """
    counts = summary.agg(
        *(
            F.max(F.when(F.col("table_name") == table, F.col("record_count"))).alias(
                name
            )
            for name, table in (_EVENT_COUNTS | _CUSTOMER_COUNTS).items()
        )
    )
    observed = combine_metrics(
        [
            counts,
            *_sum_counters(tables),
            count_null_keys(tables["users_silver"]),
            summarize_negative_latencies(
                tables["gold_metrics"], F.col("processing_latency_seconds")
            ).select("negative_records"),
            count_duplicate_keys(tables["users_silver"]),
        ]
    )
    input_counts = with_payload_fields(records).agg(
        F.count("*"), F.count("user_id"), F.count_distinct("user_id")
    )
    expected = input_counts.toDF(*_EVENT_COUNTS, "customers").select(
        *_EVENT_COUNTS,
        *(F.col("customers").alias(name) for name in _GOLD_METRICS),
        F.lit(0).alias("critical_null_records"),
        F.lit(0).alias("negative_records"),
    )
    checks = observed.unpivot([], None, "check_name", "observed").join(
        expected.unpivot([], None, "check_name", "expected"), "check_name", "left"
    )
    status = F.when(F.col("expected").isNull(), "INFO").otherwise(
        _pass_fail_status(F.col("observed") == F.col("expected"))
    )
    return checks.select("check_name", "observed", status.alias("status"))


def compute_counter_drift(
    state: DataFrame, counters: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """For each group in either table, return its counter row count, stored total, true count in the state and drift."""
    unioned_df = union_all(
        [
            counters.select(*dimensions, "customer_count"),
            state.select(*dimensions, F.lit(True).alias("_in_state")),
        ]
    )
    return (
        unioned_df.groupBy(*dimensions)
        .agg(
            F.count("customer_count").alias("stored_rows"),
            F.coalesce(F.sum("customer_count"), F.lit(0)).alias("stored_count"),
            F.count("_in_state").alias("true_count"),
        )
        .withColumn("drift", F.col("stored_count") - F.col("true_count"))
    )


def find_state_mismatches(
    customers: DataFrame, demographic_state: DataFrame, geography_state: DataFrame
) -> DataFrame:
    """Find customers missing from any of the three tables, or whose timestamp or dimensions differ between them."""
    time_column = "injection_timestamp"
    sources = {
        "snapshot": with_age_group(customers).select(
            "user_id", F.struct(time_column, *DEMOGRAPHICS, *GEOGRAPHY)
        ),
        "demographics": demographic_state.select(
            "user_id", F.struct(time_column, *DEMOGRAPHICS)
        ),
        "geography": geography_state.select(
            "user_id", F.struct(time_column, *GEOGRAPHY)
        ),
    }

    def columns_differ(left: str, right: str, columns: Sequence[str]) -> Column:
        left_values, right_values = (
            F.struct(*(F.col(source)[name].alias(name) for name in columns))
            for source in (left, right)
        )
        return (
            F.col(left).isNotNull()
            & F.col(right).isNotNull()
            & (left_values != right_values)
        )

    time_differs = (
        columns_differ("snapshot", "demographics", [time_column])
        | columns_differ("snapshot", "geography", [time_column])
        | columns_differ("demographics", "geography", [time_column])
    )
    return (
        union_all(df.toDF("user_id", source) for source, df in sources.items())
        .groupBy("user_id")
        .agg(*(F.first(source, ignorenulls=True).alias(source) for source in sources))
        .select(
            "user_id",
            *(F.col(source).isNotNull().alias(f"in_{source}") for source in sources),
            time_differs.alias("time_differs"),
            columns_differ("snapshot", "demographics", DEMOGRAPHICS).alias(
                "demographics_differ"
            ),
            columns_differ("snapshot", "geography", GEOGRAPHY).alias(
                "geography_differs"
            ),
        )
        .filter(
            "NOT (in_snapshot AND in_demographics AND in_geography)"
            " OR time_differs OR demographics_differ OR geography_differs"
        )
    )


def _sum_counters(tables: Mapping[str, DataFrame]) -> list[DataFrame]:
    total = F.coalesce(F.sum("customer_count"), F.lit(0))
    return [
        tables[table].agg(total.alias(name)) for name, table in _COUNTER_TOTALS.items()
    ]


def _pass_fail_status(passed: Column) -> Column:
    return F.when(passed, "PASS").otherwise("FAIL")
