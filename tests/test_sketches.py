"""Tests comparing sketch estimates with exact results."""

import math

import pytest
from pyspark.sql import functions as F

from rollcall.operators.sketches import frequent_keys
from rollcall.plans import monitoring, monitoring_sql
from tests.support import collect_dicts, run_sql


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_customer_counts_are_within_five_percent(spark, data_dir):
    exact = {
        row["event_date"]: row
        for row in collect_dicts(
            run_sql(monitoring_sql.EXACT_ACTIVE_CUSTOMERS, data_dir)
        )
    }
    estimates = monitoring.approx_active_customers(spark, data_dir).collect()
    assert sorted(row.event_date for row in estimates) == sorted(exact)
    for row in estimates:
        assert row.event_count == exact[row.event_date]["event_count"]
        for column in ("daily_customers", "weekly_customers", "total_customers"):
            assert row[column] == pytest.approx(exact[row.event_date][column], rel=0.05)


def test_approx_percentiles_are_within_rank_error_bound(spark, data_dir):
    exact = dict(
        map(
            dict.values,
            collect_dicts(
                run_sql(monitoring_sql.SORTED_LATENCIES_BY_PARTITION, data_dir)
            ),
        )
    )
    estimates = monitoring.approx_latency_quantiles(spark, data_dir).collect()
    assert sorted(row.record_partition for row in estimates) == sorted(exact)
    for row in estimates:
        latencies = exact[row.record_partition]
        count = len(latencies)
        assert (row.event_count, row.max_latency) == (count, latencies[-1])
        for percentile in monitoring.REPORTED_PERCENTILES:
            min_rank = math.floor((percentile / 100 - 0.002) * count)
            max_rank = math.ceil((percentile / 100 + 0.002) * count) + 1
            assert (
                row[f"p{percentile}_latency"]
                in latencies[max(min_rank - 1, 0) : max_rank]
            )


def test_detects_all_hot_customers(spark, data_dir):
    exact = dict(
        map(
            dict.values,
            collect_dicts(run_sql(monitoring_sql.ROWS_BY_CUSTOMER, data_dir)),
        )
    )
    total_rows = sum(exact.values())
    estimates = monitoring.approx_hot_customers(spark, data_dir).collect()
    assert {user for user, count in exact.items() if count >= 0.001 * total_rows} <= {
        row.user_id for row in estimates
    }
    for row in estimates:
        assert (
            exact[row.user_id]
            >= 0.0005 * total_rows
            >= abs(row.estimated_rows - exact[row.user_id])
        )
        assert row.total_rows == total_rows


def test_detects_frequent_keys_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 10_000
    key = (
        F.when(bucket < 10, "")
        .when(bucket < 14, "rare")
        .when(bucket < 3_000, "hot")
        .otherwise(F.col("id").cast("string"))
    )
    frequent_df = frequent_keys(
        spark.range(1_000_000).select(key.alias("key")), "key", 0.001
    )
    assert dict(frequent_df.select("key", "estimated_rows").collect()) == pytest.approx(
        {"": 1_000, "hot": 298_600}, abs=500
    )
