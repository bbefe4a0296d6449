"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from rollcall.functions.json_text import may_be_rounded
from rollcall.model import DEMOGRAPHICS
from rollcall.operators.history import build_scd2_history
from rollcall.operators.joins import null_safe_join
from rollcall.operators.similarity import find_similar_names
from rollcall.plans import (
    audits,
    counters,
    customers,
    history,
    identity,
    ingest,
    monitoring,
    reports,
)
from rollcall.plans.common import events
from tests.support import get_executed_plan, settings


@pytest.fixture
def without_broadcasts(spark):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        },
    ):
        yield


def test_latest_row_selection_runs_before_shuffle_and_prunes_columns(
    spark, sample_dir, without_broadcasts
):
    plan = get_executed_plan(customers.age_groups(spark, sample_dir))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)
    assert "picture_large" not in plan


def test_parses_only_required_json_fields(spark, sample_dir):
    plan = get_executed_plan(counters.demographic_counts(spark, sample_dir))
    assert "StructField(nat," in plan and "StructField(location," not in plan


def test_payload_is_parsed_once_unless_a_field_may_be_decimal(spark, sample_dir):
    plan_without_fallback = re.sub(
        r"CASE WHEN RLIKE\(concat_ws.*",
        "",
        get_executed_plan(ingest.flat_profiles(spark, sample_dir)),
    )
    assert plan_without_fallback.count("from_json(StructField(login") == 1
    non_decimal_values = [
        "",
        None,
        "7010",
        "-3:30",
        "1993-04-02T08:00:00.000Z",
        "756.1234.5678.97",
        "a.b@example.com",
    ]
    values_df = spark.createDataFrame(
        [[value] for value in [*non_decimal_values, "1.5"]], "leaf string"
    )
    assert values_df.where(may_be_rounded(["leaf"])).collect() == [("1.5",)]


def test_signed_changes_shuffles_each_input_once(spark, sample_dir, without_broadcasts):
    assert (
        get_executed_plan(counters.signed_changes(spark, sample_dir)).count("Exchange")
        == 2
    )


def test_scd2_history_uses_one_shuffle(spark, sample_dir):
    assert (
        get_executed_plan(
            build_scd2_history(events(spark, sample_dir), ["city"])
        ).count("Exchange")
        == 1
    )


def test_daily_counts_shuffle_one_narrow_row_per_customer_per_day(
    spark, sample_dir, without_broadcasts, capsys
):
    counts_df = history.daily_demographic_counts(spark, sample_dir)
    counts_df.explain("formatted")
    user_exchange_pattern = r"Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\(user_id#\d+, \d+\)"
    (shuffled_columns,) = re.findall(user_exchange_pattern, capsys.readouterr().out)
    assert set(re.findall(r"(\w+)#", shuffled_columns)) == {
        "user_id",
        "day",
        "injection_timestamp",
        *DEMOGRAPHICS,
    }
    counts_df.explain()
    plan = capsys.readouterr().out
    assert re.search(
        r"hashpartitioning\(user_id#\d+, day#.*WindowGroupLimit[^\n]*Partial",
        plan,
        re.DOTALL,
    )
    assert plan.count("Sort [user_id") == 3


def test_null_key_filter_is_pushed_down(spark, sample_dir):
    assert "PushedFilters: [IsNull(user_id)]" in get_executed_plan(
        audits.audit_null_keys(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "job",
    [
        audits.audit_reconciliation,
        audits.delivery_reconciliation,
        audits.tie_conflict_audit,
        history.daily_demographic_counts,
        history.snapshot_diff,
        identity.similar_customers,
        monitoring.latency_alerts,
        reports.geography_rollup,
        reports.review_sample,
        reports.top_cities,
    ],
)
def test_jobs_avoid_forced_broadcasts_cartesian_products_and_python_udfs(
    spark, sample_dir, without_broadcasts, job
):
    assert not re.search(
        "Broadcast|Cartesian|Python|InPandas|InArrow",
        get_executed_plan(job(spark, sample_dir)),
    )


def test_name_signatures_are_not_auto_broadcast(spark):
    names_df = spark.range(50).selectExpr("0 AS block", "'name ' || id AS name")
    assert "Broadcast" not in get_executed_plan(find_similar_names(names_df, ["block"]))


def test_skewed_partition_is_split_when_joined_to_own_aggregate(
    spark, without_broadcasts
):
    skewed_key = F.when(F.col("id") % 2 == 1, F.col("id"))
    skewed_df = spark.range(40_000).select(
        skewed_key.alias("group"),
        F.sha2(F.col("id").cast("string"), 256).alias("ballast"),
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in get_executed_plan(
            null_safe_join(skewed_df, skewed_df.groupBy("group").count(), ["group"])
        )
