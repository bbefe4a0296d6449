"""Tests that Timeline results match a sequential scan, regardless of segment boundaries."""

import random

import pytest
from pyspark.sql import functions as F

from rollcall.operators import timeline
from rollcall.operators.timeline import (
    Timeline,
    lead_scan,
    max_before,
    min_after,
    sum_before,
)
from tests.support import get_executed_plan, settings, count_row_tuples


def set_segment_rows(monkeypatch, num_rows):
    monkeypatch.setattr(timeline, "SMALL_TABLE_ROWS", 0)
    monkeypatch.setattr(timeline, "MIN_SEGMENT_ROWS", num_rows)
    monkeypatch.setattr(timeline, "MAX_SEGMENT_ROWS", num_rows)


@pytest.mark.parametrize("segment_rows", [1, 40, 10_000])
def test_scans_match_sequential_reference(spark, monkeypatch, segment_rows):
    set_segment_rows(monkeypatch, segment_rows)
    rng = random.Random(segment_rows)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"k{rng.randrange(60)}"]),
            rng.choice([None, *range(9)]),
            serial,
            value,
        )
        for serial in range(600)
        for value in [rng.choice([None, rng.randrange(-999, 999)])]
    ]
    df = spark.createDataFrame(rows, "key string, time int, serial int, value int")
    fitted_timeline = Timeline.fit(df, ["key"], ["time", "serial"])
    assert (fitted_timeline.cuts is None) == (segment_rows > len(rows))

    value = F.col("value")
    result_df = fitted_timeline.with_scans(
        fitted_timeline.with_previous(df, "value"),
        ahead=lead_scan("value"),
        total=sum_before(value),
        high=max_before(value),
        low=min_after(value),
    )
    actual = {
        row.serial: (row.before, row.ahead, row.total, row.high, row.low)
        for row in result_df.collect()
    }

    expected = {}
    for key in {row[0] for row in rows}:
        key_rows = sorted(
            (row for row in rows if row[0] == key),
            key=lambda row: (-1 if row[1] is None else row[1], row[2]),
        )
        values = [row[3] for row in key_rows]
        for index, row in enumerate(key_rows):
            preceding, following = (
                [v for v in frame if v is not None]
                for frame in (values[:index], values[index + 1 :])
            )
            expected[row[2]] = (
                (values[index - 1],) if index else None,
                (values[index + 1],) if index + 1 < len(key_rows) else None,
                sum(preceding) if preceding else None,
                max(preceding, default=None),
                min(following, default=None),
            )
    assert actual == expected


def test_hot_key_is_distributed_across_tasks_despite_equal_timestamps(
    spark, monkeypatch
):
    set_segment_rows(monkeypatch, 500)
    df = spark.range(60_000).select(
        F.lit("hot").alias("key"), F.lit(0).alias("time"), "id"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = Timeline.fit(df, ["key"], ["time", "id"]).with_scans(
            df, earlier=sum_before(F.lit(1))
        )
        partition_counts = (
            numbered_df.groupBy(F.spark_partition_id())
            .agg(F.count_if(F.col("earlier") == F.col("id")))
            .collect()
        )
    assert sum(match_count for _, match_count in partition_counts) == 60_000 - 1
    assert max(match_count for _, match_count in partition_counts) < 60_000 / 4


def test_with_previous_handles_duplicate_sort_keys_in_single_scan(spark, monkeypatch):
    set_segment_rows(monkeypatch, 50)
    time = F.when(F.col("id").between(500, 999), 500).otherwise(F.col("id"))
    df = spark.range(1_500).select(F.lit("k").alias("key"), time.alias("time"))
    lagged_df = Timeline.fit(df, ["key"], ["time"]).with_previous(df, "time")
    deltas_df = lagged_df.select(F.col("time") - F.col("before.time"))
    assert count_row_tuples(deltas_df) == {(None,): 1, (1,): 999, (0,): 499, (500,): 1}
    assert get_executed_plan(deltas_df).count("Range (") == 1


def test_single_key_can_span_max_segments(spark, monkeypatch):
    set_segment_rows(monkeypatch, 1)
    df = spark.range(timeline.MAX_SEGMENTS).select(F.lit("k").alias("key"), "id")
    fitted_timeline = Timeline.fit(df, ["key"], ["id"])
    assert fitted_timeline.most_cuts == timeline.MAX_SEGMENTS - 1
    assert (
        fitted_timeline.with_previous(df, "id").filter("before.id = id - 1").count()
        == fitted_timeline.most_cuts
    )
    assert (
        fitted_timeline.with_scans(df, earlier=sum_before(F.lit(1)))
        .filter("earlier = id")
        .count()
        == fitted_timeline.most_cuts
    )


def test_duplicates_are_collapsed_only_when_they_would_cause_skew(spark, monkeypatch):
    set_segment_rows(monkeypatch, 100)
    uniform_df = spark.range(3_000).select(
        F.lit("k").alias("key"), F.floor(F.col("id") / 2).alias("time")
    )
    skewed_df = spark.range(3_000).select(
        F.lit("k").alias("key"), F.greatest("id", F.lit(999)).alias("time")
    )
    for df, expected_count in ((uniform_df, 3_000), (skewed_df, 2_001)):
        collapsed_df = Timeline.fit(df, ["key"], ["time"]).fold_copies(df)
        assert collapsed_df.agg(F.count("*"), F.sum("copies")).first() == (
            expected_count,
            3_000,
        )
