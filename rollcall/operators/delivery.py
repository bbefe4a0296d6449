"""Delivery checks for Bronze and Silver: offset gaps, duplicates, late arrivals and timestamp ties."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.clock import whole_seconds_between
from rollcall.model import (
    ARRIVAL_ORDER,
    EVENT_ID,
    EVENT_ORDER,
    PROFILE_COLUMNS,
    USER_KEY,
)
from rollcall.operators.joins import KeyFilter, null_safe_join
from rollcall.operators.latest import top_n_per_key
from rollcall.operators.timeline import Timeline, max_before
from rollcall.sources.scratch import materialize

_WORD_BITS = 64
_DUPLICATE_KINDS = ("reprocessed", "unchanged", "changed")


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Summarize the offset range, duplicate rows and offset gaps of each topic partition."""
    blocks = materialize(_summarize_offset_blocks(records))
    gap_before = F.col("first_offset") - F.col("before.last_offset") - 1
    gaps = F.filter(
        F.array_append(F.col("gaps").cast("array<bigint>"), gap_before),
        lambda gap: gap > 0,
    )
    return (
        Timeline.fit(blocks, ["record_partition"], ["first_offset"])
        .with_previous(blocks, "last_offset")
        .withColumn("gaps", gaps)
        .groupBy("record_partition")
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum("row_count").alias("row_count"),
            (F.sum("row_count") - F.sum("present")).alias("repeated_rows"),
            F.sum(F.array_size("gaps")).alias("gap_count"),
            (F.max("last_offset") - F.min("first_offset") + 1 - F.sum("present")).alias(
                "missing_offsets"
            ),
            F.coalesce(F.max(F.array_max("gaps")), F.lit(0)).alias("longest_gap"),
        )
    )


def _summarize_offset_blocks(records: DataFrame) -> DataFrame:
    """Return the offset count, first and last offset, and internal gaps of each non-empty block of 64 offsets.

    Each block is packed into a bitmask before the shuffle, so only about one row in 64 is shuffled and later sorted.
    """
    bit = F.col("record_offset").bitwiseAND(_WORD_BITS - 1)
    bits_lsb_first = F.reverse(F.bin("mask"))
    return (
        records.select(
            "record_partition",
            (F.col("record_offset") - bit).alias("start"),
            bit.cast("int").alias("bit"),
        )
        .groupBy("record_partition", "start")
        .agg(
            F.bit_or(F.expr("shiftleft(1L, bit)")).alias("mask"),
            F.count("*").alias("row_count"),
        )
        .select(
            "record_partition",
            "row_count",
            F.bit_count("mask").alias("present"),
            (F.col("start") + F.instr(bits_lsb_first, "1") - 1).alias("first_offset"),
            (F.col("start") + F.length(bits_lsb_first) - 1).alias("last_offset"),
            F.transform(
                F.regexp_extract_all(bits_lsb_first, F.lit("1(0+)")), F.length
            ).alias("gaps"),
        )
    )


def repeats(events: DataFrame) -> DataFrame:
    """Count duplicates, reprocessed records, unchanged resends and updates for each customer with multiple rows."""
    timeline = Timeline.fit(events, USER_KEY, EVENT_ORDER)
    collapsed = timeline.fold_copies(
        events.select(*USER_KEY, *EVENT_ORDER, _profile_fingerprint().alias("profile"))
    )

    def matches_previous(name: str) -> Column:
        return F.col(name) == F.col("before")[name]

    same_record = matches_previous("record_partition") & matches_previous(
        "record_offset"
    )
    kind = (
        F.when(F.col("before").isNull(), "first")
        .when(same_record & matches_previous("processing_timestamp"), "copy")
        .when(same_record, "reprocessed")
        .when(matches_previous("profile"), "unchanged")
        .otherwise("changed")
    )
    kind_counts = (
        F.count_if(F.col("kind") == name).alias(name) for name in _DUPLICATE_KINDS
    )
    duplicate_count = F.sum("copies") - F.count_if(F.col("kind") != "copy")
    return (
        timeline.with_previous(collapsed, *EVENT_ID, "profile")
        .withColumn("kind", kind)
        .groupBy(*USER_KEY)
        .agg(
            F.sum("copies").alias("row_count"),
            duplicate_count.alias("copies"),
            *kind_counts,
        )
        .filter("row_count > 1")
    )


def _profile_fingerprint() -> Column:
    """Return two independent 64-bit hashes of the profile, to avoid shuffling its text fields and inline images."""
    # xxhash64 skips nulls, so include a bitmask of which fields are null.
    null_mask = F.expr(
        " + ".join(
            f"if({name} IS NULL, {1 << bit}, 0)"
            for bit, name in enumerate(PROFILE_COLUMNS)
        )
    )
    return F.struct(
        F.xxhash64(null_mask, *PROFILE_COLUMNS),
        F.xxhash64(*reversed(PROFILE_COLUMNS), null_mask),
    )


def find_late_arrivals(events: DataFrame) -> DataFrame:
    """Return events that are older than an event for the same customer from an earlier batch."""
    # Rows are sorted oldest first within a batch, so a strictly newer preceding row must be from an earlier batch.
    order = (
        "processing_timestamp",
        "injection_timestamp",
        "record_partition",
        "record_offset",
    )
    record_time = F.col("injection_timestamp")
    timeline = Timeline.fit(events, USER_KEY, order)
    collapsed = timeline.fold_copies(events.select(*USER_KEY, *order))
    seconds_behind = whole_seconds_between(record_time, "newest_known")
    return (
        timeline.with_scans(collapsed, newest_known=max_before(record_time))
        .filter(
            F.col("newest_known").isNotNull()
            & (record_time.isNull() | (record_time < F.col("newest_known")))
        )
        .select(
            *EVENT_ID,
            *USER_KEY,
            record_time,
            "newest_known",
            seconds_behind.alias("seconds_behind"),
        )
        .distinct()
    )


def find_tie_conflicts(events: DataFrame, compare_cols: Sequence[str]) -> DataFrame:
    """Return customers whose latest record timestamp is shared by events that differ in ``compare_cols``.

    Ties are rare, so they are found first using only keys and timestamps, and only the tied rows are compared.
    """
    tie_key = (*USER_KEY, "injection_timestamp")
    latest_two = top_n_per_key(
        events.select(*tie_key),
        USER_KEY,
        [F.desc_nulls_last("injection_timestamp")],
        2,
        "_rank",
    )
    ties = materialize(
        latest_two.groupBy(*tie_key).count().filter("count = 2").select(*tie_key)
    )
    candidates = (
        KeyFilter(ties, tie_key, ties.count())
        .narrow(events.select(*tie_key, *ARRIVAL_ORDER, *compare_cols))
        .distinct()
    )
    arrival = F.struct(*ARRIVAL_ORDER)
    return (
        null_safe_join(candidates, ties, tie_key, "left_semi")
        .groupBy(*tie_key, *compare_cols)
        .agg(
            F.count("*").alias("events"),
            F.min(arrival).alias("first"),
            F.max(arrival).alias("winning"),
        )
        .groupBy(*tie_key)
        .agg(
            F.sum("events").alias("tied_events"),
            F.count("*").alias("variants"),
            F.min("first")["record_partition"].alias("first_partition"),
            F.min("first")["record_offset"].alias("first_offset"),
            F.max("winning")["record_partition"].alias("winning_partition"),
            F.max("winning")["record_offset"].alias("winning_offset"),
        )
        .filter("variants > 1")
    )
