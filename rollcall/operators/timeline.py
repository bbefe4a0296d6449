"""Ordered per-key window calculations that stay parallel under data skew.

A plain window sends all rows of a key to one task. A ``Timeline`` salts the key by range instead: it splits each hot
key's rows into consecutive segments, runs the window within each segment, and propagates results across boundaries.
The boundaries come from a sample, but they only affect load balancing, never the result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rollcall.operators.latest import latest_per_key
from rollcall.session import shuffle_partitions
from rollcall.sources.scratch import materialize

# Up to this row count, sorting in a single task is faster than detecting hot keys.
SMALL_TABLE_ROWS = 100_000
MIN_SEGMENT_ROWS = 5_000
MAX_SEGMENT_ROWS = 2_000_000
# Segment size grows to stay within this limit, which bounds the sample and the broadcast boundaries at any scale.
MAX_SEGMENTS = 50_000
_SAMPLES_PER_SEGMENT = 16
_SEGMENTS_PER_TASK = 4
_FAN_OUT = 16


@dataclass(frozen=True)
class WindowScan:
    """A window calculation on ``value`` over the preceding rows or, if ``backwards``, the following rows.

    ``over`` is the window function. ``summarize`` reduces the values and sort keys of a whole segment to one value.
    ``combine`` merges a row's result within its own segment with the result from the other segments.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    backwards: bool = False

    def within(
        self, value: Column, partition: Sequence[str], order: Sequence[str]
    ) -> Column:
        direction = F.desc if self.backwards else F.asc
        return self.over(
            value, Window.partitionBy(*partition).orderBy(*map(direction, order))
        )


def lead_scan(*columns: Column | str) -> WindowScan:
    """Build a scan that returns ``columns`` from the next row as a struct, or null for a key's last row."""
    return WindowScan(
        F.struct(*columns),
        lambda value, window: F.lead(value).over(window),
        F.min_by,
        F.coalesce,
    )


def sum_before(value: Column) -> WindowScan:
    """Build a scan that returns the sum over all preceding rows, or null for a key's first row."""
    return _cumulative_scan(
        value, F.sum, lambda local, carry: F.coalesce(local + carry, local, carry)
    )


def max_before(value: Column) -> WindowScan:
    """Build a scan that returns the maximum non-null value over all preceding rows."""
    return _cumulative_scan(value, F.max, F.greatest)


def min_after(value: Column) -> WindowScan:
    """Build a scan that returns the minimum non-null value over all following rows."""
    return _cumulative_scan(value, F.min, F.least, backwards=True)


def _cumulative_scan(
    value: Column, aggregate: Callable, combine: Callable, backwards: bool = False
) -> WindowScan:
    # Always use a growing frame and reverse the sort if needed: Spark evaluates a shrinking frame in quadratic time.
    def over(column: Column, window: WindowSpec) -> Column:
        return aggregate(column).over(window.rowsBetween(Window.unboundedPreceding, -1))

    return WindowScan(
        value, over, lambda column, _: aggregate(column), combine, backwards
    )


@dataclass(frozen=True)
class Timeline:
    """A per-key row ordering (ascending ``order``, nulls first) with the segment boundaries that split hot keys.

    ``cuts`` has one row per boundary, numbered from 1 within its key, or is None if there are no boundaries.
    Null keys are never split.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: DataFrame | None = None
    most_cuts: int = 0
    has_hot_copies: bool = False

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        total: int | None = None,
    ) -> "Timeline":
        """Compute the segment boundaries.

        ``df`` is sampled, and also counted unless ``total`` is given, so it should be cheap to scan.
        """
        total = df.count() if total is None else total
        segment_rows = _rows_per_segment(total, shuffle_partitions(df.sparkSession))
        if total <= max(SMALL_TABLE_ROWS, segment_rows):
            return cls(keys, order)
        step = min(_SAMPLES_PER_SEGMENT, segment_rows)
        window = Window.partitionBy(*keys).orderBy("_cut")
        # Every step-th sampled sort key is a boundary, unless it repeats the previous one (duplicates fill a segment).
        is_new = F.col("_cut") != F.lag("_cut", step).over(window)
        candidates = materialize(
            df.select(*keys, F.struct(*order).alias("_cut"))
            .sample(step / segment_rows, seed=0)
            .withColumns({"_place": F.row_number().over(window) - 1, "_is_new": is_new})
            .filter((F.col("_place") > 0) & (F.col("_place") % step == 0))
            .withColumn("_number", F.count_if("_is_new").over(window))
        )
        max_boundaries, has_duplicate_skew = candidates.agg(
            F.max("_number"), F.bool_or(~F.col("_is_new"))
        ).first()
        boundaries = (
            candidates.filter("_is_new").select(*keys, "_number", "_cut")
            if max_boundaries
            else None
        )
        return cls(
            keys, order, boundaries, max_boundaries or 0, bool(has_duplicate_skew)
        )

    def fold_copies(self, df: DataFrame) -> DataFrame:
        """Add ``copies``, the number of identical input rows that each output row represents.

        Duplicates cannot be split across segments, so they are collapsed if the sample found more than fit in one.
        Otherwise the shuffle is skipped and duplicates remain separate rows, each with a count of 1.
        """
        if self.has_hot_copies:
            return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
        return df.withColumn("copies", F.lit(1))

    def with_previous(
        self, df: DataFrame, *columns: Column | str, tie_breakers: Sequence[str] = ()
    ) -> DataFrame:
        """Add ``before``, a struct of ``columns`` from the previous row, or null for a key's first row.

        With ``tie_breakers``, a key's rows that tie on ``order`` are deduplicated, keeping the highest tie-breakers.

        Runs in a single pass: a boundary row ends its segment and is also replicated into the next one for the lag.
        ``df`` must therefore still contain a row for every sort key that ``fit`` saw.
        """
        segment_key = self._segment_key()
        if self.cuts is not None:
            df = (
                self._with_segment(df)
                .withColumn(
                    "_lent",
                    F.explode(
                        F.when(F.col("_at_cut"), F.lit([0, 1])).otherwise(F.lit([0]))
                    ),
                )
                .withColumn("_segment", F.col("_segment") + F.col("_lent"))
                .drop("_at_cut")
            )
        if tie_breakers:
            # Both windows share one shuffle, unless a skewed sort key has to be deduplicated first.
            partitioned = df if self.has_hot_copies else df.repartition(*segment_key)
            df = latest_per_key(partitioned, [*segment_key, *self.order], tie_breakers)
        window = Window.partitionBy(*segment_key).orderBy(*self.order)
        lagged = df.withColumn("before", F.lag(F.struct(*columns)).over(window))
        return (
            lagged
            if self.cuts is None
            else lagged.filter("_lent = 0").drop("_segment", "_lent")
        )

    def with_scans(self, df: DataFrame, **scans: WindowScan) -> DataFrame:
        """Add one column per scan. If any key is split, the input is read twice but still shuffled only once."""
        segment_key = self._segment_key()
        local_cols = {
            name: scan.within(scan.value, segment_key, self.order)
            for name, scan in scans.items()
        }
        if self.cuts is None:
            return df.withColumns(local_cols)

        carries = {f"_far_{name}": scan for name, scan in scans.items()}
        hot_keys = self.cuts.filter("_number = 1").select(*self.keys)
        summaries = (
            self._with_segment(
                df.join(F.broadcast(hot_keys), list(self.keys), "left_semi")
            )
            .groupBy(*segment_key)
            .agg(
                *(
                    scan.summarize(scan.value, F.struct(*self.order)).alias(name)
                    for name, scan in carries.items()
                )
            )
            .withColumns(
                {
                    name: scan.within(F.col(name), self.keys, ["_segment"])
                    for name, scan in carries.items()
                }
            )
        )
        return (
            self._with_segment(df)
            .withColumns(local_cols)
            .join(summaries, segment_key, "left")
            .withColumns(
                {
                    name: scan.combine(F.col(name), F.col(f"_far_{name}"))
                    for name, scan in scans.items()
                }
            )
            .select(*df.columns, *scans)
        )

    def _segment_key(self) -> list[str]:
        return list(self.keys) if self.cuts is None else [*self.keys, "_segment"]

    def _with_segment(self, df: DataFrame) -> DataFrame:
        """Add ``_segment``, the number of the key's boundaries before the row, and ``_at_cut`` to flag boundary rows.

        Boundaries are searched top-down as a tree with one join per level, so each row is compared with only a few.
        """
        number = F.col("_number")
        sort_key = F.struct(*self.order)
        child_index = sum(
            F.when(F.get("_cuts", index) < sort_key, 1).otherwise(0)
            for index in range(_FAN_OUT - 1)
        )
        is_boundary = F.col("_at_cut") | F.coalesce(
            F.array_contains("_cuts", sort_key), F.lit(False)
        )
        strides = [1]
        while strides[0] * _FAN_OUT <= self.most_cuts:
            strides.insert(0, strides[0] * _FAN_OUT)

        df = df.withColumns(
            {"_segment": F.lit(0).cast("bigint"), "_at_cut": F.lit(False)}
        )
        for stride in strides:
            offset_in_node = number % (stride * _FAN_OUT)
            nodes = (
                self.cuts.filter((number % stride == 0) & (offset_in_node != 0))
                .groupBy(*self.keys, (number - offset_in_node).alias("_segment"))
                .agg(F.collect_list("_cut").alias("_cuts"))
            )
            df = (
                df.join(F.broadcast(nodes), self._segment_key(), "left")
                .withColumns(
                    {
                        "_segment": F.col("_segment") + stride * child_index,
                        "_at_cut": is_boundary,
                    }
                )
                .drop("_cuts")
            )
        return df


def _rows_per_segment(total: int, num_tasks: int) -> int:
    """Size segments at a fraction of the mean rows per task, so load stays balanced when a task receives several."""
    target_rows = min(total // (num_tasks * _SEGMENTS_PER_TASK), MAX_SEGMENT_ROWS)
    return max(MIN_SEGMENT_ROWS, target_rows, total // MAX_SEGMENTS)
