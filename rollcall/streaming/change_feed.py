"""Append-only change feed of customers entering and leaving groups."""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.functions.clock import utc_date
from rollcall.model import ARRIVAL_ORDER, EVENT_ID, build_ddl_schema
from rollcall.operators.changes import (
    select_newer_updates,
    candidate_struct,
    find_group_transitions,
    to_signed_deltas,
)
from rollcall.operators.joins import KeyFilter, union_all
from rollcall.operators.timeline import Timeline, max_before
from rollcall.sources.dated import DatePartitionedTable
from rollcall.sources.scratch import materialize, temporary_steps
from rollcall.sources.tables import max_batch_bytes
from rollcall.streaming.flow import Batch, Flow, LatestRowFlow

# Sort each key's state row before all of its events in the batch.
_STATE_THEN_ARRIVAL_ORDER = ("_is_fresh", *ARRIVAL_ORDER)
# Approximate stored size of an event's key, order and group columns, used to convert batch bytes to rows.
_BYTES_PER_EVENT = 64
_SAMPLES_PER_BATCH = 100
# A position in arrival order, plus its date partition.
_POSITION_SCHEMA = (
    "micros bigint, record_partition int, record_offset bigint, day string"
)


class ChangeFeedFlow:
    """Maintains a ``feed`` with ``delta`` 1 when a customer enters a group of the given columns and -1 on exit.

    Input files are unordered, so each run stages all unread events and then processes them in bounded ranges by
    arrival order. Events are evaluated individually, so the feed does not depend on range boundaries. A new event
    positioned before the end of an earlier run raises an error, because it would alter published changes.
    """

    def __init__(self, spark: SparkSession, root: str, columns: Sequence[str]):
        self._moves = _GroupTransitionFlow(spark, f"{root}/moves", columns)
        self._inbox = _StagingFlow(spark, root, self._moves)

    def run(self, stream: DataFrame) -> None:
        """Process all available events and append their changes to the feed."""
        self._inbox.run(stream)
        ends_table = self._moves.tables["ends"]
        if ends_table.version() > self._moves.version():
            self._moves.interrupted = ends_table.version()
            self._feed(ends_table.version())
        for end in self._range_ends(self._moves.end()):
            ends_table.replace(
                self._moves.spark.range(1, numPartitions=1)
                .select(_position_literal(end).alias("end"))
                .select("end.*")
            )
            self._feed(ends_table.version())

    def feed(self) -> DataFrame:
        return self._moves.feed.read()

    def batches(self) -> int:
        """Return the number of ranges processed."""
        return self._moves.version()

    def _feed(self, version: int) -> None:
        """Process one range. Its end position is saved beforehand, so a retry reads the same events."""
        self._moves.process(
            self._events_between(
                self._moves.end(version - 1), self._moves.end(version)
            ),
            version,
        )

    def _days_between(self, start: Row | None, end: Row | None) -> list[str]:
        days = self._inbox.events.days()
        return [
            day
            for day in days
            if (not start or start.day <= day) and (not end or day <= end.day)
        ]

    def _events_between(
        self, start: Row | None, end: Row | None, days: Sequence[str] | None = None
    ) -> DataFrame:
        events = self._inbox.events.read(
            self._days_between(start, end) if days is None else days
        )
        events = (
            events.filter(_position_column() > _position_literal(start))
            if start
            else events
        )
        return (
            events.filter(_position_column() <= _position_literal(end))
            if end
            else events
        )

    def _range_ends(self, start: Row | None) -> Iterator[Row]:
        """Yield each batch's end position. All but the last are sampled, which affects only batch sizes."""
        days = self._days_between(start, None)
        # The last position is in the latest date partition; only the null-timestamp partition can sort after it.
        older_days, latest_days = days[:-2], days[-2:]
        row_count, last_position = (
            self._events_between(start, None, latest_days)
            .agg(F.count("*"), F.max(_position_column()))
            .first()
        )
        if not row_count:
            return
        rows_per_batch = math.ceil(
            max_batch_bytes(self._inbox.spark) / _BYTES_PER_EVENT
        )
        if row_count > rows_per_batch or (
            older_days and self._inbox.backlog_may_exceed(rows_per_batch)
        ):
            step = min(_SAMPLES_PER_BATCH, rows_per_batch)
            positions = self._events_between(start, None).select(
                _position_column().alias("end")
            )
            sample = positions.filter(
                F.col("end") < _position_literal(last_position)
            ).sample(step / rows_per_batch, seed=0)
            ranked = sample.withColumn(
                "number", F.row_number().over(Window.orderBy("end"))
            )
            yield from sorted(
                row.end for row in ranked.filter(F.col("number") % step == 0).collect()
            )
        yield last_position


class _GroupTransitionFlow(LatestRowFlow):
    """Derives group transitions from consecutive event ranges. The ``ends`` table stores each range's end position."""

    def __init__(self, spark: SparkSession, root: str, columns: Sequence[str]):
        super().__init__(spark, root, columns)
        self.declare("ends", _POSITION_SCHEMA)
        schema = build_ddl_schema([*EVENT_ID, "delta", *self.keys, *columns])
        self.feed = DatePartitionedTable(
            spark, f"{root}/feed", schema, "processing_timestamp"
        )
        # Version of the range an earlier run left incomplete. Only this range needs deduplicating against the feed.
        self.interrupted: int | None = None

    def end(self, version: int | None = None) -> Row | None:
        """Return a range's end position, defaulting to the most recently started range."""
        return self.tables["ends"].read(version).first()

    def condense(self, df: DataFrame) -> DataFrame:
        return df

    def apply(self, batch: Batch) -> None:
        state = self.tables["state"]
        incoming = batch.rows.withColumn("_is_fresh", F.lit(True))
        if state.version() >= batch.version:
            return
        with temporary_steps():
            customer_keys = incoming.select(*self.keys).distinct()
            # Counting a large batch's distinct keys is only worthwhile when there is existing state to prune.
            key_filter = (
                batch.keys(self.keys)
                if state.folders()
                else KeyFilter(batch.rows, self.keys, batch.row_count)
            )
            existing = materialize(
                state.look_up(key_filter).join(
                    customer_keys, list(self.keys), "left_semi"
                )
            )
            timeline = Timeline.fit(
                incoming, self.keys, _STATE_THEN_ARRIVAL_ORDER, batch.row_count
            )
            candidate = candidate_struct(self.order, self.columns)
            events = timeline.with_scans(
                union_all([incoming, existing]), incumbent=max_before(candidate)
            )
            transitions = find_group_transitions(
                events.filter("_is_fresh"), self.order, self.columns, "incumbent"
            )
            # Staged events are already deduplicated, so the changes contain no duplicates.
            changes = to_signed_deltas(
                transitions, self.columns, keep=[*EVENT_ID, *self.keys]
            )
            if batch.version == self.interrupted:
                changes = self.feed.unseen(materialize(changes), [*EVENT_ID, "delta"])
            self.feed.append(changes)
            state.add(
                select_newer_updates(batch.rows, existing, self.keys, self.order),
                batch.version,
            )


class _StagingFlow(Flow):
    """Stages deduplicated events in a table partitioned by arrival date."""

    def __init__(self, spark: SparkSession, root: str, moves: _GroupTransitionFlow):
        super().__init__(spark, root)
        self._moves = moves
        self.events = DatePartitionedTable(
            spark, f"{root}/inbox", moves.tables["state"].schema, "processing_timestamp"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self._moves.prepare(stream)

    def apply(self, batch: Batch) -> None:
        new_events = self.events.unseen(batch.rows, EVENT_ID, row_count=batch.row_count)
        end = self._moves.end()
        # Check the cached batch first, so deduplication runs only once when all events are past the end of the feed.
        if (
            end
            and _has_events_up_to(batch.rows, end)
            and _has_events_up_to(new_events, end)
        ):
            raise RuntimeError(
                f"Unseen events arrived before the end of the feed in {self.root}; build a new feed."
            )
        self.events.append(new_events)

    def backlog_may_exceed(self, row_count: int) -> bool:
        """Return whether the backlog may exceed ``row_count``. After checkpoint loss, ``intake`` may undercount it."""
        staged_count, processed_count = (
            sum(row.row_count for row in flow.intake().collect())
            for flow in (self, self._moves)
        )
        return staged_count - processed_count > row_count or self._first_version() > 1


def _has_events_up_to(events: DataFrame, end: Row) -> bool:
    return not events.filter(_position_column() <= _position_literal(end)).isEmpty()


def _position_column() -> Column:
    time_column, *tiebreakers = ARRIVAL_ORDER
    return F.struct(
        F.unix_micros(time_column), *tiebreakers, utc_date(time_column)
    ).cast(f"struct<{_POSITION_SCHEMA}>")


def _position_literal(position: Row) -> Column:
    return F.struct(*map(F.lit, position)).cast(f"struct<{_POSITION_SCHEMA}>")
