"""Incremental customer counts per group. A group change decrements the old group and increments the new one."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.model import EVENT_ORDER, USER_KEY, build_ddl_schema
from rollcall.operators.changes import merge_counts, to_signed_deltas
from rollcall.operators.reports import age_statistics
from rollcall.streaming.flow import Batch, LatestRowFlow


class CounterFlow(LatestRowFlow):
    """Maintains ``counters`` grouped by the given columns, and a ``state`` table with each key's current group.

    Each batch applies only its net deltas, leaving the counters equal to a full recount of the state.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        columns: Sequence[str],
        keys: Sequence[str] = USER_KEY,
        order: Sequence[str] = EVENT_ORDER,
    ):
        super().__init__(spark, root, columns, keys, order)
        self.declare("counters", build_ddl_schema([*columns, "customer_count"]))

    def take_over(self, state: DataFrame, counters: DataFrame) -> None:
        """Bootstrap from copies of another job's tables. No-op once the flow has started writing batches.

        Of the ordering columns, ``state`` needs only the record timestamp. Such rows are replaced only by strictly
        later events, so history that the other job has already counted is safe to replay.
        """
        self.seed("state", state)
        self.seed(
            "counters",
            counters.groupBy(*self.columns).agg(
                F.sum("customer_count").alias("customer_count")
            ),
        )

    def apply(self, batch: Batch) -> None:
        updates = self.advance_state(batch, remember=self.columns)
        self.advance_counters(updates, batch.version)

    def advance_counters(self, updates: DataFrame, version: int) -> None:
        """Decrement each update's old group and increment its new one. Skip the write if no key changed group."""
        counters = self.tables["counters"]
        transitions = updates.filter(
            ~F.col("before").eqNullSafe(F.struct(*self.columns))
        )
        if transitions.isEmpty():
            return
        merged = merge_counts(
            counters.read(), to_signed_deltas(transitions, self.columns), self.columns
        )
        counters.replace(merged.select(*self.columns, "customer_count"), version)

    def counters(self, drop_empty: bool = False) -> DataFrame:
        """Return one row per group. Groups with no remaining customers show 0 unless ``drop_empty`` is set."""
        counters = self.read("counters")
        return counters.filter("customer_count != 0") if drop_empty else counters


class AgeStatisticsFlow(CounterFlow):
    """Maintains age ``statistics`` per country, derived from counts by age because min and max cannot be retracted."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, ("country", "age"))
        self.declare(
            "statistics", age_statistics(self.tables["counters"].empty()).schema
        )

    def apply(self, batch: Batch) -> None:
        super().apply(batch)
        if self.tables["counters"].version() > self.tables["statistics"].version():
            self.tables["statistics"].replace(
                age_statistics(self.tables["counters"].read()), batch.version
            )

    def statistics(self) -> DataFrame:
        return self.read("statistics")
