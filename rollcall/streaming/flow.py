"""Streaming flows that apply each micro-batch exactly once to a set of tables.

State is stored in regular tables, so it can be queried, audited and bootstrapped from another job. There is no
watermark, so late data is never dropped.
"""

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rollcall.model import EVENT_ORDER, USER_KEY, build_ddl_schema
from rollcall.operators.changes import select_newer_deduplicated
from rollcall.operators.joins import KeyFilter, union_all
from rollcall.sources.files import HadoopPath
from rollcall.sources.versioned import VersionedTable
from rollcall.streaming import runner

logger = logging.getLogger(__name__)


class Batch(NamedTuple):
    """A micro-batch's pre-aggregated rows, their count, and the table version to write."""

    rows: DataFrame
    row_count: int
    version: int

    def keys(self, columns: Sequence[str]) -> KeyFilter:
        """Build a key filter from the batch's values in these columns, for looking up existing rows."""
        return KeyFilter.of(self.rows, columns, self.row_count)


class Flow(ABC):
    """Applies micro-batches to the tables under ``root``.

    Table writes are idempotent per batch, so retrying a partially written batch performs only the missing writes. The
    ``intake`` table is written last as the commit marker, and readers see all tables as of the last committed batch.
    """

    time_column = "injection_timestamp"
    # Whether replaying the entire input leaves the tables unchanged.
    survives_replay = True

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)
        self.tables: dict[str, VersionedTable] = {}
        self.declare("intake", "row_count bigint, newest timestamp")

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Select only the columns that ``apply`` needs. Spark cannot prune them from inside ``foreachBatch``."""

    @abstractmethod
    def apply(self, batch: Batch) -> None:
        """Write a non-empty batch's changes. Update each table only after any writes that need its previous rows."""

    def condense(self, df: DataFrame) -> DataFrame:
        """Pre-aggregate rows before ``apply``. Overrides must sum ``_rows`` and take the maximum ``_newest``."""
        return df

    def declare(
        self, name: str, schema: str | StructType, keys: Sequence[str] = ()
    ) -> None:
        """Register a versioned table with the flow."""
        self.tables[name] = VersionedTable(
            self.spark, f"{self.root}/{name}", schema, keys
        )

    def version(self) -> int:
        """Return the version of the last committed batch."""
        return self.tables["intake"].version()

    def read(self, name: str) -> DataFrame:
        """Read one of the flow's tables as of the last committed batch."""
        return self.tables[name].read(self.version())

    def intake(self) -> DataFrame:
        """Return at most one row: the ingested ``row_count`` and the ``newest`` non-future record timestamp."""
        return self.tables["intake"].read()

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Create missing tables and resume from the checkpoint, or from the start of the stream if there is none."""
        first_version = self._first_version()
        for table in self.tables.values():
            table.create()

        def process_batch(df: DataFrame, batch_id: int) -> None:
            # The stream has its own session. Without this, small batches are cached and written in many partitions.
            df.sparkSession.conf.set(
                "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"
            )
            self.process(df, first_version + batch_id)

        writer = self.prepare(stream).writeStream.foreachBatch(process_batch)
        return runner.start(
            writer, f"{self.root}/progress/from-{first_version}", interval
        )

    def run(self, stream: DataFrame) -> None:
        """Process all data currently available in the stream."""
        runner.await_all(self.start(stream))

    def process(self, df: DataFrame, version: int) -> None:
        """Apply a prepared batch, scanning its input once. Empty or already committed batches write nothing."""
        if version <= self.version():
            return
        micros = F.unix_micros(self.time_column)
        with_stats = df.withColumns(
            {
                "_rows": F.lit(1),
                "_newest": F.when(micros <= time.time_ns() // 1_000, micros),
            }
        )
        aggregated = self.condense(with_stats).persist()
        try:
            aggregated_count, input_count, latest_micros = aggregated.agg(
                F.count("*"), F.sum("_rows"), F.max("_newest")
            ).first()
            if aggregated_count == 0:
                return
            self.apply(
                Batch(aggregated.drop("_rows", "_newest"), aggregated_count, version)
            )
        finally:
            aggregated.unpersist()
        stats = (
            self.intake()
            .union(self._intake_row(input_count, latest_micros))
            .coalesce(1)
        )
        self.tables["intake"].replace(
            stats.agg(F.sum("row_count"), F.max("newest")).toDF(*stats.columns), version
        )
        logger.info("%s took in %d rows as version %d", self.root, input_count, version)

    def seed(self, name: str, df: DataFrame) -> None:
        """Initialize a table with ``df``. No-op once the flow has started writing batches."""
        if not any(table.version() for table in self.tables.values()):
            self.tables[name].replace(df, version=0)

    def _first_version(self) -> int:
        """Return the version for batch 0. It is in the checkpoint path because a new checkpoint resets batch IDs."""
        if checkpoints := HadoopPath(self.spark, self.root).find("progress/from-*"):
            return int(checkpoints[0].rpartition("-")[2])
        max_written_version = max(table.version() for table in self.tables.values())
        if max_written_version == 0:
            return 1
        if not self.survives_replay:
            raise RuntimeError(
                f"The progress of {self.root} is lost; reading its input again would count rows twice."
            )
        if max_written_version != self.version():
            raise RuntimeError(
                f"The progress of {self.root} was lost in mid-batch; let a new flow take over."
            )
        self.tables["intake"].replace(self._intake_row(0, None))
        return self.version() + 1

    def _intake_row(self, row_count: int, latest_micros: int | None) -> DataFrame:
        return self.spark.sql(
            "SELECT bigint(:row_count) AS row_count, timestamp_micros(bigint(:micros)) AS newest",
            {"row_count": row_count, "micros": latest_micros},
        )


class LatestRowFlow(Flow):
    """Maintains a ``state`` table with the given ``columns`` of each key's latest row by ``order``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        columns: Sequence[str],
        keys: Sequence[str] = USER_KEY,
        order: Sequence[str] = EVENT_ORDER,
    ):
        super().__init__(spark, root)
        self.columns = columns
        self.keys = keys
        self.order = order
        self.time_column = order[0]
        self._stored_columns = list(dict.fromkeys([*keys, *columns, *order]))
        self.declare("state", build_ddl_schema(self._stored_columns), keys)

    def prepare(self, stream: DataFrame) -> DataFrame:
        prepared = stream.select(self._stored_columns).dropna(subset=list(self.keys))
        if mismatched := set(prepared.dtypes) - set(
            self.tables["state"].empty().dtypes
        ):
            raise TypeError(
                f"These columns do not have the types that the data model declares: {sorted(mismatched)}"
            )
        return prepared

    def condense(self, df: DataFrame) -> DataFrame:
        """Keep the latest row per key. Map-side aggregation avoids shuffling every row of a hot key."""
        value_columns = [name for name in self._stored_columns if name not in self.keys]
        latest = F.max_by(F.struct(*value_columns), F.struct(*self.order)).alias(
            "_latest"
        )
        merged = df.groupBy(*self.keys).agg(
            latest, F.sum("_rows").alias("_rows"), F.max("_newest").alias("_newest")
        )
        return merged.select(*self.keys, "_latest.*", "_rows", "_newest")

    def apply(self, batch: Batch) -> None:
        self.advance_state(batch)

    def advance_state(self, batch: Batch, remember: Sequence[str] = ()) -> DataFrame:
        """Upsert and return the accepted updates, with the previous values of the ``remember`` columns in ``before``.

        ``before`` is persisted with the updates, so it is still available on a retry after the state has changed.
        """
        state = self.tables["state"]
        existing = state.look_up(KeyFilter(batch.rows, self.keys, batch.row_count))
        return state.add(
            select_newer_deduplicated(
                batch.rows, existing, self.keys, self.order, remember
            ),
            batch.version,
        )

    def state(self) -> DataFrame:
        """Return one row per key with the tracked columns and the record timestamp."""
        return self.read("state").select(
            *dict.fromkeys([*self.keys, *self.columns, self.time_column])
        )


class SummaryFlow(Flow):
    """Maintains a ``summary`` table by merging each batch's summary into the existing rows for the same customers."""

    survives_replay = False

    def __init__(self, spark: SparkSession, root: str, schema: str):
        super().__init__(spark, root)
        self.declare("summary", schema, USER_KEY)

    @abstractmethod
    def summarize(self, batch: Batch) -> DataFrame:
        """Summarize one batch into a bounded number of rows per customer."""

    @abstractmethod
    def merge(self, summaries: DataFrame) -> DataFrame:
        """Merge partial summaries into a single summary."""

    def apply(self, batch: Batch) -> None:
        table = self.tables["summary"]
        batch_summary = self.summarize(batch).withColumn("_is_fresh", F.lit(True))
        affected_summaries = (
            union_all([batch_summary, table.look_up(batch.keys(USER_KEY))])
            .withColumn(
                "_is_fresh", F.bool_or("_is_fresh").over(Window.partitionBy(*USER_KEY))
            )
            .filter("_is_fresh")
            .drop("_is_fresh")
        )
        table.add(self.merge(affected_summaries), batch.version)

    def summary(self) -> DataFrame:
        return self.read("summary")
