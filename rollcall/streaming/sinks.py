"""Streaming table sinks for append-only rows and update-mode aggregations.

Each sink stores its checkpoint next to its data, so the two are retained or deleted together.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rollcall.model import build_ddl_schema
from rollcall.sources.tables import append_files, stream_files
from rollcall.sources.versioned import VersionedTable
from rollcall.streaming import runner


class AppendTable:
    """An append-only Parquet table. Readers see only committed batches, so restarts never lose or duplicate rows."""

    def __init__(self, spark: SparkSession, root: str, columns: Sequence[str]):
        self._spark = spark
        self.path = f"{root}/data"
        self._progress = f"{root}/progress"
        self._columns = columns

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        return runner.start(
            append_files(stream.select(*self._columns), self.path),
            self._progress,
            interval,
        )

    def read(self) -> DataFrame:
        return self._spark.read.schema(build_ddl_schema(self._columns)).parquet(
            self.path
        )

    def stream(self) -> DataFrame:
        """Read the table as a stream of appended rows. Each downstream query has its own checkpoint."""
        return stream_files(self._spark, self.path, build_ddl_schema(self._columns))


class AggregateTable:
    """Materializes a streaming aggregation grouped by ``keys``. Each batch upserts only the groups that changed."""

    def __init__(self, aggregates: DataFrame, root: str, keys: Sequence[str]):
        self._aggregates = aggregates
        self._result = VersionedTable(
            aggregates.sparkSession, f"{root}/result", aggregates.schema, keys
        )
        self._progress = f"{root}/progress"

    def start(self, interval: str | None = None) -> StreamingQuery:
        writer = self._aggregates.writeStream.outputMode("update").foreachBatch(
            self._upsert
        )
        return runner.start(writer, self._progress, interval)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the result using the given session, which may differ from the stream's session."""
        return VersionedTable(
            spark, self._result.path, self._result.schema, self._result.keys
        ).read()

    def _upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert the changed groups. This is idempotent because batches contain totals rather than deltas."""
        self._result.add(updates)
