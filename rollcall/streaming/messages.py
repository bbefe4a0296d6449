"""Deduplication of raw stream messages, regardless of how often or how late they are redelivered."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.model import RECORD_COLUMNS, build_ddl_schema
from rollcall.sources.dated import DatePartitionedTable
from rollcall.streaming.flow import Batch, Flow

MESSAGE_KEY = ("value_sha256", "record_timestamp")
_POSITION = ("record_partition", "record_offset")


class MessageDeduplicationFlow(Flow):
    """Maintains the append-only ``messages`` table, deduplicated by payload hash and record timestamp.

    The table doubles as the deduplication state. Duplicates share the original's timestamp, so each batch reads only
    the date partitions of its own records. A streaming ``dropDuplicates`` would retain a second copy of every key
    indefinitely and shuffle all copies of a message to a single task.
    """

    time_column = "record_timestamp"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = (
            f"{build_ddl_schema(RECORD_COLUMNS)}, value_sha256 string, value_bytes int"
        )
        self.stored = DatePartitionedTable(
            spark, f"{self.root}/messages", schema, self.time_column
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        payload = F.col("record_value")
        payload_metadata = {
            "value_sha256": F.sha2(payload, 256),
            "value_bytes": F.octet_length(payload),
        }
        return stream.select(*RECORD_COLUMNS).withColumns(payload_metadata)

    def apply(self, batch: Batch) -> None:
        self.stored.append(
            self.stored.unseen(
                batch.rows, MESSAGE_KEY, prefer=_POSITION, row_count=batch.row_count
            )
        )

    def messages(self) -> DataFrame:
        return self.stored.read()
