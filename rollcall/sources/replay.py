"""Replay a stored table as a stream of micro-batches, so that a failure requires reprocessing only one batch."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rollcall.model import build_ddl_schema
from rollcall.sources.files import HadoopPath
from rollcall.sources.tables import append_files, max_batch_bytes, stream_files

REPLAY_BATCHES = 3


@dataclass(frozen=True)
class Replay:
    """The source path, schema and micro-batch size for replaying a table."""

    path: str
    schema: str
    bytes_per_batch: int

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        path: str,
        columns: Sequence[str],
        staging_dir: str,
        batches: int = REPLAY_BATCHES,
    ) -> "Replay":
        """Plan a replay of a Parquet table's ``columns`` in about ``batches`` batches, or more to fit the size limit.

        Batches consist of whole files, so a table with enough files is read in place. Otherwise it is first split
        into smaller files in ``staging_dir``, as are any files added to it later.
        """
        schema = build_ddl_schema(columns)
        source_df = spark.read.schema(schema).parquet(path)
        if (
            len(source_df.inputFiles()) < batches
            or HadoopPath(spark, staging_dir).exists()
        ):
            num_files = max(
                batches,
                math.ceil(HadoopPath(spark, path).size() / max_batch_bytes(spark)),
            )
            writer = append_files(
                stream_files(spark, path, schema), f"{staging_dir}/data"
            ).options(
                checkpointLocation=f"{staging_dir}/progress",
                maxRecordsPerFile=math.ceil(source_df.count() / num_files),
            )
            writer.trigger(availableNow=True).start().awaitTermination()
            path = f"{staging_dir}/data"
        return cls(
            path,
            schema,
            min(max_batch_bytes(spark), HadoopPath(spark, path).size() // batches + 1),
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_files(
            spark, self.path, self.schema, bytes_per_batch=self.bytes_per_batch
        )
