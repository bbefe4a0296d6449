"""Topics of raw records, backed by Kafka or by a Parquet directory that emulates it."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rollcall.model import PROFILE_TOPIC, RECORD_COLUMNS, build_ddl_schema
from rollcall.session import table_codec
from rollcall.sources.files import STREAM_METADATA_DIR, HadoopPath
from rollcall.sources.tables import append_files, stream_files

# Maps each record column to its name in Spark's Kafka connector.
_KAFKA_COLUMN_MAPPING = {
    "record_key": "key",
    "record_value": "value",
    "topic": "topic",
    "record_partition": "partition",
    "record_offset": "offset",
    "record_timestamp": "timestamp",
    "timestamp_type": "timestampType",
}
# Consumer settings: start from the earliest offset and split large partitions across multiple tasks.
_KAFKA_READ_OPTIONS = {
    "startingOffsets": "earliest",
    "maxRecordsPerPartition": "500000",
}
# Producer settings: require acknowledgment from all in-sync replicas.
_KAFKA_WRITE_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "5",
    "kafka.max.block.ms": "5000",
}


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, which receives ``options`` (e.g. security or batch limits).

    Delivery is at-least-once, and the broker assigns each record's offset and timestamp.
    """

    servers: str
    name: str = PROFILE_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    def create(self, spark: SparkSession) -> None:
        """No-op: topics are created by the broker or its administrator."""

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka(
            spark.read.format(self.connector).options(**self.consumer_options()).load()
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka(
            spark.readStream.format(self.connector)
            .options(**self.consumer_options())
            .load()
        )

    def write(self, df: DataFrame) -> None:
        to_kafka(df).write.format(self.connector).options(
            **self.producer_options()
        ).mode("append").save()

    def stream_writer(self, df: DataFrame, checkpoint: str) -> DataStreamWriter:
        return (
            to_kafka(df)
            .writeStream.format(self.connector)
            .options(**self.producer_options())
        )

    def consumer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            **_KAFKA_READ_OPTIONS,
            **self.options,
        }

    def producer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **_KAFKA_WRITE_OPTIONS,
            **self.options,
        }


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files with the record schema.

    Accepts either batch writes or a single streaming writer. Any other writer is rejected, since some records would be
    invisible to readers.
    """

    path: str
    name: str = PROFILE_TOPIC
    files_per_batch: int | None = None
    bytes_per_batch: int | None = None

    def create(self, spark: SparkSession) -> None:
        """Create an empty topic if it does not exist."""
        if not HadoopPath(spark, self.path).exists():
            HadoopPath(spark, self.path).make_folder()

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(build_ddl_schema(RECORD_COLUMNS)).parquet(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_files(
            spark,
            self.path,
            build_ddl_schema(RECORD_COLUMNS),
            self.files_per_batch,
            self.bytes_per_batch,
        )

    def write(self, df: DataFrame) -> None:
        if HadoopPath(df.sparkSession, f"{self.path}/{STREAM_METADATA_DIR}").exists():
            raise RuntimeError(
                f"A stream fills {self.path}, so no reader would see a batch that is written there."
            )
        writer = df.select(*RECORD_COLUMNS).write.mode("append")
        writer.parquet(self.path, compression=table_codec(df.sparkSession))

    def stream_writer(self, df: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Return a streaming writer. A non-empty topic may only be resumed from its original ``checkpoint``."""
        spark = df.sparkSession
        if not HadoopPath(spark, f"{checkpoint}/offsets").exists() and HadoopPath(
            spark, self.path
        ).find("*.parquet"):
            raise RuntimeError(
                f"Another writer fills {self.path}, so its records or the stream's would be lost."
            )
        return append_files(df.select(*RECORD_COLUMNS), self.path)


Topic = KafkaTopic | FolderTopic


def from_kafka(df: DataFrame) -> DataFrame:
    """Rename the Kafka connector's seven columns to match the record schema."""
    return df.select(
        *(
            F.col(kafka_col).alias(record_col)
            for record_col, kafka_col in _KAFKA_COLUMN_MAPPING.items()
        )
    )


def to_kafka(df: DataFrame) -> DataFrame:
    """Select each record's key and value using the column names that the Kafka sink expects."""
    return df.select(
        F.col("record_key").alias("key"), F.col("record_value").alias("value")
    )
