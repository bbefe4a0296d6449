"""Batch and streaming Parquet I/O. An input table is a file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rollcall.model import INPUT_TABLES, build_ddl_schema
from rollcall.session import table_codec
from rollcall.sources.files import HadoopPath

# Config key for the maximum Parquet bytes per micro-batch, and its default per cluster core.
BATCH_BYTES_SETTING = "spark.rollcall.maxBatchBytes"
BATCH_BYTES_PER_CORE = 1 << 30


def max_batch_bytes(spark: SparkSession) -> int:
    """Return the input size limit per micro-batch, regardless of backlog. Only a single larger file can exceed it."""
    default = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return int(spark.conf.get(BATCH_BYTES_SETTING, None) or default)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a batch DataFrame with its declared schema."""
    return spark.read.schema(build_ddl_schema(INPUT_TABLES[name])).parquet(
        table_path(data_dir, name)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream with its declared schema, starting from the earliest file."""
    return stream_files(
        spark,
        table_path(data_dir, name),
        build_ddl_schema(INPUT_TABLES[name]),
        files_per_batch,
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Parquet file, or a directory's existing and new files, limiting micro-batches by file count or size."""
    source = HadoopPath(spark, path)
    # By default, Spark ignores a newly added file whose modification time is over a week before the latest file's.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger", bytes_per_batch or max_batch_bytes(spark)
        )
    if source.is_file():
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        parent_dir, separator, filename = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{filename}}}"
    return reader.parquet(path)


def append_files(stream_df: DataFrame, path: str) -> DataStreamWriter:
    """Return a writer that appends the stream to a Parquet directory with exactly-once semantics."""
    return stream_df.writeStream.format("parquet").options(
        path=path, compression=table_codec(stream_df.sparkSession)
    )
