"""Helpers for running NumPy code in Spark tasks on size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollcall.session import shuffle_partitions
from rollcall.sources.files import HadoopPath
from rollcall.sources.scratch import new_scratch_path

Batches = Iterable[pa.RecordBatch]

# Bytes of text a task processes at a time. Its working arrays are a small multiple of this size.
BATCH_BYTES = 2 << 20


def text_bytes(name: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).cast("binary").alias(name)


def select_ids_and_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select the task input columns: ``doc_id`` as bigint, ``text`` as binary, and any extra columns."""
    return docs.select(F.col("doc_id").cast("bigint"), text_bytes(), *extra_columns)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this library to the executors and apply ``func`` with ``mapInArrow``."""
    _ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups_round_robin(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` on small, balanced groups numbered from 0, partitioned round-robin instead of by hash."""
    _ship_library(df.sparkSession)
    keyed_df = df.withColumn("_group", F.col(key).cast("int"))
    partitioned_df = keyed_df.repartitionById(
        shuffle_partitions(df.sparkSession), "_group"
    )
    return partitioned_df.groupBy("_group").applyInArrow(
        lambda group: func(group.drop_columns("_group")), schema
    )


def apply_batched_text_udf(
    spark: SparkSession,
    func: Callable[[list[bytes]], pa.Array],
    result_type: str,
    column: str = "text",
) -> Column:
    """Apply ``func`` to the bytes of a text column as an Arrow UDF, in size-bounded batches."""
    _ship_library(spark)

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        slices = slice_by_size(pc.binary_length(texts).to_numpy(), BATCH_BYTES)
        return pa.concat_arrays(
            [func(texts[row_slice].to_pylist()) for row_slice in slices]
        )

    return F.arrow_udf(apply_in_batches, result_type)(text_bytes(column))


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[bytes], object],
    result_type: str,
    column: str = "text",
) -> Column:
    """Wrap ``apply_batched_text_udf`` for a function that takes one text at a time."""
    arrow_type = ddl_to_arrow_schema(f"result {result_type}").field(0).type
    return apply_batched_text_udf(
        spark, lambda texts: pa.array(map(func, texts), arrow_type), result_type, column
    )


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def compute_group_count(
    spark: SparkSession, total_size: int, max_group_size: int
) -> int:
    """Return how many equal groups are needed to stay within ``max_group_size``, at least one per shuffle partition."""
    return max(shuffle_partitions(spark), -(-total_size // max_group_size))


def sum_arrays(
    df: DataFrame,
    aggregate_partition: Callable[[Batches], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum, on the executors, the fixed-shape arrays that ``aggregate_partition`` returns for each partition."""

    def emit_nonzero_cells(batches: Batches) -> Batches:
        values = aggregate_partition(batches).ravel()
        nonzero_indices = np.flatnonzero(values)
        yield pa.record_batch(
            {
                "cell": nonzero_indices,
                "value": values[nonzero_indices].astype(np.float64),
            }
        )

    sums = (
        map_batches(df, emit_nonzero_cells, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    total = np.zeros(shape)
    total.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    return total


def rebatch_by_bytes(
    batches: Batches, column: str = "text", limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``limit`` bytes of ``column``. Individual values are never split."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch[column]).to_numpy(), limit
        ):
            yield batch[row_slice]


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into consecutive slices, each no larger than ``limit`` plus the size of its last item."""
    boundaries = np.flatnonzero(np.diff(start_offsets(sizes) // limit, prepend=-1))
    return [
        slice(start, stop)
        for start, stop in pairwise([*boundaries.tolist(), len(sizes)])
    ]


def start_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each item's start offset, i.e. the exclusive prefix sum of ``sizes``."""
    return np.cumsum(sizes, dtype=np.int64) - sizes


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the integer ranges ``[start, start + length)``, returning each element's range index and value."""
    range_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - start_offsets(lengths))[range_indices],
    )


@cache
def _ship_library(spark: SparkSession) -> None:
    """Distribute this library through shared scratch storage, so it need not be installed on the executors."""
    package_dir = Path(__file__).parents[1]
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    archive_path = f"{new_scratch_path(spark, 'library')}.zip"
    HadoopPath(spark, archive_path).write(archive.getvalue())
    HadoopPath(spark, archive_path).remove_at_exit()
    spark.sparkContext.addPyFile(archive_path)
