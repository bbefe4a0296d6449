"""Append-only, date-partitioned Parquet tables whose writers scan only the affected partitions."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.clock import utc_date
from rollcall.operators.joins import KeyFilter, union_all
from rollcall.operators.latest import top_n_per_key
from rollcall.session import table_codec
from rollcall.sources.files import HadoopPath


class DatePartitionedTable:
    """A single-writer table partitioned by the UTC date of ``time_column``. Null timestamps go to ``day=unknown``."""

    def __init__(self, spark: SparkSession, path: str, schema: str, time_column: str):
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self.time_column = time_column

    def days(self) -> list[str]:
        """Return the table's sorted partition values (yyyy-mm-dd or ``unknown``)."""
        return [
            directory.rpartition("=")[2]
            for directory in HadoopPath(self.spark, self.path).find("day=*")
        ]

    def days_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values for the rows in ``df``."""
        return [day for (day,) in df.select(self._day()).distinct().collect()]

    def read(self, days: Iterable[str] | None = None) -> DataFrame:
        """Read the given date partitions, or all by default. Files in other partitions are not listed."""
        selected_days = (
            self.days() if days is None else sorted(set(days).intersection(self.days()))
        )
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/day={day}" for day in selected_days)
        )

    def unseen(
        self,
        df: DataFrame,
        keys: Sequence[str],
        prefer: Sequence[str] = (),
        row_count: int | None = None,
    ) -> DataFrame:
        """Deduplicate ``df`` on ``keys`` and drop rows whose key is already in the table.

        Keeps the first row per key in ascending ``prefer`` order. ``keys`` must include the time column. Appending
        only these rows makes retries idempotent, even after a partial write. Pass ``row_count``, if known, to avoid
        an extra scan.
        """
        existing_df = self._stored_keys(df, keys, row_count)
        union_df = union_all(
            [
                df.withColumn("_is_new", F.lit(True)),
                existing_df.withColumn("_is_new", F.lit(False)),
            ]
        )
        return (
            top_n_per_key(union_df, keys, ["_is_new", *prefer], 1, "_rank")
            .filter("_is_new")
            .select(*df.columns)
        )

    def append(self, df: DataFrame) -> None:
        output_df = df.withColumn("day", self._day()).hint("rebalance", F.col("day"))
        output_df.write.mode("append").partitionBy("day").parquet(
            self.path, compression=table_codec(self.spark)
        )

    def _stored_keys(
        self, df: DataFrame, keys: Sequence[str], row_count: int | None
    ) -> DataFrame:
        """Return a superset of the existing keys that occur in ``df``, scanning it only while a match is possible."""
        if days := set(self.days()):
            days &= set(self.days_of(df))
        existing_df = self.read(days).select(*keys)
        # limit(0) lets the optimizer eliminate the empty scan.
        return (
            KeyFilter.of(df, keys, row_count).narrow(existing_df)
            if days
            else existing_df.limit(0)
        )

    def _day(self) -> Column:
        return F.coalesce(utc_date(self.time_column).cast("string"), F.lit("unknown"))
