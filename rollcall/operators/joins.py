"""Join and union helpers shared across jobs."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of 8-byte key hashes to broadcast.
MAX_BROADCAST_KEYS = 2_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``left`` to a table with one row per group, using null-safe equality on the join keys.

    Spark broadcasts ``right`` if it is estimated to be small. Otherwise the null-safe condition gives each side its own
    shuffle, which is the plan shape adaptive query execution needs to split a skewed key across tasks.
    """
    right_keys = {name: f"_group_{name}" for name in keys}
    join_condition = [
        F.col(name).eqNullSafe(F.col(right_name))
        for name, right_name in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


@dataclass(frozen=True)
class KeyFilter:
    """Pre-filters a much larger table before a shuffle, using the keys in ``rows`` (at most ``key_count``)."""

    rows: DataFrame
    keys: Sequence[str]
    key_count: int

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], row_count: int | None = None
    ) -> "KeyFilter":
        """Build a filter from a cheap-to-scan DataFrame, counting distinct keys if rows exceed the broadcast limit."""
        row_count = df.count() if row_count is None else row_count
        return cls(
            df,
            keys,
            (
                row_count
                if row_count <= MAX_BROADCAST_KEYS
                else df.select(*keys).distinct().count()
            ),
        )

    def narrow(self, table: DataFrame) -> DataFrame:
        """Filter ``table`` by key hash, allowing false positives. Return it as is if the keys cannot be broadcast."""
        broadcast_disabled = table.sparkSession.conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        ).startswith("-")
        if self.key_count > MAX_BROADCAST_KEYS or broadcast_disabled:
            return table
        key_hashes = self.rows.select(
            F.xxhash64(*self.keys).alias("_wanted")
        ).distinct()
        return table.join(
            F.broadcast(key_hashes),
            F.xxhash64(*self.keys) == F.col("_wanted"),
            "left_semi",
        )
