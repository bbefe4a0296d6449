"""Select the top N or latest rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.model import EVENT_ORDER, USER_KEY


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, with their 1-based rank in ``rank_col``.

    Spark applies limits of up to 1,000 on both sides of the shuffle, so each map task shuffles at most ``limit``
    rows per key, regardless of skew.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= limit)


def latest_per_key(
    df: DataFrame, keys: Sequence[str] = USER_KEY, order: Sequence[str] = EVENT_ORDER
) -> DataFrame:
    """Return the latest row per key by ``order``, with nulls sorting lowest. The whole row is kept, including nulls."""
    return top_n_per_key(
        df, keys, [F.desc_nulls_last(name) for name in order], 1, "_rank"
    ).drop("_rank")
