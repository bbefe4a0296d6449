"""Incremental counting with retractions: select a batch's newer updates, derive signed deltas and merge them.

The operators take key, ordering and dimension columns as arguments. Keys are never null; dimensions are nullable.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.operators.joins import union_all
from rollcall.operators.latest import latest_per_key


def select_newer_updates(
    batch: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    before_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the batch's latest row per key, if the key is new or the row is newer than the stored one.

    The added ``before`` struct holds the stored row's ``before_columns`` and is null for a new key. Rows are compared
    on the ``order_by`` columns present in ``stored``; on a tie, the stored row is kept.
    """
    return select_newer_deduplicated(
        latest_per_key(batch, keys, order_by), stored, keys, order_by, before_columns
    )


def select_newer_deduplicated(
    latest: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    before_columns: Sequence[str] = (),
) -> DataFrame:
    """Like ``select_newer_updates``, for a batch already deduplicated to one row per key."""
    compare_columns = [name for name in order_by if name in stored.columns]
    stored_state = stored.select(
        *keys,
        F.struct(*compare_columns).alias("_stored"),
        F.struct(*before_columns).alias("before")
    )
    return (
        latest.join(stored_state, list(keys), "left")
        .filter(
            F.col("_stored").isNull()
            | _is_later_than(F.col("_stored"), compare_columns)
        )
        .drop("_stored", *([] if before_columns else ["before"]))
    )


def _is_later_than(stored: Column, order_by: Sequence[str]) -> Column:
    """Check if a row is newer than ``stored``. Null timestamps sort first; a null tie-breaker keeps the stored row."""
    time_column, *tie_breakers = order_by
    wins_tie = F.lit(False)
    for name in reversed(tie_breakers):
        wins_tie = (F.col(name) > stored[name]) | (
            (F.col(name) == stored[name]) & wins_tie
        )
    return F.when(
        F.col(time_column).eqNullSafe(stored[time_column]), wins_tie
    ).otherwise(F.struct(time_column) > F.struct(stored[time_column]))


def to_signed_deltas(
    updates: DataFrame, dimensions: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Emit ``delta`` +1 for each update's new group and, unless ``before`` is null, ``delta`` -1 for its old group."""
    addition = F.struct(F.lit(1).cast("bigint").alias("delta"), *dimensions)
    old_group = (F.col("before")[name].alias(name) for name in dimensions)
    retraction = F.struct(F.lit(-1).cast("bigint").alias("delta"), *old_group)
    deltas = F.when(F.col("before").isNull(), F.array(addition)).otherwise(
        F.array(retraction, addition)
    )
    return updates.select(*keep, F.inline(deltas))


def compute_net_deltas(deltas: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Sum ``delta`` per group, dropping groups that net to zero."""
    return (
        deltas.groupBy(*dimensions)
        .agg(F.sum("delta").alias("delta"))
        .filter("delta != 0")
    )


def merge_counts(
    counters: DataFrame, deltas: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Return ``old_count``, ``delta`` and the new ``customer_count`` for each group that is stored or has a net change.

    Either input may have several rows per group; they are summed before the shuffle. Emptied groups are kept at 0.
    """
    return (
        union_all(
            [
                counters.select(*dimensions, "customer_count"),
                deltas.select(*dimensions, "delta"),
            ]
        )
        .groupBy(*dimensions)
        .agg(
            F.sum("customer_count").alias("old_count"),
            F.coalesce(F.sum("delta"), F.lit(0)).alias("delta"),
        )
        .filter("old_count IS NOT NULL OR delta != 0")
        .withColumn(
            "customer_count", F.coalesce("old_count", F.lit(0)) + F.col("delta")
        )
    )


def count_by(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Count the rows in each group as ``customer_count``. The incremental counters must match this result."""
    return df.groupBy(*dimensions).agg(F.count("*").alias("customer_count"))


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace the target rows whose keys appear in ``changes``, and insert rows with new keys."""
    return changes.unionByName(
        target.join(changes.select(*keys), list(keys), "left_anti")
    )


def upsert_if_newer(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Upsert the batch's new keys and newer rows into the stored table, using one shuffle and no join."""
    compare_columns = [name for name in order_by if name in stored.columns]
    batch_only_columns = [name for name in order_by if name not in stored.columns]
    unioned_df = union_all(
        [
            stored.withColumn("_is_stored", F.lit(True)),
            batch.select(*stored.columns, *batch_only_columns),
        ]
    )
    return latest_per_key(
        unioned_df, keys, [*compare_columns, "_is_stored", *batch_only_columns]
    ).select(*stored.columns)


def candidate_struct(
    order_by: Sequence[Column | str], dimensions: Sequence[Column | str]
) -> Column:
    """Build a sortable struct of ordering and dimension columns. Its running maximum per key is the current row."""
    return F.struct(
        F.struct(*order_by).alias("position"), F.struct(*dimensions).alias("group")
    )


def find_group_transitions(
    df: DataFrame,
    order_by: Sequence[str],
    dimensions: Sequence[str],
    previous_column: str,
) -> DataFrame:
    """Return the rows that, on arrival, introduced a key or changed its group, as updates with a ``before`` struct.

    ``previous_column`` holds the maximum ``candidate_struct`` among earlier arrivals with the same key.
    """
    previous = F.col(previous_column)
    is_transition = (F.struct(*order_by) > previous["position"]) & (
        F.struct(*dimensions) != previous["group"]
    )
    return (
        df.filter(previous.isNull() | is_transition)
        .withColumn("before", previous["group"])
        .drop(previous_column)
    )
