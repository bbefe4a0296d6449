"""Unique row keys, including for rows with a duplicate or null id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.bloom import split_by_bloom_filter
from rollcall.sources.scratch import materialize

# Sentinel for a null ``doc_id``, so that nulls sort last.
NULL_SORT_ID = 2**63 - 1
ROW_KEY = ["sort_id", "twin"]


def with_row_key(docs: DataFrame) -> DataFrame:
    """Return each row as a ``row`` struct, along with its ``doc_id``, ``text`` and a unique, stable ``ROW_KEY``.

    ``sort_id`` is the ``doc_id``, with nulls last. ``twin`` is a tiebreaker for rows with the same ``sort_id``. Only
    those rows are materialized to keep the tiebreaker stable, so a table with unique ids is never copied.
    """
    sort_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_SORT_ID)).alias(
        "sort_id"
    )
    rows = docs.select(
        F.struct("*").alias("row"),
        "doc_id",
        "text",
        sort_id,
        F.lit(0).cast("bigint").alias("twin"),
    )
    duplicate_ids = (
        rows.groupBy("sort_id").count().filter("count > 1").select("sort_id")
    )
    if duplicate_ids.isEmpty():
        return rows
    candidate_rows, unique_rows = split_by_bloom_filter(
        rows, F.col("sort_id"), duplicate_ids
    )
    return unique_rows.unionByName(
        materialize(candidate_rows.withColumn("twin", F.monotonically_increasing_id()))
    )
