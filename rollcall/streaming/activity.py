"""Streaming per-customer aggregations: sessionization and new customer detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.model import USER_KEY, build_ddl_schema
from rollcall.operators.joins import union_all
from rollcall.operators.records import valid_records
from rollcall.operators.sessions import activity_spans, merge_spans
from rollcall.streaming.flow import Batch, SummaryFlow

SESSION_SCHEMA = (
    "user_id string, first_event timestamp, last_event timestamp, event_count bigint"
)
NEW_CUSTOMER_SCHEMA = (
    "user_id string, record_count bigint, first_seen timestamp, last_seen timestamp"
)


class SessionFlow(SummaryFlow):
    """Sessionizes Silver events by customer. A late-arriving event may merge two existing sessions."""

    def __init__(self, spark: SparkSession, root: str, gap_seconds: int = 30 * 60):
        super().__init__(spark, root, SESSION_SCHEMA)
        self.gap_seconds = gap_seconds

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*USER_KEY, self.time_column)

    def summarize(self, batch: Batch) -> DataFrame:
        return activity_spans(batch.rows, USER_KEY, self.time_column, self.gap_seconds)

    def merge(self, summaries_df: DataFrame) -> DataFrame:
        return merge_spans(summaries_df, USER_KEY, self.gap_seconds)


class NewCustomerFlow(SummaryFlow):
    """Maintains raw record counts for customers who were not in the ``known`` table when the flow first started."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, NEW_CUSTOMER_SCHEMA)
        self.declare("known", build_ddl_schema(USER_KEY))

    def exclude(self, *dfs: DataFrame) -> None:
        """Seed the ``known`` table with the customers in ``dfs``. This is a no-op once the flow has started."""
        self.seed("known", union_all(df.select(*USER_KEY) for df in dfs).distinct())

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return valid_records(stream_df).select(*USER_KEY, self.time_column)

    def summarize(self, batch: Batch) -> DataFrame:
        ts = F.col(self.time_column)
        counts_df = self.merge(
            batch.rows.withColumns(
                {"record_count": F.lit(1), "first_seen": ts, "last_seen": ts}
            )
        )
        return counts_df.join(
            self.tables["known"].look_up(batch.keys(USER_KEY)),
            list(USER_KEY),
            "left_anti",
        )

    def merge(self, summaries_df: DataFrame) -> DataFrame:
        return summaries_df.groupBy(*USER_KEY).agg(
            F.sum("record_count").alias("record_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
