"""Batch corrections that delete rows from stored layers, which the streaming jobs cannot do."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.model import (
    CUSTOMER_COLUMNS,
    DEMOGRAPHICS,
    EVENT_COLUMNS,
    GEOGRAPHY,
    INPUT_TABLES,
    build_ddl_schema,
)
from rollcall.operators.changes import count_by
from rollcall.operators.corrections import (
    apply_count_corrections,
    filter_by_customers,
    find_inactive_customers,
    with_count,
    exclude_customers,
)
from rollcall.operators.joins import union_all
from rollcall.operators.latest import latest_per_key
from rollcall.operators.records import with_payload_fields
from rollcall.operators.views import customer_view, with_age_group
from rollcall.plans.common import events, stored
from rollcall.sources.scratch import materialize, new_scratch_path
from rollcall.sources.tables import read_table
from rollcall.sources.versioned import VersionedTable

DEFAULT_RETENTION_CUTOFF = datetime(2025, 5, 1, tzinfo=UTC)
DEFAULT_FAULTY_FROM = datetime(2025, 4, 13, tzinfo=UTC)
DEFAULT_FAULTY_UNTIL = datetime(2025, 4, 14, tzinfo=UTC)

# Tables containing customer-level data, keyed by role.
_PERSONAL_DATA_TABLES = {
    "bronze": "topic_records",
    "silver": "profile_events",
    "snapshot": "customer_snapshot",
    "demographic": "demographic_state",
    "geography": "geography_state",
}
_DIMENSIONS = {"demographic": DEMOGRAPHICS, "geography": GEOGRAPHY}
_OUTCOME_SCHEMA = f"""
    user_id string, withdrawn_rows bigint, outcome string, injection_timestamp timestamp,
    {build_ddl_schema([*DEMOGRAPHICS, *GEOGRAPHY])}, demographic_count bigint, geography_count bigint
"""


def erase_inactive_customers(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: datetime = DEFAULT_RETENTION_CUTOFF,
) -> DataFrame:
    """Rewrite all layers without the customers last seen before the retention cutoff.

    Tables are written to ``target`` under their original names, then checked for any remaining erased customers.
    The inputs are not modified, so retries are idempotent. Returns one row per erased customer with their last-seen
    timestamp, row counts per layer and the updated counts of their former groups.
    """
    root = target or new_scratch_path(spark, "erased")
    tables = {
        role: _with_customer_columns(read_table(spark, data_dir, name))
        for role, name in _PERSONAL_DATA_TABLES.items()
    }
    erased_df = stored(find_inactive_customers(tables, cutoff), "erased", root)
    retained_dfs = [
        stored(
            exclude_customers(tables[role], erased_df).select(*INPUT_TABLES[name]),
            name,
            root,
        )
        for role, name in _PERSONAL_DATA_TABLES.items()
    ]
    retained_ids_df = union_all(
        _with_customer_columns(df).select("user_id") for df in retained_dfs
    ).distinct()
    if not filter_by_customers(retained_ids_df, erased_df).isEmpty():
        raise RuntimeError(f"A table in {root} still holds an erased customer.")

    report_df = erased_df.select(
        "user_id", "last_seen", "bronze_rows", "silver_rows", "snapshot_rows"
    )
    for role, dimensions in _DIMENSIONS.items():
        removed_df = filter_by_customers(tables[role], erased_df)
        counters_df = read_table(spark, data_dir, f"{role}_counters")
        counters_df = stored(
            apply_count_corrections(
                counters_df, removed_df, removed_df.limit(0), dimensions
            ),
            f"{role}_counters",
            root,
        )
        group_counts_df = with_count(
            removed_df, counters_df, dimensions, f"{role}_count"
        ).select("user_id", f"{role}_count")
        report_df = report_df.join(group_counts_df, "user_id", "left")
    return report_df


def withdraw_bad_batches(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    start: datetime = DEFAULT_FAULTY_FROM,
    end: datetime = DEFAULT_FAULTY_UNTIL,
) -> DataFrame:
    """Roll back the batches processed during a faulty period from Silver and Gold.

    The first call builds Gold in ``target`` from the full history. Rows processed in ``[start, end)`` are then
    quarantined, and each customer whose current row was quarantined is either 'restored' to their latest remaining
    row or 'removed'. Returns one row per affected customer. Later calls can roll back additional periods; repeating
    a period is a no-op.
    """
    layers = _VersionedLayers(
        events(spark, data_dir), target or new_scratch_path(spark, "withdrawn")
    )
    return layers.withdraw(start, end)


def _with_customer_columns(table: DataFrame) -> DataFrame:
    """Add ``user_id`` and ``injection_timestamp`` to raw records; return other tables unchanged."""
    if "record_value" not in table.columns:
        return table
    return with_payload_fields(table).withColumn(
        "injection_timestamp", F.col("record_timestamp")
    )


class _VersionedLayers:
    """Versioned Silver and Gold tables, where version n is the state after the first n rollbacks.

    Each rollback logs its period before modifying any table and commits its outcome last. No version is written
    twice, so each call first completes any interrupted rollback.
    """

    def __init__(self, history_df: DataFrame, root: str):
        spark = history_df.sparkSession
        table_columns = {
            "silver": EVENT_COLUMNS,
            "quarantine": EVENT_COLUMNS,
            "customers": CUSTOMER_COLUMNS,
        }
        for role in _DIMENSIONS:
            table_columns |= {
                name: INPUT_TABLES[name]
                for name in (f"{role}_state", f"{role}_counters")
            }
        self.history = history_df
        self.tables = {
            name: VersionedTable(spark, f"{root}/{name}", build_ddl_schema(columns))
            for name, columns in table_columns.items()
        }
        self.periods = VersionedTable(
            spark, f"{root}/periods", "version int, first string, until string"
        )
        self.outcomes = VersionedTable(spark, f"{root}/outcomes", _OUTCOME_SCHEMA)

    def withdraw(self, start: datetime, end: datetime) -> DataFrame:
        period = tuple(bound.astimezone(UTC).isoformat() for bound in (start, end))
        periods = [row[1:] for row in sorted(self.periods.read().collect())]
        if not periods:
            self._build_gold()
        if period not in periods:
            periods.append(period)
            period_df = self.periods.spark.sql(
                "SELECT ? AS version, ? AS first, ? AS until", [len(periods), *period]
            )
            self.periods.add(period_df, len(periods))
        for version in range(self.outcomes.version() + 1, len(periods) + 1):
            start_ts, end_ts = (
                F.lit(bound).cast("timestamp") for bound in periods[version - 1]
            )
            self._revise(
                version,
                (F.col("processing_timestamp") >= start_ts)
                & (F.col("processing_timestamp") < end_ts),
            )
        return self.outcomes.read(periods.index(period) + 1)

    def _build_gold(self) -> None:
        customers_df = with_age_group(
            self.tables["customers"].replace(
                customer_view(latest_per_key(self.history)), 0
            )
        )
        for role, dimensions in _DIMENSIONS.items():
            state_df = self.tables[f"{role}_state"].replace(
                customers_df.select(*INPUT_TABLES[f"{role}_state"]), 0
            )
            self.tables[f"{role}_counters"].replace(count_by(state_df, dimensions), 0)

    def _revise(self, version: int, is_faulty: Column) -> None:
        previous_dfs = {
            name: table.read(version - 1) for name, table in self.tables.items()
        }
        silver_df = self.history if version == 1 else previous_dfs["silver"]
        quarantined_df = self.tables["quarantine"].add(
            silver_df.filter(is_faulty), version
        )
        retained_df = self.tables["silver"].replace(
            silver_df.filter(~is_faulty), version
        )
        affected_ids_df = materialize(
            previous_dfs["customers"].filter(is_faulty).select("user_id")
        )
        restored_df = with_age_group(
            materialize(
                customer_view(
                    latest_per_key(filter_by_customers(retained_df, affected_ids_df))
                )
            )
        )

        def replace_affected_rows(name: str) -> None:
            updated_df = exclude_customers(previous_dfs[name], affected_ids_df).union(
                restored_df.select(*previous_dfs[name].columns)
            )
            self.tables[name].replace(updated_df, version)

        replace_affected_rows("customers")
        report_df = restored_df.select(
            "user_id", "injection_timestamp", *DEMOGRAPHICS, *GEOGRAPHY
        )
        for role, dimensions in _DIMENSIONS.items():
            replace_affected_rows(f"{role}_state")
            removed_df = filter_by_customers(
                previous_dfs[f"{role}_state"], affected_ids_df
            )
            counters_df = apply_count_corrections(
                previous_dfs[f"{role}_counters"], removed_df, restored_df, dimensions
            )
            counters_df = self.tables[f"{role}_counters"].replace(counters_df, version)
            report_df = with_count(report_df, counters_df, dimensions, f"{role}_count")
        withdrawn_counts_df = filter_by_customers(
            quarantined_df.groupBy("user_id").agg(F.count("*").alias("withdrawn_rows")),
            affected_ids_df,
        )
        outcomes_df = withdrawn_counts_df.join(
            report_df.withColumn("outcome", F.lit("restored")), "user_id", "left"
        )
        self.outcomes.replace(
            outcomes_df.fillna("removed", "outcome").select(
                *self.outcomes.empty().columns
            ),
            version,
        )
