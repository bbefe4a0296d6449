"""End-to-end pipeline jobs over the saved topic: build, audit, crash recovery and monitoring."""

import logging
import posixpath
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.model import DEMOGRAPHICS, GEOGRAPHY, RECORD_COLUMNS
from rollcall.operators.joins import null_safe_join
from rollcall.plans.common import saved_topic
from rollcall.sources.replay import Replay
from rollcall.sources.scratch import new_scratch_path
from rollcall.sources.topics import FolderTopic, Topic
from rollcall.sources.versioned import VersionedTable
from rollcall.streaming import drill, runner
from rollcall.streaming.freshness import FreshnessMonitor
from rollcall.streaming.layers import Layers

logger = logging.getLogger(__name__)

DEFAULT_BACKFILL_END = datetime(2025, 5, 5, tzinfo=UTC)

_SIZES_SCHEMA = """
    run_number int, table_name string, record_count bigint, customer_count bigint, latest_record_time timestamp
"""
_CUSTOMER_METRICS_SQL = "count(DISTINCT user_id), max(injection_timestamp) FROM {table}"
_COUNTER_METRICS_SQL = "coalesce(sum(customer_count), 0), timestamp(NULL) FROM {table} WHERE customer_count != 0"
# Maps each catalog table to the SQL fragment for its customer count and latest record time.
_METRICS_SQL_BY_TABLE = {
    "users_bronze": "bigint(NULL), max(record_timestamp) FROM {table}",
    "users_silver": _CUSTOMER_METRICS_SQL,
    "gold_customers": _CUSTOMER_METRICS_SQL,
    "gold_data_quality": _CUSTOMER_METRICS_SQL,
    "gold_pipeline_metrics": _CUSTOMER_METRICS_SQL,
    "gold_demographic_state": _CUSTOMER_METRICS_SQL,
    "gold_geography_state": _CUSTOMER_METRICS_SQL,
    "gold_demographics": _COUNTER_METRICS_SQL,
    "gold_geography": _COUNTER_METRICS_SQL,
}


def build_all_layers(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    source: Topic | None = None,
) -> DataFrame:
    """Build Bronze, Silver and all Gold tables from the topic and return a per-customer summary.

    ``source`` is the topic to read (the saved records by default) and ``target`` is the output directory. Returns one
    row per customer with their demographic and geography groups, group sizes, completeness score and latency.
    """
    layers = Layers(spark, target or new_scratch_path(spark, "layers"))
    layers.run(source or saved_topic(data_dir))
    tables = layers.tables()
    customers = (
        tables["gold_demographic_state"]
        .select("user_id", "injection_timestamp", *DEMOGRAPHICS)
        .join(tables["gold_geography_state"].select("user_id", *GEOGRAPHY), "user_id")
        .join(
            tables["gold_data_quality"].select("user_id", "profile_completeness_score"),
            "user_id",
        )
        .join(
            tables["gold_metrics"].select("user_id", "processing_latency_seconds"),
            "user_id",
        )
    )
    demographics = tables["gold_demographics"].withColumnRenamed(
        "customer_count", "demographic_count"
    )
    geography = tables["gold_geography"].withColumnRenamed(
        "customer_count", "geography_count"
    )
    return null_safe_join(
        null_safe_join(customers, demographics, DEMOGRAPHICS), geography, GEOGRAPHY
    )


def serve_named_tables(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    schema: str = "customers",
    backfill_end: datetime = DEFAULT_BACKFILL_END,
) -> DataFrame:
    """Register the nine tables in the catalog and show that each run's output is visible to another session.

    Run 1 processes the records before ``backfill_end`` and run 2 processes the rest. After each run, a separate session
    queries every table in ``schema`` by name in SQL, as a dashboard would. Returns one metrics row per run and table.
    """
    layers = Layers(spark, target or new_scratch_path(spark, "layers"), schema=schema)
    records = saved_topic(data_dir).read(spark)
    batches = VersionedTable(spark, f"{layers.namespace}/deliveries", records.schema)
    table_stats = VersionedTable(
        spark, f"{layers.namespace}/audit/sizes", _SIZES_SCHEMA
    )
    reader_session = spark.newSession()
    is_backfill = F.coalesce(F.col("record_timestamp") < backfill_end, F.lit(False))
    for run_number, predicate in enumerate([is_backfill, ~is_backfill], 1):
        batches.add(records.filter(predicate), run_number)
        layers.run(
            FolderTopic(
                f"{batches.path}/{{{','.join(map(posixpath.basename, batches.folders()))}}}"
            )
        )
        reader_session.catalog.setCurrentDatabase(schema)
        queries = (
            f"SELECT {run_number}, '{name}', count(*), {sql.format(table=name)}"
            for name, sql in _METRICS_SQL_BY_TABLE.items()
        )
        table_stats.add(
            reader_session.sql(" UNION ALL ".join(queries)).toDF(
                *table_stats.empty().columns
            ),
            run_number,
        )
    return table_stats.read()


def quality_gate(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    source: Topic | None = None,
) -> DataFrame:
    """Build all layers and return the results of their data quality checks.

    Once the streams have drained, the stored tables are reconciled against the source topic. Each check reports
    'PASS' or 'FAIL', except for duplicate customer IDs, which are only 'INFO'. The row counts and latest timestamps
    of all nine tables are persisted and logged.
    """
    topic = source or saved_topic(data_dir)
    layers = Layers(spark, target or new_scratch_path(spark, "layers"))
    layers.run(topic)
    table_stats, checks = layers.audit(topic)
    for row in table_stats.collect():
        logger.info(
            "%s has %d rows, the latest from %s",
            row.table_name,
            row.record_count,
            row.latest_timestamp,
        )
    return checks


def restart_all_layers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Simulate a pipeline crash to show that a restart neither loses nor duplicates data.

    The pipeline is stopped between a batch's state write and counter write, with input still unread, then restarted
    from its checkpoints. Returns one row per customer: Silver row count, location and that location's customer count.
    """
    namespace = target or new_scratch_path(spark, "layers")
    replay = Replay.of(
        spark,
        saved_topic(data_dir).path,
        RECORD_COLUMNS,
        f"{namespace}/replay",
        batches=2,
    )
    topic = FolderTopic(replay.path, bytes_per_batch=replay.bytes_per_batch)
    drill.interrupt(spark, topic, namespace)

    layers = Layers(spark, namespace)
    layers.run(topic)
    silver_counts = (
        layers.silver.read().groupBy("user_id").agg(F.count("*").alias("silver_rows"))
    )
    locations = layers.geography.state().select(
        "user_id", "injection_timestamp", *GEOGRAPHY
    )
    counters = layers.geography.counters().withColumnRenamed(
        "customer_count", "geography_count"
    )
    return null_safe_join(silver_counts.join(locations, "user_id"), counters, GEOGRAPHY)


def live_freshness_monitor(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    interval: str = "500 milliseconds",
) -> DataFrame:
    """Run all streams continuously and log each layer's lag until all have caught up.

    Returns one row per measurement and layer, with its record backlog and record-time lag. The ``rollcall watch``
    command collects the same metrics for long-running streams.
    """
    topic = saved_topic(data_dir)
    layers = Layers(spark, target or new_scratch_path(spark, "layers"))
    with runner.running(layers.start(topic, interval)) as queries:
        monitor = FreshnessMonitor(layers, topic)
        while not monitor.measure().filter("backlog_rows > 0").isEmpty():
            runner.wait(queries, seconds=1)
    return monitor.readings()
