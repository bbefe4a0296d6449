"""Read and write helpers shared by most jobs."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.model import EVENT_ORDER, USER_KEY
from rollcall.operators.latest import latest_per_key
from rollcall.sources.replay import Replay
from rollcall.sources.scratch import new_scratch_path
from rollcall.sources.tables import read_table, table_path
from rollcall.sources.topics import FolderTopic
from rollcall.sources.versioned import overwrite_table
from rollcall.streaming.flow import Flow


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the Silver event history."""
    return read_table(spark, data_dir, "profile_events")


def current_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest Silver event for each customer."""
    return latest_per_key(events(spark, data_dir))


def saved_topic(data_dir: str) -> FolderTopic:
    """Return a file-backed topic over the ``topic_records`` table."""
    return FolderTopic(table_path(data_dir, "topic_records"))


def replayed_events(flow: Flow, data_dir: str, *columns: str) -> DataFrame:
    """Replay the Silver history as micro-batches for ``flow``, selecting the key, ordering columns and ``columns``."""
    path = table_path(data_dir, "profile_events")
    return Replay.of(
        flow.spark, path, [*USER_KEY, *columns, *EVENT_ORDER], f"{flow.root}/replay"
    ).stream(flow.spark)


def stored(df: DataFrame, table_name: str, target: str | None) -> DataFrame:
    """Overwrite ``table_name`` under ``target`` (or a scratch path) with ``df`` and return the written table."""
    return overwrite_table(
        df, f"{target or new_scratch_path(df.sparkSession, table_name)}/{table_name}"
    )
