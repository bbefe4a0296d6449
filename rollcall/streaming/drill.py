"""Recovery drill that injects a mid-batch failure to verify that restarting the pipeline does not double-count."""

import logging

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from rollcall.sources.topics import Topic
from rollcall.streaming import runner
from rollcall.streaming.counters import CounterFlow
from rollcall.streaming.layers import Layers

logger = logging.getLogger(__name__)

# Long enough to stop a query between its first and second batches.
_LONG_TRIGGER_INTERVAL = "1 day"


class InjectedFailure(RuntimeError):
    """Raised deliberately during a recovery drill."""


class PartialWriteFlow(CounterFlow):
    """A ``CounterFlow`` replacement that fails after writing a batch's state but before writing its counters."""

    def __init__(self, flow: CounterFlow):
        super().__init__(flow.spark, flow.root, flow.columns, flow.keys, flow.order)
        self.has_failed = False

    def advance_counters(self, updates: DataFrame, version: int) -> None:
        self.has_failed = True
        raise InjectedFailure(
            "Stopped on purpose between the state and the counters of a batch."
        )


def interrupt(spark: SparkSession, topic: Topic, namespace: str) -> int:
    """Ingest one batch from the topic, fail partway through its geography update, and return the unread record count.

    Logs a warning if there was too little input to leave a backlog or trigger the failure, because a restart would
    then not fully exercise recovery.
    """
    layers = Layers(spark, namespace)
    layers.geography = PartialWriteFlow(layers.geography)
    runner.stop_after_first_batch(layers.start_bronze(topic, _LONG_TRIGGER_INTERVAL))
    try:
        layers.catch_up()
    except StreamingQueryException:
        if not layers.geography.has_failed:
            raise
    unread_count = topic.read(spark).count() - layers.bronze.read().count()
    if not unread_count:
        logger.warning(
            "The drill left no input unread: one batch took all of the topic."
        )
    if not layers.geography.has_failed:
        logger.warning("The drill broke no write: its batch held no new valid record.")
    return unread_count
