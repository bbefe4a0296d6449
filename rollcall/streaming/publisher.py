"""Publishes profiles from saved service responses to a topic."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rollcall.operators.responses import outcome_counts, to_records, with_payload
from rollcall.sources.topics import Topic
from rollcall.streaming import runner

logger = logging.getLogger(__name__)

_REPORT_SECONDS = 1


class PublishTotals(NamedTuple):
    """Counts of published and rejected responses for a run."""

    sent_count: int = 0
    error_count: int = 0


def start_publishing(
    responses: DataFrame, topic: Topic, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Publish the first result of each valid response. A batch commits only after all its records reach the topic."""
    observed = with_payload(responses).observe("outcomes", *outcome_counts())
    return runner.start(
        topic.stream_writer(to_records(observed, topic.name), checkpoint_dir),
        checkpoint_dir,
        interval,
    )


def publish(
    responses: DataFrame, topic: Topic, checkpoint_dir: str, interval: str | None = None
) -> PublishTotals:
    """Publish until the stream is drained or stopped. Log the totals after each batch and return the final counts."""
    totals = PublishTotals()
    last_batch_id = -1
    terminated = False
    with runner.running(
        [start_publishing(responses, topic, checkpoint_dir, interval)]
    ) as (query,):
        while not terminated:
            terminated = query.awaitTermination(_REPORT_SECONDS)
            for progress in query.recentProgress:
                outcomes = progress.observedMetrics.get("outcomes")
                if outcomes and progress.batchId > last_batch_id:
                    last_batch_id = progress.batchId
                    totals = PublishTotals(
                        totals.sent_count + outcomes.sent_count,
                        totals.error_count + outcomes.error_count,
                    )
                    logger.info(
                        "Published to %s so far: %d records, with %d errors",
                        topic.name,
                        *totals
                    )
    return totals
