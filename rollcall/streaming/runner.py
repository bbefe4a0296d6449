"""Helpers for starting, awaiting and stopping streaming queries."""

import time
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager, suppress

from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_POLL_SECONDS = 0.05
_GRACE_SECONDS = 10


def start(
    writer: DataStreamWriter, progress: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query with ``progress`` as its checkpoint location.

    With a trigger ``interval`` such as '10 seconds', it runs until stopped. Otherwise it processes all available data
    and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.queryName(progress)
        .option("checkpointLocation", progress)
        .trigger(**trigger)
        .start()
    )


@contextmanager
def running(queries: Iterable[StreamingQuery]) -> Iterator[list[StreamingQuery]]:
    """Yield the started queries, stopping them all on exit or if a later query fails to start."""
    with ExitStack() as stack:
        started = []
        for query in queries:
            stack.callback(stop, query)
            started.append(query)
        yield started


def wait(queries: Sequence[StreamingQuery], seconds: float) -> list[StreamingQuery]:
    """Wait up to roughly ``seconds`` and return the queries that are still active. Propagate any query failure."""
    return [
        query for query in queries if not query.awaitTermination(seconds / len(queries))
    ]


def reached(query: StreamingQuery) -> list[str]:
    """Return the query's latest end offset for each source. The result changes whenever a batch completes."""
    progress = query.lastProgress
    return [str(source.endOffset) for source in progress.sources] if progress else []


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, the others still finish before its error is raised."""
    with running(queries):
        for query in queries:
            with suppress(StreamingQueryException):
                query.awaitTermination()
        for query in queries:
            query.awaitTermination()


def stop(query: StreamingQuery) -> None:
    """Stop a query, giving the active batch a grace period to finish. An interrupted batch is retried on restart."""
    deadline = time.monotonic() + _GRACE_SECONDS
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and time.monotonic() < deadline
    ):
        time.sleep(_POLL_SECONDS)
    query.stop()


def stop_after_first_batch(query: StreamingQuery) -> None:
    """Stop a query as soon as it reports progress for its first batch."""
    with running([query]) as active_queries:
        while active_queries and query.lastProgress is None:
            active_queries = wait(active_queries, _POLL_SECONDS)
