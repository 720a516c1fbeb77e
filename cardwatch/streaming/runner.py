"""Running streaming queries: to the end of the available input, or for a set number of batches."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter) -> StreamingQuery:
    """Process everything available now (in as many micro-batches as the rate limits ask), then stop.

    Raises the query's error if it failed.
    """
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    return query


def run_available_together(writers) -> list[StreamingQuery]:
    """Start every writer on what is available now, wait for all, and raise the first error.

    Independent queries (each with its own checkpoint) share the cores
    instead of queueing behind one another.
    """
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            if query.isActive:
                query.stop()
    for query in queries:
        error = query.exception()
        if error is not None:
            raise error
    return queries


def committed_batches(query: StreamingQuery) -> int:
    """Micro-batches that completed since the checkpoint was new, by the number of the last one reported."""
    return query.lastProgress["batchId"] + 1 if query.lastProgress else 0


def run_batches(writer: DataStreamWriter, batches: int, processing_time: str = "0 seconds") -> StreamingQuery:
    """Run a query until ``batches`` micro-batches have completed, then stop it.

    Stopping may interrupt the next batch part way; the checkpoint and the
    sink's commit protocol make that batch rerun in full on restart.
    """
    query = writer.trigger(processingTime=processing_time).start()
    try:
        while query.isActive and committed_batches(query) < batches:
            time.sleep(0.1)
    finally:
        query.stop()
    error = query.exception()
    if error is not None:
        raise error
    return query


def short_wait(queries: list[StreamingQuery]) -> None:
    time.sleep(0.2)


def run_until_interrupted(
    writers, processing_time: str = "5 seconds", wait: Callable[[list[StreamingQuery]], None] = short_wait
) -> None:
    """Keep every writer running on a live log, and stop all of them cleanly on an interrupt.

    While no messages arrive, the queries stay up and look for new ones every
    ``processing_time``. Only a KeyboardInterrupt or a failed query ends the
    run, the latter with the query's error. What a stop interrupts is redone
    from the checkpoints at the next start. ``wait`` is called again and again
    meanwhile, with the running queries.
    """
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(processingTime=processing_time).start())
        while all(query.isActive for query in queries):
            wait(queries)
    except KeyboardInterrupt:
        pass
    finally:
        for query in queries:
            query.stop()
    for query in queries:
        if query.exception() is not None:
            raise query.exception()
