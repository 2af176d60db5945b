"""Shared pieces of the micro-batch jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def batch_folder(store: str, batch_id: int) -> str:
    """The folder holding one micro-batch's rows of a store (a ``batch_id`` partition)."""
    return f"{store}/batch_id={batch_id}"


def start_batches(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Run ``process`` on every micro-batch, with progress kept in ``checkpoint``.

    ``available_now`` drains what is there and stops; otherwise the query
    runs until stopped, triggered every ``processing_time`` if given.
    """
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def drain(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query to stop and raise its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query
