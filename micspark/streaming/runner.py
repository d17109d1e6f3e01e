"""Helpers for starting streaming queries and awaiting their termination."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(
    writer: DataStreamWriter, folder: str, name: str, interval: str | None
) -> StreamingQuery:
    """Start a query with its checkpoint under ``folder``.

    With an ``interval``, such as '5 minutes', the query runs indefinitely on a processing-time trigger.
    Otherwise, it processes all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}/checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )


def start_aggregate(
    aggregated_df: DataFrame,
    publish: Callable[[DataFrame], object],
    folder: str,
    name: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a streaming aggregation and call ``publish`` with the complete result after each micro-batch.

    The number of state partitions is fixed to the session's shuffle partition count when the query first starts.
    """
    writer = aggregated_df.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _batch_id: publish(batch_df)
    )
    return start(writer, folder, name, interval)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in running:
            query.stop()
