"""Helpers for starting streaming queries and awaiting their termination.

The jobs set no watermark because rows can arrive months late and must not be dropped. State that is
bounded by the number of locations stays in Spark's state store. State that grows with the row count
is kept in the sink tables, where each micro-batch reads only the affected partitions and hot keys
can be split. Tables commit each micro-batch under its batch ID, so replaying a batch after a
restart is idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

BatchHandler = Callable[[DataFrame, int], None]

RunningQueries = list[StreamingQuery]
"""The streaming queries started by a single job."""


def start(
    stream_df: DataFrame,
    batch_handler: BatchHandler,
    checkpoint_dir: str,
    every: str | None = None,
    mode: str = "append",
) -> RunningQueries:
    """Start a query that calls `batch_handler` with each micro-batch and its ID, resuming from `checkpoint_dir`.

    If `every` is a trigger interval such as `1 minute`, the query runs until stopped. Otherwise, it
    processes all available data and terminates.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(batch_handler)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
    )
    return [writer.start()]


def await_termination(queries: RunningQueries) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and propagate its exception."""
    active_queries = queries
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()
