"""Helpers for running checkpointed streaming queries that can be stopped and resumed.

No query uses a watermark, because reports that arrive months late must still be processed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(
    writer: DataStreamWriter, checkpoint_dir: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query, resuming from the checkpoint if one exists.

    Args:
        every: Trigger interval, such as "5 minutes". If None, the query processes all available
            input and stops, which suits a scheduled job.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def start_foreach_batch(
    df: DataFrame,
    write_batch: Callable[[DataFrame], None],
    checkpoint_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Pass each micro-batch of new or updated rows to `write_batch`, which must be idempotent."""
    writer = df.writeStream.outputMode("update").foreachBatch(
        lambda batch, _: write_batch(batch)
    )
    return start(writer, checkpoint_dir, every)


def await_streams(*queries: StreamingQuery) -> None:
    """Wait for the queries to terminate. If one fails or the wait is interrupted, stop them all."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
