"""Running streaming queries to completion, and exactly-once table writes from micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def require(**locations: str) -> None:
    """Refuse to start a streaming job without every input, output and checkpoint location."""
    for what, loc in locations.items():
        if not loc:
            raise ValueError(f"no {what} location given")


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input; re-raise its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def start(df: DataFrame, checkpoint: str, *, path: str | None = None, fmt: str = "parquet",
          output_mode: str = "append", partition_by: list[str] | None = None,
          foreach_batch: Callable | None = None, available_now: bool = True,
          processing_time: str | None = None) -> StreamingQuery:
    """Start a checkpointed streaming write (file sink or ``foreachBatch``)."""
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    if foreach_batch is not None:
        return writer.foreachBatch(foreach_batch).start()
    writer = writer.format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.start(path)
