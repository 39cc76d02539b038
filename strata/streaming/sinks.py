"""Stream sinks: checkpointed Parquet appends and idempotent per-micro-batch callbacks.

Runs drain what is available and stop (``availableNow``), which suits scheduled jobs; pass
``processing_time`` (e.g. ``"10 seconds"``) for a continuously running query.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def _trigger(writer: DataStreamWriter, processing_time: str | None) -> DataStreamWriter:
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer.trigger(availableNow=True)


def stream_append(
    df: DataFrame,
    path: str,
    checkpoint: str,
    processing_time: str | None = None,
    partition_by: list[str] | None = None,
    wait: bool = True,
) -> StreamingQuery:
    """Appends a stream to a Parquet folder. The file sink logs committed files under
    ``_spark_metadata``; readers that go through it never see a failed attempt's files, and a
    retried batch does not duplicate rows."""
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    query = _trigger(writer, processing_time).start(path)
    if wait and not processing_time:
        query.awaitTermination()
    return query


def run_foreach_batch(
    df: DataFrame,
    fn: Callable[[DataFrame, int], None],
    checkpoint: str,
    processing_time: str | None = None,
    output_mode: str = "append",
    wait: bool = True,
) -> StreamingQuery:
    """Runs ``fn(batch, batch_id)`` on each micro-batch. Delivery is at-least-once: a batch
    whose commit did not reach the checkpoint is delivered again with the same id, so ``fn``
    must write keyed by ``batch_id`` (see ``strata.sources.tables.VersionedTable``)."""
    writer = df.writeStream.foreachBatch(fn).outputMode(output_mode).option("checkpointLocation", checkpoint)
    query = _trigger(writer, processing_time).start()
    if wait and not processing_time:
        query.awaitTermination()
    return query


def drain_and_stop(query: StreamingQuery) -> None:
    """Stops a continuously running query once all input that has arrived is written. Input that comes
    in the meantime is left to the next start; a micro-batch cut off by the stop is repeated there, and
    readers of the table never see its half."""
    query.processAllAvailable()
    query.stop()
