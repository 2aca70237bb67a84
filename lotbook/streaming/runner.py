"""Helpers to start a streaming query from its checkpoint and await termination."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from lotbook.settings import Settings
from lotbook.sources.files import join_path
from lotbook.sources.scratch import temporary_steps


def run_stream(writer: DataStreamWriter, output_dir: str, settings: Settings) -> None:
    """Process all available files and stop, or run until stopped if ``trigger_interval`` is set."""
    if settings.trigger_interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=settings.trigger_interval)
    query = writer.option(
        "checkpointLocation", join_path(output_dir, "checkpoint")
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream: DataFrame, process_batch: Callable[[DataFrame], object]
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` on each micro-batch.

    Spark can replay the last batch after a restart, so ``process_batch`` must be idempotent.
    Any intermediate results it materializes are deleted when it returns.
    """

    def handle_batch(batch: DataFrame, _batch_id: int) -> None:
        with temporary_steps(batch.sparkSession):
            process_batch(batch)

    return stream.writeStream.foreachBatch(handle_batch)
