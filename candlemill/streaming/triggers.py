"""Shared helpers for starting, scheduling and awaiting streaming queries."""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from candlemill.session import create_workspace

# Returns the load timestamp for a batch.
Clock = Callable[[], datetime]


def utc_now() -> datetime:
    """Return the current UTC time. This is the default :data:`Clock`."""
    return datetime.now(UTC)


def build_checkpointed_writer(
    stream: DataFrame, checkpoint: str, every: str | None
) -> DataStreamWriter:
    """Build a checkpointed writer with trigger interval ``every`` (e.g. ``1 hour``), or ``availableNow`` if unset."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def start_foreach_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame], object],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` on each micro-batch. The last batch may be replayed on restart."""

    def on_batch(batch: DataFrame, _batch_id: int) -> None:
        batch_handler(batch)

    return (
        build_checkpointed_writer(stream, checkpoint, every)
        .foreachBatch(on_batch)
        .start()
    )


def run_on_schedule(
    spark: SparkSession, job: Callable[[], None], every: str | None
) -> list[StreamingQuery]:
    """Run ``job`` once, or return a query that runs it at interval ``every``. The job must track its own progress."""
    if every is None:
        job()
        return []
    rate_stream = spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)
    return [
        start_foreach_batch(
            rate_stream, lambda _: job(), create_workspace(spark, "schedule"), every
        )
    ]


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
