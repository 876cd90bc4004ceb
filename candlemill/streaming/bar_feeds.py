"""Streaming ingestion of snapshots, vendor rows and vendor responses into bar tables.

These streams are stateless and have no watermark. The tables track each bar's version, so corrections can arrive
arbitrarily late, and the result is independent of batching, arrival order and replays.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlemill.functions.object_keys import BAR_BUCKET
from candlemill.operators.merge import upsert_counting_writes
from candlemill.operators.ranking import add_row_numbers
from candlemill.operators.skew import spread
from candlemill.operators.vendor_frames import extract_price_updates
from candlemill.plans.bar_updates import upsert_and_recompute_indicators
from candlemill.plans.ingest import validate_payloads
from candlemill.plans.lake_loads import upsert_snapshots
from candlemill.sources.layouts import LOADED_FILES
from candlemill.sources.object_folders import list_files, read_files
from candlemill.sources.stored_table import StoredTable
from candlemill.streaming.triggers import (
    Clock,
    start_foreach_batch,
    run_on_schedule,
    utc_now,
)

_RESPONSE_VERSION_COLUMNS = ("fetched_at", "payload_id")


def ingest_snapshots(
    objects: DataFrame,
    bars: StoredTable,
    quarantine: StoredTable,
    checkpoint: str,
    every: str | None = None,
    clock: Clock = utc_now,
) -> StreamingQuery:
    """Upsert each CSV snapshot into the main bar table as it arrives."""

    def process_batch(batch: DataFrame) -> None:
        upsert_snapshots(_repartition_for_parsing(batch), bars, quarantine, clock())

    return start_foreach_batch(objects, process_batch, checkpoint, every)


def ingest_snapshot_folder(
    source_dir: str,
    bars: StoredTable,
    quarantine: StoredTable,
    every: str | None = None,
    clock: Clock = utc_now,
    files_per_batch: int | None = None,
) -> list[StreamingQuery]:
    """Load new or modified snapshots from a directory, either once or at the interval given by ``every``.

    Spark's file source would list the lake in a single process and never reread a modified file. Instead, listing is
    distributed across tasks, and the table tracks the size and modification time of each loaded file.
    """
    loaded_files = bars.ledger(LOADED_FILES)

    def load_pending_files() -> None:
        pending_files = add_row_numbers(
            loaded_files.unseen(list_files(bars.spark, source_dir)), (), "number"
        )
        file_count = pending_files.count()
        batch_size = files_per_batch or file_count or 1
        for start in range(1, file_count + 1, batch_size):
            batch = pending_files.filter(
                F.col("number").between(start, start + batch_size - 1)
            )
            upsert_snapshots(
                read_files(spread(batch, 1), source_dir, BAR_BUCKET),
                bars,
                quarantine,
                clock(),
            )
            loaded_files.append(batch)

    return run_on_schedule(bars.spark, load_pending_files, every)


def restate_indicators(
    vendor_rows: DataFrame,
    bars: StoredTable,
    checkpoint: str,
    every: str | None = None,
    clock: Clock = utc_now,
) -> StreamingQuery:
    """Upsert late and revised vendor rows, and recompute indicators for the affected series."""

    def process_batch(batch: DataFrame) -> None:
        upsert_and_recompute_indicators(
            extract_price_updates(batch), bars, clock(), incremental=True
        )

    return start_foreach_batch(vendor_rows, process_batch, checkpoint, every)


def ingest_payloads(
    payloads: DataFrame,
    bars: StoredTable,
    quarantine: StoredTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Validate incoming JSON responses and upsert their bars, keeping the version from the latest response."""

    def process_batch(batch: DataFrame) -> None:
        bars.upsert(
            validate_payloads(_repartition_for_parsing(batch), quarantine).bars,
            _RESPONSE_VERSION_COLUMNS,
        )

    return start_foreach_batch(payloads, process_batch, checkpoint, every)


def ingest_payload_arrivals(
    payloads: DataFrame,
    bars: StoredTable,
    quarantine: StoredTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest responses like :func:`ingest_payloads`, using ``arrival_no`` to track which arrivals wrote each bar.

    All files for an arrival must land together. Multiple arrivals in one micro-batch are applied in order.
    """
    merge = partial(
        upsert_counting_writes, key=bars.layout.key, version=_RESPONSE_VERSION_COLUMNS
    )

    def process_batch(batch: DataFrame) -> None:
        for (arrival_no,) in sorted(batch.select("arrival_no").distinct().collect()):
            updates = validate_payloads(
                _repartition_for_parsing(
                    batch.filter(F.col("arrival_no") == arrival_no)
                ),
                quarantine,
            ).bars
            bars.merge_by_key(
                updates.withColumn("arrival_no", F.lit(arrival_no)),
                merge,
                checkpointed=True,
            )

    return start_foreach_batch(payloads, process_batch, checkpoint, every)


def _repartition_for_parsing(batch: DataFrame) -> DataFrame:
    return spread(batch, batch.rdd.getNumPartitions())
