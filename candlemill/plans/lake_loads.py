"""Load data lake objects into warehouse tables."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.object_keys import ANALYSIS_BUCKET, COIN_BUCKET
from candlemill.functions.times import timestamp_literal
from candlemill.operators import json_objects
from candlemill.operators.coverage import stored_rows, table_counts
from candlemill.operators.merge import upsert_supplied_columns
from candlemill.operators.snapshots import (
    parse_snapshots,
    extract_snapshot_bars,
    extract_snapshot_prices,
    get_snapshot_rejects,
)
from candlemill.plans.bar_updates import upsert_and_recompute_indicators
from candlemill.schemas import SERIES_KEY
from candlemill.session import materialize, run_concurrently
from candlemill.sources.object_folders import read_bucket_folders
from candlemill.sources.published import publish_rows
from candlemill.sources.quarantine import write_to_quarantine
from candlemill.sources.stored_table import StoredTable


def scan_snapshots(objects: DataFrame, quarantine: StoredTable) -> DataFrame:
    """Parse all snapshots into typed bars, quarantining rejected files and rows."""
    snapshots = materialize(parse_snapshots(objects))
    write_to_quarantine(quarantine, get_snapshot_rejects(snapshots))
    return extract_snapshot_bars(snapshots).drop("supplied")


def upsert_snapshots(
    objects: DataFrame, bars: StoredTable, quarantine: StoredTable, loaded_at: datetime
) -> DataFrame:
    """Upsert snapshots into the main table, updating only the columns in each snapshot's header.

    Returns the loaded rows.
    """
    snapshots = materialize(parse_snapshots(objects))
    updates = extract_snapshot_bars(snapshots)
    created_at = timestamp_literal(loaded_at)
    run_concurrently(
        bars.spark,
        lambda: write_to_quarantine(
            quarantine, get_snapshot_rejects(snapshots), refused_by=[bars]
        ),
        lambda: bars.merge_by_key(
            updates,
            partial(upsert_supplied_columns, created_at=created_at),
            checkpointed=True,
        ),
    )
    return updates


def load_snapshots(
    objects: DataFrame,
    bars: StoredTable,
    quarantine: StoredTable,
    loaded_at: datetime,
    report_path: str,
) -> DataFrame:
    """Run :func:`upsert_snapshots`, then publish and return the stored row count per loaded series."""
    loaded_bars = upsert_snapshots(objects, bars, quarantine, loaded_at)
    return publish_rows(
        stored_rows(loaded_bars.select(*SERIES_KEY).distinct(), bars.read()),
        report_path,
    )


def backfill_from_lake(
    objects: DataFrame,
    legacy_table: StoredTable,
    main_table: StoredTable,
    quarantine: StoredTable,
    loaded_at: datetime,
    report_path: str,
) -> DataFrame:
    """Backfill both bar tables with prices from the lake, then publish and return their row counts.

    Existing indicators are preserved. The snapshots are parsed once and reused for all outputs.
    """
    snapshots = materialize(parse_snapshots(objects))
    updates = extract_snapshot_prices(snapshots).withColumn(
        "created_at", timestamp_literal(loaded_at)
    )
    run_concurrently(
        main_table.spark,
        lambda: write_to_quarantine(
            quarantine,
            get_snapshot_rejects(snapshots),
            refused_by=[legacy_table, main_table],
        ),
        lambda: legacy_table.upsert_bars(updates, checkpointed=True),
        lambda: main_table.upsert_bars(updates, checkpointed=True),
    )
    return publish_rows(
        table_counts(
            {table.layout.name: table.read() for table in (legacy_table, main_table)}
        ),
        report_path,
    )


def backfill_and_recompute_indicators(
    objects: DataFrame, bars: StoredTable, quarantine: StoredTable, loaded_at: datetime
) -> None:
    """Backfill the main table with prices from the lake and recompute indicators for the affected series."""
    snapshots = materialize(parse_snapshots(objects))
    run_concurrently(
        bars.spark,
        lambda: write_to_quarantine(
            quarantine, get_snapshot_rejects(snapshots), refused_by=[bars]
        ),
        lambda: upsert_and_recompute_indicators(
            extract_snapshot_prices(snapshots), bars, loaded_at
        ),
    )


def ingest_coin_snapshots(
    objects: DataFrame, coins: StoredTable, quarantine: StoredTable
) -> None:
    """Append coin snapshots not already in the table and quarantine invalid objects."""
    _append_new_records(json_objects.parse_coin_snapshots(objects), coins, quarantine)


def import_analysis_files(
    objects: DataFrame, analyses: StoredTable, quarantine: StoredTable
) -> None:
    """Append analysis files not already in the table and quarantine those that cannot be parsed."""
    _append_new_records(
        json_objects.parse_analysis_files(objects), analyses, quarantine
    )


def import_json_folder(
    root_dir: str, coins: StoredTable, analyses: StoredTable, quarantine: StoredTable
) -> DataFrame:
    """Load the coin snapshots and analysis files under ``<root_dir>/<bucket>/`` and return each file's status.

    Files without a ``.json`` extension are ``skipped``. The rest are either ``loaded``, reported with their main
    columns from the target table, or ``rejected``. The import is idempotent.
    """
    objects = read_bucket_folders(coins.spark, root_dir)
    ingest_coin_snapshots(objects, coins, quarantine)
    import_analysis_files(objects, analyses, quarantine)

    def read_loaded_records(
        table: StoredTable, bucket: str, *columns: str
    ) -> DataFrame:
        return table.read().selectExpr(
            f"'{bucket}' AS bucket", "object_key", "'loaded' AS status", *columns
        )

    loaded_records = read_loaded_records(
        coins, COIN_BUCKET, "id", "current_price", "last_updated"
    ).unionByName(
        read_loaded_records(
            analyses, ANALYSIS_BUCKET, "title", "content", "symbols", "created_at"
        ),
        allowMissingColumns=True,
    )
    files = objects.select(
        "bucket", "object_key", F.col("size_bytes").alias("file_bytes")
    )
    fallback_status = F.when(
        F.col("object_key").endswith(".json"), "rejected"
    ).otherwise("skipped")
    return files.join(loaded_records, ["bucket", "object_key"], "left").withColumn(
        "status", F.coalesce("status", fallback_status)
    )


def _append_new_records(
    parsed: DataFrame, table: StoredTable, quarantine: StoredTable
) -> None:
    parsed = materialize(parsed)
    run_concurrently(
        table.spark,
        lambda: write_to_quarantine(
            quarantine, json_objects.get_rejected_records(parsed, table.layout.name)
        ),
        lambda: table.append_new(json_objects.filter_valid_records(parsed)),
    )
