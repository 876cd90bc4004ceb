"""Queries that read, validate and load objects from the data lake."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.object_keys import ANALYSIS_BUCKET, BAR_BUCKET, COIN_BUCKET
from candlemill.operators import inventory, json_objects, snapshots
from candlemill.operators.ranking import get_top_n
from candlemill.plans import health, lake_loads
from candlemill.queries.settings import (
    LOADED_AT,
    RUN_AT,
    to_comma_separated,
    create_scratch_warehouse,
    stored_bars,
)
from candlemill.schemas import OHLCV
from candlemill.session import create_workspace
from candlemill.sources import layouts
from candlemill.sources.exports import EXPORT_FORMATS, read_export, write_export
from candlemill.sources.inputs import read_table
from candlemill.sources.object_store import ObjectStore

LISTINGS = (
    (BAR_BUCKET, ""),
    (BAR_BUCKET, "ZORV/"),
    (BAR_BUCKET, "QEL"),
    (COIN_BUCKET, "ZORVIUM/"),
    (ANALYSIS_BUCKET, "analysis_202503"),
)


def lake_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the objects under each bucket and prefix in ``LISTINGS``."""
    return inventory.list_objects(_read_lake_objects(spark, data_dir), LISTINGS)


def lake_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file count, total size and latest file for each top-level folder."""
    return inventory.lake_inventory(_read_lake_objects(spark, data_dir))


def lake_file_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series and load status of each object in the bar bucket."""
    return snapshots.parse_snapshots(_read_lake_objects(spark, data_dir)).select(
        "object_key", "status", "path_symbol", "timeframe", "line_count", "bar_count"
    )


def lake_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid CSV snapshot lines into typed bars and quarantine the rest."""
    quarantine = create_scratch_warehouse(spark, data_dir, "csv-scan").table(
        layouts.QUARANTINE
    )
    return lake_loads.scan_snapshots(_read_lake_objects(spark, data_dir), quarantine)


def lake_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantine records for rejected snapshot files and dropped lines."""
    quarantine = create_scratch_warehouse(spark, data_dir, "lake-rejects").table(
        layouts.QUARANTINE
    )
    lake_loads.scan_snapshots(_read_lake_objects(spark, data_dir), quarantine)
    return quarantine.read().drop("detail")


def lake_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lake bars per series that are missing or have different values in the main table."""
    files = snapshots.parse_snapshots(_read_lake_objects(spark, data_dir))
    return snapshots.reconcile_snapshots(
        files, read_table(spark, data_dir, "stock_data_v2")
    )


def data_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the health checks and return a per-symbol comparison of the warehouse and the lake."""
    bars = read_table(spark, data_dir, "stock_data")
    return health.run_health_checks(
        bars, _read_lake_objects(spark, data_dir), create_workspace(spark, "health")
    ).symbols


def load_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert snapshots into the main bar table, overwriting only the columns each one provides."""
    warehouse = create_scratch_warehouse(spark, data_dir, "load-snapshots")
    bars = warehouse.table(layouts.BARS)
    quarantine = warehouse.table(layouts.QUARANTINE)
    lake_loads.load_snapshots(
        _read_lake_objects(spark, data_dir),
        bars,
        quarantine,
        LOADED_AT,
        warehouse.report("stored_rows"),
    )
    return stored_bars(bars)


def lake_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill both bar tables from the lake and return their union, with the table name in ``target``."""
    warehouse = create_scratch_warehouse(spark, data_dir, "backfill")
    legacy_table = warehouse.table(layouts.LEGACY_BARS)
    main_table = warehouse.table(layouts.BARS)
    quarantine = warehouse.table(layouts.QUARANTINE)
    report = warehouse.report("table_counts")
    lake_loads.backfill_from_lake(
        _read_lake_objects(spark, data_dir),
        legacy_table,
        main_table,
        quarantine,
        LOADED_AT,
        report,
    )
    legacy_bars = legacy_table.read().selectExpr(
        f"'{legacy_table.layout.name}' AS target",
        "symbol",
        "'' AS timeframe",
        "ts",
        *OHLCV,
        "created_at",
    )
    main_bars = stored_bars(main_table).selectExpr(
        f"'{main_table.layout.name}' AS target", "*"
    )
    return main_bars.unionByName(legacy_bars, allowMissingColumns=True)


def backfill_and_restate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the main bar table with lake prices and recompute indicators for the affected series."""
    warehouse = create_scratch_warehouse(spark, data_dir, "restate")
    bars = warehouse.table(layouts.BARS)
    lake_loads.backfill_and_recompute_indicators(
        _read_lake_objects(spark, data_dir),
        bars,
        warehouse.table(layouts.QUARANTINE),
        LOADED_AT,
    )
    return stored_bars(bars)


def coin_snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest market snapshots from the lake and return the typed coin table."""
    warehouse = create_scratch_warehouse(spark, data_dir, "coins")
    coins = warehouse.table(layouts.COINS)
    lake_loads.ingest_coin_snapshots(
        _read_lake_objects(spark, data_dir), coins, warehouse.table(layouts.QUARANTINE)
    )
    return coins.read()


def coin_records_on_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coin snapshots last updated on the run date."""
    coins = json_objects.filter_valid_records(
        json_objects.parse_coin_snapshots(_read_lake_objects(spark, data_dir))
    )
    return json_objects.filter_records_by_date(coins, RUN_AT.date())


def recent_analysis_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest valid analysis files. Keys contain a timestamp, so they sort chronologically."""
    files = json_objects.filter_valid_records(
        json_objects.parse_analysis_files(_read_lake_objects(spark, data_dir))
    )
    latest_files = get_top_n(files, [F.desc("object_key")], 5).select(
        "rank", *layouts.IMPORTED_ANALYSES.schema.names
    )
    return latest_files.withColumn("symbols", to_comma_separated("symbols"))


def import_analysis_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild an analysis table from all analysis files."""
    warehouse = create_scratch_warehouse(spark, data_dir, "import-analyses")
    analyses = warehouse.table(layouts.IMPORTED_ANALYSES)
    lake_loads.import_analysis_files(
        _read_lake_objects(spark, data_dir),
        analyses,
        warehouse.table(layouts.QUARANTINE),
    )
    return analyses.read().withColumn("symbols", to_comma_separated("symbols"))


def object_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all objects to a store, read them back and return their SHA-256 digests."""
    store = ObjectStore(spark, create_workspace(spark, "objects"))
    store.put(_read_lake_objects(spark, data_dir))
    return store.read().select(
        "bucket", "object_key", F.sha2("content", 256).alias("sha256")
    )


def export_formats_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the message table as CSV and JSON, then read back and union both exports."""
    messages = read_table(spark, data_dir, "chat_messages")
    location = create_workspace(spark, "exports")
    export_dfs = []
    for file_format in EXPORT_FORMATS:
        write_export(messages, location, file_format)
        export_df = read_export(spark, location, file_format, messages.schema)
        export_dfs.append(
            export_df.select(F.lit(file_format).alias("file_format"), "*")
        )
    return reduce(DataFrame.unionByName, export_dfs)


def _read_lake_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lake_objects")
