"""Queries that normalize vendor feeds into standard OHLCV bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.timeframes import FETCH_SPECS
from candlemill.operators import vendor_frames
from candlemill.operators.vendor_payloads import DAILY, parse_payloads
from candlemill.plans import health, ingest
from candlemill.plans.serving import serve_stored_bars
from candlemill.queries.settings import (
    LOADED_AT,
    RUN_AT,
    create_scratch_warehouse,
    stored_bars,
)
from candlemill.schemas import OHLCV
from candlemill.session import run_concurrently
from candlemill.sources import layouts
from candlemill.sources.inputs import read_table
from candlemill.sources.warehouse import Warehouse


def ingest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one ingest request per tracked symbol and timeframe, with its vendor code and time range."""
    return vendor_frames.build_ingest_requests(
        read_table(spark, data_dir, "tracked_symbols"), RUN_AT
    )


def vendor_history_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars and indicators of every landed run, as they would appear in that run's snapshot."""
    return vendor_frames.build_history_bars(read_table(spark, data_dir, "vendor_bars"))


def vendor_intraday_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars of every intraday run, limited to the lookback window for its interval."""
    return vendor_frames.extract_intraday_bars(
        read_table(spark, data_dir, "vendor_bars")
    )


def vendor_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last year of daily bars from each symbol's latest run."""
    return vendor_frames.get_latest_run_bars(
        read_table(spark, data_dir, "vendor_bars"), FETCH_SPECS["daily"]
    )


def payload_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and rate-limit flag of each JSON response."""
    return parse_payloads(read_table(spark, data_dir, "vendor_payloads")).drop(
        "fetched_at", "bars"
    )


def json_intraday_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars from valid intraday JSON responses and quarantine the invalid responses."""
    payloads_df = read_table(spark, data_dir, "vendor_payloads").filter(
        F.col("bar_interval") != DAILY
    )
    quarantine = create_scratch_warehouse(spark, data_dir, "json-intraday").table(
        layouts.QUARANTINE
    )
    return ingest.validate_payloads(payloads_df, quarantine).bars.drop("fetched_at")


def json_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars from valid daily JSON responses and quarantine the invalid responses."""
    payloads_df = read_table(spark, data_dir, "vendor_payloads").filter(
        F.col("bar_interval") == DAILY
    )
    quarantine = create_scratch_warehouse(spark, data_dir, "json-daily").table(
        layouts.QUARANTINE
    )
    return ingest.validate_payloads(payloads_df, quarantine).bars.select(
        "payload_id", "symbol", "ts", *OHLCV
    )


def multi_symbol_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 60-minute bars for each tracked symbol from its selected vendor."""
    return _fetch_all(spark, data_dir).bars


def symbols_without_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracked symbols for which :func:`multi_symbol_ingest` found no bars, with the reason."""
    return _fetch_all(spark, data_dir).without_bars


def crawl_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one CSV snapshot per tracked series and run to the lake, and return the manifest."""
    return _run_crawl(
        spark, data_dir, create_scratch_warehouse(spark, data_dir, "crawl")
    )


def snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the snapshots, then reconcile the stored manifest with the files in the lake directory."""
    warehouse = create_scratch_warehouse(spark, data_dir, "audit")
    _run_crawl(spark, data_dir, warehouse)
    return health.audit_snapshots(
        warehouse.table(layouts.MANIFEST).read(), warehouse.lake
    )


def scheduled_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly job to ingest every tracked series via the lake, and return the main bar table."""
    warehouse = create_scratch_warehouse(spark, data_dir, "scheduled-ingest")
    _run_ingest(spark, data_dir, warehouse)
    return stored_bars(warehouse.table(layouts.BARS))


def ingest_and_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end: create both bar tables, run the hourly job, then serve every series request."""
    warehouse = create_scratch_warehouse(spark, data_dir, "ingest-and-serve")
    main_table = warehouse.table(layouts.BARS)
    legacy_table = warehouse.table(layouts.LEGACY_BARS)
    run_concurrently(spark, main_table.create, legacy_table.create)
    _run_ingest(spark, data_dir, warehouse)
    return serve_stored_bars(
        read_table(spark, data_dir, "series_requests"), main_table, legacy_table
    )


def _run_ingest(spark: SparkSession, data_dir: str, warehouse: Warehouse) -> None:
    ingest.scheduled_ingest(
        read_table(spark, data_dir, "tracked_symbols"),
        read_table(spark, data_dir, "vendor_bars"),
        LOADED_AT,
        warehouse.lake,
        warehouse.table(layouts.MANIFEST),
        warehouse.table(layouts.BARS),
        warehouse.report("stored_rows"),
    )


def _run_crawl(spark: SparkSession, data_dir: str, warehouse: Warehouse) -> DataFrame:
    symbols_df = read_table(spark, data_dir, "tracked_symbols")
    bars_df = read_table(spark, data_dir, "vendor_bars")
    return ingest.crawl_to_lake(
        symbols_df, bars_df, warehouse.lake, warehouse.table(layouts.MANIFEST)
    )


def _fetch_all(spark: SparkSession, data_dir: str) -> ingest.FetchedBars:
    return ingest.multi_symbol_ingest(
        read_table(spark, data_dir, "tracked_symbols"),
        read_table(spark, data_dir, "vendor_bars"),
        read_table(spark, data_dir, "vendor_payloads"),
        RUN_AT,
        create_scratch_warehouse(spark, data_dir, "multi-symbol").report(
            "symbols_without_bars"
        ),
    )
