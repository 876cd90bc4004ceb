"""Queries that serve bar data to clients and status pages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.operators import coverage, serving
from candlemill.operators.market_context import MAX_DISPLAYED_BARS
from candlemill.operators.watch_list import WatchList
from candlemill.plans.warehouse_sql import run_sql
from candlemill.queries.settings import RUN_AT
from candlemill.schemas import BAR_KEY, OHLCV
from candlemill.sources.inputs import read_table, read_table_with_file_schema

WAREHOUSE_TABLES = (
    "stock_data",
    "stock_data_v2",
    "stock_embeddings",
    "chat_messages",
    "stock_analyses",
)

SYMBOL_ACTIVITY = """
WITH bars AS (
    SELECT symbol, count(*) AS bar_count, avg(close) AS avg_close, sum(volume) AS total_volume
    FROM stock_data_v2
    WHERE symbol IS NOT NULL AND timeframe = :timeframe AND ts >= :since
    GROUP BY symbol
), mentions AS (
    SELECT symbol, count(*) AS analysis_count
    FROM (SELECT explode(array_distinct(symbols)) AS symbol FROM stock_analyses WHERE created_at >= :since)
    GROUP BY symbol
)
SELECT symbol, bar_count, avg_close, total_volume, coalesce(analysis_count, 0) AS analysis_count
FROM bars LEFT JOIN mentions USING (symbol)
"""


def serve_series_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest bars for each series request from the main table, falling back to the legacy table."""
    return serving.serve_requests(
        read_table(spark, data_dir, "series_requests"),
        read_table(spark, data_dir, "stock_data_v2"),
        read_table(spark, data_dir, "stock_data"),
    )


def dashboard_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for each requested symbol and period, falling back to another period if it is empty."""
    return serving.chart_series(
        read_table(spark, data_dir, "series_requests"),
        read_table_with_file_schema(spark, data_dir, "stock_data_v2"),
        read_table_with_file_schema(spark, data_dir, "stock_data"),
    )


def request_fetch_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the stored timeframe, vendor code and lookback for each series request."""
    return serving.fetch_settings(read_table(spark, data_dir, "series_requests"))


def series_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full daily history for symbols on the watch list."""
    daily_bars = read_table(spark, data_dir, "stock_data_v2").filter(
        F.col("timeframe") == "daily"
    )
    return (
        WatchList(read_table(spark, data_dir, "tracked_symbols"))
        .restrict(daily_bars)
        .select("id", *BAR_KEY, *OHLCV)
    )


def latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 bars per series, numbered in chronological order."""
    bars = read_table(spark, data_dir, "stock_data_v2")
    return serving.latest_bars(bars).select(
        "symbol", "timeframe", "bar_no", "ts", *OHLCV
    )


def recent_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 50 bars across all symbols, flagging the five latest per symbol."""
    ranked_bars = serving.recent_bars(read_table(spark, data_dir, "stock_data"))
    return ranked_bars.withColumn(
        "top_five", F.col("symbol_rank") <= MAX_DISPLAYED_BARS
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the legacy table, ordered by id for a deterministic preview."""
    return (
        read_table(spark, data_dir, "stock_data")
        .select("id", "symbol", "ts", "close")
        .orderBy("id")
        .limit(5)
    )


def bar_records_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each bar in the main table as a client-facing JSON record."""
    bars = read_table(spark, data_dir, "stock_data_v2")
    return serving.add_client_records(bars).select("id", "iso_timestamp", "record")


def available_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct symbols that have bars, ranked alphabetically."""
    return coverage.available_symbols(read_table(spark, data_dir, "stock_data"))


def data_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bar count and time range for each symbol, ranked by descending count."""
    return coverage.data_status(read_table(spark, data_dir, "stock_data"))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each warehouse table."""
    return coverage.table_counts(_read_warehouse_tables(spark, data_dir))


def series_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored bars for each tracked symbol and timeframe, including empty series."""
    return coverage.series_counts(
        read_table(spark, data_dir, "tracked_symbols"),
        read_table(spark, data_dir, "stock_data_v2"),
        read_table(spark, data_dir, "stock_data"),
    )


def lookback_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bar count and time range for each series and lookback period."""
    return coverage.lookback_ranges(
        read_table(spark, data_dir, "stock_data_v2"), RUN_AT
    )


def last_year_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars within a one-year lookback, capped at 60 days for hourly series."""
    bars = read_table(spark, data_dir, "stock_data_v2").select("id", *BAR_KEY, *OHLCV)
    return coverage.filter_by_lookback(bars, "1y", RUN_AT)


def warehouse_sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-to-date daily bar statistics and analysis counts per symbol using parameterized SQL."""
    parameters = {"timeframe": "daily", "since": datetime(RUN_AT.year, 1, 1)}
    return run_sql(
        spark, SYMBOL_ACTIVITY, _read_warehouse_tables(spark, data_dir), parameters
    )


def _read_warehouse_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in WAREHOUSE_TABLES}
