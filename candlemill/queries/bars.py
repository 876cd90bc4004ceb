"""Queries that build bars, compute indicators and update the stored bar tables."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import momentum, resample
from candlemill.operators.columns import all_not_null
from candlemill.operators.indicators import add_bar_features, add_indicators
from candlemill.operators.series import NO_SPLIT
from candlemill.operators.serving import latest_bars
from candlemill.plans import bar_updates
from candlemill.queries.settings import LOADED_AT, create_scratch_warehouse, stored_bars
from candlemill.schemas import BAR_KEY, BAR_VALUES, LEGACY_BAR_KEY, OHLCV
from candlemill.sources import layouts
from candlemill.sources.inputs import read_table


def resample_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample trades into bars for every timeframe from one minute to one month."""
    return resample.resample_ticks(read_table(spark, data_dir, "trade_ticks"))


def rollup_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up finer-grained stored bars into hourly, daily, weekly and monthly bars."""
    return resample.rollup_bars(read_table(spark, data_dir, "stock_data_v2"))


def latest_hourly_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw trades into hourly bars and return the latest 100 per symbol, with indicators."""
    trades = resample.clean_trades(read_table(spark, data_dir, "trade_ticks"))
    # No need to split the series: a symbol has at most 8,784 hourly bars per year, regardless of trade volume.
    hourly_bars = add_indicators(
        resample.aggregate_trades_to_bars(trades, "hourly"), ["symbol"], NO_SPLIT
    )
    return latest_bars(hourly_bars, ["symbol"]).select(
        "symbol", "ts", "bar_no", *BAR_VALUES
    )


def bar_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven indicators for each series in the main table, ignoring stored indicator values."""
    bars = read_table(spark, data_dir, "stock_data_v2").filter(all_not_null(BAR_KEY))
    return add_indicators(bars.select(*BAR_KEY, "close", "volume"))


def momentum_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar RSI and 12/26/9 MACD over the full history of each series in the main table."""
    return momentum.momentum_indicators(
        read_table(spark, data_dir, "stock_data_v2").filter(all_not_null(BAR_KEY))
    )


def bar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day of week, hour and percent change features for each legacy bar."""
    bars = read_table(spark, data_dir, "stock_data").filter(
        all_not_null(LEGACY_BAR_KEY)
    )
    return add_bar_features(bars.select(*LEGACY_BAR_KEY, "close", "volume")).drop(
        "close", "volume"
    )


def upsert_bars_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert vendor bars of all timeframes into the legacy bar table and return the updated table."""
    warehouse = create_scratch_warehouse(spark, data_dir, "upsert-legacy")
    bars = warehouse.table(layouts.LEGACY_BARS)
    quarantine = warehouse.table(layouts.QUARANTINE)
    bar_updates.upsert_vendor_prices(
        read_table(spark, data_dir, "vendor_bars"), bars, quarantine, LOADED_AT
    )
    return bars.read().select(*LEGACY_BAR_KEY, *OHLCV, "created_at")


def upsert_ohlcv_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert vendor prices into the main bar table, preserving its indicators, and return the updated table."""
    warehouse = create_scratch_warehouse(spark, data_dir, "upsert-prices")
    bars = warehouse.table(layouts.BARS)
    quarantine = warehouse.table(layouts.QUARANTINE)
    bar_updates.upsert_vendor_prices(
        read_table(spark, data_dir, "vendor_bars"), bars, quarantine, LOADED_AT
    )
    return stored_bars(bars)


def relabel_timeframes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize vendor codes to timeframe labels in the main bar table and return the updated table."""
    warehouse = create_scratch_warehouse(spark, data_dir, "relabel")
    bars = warehouse.table(layouts.BARS)
    bar_updates.relabel_timeframes(bars, warehouse.table(layouts.QUARANTINE))
    return stored_bars(bars)
