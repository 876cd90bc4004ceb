"""Aggregate trades into OHLCV bars, and roll bars up into coarser timeframes."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.timeframes import map_lookup
from candlemill.functions.times import BAR_SIZES, CALENDAR_UNITS, bucket_start
from candlemill.operators.columns import all_not_null
from candlemill.schemas import BAR_KEY
from candlemill.session import materialize

TRADE_COLUMNS = ("tick_id", "symbol", "traded_at", "price", "quantity")
VALID_TICK_CONDITION = "symbol IS NOT NULL AND traded_at IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)"

# The coarser timeframes that each stored timeframe is rolled up into.
ROLLUPS = {"1min": ("hourly",), "hourly": ("daily",), "daily": ("weekly", "monthly")}

# A task holds all the bars it builds in memory, and each trade can open a new bar in every timeframe.
_TICKS_PER_TASK = 100_000
# A symbol is hot if its tick count exceeds this fraction of _TICKS_PER_TASK.
_HOT_SYMBOL_FRACTION = 0.1
# Bounds the size of the hot symbol broadcast. Above this limit, all symbols are treated as hot.
_MAX_HOT_SYMBOLS = 10_000


def clean_trades(ticks: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Keep ticks that have a symbol, timestamp and price, and deduplicate redelivered ticks."""
    return (
        ticks.filter(VALID_TICK_CONDITION)
        .select(*TRADE_COLUMNS, *extra_keys)
        .distinct()
    )


def build_trade_aggregates() -> list[Column]:
    """Return the expressions that aggregate trades into a bar. The feed's sequence number breaks timestamp ties."""
    return [
        F.expr("min_by(price, struct(traded_at, tick_id)) AS open"),
        F.expr("max(price) AS high"),
        F.expr("min(price) AS low"),
        F.expr("max_by(price, struct(traded_at, tick_id)) AS close"),
        F.expr("coalesce(sum(double(quantity)), 0) AS volume"),
        F.expr("count(*) AS tick_count"),
    ]


def aggregate_trades_to_bars(
    trades: DataFrame, timeframe: str, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate :func:`clean_trades` output into one bar per symbol and non-empty bucket, starting at ``ts``."""
    ts = bucket_start(F.col("traded_at"), timeframe).alias("ts")
    return (
        trades.groupBy("symbol", *extra_keys, ts)
        .agg(*build_trade_aggregates())
        .drop(*extra_keys)
    )


def resample_ticks(
    ticks: DataFrame, timeframes: Sequence[str] = BAR_SIZES
) -> DataFrame:
    """Resample ticks to several timeframes. Trades are aggregated once, into minute bars, which are then rolled up.

    Ticks are counted first, so that the number of tasks scales with the input instead of their size. Low-volume
    symbols are partitioned by symbol, which takes a single shuffle. Only hot symbols are also partitioned by time.
    """
    ticks = ticks.filter(VALID_TICK_CONDITION)
    counts = materialize(ticks.groupBy("symbol").count())
    is_hot = F.col("count") > _HOT_SYMBOL_FRACTION * _TICKS_PER_TASK
    totals = counts.agg(
        F.sum("count"), F.sum(F.when(is_hot, F.col("count"))), F.count_if(is_hot)
    ).first()
    tick_count, hot_tick_count, hot_symbol_count = (total or 0 for total in totals)
    if hot_tick_count == 0:
        return _resample_by_symbol(ticks, tick_count, timeframes)
    if hot_tick_count == tick_count or hot_symbol_count > _MAX_HOT_SYMBOLS:
        return _resample_by_time(ticks, tick_count, timeframes)

    hot_symbols = F.broadcast(counts.filter(is_hot).select("symbol"))
    cold_bars = _resample_by_symbol(
        ticks.join(hot_symbols, "symbol", "left_anti"),
        tick_count - hot_tick_count,
        timeframes,
    )
    return cold_bars.unionByName(
        _resample_by_time(
            ticks.join(hot_symbols, "symbol", "left_semi"), hot_tick_count, timeframes
        )
    )


def rollup_bars(
    bars: DataFrame, rollups: Mapping[str, Sequence[str]] = ROLLUPS
) -> DataFrame:
    """Roll stored bars up into coarser timeframes. Null values are skipped; ``bar_count`` counts all source bars."""
    source_bars = bars.filter(all_not_null(BAR_KEY) & F.col("timeframe").isin(*rollups))
    buckets = map_lookup(
        F.col("timeframe"),
        {source: _build_time_buckets(targets) for source, targets in rollups.items()},
    )
    return _downsample_bars(source_bars, buckets, F.count("*").alias("bar_count"))


def _get_num_partitions(ticks: DataFrame, tick_count: int) -> int:
    # By default, Spark sizes these partitions by their compressed input, a small fraction of their expanded size.
    return max(
        ticks.sparkSession.sparkContext.defaultParallelism,
        math.ceil(tick_count / _TICKS_PER_TASK),
    )


def _resample_by_symbol(
    ticks: DataFrame, tick_count: int, timeframes: Sequence[str]
) -> DataFrame:
    # Use fewer ticks per task: these tasks hold both trades and bars, and partitioning by symbol is uneven.
    by_symbol = ticks.repartition(_get_num_partitions(ticks, 4 * tick_count), "symbol")
    minute_bars = aggregate_trades_to_bars(clean_trades(by_symbol), "1min")
    return _downsample_bars(
        minute_bars,
        _build_time_buckets(timeframes),
        F.sum("tick_count").alias("tick_count"),
    )


def _resample_by_time(
    ticks: DataFrame, tick_count: int, timeframes: Sequence[str]
) -> DataFrame:
    num_partitions = _get_num_partitions(ticks, tick_count)
    with_minute = ticks.withColumn("_minute", bucket_start(F.col("traded_at"), "1min"))
    # Duplicate ticks fall in the same minute, so one shuffle covers both deduplication and minute aggregation.
    # A burst too large for one task needs two shuffles, which distribute it by tick and merge partial aggregates.
    if (
        with_minute.groupBy("symbol", "_minute")
        .count()
        .filter(F.col("count") > _TICKS_PER_TASK)
        .isEmpty()
    ):
        with_minute = with_minute.repartition(num_partitions, "symbol", "_minute")
    minute_bars = aggregate_trades_to_bars(
        clean_trades(with_minute, ["_minute"]), "1min", ["_minute"]
    )
    # A symbol has at most 1,440 minute bars a day. With those in one partition, only weeks and months shuffle again.
    by_day = minute_bars.withColumn("_day", F.col("ts").cast("date")).repartition(
        num_partitions, "symbol", "_day"
    )
    single_day_sizes = [size for size in timeframes if size not in CALENDAR_UNITS]
    multi_day_sizes = [size for size in timeframes if size in CALENDAR_UNITS]
    bar_dfs = [
        _downsample_bars(
            by_day,
            _build_time_buckets(sizes),
            F.sum("tick_count").alias("tick_count"),
            extra_keys,
        )
        for sizes, extra_keys in ((single_day_sizes, ["_day"]), (multi_day_sizes, []))
        if sizes
    ]
    return reduce(DataFrame.unionByName, bar_dfs)


def _build_time_buckets(timeframes: Sequence[str]) -> Column:
    ts = F.col("ts")
    return F.array(
        *(
            F.struct(F.lit(size).alias("_size"), bucket_start(ts, size).alias("_start"))
            for size in timeframes
        )
    )


def _downsample_bars(
    bars: DataFrame, buckets: Column, count_expr: Column, extra_keys: Sequence[str] = ()
) -> DataFrame:
    return (
        bars.select("*", F.inline(buckets))
        .groupBy("symbol", *extra_keys, "_size", "_start")
        .agg(
            F.expr("min_by(open, IF(open IS NULL, NULL, ts)) AS open"),
            F.expr("max(high) AS high"),
            F.expr("min(low) AS low"),
            F.expr("max_by(close, IF(close IS NULL, NULL, ts)) AS close"),
            F.expr("sum(volume) AS volume"),
            count_expr,
        )
        .drop(*extra_keys)
        .withColumnsRenamed({"_size": "timeframe", "_start": "ts"})
    )
