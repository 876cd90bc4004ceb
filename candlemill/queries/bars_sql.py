"""DuckDB reference queries for :mod:`candlemill.queries.bars`, plus SQL fragments shared with other modules."""

from collections.abc import Sequence

from candlemill.schemas import BAR_VALUES, INDICATORS, OHLCV, PRICES

PRICE_COLUMNS = ", ".join(OHLCV)
INDICATOR_COLUMNS = ", ".join(INDICATORS)
LOAD_TIME = "TIMESTAMP '2025-03-15 00:00:00'"
RUN_TIME = "TIMESTAMP '2025-03-14 21:00:00'"

NON_NULL_KEY_BARS = "(SELECT * FROM stock_data_v2 WHERE symbol IS NOT NULL AND timeframe IS NOT NULL AND ts IS NOT NULL)"
NON_NULL_KEY_LEGACY_BARS = (
    "(SELECT * FROM stock_data WHERE symbol IS NOT NULL AND ts IS NOT NULL)"
)

TIMEFRAME_SETTINGS = """(
    SELECT * FROM (VALUES
        ('hourly', '1h', '1h', '60d', INTERVAL 60 DAY),
        ('daily', '1d', '1d', '1y', INTERVAL 1 YEAR),
        ('weekly', '1wk', '1w', '5y', INTERVAL 5 YEAR),
        ('monthly', '1mo', '1m', '10y', INTERVAL 10 YEAR)
    ) settings(label, vendor_code, period, lookback, span)
)"""

LANDED_BARS = f"""(
    SELECT row_id, symbol, bar_interval, run_at, coalesce(bar_datetime, bar_date) AS ts,
           {", ".join(f"CASE WHEN NOT isnan({name}) THEN {name} END AS {name}" for name in PRICES)},
           volume::DOUBLE AS volume
    FROM vendor_bars
)"""

LATEST_VENDOR_PRICES = f"""(
    SELECT symbol, label AS timeframe, ts, {PRICE_COLUMNS}
    FROM {LANDED_BARS} JOIN {TIMEFRAME_SETTINGS} ON bar_interval = vendor_code
    WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, label, ts ORDER BY run_at DESC, row_id DESC) = 1
)"""

TRADES = """(
    SELECT DISTINCT * FROM trade_ticks
    WHERE symbol IS NOT NULL AND traded_at IS NOT NULL AND NOT isnan(price)
)"""

TRADE_AGGREGATES = """
    first(price ORDER BY traded_at, tick_id) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY traded_at, tick_id) AS close, sum(coalesce(quantity, 0))::DOUBLE AS volume,
    count(*) AS tick_count
"""


def add_indicators_sql(bars: str, partition_by: str = "symbol, timeframe") -> str:
    """Build a subquery that adds the seven indicators to ``bars``, each computed over a single window frame."""
    window_spec = f"PARTITION BY {partition_by} ORDER BY ts"

    def aggregate_full_window(agg_func: str, column: str, window_size: int) -> str:
        over_clause = f"OVER ({window_spec} ROWS {window_size - 1} PRECEDING)"
        return f"CASE WHEN count({column}) {over_clause} = {window_size} THEN {agg_func}({column}) {over_clause} END"

    return f"""(
        WITH filled AS (
            SELECT *, last_value(close IGNORE NULLS) OVER ({window_spec}) AS known_close,
                   last_value(volume IGNORE NULLS) OVER ({window_spec}) AS known_volume
            FROM {bars}
        ), changes AS (
            SELECT * EXCLUDE (known_close, known_volume),
                   {aggregate_full_window("avg", "close", 20)} AS sma_20,
                   {aggregate_full_window("avg", "close", 50)} AS sma_50,
                   {aggregate_full_window("avg", "close", 200)} AS sma_200,
                   (known_close / nullif(lag(known_close) OVER ({window_spec}), 0) - 1) * 100 AS daily_return,
                   (known_volume / nullif(lag(known_volume) OVER ({window_spec}), 0) - 1) * 100 AS volume_change
            FROM filled
        )
        SELECT * EXCLUDE (volume_change), {aggregate_full_window("stddev_samp", "daily_return", 10)} AS volatility_10d,
               volume_change, close / nullif(sma_50, 0) AS rs_50
        FROM changes
    )"""


def upsert_sql(updates: str, update_columns: Sequence[str]) -> str:
    """Build a subquery for the main table after upserting ``update_columns`` from ``updates`` (unique by key)."""
    select_list = ", ".join(
        (
            f"CASE WHEN u.ts IS NULL THEN s.{name} ELSE u.{name} END AS {name}"
            if name in update_columns
            else f"s.{name}"
        )
        for name in BAR_VALUES
    )
    return f"""(
        SELECT symbol, timeframe, ts, {select_list}, coalesce(s.created_at, {LOAD_TIME}) AS created_at
        FROM {NON_NULL_KEY_BARS} s FULL JOIN {updates} u USING (symbol, timeframe, ts)
    )"""


def upsert_and_recompute_sql(updates: str) -> str:
    """Build a query for the main table after upserting prices and recomputing indicators for affected series."""
    affected_prices = f"(SELECT * EXCLUDE ({INDICATOR_COLUMNS}) FROM merged SEMI JOIN updates USING (symbol, timeframe))"
    return f"""
        WITH updates AS {updates}, merged AS {upsert_sql("updates", OHLCV)}
        SELECT * FROM merged ANTI JOIN updates USING (symbol, timeframe)
        UNION ALL BY NAME
        SELECT * FROM {add_indicators_sql(affected_prices)}
    """


RESAMPLED_TICKS = f"""
SELECT symbol, timeframe, time_bucket(width, traded_at) AS ts, {TRADE_AGGREGATES}
FROM {TRADES}, (VALUES
    ('1min', INTERVAL 1 MINUTE), ('5min', INTERVAL 5 MINUTE), ('15min', INTERVAL 15 MINUTE),
    ('30min', INTERVAL 30 MINUTE), ('hourly', INTERVAL 1 HOUR), ('daily', INTERVAL 1 DAY),
    ('weekly', INTERVAL 7 DAY), ('monthly', INTERVAL 1 MONTH)
) sizes(timeframe, width)
GROUP BY ALL
"""

ROLLED_UP_BARS = f"""
SELECT symbol, target AS timeframe, date_trunc(unit, b.ts)::TIMESTAMP AS ts,
       first(open ORDER BY b.ts) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY b.ts) FILTER (close IS NOT NULL) AS close, sum(volume) AS volume,
       count(*) AS bar_count
FROM {NON_NULL_KEY_BARS} b JOIN (VALUES
    ('1min', 'hourly', 'hour'), ('hourly', 'daily', 'day'),
    ('daily', 'weekly', 'week'), ('daily', 'monthly', 'month')
) rollups(finer, target, unit) ON b.timeframe = finer
GROUP BY 1, 2, 3
"""

LATEST_HOURLY_INDICATORS = f"""
WITH hourly AS (
    SELECT symbol, date_trunc('hour', traded_at) AS ts, {TRADE_AGGREGATES} FROM {TRADES} GROUP BY ALL
), newest AS (
    SELECT * FROM {add_indicators_sql("hourly", "symbol")}
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) <= 100
)
SELECT symbol, ts, row_number() OVER (PARTITION BY symbol ORDER BY ts)::INT AS bar_no,
       {PRICE_COLUMNS}, {INDICATOR_COLUMNS}
FROM newest
"""

BAR_INDICATORS = f"""
SELECT * FROM {add_indicators_sql(f"(SELECT symbol, timeframe, ts, close, volume FROM {NON_NULL_KEY_BARS})")}
"""

BAR_FEATURES = f"""
SELECT symbol, ts, dayofweek(ts)::INT AS day_of_week, hour(ts)::INT AS hour,
       daily_return AS price_change_pct, volume_change AS volume_change_pct
FROM {add_indicators_sql(NON_NULL_KEY_LEGACY_BARS, "symbol")}
"""

LEGACY_BARS_WITH_VENDOR_PRICES = f"""
WITH updates AS (
    SELECT *, list_position(['1d', '1h', '1mo', '1wk'], bar_interval) AS precedence FROM {LANDED_BARS}
    WHERE ts IS NOT NULL AND precedence > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY precedence DESC, run_at DESC, row_id DESC) = 1
)
SELECT symbol, ts, u.open, u.high, u.low, u.close, u.volume, coalesce(created_at, {LOAD_TIME}) AS created_at
FROM updates u LEFT JOIN stock_data USING (symbol, ts)
UNION ALL
SELECT symbol, ts, {PRICE_COLUMNS}, created_at FROM {NON_NULL_KEY_LEGACY_BARS} ANTI JOIN updates USING (symbol, ts)
"""

BARS_WITH_VENDOR_PRICES = f"SELECT * FROM {upsert_sql(LATEST_VENDOR_PRICES, OHLCV)}"

RELABELLED_BARS = f"""
SELECT symbol, coalesce(label, b.timeframe) AS timeframe, ts, {PRICE_COLUMNS}, {INDICATOR_COLUMNS},
       first_value(created_at) OVER (same_bar ORDER BY label NULLS FIRST) AS created_at
FROM {NON_NULL_KEY_BARS} b LEFT JOIN {TIMEFRAME_SETTINGS} ON b.timeframe = vendor_code
WINDOW same_bar AS (PARTITION BY symbol, coalesce(label, b.timeframe), ts)
QUALIFY row_number() OVER (same_bar ORDER BY label NULLS LAST) = 1
"""
