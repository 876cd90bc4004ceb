"""DuckDB SQL equivalents of the queries in :mod:`candlemill.queries.serving`."""

from candlemill.queries.bars_sql import (
    NON_NULL_KEY_BARS,
    NON_NULL_KEY_LEGACY_BARS,
    PRICE_COLUMNS,
    RUN_TIME,
    TIMEFRAME_SETTINGS,
)

_RESOLVED_REQUESTS = f"""(
    SELECT request_id, symbol, coalesce(label, timeframe, 'daily') AS timeframe,
           coalesce(row_limit, 100) AS row_limit
    FROM series_requests LEFT JOIN {TIMEFRAME_SETTINGS} USING (period)
)"""


def _join_bars_sql(requests: str) -> str:
    return f"""(
        SELECT r.*, ts, {PRICE_COLUMNS}, 'stock_data_v2' AS source_table
        FROM {requests} r JOIN {NON_NULL_KEY_BARS} USING (symbol, timeframe)
        UNION ALL
        SELECT r.*, ts, {PRICE_COLUMNS}, 'stock_data'
        FROM {requests} r ANTI JOIN {NON_NULL_KEY_BARS} USING (symbol, timeframe)
        JOIN {NON_NULL_KEY_LEGACY_BARS} USING (symbol)
    )"""


SERVED_BARS = f"""
WITH newest AS (
    SELECT * FROM {_join_bars_sql(_RESOLVED_REQUESTS)}
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ts DESC) <= row_limit
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY ts)::INT AS bar_no,
       symbol, timeframe, ts, {PRICE_COLUMNS}, source_table
FROM newest
"""

CHART_BARS = f"""
WITH attempts AS (
    SELECT DISTINCT symbol, r.period, s.period AS used_period, label AS timeframe,
           list_position([r.period, '1d', '1h', '1w', '1m'], s.period) AS attempt
    FROM series_requests r, {TIMEFRAME_SETTINGS} s WHERE r.period IN ('1h', '1d', '1w', '1m')
), newest AS (
    SELECT * FROM {_join_bars_sql("attempts")}
    QUALIFY attempt = min(attempt) OVER (PARTITION BY symbol, period)
        AND row_number() OVER (PARTITION BY symbol, period, attempt ORDER BY ts DESC) <= 100
)
SELECT symbol, period, row_number() OVER (PARTITION BY symbol, period ORDER BY ts)::INT AS bar_no,
       used_period, timeframe, ts, {PRICE_COLUMNS}, source_table
FROM newest
"""

FETCH_SETTINGS = f"""
SELECT request_id, symbol, timeframe, coalesce(vendor_code, '1d') AS vendor_code,
       coalesce(lookback, '1y') AS lookback
FROM {_RESOLVED_REQUESTS} LEFT JOIN {TIMEFRAME_SETTINGS} ON timeframe = label
"""

WATCHED_DAILY_BARS = f"""
SELECT id, symbol, timeframe, ts, {PRICE_COLUMNS} FROM stock_data_v2
WHERE timeframe = 'daily' AND symbol IN (SELECT symbol FROM tracked_symbols WHERE watch_rank IS NOT NULL)
"""

LATEST_BARS = f"""
SELECT symbol, timeframe, row_number() OVER (PARTITION BY symbol, timeframe ORDER BY ts)::INT AS bar_no,
       ts, {PRICE_COLUMNS}
FROM (
    SELECT * FROM {NON_NULL_KEY_BARS}
    QUALIFY row_number() OVER (PARTITION BY symbol, timeframe ORDER BY ts DESC) <= 100
)
"""

RECENT_BARS = f"""
SELECT row_number() OVER (ORDER BY ts DESC, symbol)::INT AS rank, symbol, ts, {PRICE_COLUMNS},
       row_number() OVER (PARTITION BY symbol ORDER BY ts DESC)::INT AS symbol_rank,
       symbol_rank <= 5 AS top_five
FROM {NON_NULL_KEY_LEGACY_BARS} QUALIFY rank <= 50
"""

FIRST_ROWS = "SELECT id, symbol, ts, close FROM stock_data ORDER BY id LIMIT 5"

CLIENT_RECORDS = """
SELECT id, replace(strftime(ts, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS iso_timestamp,
       json_object('symbol', symbol, 'timestamp', iso_timestamp, 'timeframe', timeframe, 'open', open,
                   'high', high, 'low', low, 'close', close, 'volume', volume)::VARCHAR AS record
FROM stock_data_v2
"""

AVAILABLE_SYMBOLS = """
SELECT row_number() OVER (ORDER BY symbol NULLS LAST)::INT AS rank, symbol FROM stock_data GROUP BY symbol
"""

DATA_STATUS = """
SELECT row_number() OVER (ORDER BY count(*) DESC, symbol NULLS LAST)::INT AS rank, symbol,
       count(*) AS record_count, min(ts) AS earliest_data, max(ts) AS latest_data,
       (sum(count(*)) OVER ())::BIGINT AS total_records, true AS has_data
FROM stock_data GROUP BY symbol
"""

TABLE_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS total_records, count(*) > 0 AS has_data FROM {name}"
    for name in (
        "stock_data",
        "stock_data_v2",
        "stock_embeddings",
        "chat_messages",
        "stock_analyses",
    )
)

SERIES_COUNTS = f"""
SELECT symbol, label AS timeframe,
       (SELECT count(*) FROM stock_data_v2 b WHERE b.symbol = t.symbol AND b.timeframe = label) AS v2_rows,
       (SELECT count(*) FROM stock_data b WHERE b.symbol = t.symbol) AS v1_rows
FROM tracked_symbols t, {TIMEFRAME_SETTINGS}
"""

LOOKBACK_RANGES = f"""
WITH asked AS (
    SELECT symbol, timeframe, ts,
           unnest(['1d', '5d', '60d', '1mo', '3mo', '6mo', '1y', '2y', '5y', '10y', 'ytd', 'max']) AS period
    FROM {NON_NULL_KEY_BARS}
), judged AS (
    SELECT *,
           CASE WHEN timeframe = 'hourly' AND period IN ('1y', '2y', '5y', '10y', 'max') THEN '60d'
                ELSE period END AS used_period,
           ts <= {RUN_TIME} AND CASE used_period
               WHEN 'max' THEN true
               WHEN 'ytd' THEN ts >= TIMESTAMP '2025-01-01'
               ELSE ts > {RUN_TIME} - try_cast(replace(used_period, 'mo', ' month') AS INTERVAL)
           END AS selected
    FROM asked
)
SELECT symbol, timeframe, period, used_period, count(*) FILTER (selected) AS bar_count,
       min(ts) FILTER (selected) AS first_ts, max(ts) FILTER (selected) AS last_ts
FROM judged GROUP BY ALL
"""

LAST_YEAR_BARS = f"""
SELECT id, symbol, timeframe, ts, {PRICE_COLUMNS} FROM stock_data_v2
WHERE ts <= {RUN_TIME}
  AND ts > {RUN_TIME} - CASE WHEN timeframe = 'hourly' THEN INTERVAL 60 DAY ELSE INTERVAL 1 YEAR END
"""

SYMBOL_ACTIVITY = """
SELECT symbol, count(*) AS bar_count, avg(close) AS avg_close, sum(volume) AS total_volume,
       (SELECT count(*) FROM stock_analyses a
        WHERE a.created_at >= TIMESTAMP '2025-01-01' AND list_contains(symbols, symbol)) AS analysis_count
FROM stock_data_v2
WHERE symbol IS NOT NULL AND timeframe = 'daily' AND ts >= TIMESTAMP '2025-01-01'
GROUP BY symbol
"""
