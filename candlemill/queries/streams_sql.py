"""DuckDB SQL batch queries that reproduce the final output of :mod:`candlemill.queries.streams`."""

from candlemill.queries.assistant_sql import NEW_ANALYSES, NEW_MESSAGES
from candlemill.queries.bars_sql import (
    TRADE_AGGREGATES,
    LATEST_VENDOR_PRICES,
    PRICE_COLUMNS,
    TRADES,
    upsert_and_recompute_sql,
)
from candlemill.queries.vendors_sql import PARSED_PAYLOADS

BARS_RECOMPUTED_FROM_VENDOR = upsert_and_recompute_sql(LATEST_VENDOR_PRICES)

LATEST_PAYLOAD_BARS = f"""{PARSED_PAYLOADS}
SELECT symbol, bar_interval, ts, {PRICE_COLUMNS}, fetched_at, payload_id FROM payload_bars
QUALIFY row_number() OVER (
    PARTITION BY symbol, bar_interval, ts ORDER BY fetched_at DESC, payload_id DESC
) = 1
"""

HOURLY_BARS = f"SELECT symbol, date_trunc('hour', traded_at) AS ts, {TRADE_AGGREGATES} FROM {TRADES} GROUP BY ALL"

CLOSED_BARS = f"""
SELECT symbol, ts, {TRADE_AGGREGATES}
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, traded_at) AS ts, ts + INTERVAL 65 MINUTE AS deadline
    FROM {TRADES}
)
WHERE received_at < deadline AND deadline <= (SELECT max(received_at) FROM trade_ticks)
GROUP BY ALL
"""

CHAT_ACTIVITY = f"""
WITH said AS (
    SELECT chat_id, count(*) AS messages, count(*) FILTER (is_bot) AS answers, max(created_at) AS last_message_at
    FROM (SELECT * FROM chat_messages UNION ALL BY NAME {NEW_MESSAGES}) GROUP BY chat_id
), saved AS (
    SELECT chat_id, count(*) AS analyses
    FROM (SELECT chat_id FROM stock_analyses UNION ALL SELECT chat_id FROM ({NEW_ANALYSES})) GROUP BY chat_id
)
SELECT chat_id, coalesce(messages, 0) AS message_count, coalesce(answers, 0) AS bot_count,
       coalesce(analyses, 0) AS analysis_count, last_message_at
FROM said FULL JOIN saved USING (chat_id) WHERE chat_id IS NOT NULL
"""
