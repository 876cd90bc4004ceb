"""DuckDB SQL equivalents of the queries in :mod:`candlemill.queries.vendors`."""

from candlemill.queries.bars_sql import (
    LANDED_BARS,
    PRICE_COLUMNS,
    RUN_TIME,
    TIMEFRAME_SETTINGS,
    upsert_sql,
    add_indicators_sql,
)
from candlemill.queries.serving_sql import SERVED_BARS
from candlemill.schemas import BAR_VALUES, OHLCV


def utc_timestamp_sql(expr: str) -> str:
    """Return SQL that parses an ISO string as a UTC timestamp, regardless of the connection's time zone."""
    return rf"""CASE WHEN regexp_matches({expr}, ':\d\d(\.\d+)?[+-]\d\d')
        THEN make_timestamp(epoch_us(try_cast({expr} AS TIMESTAMPTZ))) ELSE try_cast({expr} AS TIMESTAMP) END"""


INGEST_REQUESTS = f"""
SELECT symbol, label AS timeframe, vendor_code, lookback,
       {RUN_TIME} - span AS range_start, {RUN_TIME} AS range_end
FROM tracked_symbols, {TIMEFRAME_SETTINGS}
"""

_RUN_BARS = f"""(
    SELECT symbol, label AS timeframe, run_at, ts, {PRICE_COLUMNS}
    FROM {LANDED_BARS} JOIN {TIMEFRAME_SETTINGS} ON bar_interval = vendor_code
    WHERE ts > run_at - span AND ts <= run_at
    QUALIFY row_number() OVER (PARTITION BY symbol, label, run_at, ts ORDER BY row_id DESC) = 1
)"""

HISTORY_BARS = (
    f"SELECT * FROM {add_indicators_sql(_RUN_BARS, 'symbol, timeframe, run_at')}"
)

INTRADAY_BARS = f"""
SELECT symbol, label AS bar_interval, run_at, ts, {PRICE_COLUMNS}
FROM {LANDED_BARS} b JOIN (VALUES
    ('1m', '1min', 1), ('5m', '5min', 5), ('15m', '15min', 5), ('30m', '30min', 5), ('1h', '60min', 60)
) intervals(code, label, day_count) ON b.bar_interval = code
WHERE ts > run_at - to_days(day_count) AND ts <= run_at
QUALIFY row_number() OVER (PARTITION BY symbol, label, run_at, ts ORDER BY row_id DESC) = 1
"""

_LATEST_RUN_BARS = f"""(
    SELECT * FROM {_RUN_BARS} SEMI JOIN (
        SELECT symbol, label AS timeframe, max(run_at) AS run_at
        FROM vendor_bars JOIN {TIMEFRAME_SETTINGS} ON bar_interval = vendor_code GROUP BY ALL
    ) USING (symbol, timeframe, run_at)
)"""

DAILY_BARS = f"SELECT symbol, ts, {PRICE_COLUMNS} FROM {_LATEST_RUN_BARS} WHERE timeframe = 'daily'"

INGESTED_BARS = f"""
WITH newest AS (
    SELECT * FROM ({HISTORY_BARS}) SEMI JOIN tracked_symbols USING (symbol)
    QUALIFY row_number() OVER (PARTITION BY symbol, timeframe, ts ORDER BY run_at DESC) = 1
)
SELECT * FROM {upsert_sql("newest", BAR_VALUES)}
"""

SERVED_INGESTED_BARS = f"""
WITH ingested AS ({INGESTED_BARS})
SELECT * FROM (WITH stock_data_v2 AS (FROM ingested) FROM ({SERVED_BARS}))
"""

_FIELD_VALUES = ", ".join(
    f"max(nullif(number, 'NaN')) FILTER (field = '{name}') AS {name}" for name in OHLCV
)

PARSED_PAYLOADS = f"""
WITH documents AS (
    SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload END::JSON AS document FROM vendor_payloads
), responses AS (
    SELECT *, json_extract(document, '/Time Series (' || bar_interval || ')') AS series,
           json_keys(document) AS members
    FROM documents
), entries AS (
    SELECT payload_id, unnest(json_keys(series)) AS name, unnest(json_extract(series, '$.*')) AS entry
    FROM responses
), labelled AS (
    SELECT payload_id, name, unnest(json_keys(entry)) AS label,
           unnest(json_extract_string(entry, '$.*')) AS cell
    FROM entries
), fields AS (
    SELECT payload_id, {utc_timestamp_sql("name")} AS ts, split_part(label, '. ', 2) AS field,
           try_cast(cell AS DOUBLE) AS number,
           ts IS NULL OR json_type(entry) != 'OBJECT' OR NOT contains(label, '. ')
               OR (cell IS NOT NULL AND number IS NULL) AS flawed
    FROM entries LEFT JOIN labelled USING (payload_id, name)
), verdicts AS (
    SELECT payload_id, symbol, bar_interval, fetched_at,
           CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
                WHEN bar_interval != 'Daily' AND list_contains(members, 'Error Message') THEN 'error'
                WHEN bar_interval != 'Daily' AND list_contains(members, 'Information') THEN 'information'
                WHEN series IS NULL THEN 'missing_series'
                WHEN len(json_keys(series)) = 0 THEN 'empty_series'
                WHEN flawed THEN 'bad_value'
                ELSE 'ok' END AS status,
           coalesce(contains(json_extract_string(document, '$.Note'), 'API call frequency'), false)
               AS rate_limited,
           CASE WHEN status = 'ok' THEN len(json_keys(series)) ELSE 0 END AS bar_count
    FROM responses
    LEFT JOIN (SELECT payload_id, bool_or(flawed) AS flawed FROM fields GROUP BY ALL) USING (payload_id)
), payload_bars AS (
    SELECT payload_id, symbol, bar_interval, fetched_at, ts, {_FIELD_VALUES}
    FROM verdicts JOIN fields USING (payload_id) WHERE status = 'ok' GROUP BY ALL
)"""

PAYLOAD_STATUSES = f"{PARSED_PAYLOADS} SELECT * EXCLUDE (fetched_at) FROM verdicts"

JSON_INTRADAY_BARS = f"""{PARSED_PAYLOADS}
SELECT * EXCLUDE (fetched_at) FROM payload_bars WHERE bar_interval != 'Daily'
"""

JSON_DAILY_BARS = f"""{PARSED_PAYLOADS}
SELECT * EXCLUDE (fetched_at, bar_interval) FROM payload_bars WHERE bar_interval = 'Daily'
"""

_FETCHED_BARS_CTES = f"""{PARSED_PAYLOADS}, chosen AS (
    SELECT symbol, CASE WHEN data_source = 'json' AND has_api_key THEN 'json' ELSE 'frame' END AS source
    FROM tracked_symbols
), newest_responses AS (
    SELECT * FROM verdicts WHERE bar_interval = '60min'
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, payload_id DESC) = 1
), offered AS (
    SELECT symbol, ts, 'frame' AS source, {PRICE_COLUMNS} FROM {_LATEST_RUN_BARS} WHERE timeframe = 'hourly'
    UNION ALL
    SELECT symbol, ts, 'json', {PRICE_COLUMNS} FROM payload_bars SEMI JOIN newest_responses USING (payload_id)
)"""

SELECTED_VENDOR_BARS = f"{_FETCHED_BARS_CTES} SELECT * FROM offered SEMI JOIN chosen USING (symbol, source)"

SYMBOLS_WITHOUT_BARS = f"""{_FETCHED_BARS_CTES}
SELECT symbol, source,
       CASE WHEN source = 'json' THEN coalesce(status, 'not_fetched')
            WHEN symbol IN (SELECT symbol FROM vendor_bars WHERE bar_interval = '1h') THEN 'empty_fetch'
            ELSE 'not_fetched' END AS reason
FROM chosen ANTI JOIN offered USING (symbol, source) LEFT JOIN newest_responses USING (symbol)
"""
