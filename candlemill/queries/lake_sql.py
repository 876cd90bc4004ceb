"""DuckDB SQL equivalents of the queries in :mod:`candlemill.queries.lake`."""

from candlemill.operators.json_objects import COIN_SNAPSHOT_SCHEMA
from candlemill.queries.bars_sql import (
    NON_NULL_KEY_BARS,
    NON_NULL_KEY_LEGACY_BARS,
    LOAD_TIME,
    PRICE_COLUMNS,
    upsert_and_recompute_sql,
    upsert_sql,
)
from candlemill.queries.vendors_sql import utc_timestamp_sql
from candlemill.schemas import BAR_VALUES, OHLCV

LISTED_OBJECTS = """
SELECT bucket, prefix, object_key, size_bytes, last_modified
FROM lake_objects JOIN (VALUES
    ('stock-data', ''), ('stock-data', 'ZORV/'), ('stock-data', 'QEL'),
    ('coin-data', 'ZORVIUM/'), ('analyses', 'analysis_202503')
) listings(bucket, prefix) USING (bucket)
WHERE starts_with(object_key, prefix)
"""

FOLDER_INVENTORY = """
SELECT bucket, split_part(object_key, '/', 1) AS folder, count(*) AS file_count,
       sum(size_bytes)::BIGINT AS total_bytes,
       first(object_key ORDER BY last_modified DESC, object_key) AS latest_key,
       max(last_modified) AS latest_modified, any_value(in_bucket) AS bucket_objects
FROM (SELECT *, count(*) OVER (PARTITION BY bucket) AS in_bucket FROM lake_objects)
WHERE contains(object_key, '/')
GROUP BY 1, 2
"""

WAREHOUSE_LAKE_COMPARISON = f"""
WITH warehouse AS (
    SELECT symbol, count(*) AS record_count, min(ts) AS earliest, max(ts) AS latest
    FROM stock_data WHERE symbol IS NOT NULL GROUP BY symbol
), lake AS (
    SELECT folder AS symbol, * FROM ({FOLDER_INVENTORY}) WHERE bucket = 'stock-data'
)
SELECT symbol, coalesce(record_count, 0) AS record_count, earliest, latest,
       (epoch_us(latest) - epoch_us(earliest)) // 1000000 AS span_seconds,
       coalesce(file_count, 0) AS file_count, coalesce(total_bytes, 0) AS total_bytes,
       latest_key, latest_modified, (SELECT count(*) FROM stock_data) AS total_records,
       (SELECT count(*) FROM lake_objects WHERE bucket = 'stock-data') AS total_objects
FROM warehouse FULL JOIN lake USING (symbol)
"""


def _csv_field_sql(name: str) -> str:
    return f"nullif(cells[list_position(header, '{name}')], '')"


_NUMERIC_COLUMNS = ", ".join(
    f"CASE WHEN isfinite(try_cast({_csv_field_sql(name)} AS DOUBLE)) THEN try_cast({_csv_field_sql(name)} AS DOUBLE) END AS {name}"
    for name in BAR_VALUES
)
_INVALID_NUMBER_CONDITION = " OR ".join(
    f"({_csv_field_sql(name)} IS NOT NULL AND try_cast({_csv_field_sql(name)} AS DOUBLE) IS NULL)"
    for name in OHLCV
)

_PARSED_SNAPSHOTS = rf"""
WITH files AS (
    SELECT object_key, string_split(object_key, '/') AS segments,
           list_filter(string_split_regex(content, '\r?\n'), lambda line: line != '') AS texts,
           string_split(texts[1], ',') AS header,
           CASE WHEN len(segments) = 2 THEN 'daily' ELSE segments[2] END AS timeframe
    FROM lake_objects
    WHERE bucket = 'stock-data' AND ends_with(object_key, '.csv') AND contains(object_key, '/')
), split_lines AS (
    SELECT * EXCLUDE (texts), string_split(unnest(texts[2:]), ',') AS cells,
           unnest(range(1, len(texts)))::INT AS line_no
    FROM files
), lines AS (
    SELECT object_key, line_no,
           CASE WHEN list_contains(header, 'symbol') THEN {_csv_field_sql("symbol")} ELSE segments[1] END AS symbol,
           timeframe, {utc_timestamp_sql(_csv_field_sql("timestamp"))} AS ts, {_NUMERIC_COLUMNS}, header,
           {_csv_field_sql("timestamp")} IS NOT NULL AND ts IS NULL AS bad_time, {_INVALID_NUMBER_CONDITION} AS bad_number
    FROM split_lines
), rejected AS (
    SELECT object_key,
           CASE WHEN NOT bool_or(list_contains(header, 'timestamp')) THEN 'no_timestamp_column'
                WHEN bool_or(bad_time) THEN 'unreadable_timestamp'
                WHEN bool_or(bad_number) THEN 'unreadable_number' END AS reason
    FROM lines GROUP BY object_key HAVING reason IS NOT NULL
), lake_bars AS (
    SELECT * EXCLUDE (bad_time, bad_number) FROM lines ANTI JOIN rejected USING (object_key)
    WHERE symbol IS NOT NULL AND ts IS NOT NULL
)"""

SNAPSHOT_BARS = f"{_PARSED_SNAPSHOTS} SELECT * EXCLUDE (header) FROM lake_bars"

SNAPSHOT_STATUSES = f"""{_PARSED_SNAPSHOTS}
SELECT object_key,
       CASE WHEN texts IS NULL THEN 'skipped' WHEN len(texts) < 2 THEN 'empty'
            WHEN reason IS NOT NULL THEN 'rejected' ELSE 'loaded' END AS status,
       segments[1] AS path_symbol, timeframe, len(texts[2:]) AS line_count, coalesce(bars, 0) AS bar_count
FROM lake_objects
LEFT JOIN files USING (object_key)
LEFT JOIN rejected USING (object_key)
LEFT JOIN (SELECT object_key, count(*) AS bars FROM lake_bars GROUP BY object_key) USING (object_key)
WHERE bucket = 'stock-data'
"""

SNAPSHOT_REJECTS = f"""{_PARSED_SNAPSHOTS}
SELECT 'snapshot_files' AS origin, object_key AS item, reason FROM rejected
UNION ALL
SELECT 'snapshot_lines', object_key || ':' || line_no,
       CASE WHEN ts IS NULL THEN 'empty_timestamp' ELSE 'empty_symbol' END
FROM lines ANTI JOIN rejected USING (object_key) WHERE symbol IS NULL OR ts IS NULL
"""


def _latest_lake_bars_sql(key: str) -> str:
    return f"""(
        SELECT * FROM ({SNAPSHOT_BARS})
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY object_key DESC, line_no DESC) = 1
    )"""


_LATEST_COLUMN_VALUES = ", ".join(
    f"last([{name}] ORDER BY object_key, line_no) FILTER (list_contains(header, '{name}')) AS {name}"
    for name in BAR_VALUES
)

BARS_WITH_SNAPSHOT_COLUMNS = f"""{_PARSED_SNAPSHOTS}
SELECT symbol, timeframe, ts,
       {", ".join(f"coalesce(u.{name}, [s.{name}])[1] AS {name}" for name in BAR_VALUES)},
       coalesce(created_at, {LOAD_TIME}) AS created_at
FROM {NON_NULL_KEY_BARS} s
FULL JOIN (SELECT symbol, timeframe, ts, {_LATEST_COLUMN_VALUES} FROM lake_bars GROUP BY ALL) u
USING (symbol, timeframe, ts)
"""

BACKFILLED_TABLES = f"""
WITH legacy_updates AS {_latest_lake_bars_sql("symbol, ts")}
SELECT 'stock_data_v2' AS target, * FROM {upsert_sql(_latest_lake_bars_sql("symbol, timeframe, ts"), OHLCV)}
UNION ALL BY NAME
SELECT 'stock_data' AS target, symbol, '' AS timeframe, ts, u.open, u.high, u.low, u.close, u.volume,
       coalesce(created_at, {LOAD_TIME}) AS created_at
FROM legacy_updates u LEFT JOIN stock_data USING (symbol, ts)
UNION ALL BY NAME
SELECT 'stock_data' AS target, symbol, '' AS timeframe, ts, {PRICE_COLUMNS}, created_at
FROM {NON_NULL_KEY_LEGACY_BARS} ANTI JOIN legacy_updates USING (symbol, ts)
"""

BARS_RECOMPUTED_FROM_LAKE = upsert_and_recompute_sql(
    _latest_lake_bars_sql("symbol, timeframe, ts")
)

SNAPSHOT_RECONCILIATION = f"""
WITH compared AS (
    SELECT symbol, timeframe, count(*) AS lake_bars, count(*) FILTER (id IS NULL) AS missing_bars,
           count(id) FILTER ({" OR ".join(f"u.{name} IS DISTINCT FROM s.{name}" for name in OHLCV)})
               AS changed_bars
    FROM {_latest_lake_bars_sql("symbol, timeframe, ts")} u LEFT JOIN stock_data_v2 s USING (symbol, timeframe, ts)
    GROUP BY ALL
)
SELECT compared.*, lake_bars - missing_bars - changed_bars AS equal_bars, coalesce(held, 0) AS stored_bars
FROM compared
LEFT JOIN (SELECT symbol, timeframe, count(ts) AS held FROM stock_data_v2 GROUP BY ALL)
USING (symbol, timeframe)
"""


def _json_objects_sql(bucket: str) -> str:
    return f"""(
        SELECT * FROM (
            SELECT object_key, CASE WHEN json_valid(content) THEN content END::JSON AS document
            FROM lake_objects WHERE bucket = '{bucket}' AND ends_with(object_key, '.json')
        ) WHERE json_type(document) = 'OBJECT'
    )"""


def _json_field_sql(name: str, data_type: str = "string") -> str:
    type_expr = f"json_type(document, '$.{name}')"
    text_expr = f"json_extract_string(document, '$.{name}')"
    condition, value = {
        "string": (f"{type_expr} = 'VARCHAR'", text_expr),
        "timestamp_ntz": (f"{type_expr} = 'VARCHAR'", utc_timestamp_sql(text_expr)),
        "double": (
            f"{type_expr} IN ('BIGINT', 'UBIGINT', 'DOUBLE')",
            f"try_cast({text_expr} AS DOUBLE)",
        ),
        "int": (
            f"{type_expr} IN ('BIGINT', 'UBIGINT')",
            f"try_cast({text_expr} AS INT)",
        ),
        "variant": (
            f"{type_expr} != 'NULL'",
            f"json_extract(document, '$.{name}')::VARCHAR",
        ),
    }[data_type]
    return f"CASE WHEN {condition} THEN {value} END"


_COIN_FIELDS = ", ".join(
    f"{_json_field_sql(field.name, field.dataType.simpleString())} AS {field.name}"
    for field in COIN_SNAPSHOT_SCHEMA
)

COIN_RECORDS = f"""
SELECT object_key, split_part(object_key, '/', 1) AS coin, {_COIN_FIELDS}
FROM {_json_objects_sql("coin-data")} WHERE id IS NOT NULL
"""

RUN_DATE_COIN_RECORDS = (
    f"SELECT * FROM ({COIN_RECORDS}) WHERE last_updated::DATE = DATE '2025-03-14'"
)

ANALYSIS_FILES = f"""
SELECT object_key, {_json_field_sql("title")} AS title, {_json_field_sql("chat_id")} AS chat_id,
       {_json_field_sql("user_question")} AS user_question, {_json_field_sql("analysis")} AS content,
       CASE WHEN json_type(document, '$.symbols') = 'ARRAY'
            THEN coalesce(array_to_string(json_extract_string(document, '$.symbols[*]'), ','), '')
       END AS symbols,
       {_json_field_sql("time_period")} AS time_period, {_json_field_sql("timestamp", "timestamp_ntz")} AS created_at
FROM {_json_objects_sql("analyses")}
"""

RECENT_ANALYSIS_FILES = f"""
SELECT row_number() OVER (ORDER BY object_key DESC)::INT AS rank, * FROM ({ANALYSIS_FILES}) QUALIFY rank <= 5
"""

OBJECT_DIGESTS = (
    "SELECT bucket, object_key, sha256(content) AS sha256 FROM lake_objects"
)

MESSAGES_PER_FORMAT = """
SELECT unnest(['csv', 'json']) AS file_format, id, chat_id, user_id, message_text, is_bot, created_at
FROM chat_messages
"""
