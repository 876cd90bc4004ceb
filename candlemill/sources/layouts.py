"""Schemas, keys and partitioning for every table that the jobs maintain.

Tables are partitioned by time, because inserts and updates affect recent rows. Large time series tables are further
partitioned by symbol and by shorter periods; see :class:`~candlemill.sources.stored_table.Grain`.
"""

from dataclasses import replace

from pyspark.sql.types import StructType

from candlemill.functions.json_values import RAW_JSON
from candlemill.functions.timeframes import HISTORY_FETCH_SPECS
from candlemill.operators.json_objects import COIN_SNAPSHOT_SCHEMA
from candlemill.schemas import (
    BAR_KEY,
    BAR_VALUES,
    BOOLEAN,
    DOUBLE,
    INT,
    LEGACY_BAR_KEY,
    LONG,
    OHLCV,
    SERIES_KEY,
    TEXT,
    TEXT_LIST,
    TIME,
    VECTOR,
    double_fields,
    build_schema,
)
from candlemill.sources.stored_table import TableLayout


def _year_sql(column: str) -> str:
    return f"left(string({column}), 4)"


def _month_sql(column: str) -> str:
    return f"left(string({column}), 7)"


def _day(column: str) -> str:
    return f"left(string({column}), 10)"


# A timeframe label and its vendor code map to the same tier, so relabelling a bar never changes its partition.
_TIER_SQL = "CASE {} ELSE 'other' END".format(
    " ".join(
        f"WHEN timeframe IN ('{label}', '{code}') THEN '{label}'"
        for label, code, _ in HISTORY_FETCH_SPECS
    )
)
# Each partition covers roughly the time range fetched by one run: a decade, a year or a month.
_TIME_PARTITION_SQL = (
    f"CASE WHEN {_TIER_SQL} IN ('weekly', 'monthly') THEN concat(left(string(ts), 3), '0s') "
    f"WHEN {_TIER_SQL} = 'daily' THEN {_year_sql('ts')} ELSE {_month_sql('ts')} END"
)
_FINE_TIME_PARTITION_SQL = (
    f"CASE WHEN {_TIER_SQL} IN ('weekly', 'monthly') THEN {_year_sql('ts')} "
    f"WHEN {_TIER_SQL} = 'daily' THEN {_month_sql('ts')} ELSE {_day('ts')} END"
)

BARS = TableLayout(
    "stock_data_v2",
    build_schema(
        symbol=TEXT,
        timeframe=TEXT,
        ts=TIME,
        **double_fields(*BAR_VALUES),
        created_at=TIME,
        source=TEXT,
        source_seq=LONG,
        column_sources=TEXT_LIST,
    ),
    key=BAR_KEY,
    folders={"tier": _TIER_SQL, "span": _TIME_PARTITION_SQL},
    fine_period=_FINE_TIME_PARTITION_SQL,
)

LEGACY_BARS = TableLayout(
    "stock_data",
    build_schema(
        symbol=TEXT,
        ts=TIME,
        **double_fields(*OHLCV),
        created_at=TIME,
        source=TEXT,
        source_seq=LONG,
    ),
    key=LEGACY_BAR_KEY,
    folders={"year": _year_sql("ts")},
    fine_period=_month_sql("ts"),
)

PAYLOAD_BARS = TableLayout(
    "payload_bars",
    build_schema(
        symbol=TEXT,
        bar_interval=TEXT,
        ts=TIME,
        **double_fields(*OHLCV),
        fetched_at=TIME,
        payload_id=LONG,
    ),
    key=("symbol", "bar_interval", "ts"),
    folders={
        "span": f"IF(bar_interval = 'Daily', {_year_sql('ts')}, {_month_sql('ts')})"
    },
    fine_period=f"IF(bar_interval = 'Daily', {_month_sql('ts')}, {_day('ts')})",
)

ARRIVED_BARS = replace(
    PAYLOAD_BARS,
    name="arrived_bars",
    schema=StructType(
        [
            *PAYLOAD_BARS.schema,
            *build_schema(first_arrival_no=INT, last_arrival_no=INT, write_count=LONG),
        ]
    ),
)

TRADES = TableLayout(
    "trades",
    build_schema(
        tick_id=LONG, symbol=TEXT, traded_at=TIME, price=DOUBLE, quantity=LONG
    ),
    key=("tick_id",),
    folders={"day": _day("traded_at")},
    fine_period=_day("traded_at"),
)

ON_TIME_TICKS = replace(TRADES, name="on_time_ticks")

LATE_TICKS = TableLayout(
    "late_ticks",
    build_schema(
        tick_id=LONG,
        symbol=TEXT,
        traded_at=TIME,
        price=DOUBLE,
        quantity=LONG,
        received_at=TIME,
        reason=TEXT,
    ),
    key=("tick_id",),
    folders={"month": _month_sql("received_at")},
)

TRADE_BARS = TableLayout(
    "trade_bars",
    build_schema(symbol=TEXT, ts=TIME, **double_fields(*OHLCV), tick_count=LONG),
    key=("symbol", "ts"),
    folders={"month": _month_sql("ts")},
    fine_period=_day("ts"),
)

CLOSED_BARS = replace(TRADE_BARS, name="closed_bars")

MANIFEST = TableLayout(
    "manifest",
    build_schema(
        symbol=TEXT,
        timeframe=TEXT,
        run_at=TIME,
        execution_date=TEXT,
        object_key=TEXT,
        file_path=TEXT,
        row_count=LONG,
    ),
    key=("symbol", "timeframe", "run_at"),
    folders={"month": _month_sql("run_at")},
)

# Track what has already been applied to a bar table, so that later runs can skip it.
LOADED_RUNS = TableLayout(
    "loaded_runs",
    build_schema(symbol=TEXT, timeframe=TEXT, run_at=TIME, fingerprint=LONG, lake=TEXT),
    key=MANIFEST.key,
    folders=MANIFEST.folders,
)

LOADED_FILES = TableLayout(
    "loaded_files",
    build_schema(path=TEXT, size_bytes=LONG, last_modified=TIME),
    key=("path", "size_bytes", "last_modified"),
    folders={"month": _month_sql("last_modified")},
)

RESTATED_SERIES = TableLayout(
    "restated_series",
    build_schema(symbol=TEXT, timeframe=TEXT),
    SERIES_KEY,
    {"tier": _TIER_SQL},
)

QUARANTINE = TableLayout(
    "quarantine",
    build_schema(origin=TEXT, item=TEXT, reason=TEXT, detail=TEXT),
    key=("origin", "item", "reason"),
    folders={"kind": "origin"},
)

COINS = TableLayout(
    "coins",
    build_schema(
        object_key=TEXT,
        coin=TEXT,
        **{
            field.name: TEXT if field.dataType == RAW_JSON else field.dataType
            for field in COIN_SNAPSHOT_SCHEMA
        },
    ),
    key=("object_key",),
    folders={"month": _month_sql("last_updated")},
)

ANSWERS = TableLayout(
    "answers",
    build_schema(
        question_id=LONG,
        chat_id=TEXT,
        context_source=TEXT,
        used_crawled_data=BOOLEAN,
        prompt=TEXT,
        answer=TEXT,
        error=TEXT,
        answered_at=TIME,
    ),
    key=("question_id",),
    folders={"month": _month_sql("answered_at")},
    regroup=False,
)

MESSAGES = TableLayout(
    "chat_messages",
    build_schema(
        id=LONG,
        chat_id=TEXT,
        user_id=TEXT,
        message_text=TEXT,
        is_bot=BOOLEAN,
        created_at=TIME,
        question_id=LONG,
    ),
    key=("question_id", "is_bot"),
    folders={"month": _month_sql("created_at")},
    key_required=False,
)

ANALYSES = TableLayout(
    "stock_analyses",
    build_schema(
        id=LONG,
        chat_id=TEXT,
        title=TEXT,
        content=TEXT,
        symbols=TEXT_LIST,
        time_period=TEXT,
        created_at=TIME,
        question_id=LONG,
    ),
    key=("question_id",),
    folders={"month": _month_sql("created_at")},
    key_required=False,
)

# Use JSON Lines, because one file per analysis would produce millions of small files with colliding names.
ANALYSIS_RECORDS = TableLayout(
    "analysis_records",
    build_schema(
        title=TEXT,
        timestamp=TEXT,
        chat_id=TEXT,
        user_question=TEXT,
        analysis=TEXT,
        symbols=TEXT_LIST,
        time_period=TEXT,
        question_id=LONG,
    ),
    key=("question_id",),
    folders={"month": _month_sql("timestamp")},
    file_format="json",
    options={"ignoreNullFields": "false"},
)

IMPORTED_ANALYSES = TableLayout(
    "imported_analyses",
    build_schema(
        object_key=TEXT,
        title=TEXT,
        chat_id=TEXT,
        user_question=TEXT,
        content=TEXT,
        symbols=TEXT_LIST,
        time_period=TEXT,
        created_at=TIME,
    ),
    key=("object_key",),
    folders={"month": _month_sql("created_at")},
)

ANALYSIS_VECTORS = TableLayout(
    "analysis_vectors",
    build_schema(id=LONG, content=TEXT, embedding=VECTOR, created_at=TIME),
    key=("id",),
    folders={"month": _month_sql("created_at")},
)

BAR_VECTORS = TableLayout(
    "stock_embeddings",
    build_schema(
        id=LONG,
        symbol=TEXT,
        ts=TIME,
        day_of_week=INT,
        hour=INT,
        price_change_pct=DOUBLE,
        volume_change_pct=DOUBLE,
        document=TEXT,
        embedding=VECTOR,
        metadata=TEXT,
        created_at=TIME,
    ),
    key=LEGACY_BAR_KEY,
    folders={"year": _year_sql("ts")},
    fine_period=_month_sql("ts"),
)

PREDICTIONS = TableLayout(
    "predictions",
    build_schema(
        row_id=LONG, symbol=TEXT, ts=TIME, predicted_close=DOUBLE, run_at=TIME
    ),
    key=("row_id",),
    folders={"day": _day("run_at")},
)
