"""Column groups and input table schemas. All timestamps are UTC, stored without a time zone."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TEXT_LIST = ArrayType(TEXT)
TIME = TimestampNTZType()
VECTOR = ArrayType(FloatType())

PRICES = ("open", "high", "low", "close")
OHLCV = (*PRICES, "volume")
INDICATORS = (
    "sma_20",
    "sma_50",
    "sma_200",
    "daily_return",
    "volatility_10d",
    "volume_change",
    "rs_50",
)
BAR_VALUES = (*OHLCV, *INDICATORS)

SERIES_KEY = ("symbol", "timeframe")
BAR_KEY = (*SERIES_KEY, "ts")
LEGACY_BAR_KEY = ("symbol", "ts")


def build_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def double_fields(*names: str) -> dict[str, DataType]:
    """Map each field name to ``DoubleType``, for use with :func:`build_schema`."""
    return dict.fromkeys(names, DOUBLE)


INPUT_TABLES = {
    "tracked_symbols": build_schema(
        symbol=TEXT, watch_rank=INT, data_source=TEXT, has_api_key=BOOLEAN
    ),
    "vendor_bars": build_schema(
        row_id=LONG,
        symbol=TEXT,
        bar_interval=TEXT,
        run_at=TIME,
        bar_date=TIME,
        bar_datetime=TIME,
        **double_fields(*PRICES),
        volume=LONG,
    ),
    "vendor_payloads": build_schema(
        payload_id=LONG, symbol=TEXT, bar_interval=TEXT, fetched_at=TIME, payload=TEXT
    ),
    "payload_arrivals": build_schema(
        payload_id=LONG,
        arrival_no=INT,
        symbol=TEXT,
        bar_interval=TEXT,
        fetched_at=TIME,
        payload=TEXT,
    ),
    "trade_ticks": build_schema(
        tick_id=LONG,
        symbol=TEXT,
        traded_at=TIME,
        price=DOUBLE,
        quantity=LONG,
        received_at=TIME,
    ),
    "lake_objects": build_schema(
        object_key=TEXT, bucket=TEXT, size_bytes=LONG, last_modified=TIME, content=TEXT
    ),
    "stock_data": build_schema(
        id=LONG, symbol=TEXT, ts=TIME, **double_fields(*OHLCV), created_at=TIME
    ),
    "stock_data_v2": build_schema(
        id=LONG,
        symbol=TEXT,
        ts=TIME,
        timeframe=TEXT,
        **double_fields(*BAR_VALUES),
        created_at=TIME,
    ),
    "series_requests": build_schema(
        request_id=LONG,
        symbol=TEXT,
        period=TEXT,
        timeframe=TEXT,
        row_limit=INT,
        requested_at=TIME,
    ),
    "chat_messages": build_schema(
        id=LONG,
        chat_id=TEXT,
        user_id=TEXT,
        message_text=TEXT,
        is_bot=BOOLEAN,
        created_at=TIME,
    ),
    "chat_questions": build_schema(
        question_id=LONG,
        chat_id=TEXT,
        user_id=TEXT,
        question=TEXT,
        asked_at=TIME,
        save_analysis=BOOLEAN,
        embedding=VECTOR,
        reply_status=INT,
        reply_body=TEXT,
    ),
    "stock_analyses": build_schema(
        id=LONG,
        chat_id=TEXT,
        title=TEXT,
        content=TEXT,
        symbols=TEXT_LIST,
        time_period=TEXT,
        created_at=TIME,
    ),
    "stock_embeddings": build_schema(
        id=LONG,
        symbol=TEXT,
        ts=TIME,
        document=TEXT,
        embedding=VECTOR,
        metadata=TEXT,
        created_at=TIME,
    ),
}
