"""Parse single-record JSON files in the lake (coin snapshots and saved analyses) into typed rows."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlemill.functions.json_values import RAW_JSON, parse_json_object, json_as_type
from candlemill.functions.object_keys import ANALYSIS_BUCKET, COIN_BUCKET, first_segment
from candlemill.functions.times import timestamp_literal
from candlemill.operators.columns import evaluate_once
from candlemill.operators.skew import spread
from candlemill.schemas import DOUBLE, INT, TEXT, TEXT_LIST, TIME, build_schema

# Schema of a coin market snapshot.
COIN_SNAPSHOT_SCHEMA = build_schema(
    id=TEXT,
    symbol=TEXT,
    name=TEXT,
    image=TEXT,
    current_price=DOUBLE,
    market_cap=DOUBLE,
    market_cap_rank=INT,
    fully_diluted_valuation=DOUBLE,
    total_volume=DOUBLE,
    high_24h=DOUBLE,
    low_24h=DOUBLE,
    price_change_24h=DOUBLE,
    price_change_percentage_24h=DOUBLE,
    market_cap_change_24h=DOUBLE,
    market_cap_change_percentage_24h=DOUBLE,
    circulating_supply=DOUBLE,
    total_supply=DOUBLE,
    max_supply=DOUBLE,
    ath=DOUBLE,
    ath_change_percentage=DOUBLE,
    ath_date=TIME,
    atl=DOUBLE,
    atl_change_percentage=DOUBLE,
    atl_date=TIME,
    roi=RAW_JSON,
    last_updated=TIME,
)

# Schema of an analysis file, and the fields that are renamed for the analysis table.
ANALYSIS_FILE_SCHEMA = build_schema(
    title=TEXT,
    timestamp=TIME,
    chat_id=TEXT,
    user_question=TEXT,
    analysis=TEXT,
    symbols=TEXT_LIST,
    time_period=TEXT,
)
ANALYSIS_COLUMN_MAPPING = {"analysis": "content", "timestamp": "created_at"}


def parse_json_records(
    objects: DataFrame, bucket: str, schema: StructType
) -> DataFrame:
    """Parse each ``.json`` object in a bucket into a row with the ``schema`` fields and a ``problem`` (null if valid).

    A field that is missing or has the wrong type becomes null without affecting other fields.
    """
    files = objects.filter(
        (F.col("bucket") == bucket) & F.col("object_key").endswith(".json")
    )
    files = spread(files.select("object_key", "content"))
    json_fields = F.col("members")
    return evaluate_once(files, members=parse_json_object(F.col("content"))).select(
        "object_key",
        *(
            json_as_type(json_fields[field.name], field.dataType).alias(field.name)
            for field in schema
        ),
        F.when(json_fields.isNull(), "not_a_json_object").alias("problem"),
    )


def parse_coin_snapshots(objects: DataFrame, bucket: str = COIN_BUCKET) -> DataFrame:
    """Parse coin snapshots with :func:`parse_json_records`. Records without an id are error responses and are flagged."""
    return parse_json_records(objects, bucket, COIN_SNAPSHOT_SCHEMA).select(
        "object_key",
        first_segment(F.col("object_key")).alias("coin"),
        *COIN_SNAPSHOT_SCHEMA.names,
        F.expr("coalesce(problem, IF(id IS NULL, 'no_coin_id', NULL)) AS problem"),
    )


def parse_analysis_files(
    objects: DataFrame, bucket: str = ANALYSIS_BUCKET
) -> DataFrame:
    """Parse analysis files with :func:`parse_json_records` and rename columns to match the analysis table."""
    return parse_json_records(objects, bucket, ANALYSIS_FILE_SCHEMA).withColumnsRenamed(
        ANALYSIS_COLUMN_MAPPING
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the valid parsed records, without the ``problem`` column."""
    return records.filter("problem IS NULL").drop("problem")


def get_rejected_records(records: DataFrame, origin: str) -> DataFrame:
    """Return quarantine entries for the records that failed parsing or validation."""
    return records.filter("problem IS NOT NULL").select(
        F.lit(origin).alias("origin"),
        F.col("object_key").alias("item"),
        F.col("problem").alias("reason"),
    )


def filter_records_by_date(
    records: DataFrame, day: date, timestamp_column: str = "last_updated"
) -> DataFrame:
    """Filter records to one UTC day, using a range predicate that can be pushed down to the file scan."""
    day_start = datetime.combine(day, time())
    timestamp = F.col(timestamp_column)
    return records.filter(
        (timestamp >= timestamp_literal(day_start))
        & (timestamp < timestamp_literal(day_start + timedelta(days=1)))
    )
