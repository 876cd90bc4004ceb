"""Validate and flatten responses from the JSON vendor.

Validation is all-or-nothing: one invalid timestamp, label or number rejects the whole response. It runs on the
response row before the bars are exploded, so only valid responses produce bars.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.json_values import parse_json_object, json_as_string
from candlemill.functions.numbers import finite, parse_number
from candlemill.functions.times import parse_timestamp
from candlemill.operators.columns import evaluate_once
from candlemill.operators.skew import spread
from candlemill.schemas import OHLCV

# Vendor-defined strings: the daily interval, the time series key, the label separator and the rate limit warning.
DAILY = "Daily"
TIME_SERIES_KEY_TEMPLATE = "Time Series (%s)"
LABEL_SEPARATOR = ". "
RATE_LIMIT_NOTE = "API call frequency"

RESPONSE_COLUMNS = ("payload_id", "symbol", "bar_interval", "fetched_at")


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Parse each response into one row with ``status``, ``rate_limited``, ``bar_count`` and nested ``bars``.

    The status is the first match among ``unreadable``, ``error``, ``information``, ``missing_series``,
    ``empty_series``, ``bad_value`` and ``ok``. Error and information messages do not invalidate daily responses.
    """
    members, bars = F.col("members"), F.col("bars")
    series = F.try_element_at(
        members, F.format_string(TIME_SERIES_KEY_TEMPLATE, "bar_interval")
    )
    entries = F.map_entries(series.try_cast("map<string,map<string,string>>"))
    documents = evaluate_once(
        spread(payloads), members=parse_json_object(F.col("payload"))
    )
    parsed = evaluate_once(
        documents,
        bars=F.transform(F.transform(entries, _parse_entry), _build_bar_struct),
    )

    is_intraday = F.col("bar_interval") != DAILY
    status = (
        F.when(members.isNull(), "unreadable")
        .when(is_intraday & F.map_contains_key(members, "Error Message"), "error")
        .when(is_intraday & F.map_contains_key(members, "Information"), "information")
        .when(series.isNull(), "missing_series")
        .when(F.expr("bars IS NULL OR size(bars) = 0"), "empty_series")
        .when(F.array_contains(bars["readable"], False), "bad_value")
        .otherwise("ok")
    )
    rate_limited = F.coalesce(
        json_as_string(members["Note"]).contains(RATE_LIMIT_NOTE), F.lit(False)
    )
    return (
        parsed.withColumns({"status": status, "rate_limited": rate_limited})
        .selectExpr(
            *RESPONSE_COLUMNS,
            "status",
            "rate_limited",
            "bigint(IF(status = 'ok', size(bars), 0)) AS bar_count",
            "IF(status = 'ok', bars, NULL) AS bars",
        )
        .dropDuplicates(["payload_id"])
    )


def payload_bars(parsed: DataFrame) -> DataFrame:
    """Explode the valid responses from :func:`parse_payloads` into one row per bar."""
    bars = parsed.select(*RESPONSE_COLUMNS, F.inline("bars"))
    return bars.select(*RESPONSE_COLUMNS, "ts", *map(finite, OHLCV))


def get_rejected_payloads(parsed: DataFrame) -> DataFrame:
    """Return quarantine entries for the responses that failed validation."""
    return parsed.filter("status != 'ok'").selectExpr(
        "'vendor_payloads' AS origin",
        "string(payload_id) AS item",
        "status AS reason",
        "to_json(struct(symbol, bar_interval, fetched_at)) AS detail",
    )


def _parse_entry(entry: Column) -> Column:
    """Parse an entry's timestamp, field names and numeric values. Labels have the format ``<number>. <name>``."""
    separator = F.lit(LABEL_SEPARATOR)
    names = F.transform(
        F.map_keys(entry["value"]),
        lambda label: F.when(
            label.contains(separator), F.split_part(label, separator, F.lit(2))
        ),
    )
    numbers = F.transform(
        F.map_values(entry["value"]), lambda text: parse_number(text, missing="NaN")
    )
    return F.struct(
        parse_timestamp(entry["key"]).alias("ts"),
        names.alias("names"),
        numbers.alias("numbers"),
    )


def _build_bar_struct(entry: Column) -> Column:
    ts = entry["ts"]
    names = entry["names"]
    numbers = entry["numbers"]
    is_invalid = (
        ts.isNull()
        | names.isNull()
        | F.exists(names, F.isnull)
        | F.exists(numbers, F.isnan)
    )
    fields = (
        F.get(numbers, F.array_position(names, name).cast("int") - 1).alias(name)
        for name in OHLCV
    )
    return F.struct(ts.alias("ts"), *fields, (~is_invalid).alias("readable"))
