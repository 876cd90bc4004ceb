"""Parse the data lake's CSV snapshots, whose headers differ from file to file.

Spark's CSV reader maps columns by position, so it would read one file's return as another's moving average.
Here each file is a single row and its columns are mapped by its own header. The whole file is validated
within that row, so parsing needs no shuffle and a malformed file never affects another.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.arrays import string_array_literal, let
from candlemill.functions.numbers import finite, parse_number
from candlemill.functions.object_keys import (
    BAR_BUCKET,
    first_segment,
    is_snapshot,
    snapshot_timeframe,
)
from candlemill.functions.times import parse_timestamp
from candlemill.operators.columns import all_not_null, evaluate_once
from candlemill.operators.ranking import get_latest_per_key
from candlemill.operators.skew import spread
from candlemill.schemas import BAR_KEY, BAR_VALUES, OHLCV, SERIES_KEY

# Field values treated as missing: the empty string, NaN and positive or negative infinity.
_MISSING_VALUE_PATTERN = "|NaN|[+-]?(?i:inf|infinity)"


def parse_snapshots(
    objects: DataFrame, bucket: str = BAR_BUCKET, source_timezone: str | None = None
) -> DataFrame:
    """Return one row per object in the bar bucket, with its validation status and parsed ``lines``.

    ``status`` is ``skipped`` (not a snapshot), ``empty``, ``rejected`` (see ``reason``) or ``loaded``.
    ``supplied`` flags which of ``BAR_VALUES`` appear in the header. Timestamps without an offset are
    interpreted in ``source_timezone``, which defaults to UTC.
    """
    key = F.col("object_key")
    files = _parse_files(objects.filter(F.col("bucket") == bucket), source_timezone)
    has_invalid_ohlcv = (
        f"exists(slice(line.numbers, 1, {len(OHLCV)}), number -> isnan(number))"
    )
    reason = (
        F.when(F.expr("time_at < 0"), "no_timestamp_column")
        .when(
            F.expr("exists(lines, line -> line.timed AND line.ts IS NULL)"),
            "unreadable_timestamp",
        )
        .when(
            F.expr(f"exists(lines, line -> {has_invalid_ohlcv})"), "unreadable_number"
        )
    )
    status = F.expr(
        "CASE WHEN lines IS NULL THEN 'skipped' WHEN size(lines) = 0 THEN 'empty' "
        "WHEN reason IS NOT NULL THEN 'rejected' ELSE 'loaded' END"
    )
    bar_count = "size(filter(lines, line -> line.timed AND line.symbol IS NOT NULL))"
    return (
        evaluate_once(files, reason=reason)
        .withColumn("status", status)
        .select(
            "object_key",
            "status",
            F.expr("IF(status = 'rejected', reason, NULL) AS reason"),
            F.when(is_snapshot(key), first_segment(key)).alias("path_symbol"),
            F.when(is_snapshot(key), snapshot_timeframe(key)).alias("timeframe"),
            F.expr("bigint(array_size(lines)) AS line_count"),
            F.expr(f"bigint(IF(status = 'loaded', {bar_count}, 0)) AS bar_count"),
            F.expr("transform(values_at, at -> at >= 0) AS supplied"),
            F.expr("IF(status = 'loaded', lines, NULL) AS lines"),
        )
    )


def extract_snapshot_bars(files: DataFrame) -> DataFrame:
    """Return one typed bar per valid line of :func:`parse_snapshots` output. Duplicates are kept."""
    value_exprs = (
        f"numbers[{index}] AS {name}" for index, name in enumerate(BAR_VALUES)
    )
    return (
        _explode_lines(files)
        .filter(all_not_null(["symbol", "ts"]))
        .selectExpr("*", *value_exprs)
        .select("object_key", "line_no", *BAR_KEY, *map(finite, BAR_VALUES), "supplied")
    )


def extract_snapshot_prices(files: DataFrame) -> DataFrame:
    """Return the OHLCV values of :func:`extract_snapshot_bars` as updates, versioned by file and line number."""
    return extract_snapshot_bars(files).select(
        F.col("object_key").alias("source"), "line_no", *BAR_KEY, *OHLCV
    )


def get_snapshot_rejects(files: DataFrame) -> DataFrame:
    """Return quarantine records for rejected files and for lines dropped from loaded files."""
    rejected_files = files.filter("status = 'rejected'").selectExpr(
        "'snapshot_files' AS origin", "object_key AS item", "reason"
    )
    dropped_lines = (
        _explode_lines(files.filter("bar_count < line_count"))
        .filter(~all_not_null(["symbol", "ts"]))
        .selectExpr(
            "'snapshot_lines' AS origin",
            "concat(object_key, ':', line_no) AS item",
            "IF(timed, 'empty_symbol', 'empty_timestamp') AS reason",
        )
    )
    return rejected_files.unionByName(dropped_lines)


def reconcile_snapshots(files: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """Count, per series, the lake's bars that are missing from, differ from or match ``stored_bars``."""
    lake_bars = get_latest_per_key(
        extract_snapshot_prices(files), BAR_KEY, ["source", "line_no"]
    )
    ohlcv_struct = f"struct({', '.join(OHLCV)})"
    joined = lake_bars.selectExpr(*BAR_KEY, f"{ohlcv_struct} AS lake").join(
        stored_bars.filter(all_not_null(BAR_KEY)).selectExpr(
            *BAR_KEY, f"{ohlcv_struct} AS held"
        ),
        list(BAR_KEY),
        "full_outer",
    )
    return (
        joined.groupBy(*SERIES_KEY)
        .agg(
            F.expr("count(lake) AS lake_bars"),
            F.expr("count_if(held IS NULL) AS missing_bars"),
            F.expr("count_if(lake != held) AS changed_bars"),
            F.expr("count_if(lake = held) AS equal_bars"),
            F.expr("count(held) AS stored_bars"),
        )
        .filter("lake_bars > 0")
    )


def _parse_files(objects: DataFrame, source_timezone: str | None) -> DataFrame:
    """Parse each file's ``lines`` and find the indices of its symbol, timestamp and value columns (-1 if absent)."""
    raw_lines = F.when(
        is_snapshot(F.col("object_key")),
        F.array_remove(F.split("content", r"\r?\n"), ""),
    )
    files = evaluate_once(
        spread(objects.select("object_key", "content")), texts=raw_lines
    )

    def get_header_index(name: Column | str) -> Column:
        return F.array_position("header", name).cast("int") - 1

    files = evaluate_once(
        files.withColumn("header", F.split(F.get("texts", 0), ",")),
        symbol_at=get_header_index("symbol"),
        time_at=get_header_index("timestamp"),
        values_at=F.transform(string_array_literal(BAR_VALUES), get_header_index),
    )
    lines = F.transform(
        F.expr("slice(texts, 2, size(texts))"),
        lambda line: let(
            F.split(line, ","), lambda fields: _parse_line(fields, source_timezone)
        ),
    )
    return evaluate_once(files, lines=lines)


def _parse_line(fields: Column, source_timezone: str | None) -> Column:
    """Parse a line's symbol, timestamp and numbers (NaN if malformed). ``timed`` flags a non-empty timestamp field."""
    symbol_field = F.get(fields, "symbol_at")
    time_field = F.get(fields, "time_at")
    symbol = F.when(F.expr("symbol_at < 0"), first_segment(F.col("object_key"))).when(
        symbol_field != "", symbol_field
    )
    return F.struct(
        symbol.alias("symbol"),
        F.coalesce(time_field != "", F.lit(False)).alias("timed"),
        parse_timestamp(time_field, source_timezone).alias("ts"),
        F.transform(
            "values_at",
            lambda index: parse_number(F.get(fields, index), _MISSING_VALUE_PATTERN),
        ).alias("numbers"),
    )


def _explode_lines(files: DataFrame) -> DataFrame:
    return files.selectExpr(
        "object_key", "timeframe", "supplied", "posexplode(lines) AS (position, line)"
    ).selectExpr(
        "object_key", "timeframe", "supplied", "position + 1 AS line_no", "line.*"
    )
