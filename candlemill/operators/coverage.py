"""Row counts and time coverage of stored data."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.object_keys import BAR_BUCKET
from candlemill.functions.timeframes import (
    LOOKBACKS,
    TIMEFRAMES,
    hourly_lookback,
    in_lookback,
)
from candlemill.functions.times import timestamp_literal
from candlemill.operators.columns import all_not_null
from candlemill.operators.inventory import folder_summary
from candlemill.operators.ranking import add_row_numbers
from candlemill.operators.series import compute_series_sizes
from candlemill.schemas import BAR_KEY, SERIES_KEY


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count and whether it has any data."""
    counts = (
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("total_records"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, counts).withColumn(
        "has_data", F.expr("total_records > 0")
    )


def stored_rows(
    series: DataFrame, bars: DataFrame, output_col: str = "stored_rows"
) -> DataFrame:
    """Add the number of matching ``bars`` to each row of ``series``, or zero if there are none."""
    counts = bars.groupBy(*SERIES_KEY).agg(F.count("*").alias(output_col))
    return series.join(counts, list(SERIES_KEY), "left").fillna({output_col: 0})


def series_counts(
    symbols: DataFrame, bars: DataFrame, legacy_bars: DataFrame
) -> DataFrame:
    """Count the stored rows of every expected series, including empty ones."""
    legacy_counts = legacy_bars.groupBy("symbol").agg(F.count("*").alias("v1_rows"))
    expected = (
        symbols.join(legacy_counts, "symbol", "left")
        .fillna({"v1_rows": 0})
        .withColumn("timeframe", F.explode(F.lit(list(TIMEFRAMES))))
    )
    return stored_rows(expected, bars, "v2_rows").select(
        *SERIES_KEY, "v2_rows", "v1_rows"
    )


def available_symbols(bars: DataFrame) -> DataFrame:
    """Return the distinct symbols, ranked in code-point order with nulls last."""
    ranked = add_row_numbers(
        bars.select("symbol").distinct(), [F.asc_nulls_last("symbol")], "rank"
    )
    return ranked.selectExpr("int(rank) AS rank", "symbol")


def data_status(bars: DataFrame) -> DataFrame:
    """Return the row count and time range per symbol, ranked by row count, with the overall total."""
    order = [F.desc("row_count"), F.asc_nulls_last("symbol")]
    ranked = add_row_numbers(compute_series_sizes(bars, ["symbol"]), order, "rank")
    return ranked.withColumn("total_records", _row_count(bars)).selectExpr(
        "int(rank) AS rank",
        "symbol",
        "row_count AS record_count",
        "earliest AS earliest_data",
        "latest AS latest_data",
        "total_records",
        "total_records > 0 AS has_data",
    )


def time_spans(bars: DataFrame) -> DataFrame:
    """Return each symbol's row count, earliest and latest timestamps, and time span in whole seconds."""
    return compute_series_sizes(
        bars.filter("symbol IS NOT NULL"), ["symbol"]
    ).selectExpr(
        "symbol",
        "row_count AS record_count",
        "earliest",
        "latest",
        "(latest - earliest) div INTERVAL 1 SECOND AS span_seconds",
    )


def compare_warehouse_to_lake(
    bars: DataFrame, objects: DataFrame, bucket: str = BAR_BUCKET
) -> DataFrame:
    """Compare the bar table with the lake's objects per symbol, including the totals of both."""
    objects = objects.filter(F.col("bucket") == bucket)
    lake_summary = folder_summary(objects).filter("folder IS NOT NULL").drop("bucket")
    return (
        time_spans(bars)
        .join(
            lake_summary.withColumnRenamed("folder", "symbol"), "symbol", "full_outer"
        )
        .fillna({"record_count": 0, "file_count": 0, "total_bytes": 0})
        .withColumns(
            {"total_records": _row_count(bars), "total_objects": _row_count(objects)}
        )
    )


def filter_by_lookback(bars: DataFrame, lookback: str, as_of: datetime) -> DataFrame:
    """Filter bars to a lookback window. For hourly series the window is capped at their retention period."""
    ts = F.col("ts")
    end = timestamp_literal(as_of)
    is_hourly = F.col("timeframe").eqNullSafe("hourly")
    return bars.filter(
        (is_hourly & in_lookback(ts, hourly_lookback(lookback), end))
        | (~is_hourly & in_lookback(ts, lookback, end))
    )


def lookback_ranges(
    bars: DataFrame, as_of: datetime, lookbacks: Sequence[str] = LOOKBACKS
) -> DataFrame:
    """Summarize the bars that :func:`filter_by_lookback` selects for every series and period, in a single pass."""
    ts, end = F.col("ts"), timestamp_literal(as_of)
    periods = dict.fromkeys([*lookbacks, *map(hourly_lookback, lookbacks)])
    flagged = bars.filter(all_not_null(BAR_KEY)).withColumns(
        {f"in_{period}": F.when(in_lookback(ts, period, end), ts) for period in periods}
    )
    ranges = flagged.groupBy(*SERIES_KEY).agg(
        *(
            F.expr(
                f"struct('{period}' AS used_period, count(in_{period}) AS bar_count, "
                f"min(in_{period}) AS first_ts, max(in_{period}) AS last_ts) AS range_{period}"
            )
            for period in periods
        )
    )
    map_entries = ", ".join(
        f"'{period}', IF(timeframe = 'hourly', range_{hourly_lookback(period)}, range_{period})"
        for period in lookbacks
    )
    return ranges.selectExpr(
        *SERIES_KEY, f"explode(map({map_entries})) AS (period, selection)"
    ).select(*SERIES_KEY, "period", "selection.*")


def _row_count(df: DataFrame) -> Column:
    return df.agg(F.count("*")).scalar()
