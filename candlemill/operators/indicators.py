"""Technical indicators over series of bars.

Periods are measured in bars, not time. A typical series is computed in one window partition. A long series is
split into chunks that each include a copy of the preceding bars, so results do not depend on chunk boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.operators.series import SeriesSplit, plan_series_split
from candlemill.schemas import INDICATORS, SERIES_KEY

SMA_PERIODS = (20, 50, 200)

_FORWARD_FILL_COLUMNS = ("close", "volume")


def add_indicators(
    bars: DataFrame, key: Sequence[str] = SERIES_KEY, split: SeriesSplit | None = None
) -> DataFrame:
    """Add or replace the seven indicator columns. ``key`` and ``ts`` must form a unique, non-null composite key.

    * ``sma_20``, ``sma_50``, ``sma_200``: simple moving averages; null without a full window of non-null closes.
    * ``daily_return``, ``volume_change``: percent change from the previous bar, with nulls forward-filled.
    * ``volatility_10d``: the sample standard deviation of the last ten returns.
    * ``rs_50``: the close divided by ``sma_50``.
    """
    chunks, window_sql = _partition_with_overlap(bars, key, max(SMA_PERIODS) - 1, split)

    def build_rolling_sum_sql(base_period: int, period: int) -> str:
        lagged_sums = (
            f"lag(_sum_{base_period}, {offset}) OVER ({window_sql})"
            for offset in range(base_period, period, base_period)
        )
        return f"{' + '.join([f'_sum_{base_period}', *lagged_sums])} AS _sum_{period}"

    # Spark recomputes a sliding frame's sum for every row. Composing long sums from shorter ones takes
    # about half the time, and makes the sum null if any close in the window is null.
    ten_bar_window = f"({window_sql} ROWS 9 PRECEDING)"
    return (
        chunks.selectExpr(
            "*",
            f"{_percent_change('close', window_sql)} AS _return",
            f"{_percent_change('volume', window_sql)} AS _volume_change",
            f"IF(count(close) OVER {ten_bar_window} = 10, sum(close) OVER {ten_bar_window}, NULL) AS _sum_10",
        )
        .selectExpr(
            "*",
            build_rolling_sum_sql(10, 20),
            build_rolling_sum_sql(10, 50),
            f"IF(count(_return) OVER {ten_bar_window} = 10, stddev(_return) OVER {ten_bar_window}, NULL) AS _volatility",
        )
        .selectExpr("*", build_rolling_sum_sql(50, 200))
        .filter("_own")
        .selectExpr(
            *(f"`{name}`" for name in bars.columns if name not in INDICATORS),
            *(f"_sum_{period} / {period} AS sma_{period}" for period in SMA_PERIODS),
            "_return AS daily_return",
            "_volatility AS volatility_10d",
            "_volume_change AS volume_change",
            "try_divide(close, _sum_50 / 50) AS rs_50",
        )
    )


def add_bar_features(
    bars: DataFrame, key: Sequence[str] = ("symbol",), split: SeriesSplit | None = None
) -> DataFrame:
    """Add the bar features used by the vector store: day of week (0 is Sunday), hour and percent changes."""
    chunks, window_sql = _partition_with_overlap(bars, key, 1, split)
    features = {
        "day_of_week": F.expr("dayofweek(date(ts)) - 1"),
        "hour": F.hour("ts"),
        "price_change_pct": F.expr(_percent_change("close", window_sql)),
        "volume_change_pct": F.expr(_percent_change("volume", window_sql)),
    }
    return chunks.withColumns(features).filter("_own").select(*bars.columns, *features)


def _percent_change(column: str, window_sql: str) -> str:
    """Build SQL for the percent change from the last non-null value. Nulls are forward-filled, giving no change."""
    preceding_window = (
        f"({window_sql} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    previous = (
        f"coalesce(last({column}, true) OVER {preceding_window}, _carried_{column})"
    )
    return f"(try_divide(coalesce({column}, {previous}), {previous}) - 1) * 100"


def _partition_with_overlap(
    bars: DataFrame, key: Sequence[str], overlap_rows: int, split: SeriesSplit | None
) -> tuple[DataFrame, str]:
    """Split bars into independently computable window partitions, and return them with the window spec SQL.

    ``_own`` is false for overlap rows, which are copied only to provide lookback. ``_carried_close`` and
    ``_carried_volume`` hold the last non-null values before a row's slice, to forward-fill gaps longer than the overlap.
    """
    split = split or plan_series_split(bars, key)
    key_sql = ", ".join(f"`{name}`" for name in key)
    if not split.needed:
        null_fill_exprs = (
            f"double(NULL) AS _carried_{name}" for name in _FORWARD_FILL_COLUMNS
        )
        return (
            bars.selectExpr("*", "true AS _own", *null_fill_exprs),
            f"PARTITION BY {key_sql} ORDER BY ts",
        )

    last_non_null = (
        F.expr(f"max_by({name}, IF({name} IS NULL, NULL, ts)) AS {name}")
        for name in _FORWARD_FILL_COLUMNS
    )
    preceding_window = (
        Window.partitionBy(*key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start_offset = F.coalesce(F.sum("_size").over(preceding_window), F.lit(0))
    # Assign each slice to the chunk it starts in, and replicate it to later chunks that need it for lookback.
    slices = split.slices(bars, *last_non_null).select(
        *key,
        "_slice",
        F.floor(start_offset / split.part_rows).alias("_home"),
        F.floor(
            (start_offset + F.col("_size") + overlap_rows - 1) / split.part_rows
        ).alias("_reach"),
        *(
            F.last(name, ignorenulls=True)
            .over(preceding_window)
            .alias(f"_carried_{name}")
            for name in _FORWARD_FILL_COLUMNS
        ),
    )
    chunks = (
        split.attach(bars, slices)
        .fillna({"_home": 0, "_reach": 0})
        .withColumn("_part", F.explode(F.sequence("_home", "_reach")))
        .withColumn("_own", F.expr("_part = _home"))
        .repartition(*key, "_part")
    )
    return chunks, f"PARTITION BY {key_sql}, _part ORDER BY ts"
