import random
import statistics
from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candlemill.operators.indicators import add_bar_features, add_indicators
from candlemill.operators.series import plan_series_split
from candlemill.schemas import INDICATORS, SERIES_KEY
from tests.support import simulate_large_data, assert_same_rows, at, frame, values

START = at("2025-01-05")
BARS_SCHEMA = (
    "symbol string, timeframe string, ts timestamp_ntz, close double, volume double"
)


def make_series(closes, volumes=None, symbol="A", step=timedelta(hours=1)):
    pairs = zip(closes, volumes or closes)
    return [
        (symbol, "hourly", START + index * step, *pair)
        for index, pair in enumerate(pairs)
    ]


def percent_changes(numbers):
    last_non_null = None
    for number in numbers:
        previous = last_non_null
        last_non_null = last_non_null if number is None else number
        yield (last_non_null / previous - 1) * 100 if previous else None


def reference_indicators(rows):
    """Yield each row of a single series with its expected indicators, computed in plain Python."""
    closes = [row[3] for row in rows]
    returns = list(percent_changes(closes))
    volume_changes = list(percent_changes(row[4] for row in rows))

    def rolling_aggregate(function, numbers, window_size, index):
        window = numbers[max(index + 1 - window_size, 0) : index + 1]
        return (
            function(window)
            if len(window) == window_size and None not in window
            else None
        )

    for index, row in enumerate(rows):
        means = [
            rolling_aggregate(statistics.fmean, closes, window_size, index)
            for window_size in (20, 50, 200)
        ]
        relative_strength = closes[index] / means[1] if means[1] else None
        volatility = rolling_aggregate(statistics.stdev, returns, 10, index)
        yield *row, *means, returns[index], volatility, volume_changes[
            index
        ], relative_strength


def check(spark, all_series, part_rows=None):
    rows = [row for series in all_series for row in series]
    bars = frame(spark, BARS_SCHEMA, random.Random(1).sample(rows, len(rows)))
    split = plan_series_split(bars, SERIES_KEY, part_rows=part_rows)
    assert_same_rows(
        add_indicators(bars, split=split),
        [row for series in all_series for row in reference_indicators(series)],
    )
    return split


def test_indicators_are_computed_per_series_at_window_boundary_lengths(spark):
    lengths = (0, 1, 9, 10, 11, 19, 20, 49, 50, 199, 200, 201)
    check(
        spark,
        [
            make_series(
                [length + 0.37 * i * (-1) ** i for i in range(length)],
                symbol=f"S{length}",
            )
            for length in lengths
        ],
    )


def test_nulls_are_forward_filled_and_division_by_zero_returns_null(spark):
    result = add_indicators(
        frame(spark, BARS_SCHEMA, make_series([10.0, None, 12.0, 0.0, 0.0, 5.0]))
    )
    returns = [change for _, change in values(result, "ts", "daily_return")]
    assert returns == pytest.approx([None, 0, 20, -100, None, None])


def test_constant_series_has_exactly_zero_volatility(spark):
    result = values(
        add_indicators(frame(spark, BARS_SCHEMA, make_series([0.1] * 50))),
        "ts",
        "volatility_10d",
        "rs_50",
    )
    assert [row[1] for row in result] == [None] * 10 + [0.0] * 40
    assert result[-1][2] == pytest.approx(1)


def test_outlier_close_does_not_reduce_precision_of_later_averages(spark):
    check(spark, [make_series([1e15, *[1.25] * 260])])


def test_overwrites_existing_indicators_and_keeps_schema_on_empty_input(spark):
    bars = frame(spark, BARS_SCHEMA, make_series([1.0])).withColumn(
        "sma_20", F.lit(99.0)
    )
    assert values(add_indicators(bars), "sma_20") == [None]
    assert add_indicators(bars.limit(0)).columns[-7:] == list(INDICATORS)


@pytest.mark.parametrize("part_rows", [7, 150, 400])
def test_splitting_long_series_preserves_indicator_values(spark, part_rows):
    rng = random.Random(part_rows)
    closes = [round(rng.uniform(5, 50), 2) for _ in range(1500)]
    # This run of nulls is longer than any warm-up window, so forward fill must cross split boundaries.
    closes[300:800] = [None] * 500
    volumes = [None] * 450 + [
        rng.choice([0.0, 100.0, 250.0, None]) for _ in range(1050)
    ]
    dense_series = make_series(closes, volumes, "HOT", step=timedelta(seconds=1))
    early_bar = ("HOT", "hourly", at("2024-12-31"), 3.0, None)
    assert check(spark, [dense_series, make_series([2.0] * 5)], part_rows).needed
    assert check(
        spark,
        [
            [early_bar, *dense_series],
            make_series(closes, volumes, "SLOW", step=timedelta(days=3)),
        ],
        part_rows,
    ).needed


def test_skewed_series_is_distributed_across_partitions(spark):
    bars = spark.range(120_000).selectExpr(
        "IF(id % 3 = 0, 'HOT', string(id % 500)) AS symbol",
        "'1min' AS timeframe",
        "TIMESTAMP_NTZ'2025-01-01' + make_dt_interval(0, 0, 0, id / 100) AS ts",
        "double(id % 17 + 1) AS close",
        "1D AS volume",
    )
    with simulate_large_data(spark):
        result = add_indicators(
            bars, split=plan_series_split(bars, SERIES_KEY, part_rows=2_000)
        )
        rows_per_partition = values(
            result.groupBy(F.spark_partition_id()).agg(F.count("sma_20").alias("rows")),
            "rows",
        )
    assert max(rows_per_partition) < 120_000 / 4


@settings(max_examples=6, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.just(0.0) | st.integers(1, 10**5).map(lambda cents: cents / 100),
        min_size=15,
        max_size=70,
    ),
    st.none() | st.integers(2, 30),
)
def test_indicators_match_reference_implementation(spark, closes, part_rows):
    check(
        spark, [make_series(closes), make_series(closes[::-1], symbol="a")], part_rows
    )


@pytest.mark.parametrize("part_rows", [None, 1])
def test_bar_features_index_day_of_week_from_sunday(spark, part_rows):
    bars = frame(
        spark,
        BARS_SCHEMA,
        make_series(
            [10.0, None, 12.0], [0.0, 5.0, 10.0], step=timedelta(days=3, hours=11)
        ),
    )
    features = add_bar_features(
        bars, split=plan_series_split(bars, ["symbol"], part_rows=part_rows)
    )
    assert_same_rows(
        features.select("day_of_week", "hour", "price_change_pct", "volume_change_pct"),
        [(0, 0, None, None), (3, 11, 0.0, None), (6, 22, 20.0, 100.0)],
    )
