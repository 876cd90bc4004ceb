import random
from itertools import groupby

import pytest

from candlemill.operators import horizons
from candlemill.operators.momentum import momentum_indicators
from candlemill.operators.series import plan_series_split
from candlemill.queries import bars
from candlemill.schemas import BAR_KEY, SERIES_KEY
from candlemill.sources.inputs import read_table
from tests.support import assert_same_rows, frame, values
from tests.test_indicators import BARS_SCHEMA, make_series


def make_exponential_smoother(period, alpha):
    seed_values, ema = [], None

    def update(value):
        nonlocal ema
        if ema is not None:
            ema = alpha * value + (1 - alpha) * ema
        elif value is not None:
            seed_values.append(value)
            ema = sum(seed_values) / period if len(seed_values) == period else None
        return ema

    return update


def reference_momentum(rows):
    for _, series_rows in groupby(
        sorted(row[:4] for row in rows), key=lambda row: row[:2]
    ):
        fast, slow, signal = (
            make_exponential_smoother(period, 2 / (period + 1))
            for period in (12, 26, 9)
        )
        gains = make_exponential_smoother(14, 1 / 14)
        losses = make_exponential_smoother(14, 1 / 14)
        prev_close = None
        for *key, close in series_rows:
            if close is None:
                yield *key, None, None, None, None
                continue
            fast_ema, slow_ema = fast(close), slow(close)
            macd = None if slow_ema is None else fast_ema - slow_ema
            avg_gain = avg_loss = None
            if prev_close is not None:
                avg_gain = gains(max(close - prev_close, 0))
                avg_loss = losses(max(prev_close - close, 0))
            indicators, prev_close = (
                (
                    100 * avg_gain / (avg_gain + avg_loss)
                    if avg_gain or avg_loss
                    else None
                ),
                macd,
                signal(macd),
            ), close
            yield *key, close, *(
                0.0 if value and abs(value) < 1e-6 else value for value in indicators
            )


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_momentum_indicators_match_reference_implementation(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    stored_rows = values(
        read_table(spark, data_dir, "stock_data_v2").dropna(subset=BAR_KEY),
        *BAR_KEY,
        "close",
    )
    assert_same_rows(
        bars.momentum_indicators(spark, data_dir), reference_momentum(stored_rows)
    )


@pytest.mark.parametrize("part_rows", [5, 300])
def test_momentum_uses_full_history_when_series_is_split(spark, part_rows):
    rng = random.Random(4)
    varying_closes = [
        None if rng.random() < 0.05 else rng.uniform(90, 110) for _ in range(700)
    ]
    # After a long run of constant prices, RSI still depends on earlier changes outside any warm-up window.
    rows = make_series(varying_closes + [100.0] * 1500 + varying_closes[:50])
    rows += make_series([7.0] * 40, symbol="FLAT") + make_series([1.0], symbol="ONE")
    bars_df = frame(spark, BARS_SCHEMA, rows)
    split = plan_series_split(bars_df, SERIES_KEY, part_rows=part_rows)
    assert split.needed
    assert_same_rows(momentum_indicators(bars_df, split), reference_momentum(rows))


def test_mid_term_report_includes_latest_momentum_values(spark):
    rising_df = frame(
        spark, BARS_SCHEMA, make_series([float(close) for close in range(40)])
    )
    daily_df = rising_df.selectExpr(
        "symbol", "'daily' AS timeframe", "ts", "close", "close AS high", "close AS low"
    )
    reports = horizons.add_reports(
        horizons.compute_horizon_metrics(daily_df),
        slots=horizons.get_latest_momentum(daily_df),
    )
    assert (
        "\nRSI: 100.00\nMACD: 7.00\n"
        in reports.filter("horizon = 'mid'").first().report
    )
