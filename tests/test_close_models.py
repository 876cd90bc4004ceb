from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from candlemill.operators.close_model import INPUT_COLUMNS, predict_close
from candlemill.operators.least_squares import fit_per_series, evaluate_walk_forward
from candlemill.plans import training
from candlemill.queries import models, streams
from candlemill.schemas import OHLCV
from candlemill.sources.published import read_published
from candlemill.sources.saved_models import load_model
from tests.support import assert_same_rows, at, table, values


def build_design_matrix(bars):
    return np.column_stack(
        [np.ones(len(bars)), bars[list(INPUT_COLUMNS)].to_numpy(float, na_value=np.nan)]
    )


def fit_least_squares(bars):
    design_matrix = build_design_matrix(bars)
    scale = np.maximum(np.abs(design_matrix).max(axis=0), 1)
    return np.linalg.lstsq(design_matrix / scale, bars["close"], rcond=1e-11)[0] / scale


def rmse(bars, weights):
    return float(
        np.sqrt(np.mean((build_design_matrix(bars) @ weights - bars["close"]) ** 2))
    )


def read_complete_bars(data_dir, *extra_required_columns):
    return pd.read_parquet(f"{data_dir}/stock_data_v2.parquet").dropna(
        subset=[*OHLCV, *extra_required_columns]
    )


def generate_random_bars(symbol, count=40, level=50.0, **columns):
    rng = np.random.default_rng(count)
    opens = level + rng.normal(size=count).cumsum()
    bars = pd.DataFrame(
        {
            "symbol": symbol,
            "timeframe": "daily",
            "ts": [at("2020-01-01") + timedelta(days=n) for n in range(count)],
            "open": opens,
            "high": opens + rng.random(count),
            "low": opens - rng.random(count),
            "close": opens + rng.normal(size=count) / 3,
            "volume": rng.integers(1, 10**9, count).astype(float),
        }
    )
    return bars.assign(**columns)


def to_bars_df(spark, bars):
    return table(spark, "stock_data_v2", bars.to_dict("records"))


def assert_best_fits(fits, bars):
    series = {
        key: rows
        for key, rows in bars.groupby(["symbol", "timeframe"])
        if len(rows) >= 30
    }
    fits = values(fits)
    assert [row[:3] for row in fits] == [
        (*key, len(rows)) for key, rows in sorted(series.items())
    ]
    for symbol, timeframe, _, *weights, reported_rmse in fits:
        rows = series[symbol, timeframe]
        for expected_rmse in (
            rmse(rows, fit_least_squares(rows)),
            rmse(rows, np.array(weights)),
        ):
            assert reported_rmse == pytest.approx(
                expected_rmse if expected_rmse >= 1e-6 else 0, rel=1e-7, abs=0
            )


def compute_monthly_errors(bars):
    for month, test in bars.groupby(bars["ts"].dt.to_period("M").dt.start_time):
        train = bars[bars["ts"] < month]
        if len(train) >= 200:
            yield month, len(train), len(test), rmse(
                test, fit_least_squares(train)
            ), rmse(test, np.array([0, 1, 0, 0, 0]))


@pytest.mark.parametrize(
    ("query", "scored", "id_column"),
    [
        (models.predict_close, "stock_data", "id"),
        (streams.stream_predict_close, "vendor_bars", "row_id"),
    ],
)
def test_saved_model_matches_least_squares_fit(
    spark, data_dir, query, scored, id_column
):
    bars = pd.read_parquet(f"{data_dir}/{scored}.parquet").drop_duplicates(id_column)
    predictions = build_design_matrix(bars) @ fit_least_squares(
        read_complete_bars(data_dir)
    )
    expected = [
        (n, None if np.isnan(value) else float(value))
        for n, value in zip(bars[id_column], predictions)
    ]
    assert_same_rows(
        query(spark, data_dir).select(id_column, "predicted_close"), expected, 1e-8
    )


@pytest.mark.parametrize(
    "query", [models.retrain_close_model, models.boosted_close_model]
)
def test_model_halves_open_price_baseline_error_on_holdout(spark, data_dir, query):
    holdout = read_complete_bars(data_dir, "ts").query("ts >= '2025-03-01'")
    scored = query(spark, data_dir).toArrow().to_pandas()
    assert (
        sorted(scored["id"]) == sorted(holdout["id"])
        and np.isfinite(scored["predicted_close"]).all()
    )
    mae = scored[["predicted_close", "open"]].sub(scored["close"], axis=0).abs().mean()
    assert mae["predicted_close"] <= 0.5 * mae["open"]


def test_retraining_overwrites_model_unless_fit_fails(spark, tmp_path):
    location = str(tmp_path)
    test_df = to_bars_df(spark, generate_random_bars("P", 1, open=10.0))
    with pytest.raises(FileNotFoundError, match="No close model"):
        load_model(spark, location)
    for factor in (2, 3):
        training.retrain_close_model(
            to_bars_df(spark, generate_random_bars("A")).withColumn(
                "close", F.col("open") * factor
            ),
            location,
        )
    with pytest.raises(ValueError, match="no complete bars"):
        training.retrain_close_model(
            to_bars_df(spark, generate_random_bars("A", close=None)), location
        )
    assert values(
        predict_close(test_df, load_model(spark, location)), "predicted_close"
    ) == [pytest.approx(30)]


def test_external_model_never_receives_missing_features(spark):
    def load_external_model():
        return lambda features: np.asarray_chkfinite(features) @ [1, 10, 100, 1000]

    valid_row = {"open": 1.0, "high": 2.0, "low": 3.0, "volume": 4.0}
    bars = table(
        spark,
        "stock_data",
        [valid_row, valid_row | {"low": None}, valid_row | {"high": float("nan")}],
    )
    assert values(predict_close(bars, load_external_model), "predicted_close") == [
        None,
        None,
        4321.0,
    ]
    with pytest.raises(ValueError, match="Missing.*: low"):
        predict_close(bars.drop("low"), load_external_model)
    with pytest.raises(ValueError, match="Not numeric.*: volume"):
        predict_close(bars.withColumn("volume", F.lit("4")), load_external_model)


def test_per_series_models_match_least_squares_fits(spark, data_dir):
    assert_best_fits(
        models.close_model_per_series(spark, data_dir),
        read_complete_bars(data_dir, "symbol", "timeframe", "ts"),
    )


def test_fit_handles_constant_and_collinear_features(spark):
    bars = pd.concat(
        [
            generate_random_bars("SHORT", 29),
            generate_random_bars("ZEROS", **dict.fromkeys(OHLCV, 0.0)),
            generate_random_bars("FLAT", open=0.1, high=0.1, low=0.1, volume=7.0),
            generate_random_bars("OFFSET", high=lambda bars: bars["open"] + 0.1),
            generate_random_bars(
                "SCALED",
                high=lambda bars: bars["open"] * 1.01,
                low=lambda bars: bars["open"] * 0.99,
            ),
            generate_random_bars(
                "EXACT",
                level=90_000.0,
                close=lambda bars: 3 + bars["high"] + bars["low"] - bars["open"],
            ),
            generate_random_bars("DEAR", level=700_000.0),
        ]
    )
    assert_best_fits(fit_per_series(to_bars_df(spark, bars)), bars)


def test_retraining_overwrites_previous_series_models(spark, tmp_path):
    for symbol in "AB":
        training.retrain_series_models(
            to_bars_df(spark, generate_random_bars(symbol)), str(tmp_path)
        )
    assert values(read_published(spark, str(tmp_path)), "symbol") == ["B"]


def test_walk_forward_matches_monthly_refit(spark, data_dir):
    assert_same_rows(
        models.close_model_walk_forward(spark, data_dir),
        compute_monthly_errors(read_complete_bars(data_dir, "ts")),
        1e-8,
    )


def test_walk_forward_ignores_constant_feature(spark):
    bars = generate_random_bars("A", 400, volume=0.1)
    assert_same_rows(
        evaluate_walk_forward(to_bars_df(spark, bars)),
        compute_monthly_errors(bars),
        1e-8,
    )
    assert values(evaluate_walk_forward(to_bars_df(spark, bars.head(200)))) == []
