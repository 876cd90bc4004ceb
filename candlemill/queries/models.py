"""Queries that train, evaluate and apply close price models."""

from collections.abc import Callable
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.times import timestamp_literal
from candlemill.operators import close_model
from candlemill.operators.least_squares import evaluate_walk_forward
from candlemill.plans import training
from candlemill.session import create_workspace
from candlemill.sources.inputs import read_table, read_table_with_file_schema

HOLDOUT_START = datetime(2025, 3, 1)


def retrain_close_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model on bars before ``HOLDOUT_START`` and score the holdout set."""
    return _score_holdout(spark, data_dir, close_model.fit_linear)


def boosted_close_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees on bars before ``HOLDOUT_START`` and score the holdout set."""
    return _score_holdout(spark, data_dir, close_model.fit_boosted)


def predict_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a linear model on the main table, then use it to score every legacy bar."""
    model = training.retrain_close_model(
        _read_bars(spark, data_dir), create_workspace(spark, "close-model")
    )
    predictions = close_model.predict_close(
        read_table_with_file_schema(spark, data_dir, "stock_data"), model
    )
    return predictions.select("id", "symbol", "ts", "predicted_close")


def close_model_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one linear model per series and return its saved coefficients and error."""
    return training.retrain_series_models(
        _read_bars(spark, data_dir), create_workspace(spark, "series-models")
    )


def close_model_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's walk-forward error, using a model trained on all prior months."""
    return evaluate_walk_forward(_read_bars(spark, data_dir))


def _read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stock_data_v2")


def _score_holdout(
    spark: SparkSession, data_dir: str, fit: Callable[[DataFrame], PipelineModel]
) -> DataFrame:
    bars = close_model.filter_complete_bars(_read_bars(spark, data_dir), ["ts"])
    is_holdout = F.col("ts") >= timestamp_literal(HOLDOUT_START)
    model = training.retrain_close_model(
        bars.filter(~is_holdout), create_workspace(spark, "close-model"), fit
    )
    predictions = close_model.predict_close(bars.filter(is_holdout), model)
    return predictions.select("id", "symbol", "ts", "open", "close", "predicted_close")
