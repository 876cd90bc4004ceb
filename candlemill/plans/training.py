"""Retrain and save close price models."""

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from candlemill.operators.close_model import fit_linear
from candlemill.operators.least_squares import fit_per_series
from candlemill.sources.published import publish_rows
from candlemill.sources.saved_models import load_model, save_model


def retrain_close_model(
    bars: DataFrame,
    model_path: str,
    fit_model: Callable[[DataFrame], PipelineModel] = fit_linear,
) -> PipelineModel:
    """Fit a model, overwrite the saved version and return the reloaded model.

    If fitting or saving fails, the previous model remains in use.
    """
    save_model(bars.sparkSession, fit_model(bars), model_path)
    return load_model(bars.sparkSession, model_path)


def retrain_series_models(bars: DataFrame, model_path: str) -> DataFrame:
    """Fit one linear model per series, overwrite the saved models and return the stored rows."""
    return publish_rows(fit_per_series(bars), model_path)
