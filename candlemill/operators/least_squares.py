"""Fit many least-squares models of the close price in a single pass over the bars.

Means and covariances are sufficient statistics for a linear fit and its error. Spark aggregates them for
groups of any size, and the resulting small linear systems are solved in batches.

Prices within a bar are nearly equal, so using their raw covariances would lose most of the precision. High, low
and close are therefore expressed relative to the open, and the weights are converted back at the end.
"""

from collections.abc import Iterable, Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.times import bucket_start
from candlemill.operators.close_model import filter_complete_bars
from candlemill.schemas import BAR_KEY, SERIES_KEY

# The four features, followed by the target.
_TERMS = ("open", "high - open", "low - open", "volume", "close - open")
_NUM_TERMS = len(_TERMS)
_TARGET_INDEX = _NUM_TERMS - 1
_TERM_INDEX_PAIRS = list(product(range(_NUM_TERMS), repeat=2))

# An RMSE below this threshold is reported as zero.
EXACT_FIT_TOLERANCE = 1e-6
# Relative tolerances below which a standard deviation, singular value or residual variance is rounding error.
_CONSTANT_FEATURE_TOLERANCE = 1e-11
_COLLINEARITY_TOLERANCE = 1e-12
_RESIDUAL_TOLERANCE = 1e-14


def fit_per_series(bars: DataFrame, min_bars: int = 30) -> DataFrame:
    """Return fitted weights and ``rmse`` for each series with enough complete bars. Collinear features are allowed."""
    moments = _compute_moments(filter_complete_bars(bars, BAR_KEY), SERIES_KEY).where(
        F.col("n") >= min_bars
    )
    fit = _fit_and_score("mean", "covariance", "mean", "covariance")
    return moments.withColumn("fit", fit).selectExpr(
        *SERIES_KEY,
        "n AS bar_count",
        "fit.intercept",
        "fit.w_open",
        "fit.w_high",
        "fit.w_low",
        "fit.w_volume",
        f"IF(fit.rmse < {EXACT_FIT_TOLERANCE}, 0D, fit.rmse) AS rmse",
    )


def evaluate_walk_forward(bars: DataFrame, min_training_bars: int = 200) -> DataFrame:
    """Compute each month's RMSE for a model trained on all earlier bars and for a baseline that predicts the open."""
    month = bucket_start(F.col("ts"), "monthly").alias("month_start")
    monthly_moments = _compute_moments(filter_complete_bars(bars, ["ts"]), [month])

    # There is one row per calendar month from here on, so an unpartitioned window is safe. Means are pooled
    # as offsets from the first month's mean, so a constant feature keeps a variance of exactly zero.
    month_window = Window.orderBy("month_start")
    over_prior_months = (
        "OVER (ORDER BY month_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    shifted_moments = monthly_moments.withColumn(
        "origin", F.first("mean").over(month_window)
    ).withColumn(
        "shift", F.zip_with("mean", "origin", lambda mean, origin: mean - origin)
    )
    first_moment_sums = (
        f"sum(n * shift[{i}]) {over_prior_months}" for i in range(_NUM_TERMS)
    )
    second_moment_sums = (
        f"sum(n * (covariance[{i * _NUM_TERMS + j}] + shift[{i}] * shift[{j}])) {over_prior_months}"
        for i, j in _TERM_INDEX_PAIRS
    )
    pooled_moments = shifted_moments.selectExpr(
        "*",
        f"sum(n) {over_prior_months} AS train_count",
        f"{_array_sql(first_moment_sums)} AS first",
        f"{_array_sql(second_moment_sums)} AS second",
    ).where(F.col("train_count") >= min_training_bars)

    train_mean = _array_sql(
        f"origin[{i}] + first[{i}] / train_count" for i in range(_NUM_TERMS)
    )
    train_covariance = _array_sql(
        f"(second[{i * _NUM_TERMS + j}] - first[{i}] * first[{j}] / train_count) / train_count"
        for i, j in _TERM_INDEX_PAIRS
    )
    fit = _fit_and_score(
        F.expr(train_mean), F.expr(train_covariance), "mean", "covariance"
    )
    return pooled_moments.withColumn("fit", fit).selectExpr(
        "month_start",
        "train_count",
        "n AS test_count",
        "fit.rmse",
        f"sqrt(covariance[{_NUM_TERMS * _NUM_TERMS - 1}] + pow(mean[{_TARGET_INDEX}], 2)) AS baseline_rmse",
    )


def _array_sql(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def _compute_moments(bars: DataFrame, key: Sequence[Column | str]) -> DataFrame:
    """Compute each group's row count ``n``, ``mean`` vector and flattened ``covariance`` matrix of the terms."""
    covariances = (
        f"covar_pop({_TERMS[min(pair)]}, {_TERMS[max(pair)]})"
        for pair in _TERM_INDEX_PAIRS
    )
    return bars.groupBy(*key).agg(
        F.count("*").alias("n"),
        F.expr(_array_sql(f"avg({term})" for term in _TERMS)).alias("mean"),
        F.expr(_array_sql(covariances)).alias("covariance"),
    )


def _solve_least_squares(mean: np.ndarray, covariance: np.ndarray) -> np.ndarray:
    """Solve for the least-squares feature weights of a batch of groups. Constant features get zero weight."""
    stddev = np.sqrt(
        np.maximum(np.diagonal(covariance, axis1=1, axis2=2)[:, :_TARGET_INDEX], 0)
    )
    magnitude = np.abs(mean[:, [0, 0, 0, 3]])
    scale = np.divide(
        1,
        stddev,
        out=np.zeros_like(stddev),
        where=stddev > _CONSTANT_FEATURE_TOLERANCE * magnitude,
    )
    correlation = (
        covariance[:, :_TARGET_INDEX, :_TARGET_INDEX]
        * scale[:, :, None]
        * scale[:, None, :]
    )
    inverse = np.linalg.pinv(correlation, rcond=_COLLINEARITY_TOLERANCE, hermitian=True)
    return (
        np.einsum(
            "gij,gj->gi", inverse, covariance[:, :_TARGET_INDEX, _TARGET_INDEX] * scale
        )
        * scale
    )


def _fit_and_score(*moments: Column | str) -> Column:
    """Fit on the training mean and covariance, then compute the RMSE from the test mean and covariance."""

    @F.pandas_udf(
        "intercept double, w_open double, w_high double, w_low double, w_volume double, rmse double"
    )
    def solve(
        train_mean: pd.Series,
        train_covariance: pd.Series,
        test_mean: pd.Series,
        test_covariance: pd.Series,
    ) -> pd.DataFrame:
        train_mean = np.stack(train_mean)
        test_mean = np.stack(test_mean)
        test_covariance = np.stack(test_covariance).reshape(-1, _NUM_TERMS, _NUM_TERMS)
        weights = _solve_least_squares(
            train_mean, np.stack(train_covariance).reshape(-1, _NUM_TERMS, _NUM_TERMS)
        )

        # A bar's residual is this linear combination of its terms, minus the intercept.
        residual_weights = np.column_stack([-weights, np.ones(len(weights))])
        intercept = np.einsum("gi,gi->g", residual_weights, train_mean)
        bias = np.einsum("gi,gi->g", residual_weights, test_mean - train_mean)
        variance = np.einsum(
            "gi,gij,gj->g", residual_weights, test_covariance, residual_weights
        )
        variance[
            variance
            < _RESIDUAL_TOLERANCE * test_covariance[:, _TARGET_INDEX, _TARGET_INDEX]
        ] = 0
        return pd.DataFrame(
            {
                "intercept": intercept,
                "w_open": 1 + weights[:, 0] - weights[:, 1] - weights[:, 2],
                "w_high": weights[:, 1],
                "w_low": weights[:, 2],
                "w_volume": weights[:, 3],
                "rmse": np.sqrt(variance + bias**2),
            }
        )

    return solve(*moments)
