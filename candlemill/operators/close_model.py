"""Models that predict a bar's close from its own open, high, low and volume."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import predict_batch_udf
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.operators.columns import all_not_null, require_numeric
from candlemill.schemas import DOUBLE, OHLCV

INPUT_COLUMNS = ("open", "high", "low", "volume")

# Called once per worker; returns a function that maps a matrix of INPUT_COLUMNS to one prediction per row.
ExternalModel = Callable[[], Callable[[np.ndarray], np.ndarray]]

# Position of a price within the bar's range: 0 at the low and 1 at the high.
_RANGE_POSITION_SQL = (
    "greatest(0, least(1, coalesce(try_divide({} - low, high - low), 0.5)))"
)


def filter_complete_bars(
    bars: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the bars usable for training: those with no missing prices, volume or ``extra_columns``."""
    require_numeric(bars, OHLCV, "the training bars")
    return bars.filter(all_not_null([*OHLCV, *extra_columns])).dropna(
        subset=list(OHLCV)
    )


def fit_linear(bars: DataFrame) -> PipelineModel:
    """Fit ordinary least squares with an intercept, in one aggregation over :func:`filter_complete_bars`."""
    regression = LinearRegression(
        featuresCol="_features",
        labelCol="close",
        predictionCol="predicted_close",
        solver="normal",
    )
    assembler = VectorAssembler(
        inputCols=list(INPUT_COLUMNS), outputCol="_features", handleInvalid="keep"
    )
    return Pipeline(stages=[assembler, regression]).fit(_prepare_training_data(bars))


def fit_boosted(bars: DataFrame, trees: int = 5, depth: int = 3) -> PipelineModel:
    """Fit gradient-boosted trees that predict the close's position in the bar's range, given the open's.

    Tree predictions are piecewise constant, so on raw prices they could not fit symbols trading at both 2 and 2,000.
    Range positions are scale-invariant. The saved pipeline converts prices to positions and back.
    """
    features = {
        "_open_place": _RANGE_POSITION_SQL.format("open"),
        "_relative_range": "coalesce(try_divide(high - low, open), 0)",
    }
    features_sql = ", ".join(f"{sql} AS {name}" for name, sql in features.items())
    stages = [
        SQLTransformer(statement=f"SELECT *, {features_sql} FROM __THIS__"),
        VectorAssembler(
            inputCols=[*features, "volume"], outputCol="_features", handleInvalid="keep"
        ),
        GBTRegressor(
            featuresCol="_features",
            labelCol="_close_place",
            predictionCol="_place",
            maxIter=trees,
            maxDepth=depth,
            stepSize=0.3,
            minInstancesPerNode=20,
            seed=1,
        ),
        SQLTransformer(
            statement="SELECT *, low + _place * (high - low) AS predicted_close FROM __THIS__"
        ),
    ]
    labelled = _prepare_training_data(bars).withColumn(
        "_close_place", F.expr(_RANGE_POSITION_SQL.format("close"))
    )
    return Pipeline(stages=stages).fit(labelled)


def predict_close(bars: DataFrame, model: PipelineModel | ExternalModel) -> DataFrame:
    """Add ``predicted_close``, which is null where an input is null or NaN. Supports streaming DataFrames."""
    require_numeric(bars, INPUT_COLUMNS, "the bars to score")
    is_valid = F.expr(
        " AND ".join(
            f"{name} IS NOT NULL AND NOT isnan({name})" for name in INPUT_COLUMNS
        )
    )
    if isinstance(model, PipelineModel):
        scored = model.transform(bars)
    else:
        predict = predict_batch_udf(
            model,
            return_type=DOUBLE,
            batch_size=10_000,
            input_tensor_shapes=[[len(INPUT_COLUMNS)]],
        )
        # Many estimators reject missing values, so invalid rows are zero-filled for scoring and masked below.
        inputs = (
            F.when(is_valid, F.col(name).cast("double")).otherwise(0.0)
            for name in INPUT_COLUMNS
        )
        scored = bars.withColumn("predicted_close", predict(F.array(*inputs)))
    return scored.select(
        *bars.columns,
        F.when(is_valid, F.col("predicted_close")).alias("predicted_close"),
    )


def _prepare_training_data(bars: DataFrame) -> DataFrame:
    training_df = filter_complete_bars(bars).select(*OHLCV)
    if training_df.isEmpty():
        raise ValueError("There are no complete bars to fit a close model on")
    return training_df
