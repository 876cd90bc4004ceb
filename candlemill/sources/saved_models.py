"""Save and load fitted close price models."""

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from candlemill.sources.folders import get_current_version_path, publish_version


def save_model(spark: SparkSession, model: PipelineModel, location: str) -> None:
    """Save ``model`` as the current version at ``location``. On failure, the previous version remains current."""
    publish_version(spark, location, model.save)


def load_model(spark: SparkSession, location: str) -> PipelineModel:
    """Load the latest saved model. Raises ``FileNotFoundError`` if none exists."""
    return PipelineModel.load(get_current_version_path(spark, location, "close model"))
