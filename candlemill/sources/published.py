"""Full-refresh outputs, such as reports. Each run publishes a new version and previous versions are retained."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.sources.folders import get_current_version_path, publish_version


def publish_rows(df: DataFrame, location: str) -> DataFrame:
    """Publish ``df`` as the current version at ``location`` and read it back from storage."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(
        publish_version(spark, location, df.write.parquet)
    )


def read_published(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest published version at ``location``."""
    return spark.read.parquet(get_current_version_path(spark, location, "result"))
