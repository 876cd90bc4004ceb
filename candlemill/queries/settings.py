"""Fixed run timestamps and shared setup and output helpers for the built-in queries."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.schemas import BAR_KEY, BAR_VALUES
from candlemill.session import create_workspace
from candlemill.sources.stored_table import StoredTable
from candlemill.sources.warehouse import Warehouse

RUN_AT = datetime(2025, 3, 14, 21)
LOADED_AT = datetime(2025, 3, 15)


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, label: str
) -> Warehouse:
    """Create a warehouse whose tables are seeded from the input tables of the same name."""
    return Warehouse(spark, create_workspace(spark, label), initial_dir=data_dir)


def stored_bars(bars: StoredTable) -> DataFrame:
    """Read the main bar table without its version columns."""
    return bars.read().select(*BAR_KEY, *BAR_VALUES, "created_at")


def to_comma_separated(column_name: str) -> Column:
    """Join an array column into a comma-separated string, skipping null elements."""
    return F.array_join(column_name, ",").alias(column_name)
