"""Readers for the input tables, each stored as a ``<name>.parquet`` file or directory under the data directory."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.schemas import INPUT_TABLES
from candlemill.sources.folders import escape_pattern


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_table_with_file_schema(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read an input table with the schema inferred from its files, for jobs that must detect missing columns."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a file stream with its declared schema, oldest file first."""
    reader = spark.readStream.schema(INPUT_TABLES[table_name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source only accepts a literal path if it is a directory. A glob can also match a single file.
    return reader.parquet(f"{escape_pattern(data_dir)}/{{{table_name}.parquet}}")
