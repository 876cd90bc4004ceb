"""Run ad hoc SQL against the warehouse tables."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from candlemill.functions.times import timestamp_literal


class StatementError(ValueError):
    """Raised when a SQL statement fails. The message includes the Spark error and the statement."""


def run_sql(
    spark: SparkSession,
    statement: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run ``statement`` with ``tables`` as temporary views and ``:name`` markers bound to ``parameters``.

    Parameters are bound as values, never interpolated into the SQL. A ``datetime`` is bound as a UTC timestamp.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    bind_values = {
        name: timestamp_literal(value) if isinstance(value, datetime) else value
        for name, value in (parameters or {}).items()
    }
    try:
        return spark.sql(statement, args=bind_values)
    except PySparkException as exc:
        raise StatementError(
            f"{str(exc).strip().splitlines()[0]}\nin: {statement.strip()}"
        ) from exc
