"""Column validation and projection helpers shared by operators."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType


def require_columns(df: DataFrame, columns: Iterable[str], input_name: str) -> None:
    """Raise ``ValueError`` if any of ``columns`` is missing."""
    existing = set(df.columns)
    missing = [name for name in columns if name not in existing]
    if missing:
        raise ValueError(f"Missing from {input_name}: {', '.join(missing)}")


def require_numeric(df: DataFrame, columns: tuple[str, ...], input_name: str) -> None:
    """Raise ``ValueError`` if any of ``columns`` is missing or not numeric."""
    require_columns(df, columns, input_name)
    non_numeric = [
        name
        for name in columns
        if not isinstance(df.schema[name].dataType, NumericType)
    ]
    if non_numeric:
        raise ValueError(f"Not numeric in {input_name}: {', '.join(non_numeric)}")


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a predicate that all ``columns`` are non-null. Unlike ``dropna``, it is pushed down to the file scan."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema``, dropping extra columns and filling missing ones with null."""
    existing = set(df.columns)
    exprs = {
        field.name: f"`{field.name}`" if field.name in existing else "NULL"
        for field in schema
    }
    return df.selectExpr(
        *(
            f"CAST({exprs[field.name]} AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        )
    )


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    With ``withColumns`` the optimizer inlines an expression into every filter and array lambda that uses
    it. A generator acts as an optimization barrier, even if it yields a single row.
    """
    fields = [value.alias(name) for name, value in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))
