"""Helpers for array column expressions."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def string_array_literal(values: Iterable[str]) -> Column:
    """Return an array literal typed as ``array<string>``, even when empty."""
    return F.lit(list(values)).cast("array<string>")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once no matter how often ``func`` references it."""
    return F.get(F.transform(F.array(value), func), 0)
