"""Number parsing and formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "n/a"

# Stricter than a cast, which also accepts surrounding whitespace, "1d" and hexadecimal.
_DECIMAL_PATTERN = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"


def parse_number(text: Column, missing: str) -> Column:
    """Parse a decimal string as a double.

    Nulls and strings matching the ``missing`` regex return null. Any other non-numeric input returns NaN, so
    callers can distinguish invalid values from missing ones without parsing twice.
    """
    return F.when(text.rlike(_DECIMAL_PATTERN), text.cast("double")).when(
        ~text.rlike(rf"^(?:{missing})\z"), float("nan")
    )


def finite(name: str) -> Column:
    """Cast the named column to double, replacing NaN and infinite values with null."""
    return F.expr(
        f"IF(abs(double(`{name}`)) < double('Infinity'), double(`{name}`), NULL) AS `{name}`"
    )


def fixed_text(value: Column, decimals: int = 2) -> Column:
    """Format ``value`` in fixed-point notation without thousands separators.

    Magnitudes below 1e37 are rounded half-even from their exact binary value.
    """
    zero_fraction = "." + "0" * decimals
    # From 2^53 up, Java zero-pads the shortest representation. These values are integers, so rebuild them from two longs.
    high, low = (
        part.cast("long").cast("decimal(19, 0)")
        for part in (value / 2.0**62, value % 2.0**62)
    )
    exact_text = F.concat((high * 2**62 + low).cast("string"), F.lit(zero_fraction))
    rounded_text = F.call_function("format_number", value, F.lit(f"0{zero_fraction}"))
    return F.when(F.abs(value).between(2.0**53, 1e37), exact_text).otherwise(
        rounded_text
    )


def fill_not_available(text: Column) -> Column:
    """Replace nulls in ``text`` with ``n/a``."""
    return F.coalesce(text, F.lit(NOT_AVAILABLE))


def format_price(value: Column) -> Column:
    """Format a price like ``$12.50``, returning ``n/a`` for null."""
    return fill_not_available(F.concat(F.lit("$"), fixed_text(value)))
