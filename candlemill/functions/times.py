"""Parsing, bucketing and formatting of UTC timestamps.

``date_trunc`` and ``date_format`` convert through the session time zone and shift timestamps that fall in its
daylight-saving gap. These expressions avoid both, so results do not depend on the session time zone.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Intraday bar sizes in minutes, and truncation units for calendar-based bar sizes.
INTRADAY_MINUTES = {"1min": 1, "5min": 5, "15min": 15, "30min": 30, "hourly": 60}
CALENDAR_UNITS = {"weekly": "week", "monthly": "month"}
BAR_SIZES = (*INTRADAY_MINUTES, "daily", *CALENDAR_UNITS)

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"

# Regex fragments for ISO dates and timestamps.
_DATE = r"\d{4}-\d\d-\d\d"
_MINUTE = r"[T ]\d\d:\d\d"
_SECOND = r":\d\d(?:\.\d+)?"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def timestamp_literal(dt: datetime) -> Column:
    """Return a UTC timestamp literal. A naive ``dt`` is interpreted as UTC, never as system local time."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ'{dt.isoformat(sep=' ')}'")


def epoch_micros(ts: Column) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return F.call_function("div", ts - F.expr(_EPOCH), F.expr(_MICROSECOND))


def to_utc_ntz(ts: Column) -> Column:
    """Convert a timezone-aware Spark timestamp to ``timestamp_ntz`` in UTC."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * F.unix_micros(ts)


def parse_timestamp(text: Column, source_zone: str | None = None) -> Column:
    """Parse an ISO date or timestamp into UTC, returning null for any other input.

    Explicit offsets are applied. Values without one are interpreted in ``source_zone``, which defaults to UTC.
    """
    naive_ts = text.try_cast("timestamp_ntz")
    if source_zone is not None:
        naive_ts = F.convert_timezone(F.lit(source_zone), F.lit("UTC"), naive_ts)
    # Spark only parses an offset that follows the seconds field, so add the seconds if they are missing.
    text_with_offset = F.when(
        text.rlike(rf"^{_DATE}{_MINUTE}{_SECOND}{_ZONE}\z"), text
    ).when(
        text.rlike(rf"^{_DATE}{_MINUTE}{_ZONE}\z"),
        F.regexp_replace(text, f"({_MINUTE})", "$1:00"),
    )
    return F.when(
        text.rlike(rf"^{_DATE}(?:{_MINUTE}(?:{_SECOND})?)?\z"), naive_ts
    ).otherwise(to_utc_ntz(text_with_offset.try_cast("timestamp")))


def bucket_start(ts: Column, timeframe: str) -> Column:
    """Truncate ``ts`` to the start of its ``timeframe`` bar. Weeks start on Monday."""
    if timeframe not in BAR_SIZES:
        raise ValueError(
            f"Unknown bar size {timeframe!r}; choose from {', '.join(BAR_SIZES)}"
        )
    day = ts.cast("date")
    if timeframe in CALENDAR_UNITS:
        return F.trunc(day, CALENDAR_UNITS[timeframe]).cast("timestamp_ntz")
    midnight = day.cast("timestamp_ntz")
    if timeframe == "daily":
        return midnight
    interval = F.expr(f"INTERVAL {INTRADAY_MINUTES[timeframe]} MINUTE")
    return midnight + interval * F.call_function("div", ts - midnight, interval)


def format_fractional_seconds(ts: Column) -> Column:
    """Format the fractional seconds, such as ``.25``, returning an empty string for a whole second."""
    return F.substring(ts.cast("string"), 20, 7)


def format_iso_timestamp(ts: Column) -> Column:
    """Format ``ts`` as ``yyyy-MM-ddTHH:mm:ss``, appending six fractional digits only if the fraction is nonzero."""
    text = F.translate(ts.cast("string"), " ", "T")
    return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)


def format_to_minute(ts: Column) -> Column:
    """Format ``ts`` as ``yyyy-MM-dd HH:mm``."""
    return F.substring(ts.cast("string"), 1, 16)


def format_run_timestamp(ts: Column) -> Column:
    """Format ``ts`` as ``yyyy-MM-dd_HH-mm-ss`` for snapshot file names."""
    text = F.substring(ts.cast("string"), 1, 19)
    return F.replace(F.replace(text, F.lit(" "), F.lit("_")), F.lit(":"), F.lit("-"))


def file_stamp(ts: Column) -> Column:
    """Format ``ts`` as ``yyyyMMdd_HHmmss`` for saved analyses."""
    return F.translate(F.substring(ts.cast("string"), 1, 19), " -:", "_")
