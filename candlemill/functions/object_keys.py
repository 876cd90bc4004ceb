"""Helpers for parsing data lake object keys and building snapshot keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlemill.functions.timeframes import DEFAULT_TIMEFRAME
from candlemill.functions.times import format_run_timestamp, format_fractional_seconds

# Data lake bucket names.
BAR_BUCKET = "stock-data"
COIN_BUCKET = "coin-data"
ANALYSIS_BUCKET = "analyses"


def first_segment(key: Column) -> Column:
    """Return the text before the first slash, or the whole key if it has none."""
    return F.substring_index(key, "/", 1)


def top_folder(key: Column) -> Column:
    """Return the top-level folder of a key, or null for a key at the bucket root."""
    return F.when(key.contains("/"), first_segment(key))


def is_snapshot(key: Column) -> Column:
    """Check whether a key refers to a CSV file inside a folder."""
    return key.endswith(".csv") & key.contains("/")


def snapshot_timeframe(key: Column) -> Column:
    """Extract the timeframe from a key's second folder, defaulting to daily for files directly in the symbol folder."""
    segments = F.split(key, "/")
    return F.when(F.size(segments) > 2, F.get(segments, 1)).otherwise(DEFAULT_TIMEFRAME)


def snapshot_key(symbol: Column, timeframe: Column, run_at: Column) -> Column:
    """Build the object key ``<symbol>/<timeframe>/<run timestamp>.csv``."""
    return F.concat(
        F.concat_ws("/", symbol, timeframe, format_run_timestamp(run_at)), F.lit(".csv")
    )


def is_plain_name(name: Column) -> Column:
    """Check whether ``name`` is a portable file or folder name. A leading ``%`` is reserved for encoded names."""
    return name.rlike(r"^(?!%|\.\.?\z|\..*\.part\z)[^/\\:\p{Cntrl}]+\z") & (
        F.octet_length(name) <= 200
    )


def snapshot_path(symbol: Column, timeframe: Column, run_at: Column) -> Column:
    """Build the lake path for a run's snapshot. Within a series, paths sort chronologically.

    Same as :func:`snapshot_key`, except that symbols that are not valid folder names are URL-encoded and
    any fractional seconds are appended to the timestamp.
    """
    folder = F.when(is_plain_name(symbol), symbol).otherwise(
        F.concat(F.lit("%"), F.url_encode(symbol))
    )
    fraction = F.substring(format_fractional_seconds(run_at), 2, 6)
    # An underscore sorts after the extension's dot, so the whole-second timestamp sorts first.
    timestamp = F.concat_ws(
        "_",
        format_run_timestamp(run_at),
        F.when(fraction != "", F.rpad(fraction, 6, "0")),
    )
    return F.concat(F.concat_ws("/", folder, timeframe, timestamp), F.lit(".csv"))
