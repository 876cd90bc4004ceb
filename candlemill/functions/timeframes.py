"""Client, vendor and warehouse timeframe mappings, and lookback period helpers.

``1m`` means one month to clients but one minute to the frame vendor, so the mappings are kept separate.
"""

import re
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class FetchSpec(NamedTuple):
    """Request parameters for fetching one timeframe from the frame vendor."""

    label: str
    vendor_code: str
    lookback: str


# Stored timeframes and the lookback fetched for each on every run.
HISTORY_FETCH_SPECS = (
    FetchSpec("hourly", "1h", "60d"),
    FetchSpec("daily", "1d", "1y"),
    FetchSpec("weekly", "1wk", "5y"),
    FetchSpec("monthly", "1mo", "10y"),
)
# Intraday intervals and their fixed lookbacks.
INTRADAY_FETCH_SPECS = (
    FetchSpec("1min", "1m", "1d"),
    FetchSpec("5min", "5m", "5d"),
    FetchSpec("15min", "15m", "5d"),
    FetchSpec("30min", "30m", "5d"),
    FetchSpec("60min", "1h", "60d"),
)
FETCH_SPECS = {
    spec.label: spec for spec in (*HISTORY_FETCH_SPECS, *INTRADAY_FETCH_SPECS)
}
TIMEFRAMES = tuple(spec.label for spec in HISTORY_FETCH_SPECS)
TIMEFRAME_BY_VENDOR_CODE = {
    spec.vendor_code: spec.label for spec in HISTORY_FETCH_SPECS
}
DEFAULT_TIMEFRAME = "daily"

# Period codes used in client requests.
TIMEFRAME_BY_PERIOD = {"1h": "hourly", "1d": "daily", "1w": "weekly", "1m": "monthly"}

# Supported lookback periods, and those that are capped for hourly bars.
LOOKBACKS = (
    "1d",
    "5d",
    "60d",
    "1mo",
    "3mo",
    "6mo",
    "1y",
    "2y",
    "5y",
    "10y",
    "ytd",
    "max",
)
LOOKBACKS_OVER_HOURLY_LIMIT = ("1y", "2y", "5y", "10y", "max")

_LOOKBACK_UNITS = {"d": "DAY", "mo": "MONTH", "y": "YEAR"}


def map_lookup(key: Column, mapping: Mapping[str, object]) -> Column:
    """Look up ``key`` in a mapping of literals or columns, returning null if it is not found."""
    entries = [F.lit(part) for entry in mapping.items() for part in entry]
    return F.try_element_at(F.create_map(*entries), key)


def resolve_timeframe(period: Column, timeframe: Column) -> Column:
    """Resolve a request's timeframe from a recognized ``period``, falling back to ``timeframe`` and then daily."""
    return F.coalesce(
        map_lookup(period, TIMEFRAME_BY_PERIOD), timeframe, F.lit(DEFAULT_TIMEFRAME)
    )


def vendor_code(timeframe: Column) -> Column:
    """Return the frame vendor's code for a stored timeframe. Unknown timeframes fall back to daily."""
    codes = {spec.label: spec.vendor_code for spec in HISTORY_FETCH_SPECS}
    return F.coalesce(map_lookup(timeframe, codes), F.lit(codes[DEFAULT_TIMEFRAME]))


def default_lookback(timeframe: Column) -> Column:
    """Return the default lookback for a stored timeframe. Unknown timeframes fall back to daily."""
    lookbacks = {spec.label: spec.lookback for spec in HISTORY_FETCH_SPECS}
    return F.coalesce(
        map_lookup(timeframe, lookbacks), F.lit(lookbacks[DEFAULT_TIMEFRAME])
    )


def hourly_lookback(lookback: str) -> str:
    """Return the effective lookback for hourly bars, using the hourly default if ``lookback`` exceeds the limit."""
    return (
        FETCH_SPECS["hourly"].lookback
        if lookback in LOOKBACKS_OVER_HOURLY_LIMIT
        else lookback
    )


def get_history_fetch_spec(timeframe: str, lookback: str) -> FetchSpec:
    """Build a fetch spec with a custom lookback. An unknown ``timeframe`` is passed through as the vendor code."""
    code = FETCH_SPECS[timeframe].vendor_code if timeframe in FETCH_SPECS else timeframe
    return FetchSpec(
        timeframe,
        code,
        (
            hourly_lookback(lookback)
            if code == FETCH_SPECS["hourly"].vendor_code
            else lookback
        ),
    )


def get_intraday_fetch_spec(interval: str) -> FetchSpec:
    """Return the fetch spec for an intraday interval. Unknown intervals fall back to ``60min``."""
    return next(
        (spec for spec in INTRADAY_FETCH_SPECS if spec.label == interval),
        FETCH_SPECS["60min"],
    )


def lookback_start(lookback: str, as_of: Column) -> Column:
    """Subtract a lookback in days (``60d``), calendar months (``3mo``) or calendar years (``5y``) from ``as_of``."""
    match = re.fullmatch(r"(\d+)(d|mo|y)", lookback)
    if match is None:
        raise ValueError(f"Unknown look-back {lookback!r}")
    return as_of - F.expr(f"INTERVAL {match[1]} {_LOOKBACK_UNITS[match[2]]}")


def in_lookback(ts: Column, lookback: str, as_of: Column) -> Column:
    """Check whether ``ts`` is in the lookback window ending at ``as_of``. The start is inclusive only for ``ytd``."""
    if lookback == "max":
        return ts <= as_of
    if lookback == "ytd":
        return ts.between(
            F.trunc(as_of.cast("date"), "year").cast("timestamp_ntz"), as_of
        )
    return (ts > lookback_start(lookback, as_of)) & (ts <= as_of)
