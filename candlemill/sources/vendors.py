"""Fetch live vendor data using caller-supplied functions.

Results match the landing table schemas, so the same operators work on both. They are checkpointed to stop
Spark from calling the vendor again for each downstream action. A task that fails before the checkpoint repeats
its calls on retry.
"""

import json
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.times import timestamp_literal
from candlemill.operators.skew import get_shuffle_partitions
from candlemill.operators.vendor_payloads import TIME_SERIES_KEY_TEMPLATE
from candlemill.schemas import OHLCV
from candlemill.session import materialize

# (symbol, vendor code, lookback) -> a DataFrame of Open, High, Low, Close and Volume by Date or Datetime.
FrameFetcher = Callable[[str, str, str], pd.DataFrame]
# (symbol, interval) -> the response body.
JsonFetcher = Callable[[str, str], str]


@dataclass(frozen=True)
class RateLimit:
    """Rate limit for the JSON vendor: each of ``lanes`` parallel tasks pauses after ``successes`` valid responses."""

    successes: int = 5
    pause_seconds: float = 65.0
    lanes: int = 1


def fetch_frames(
    requests: DataFrame, fetcher: FrameFetcher, run_at: datetime
) -> DataFrame:
    """Fetch raw vendor rows for each ``symbol``, ``vendor_code`` and ``lookback``.

    A failed or empty fetch returns one row with a null timestamp, so it produces no bars but can still be reported.
    """

    def fetch_partition(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for symbol, vendor_code, lookback in batch.itertuples(index=False):
                try:
                    pdf, error = (
                        _normalize_vendor_frame(fetcher(symbol, vendor_code, lookback)),
                        None,
                    )
                except Exception as exc:
                    pdf, error = _normalize_vendor_frame(pd.DataFrame()), repr(exc)
                yield pdf.assign(
                    row_id=range(len(pdf)),
                    symbol=symbol,
                    bar_interval=vendor_code,
                    error=error,
                )

    ohlcv_ddl = ", ".join(f"{name} double" for name in OHLCV)
    schema = f"row_id long, symbol string, bar_interval string, bar_datetime timestamp_ntz, {ohlcv_ddl}, error string"
    repartitioned = requests.select("symbol", "vendor_code", "lookback").repartition(
        get_shuffle_partitions(requests)
    )
    fetched = repartitioned.mapInPandas(fetch_partition, schema)
    return materialize(
        fetched.withColumns(
            {
                "run_at": timestamp_literal(run_at),
                "bar_date": F.lit(None).cast("timestamp_ntz"),
            }
        )
    )


def fetch_payloads(
    requests: DataFrame,
    fetcher: JsonFetcher,
    fetched_at: datetime,
    rate_limit: RateLimit = RateLimit(),
) -> DataFrame:
    """Fetch one response per ``symbol`` and ``bar_interval``. Failed requests have an ``error`` and a null payload."""

    def fetch_partition(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        success_count = 0
        for batch in batches:
            for symbol, interval in batch.itertuples(index=False):
                if success_count == rate_limit.successes:
                    time.sleep(rate_limit.pause_seconds)
                    success_count = 0
                try:
                    body, error = fetcher(symbol, interval), None
                    success_count += _has_valid_prices(body, interval)
                except Exception as exc:
                    body, error = None, repr(exc)
                yield pd.DataFrame(
                    [
                        {
                            "symbol": symbol,
                            "bar_interval": interval,
                            "payload": body,
                            "error": error,
                        }
                    ]
                )

    repartitioned = requests.select("symbol", "bar_interval").repartition(
        rate_limit.lanes
    )
    fetched = repartitioned.mapInPandas(
        fetch_partition,
        "symbol string, bar_interval string, payload string, error string",
    )
    timestamped = fetched.withColumn("fetched_at", timestamp_literal(fetched_at))
    return materialize(
        timestamped.withColumn(
            "payload_id", F.xxhash64("symbol", "bar_interval", "fetched_at")
        )
    )


def _has_valid_prices(body: str, interval: str) -> bool:
    """Return whether the response's time series has at least one non-null value and all such values are numeric."""
    try:
        entries = json.loads(body)[TIME_SERIES_KEY_TEMPLATE % interval].values()
        return bool(
            [
                float(value)
                for entry in entries
                for value in entry.values()
                if value is not None
            ]
        )
    except (AttributeError, KeyError, TypeError, ValueError):
        return False


def _normalize_vendor_frame(pdf: pd.DataFrame) -> pd.DataFrame:
    """Normalize a vendor DataFrame to lowercase OHLCV columns and UTC timestamps, dropping all other columns."""
    if pdf.empty:
        pdf = pd.DataFrame({"Datetime": [pd.NaT]})
    pdf = pdf.reset_index().rename(columns=str.lower)
    timestamps = pd.to_datetime(
        pdf["datetime" if "datetime" in pdf else "date"], utc=True
    )
    return (
        pdf.reindex(columns=OHLCV)
        .astype(float)
        .assign(bar_datetime=timestamps.dt.tz_localize(None))
    )
