"""Normalize bars from the frame vendor, which returns tabular data.

Each run refetches its full lookback window, so runs overlap and can revise earlier data. Within a run, bars are
deduplicated by keeping the last ingested row.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.numbers import finite
from candlemill.functions.object_keys import snapshot_path
from candlemill.functions.timeframes import (
    HISTORY_FETCH_SPECS,
    INTRADAY_FETCH_SPECS,
    FetchSpec,
    in_lookback,
    map_lookup,
    lookback_start,
)
from candlemill.functions.times import timestamp_literal
from candlemill.operators.indicators import add_indicators
from candlemill.operators.ranking import get_latest_per_key
from candlemill.operators.series import plan_series_split
from candlemill.operators.skew import LookupTable
from candlemill.schemas import OHLCV, SERIES_KEY

RUN_KEY = (*SERIES_KEY, "run_at")


def build_ingest_requests(
    symbols: DataFrame,
    run_at: datetime,
    fetches: Sequence[FetchSpec] = HISTORY_FETCH_SPECS,
) -> DataFrame:
    """Build one request per symbol and timeframe, with its vendor code and time range."""
    end = timestamp_literal(run_at)
    requests = (
        F.struct(
            F.lit(fetch.label).alias("timeframe"),
            F.lit(fetch.vendor_code).alias("vendor_code"),
            F.lit(fetch.lookback).alias("lookback"),
            lookback_start(fetch.lookback, end).alias("range_start"),
        )
        for fetch in fetches
    )
    return symbols.select(
        "symbol", F.inline(F.array(*requests)), end.alias("range_end")
    )


def normalize_bars(
    raw_bars: DataFrame, fetches: Sequence[FetchSpec] = HISTORY_FETCH_SPECS
) -> DataFrame:
    """Normalize the raw rows for ``fetches``: a single timestamp column, a timeframe label, and null for NaN."""
    labels = {fetch.vendor_code: fetch.label for fetch in fetches}
    vendor_code = F.col("bar_interval")
    return raw_bars.filter(vendor_code.isin(*labels)).select(
        "symbol",
        map_lookup(vendor_code, labels).alias("timeframe"),
        "run_at",
        F.coalesce("bar_datetime", "bar_date").alias("ts"),
        *map(finite, OHLCV),
        "row_id",
    )


def extract_intraday_bars(raw_bars: DataFrame) -> DataFrame:
    """Return the deduplicated bars of each intraday run, limited to the interval's lookback window."""
    bars = _deduplicate_run_bars(
        _filter_within_lookback(raw_bars, INTRADAY_FETCH_SPECS)
    )
    return bars.withColumnRenamed("timeframe", "bar_interval")


def build_history_bars(
    raw_bars: DataFrame,
    symbols: DataFrame | None = None,
    fetches: Sequence[FetchSpec] = HISTORY_FETCH_SPECS,
) -> DataFrame:
    """Return the bars of every run with indicators computed per run, optionally filtered to ``symbols``."""
    split = plan_series_split(normalize_bars(raw_bars, fetches), RUN_KEY)
    bars = _filter_within_lookback(raw_bars, fetches)
    if symbols is not None:
        bars = LookupTable(symbols.select("symbol"), ["symbol"]).join(
            bars, "left_semi", ["row_id"]
        )
    if not split.needed:
        # Repartition up front so deduplication and the indicators share a single shuffle.
        bars = bars.repartition(*RUN_KEY)
    return add_indicators(_deduplicate_run_bars(bars), RUN_KEY, split)


def get_latest_run_bars(
    raw_bars: DataFrame, fetch: FetchSpec, symbols: DataFrame | None = None
) -> DataFrame:
    """Return the bars from each symbol's latest run of ``fetch``, optionally filtered to ``symbols``.

    Gaps are never backfilled from older runs.
    """
    runs = raw_bars.filter(F.col("bar_interval") == fetch.vendor_code)
    latest_runs = runs.groupBy("symbol").agg(F.max("run_at").alias("run_at"))
    if symbols is not None:
        latest_runs = latest_runs.join(symbols, "symbol", "left_semi")
    bars = LookupTable(latest_runs, ["symbol", "run_at"]).join(
        _filter_within_lookback(runs, [fetch]), "left_semi", ["row_id"]
    )
    return _deduplicate_run_bars(bars).select("symbol", "ts", *OHLCV)


def build_run_source_path() -> Column:
    """Build the snapshot path that versions a run's bars. It matches the path seen when loading from the lake."""
    return snapshot_path(*map(F.col, RUN_KEY))


def compute_run_fingerprints(raw_bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Compute a content ``fingerprint`` for each non-empty run of ``symbols``, for change detection."""
    row_hash = F.xxhash64(
        "row_id", "ts", *(F.coalesce(name, F.lit(float("nan"))) for name in OHLCV)
    )
    runs = _filter_within_lookback(raw_bars, HISTORY_FETCH_SPECS).groupBy(*RUN_KEY)
    fingerprints = runs.agg(
        F.xxhash64(F.sum(row_hash.cast("decimal(20, 0)"))).alias("fingerprint")
    )
    return fingerprints.join(symbols, "symbol", "left_semi")


def filter_by_runs(raw_bars: DataFrame, runs: DataFrame) -> DataFrame:
    """Filter raw rows to the given runs, as returned by :func:`compute_run_fingerprints`."""
    vendor_code = map_lookup(
        F.col("timeframe"),
        {fetch.label: fetch.vendor_code for fetch in HISTORY_FETCH_SPECS},
    )
    run_keys = runs.select("symbol", vendor_code.alias("bar_interval"), "run_at")
    return LookupTable(run_keys, run_keys.columns).join(
        raw_bars, "left_semi", ["row_id"]
    )


def extract_price_updates(raw_bars: DataFrame) -> DataFrame:
    """Convert timestamped rows of the stored timeframes to updates, versioned by run and ingestion order."""
    timestamped = normalize_bars(raw_bars).filter("ts IS NOT NULL")
    return (
        timestamped.withColumn("source", build_run_source_path())
        .withColumnRenamed("row_id", "source_seq")
        .drop("run_at")
    )


def _filter_within_lookback(
    raw_bars: DataFrame, fetches: Sequence[FetchSpec]
) -> DataFrame:
    ts, run_at = F.col("ts"), F.col("run_at")
    predicates = (
        (F.col("timeframe") == fetch.label) & in_lookback(ts, fetch.lookback, run_at)
        for fetch in fetches
    )
    return normalize_bars(raw_bars, fetches).filter(reduce(or_, predicates))


def _deduplicate_run_bars(bars: DataFrame) -> DataFrame:
    return get_latest_per_key(bars, [*RUN_KEY, "ts"], ["row_id"]).drop("row_id")
