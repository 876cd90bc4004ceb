"""Ingest vendor data into the data lake and the main bar table."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.timeframes import get_intraday_fetch_spec
from candlemill.functions.times import timestamp_literal
from candlemill.operators import vendor_choice
from candlemill.operators.coverage import stored_rows
from candlemill.operators.vendor_frames import (
    build_history_bars,
    build_ingest_requests,
    filter_by_runs,
    compute_run_fingerprints,
    build_run_source_path,
)
from candlemill.operators.vendor_payloads import (
    RESPONSE_COLUMNS,
    parse_payloads,
    payload_bars,
    get_rejected_payloads,
)
from candlemill.schemas import SERIES_KEY
from candlemill.session import materialize, run_concurrently
from candlemill.sources.layouts import LOADED_RUNS
from candlemill.sources.published import publish_rows
from candlemill.sources.quarantine import write_to_quarantine
from candlemill.sources.snapshot_files import read_snapshots, write_snapshots
from candlemill.sources.stored_table import StoredTable
from candlemill.sources.vendors import (
    FrameFetcher,
    JsonFetcher,
    RateLimit,
    fetch_frames,
    fetch_payloads,
)

log = logging.getLogger(__name__)


class FetchedBars(NamedTuple):
    """Fetched bars, and the symbols that returned no bars with the reason for each."""

    bars: DataFrame
    without_bars: DataFrame


class ValidatedPayloads(NamedTuple):
    """Bars parsed from valid responses, and the responses that contain a rate limit warning."""

    bars: DataFrame
    warnings: DataFrame


def crawl_to_lake(
    symbols: DataFrame, vendor_bars: DataFrame, lake_path: str, manifest: StoredTable
) -> DataFrame:
    """Write the symbols' history to the lake as one snapshot per run and series, and return the manifest rows.

    A rerun overwrites only its own snapshots and manifest rows.
    """
    manifest_rows = _write_history_snapshots(symbols, vendor_bars, lake_path)
    manifest.upsert(manifest_rows)
    return manifest_rows


def scheduled_ingest(
    symbols: DataFrame,
    vendor_bars: DataFrame | FrameFetcher,
    loaded_at: datetime,
    lake_path: str,
    manifest: StoredTable,
    bars: StoredTable,
    report_path: str,
) -> DataFrame:
    """Run the hourly ingest: write snapshots to the lake, then upsert their prices and indicators.

    ``vendor_bars`` is either a DataFrame of vendor runs or a function that fetches a new run at ``loaded_at``.
    The latest run takes precedence for each bar, regardless of load order. Returns the stored row count per
    loaded series, which is also published to ``report_path``. Failed live fetches are published to
    ``<report_path>/failed_fetches``.

    Runs already loaded into this table from this lake are skipped unless their rows have changed.
    """
    if callable(vendor_bars):
        vendor_bars = fetch_frames(
            build_ingest_requests(symbols, loaded_at), vendor_bars, loaded_at
        )
        failed_fetches = vendor_bars.filter("error IS NOT NULL").select(
            "symbol", "bar_interval", "error"
        )
        if failure_count := publish_rows(
            failed_fetches, f"{report_path}/failed_fetches"
        ).count():
            log.warning(
                "%d fetches failed; see %s/failed_fetches", failure_count, report_path
            )
    ledger = bars.ledger(LOADED_RUNS)
    fingerprints = compute_run_fingerprints(vendor_bars, symbols).withColumn(
        "lake", F.lit(lake_path)
    )
    if ledger.exists():
        runs = materialize(fingerprints)
        pending_runs = materialize(
            runs.join(ledger.read_near(runs), runs.columns, "left_anti")
        )
        manifest_rows = _write_history_snapshots(
            symbols, filter_by_runs(vendor_bars, pending_runs), lake_path
        )
    else:
        runs, manifest_rows = run_concurrently(
            bars.spark,
            lambda: materialize(fingerprints),
            lambda: _write_history_snapshots(symbols, vendor_bars, lake_path),
        )
        pending_runs = runs

    snapshot_bars = read_snapshots(
        manifest_rows.select(
            *SERIES_KEY, build_run_source_path().alias("source"), "file_path"
        )
    )
    updates = snapshot_bars.withColumn("created_at", timestamp_literal(loaded_at))
    run_concurrently(
        bars.spark,
        lambda: manifest.upsert(manifest_rows),
        lambda: bars.upsert_bars(updates),
    )

    series_keys = runs.select(*SERIES_KEY).distinct()
    row_counts, _ = run_concurrently(
        bars.spark,
        lambda: publish_rows(
            stored_rows(series_keys, bars.read_series(series_keys)), report_path
        ),
        lambda: ledger.replace_rows(pending_runs),
    )
    return row_counts


def multi_symbol_ingest(
    symbols: DataFrame,
    frames: DataFrame | FrameFetcher,
    payloads: DataFrame | JsonFetcher,
    run_at: datetime,
    report_path: str,
    interval: str = "60min",
    rate_limit: RateLimit = RateLimit(),
) -> FetchedBars:
    """Ingest intraday bars for each symbol from its selected vendor.

    ``frames`` and ``payloads`` are either previously landed vendor responses or functions that fetch them at
    ``run_at``. Symbols without bars are published to ``report_path``.
    """
    fetch_spec = get_intraday_fetch_spec(interval)
    symbol_vendors = vendor_choice.choose_vendor(symbols)
    live_fetches = []
    if callable(frames):
        request_columns = {
            "vendor_code": F.lit(fetch_spec.vendor_code),
            "lookback": F.lit(fetch_spec.lookback),
        }
        frames = fetch_frames(
            symbol_vendors.filter("source = 'frame'").withColumns(request_columns),
            frames,
            run_at,
        )
        live_fetches.append(frames)
    if callable(payloads):
        requests = symbol_vendors.filter("source = 'json'").withColumn(
            "bar_interval", F.lit(fetch_spec.label)
        )
        payloads = fetch_payloads(requests, payloads, run_at, rate_limit)
        live_fetches.append(payloads)
    responses = materialize(
        vendor_choice.newest_responses(symbol_vendors, payloads, fetch_spec)
    )
    bars = materialize(
        vendor_choice.get_selected_vendor_bars(
            symbol_vendors, frames, responses, fetch_spec
        )
    )
    without_bars = vendor_choice.symbols_without_bars(
        symbol_vendors, frames, responses, bars, fetch_spec
    )
    for fetch_results in live_fetches:
        without_bars = vendor_choice.add_fetch_error_reasons(
            without_bars, fetch_results
        )
    return FetchedBars(bars, publish_rows(without_bars, report_path))


def validate_payloads(
    payloads: DataFrame, quarantine: StoredTable
) -> ValidatedPayloads:
    """Flatten valid JSON responses into bars, quarantine invalid ones and log rate limit warnings."""
    parsed = materialize(parse_payloads(payloads))
    warnings = parsed.filter("rate_limited").select(*RESPONSE_COLUMNS)
    warning_count, _ = run_concurrently(
        quarantine.spark,
        warnings.count,
        lambda: write_to_quarantine(quarantine, get_rejected_payloads(parsed)),
    )
    if warning_count:
        log.warning(
            "%d vendor responses warn that the rate limit has been reached",
            warning_count,
        )
    return ValidatedPayloads(payload_bars(parsed), warnings)


def _write_history_snapshots(
    symbols: DataFrame, vendor_bars: DataFrame, lake_path: str
) -> DataFrame:
    return materialize(
        write_snapshots(build_history_bars(vendor_bars, symbols), lake_path)
    )
