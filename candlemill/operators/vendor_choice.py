"""Select a vendor for each symbol and read its hourly bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.timeframes import FetchSpec
from candlemill.operators.skew import broadcast_if_small
from candlemill.operators.vendor_frames import get_latest_run_bars
from candlemill.operators.vendor_payloads import parse_payloads, payload_bars
from candlemill.schemas import OHLCV


def choose_vendor(symbols: DataFrame) -> DataFrame:
    """Return each symbol's ``source``: ``json`` if configured for that vendor with an API key, else ``frame``."""
    return symbols.selectExpr(
        "symbol", "IF(data_source = 'json' AND has_api_key, 'json', 'frame') AS source"
    )


def newest_responses(
    symbol_sources: DataFrame, payloads: DataFrame, fetch: FetchSpec
) -> DataFrame:
    """Parse the latest response for each symbol that uses the JSON vendor."""
    candidates = payloads.filter(F.col("bar_interval") == fetch.label)
    latest_ids = candidates.groupBy("symbol").agg(
        F.expr("max(struct(fetched_at, payload_id)).payload_id AS payload_id")
    )
    selected_ids = latest_ids.join(
        symbol_sources.filter("source = 'json'"), "symbol", "left_semi"
    )
    return parse_payloads(
        candidates.join(broadcast_if_small(selected_ids), "payload_id", "left_semi")
    )


def get_selected_vendor_bars(
    symbol_sources: DataFrame,
    raw_bars: DataFrame,
    responses: DataFrame,
    fetch: FetchSpec,
) -> DataFrame:
    """Return the bars from each symbol's latest fetch, with no fallback if it is empty or rejected."""
    frame_bars = get_latest_run_bars(
        raw_bars, fetch, symbol_sources.filter("source = 'frame'")
    )
    return frame_bars.selectExpr(
        "symbol", "ts", "'frame' AS source", *OHLCV
    ).unionByName(
        payload_bars(responses).selectExpr("symbol", "ts", "'json' AS source", *OHLCV)
    )


def symbols_without_bars(
    symbol_sources: DataFrame,
    raw_bars: DataFrame,
    responses: DataFrame,
    bars: DataFrame,
    fetch: FetchSpec,
) -> DataFrame:
    """Return the symbols with no bars. ``reason`` is ``not_fetched``, ``empty_fetch`` or a JSON response status."""
    fetched_symbols = (
        raw_bars.filter(F.col("bar_interval") == fetch.vendor_code)
        .select("symbol")
        .distinct()
    )
    reasons = fetched_symbols.selectExpr(
        "symbol", "'frame' AS source", "'empty_fetch' AS reason"
    ).unionByName(
        responses.selectExpr("symbol", "'json' AS source", "status AS reason")
    )
    return (
        symbol_sources.join(bars.select("symbol").distinct(), "symbol", "left_anti")
        .join(reasons, ["symbol", "source"], "left")
        .fillna({"reason": "not_fetched"})
    )


def add_fetch_error_reasons(
    missing_symbols: DataFrame, fetch_results: DataFrame
) -> DataFrame:
    """Override ``reason`` with the ``error`` for symbols whose live fetch failed."""
    errors = fetch_results.filter("error IS NOT NULL").selectExpr(
        "symbol", "concat('fetch_failed: ', error) AS failure"
    )
    return missing_symbols.join(errors, "symbol", "left").selectExpr(
        "symbol", "source", "coalesce(failure, reason) AS reason"
    )
