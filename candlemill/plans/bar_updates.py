"""Update stored bars: upsert prices, recompute indicators and correct timeframe labels."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.timeframes import TIMEFRAME_BY_VENDOR_CODE, map_lookup
from candlemill.functions.times import timestamp_literal
from candlemill.operators import merge
from candlemill.operators.indicators import SMA_PERIODS, add_indicators
from candlemill.operators.series import plan_series_split
from candlemill.operators.skew import LookupTable
from candlemill.operators.vendor_frames import normalize_bars, extract_price_updates
from candlemill.schemas import BAR_KEY, INDICATORS, SERIES_KEY
from candlemill.session import materialize, run_concurrently
from candlemill.sources.layouts import RESTATED_SERIES
from candlemill.sources.quarantine import build_null_key_entries, write_to_quarantine
from candlemill.sources.stored_table import StoredTable

# Bars needed on either side of a change to recompute indicators, and the days that usually contain that many bars.
_LOOKBACK_BARS = max(SMA_PERIODS) - 1
_LOOKBACK_DAYS = {"hourly": 60, "daily": 330, "weekly": 1_500, "monthly": 6_500}


def upsert_vendor_prices(
    raw_bars: DataFrame, bars: StoredTable, quarantine: StoredTable, loaded_at: datetime
) -> None:
    """Upsert raw prices and volumes into either bar table, preserving stored indicators.

    Conflicts are resolved by snapshot order. In the legacy table, where timeframes share a key, the resulting
    precedence from highest to lowest is weekly, monthly, hourly, daily.
    """
    rejects = build_null_key_entries(
        normalize_bars(raw_bars), BAR_KEY, "vendor_bars", "row_id"
    )
    updates = extract_price_updates(raw_bars).withColumn(
        "created_at", timestamp_literal(loaded_at)
    )
    run_concurrently(
        bars.spark,
        lambda: write_to_quarantine(quarantine, rejects, refused_by=[bars]),
        lambda: bars.upsert_bars(updates),
    )


def upsert_and_recompute_indicators(
    updates: DataFrame,
    bars: StoredTable,
    loaded_at: datetime,
    incremental: bool = False,
) -> None:
    """Upsert versioned prices and recompute indicators over the full history of each affected series.

    ``incremental`` requires the caller to be the table's only writer. Each series is then fully recomputed once, and
    afterwards only around the changed bars.
    """
    updates = updates.withColumn("created_at", timestamp_literal(loaded_at))
    recompute_ledger = bars.ledger(RESTATED_SERIES)
    if bars.exists():
        updates = materialize(updates)
        bars.upsert_bars(updates, checkpointed=True)
        series = updates.select(*SERIES_KEY).distinct()
        if incremental:
            series = series.join(
                _get_recompute_bounds(bars, updates, recompute_ledger.read()),
                list(SERIES_KEY),
                "left",
            )
        recompute_series_indicators(bars, series)
    else:
        # The initial load writes every partition anyway, so merge and compute indicators in a single write.
        bars.rewrite(updates, _merge_and_recompute_indicators)
    if incremental:
        recompute_ledger.append_new(updates.select(*SERIES_KEY))


def recompute_series_indicators(bars: StoredTable, series: DataFrame) -> None:
    """Recompute the stored indicators of distinct series. Only partitions with changed values are rewritten.

    Optional timestamp columns limit the range: bars are read from ``since`` to ``until`` and updated from ``first`` on.
    """
    bars.recover()
    unbounded = F.lit(None).cast("timestamp_ntz")
    open_bounds = {
        name: unbounded
        for name in ("since", "first", "until")
        if name not in series.columns
    }
    bounds = LookupTable(series.withColumns(open_bounds), SERIES_KEY)
    indicators_expr = f"struct({', '.join(INDICATORS)})"
    stored = bars.read_series(bounds.rows).selectExpr(
        *BAR_KEY, "close", "volume", f"{indicators_expr} AS held"
    )
    in_range = (
        bounds.join(stored, "inner", ["ts"])
        .filter("(ts < since OR ts > until) IS NOT TRUE")
        .drop("since", "until")
    )
    changed = add_indicators(in_range).filter(
        f"(ts < first) IS NOT TRUE AND held != {indicators_expr}"
    )
    bars.upsert(changed.select(*BAR_KEY, *INDICATORS))


def relabel_timeframes(bars: StoredTable, quarantine: StoredTable) -> None:
    """Replace vendor codes in stored bars with timeframe labels. Only the affected partitions are rewritten."""
    bars.recover()
    keys_to_relabel = (
        bars.read()
        .filter(F.col("timeframe").isin(*TIMEFRAME_BY_VENDOR_CODE))
        .select(*BAR_KEY)
    )
    run_concurrently(
        bars.spark,
        lambda: write_to_quarantine(quarantine, refused_by=[bars]),
        lambda: bars.rewrite(
            keys_to_relabel, lambda stored, _: merge.relabel_timeframes(stored)
        ),
    )


def _get_recompute_bounds(
    bars: StoredTable, updates: DataFrame, recomputed_series: DataFrame
) -> DataFrame:
    """Return time bounds for :func:`recompute_series_indicators`.

    A side is left unbounded unless enough complete bars are found near the changes.
    """
    margin = F.make_dt_interval(map_lookup(F.col("timeframe"), _LOOKBACK_DAYS))
    changes = updates.groupBy(*SERIES_KEY).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last")
    )
    changes = changes.withColumns(
        {"since": F.col("first") - margin, "until": F.col("last") + margin}
    )
    estimated_bounds = LookupTable(
        changes.join(recomputed_series, list(SERIES_KEY), "left_semi"), SERIES_KEY
    )
    complete = (
        bars.read_series(estimated_bounds.rows)
        .filter("close IS NOT NULL AND volume IS NOT NULL")
        .select(*BAR_KEY)
    )
    in_range = estimated_bounds.join(complete, "inner", ["ts"]).filter(
        "ts BETWEEN since AND until"
    )
    enough_before, enough_after = (
        F.expr(f"count_if({side}) >= {_LOOKBACK_BARS}")
        for side in ("ts < first", "ts > last")
    )
    return in_range.groupBy(*SERIES_KEY).agg(
        F.when(enough_before, F.min("since")).alias("since"),
        F.when(enough_before, F.min("first")).alias("first"),
        F.when(enough_after, F.min("until")).alias("until"),
    )


def _merge_and_recompute_indicators(stored: DataFrame, updates: DataFrame) -> DataFrame:
    affected_series = LookupTable(updates.select(*SERIES_KEY).distinct(), SERIES_KEY)
    merged = merge.upsert_bars(
        affected_series.join(stored, "left_semi", ["ts"]), updates, BAR_KEY
    )
    split = plan_series_split(
        stored.select(*BAR_KEY).unionByName(updates.select(*BAR_KEY)), SERIES_KEY
    )
    if split.needed:
        # Splitting a long series reads it twice, so materialize to avoid recomputing the merge.
        merged = materialize(merged.drop(*INDICATORS))
    return add_indicators(merged, split=split).unionByName(
        affected_series.join(stored, "left_anti", ["ts"])
    )
