"""Upserts as pure functions of the stored rows and the updates.

All bar writers use the same conflict resolution rule: an incoming value overwrites the stored value unless the stored
one came from a later snapshot. Snapshot keys sort by run time, so a replayed or late-arriving run only updates columns
for which it is still the latest source, while a file corrected under its original key overwrites its earlier values.

``source`` holds a stored bar's latest snapshot key. ``column_sources`` tracks lineage for each of ``BAR_VALUES``: the
snapshot key if it is older than ``source``, or an empty string if no snapshot supplied the value. The two common cases
are stored compactly: the array is empty if ``source`` supplied all values, and null if it supplied only OHLCV.
``source_seq`` is the ingestion order of a vendor row, since rows from one run may arrive in separate batches.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.timeframes import TIMEFRAME_BY_VENDOR_CODE, map_lookup
from candlemill.operators.ranking import get_latest_per_key
from candlemill.operators.skew import fits_broadcast
from candlemill.schemas import BAR_KEY, BAR_VALUES, OHLCV

# Takes the stored rows and the updates, and returns the merged rows.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

BAR_VERSION_COLUMNS = ("source", "source_seq")

_PRICES_ONLY = (
    f"array({', '.join('NULL' if name in OHLCV else repr('') for name in BAR_VALUES)})"
)


def upsert(
    stored: DataFrame,
    updates: DataFrame,
    key: Sequence[str],
    version: Sequence[str] = (),
    insert_only: Sequence[str] = ("created_at",),
) -> DataFrame:
    """Merge ``updates`` into ``stored`` on a non-null ``key``.

    Columns in ``updates`` overwrite stored values, even with null; other columns are preserved. ``insert_only``
    columns are only set for new rows. With ``version`` columns, the highest version across the stored row and
    its updates is kept. Without them, the updates must be unique by key.
    """
    update_condition = "new._present"
    if version:
        updates = get_latest_per_key(updates, key, version)
        new_version, old_version = (
            ", ".join(f"{alias}.{name}" for name in version) for alias in ("new", "old")
        )
        update_condition += f" AND struct({new_version}) >= struct({old_version})"
    update_columns = set(updates.columns)

    def build_merge_expr(name: str) -> str:
        if name in key:
            return name
        if name not in update_columns:
            return f"old.{name}"
        condition = "old._present IS NULL" if name in insert_only else update_condition
        return f"IF({condition}, new.{name}, old.{name}) AS {name}"

    old_rows = stored.withColumn("_present", F.lit(True)).alias("old")
    new_rows = updates.withColumn("_present", F.lit(True)).alias("new")
    return old_rows.join(new_rows, list(key), "full_outer").selectExpr(
        *map(build_merge_expr, stored.columns)
    )


def merge_touched(
    stored: DataFrame, updates: DataFrame, key: Sequence[str], merge: MergeFunction
) -> DataFrame:
    """Apply ``merge`` by ``key``. If the update keys can be broadcast, unmatched stored rows skip the shuffle.

    ``updates`` is evaluated several times, so it should be cheap to read.
    """
    update_keys = updates.select(*key)
    if not fits_broadcast(update_keys):
        return merge(stored, updates)
    matched_rows, unmatched_rows = (
        stored.join(F.broadcast(update_keys), list(key), how)
        for how in ("left_semi", "left_anti")
    )
    return merge(matched_rows, updates).unionByName(unmatched_rows)


def upsert_bars(stored: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert bars that all supply the same value columns. ``updates`` must include ``source`` and ``created_at``.

    Updates from the same source are deduplicated by highest ``source_seq`` or ``line_no``, if either is present.
    """
    latest_updates = get_latest_per_key(
        updates,
        key,
        [name for name in (*BAR_VERSION_COLUMNS, "line_no") if name in updates.columns],
    )
    return _merge_values(
        stored,
        latest_updates,
        key,
        {name: "new.source" for name in BAR_VALUES if name in updates.columns},
    )


def upsert_supplied_columns(
    stored: DataFrame, lines: DataFrame, created_at: Column
) -> DataFrame:
    """Upsert snapshot lines into stored bars. Each line only overwrites the columns flagged in ``supplied``."""
    latest_value_exprs = (
        f"max(struct(object_key AS source, line_no, {name} AS value)) FILTER (WHERE supplied[{index}])"
        for index, name in enumerate(BAR_VALUES)
    )
    latest_values = F.expr(f"array({', '.join(latest_value_exprs)}) AS cells")
    updates = lines.groupBy(*BAR_KEY).agg(
        F.max("object_key").alias("source"),
        latest_values,
        created_at.alias("created_at"),
    )
    updates = updates.selectExpr(
        "*",
        *(f"cells[{index}].value AS {name}" for index, name in enumerate(BAR_VALUES)),
    )
    update_sources = {
        name: f"new.cells[{index}].source" for index, name in enumerate(BAR_VALUES)
    }
    return _merge_values(stored, updates, BAR_KEY, update_sources)


def upsert_counting_writes(
    stored: DataFrame, updates: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Upsert one ``arrival_no`` batch, writing only rows that are new or have a strictly higher version.

    Writes are tracked in ``first_arrival_no``, ``last_arrival_no`` and ``write_count``. Replaying a batch is a no-op.
    """
    audit_exprs = {
        "first_arrival_no": "coalesce(old.first_arrival_no, new.arrival_no)",
        "last_arrival_no": "new.arrival_no",
        "write_count": "coalesce(old.write_count, 0) + 1",
    }
    new_version, old_version = (
        ", ".join(f"{alias}.{name}" for name in version) for alias in ("new", "old")
    )
    is_newer = f"struct({new_version}) > struct({old_version})"
    merge_exprs = (
        (
            name
            if name in key
            else f"IF({is_newer}, {audit_exprs.get(name, f'new.{name}')}, old.{name}) AS {name}"
        )
        for name in stored.columns
    )
    latest_updates = get_latest_per_key(updates, key, version).alias("new")
    return (
        stored.alias("old")
        .join(latest_updates, list(key), "full_outer")
        .selectExpr(*merge_exprs)
    )


def relabel_timeframes(bars: DataFrame) -> DataFrame:
    """Replace vendor timeframe codes with their labels. Relabeled bars overwrite existing bars with the same key."""
    has_vendor_code = F.col("timeframe").isin(*TIMEFRAME_BY_VENDOR_CODE)
    relabeled_bars = bars.filter(has_vendor_code).withColumn(
        "timeframe", map_lookup(F.col("timeframe"), TIMEFRAME_BY_VENDOR_CODE)
    )
    return merge_touched(
        bars.filter(~has_vendor_code),
        relabeled_bars,
        BAR_KEY,
        partial(upsert, key=BAR_KEY),
    )


def _merge_values(
    stored: DataFrame,
    updates: DataFrame,
    key: Sequence[str],
    update_sources: Mapping[str, str],
) -> DataFrame:
    """Merge one update per key by column version. ``update_sources`` maps each supplied column to SQL for its source."""
    if "source_seq" not in updates.columns:
        updates = updates.withColumn("source_seq", F.lit(None).cast("long"))
    stored_lineage = (
        f"coalesce(old.column_sources, {_PRICES_ONLY})"
        if "column_sources" in stored.columns
        else _PRICES_ONLY
    )
    stored_sources = {
        name: f"coalesce(get({stored_lineage}, {index}), old.source, '')"
        for index, name in enumerate(BAR_VALUES)
    }
    is_in_order = (
        "(new.source = old.source AND new.source_seq < old.source_seq) IS NOT TRUE"
    )
    latest_source = "greatest(old.source, new.source)"

    update_lineage = [update_sources.get(name, "NULL") for name in BAR_VALUES]
    stays_prices_only = (
        "old.column_sources IS NULL" if update_sources.keys() == set(OHLCV) else "false"
    )
    merged_lineage = f"""CASE
        WHEN new.source IS NULL OR {stays_prices_only} THEN old.column_sources
        WHEN {" AND ".join(f"{source} = {latest_source}" for source in dict.fromkeys(update_lineage))} THEN array()
        ELSE zip_with({stored_lineage}, array({", ".join(update_lineage)}),
                      (held, offered) -> nullif(greatest(coalesce(held, old.source, ''), offered), {latest_source}))
    END"""
    merge_exprs = {
        **{name: name for name in key},
        **{
            name: f"IF({update_sources[name]} >= {stored_sources[name]} AND {is_in_order}, new.{name}, old.{name})"
            for name in update_sources
        },
        "created_at": "coalesce(old.created_at, new.created_at)",
        "source": latest_source,
        "source_seq": "greatest(struct(old.source, old.source_seq), struct(new.source, new.source_seq)).source_seq",
        "column_sources": merged_lineage,
    }
    joined = stored.alias("old").join(updates.alias("new"), list(key), "full_outer")
    return joined.selectExpr(
        *(
            f"{merge_exprs.get(name, f'old.{name}')} AS {name}"
            for name in stored.columns
        )
    )
