import json
import shutil
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from candlemill.operators.indicators import add_indicators
from candlemill.operators.merge import BAR_VERSION_COLUMNS
from candlemill.plans import bar_updates
from candlemill.sources import layouts
from candlemill.sources.folders import get_current_version_path, publish_version
from candlemill.sources.stored_table import StoredTable
from tests.support import (
    CREATED_AT,
    LOADED_AT,
    assert_same_rows,
    at,
    get_data_file_mtimes,
    frame,
    make_vendor_bar_row,
    get_physical_plan,
    table,
    values,
)


def make_bar_row(bar_id, ts, timeframe="daily", **overrides):
    bar = {
        "id": bar_id,
        "symbol": "A",
        "timeframe": timeframe,
        "ts": ts and at(ts),
        "created_at": CREATED_AT,
    }
    return bar | {"close": 1.0, "sma_20": 2.0} | overrides


def updates(spark, *rows):
    ddl = "symbol string, timeframe string, ts timestamp_ntz, close double, source string, source_seq long"
    full_rows = [
        ("A", "daily", at(ts), close, source, 0, LOADED_AT)
        for ts, close, source in rows
    ]
    return frame(spark, f"{ddl}, created_at timestamp_ntz", full_rows)


def make_bar_table(spark, path, rows):
    return StoredTable(
        spark, str(path / "bars"), layouts.BARS, table(spark, "stock_data_v2", rows)
    )


@pytest.fixture
def bars(spark, tmp_path):
    return make_bar_table(
        spark,
        tmp_path,
        [
            make_bar_row(1, "2023-05-01"),
            make_bar_row(2, "2025-03-03"),
            make_bar_row(3, None),
        ],
    )


def test_upsert_overwrites_only_supplied_columns_even_with_null(spark, bars):
    for _ in range(2):
        bars.upsert(
            updates(spark, ("2025-03-03", None, "run 1"), ("2025-03-04", 5.0, "run 1")),
            BAR_VERSION_COLUMNS,
        )
        assert values(bars.read(), "ts", "close", "sma_20", "created_at") == [
            (at("2023-05-01"), 1.0, 2.0, CREATED_AT),
            (at("2025-03-03"), None, 2.0, CREATED_AT),
            (at("2025-03-04"), 5.0, None, LOADED_AT),
        ]


def test_upsert_ignores_late_arriving_older_version(spark, bars):
    for close, source in [(2.0, "run 2"), (3.0, "run 3"), (1.5, "run 1")]:
        bars.upsert(updates(spark, ("2025-03-03", close, source)), BAR_VERSION_COLUMNS)
    assert values(bars.read(), "close") == [1.0, 3.0]


def test_upsert_reads_and_rewrites_only_affected_partitions(spark, bars):
    updates_df = updates(spark, ("2025-03-03", 2.0, "run 1"))
    bars.upsert(updates_df, BAR_VERSION_COLUMNS)
    mtimes_2023 = get_data_file_mtimes(f"{bars.path}/tier=daily/span=2023")
    bars.upsert(updates_df, BAR_VERSION_COLUMNS)
    bars.upsert(updates_df.limit(0), BAR_VERSION_COLUMNS)
    assert (
        mtimes_2023
        and get_data_file_mtimes(f"{bars.path}/tier=daily/span=2023") == mtimes_2023
    )
    assert "PartitionFilters: [(concat_ws" in get_physical_plan(
        bars.read_near(updates_df)
    )
    assert bars.read().count() == 2


def test_failed_write_leaves_table_unchanged(spark, bars):
    updates_df = updates(spark, ("2025-03-03", 2.0, "run 1"))

    def fail_while_writing(existing_df, _):
        return existing_df.repartition(2).withColumn(
            "close", F.raise_error(F.col("symbol"))
        )

    for _ in range(2):
        rows_before = values(bars.read(), "ts", "close")
        with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
            bars.rewrite(updates_df, fail_while_writing)
        assert values(bars.read(), "ts", "close") == rows_before
        bars.upsert(updates_df, BAR_VERSION_COLUMNS)


def test_interrupted_initial_write_is_retried(spark, bars, tmp_path):
    updates_df = updates(spark, ("2025-03-03", 2.0, "run 1"))
    committed_table = make_bar_table(spark, tmp_path / "complete", [])
    committed_table.upsert(updates_df, BAR_VERSION_COLUMNS)
    shutil.copytree(
        committed_table.path, bars.path, ignore=shutil.ignore_patterns("*_SUCCESS*")
    )
    bars.upsert(updates_df, BAR_VERSION_COLUMNS)
    assert values(bars.read(), "close") == [1.0, 2.0]


def test_table_copied_without_marker_files_is_not_reinitialized(spark, bars, tmp_path):
    source_table = make_bar_table(spark, tmp_path / "original", [])
    source_table.upsert(
        updates(spark, ("2025-03-05", 7.0, "run 1")), BAR_VERSION_COLUMNS
    )
    shutil.copytree(f"{source_table.path}/tier=daily", f"{bars.path}/tier=daily")
    bars.upsert(updates(spark, ("2025-03-06", 8.0, "run 2")), BAR_VERSION_COLUMNS)
    assert values(bars.read(), "close") == [7.0, 8.0]


def test_partition_is_recovered_from_staging_after_interrupted_commit(spark, bars):
    bars.upsert(updates(spark, ("2025-03-04", 2.0, "run 1")), BAR_VERSION_COLUMNS)
    staging_dir = Path(bars.path, ".spark-staging-killed")
    (staging_dir / "tier=daily").mkdir(parents=True)
    (staging_dir / "_SUCCESS").touch()
    Path(bars.path, "tier=daily/span=2025").rename(staging_dir / "tier=daily/span=2025")
    bars.upsert(updates(spark, ("2025-03-04", 2.0, "run 1")), BAR_VERSION_COLUMNS)
    assert values(bars.read(), "ts") == [
        at("2023-05-01"),
        at("2025-03-03"),
        at("2025-03-04"),
    ]


def test_append_new_deduplicates_without_rewriting_files(spark, warehouse):
    predictions = warehouse.table(layouts.PREDICTIONS)
    assert values(predictions.read()) == []
    predictions.append_new(
        frame(
            spark,
            "row_id long, run_at timestamp_ntz",
            [(1, LOADED_AT), (1, LOADED_AT), (2, None)],
        )
    )
    mtimes_before = get_data_file_mtimes(predictions.path)
    predictions.append_new(
        frame(
            spark,
            "row_id long, run_at timestamp_ntz",
            [(1, LOADED_AT), (2, None), (3, LOADED_AT)],
        )
    )
    assert values(predictions.read(), "row_id") == [1, 2, 3]
    assert mtimes_before.items() <= get_data_file_mtimes(predictions.path).items()


def test_rows_with_null_key_are_quarantined_once(spark, bars, warehouse):
    quarantine = warehouse.table(layouts.QUARANTINE)
    vendor_df = table(
        spark,
        "vendor_bars",
        [
            make_vendor_bar_row(7, None),
            make_vendor_bar_row(7, None),
            make_vendor_bar_row(8, "2025-03-03", 4.0),
        ],
    )
    for _ in range(2):
        bar_updates.upsert_vendor_prices(vendor_df, bars, quarantine, LOADED_AT)
    entries = values(quarantine.read())
    assert [entry[:3] for entry in entries] == [
        ("stock_data_v2", "3", "null_ts"),
        ("vendor_bars", "7", "null_ts"),
    ]
    assert json.loads(entries[0][3])["close"] == 1.0
    assert values(bars.read(), "close") == [1.0, 4.0]


def test_weekly_bars_take_precedence_in_legacy_table(spark, warehouse):
    legacy_bars = warehouse.table(layouts.LEGACY_BARS)
    codes = ["1wk", "1mo", "1h", "1d"]
    rows = [
        make_vendor_bar_row(
            10 * day + rank, f"2025-03-0{day + 1}", float(rank), code=code
        )
        for day in range(4)
        for rank, code in enumerate(codes)
        if rank >= day
    ]
    bar_updates.upsert_vendor_prices(
        table(spark, "vendor_bars", rows),
        legacy_bars,
        warehouse.table(layouts.QUARANTINE),
        LOADED_AT,
    )
    assert [close for _, close in values(legacy_bars.read(), "ts", "close")] == [
        0.0,
        1.0,
        2.0,
        3.0,
    ]


def test_recomputing_indicators_rewrites_only_affected_partitions(spark, tmp_path):
    days = [at("2022-01-01") + timedelta(days=n) for n in range(1_150)]
    bars = make_bar_table(
        spark,
        tmp_path,
        [make_bar_row(n, str(day), close=1 + n / 7) for n, day in enumerate(days)],
    )
    bar_updates.upsert_and_recompute_indicators(
        updates(spark, ("2025-03-03", 5.0, "run 1")), bars, LOADED_AT
    )
    mtimes_before = get_data_file_mtimes(bars.path)

    bar_updates.upsert_and_recompute_indicators(
        updates(spark, ("2023-12-01", None, "run 2")), bars, LOADED_AT
    )
    assert {
        path.parent.name
        for path in get_data_file_mtimes(bars.path).keys() - mtimes_before.keys()
    } == {"span=2023", "span=2024"}
    assert_same_rows(
        bars.read(),
        add_indicators(bars.read()).select(bars.read().columns),
        tolerance=0,
    )


def test_relabel_timeframes_replaces_all_vendor_codes(spark, tmp_path, warehouse):
    bars = make_bar_table(
        spark,
        tmp_path,
        [
            make_bar_row(1, "2025-03-03"),
            make_bar_row(
                2, "2025-03-03", "1d", close=9.0, sma_20=None, created_at=LOADED_AT
            ),
            make_bar_row(3, "2025-03-03", "1wk", created_at=LOADED_AT),
            make_bar_row(4, "2025-03-03", "1D"),
            make_bar_row(5, "2025-03-03", ""),
        ],
    )
    bars.upsert(updates(spark), BAR_VERSION_COLUMNS)
    for _ in range(2):
        bar_updates.relabel_timeframes(bars, warehouse.table(layouts.QUARANTINE))
        assert values(bars.read(), "timeframe", "close", "sma_20", "created_at") == [
            ("", 1.0, 2.0, CREATED_AT),
            ("1D", 1.0, 2.0, CREATED_AT),
            ("daily", 9.0, None, CREATED_AT),
            ("weekly", 1.0, 2.0, LOADED_AT),
        ]


def test_version_becomes_current_only_after_successful_write(spark, tmp_path):
    base_path = str(tmp_path / "out [1]")

    def fail_while_writing(version_dir):
        Path(version_dir).mkdir(parents=True)
        raise OSError("disk full")

    with pytest.raises(FileNotFoundError, match="No model"):
        get_current_version_path(spark, base_path, "model")
    first_version = publish_version(
        spark, base_path, lambda version_dir: Path(version_dir).mkdir(parents=True)
    )
    with pytest.raises(OSError, match="disk full"):
        publish_version(spark, base_path, fail_while_writing)
    assert get_current_version_path(spark, base_path, "model") == first_version
    third_version = publish_version(
        spark, base_path, lambda version_dir: Path(version_dir).mkdir()
    )
    assert (
        get_current_version_path(spark, base_path, "model")
        == third_version
        != first_version
    )
