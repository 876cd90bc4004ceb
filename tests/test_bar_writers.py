"""Test that all bar writers share one versioning rule and process only the affected data."""

from datetime import timedelta
from itertools import product
from pathlib import Path

import pytest

from candlemill.functions.object_keys import BAR_BUCKET
from candlemill.operators.indicators import add_indicators
from candlemill.plans import bar_updates, ingest, lake_loads
from candlemill.plans.serving import serve_stored_bars
from candlemill.queries.settings import stored_bars
from candlemill.sources import layouts
from candlemill.sources.object_folders import read_object_folder
from candlemill.sources.stored_table import Grain, StoredTable
from tests.support import (
    CREATED_AT,
    LOADED_AT,
    assert_same_rows,
    at,
    get_data_file_mtimes,
    make_lake_rows,
    make_vendor_bar_row,
    get_physical_plan,
    table,
    values,
)
from tests.test_stored_tables import updates

WRITERS = ("ingest", "load", "backfill", "prices")
# The sma_200 value each writer stores. Writers not listed here do not set the column.
AVERAGE_BY_WRITER = {"ingest": None, "load": 7.0}


def run_ingest(spark, warehouse, vendor_rows, bars_table=None):
    symbols_df = table(
        spark,
        "tracked_symbols",
        [{"symbol": symbol} for symbol in {row["symbol"] for row in vendor_rows}],
    )
    tables = warehouse.table(layouts.MANIFEST), bars_table or warehouse.table(
        layouts.BARS
    )
    vendor_df = table(spark, "vendor_bars", vendor_rows)
    ingest.scheduled_ingest(
        symbols_df,
        vendor_df,
        LOADED_AT,
        warehouse.lake,
        *tables,
        warehouse.report("rows"),
    )


def write(spark, warehouse, writer, bars):
    """Run the ``writer`` job to write one bar per (symbol, run day, close) tuple."""
    main, legacy, quarantine = map(
        warehouse.table, (layouts.BARS, layouts.LEGACY_BARS, layouts.QUARANTINE)
    )
    vendor_rows = [
        make_vendor_bar_row(1, "2025-03-03", close, symbol, run_at=f"2025-03-{day}")
        for symbol, day, close in bars
    ]
    files = {
        f"{symbol}/daily/2025-03-{day}_00-00-00.csv": f"timestamp,close,sma_200\n2025-03-03,{close},7"
        for symbol, day, close in bars
    }
    objects_df = table(spark, "lake_objects", make_lake_rows(BAR_BUCKET, files))
    report = warehouse.report(writer)
    match writer:
        case "ingest":
            run_ingest(spark, warehouse, vendor_rows)
        case "load":
            lake_loads.upsert_snapshots(objects_df, main, quarantine, LOADED_AT)
        case "backfill":
            lake_loads.backfill_from_lake(
                objects_df, legacy, main, quarantine, LOADED_AT, report
            )
        case "prices":
            bar_updates.upsert_vendor_prices(
                table(spark, "vendor_bars", vendor_rows), main, quarantine, LOADED_AT
            )


def test_all_writer_pairs_keep_latest_version_for_older_corrected_and_newer_runs(
    spark, warehouse
):
    # Each case uses its own symbol. The first writer's run is always dated March 11.
    cases = {
        "-".join(map(str, case)): case
        for case in product(WRITERS, WRITERS, (10, 11, 12))
    }
    for writer in WRITERS:
        write(
            spark,
            warehouse,
            writer,
            [(symbol, 11, 1.0) for symbol, case in cases.items() if case[0] == writer],
        )
    for writer in WRITERS:
        write(
            spark,
            warehouse,
            writer,
            [
                (symbol, case[2], 2.0)
                for symbol, case in cases.items()
                if case[1] == writer
            ],
        )

    expected = []
    for symbol, (first_writer, second_writer, day) in cases.items():
        writers_by_version = (
            [second_writer, first_writer] if day < 11 else [first_writer, second_writer]
        )
        averages = [
            None,
            *(
                AVERAGE_BY_WRITER[writer]
                for writer in writers_by_version
                if writer in AVERAGE_BY_WRITER
            ),
        ]
        expected.append((symbol, 1.0 if day < 11 else 2.0, averages[-1]))
    assert_same_rows(
        warehouse.table(layouts.BARS).read().select("symbol", "close", "sma_200"),
        expected,
    )


def test_corrected_file_with_fewer_lines_replaces_bars_in_both_tables(spark, warehouse):
    tables = [
        warehouse.table(layout)
        for layout in (layouts.LEGACY_BARS, layouts.BARS, layouts.QUARANTINE)
    ]
    for lines in ("2025-03-03,5\n2025-03-03,1", "2025-03-03,9"):
        objects_df = table(
            spark,
            "lake_objects",
            make_lake_rows(BAR_BUCKET, {"A/daily/1.csv": f"timestamp,close\n{lines}"}),
        )
        lake_loads.backfill_from_lake(
            objects_df, *tables, LOADED_AT, warehouse.report("counts")
        )
    assert [values(bars_table.read(), "close") for bars_table in tables[:2]] == [
        [9.0],
        [9.0],
    ]


def test_replaying_lake_files_matches_ingest_output(spark, warehouse):
    run_times = [
        "2025-03-14 00:00:00",
        "2025-03-14 00:00:00.25",
        "2025-03-14 00:00:00.5",
    ]
    symbols = ["M&M.NS", "BRK/B", ".DJI", "_X", "日本 é", 'Q"', "%41", "A,B"]
    vendor_rows = [
        make_vendor_bar_row(1, "2025-03-03", float(n), symbol, run_at=run_at)
        for symbol in symbols
        for n, run_at in enumerate(run_times)
    ]
    run_ingest(spark, warehouse, vendor_rows)
    ingested_df = stored_bars(warehouse.table(layouts.BARS))
    quarantine = warehouse.table(layouts.QUARANTINE)
    assert values(ingested_df, "symbol", "close") == [
        (symbol, 2.0) for symbol in sorted(symbols)
    ]

    replay_table = StoredTable(spark, f"{warehouse.root}/replayed", layouts.BARS)
    lake_loads.upsert_snapshots(
        read_object_folder(spark, warehouse.lake, BAR_BUCKET),
        replay_table,
        quarantine,
        LOADED_AT,
    )
    assert values(stored_bars(replay_table)) == values(
        ingested_df.filter("symbol != 'A,B'")
    )
    assert {
        (item.split("/")[0], reason)
        for item, reason in values(quarantine.read(), "item", "reason")
    } == {("A,B", "empty_symbol")}


def test_second_ingest_writes_only_new_and_changed_runs(spark, warehouse):
    def get_lake_file_mtimes():
        return {
            (path.parts[-3], path.stat().st_mtime_ns)
            for path in Path(warehouse.lake).rglob("*.csv")
        }

    unchanged_row, changed_row = (
        make_vendor_bar_row(1, "2025-03-03", symbol=symbol)
        for symbol in ("SAME", "CHANGED")
    )
    run_ingest(spark, warehouse, [unchanged_row, changed_row])
    mtimes_before = get_lake_file_mtimes()
    run_ingest(
        spark,
        warehouse,
        [
            unchanged_row,
            changed_row | {"close": 5.0},
            unchanged_row | {"symbol": "NEW"},
        ],
    )
    assert {symbol for symbol, _ in get_lake_file_mtimes() - mtimes_before} == {
        "CHANGED",
        "NEW",
    }
    assert values(warehouse.table(layouts.BARS).read(), "close") == [1.0, 1.0, 5.0]


def test_unsupported_lake_uri_fails_fast(spark, warehouse):
    vendor_df = table(spark, "vendor_bars", [])
    with pytest.raises(ValueError, match="Tasks cannot open ftp://"):
        ingest.crawl_to_lake(
            vendor_df.select("symbol"),
            vendor_df,
            "ftp://host/lake",
            warehouse.table(layouts.MANIFEST),
        )


@pytest.fixture
def bucketed(spark, tmp_path):
    rows = [
        {
            "symbol": symbol,
            "timeframe": timeframe,
            "ts": at(day),
            "close": 1.0,
            "created_at": CREATED_AT,
        }
        for symbol, timeframe, day in product(
            "ABCDEFGH", ("daily", "weekly"), ("2025-02-03", "2025-03-03")
        )
    ]
    StoredTable(
        spark,
        str(tmp_path),
        layouts.BARS,
        table(spark, "stock_data_v2", rows),
        Grain(4, fine=True),
    ).create()
    return StoredTable(spark, str(tmp_path), layouts.BARS)


def test_upserting_one_bar_rewrites_only_its_partition(spark, bucketed):
    mtimes_before = get_data_file_mtimes(bucketed.path)
    bucketed.upsert_bars(updates(spark, ("2025-03-03", 2.0, "run 1")))
    (rewritten_path,) = (
        get_data_file_mtimes(bucketed.path).keys() - mtimes_before.keys()
    )
    assert (
        rewritten_path.match("tier=daily/span=2025-03/bucket=*/*")
        and len(mtimes_before) > 6
    )
    assert values(bucketed.read(), "close") == [1.0] * 31 + [2.0]


def test_partition_granularity_scales_with_row_count():
    assert [Grain.for_rows(10**power) for power in (5, 7, 10)] == [
        Grain(1, False),
        Grain(2, False),
        Grain(166, True),
    ]


def test_serving_one_series_prunes_other_partitions(spark, bucketed, warehouse):
    request_df = table(
        spark,
        "series_requests",
        [{"request_id": 1, "symbol": "A", "timeframe": "daily"}],
    )
    plan = get_physical_plan(bucketed.read_series(request_df))
    assert "PartitionFilters: []" not in plan and "LessThanOrEqual(symbol,A)" in plan
    series_df = bucketed.read().filter("symbol = 'A' AND timeframe = 'daily'")
    series_files = set(
        values(series_df.selectExpr("input_file_name() AS file"), "file")
    )
    for path in get_data_file_mtimes(bucketed.path):
        if f"file://{path}" not in series_files:
            path.write_text("broken on purpose")
    served_df = serve_stored_bars(
        request_df, bucketed, warehouse.table(layouts.LEGACY_BARS)
    )
    assert values(served_df, "bar_no", "ts") == [
        (1, at("2025-02-03")),
        (2, at("2025-03-03")),
    ]


def test_serving_falls_back_to_legacy_table_when_main_is_missing(spark, warehouse):
    legacy = warehouse.table(layouts.LEGACY_BARS)
    legacy.upsert_bars(updates(spark, ("2025-03-03", 2.0, "run 1")))
    request_df = table(spark, "series_requests", [{"request_id": 1, "symbol": "A"}])
    served_df = serve_stored_bars(request_df, warehouse.table(layouts.BARS), legacy)
    assert values(served_df, "close", "source_table") == [(2.0, "stock_data")]


def test_incremental_recompute_reads_only_partitions_near_the_change(spark, tmp_path):
    days = [at("2019-01-01") + timedelta(days=n) for n in range(2_250)]
    series_key = {"symbol": "A", "timeframe": "daily"}
    rows = [
        series_key | {"ts": day, "close": 1 + n / 7, "volume": n + 1.0}
        for n, day in enumerate(days)
    ]
    bars = StoredTable(
        spark, str(tmp_path), layouts.BARS, table(spark, "stock_data_v2", rows)
    )
    bar_updates.upsert_and_recompute_indicators(
        updates(spark, ("2025-03-03", 5.0, "run 1")), bars, LOADED_AT, incremental=True
    )

    out_of_range_files = {
        path: path.read_bytes()
        for path in get_data_file_mtimes(tmp_path)
        if path.parent.name in ("span=2019", "span=2025")
    }
    for path in out_of_range_files:
        path.write_text("broken on purpose")
    bar_updates.upsert_and_recompute_indicators(
        updates(spark, ("2022-06-01", 99.0, "run 2")), bars, LOADED_AT, incremental=True
    )
    for path, content in out_of_range_files.items():
        path.write_bytes(content)
    assert len(out_of_range_files) == 2
    assert_same_rows(
        bars.read(),
        add_indicators(bars.read()).select(bars.read().columns),
        tolerance=0,
    )
