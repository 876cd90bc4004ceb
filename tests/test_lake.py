import json
from datetime import date
from itertools import permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.functions.object_keys import ANALYSIS_BUCKET, BAR_BUCKET, COIN_BUCKET
from candlemill.operators import inventory, json_objects, snapshots
from candlemill.plans import bar_updates, health, lake_loads
from candlemill.sources import layouts
from candlemill.sources.exports import EXPORT_FORMATS, read_export, write_export
from candlemill.sources.object_folders import (
    read_bucket_folders,
    read_object_folder,
    write_bucket_folders,
)
from candlemill.sources.object_store import ObjectStore
from candlemill.sources.published import read_published
from candlemill.sources.stored_table import StoredTable
from tests.support import (
    CREATED_AT,
    LOADED_AT,
    assert_same_rows,
    at,
    frame,
    make_lake_rows,
    make_vendor_bar_row,
    table,
    values,
)

# Synthetic test files; several are intentionally malformed.
SNAPSHOTS = {
    "A/daily/reordered.csv": "close,sma_20,timestamp,extra\r\n2,bad,2025-03-03,x,y\r\n\r\ninf,1.5,2025-03-04\r\n",
    "A/1h/re do/^deep=1%20é.csv": (
        "symbol,timeframe,timestamp,close\nB,1d,2025-03-03 09:30:00-05:00\n,1d,2025-03-04,1\nB"
    ),
    "A/short.csv": "\ntimestamp,close\n2025-03-05T01:00:00Z,NaN\n2025-03-05T01:00:00Z,3",
    "A/daily/bad number.csv": "timestamp,close\n2025-03-06,1\n, 2",
    "A/daily/bad time.csv": "timestamp,close\n2025-03-06,1\npending,2",
    "A/daily/no time.csv": "Timestamp,close\n2025-03-06,1",
    "A/daily/header.csv": "close\n\n",
    "A/daily/upper.CSV": "timestamp\n2025-03-06",
    "root.csv": "timestamp\n2025-03-06",
}


def objects(spark, contents, bucket=BAR_BUCKET):
    return table(
        spark,
        "lake_objects",
        make_lake_rows(bucket, contents) + make_lake_rows("elsewhere", contents),
    )


def test_parse_snapshots_assigns_status_to_each_file(spark):
    files = snapshots.parse_snapshots(
        objects(spark, SNAPSHOTS | {"A//nothing.csv": ""})
    )
    assert values(
        files, "object_key", "status", "timeframe", "line_count", "bar_count"
    ) == [
        ("A//nothing.csv", "empty", "", 0, 0),
        ("A/1h/re do/^deep=1%20é.csv", "loaded", "1h", 3, 1),
        ("A/daily/bad number.csv", "rejected", "daily", 2, 0),
        ("A/daily/bad time.csv", "rejected", "daily", 2, 0),
        ("A/daily/header.csv", "empty", "daily", 0, 0),
        ("A/daily/no time.csv", "rejected", "daily", 1, 0),
        ("A/daily/reordered.csv", "loaded", "daily", 2, 2),
        ("A/daily/upper.CSV", "skipped", None, None, 0),
        ("A/short.csv", "loaded", "daily", 2, 2),
        ("root.csv", "skipped", None, None, 0),
    ]


def test_scan_maps_columns_by_header_and_quarantines_only_invalid_input(
    spark, warehouse
):
    quarantine = warehouse.table(layouts.QUARANTINE)
    for _ in range(2):
        bars = lake_loads.scan_snapshots(objects(spark, SNAPSHOTS), quarantine)
    assert values(bars, "symbol", "timeframe", "ts", "line_no", "close", "sma_20") == [
        ("A", "daily", at("2025-03-03"), 1, 2.0, None),
        ("A", "daily", at("2025-03-04"), 2, None, 1.5),
        ("A", "daily", at("2025-03-05 01:00"), 1, None, None),
        ("A", "daily", at("2025-03-05 01:00"), 2, 3.0, None),
        ("B", "1h", at("2025-03-03 14:30"), 1, None, None),
    ]
    assert values(quarantine.read(), "item", "reason") == [
        ("A/1h/re do/^deep=1%20é.csv:2", "empty_symbol"),
        ("A/1h/re do/^deep=1%20é.csv:3", "empty_timestamp"),
        ("A/daily/bad number.csv", "unreadable_number"),
        ("A/daily/bad time.csv", "unreadable_timestamp"),
        ("A/daily/no time.csv", "no_timestamp_column"),
    ]


def test_reads_folder_as_object_table(spark, tmp_path):
    folder = tmp_path / "the lake"
    files = SNAPSHOTS | {
        ".DJI/daily/1.csv": "x",
        "_A/_SUCCESS": "",
        "top.part": "y",
        "A/b/c/d/.e.gz": "z",
    }
    for key, content in (
        files | {f"A/daily/.{'0' * 32}.part": "an unfinished write"}
    ).items():
        (folder / key).parent.mkdir(parents=True, exist_ok=True)
        (folder / key).write_bytes(content.encode())
    objects_df = read_object_folder(spark, f"{folder}/", BAR_BUCKET)
    assert dict(values(objects_df, "object_key", "content")) == files
    assert objects_df.filter(
        "size_bytes != octet_length(content) OR last_modified IS NULL"
    ).isEmpty()


def test_folder_round_trip_preserves_arbitrary_object_keys(spark, tmp_path):
    keys = [
        "a",
        "a/b.json",
        "../up",
        "/lead",
        "two//slashes/",
        "",
        "%/41.key",
        "x" * 700,
        "é\n\0:",
    ]
    keys.append(f".{'0' * 32}.part")
    objects_df = table(
        spark,
        "lake_objects",
        make_lake_rows(COIN_BUCKET, {key: key[:3] for key in keys}),
    )
    write_bucket_folders(objects_df, str(tmp_path / "lake"))
    columns = ("bucket", "object_key", "content")
    assert values(
        read_bucket_folders(spark, str(tmp_path / "lake")), *columns
    ) == values(objects_df, *columns)
    assert (tmp_path / "lake" / COIN_BUCKET / "a/b.json").exists() and len(
        list(tmp_path.iterdir())
    ) == 1


def test_merge_takes_each_column_from_highest_object_key_regardless_of_load_order(
    spark, warehouse
):
    files = {
        "1.csv": "timestamp,open,close,sma_20,sma_50\n2025-03-03,1,1,1,1",
        "2.csv": "timestamp,close,sma_20\n2025-03-03,9,9\n2025-03-03,2,",
        "3.csv": "timestamp,close\n2025-03-03,3",
    }
    # Use a separate symbol for each permutation of the load order.
    load_orders = {"-".join(order): order for order in permutations(files)}
    seed_row = {
        "timeframe": "daily",
        "ts": at("2025-03-03"),
        "sma_20": 7.0,
        "rs_50": 7.0,
        "created_at": CREATED_AT,
    }
    initial_df = table(
        spark,
        "stock_data_v2",
        [seed_row | {"symbol": symbol} for symbol in load_orders],
    )
    bars = StoredTable(spark, f"{warehouse.root}/bars", layouts.BARS, initial_df)
    for step in (0, 1, 2, 0):
        batch = {
            f"{symbol}/daily/{order[step]}": files[order[step]]
            for symbol, order in load_orders.items()
        }
        report = lake_loads.load_snapshots(
            objects(spark, batch),
            bars,
            warehouse.table(layouts.QUARANTINE),
            LOADED_AT,
            warehouse.report("rows"),
        )
    merged = values(
        bars.read(), "open", "close", "sma_20", "sma_50", "rs_50", "created_at"
    )
    assert merged == [(1.0, 3.0, None, 1.0, 7.0, CREATED_AT)] * len(load_orders)
    assert values(report) == [(symbol, "daily", 1) for symbol in load_orders]


def test_snapshot_does_not_overwrite_newer_vendor_run(spark, warehouse):
    bars = warehouse.table(layouts.BARS)
    quarantine = warehouse.table(layouts.QUARANTINE)

    def load_snapshot(day):
        files = {
            f"A/daily/2025-03-{day}_00-00-00.csv": f"timestamp,close\n2025-03-03,{day}"
        }
        lake_loads.upsert_snapshots(objects(spark, files), bars, quarantine, LOADED_AT)
        return values(bars.read(), "close")

    assert load_snapshot(10) == [10.0]
    vendor_bars = table(
        spark,
        "vendor_bars",
        [make_vendor_bar_row(1, "2025-03-03", 12.0, run_at="2025-03-12")],
    )
    bar_updates.upsert_vendor_prices(vendor_bars, bars, quarantine, LOADED_AT)
    assert (load_snapshot(11), load_snapshot(13)) == ([12.0], [13.0])


def test_backfill_creates_both_tables_and_is_idempotent(spark, warehouse):
    files = {
        "A/daily/1.csv": "timestamp,close,volume,sma_20\n2025-03-03,1,5,4",
        "A/weekly/1.csv": "timestamp,close\n2025-03-03,2",
        "A/weekly/2.csv": "timestamp,close\n2025-03-03,halted",
    }
    legacy_bars, bars, quarantine = map(
        warehouse.table, (layouts.LEGACY_BARS, layouts.BARS, layouts.QUARANTINE)
    )
    for loaded_at in (LOADED_AT, at("2026-01-01")):
        counts = lake_loads.backfill_from_lake(
            objects(spark, files),
            legacy_bars,
            bars,
            quarantine,
            loaded_at,
            warehouse.report("counts"),
        )
        assert values(counts) == [("stock_data", 1, True), ("stock_data_v2", 2, True)]
        assert values(legacy_bars.read(), "close", "volume", "created_at") == [
            (2.0, None, LOADED_AT)
        ]
        assert values(bars.read(), "timeframe", "close", "sma_20") == [
            ("daily", 1.0, None),
            ("weekly", 2.0, None),
        ]


def test_prefixes_are_literal_and_may_overlap(spark):
    objects_df = objects(spark, {"A_/x": "", "AB/x": "1", "a_/x": "1"})
    listing = inventory.list_objects(
        objects_df, [(BAR_BUCKET, "A"), (BAR_BUCKET, "A_"), (BAR_BUCKET, "%")]
    )
    assert values(listing, "prefix", "object_key") == [
        ("A", "AB/x"),
        ("A", "A_/x"),
        ("A_", "A_/x"),
    ]


def test_inventory_breaks_latest_file_ties_by_smallest_key(spark):
    rows = make_lake_rows(
        BAR_BUCKET, {"A/c": "1", "A/b": "22", "A/a": "", "root": "4444"}
    )
    rows[2]["last_modified"] = CREATED_AT
    assert values(inventory.lake_inventory(table(spark, "lake_objects", rows))) == [
        (BAR_BUCKET, "A", 3, 3, "A/b", LOADED_AT, 4)
    ]


def test_health_check_publishes_warehouse_and_lake_stats_and_latest_bars(
    spark, warehouse
):
    bars = [
        {"symbol": "W", "ts": at(f"2025-03-03 00:00:0{second}")}
        for second in ("0.9", "1", "2", "3.1")
    ] + [{}]
    location = warehouse.report("health")
    health.run_health_checks(
        table(spark, "stock_data", bars),
        objects(spark, {"L/x": "abc", "root": ""}),
        location,
    )
    symbols = read_published(spark, f"{location}/symbols").drop(
        "earliest", "latest", "latest_modified"
    )
    assert values(symbols) == [
        ("L", 0, None, 1, 3, "L/x", 5, 2),
        ("W", 4, 2, 0, 0, None, 5, 2),
    ]
    assert [
        ts.second
        for _, ts in values(
            read_published(spark, f"{location}/newest_bars"), "rank", "ts"
        )
    ] == [3, 2, 1]


def test_coin_ingest_is_idempotent_and_nulls_only_invalid_fields(spark, warehouse):
    # Synthetic test records; several are intentionally malformed.
    files = {
        "C/1.json": json.dumps(
            {
                "id": "c",
                "total_volume": "12",
                "ath": 3,
                "last_updated": "2025-03-13T20:00:00-04:00",
            }
        ),
        "C/2.json": json.dumps(
            {"id": "c", "ATH": 3, "last_updated": "2025-03-15T00:00:00.000Z"}
        ),
        "C/3.json": json.dumps({"id": "c", "last_updated": "soon"}),
        "C/4.json": '{"id": 4}',
        "C/5.json": '[{"id": "c"}]',
        "C/6.bak": '{"id": "c"}',
    }
    coins = warehouse.table(layouts.COINS)
    quarantine = warehouse.table(layouts.QUARANTINE)
    for _ in range(2):
        lake_loads.ingest_coin_snapshots(
            objects(spark, files, COIN_BUCKET), coins, quarantine
        )
    assert values(coins.read(), "object_key", "total_volume", "ath") == [
        ("C/1.json", None, 3.0),
        ("C/2.json", None, None),
        ("C/3.json", None, None),
    ]
    assert values(quarantine.read(), "item", "reason") == [
        ("C/4.json", "no_coin_id"),
        ("C/5.json", "not_a_json_object"),
    ]
    assert values(
        json_objects.filter_records_by_date(coins.read(), date(2025, 3, 14)),
        "object_key",
    ) == ["C/1.json"]


def test_analysis_import_maps_json_fields_to_table_columns(spark, warehouse):
    # Synthetic test analysis; the second copy is intentionally truncated.
    payload = json.dumps(
        {
            "title": 1,
            "timestamp": "2025-03-03T10:00:00.5",
            "analysis": "é\n",
            "symbols": ["A", None],
        },
        indent=2,
    )
    analyses = warehouse.table(layouts.IMPORTED_ANALYSES)
    quarantine = warehouse.table(layouts.QUARANTINE)
    lake_loads.import_analysis_files(
        objects(spark, {"1.json": payload, "2.json": payload[:-1]}, ANALYSIS_BUCKET),
        analyses,
        quarantine,
    )
    assert values(analyses.read(), "title", "content", "symbols", "created_at") == [
        (None, "é\n", ["A", None], at("2025-03-03 10:00:00.5"))
    ]
    assert values(quarantine.read(), "item") == ["2.json"]


def test_object_store_overwrites_existing_keys_and_ignores_missing_keys(
    spark, tmp_path
):
    store = ObjectStore(spark, str(tmp_path / "store"))
    ddl = "bucket string, object_key string, content binary"
    keys = frame(
        spark, "bucket string, object_key string", [("b", "^a =1"), ("b", "missing")]
    )
    assert values(store.get(keys)) == []
    store.put(
        frame(
            spark,
            ddl,
            [
                ("b", "^a =1", b"old"),
                ("b", "^A =1", b""),
                ("c", "^a =1", b"\xff\x00\r\n"),
            ],
        )
    )
    store.put(frame(spark, ddl, [("b", "^a =1", b"new")]))
    assert values(store.read()) == [
        ("b", "^A =1", b""),
        ("b", "^a =1", b"new"),
        ("c", "^a =1", b"\xff\x00\r\n"),
    ]
    assert values(store.get(keys), "content") == [b"new"]


@pytest.mark.parametrize("file_format", EXPORT_FORMATS)
@settings(max_examples=4, deadline=None, database=None)
@given(st.lists(st.text() | st.text(',"\\\r\n\t #\x00﻿a'), min_size=50))
def test_export_round_trip_is_lossless_and_rerun_overwrites(
    spark, tmp_path_factory, file_format, generated_texts
):
    texts = [
        None,
        "",
        " ",
        '""',
        '"\x00',
        "a\r\nb",
        "a\rb",
        "\\",
        "null",
        "text",
        "x" * 50_000,
        *generated_texts,
    ]
    timestamps = [at("2025-03-09 02:30:00.000001"), None]
    df = frame(
        spark,
        "id long, text string, ts timestamp_ntz",
        [(n, text, timestamps[n % 2]) for n, text in enumerate(texts)],
    )
    location = str(tmp_path_factory.mktemp("export"))
    write_export(df.limit(1), location, file_format)
    write_export(df, location, file_format)
    assert_same_rows(read_export(spark, location, file_format, df.schema), df)
