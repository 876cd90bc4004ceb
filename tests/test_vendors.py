import json
import time
from itertools import product
from pathlib import Path

import pandas as pd
import pytest
from pyarrow.fs import LocalFileSystem
from pyspark.sql import functions as F

from candlemill.functions.object_keys import BAR_BUCKET
from candlemill.functions.timeframes import FETCH_SPECS, get_history_fetch_spec
from candlemill.operators import vendor_frames
from candlemill.operators.snapshots import parse_snapshots, extract_snapshot_bars
from candlemill.operators.vendor_payloads import parse_payloads, payload_bars
from candlemill.plans import health, ingest
from candlemill.queries import vendors, vendors_sql
from candlemill.schemas import BAR_KEY, BAR_VALUES, OHLCV
from candlemill.sources import layouts
from candlemill.sources.inputs import read_table
from candlemill.sources.object_folders import read_object_folder
from candlemill.sources.published import read_published
from candlemill.sources.snapshot_files import SNAPSHOT_HEADER, read_snapshots
from candlemill.sources.task_files import whole_file
from candlemill.sources.vendors import RateLimit, fetch_payloads
from tests.support import (
    LOADED_AT,
    assert_matches_sql,
    assert_same_rows,
    at,
    frame,
    make_vendor_bar_row,
    make_payload_row,
    table,
    values,
)

TIME_SERIES_KEY = "Time Series (60min)"
ONE_BAR = {"2025-03-14 13:30:00": {"1. open": "10.0", "4. close": "11.0"}}


def make_tracked_symbols(spark, *symbols):
    return table(spark, "tracked_symbols", [{"symbol": symbol} for symbol in symbols])


def read_lake_files(warehouse):
    lake_dir = Path(warehouse.lake)
    return {
        str(path.relative_to(lake_dir)): path.read_text()
        for path in lake_dir.rglob("*")
        if path.is_file()
    }


def test_intraday_bars_deduplicate_to_latest_row_within_lookback(spark):
    rows = [
        make_vendor_bar_row(1, "2025-03-13 21:00", code="1m"),
        make_vendor_bar_row(3, "2025-03-14 21:00", float("nan"), code="1m"),
        make_vendor_bar_row(2, "2025-03-14 21:00", 5.0, code="1m"),
        make_vendor_bar_row(4, "2025-03-14 21:01", code="1m"),
        make_vendor_bar_row(5, None, code="1m"),
        make_vendor_bar_row(6, "2020-01-01", 7.0, code="5m")
        | {"bar_datetime": at("2025-03-13 21:00")},
        make_vendor_bar_row(7, "2025-03-14", code="1mo"),
    ]
    bars_df = vendor_frames.extract_intraday_bars(table(spark, "vendor_bars", rows * 2))
    assert values(bars_df, "bar_interval", "ts", "close") == [
        ("1min", at("2025-03-14 21:00"), None),
        ("5min", at("2025-03-13 21:00"), 7.0),
    ]


def test_empty_latest_run_does_not_fall_back_to_older_run(spark):
    rows = [
        make_vendor_bar_row(1, None),
        make_vendor_bar_row(2, "2025-03-10", run_at="2025-03-11"),
        make_vendor_bar_row(3, "2025-03-10", symbol="B"),
    ]
    assert values(
        vendor_frames.get_latest_run_bars(
            table(spark, "vendor_bars", rows), FETCH_SPECS["daily"]
        ),
        "symbol",
    ) == ["B"]


def test_parse_payloads_assigns_status_per_response_type(spark):
    # These responses are synthetic, and most are intentionally malformed.
    cases = [
        (None, "unreadable"),
        ("<html>", "unreadable"),
        ([], "unreadable"),
        (json.dumps({TIME_SERIES_KEY: ONE_BAR})[:-1], "unreadable"),
        (json.dumps({TIME_SERIES_KEY: ONE_BAR}) + "}", "unreadable"),
        ({"Error Message": None, "Information": "", TIME_SERIES_KEY: ONE_BAR}, "error"),
        ({"Information": "premium", TIME_SERIES_KEY: ONE_BAR}, "information"),
        (
            {"Time Series (5min)": ONE_BAR, TIME_SERIES_KEY.lower(): ONE_BAR},
            "missing_series",
        ),
        ({TIME_SERIES_KEY: {}}, "empty_series"),
        ({TIME_SERIES_KEY: None}, "empty_series"),
        ({TIME_SERIES_KEY: json.dumps(ONE_BAR)}, "empty_series"),
        ({TIME_SERIES_KEY: ONE_BAR | {"2025-03-13": 5}}, "bad_value"),
        ({TIME_SERIES_KEY: ONE_BAR | {"2025-02-30": {}}}, "bad_value"),
        (
            {TIME_SERIES_KEY: ONE_BAR | {"2025-03-13": {"open": "1", "close": "2"}}},
            "bad_value",
        ),
        *(
            (
                {TIME_SERIES_KEY: ONE_BAR | {"2025-03-13": {"9. unused": value}}},
                "bad_value",
            )
            for value in ("", "1,000", True, [1])
        ),
        ({"error message": "", TIME_SERIES_KEY: ONE_BAR}, "ok"),
    ]
    rows = [
        make_payload_row(payload_id, body) for payload_id, (body, _) in enumerate(cases)
    ]
    assert values(
        parse_payloads(table(spark, "vendor_payloads", rows * 2)),
        "payload_id",
        "status",
        "bar_count",
    ) == [
        (payload_id, status, int(status == "ok"))
        for payload_id, (_, status) in enumerate(cases)
    ]


def test_fields_map_by_name_and_daily_payloads_ignore_error_message(spark):
    bar_fields = {
        "7. close": 4,
        "5. adjusted close": "9",
        "6. volume": "1e3",
        "1. open": "NaN",
        "2. high": None,
        "3. low. x": "2",
    }
    body = {
        "Error Message": "",
        "Time Series (Daily)": {
            "2025-03-13": bar_fields,
            "2025-03-14T01:00:00+01:00": {},
        },
    }
    parsed_df = parse_payloads(
        table(spark, "vendor_payloads", [make_payload_row(1, body, interval="Daily")])
    )
    assert values(payload_bars(parsed_df), "ts", *OHLCV) == [
        (at("2025-03-13"), None, None, 2.0, 4.0, 1000.0),
        (at("2025-03-14"), *[None] * 5),
    ]


def test_invalid_payloads_are_quarantined_and_rate_limit_notes_only_warn(
    spark, warehouse, caplog
):
    rate_limit_note = {"Note": "The API call frequency is five a minute."}
    bodies = [
        rate_limit_note | {TIME_SERIES_KEY: ONE_BAR},
        rate_limit_note,
        {"Note": "api call frequency", TIME_SERIES_KEY: ONE_BAR},
    ]
    quarantine_table = warehouse.table(layouts.QUARANTINE)
    payloads_df = table(
        spark,
        "vendor_payloads",
        [make_payload_row(*id_and_body) for id_and_body in enumerate(bodies)],
    )
    result = ingest.validate_payloads(payloads_df, quarantine_table)
    assert values(result.bars, "payload_id") == [0, 2]
    assert values(result.warnings, "payload_id") == [0, 1]
    assert values(quarantine_table.read(), "item", "reason") == [
        ("1", "missing_series")
    ]
    assert "2 vendor responses warn" in caplog.text


def test_multi_symbol_ingest_uses_live_fetchers_and_reports_failures(spark, warehouse):
    valid_body = json.dumps({TIME_SERIES_KEY: ONE_BAR})

    def fetch_frame(symbol, interval_code, lookback):
        assert (interval_code, lookback) == ("1h", "60d")
        if symbol == "DOWN":
            raise TimeoutError
        index = pd.DatetimeIndex(
            ["2025-03-14 09:30"], tz="America/New_York", name="Datetime"
        )
        return pd.DataFrame(
            {"Close": [3.0], "Volume": [7], "Dividends": [0.0]}, index
        ).head(int(symbol != "EMPTY"))

    def fetch_json(symbol, _interval):
        return {"JSON": valid_body, "REFUSED": '{"Error Message": "unknown"}'}[symbol]

    symbols_df = frame(
        spark,
        "symbol string, data_source string, has_api_key boolean",
        [("NO_KEY", "json", None), ("DOWN", "frame", True), ("EMPTY", None, None)]
        + [(symbol, "json", True) for symbol in ("JSON", "REFUSED", "LOST")],
    )
    report = warehouse.report("without_bars")
    result = ingest.multi_symbol_ingest(
        symbols_df, fetch_frame, fetch_json, LOADED_AT, report
    )
    assert values(result.bars, "symbol", "source", "ts", "close") == [
        ("JSON", "json", at("2025-03-14 13:30"), 11.0),
        ("NO_KEY", "frame", at("2025-03-14 13:30"), 3.0),
    ]
    assert values(read_published(spark, report), "symbol", "reason") == [
        ("DOWN", "fetch_failed: TimeoutError()"),
        ("EMPTY", "empty_fetch"),
        ("LOST", "fetch_failed: KeyError('LOST')"),
        ("REFUSED", "error"),
    ]


@pytest.mark.parametrize(
    ("body", "pauses"),
    [
        (
            {TIME_SERIES_KEY: {"2025-03-14": {"4. close": "1.5"}}},
            [False, True, False, True],
        ),
        ({TIME_SERIES_KEY: {"2025-03-14": {"4. close": "bad"}}}, [False] * 4),
        ({TIME_SERIES_KEY: {}}, [False] * 4),
        ({"Note": TIME_SERIES_KEY}, [False] * 4),
    ],
)
def test_rate_limit_counts_only_successful_json_fetches(spark, body, pauses):
    requests_df = frame(
        spark,
        "symbol string, bar_interval string",
        [(symbol, "60min") for symbol in "ABCDE"],
    )
    payloads_df = fetch_payloads(
        requests_df,
        lambda *_: json.dumps({**body, "at": time.time()}),
        LOADED_AT,
        RateLimit(successes=2, pause_seconds=1),
    )
    fetch_times = sorted(
        json.loads(payload)["at"] for payload in values(payloads_df, "payload")
    )
    assert [
        later - earlier >= 1 for earlier, later in zip(fetch_times, fetch_times[1:])
    ] == pauses
    assert RateLimit() == RateLimit(successes=5, pause_seconds=65, lanes=1)


def test_manifest_matches_snapshot_files(spark, data_dir):
    manifest_df = vendors.crawl_to_lake(spark, data_dir)
    expected_sql = f"""
        SELECT symbol, timeframe, run_at, strftime(run_at, '%Y-%m-%d_%H-%M-%S') AS execution_date,
               symbol || '/' || timeframe || '/' || execution_date || '.csv' AS object_key, count(*) AS row_count
        FROM ({vendors_sql.HISTORY_BARS}) SEMI JOIN tracked_symbols USING (symbol) GROUP BY 1, 2, 3
    """
    assert_matches_sql(manifest_df, data_dir, expected_sql, unstated=["file_path"])
    for path, object_key, row_count in values(
        manifest_df, "file_path", "object_key", "row_count"
    ):
        snapshot_pdf = pd.read_csv(path.removeprefix("file:"))
        assert path.endswith(object_key)
        assert (tuple(snapshot_pdf.columns), len(snapshot_pdf)) == (
            SNAPSHOT_HEADER,
            row_count,
        )
        assert snapshot_pdf["timestamp"].is_monotonic_increasing


def test_bars_round_trip_through_lake(spark, small_dir, warehouse):
    raw_df = read_table(spark, small_dir, "vendor_bars").withColumn(
        "symbol", F.expr("concat('^', symbol, '=X')")
    )
    manifest_df = ingest.crawl_to_lake(
        raw_df.select("symbol"),
        raw_df,
        warehouse.lake,
        warehouse.table(layouts.MANIFEST),
    )
    actual_df = extract_snapshot_bars(
        parse_snapshots(read_object_folder(spark, warehouse.lake, BAR_BUCKET))
    )
    columns = [*BAR_KEY, *BAR_VALUES]
    assert_same_rows(
        actual_df.select(columns),
        vendor_frames.build_history_bars(raw_df).select(columns),
        tolerance=0,
    )
    assert set(values(actual_df, "object_key")) == set(
        values(manifest_df, "object_key")
    )


def test_rerun_overwrites_only_its_own_snapshots(spark, warehouse):
    manifest_table = warehouse.table(layouts.MANIFEST)
    older_row = make_vendor_bar_row(1, "2025-03-10", run_at="2025-03-11")
    newer_row = make_vendor_bar_row(2, "2025-03-10")

    def crawl_and_read_files(*rows):
        ingest.crawl_to_lake(
            make_tracked_symbols(spark, "A", "B"),
            table(spark, "vendor_bars", rows),
            warehouse.lake,
            manifest_table,
        )
        return read_lake_files(warehouse)

    initial_files = crawl_and_read_files(
        older_row,
        newer_row,
        make_vendor_bar_row(3, None, symbol="B"),
        make_vendor_bar_row(4, "2025-03-10", symbol="UNTRACKED"),
    )
    rerun_files = crawl_and_read_files(newer_row, make_vendor_bar_row(5, "2025-03-11"))
    assert (
        sorted(initial_files)
        == sorted(rerun_files)
        == ["A/daily/2025-03-11_00-00-00.csv", "A/daily/2025-03-14_21-00-00.csv"]
    )
    assert [
        initial_files[path] == rerun_files[path] for path in sorted(initial_files)
    ] == [True, False]
    assert values(manifest_table.read(), "row_count") == [1, 2]


def test_scheduled_ingest_is_idempotent_and_handles_out_of_order_runs(spark, warehouse):
    bars_table = warehouse.table(layouts.BARS)
    newer_rows = [
        make_vendor_bar_row(1, "2025-03-10", 2.0),
        make_vendor_bar_row(2, "2025-03-11", 3.0),
    ]
    older_rows = [
        make_vendor_bar_row(3, "2025-03-07", 8.0, run_at="2025-03-10"),
        make_vendor_bar_row(4, "2025-03-10", 9.0, run_at="2025-03-10"),
    ]
    for rows in (newer_rows, older_rows, older_rows):
        report_df = ingest.scheduled_ingest(
            make_tracked_symbols(spark, "A"),
            table(spark, "vendor_bars", rows),
            LOADED_AT,
            warehouse.lake,
            warehouse.table(layouts.MANIFEST),
            bars_table,
            warehouse.report("stored_rows"),
        )
    assert [
        row[1:] for row in values(bars_table.read(), "ts", "close", "daily_return")
    ] == [
        (8.0, None),
        (2.0, None),
        (3.0, 50.0),
    ]
    assert values(report_df) == [("A", "daily", 3)]


def test_live_ingest_escapes_symbols_in_lake_paths_and_reports_failures(
    spark, warehouse
):
    def fetch_frame(symbol, interval_code, _lookback):
        if (symbol, interval_code) == ("NA", "1d"):
            raise TimeoutError
        return pd.DataFrame(
            {"Date": ["2025-03-10"], "Close": [1.0]} if interval_code == "1wk" else {}
        )

    symbols = ["..", "../up", "", "a,b\n", "_hidden", "É", "%2E%2E", "NA", "null"]
    bars_table = warehouse.table(layouts.BARS)
    ingest.scheduled_ingest(
        make_tracked_symbols(spark, *symbols),
        fetch_frame,
        LOADED_AT,
        warehouse.lake,
        warehouse.table(layouts.MANIFEST),
        bars_table,
        warehouse.report("stored_rows"),
    )
    assert values(bars_table.read(), "symbol", "timeframe") == [
        (symbol, "weekly") for symbol in sorted(symbols)
    ]
    assert [path.count("/") for path in read_lake_files(warehouse)] == [2] * len(
        symbols
    )
    failed_fetches_df = read_published(
        spark, warehouse.report("stored_rows/failed_fetches")
    )
    assert values(failed_fetches_df) == [("NA", "1d", "TimeoutError()")]


def test_audit_detects_missing_changed_and_unlisted_files(spark, warehouse):
    manifest_table = warehouse.table(layouts.MANIFEST)
    raw_df = table(
        spark,
        "vendor_bars",
        [
            make_vendor_bar_row(row_id, "2025-03-10", symbol=symbol)
            for row_id, symbol in enumerate("ABC")
        ],
    )
    ingest.crawl_to_lake(
        make_tracked_symbols(spark, *"ABC"), raw_df, warehouse.lake, manifest_table
    )
    _, changed_path, moved_path = (
        Path(warehouse.lake, path) for path in sorted(read_lake_files(warehouse))
    )
    changed_path.write_text("timestamp\n")
    moved_path.rename(moved_path.with_name("stray.csv"))
    audit_rows = values(
        health.audit_snapshots(manifest_table.read(), warehouse.lake),
        "object_key",
        "verdict",
    )
    assert [verdict for _, verdict in audit_rows] == [
        "complete",
        "changed",
        "missing",
        "unlisted",
    ]


def test_audit_reports_all_snapshots_complete_after_crawl(spark, small_dir):
    expected_sql = f"""
        SELECT symbol || '/' || timeframe || '/' || strftime(run_at, '%Y-%m-%d_%H-%M-%S')
               || if(run_at = date_trunc('second', run_at), '', strftime(run_at, '_%f')) || '.csv' AS object_key,
               count(*) AS listed_bars, count(*) AS found_bars, 'complete' AS verdict
        FROM ({vendors_sql.HISTORY_BARS}) SEMI JOIN tracked_symbols USING (symbol) GROUP BY 1
    """
    assert_matches_sql(
        vendors.snapshot_audit(spark, small_dir), small_dir, expected_sql
    )


def test_history_bars_support_custom_lookbacks(spark):
    dates = ["2020-01-01", "2024-12-01", "2025-01-01", "2025-03-10"]
    interval_codes = ["1h", "1d", "3mo"]
    rows = [
        make_vendor_bar_row(row_id, date, code=code)
        for row_id, (date, code) in enumerate(product(dates, interval_codes))
    ]

    def count_bars_by_timeframe(*specs):
        bars_df = vendor_frames.build_history_bars(
            table(spark, "vendor_bars", rows), fetches=specs
        )
        return dict(values(bars_df.groupBy("timeframe").count()))

    fetch_specs = (
        get_history_fetch_spec("hourly", "1y"),
        get_history_fetch_spec("daily", "ytd"),
        get_history_fetch_spec("3mo", "max"),
    )
    assert count_bars_by_timeframe(*fetch_specs) == {"hourly": 1, "daily": 2, "3mo": 4}
    assert count_bars_by_timeframe(get_history_fetch_spec("hourly", "6mo")) == {
        "hourly": 3
    }


def test_multi_batch_run_writes_single_sorted_file_and_round_trips(spark, warehouse):
    raw_df = spark.range(60_000).selectExpr(
        "id AS row_id",
        "IF(id < 3, string(id), 'LONG') AS symbol",
        "'1h' AS bar_interval",
        "TIMESTAMP_NTZ'2025-03-14 00:00:00.5' AS run_at",
        "CAST(NULL AS timestamp_ntz) AS bar_date",
        "TIMESTAMP_NTZ'2025-03-14' - INTERVAL '1.5' SECOND * id AS bar_datetime",
        *(
            f"nullif(id % 1000, 7) / 7 * 1e{exponent} AS {col_name}"
            for col_name, exponent in zip(OHLCV, (-9, 0, 0, 0, 20))
        ),
    )
    manifest_df = ingest.crawl_to_lake(
        raw_df.select("symbol").distinct(),
        raw_df,
        warehouse.lake,
        warehouse.table(layouts.MANIFEST),
    )
    expected_df = vendor_frames.build_history_bars(raw_df)
    assert_same_rows(
        read_snapshots(manifest_df).select(expected_df.columns),
        expected_df,
        tolerance=0,
    )
    timestamps = pd.read_csv(
        f"{warehouse.lake}/LONG/hourly/2025-03-14_00-00-00_500000.csv"
    )["timestamp"]
    assert (
        len(timestamps) == 59_997
        and pd.to_datetime(timestamps, format="ISO8601").is_monotonic_increasing
    )


def test_interrupted_write_preserves_existing_snapshot_and_removes_temp_file(tmp_path):
    snapshot_path = tmp_path / "snapshot.csv"
    snapshot_path.write_text("earlier")
    with pytest.raises(EOFError), whole_file(
        LocalFileSystem(), str(snapshot_path)
    ) as stream:
        stream.write(b"half")
        raise EOFError
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        "snapshot.csv": "earlier"
    }
