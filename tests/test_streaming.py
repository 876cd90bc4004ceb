"""Test that streaming results match batch results regardless of batching, arrival order, replays and restarts."""

import os
import random
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from candlemill.operators.exchanges import analyses_from_records, chat_activity
from candlemill.operators.watch_list import WatchList
from candlemill.plans.assistant import ExchangeTables
from candlemill.plans.training import retrain_close_model
from candlemill.queries import lake_sql, streams_sql, vendors_sql
from candlemill.queries.settings import stored_bars
from candlemill.sources import layouts
from candlemill.sources.inputs import read_table, stream_table
from candlemill.sources.warehouse import Warehouse
from candlemill.streaming import bar_feeds, exchanges, scoring, trade_bars
from candlemill.streaming.closed_bars import ClosedBars
from tests.support import (
    LOADED_AT,
    make_arrow_table,
    assert_matches_sql,
    at,
    make_payload_row,
    values,
)


class FileStreamFeed:
    """A file stream source for one input table, with one Parquet file per micro-batch."""

    def __init__(self, spark, base_dir, name):
        self.name = name
        self._files = Path(base_dir, "feed", f"{name}.parquet")
        self._files.mkdir(parents=True)
        self.stream = stream_table(
            spark, str(self._files.parent), name, files_per_batch=1
        )

    def deliver(self, *batches):
        for rows in batches:
            file_index = len(list(self._files.iterdir()))
            path = self._files / f"{file_index}.parquet"
            pq.write_table(make_arrow_table(self.name, rows), path)
            os.utime(path, (time.time() + file_index,) * 2)

    def play(self, data_dir, start_query, last_sink):
        """Stream the table in shuffled, overlapping batches; fail once after a batch's last write, then restart."""
        rows = pq.read_table(f"{data_dir}/{self.name}.parquet").to_pylist()
        random.Random(0).shuffle(rows)
        batch_size = len(rows) // 3
        self.deliver(rows[:batch_size])
        start_query().awaitTermination()

        self.deliver(
            rows[batch_size : 2 * batch_size],
            rows[2 * batch_size :] + rows[: batch_size // 2],
        )
        original_write = last_sink._write

        def write_then_fail(*args):
            original_write(*args)
            raise OSError("stopped on purpose")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(last_sink, "_write", write_then_fail)
            start_query().awaitTermination()
        start_query().awaitTermination()


@pytest.fixture
def warehouse(spark, tmp_path, data_dir):
    return Warehouse(spark, str(tmp_path / "warehouse"), initial_dir=data_dir)


def test_out_of_order_snapshots_match_batch_load(spark, tmp_path, data_dir, warehouse):
    feed = FileStreamFeed(spark, tmp_path, "lake_objects")
    bars = warehouse.table(layouts.BARS)
    quarantine = warehouse.table(layouts.QUARANTINE)

    def start_query():
        return bar_feeds.ingest_snapshots(
            feed.stream,
            bars,
            quarantine,
            warehouse.checkpoint("job"),
            clock=lambda: LOADED_AT,
        )

    feed.play(data_dir, start_query, bars)
    assert_matches_sql(stored_bars(bars), data_dir, lake_sql.BARS_WITH_SNAPSHOT_COLUMNS)
    rejected_df = quarantine.read().filter("origin LIKE 'snapshot%'")
    assert_matches_sql(
        rejected_df, data_dir, lake_sql.SNAPSHOT_REJECTS, unstated=["detail"]
    )


def test_new_and_overwritten_snapshot_files_are_ingested(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    bars = warehouse.table(layouts.BARS)
    snapshot_dir = Path(warehouse.lake, "^A=X", "daily")
    snapshot_dir.mkdir(parents=True)

    def write_and_ingest(files):
        for name, lines in files.items():
            (snapshot_dir / name).write_text(f"timestamp,close\n{lines}")
        bar_feeds.ingest_snapshot_folder(
            warehouse.lake, bars, warehouse.table(layouts.QUARANTINE), files_per_batch=1
        )
        return values(bars.read(), "symbol", "close")

    assert write_and_ingest(
        {"2.csv": "2025-03-03,2", "1.csv": "2025-03-03,1\n2025-03-04,3"}
    ) == [("^A=X", 2.0), ("^A=X", 3.0)]
    assert write_and_ingest({"1.csv": "2025-03-03,8\n2025-03-04,9"}) == [
        ("^A=X", 2.0),
        ("^A=X", 9.0),
    ]
    assert values(
        bars.ledger(layouts.LOADED_FILES).read().groupBy("path").count(), "count"
    ) == [1, 2]


def test_late_and_revised_bars_trigger_indicator_recomputation(
    spark, tmp_path, data_dir, warehouse
):
    feed = FileStreamFeed(spark, tmp_path, "vendor_bars")
    bars = warehouse.table(layouts.BARS)

    def start_query():
        return bar_feeds.restate_indicators(
            feed.stream, bars, warehouse.checkpoint("job"), clock=lambda: LOADED_AT
        )

    feed.play(data_dir, start_query, bars)
    assert_matches_sql(
        stored_bars(bars), data_dir, streams_sql.BARS_RECOMPUTED_FROM_VENDOR
    )


def test_stale_payload_does_not_overwrite_newer_bars(
    spark, tmp_path, data_dir, warehouse
):
    feed = FileStreamFeed(spark, tmp_path, "vendor_payloads")
    bars = warehouse.table(layouts.PAYLOAD_BARS)
    quarantine = warehouse.table(layouts.QUARANTINE)
    feed.play(
        data_dir,
        lambda: bar_feeds.ingest_payloads(
            feed.stream, bars, quarantine, warehouse.checkpoint("job")
        ),
        bars,
    )
    assert_matches_sql(bars.read(), data_dir, streams_sql.LATEST_PAYLOAD_BARS)
    rejected_sql = f"""
        SELECT payload_id::VARCHAR AS item, status AS reason FROM ({vendors_sql.PAYLOAD_STATUSES}) WHERE status != 'ok'
    """
    assert_matches_sql(
        quarantine.read().select("item", "reason"), data_dir, rejected_sql
    )


def test_write_count_ignores_stale_and_duplicate_arrivals_after_restart(
    spark, tmp_path, warehouse, monkeypatch
):
    def make_arrival(arrival_no, payload_id, close):
        body = {
            "Time Series (60min)": {"2025-03-14 13:30:00": {"4. close": str(close)}}
        }
        return [make_payload_row(payload_id, body) | {"arrival_no": arrival_no}]

    feed = FileStreamFeed(spark, tmp_path, "payload_arrivals")
    bars = warehouse.table(layouts.ARRIVED_BARS)
    quarantine = warehouse.table(layouts.QUARANTINE)
    feed.deliver(
        make_arrival(4, 6, 6) + make_arrival(2, 5, 5) + make_arrival(3, 1, 1),
        make_arrival(7, 8, 8),
        make_arrival(9, 8, 8),
    )
    original_write = bars._write
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(bars, "_write", lambda *args: original_write(*args) or 1 / 0)
        bar_feeds.ingest_payload_arrivals(
            feed.stream, bars, quarantine, warehouse.checkpoint("job")
        ).awaitTermination()
    bar_feeds.ingest_payload_arrivals(
        feed.stream, bars, quarantine, warehouse.checkpoint("job")
    ).awaitTermination()
    assert values(
        bars.read(), "close", "first_arrival_no", "last_arrival_no", "write_count"
    ) == [(8.0, 2, 7, 3)]


def test_late_and_duplicate_trades_are_counted_exactly_once(
    spark, tmp_path, data_dir, warehouse
):
    feed = FileStreamFeed(spark, tmp_path, "trade_ticks")
    trades = warehouse.table(layouts.TRADES)
    bars = warehouse.table(layouts.TRADE_BARS)
    feed.play(
        data_dir,
        lambda: trade_bars.maintain_bars(
            feed.stream, trades, bars, warehouse.checkpoint("job")
        ),
        trades,
    )
    assert_matches_sql(bars.read(), data_dir, streams_sql.HOURLY_BARS)


def test_exchanges_are_saved_exactly_once(spark, tmp_path, data_dir, warehouse):
    feed = FileStreamFeed(spark, tmp_path, "chat_questions")
    outputs = ExchangeTables.of(warehouse)
    watch_list = WatchList(read_table(spark, data_dir, "tracked_symbols"))
    feed.play(
        data_dir,
        lambda: exchanges.save_exchanges(
            feed.stream, watch_list, outputs, warehouse.checkpoint("job")
        ),
        outputs.messages,
    )
    assert_matches_sql(
        chat_activity(outputs.messages.read(), outputs.analyses.read()),
        data_dir,
        streams_sql.CHAT_ACTIVITY,
    )
    for output_table in (outputs.messages, outputs.analyses):
        ids = values(output_table.read(), "id")
        assert len(set(ids)) == len(ids)
    saved_df = outputs.analyses.read().filter("question_id IS NOT NULL").drop("id")
    assert values(
        analyses_from_records(outputs.records.read()), *saved_df.columns
    ) == values(saved_df)


def test_scoring_requires_saved_model_and_scores_each_row_once(
    spark, tmp_path, small_dir, warehouse
):
    feed = FileStreamFeed(spark, tmp_path, "vendor_bars")
    predictions = warehouse.table(layouts.PREDICTIONS)

    def start_query():
        return scoring.score_vendor_bars(
            feed.stream,
            warehouse.model("close"),
            predictions,
            warehouse.checkpoint("job"),
        )

    with pytest.raises(FileNotFoundError, match="No close model"):
        start_query()
    retrain_close_model(
        read_table(spark, small_dir, "stock_data_v2"), warehouse.model("close")
    )
    feed.play(small_dir, start_query, predictions)
    assert values(predictions.read(), "row_id") == sorted(
        set(values(read_table(spark, small_dir, "vendor_bars"), "row_id"))
    )


def publish(feed, warehouse):
    job = ClosedBars.of(warehouse)
    job.publish(feed.stream, warehouse.checkpoint("job"))
    return job.bars.read(), values(job.late.read(), "tick_id", "reason")


def test_closed_bars_are_independent_of_batching_and_restarts(
    spark, tmp_path, data_dir, warehouse
):
    feed = FileStreamFeed(spark, tmp_path, "trade_ticks")
    ticks = (
        pq.read_table(f"{data_dir}/trade_ticks.parquet")
        .sort_by("received_at")
        .to_pylist()
    )
    batch_size = len(ticks) // 3
    feed.deliver(ticks[:batch_size])
    publish(feed, warehouse)
    feed.deliver(
        ticks[batch_size - 500 : 2 * batch_size],
        ticks[2 * batch_size :] + ticks[:batch_size],
    )
    bars_df, late_ticks = publish(feed, warehouse)
    assert_matches_sql(bars_df, data_dir, streams_sql.CLOSED_BARS)
    assert {reason for _, reason in late_ticks} == {"after_deadline"}


def test_no_ticks_are_lost_with_out_of_order_files_and_restart(
    spark, tmp_path, small_dir, warehouse, monkeypatch
):
    feed = FileStreamFeed(spark, tmp_path, "trade_ticks")
    job = ClosedBars.of(warehouse)
    ticks = pq.read_table(f"{small_dir}/trade_ticks.parquet").to_pylist()
    feed.deliver(*(ticks[start::4] for start in range(4)))
    original_write = job.bars._write
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(job.bars, "_write", lambda *args: original_write(*args) or 1 / 0)
        job.publish(feed.stream, warehouse.checkpoint("job"))
    assert_matches_sql(publish(feed, warehouse)[0], small_dir, streams_sql.CLOSED_BARS)


def test_closed_bars_are_published_on_a_schedule(spark, small_dir, warehouse):
    job = ClosedBars.of(warehouse)
    (query,) = job.publish(
        stream_table(spark, small_dir, "trade_ticks"),
        warehouse.checkpoint("job"),
        every="1 hour",
    )
    try:
        while not query.awaitTermination(0.2) and not query.lastProgress:
            pass
    finally:
        query.stop()
    assert_matches_sql(job.bars.read(), small_dir, streams_sql.CLOSED_BARS)


def test_bar_closes_exactly_when_received_at_reaches_deadline(
    spark, tmp_path, warehouse
):
    def make_tick(tick_id, traded_at, received_at, symbol="A"):
        timestamps = {
            "traded_at": at(f"2025-03-09 {traded_at}"),
            "received_at": at(f"2025-03-09 {received_at}"),
        }
        return {
            "tick_id": tick_id,
            "symbol": symbol,
            "price": float(tick_id),
            **timestamps,
        }

    feed = FileStreamFeed(spark, tmp_path, "trade_ticks")
    future_dated_tick = make_tick(9, "23:00", "01:01")
    feed.deliver(
        [make_tick(1, "01:04:59", "01:05"), future_dated_tick],
        [make_tick(2, "01:00", "02:04:59.999999")],
    )
    assert values(publish(feed, warehouse)[0]) == []

    expected_bars = [("A", at("2025-03-09 01:00"), 2.0, 2.0, 1.0, 1.0, 0.0, 2)]
    feed.deliver([make_tick(3, "01:00", "02:05", symbol=None)])
    assert values(publish(feed, warehouse)[0]) == expected_bars

    feed.deliver(
        [make_tick(4, "01:00", "02:05")],
        [make_tick(4, "01:00", "02:05"), make_tick(1, "01:04:59", "01:05")],
    )
    feed.deliver([make_tick(5, "01:02", "01:03")])
    bars_df, late_ticks = publish(feed, warehouse)
    assert (values(bars_df), late_ticks) == (
        expected_bars,
        [(4, "after_deadline"), (5, "bar_closed")],
    )


def test_scheduled_stream_stays_active_after_processing_available_data(
    spark, small_dir, warehouse
):
    bars = warehouse.table(layouts.BARS)
    quarantine = warehouse.table(layouts.QUARANTINE)
    objects_df = stream_table(spark, small_dir, "lake_objects")
    query = bar_feeds.ingest_snapshots(
        objects_df, bars, quarantine, warehouse.checkpoint("job"), every="1 second"
    )
    try:
        query.processAllAvailable()
        assert query.isActive and bars.exists()
    finally:
        query.stop()
