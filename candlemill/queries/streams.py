"""Queries that run the streaming jobs until all available input files are processed."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators.exchanges import chat_activity
from candlemill.operators.watch_list import WatchList
from candlemill.plans.assistant import ExchangeTables
from candlemill.plans.training import retrain_close_model
from candlemill.queries.settings import LOADED_AT, create_scratch_warehouse, stored_bars
from candlemill.sources import layouts
from candlemill.sources.inputs import read_table, stream_table
from candlemill.streaming import bar_feeds, exchanges, scoring, trade_bars
from candlemill.streaming.closed_bars import ClosedBars


def stream_snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest snapshots as they arrive and return the main bar table."""
    warehouse = create_scratch_warehouse(spark, data_dir, "stream-snapshots")
    bars = warehouse.table(layouts.BARS)
    bar_feeds.ingest_snapshots(
        stream_table(spark, data_dir, "lake_objects"),
        bars,
        warehouse.table(layouts.QUARANTINE),
        warehouse.checkpoint("snapshots"),
        clock=lambda: LOADED_AT,
    ).awaitTermination()
    return stored_bars(bars)


def stream_restate_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late and revised vendor rows, recompute indicators and return the main bar table."""
    warehouse = create_scratch_warehouse(spark, data_dir, "stream-restate")
    bars = warehouse.table(layouts.BARS)
    bar_feeds.restate_indicators(
        stream_table(spark, data_dir, "vendor_bars"),
        bars,
        warehouse.checkpoint("restate"),
        clock=lambda: LOADED_AT,
    ).awaitTermination()
    return stored_bars(bars)


def stream_payload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest vendor JSON payloads and return the latest version of each bar."""
    warehouse = create_scratch_warehouse(spark, data_dir, "stream-payloads")
    bars = warehouse.table(layouts.PAYLOAD_BARS)
    bar_feeds.ingest_payloads(
        stream_table(spark, data_dir, "vendor_payloads"),
        bars,
        warehouse.table(layouts.QUARANTINE),
        warehouse.checkpoint("payloads"),
    ).awaitTermination()
    return bars.read()


def stream_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all trades, including late arrivals, into hourly bars."""
    warehouse = create_scratch_warehouse(spark, data_dir, "stream-hourly")
    bars = warehouse.table(layouts.TRADE_BARS)
    trade_bars.maintain_bars(
        stream_table(spark, data_dir, "trade_ticks"),
        warehouse.table(layouts.TRADES),
        bars,
        warehouse.checkpoint("hourly_bars"),
    ).awaitTermination()
    return bars.read()


def stream_closed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return five-minute bars, each finalized one hour after its window ends."""
    warehouse = create_scratch_warehouse(spark, data_dir, "stream-closed")
    job = ClosedBars.of(warehouse)
    job.publish(
        stream_table(spark, data_dir, "trade_ticks"),
        warehouse.checkpoint("closed_bars"),
    )
    return job.bars.read()


def stream_predict_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the close for each incoming vendor row using a saved linear model trained on the main table."""
    warehouse = create_scratch_warehouse(spark, data_dir, "stream-predict")
    predictions = warehouse.table(layouts.PREDICTIONS)
    retrain_close_model(
        read_table(spark, data_dir, "stock_data_v2"), warehouse.model("close")
    )
    scoring.score_vendor_bars(
        stream_table(spark, data_dir, "vendor_bars"),
        warehouse.model("close"),
        predictions,
        warehouse.checkpoint("predictions"),
    ).awaitTermination()
    return predictions.read().drop("run_at")


def stream_save_exchanges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save incoming chat exchanges and return the message and analysis counts per chat."""
    warehouse = create_scratch_warehouse(spark, data_dir, "stream-exchanges")
    output_tables = ExchangeTables.of(warehouse)
    exchanges.save_exchanges(
        stream_table(spark, data_dir, "chat_questions"),
        WatchList(read_table(spark, data_dir, "tracked_symbols")),
        output_tables,
        warehouse.checkpoint("exchanges"),
    ).awaitTermination()
    return chat_activity(output_tables.messages.read(), output_tables.analyses.read())
