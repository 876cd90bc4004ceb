"""Incrementally maintain a bar table from a trade stream, with no cutoff for late data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlemill.functions.times import INTRADAY_MINUTES, bucket_start
from candlemill.operators.resample import (
    TRADE_COLUMNS,
    VALID_TICK_CONDITION,
    build_trade_aggregates,
)
from candlemill.operators.skew import broadcast_if_small
from candlemill.sources.stored_table import StoredTable
from candlemill.streaming.triggers import start_foreach_batch


def maintain_bars(
    ticks: DataFrame,
    trades: StoredTable,
    bars: StoredTable,
    checkpoint: str,
    timeframe: str = "hourly",
    every: str | None = None,
) -> StreamingQuery:
    """Maintain intraday or daily bars, counting each trade exactly once even if it is late or redelivered.

    This guarantee would require unbounded streaming state, so trades are persisted in the ``trades`` table
    instead. Each micro-batch recomputes the affected bars from the affected daily partitions.
    """
    if timeframe not in (*INTRADAY_MINUTES, "daily"):
        raise ValueError(
            f"{timeframe!r} bars span several days; roll them up from daily bars"
        )

    def process_batch(batch: DataFrame) -> None:
        incoming_trades = batch.filter(VALID_TICK_CONDITION).select(*TRADE_COLUMNS)
        trades.append_new(incoming_trades)
        bucket = bucket_start(F.col("traded_at"), timeframe).alias("ts")
        affected_keys = broadcast_if_small(
            incoming_trades.select("symbol", bucket).distinct()
        )
        affected_trades = (
            trades.read_near(incoming_trades)
            .select("*", bucket)
            .join(affected_keys, ["symbol", "ts"], "left_semi")
        )
        bars.upsert(
            affected_trades.groupBy("symbol", "ts").agg(*build_trade_aggregates())
        )

    return start_foreach_batch(ticks, process_batch, checkpoint, every)
