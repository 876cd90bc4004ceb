"""Aggregate ticks into bars and publish each bar once, when it is final.

A bar includes the ticks received before its deadline: the window end plus a grace period. It is final once any tick
is received at or after that deadline. Files may arrive out of ``received_at`` order, so a watermark cannot determine
finality. Each run therefore ingests the entire backlog, in batches of any size, before publishing.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlemill.functions.times import INTRADAY_MINUTES, bucket_start, epoch_micros
from candlemill.operators.resample import VALID_TICK_CONDITION, build_trade_aggregates
from candlemill.session import run_concurrently
from candlemill.sources import layouts
from candlemill.sources.stored_table import StoredTable
from candlemill.sources.warehouse import Warehouse
from candlemill.streaming.triggers import start_foreach_batch, run_on_schedule

# High-water marks: the latest receive time, and the deadlines up to which bars are closed and published.
_RECEIVED = "received"
_CLOSED = "closed"
_PUBLISHED = "published"
_MIN_LONG = -(2**63)


@dataclass(frozen=True)
class ClosedBars:
    """Tables for published ``bars``, ``on_time`` ticks, and ``late`` ticks with their rejection reason."""

    bars: StoredTable
    on_time: StoredTable
    late: StoredTable
    timeframe: str = "5min"
    grace_minutes: int = 60

    @classmethod
    def of(cls, warehouse: Warehouse) -> "ClosedBars":
        """Create an instance using the standard warehouse paths for the three tables."""
        return cls(
            *map(
                warehouse.table,
                (layouts.CLOSED_BARS, layouts.ON_TIME_TICKS, layouts.LATE_TICKS),
            )
        )

    def publish(
        self, ticks: DataFrame, checkpoint: str, every: str | None = None
    ) -> list[StreamingQuery]:
        """Ingest all available ticks and append newly finalized bars, once or at the interval given by ``every``.

        Each valid tick goes to a published bar, an open window or the late table. The late reason is ``after_deadline``
        if the tick missed its deadline, or ``bar_closed`` if it was received on time but ingested after its bar closed.
        """

        def ingest_and_publish() -> None:
            start_foreach_batch(
                ticks, self._take_in, checkpoint, None
            ).awaitTermination()
            self._append_final_bars()

        return run_on_schedule(ticks.sparkSession, ingest_and_publish, every)

    def _take_in(self, batch: DataFrame) -> None:
        valid_ticks = batch.filter(VALID_TICK_CONDITION)
        closed_through = self.bars.marks.get(_CLOSED, _MIN_LONG)
        is_on_time = epoch_micros(F.col("received_at")) < self._deadline()
        late_ticks = valid_ticks.filter(~is_on_time).withColumn(
            "reason", F.lit("after_deadline")
        )
        if closed_through != _MIN_LONG:
            closed_bar_ticks = self.on_time.unseen(
                valid_ticks.filter(is_on_time & (self._deadline() <= closed_through))
            )
            late_ticks = late_ticks.unionByName(
                closed_bar_ticks.withColumn("reason", F.lit("bar_closed"))
            )
        max_received, *_ = run_concurrently(
            batch.sparkSession,
            lambda: batch.agg(F.max(epoch_micros(F.col("received_at")))).first()[0],
            lambda: self.on_time.append(
                valid_ticks.filter(is_on_time & (self._deadline() > closed_through))
            ),
            lambda: self.late.append_new(late_ticks),
        )
        if max_received is not None:
            self.bars.marks.advance(_RECEIVED, max_received)

    def _append_final_bars(self) -> None:
        marks = self.bars.marks
        published_through = marks.get(_PUBLISHED, _MIN_LONG)
        max_received = marks.get(_RECEIVED, _MIN_LONG)
        if max_received == published_through:
            return
        # Close the bars before writing, so that retrying an interrupted run aggregates exactly the same ticks.
        marks.advance(_CLOSED, max_received)
        first_day = f"string(date_from_unix_date({(published_through - self._wait_micros()) // 86_400_000_000}))"
        recent_ticks = self.on_time.read(
            None if published_through == _MIN_LONG else f"day >= {first_day}"
        )
        ready_ticks = recent_ticks.filter(
            (self._deadline() > published_through) & (self._deadline() <= max_received)
        )
        # Deduplicate ticks from redeliveries and replayed batches.
        ready_ticks = ready_ticks.distinct().groupBy(
            "symbol", bucket_start(F.col("traded_at"), self.timeframe).alias("ts")
        )
        self.bars.append_new(ready_ticks.agg(*build_trade_aggregates()))
        marks.advance(_PUBLISHED, max_received)

    def _wait_micros(self) -> int:
        return (INTRADAY_MINUTES[self.timeframe] + self.grace_minutes) * 60_000_000

    def _deadline(self) -> Column:
        return (
            epoch_micros(bucket_start(F.col("traded_at"), self.timeframe))
            + self._wait_micros()
        )
