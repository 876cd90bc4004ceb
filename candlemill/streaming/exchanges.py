"""Persist assistant exchanges from a stream."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from candlemill.operators.generation import parse_model_replies
from candlemill.operators.watch_list import WatchList
from candlemill.plans import assistant
from candlemill.streaming.triggers import start_foreach_batch


def save_exchanges(
    questions: DataFrame,
    watched: WatchList,
    outputs: assistant.ExchangeTables,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append the messages and analysis exactly once for each question that has a recorded reply."""

    def process_batch(batch: DataFrame) -> None:
        assistant.save_exchanges(
            parse_model_replies(batch).drop("embedding", "reply_body"), watched, outputs
        )

    return start_foreach_batch(questions, process_batch, checkpoint, every)
