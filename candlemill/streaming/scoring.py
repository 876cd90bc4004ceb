"""Streaming model inference on vendor bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlemill.operators.close_model import predict_close
from candlemill.sources.saved_models import load_model
from candlemill.sources.stored_table import StoredTable
from candlemill.streaming.triggers import start_foreach_batch


def score_vendor_bars(
    vendor_rows: DataFrame,
    model_location: str,
    predictions: StoredTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Write one predicted close price per vendor row. The model is loaded once, before the stream starts."""
    model = load_model(vendor_rows.sparkSession, model_location)
    scored = predict_close(
        vendor_rows.withColumn("ts", F.coalesce("bar_datetime", "bar_date")), model
    )
    return start_foreach_batch(
        scored.select(*predictions.layout.schema.names),
        predictions.append_new,
        checkpoint,
        every,
    )
