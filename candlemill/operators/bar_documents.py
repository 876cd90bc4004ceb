"""Render bars as text documents for the vector store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.numbers import fixed_text, fill_not_available
from candlemill.functions.text import fill_template
from candlemill.operators.columns import all_not_null
from candlemill.operators.indicators import add_bar_features
from candlemill.schemas import LEGACY_BAR_KEY

BAR_DOCUMENT_TEMPLATE = (
    "{symbol} at {ts}: close {close}, day of week {day_of_week}, hour {hour}, "
    "price change in percent {price_change_pct}, volume change in percent {volume_change_pct}."
)


def bars_without_vectors(bars: DataFrame, vector_store: DataFrame) -> DataFrame:
    """Return the bars that have no embedding yet, with their features.

    ``action`` is ``inserted`` if the store has no row for the bar and ``filled`` if its row has a null embedding.
    Existing rows keep their ``id``, ``metadata`` and ``created_at``.
    """
    features = add_bar_features(
        bars.filter(all_not_null(LEGACY_BAR_KEY)).select(
            *LEGACY_BAR_KEY, "close", "volume"
        )
    )
    existing = vector_store.selectExpr(
        *LEGACY_BAR_KEY,
        "id",
        "metadata",
        "created_at",
        "embedding IS NOT NULL AS _embedded"
    )
    return (
        features.join(existing, list(LEGACY_BAR_KEY), "left")
        .filter("_embedded IS NOT true")
        .withColumn("action", F.expr("IF(_embedded IS NULL, 'inserted', 'filled')"))
        .drop("_embedded")
    )


def add_bar_documents(
    features: DataFrame, template: str = BAR_DOCUMENT_TEMPLATE
) -> DataFrame:
    """Add a ``document`` column describing each bar's symbol, timestamp, close and features."""
    values = {name: F.col(name) for name in ("symbol", "ts", "day_of_week", "hour")}
    for name in ("close", "price_change_pct", "volume_change_pct"):
        values[name] = fill_not_available(fixed_text(F.col(name), 4))
    return features.withColumn("document", fill_template(template, values))
