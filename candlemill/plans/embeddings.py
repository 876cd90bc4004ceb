"""Populate the vector store and build its index."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.times import timestamp_literal
from candlemill.operators.bar_documents import add_bar_documents, bars_without_vectors
from candlemill.operators.encoders import DEFAULT_DIMENSION, Encoder, hashing_encoder
from candlemill.operators.ranking import add_row_numbers
from candlemill.operators.vector_cells import Cells, assign_cells, fit_cells
from candlemill.schemas import LEGACY_BAR_KEY
from candlemill.sources.stored_table import StoredTable
from candlemill.sources.vector_index import save_index

log = logging.getLogger(__name__)


def embed_analyses(
    analyses: DataFrame, vectors: StoredTable, encoder: Encoder = hashing_encoder()
) -> None:
    """Store a vector, with its id and text, for every analysis that has not been embedded yet."""
    vectors.append(
        encoder(
            vectors.unseen(analyses.select("id", "content", "created_at")), "content"
        )
    )


def refresh_bar_embeddings(
    bars: DataFrame,
    store: StoredTable,
    loaded_at: datetime,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Build and embed a document for each bar that has no vector yet. Return each bar's key and ``action``.

    If the encoder's dimension differs from that of the stored vectors, the job fails without modifying the store.
    """
    store.recover()
    stored = store.read()
    sample = stored.filter("embedding IS NOT NULL").select(F.size("embedding")).first()
    dimension = sample[0] if sample else None
    last_id = stored.agg(F.max("id")).first()[0] or 0

    pending = add_row_numbers(
        bars_without_vectors(bars, stored), order=(), name="position"
    )
    documents = add_bar_documents(pending).withColumns(
        {
            "id": F.coalesce("id", F.col("position") + last_id),
            "metadata": F.coalesce("metadata", F.lit("{}")),
            "created_at": F.coalesce("created_at", timestamp_literal(loaded_at)),
        }
    )
    embedded = (encoder or hashing_encoder(dimension or DEFAULT_DIMENSION))(
        documents, "document"
    )
    store.replace_rows(
        embedded if dimension is None else _validate_dimension(embedded, dimension)
    )
    return pending.select(*LEGACY_BAR_KEY, "action")


def build_vector_index(store: DataFrame, location: str) -> Cells:
    """Cluster the stored vectors, save the index, and return the fitted cells with their fit statistics."""
    vectors = store.filter("embedding IS NOT NULL")
    cells = fit_cells(vectors)
    save_index(
        cells,
        assign_cells(vectors, *map(cells.extent.share, (cells.anchors, cells.centres))),
        location,
    )
    log.info(
        "Built %d cells in %d iterations; the squared distances sum to %.6g",
        cells.centres.count(),
        cells.iterations,
        cells.squared_distance_sum,
    )
    return cells


def _validate_dimension(df: DataFrame, dimension: int) -> DataFrame:
    size = F.array_size("embedding")
    error_message = F.format_string(
        f"The store holds vectors of dimension {dimension}, not %d", size
    )
    return df.withColumn(
        "embedding",
        F.when(size != dimension, F.raise_error(error_message)).otherwise(
            F.col("embedding")
        ),
    )
