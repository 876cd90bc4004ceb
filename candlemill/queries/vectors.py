"""Queries that embed text and bars and search the vector store."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import retrieval
from candlemill.operators.neighbours import APPROXIMATE_RECALL, search_index
from candlemill.plans import embeddings
from candlemill.queries.settings import LOADED_AT, create_scratch_warehouse
from candlemill.schemas import LEGACY_BAR_KEY
from candlemill.session import create_workspace
from candlemill.sources import layouts
from candlemill.sources.inputs import read_table
from candlemill.sources.vector_index import load_index


def embed_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each analysis that contains at least one word, using the offline encoder."""
    vectors = create_scratch_warehouse(spark, data_dir, "analysis-vectors").table(
        layouts.ANALYSIS_VECTORS
    )
    embeddings.embed_analyses(read_table(spark, data_dir, "stock_analyses"), vectors)
    return vectors.read().selectExpr(
        "id", "embedding IS NOT NULL AS has_vector", "embedding"
    )


def refresh_bar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the bar embeddings and return the vector store with the action applied to each row."""
    store = create_scratch_warehouse(spark, data_dir, "bar-vectors").table(
        layouts.BAR_VECTORS
    )
    changes = embeddings.refresh_bar_embeddings(
        read_table(spark, data_dir, "stock_data"), store, LOADED_AT
    )
    return (
        store.read()
        .join(changes, list(LEGACY_BAR_KEY), "left")
        .selectExpr(
            *LEGACY_BAR_KEY,
            "coalesce(action, 'kept') AS action",
            "document",
            "embedding",
            "created_at"
        )
    )


def similarity_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five documents for each question using exact cosine similarity search."""
    hits = retrieval.find_similar_documents(
        _read_questions(spark, data_dir), _read_vector_store(spark, data_dir)
    )
    return hits.select("question_id", "rank", "id", "symbol", "ts", "similarity")


def vector_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each question's five most similar documents into one context string."""
    return retrieval.vector_context(
        _read_questions(spark, data_dir), _read_vector_store(spark, data_dir)
    )


def nearest_documents_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five exact nearest neighbours of each question by Euclidean distance."""
    return retrieval.find_nearest_documents(
        _read_questions(spark, data_dir), _read_vector_store(spark, data_dir)
    )


def approx_nearest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five approximate nearest neighbours of each question, probing only nearby index cells."""
    return retrieval.find_nearest_documents(
        _read_questions(spark, data_dir),
        _read_vector_store(spark, data_dir),
        recall=APPROXIMATE_RECALL,
    )


def similar_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five approximate nearest neighbours of each embedded bar, excluding the bar itself."""
    return retrieval.find_similar_rows(_read_vector_store(spark, data_dir))


def build_vector_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a vector index and return each vector's cell and distance to the cell centroid."""
    location = create_workspace(spark, "vector-index")
    embeddings.build_vector_index(_read_vector_store(spark, data_dir), location)
    return load_index(spark, location).members.select("id", "cell", "distance")


def search_saved_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload a vector index, then search it for five approximate nearest neighbours per question."""
    location = create_workspace(spark, "vector-index")
    embeddings.build_vector_index(_read_vector_store(spark, data_dir), location)
    query_vectors = retrieval.as_queries(
        _read_questions(spark, data_dir), "question_id"
    )
    hits = search_index(
        query_vectors,
        load_index(spark, location, retrieval.DEFAULT_TOP_K),
        retrieval.DEFAULT_TOP_K,
    )
    return hits.withColumnRenamed("query_id", "question_id")


def retrieve_by_question_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five documents for each question by cosine similarity of their word sets."""
    documents = _read_vector_store(spark, data_dir).select(
        "id", "symbol", "ts", "document"
    )
    hits = retrieval.retrieve_by_text(_read_questions(spark, data_dir), documents)
    return hits.select("question_id", "rank", *documents.columns, "similarity")


def _read_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chat_questions")


def _read_vector_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stock_embeddings")
