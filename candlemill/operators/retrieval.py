"""Document retrieval for questions, and similarity search between bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.text import concat_ordered
from candlemill.operators.encoders import Encoder, distinct_words
from candlemill.operators.neighbours import APPROXIMATE_RECALL, EXACT, nearest
from candlemill.operators.ranking import get_top_n_per_group
from candlemill.operators.skew import broadcast_if_small, salted_join, spread
from candlemill.operators.word_search import find_most_similar_sets
from candlemill.session import materialize

DEFAULT_TOP_K = 5


def as_queries(df: DataFrame, id_column: str) -> DataFrame:
    """Project ``df`` to the query schema of a vector search: ``query_id`` and ``embedding``."""
    return df.select(F.col(id_column).alias("query_id"), "embedding")


def find_nearest_documents(
    questions: DataFrame,
    store: DataFrame,
    k: int = DEFAULT_TOP_K,
    recall: float = EXACT,
) -> DataFrame:
    """Return each question's ``k`` nearest documents by Euclidean ``distance``."""
    hits = nearest(as_queries(questions, "question_id"), store, k, recall=recall)
    return hits.withColumnRenamed("query_id", "question_id")


def find_similar_documents(
    questions: DataFrame,
    store: DataFrame,
    k: int = DEFAULT_TOP_K,
    recall: float = EXACT,
) -> DataFrame:
    """Return each question's top ``k`` documents by cosine ``similarity``, with the store's non-embedding columns."""
    hits = nearest(
        as_queries(questions, "question_id"), store, k, unit=True, recall=recall
    )
    # For unit vectors, squared Euclidean distance = 2 - 2 * cosine similarity.
    scored = hits.selectExpr(
        "query_id AS question_id",
        "rank",
        "id",
        "1 - distance * distance / 2 AS similarity",
    )
    return broadcast_if_small(scored).join(store.drop("embedding"), "id")


def vector_context(
    questions: DataFrame, store: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Concatenate each question's most similar documents into a ``context`` string, separated by blank lines."""
    return (
        find_similar_documents(
            questions, store.select("id", "embedding", "document"), k
        )
        .groupBy("question_id")
        .agg(
            F.count("*").alias("hit_count"),
            concat_ordered("rank", F.coalesce("document", F.lit("")), "\n\n").alias(
                "context"
            ),
        )
    )


def find_similar_rows(
    store: DataFrame, k: int = DEFAULT_TOP_K, recall: float = APPROXIMATE_RECALL
) -> DataFrame:
    """Return each stored row's ``k`` nearest neighbours as ``neighbour_id``, excluding self-matches."""
    neighbours = nearest(as_queries(store, "id"), store, k + 1, recall=recall).filter(
        "id != query_id"
    )
    return get_top_n_per_group(
        neighbours, ["query_id"], ["distance", "id"], k
    ).selectExpr("query_id AS id", "rank", "id AS neighbour_id", "distance")


def retrieve_by_text(
    questions: DataFrame,
    documents: DataFrame,
    encoder: Encoder | None = None,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Embed each ``question`` and ``document`` with the same encoder, then run :func:`find_similar_documents`.

    Without an encoder, texts are treated as binary bag-of-words vectors and searched through an inverted index.
    Duplicate questions are encoded and searched only once.
    """
    unique_questions = questions.groupBy("question").agg(
        F.min("question_id").alias("question_id")
    )
    documents = spread(documents.drop("embedding"))
    if encoder is None:
        queries = unique_questions.select(
            F.col("question_id").alias("query_id"),
            distinct_words("question").alias("words"),
        )
        hits = find_most_similar_sets(
            queries,
            documents.select("id", distinct_words("document").alias("words")),
            k,
        )
        hits = broadcast_if_small(
            hits.withColumnRenamed("query_id", "question_id")
        ).join(documents, "id")
    else:
        queries = materialize(encoder(unique_questions, "question"))
        store = materialize(encoder(documents, "document"))
        hits = find_similar_documents(queries, store, k)
    hits = hits.join(unique_questions, "question_id").drop("question_id")
    all_questions = questions.select("question_id", "question")
    return salted_join(all_questions, hits, ["question"], ["question_id"]).drop(
        "question"
    )
