"""Brute-force DuckDB SQL equivalents of the exact searches in :mod:`candlemill.queries.vectors`."""

_MOST_SIMILAR = """(
    WITH asked AS (
        SELECT question_id, embedding::DOUBLE[] AS q FROM chat_questions
        WHERE list_max(embedding) != 0 OR list_min(embedding) != 0
    ), held AS (
        SELECT *, embedding::DOUBLE[] AS v FROM stock_embeddings
        WHERE list_max(embedding) != 0 OR list_min(embedding) != 0
    ), scored AS (
        SELECT question_id, id, symbol, ts, document, list_cosine_similarity(q, v) AS similarity
        FROM asked, held
    )
    SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY similarity DESC, id)::INT AS rank
    FROM scored QUALIFY rank <= 5
)"""

MOST_SIMILAR_DOCUMENTS = (
    f"SELECT question_id, rank, id, symbol, ts, similarity FROM {_MOST_SIMILAR}"
)

VECTOR_CONTEXT = f"""
SELECT question_id, count(*) AS hit_count,
       string_agg(coalesce(document, ''), chr(10) || chr(10) ORDER BY rank) AS context
FROM {_MOST_SIMILAR} GROUP BY question_id
"""

NEAREST_DOCUMENTS = """
WITH scored AS (
    SELECT question_id, id, list_distance(q.embedding::DOUBLE[], s.embedding::DOUBLE[]) AS distance
    FROM chat_questions q, stock_embeddings s WHERE q.embedding IS NOT NULL AND s.embedding IS NOT NULL
)
SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY distance, id)::INT AS rank,
       id, distance
FROM scored QUALIFY rank <= 5
"""
