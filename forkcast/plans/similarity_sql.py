"""DuckDB reference queries for the similarity search jobs."""

from forkcast.plans.shared_sql import (
    SPLITS,
    TEXT_DOCUMENTS,
    TFIDF,
    TFIDF_COSINES,
    query,
)

USABLE_EMBEDDINGS = """
usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v, sqrt(list_sum([x * x FOR x IN embedding::DOUBLE[]])) AS size
    FROM embeddings WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64)"""

DENSE_COSINE = "coalesce(list_dot_product(a.v, b.v) / nullif(a.size * b.size, 0), 0)"

USER_COSINES = query(
    SPLITS,
    TEXT_DOCUMENTS,
    TFIDF,
    TFIDF_COSINES,
    "SELECT * FROM cosine WHERE user_id <> neighbour_id",
)

MOST_SIMILAR_USERS = query(
    SPLITS,
    TEXT_DOCUMENTS,
    TFIDF,
    TFIDF_COSINES,
    """
    other AS (
        SELECT city, user_id, neighbour_id, coalesce(value, 0) AS similarity
        FROM (SELECT city, min(user_id) AS user_id FROM tfidf GROUP BY city)
        JOIN (SELECT DISTINCT city, user_id AS neighbour_id FROM tfidf) USING (city)
        LEFT JOIN cosine USING (city, user_id, neighbour_id) WHERE user_id <> neighbour_id)""",
    """
    SELECT city, row_number() OVER (PARTITION BY city ORDER BY round(similarity, 9) DESC, neighbour_id)::INT AS place,
        user_id, neighbour_id, similarity
    FROM other QUALIFY place <= 10""",
)

MOST_SIMILAR_VECTORS = query(
    USABLE_EMBEDDINGS,
    f"""
    other AS (
        SELECT a.vec_id AS query_id, b.vec_id, {DENSE_COSINE} AS similarity
        FROM (SELECT * FROM usable ORDER BY vec_id LIMIT 1) a JOIN usable b ON a.vec_id <> b.vec_id)""",
    """
    SELECT row_number() OVER (ORDER BY round(similarity, 9) DESC, vec_id)::INT AS place, *
    FROM other QUALIFY place <= 10""",
)
