"""DuckDB reference query for neighbour-based recommendations, for cities small enough for exact neighbour search."""

from forkcast.plans.shared_sql import (
    NEIGHBOURS,
    SPLITS,
    TEXT_DOCUMENTS,
    TFIDF,
    TFIDF_COSINES,
    query,
)

RECOMMEND_RESTAURANTS_BY_NEIGHBOURS = query(
    SPLITS,
    TEXT_DOCUMENTS,
    TFIDF,
    TFIDF_COSINES,
    """
    peer AS (
        SELECT *, row_number() OVER (PARTITION BY city, user_id ORDER BY round(value, 12) DESC, neighbour_id) AS place
        FROM cosine WHERE user_id <> neighbour_id QUALIFY place <= 10),
    choice AS (
        SELECT p.city, p.user_id, business_id FROM peer p JOIN train t ON t.city = p.city AND t.user_id = neighbour_id
        EXCEPT SELECT city, user_id, business_id FROM train),
    target AS (
        SELECT *, row_number() OVER (ORDER BY user_id, business_id) AS review_id, '' AS split, 0 AS stars_review
        FROM choice JOIN user_mean USING (city, user_id))""",
    NEIGHBOURS,
    """
    scored AS (
        SELECT city, user_id, business_id,
            round(baseline + coalesce(avg(rating_offset) FILTER (pct_rank > 0.8), 0), 10) AS score
        FROM target JOIN ranked USING (review_id) GROUP BY city, user_id, business_id, baseline),
    listed AS (
        SELECT city, user_id, count(*) AS n_choices,
            list(business_id ORDER BY score DESC, business_id)[:10] AS business_ids,
            list(score ORDER BY score DESC)[:10] AS scores
        FROM scored GROUP BY ALL),
    circle AS (SELECT city, user_id, list(neighbour_id ORDER BY place) AS peer_ids FROM peer GROUP BY ALL)""",
    """
    SELECT city, user_id, baseline, coalesce(peer_ids, []) AS peer_ids, coalesce(n_choices, 0) AS n_choices,
        coalesce(business_ids, []) AS business_ids, coalesce(scores, []) AS scores
    FROM user_mean LEFT JOIN circle USING (city, user_id) LEFT JOIN listed USING (city, user_id)""",
)
