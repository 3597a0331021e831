"""DuckDB reference query for new-user (cold-start) predictions."""

from forkcast.plans.shared_sql import SPLITS, TEXT_DOCUMENTS, TFIDF, WORD, query

PREDICT_FOR_NEW_USERS = query(
    SPLITS,
    TEXT_DOCUMENTS,
    TFIDF,
    f"""
    newcomer AS (
        SELECT review_id, city, user_id, business_id, period, day, text, stars::DOUBLE AS stars_review, city_mean
        FROM visit JOIN (SELECT city, avg(stars_review) AS city_mean FROM train GROUP BY ALL) USING (city)
        ANTI JOIN train USING (city, user_id)
        WHERE day IS NOT NULL AND stars BETWEEN 1 AND 5),
    target AS (
        SELECT t.review_id, t.city, t.business_id, t.stars_review, count(h.review_id) AS n_history,
            coalesce(avg(h.stars_review), any_value(t.city_mean)) AS baseline, string_agg(h.text, ' ') AS body
        FROM newcomer t LEFT JOIN newcomer h ON h.city = t.city AND h.user_id = t.user_id AND h.day < t.day
        WHERE t.period = 'test' GROUP BY ALL),
    history_weight AS (
        SELECT review_id, city, term, count(*) * any_value(idf) AS raw
        FROM (SELECT review_id, city, unnest(regexp_extract_all(lower(body), '{WORD}{{2,}}')) AS term FROM target)
        JOIN kept_term USING (city, term) GROUP BY ALL),
    history_length AS (SELECT review_id, sqrt(sum(raw * raw)) AS size FROM history_weight GROUP BY ALL),
    product AS (
        SELECT review_id, user_id, sum(raw * weight) AS value
        FROM history_weight JOIN tfidf USING (city, term) GROUP BY ALL),
    pair AS (
        SELECT t.review_id, rating_offset, size IS NULL AS is_wordless, round(coalesce(value / size, 0), 9) AS level
        FROM target t JOIN candidate c USING (business_id)
        LEFT JOIN history_length l ON l.review_id = t.review_id
        LEFT JOIN product p ON p.review_id = t.review_id AND p.user_id = c.user_id),
    judged AS (
        SELECT review_id, rating_offset, is_wordless OR
            (rank() OVER (own ORDER BY level) + (count(*) OVER (PARTITION BY review_id, level) - 1) / 2)
                / count(*) OVER own > 0.8 AS is_kept
        FROM pair WINDOW own AS (PARTITION BY review_id))""",
    """
    SELECT review_id, city, stars_review, n_history, baseline,
        count(is_kept) AS n_candidates, count(*) FILTER (is_kept) AS n_kept,
        least(5, baseline + coalesce(avg(rating_offset) FILTER (is_kept), 0)) AS prediction
    FROM target LEFT JOIN judged USING (review_id) GROUP BY review_id, city, stars_review, n_history, baseline""",
)
