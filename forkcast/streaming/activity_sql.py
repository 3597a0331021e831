"""DuckDB reference queries for the results of the activity streams after all input has been processed."""

from forkcast.plans.shared_sql import RAW, query

STREAM_REVIEW_ENRICHMENT = query(
    RAW,
    """
    SELECT review_id, city, coalesce(CASE WHEN stars BETWEEN 1 AND 5 THEN period END, 'rejected') AS split,
        user_id, business_id, categories, stars, review_date
    FROM visit WHERE city IN ('Charlotte', 'Scottsdale', 'Pittsburgh')""",
)

STREAM_ACTIVE_REVIEWERS = query(
    RAW,
    """
    SELECT city, user_id, counts, loaded_at AS active_since
    FROM visit QUALIFY row_number() OVER (PARTITION BY city, user_id ORDER BY loaded_at) = 20""",
)

STREAM_RATING_MEANS = query(
    RAW,
    """
    SELECT side, item, count(*) AS n_ratings, avg(stars) AS mean_stars, max(loaded_at) AS last_loaded_at
    FROM (SELECT unnest(['user', 'business']) AS side, unnest([user_id, business_id]) AS item, * FROM review)
    WHERE item IS NOT NULL AND stars BETWEEN 1 AND 5 GROUP BY ALL""",
)
