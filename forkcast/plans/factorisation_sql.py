"""DuckDB reference query for the id encoding job."""

from forkcast.plans.shared_sql import SPLITS, query

ENCODE_RATING_IDS = query(
    SPLITS,
    """
    SELECT review_id, city, split,
        dense_rank() OVER (PARTITION BY city ORDER BY user_id) - 1 AS user_code,
        dense_rank() OVER (PARTITION BY city ORDER BY business_id) - 1 AS business_code, stars_review
    FROM splits WHERE split = 'train' OR review_id IN (SELECT review_id FROM warm)""",
)
