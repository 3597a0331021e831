"""DuckDB reference queries for the update jobs."""

from forkcast.plans.preparation_sql import PREPARE_CITY_SPLITS
from forkcast.plans.shared_sql import query

MERGE_REVIEW_UPDATES = """
    SELECT * FROM (SELECT * FROM reviews UNION ALL BY NAME SELECT * FROM review_updates)
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC, update_id DESC NULLS LAST) = 1"""

REFRESH_CITY_SPLITS = query(
    f"merged AS ({MERGE_REVIEW_UPDATES})",
    f"before AS ({PREPARE_CITY_SPLITS})",
    f"after AS (WITH reviews AS (SELECT * FROM merged) SELECT * FROM ({PREPARE_CITY_SPLITS}))",
    """
    SELECT review_id,
        CASE WHEN o.review_id IS NULL THEN 'added' WHEN n.review_id IS NULL THEN 'removed'
            WHEN o IS DISTINCT FROM n THEN 'changed' ELSE 'kept' END AS status,
        coalesce(n.city, o.city) AS city, coalesce(n.split, o.split) AS split,
        coalesce(n.user_id, o.user_id) AS user_id,
        coalesce(n.stars_review, o.stars_review) AS stars_review, coalesce(n.counts, o.counts) AS counts
    FROM before o FULL JOIN after n USING (review_id)""",
)
