"""DuckDB reference query for the recommender that uses splits deduplicated by category list."""

from forkcast.plans.shared_sql import SPLITS, THINNED, query

RECOMMEND_CATEGORY_THINNED = query(
    SPLITS,
    THINNED,
    "thin_mean AS (SELECT city, user_id, avg(stars_review) AS mean FROM thinned WHERE split = 'train' GROUP BY ALL)",
    "with_mean AS (SELECT * FROM thinned JOIN thin_mean USING (city, user_id))",
    """
    SELECT t.review_id, t.city, t.stars_review, t.mean AS baseline, n.user_id AS neighbour_id,
        least(5, t.mean + n.stars_review - n.mean) AS prediction
    FROM with_mean t JOIN with_mean n USING (business_id) WHERE t.split = 'test' AND n.split = 'train'""",
)
