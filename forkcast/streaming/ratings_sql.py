"""DuckDB reference SQL for the output of the rating streams once all input has been processed."""

from forkcast.plans.predictions_sql import TEXT_SIMILARITY_CTES
from forkcast.plans.shared_sql import NEIGHBOURS, SPLITS, query

STREAM_NEIGHBOUR_SCORING = query(
    *TEXT_SIMILARITY_CTES,
    """
    target AS (
        SELECT review_id, city, period AS split, user_id, business_id, r.stars AS stars_review, baseline
        FROM review r JOIN business USING (business_id) JOIN user_mean USING (city, user_id)
        WHERE period <> 'train')""",
    NEIGHBOURS,
    "SELECT review_id, city, baseline, n_candidates, n_kept, prediction FROM predicted",
)

STREAM_BASELINE_ERROR = query(
    SPLITS,
    """
    SELECT city, date_trunc('month', review_date)::DATE AS month_start, count(*) AS n_reviews,
        avg(abs(baseline - stars_review) / stars_review) AS relative_error, avg(abs(baseline - stars_review)) AS mae
    FROM warm GROUP BY ALL""",
)
