"""DuckDB reference queries for the prediction jobs."""

from forkcast.plans.shared_sql import (
    CATEGORY_DOCUMENTS,
    NEIGHBOURS,
    SPLITS,
    TEST_TARGETS,
    TEXT_DOCUMENTS,
    TFIDF,
    TFIDF_COSINES,
    query,
)

TEXT_SIMILARITY_CTES = (SPLITS, TEXT_DOCUMENTS, TFIDF, TFIDF_COSINES)
TOP_RULE = "SELECT review_id, city, stars_review, baseline, n_candidates, n_kept, prediction FROM predicted"

NEIGHBOUR_OFFSETS = query(
    SPLITS,
    "SELECT DISTINCT city, user_id, business_id, n_reviews, first_stars, user_mean, rating_offset FROM candidate",
)

NEIGHBOUR_SIMILARITY = query(
    *TEXT_SIMILARITY_CTES,
    TEST_TARGETS,
    NEIGHBOURS,
    "SELECT review_id, candidate_review_id, neighbour_id, similarity, pct_rank, pct_rank > 0.8 AS is_kept FROM ranked",
)

PREDICT_BASELINE = query(
    SPLITS,
    """
    SELECT review_id, city, split, stars_review, n_train, baseline,
        abs(baseline - stars_review) / stars_review AS relative_error
    FROM warm""",
)

PREDICT_NEIGHBOURS_TEXT = query(
    *TEXT_SIMILARITY_CTES, TEST_TARGETS, NEIGHBOURS, TOP_RULE
)

PREDICT_NEIGHBOURS_CATEGORIES = query(
    SPLITS, CATEGORY_DOCUMENTS, TFIDF, TFIDF_COSINES, TEST_TARGETS, NEIGHBOURS, TOP_RULE
)

PREDICT_WEIGHTED_TEXT = query(
    *TEXT_SIMILARITY_CTES,
    TEST_TARGETS,
    NEIGHBOURS,
    """
    SELECT review_id, city, stars_review, baseline, n_candidates, weight_sum, weighted_prediction AS prediction
    FROM predicted""",
)

PREDICT_WEIGHTED_AS_WRITTEN = query(
    SPLITS,
    TEST_TARGETS,
    """
    SELECT review_id, city, stars_review, baseline, shift, least(5, baseline + shift) AS prediction
    FROM target
    JOIN (SELECT business_id, avg(first_stars / n_reviews) AS shift FROM candidate GROUP BY ALL) USING (business_id)""",
)

RATING_ERROR_REPORT = query(
    *TEXT_SIMILARITY_CTES,
    "target AS (SELECT * FROM warm)",
    NEIGHBOURS,
    """
    miss AS (
        SELECT p.city, p.split, p.stars_review,
            unnest(['user_mean', 'business_mean', 'top_neighbours', 'weighted_neighbours']) AS predictor,
            abs(unnest([p.baseline, business_mean, prediction, weighted_prediction]) - p.stars_review) AS error
        FROM predicted p JOIN warm USING (review_id)
        JOIN (SELECT business_id, avg(stars_review) AS business_mean FROM train GROUP BY ALL) USING (business_id))""",
    """
    SELECT city, split, predictor, count(*) AS n_rows, avg(error / stars_review) AS relative_error, avg(error) AS mae,
        sqrt(avg(error)) AS sqrt_mae, sqrt(avg(error * error)) AS rmse
    FROM miss GROUP BY ALL""",
)
