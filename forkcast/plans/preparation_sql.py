"""DuckDB reference queries for the preparation jobs."""

from forkcast.plans.shared_sql import RAW, SPLITS, THINNED, query

PREPARE_CITY_SPLITS = query(SPLITS, "SELECT * FROM splits")

SPLIT_FILES_ROUND_TRIP = query(
    SPLITS,
    """
    SELECT city, split, count(*) AS n_reviews, count(DISTINCT user_id) AS n_users,
        count(DISTINCT business_id) AS n_businesses, sum(stars_review)::BIGINT AS sum_stars,
        min(review_date) AS first_date, max(review_date) AS last_date,
        coalesce(sum(length(text)), 0)::BIGINT AS text_chars
    FROM splits GROUP BY ALL""",
)

EXPORT_CITY_REVIEW_TABLE = query(
    RAW,
    """
    SELECT review_id, nullif(business_id, '') AS business_id, nullif(business_name, '') AS business_name,
        nullif(user_id, '') AS user_id, nullif(user_name, '') AS user_name, b.stars AS business_stars,
        b.review_count AS business_review_count, nullif(categories, '') AS categories, r.stars AS stars_review,
        nullif(review_date, '') AS review_date, nullif(text, '') AS text, r.useful AS useful_review,
        r.funny AS funny_review, r.cool AS cool_review, nullif(friends, '') AS friends
    FROM review r JOIN business b USING (business_id) JOIN (SELECT DISTINCT * FROM reviewers) USING (user_id)
    WHERE city = 'Pittsburgh'""",
)

PREPARATION_FUNNEL = query(
    RAW,
    """
    fate AS (
        SELECT CASE
            WHEN row_number() OVER (PARTITION BY r.review_id) > 1 THEN 'repeated'
            WHEN b.business_id IS NULL THEN 'unknown_business'
            WHEN b.city IS NULL OR b.city NOT IN ('Charlotte', 'Scottsdale', 'Pittsburgh') THEN 'other_city'
            WHEN r.user_id IS NULL OR r.user_id NOT IN (SELECT user_id FROM reviewers) THEN 'unknown_user'
            WHEN v.review_id IS NULL THEN 'not_restaurant'
            WHEN counts < 20 THEN 'inactive_user'
            WHEN day IS NULL THEN 'bad_date'
            WHEN r.stars BETWEEN 1 AND 5 THEN period
            ELSE 'bad_stars' END AS met
        FROM reviews r LEFT JOIN business b USING (business_id) LEFT JOIN visit v USING (review_id))""",
    """
    stage AS (
        SELECT unnest(['repeated', 'unknown_business', 'other_city', 'unknown_user', 'not_restaurant', 'inactive_user',
            'bad_date', 'bad_stars', 'train', 'val', 'test']) AS outcome, unnest(range(1, 12))::INT AS stage_no)""",
    "SELECT outcome, stage_no, count(met) AS n_rows FROM stage LEFT JOIN fate ON met = outcome GROUP BY ALL",
)

WARM_HOLDOUT = query(
    SPLITS,
    "SELECT review_id, city, split, user_id, business_id, stars_review, review_date FROM warm",
)

HOLDOUT_COVERAGE = query(
    SPLITS,
    """
    held_out AS (
        SELECT city, split,
            EXISTS (SELECT 1 FROM train t WHERE t.city = s.city AND t.user_id = s.user_id) AS user_known,
            (SELECT count(*) FROM train t WHERE t.business_id = s.business_id) AS n_candidates
        FROM splits s WHERE split <> 'train')""",
    """
    SELECT city, split, count(*) AS n_rows,
        count(*) FILTER (user_known AND n_candidates > 0) AS n_warm,
        count(*) FILTER (NOT user_known AND n_candidates > 0) AS n_cold_user,
        count(*) FILTER (user_known AND n_candidates = 0) AS n_cold_business,
        count(*) FILTER (NOT user_known AND n_candidates = 0) AS n_cold_both,
        coalesce(sum(n_candidates) FILTER (user_known), 0)::BIGINT AS n_pairs,
        coalesce(max(n_candidates) FILTER (user_known), 0) AS max_candidates
    FROM held_out GROUP BY ALL""",
)

THIN_BY_CATEGORIES = query(SPLITS, THINNED, "SELECT * FROM thinned")
