"""DuckDB reference queries for the exploration jobs, including exact values for the approximate jobs."""

from forkcast.plans.shared_sql import RAW, WORD, WORD_COUNT, query

CITY_BUSINESS_COUNTS = query(
    RAW,
    """
    SELECT city, count(DISTINCT business_id) AS n_businesses,
        count(DISTINCT business_id) FILTER (contains(categories, 'Restaurants')) AS n_restaurants,
        count(review_id) AS n_reviews, rank() OVER (ORDER BY n_businesses DESC) AS place
    FROM business LEFT JOIN review USING (business_id) WHERE city IS NOT NULL GROUP BY city""",
)

REVIEWER_ACTIVITY = query(
    RAW,
    """
    SELECT city, user_id, counts, count(DISTINCT business_id) AS n_businesses, counts >= 20 AS is_active
    FROM visit GROUP BY city, user_id, counts""",
)

DUPLICATE_BUSINESS_KEYS = """
    SELECT business_id, count(*) AS n_rows, count(business_name) AS n_name, count(city) AS n_city,
        count(categories) AS n_categories, count(stars) AS n_stars, count(review_count) AS n_review_count,
        coalesce(max(reviewed), 0) AS n_reviews, n_reviews * (n_rows - 1) AS surplus_rows
    FROM businesses
    LEFT JOIN (SELECT business_id, count(DISTINCT review_id) AS reviewed FROM reviews GROUP BY ALL) USING (business_id)
    GROUP BY business_id HAVING n_rows > 1"""

TRUE_CITY_REACH = f"""
    SELECT city, count(DISTINCT user_id) AS n_users, count(DISTINCT business_id) AS n_businesses,
        len(list_distinct(flatten(list(regexp_extract_all(lower(coalesce(text, '')), '{WORD}{{2,}}'))))) AS n_terms
    FROM reviews JOIN businesses USING (business_id)
    WHERE city IS NOT NULL AND contains(categories, 'Restaurants') GROUP BY city"""

ACTIVITY_VALUES = query(
    RAW,
    f"""
    SELECT 'words_per_review' AS measure, {WORD_COUNT} AS value FROM review
    UNION ALL SELECT 'reviews_per_user', count(*) FROM review WHERE user_id IS NOT NULL GROUP BY user_id
    UNION ALL SELECT 'reviews_per_business', count(*) FROM review WHERE business_id IS NOT NULL GROUP BY business_id""",
)
