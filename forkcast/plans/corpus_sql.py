"""DuckDB reference queries for the corpus jobs."""

from forkcast.plans.shared_sql import CORPUS, COUNTS, LABELS, WHOLE_CORPUS, query

CATEGORY_LABELS = query(
    LABELS,
    """
    SELECT business_id,
        max(actual) FILTER (label = 'pizza_italian') AS is_pizza_italian,
        max(actual) FILTER (label = 'beverage') AS is_beverage,
        max(actual) FILTER (label = 'beer') AS is_beer,
        max(actual) FILTER (label = 'sweet') AS is_sweet,
        max(actual) FILTER (label = 'show') AS is_show
    FROM business_label GROUP BY business_id""",
)

TOPIC_CORPUS = query(
    CORPUS,
    "SELECT review_id, user_id, business_id, categories, text, n_words FROM corpus",
)

FIRST_BUSINESSES_SUBSET = query(
    CORPUS,
    """
    SELECT review_id, business_id, dense_rank() OVER (ORDER BY business_id)::INT AS business_no
    FROM corpus QUALIFY business_no <= 1200""",
)

SOCIAL_TOKENS = query(CORPUS, "SELECT review_id, forms AS tokens FROM review_forms")

LEMMATISED_TOKENS = query(
    CORPUS,
    """
    SELECT review_id, coalesce(kept, []) AS tokens, coalesce(changed, 0)::INT AS n_replaced
    FROM review
    LEFT JOIN (SELECT review_id, list(token ORDER BY position) AS kept FROM token GROUP BY ALL) USING (review_id)
    LEFT JOIN (SELECT review_id, count(*) AS changed FROM base WHERE token <> form GROUP BY ALL) USING (review_id)""",
)

TOPIC_VOCABULARY = query(
    CORPUS,
    WHOLE_CORPUS,
    COUNTS,
    "SELECT *, row_number() OVER (ORDER BY term) - 1 AS term_index FROM vocabulary",
)

BAG_OF_WORDS = query(
    CORPUS, WHOLE_CORPUS, COUNTS, "SELECT * FROM bag SEMI JOIN corpus USING (review_id)"
)
