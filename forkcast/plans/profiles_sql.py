"""DuckDB reference queries for the profile jobs."""

from forkcast.plans.shared_sql import (
    CATEGORY_DOCUMENTS,
    SPACES,
    SPLITS,
    TEXT_DOCUMENTS,
    TFIDF,
    query,
)

USER_TEXT_PROFILES = query(
    SPLITS,
    rf"""
    SELECT city, user_id, count(*) AS n_reviews,
        regexp_replace(coalesce(string_agg(text, ' ' ORDER BY review_date, review_id), ''),
            '\n|[^\pL\pN_{SPACES}]', ' ', 'g') AS profile
    FROM train GROUP BY city, user_id""",
)

USER_CATEGORY_PROFILES = query(
    SPLITS,
    CATEGORY_DOCUMENTS,
    "SELECT city, user_id, n_reviews, body AS profile FROM document",
)

PROFILE_VOCABULARY = query(SPLITS, TEXT_DOCUMENTS, TFIDF, "SELECT * FROM kept_term")

TEXT_TFIDF_PROFILES = query(SPLITS, TEXT_DOCUMENTS, TFIDF, "SELECT * FROM tfidf")

CATEGORY_TFIDF_PROFILES = query(
    SPLITS, CATEGORY_DOCUMENTS, TFIDF, "SELECT * FROM tfidf"
)
