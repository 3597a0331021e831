"""DuckDB reference queries for the keyword retrieval jobs."""

from forkcast.plans.shared_sql import (
    CORPUS,
    COUNTS,
    LABELS,
    RANKING_STATS,
    WHOLE_CORPUS,
    query,
)

RELEVANCE = """
frequency AS (
    SELECT request_id, label, review_id, business_id, coalesce(n / total, 0) AS raw_score
    FROM (SELECT request_id, label, lower(word) AS term, review_id, business_id FROM topic_requests, corpus)
    SEMI JOIN vocabulary USING (term)
    LEFT JOIN bag USING (review_id, term)
    LEFT JOIN (SELECT review_id, sum(n) AS total FROM bag GROUP BY ALL) USING (review_id)),
relevance AS (
    SELECT *, coalesce((raw_score - min(raw_score) OVER request)
        / nullif(max(raw_score) OVER request - min(raw_score) OVER request, 0), 0) AS score
    FROM frequency WINDOW request AS (PARTITION BY request_id))"""

KEYWORD_RELEVANCE = query(
    CORPUS,
    WHOLE_CORPUS,
    COUNTS,
    RELEVANCE,
    "SELECT request_id, review_id, raw_score, score FROM relevance",
)

KEYWORD_RETRIEVAL_METRICS = query(
    CORPUS,
    WHOLE_CORPUS,
    COUNTS,
    RELEVANCE,
    LABELS,
    """
    judged AS (
        SELECT *, request_id AS list, (score > 0.9999)::INT AS flagged
        FROM relevance JOIN business_label USING (business_id, label))""",
    RANKING_STATS,
    """
    SELECT request_id, label, count(*) AS n_reviews, sum(actual)::BIGINT AS n_positive,
        sum(flagged)::BIGINT AS n_flagged, avg((flagged = actual)::INT) AS accuracy,
        avg(actual) FILTER (flagged = 1) AS precision_score, avg(flagged) FILTER (actual = 1) AS recall_score,
        avg(precision_here) FILTER (actual = 1) AS average_precision,
        avg(negatives_beaten) FILTER (actual = 1) AS roc_auc,
        avg(-ln(least(greatest(if(actual = 1, score, 1 - score), 1e-15), 1 - 1e-15))) AS log_loss
    FROM standing GROUP BY ALL""",
)
