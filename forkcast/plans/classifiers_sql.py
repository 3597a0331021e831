"""DuckDB reference queries for the classifier jobs."""

from forkcast.plans.shared_sql import (
    BAYES,
    CORPUS,
    COUNTS,
    LABELS,
    RANKING_STATS,
    WHOLE_CORPUS,
    query,
)

TRAINING_CTES = (CORPUS, WHOLE_CORPUS, COUNTS, LABELS, BAYES)
SCORED = "scored AS (SELECT * FROM drinks_and_pizza SEMI JOIN corpus USING (review_id))"

NAIVE_BAYES_MODEL = query(
    *TRAINING_CTES, "SELECT * FROM model WHERE label IN ('beverage', 'pizza_italian')"
)

NAIVE_BAYES_SCORES = query(
    *TRAINING_CTES, SCORED, "SELECT * EXCLUDE (business_id) FROM scored"
)

NAIVE_BAYES_EVALUATION = query(
    *TRAINING_CTES,
    SCORED,
    """
    judged AS (
        SELECT *, label AS list, round(log_odds, 6) AS score,
            1 / (1 + exp(least(log_odds * (1 - 2 * actual), 709))) AS belief
        FROM scored)""",
    RANKING_STATS,
    """
    SELECT label, count(*) AS n_reviews, sum(actual)::BIGINT AS n_positive, avg((predicted = actual)::INT) AS accuracy,
        avg(precision_here) FILTER (actual = 1) AS average_precision,
        avg(-ln(least(greatest(belief, 1e-15), 1 - 1e-15))) AS log_loss
    FROM standing GROUP BY label""",
)

NAIVE_BAYES_HOLDOUT = query(
    CORPUS,
    "studied AS (SELECT * FROM corpus WHERE period = 'train')",
    COUNTS,
    LABELS,
    BAYES,
    """
    SELECT label, period AS split,
        count(*) FILTER (predicted = 1 AND actual = 1) AS true_positives,
        count(*) FILTER (predicted = 1 AND actual = 0) AS false_positives,
        count(*) FILTER (predicted = 0 AND actual = 1) AS false_negatives,
        count(*) FILTER (predicted = 0 AND actual = 0) AS true_negatives,
        avg((predicted = actual)::INT) AS accuracy
    FROM tagged JOIN corpus USING (review_id) WHERE period <> 'train' GROUP BY ALL""",
)

RETRIEVAL_THRESHOLD_CURVE = query(
    *TRAINING_CTES,
    SCORED,
    """
    SELECT DISTINCT label, threshold, count(*) OVER above AS n_flagged, (sum(actual) OVER above)::BIGINT AS n_hits,
        avg(actual) OVER above AS precision_score,
        sum(actual) OVER above / sum(actual) OVER (PARTITION BY label) AS recall_score,
        sum(1 - actual) OVER above / sum(1 - actual) OVER (PARTITION BY label) AS false_positive_rate
    FROM (SELECT *, round(log_odds * 10000)::BIGINT AS threshold FROM scored)
    WINDOW above AS (PARTITION BY label ORDER BY threshold DESC)""",
)

APPROX_RANKING_METRICS = query(
    *TRAINING_CTES,
    """
    judged AS (
        SELECT label, city, actual, [label, city] AS list, round(log_odds, 6) AS score
        FROM drinks_and_pizza JOIN business USING (business_id) WHERE city IS NOT NULL)""",
    RANKING_STATS,
    """
    SELECT label, city, count(*) AS n_reviews, sum(actual)::BIGINT AS n_positive,
        avg(negatives_beaten) FILTER (actual = 1) AS roc_auc,
        avg(precision_here) FILTER (actual = 1) AS average_precision
    FROM standing GROUP BY ALL HAVING n_positive > 0 AND n_positive < n_reviews""",
)
