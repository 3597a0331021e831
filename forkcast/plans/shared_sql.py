"""Common table expressions for the `*_sql` modules.

Those modules define DuckDB reference queries for the jobs with exact results, over views named after the
input tables. The SQL is deliberately naive, with a row per pair and a window per group, so that it
validates the distributed plans independently rather than duplicating their logic.
"""

WORD = r"[\pL\pN_]"
SPACES = r"\t-\r\x{85}\pZ"


def query(*parts: str) -> str:
    """Build a SQL statement from common table expressions followed by a final SELECT."""
    return f"WITH {','.join(parts[:-1])}\n{parts[-1]}"


RAW = """
review AS (
    SELECT DISTINCT *,
        CASE WHEN regexp_full_match(review_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND review_date >= '0001'
            THEN try_cast(review_date AS DATE) END AS day,
        CASE WHEN year(day) < 2015 THEN 'train' WHEN year(day) = 2015 THEN 'val' WHEN year(day) > 2015 THEN 'test'
            END AS period
    FROM reviews),
business AS (SELECT DISTINCT * FROM businesses),
visit AS (
    SELECT r.*, city, categories, count(*) OVER (PARTITION BY city, user_id) AS counts
    FROM review r JOIN business USING (business_id)
    WHERE city IS NOT NULL AND contains(categories, 'Restaurants') AND user_id IN (SELECT user_id FROM reviewers))"""

SPLITS = f"""{RAW},
splits AS (
    SELECT review_id, city, period AS split, user_id, business_id, categories, stars::DOUBLE AS stars_review,
        day AS review_date, text, useful AS useful_review, funny AS funny_review, cool AS cool_review, counts
    FROM visit
    WHERE city IN ('Charlotte', 'Scottsdale', 'Pittsburgh') AND counts >= 20 AND day IS NOT NULL
        AND stars BETWEEN 1 AND 5),
train AS (SELECT * FROM splits WHERE split = 'train'),
user_mean AS (SELECT city, user_id, count(*) AS n_train, avg(stars_review) AS baseline FROM train GROUP BY ALL),
warm AS (
    SELECT s.*, n_train, baseline FROM splits s JOIN user_mean USING (city, user_id)
    WHERE split <> 'train' AND business_id IN (SELECT business_id FROM train)),
candidate AS (
    SELECT review_id, city, user_id, business_id, baseline AS user_mean,
        count(*) OVER (PARTITION BY user_id, business_id) AS n_reviews,
        first_value(stars_review) OVER (PARTITION BY user_id, business_id ORDER BY review_date, review_id)
            AS first_stars,
        first_stars - baseline AS rating_offset
    FROM train JOIN user_mean USING (city, user_id))"""

THINNED = """
thinned AS (
    SELECT city, split, categories, review_id, user_id, business_id, stars_review, review_date,
        count(*) OVER (PARTITION BY city, split, categories) - 1 AS n_dropped
    FROM splits QUALIFY row_number() OVER (PARTITION BY city, split, categories ORDER BY review_date, review_id) = 1)"""

TEXT_DOCUMENTS = "document AS (SELECT city, user_id, string_agg(text, ' ') AS body FROM train GROUP BY ALL)"

CATEGORY_DOCUMENTS = """
document AS (
    SELECT city, user_id, count(*) AS n_reviews, string_agg(categories, '' ORDER BY review_date, review_id) AS body
    FROM train GROUP BY ALL)"""

TFIDF = f"""
term_count AS (
    SELECT city, user_id, term, count(*) AS tf
    FROM (SELECT city, user_id, unnest(regexp_extract_all(lower(body), '{WORD}{{2,}}')) AS term FROM document)
    WHERE term NOT IN (SELECT word FROM stop_words WHERE stop_list = 'profile') GROUP BY ALL),
kept_term AS (
    SELECT city, term, df, n_users, ln((1 + n_users) / (1 + df)) + 1 AS idf
    FROM (SELECT city, term, count(*) AS df FROM term_count GROUP BY ALL)
    JOIN (SELECT city, count(*) AS n_users FROM document GROUP BY ALL) USING (city)
    WHERE df >= 5 AND df <= 0.8 * n_users),
tfidf AS (
    SELECT city, user_id, term, tf, tf * idf / sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY city, user_id)) AS weight
    FROM term_count JOIN kept_term USING (city, term))"""

TEST_TARGETS = "target AS (SELECT * FROM warm WHERE split = 'test')"

TFIDF_COSINES = """
cosine AS (
    SELECT a.city, a.user_id, b.user_id AS neighbour_id, sum(a.weight * b.weight) AS value
    FROM tfidf a JOIN tfidf b USING (city, term) GROUP BY ALL)"""

NEIGHBOURS = """
pair AS (
    SELECT t.review_id, c.review_id AS candidate_review_id, c.user_id AS neighbour_id, rating_offset,
        coalesce(value, 0) AS similarity, round(coalesce(value, 0), 9) AS level
    FROM target t JOIN candidate c USING (business_id)
    LEFT JOIN cosine s ON s.city = t.city AND s.user_id = t.user_id AND s.neighbour_id = c.user_id),
ranked AS (
    SELECT *,
        (rank() OVER (PARTITION BY review_id ORDER BY level) + (count(*) OVER (PARTITION BY review_id, level) - 1) / 2)
            / count(*) OVER (PARTITION BY review_id) AS pct_rank
    FROM pair),
predicted AS (
    SELECT t.review_id, city, split, stars_review, baseline,
        count(pct_rank) AS n_candidates,
        count(*) FILTER (pct_rank > 0.8) AS n_kept,
        least(5, baseline + coalesce(avg(rating_offset) FILTER (pct_rank > 0.8), 0)) AS prediction,
        sum(abs(similarity)) AS weight_sum,
        least(5, baseline + coalesce(sum(similarity * rating_offset) / nullif(sum(abs(similarity)), 0), 0))
            AS weighted_prediction
    FROM target t LEFT JOIN ranked USING (review_id) GROUP BY t.review_id, city, split, stars_review, baseline)"""

LABELS = """
business_label AS (
    SELECT DISTINCT business_id, label, coalesce(regexp_matches(categories, pattern), false)::INT AS actual
    FROM businesses, (VALUES
        ('pizza_italian', 'Pizza|Italian'),
        ('beverage', 'Wineries|Wine & Spirits|Pubs|Gastropubs|Bars|Beer|Tea Rooms|Coffee & Tea|Bubble Tea|Cafes'),
        ('beer', 'Wineries|Wine & Spirits|Pubs|Gastropubs|Bars|Beer'),
        ('sweet', 'Waffles|Ice Cream & Frozen Yogurt|Gelato|Desserts|Creperies'),
        ('show', 'Wedding Planning|Venues & Event Spaces|Event Planning & Services|Arts & Entertainment')
    ) AS labels(label, pattern))"""

WORD_COUNT = f"coalesce(len(regexp_extract_all(text, '[^{SPACES}]+')), 0)"

TOKEN = (
    rf"https?://[^{SPACES}]+|[@#]{WORD}+|[:;=]-?[()dp]|[0-9]+(?:[.,:/][0-9]+)+"
    rf"|{WORD}+(?:[''-]{WORD}+)*|\.\.+|[^{SPACES}]"
)

CORPUS = f"""{RAW},
corpus AS (SELECT *, {WORD_COUNT}::INT AS n_words FROM visit WHERE city = 'Pittsburgh' AND n_words > 50),
review_forms AS (SELECT review_id, regexp_extract_all(lower(coalesce(text, '')), '{TOKEN}') AS forms FROM review),
base AS (
    SELECT review_id, position, form, coalesce(lemma, form) AS token
    FROM (SELECT review_id, generate_subscripts(forms, 1) AS position, unnest(forms) AS form FROM review_forms)
    LEFT JOIN lemmas USING (form)),
token AS (SELECT * FROM base WHERE length(token) <> 1 OR regexp_matches(token, '{WORD}'))"""

WHOLE_CORPUS = "studied AS (SELECT * FROM corpus)"

COUNTS = f"""
vocabulary AS (
    SELECT token AS term, count(*) AS n_occurrences, count(DISTINCT review_id) AS n_reviews
    FROM token SEMI JOIN studied USING (review_id)
    WHERE token NOT IN (
        SELECT coalesce(lemma, word) FROM stop_words LEFT JOIN lemmas ON form = word WHERE stop_list = 'topic')
    GROUP BY ALL),
bag AS (
    SELECT review_id, term, count(*)::INT AS n
    FROM (SELECT review_id, unnest(regexp_extract_all(token, '{WORD}{{2,}}')) AS term FROM token)
    SEMI JOIN vocabulary USING (term) GROUP BY ALL)"""

BAYES = """
example AS (SELECT review_id, label, actual FROM studied JOIN business_label USING (business_id)),
class_size AS (
    SELECT label, sum(actual)::BIGINT AS n_positive, sum(1 - actual)::BIGINT AS n_negative
    FROM example GROUP BY ALL HAVING n_positive > 0 AND n_negative > 0),
holder AS (
    SELECT label, term, sum(actual) AS positives, sum(1 - actual) AS negatives
    FROM bag JOIN example USING (review_id) GROUP BY ALL),
model AS (
    SELECT label, term, n_positive, n_negative,
        coalesce(positives, 0)::BIGINT AS positive_with, coalesce(negatives, 0)::BIGINT AS negative_with,
        (positive_with + 1) / (n_positive + 2) AS p_positive, (negative_with + 1) / (n_negative + 2) AS p_negative
    FROM (SELECT * FROM class_size, vocabulary) LEFT JOIN holder USING (label, term)),
without_terms AS (
    SELECT label, ln(n_positive / n_negative) + fsum(ln((1 - p_positive) / (1 - p_negative))) AS odds
    FROM model GROUP BY label, n_positive, n_negative),
evidence AS (
    SELECT label, review_id, fsum(ln(p_positive / p_negative) - ln((1 - p_positive) / (1 - p_negative))) AS gain
    FROM bag JOIN model USING (term) GROUP BY ALL),
tagged AS (
    SELECT label, review_id, business_id, actual, odds + coalesce(gain, 0) AS log_odds,
        1 / (1 + exp(least(-log_odds, 709))) AS probability, (log_odds > 0)::INT AS predicted
    FROM (SELECT * FROM without_terms, review)
    LEFT JOIN evidence USING (label, review_id) LEFT JOIN business_label USING (business_id, label)),
drinks_and_pizza AS (SELECT * FROM tagged WHERE label IN ('beverage', 'pizza_italian'))"""

# Reads `judged(list, score, actual)` and adds the per-row terms used to compute average precision and ROC AUC.
RANKING_STATS = """
standing AS (
    SELECT *,
        avg(actual) OVER (PARTITION BY list ORDER BY score DESC) AS precision_here,
        (sum(1 - actual) OVER (PARTITION BY list ORDER BY score) - sum(1 - actual) OVER (PARTITION BY list, score) / 2)
            / nullif(sum(1 - actual) OVER (PARTITION BY list), 0) AS negatives_beaten
    FROM judged)"""
