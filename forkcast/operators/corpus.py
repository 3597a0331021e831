"""Corpus preparation for topic modelling: review filtering, lemmatisation, vocabulary and term counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.functions import bulk_text, text
from forkcast.operators.joins import bloom_semi_join, lookup_join
from forkcast.operators.ordering import top_k
from forkcast.operators.splits import (
    filter_known_users,
    deduplicate_reviews,
    filter_restaurant_reviews,
)
from forkcast.sources.scratch import materialise_table

CORPUS_CITY = "Pittsburgh"
MIN_WORDS = 51
MAX_BROADCAST_LEMMAS = 200_000


def filter_long_reviews(
    reviews: DataFrame,
    businesses: DataFrame,
    reviewers: DataFrame,
    city: str = CORPUS_CITY,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Return a city's restaurant reviews that have a known user and at least `min_words` words.

    Eligible reviews are selected by id. Review text is shuffled only once, after the Bloom and word count filters.
    """
    review_keys = filter_restaurant_reviews(
        reviews.select("review_id", "user_id", "business_id"), businesses, [city]
    )
    eligible = materialise_table(
        filter_known_users(review_keys, reviewers)
        .select("review_id", "city", "categories")
        .distinct()
    )
    # Prefilter on the minimum byte length of `min_words` words, which is cheaper than counting words.
    prefiltered = bloom_semi_join(
        reviews.filter(F.octet_length("text") >= 2 * min_words - 1),
        eligible,
        "review_id",
    )
    # Filter via explode: a plain predicate would be pushed below the Bloom filter and count words for every city.
    word_count_filter = F.explode(
        F.filter(F.array(text.word_count("text")), lambda n_words: n_words >= min_words)
    )
    return (
        deduplicate_reviews(prefiltered.withColumn("n_words", word_count_filter))
        .hint("merge")
        .join(eligible, "review_id")
    )


def filter_first_businesses(reviews: DataFrame, n_businesses: int) -> DataFrame:
    """Return all reviews for the `n_businesses` lowest business ids, with each id's rank as `business_no`."""
    first_businesses = top_k(
        reviews.select("business_id").distinct(), [], ["business_id"], n_businesses
    )
    return lookup_join(
        reviews,
        first_businesses.withColumnRenamed("place", "business_no"),
        ["business_id"],
    )


class Lemmatiser:
    """Splits reviews into lemmatised `tokens`, drops standalone symbols and counts replacements in `n_replaced`.

    A lemma dictionary with at most `max_broadcast` entries is broadcast to avoid shuffling the reviews.
    A larger dictionary is joined to the exploded tokens.
    """

    def __init__(self, lemmas: DataFrame, max_broadcast: int = MAX_BROADCAST_LEMMAS):
        self._lemmas, self._shared = lemmas, None
        entries = lemmas.limit(max_broadcast + 1).toArrow()
        if len(entries) <= max_broadcast:
            lemma_by_form: dict[str, str] = {}
            for form, lemma in zip(
                entries["form"].to_pylist(), entries["lemma"].to_pylist()
            ):
                lemma_by_form.setdefault(form, form if lemma is None else lemma)
            self._shared = lemmas.sparkSession.sparkContext.broadcast(lemma_by_form)

    def __call__(self, reviews: DataFrame) -> DataFrame:
        tokenised = reviews.withColumn("forms", bulk_text.social_tokens("text"))
        if self._shared is None:
            lemmatised = self._join(tokenised)
        else:
            lemmatised = tokenised.withColumn(
                "bases", bulk_text.social_tokens("text", self._shared)
            )
        n_replaced = F.expr(
            "size(array_remove(zip_with(forms, bases, (form, base) -> form <> base), false))"
        )
        columns = {
            "tokens": text.remove_symbol_tokens("bases"),
            "n_replaced": n_replaced,
        }
        return lemmatised.withColumns(columns).drop("forms", "bases")

    def _join(self, reviews: DataFrame) -> DataFrame:
        forms = reviews.selectExpr("review_id", "posexplode(forms) AS (position, form)")
        review_lemmas = (
            lookup_join(forms, self._lemmas, ["form"], "left")
            .groupBy("review_id")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(position, coalesce(lemma, form) AS base))).base AS bases"
                )
            )
        )
        return reviews.join(review_lemmas, "review_id", "left").withColumn(
            "bases", F.coalesce("bases", "forms")
        )


def vocabulary(
    reviews: DataFrame, stop_words: DataFrame, lemmas: DataFrame
) -> DataFrame:
    """Return each distinct token as a `term`, excluding topic stop words."""
    return remove_stop_words(
        reviews.selectExpr("explode(tokens) AS term").distinct(), stop_words, lemmas
    )


def remove_stop_words(
    terms: DataFrame, stop_words: DataFrame, lemmas: DataFrame
) -> DataFrame:
    """Drop terms that match a lemmatised topic stop word."""
    topic_stop_words = stop_words.filter("stop_list = 'topic'").selectExpr(
        "word AS form"
    )
    stop_terms = topic_stop_words.join(lemmas, "form", "left").selectExpr(
        "coalesce(lemma, form) AS term"
    )
    return terms.join(stop_terms, "term", "left_anti")


def compute_token_statistics(reviews: DataFrame) -> DataFrame:
    """Count each token's total occurrences and the number of reviews that contain it."""
    # Unioning in each review's distinct tokens gives the document frequency without shuffling review ids.
    all_tokens = reviews.selectExpr(
        "explode(tokens) AS term", "1 AS occurrence", "0 AS review"
    )
    distinct_tokens = reviews.selectExpr(
        "explode(array_distinct(tokens)) AS term", "0 AS occurrence", "1 AS review"
    )
    by_term = all_tokens.union(distinct_tokens).groupBy("term")
    return by_term.agg(
        F.expr("sum(occurrence) AS n_occurrences"), F.expr("sum(review) AS n_reviews")
    )


def extract_candidate_terms() -> Column:
    """Split a review's `tokens` into candidate vocabulary terms, e.g. "gluten-free" into "gluten" and "free"."""
    return text.word_runs(F.array_join("tokens", " "))


def build_bag_of_words(reviews: DataFrame, terms: DataFrame) -> DataFrame:
    """Count the occurrences of each of the `terms` per review, as `n`."""
    candidate_terms = reviews.select(
        "review_id", F.explode(extract_candidate_terms()).alias("term")
    )
    return (
        lookup_join(candidate_terms, terms, ["term"])
        .groupBy("review_id", "term")
        .agg(F.expr("int(count(*)) AS n"))
    )


def match_request_terms(requests: DataFrame, terms: DataFrame) -> DataFrame:
    """Inner join `requests` to `terms` on the lower-cased request word."""
    return requests.selectExpr("request_id", "label", "lower(word) AS term").join(
        terms, "term"
    )
