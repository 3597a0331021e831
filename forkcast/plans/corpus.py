"""Text preprocessing jobs that convert reviews to term counts for topic models and classifiers."""

from pyspark.sql import DataFrame, SparkSession

from forkcast.functions import text
from forkcast.functions.categories import label_columns
from forkcast.operators import corpus
from forkcast.operators.corpus import CORPUS_CITY
from forkcast.operators.ordering import add_row_numbers
from forkcast.operators.splits import deduplicate_reviews
from forkcast.plans.shared import Corpus, build_corpus
from forkcast.sources.inputs import Inputs
from forkcast.sources.scratch import materialise


def category_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive five ground-truth labels for each business from its category list."""
    return (
        Inputs(spark, data_dir)
        .businesses.select("business_id", *label_columns())
        .distinct()
    )


def topic_corpus(
    spark: SparkSession, data_dir: str, city: str = CORPUS_CITY
) -> DataFrame:
    """Return a city's restaurant reviews that have more than 50 words."""
    reviews = build_corpus(Inputs(spark, data_dir), city)
    return reviews.select(
        "review_id", "user_id", "business_id", "categories", "text", "n_words"
    )


def first_businesses_subset(
    spark: SparkSession,
    data_dir: str,
    city: str = CORPUS_CITY,
    n_businesses: int = 1200,
) -> DataFrame:
    """Return the corpus reviews of the first `n_businesses` restaurants by id, for cheaper experiments."""
    reviews = materialise(
        build_corpus(Inputs(spark, data_dir), city).select("review_id", "business_id")
    )
    return corpus.filter_first_businesses(reviews, n_businesses).select(
        "review_id", "business_id", "business_no"
    )


def social_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise each review, preserving URLs, handles, hashtags, emoticons, numbers and contractions."""
    return deduplicate_reviews(Inputs(spark, data_dir).reviews).select(
        "review_id", text.social_tokens("text").alias("tokens")
    )


def lemmatised_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatise each review's tokens, dropping standalone punctuation and symbols."""
    inputs = Inputs(spark, data_dir)
    return corpus.Lemmatiser(inputs.lemmas)(deduplicate_reviews(inputs.reviews)).select(
        "review_id", "tokens", "n_replaced"
    )


def topic_vocabulary(
    spark: SparkSession, data_dir: str, city: str = CORPUS_CITY
) -> DataFrame:
    """Build an alphabetically indexed vocabulary of corpus lemmas, excluding stop words."""
    inputs = Inputs(spark, data_dir)
    token_stats = corpus.compute_token_statistics(Corpus(inputs, city).reviews)
    return add_row_numbers(
        corpus.remove_stop_words(token_stats, inputs.stop_words, inputs.lemmas),
        [],
        ["term"],
        "term_index",
    )


def bag_of_words(
    spark: SparkSession, data_dir: str, city: str = CORPUS_CITY
) -> DataFrame:
    """Count the occurrences of each vocabulary term in each corpus review."""
    city_corpus = Corpus(Inputs(spark, data_dir), city)
    return corpus.build_bag_of_words(city_corpus.reviews, city_corpus.vocabulary)
