"""Supervised review classifiers used as a benchmark for topic retrieval."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.functions.categories import LABELS
from forkcast.functions.reviews import parse_review_date, time_split
from forkcast.operators import bayes, corpus, metrics
from forkcast.operators.bayes import TAGGED_LABELS
from forkcast.operators.corpus import CORPUS_CITY
from forkcast.operators.joins import lookup_join
from forkcast.operators.splits import deduplicate_reviews, filter_train_rows
from forkcast.plans.shared import Corpus
from forkcast.sources.inputs import Inputs
from forkcast.sources.outputs import Outputs
from forkcast.sources.scratch import materialise, materialise_table

MODEL_TABLE = "naive_bayes_model"
RANKING_DECIMALS = 6
THRESHOLDS_PER_UNIT = 10_000


def naive_bayes_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    city: str = CORPUS_CITY,
    labels: Sequence[str] = TAGGED_LABELS,
) -> DataFrame:
    """Fit class-conditional term likelihoods for each label. Writes `naive_bayes_model`."""
    city_corpus = Corpus(Inputs(spark, data_dir), city)
    return Outputs(spark, output_dir).write(
        MODEL_TABLE, bayes.fit(city_corpus.reviews, city_corpus.vocabulary, labels)
    )


def naive_bayes_scores(
    spark: SparkSession,
    data_dir: str,
    city: str = CORPUS_CITY,
    labels: Sequence[str] = TAGGED_LABELS,
) -> DataFrame:
    """Return label probabilities for each corpus review, using classifiers trained on the same corpus."""
    city_corpus = Corpus(Inputs(spark, data_dir), city)
    scored = _train(
        city_corpus.reviews, city_corpus.vocabulary, labels
    ).score_with_truth(city_corpus.reviews)
    return scored.select(
        "label", "review_id", "actual", "log_odds", "probability", "predicted"
    )


def naive_bayes_evaluation(
    spark: SparkSession,
    data_dir: str,
    city: str = CORPUS_CITY,
    labels: Sequence[str] = TAGGED_LABELS,
) -> DataFrame:
    """Compute each classifier's accuracy, average precision and log loss on its training set."""
    scores = materialise(naive_bayes_scores(spark, data_dir, city, labels))
    true_class_prob = F.expr("1 / (1 + exp(if(actual = 1, -log_odds, log_odds)))")
    train_metrics = scores.groupBy("label").agg(
        F.expr("avg(int(predicted = actual)) AS accuracy"),
        F.avg(metrics.surprise(true_class_prob)).alias("log_loss"),
    )
    joined = _compute_ranking_metrics(scores, ["label"]).join(train_metrics, "label")
    return joined.select(
        "label", "n_reviews", "n_positive", "accuracy", "average_precision", "log_loss"
    )


def naive_bayes_holdout(
    spark: SparkSession,
    data_dir: str,
    city: str = CORPUS_CITY,
    labels: Sequence[str] = LABELS,
) -> DataFrame:
    """Evaluate classifiers on a time-based holdout, fitting the vocabulary and model on earlier reviews only."""
    inputs = Inputs(spark, data_dir)
    reviews = Corpus(inputs, city, "review_date").reviews.withColumn(
        "split", time_split(parse_review_date())
    )
    train = filter_train_rows(reviews)
    classifiers = _train(
        train, corpus.vocabulary(train, inputs.stop_words, inputs.lemmas), labels
    )
    return (
        classifiers.score_with_truth(reviews.filter("split <> 'train'"), keep=["split"])
        .groupBy("label", "split")
        .agg(
            F.expr("count_if(predicted = 1 AND actual = 1) AS true_positives"),
            F.expr("count_if(predicted = 1 AND actual = 0) AS false_positives"),
            F.expr("count_if(predicted = 0 AND actual = 1) AS false_negatives"),
            F.expr("count_if(predicted = 0 AND actual = 0) AS true_negatives"),
            F.expr("avg(int(predicted = actual)) AS accuracy"),
        )
    )


def retrieval_threshold_curve(
    spark: SparkSession,
    data_dir: str,
    city: str = CORPUS_CITY,
    labels: Sequence[str] = TAGGED_LABELS,
) -> DataFrame:
    """Compute precision, recall and false-positive rate at every threshold (log odds scaled by 10,000)."""
    score = F.round(F.col("log_odds") * THRESHOLDS_PER_UNIT).cast("bigint")
    scored = naive_bayes_scores(spark, data_dir, city, labels).withColumn(
        "score", score
    )
    return metrics.threshold_curve(scored, ["label"])


def approx_ranking_metrics(
    spark: SparkSession,
    data_dir: str,
    city: str = CORPUS_CITY,
    labels: Sequence[str] = TAGGED_LABELS,
) -> DataFrame:
    """Train classifiers on one city and compute ranking metrics on all reviews of each city with both classes.

    The only approximation is the rounding of the log odds; the ranks themselves are exact at any scale.
    """
    inputs = Inputs(spark, data_dir)
    city_corpus = Corpus(inputs, city)
    businesses = (
        inputs.businesses.filter("city IS NOT NULL")
        .select("business_id", "city", "categories")
        .distinct()
    )
    reviews = city_corpus.lemmatise(
        deduplicate_reviews(lookup_join(inputs.reviews, businesses, ["business_id"]))
    )
    scored = _train(
        city_corpus.reviews, city_corpus.vocabulary, labels
    ).score_with_truth(reviews, keep=["city"])
    return _compute_ranking_metrics(scored, ["label", "city"]).filter(
        "n_positive > 0 AND n_positive < n_reviews"
    )


def _train(
    reviews: DataFrame, vocabulary: DataFrame, labels: Sequence[str]
) -> bayes.NaiveBayesScorer:
    return bayes.NaiveBayesScorer(
        materialise_table(bayes.fit(reviews, vocabulary, labels))
    )


def _compute_ranking_metrics(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return metrics.ranking_metrics(
        scored.withColumn("score", F.round("log_odds", RANKING_DECIMALS)), group_cols
    )
