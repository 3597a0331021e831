"""Term-frequency retrieval, the simplest baseline for topic retrieval."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.functions.categories import LABELS, label_columns, lookup_label_value
from forkcast.operators import corpus, metrics, retrieval
from forkcast.operators.corpus import CORPUS_CITY
from forkcast.plans.shared import Corpus
from forkcast.sources.inputs import Inputs


def keyword_relevance(
    spark: SparkSession, data_dir: str, city: str = CORPUS_CITY
) -> DataFrame:
    """Score each corpus review by the relative term frequency of each requested word, scaled to [0, 1]."""
    inputs = Inputs(spark, data_dir)
    return _score(inputs, inputs.topic_requests, city).select(
        "request_id", "review_id", "raw_score", "score"
    )


def keyword_retrieval_metrics(
    spark: SparkSession,
    data_dir: str,
    city: str = CORPUS_CITY,
    threshold: float = metrics.FLAG_THRESHOLD,
) -> DataFrame:
    """Evaluate each request's keyword scores against its ground-truth category label."""
    inputs = Inputs(spark, data_dir)
    scored = _score(
        inputs, inputs.topic_requests.filter(F.col("label").isin(*LABELS)), city
    )
    labelled = scored.withColumn("actual", lookup_label_value())
    return metrics.retrieval_metrics(labelled, ["request_id", "label"], threshold).drop(
        "n_hits"
    )


def _score(inputs: Inputs, requests: DataFrame, city: str) -> DataFrame:
    city_corpus = Corpus(inputs, city)
    vocabulary = city_corpus.vocabulary
    reviews = city_corpus.reviews.select("review_id", "tokens", *label_columns())
    scored = retrieval.keyword_relevance(
        reviews, vocabulary, corpus.match_request_terms(requests, vocabulary)
    )
    return retrieval.rescale(scored, ["request_id"])
