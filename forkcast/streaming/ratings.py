"""Streaming jobs that predict ratings for incoming reviews and monitor the baseline's error.

The models are persisted to the output directory before the first batch and are not retrained afterwards.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.functions.reviews import (
    has_valid_stars,
    relative_error,
    parse_review_date,
    time_split,
)
from forkcast.operators import profiles, ratings
from forkcast.operators.joins import lookup_join
from forkcast.operators.neighbours import Neighbourhoods
from forkcast.operators.splits import CITIES, USER, filter_train_rows
from forkcast.plans.shared import load_splits
from forkcast.sources.inputs import Inputs
from forkcast.streaming.runner import TriggerSettings, ReviewStream


def stream_neighbour_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cities: Sequence[str] = CITIES,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Predict ratings from each user's text-similarity neighbours and append them to `predictions`.

    Only reviews dated after the training period and written by users in the model are scored.
    For a business with no training rows, the prediction falls back to the user's mean rating.
    """
    inputs = Inputs(spark, data_dir)
    stream = ReviewStream(inputs, output_dir, pace)

    def fit() -> list[DataFrame]:
        train = filter_train_rows(load_splits(inputs, cities))
        tfidf = profiles.build_tfidf_vectors(train, "text", inputs.stop_words).drop(
            "tfs"
        )
        return [ratings.user_means(train), ratings.rating_offsets(train), tfidf]

    user_means, offsets, vectors = stream.outputs.read_or_build(
        ["user_means", "rating_offsets", "user_vectors"], fit
    )
    business_cities = inputs.businesses.select("business_id", "city").distinct()

    def predict(batch: DataFrame) -> DataFrame:
        targets = lookup_join(
            lookup_join(batch, business_cities, ["business_id"]), user_means, USER
        )
        return Neighbourhoods(targets, offsets).top_neighbours(vectors)

    schema = "review_id bigint, city string, baseline double, n_candidates bigint, n_kept bigint, prediction double"
    reviews = stream.new_reviews(
        "user_id", "business_id", where=time_split(parse_review_date()) != "train"
    )
    return stream.feed(
        reviews, stream.outputs.table("predictions", schema=schema), predict
    )


def stream_baseline_error(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cities: Sequence[str] = CITIES,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Track the monthly error of the user-mean baseline on reviews dated after the training period.

    `monthly_errors` stores running sums alongside the metrics, so late-arriving reviews update earlier months.
    """
    inputs = Inputs(spark, data_dir)
    stream = ReviewStream(inputs, output_dir, pace)

    def fit() -> list[DataFrame]:
        train = filter_train_rows(load_splits(inputs, cities))
        return [ratings.user_means(train), ratings.business_means(train)]

    user_means, business_means = stream.outputs.read_or_build(
        ["user_means", "business_means"], fit
    )
    key_cols = ["city", "month_start"]
    sum_cols = ["n_reviews", "relative_sum", "absolute_sum"]
    schema = (
        "city string, month_start date, n_reviews bigint, relative_error double, mae double, "
        "relative_sum double, absolute_sum double"
    )
    table = stream.outputs.table("monthly_errors", schema=schema, key=key_cols)

    def merge_monthly_errors(batch: DataFrame) -> DataFrame:
        batch_totals = (
            lookup_join(
                lookup_join(batch, business_means, ["business_id"]), user_means, USER
            )
            .groupBy("city", F.trunc(parse_review_date(), "month").alias("month_start"))
            .agg(
                F.expr("count(*) AS n_reviews"),
                F.sum(relative_error("baseline", "stars")).alias("relative_sum"),
                F.expr("sum(abs(baseline - stars)) AS absolute_sum"),
            )
        )
        grouped = batch_totals.unionByName(
            table.read().select(*key_cols, *sum_cols)
        ).groupBy(*key_cols)
        return grouped.agg(*(F.sum(name).alias(name) for name in sum_cols)).selectExpr(
            "*",
            "relative_sum / n_reviews AS relative_error",
            "absolute_sum / n_reviews AS mae",
        )

    is_valid_holdout = has_valid_stars() & (time_split(parse_review_date()) != "train")
    reviews = stream.new_reviews(
        "user_id", "business_id", "stars", "review_date", where=is_valid_holdout
    )
    return stream.feed(reviews, table, merge_monthly_errors).drop(
        "relative_sum", "absolute_sum"
    )
