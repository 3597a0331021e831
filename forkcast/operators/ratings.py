"""Mean training ratings and the baseline predictors built on them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.functions.reviews import cap_prediction
from forkcast.operators.joins import semi_join, lookup_join
from forkcast.operators.splits import (
    BUSINESS_KEY,
    USER,
    VISIT_KEY,
    first_review_value,
    filter_train_rows,
)


def user_means(train: DataFrame) -> DataFrame:
    """Compute the rating count (`n_train`) and mean rating (`baseline`) per city and user."""
    return train.groupBy(*USER).agg(
        F.expr("count(*) AS n_train"), F.expr("avg(stars_review) AS baseline")
    )


def business_means(train: DataFrame) -> DataFrame:
    """Compute each business's mean rating as `business_mean`."""
    return train.groupBy(*BUSINESS_KEY).agg(
        F.expr("avg(stars_review) AS business_mean")
    )


def get_first_ratings(train: DataFrame) -> DataFrame:
    """Return the review count and earliest rating per user and business."""
    return train.groupBy(*VISIT_KEY).agg(
        F.expr("count(*) AS n_reviews"),
        first_review_value("stars_review").alias("first_stars"),
    )


def rating_offsets(train: DataFrame) -> DataFrame:
    """Compute the offset of each user's first rating of a business from that user's mean rating."""
    means = user_means(train).selectExpr(*USER, "baseline AS user_mean")
    return lookup_join(get_first_ratings(train), means, USER).withColumn(
        "rating_offset", F.expr("first_stars - user_mean")
    )


def compute_baselines(
    splits: DataFrame, held_out: Sequence[str] = ("test",)
) -> DataFrame:
    """Return the warm-start held-out rows with each user's `n_train` and `baseline`."""
    train = filter_train_rows(splits)
    held_out_rows = splits.filter(F.col("split").isin(*held_out)).select(
        "review_id", "split", *VISIT_KEY, "stars_review"
    )
    return lookup_join(
        semi_join(held_out_rows, train, BUSINESS_KEY), user_means(train), USER
    )


def predict_uncentred(baselines: DataFrame, train: DataFrame) -> DataFrame:
    """Predict with the legacy weighted formula, in which similarities cancel and ratings are not centred.

    Each training row contributes its user's first rating divided by their review count for the business, so
    each user's rating is counted once in total.
    """
    shifts = (
        get_first_ratings(train)
        .groupBy(*BUSINESS_KEY)
        .agg(F.expr("sum(first_stars) / sum(n_reviews) AS shift"))
    )
    return lookup_join(baselines, shifts, BUSINESS_KEY).withColumn(
        "prediction", cap_prediction(F.expr("baseline + shift"))
    )


def predict_single_neighbour(thinned_splits: DataFrame) -> DataFrame:
    """Predict the warm-start test rows of splits that have at most one training row per business."""
    neighbours = rating_offsets(filter_train_rows(thinned_splits)).selectExpr(
        *BUSINESS_KEY, "user_id AS neighbour_id", "rating_offset"
    )
    prediction = cap_prediction(F.expr("baseline + rating_offset"))
    return lookup_join(
        compute_baselines(thinned_splits), neighbours, BUSINESS_KEY
    ).withColumn("prediction", prediction)
