"""Exploratory analysis of the raw tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.operators import exploration, splits
from forkcast.operators.joins import semi_join
from forkcast.sources.inputs import Inputs


def city_business_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by business count, with restaurant and review counts, to help choose which to analyse."""
    inputs = Inputs(spark, data_dir)
    return exploration.compute_city_counts(inputs.businesses, inputs.reviews)


def reviewer_activity(
    spark: SparkSession, data_dir: str, min_reviews: int = splits.MIN_REVIEWS
) -> DataFrame:
    """Count each user's restaurant reviews per city and flag users active enough to be modelled."""
    inputs = Inputs(spark, data_dir)
    activity = exploration.user_activity(
        splits.filter_restaurant_reviews(inputs.reviews, inputs.businesses), min_reviews
    )
    return splits.filter_known_users(activity, inputs.reviewers).select(
        *activity.columns
    )


def duplicate_business_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate business ids and count the extra rows they would produce in a join with reviews."""
    inputs = Inputs(spark, data_dir)
    duplicates = exploration.repeated_businesses(inputs.businesses)
    review_counts = exploration.count_reviews_by(
        semi_join(inputs.reviews, duplicates, ["business_id"]), "business_id"
    )
    joined = duplicates.join(review_counts, "business_id", "left").fillna(
        0, ["n_reviews"]
    )
    return joined.withColumn("surplus_rows", F.expr("n_reviews * (n_rows - 1)"))


def approx_city_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's distinct users, reviewed restaurants and terms, to size its matrices."""
    inputs = Inputs(spark, data_dir)
    return exploration.estimate_city_cardinalities(
        splits.filter_restaurant_reviews(
            inputs.across_cores("reviews"), inputs.businesses
        )
    )


def approx_activity_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (10, 50, 80, 90, 99)
) -> DataFrame:
    """Estimate quantiles of review counts and review length, to help choose thresholds for them."""
    return exploration.estimate_activity_quantiles(
        Inputs(spark, data_dir).across_cores("reviews"), percents
    )
