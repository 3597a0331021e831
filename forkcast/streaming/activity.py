"""Streaming jobs that enrich incoming reviews and maintain running counts and averages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.functions.reviews import has_valid_stars, parse_review_date, time_split
from forkcast.operators import splits
from forkcast.operators.ordering import top_k
from forkcast.operators.splits import CITIES, MIN_REVIEWS, USER
from forkcast.sources.inputs import Inputs
from forkcast.streaming.runner import TriggerSettings, ReviewStream


def stream_review_enrichment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cities: Sequence[str] = CITIES,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Stream known users' restaurant reviews into `enriched_reviews`, partitioned by city and split.

    Reviews without a valid date or rating are assigned to the `rejected` split.
    """
    stream = ReviewStream(Inputs(spark, data_dir), output_dir, pace)
    schema = (
        "review_id bigint, city string, split string, user_id string, business_id string, categories string, "
        "stars int, review_date string"
    )
    table = stream.outputs.table(
        "enriched_reviews", schema=schema, partition_by=["city", "split"]
    )
    split = F.coalesce(
        F.when(has_valid_stars(), time_split(parse_review_date())), F.lit("rejected")
    )
    reviews = stream.new_reviews(
        "user_id", "business_id", "stars", "review_date"
    ).withColumn("split", split)
    return stream.feed(
        reviews, table, lambda batch: _enrich_reviews(batch, stream.inputs, cities)
    )


def stream_active_reviewers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_reviews: int = MIN_REVIEWS,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Track users with at least `min_reviews` restaurant reviews in a city, and when they reached that threshold.

    `user_activity` stores each user's review count and earliest `loaded_at` timestamps, so that a late-arriving
    review can move `active_since` earlier. That column is null until the user is active.
    """
    stream = ReviewStream(Inputs(spark, data_dir), output_dir, pace)
    schema = "city string, user_id string, counts bigint, earliest array<timestamp>, active_since timestamp"
    table = stream.outputs.table("user_activity", schema=schema, key=USER)

    def compute_user_updates(batch: DataFrame) -> DataFrame:
        reviews = _enrich_reviews(batch, stream.inputs)
        counts = reviews.groupBy(*USER).agg(F.expr("count(*) AS counts"))
        earliest = top_k(reviews, USER, ["loaded_at"], min_reviews).selectExpr(
            *USER, "array(loaded_at) AS earliest"
        )
        state = table.read().join(counts, list(USER), "left_semi")
        combined = state.unionByName(counts, allowMissingColumns=True).unionByName(
            earliest, allowMissingColumns=True
        )
        merged = combined.groupBy(*USER).agg(
            F.expr("sum(counts) AS counts"),
            F.expr(
                f"slice(sort_array(flatten(collect_list(earliest))), 1, {min_reviews}) AS earliest"
            ),
        )
        return merged.withColumn("active_since", F.get("earliest", min_reviews - 1))

    users = stream.feed(
        stream.new_reviews("user_id", "business_id", "loaded_at"),
        table,
        compute_user_updates,
    )
    return users.filter("active_since IS NOT NULL").drop("earliest")


def stream_rating_means(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Maintain the running average rating of each user and business in `rating_means`."""
    stream = ReviewStream(Inputs(spark, data_dir), output_dir, pace)
    means = (
        stream.new_reviews(
            "user_id", "business_id", "stars", "loaded_at", where=has_valid_stars()
        )
        .selectExpr(
            "stack(2, 'user', user_id, 'business', business_id) AS (side, item)",
            "stars",
            "loaded_at",
        )
        .filter("item IS NOT NULL")
        .groupBy("side", "item")
        .agg(
            F.expr("count(*) AS n_ratings"),
            F.expr("avg(stars) AS mean_stars"),
            F.expr("max(loaded_at) AS last_loaded_at"),
        )
    )
    table = stream.outputs.table(
        "rating_means", schema=means.schema, key=["side", "item"]
    )
    return stream.feed(means, table, lambda batch: batch)


def _enrich_reviews(
    reviews: DataFrame, inputs: Inputs, cities: Sequence[str] | None = None
) -> DataFrame:
    return splits.filter_known_users(
        splits.filter_restaurant_reviews(reviews, inputs.businesses, cities),
        inputs.reviewers,
    )
