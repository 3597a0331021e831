"""Summary statistics of the raw tables, used to choose cities and thresholds and to detect duplicate keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkcast.functions import text
from forkcast.functions.categories import is_restaurant
from forkcast.operators.joins import lookup_join, union_all
from forkcast.operators.splits import USER

# A HyperLogLog sketch with 2 ** 14 registers has a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def count_reviews_by(reviews: DataFrame, key: str) -> DataFrame:
    """Count distinct reviews per non-null `key`."""
    return (
        reviews.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.expr("count(DISTINCT review_id) AS n_reviews"))
    )


def compute_city_counts(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count businesses, restaurants and reviews per city. `place` ranks by business count; ties share a rank."""
    listings = businesses.filter("city IS NOT NULL").select(
        "business_id", "city", is_restaurant().alias("serves")
    )
    city_counts = (
        listings.distinct()
        .join(count_reviews_by(reviews, "business_id"), "business_id", "left")
        .groupBy("city")
        .agg(
            F.expr("count(*) AS n_businesses"),
            F.expr("count_if(serves) AS n_restaurants"),
            F.expr("coalesce(sum(n_reviews), 0) AS n_reviews"),
        )
    )
    # The unpartitioned window has one row per distinct city size: fewer than sqrt(2n) rows for n businesses.
    size_counts = (
        listings.distinct()
        .groupBy("city")
        .agg(F.expr("count(*) AS n_businesses"))
        .groupBy("n_businesses")
        .count()
    )
    preceding_window = Window.orderBy(F.desc("n_businesses")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = size_counts.select(
        "n_businesses",
        (F.zeroifnull(F.sum("count").over(preceding_window)) + 1).alias("place"),
    )
    return lookup_join(city_counts, ranks, ["n_businesses"]).select(
        *city_counts.columns, "place"
    )


def user_activity(visits: DataFrame, min_reviews: int) -> DataFrame:
    """Count distinct reviews and businesses per city and user, and flag users with at least `min_reviews` as active."""
    per_business = visits.groupBy(*USER, "business_id").agg(
        F.expr("count(DISTINCT review_id) AS n_reviews")
    )
    per_user = per_business.groupBy(*USER).agg(
        F.expr("sum(n_reviews) AS counts"), F.expr("count(*) AS n_businesses")
    )
    return per_user.withColumn("is_active", F.col("counts") >= min_reviews)


def repeated_businesses(businesses: DataFrame) -> DataFrame:
    """Return duplicate business ids with their row count and the non-null count of each column."""
    counts = businesses.groupBy("business_id").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count(business_name) AS n_name"),
        *(
            F.count(column).alias(f"n_{column}")
            for column in ("city", "categories", "stars", "review_count")
        ),
    )
    return counts.filter("n_rows > 1")


def estimate_city_cardinalities(visits: DataFrame) -> DataFrame:
    """Estimate distinct users, businesses and terms per city. Only HyperLogLog sketches are shuffled."""

    def estimate_distinct(column: str, alias: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_BITS)).alias(alias)

    id_counts = visits.groupBy("city").agg(
        estimate_distinct("user_id", "n_users"),
        estimate_distinct("business_id", "n_businesses"),
    )
    terms = visits.select("city", F.explode_outer(text.terms("text")).alias("term"))
    return id_counts.join(
        terms.groupBy("city").agg(estimate_distinct("term", "n_terms")), "city"
    )


def estimate_activity_quantiles(
    reviews: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of reviews per user, reviews per business and words per review."""
    word_counts = reviews.select(
        "review_id", text.word_count("text").alias("n_words")
    ).distinct()
    measures = union_all(
        [
            count_reviews_by(reviews, "user_id").selectExpr(
                "'reviews_per_user' AS measure", "n_reviews AS value"
            ),
            count_reviews_by(reviews, "business_id").selectExpr(
                "'reviews_per_business' AS measure", "n_reviews AS value"
            ),
            word_counts.selectExpr(
                "'words_per_review' AS measure", "bigint(n_words) AS value"
            ),
        ]
    )
    estimates = F.percentile_approx(
        "value", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    return (
        measures.groupBy("measure")
        .agg(
            F.expr("count(*) AS n_values"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("estimates"),
        )
        .selectExpr("measure", "n_values", "explode(estimates) AS (pct, estimate)")
        .select("measure", "pct", "n_values", "estimate")
    )
