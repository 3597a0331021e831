"""Build train, validation and test splits for each city's active users from raw reviews."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkcast.functions.categories import is_restaurant
from forkcast.functions.reviews import (
    SPLITS,
    has_valid_stars,
    parse_review_date,
    split_or_reject_reason,
    time_split,
    year_split,
)
from forkcast.operators.joins import semi_join, bloom_semi_join, lookup_join
from forkcast.sources.buckets import is_bucketed
from forkcast.sources.scratch import materialise_table

CITIES = ("Charlotte", "Scottsdale", "Pittsburgh")
MIN_REVIEWS = 20

USER = ("city", "user_id")
BUSINESS_KEY = ("city", "business_id")
VISIT_KEY = ("city", "user_id", "business_id")

SPLIT_COLUMNS = {
    "review_id": "bigint",
    "city": "string",
    "split": "string",
    "user_id": "string",
    "business_id": "string",
    "categories": "string",
    "stars_review": "double",
    "review_date": "date",
    "text": "string",
    "useful_review": "int",
    "funny_review": "int",
    "cool_review": "int",
    "counts": "bigint",
}
RATING_COLUMNS = (
    "review_id",
    "city",
    "split",
    "user_id",
    "business_id",
    "stars_review",
    "review_date",
)
REVIEW_VOTES = (
    "useful AS useful_review",
    "funny AS funny_review",
    "cool AS cool_review",
)

# Possible outcomes for a raw review row, in the order the rules are applied.
OUTCOMES = (
    "repeated",
    "unknown_business",
    "other_city",
    "unknown_user",
    "not_restaurant",
    "inactive_user",
    "bad_date",
    "bad_stars",
    *SPLITS,
)


def deduplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Deduplicate on review_id; rows that share an ID are assumed to be identical."""
    return reviews.dropDuplicates(["review_id"])


def filter_restaurant_reviews(
    reviews: DataFrame, businesses: DataFrame, cities: Sequence[str] | None = None
) -> DataFrame:
    """Return reviews of restaurants in `cities` (any city if None), adding the city and categories."""
    city_filter = (
        F.col("city").isNotNull() if cities is None else F.col("city").isin(*cities)
    )
    restaurants = businesses.filter(city_filter & is_restaurant()).select(
        "business_id", "city", "categories"
    )
    return lookup_join(reviews, restaurants.distinct(), ["business_id"])


def filter_known_users(df: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Return the rows whose user_id exists in `reviewers`."""
    return semi_join(df, reviewers, ["user_id"])


def filter_active_user_reviews(
    reviews: DataFrame,
    businesses: DataFrame,
    reviewers: DataFrame,
    cities: Sequence[str] = CITIES,
    min_reviews: int = MIN_REVIEWS,
) -> DataFrame:
    """Return restaurant reviews by users with at least `min_reviews` of them in the city, with that count as `counts`.

    Review text makes up most of the data, so it is excluded from these joins; `build_city_splits` adds it later.
    """
    ratings = reviews.select(
        "review_id", "user_id", "business_id", "stars", "review_date"
    )
    restaurant_ratings = materialise_table(
        filter_restaurant_reviews(ratings, businesses, cities).distinct()
    )
    review_counts = restaurant_ratings.groupBy(*USER).agg(F.expr("count(*) AS counts"))
    active_users = filter_known_users(
        review_counts.filter(F.col("counts") >= min_reviews), reviewers
    )
    return lookup_join(restaurant_ratings, materialise_table(active_users), USER)


def set_aside(active_reviews: DataFrame) -> DataFrame:
    """Return the active users' reviews that have an invalid date or rating, with the rejection reason."""
    classified = active_reviews.select(
        "review_id",
        *VISIT_KEY,
        "stars",
        "review_date",
        split_or_reject_reason().alias("reason")
    )
    return classified.filter(~F.col("reason").isin(*SPLITS))


def filter_valid_ratings(active_reviews: DataFrame) -> DataFrame:
    """Return the active users' reviews that have a valid date and rating, with their assigned split."""
    valid_ratings = (
        active_reviews.withColumn("review_date", parse_review_date())
        .filter("review_date IS NOT NULL")
        .filter(has_valid_stars())
    )
    return valid_ratings.withColumns(
        {
            "split": time_split(F.col("review_date")),
            "stars_review": F.expr("double(stars)"),
        }
    )


def build_city_splits(
    active_reviews: DataFrame, reviews: DataFrame, version_columns: Sequence[str] = ()
) -> DataFrame:
    """Build the splits by joining the valid ratings in `active_reviews` to their review text and votes."""
    return join_review_contents(
        materialise_table(filter_valid_ratings(active_reviews)),
        reviews,
        version_columns,
    ).select(*SPLIT_COLUMNS, *version_columns)


def join_review_contents(
    ratings: DataFrame, reviews: DataFrame, version_columns: Sequence[str] = ()
) -> DataFrame:
    """Join text and votes from the raw `reviews` onto `ratings` returned by `filter_valid_ratings`.

    Text is never broadcast and is read only when needed: Catalyst eliminates the join if none of its columns
    is used. Reviews bucketed by ID need no shuffle. Otherwise they are shuffled once, after any filter on
    `split` has been pushed down to them and a Bloom filter has dropped reviews from other cities and users.

    If distinct rows of `reviews` share an ID, `version_columns` lists the columns in both DataFrames that identify one.
    """
    # Spark uses a bucketed join only if the bucket columns cover all join keys.
    join_keys = (
        ["review_id", *version_columns]
        if is_bucketed(reviews, "review_id")
        else ["review_id", "split", *version_columns]
    )
    year = F.substring("review_date", 1, 4).try_cast("int")
    contents = reviews.withColumn("split", year_split(year)).selectExpr(
        *join_keys, "text", *REVIEW_VOTES
    )
    filtered_contents = bloom_semi_join(contents, ratings, "review_id").dropDuplicates(
        join_keys
    )
    return ratings.join(filtered_contents.hint("merge"), join_keys, "left")


def filter_train_rows(splits: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return splits.filter("split = 'train'")


def filter_warm_rows(
    splits: DataFrame, held_out: Sequence[str] = ("val", "test")
) -> DataFrame:
    """Return held-out rows whose user and business each appear in their city's training split."""
    train = filter_train_rows(splits)
    return semi_join(
        semi_join(splits.filter(F.col("split").isin(*held_out)), train, USER),
        train,
        BUSINESS_KEY,
    )


def first_review_value(value: Column | str) -> Column:
    """Return an aggregate that takes `value` from the group's earliest review, breaking ties by lowest review_id."""
    return F.min_by(value, F.struct("review_date", "review_id"))


def thin_by_categories(splits: DataFrame) -> DataFrame:
    """Keep the earliest review per city, split and category list, counting the others as `n_dropped`."""
    group_keys = ["city", "split", "categories"]
    non_key_struct = F.struct(
        *(column for column in splits.columns if column not in group_keys)
    )
    return (
        splits.groupBy(*group_keys)
        .agg(
            first_review_value(non_key_struct).alias("kept"),
            F.expr("count(*) - 1 AS n_dropped"),
        )
        .select(*group_keys, "kept.*", "n_dropped")
    )


def coverage(splits: DataFrame) -> DataFrame:
    """Count warm- and cold-start rows, and the neighbour pairs that warm rows need, per city and held-out split."""
    train = filter_train_rows(splits)
    user_counts = train.groupBy(*USER).agg(F.expr("count(*) AS by_user"))
    business_counts = train.groupBy(*BUSINESS_KEY).agg(
        F.expr("count(*) AS at_business")
    )
    held_out_rows = lookup_join(
        lookup_join(splits.filter("split <> 'train'"), user_counts, USER, "left"),
        business_counts,
        BUSINESS_KEY,
        "left",
    )
    return (
        held_out_rows.fillna(0, ["by_user", "at_business"])
        .groupBy("city", "split")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count_if(by_user > 0 AND at_business > 0) AS n_warm"),
            F.expr("count_if(by_user = 0 AND at_business > 0) AS n_cold_user"),
            F.expr("count_if(by_user > 0 AND at_business = 0) AS n_cold_business"),
            F.expr("count_if(by_user = 0 AND at_business = 0) AS n_cold_both"),
            F.expr("sum(if(by_user > 0, at_business, 0)) AS n_pairs"),
            F.expr("max(if(by_user > 0, at_business, 0)) AS max_candidates"),
        )
    )


def compute_funnel_counts(
    reviews: DataFrame,
    businesses: DataFrame,
    reviewers: DataFrame,
    cities: Sequence[str] = CITIES,
    min_reviews: int = MIN_REVIEWS,
) -> DataFrame:
    """Count the raw review rows for each of the OUTCOMES."""
    distinct_reviews = reviews.groupBy(
        "review_id",
        "user_id",
        "business_id",
        split_or_reject_reason().alias("if_active"),
    ).count()
    business_lookup = businesses.select(
        "business_id",
        "city",
        is_restaurant().alias("serves"),
        F.lit(True).alias("listed"),
    )
    user_lookup = reviewers.select("user_id", F.lit(True).alias("registered"))
    joined = lookup_join(
        distinct_reviews, business_lookup.distinct(), ["business_id"], "left"
    )
    joined = lookup_join(joined, user_lookup.distinct(), ["user_id"], "left")
    reject_reason = (
        F.when(F.col("listed").isNull(), "unknown_business")
        .when(~F.col("city").isin(*cities).eqNullSafe(True), "other_city")
        .when(F.col("registered").isNull(), "unknown_user")
        .when(~F.col("serves").eqNullSafe(True), "not_restaurant")
    )
    # Pre-aggregation leaves only a few rows per user, regardless of their review count.
    user_counts = joined.groupBy(
        *USER, reject_reason.alias("dropped_as"), "if_active"
    ).agg(F.expr("count(*) AS n_reviews"), F.expr("sum(count - 1) AS n_copies"))
    is_active = (
        F.sum("n_reviews").over(Window.partitionBy(*USER, "dropped_as")) >= min_reviews
    )
    outcome = F.coalesce(
        "dropped_as", F.when(is_active, F.col("if_active")), F.lit("inactive_user")
    )
    outcome_sums = [
        F.sum("n_copies"),
        *(
            F.sum(F.when(F.col("outcome") == name, F.col("n_reviews")))
            for name in OUTCOMES[1:]
        ),
    ]
    totals = user_counts.withColumn("outcome", outcome).agg(
        F.map_from_arrays(F.lit(list(OUTCOMES)), F.array(*outcome_sums))
    )
    return (
        totals.toDF("totals")
        .selectExpr("posexplode(totals) AS (position, outcome, n_rows)")
        .selectExpr(
            "outcome", "position + 1 AS stage_no", "coalesce(n_rows, 0) AS n_rows"
        )
    )


def summarise_splits(splits: DataFrame) -> DataFrame:
    """Compute summary statistics for checking that a copy of the splits is complete."""
    return splits.groupBy("city", "split").agg(
        F.expr("count(*) AS n_reviews"),
        F.expr("count(DISTINCT user_id) AS n_users"),
        F.expr("count(DISTINCT business_id) AS n_businesses"),
        F.expr("sum(bigint(stars_review)) AS sum_stars"),
        F.expr("min(review_date) AS first_date"),
        F.expr("max(review_date) AS last_date"),
        F.expr("sum(coalesce(length(text), 0)) AS text_chars"),
    )
