"""Jobs that prepare, export and audit the city splits."""

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.operators import exploration, splits
from forkcast.operators.corpus import CORPUS_CITY
from forkcast.operators.joins import lookup_join, union_all
from forkcast.operators.ordering import add_row_numbers
from forkcast.operators.splits import CITIES, MIN_REVIEWS
from forkcast.plans.shared import RAW_TABLES, load_splits, splits_table
from forkcast.session import run_concurrently
from forkcast.sources.buckets import write_bucketed
from forkcast.sources.inputs import Inputs
from forkcast.sources.outputs import Outputs, Table
from forkcast.sources.schemas import to_ddl

CITY_REVIEWS_SCHEMA = (
    "review_id bigint, business_id string, business_name string, user_id string, user_name string, "
    "business_stars double, business_review_count int, categories string, stars_review int, review_date string, "
    "text string, useful_review int, funny_review int, cool_review int, friends string"
)


def split_files(outputs: Outputs, traced: bool = False) -> Table:
    """Return the CSV splits table, partitioned by city and split. If `traced`, include the source `record_no`."""
    id_columns = {"row_no": "bigint", "review_id": "bigint"} | (
        {"record_no": "bigint"} if traced else {}
    )
    schema = to_ddl(id_columns | splits.SPLIT_COLUMNS)
    return outputs.table(
        "split_files", schema=schema, file_format="csv", partition_by=("city", "split")
    )


def write_split_files(outputs: Outputs, splits_df: DataFrame) -> DataFrame:
    """Write `split_files` with a header and a leading `row_no`, then read it back and drop `row_no`."""
    numbered_df = add_row_numbers(splits_df, ["city", "split"], ["review_id"], "row_no")
    return (
        split_files(outputs, traced="record_no" in splits_df.columns)
        .replace(numbered_df)
        .drop("row_no")
    )


def bucket_input_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_buckets: int | None = None,
) -> DataFrame:
    """Copy the input tables, bucketing reviews by `review_id` so later jobs can join review text without shuffling it.

    `output_dir` becomes an equivalent input directory and must not already contain the tables. `n_buckets` defaults
    to the number of shuffle partitions. Returns the row and file counts of each non-empty table.
    """
    source = Inputs(spark, data_dir).require("reviews")
    target = Inputs(spark, Outputs(spark, output_dir).path)
    n_buckets = n_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def copy_table(name: str) -> DataFrame:
        if name == "reviews":
            write_bucketed(source.reviews, target.path(name), "review_id", n_buckets)
        else:
            source.read(name).write.parquet(target.path(name))
        rows_per_file = (
            target.read(name)
            .groupBy(F.lit(name).alias("table_name"), F.input_file_name())
            .count()
        )
        return rows_per_file.groupBy("table_name").agg(
            F.expr("sum(count) AS n_rows"), F.expr("count(*) AS n_files")
        )

    return union_all(
        run_concurrently(
            spark, (functools.partial(copy_table, name) for name in source.present())
        )
    )


def prepare_city_splits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cities: Sequence[str] = CITIES,
    min_reviews: int = MIN_REVIEWS,
) -> DataFrame:
    """Split the restaurant reviews of each city's active users by year into train, val and test.

    Writes `splits`, partitioned by city and split, and `set_aside`, which holds those users' reviews with an
    invalid date or rating, along with the rejection reason.
    """
    inputs = Inputs(spark, data_dir).require(*RAW_TABLES)
    outputs = Outputs(spark, output_dir)
    active = splits.filter_active_user_reviews(
        inputs.reviews, inputs.businesses, inputs.reviewers, cities, min_reviews
    )
    writes = [
        lambda: splits_table(outputs).replace(
            splits.build_city_splits(active, inputs.reviews)
        ),
        lambda: outputs.write("set_aside", splits.set_aside(active)),
    ]
    return run_concurrently(spark, writes)[0]


def split_files_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cities: Sequence[str] = CITIES,
) -> DataFrame:
    """Export the splits as CSV, read them back, and return summary statistics for each split.

    Writes `split_files`, partitioned by city and split, with a header and a leading row number.
    """
    splits_df = load_splits(Inputs(spark, data_dir), cities)
    return splits.summarise_splits(
        write_split_files(Outputs(spark, output_dir), splits_df)
    )


def export_city_review_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    city: str = CORPUS_CITY,
) -> DataFrame:
    """Export one city's reviews with business and user details as CSV, and return the rows read back from it.

    Writes `city_reviews` and the `repeated_businesses` report.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    listings = inputs.businesses.filter(F.col("city") == city)
    outputs.report("repeated_businesses", exploration.repeated_businesses(listings))

    businesses = listings.withColumnsRenamed(
        {"stars": "business_stars", "review_count": "business_review_count"}
    )
    reviews = splits.deduplicate_reviews(
        lookup_join(inputs.reviews, businesses.distinct(), ["business_id"])
    )
    # Friend lists can be very large, so join them last to avoid shuffling a copy per review.
    joined = lookup_join(
        reviews,
        inputs.reviewers.select("user_id", "user_name", "friends").distinct(),
        ["user_id"],
    )
    renamed = joined.selectExpr("*", "stars AS stars_review", *splits.REVIEW_VOTES)
    return outputs.write(
        "city_reviews", renamed, schema=CITY_REVIEWS_SCHEMA, file_format="csv"
    )


def preparation_funnel(
    spark: SparkSession,
    data_dir: str,
    cities: Sequence[str] = CITIES,
    min_reviews: int = MIN_REVIEWS,
) -> DataFrame:
    """Count raw review rows by outcome: the filter that drops them or the split they are assigned to."""
    inputs = Inputs(spark, data_dir)
    return splits.compute_funnel_counts(
        inputs.reviews, inputs.businesses, inputs.reviewers, cities, min_reviews
    )


def warm_holdout(
    spark: SparkSession, data_dir: str, cities: Sequence[str] = CITIES
) -> DataFrame:
    """Return the validation and test reviews whose user and business both appear in the training split."""
    return splits.filter_warm_rows(load_splits(Inputs(spark, data_dir), cities)).select(
        *splits.RATING_COLUMNS
    )


def holdout_coverage(
    spark: SparkSession, data_dir: str, cities: Sequence[str] = CITIES
) -> DataFrame:
    """Count the warm and cold-start holdout reviews, and the candidate neighbour pairs for the warm reviews."""
    return splits.coverage(load_splits(Inputs(spark, data_dir), cities))


def thin_by_categories(
    spark: SparkSession, data_dir: str, cities: Sequence[str] = CITIES
) -> DataFrame:
    """Deduplicate each split by category list, keeping the earliest review."""
    splits_df = load_splits(Inputs(spark, data_dir), cities)
    return splits.thin_by_categories(
        splits_df.select(*splits.RATING_COLUMNS, "categories")
    )
