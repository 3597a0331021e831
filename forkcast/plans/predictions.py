"""Row-level rating predictions and error metrics for each predictor. These jobs do not write output.

If `splits_dir` is set, the jobs read the output of `prepare_city_splits` instead of recomputing the splits.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.functions.reviews import relative_error
from forkcast.operators import metrics, neighbours, ratings, sampling
from forkcast.operators.joins import lookup_join, union_all
from forkcast.operators.neighbours import Neighbourhoods
from forkcast.operators.splits import (
    BUSINESS_KEY,
    CITIES,
    filter_train_rows,
    filter_warm_rows,
)
from forkcast.plans.shared import load_packed_tfidf, load_splits
from forkcast.session import run_concurrently
from forkcast.sources.inputs import Inputs
from forkcast.sources.scratch import materialise_table

TOP_COLUMNS = (
    "review_id",
    "city",
    "stars_review",
    "baseline",
    "n_candidates",
    "n_kept",
    "prediction",
)
WEIGHTED_COLUMNS = (
    "review_id",
    "city",
    "stars_review",
    "baseline",
    "n_candidates",
    "weight_sum",
    "prediction",
)


def neighbour_offsets(
    spark: SparkSession,
    data_dir: str,
    cities: Sequence[str] = CITIES,
    splits_dir: str | None = None,
) -> DataFrame:
    """Compute the offset of each user's first rating of a restaurant from their mean rating."""
    return ratings.rating_offsets(
        filter_train_rows(load_splits(Inputs(spark, data_dir), cities, splits_dir))
    )


def neighbour_similarity(
    spark: SparkSession,
    data_dir: str,
    cities: Sequence[str] = CITIES,
    splits_dir: str | None = None,
) -> DataFrame:
    """Explain text-based predictions: list each test review's candidates with their similarity and selection flag."""
    inputs = Inputs(spark, data_dir)
    splits = load_splits(inputs, cities, splits_dir)
    vectors = load_packed_tfidf(inputs, splits, "text")
    return neighbours.rank_candidates(
        filter_warm_rows(splits, ["test"]), filter_train_rows(splits), vectors
    )


def predict_baseline(
    spark: SparkSession,
    data_dir: str,
    cities: Sequence[str] = CITIES,
    splits_dir: str | None = None,
) -> DataFrame:
    """Predict each validation and test rating as the user's average training rating."""
    baselines = ratings.compute_baselines(
        load_splits(Inputs(spark, data_dir), cities, splits_dir), ["val", "test"]
    )
    error = relative_error("baseline").alias("relative_error")
    return baselines.select(
        "review_id", "city", "split", "stars_review", "n_train", "baseline", error
    )


def predict_neighbours_text(
    spark: SparkSession,
    data_dir: str,
    cities: Sequence[str] = CITIES,
    splits_dir: str | None = None,
) -> DataFrame:
    """Predict each test rating from the top 20% of the restaurant's previous reviewers by text similarity."""
    neighbourhoods, vectors = _load_layout_and_vectors(
        Inputs(spark, data_dir), cities, "text", splits_dir
    )
    return neighbourhoods.top_neighbours(vectors).select(*TOP_COLUMNS)


def predict_neighbours_categories(
    spark: SparkSession,
    data_dir: str,
    cities: Sequence[str] = CITIES,
    splits_dir: str | None = None,
) -> DataFrame:
    """Predict each test rating from the top 20% of the restaurant's previous reviewers by category similarity."""
    neighbourhoods, vectors = _load_layout_and_vectors(
        Inputs(spark, data_dir), cities, "categories", splits_dir
    )
    return neighbourhoods.top_neighbours(vectors).select(*TOP_COLUMNS)


def predict_weighted_text(
    spark: SparkSession,
    data_dir: str,
    cities: Sequence[str] = CITIES,
    splits_dir: str | None = None,
) -> DataFrame:
    """Predict each test rating from all the restaurant's previous reviewers, weighted by text similarity."""
    neighbourhoods, vectors = _load_layout_and_vectors(
        Inputs(spark, data_dir), cities, "text", splits_dir
    )
    return neighbourhoods.weighted(vectors).select(*WEIGHTED_COLUMNS)


def predict_weighted_as_written(
    spark: SparkSession,
    data_dir: str,
    cities: Sequence[str] = CITIES,
    splits_dir: str | None = None,
) -> DataFrame:
    """Predict with the legacy weighted formula, which ignores similarity, for comparison with earlier results."""
    splits = load_splits(Inputs(spark, data_dir), cities, splits_dir)
    predictions = ratings.predict_uncentred(
        ratings.compute_baselines(splits), filter_train_rows(splits)
    )
    return predictions.select(
        "review_id", "city", "stars_review", "baseline", "shift", "prediction"
    )


def approx_neighbour_prediction(
    spark: SparkSession,
    data_dir: str,
    cities: Sequence[str] = CITIES,
    max_error: float = 0.2,
    splits_dir: str | None = None,
) -> DataFrame:
    """Approximate `predict_neighbours_text` to within `max_error` stars, using fewer passes for popular restaurants."""
    neighbourhoods, vectors = _load_layout_and_vectors(
        Inputs(spark, data_dir), cities, "text", splits_dir
    )
    estimates = neighbourhoods.top_neighbours(vectors, max_error=max_error)
    return estimates.select(
        "review_id", "city", "baseline", "n_candidates", "prediction"
    )


def rating_error_report(
    spark: SparkSession,
    data_dir: str,
    cities: Sequence[str] = CITIES,
    splits_dir: str | None = None,
) -> DataFrame:
    """Compare the user-mean, business-mean and both neighbour predictors on the validation and test reviews."""
    inputs = Inputs(spark, data_dir)
    splits = load_splits(inputs, cities, splits_dir)
    tasks = [
        lambda: Neighbourhoods.of_splits(splits, ["val", "test"]),
        lambda: load_packed_tfidf(inputs, splits, "text"),
    ]
    neighbourhoods, vectors = run_concurrently(spark, tasks)
    with_means = lookup_join(
        neighbourhoods.rows,
        ratings.business_means(filter_train_rows(splits)),
        BUSINESS_KEY,
    )
    predictors = {
        "user_mean": neighbourhoods.rows.withColumn("prediction", F.col("baseline")),
        "business_mean": with_means.withColumn("prediction", F.col("business_mean")),
        "top_neighbours": neighbourhoods.top_neighbours(vectors),
        "weighted_neighbours": neighbourhoods.weighted(vectors),
    }
    predictions = union_all(
        df.select(
            "city",
            "split",
            F.lit(name).alias("predictor"),
            "stars_review",
            "prediction",
        )
        for name, df in predictors.items()
    )
    return metrics.rating_errors(predictions, ["city", "split", "predictor"])


def bootstrap_samples(
    spark: SparkSession,
    data_dir: str,
    cities: Sequence[str] = CITIES,
    n_samples: int = 10,
    share: float = 0.8,
    size: int | None = None,
    seed: int = 0,
    splits_dir: str | None = None,
) -> DataFrame:
    """Resample each city's warm-start test reviews with replacement, drawing a fraction (`share`) or a fixed `size`."""
    splits = load_splits(Inputs(spark, data_dir), cities, splits_dir)
    test_reviews = materialise_table(
        filter_warm_rows(splits, ["test"]).select("city", "review_id")
    )
    return sampling.resample(
        test_reviews, sampling.Resampling(n_samples, share, size, seed)
    )


def _load_layout_and_vectors(
    inputs: Inputs, cities: Sequence[str], source: str, splits_dir: str | None = None
) -> tuple[Neighbourhoods, DataFrame]:
    splits = load_splits(inputs, cities, splits_dir)
    tasks = [
        lambda: Neighbourhoods.of_splits(splits),
        lambda: load_packed_tfidf(inputs, splits, source),
    ]
    return tuple(run_concurrently(inputs.spark, tasks))
