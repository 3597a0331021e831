"""Top-k unrated businesses per user by the dot product of latent factors, without scoring every pair.

A score is bounded by the product of the two factor norms. Businesses are therefore bucketed by descending
norm (the `shelf` column), and buckets are scanned in order until no remaining business could enter the
user's top k (Teflioudi, Gemulla and Mykytiuk, 2015). The results are exact.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.functions import vectors
from forkcast.functions.matrices import top_k_per_row, to_matrix
from forkcast.operators.batching import with_fresh_column_ids
from forkcast.operators.joins import lookup_join, union_all
from forkcast.operators.ordering import add_row_numbers, top_k
from forkcast.operators.splits import BUSINESS_KEY, USER
from forkcast.sources.scratch import materialise_table

BUSINESSES_PER_BUCKET = 2048
USERS_PER_BLOCK = 16_384
USER_BATCH_SIZE = 1024
BUCKET_GROWTH_FACTOR = 4


def recommend_top_k_unrated(
    factors: DataFrame,
    train: DataFrame,
    k: int,
    shelf_size: int = BUSINESSES_PER_BUCKET,
) -> DataFrame:
    """Return each user's `k` highest-scoring businesses in their city, excluding those they have rated."""
    with_norms = factors.withColumn("length", vectors.length("factors"))
    users = with_norms.filter("side = 'user'").selectExpr(
        "city", "item AS user_id", "factors", "length"
    )
    users = users.withColumn("floor", F.lit(-np.inf))
    businesses = with_norms.filter("side = 'business'").selectExpr(
        "city", "item AS business_id", "factors", "length"
    )
    bucketed = _assign_buckets(businesses, shelf_size)
    rated = (
        lookup_join(
            train.select(*USER, "business_id"),
            bucketed.select(*BUSINESS_KEY, "shelf", "slot"),
            BUSINESS_KEY,
        )
        .groupBy(*USER, "shelf")
        .agg(F.expr("collect_set(slot) AS rated_slots"))
    )

    previous_results, bucket_range = [], range(1)
    while True:
        scores = union_all(
            [*previous_results, _score_buckets(users, bucketed, rated, bucket_range, k)]
        )
        recommendations = materialise_table(
            top_k(scores, USER, [F.desc("score"), "business_id"], k)
        )
        users = _filter_pending_users(
            users,
            recommendations.filter(F.col("place") == k),
            bucketed,
            bucket_range.stop,
        )
        if users.isEmpty():
            return recommendations
        previous_results = [recommendations.drop("place")]
        bucket_range = range(
            bucket_range.stop, bucket_range.stop * BUCKET_GROWTH_FACTOR
        )


def _assign_buckets(businesses: DataFrame, shelf_size: int) -> DataFrame:
    numbered = add_row_numbers(
        businesses, ["city"], [F.desc("length"), "business_id"], "number"
    )
    return materialise_table(
        numbered.selectExpr(
            "*", f"number div {shelf_size} AS shelf", f"number % {shelf_size} AS slot"
        )
    )


def _filter_pending_users(
    users: DataFrame, kth_scores: DataFrame, bucketed: DataFrame, next_bucket: int
) -> DataFrame:
    """Return users whose top k is incomplete or could improve given the largest remaining norm, updating `floor`."""
    max_remaining_norms = bucketed.filter(
        f"shelf = {next_bucket} AND slot = 0"
    ).selectExpr("city", "length AS longest")
    joined = lookup_join(users, max_remaining_norms, ["city"]).join(
        kth_scores.select(*USER, "score"), list(USER), "left"
    )
    pending_users = joined.filter("score IS NULL OR score < length * longest")
    return materialise_table(
        pending_users.withColumn("floor", F.coalesce("score", "floor")).select(
            *users.columns
        )
    )


def _score_buckets(
    users: DataFrame, bucketed: DataFrame, rated: DataFrame, bucket_range: range, k: int
) -> DataFrame:
    """Return each user's top `k` unrated businesses per bucket, scoring one user block against one bucket at a time.

    Scores below a user's `floor`, their current k-th best score, are filtered out within the task.
    """
    candidates = bucketed.filter(
        F.col("shelf").between(bucket_range.start, bucket_range.stop - 1)
    )
    block_counts = users.groupBy("city").agg(
        F.expr(f"ceil(count(*) / {USERS_PER_BLOCK}) AS n_blocks")
    )
    city_bounds = block_counts.join(
        candidates.groupBy("city").agg(F.expr("max(shelf) AS last_shelf")), "city"
    )
    replicated_users = lookup_join(users, city_bounds, ["city"]).selectExpr(
        *USER,
        "factors",
        "floor",
        "pmod(xxhash64(user_id), n_blocks) AS block",
        f"explode(sequence({bucket_range.start}L, last_shelf)) AS shelf",
    )
    replicated_businesses = lookup_join(candidates, city_bounds, ["city"]).selectExpr(
        *BUSINESS_KEY,
        "factors",
        "shelf",
        "slot",
        "explode(sequence(0L, n_blocks - 1)) AS block",
    )
    group_keys = ("city", "shelf", "block")
    users_with_rated = replicated_users.join(rated, [*USER, "shelf"], "left")
    schema = "city string, user_id string, business_id string, score double"
    return (
        users_with_rated.groupBy(*group_keys)
        .cogroup(with_fresh_column_ids(replicated_businesses).groupBy(*group_keys))
        .applyInArrow(_make_bucket_scorer(k), schema)
    )


def _make_bucket_scorer(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def score_user_batch(users: pa.Table, bucket: pa.Table) -> pa.Table:
        business_factors = to_matrix(bucket["factors"])
        thresholds = users["floor"].to_numpy()
        scores = (
            to_matrix(users["factors"]).reshape(-1, business_factors.shape[1])
            @ business_factors.T
        )
        rated_slots = users["rated_slots"].combine_chunks()
        scores[
            pc.list_parent_indices(rated_slots).to_numpy(),
            rated_slots.flatten().to_numpy(),
        ] = -np.inf
        candidate_rows = np.flatnonzero(scores.max(axis=1) >= thresholds)
        rows, slots = top_k_per_row(scores[candidate_rows], k)
        meets_threshold = (
            scores[candidate_rows[rows], slots] >= thresholds[candidate_rows[rows]]
        )
        rows = candidate_rows[rows[meets_threshold]]
        slots = slots[meets_threshold]
        pairs = (
            users.select(USER)
            .take(rows)
            .append_column("business_id", bucket["business_id"].take(slots))
        )
        return pairs.append_column("score", pa.array(scores[rows, slots])).filter(
            pc.field("score") > -np.inf
        )

    def score_bucket(users: pa.Table, bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("slot")
        batch_indices = np.array_split(
            np.arange(len(users)), len(users) // USER_BATCH_SIZE + 1
        )
        return pa.concat_tables(
            score_user_batch(users.take(indices), bucket) for indices in batch_indices
        )

    return score_bucket
