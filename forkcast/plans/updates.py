"""Jobs that incrementally update the stored reviews and splits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.operators import updates
from forkcast.operators.joins import bloom_semi_join, lookup_join
from forkcast.operators.splits import (
    CITIES,
    filter_active_user_reviews,
    build_city_splits,
)
from forkcast.plans.shared import load_splits, splits_table
from forkcast.session import run_concurrently
from forkcast.sources.inputs import Inputs
from forkcast.sources.outputs import Outputs
from forkcast.sources.scratch import materialise_table


def merge_review_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert newer review versions and late-arriving reviews into the stored `reviews` table.

    The first run creates the table. Later runs atomically write only rows that are new or supersede a stored version.
    """
    inputs = Inputs(spark, data_dir)
    table = Outputs(spark, output_dir).table("reviews", key=["review_id"])
    stored = table.read_or_build(lambda: updates.get_original_versions(inputs.reviews))
    table.upsert(updates.get_latest_updates(stored, inputs.review_updates))
    return table.read()


def refresh_city_splits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cities: Sequence[str] = CITIES,
) -> DataFrame:
    """Incrementally refresh the stored `splits` from the review updates and return each row's change status.

    Builds the splits first if they do not exist. Updates are merged into the stored `reviews`, so they may arrive in
    batches and out of order. A row depends only on its author's reviews, so only users affected by an update, tracked
    in `refreshed_users`, are recomputed. Users who cross the activity threshold have all their reviews added or
    removed. Only changed rows are written, atomically; read the result with `shared.splits_table`. Statuses are
    relative to the splits before any update, so reruns return the same report. Review text is compared by hash and
    fetched only for the rows being written.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    table = splits_table(outputs)
    users_table = outputs.table("refreshed_users", schema="user_id string")
    actions = [
        lambda: table.read_or_build(lambda: load_splits(inputs, cities)),
        lambda: merge_review_updates(spark, data_dir, outputs.path),
    ]
    stored, merged = run_concurrently(spark, actions)
    # Keep previously refreshed users, even if a later update means the triggering review is no longer theirs.
    users = users_table.replace(
        updates.get_affected_users(inputs.reviews, merged)
        .union(users_table.read())
        .distinct()
    )

    def filter_affected_rows(df: DataFrame) -> DataFrame:
        return lookup_join(
            updates.hash_texts(bloom_semi_join(df, users, "user_id")),
            users,
            ["user_id"],
        )

    def rebuild(reviews: DataFrame) -> DataFrame:
        affected = materialise_table(filter_affected_rows(reviews))
        return build_city_splits(
            filter_active_user_reviews(
                affected, inputs.businesses, inputs.reviewers, cities
            ),
            affected,
        )

    before, after = run_concurrently(
        spark,
        [lambda: rebuild(inputs.reviews), lambda: materialise_table(rebuild(merged))],
    )
    changes = materialise_table(
        updates.compute_split_changes(filter_affected_rows(stored), after)
    )
    table.upsert(updates.restore_texts(changes, merged))

    unaffected = lookup_join(stored, users, ["user_id"], "left_anti")
    statuses = updates.compare_rows(before, after).unionByName(
        unaffected.withColumn("status", F.lit("kept"))
    )
    return statuses.select(
        "review_id", "status", "city", "split", "user_id", "stars_review", "counts"
    )
