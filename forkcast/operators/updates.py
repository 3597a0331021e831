"""Review versioning and change detection for the city splits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.operators.joins import bloom_semi_join
from forkcast.operators.splits import deduplicate_reviews

# The latest loaded_at takes precedence. Ties prefer an update over an original row, then the highest update_id.
VERSION = "named_struct('loaded_at', loaded_at, 'is_update', update_id IS NOT NULL, 'id', coalesce(update_id, 0))"


def get_original_versions(reviews: DataFrame) -> DataFrame:
    """Deduplicate the originally loaded reviews and add a null update_id."""
    return deduplicate_reviews(reviews).withColumn(
        "update_id", F.lit(None).cast("bigint")
    )


def get_latest_updates(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each review's latest update if it is newer than the stored row or no stored row exists.

    Only ids and load timestamps are read from the stored table.
    """
    latest = updates.groupBy("review_id").agg(
        F.max_by(F.struct(*stored.columns), F.expr(VERSION)).alias("row")
    )
    stored_versions = stored.selectExpr("review_id", f"{VERSION} AS stored_version")
    return (
        latest.select("row.*")
        .join(stored_versions, "review_id", "left")
        .filter(f"stored_version IS NULL OR {VERSION} > stored_version")
        .select(*stored.columns)
    )


def get_affected_users(reviews: DataFrame, merged: DataFrame) -> DataFrame:
    """Return the distinct authors of the updated rows in `merged` and of the original rows they replace."""
    updated = merged.filter("update_id IS NOT NULL").select("review_id", "user_id")
    replaced = reviews.select("review_id", "user_id").join(
        updated, "review_id", "left_semi"
    )
    return replaced.union(updated).select("user_id").distinct()


def hash_texts(df: DataFrame) -> DataFrame:
    """Replace `text` with its SHA-256 hash, which is enough to detect changes and far cheaper to shuffle."""
    return df.withColumn("text", F.unhex(F.sha2("text", 256)))


def restore_texts(hashed: DataFrame, reviews: DataFrame) -> DataFrame:
    """Restore the text that `hash_texts` replaced by joining to `reviews`, which must have one row per review_id."""
    texts = bloom_semi_join(
        reviews.selectExpr("review_id", "text AS whole"),
        hashed.dropna(subset="text"),
        "review_id",
    )
    joined = hashed.join(texts.hint("merge"), "review_id", "left")
    return joined.withColumn("text", F.when(F.isnotnull("text"), F.col("whole"))).drop(
        "whole"
    )


def compare_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the latest row for each review in `old` or `new`, with its status: added, removed, changed or kept."""
    row = F.struct(*new.columns)
    before = old.select("review_id", row.alias("old"))
    after = new.select("review_id", row.alias("new"))
    joined = before.join(after, "review_id", "full")
    status = (
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' "
        "WHEN old <=> new THEN 'kept' ELSE 'changed' END"
    )
    return joined.selectExpr(f"{status} AS status", "coalesce(new, old) AS row").select(
        "status", "row.*"
    )


def compute_split_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the changes from the `old` to the `new` splits. Deletes are tombstones with only id, city and split."""
    is_upsert = F.col("status") != "removed"
    masked_columns = {
        name: F.when(is_upsert, F.col(name))
        for name in new.drop("review_id", "city", "split").columns
    }
    return (
        compare_rows(old, new)
        .filter("status != 'kept'")
        .withColumns(masked_columns)
        .drop("status")
    )
