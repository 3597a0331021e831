"""Join helpers that keep partitions balanced when join keys are skewed."""

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.sources.scratch import materialise_table

BLOOM_WORD_BITS = 20
BLOOM_BITS_PER_KEY = 3


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to a lookup table with one row per key.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small at runtime, and otherwise splits
    skewed partitions. Splitting requires a dedicated shuffle on both sides of the join and no downstream
    dependency on its partitioning. An aggregation on the same keys directly before or after would prevent that,
    so a hash of the keys is added as an extra join key that no other operator shares.
    """
    key_hash = F.xxhash64(*keys)
    left = df.withColumn("_key_hash", key_hash)
    right = lookup_df.withColumn("_key_hash", key_hash)
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def semi_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys exist in `lookup_df`. Duplicate lookup keys do not duplicate rows."""
    return lookup_join(df, lookup_df.select(*keys).distinct(), keys)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return functools.reduce(lambda left, right: left.unionByName(right), dfs)


def bloom_semi_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Keep all rows whose `key` is in `lookup_df`, plus some false positives, without shuffling `df`.

    Uses a blocked Bloom filter of at most 2 ** BLOOM_WORD_BITS rows of two integers, regardless of the key count,
    so it can be broadcast. Above roughly 50 million keys the filter saturates and nearly all rows pass.
    """
    return _bloom_join(df, lookup_df, key, "left_semi")


def bloom_anti_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return exactly the rows that `bloom_semi_join` drops, also without shuffling `df`."""
    return _bloom_join(df, lookup_df, key, "left_anti")


def _bloom_join(df: DataFrame, lookup_df: DataFrame, key: str, how: str) -> DataFrame:
    key_hash = F.xxhash64(key)
    word_idx = F.shiftrightunsigned(key_hash, 64 - BLOOM_WORD_BITS)
    bit_positions = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(BLOOM_BITS_PER_KEY)
    )
    single_bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    bitmask = functools.reduce(lambda left, right: left.bitwiseOR(right), single_bits)
    bloom_filter = lookup_df.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    probe_df = df.withColumns({"_own_word": word_idx, "_own_bits": bitmask})
    join_condition = F.expr("_own_word = _word AND _own_bits & _bits = _own_bits")
    return probe_df.join(F.broadcast(bloom_filter), join_condition, how).drop(
        "_own_word", "_own_bits"
    )


def cross_join_requests(
    df: DataFrame, requests: DataFrame, spread_by: str = "review_id"
) -> DataFrame:
    """Cross join `df` with `requests`, for jobs that produce one result per request and row.

    Rows are hashed into buckets and the requests are replicated to each bucket. Spark broadcasts the replicated
    requests if they are small at runtime, and otherwise shuffles by bucket. Either way, `df` is scanned once.
    """
    n_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    replicated = materialise_table(
        requests.withColumn(
            "_bucket", F.expr(f"explode(sequence(0L, {n_buckets - 1}L))")
        )
    )
    bucketed = df.withColumn("_bucket", F.pmod(F.xxhash64(spread_by), n_buckets))
    return bucketed.join(replicated, "_bucket").drop("_bucket")
