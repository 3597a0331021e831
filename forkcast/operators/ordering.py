"""Ranking and running totals over groups too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkcast.sources.scratch import materialise


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group running total, including the current row, for each named expression in `totals`.

    A window partitioned by group would process each group in one task. Instead, rows are range-partitioned,
    summed within each partition, and offset by the totals of the preceding partitions. `order_cols` must be
    unique within a group, and `group_cols` must not contain nulls.
    """
    partitioned = materialise(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    partition_keys = [*group_cols, "_range"]
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select(
            *partition_keys,
            *(
                F.zeroifnull(F.sum(name).over(preceding_window)).alias(f"_{name}")
                for name in totals
            ),
        )
    )
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = (
        (F.col(f"_{name}") + F.sum(value).over(running_window)).alias(name)
        for name, value in totals.items()
    )
    return partitioned.join(partition_offsets, partition_keys).select(
        *df.columns, *running_totals
    )


def add_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add consecutive zero-based row numbers within each group."""
    return add_running_totals(
        df, group_cols, order_cols, {output_col: F.lit(1)}
    ).withColumn(output_col, F.col(output_col) - 1)


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with their one-based row number as `place`.

    Spark applies the limit before the shuffle, so each task emits at most `k` rows per group.
    """
    if not group_cols:
        df = df.orderBy(*order_cols).limit(k)
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn("place", row_number).filter(F.col("place") <= k)
