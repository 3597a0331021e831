"""Split a few large groups, such as cities, into evenly distributed batches of rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql import functions as F

from forkcast.sources.scratch import materialise_partitioned


def batch_number(
    group_column: str, n_batches: Mapping[str, int], *hash_columns: Column | str
) -> Column:
    """Hash each row into one of its group's batches. Batches are numbered from 0 across all groups."""
    number = F.when(F.lit(False), None)
    offset = 0
    for group, batch_count in sorted(n_batches.items()):
        number = number.when(
            F.col(group_column) == group,
            F.pmod(F.xxhash64(*hash_columns), batch_count) + offset,
        )
        offset += batch_count
    return number.cast("int")


def group_by_batch(
    df: DataFrame, number: str, n_batches: Mapping[str, int]
) -> GroupedData:
    """Group by batch number, assigning batches to partitions round-robin because hashing would leave cores idle."""
    return (
        with_fresh_column_ids(df)
        .repartitionById(_n_partitions(df, n_batches), number)
        .groupBy(number)
    )


class StoredBatches:
    """Rows partitioned once by batch `number` and materialised on shared storage for reuse in cogroups."""

    def __init__(self, df: DataFrame, number: str, n_batches: Mapping[str, int]):
        self.n_batches = n_batches
        self._number = number
        self._n_partitions = _n_partitions(df, n_batches)
        # Catalyst removes same-name aliases, so a checkpoint would lose any partitioning based on one.
        # Partitioning would also be lost in a query with other stored batches that share the same expression ids.
        keyed_df = with_fresh_column_ids(df).withColumn("_stored_batch", F.col(number))
        partitioned_df = keyed_df.repartitionById(self._n_partitions, "_stored_batch")
        self.rows = materialise_partitioned(
            partitioned_df.sortWithinPartitions("_stored_batch")
        )

    def cogroup(
        self, other: DataFrame, condition: Column | str = "true"
    ) -> PandasCogroupedOps:
        """Cogroup the stored rows matching `condition` with `other` by batch number. Only `other` is shuffled."""
        grouped = (
            with_fresh_column_ids(other)
            .repartitionById(self._n_partitions, self._number)
            .groupBy(self._number)
        )
        return (
            with_fresh_column_ids(self.rows.where(condition))
            .groupBy("_stored_batch")
            .cogroup(grouped)
        )


def with_fresh_column_ids(df: DataFrame) -> DataFrame:
    """Assign new expression ids to all columns, since Spark cannot cogroup two DataFrames that share any."""
    return df.toDF(*df.columns)


def _n_partitions(df: DataFrame, n_batches: Mapping[str, int]) -> int:
    spark = df.sparkSession
    max_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        4 * spark.sparkContext.defaultParallelism,
    )
    return max(1, min(sum(n_batches.values()), max_partitions))
