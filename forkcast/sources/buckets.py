"""Parquet tables bucketed by a key, so that joins and aggregations on that key avoid shuffling the table.

Spark tracks bucketing only in its catalog. Here the bucket spec is stored in the name of an empty marker file in the
table directory, and catalog entries exist only for the duration of a call, so any session can read the directory.
"""

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from forkcast.sources.files import matching, resolve_path

BUCKET_MARKER = "_buckets"


def write_bucketed(df: DataFrame, path: str, key: str, n_buckets: int) -> None:
    """Write `df` to a new directory, one file per bucket. The table is read as unbucketed until the write completes."""
    spark = df.sparkSession
    file_system, table_dir = resolve_path(spark, path)
    if file_system.exists(table_dir):
        raise FileExistsError(f"{path} already exists")
    writer = (
        df.repartition(n_buckets, key)
        .write.format("parquet")
        .bucketBy(n_buckets, key)
        .sortBy(key)
    )
    with _temp_table_name(spark) as name:
        writer.saveAsTable(name, path=file_system.makeQualified(table_dir).toString())
    file_system.create(
        resolve_path(spark, f"{path}/{BUCKET_MARKER}-{key}-{n_buckets}")[1]
    ).close()


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, preserving its bucketing if it was written by `write_bucketed`."""
    markers = matching(spark, f"{path}/{BUCKET_MARKER}-*")
    if len(markers) != 1:
        return spark.read.schema(schema).parquet(path)
    table_dir, marker = markers[0].rsplit("/", 1)
    _, key, n_buckets = marker.split("-")
    location = table_dir.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as name:
        bucket_spec = f"CLUSTERED BY (`{key}`) INTO {int(n_buckets)} BUCKETS"
        spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        return spark.table(name).withMetadata(key, {BUCKET_MARKER: int(n_buckets)})


def is_bucketed(df: DataFrame, key: str) -> bool:
    """Return whether the `key` column comes from a table bucketed by that column."""
    return BUCKET_MARKER in df.schema[key].metadata


@contextlib.contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit. Its data files are not deleted."""
    name = f"buckets_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
