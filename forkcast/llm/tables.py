"""Training corpus tables and the helper columns that operators add to them."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
TEXT_BYTES_AT_ONCE = 1 << 22


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, repartitioning only if it has fewer files than there are cores."""
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    n_cores = spark.sparkContext.defaultParallelism
    return df.repartition(n_cores) if len(df.inputFiles()) < n_cores else df


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(name), F.lit(""))


def iter_bounded_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about TEXT_BYTES_AT_ONCE bytes of `text`."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // TEXT_BYTES_AT_ONCE
        )
        _, starts, sizes = np.unique(slice_ids, return_index=True, return_counts=True)
        yield from (batch.slice(start, size) for start, size in zip(starts, sizes))


def document_key() -> Column:
    """Build a key that identifies a document even if `doc_id` is null or reused. Duplicate rows share a key."""
    return F.concat_ws(":", "doc_id", F.xxhash64("text"))


def filter_documents(
    docs: DataFrame, filter_results: DataFrame, once: bool = False
) -> DataFrame:
    """Return the rows of `docs` whose `document_key` is marked `kept` in `filter_results`, deduplicated if `once`."""
    key_col = unique_column_name(docs, "document_key")
    kept_keys = filter_results.filter("kept").select(
        F.col("document_key").alias(key_col)
    )
    filtered = docs.withColumn(key_col, document_key()).join(
        kept_keys, key_col, "left_semi"
    )
    return (filtered.dropDuplicates([key_col]) if once else filtered).drop(key_col)
