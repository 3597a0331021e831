"""Quantize embeddings to integers, so that scores and ties are reproducible across machines and summation orders."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.functions.matrices import expand_ranges

# Partial sums of an inner product are bounded by the product of the two norms. Below these limits, they are exact
# in int64 and float64 respectively.
MAX_SQUARED_NORM = 9e18
MAX_EXACT_IN_DOUBLE = 9e15


def quantize_embeddings(
    embeddings: DataFrame, scale: int, *extra_cols: str
) -> DataFrame:
    """Return one row per id: `vec_id`, `vector` with floor(`scale` * x) for each x in `embedding`, and `extra_cols`.

    Drops rows with a null id, a null vector, a null or non-finite value, or a norm so large that a score could
    overflow 64 bits. The remaining rows are deduplicated by id, keeping the lexicographically greatest vector.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    # The norm filter also drops nulls and NaNs: a null makes the sum null, and Spark orders NaN above every number.
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    valid = embeddings.filter(F.isnotnull("vec_id") & (squared_norm < MAX_SQUARED_NORM))
    row = F.struct(
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"), *extra_cols
    )
    by_id = valid.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.max(row).alias("row")).select("vec_id", "row.*")


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack integer vectors as the rows of a float64 matrix, zero-padded or truncated to `dim` columns."""
    sizes = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy().astype(np.float64)
    if (sizes == dim).all():
        return values.reshape(len(sizes), dim)
    rows, cols = expand_ranges(np.zeros(len(sizes), np.int64), sizes)
    matrix = np.zeros((len(sizes), dim))
    in_bounds = cols < dim
    matrix[rows[in_bounds], cols[in_bounds]] = values[in_bounds]
    return matrix


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the exact inner product of every row of `left` with every row of `right`."""
    left, right = _cast_for_exact_product(left, right)
    return (left @ right.T).astype(np.int64)


def rowwise_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the exact inner product of each row of `left` with the corresponding row of `right`."""
    return np.vecdot(*_cast_for_exact_product(left, right)).astype(np.int64)


def _cast_for_exact_product(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast to int64 only if a float64 sum could lose precision, since float64 multiplication is much faster."""
    max_norms = [
        np.sqrt(np.vecdot(matrix, matrix).max(initial=0)) for matrix in (left, right)
    ]
    if max_norms[0] * max_norms[1] < MAX_EXACT_IN_DOUBLE:
        return left, right
    return left.astype(np.int64), right.astype(np.int64)
