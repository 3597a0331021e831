"""Column expressions for dense vectors stored as arrays of doubles."""

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql import functions as F

from forkcast.functions.matrices import cosine_matrix, from_matrix, to_matrix


def constant_vector(value: float, size: int) -> Column:
    """Return a vector of `size` elements, all set to `value`."""
    return F.array_repeat(F.lit(float(value)), size)


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two vectors."""
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def length(vector: Column | str) -> Column:
    """Compute the Euclidean (L2) norm of a vector."""
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))


def l2_normalize(vector: Column | str) -> Column:
    """Scale a vector to unit L2 norm. Zero vectors are left unchanged."""

    def normalize(sum_of_squares: Column) -> Column:
        return F.transform(
            vector, lambda x: F.zeroifnull(F.try_divide(x, F.sqrt(sum_of_squares)))
        )

    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x, normalize)


def cosine(left: Column | str, right: Column | str) -> Column:
    """Compute the cosine similarity of two vectors, returning 0 if either is a zero vector."""
    return F.coalesce(
        F.try_divide(dot(left, right), length(left) * length(right)), F.lit(0.0)
    )


def is_valid_vector(vector: Column | str, size: int) -> Column:
    """Return whether a vector has exactly `size` elements, all finite and non-null."""
    return (F.size(vector) == size) & F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )


def cosine_similarities(vector: Column | str, reference_vectors: np.ndarray) -> Column:
    """Compute the cosine similarity between a vector and each row of a small matrix (e.g. one row per topic)."""

    @F.arrow_udf("array<double>")
    def compute_similarities(vectors: pa.Array) -> pa.Array:
        return from_matrix(cosine_matrix(to_matrix(vectors), reference_vectors))

    return compute_similarities(vector)


def vector_sum(vector: str) -> Column:
    """Aggregate vectors by element-wise sum, with partial aggregation before the shuffle."""
    return vector_to_array(Summarizer.sum(array_to_vector(F.col(vector))))
