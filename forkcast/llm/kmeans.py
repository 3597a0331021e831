"""Spherical k-means (Dhillon and Modha, 2001) for partitioning vectors into cells by cosine similarity."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.functions.matrices import (
    from_matrix,
    top_k_per_row,
    expand_ranges,
    sum_rows_by_group,
)
from forkcast.sources.scratch import materialise_table

MAX_SCORES_PER_BATCH = 1 << 22
MAX_CENTROID_VALUES = 1 << 25


def fit_centroids(
    vectors: DataFrame,
    n_cells: int | None = None,
    sample_per_cell: int = 64,
    n_iterations: int = 4,
    seed: int = 0,
    merge_above: float = np.inf,
) -> np.ndarray:
    """Fit unit-norm centroids to the finite, non-zero arrays in the `vector` column.

    `n_cells` defaults to the square root of the vector count, which balances the cost of cell assignment against
    within-cell comparison. Centroids are capped at MAX_CENTROID_VALUES values (128 MiB) so they can be broadcast.
    They are fitted on a hash-based sample of about `sample_per_cell` vectors per cell, which stays distributed.

    Cells are merged when the mean cosine similarity between their members exceeds `merge_above`, so that a tight
    cluster forms one cell. Centroid similarity cannot detect this: a diffuse cluster with a common direction also has
    similar centroids.
    """
    n_vectors, dim = vectors.agg(
        F.count("*"), F.coalesce(F.mode(F.size("vector"), True), F.lit(1))
    ).first()
    n_cells = max(1, min(n_cells or round(n_vectors**0.5), MAX_CENTROID_VALUES // dim))
    hashed = vectors.select("vector", F.xxhash64(F.lit(seed), "vector").alias("draw"))
    sample = materialise_table(
        hashed.filter(
            F.pmod("draw", F.lit(max(n_vectors, 1))) < n_cells * sample_per_cell
        )
    )
    means = to_normalized_matrix(
        sample.orderBy("draw").limit(n_cells).toArrow()["vector"], dim
    )
    for _ in range(n_iterations if n_vectors else 0):
        means = _compute_cell_means(sample, _normalize_rows(means))
    return _merge_close_centroids(means, merge_above)


def find_nearest_cells(
    unit_vectors: np.ndarray, centroids: np.ndarray, n: int
) -> np.ndarray:
    """Return the indices of each unit vector's `n` nearest centroids, in ascending index order."""
    blocks = (cosines for _, cosines in _iter_cosine_blocks(unit_vectors, centroids))
    return np.sort(
        np.vstack(
            [top_k_per_row(block, n)[1].reshape(len(block), -1) for block in blocks]
        ),
        axis=1,
    )


def to_normalized_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack arrays as L2-normalized matrix rows. Those shorter than `dim` are zero-padded; longer ones wrap around."""
    lengths = pc.list_value_length(vectors).to_numpy()
    rows, cols = expand_ranges(np.zeros(len(lengths), int), lengths)
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    matrix = np.bincount(rows * dim + cols % dim, values, len(lengths) * dim).reshape(
        -1, dim
    )
    return _normalize_rows(rescale_rows(matrix)).astype(np.float32)


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Cast rows to float64 and scale them by powers of two, so that squaring neither overflows nor underflows."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix.astype(np.float64), -exponents)


def _compute_cell_means(sample: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Compute the mean of each cell's unit vectors. An empty cell keeps its current centroid."""
    centroids_bc = sample.sparkSession.sparkContext.broadcast(centroids)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            normalized = to_normalized_matrix(
                batch["vector"], centroids_bc.value.shape[1]
            )
            cells, group_ids = np.unique(
                find_nearest_cells(normalized, centroids_bc.value, 1).ravel(),
                return_inverse=True,
            )
            sums_and_count = sum_rows_by_group(
                group_ids,
                np.column_stack([normalized, np.ones(len(normalized))]),
                len(cells),
            )
            yield pa.record_batch(
                [cells, from_matrix(sums_and_count)], names=["cell", "total"]
            )

    partial_sums = sample.select("vector").mapInArrow(
        compute_partial_sums, "cell bigint, total array<double>"
    )
    totals = (
        partial_sums.select("cell", F.posexplode("total"))
        .groupBy("cell", "pos")
        .sum("col")
        .toArrow()
    )
    centroids_bc.unpersist()
    cells, positions, values = (column.to_numpy() for column in totals.columns)
    sums = np.pad(centroids, ((0, 0), (0, 1)), constant_values=1)
    sums[cells, positions] = values
    return sums[:, :-1] / sums[:, -1:]


def _merge_close_centroids(means: np.ndarray, threshold: float) -> np.ndarray:
    """Merge each cell into the tightest similar cell and return unit-norm centroids.

    The tighter a cell, the larger the norm of its mean.
    """
    means = means[np.argsort(-np.linalg.norm(means, axis=1), kind="stable")]
    merged_into = np.arange(len(means))
    is_root = np.ones(len(means), bool)
    for start, mean_cosines in _iter_cosine_blocks(means, means):
        for row, is_similar in enumerate(mean_cosines > threshold, start):
            if (candidates := is_similar[:row] & is_root[:row]).any():
                merged_into[row], is_root[row] = candidates.argmax(), False
    # Use the median so that an outlying cell does not shift the merged centroid.
    order = np.argsort(merged_into, kind="stable")
    groups = np.split(means[order], np.flatnonzero(np.diff(merged_into[order])) + 1)
    return (
        _normalize_rows(np.array([np.median(group, axis=0) for group in groups]))
        if len(means)
        else means
    )


def _iter_cosine_blocks(
    vectors: np.ndarray, centroids: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    block_size = max(1, MAX_SCORES_PER_BATCH // max(len(centroids), 1))
    for start in range(0, len(vectors), block_size):
        yield start, vectors[start : start + block_size] @ centroids.T


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
