"""NumPy helpers for processing bounded batches of vectors inside a Spark task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forkcast.functions.packed_counts import unpack_counts

MAX_DENSE_VALUES = 1 << 23
# For terms shared by at least this fraction of row pairs, a dense product is cheaper than pairwise accumulation.
DENSE_PAIR_SHARE = 1 / 500
MAX_COMMON_VALUES = 1 << 24
PRODUCTS_AT_ONCE = 1 << 20


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix with one row per array."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow column of double arrays."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, np.asarray(matrix, np.float64).ravel())


def cosine_matrix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise cosine similarities between left and right rows, using 0 where either is a zero vector."""
    return _normalize_dot_products(
        left @ right.T, np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
    )


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges over a flat array into the range index and array position of each element."""
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return range_ids, np.arange(len(range_ids)) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def factorize_indices(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct row indices and the inverse mapping. Several times faster than np.unique."""
    ordered = np.sort(indices, axis=None)
    distinct = np.concatenate(
        [ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]], dtype=np.intp
    )
    lookup = np.empty(distinct.max(initial=0) + 1, np.intp)
    lookup[distinct] = np.arange(len(distinct))
    return distinct, lookup.take(indices)


def put_rows(matrix: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Overwrite rows of a contiguous matrix in place, copying each row as one block. The dtypes must match."""
    row_dtype = f"V{matrix.shape[1] * matrix.itemsize}"
    matrix.view(row_dtype).put(indices, rows.view(row_dtype))


def sum_rows_by_group(
    group_ids: np.ndarray, rows: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum rows by group id. Uses flattened arrays because `np.add.at` is much faster on scalars than on rows."""
    paired = view_as_complex(rows)
    width = paired.shape[1]
    sums = np.zeros((n_groups, width), paired.dtype)
    np.add.at(
        sums.ravel(),
        np.arange(sums.size).reshape(sums.shape).take(group_ids, axis=0).ravel(),
        paired.ravel(),
    )
    return sums.view(rows.dtype)


def view_as_complex(rows: np.ndarray) -> np.ndarray:
    """View pairs of float columns as complex columns where possible, giving the same sums in half as many steps."""
    if rows.dtype not in (np.float32, np.float64) or rows.shape[1] % 2 or not rows.size:
        return rows
    return np.ascontiguousarray(rows).view(f"c{2 * rows.itemsize}")


def top_k_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the top `k` scores in each row, in no particular order."""
    k = min(k, scores.shape[1])
    return (
        np.repeat(np.arange(len(scores)), k),
        np.argpartition(scores, -k, axis=1)[:, -k:].ravel(),
    )


def stable_top_k_per_row(
    scores: np.ndarray, k_per_row: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Like `top_k_per_row`, but with a separate k for each row and ties broken by lowest column index."""
    k_per_row = np.minimum(k_per_row, scores.shape[1])[:, None]
    thresholds = np.take_along_axis(np.sort(scores, axis=1), -k_per_row, axis=1)
    above = scores > thresholds
    tied = scores == thresholds
    return np.nonzero(
        above
        | tied & (tied.cumsum(axis=1) <= k_per_row - above.sum(axis=1, keepdims=True))
    )


def _normalize_dot_products(
    dots: np.ndarray, left_norms: np.ndarray, right_norms: np.ndarray
) -> np.ndarray:
    dots /= np.where(left_norms > 0, left_norms, 1)[:, None]
    dots /= np.where(right_norms > 0, right_norms, 1)
    return dots.clip(-1, 1, out=dots)


def _rows_per_chunk(n_columns: int) -> int:
    return max(1, MAX_DENSE_VALUES // (2 * n_columns))


class DenseVectors:
    """Dense vectors from a batch's `weights` column. An extra all-zero row represents a missing vector."""

    def __init__(self, batch: pa.Table):
        self._matrix = np.pad(to_matrix(batch["weights"]), ((0, 1), (0, 0)))

    def cosines(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute pairwise cosine similarities between the rows indexed by `left` and `right`."""
        return cosine_matrix(self._matrix[left], self._matrix[right])

    def cosine_strips(
        self, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (start offset, unclipped cosine similarities) for each chunk of `left`. Intended for large inputs."""
        norms = np.linalg.norm(self._matrix, axis=1, keepdims=True)
        normalized = self._matrix / np.where(norms > 0, norms, 1)
        right_matrix = normalized[right].T
        chunk_size = _rows_per_chunk(len(right))
        for start in range(0, len(left), chunk_size):
            yield start, normalized[left[start : start + chunk_size]] @ right_matrix


class SparseVectors:
    """Sparse vectors from a batch's `terms` and `weights` columns. An extra empty row represents a missing vector."""

    def __init__(self, batch: pa.Table):
        encoded = pc.dictionary_encode(pc.list_flatten(batch["terms"]).combine_chunks())
        self._terms = encoded.indices.to_numpy()
        self._n_terms = len(encoded.dictionary)
        self._weights = pc.list_flatten(batch["weights"]).to_numpy()
        self._sizes = np.append(pc.list_value_length(batch["terms"]).to_numpy(), 0)
        self._starts = np.cumsum(self._sizes) - self._sizes
        row_ids = np.repeat(np.arange(len(self._sizes)), self._sizes)
        self._lengths = np.sqrt(
            np.bincount(row_ids, self._weights**2, len(self._sizes))
        )

    def cosines(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute pairwise cosine similarities between the indexed rows, using dense products over shared terms."""
        sides = [self._entries(left), self._entries(right)]
        has_term = np.zeros((2, self._n_terms), bool)
        has_term[0, sides[0][1]] = has_term[1, sides[1][1]] = True
        shared_terms = np.flatnonzero(has_term.all(axis=0))
        dots = np.zeros((len(left), len(right)))
        block_size = MAX_DENSE_VALUES // max(dots.shape)
        for start in range(0, len(shared_terms), block_size):
            term_block = shared_terms[start : start + block_size]
            dots += (
                self._dense(len(left), *sides[0], term_block)
                @ self._dense(len(right), *sides[1], term_block).T
            )
        return _normalize_dot_products(dots, self._lengths[left], self._lengths[right])

    def cosine_strips(
        self, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (start offset, unclipped cosine similarities) for each chunk of `left`. Intended for large inputs.

        Common terms use a dense product. Rare terms use an inverted index to update only the pairs that share them.
        """
        right_row_ids, right_terms, right_weights = right_entries = self._unit_entries(
            right
        )
        doc_freqs = np.bincount(right_terms, minlength=self._n_terms)
        n_pairs = doc_freqs * np.bincount(
            self._entries(left)[1], minlength=self._n_terms
        )
        chunk_size = min(_rows_per_chunk(len(right)), len(left))
        common_terms = np.argsort(-n_pairs)[
            : MAX_COMMON_VALUES // max(len(right), chunk_size)
        ]
        common_terms = common_terms[
            n_pairs[common_terms] >= DENSE_PAIR_SHARE * len(left) * len(right)
        ]
        right_matrix = self._dense(len(right), *right_entries, common_terms).T
        doc_freqs[common_terms] = 0
        rare_idx = np.flatnonzero(doc_freqs[right_terms])
        rare_idx = rare_idx[np.argsort(right_terms[rare_idx], kind="stable")]
        offsets = np.cumsum(doc_freqs) - doc_freqs
        right_row_ids = right_row_ids[rare_idx]
        right_weights = right_weights[rare_idx]

        for start in range(0, len(left), chunk_size):
            rows = left[start : start + chunk_size]
            row_ids, terms, weights = self._unit_entries(rows)
            cosines = (
                self._dense(len(rows), row_ids, terms, weights, common_terms)
                @ right_matrix
            )
            split_points = (
                np.flatnonzero(np.diff(np.cumsum(doc_freqs[terms]) // PRODUCTS_AT_ONCE))
                + 1
            )
            for batch in np.split(np.arange(len(terms)), split_points):
                left_idx, right_idx = expand_ranges(
                    offsets[terms[batch]], doc_freqs[terms[batch]]
                )
                flat_idx = (row_ids[batch] * len(right))[left_idx] + right_row_ids[
                    right_idx
                ]
                np.add.at(
                    cosines.ravel(),
                    flat_idx,
                    weights[batch][left_idx] * right_weights[right_idx],
                )
            yield start, cosines

    def _unit_entries(
        self, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row_ids, terms, weights = self._entries(rows)
        norms = self._lengths[rows]
        return row_ids, terms, weights / np.where(norms > 0, norms, 1)[row_ids]

    def _entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row_ids, positions = expand_ranges(self._starts[rows], self._sizes[rows])
        return row_ids, self._terms[positions], self._weights[positions]

    def _dense(
        self, n_rows: int, row_ids, terms, weights, selected_terms: np.ndarray
    ) -> np.ndarray:
        """Build a dense matrix over `selected_terms`. All other terms map to an extra last column that is dropped."""
        term_to_column = np.full(self._n_terms, len(selected_terms))
        term_to_column[selected_terms] = np.arange(len(selected_terms))
        matrix = np.zeros((n_rows, len(selected_terms) + 1))
        matrix[row_ids, term_to_column[terms]] = weights
        return matrix[:, :-1]


def vector_batch(rows: pa.Table) -> DenseVectors | SparseVectors:
    """Load `rows` as sparse vectors if there is a `terms` or `packed` column, otherwise as dense vectors."""
    if "packed" in rows.column_names:
        return SparseVectors(unpack_counts(rows["packed"]))
    return SparseVectors(rows) if "terms" in rows.column_names else DenseVectors(rows)
