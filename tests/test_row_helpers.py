"""Tests for the helpers that gather and scatter matrix rows in a mini-batch."""

import numpy as np
import pytest

from forkcast.functions.matrices import put_rows, factorize_indices


@pytest.mark.parametrize("shape", [0, 1, 300, (7, 11)])
def test_factorize_indices_matches_numpy_unique(shape):
    indices = np.random.default_rng(0).integers(90, size=shape, dtype=np.int32)
    assert all(
        map(
            np.array_equal,
            factorize_indices(indices),
            np.unique(indices, return_inverse=True),
        )
    )


@pytest.mark.parametrize("width", [1, 5])
def test_put_rows_writes_full_rows_at_given_indices(width):
    matrix = np.zeros((6, width), np.float32)
    rows = np.random.default_rng(0).random((2, width), np.float32)
    put_rows(matrix, np.array([4, 1]), rows)
    assert (
        np.array_equal(matrix[[4, 1]], rows) and np.count_nonzero(matrix) == rows.size
    )
