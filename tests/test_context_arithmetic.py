"""Compare the optimised sums over a mini-batch of word contexts with naive implementations."""

import numpy as np
import pytest

from forkcast.functions.matrices import view_as_complex, sum_rows_by_group
from forkcast.operators import contexts


@pytest.mark.parametrize("size, n_steps", [(5, 5), (6, 3)])
def test_complex_view_sums_match_naive_sums(size, n_steps):
    rng = np.random.default_rng(0)
    words = rng.integers(7, size=90)
    gradients = rng.random((90, size), np.float32)
    expected = np.zeros((7, size), np.float32)
    np.add.at(expected, words, gradients)
    assert view_as_complex(gradients).shape == (90, n_steps) and np.array_equal(
        sum_rows_by_group(words, gradients, 7), expected
    )

    _, _, starts, ends = contexts.get_context_batch(np.repeat([0, 1], 45), 0, 3)
    naive_sums = [
        gradients[start:stop].sum(axis=0) for start, stop in zip(starts, ends)
    ] - gradients
    np.testing.assert_allclose(
        contexts._sum_context_windows(gradients, starts, ends), naive_sums, atol=1e-4
    )
