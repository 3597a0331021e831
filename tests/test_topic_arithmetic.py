"""Tests for the topic model's mini-batch optimisations."""

import numpy as np
import pyarrow as pa
import pytest
from forkcast.operators.blocks import Block


def test_mini_batches_do_not_rescan_entire_block(monkeypatch):
    indices = np.arange(64)
    original_cumsum = np.cumsum
    scan_sizes = []
    sizes = np.ones(64, np.int64)
    extents = np.tile([0, 0, 1], (64, 1))
    block = Block(
        "", 0, pa.array(indices), indices, extents, sizes, indices, indices, sizes
    )
    monkeypatch.setattr(
        np,
        "cumsum",
        lambda values: scan_sizes.append(len(values)) or original_cumsum(values),
    )
    actual = [
        terms
        for batch in np.split(indices, 8)
        for _, terms, _ in block.padded_batches(batch)
    ]
    assert np.array_equal(np.ravel(actual), indices) and scan_sizes == [64]
