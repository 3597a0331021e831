"""Tests for blockwise search across whole cities and the packed encoding of TF-IDF vectors."""

import numpy as np
import pyarrow as pa
import pytest

from forkcast.functions import matrices
from forkcast.operators import profiles
from forkcast.operators.tiles import encode_vectors
from forkcast.sources.scratch import materialise_table


def make_zipf_counts(n_users: int, n_terms: int) -> np.ndarray:
    return np.random.default_rng(0).poisson(
        20 / np.arange(1, n_terms + 1), (n_users, n_terms)
    )


def test_tfidf_encoding_is_compact_and_preserves_cosines(spark):
    counts = make_zipf_counts(200, 2000)
    counts[0, 100] = 70_000
    users, terms = np.nonzero(counts)
    columns = {
        "user_id": users.astype(str),
        "term": terms.astype(str),
        "tf": counts[users, terms],
    }
    counts_df = spark.createDataFrame(
        pa.table({"city": ["Town"] * len(users), **columns})
    )
    vectors = materialise_table(
        profiles.counts_to_tfidf_vectors(
            counts_df, profiles.vocabulary(counts_df, counts_df)
        )
    )
    encoded, raw = (
        df.toArrow().sort_by("user_id")
        for df in (encode_vectors(vectors), vectors.drop("packed"))
    )
    assert encoded.nbytes < 5 * len(raw["terms"].combine_chunks().flatten())
    indices = np.arange(201)
    actual, expected = (
        matrices.vector_batch(table).cosines(indices, indices)
        for table in (encoded, raw)
    )
    np.testing.assert_allclose(actual, expected, atol=1e-14, rtol=0)


def test_stacked_cosine_strips_match_full_matrix(monkeypatch):
    counts = make_zipf_counts(100, 3000)
    indices = np.arange(101)
    columns = {
        "terms": [np.flatnonzero(row) for row in counts],
        "weights": [row[row > 0] * 1.0 for row in counts],
    }
    batch = matrices.SparseVectors(pa.table(columns))
    expected = batch.cosines(indices, indices)
    for name in ("MAX_DENSE_VALUES", "MAX_COMMON_VALUES", "PRODUCTS_AT_ONCE"):
        monkeypatch.setattr(matrices, name, 2000)
    np.testing.assert_allclose(
        np.vstack([strip for _, strip in batch.cosine_strips(indices, indices)]),
        expected,
    )
