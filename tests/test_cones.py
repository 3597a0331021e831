"""Tests for the cone tree used at popular businesses: structure, bounds, exact search and pruning rate."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from forkcast.functions.matrices import cosine_matrix
from forkcast.operators import cones, neighbours, ratings
from forkcast.operators.neighbours import Neighbourhoods
from forkcast.operators.splits import filter_train_rows
from forkcast.operators.tiles import Tile
from forkcast.sources.scratch import materialise_table
from tests import brute_force
from tests.test_neighbours import make_splits, stored, make_user_vectors


@given(
    arrays(np.int8, (9, 3), elements=st.integers(-3, 3)),
    st.integers(0, 4),
    st.integers(0, 4),
)
def test_cone_with_member_in_range_is_never_pruned(vectors, axis_idx, member_idx):
    targets, members = np.split(vectors.astype(float), [4])
    angles = np.arccos(cosine_matrix(members, members[[axis_idx]]))
    cosines = cosine_matrix(targets, members)
    cone = {"near": angles.min(axis=0), "far": angles.max(axis=0)} | dict.fromkeys(
        cones.SUM_COLUMN_TYPES, np.ones(1)
    )
    tile = Tile(
        cosines[:, [axis_idx]],
        {"least": cosines[:, member_idx], "most": cosines[:, member_idx]},
        cone,
    )
    assert list(cones._classify_cones(tile)["side"]) == [0] * 4


def test_duplicate_and_missing_vectors_yield_shallow_tree_with_small_leaves(spark):
    candidates = spark.range(1500).selectExpr(
        "'Town' AS city",
        "concat('u', id) AS user_id",
        "'b' AS business_id",
        "2L AS n_reviews",
        "0.5D AS rating_offset",
    )
    tree = cones.ConeTree(
        candidates, stored(spark, make_user_vectors(np.ones((1000, 3)))), leaf_size=50
    )
    leaves = tree.leaves.toPandas()
    assert (
        len(leaves) == leaves.user_id.nunique() == 1500
        and leaves.cone.value_counts().max() <= 50
    )
    assert len(tree.depths) <= 3
    assert tuple(tree.depths[0].agg(*map(F.sum, cones.SUM_COLUMN_TYPES)).first()) == (
        1500,
        3000,
        1500,
    )


@pytest.fixture(scope="module")
def crowd(spark):
    """Two popular businesses whose user vectors form a few clusters. One user has a third of the landmark's reviews."""
    rng = np.random.default_rng(8)
    matrix = (
        rng.normal(size=(12, 16))[rng.integers(12, size=2000)]
        + rng.normal(size=(2000, 16)) * 0.05
    )
    visits = [
        ("train", f"u{n}", "landmark", rng.integers(1, 6))
        for n in [*range(2000), *[7] * 1000]
    ]
    visits += [
        ("train", f"u{n}", "diner" if n % 4 == 0 else f"b{n % 50}", rng.integers(1, 6))
        for n in range(2000)
    ]
    visits += [
        ("test", f"u{n}", business, 3)
        for n in range(7, 2000, 50)
        for business in ("landmark", "diner")
    ]
    splits = stored(spark, make_splits(visits))
    offsets = materialise_table(ratings.rating_offsets(filter_train_rows(splits)))
    layout = Neighbourhoods(ratings.compute_baselines(splits), offsets, block_size=256)
    expected = brute_force.compute_neighbour_predictions(
        make_splits(visits), make_user_vectors(matrix)
    )
    return layout, stored(spark, make_user_vectors(matrix)), expected


def test_cone_tree_predictions_match_brute_force(crowd):
    layout, vectors, expected = crowd
    brute_force.assert_predictions_match(
        layout.top_neighbours(vectors).toPandas(), expected
    )


def test_predictions_are_unchanged_when_initial_bracket_misses_cutoff(
    crowd, monkeypatch
):
    def make_bad_brackets(targets, *_):
        return targets.selectExpr(
            "*",
            "if(xxhash64(user_id) > 0, 9, -9) * 100000000L AS low",
            "low + 10 AS high",
        )

    layout, vectors, expected = crowd
    monkeypatch.setattr(neighbours, "_first_brackets", make_bad_brackets)
    brute_force.assert_predictions_match(
        layout.top_neighbours(vectors).toPandas(), expected
    )


def test_prunes_most_pairs_for_clustered_users(crowd):
    layout, vectors, _ = crowd
    report = layout.spared_pairs(vectors).toPandas().set_index("business_id")
    pd.testing.assert_series_equal(
        report.n_pairs.sort_index(),
        pd.Series({"diner": 40 * 500, "landmark": 40 * 2000}),
        check_names=False,
    )
    assert (report.n_spared / report.n_pairs).between(0.6, 1).all()
