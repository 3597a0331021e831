"""Compare neighbour-based predictions with brute force, especially when a business spans many tiles."""

import datetime

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from forkcast.functions import matrices
from forkcast.operators import neighbours, ratings
from forkcast.operators.neighbours import Neighbourhoods
from forkcast.operators.splits import filter_train_rows, filter_warm_rows
from forkcast.plans import predictions, predictions_sql, similarity, similarity_sql
from forkcast.sources.scratch import materialise_table
from tests import brute_force
from tests.support import assert_same_rows, query_inputs, normalise_rows


def make_splits(visits: list[tuple]) -> pd.DataFrame:
    pdf = pd.DataFrame(
        visits, columns=["split", "user_id", "business_id", "stars_review"]
    )
    return pdf.astype({"stars_review": float}).assign(
        review_id=pdf.index,
        city="Town",
        review_date=[datetime.date(2014, 1, 1 + n * 7 % 5) for n in pdf.index],
    )


def make_user_vectors(matrix: np.ndarray, sparse: bool = False) -> pd.DataFrame:
    users = pd.DataFrame(
        {"city": "Town", "user_id": [f"u{n}" for n in range(len(matrix))]}
    )
    if not sparse:
        return users.assign(weights=matrix.tolist())
    terms = [[f"t{n}" for n in np.flatnonzero(row)] for row in matrix]
    return users.assign(terms=terms, weights=[row[row != 0].tolist() for row in matrix])


def stored(spark, pdf: pd.DataFrame):
    return materialise_table(
        spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))
    )


@pytest.fixture(scope="module")
def town():
    """Skewed splits for 80 users: one business has half of all visits and one user has a fifth."""
    rng = np.random.default_rng(3)
    visits = [
        (
            rng.choice(["train", "train", "test"]),
            "u0" if rng.random() < 0.2 else f"u{rng.integers(80)}",
            "landmark" if rng.random() < 0.5 else f"b{rng.integers(60)}",
            rng.integers(1, 6),
        )
        for _ in range(900)
    ]
    return make_splits(visits)


def make_edge_case_vectors(kind: str) -> pd.DataFrame:
    """Build vectors with ties, near ties and zeros for 70 of the 80 users ("all tied" covers all 80)."""
    rng = np.random.default_rng(4)
    if kind == "all tied":
        return make_user_vectors(np.ones((80, 3)))
    if kind == "sparse":
        return make_user_vectors(
            rng.integers(0, 3, (70, 4)) * (rng.random((70, 4)) < 0.6) * 1.0, sparse=True
        )
    matrix = (
        rng.normal(size=(9, 5))[rng.integers(9, size=70)]
        + rng.normal(size=(70, 5)) * 1e-7
    )
    return make_user_vectors(matrix * rng.choice([0, 1, 1, 1, 1, 1, 1, 50], (70, 1)))


@pytest.fixture(scope="module", params=[4096, 16], ids=["one tile", "many tiles"])
def layout(request, spark, town):
    splits = stored(spark, town)
    offsets = materialise_table(ratings.rating_offsets(filter_train_rows(splits)))
    return Neighbourhoods(
        ratings.compute_baselines(splits), offsets, block_size=request.param
    )


@pytest.mark.parametrize("kind", ["sparse", "signed", "all tied"])
def test_top_and_weighted_predictions_are_exact_for_any_tiling(
    spark, town, layout, kind
):
    vectors = make_edge_case_vectors(kind)
    expected = brute_force.compute_neighbour_predictions(town, vectors)
    vectors = stored(spark, vectors)
    brute_force.assert_predictions_match(
        layout.top_neighbours(vectors).toPandas(), expected
    )
    brute_force.assert_predictions_match(layout.weighted(vectors).toPandas(), expected)


def test_both_rules_returns_top_and_weighted_predictions(spark, town):
    vectors = make_edge_case_vectors("signed")
    expected = brute_force.compute_neighbour_predictions(town, vectors)
    actual = (
        Neighbourhoods.of_splits(stored(spark, town))
        .both_rules(stored(spark, vectors))
        .toPandas()
    )
    predicted = actual.sort_values("review_id")[["prediction", "weighted_prediction"]]
    np.testing.assert_allclose(predicted, expected[["top", "weighted"]], atol=1e-9)


def test_candidate_ranks_are_independent_of_tiling(spark, town):
    splits = stored(spark, town)
    vectors = stored(spark, make_edge_case_vectors("sparse"))
    args = filter_warm_rows(splits), filter_train_rows(splits), vectors
    assert_same_rows(
        neighbours.rank_candidates(*args, block_size=64),
        neighbours.rank_candidates(*args),
    )


def test_tied_candidates_share_their_average_rank(spark):
    cosines = np.array([1, 0.5, 0.5, 0.9, 0.1, 0.9])
    vectors = stored(
        spark, make_user_vectors(np.column_stack([cosines, np.sqrt(1 - cosines**2)]))
    )
    visits = [
        ("test", "u0", "b", 3),
        ("train", "u0", "other", 3),
        *(("train", f"u{n}", "b", 3) for n in range(1, 6)),
    ]
    splits = stored(spark, make_splits(visits))
    ranked = neighbours.rank_candidates(
        filter_warm_rows(splits), filter_train_rows(splits), vectors
    ).orderBy("neighbour_id")
    assert [(row.pct_rank, row.is_kept) for row in ranked.collect()] == [
        (0.5, False),
        (0.5, False),
        (0.9, True),
        (0.2, False),
        (0.9, True),
    ]


def test_sparse_cosines_are_independent_of_chunk_size(monkeypatch):
    rng = np.random.default_rng(0)
    matrix = rng.random((20, 50)) * (rng.random((20, 50)) < 0.2)
    monkeypatch.setattr(matrices, "MAX_DENSE_VALUES", 64)
    cosines = matrices.SparseVectors(
        pa.table(make_user_vectors(matrix, sparse=True))
    ).cosines(np.arange(21), np.arange(5))
    np.testing.assert_allclose(
        cosines,
        normalise_rows([*matrix, np.zeros(50)]) @ normalise_rows(matrix[:5]).T,
        atol=1e-12,
    )


def sample_user_preferences(
    rng, n_users: int, n_topics: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a random topic mixture for each user and term counts sampled from it."""
    mixtures = rng.dirichlet(np.full(n_topics, 0.15), n_users)
    return mixtures, rng.poisson(np.repeat(mixtures, 6, axis=1) * 6 + 0.05) * 1.0


@pytest.mark.parametrize("crowd", ["two camps", "skewed, with a taste for the middle"])
def test_approx_predictions_for_popular_business_are_within_error_bound(spark, crowd):
    rng = np.random.default_rng(5)
    mixtures, counts = sample_user_preferences(rng, 1100, 8)
    stars = np.where(np.abs(mixtures[:, 0] - 0.4) < 0.3, 5, 1)
    if crowd == "two camps":
        counts, stars = np.tile(np.eye(2), (550, 1)), np.tile([4, 2], 550)
    visits = [("train", f"u{n}", "landmark", stars[n]) for n in range(1100)]
    visits += [
        ("train", f"u{n}", f"b{n % 40}", 3) for n in range(1100) for _ in range(3)
    ]
    visits += [
        ("test", f"u{n}", business, 3)
        for n in range(0, 1100, 23)
        for business in ("landmark", "b1")
    ]
    expected = brute_force.compute_neighbour_predictions(
        make_splits(visits), make_user_vectors(counts, sparse=True)
    )
    splits = stored(spark, make_splits(visits))
    vectors = stored(spark, make_user_vectors(counts, sparse=True))

    offsets = materialise_table(ratings.rating_offsets(filter_train_rows(splits)))
    neighbourhoods = Neighbourhoods(
        ratings.compute_baselines(splits), offsets, block_size=256
    )
    estimated = neighbourhoods.top_neighbours(vectors, max_error=0.2)
    errors = (
        estimated.toPandas().set_index("review_id").prediction - expected.top
    ).abs()
    assert (
        len(errors.dropna()) == 96
        and errors.max() <= 0.2
        and errors[expected.n_candidates <= 100].max() < 1e-9
    )


def test_approx_predictions_are_exact_without_popular_businesses(spark, odd_dir):
    exact = query_inputs(predictions_sql.PREDICT_NEIGHBOURS_TEXT, odd_dir).drop_columns(
        ["stars_review", "n_kept"]
    )
    assert_same_rows(predictions.approx_neighbour_prediction(spark, odd_dir), exact)


def test_nearest_users_are_exact_in_a_small_city(spark, odd_dir):
    actual = similarity.approx_similar_users(spark, odd_dir).toPandas()
    exact = query_inputs(similarity_sql.USER_COSINES, odd_dir).to_pandas()
    exact_top_k = exact.sort_values("value").groupby(["city", "user_id"]).tail(10)
    joined = actual.merge(exact, on=["city", "user_id", "neighbour_id"])
    assert len(joined) == len(actual) == len(exact_top_k)
    np.testing.assert_allclose(joined.similarity, joined.value)
    assert actual.similarity.sum() == pytest.approx(exact_top_k.value.sum())
