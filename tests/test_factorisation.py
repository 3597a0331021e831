"""Check rating factors and non-negative text factors against NumPy implementations of their objectives."""

import functools

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from forkcast.operators import recommendations
from forkcast.plans import preparation_sql
from forkcast.sources.scratch import materialise_table
from tests.support import query_inputs


@pytest.fixture(scope="module")
def data_dir(supplied):
    return supplied(0.01)


@pytest.fixture(scope="module")
def train(data_dir):
    return (
        query_inputs(preparation_sql.PREPARE_CITY_SPLITS, data_dir)
        .to_pandas()
        .query("split == 'train'")
    )


def factors_by_id(factors, side):
    return {
        (row.city, row.item): np.array(row.factors)
        for row in factors[factors.side == side].itertuples()
    }


def assert_least_squares_fit(factors, train, regularisation):
    """Assert that each user's factors solve their ridge regression and MAE is at most 75% of the user-mean baseline."""
    users = factors_by_id(factors, "user")
    businesses = factors_by_id(factors, "business")
    abs_errors = []
    for (city, user), rated in train.groupby(["city", "user_id"]):
        fixed = np.array([businesses[city, item] for item in rated.business_id])
        stars = rated.stars_review.to_numpy()
        solution = np.linalg.solve(
            fixed.T @ fixed + regularisation * len(rated) * np.eye(fixed.shape[1]),
            fixed.T @ stars,
        )
        np.testing.assert_allclose(users[city, user], solution, atol=1e-3)
        abs_errors += list(np.abs(fixed @ solution - stars))
    user_means = train.groupby(["city", "user_id"]).stars_review.transform("mean")
    assert np.mean(abs_errors) <= 0.75 * (train.stars_review - user_means).abs().mean()


def assert_top_k_unrated(recs, factors, train, k):
    businesses = factors_by_id(factors, "business")
    rated = set(zip(train.user_id, train.business_id))
    for (city, user), user_vec in factors_by_id(factors, "user").items():
        scores = {
            b: user_vec @ vec
            for (c, b), vec in businesses.items()
            if c == city and (user, b) not in rated
        }
        user_recs = recs[(recs.city == city) & (recs.user_id == user)].sort_values(
            "place"
        )
        assert (
            list(user_recs.place) == list(range(1, min(k, len(scores)) + 1))
            and user_recs.business_id.is_unique
        )
        np.testing.assert_allclose(
            user_recs.score, sorted(scores.values(), reverse=True)[:k]
        )
        np.testing.assert_allclose(
            user_recs.score, [scores[business] for business in user_recs.business_id]
        )


@pytest.fixture(scope="module")
def ratings(spark, train):
    return spark.createDataFrame(
        pa.table(train[["city", "user_id", "business_id", "stars_review"]])
    )


def test_recommendations_are_exact_across_business_blocks(spark):
    rng = np.random.default_rng(2)
    sizes = {
        ("A", "user"): 30,
        ("A", "business"): 50,
        ("B", "user"): 3,
        ("B", "business"): 3,
    }
    factors = pd.DataFrame(
        [
            (city, side, f"{city}{side[0]}{n}", list(rng.normal(size=3) * (n != 2)))
            for (city, side), n_items in sizes.items()
            for n in range(n_items)
        ],
        columns=["city", "side", "item", "factors"],
    )
    rated = [("A", "Au0", f"Ab{n}") for n in range(50)] + [
        ("A", "Au1", f"Ab{n // 2}") for n in range(96)
    ]
    rated = pd.DataFrame(
        [*rated, ("B", "Bu0", "Bb1")], columns=["city", "user_id", "business_id"]
    )
    input_dfs = (spark.createDataFrame(pa.table(pdf)) for pdf in (factors, rated))
    recs = recommendations.recommend_top_k_unrated(*input_dfs, k=4, shelf_size=6)
    assert_top_k_unrated(recs.toPandas(), factors, rated, 4)


def objective(weights, user_factors, term_factors):
    penalty = sum(
        0.05 * factors.sum() + 0.025 * (factors**2).sum()
        for factors in (user_factors, term_factors)
    )
    return ((weights - user_factors @ term_factors.T) ** 2).sum() / 2 + penalty


def refit(weights, factors, fixed):
    """Refit one factor matrix by projected gradient descent, holding the other fixed."""
    gram = fixed.T @ fixed + 0.05 * np.eye(fixed.shape[1])
    linear_term = weights @ fixed - 0.05
    step_size = 1 / np.linalg.norm(gram, 2)
    for _ in range(500):
        factors = np.maximum(factors - step_size * (factors @ gram - linear_term), 0)
    return factors
