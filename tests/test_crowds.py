"""Tests for similarity-weighted sums at popular businesses."""

import numpy as np
import pytest

from forkcast.operators import crowds

WEIGHTS = np.array([[user % 3, user % 5, user % 2 * 7] for user in range(30)], float)
FACTORS = {"plain": "1", "scaled": "factor"}


@pytest.mark.parametrize("is_sparse", [False, True])
def test_blockwise_sums_match_pairwise_sums_without_explode(
    spark, monkeypatch, is_sparse
):
    monkeypatch.setattr(crowds, "USERS_PER_BLOCK", 8)
    rows = [
        ("Town", str(user), ["a", "b", "c"], weights)
        for user, weights in enumerate(WEIGHTS.tolist())
    ]
    vectors = spark.createDataFrame(
        rows, "city string, user_id string, terms array<string>, weights array<double>"
    )
    users = spark.range(31).selectExpr("'Town' AS city", "string(id) AS user_id", "id")
    visits = users.selectExpr("*", "string(id % 2) AS business_id")
    candidates = visits.filter("id >= 10").withColumnRenamed("id", "factor")
    sums = crowds.compute_similarity_sums(
        visits, candidates, vectors if is_sparse else vectors.drop("terms"), FACTORS
    )

    unit_vectors = WEIGHTS / np.linalg.norm(WEIGHTS, axis=1, keepdims=True).clip(1e-9)
    actual = {int(row.user_id): [row.plain, row.scaled] for row in sums.collect()}
    assert sorted(actual) == list(range(30))
    for user, user_sums in actual.items():
        candidate_ids = np.arange(10 + user % 2, 30, 2)
        cosines = unit_vectors[candidate_ids] @ unit_vectors[user]
        assert user_sums == pytest.approx([cosines.sum(), cosines @ candidate_ids])
    assert "Generate" not in sums._jdf.queryExecution().executedPlan().toString()
