"""Tests for the output of the task that scores a bucket of businesses."""

import pyarrow as pa

from forkcast.operators import recommendations


def test_bucket_scorer_drops_scores_below_top_k_threshold():
    thresholds = [2.0, 9.0, -float("inf")] * 700
    factors = [[1.0]] * 2100
    user_data = {
        "city": ["Town"] * 2100,
        "user_id": ["some", "none", "all"] * 700,
        "factors": factors,
        "floor": thresholds,
    }
    users = pa.table(user_data | {"rated_slots": [[3], None, None] * 700})
    bucket = pa.table(
        {
            "business_id": list("abcd"),
            "slot": range(4),
            "factors": [[0.0], [1.0], [2.0], [3.0]],
        }
    )
    actual = (
        recommendations._make_bucket_scorer(3)(users, bucket)
        .to_pandas()
        .value_counts(["user_id", "business_id"])
    )
    assert dict(actual) == dict.fromkeys(
        [("some", "c"), ("all", "b"), ("all", "c"), ("all", "d")], 700
    )
