"""Brute-force reference implementations of the neighbour predictions and ranking metrics."""

from collections.abc import Mapping

import numpy as np
import pandas as pd

from tests.support import normalise_rows


def compute_neighbour_predictions(
    splits: pd.DataFrame, vectors: pd.DataFrame, split: str = "test"
) -> pd.DataFrame:
    """Return top-neighbour and similarity-weighted predictions for a split's warm-start rows, indexed by review_id."""
    unit_vectors = _unit_vectors_by_user(vectors)
    train = splits[splits.split == "train"].sort_values(["review_date", "review_id"])
    user_means = train.groupby(["city", "user_id"]).stars_review.mean()
    first_ratings = train.groupby(["user_id", "business_id"]).stars_review.transform(
        "first"
    )
    train = train.assign(
        offset=first_ratings
        - train.groupby(["city", "user_id"]).stars_review.transform("mean")
    )
    train_by_business = dict(iter(train.groupby("business_id")))

    predictions = []
    for row in splits[splits.split == split].itertuples():
        if (
            row.city,
            row.user_id,
        ) not in user_means.index or row.business_id not in train_by_business:
            continue
        candidates, baseline = (
            train_by_business[row.business_id],
            user_means[row.city, row.user_id],
        )
        target_vector = unit_vectors.get((row.city, row.user_id), 0)
        cosines = np.array(
            [
                np.sum(target_vector * unit_vectors.get((row.city, user), 0))
                for user in candidates.user_id
            ],
            float,
        )
        offsets = candidates.offset.to_numpy()
        top_offsets = offsets[pd.Series(cosines.round(9)).rank(pct=True) > 0.8]
        weight_sum = np.abs(cosines).sum()
        predictions.append(
            {
                "review_id": row.review_id,
                "baseline": baseline,
                "n_candidates": len(candidates),
                "n_kept": len(top_offsets),
                "top": min(
                    5, baseline + (top_offsets.mean() if len(top_offsets) else 0)
                ),
                "weight_sum": weight_sum,
                "weighted": min(
                    5, baseline + (cosines @ offsets / weight_sum if weight_sum else 0)
                ),
            }
        )
    return pd.DataFrame(predictions).set_index("review_id").sort_index()


def assert_predictions_match(predictions: pd.DataFrame, expected: pd.DataFrame) -> None:
    """Assert that predictions match `compute_neighbour_predictions`, inferring the method from their columns."""
    actual = predictions.set_index("review_id").sort_index()
    weight_col, method = (
        ("n_kept", "top") if "n_kept" in actual else ("weight_sum", "weighted")
    )
    assert list(actual.index) == list(expected.index)
    common_cols = ["baseline", "n_candidates", weight_col]
    np.testing.assert_allclose(
        actual[[*common_cols, "prediction"]],
        expected[[*common_cols, method]],
        atol=1e-9,
    )


def compute_ranking_metrics(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Return ROC AUC over all positive-negative pairs and average precision over all positives."""
    positives = scores[labels == 1]
    negatives = scores[labels == 0]
    roc_auc = np.mean(
        (positives[:, None] > negatives) + (positives[:, None] == negatives) / 2
    )
    return roc_auc, np.mean([labels[scores >= score].mean() for score in positives])


def _unit_vectors_by_user(
    vectors: pd.DataFrame,
) -> Mapping[tuple[str, str], np.ndarray]:
    dense = vectors.weights
    if "terms" in vectors:
        dense = (
            pd.DataFrame(
                [dict(zip(row.terms, row.weights)) for row in vectors.itertuples()]
            )
            .fillna(0)
            .to_numpy()
        )
    return dict(zip(zip(vectors.city, vectors.user_id), normalise_rows(dense)))
