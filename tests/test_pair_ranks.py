"""Tests for ranking each review's candidate neighbours at a business with many reviewers."""

from forkcast.operators import neighbours


def test_sort_based_ranking_matches_running_totals_without_materialising_pairs(
    spark, monkeypatch
):
    columns = [
        "'Town' AS city",
        "string(id % 9) AS user_id",
        "'inn' AS business_id",
        "id AS review_id",
    ]
    targets = spark.range(100, 103).selectExpr(*columns)
    train = spark.range(20).selectExpr(*columns)
    vectors = spark.range(8).selectExpr(
        "'Town' AS city", "string(id) AS user_id", "array(1D, id % 4) AS weights"
    )
    with monkeypatch.context() as patch:
        patch.setattr(neighbours, "materialise_table", None)
        ranked_by_sort = neighbours.rank_candidates(
            targets, train, vectors, block_size=8
        ).collect()

    monkeypatch.setattr(neighbours, "MAX_SORTED_CANDIDATES", 19)
    ranked_by_totals = neighbours.rank_candidates(
        targets, train, vectors, block_size=8
    ).collect()
    assert len(ranked_by_sort) == 60 and sorted(ranked_by_sort) == sorted(
        ranked_by_totals
    )
