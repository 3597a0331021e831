"""Check which user vector columns the neighbour search stores for a popular business."""

from forkcast.operators import profiles, tiles
from forkcast.operators.neighbours import VisitLayout


def test_search_stores_only_packed_vectors_and_task_sizing_metadata(spark, monkeypatch):
    monkeypatch.setattr(tiles, "USERS_PER_TASK", 1)
    users = spark.range(12).selectExpr("'Town' AS city", "string(id) AS user_id", "id")
    counts = users.selectExpr(
        "city", "user_id", "explode(array('a', string(id % 2))) AS term", "id + 1 AS tf"
    )
    vectors = profiles.counts_to_tfidf_vectors(
        counts, profiles.vocabulary(counts, users)
    ).localCheckpoint()
    offsets = users.selectExpr(
        "city",
        "user_id",
        "'inn' AS business_id",
        "1L AS n_reviews",
        "id / 4 AS rating_offset",
    )
    layout = VisitLayout(
        offsets.select("city", "user_id", "business_id"), offsets, block_size=8
    )

    tree, brackets = layout._start_search(vectors, 0.8)
    assert tree.vectors.columns == ["city", "user_id", "packed", "n_values"]
    assert {row.n_values for row in tree.vectors.collect()} == {
        1
    } and brackets.count() == 12
