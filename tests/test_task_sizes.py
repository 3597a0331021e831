"""Tests for vector replication across similarity tasks."""

from forkcast.operators import tiles


def test_vector_replication_depends_on_cores_and_memory_not_visit_count(
    spark, monkeypatch
):
    monkeypatch.setattr(tiles, "USERS_PER_TASK", 20)
    n_cores = spark.sparkContext.defaultParallelism
    vectors = spark.range(100).selectExpr(
        "'Town' AS city", "string(id) AS user_id", "array(1D, id) AS weights"
    )
    visits = spark.range(500 * n_cores).selectExpr(
        "'Town' AS city", "string(id % 100) AS user_id", "id div 5 AS place"
    )
    layout = tiles.Tiles(visits, visits, "place")
    assert layout.stored(vectors).rows.count() <= 100 * n_cores

    monkeypatch.setattr(tiles, "MAX_TASK_VALUES", 100)
    [[mean_vectors]] = (
        layout.stored(vectors)
        .rows.groupBy("_task")
        .count()
        .selectExpr("avg(count)")
        .collect()
    )
    assert mean_vectors <= 50
