"""Tests for tasks that keep their vectors packed in memory."""

import numpy as np
import pyarrow as pa

from forkcast.functions import packed_counts
from forkcast.operators import profiles, tiles
from tests.support import assert_same_rows


def all_pairs(tile):
    targets, candidates = np.indices(tile.similarities.shape).reshape(2, -1)
    return {
        "target": targets,
        "candidate": candidates,
        "cosine": tile.similarities.ravel(),
    }


def test_packed_vector_replication_is_bounded_by_cores_when_unpacked_size_exceeds_limit(
    spark, monkeypatch
):
    users = spark.range(100).selectExpr("'Town' AS city", "string(id) AS user_id", "id")
    terms = "explode(array(string(id % 3), string(3 + id % 7), string(10 + id % 11))) AS term"
    counts = (
        users.selectExpr("city", "user_id", terms, "id")
        .selectExpr("*", "1 + id * term % 4 AS tf")
        .drop("id")
    )
    vectors = profiles.counts_to_tfidf_vectors(
        counts, profiles.vocabulary(counts, users)
    ).localCheckpoint()
    n_cores = spark.sparkContext.defaultParallelism
    # Three of the users in visits have no vector.
    visits = spark.range(500 * n_cores).selectExpr(
        "'Town' AS city", "string(id % 103) AS user_id", "id div 5 AS place"
    )
    layout = tiles.Tiles(visits, visits, "place")
    expected = layout.compare(
        vectors, all_pairs, {"cosine": "double"}, of_candidate={"user_id": "other"}
    ).toArrow()

    monkeypatch.setattr(tiles, "USERS_PER_TASK", 20)
    monkeypatch.setattr(tiles, "MAX_TASK_VALUES", 40)
    stored = layout.stored(vectors)
    assert stored.rows.count() <= 100 * n_cores
    actual = layout.compare(
        stored, all_pairs, {"cosine": "double"}, of_candidate={"user_id": "other"}
    )
    assert_same_rows(actual, expected)

    monkeypatch.setattr(tiles, "MAX_TASK_PACKED_BYTES", 500)
    [[mean_bytes]] = (
        layout.stored(vectors)
        .rows.selectExpr("sum(length(packed)) / count(DISTINCT _task)")
        .collect()
    )
    assert mean_bytes <= 500


def test_unpacking_respects_task_value_limit(monkeypatch):
    original_vector_batch = tiles.vector_batch
    batch_sizes = []
    monkeypatch.setattr(
        tiles,
        "vector_batch",
        lambda rows: batch_sizes.append(len(rows)) or original_vector_batch(rows),
    )
    codes = pa.array(
        [
            [(5 << packed_counts.RANK_BITS) + rank for rank in (n, n + 1)]
            for n in range(12)
        ]
    )
    packed = packed_counts._pack(pa.array([12] * 12), codes, pa.array([[1, 1]] * 12))
    pairs = [(np.array([n]), np.array([n + 1])) for n in range(11)]
    actual = tiles._compute_tile_cosines(
        pa.table({"packed": packed, "n_values": [2] * 12}), np.arange(12), pairs, 8
    )
    np.testing.assert_allclose([cosines.item() for *_, cosines in actual], [0.5] * 11)
    assert max(batch_sizes) == 4
