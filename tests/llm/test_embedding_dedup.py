import numpy as np
import pytest

from forkcast.llm import embedding_dedup, kmeans, queries
from forkcast.llm.embedding_dedup import find_embedding_groups
from forkcast.llm.tables import SCHEMAS, read_table
from tests.llm.corpus import smallest_reachable, with_conflicting_columns
from tests.support import normalise_rows


def embeddings(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["embeddings"])


def brute_force_dedup(vectors):
    ids, arrays, labels = map(np.array, zip(*vectors.collect()))
    unit_vectors = normalise_rows(arrays)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    roots = smallest_reachable(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    return sorted(
        (n, degree, roots[n], n == roots[n])
        for n, degree in zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    )


def test_embedding_duplicates_match_brute_force(spark, supplied):
    expected = brute_force_dedup(read_table(spark, supplied(0.01), "embeddings"))
    assert (
        sorted(
            map(tuple, queries.embedding_duplicates(spark, supplied(0.01)).collect())
        )
        == expected
    )


def test_blockwise_comparison_of_large_cluster_matches_brute_force(spark):
    rng = np.random.default_rng(0)
    cluster = rng.normal(size=32) + 0.1 * rng.normal(size=(300, 32))
    matrix = np.vstack([rng.normal(size=(600, 32)), cluster, cluster[:20], cluster[:5]])
    vectors = embeddings(spark, [(n, row, 0) for n, row in enumerate(matrix.tolist())])
    assert sorted(
        map(tuple, find_embedding_groups(vectors, block=40).collect())
    ) == brute_force_dedup(vectors)


@pytest.fixture
def rows_compared(monkeypatch):
    """Record the number of vector rows passed to each `_compare_blocks` call."""
    counts = []
    original_compare = embedding_dedup._compare_blocks

    def count_and_compare(pairs, min_cosine):
        counts.append(pairs.count())
        return original_compare(pairs, min_cosine)

    monkeypatch.setattr(embedding_dedup, "_compare_blocks", count_and_compare)
    return counts


def test_anisotropic_vectors_keep_small_cells_and_high_recall(spark, rows_compared):
    rng = np.random.default_rng(3)
    base_vectors = normalise_rows(1 + 0.55 * rng.normal(size=(11_000, 64)))
    noise = rng.normal(size=(1000, 64))
    orthogonal = normalise_rows(
        noise - base_vectors[:1000] * np.vecdot(noise, base_vectors[:1000])[:, None]
    )
    matrix = np.vstack(
        [
            base_vectors,
            0.9801 * base_vectors[:1000] + np.sqrt(1 - 0.9801**2) * orthogonal,
        ]
    )
    groups = find_embedding_groups(
        embeddings(spark, [(n, row, 0) for n, row in enumerate(matrix.tolist())])
    )
    assert (
        groups.filter("vec_id >= 11000 AND component_id = vec_id - 11000").count()
        >= 980
    )
    # Allow at most 8x the rows required for a quarter of the vectors, each assigned to three cells.
    assert rows_compared[0] <= 8 * 3 * len(matrix) / 4


def test_tight_cluster_has_exact_link_counts_without_pairwise_comparison(
    spark, rows_compared
):
    rng = np.random.default_rng(4)
    cluster = (
        rng.normal(size=32)
        + rng.normal(size=(1000, 32))
        * np.where(np.arange(1000) < 20, 0.17, 0.02)[:, None]
    )
    matrix = np.vstack([rng.normal(size=(500, 32)), cluster, cluster[10:30]])
    vectors = embeddings(spark, [(n, row, 0) for n, row in enumerate(matrix.tolist())])
    assert sorted(
        map(tuple, find_embedding_groups(vectors, block=100).collect())
    ) == brute_force_dedup(vectors)
    assert rows_compared[0] <= 3.5 * len(matrix)


def test_cosine_threshold_is_inclusive(spark):
    vectors = embeddings(
        spark, [(1, [1.0, 0.0, 0.0, 0.0], 0), (2, [1.0, 1.0, 1.0, 1.0], 0)]
    )
    assert sorted(find_embedding_groups(vectors, min_cosine=0.5).collect()) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
    ]


def test_recall_for_pairs_near_threshold(spark):
    rng = np.random.default_rng(1)
    base_vectors = normalise_rows(rng.normal(size=(2000, 64)))
    noise = rng.normal(size=(2000, 64))
    orthogonal = normalise_rows(
        noise - base_vectors * (noise * base_vectors).sum(axis=1, keepdims=True)
    )
    cosines = np.where(np.arange(2000) < 1500, 0.9801, 0.9799)[:, None]
    matrix = np.vstack(
        [base_vectors, cosines * base_vectors + np.sqrt(1 - cosines**2) * orthogonal]
    )
    groups = find_embedding_groups(
        embeddings(spark, [(n, row, 0) for n, row in enumerate(matrix.tolist())])
    )
    linked = [row.vec_id % 2000 for row in groups.filter("n_links > 0").collect()]
    assert max(linked) < 1500 and len(linked) >= 0.98 * 3000


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [(100 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (200, [1.0, 2.0], None),
        (201, [1.0, 2.0], None),
        (202, [1.0, 2.0], 2),
        (203, [1.0, 2.0, 0.0], 1),
    ]
    singletons = [(n, 0, n, True) for n, _, _ in rows]
    rows += [
        (3, [1.0, 2.0], 1),
        (3, [1.0, 2.0], 1),
        (2, [1e38, 2e38], 1),
        (None, [1e-30, 2e-30], 1),
    ]
    actual = find_embedding_groups(
        with_conflicting_columns(embeddings(spark, rows))
    ).collect()
    linked = [(3, 3, 2, False), (3, 3, 2, False), (2, 3, 2, True), (None, 3, 2, False)]
    assert sorted(map(tuple, actual), key=repr) == sorted(singletons + linked, key=repr)


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_handles_empty_input_and_null_vector(spark, rows):
    assert find_embedding_groups(embeddings(spark, rows)).collect() == [
        (n, 0, n, True) for n, _, _ in rows
    ]


def test_kmeans_iterations_improve_centroids(spark):
    matrix = np.random.default_rng(2).normal(size=(400, 8))
    vectors = spark.createDataFrame(
        [(row,) for row in matrix.tolist()], "vector array<double>"
    )
    initial, fitted = (
        kmeans.fit_centroids(vectors, 10, n_iterations=n) for n in (0, 3)
    )
    assert np.linalg.norm(fitted, axis=1) == pytest.approx(np.ones(10))
    assert (normalise_rows(matrix) @ fitted.T).max(axis=1).mean() > (
        normalise_rows(matrix) @ initial.T
    ).max(axis=1).mean() + 0.03
