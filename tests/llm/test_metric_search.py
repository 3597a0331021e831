import dataclasses
import math

import numpy as np
import pytest

from forkcast.llm import metric_search, queries, queries_sql
from forkcast.llm.metric_pages import (
    NO_SCORE,
    BestFirstSearch,
    Sphere,
    cosines_to_angles,
    bulk_load_pages,
)
from forkcast.llm.metric_search import build_index
from tests.llm.corpus import embeddings, query_corpus, with_conflicting_columns
from tests.support import assert_same_rows


def brute_force_knn(query_rows, rows, k, scale=1024):
    """Compute the exact top k inner products from (id, vector) tuples using Python integers."""
    query_rows, rows = (
        {
            row[0]: [math.floor(scale * float(np.float32(x))) for x in row[1]]
            for row in side
        }
        for side in (query_rows, rows)
    )
    neighbours = []
    for query_id, query in query_rows.items():
        scored = sorted(
            (-sum(a * b for a, b in zip(query, row)), n)
            for n, row in rows.items()
            if n != query_id
        )
        neighbours += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(scored[:k], 1)
        ]
    return sorted(neighbours)


def make_clustered_vectors(n_rows, n_clusters, width=16, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(n_clusters, width))
    matrix = centres[np.arange(n_rows) % n_clusters] + 0.03 * rng.normal(
        size=(n_rows, width)
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


class LocalSubtree:
    """Build and search a subtree without Spark, using the first vector as the parent routing entry."""

    def __init__(self, matrix, page_size):
        self.vectors = np.floor(1024 * matrix)
        self.sphere = Sphere(np.linalg.norm(self.vectors, axis=1).max())
        parent_distances = self.distances(self.vectors, self.vectors[0])
        self.pages = dict(
            bulk_load_pages(
                np.arange(len(matrix)),
                self.vectors,
                parent_distances,
                self.sphere,
                page_size,
            )
        )

    def distances(self, vectors, pivot):
        return cosines_to_angles(
            self.sphere.lifted(vectors) @ self.sphere.lifted(pivot[None])[0]
        )

    def search(self, query_vectors, k=10):
        search = BestFirstSearch(
            query_vectors, np.full(len(query_vectors), NO_SCORE), None, self.sphere, k
        )
        return search.run(
            self.pages,
            cosines_to_angles(
                query_vectors @ self.vectors[0] / self.sphere.ceilings(query_vectors)
            ),
        )

    def ids_below(self, page_id):
        page = self.pages[page_id]
        return (
            page.targets
            if page.is_leaf
            else np.concatenate([self.ids_below(child) for child in page.targets])
        )

    def depth(self, page_id=0):
        return (
            1
            if self.pages[page_id].is_leaf
            else 1 + max(map(self.depth, self.pages[page_id].targets))
        )


def test_top_inner_products_match_reference_sql(spark, supplied):
    expected = query_corpus(queries_sql.TOP_INNER_PRODUCTS, supplied(0.1))
    assert len(expected) == 200
    assert_same_rows(queries.top_inner_products(spark, supplied(0.1)), expected)


def test_bulk_load_stores_each_vector_once_within_covering_radii_despite_duplicates():
    matrix = np.random.default_rng(1).normal(size=(3000, 6))
    matrix[1000:] = matrix[7]
    tree = LocalSubtree(matrix, page_size=16)
    assert sorted(tree.ids_below(0)) == list(range(3000)) and tree.depth() < 10
    for page in tree.pages.values():
        assert 0 < len(page.targets) <= 16
        for pivot, child, radius in (
            zip(page.vectors, page.targets, page.radii) if not page.is_leaf else ()
        ):
            child_page = tree.pages[child]
            assert tree.distances(
                tree.vectors[tree.ids_below(child)], pivot
            ).max() == pytest.approx(radius, abs=1e-6)
            np.testing.assert_allclose(
                child_page.parent_distances,
                tree.distances(child_page.vectors, pivot),
                atol=1e-6,
            )


@pytest.mark.parametrize("seed", range(20))
def test_subtree_search_is_exact_with_varying_norms_and_ties(seed):
    rng = np.random.default_rng(seed)
    width = rng.integers(1, 6)
    divisor = rng.choice([1, 300, 1024])
    matrix = (
        np.round(rng.normal(size=(640, width)) * rng.lognormal(size=(640, 1)) * 3)
        / divisor
    )
    tree = LocalSubtree(matrix[:600], page_size=rng.integers(2, 40))
    query_vectors = np.floor(1024 * matrix[600:])
    scores = query_vectors @ tree.vectors.T
    result = tree.search(query_vectors)
    np.testing.assert_array_equal(
        result.ids, np.argsort(-scores, kind="stable")[:, :10]
    )
    np.testing.assert_array_equal(result.scores, -np.sort(-scores)[:, :10])


def test_radius_and_parent_distance_pruning_each_reduce_computations():
    tree = LocalSubtree(make_clustered_vectors(20_000, 20_000, width=3), page_size=128)
    query_vectors = tree.vectors[::200]
    n_with_full_pruning = tree.search(query_vectors).n_computed
    for page_id, page in tree.pages.items():
        tree.pages[page_id] = dataclasses.replace(
            page, radii=page.radii + np.pi * page.is_leaf
        )
    assert (
        1.3 * n_with_full_pruning
        < tree.search(query_vectors).n_computed
        < 0.05 * len(query_vectors) * 20_000
    )


def test_search_is_exact_across_many_subtrees_with_duplicates(spark):
    matrix = (
        np.random.default_rng(2).normal(size=(900, 8))
        * np.linspace(0.5, 2, 900)[:, None]
    )
    matrix[::3] = 2 * matrix[1]
    rows = [(n - 450, vector) for n, vector in enumerate(matrix.tolist())]
    index = build_index(embeddings(spark, rows), page_size=8, values_per_task=8 * 50)
    actual = index.search(embeddings(spark, rows[::2]), k=7).collect()
    assert sorted(map(tuple, actual)) == brute_force_knn(rows[::2], rows, 7)

    sizes = (
        index.pages.filter("is_leaf")
        .selectExpr("subtree", "size(targets) AS n")
        .groupBy("subtree")
        .sum("n")
    )
    sizes = [size for _, size in sizes.collect()]
    assert sum(sizes) == 900 and max(sizes) < 2 * 50


def test_queries_are_routed_only_to_candidate_subtrees(spark, monkeypatch):
    rows = list(enumerate(make_clustered_vectors(2000, 10).tolist()))
    request_counts = []
    original_answers = metric_search.MetricIndex._answers

    def count_requests(index, requests, *args):
        request_counts.append(requests.count())
        return original_answers(index, requests, *args)

    monkeypatch.setattr(metric_search.MetricIndex, "_answers", count_requests)
    index = build_index(embeddings(spark, rows), page_size=16, values_per_task=16 * 50)
    assert sorted(
        map(tuple, index.search(embeddings(spark, rows[:50])).collect())
    ) == brute_force_knn(rows[:50], rows, 10)
    assert sum(request_counts) < 0.2 * 50 * index.root.value.firsts[-1]


def test_handles_edge_case_rows(spark):
    invalid = [
        (None, [1.0, 1.0]),
        (20, None),
        (21, [1.0, None]),
        (22, [float("nan")]),
        (23, [float("-inf"), 1.0]),
    ]
    overflowing = (24, [1e30, 0.0])
    superseded = (1, [-9.0, 9.0])
    valid = [
        (1, [1.0, -0.0001]),
        (2, []),
        (3, [0.0, 0.0]),
        (4, [-1.0]),
        (5, [1.0, 2.0, 3.0]),
        (-(2**63), [1.0]),
    ]
    valid += [
        (6, [2e6, 0.001]),
        (7, [2e6, 0.002]),
        (8, [2e6, 0.003]),
        (9, [0.001] * 5000),
    ]
    df = with_conflicting_columns(
        embeddings(spark, [*invalid, overflowing, superseded, *valid, *valid[:3]])
    )
    index = build_index(df, page_size=2)
    assert sorted(map(tuple, index.search(df, k=20).collect())) == brute_force_knn(
        valid, valid, 20
    )
    [self_match] = index.search(
        embeddings(spark, [(4, [-1.0] + [0.0] * 6000)]), k=1, skip_own_id=False
    ).collect()
    assert self_match == (4, 1, 4, 1024 * 1024)


@pytest.mark.parametrize(
    "asked, rows",
    [([], []), ([(1, [1.0])], []), ([], [(1, [1.0])]), ([(1, [])], [(1, [])])],
)
def test_search_returns_no_rows_without_queries_or_candidates(spark, asked, rows):
    assert (
        build_index(embeddings(spark, rows)).search(embeddings(spark, asked)).collect()
        == []
    )
