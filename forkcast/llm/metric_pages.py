"""Build and search the pages of an M-tree (Ciaccia, Patella and Zezula, 1997) subtree that fits in a single task.

The inner product is not a metric, so indexed vectors get an extra coordinate that brings them all to the maximum norm
(Bachrach et al., 2014). Queries have 0 in that coordinate, so scores are unchanged and a higher score means a smaller
angle. Angular distance is a metric, and all distances in this module are angular. They are used only for pruning;
ranking uses exact scores.
"""

import heapq
import itertools
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

from forkcast.llm.integer_vectors import inner_products, rowwise_inner_products

NO_SCORE = -np.iinfo(np.int64).max
FAN_OUT = 16
# Well above the rounding error of an angle, so that tied vectors are never pruned.
ANGLE_TOLERANCE = 1e-5
BANDS_PER_DOUBLING = 2
# Approximate cost of scoring a pair individually, relative to scoring it in a matrix product.
SINGLE_PAIR_COST = 8


@dataclass(frozen=True)
class Sphere:
    """The sphere that indexed vectors are lifted onto. `radius` is an upper bound on their norms."""

    radius: float

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Convert indexed vectors to unit vectors with one extra coordinate."""
        scaled = vectors / self.radius
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - np.vecdot(scaled, scaled), 0))]
        )

    def ceilings(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's maximum score, reached at distance 0. A zero query is orthogonal to every vector."""
        return np.maximum(np.linalg.norm(queries, axis=1), 1) * self.radius


def cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    """Convert cosine similarities to angular distances."""
    return np.arccos(np.clip(cosines, -1, 1))


def reach(min_scores: np.ndarray, max_scores: np.ndarray) -> np.ndarray:
    """Return each query's search radius: the largest distance at which a vector can still meet its minimum score."""
    return cosines_to_angles(min_scores / max_scores) + ANGLE_TOLERANCE


@dataclass(frozen=True)
class Page:
    """An M-tree node. Each entry holds a vector and its distance to the parent routing vector.

    In a leaf, `targets` are vector ids and `radii` are zero. In an internal node, `targets` are child page numbers
    and `radii` are the covering radii of their subtrees.
    """

    is_leaf: bool
    vectors: np.ndarray
    targets: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray


def bulk_load_pages(
    ids: np.ndarray,
    vectors: np.ndarray,
    parent_distances: np.ndarray,
    sphere: Sphere,
    page_size: int,
) -> Iterator[tuple[int, Page]]:
    """Bulk-load a subtree rooted at page 0 by recursively assigning vectors to the nearest sampled routing vector."""
    points = sphere.lifted(vectors)
    rng = np.random.default_rng(0)
    page_ids = itertools.count(1)
    stack = [(0, np.arange(len(ids)), parent_distances)]
    while stack:
        page_id, members, parent_distances = stack.pop()
        if len(members) <= page_size:
            yield page_id, Page(
                True,
                vectors[members],
                ids[members],
                parent_distances,
                np.zeros(len(members)),
            )
            continue
        n_routers = min(FAN_OUT, page_size, 2 * len(members) // page_size)
        router_indices = rng.choice(len(members), n_routers, replace=False)
        distances = cosines_to_angles(
            points[members] @ points[members[router_indices]].T
        )
        # Break ties randomly so that duplicates spread across routing vectors and the tree stays shallow.
        nearest = (distances + ANGLE_TOLERANCE * rng.random(distances.shape)).argmin(
            axis=1
        )
        nearest[router_indices] = np.arange(n_routers)
        clusters = [
            (next(page_ids), members[nearest == i], distances[nearest == i, i])
            for i in range(n_routers)
        ]
        child_ids = np.array([child_id for child_id, _, _ in clusters])
        radii = np.array(
            [member_distances.max() for _, _, member_distances in clusters]
        )
        yield page_id, Page(
            False,
            vectors[members[router_indices]],
            child_ids,
            parent_distances[router_indices],
            radii,
        )
        stack += clusters


class BestFirstSearch:
    """Find the top `k` `scores` and their `ids` for a block of queries.

    Each query skips its excluded id and any score below its minimum, and visits pages in order of their distance
    lower bound. The bounds are bucketed into bands, so that queries with similar priority read a page in one batch.
    """

    def __init__(
        self,
        queries: np.ndarray,
        min_scores: np.ndarray,
        excluded_ids: np.ndarray | None,
        sphere: Sphere,
        k: int,
    ):
        self._queries = queries
        self._barred = excluded_ids
        self._ceilings = sphere.ceilings(queries)
        self._floors, self._reach = min_scores.copy(), reach(min_scores, self._ceilings)
        self._queue, self._tickets = [], itertools.count()
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.n_computed = 0

    def run(
        self, pages: Mapping[int, Page], parent_distances: np.ndarray
    ) -> "BestFirstSearch":
        """Search a subtree, given each query's distance to the subtree's parent routing vector."""
        self._enqueue(
            0,
            np.arange(len(self._queries)),
            parent_distances,
            np.zeros(len(parent_distances)),
        )
        while self._queue:
            _, _, page_id, query_indices, parent_distances, lower_bounds = (
                heapq.heappop(self._queue)
            )
            in_range = lower_bounds <= self._reach[query_indices]
            if in_range.any():
                self._read(
                    pages[page_id], query_indices[in_range], parent_distances[in_range]
                )
        return self

    def _read(
        self, page: Page, query_indices: np.ndarray, parent_distances: np.ndarray
    ) -> None:
        # By the triangle inequality, the two known distances to the parent bound the query-to-entry distance.
        candidate_mask = (
            np.abs(parent_distances[:, None] - page.parent_distances) - page.radii
            <= self._reach[query_indices, None]
        )
        scores = self._score(query_indices, page.vectors, candidate_mask)
        if page.is_leaf:
            self._offer(query_indices, page.targets, scores)
            return
        distances = cosines_to_angles(scores / self._ceilings[query_indices, None])
        lower_bounds = distances - page.radii
        for entry, in_range in enumerate(
            (candidate_mask & (lower_bounds <= self._reach[query_indices, None])).T
        ):
            self._enqueue(
                page.targets[entry],
                query_indices[in_range],
                distances[in_range, entry],
                lower_bounds[in_range, entry],
            )

    def _score(
        self, query_indices: np.ndarray, vectors: np.ndarray, candidate_mask: np.ndarray
    ) -> np.ndarray:
        """Score the candidate pairs. Other pairs get NO_SCORE, unless computing the full matrix is cheaper."""
        if (
            SINGLE_PAIR_COST * np.count_nonzero(candidate_mask) > candidate_mask.size
            and len(query_indices) > SINGLE_PAIR_COST
        ):
            self.n_computed += candidate_mask.size
            return inner_products(self._queries[query_indices], vectors)
        rows, entries = np.nonzero(candidate_mask)
        self.n_computed += len(rows)
        scores = np.full(candidate_mask.shape, NO_SCORE)
        scores[rows, entries] = rowwise_inner_products(
            self._queries[query_indices[rows]], vectors[entries]
        )
        return scores

    def _offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        qualifies = (scores >= self._floors[query_indices, None]) & (scores != NO_SCORE)
        if self._barred is not None:
            qualifies &= ids != self._barred[query_indices, None]
        has_candidates = qualifies.any(axis=1)
        query_indices = query_indices[has_candidates]
        candidate_scores = np.where(
            qualifies[has_candidates], scores[has_candidates], NO_SCORE
        )
        scores = np.hstack([self.scores[query_indices], candidate_scores])
        ids = np.hstack(
            [self.ids[query_indices], np.broadcast_to(ids, candidate_scores.shape)]
        )
        top_indices = np.lexsort((ids, -scores))[:, : self.scores.shape[1]]
        self.scores[query_indices], self.ids[query_indices] = (
            np.take_along_axis(values, top_indices, axis=1) for values in (scores, ids)
        )
        self._floors[query_indices] = np.maximum(
            self._floors[query_indices], self.scores[query_indices, -1]
        )
        self._reach[query_indices] = reach(
            self._floors[query_indices], self._ceilings[query_indices]
        )

    def _enqueue(
        self,
        page_id: int,
        query_indices: np.ndarray,
        parent_distances: np.ndarray,
        lower_bounds: np.ndarray,
    ) -> None:
        bands = np.ceil(
            BANDS_PER_DOUBLING * np.log2(np.maximum(lower_bounds, ANGLE_TOLERANCE))
        )
        for band in np.unique(bands):
            in_band = bands == band
            heapq.heappush(
                self._queue,
                (
                    band,
                    next(self._tickets),
                    page_id,
                    query_indices[in_band],
                    parent_distances[in_band],
                    lower_bounds[in_band],
                ),
            )
