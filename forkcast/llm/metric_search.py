"""Exact maximum inner product search over an M-tree whose subtrees are distributed across the cluster.

The root page is broadcast. All other pages are rows of a table, grouped into subtrees that each fit in a task. A query
first searches its home subtree, one of those under its nearest root entry. The results set a minimum score (`floor`),
and the query is then routed only to the subtrees whose covering radius allows a score at least that high.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.functions import vectors as dense
from forkcast.functions.matrices import expand_ranges
from forkcast.llm.broadcasts import broadcast_with_code
from forkcast.llm.integer_vectors import quantize_embeddings, to_padded_matrix
from forkcast.llm.metric_pages import (
    NO_SCORE,
    BestFirstSearch,
    Page,
    Sphere,
    cosines_to_angles,
    bulk_load_pages,
    reach,
)
from forkcast.operators.batching import with_fresh_column_ids
from forkcast.operators.joins import lookup_join
from forkcast.operators.ordering import top_k
from forkcast.sources.scratch import materialise_table

# Number of vector components a task holds for its subtree. The same budget applies to its queries.
VALUES_PER_TASK = 1 << 21
MAX_ROOT_VALUES = 1 << 22
MAX_DISTANCES_PER_BATCH = 1 << 20
PAGE_SCHEMA = (
    "subtree bigint, page bigint, is_leaf boolean, vectors array<bigint>, targets array<bigint>, "
    "parent_distances array<double>, radii array<double>"
)
REQUEST_SCHEMA = (
    "vec_id bigint, vector array<bigint>, floor bigint, subtree bigint, distance double"
)


@dataclass(frozen=True)
class RootPage:
    """Routing vectors and their covering radii. Entry n points to the subtrees in `range(firsts[n], firsts[n + 1])`.

    The vectors are capped at MAX_ROOT_VALUES components (32 MiB). Larger datasets get more subtrees per entry.
    """

    sphere: Sphere
    vectors: np.ndarray
    radii: np.ndarray
    firsts: np.ndarray

    def requests(
        self, queries: pa.RecordBatch, at_home: bool
    ) -> Iterator[pa.RecordBatch]:
        """Route each query to its home subtree if `at_home`, else to all other subtrees that could meet its `floor`."""
        matrix = to_padded_matrix(queries["vector"], self.vectors.shape[1])
        n_subtrees = np.diff(self.firsts)
        max_scores = self.sphere.ceilings(matrix)
        distances = cosines_to_angles(matrix @ self.vectors.T / max_scores[:, None])
        if at_home:
            rows = np.arange(len(matrix))
            entries = distances.argmin(axis=1)
            subtrees = (
                self.firsts[entries] + queries["draw"].to_numpy() % n_subtrees[entries]
            )
        else:
            rows, entries = np.nonzero(
                distances - self.radii
                <= reach(queries["floor"].to_numpy(), max_scores)[:, None]
            )
            pairs, subtrees = expand_ranges(self.firsts[entries], n_subtrees[entries])
            is_unvisited = subtrees != queries["home"].to_numpy()[rows[pairs]]
            rows = rows[pairs[is_unvisited]]
            entries = entries[pairs[is_unvisited]]
            subtrees = subtrees[is_unvisited]
        payload = queries.select(["vec_id", "vector", "floor"])
        for chunk in np.array_split(
            np.arange(len(rows)), 1 + len(rows) * matrix.shape[1] // VALUES_PER_TASK
        ):
            request_batch = payload.take(rows[chunk]).append_column(
                "subtree", pa.array(subtrees[chunk])
            )
            yield request_batch.append_column(
                "distance", pa.array(distances[rows[chunk], entries[chunk]])
            )


@dataclass(frozen=True)
class MetricIndex:
    """A reusable M-tree index over the output of `quantize_embeddings`. `pages` follows PAGE_SCHEMA."""

    root: Broadcast[RootPage]
    pages: DataFrame
    scale: int
    rows_per_task: int

    def search(
        self, queries: DataFrame, k: int = 10, skip_own_id: bool = True
    ) -> DataFrame:
        """Find the top `k` integer inner products for each query (`vec_id`, `embedding`), or all if there are fewer.

        Returns `query_id`, `rank` (1-based), `vec_id` and `score`. The result is exact, and ties go to the smaller id.
        On uniformly distributed high-dimensional vectors, pruning is ineffective and the cost is that of a full scan.

        In both the queries and the index, rows with a null id, a null vector or a null or non-finite value are dropped
        and duplicate rows count once; see `quantize_embeddings`. Short or empty vectors are zero-padded. Other columns
        are ignored; empty input or an empty index gives an empty result.
        """
        if k < 1:
            raise ValueError("k must be positive")
        query_vectors = quantize_embeddings(queries, self.scale).filter(
            F.lit(len(self.root.value.radii) > 0)
        )
        query_vectors = query_vectors.withColumns(
            {"floor": F.lit(NO_SCORE), "draw": F.xxhash64("vec_id")}
        )
        home_requests = materialise_table(self._requests(query_vectors, at_home=True))
        home_results = materialise_table(self._answers(home_requests, k, skip_own_id))

        min_scores = home_results.filter(F.col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS floor"
        )
        bounded_queries = home_requests.selectExpr(
            "vec_id", "vector", "subtree AS home"
        ).join(min_scores, "vec_id", "left")
        bounded_queries = materialise_table(
            bounded_queries.withColumn("floor", F.coalesce("floor", F.lit(NO_SCORE)))
        )
        candidates = home_results.unionByName(
            self._answers(
                self._requests(bounded_queries, at_home=False), k, skip_own_id
            )
        )
        top_results = top_k(
            candidates.drop("rank"), ["query_id"], [F.desc("score"), "vec_id"], k
        )
        return top_results.select(
            "query_id", F.col("place").alias("rank"), "vec_id", "score"
        )

    def _requests(self, queries: DataFrame, at_home: bool) -> DataFrame:
        root = self.root

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _slice_batches(batches, root.value.firsts[-1]):
                yield from root.value.requests(batch, at_home)

        return queries.mapInArrow(route_queries, REQUEST_SCHEMA)

    def _answers(self, requests: DataFrame, k: int, skip_own_id: bool) -> DataFrame:
        """Return the top `k` matches for each request in its subtree. Hot subtrees are replicated per query block."""
        sphere = self.root.value.sphere
        width = self.root.value.vectors.shape[1]

        def search_subtree(pages: pa.Table, queries: pa.Table) -> pa.Table:
            ids, min_scores, distances = (
                queries[name].to_numpy() for name in ("vec_id", "floor", "distance")
            )
            search = BestFirstSearch(
                to_padded_matrix(queries["vector"], width),
                min_scores,
                ids if skip_own_id else None,
                sphere,
                k,
            )
            rows, ranks = np.nonzero(
                search.run(_deserialize_pages(pages, width), distances).scores
                != NO_SCORE
            )
            matches = {
                "vec_id": search.ids[rows, ranks],
                "score": search.scores[rows, ranks],
            }
            return pa.table({"query_id": ids[rows], "rank": ranks + 1, **matches})

        n_blocks = F.ceil(F.count("*") / self.rows_per_task).alias("n_blocks")
        block_counts = materialise_table(requests.groupBy("subtree").agg(n_blocks))
        salted_requests = lookup_join(requests, block_counts, ["subtree"]).withColumn(
            "block", F.expr("pmod(hash(vec_id), n_blocks)")
        )
        pages = self.pages.join(block_counts, "subtree").withColumn(
            "block", F.expr("explode(sequence(0L, n_blocks - 1))")
        )
        cogrouped = (
            with_fresh_column_ids(pages)
            .groupBy("subtree", "block")
            .cogroup(with_fresh_column_ids(salted_requests).groupBy("subtree", "block"))
        )
        return cogrouped.applyInArrow(
            search_subtree, "query_id bigint, rank bigint, vec_id bigint, score bigint"
        )


def build_index(
    embeddings: DataFrame,
    scale: int = 1024,
    page_size: int = 256,
    values_per_task: int = VALUES_PER_TASK,
) -> MetricIndex:
    """Index every valid (`vec_id`, `embedding`) row, quantizing each value x to floor(`scale` * x).

    The root's routing vectors are sampled by hash, and each row is assigned to the nearest one. An entry with too many
    rows for one task, such as a large group of duplicate vectors, is hash-partitioned into several subtrees.
    """
    if page_size < 2:
        raise ValueError("A page must hold at least two entries")
    vectors = materialise_table(quantize_embeddings(embeddings, scale))
    norm = dense.length(F.col("vector").cast("array<double>"))
    n_rows, width, max_norm = vectors.agg(
        F.count("*"), F.max(F.size("vector")), F.max(norm)
    ).first()
    width, sphere = width or 1, Sphere(max_norm or 1.0)
    rows_per_task = max(1, values_per_task // width)
    n_entries = min(
        math.ceil(2 * n_rows / rows_per_task), max(1, MAX_ROOT_VALUES // width)
    )
    # Pre-sample about twice the rows needed, so that no single task has to merge every partition's smallest hashes.
    sample = vectors.filter(
        F.pmod(F.xxhash64("vec_id"), F.lit(max(n_rows, 1))) < 2 * n_entries + 64
    )
    routing_vectors = to_padded_matrix(
        sample.orderBy(F.hash("vec_id"), "vec_id").limit(n_entries).toArrow()["vector"],
        width,
    )

    routed = materialise_table(
        _assign_nearest_root_entry(vectors, routing_vectors, sphere)
    )
    entry_stats = routed.groupBy("entry").agg(
        F.max("distance").alias("radius"),
        F.ceil(F.count("*") / rows_per_task).alias("n_subtrees"),
    )
    used_entries, radii, n_subtrees = (
        column.to_numpy() for column in entry_stats.toArrow().sort_by("entry").columns
    )
    root = RootPage(
        sphere,
        routing_vectors[used_entries],
        radii,
        np.append(0, np.cumsum(n_subtrees)),
    )

    def build_subtree(members: pa.Table) -> pa.Table:
        members = members.sort_by("vec_id")
        ids = members["vec_id"].to_numpy()
        distances = members["distance"].to_numpy()
        pages = dict(
            bulk_load_pages(
                ids,
                to_padded_matrix(members["vector"], width),
                distances,
                sphere,
                page_size,
            )
        )
        return _serialize_pages(members["subtree"][0], pages)

    spark = embeddings.sparkSession
    subtree_ranges = spark.createDataFrame(
        pa.table(
            {"entry": used_entries, "first": root.firsts[:-1], "n_subtrees": n_subtrees}
        )
    )
    subtree_id = F.expr("first + pmod(hash(entry, vec_id), n_subtrees) AS subtree")
    members = routed.join(F.broadcast(subtree_ranges), "entry").select(
        subtree_id, "vec_id", "vector", "distance"
    )
    pages = materialise_table(
        members.groupBy("subtree").applyInArrow(build_subtree, PAGE_SCHEMA)
    )
    return MetricIndex(broadcast_with_code(spark, root), pages, scale, rows_per_task)


def _assign_nearest_root_entry(
    vectors: DataFrame, routing_vectors: np.ndarray, sphere: Sphere
) -> DataFrame:
    """Add each row's nearest root `entry` and the `distance` to it."""
    routing_broadcast = vectors.sparkSession.sparkContext.broadcast(
        sphere.lifted(routing_vectors)
    )
    width = routing_vectors.shape[1]

    def assign_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, len(routing_broadcast.value)):
            cosines = (
                sphere.lifted(to_padded_matrix(batch["vector"], width))
                @ routing_broadcast.value.T
            )
            with_entry = batch.append_column("entry", pa.array(cosines.argmax(axis=1)))
            yield with_entry.append_column(
                "distance", pa.array(cosines_to_angles(cosines.max(axis=1)))
            )

    return vectors.mapInArrow(
        assign_entries,
        "vec_id bigint, vector array<bigint>, entry bigint, distance double",
    )


def _slice_batches(
    batches: Iterator[pa.RecordBatch], distances_per_row: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose distance matrix fits in MAX_DISTANCES_PER_BATCH, with at least one row each."""
    slice_size = max(1, MAX_DISTANCES_PER_BATCH // max(distances_per_row, 1))
    for batch in batches:
        yield from (
            batch.slice(start, slice_size) for start in range(0, len(batch), slice_size)
        )


def _serialize_pages(subtree_id: pa.Scalar, pages: dict[int, Page]) -> pa.Table:
    return pa.table(
        {
            "subtree": pa.repeat(subtree_id, len(pages)),
            "page": list(pages),
            "is_leaf": [page.is_leaf for page in pages.values()],
            "vectors": [
                page.vectors.astype(np.int64).ravel() for page in pages.values()
            ],
            "targets": [page.targets for page in pages.values()],
            "parent_distances": [page.parent_distances for page in pages.values()],
            "radii": [page.radii for page in pages.values()],
        }
    )


def _deserialize_pages(table: pa.Table, width: int) -> dict[int, Page]:
    pages = {}
    columns = ["page", "is_leaf", "vectors", "targets", "parent_distances", "radii"]
    for page_id, is_leaf, *array_fields in zip(*table.select(columns).columns):
        vectors, *other_fields = (field.values.to_numpy() for field in array_fields)
        pages[page_id.as_py()] = Page(
            is_leaf.as_py(),
            vectors.reshape(-1, width).astype(np.float64),
            *other_fields
        )
    return pages
