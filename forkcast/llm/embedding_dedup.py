"""Find near-duplicate embeddings by cosine similarity within spherical k-means cells (based on Abbas et al., 2023)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.functions.matrices import cosine_matrix, to_matrix
from forkcast.llm.components import propagate_component_min, union_components
from forkcast.llm.kmeans import (
    to_normalized_matrix,
    fit_centroids,
    find_nearest_cells,
    rescale_rows,
)
from forkcast.operators.joins import lookup_join
from forkcast.sources.scratch import materialise_table

COPY_KEY = ["label", "digest", "second_digest"]
CELL = ["label", "width", "cell"]
# Safety margin that exceeds the float32 rounding error in a vector's cosine similarity to a centroid.
CORE_SLACK = 1e-5


def find_embedding_groups(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    n_cells: int | None = None,
    n_probes: int = 3,
    block: int = 512,
) -> DataFrame:
    """Group vectors (`vec_id`, `embedding`, `label`) connected by a cosine similarity of at least `min_cosine`.

    Returns one row per input row: `vec_id`, `n_links` (the number of other rows it matches directly), `component_id`
    (the minimum id in its group) and `kept` (true for that id). Only vectors with the same label and dimension are
    compared.

    Each vector is assigned to the cells of its `n_probes` nearest centroids, and two vectors are compared if they
    share a cell. Similarities use double precision, so there are no false positives; a match is missed only if the
    pair shares no cell. Cells of any size are compared exhaustively, in matrix products of about `block` by `block`
    vectors. Exact duplicates are compared once. Vectors within half the threshold angle of a centroid (its core) are
    guaranteed to match each other, so they are counted without being compared.

    A row matches nothing if its label is null, or its vector is null, empty, zero or has a null or non-finite value.
    The `min_cosine` threshold is inclusive. Duplicate rows match each other and get identical results. A null id is
    the minimum only if its group has no other id. Other columns are ignored; empty input produces empty output.
    """
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    is_valid = F.coalesce(
        F.isnotnull("label") & is_finite & F.exists(vector, lambda value: value != 0),
        F.lit(False),
    )
    keyed = embeddings.select(
        "vec_id",
        vector.alias("vector"),
        F.when(is_valid, F.col("label")).alias("label"),
        F.xxhash64(vector).alias("digest"),
        F.xxhash64(F.size(vector), vector).alias("second_digest"),
    )
    deduplicated = (
        keyed.filter(F.isnotnull("label"))
        .groupBy(*COPY_KEY, "vector")
        .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    )
    distinct = materialise_table(
        deduplicated.withColumn("node", F.monotonically_increasing_id())
    )

    # Merge cells whose members lie within twice the threshold angle, to avoid splitting a near-duplicate cluster.
    centroids = fit_centroids(
        distinct, n_cells, merge_above=2 * min_cosine**2 - 1 if min_cosine > 0 else -1
    )
    members = _assign_cells(
        distinct, centroids, n_probes, np.sqrt(max(1 + min_cosine, 0) / 2) + CORE_SLACK
    )
    block_edges = _compare_blocks(_replicate_to_block_pairs(members, block), min_cosine)
    edges = materialise_table(
        block_edges.unionByName(_build_core_edges(members.filter("in_core")))
    )

    nodes = propagate_component_min(
        distinct.drop("vector"), edges.filter("node != parent"), "first"
    )
    nodes = nodes.join(
        edges.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
    )
    component_id = F.coalesce("first", "vec_id")
    return lookup_join(keyed.drop("vector"), nodes, COPY_KEY, "left").select(
        "vec_id",
        (F.zeroifnull("n_links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _assign_cells(
    distinct: DataFrame, centroids: np.ndarray, n_probes: int, core_cosine: float
) -> DataFrame:
    """Return one row per vector and assigned `cell`.

    An `in_core` vector is assigned to a single cell, since its neighbours probe that cell.
    """
    centroids_bc = distinct.sparkSession.sparkContext.broadcast(centroids)

    @F.arrow_udf("cells array<int>, in_core boolean")
    def assign_batch(vectors: pa.Array) -> pa.Array:
        normalized = to_normalized_matrix(vectors, centroids_bc.value.shape[1])
        cells = find_nearest_cells(normalized, centroids_bc.value, n_probes)
        cosines = np.column_stack(
            [
                np.vecdot(centroids_bc.value[probe], normalized, dtype=np.float64)
                for probe in cells.T
            ]
        )
        in_core = (cosines.max(axis=1) >= core_cosine) & (
            vectors.value_lengths().to_numpy() == normalized.shape[1]
        )
        cells[in_core] = np.take_along_axis(
            cells, cosines.argmax(axis=1, keepdims=True), axis=1
        )[in_core]
        cell_lists = pa.FixedSizeListArray.from_arrays(
            cells.ravel(), cells.shape[1]
        ).cast(pa.list_(pa.int32()))
        return pa.StructArray.from_arrays(
            [cell_lists, in_core], names=["cells", "in_core"]
        )

    assigned = distinct.withColumns(
        {"width": F.size("vector"), "place": assign_batch("vector")}
    )
    indexed = materialise_table(
        assigned.select("node", "copies", "vector", "label", "width", "place.*")
    )
    return indexed.withColumn("cell", F.explode(F.array_distinct("cells")))


def _build_core_edges(cores: DataFrame) -> DataFrame:
    """Build the edges and link counts that `_compare_blocks` would produce within each core."""
    totals = cores.groupBy(*CELL).agg(
        F.min("node").alias("parent"), F.sum("copies").alias("n_rows")
    )
    return (
        lookup_join(cores, totals, CELL)
        .selectExpr("node", "parent", "n_rows - copies AS n_links")
        .filter("n_links > 0")
    )


def _replicate_to_block_pairs(members: DataFrame, block: int) -> DataFrame:
    """Hash-partition each cell into blocks, and replicate each vector to every block pair that includes its block.

    Core blocks are numbered last and are never paired with each other.
    """
    n_outer, n_inner = (
        F.ceil(F.count_if(F.col("in_core") == in_core) / block)
        for in_core in (False, True)
    )
    sizes = members.groupBy(*CELL).agg(
        n_outer.alias("n_outer"), n_inner.alias("n_inner"), F.count("*").alias("size")
    )
    replicas = lookup_join(
        members, sizes.filter("size > 1 AND n_outer > 0"), CELL
    ).selectExpr(
        *members.columns,
        "if(in_core, n_outer, 0) + pmod(xxhash64(node), if(in_core, n_inner, n_outer)) AS block",
        "explode(sequence(0L, n_outer + if(in_core, 0, n_inner) - 1)) AS other",
    )
    return replicas.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    ).drop("other")


def _compare_blocks(pairs: DataFrame, min_cosine: float) -> DataFrame:
    """Return each matched `node` per block pair, with its local `n_links` and a `parent` preserving connectivity."""

    def compare_block_pair(table: pa.Table) -> pa.Table:
        vectors = rescale_rows(to_matrix(table["vector"]))
        cells = to_matrix(table["cells"])
        nodes, copies, blocks = (
            table[name].to_numpy() for name in ("node", "copies", "block")
        )
        cell, low, high = (table[name][0].as_py() for name in ("cell", "low", "high"))
        left = np.flatnonzero(blocks == low)
        right = np.flatnonzero(blocks == high)
        is_match = cosine_matrix(vectors[left], vectors[right]) >= min_cosine
        left_indices, right_indices = np.nonzero(
            np.triu(is_match, 1) if low == high else is_match
        )
        left = left[left_indices]
        right = right[right_indices]
        # Count a pair only in its lowest-numbered shared cell, to avoid double counting.
        is_shared = (cells[left][:, :, None] == cells[right][:, None, :]).any(axis=2)
        is_first_shared_cell = ~(is_shared & (cells[left] < cell)).any(axis=1)
        left = left[is_first_shared_cell]
        right = right[is_first_shared_cell]
        roots = np.arange(len(nodes))
        union_components(roots, left, right)
        n_links = np.bincount(left, copies[right], len(nodes)) + np.bincount(
            right, copies[left], len(nodes)
        )
        edges = pa.table(
            {"node": nodes, "parent": nodes[roots], "n_links": n_links.astype(np.int64)}
        )
        return edges.filter(n_links > 0)

    return pairs.groupBy(*CELL, "low", "high").applyInArrow(
        compare_block_pair, "node bigint, parent bigint, n_links bigint"
    )
