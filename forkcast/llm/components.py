"""Connected components of a document graph, using alternating star contraction (Kiveris et al., 2014)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.operators.joins import lookup_join
from forkcast.sources.scratch import materialise_table

EDGE_SCHEMA = "node bigint, parent bigint"
EDGE_BATCH_SIZE = 1 << 21


def stars(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to a star forest, with one edge from each non-root node to its component's minimum node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    union_components(roots, endpoints[: len(left)], endpoints[len(left) :])
    is_child = roots != np.arange(len(nodes))
    return nodes[is_child], nodes[roots[is_child]]


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the given index pairs in place in `roots`, which maps each index to the minimum in its component."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` of the undirected edges (`node`, `parent`) with its component's minimum node as `root`.

    Uses only aggregations and joins against one row per key, so high-degree nodes do not cause skew.
    Every iteration is materialised to shared storage. The iteration count is polylogarithmic in the component size.
    """
    edges = _contract_local_edges(edges.hint("rebalance", "parent"))
    while True:
        endpoints = edges.select(
            F.explode(F.array("node", "parent")).alias("node"), "parent"
        )
        parent_bounds = endpoints.groupBy("node").agg(
            F.min("parent").alias("root"), F.max("parent").alias("other")
        )
        roots = materialise_table(parent_bounds)
        if roots.filter("root != other").isEmpty():
            return roots.drop("other")
        edges = _contract_local_edges(_compress_paths(edges, roots.drop("other")))


def propagate_component_min(
    nodes: DataFrame, edges: DataFrame, value_col: str
) -> DataFrame:
    """Replace `value_col` with its minimum over each node's component. `nodes` must have one row per `node`."""
    with_roots = materialise_table(
        nodes.select("node", value_col).join(find_connected_components(edges), "node")
    )
    component_mins = with_roots.groupBy("root").agg(F.min(value_col).alias("least"))
    node_mins = lookup_join(
        with_roots.select("node", "root"), component_mins, ["root"]
    ).drop("root")
    return (
        nodes.join(node_mins, "node", "left")
        .withColumn(value_col, F.coalesce("least", value_col))
        .drop("least")
    )


def _compress_paths(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Attach each node's other parents to its minimum parent, then apply one round of pointer jumping."""
    is_min_parent = F.col("parent") == F.col("root")
    hooked = lookup_join(edges, roots, ["node"]).select(
        F.when(is_min_parent, F.col("node")).otherwise(F.col("parent")).alias("node"),
        F.col("root").alias("parent"),
    )
    return lookup_join(hooked, roots.toDF("parent", "root"), ["parent"]).select(
        "node", F.col("root").alias("parent")
    )


def _contract_local_edges(edges: DataFrame) -> DataFrame:
    """Contract edges into stars in batches within each partition. Every output edge has `parent` < `node`."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffered, n_buffered = [batch], len(batch)
            while (
                n_buffered < EDGE_BATCH_SIZE
                and (next_batch := next(batches, None)) is not None
            ):
                buffered.append(next_batch)
                n_buffered += len(next_batch)
            endpoints = (
                column.to_numpy() for column in pa.Table.from_batches(buffered).columns
            )
            yield pa.record_batch([*stars(*endpoints)], names=["node", "parent"])

    return materialise_table(
        edges.select("node", "parent").mapInArrow(contract_partition, EDGE_SCHEMA)
    )
