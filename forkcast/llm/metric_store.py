"""Persist an M-tree index as a directory of Parquet tables, so it can be built once and reused across sessions."""

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from forkcast.functions.matrices import from_matrix, to_matrix
from forkcast.llm.broadcasts import broadcast_with_code
from forkcast.llm.metric_pages import Sphere
from forkcast.llm.metric_search import PAGE_SCHEMA, MetricIndex, RootPage
from forkcast.sources.files import resolve_path

ROOT_SCHEMA = (
    "vector array<double>, radius double, first_subtree bigint, n_subtrees bigint"
)
SETTINGS_SCHEMA = (
    "scale bigint, width bigint, rows_per_task bigint, sphere_radius double"
)
COMPLETION_MARKER = "_complete"


def write_index(index: MetricIndex, path: str) -> None:
    """Write an index to a new directory on shared storage. It becomes readable only once the write completes."""
    spark = index.pages.sparkSession
    root = index.root.value
    file_system, index_dir = resolve_path(spark, path)
    if file_system.exists(index_dir):
        raise FileExistsError(f"{path} already exists")
    entries = {"vector": from_matrix(root.vectors), "radius": root.radii}
    entries |= {"first_subtree": root.firsts[:-1], "n_subtrees": np.diff(root.firsts)}
    settings = (
        index.scale,
        root.vectors.shape[1],
        index.rows_per_task,
        root.sphere.radius,
    )

    index.pages.write.parquet(f"{path}/pages")
    spark.createDataFrame(pa.table(entries), ROOT_SCHEMA).coalesce(1).write.parquet(
        f"{path}/root"
    )
    spark.createDataFrame([settings], SETTINGS_SCHEMA).coalesce(1).write.parquet(
        f"{path}/settings"
    )
    file_system.create(resolve_path(spark, f"{path}/{COMPLETION_MARKER}")[1]).close()


def read_index(spark: SparkSession, path: str) -> MetricIndex:
    """Read a possibly empty index written by `write_index`. Only the size-bounded root page is loaded into memory."""
    file_system, marker_path = resolve_path(spark, f"{path}/{COMPLETION_MARKER}")
    if not file_system.exists(marker_path):
        raise FileNotFoundError(f"{path} holds no complete index")
    settings = spark.read.schema(SETTINGS_SCHEMA).parquet(f"{path}/settings").first()
    entries = (
        spark.read.schema(ROOT_SCHEMA)
        .parquet(f"{path}/root")
        .toArrow()
        .sort_by("first_subtree")
    )
    root = RootPage(
        Sphere(settings.sphere_radius),
        to_matrix(entries["vector"]).reshape(-1, settings.width),
        entries["radius"].to_numpy(),
        np.append(0, np.cumsum(entries["n_subtrees"].to_numpy())),
    )
    pages = spark.read.schema(PAGE_SCHEMA).parquet(f"{path}/pages")
    return MetricIndex(
        broadcast_with_code(spark, root), pages, settings.scale, settings.rows_per_task
    )
