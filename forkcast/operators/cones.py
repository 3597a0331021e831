"""Cone trees for businesses with many candidates, built and traversed one level at a time using joins.

Each cone uses a user's vector as its axis and stores the minimum and maximum angle between the axis and its members.
A target's cosine similarity to the axis then bounds its similarity to every member (Ram and Gray, 2012). If the bounds
fall entirely above or below the query range, the cone is pruned: its summed weights and offsets are used instead of
comparing the target with its members. Each level is a table, and no task holds more than a few tiles of the tree.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.operators.joins import lookup_join, union_all
from forkcast.operators.splits import BUSINESS_KEY, USER
from forkcast.operators.tiles import Tile, Tiles
from forkcast.sources.scratch import materialise_table

MAX_AXES = 32
# For angles near 0, arccos amplifies rounding error to about 1e-7. Bounds are widened by a much larger tolerance.
ANGLE_TOLERANCE = 1e-5

CONE_KEY = ("city", "cone")
MEMBER_COLUMNS = (*USER, "cone", "n_reviews", "rating_offset")
SUM_COLUMN_TYPES = {"n_users": "bigint", "weight": "bigint", "offsets": "double"}


@dataclass(frozen=True)
class TraversalResult:
    """The result of a traversal. Each of a target's candidates is covered exactly once, by `outside` or `leaves`.

    `outside` has the target columns, `side` (-1 below the range, 1 above) and the pruned cones' SUM_COLUMN_TYPES sums.
    """

    outside: DataFrame
    leaves: Tiles


class ConeTree:
    """Indexes each business's `candidates`, with their n_reviews and rating_offset, in leaves of at most `leaf_size`.

    A missing or zero vector is treated as orthogonal to every vector, including itself. The bounds account for this.
    """

    def __init__(self, candidates: DataFrame, vectors: DataFrame, leaf_size: int):
        if leaf_size < 1:
            raise ValueError("A leaf must hold at least one candidate")
        self.vectors = vectors
        self.depths: list[DataFrame] = []
        members = _assign_root_cone(candidates).select(*MEMBER_COLUMNS)
        leaves = []
        to_split = members.groupBy(*CONE_KEY).agg(F.expr("count(*) AS n_users"))
        while not self.depths or not to_split.isEmpty():
            assignments = materialise_table(
                _split_cones(
                    lookup_join(members, to_split, CONE_KEY), vectors, leaf_size
                )
            )
            self.depths.append(materialise_table(_aggregate_cone_stats(assignments)))
            members = assignments.select(*MEMBER_COLUMNS)
            to_split = (
                self.depths[-1]
                .filter(F.col("n_users") > leaf_size)
                .select(*CONE_KEY, "n_users")
            )
            leaves.append(lookup_join(members, to_split, CONE_KEY, "left_anti"))
        self.leaves = union_all(leaves)

    def walk(self, ranges: DataFrame) -> TraversalResult:
        """Traverse the tree for each target, expanding only cones that may hold a similarity in [`least`, `most`].

        `ranges` must also have city, user_id and business_id. Any other columns are passed through.
        """
        frontier = _assign_root_cone(ranges)
        pruned = []
        visited = []
        output_types = {"side": "bigint", **SUM_COLUMN_TYPES}
        passthrough = {"of_target": ranges.columns, "of_candidate": {"child": "cone"}}
        for cones in self.depths:
            axes = cones.withColumnsRenamed(
                {"cone": "child", "axis": "user_id"}
            ).withColumnRenamed("parent", "cone")
            classified = materialise_table(
                Tiles(frontier, axes, "cone").compare(
                    self.vectors, _classify_cones, output_types, **passthrough
                )
            )
            pruned.append(classified.filter("side <> 0").drop("cone"))
            # Leaves match no axes at the next level, and internal cones match no members in the leaf table.
            frontier = classified.filter("side = 0").select(*ranges.columns, "cone")
            visited.append(frontier)
        return TraversalResult(
            union_all(pruned), Tiles(union_all(visited), self.leaves, "cone")
        )


def _assign_root_cone(df: DataFrame) -> DataFrame:
    return df.withColumn("cone", F.xxhash64(*BUSINESS_KEY))


def _split_cones(members: DataFrame, vectors: DataFrame, leaf_size: int) -> DataFrame:
    """Split each cone of `n_users` members into child cones, whose axes are sampled from the members by hash."""
    bucket = F.expr(
        f"pmod(xxhash64(user_id, cone), least({MAX_AXES}, ceil(3 * n_users / {leaf_size}))) AS slot"
    )
    axes = (
        members.groupBy(*CONE_KEY, bucket)
        .agg(F.expr("min_by(user_id, xxhash64(cone, user_id)) AS user_id"))
        .drop("slot")
    )
    assignments = Tiles(members.drop("n_users"), axes, "cone").compare(
        vectors,
        _assign_nearest_axis,
        {"angle": "double", "shell": "bigint"},
        of_target=MEMBER_COLUMNS,
        of_candidate={"user_id": "axis"},
    )
    return assignments.withColumnRenamed("cone", "parent").withColumn(
        "cone", F.xxhash64("parent", "axis", "shell")
    )


def _aggregate_cone_stats(assignments: DataFrame) -> DataFrame:
    return assignments.groupBy(*CONE_KEY, "parent", "axis").agg(
        F.expr("min(angle) AS near"),
        F.expr("max(angle) AS far"),
        F.expr("count(*) AS n_users"),
        F.expr("sum(n_reviews) AS weight"),
        F.expr("sum(n_reviews * rating_offset) AS offsets"),
    )


def _assign_nearest_axis(tile: Tile) -> dict[str, np.ndarray]:
    """Assign members to the nearest axis. Oversized groups are bucketed by angle, so even identical vectors split."""
    n_members, n_axes = tile.similarities.shape
    axes = tile.similarities.argmax(axis=1)
    angles = np.arccos(tile.similarities.max(axis=1))
    order = np.lexsort((angles, axes))
    ranks = np.arange(n_members) - np.searchsorted(axes[order], axes[order])
    shells = ranks * max(n_axes // 2, 2) // n_members
    return {
        "target": order,
        "candidate": axes[order],
        "angle": angles[order],
        "shell": shells,
    }


def _classify_cones(tile: Tile) -> dict[str, np.ndarray]:
    """For each target, return a row per cone to expand, one summing the cones below its range and one those above."""
    angles = np.arccos(tile.similarities)
    near = tile.candidates["near"]
    far = tile.candidates["far"]
    min_angles = np.maximum(angles - far, near - angles) - ANGLE_TOLERANCE
    max_angles = np.minimum(angles + far, 2 * np.pi - angles - near) + ANGLE_TOLERANCE
    below = np.cos(min_angles.clip(0, np.pi)) < tile.targets["least"][:, None]
    above = np.cos(max_angles.clip(0, np.pi)) > tile.targets["most"][:, None]

    sums = np.column_stack([tile.candidates[name] for name in SUM_COLUMN_TYPES])
    targets, cones = np.nonzero(~below & ~above)
    parts = [(targets, cones, np.zeros(len(targets)), sums[cones])]
    for side, mask in ((-1, below), (1, above)):
        targets = np.flatnonzero(mask.any(axis=1))
        parts.append(
            (
                targets,
                np.zeros_like(targets),
                np.full(len(targets), side),
                mask[targets] @ sums,
            )
        )
    targets, cones, sides, sums = (np.concatenate(column) for column in zip(*parts))
    return {
        "target": targets,
        "candidate": cones,
        "side": sides,
        **dict(zip(SUM_COLUMN_TYPES, sums.T)),
    }
