"""Pairwise user similarity within a group, without materialising a row per pair.

A group's targets and candidates are hash-partitioned into blocks of bounded size. A target block and a candidate
block form a tile, whose similarities are one matrix product inside a task; the task outputs only what the caller
derives from that matrix. A small group is a single tile, and many tiles share a task, which receives each user's
vector once, either packed or with its terms encoded as keys. Once all cores are in use, tasks grow as far as memory
allows, since fewer tasks need less replication. Packed vectors are unpacked only for the tiles being processed, so
many more of them fit in a task. A skewed group is split into many tiles distributed across the cluster.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.functions.matrices import vector_batch
from forkcast.operators.batching import StoredBatches, batch_number, group_by_batch
from forkcast.operators.blocks import term_key
from forkcast.operators.joins import lookup_join
from forkcast.operators.splits import USER
from forkcast.sources.schemas import to_ddl
from forkcast.sources.scratch import materialise_table

CANDIDATES_PER_TILE = 4096
# Target blocks are this many times smaller, which keeps a tile at about two million similarities.
CANDIDATES_PER_TARGET = 8
USERS_PER_TASK = 5000
# Per-task limits on the member count and, approximately, on the total values in the members' distinct vectors.
MAX_TASK_MEMBERS = 1 << 19
MAX_TASK_VALUES = 12_000_000
# Packed vectors use this approximate byte limit instead, with at most MAX_TASK_VALUES values unpacked at a time.
MAX_TASK_PACKED_BYTES = 128 << 20

VALUE_TYPES = {"bigint": np.int64, "double": np.float64}


@dataclass(frozen=True)
class Tile:
    """Cosine similarities between targets (rows) and candidates (columns), with both sides' numeric columns."""

    similarities: np.ndarray
    targets: Mapping[str, np.ndarray]
    candidates: Mapping[str, np.ndarray]


# Maps a tile to arrays of equal length. "target" holds the tile's row indices, the optional
# "candidate" holds its column indices, and the remaining arrays are the output values.
TileFn = Callable[[Tile], Mapping[str, np.ndarray]]
# Row indices of a tile's targets and candidates in a task's members table.
TileRows = tuple[np.ndarray, np.ndarray]


class Tiles:
    """Tile layout of `targets` against `candidates` within each city and `group`, reusable with any user vectors.

    Both DataFrames have city, user_id and the group column, with one row per `member` in a group. A group
    is `crowded` if its candidates span multiple blocks, so that no single tile contains all of them.
    """

    def __init__(
        self,
        targets: DataFrame,
        candidates: DataFrame,
        group: str,
        member: str = "user_id",
        block_size: int = CANDIDATES_PER_TILE,
    ):
        self._group, self._member = group, member
        self._target_key = list(dict.fromkeys([*USER, group, member]))
        members = targets.withColumn("_is_target", F.lit(True)).unionByName(
            candidates.withColumn("_is_target", F.lit(False)), allowMissingColumns=True
        )
        block_counts = members.groupBy("city", group).agg(
            F.expr(
                f"int(ceil(count_if(_is_target) * {CANDIDATES_PER_TARGET} / {block_size})) AS _target_blocks"
            ),
            F.expr(
                f"int(ceil(count_if(NOT _is_target) / {block_size})) AS _candidate_blocks"
            ),
        )
        block_counts = block_counts.filter(
            "_target_blocks > 0 AND _candidate_blocks > 0"
        )
        self._members = materialise_table(
            lookup_join(members, block_counts, ["city", group])
        )
        self._loads = (
            self._members.groupBy("city", F.expr("_candidate_blocks > 1 AS crowded"))
            .agg(
                F.expr(
                    "sum(if(_is_target, _candidate_blocks, _target_blocks)) AS n_rows"
                )
            )
            .collect()
        )

    @property
    def any_crowded(self) -> bool:
        """Whether any group has multiple candidate blocks."""
        return any(load.crowded for load in self._loads)

    def crowded_members(self) -> tuple[DataFrame, DataFrame]:
        """Return the targets and candidates of groups with multiple candidate blocks."""
        crowded_df = self._members.filter("_candidate_blocks > 1")
        return crowded_df.filter("_is_target").select(
            *self._target_key
        ), crowded_df.filter("NOT _is_target")

    def stored(self, vectors: DataFrame, crowded: bool | None = None) -> StoredBatches:
        """Store the vectors partitioned by task, for reuse across comparisons with the same `crowded` value."""
        n_tasks = self._n_tasks(vectors, crowded)
        assignments = self._place(self._members_of(crowded), n_tasks)
        return StoredBatches(
            _replicate_vectors_per_task(assignments, vectors), "_task", n_tasks
        )

    def compare(
        self,
        vectors: DataFrame | StoredBatches,
        tile_fn: TileFn,
        values: Mapping[str, str],
        *,
        crowded: bool | None = None,
        of_target: Sequence[str] = (),
        of_candidate: Mapping[str, str] | None = None,
        only_targets: DataFrame | None = None,
    ) -> DataFrame:
        """Apply `tile_fn` to each tile, optionally filtering groups by `crowded`. Missing vectors are treated as zeros.

        The result has the target columns in `of_target` (default: the target key), the candidate columns renamed by
        `of_candidate`, and the `values` columns, given by name and type. `only_targets` is inner-joined to the targets
        on their common columns, which filters the targets and adds its remaining columns.
        """
        members = self._members_of(crowded)
        if only_targets is not None:
            join_keys = [
                name for name in only_targets.columns if name in members.columns
            ]
            selected_targets = members.filter("_is_target").join(
                only_targets, join_keys
            )
            members = selected_targets.unionByName(
                members.filter("NOT _is_target"), allowMissingColumns=True
            )
        n_tasks = (
            vectors.n_batches
            if isinstance(vectors, StoredBatches)
            else self._n_tasks(vectors, crowded)
        )
        assignments = self._place(members, n_tasks)
        if isinstance(vectors, StoredBatches):
            tasks = vectors.cogroup(assignments)
        else:
            replicas = _replicate_vectors_per_task(assignments, vectors)
            tasks = group_by_batch(replicas, "_task", n_tasks).cogroup(
                group_by_batch(assignments, "_task", n_tasks)
            )

        of_target, of_candidate = of_target or self._target_key, of_candidate or {}
        types = dict(members.dtypes)
        key_types = {name: types[name] for name in of_target} | {
            new: types[old] for old, new in of_candidate.items()
        }
        task_fn = _task(
            self._group, self._member, of_target, of_candidate, values, tile_fn
        )
        return tasks.applyInArrow(task_fn, to_ddl({**key_types, **values}))

    def _members_of(self, crowded: bool | None) -> DataFrame:
        return (
            self._members
            if crowded is None
            else self._members.filter(f"(_candidate_blocks > 1) = {crowded}")
        )

    def _n_tasks(self, vectors: DataFrame, crowded: bool | None) -> dict[str, int]:
        n_rows: dict[str, int] = defaultdict(int)
        for load in self._loads:
            if crowded in (None, load.crowded):
                n_rows[load.city] += load.n_rows
        rows_per_core = (
            sum(n_rows.values()) / vectors.sparkSession.sparkContext.defaultParallelism
        )
        rows_per_task = dict.fromkeys(n_rows, USERS_PER_TASK)
        if rows_per_core > USERS_PER_TASK:
            is_packed = "packed" in vectors.columns
            size, limit = (
                ("length(packed)", MAX_TASK_PACKED_BYTES)
                if is_packed
                else ("size(weights)", MAX_TASK_VALUES)
            )
            sizes = (
                vectors.filter(F.col("city").isin(*n_rows))
                .groupBy("city")
                .agg(F.count("*"), F.expr(f"sum({size})"))
            )
            for city, n_vectors, total in sizes.collect():
                # Rounding up every city's task count would leave a few large tasks queued for a second round.
                balanced_rows = math.ceil(
                    n_rows[city] / max(1, round(n_rows[city] / rows_per_core))
                )
                capacity = _estimate_member_capacity(n_vectors, total, limit)
                rows_per_task[city] = max(
                    USERS_PER_TASK, min(balanced_rows, MAX_TASK_MEMBERS, capacity)
                )
        return {city: math.ceil(n / rows_per_task[city]) for city, n in n_rows.items()}

    def _place(self, members: DataFrame, n_tasks: Mapping[str, int]) -> DataFrame:
        """Replicate each member to every tile that includes its block, and assign the tiles to tasks."""
        own_block = f"pmod(xxhash64({self._member}), if(_is_target, _target_blocks, _candidate_blocks))"
        other_blocks = (
            "sequence(0L, if(_is_target, _candidate_blocks, _target_blocks) - 1)"
        )
        tile_id = "if(_is_target, _own * _candidate_blocks + _other, _other * _candidate_blocks + _own)"
        return (
            members.selectExpr(
                "*", f"{own_block} AS _own", f"explode({other_blocks}) AS _other"
            )
            .withColumn("_tile", F.expr(tile_id))
            .withColumn("_task", batch_number("city", n_tasks, self._group, "_tile"))
            .drop("_own", "_other", "_target_blocks", "_candidate_blocks")
        )


def encode_vectors(vectors: DataFrame, *columns: str) -> DataFrame:
    """Encode user vectors for tasks, either packed or with terms as keys, keeping only the given extra `columns`."""
    if "packed" in vectors.columns:
        return vectors.select(*USER, "packed", *columns)
    terms = (
        [F.transform("terms", term_key).alias("terms")]
        if "terms" in vectors.columns
        else []
    )
    return vectors.select(*USER, *terms, "weights", *columns)


def prune_vector_columns(vectors: DataFrame) -> DataFrame:
    """Select the user vector columns that `Tiles` reads, for a copy used only in comparisons."""
    if "packed" in vectors.columns:
        return vectors.select(*USER, "packed", _count_values(vectors).alias("n_values"))
    return encode_vectors(vectors)


def _count_values(vectors: DataFrame) -> Column:
    if "n_values" in vectors.columns:
        return F.col("n_values")
    return F.size("tfs" if "tfs" in vectors.columns else "weights")


def _estimate_member_capacity(n_vectors: int, total: int, limit: int) -> float:
    """Estimate how many members can be sampled from a city before their distinct vectors fill `limit` of `total`."""
    return -n_vectors * math.log1p(-limit / total) if total > limit else math.inf


def _replicate_vectors_per_task(
    assignments: DataFrame, vectors: DataFrame
) -> DataFrame:
    """Return one copy of a user's vector for each task the user is assigned to."""
    return lookup_join(
        assignments.select("_task", *USER).distinct(),
        prune_vector_columns(vectors),
        USER,
    )


def _task(
    group: str,
    member: str,
    of_target: Sequence[str],
    of_candidate: Mapping[str, str],
    values: Mapping[str, str],
    tile_fn: TileFn,
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the function that applies `tile_fn` to every tile in a task."""
    max_values = MAX_TASK_VALUES

    def process_tiles(vectors: pa.Table, members: pa.Table) -> pa.Table:
        members = members.sort_by(
            [(name, "ascending") for name in (group, "_tile", member)]
        ).combine_chunks()
        vector_indices = (
            pc.index_in(members["user_id"], vectors["user_id"])
            .fill_null(len(vectors))
            .to_numpy()
        )
        numeric_columns = {
            field.name: members[field.name].to_numpy()
            for field in members.schema
            if pa.types.is_primitive(field.type) and not field.name.startswith("_")
        }
        outputs = defaultdict(lambda: [np.empty(0, np.int64)])
        for targets, candidates, cosines in _compute_tile_cosines(
            vectors, vector_indices, _iter_tile_rows(members, group), max_values
        ):
            tile = Tile(
                cosines,
                {name: column[targets] for name, column in numeric_columns.items()},
                {name: column[candidates] for name, column in numeric_columns.items()},
            )
            member_indices = {"target": targets, "candidate": candidates}
            for name, result in tile_fn(tile).items():
                outputs[name].append(
                    member_indices[name][result] if name in member_indices else result
                )
        return pa.table(
            {
                name: members[name].take(np.concatenate(outputs["target"]))
                for name in of_target
            }
            | {
                new: members[old].take(np.concatenate(outputs["candidate"]))
                for old, new in of_candidate.items()
            }
            | {
                name: np.concatenate(outputs[name]).astype(VALUE_TYPES[dtype])
                for name, dtype in values.items()
            }
        )

    return process_tiles


def _compute_tile_cosines(
    vectors: pa.Table,
    vector_indices: np.ndarray,
    tiles: Iterable[TileRows],
    max_values: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each tile with its cosine similarities, unpacking at most `max_values` values or one tile at a time."""

    def compute_cosines(
        vector_table: pa.Table, indices: np.ndarray, tile_batch: Iterable[TileRows]
    ):
        batch = vector_batch(vector_table)
        for targets, candidates in tile_batch:
            yield targets, candidates, batch.cosines(
                indices[targets], indices[candidates]
            )

    if (
        "packed" not in vectors.column_names
        or vectors["n_values"].to_numpy().sum() <= max_values
    ):
        yield from compute_cosines(vectors, vector_indices, tiles)
        return
    for is_used, tile_batch in _batch_tiles(
        tiles, vector_indices, np.append(vectors["n_values"].to_numpy(), 0), max_values
    ):
        yield from compute_cosines(
            vectors.filter(is_used[:-1]),
            (np.cumsum(is_used) - 1)[vector_indices],
            tile_batch,
        )


def _batch_tiles(
    tiles: Iterable[TileRows],
    vector_indices: np.ndarray,
    n_values: np.ndarray,
    max_values: int,
) -> Iterator[tuple[np.ndarray, list[TileRows]]]:
    """Yield each batch's vector mask and tiles, starting a new batch when the next tile would exceed `max_values`."""
    batch = []
    is_used = np.zeros(len(n_values), bool)
    n_batch_values = 0
    for tile in tiles:
        indices = np.unique(vector_indices[np.concatenate(tile)])
        if (
            batch
            and n_batch_values + n_values[indices[~is_used[indices]]].sum() > max_values
        ):
            yield is_used, batch
            batch = []
            is_used = np.zeros(len(n_values), bool)
            n_batch_values = 0
        n_batch_values += n_values[indices[~is_used[indices]]].sum()
        is_used[indices] = True
        batch.append(tile)
    if batch:
        yield is_used, batch


def _iter_tile_rows(members: pa.Table, group: str) -> Iterator[TileRows]:
    """Yield the row indices of each tile's targets and candidates. `members` must be sorted by group and tile."""
    group_ids = pc.dictionary_encode(members[group].combine_chunks()).indices.to_numpy()
    is_target = members["_is_target"].to_numpy()
    boundaries = (
        np.flatnonzero(
            (np.diff(group_ids) != 0) | (np.diff(members["_tile"].to_numpy()) != 0)
        )
        + 1
    )
    for indices in np.split(np.arange(len(members)), boundaries):
        if 0 < is_target[indices].sum() < len(indices):
            yield indices[is_target[indices]], indices[~is_target[indices]]
