"""Train multiple models on the same blocks in shared passes.

A term's vectors for all settings are concatenated into one wide vector. Each step reads and unpacks a block once,
routes each term to it once and combines the sums in one aggregation, regardless of the number of settings. Each setting
sees only its own columns, so it trains exactly as it would alone and can stop while the others continue.
"""

import itertools
from collections.abc import Callable, Collection, Hashable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.operators.blocks import Block, Blocks
from forkcast.operators.term_model import (
    MAX_BROADCAST_BYTES,
    TrainFn,
    ReadColumns,
    InitFn,
    UpdateFn,
    create_model,
)
from forkcast.sources.scratch import materialise_table


@dataclass(frozen=True)
class TrainingStep:
    """One setting's training step: its active `groups` and the number of sums `learn` returns per term and group."""

    learn: TrainFn
    update: UpdateFn
    groups: Collection[str]
    n_term_sums: int
    n_group_sums: int


class MultiModelTrainer[S: Hashable]:
    """Train one model per key of `init_fns`. `max_broadcast` limits their combined broadcast size."""

    def __init__(
        self,
        blocks: Blocks,
        init_fns: Mapping[S, InitFn],
        max_broadcast: int = MAX_BROADCAST_BYTES,
    ):
        if not init_fns:
            raise ValueError("There must be at least one setting")

        def init_all(keys: np.ndarray) -> np.ndarray:
            return np.hstack([init_fn(keys) for init_fn in init_fns.values()])

        self._columns = _build_contiguous_slices(
            {
                setting: init_fn(np.zeros(1, np.int64)).size
                for setting, init_fn in init_fns.items()
            }
        )
        self.wide = create_model(blocks, init_all, max_broadcast=max_broadcast)

    def step(
        self,
        steps: Mapping[S, TrainingStep],
        block_filter: str = "true",
        reads: Mapping[S, Sequence[int]] | None = None,
    ) -> dict[S, dict[str, np.ndarray]]:
        """Run all `steps` in one scan of the blocks matching `block_filter`, and return sums per setting and group."""
        predicate = F.expr(block_filter) & _is_active_group(steps)
        return _split_totals_by_setting(
            steps,
            self.wide.step(*self._combined(steps), predicate, self._wide_reads(reads)),
        )

    def sweep(
        self, steps: Mapping[S, TrainingStep]
    ) -> list[dict[S, dict[str, np.ndarray]]]:
        """Run the same training `steps` on each wave of blocks in turn."""
        wave_totals = self.wide.sweep(*self._combined(steps), _is_active_group(steps))
        return [_split_totals_by_setting(steps, totals) for totals in wave_totals]

    def total(
        self, summary_fn: Callable[[np.ndarray], np.ndarray]
    ) -> dict[S, dict[str, np.ndarray]]:
        """Aggregate vectors per setting and group. `summary_fn` must return a 1-D array, additive across partitions."""
        column_slices = self._columns
        sizes = {
            setting: len(summary_fn(np.zeros((1, columns.stop - columns.start))))
            for setting, columns in column_slices.items()
        }
        totals = self.wide.total(
            lambda wide: np.hstack(
                [
                    summary_fn(_slice_columns(wide, columns))
                    for columns in column_slices.values()
                ]
            )
        )
        return {
            setting: {
                group: summary[summary_slice] for group, summary in totals.items()
            }
            for setting, summary_slice in _build_contiguous_slices(sizes).items()
        }

    def transform(
        self,
        transform_fn: Callable[[Block, np.ndarray, S], pa.RecordBatch],
        schema: str,
        reads: Mapping[S, Sequence[int]] | None = None,
    ) -> dict[S, DataFrame]:
        """Apply `transform_fn` to each block and return a DataFrame per setting, all materialised in one scan."""
        column_slices = self._columns

        def transform_all(block: Block, vectors: np.ndarray) -> pa.RecordBatch:
            batches = [
                transform_fn(block, _slice_columns(vectors, columns), setting)
                for setting, columns in column_slices.items()
            ]
            return pa.concat_batches(
                [
                    batch.append_column("_setting", pa.repeat(index, len(batch)))
                    for index, batch in enumerate(batches)
                ]
            )

        transformed = materialise_table(
            self.wide.transform(
                transform_all, f"{schema}, _setting bigint", self._wide_reads(reads)
            )
        )
        return {
            setting: transformed.filter(f"_setting = {index}").drop("_setting")
            for index, setting in enumerate(column_slices)
        }

    def vectors(self) -> dict[S, DataFrame]:
        """Return a DataFrame of `group`, `key` and `vector` for each setting."""
        wide = self.wide.vectors()
        return {
            setting: wide.withColumn(
                "vector",
                F.slice("vector", columns.start + 1, columns.stop - columns.start),
            )
            for setting, columns in self._columns.items()
        }

    def _wide_reads(self, reads: Mapping[S, Sequence[int]] | None) -> ReadColumns:
        """Map each setting's column indices in `reads` to indices in the wide vector."""
        if reads is None:
            return None
        return [
            self._columns[setting].start + column
            for setting, columns in reads.items()
            for column in columns
        ]

    def _combined(self, steps: Mapping[S, TrainingStep]) -> tuple[TrainFn, UpdateFn]:
        column_slices = self._columns
        term_slices = _build_contiguous_slices(
            {setting: step.n_term_sums for setting, step in steps.items()}
        )
        group_slices = _build_contiguous_slices(
            {setting: step.n_group_sums for setting, step in steps.items()}
        )

        def train_all(
            block: Block, vectors: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            term_sums = np.zeros(
                (len(vectors), sum(step.n_term_sums for step in steps.values())),
                vectors.dtype,
            )
            group_sums = np.zeros(sum(step.n_group_sums for step in steps.values()))
            for setting, step in steps.items():
                if block.group in step.groups:
                    partial_sums = step.learn(
                        block, _slice_columns(vectors, column_slices[setting])
                    )
                    (
                        term_sums[:, term_slices[setting]],
                        group_sums[group_slices[setting]],
                    ) = partial_sums
            return term_sums, group_sums

        def update_all(
            group: str,
            vectors: np.ndarray,
            term_sums: np.ndarray,
            group_sums: np.ndarray,
        ) -> np.ndarray:
            updated = vectors.copy()
            for setting, step in steps.items():
                if group in step.groups:
                    update_args = (
                        _slice_columns(vectors, column_slices[setting]),
                        _slice_columns(term_sums, term_slices[setting]),
                        group_sums[group_slices[setting]],
                    )
                    updated[:, column_slices[setting]] = step.update(
                        group, *update_args
                    )
            return updated

        return train_all, update_all


def _is_active_group[S](steps: Mapping[S, TrainingStep]) -> Column:
    return F.col("group").isin(
        sorted({group for step in steps.values() for group in step.groups})
    )


def _split_totals_by_setting[S](
    steps: Mapping[S, TrainingStep], totals: Mapping[str, np.ndarray]
) -> dict[S, dict[str, np.ndarray]]:
    group_slices = _build_contiguous_slices(
        {setting: step.n_group_sums for setting, step in steps.items()}
    )
    return {
        setting: {
            group: sums[group_slices[setting]]
            for group, sums in totals.items()
            if group in step.groups
        }
        for setting, step in steps.items()
    }


def _build_contiguous_slices[S](sizes: Mapping[S, int]) -> dict[S, slice]:
    ends = itertools.accumulate(sizes.values())
    return {
        setting: slice(end - size, end)
        for (setting, size), end in zip(sizes.items(), ends)
    }


def _slice_columns(matrix: np.ndarray, columns: slice) -> np.ndarray:
    return np.ascontiguousarray(matrix[:, columns])
