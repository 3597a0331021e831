"""Per-term vector models, trained in passes over blocks of documents.

Rating factors, text factors, topics and word vectors share one training scheme: each block receives the vectors of
its terms and returns per-term partial sums, these are aggregated, and each vector is updated from its total.

If the vectors and the sums of several passes are guaranteed to fit in MAX_BROADCAST_BYTES, the vectors are broadcast,
the sums are collected, and a pass is a single stage. Otherwise the model is a sharded table that exchanges serialised
slices with the blocks, so the vocabulary can have any size and the driver collects only per-group sums. A broadcast
model that needs more passes switches to shards once it has collected that many bytes. Both strategies produce the same
model, and neither shuffles the blocks during a pass.
"""

import itertools
import logging
import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from forkcast.functions.matrices import from_matrix, to_matrix
from forkcast.functions.vectors import vector_sum
from forkcast.operators.batching import group_by_batch
from forkcast.operators.blocks import BLOCKS_WHILE_SMALL, Block, Blocks, unpack_blocks
from forkcast.sources.schemas import to_ddl
from forkcast.sources.scratch import IterationCheckpoint, release_shuffles

log = logging.getLogger(__name__)

MAX_BROADCAST_BYTES = 256 << 20
# Every pass collects its sums to the driver, so the byte limit is divided across this many passes.
BROADCAST_PASSES = 8
# Bytes that a shard stores and receives per step. Using a few small shards keeps several cores busy.
MIN_SHARD_BYTES = 4 << 20
MAX_SHARD_BYTES = 32 << 20
# Release the shuffle files of completed steps once the shards have stored and received this many bytes in them.
MAX_STALE_BYTES = 1 << 30
# Number of waves of a sweep chained in one query. More would make the query plan very deep.
WAVES_PER_QUERY = 4
# In a chained query every bundle sends its group sums to every shard, which pays off only up to this many pairs.
MAX_RELAY_PAIRS = 512
# A randomly initialised model may improve little in its first passes without having converged.
MIN_PASSES = 5

VECTORS_SCHEMA = "group string, key bigint, vector array<double>"
# Bundle `needed_by[i]` uses the vector in row `needed[i]`. `totals` is a slice of the last step's group sums. `sums`
# holds that step's sums for the rows in `touched`, followed by one zero row shared by all other rows.
SHARDS_SCHEMA = (
    "shard bigint, group string, keys binary, vectors binary, needed binary, needed_by binary, "
    "touched binary, sums binary, totals binary, n_summed bigint"
)
# Between two waves of a query, a row is a shard, a slice of its vectors for a bundle, or a bundle's sums for a shard.
# A group's first shard records each wave's group sums in `history`.
RELAY_COLUMNS = {
    **dict.fromkeys(["shard", "n_summed", "number", "width"], "bigint"),
    **dict.fromkeys(
        ["keys", "vectors", "needed", "needed_by", "per_term", "per_group"], "binary"
    ),
    "group": "string",
    "bundle": "int",
    "history": "array<binary>",
}
ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<binary>": pa.list_(pa.binary()),
}

# Maps keys to their initial vectors.
InitFn = Callable[[np.ndarray], np.ndarray]
# Maps a block and its term vectors to a matrix of per-term sums and a flat array of group sums.
TrainFn = Callable[[Block, np.ndarray], tuple[np.ndarray, np.ndarray]]
# Maps a group, a subset of its vectors, their per-term sums and the group sums to the updated vectors.
UpdateFn = Callable[[str, np.ndarray, np.ndarray, np.ndarray], np.ndarray]
# The vector columns needed to process a block, or None for all. Other columns may be zero-filled.
ReadColumns = Sequence[int] | None


class TermModel(ABC):
    """Term vectors for each group, bound to their training blocks."""

    n_waves: int

    @abstractmethod
    def step(
        self,
        train: TrainFn,
        update: UpdateFn,
        condition: Column | str = "true",
        reads: ReadColumns = None,
    ) -> dict[str, np.ndarray]:
        """Train on the blocks whose `group` and `wave` match `condition`, and return each matching group's sums."""

    def sweep(
        self, train: TrainFn, update: UpdateFn, condition: Column
    ) -> list[dict[str, np.ndarray]]:
        """Run one `step` per wave, in order, with the same `train` and `update` functions."""
        return [
            self.step(train, update, condition & (F.col("wave") == wave))
            for wave in range(self.n_waves)
        ]

    @abstractmethod
    def total(
        self, summarise: Callable[[np.ndarray], np.ndarray]
    ) -> dict[str, np.ndarray]:
        """Aggregate each group's vectors into a flat array. `summarise` must be additive across partitions."""

    @abstractmethod
    def transform(
        self,
        describe: Callable[[Block, np.ndarray], pa.RecordBatch],
        schema: str,
        reads: ReadColumns = None,
    ) -> DataFrame:
        """Apply `describe` to each block and its term vectors, and return the resulting rows."""

    @abstractmethod
    def vectors(self) -> DataFrame:
        """Return the model as a DataFrame with VECTORS_SCHEMA."""


def create_model(
    blocks: Blocks,
    start: InitFn,
    keys: DataFrame | None = None,
    max_broadcast: int = MAX_BROADCAST_BYTES,
) -> TermModel:
    """Create a model of the blocks' terms or, if given, of only the distinct (`group`, `key`) rows in `keys`."""
    [sample_vector] = start(np.zeros(1, np.int64))
    block_keys = blocks.keys().select("group", "key")
    # A step returns one row of sums per block and term, so check that row count as well as the model size.
    max_rows = max_broadcast // (sample_vector.nbytes * BROADCAST_PASSES)
    tables = [
        df.limit(max_rows + 1).toArrow()
        for df in ([block_keys] if keys is None else [keys, block_keys])
    ]
    if all(len(table) <= max_rows for table in tables):
        by_group = {
            group: np.unique(tables[0].filter(pc.field("group") == group)["key"])
            for group in blocks.n_blocks
        }
        return BroadcastModel(
            blocks,
            by_group,
            {group: start(keys) for group, keys in by_group.items()},
            max_broadcast,
        )
    return JoinedModel(
        blocks,
        block_keys.distinct() if keys is None else keys,
        len(sample_vector),
        start,
    )


def train_until_converged(
    train_wave: Callable[[int, int], np.ndarray],
    n_waves: int,
    max_passes: int,
    tolerance: float,
) -> None:
    """Run full passes until the relative drop in mean loss is within `tolerance`. A loss increase is not convergence.

    `train_wave` takes the pass and wave indices, and returns the wave's total loss and observation count.
    """
    losses = []
    for pass_no in range(max_passes):
        losses.append(
            log_pass_loss(
                pass_no, [train_wave(pass_no, wave) for wave in range(n_waves)]
            )
        )
        if has_converged(losses, tolerance):
            return


def log_pass_loss(pass_no: int, wave_losses: Sequence[np.ndarray]) -> float:
    """Log and return the mean loss of a pass, given each wave's total loss and observation count."""
    total, count = sum(wave_losses)
    loss = total / max(count, 1)
    log.debug(
        "Pass %d over %d waves has a loss of %f", pass_no + 1, len(wave_losses), loss
    )
    return loss


def has_converged(losses: Sequence[float], tolerance: float) -> bool:
    """Return whether at least MIN_PASSES have run and the last relative drop in loss is between 0 and `tolerance`."""
    return (
        len(losses) >= MIN_PASSES
        and losses[-2] * (1 - tolerance) <= losses[-1] <= losses[-2]
    )


def generate_random_vectors(keys: np.ndarray, width: int, seed: int) -> np.ndarray:
    """Generate vectors of values between 0 and 1 with SplitMix64, deterministic for each key and seed."""
    counters = np.arange(1, width + 1, dtype=np.uint64) + np.uint64(seed * width)
    state = keys.astype(np.uint64)[:, None] + counters * np.uint64(0x9E3779B97F4A7C15)
    state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (state ^ (state >> np.uint64(31))) / 2.0**64


class BroadcastModel(TermModel):
    """A model that `create_model` found small enough to broadcast. Switches to shards after collecting `max_bytes`."""

    def __init__(
        self,
        blocks: Blocks,
        keys: dict[str, np.ndarray],
        vectors: dict[str, np.ndarray],
        max_bytes: int,
    ):
        self._blocks = blocks
        self._keys = keys
        self._vectors = vectors
        self._bytes_left = max_bytes
        self._spark = blocks.frame.sparkSession
        self.n_waves = blocks.n_waves
        self._in_shards: JoinedModel | None = None

    def step(self, train, update, condition="true", reads=None):
        if self._bytes_left < 0 and not self._in_shards:
            sample, *_ = self._vectors.values()
            self._in_shards = JoinedModel(
                self._blocks, self.vectors(), sample.shape[1], dtype=sample.dtype
            )
        if self._in_shards:
            return self._in_shards.step(train, update, condition, reads)

        def compute_block_sums(block: Block, vectors: np.ndarray) -> pa.RecordBatch:
            per_term, per_group = train(block, vectors)
            return pa.record_batch(
                {
                    "group": [block.group],
                    "number": [block.number],
                    "keys": [block.keys.tobytes()],
                    "per_term": [per_term.astype(vectors.dtype).tobytes()],
                    "per_group": [per_group.astype(np.float64).tobytes()],
                }
            )

        broadcast = self._broadcast()
        schema = "group string, number bigint, keys binary, per_term binary, per_group binary"
        partials = _visit_with(
            broadcast, self._blocks.frame.filter(condition), compute_block_sums, schema
        ).toArrow()
        broadcast.destroy()
        self._bytes_left -= sum(map(len, partials["per_term"].to_pylist()))

        totals = {}
        for group, batch in _split_by_group(
            partials.sort_by("number").combine_chunks().to_batches()
        ):
            vectors = self._vectors[group]
            sums = self._add_up(group, batch)
            totals[group] = sum(
                np.frombuffer(partial) for partial in batch["per_group"].to_pylist()
            )
            if sums is not None:
                self._vectors[group] = update(
                    group, vectors, sums, totals[group]
                ).astype(vectors.dtype)
        return totals

    def total(self, summarise):
        if self._in_shards:
            return self._in_shards.total(summarise)
        return {
            group: summarise(vectors)
            for group, vectors in self._vectors.items()
            if len(vectors)
        }

    def transform(self, describe, schema, reads=None):
        if self._in_shards:
            return self._in_shards.transform(describe, schema, reads)
        return _visit_with(self._broadcast(), self._blocks.frame, describe, schema)

    def vectors(self):
        if self._in_shards:
            return self._in_shards.vectors()
        batches = [
            _build_vector_batch(group, self._keys[group], vectors)
            for group, vectors in self._vectors.items()
        ]
        return self._spark.createDataFrame(
            pa.Table.from_batches(
                batches or [_build_vector_batch("", [], np.empty((0, 0)))]
            )
        )

    def _broadcast(self) -> Broadcast:
        return self._spark.sparkContext.broadcast((self._keys, self._vectors))

    def _add_up(self, group: str, partials: pa.RecordBatch) -> np.ndarray | None:
        """Merge the blocks' per-term sums into one matrix, or return None if no block had any of the group's terms."""
        keys = self._keys[group]
        dtype = self._vectors[group].dtype
        sums = None
        for packed_keys, packed_sums in zip(
            partials["keys"].to_pylist(), partials["per_term"].to_pylist()
        ):
            if packed_keys:
                indices = np.searchsorted(keys, np.frombuffer(packed_keys, np.int64))
                partial = np.frombuffer(packed_sums, dtype).reshape(len(indices), -1)
                sums = (
                    np.zeros((len(keys), partial.shape[1]), dtype)
                    if sums is None
                    else sums
                )
                sums[indices] += partial
        return sums


@dataclass(frozen=True)
class _ShardReader:
    """Reads a shard's vectors. The last step's `update` needs the totals of all shards, so it is applied on read."""

    width: int
    dtype: np.dtype
    update: UpdateFn | None = None
    totals: Mapping[str, np.ndarray] = field(default_factory=dict)

    def __call__(
        self, shard: dict, indices: np.ndarray | slice = slice(None)
    ) -> tuple[np.ndarray, np.ndarray]:
        group = shard["group"]
        keys = np.frombuffer(shard["keys"], np.int64)
        vectors = np.frombuffer(shard["vectors"], self.dtype).reshape(-1, self.width)[
            indices
        ]
        if group in self.totals and len(vectors):
            touched = np.frombuffer(shard["touched"], np.int32)
            sum_indices = np.full(len(keys), -1)
            sum_indices[touched] = np.arange(len(touched))
            sums = np.frombuffer(shard["sums"], self.dtype).reshape(
                len(touched) + 1, -1
            )[sum_indices[indices]]
            vectors = self.update(group, vectors, sums, self.totals[group]).astype(
                self.dtype, copy=False
            )
        return keys[indices], vectors


class JoinedModel(TermModel):
    """A sharded model of any size, stored as a SHARDS_SCHEMA table with vectors of length `width`.

    `terms` follows VECTORS_SCHEMA. If the initialiser `start` is given, `terms` needs no vector column, and the
    initialiser's output determines `dtype`.
    """

    def __init__(
        self,
        blocks: Blocks,
        terms: DataFrame,
        width: int,
        start: InitFn | None = None,
        dtype: DTypeLike = np.float64,
    ):
        dtype = start(np.zeros(1, np.int64)).dtype if start else np.dtype(dtype)
        self._blocks = blocks
        self._read = _ShardReader(width, dtype)
        self.n_waves = blocks.n_waves
        counts = blocks.frame.selectExpr(
            "group", f"size(keys) / {blocks.n_waves} AS n_rows", "size(keys) AS n_keys"
        )
        by_group = counts.union(terms.selectExpr("group", "1D", "0")).groupBy("group")
        sizes = by_group.agg(
            F.sum("n_rows"), F.max("n_keys"), F.expr("count_if(n_keys = 0)")
        ).collect()
        row_counts = [(group, n_rows) for group, n_rows, *_ in sizes]
        block_bytes = {
            group: n_keys * width * dtype.itemsize for group, _, n_keys, _ in sizes
        }
        model_bytes = {
            group: n_terms * width * dtype.itemsize for group, _, _, n_terms in sizes
        }
        self._n_bundles = blocks.bundle_counts(block_bytes, model_bytes)
        self._bundle = blocks.bundle(self._n_bundles)
        self._n_shards = {
            group: _compute_shard_count(n_rows * width * dtype.itemsize)
            for group, n_rows in sorted(row_counts)
        }
        self._n_steps = 0
        self._step_bytes = (
            sum(n_rows for _, n_rows in row_counts) * width * dtype.itemsize
        )
        self._firsts = dict(
            zip(self._n_shards, np.cumsum([0, *self._n_shards.values()]).tolist())
        )

        def build_shard(vocab: pa.Table, refs: pa.Table) -> pa.Table:
            vocab, [shard_key] = (
                vocab.sort_by("key"),
                (vocab or refs).select(["shard", "group"])[:1].to_pylist(),
            )
            keys = vocab["key"].to_numpy()
            refs = refs.filter(pc.is_in(refs["key"], vocab["key"]))
            refs = refs.group_by(["bundle", "key"], use_threads=False).aggregate([])
            arrays = {
                "keys": keys,
                "vectors": (
                    start(keys) if start else to_matrix(vocab["vector"]).astype(dtype)
                ),
                "needed": np.searchsorted(keys, refs["key"].to_numpy()).astype(
                    np.int32
                ),
                "needed_by": refs["bundle"].to_numpy(),
            }
            return _build_shard_row(
                shard_key | {name: values.tobytes() for name, values in arrays.items()}
            )

        shard_id = F.when(F.lit(False), None)
        for group, n_shards in self._n_shards.items():
            shard_id = shard_id.when(
                F.col("group") == group,
                F.pmod("key", F.lit(n_shards)) + self._firsts[group],
            )
        bundle_keys = blocks.keys().select("group", self._bundle, "key")
        vocab, refs = (
            self._by_shard(df.withColumn("shard", shard_id.cast("long")))
            for df in (terms, bundle_keys)
        )
        self._shards = IterationCheckpoint(
            vocab.cogroup(refs).applyInArrow(build_shard, SHARDS_SCHEMA)
        )

    def step(self, train, update, condition="true", reads=None):
        reader = self._read
        n_shards = self._n_shards
        shard_offsets = self._firsts
        raw_reader = _ShardReader(reader.width, reader.dtype)

        def apply_pending_update(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in _iter_rows(batches):
                updated_fields = {
                    "vectors": reader(shard)[1].tobytes(),
                    "touched": b"",
                    "sums": b"",
                    "totals": b"",
                }
                yield from _build_shard_row(shard | updated_fields).to_batches()

        def compute_bundle_sums(
            blocks: Iterable[Block], keys: np.ndarray, vectors: np.ndarray
        ) -> pa.Table:
            partials, per_group = _train_bundle(
                train, blocks, keys, vectors, n_shards, shard_offsets
            )
            slices = [
                chunk.tobytes() for chunk in np.array_split(per_group, len(partials))
            ]
            return partials.append_column("per_group", pa.array(slices))

        def merge_sums(shard_table: pa.Table, partials: pa.Table) -> pa.Table:
            [shard] = (
                shard_table
                or _build_shard_row(
                    partials.select(["shard", "group"])[:1].to_pylist()[0]
                )
            ).to_pylist()
            keys, vectors = raw_reader(shard)
            sums, n_summed, totals = _merge_partial_sums(
                keys, partials.to_pylist(), reader.dtype
            )
            touched = np.flatnonzero(sums.any(axis=1)).astype(np.int32)
            arrays = {
                "vectors": vectors,
                "touched": touched,
                "sums": np.pad(sums[touched], ((0, 1), (0, 0))),
            }
            packed = {name: values.tobytes() for name, values in arrays.items()}
            return _build_shard_row(
                shard | packed | {"totals": totals, "n_summed": n_summed}
            )

        schema = "shard bigint, group string, number bigint, keys binary, per_term binary, width bigint, per_group binary"
        partials = self._by_shard(
            self._visit(
                self._shards.rows, compute_bundle_sums, schema, condition, reads
            )
        )
        # The last step's sums are as large as the model, so apply them before shuffling the shards.
        shards = (
            self._shards.rows.mapInArrow(apply_pending_update, SHARDS_SCHEMA)
            if reader.totals
            else self._shards.rows
        )
        self._shards.replace(
            self._by_shard(shards)
            .cogroup(partials)
            .applyInArrow(merge_sums, SHARDS_SCHEMA)
        )
        slices = sorted(
            self._shards.rows.select("shard", "group", "totals", "n_summed").collect()
        )
        packed_totals = {
            group: b"".join(row.totals for row in slices if row.group == group)
            for group in n_shards
        }
        totals = {
            group: np.frombuffer(packed).copy()
            for group, packed in packed_totals.items()
            if packed
        }
        pending_totals = {
            row.group: np.frombuffer(packed_totals[row.group])
            for row in slices
            if row.n_summed
        }
        self._read = replace(reader, update=update, totals=pending_totals)
        self._count_steps(1)
        return totals

    def sweep(self, train, update, condition):
        n_pairs = (
            sum(
                n * self._n_shards.get(group, 0) for group, n in self._n_bundles.items()
            )
            / self.n_waves
        )
        if self.n_waves == 1 or n_pairs > MAX_RELAY_PAIRS:
            return super().sweep(train, update, condition)
        wave_bundles: dict[int, list[int]] = {}
        for bundle, wave in sorted(self._blocks.waves(condition, self._bundle).items()):
            wave_bundles.setdefault(wave, []).append(bundle)
        totals: list[dict[str, np.ndarray]] = [{} for _ in range(self.n_waves)]
        for waves in itertools.batched(sorted(wave_bundles), WAVES_PER_QUERY):
            self._relay(
                train, update, condition, {wave: wave_bundles[wave] for wave in waves}
            )
            for group, history in (
                self._shards.rows.filter("size(history) > 0")
                .select("group", "history")
                .collect()
            ):
                for wave, packed in enumerate(history):
                    if packed:
                        totals[wave][group] = np.frombuffer(packed).copy()
        return totals

    def total(self, summarise):
        def summarise_shard(
            group: str, keys: np.ndarray, vectors: np.ndarray
        ) -> pa.RecordBatch:
            return _build_vector_batch(group, [None], summarise(vectors)[None])

        partials = self._each_shard(self._shards.rows, summarise_shard)
        return {
            group: np.array(sums)
            for group, sums in partials.groupBy("group")
            .agg(vector_sum("vector"))
            .collect()
        }

    def transform(self, describe, schema, reads=None):
        def transform_bundle(
            blocks: Iterable[Block], keys: np.ndarray, vectors: np.ndarray
        ) -> pa.Table:
            return pa.concat_tables(
                pa.table(describe(*block.against(keys, vectors))) for block in blocks
            )

        return self._visit(self._shards.kept(), transform_bundle, schema, "true", reads)

    def vectors(self):
        return self._each_shard(self._shards.kept(), _build_vector_batch)

    def _relay(
        self,
        train: TrainFn,
        update: UpdateFn,
        condition: Column,
        bundles: Mapping[int, Collection[int]],
    ) -> None:
        """Run several waves in one query without checkpointing between them. `bundles` maps each wave to its bundles.

        Each shard receives the full group sums, so it is updated immediately and serves the next wave in the same task.
        Shards are shuffled together with their slices, under unused bundle ids, so that every shuffle has one reader.
        """
        reader = self._read
        n_shards = self._n_shards
        shard_offsets = self._firsts
        n_bundles = sum(self._n_bundles.values())
        raw_reader = _ShardReader(reader.width, reader.dtype)
        schema = to_ddl(RELAY_COLUMNS)

        def build_wave_input(
            shard: dict, vectors: np.ndarray, next_bundles: Collection[int]
        ) -> pa.Table:
            shard = shard | {
                "vectors": vectors.tobytes(),
                "bundle": n_bundles + shard["shard"],
            }
            return _build_relay_table(
                [shard, *_slice_shard(shard, next_bundles, raw_reader)]
            )

        def prepare_first_wave(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in _iter_rows(batches):
                yield from build_wave_input(
                    shard | {"history": []}, reader(shard)[1], bundles[min(bundles)]
                ).to_batches()

        def compute_bundle_sums(packed: pa.Table, wave_input: pa.Table) -> pa.Table:
            if not packed:
                return _build_relay_table(wave_input.to_pylist())
            blocks, keys, vectors = _load_bundle(packed, wave_input, raw_reader)
            partials, per_group = _train_bundle(
                train, blocks, keys, vectors, n_shards, shard_offsets
            )
            bundle_totals = {"per_group": per_group.tobytes(), "n_summed": len(keys)}
            return _build_relay_table(
                [partial | bundle_totals for partial in partials.to_pylist()]
            )

        def update_shard(
            table: pa.Table, wave: int, next_bundles: Collection[int]
        ) -> pa.Table:
            partials = table.filter(pc.field("number").is_valid()).to_pylist()
            shard_table = table.filter(
                pc.field("number").is_null()
            ) or _build_shard_row({n: partials[0][n] for n in ("shard", "group")})
            [shard] = shard_table.to_pylist()
            (keys, vectors), group, history = (
                raw_reader(shard),
                shard["group"],
                shard.get("history", []),
            )
            sums, _, totals = _merge_partial_sums(keys, partials, reader.dtype)
            if len(keys) and any(partial["n_summed"] for partial in partials):
                vectors = update(group, vectors, sums, np.frombuffer(totals)).astype(
                    reader.dtype, copy=False
                )
            if shard["shard"] == shard_offsets[group]:
                history = [*history, *[b""] * (wave - len(history)), totals]
            return build_wave_input(shard | {"history": history}, vectors, next_bundles)

        def make_shard_updater(
            wave: int, next_bundles: Collection[int]
        ) -> Callable[[pa.Table], pa.Table]:
            return lambda table: update_shard(table, wave, next_bundles)

        df = self._shards.rows.mapInArrow(prepare_first_wave, schema)
        for wave, next_bundles in zip(bundles, [*list(bundles.values())[1:], []]):
            wave_df = (
                self._blocks.stored([wave], self._n_bundles)
                .cogroup(df, condition)
                .applyInArrow(compute_bundle_sums, schema)
            )
            df = self._by_shard(wave_df).applyInArrow(
                make_shard_updater(wave, next_bundles), schema
            )
        shard_columns = (
            "shard",
            "group",
            "keys",
            "vectors",
            "needed",
            "needed_by",
            "history",
        )
        empty_update_exprs = (
            *(f"X'' AS {name}" for name in ("touched", "sums", "totals")),
            "0L AS n_summed",
        )
        self._shards.replace(
            df.select(*shard_columns).selectExpr("*", *empty_update_exprs)
        )
        self._read = raw_reader
        self._count_steps(len(bundles))

    def _count_steps(self, n_finished: int) -> None:
        self._n_steps += n_finished
        if self._n_steps * self._step_bytes > MAX_STALE_BYTES:
            self._n_steps = 0
            release_shuffles(self._shards.rows.sparkSession)

    def _by_shard(self, df: DataFrame) -> GroupedData:
        return group_by_batch(
            df.withColumn("batch", F.col("shard").cast("int")), "batch", self._n_shards
        )

    def _each_shard(self, shards: DataFrame, describe) -> DataFrame:
        reader = self._read

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                describe(shard["group"], *reader(shard))
                for shard in _iter_rows(batches)
                if shard["keys"]
            )

        return shards.mapInArrow(process_partition, VECTORS_SCHEMA)

    def _visit(
        self,
        shards: DataFrame,
        describe,
        schema: str,
        condition: Column | str,
        reads: ReadColumns,
    ) -> DataFrame:
        reader = self._read
        bundle_waves = self._blocks.waves(condition, self._bundle)
        if not bundle_waves:
            return shards.sparkSession.createDataFrame([], schema)

        def emit_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in _iter_rows(batches):
                for shard_slice in _slice_shard(shard, bundle_waves, reader, reads):
                    yield from _build_relay_table([shard_slice]).select(
                        ["bundle", "keys", "vectors"]
                    ).to_batches()

        def process_bundle(packed: pa.Table, slices: pa.Table) -> pa.Table:
            return describe(*_load_bundle(packed, slices, reader, reads))

        slices = shards.mapInArrow(
            emit_slices, "bundle int, keys binary, vectors binary"
        )
        return (
            self._blocks.stored(bundle_waves.values(), self._n_bundles)
            .cogroup(slices, condition)
            .applyInArrow(process_bundle, schema)
        )


def _slice_shard(
    shard: dict,
    bundles: Collection[int],
    reader: _ShardReader,
    reads: ReadColumns = None,
) -> Iterator[dict]:
    """Yield the slice of a shard's `keys` and `vectors` that each of the given bundles needs."""
    needed, needed_by = (
        np.frombuffer(shard[name], np.int32) for name in ("needed", "needed_by")
    )
    selected = np.flatnonzero(np.isin(needed_by, list(bundles)))
    selected = selected[np.argsort(needed_by[selected], kind="stable")]
    row_indices, inverse = np.unique(needed[selected], return_inverse=True)
    (keys, vectors), (bundle_ids, offsets) = reader(shard, row_indices), np.unique(
        needed_by[selected], return_index=True
    )
    vectors = vectors if reads is None else vectors[:, list(reads)]
    for bundle_id, indices in zip(bundle_ids.tolist(), np.split(inverse, offsets[1:])):
        yield {
            "bundle": bundle_id,
            "keys": keys[indices].tobytes(),
            "vectors": vectors[indices].tobytes(),
        }


def _load_bundle(
    packed: pa.Table, slices: pa.Table, reader: _ShardReader, reads: ReadColumns = None
) -> tuple[Iterator[Block], np.ndarray, np.ndarray]:
    """Return a bundle's blocks in order, and the keys and vectors it received from `_slice_shard`, sorted by key."""
    keys = np.frombuffer(b"".join(slices["keys"].to_pylist()), np.int64)
    values = np.frombuffer(b"".join(slices["vectors"].to_pylist()), reader.dtype)
    if reads is None:
        vectors = values.reshape(-1, reader.width)
    else:
        vectors = np.zeros((len(keys), reader.width), reader.dtype)
        vectors[:, list(reads)] = values.reshape(len(keys), len(reads))
    order = np.argsort(keys)
    sorted_batches = (
        batch
        for row in np.argsort(packed["number"])
        for batch in packed.slice(row, 1).to_batches()
    )
    return unpack_blocks(sorted_batches), keys[order], vectors[order]


def _train_bundle(
    train: TrainFn,
    blocks: Iterable[Block],
    keys: np.ndarray,
    vectors: np.ndarray,
    n_shards: Mapping[str, int],
    shard_offsets: Mapping[str, int],
) -> tuple[pa.Table, np.ndarray]:
    """Train on a bundle and return its per-term sums, with one row per shard of its group, and its group sums."""
    per_term, per_group = None, 0.0
    for block, block_vectors in (block.against(keys, vectors) for block in blocks):
        term_sums, group_sums = train(block, block_vectors)
        per_term = (
            np.zeros((len(keys), term_sums.shape[1]), vectors.dtype)
            if per_term is None
            else per_term
        )
        indices = (
            slice(None)
            if len(block_vectors) == len(keys)
            else np.searchsorted(keys, block.keys)
        )
        per_term[indices] += term_sums.astype(vectors.dtype, copy=False)
        per_group += group_sums.astype(np.float64)
    n = n_shards[block.group]
    order = np.argsort(keys % n, kind="stable")
    slices = np.split(order, np.searchsorted(keys[order] % n, np.arange(1, n)))
    partials = {
        "shard": shard_offsets[block.group] + np.arange(n),
        "group": pa.repeat(block.group, n),
        "number": pa.repeat(block.number, n),
        "keys": [keys[indices].tobytes() for indices in slices],
        "per_term": [per_term[indices].tobytes() for indices in slices],
        "width": pa.repeat(per_term.shape[1], n),
    }
    return pa.table(partials), per_group


def _merge_partial_sums(
    keys: np.ndarray, partials: Iterable[dict], dtype: np.dtype
) -> tuple[np.ndarray, int, bytes]:
    """Merge the bundles' partial sums for a shard. Return the per-term sums, input row count and group sums."""
    partials = sorted(partials, key=lambda partial: partial["number"])
    sums = np.zeros((len(keys), partials[0]["width"] if partials else 0), dtype)
    n_summed = 0
    for partial in partials:
        indices = np.searchsorted(keys, np.frombuffer(partial["keys"], np.int64))
        sums[indices] += np.frombuffer(partial["per_term"], dtype).reshape(
            len(indices), partial["width"]
        )
        n_summed += len(indices)
    return (
        sums,
        n_summed,
        (
            sum(np.frombuffer(p["per_group"]) for p in partials).tobytes()
            if partials
            else b""
        ),
    )


def _build_relay_table(rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in RELAY_COLUMNS.items()}),
    )


def _compute_shard_count(n_bytes: float) -> int:
    return math.ceil(
        max(
            1,
            min(BLOCKS_WHILE_SMALL, n_bytes / MIN_SHARD_BYTES),
            n_bytes / MAX_SHARD_BYTES,
        )
    )


def _build_shard_row(values: dict) -> pa.Table:
    """Build a single-row SHARDS_SCHEMA table, with empty defaults for fields missing from `values`."""
    names = (
        "shard",
        "group",
        "keys",
        "vectors",
        "needed",
        "needed_by",
        "touched",
        "sums",
        "totals",
    )
    return pa.table(
        {name: [values.get(name, b"")] for name in names}
        | {"n_summed": [values.get("n_summed", 0)]}
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row in range(len(batch)):
            yield from batch.slice(row, 1).to_pylist()


def _visit_with(
    shared: Broadcast, blocks: DataFrame, describe, schema: str
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        keys, vectors = shared.value
        for block in unpack_blocks(batches):
            yield describe(*block.against(keys[block.group], vectors[block.group]))

    return blocks.mapInArrow(process_partition, schema)


def _split_by_group(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for group in batch["group"].unique().to_pylist():
            yield group, batch.filter(pc.equal(batch["group"], group))


def _build_vector_batch(group: str, keys, vectors: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "group": pa.repeat(group, len(vectors)),
            "key": pa.array(keys, pa.int64()),
            "vector": from_matrix(vectors),
        }
    )
