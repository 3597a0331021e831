"""Pack documents into size-bounded blocks, the unit of work for the iterative text models.

Documents are packed once. Every later pass reads a block as a few flat arrays instead of one row per term.
Terms are keyed by a 64-bit hash, which avoids joining every token against an indexed
vocabulary.
"""

import math
import threading
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.functions.matrices import MAX_DENSE_VALUES, expand_ranges
from forkcast.operators.batching import StoredBatches, batch_number, group_by_batch
from forkcast.operators.joins import lookup_join
from forkcast.operators.ordering import add_running_totals
from forkcast.sources.scratch import materialise, materialise_table

# A small corpus is split into a few blocks, each big enough to justify a task; a large one into maximum-size blocks.
# The block count depends only on the data, so a model does not change with cluster size.
MIN_BLOCK_TERMS = 50_000
MAX_BLOCK_TERMS = 2_000_000
BLOCKS_WHILE_SMALL = 8
MIN_WAVE_TERMS = 1_500_000
MAX_WAVES = 16
# Waves run sequentially, so at MAX_WAVES they grow by adding blocks, which can run in parallel on more cores.
MAX_WAVE_BLOCK_TERMS = 200_000
# Approximate size limits for a bundle (blocks that share a task): its distinct vectors and its entries.
MAX_BUNDLE_BYTES = 128 << 20
MAX_BUNDLE_ENTRY_BYTES = 192 << 20
# Fraction of a step that cores may spend idle in exchange for larger bundles.
BUNDLE_SLACK = 0.15
PIECE_TERMS = 200_000
PADDED_BATCH_ENTRIES = 8192


def term_key(term: Column | str) -> Column:
    """Return the 64-bit hash key of a term."""
    return F.xxhash64(term)


def id_key(document_id: Column | str) -> Column:
    """Return the hash key of a document id, salted so that it differs from the key of an identical term."""
    return F.xxhash64(document_id, F.lit("id"))


@dataclass(frozen=True)
class Block:
    """Documents or document chunks from one group. Entries are stored contiguously, `sizes[i]` of them for `ids[i]`.

    Each row of `extents` holds three offsets into the full document: the chunk's first entry, and the start and end
    of the range it owns. Entries outside that range are margins, which overlap the previous and next chunks.
    """

    group: str
    number: int
    ids: pa.Array
    id_keys: np.ndarray
    extents: np.ndarray
    sizes: np.ndarray
    keys: np.ndarray
    terms: np.ndarray
    values: np.ndarray | None

    @property
    def owners(self) -> np.ndarray:
        """The document index of each entry."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    @cached_property
    def _starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    def positions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each entry's position in its full document and a mask of the non-margin entries."""
        doc_indices, positions = expand_ranges(self.extents[:, 0], self.sizes)
        return positions, (self.extents[doc_indices, 1] <= positions) & (
            positions < self.extents[doc_indices, 2]
        )

    def without_margins(self) -> "Block":
        """Return a copy of this block with the margin entries removed."""
        return replace(
            self._only(self.positions()[1]), extents=self.extents[:, [1, 1, 2]]
        )

    def against(
        self, keys: np.ndarray, vectors: np.ndarray
    ) -> tuple["Block", np.ndarray]:
        """Return this block filtered to the terms in `keys`, and the vectors of those terms. `keys` must be sorted."""
        in_vocab = np.isin(self.keys, keys, assume_unique=True)
        block = self
        if not in_vocab.all():
            block = self._only(in_vocab[self.terms])
            block = replace(
                block,
                keys=self.keys[in_vocab],
                terms=(np.cumsum(in_vocab) - 1)[block.terms],
            )
        return block, vectors[np.searchsorted(keys, block.keys)]

    def counted(self) -> "Block":
        """Aggregate this block to one entry per document and term, with the term count as its value."""
        flat_indices, counts = np.unique(
            self.owners * len(self.keys) + self.terms, return_counts=True
        )
        doc_indices, terms = np.divmod(flat_indices, max(len(self.keys), 1))
        return replace(
            self,
            sizes=np.bincount(doc_indices, minlength=len(self.sizes)),
            terms=terms,
            values=counts,
        )

    def padded_batches(
        self, documents: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (document indices, terms, values) for batches of non-empty documents of similar length.

        Terms and values are matrices with one row per document. Padding entries have a value of 0.
        """
        remaining = documents[np.argsort(-self.sizes[documents], kind="stable")]
        while len(remaining) and (max_length := self.sizes[remaining[0]]):
            batch_size = max(1, PADDED_BATCH_ENTRIES // max_length)
            batch = remaining[:batch_size]
            remaining = remaining[batch_size:]
            batch = batch[self.sizes[batch] > 0]
            mask = np.arange(max_length) < self.sizes[batch, None]
            entry_indices = self._starts[batch, None] + np.arange(max_length) * mask
            yield batch, self.terms[entry_indices], self.values[entry_indices] * mask

    def dense_batches(
        self, batch_size: int, documents: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (document indices, distinct terms, dense document-term matrix) for each batch of documents."""
        documents = np.arange(len(self.sizes)) if documents is None else documents
        starts = np.cumsum(self.sizes) - self.sizes
        for offset in range(0, len(documents), batch_size):
            batch = documents[offset : offset + batch_size]
            rows, entry_indices = expand_ranges(starts[batch], self.sizes[batch])
            terms, columns = np.unique(self.terms[entry_indices], return_inverse=True)
            if len(batch) > 1 and len(batch) * len(terms) > MAX_DENSE_VALUES:
                yield from self.dense_batches(len(batch) // 2, batch)
                continue
            values = None if self.values is None else self.values[entry_indices]
            flat_matrix = np.bincount(
                rows * len(terms) + columns, values, len(batch) * len(terms)
            )
            yield batch, terms, flat_matrix.reshape(len(batch), len(terms)).astype(
                np.float64, copy=False
            )

    def _only(self, mask: np.ndarray) -> "Block":
        sizes = np.bincount(self.owners[mask], minlength=len(self.sizes))
        values = None if self.values is None else self.values[mask]
        return replace(self, sizes=sizes, terms=self.terms[mask], values=values)


class Blocks:
    """A corpus stored as a checkpointed DataFrame with one row per block.

    `documents` has the columns `group` (one model is trained per group), `id`, `terms` and optionally `values`, which
    default to 1 per entry. In `tagged` blocks, the document keys are included among the term keys.

    If `margin` is set, rows with the same id form one document, ordered by `position`. Documents longer than
    PIECE_TERMS are split into chunks for different blocks, each extended by `margin` terms on either side.

    With `in_waves`, a large corpus is split into waves: random subsets that are processed sequentially, so blocks
    see each other's updates several times per pass.
    """

    def __init__(
        self,
        documents: DataFrame,
        block_terms: int = MIN_BLOCK_TERMS,
        in_waves: bool = False,
        margin: int | None = None,
        tagged: bool = False,
    ):
        lengths = documents.selectExpr("group", "id", "size(terms) AS length")
        if margin is not None:
            lengths = lengths.groupBy("group", "id").agg(
                F.expr("sum(length) AS length")
            )
        agg_exprs = map(
            F.expr,
            ["count(*) AS n_rows", "sum(length) AS n_terms", "max(length) AS longest"],
        )
        group_stats = lengths.groupBy("group").agg(*agg_exprs).collect()
        self.margin = margin
        self.tagged = tagged
        self.n_terms = sum(row.n_terms for row in group_stats)
        self.n_waves = (
            max(1, min(MAX_WAVES, self.n_terms // MIN_WAVE_TERMS)) if in_waves else 1
        )
        self.n_rows = {row.group: row.n_rows for row in group_stats}
        max_terms = (
            MAX_WAVE_BLOCK_TERMS if self.n_waves == MAX_WAVES else MAX_BLOCK_TERMS
        )
        self.n_blocks = {
            row.group: self.n_waves
            * block_count(row.n_terms / self.n_waves, block_terms, max_terms)
            for row in group_stats
        }

        keyed = documents.withColumns(
            {"terms": F.transform("terms", term_key), "piece": F.expr("0L")}
        )
        if margin is not None and any(row.longest > PIECE_TERMS for row in group_stats):
            keyed = _split_long_documents(
                keyed,
                materialise_table(lengths.filter(F.col("length") > PIECE_TERMS)),
                margin,
            )
        block_id = batch_number("group", self.n_blocks, "id", "piece")
        grouped = group_by_batch(
            keyed.withColumns({"id_key": id_key("id"), "block": block_id}),
            "block",
            self.n_blocks,
        )
        schema = (
            f"block int, group string, number bigint, wave bigint, ids array<{dict(documents.dtypes)['id']}>, "
            "keys array<bigint>, id_keys binary, extents binary, sizes binary, terms binary, values binary"
        )
        self.frame = materialise(
            grouped.applyInArrow(
                _make_block_packer(self.n_blocks, self.n_waves, margin, tagged), schema
            )
        )
        self._entry_bytes = 12 if "values" in documents.columns else 4
        self._block_terms = {
            row.group: row.n_terms / self.n_blocks[row.group] for row in group_stats
        }
        self._stored: dict[tuple[frozenset, frozenset], StoredBatches] = {}
        self._storing = threading.Lock()

    def bundle_counts(
        self, block_bytes: Mapping[str, float], model_bytes: Mapping[str, float]
    ) -> dict[str, int]:
        """Return the number of bundles per group, given the byte size of one block's vectors and of the full model.

        A bundle is a set of blocks from one wave that run sequentially in one task. The task receives each shared
        term's vector once and returns one sum for it. Bundles grow only once all cores are busy. Each block trains
        independently, so bundling affects only the summation order.
        """
        n_cores = max(
            BLOCKS_WHILE_SMALL, self.frame.sparkSession.sparkContext.defaultParallelism
        )
        blocks_per_wave = {
            group: n_blocks // self.n_waves for group, n_blocks in self.n_blocks.items()
        }
        capacity = {}
        for group, n_blocks in self.n_blocks.items():
            vector_limit = _estimate_bundle_capacity(
                n_blocks, block_bytes.get(group, 0), model_bytes.get(group, 0)
            )
            entry_limit = MAX_BUNDLE_ENTRY_BYTES / max(
                self._block_terms[group] * self._entry_bytes, 1
            )
            capacity[group] = max(
                1, int(min(blocks_per_wave[group], vector_limit, entry_limit))
            )
        return {
            group: self.n_waves * n
            for group, n in _plan_bundles(blocks_per_wave, capacity, n_cores).items()
        }

    def bundle(self, n_bundles: Mapping[str, int]) -> Column:
        """Compute a block's bundle id from its `group` and `number`. Ids run from 0 across all groups."""
        bundle, offset = F.when(F.lit(False), None), 0
        for group, count in sorted(n_bundles.items()):
            bundle_id = F.expr(
                f"number * {count} div {self.n_blocks[group]} + {offset}"
            )
            bundle = bundle.when(F.col("group") == group, bundle_id)
            offset = offset + count
        return bundle.cast("int").alias("bundle")

    def stored(
        self, waves: Collection[int], n_bundles: Mapping[str, int]
    ) -> StoredBatches:
        """Return the bundles of `waves` in fixed partitions, so a step moves only the model and skips other waves."""
        waves, _ = cache_key = frozenset(waves), frozenset(n_bundles.items())
        n_selected = {
            group: n * len(waves) // self.n_waves for group, n in n_bundles.items()
        }
        with self._storing:
            if cache_key not in self._stored:
                selected = self.frame.filter(F.col("wave").isin(*waves)).select(
                    "*", self.bundle(n_bundles)
                )
                self._stored[cache_key] = StoredBatches(selected, "bundle", n_selected)
            return self._stored[cache_key]

    def waves(self, condition: Column | str, bundle: Column) -> dict[int, int]:
        """Map each `bundle` to its wave, for the bundles whose `group` and `wave` satisfy `condition`."""
        return dict(self._labels.filter(condition).select(bundle, "wave").collect())

    @cached_property
    def _labels(self) -> DataFrame:
        return self.frame.sparkSession.createDataFrame(
            self.frame.select("group", "number", "wave").toArrow()
        )

    def keys(self) -> DataFrame:
        """Return one row per block and distinct term, with `block`, `group`, `number`, `wave` and `key`."""
        return self.frame.selectExpr(
            "block", "group", "number", "wave", "explode(keys) AS key"
        )


def unpack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Deserialise record batches from `Blocks.frame`, yielding one `Block` per row."""
    for batch in batches:
        for row in range(len(batch)):
            values = batch["values"][row]
            yield Block(
                group=batch["group"][row].as_py(),
                number=batch["number"][row].as_py(),
                ids=batch["ids"][row].values,
                id_keys=np.frombuffer(batch["id_keys"][row].as_py(), np.int64),
                extents=np.frombuffer(batch["extents"][row].as_py(), np.int64).reshape(
                    -1, 3
                ),
                sizes=np.frombuffer(batch["sizes"][row].as_py(), np.int64),
                keys=batch["keys"][row].values.to_numpy(),
                terms=np.frombuffer(batch["terms"][row].as_py(), np.int32),
                values=(
                    np.frombuffer(values.as_py(), np.float64)
                    if values.is_valid
                    else None
                ),
            )


def block_count(n_terms: float, block_terms: int, max_block_terms: int) -> int:
    """Return the block count: a few blocks of at least `block_terms` for small data, none above `max_block_terms`."""
    return max(
        1,
        min(BLOCKS_WHILE_SMALL, round(n_terms / block_terms)),
        math.ceil(n_terms / max_block_terms),
    )


def _estimate_bundle_capacity(
    n_blocks: int, block_bytes: float, model_bytes: float
) -> float:
    """Estimate how many blocks' vectors fit in MAX_BUNDLE_BYTES, assuming power-law growth up to `model_bytes`."""
    if block_bytes >= MAX_BUNDLE_BYTES:
        return 1
    if model_bytes <= MAX_BUNDLE_BYTES or not block_bytes:
        return n_blocks
    power_law_estimate = n_blocks ** (
        math.log(MAX_BUNDLE_BYTES / block_bytes) / math.log(model_bytes / block_bytes)
    )
    return max(power_law_estimate, MAX_BUNDLE_BYTES / block_bytes)


def _plan_bundles(
    n_blocks: Mapping[str, int], capacity: Mapping[str, int], n_cores: int
) -> dict[str, int]:
    """Find the fewest bundles of at most `capacity` blocks that finish nearly as fast as unbundled blocks."""
    max_makespan = math.ceil(sum(n_blocks.values()) / n_cores) * (1 + BUNDLE_SLACK)
    for size in range(max(capacity.values(), default=1), 1, -1):
        counts = {
            group: math.ceil(n / min(size, capacity[group]))
            for group, n in n_blocks.items()
        }
        if math.ceil(sum(counts.values()) / n_cores) * size <= max_makespan:
            return counts
    return dict(n_blocks)


def _split_long_documents(
    documents: DataFrame, long_documents: DataFrame, margin: int
) -> DataFrame:
    """Explode each row of a long document into the chunks it overlaps, sliced to each chunk and its margins."""
    join_keys = ["group", "id"]
    long_rows = lookup_join(
        documents.filter("size(terms) > 0"), long_documents, join_keys
    )
    with_offsets = add_running_totals(
        long_rows, join_keys, ["position"], {"stop": F.size("terms")}
    )
    first_pos = f"greatest(start - {margin}, 0)"
    last_pos = f"(least(stop + {margin}, length) - 1)"
    slice_start = f"greatest(piece * {PIECE_TERMS} - {margin}, start)"
    slice_end = f"least((piece + 1) * {PIECE_TERMS} + {margin}, stop)"
    chunks = (
        with_offsets.withColumn("start", F.expr("stop - size(terms)"))
        .withColumn(
            "piece",
            F.expr(
                f"explode(sequence({first_pos} div {PIECE_TERMS}, {last_pos} div {PIECE_TERMS}))"
            ),
        )
        .withColumn(
            "terms",
            F.expr(
                f"slice(terms, int({slice_start} - start + 1), int({slice_end} - {slice_start}))"
            ),
        )
    )
    return lookup_join(documents, long_documents, join_keys, "left_anti").unionByName(
        chunks.select(*documents.columns)
    )


def _make_block_packer(
    n_blocks: dict[str, int], n_waves: int, margin: int | None, tagged: bool
) -> Callable[[pa.Table], pa.Table]:
    chunk_size = np.iinfo(np.int64).max if margin is None else PIECE_TERMS

    def pack_block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(
            [
                (name, "ascending")
                for name in ("id", "piece", "position")
                if name in rows.column_names
            ]
        )
        block_id = rows["block"][0].as_py()
        group = rows["group"][0].as_py()
        number = block_id - sum(
            count for name, count in n_blocks.items() if name < group
        )
        id_keys = rows["id_key"].to_numpy()
        chunk_starts = rows["piece"].to_numpy() * chunk_size
        first_rows = np.flatnonzero(
            np.append(
                True,
                (id_keys[1:] != id_keys[:-1]) | (chunk_starts[1:] != chunk_starts[:-1]),
            )
        )
        id_keys = id_keys[first_rows]
        chunk_starts = chunk_starts[first_rows]
        extents = np.column_stack(
            [
                np.maximum(chunk_starts - (margin or 0), 0),
                chunk_starts,
                chunk_starts + chunk_size,
            ]
        )
        sizes = np.add.reduceat(
            pc.list_value_length(rows["terms"]).to_numpy(), first_rows
        )
        entries = pc.list_flatten(rows["terms"]).to_numpy()
        keys, terms = np.unique(
            np.concatenate([entries, id_keys]) if tagged else entries,
            return_inverse=True,
        )
        values = (
            pc.list_flatten(rows["values"]).to_numpy().tobytes()
            if "values" in rows.column_names
            else None
        )
        return pa.table(
            {
                "block": pa.array([block_id], pa.int32()),
                "group": [group],
                "number": [number],
                "wave": [number * n_waves // n_blocks[group]],
                "ids": pa.ListArray.from_arrays(
                    [0, len(sizes)], rows["id"].combine_chunks().take(first_rows)
                ),
                "keys": pa.ListArray.from_arrays([0, len(keys)], keys),
                "id_keys": [id_keys.tobytes()],
                "extents": [extents.tobytes()],
                "sizes": [sizes.astype(np.int64).tobytes()],
                "terms": [terms[: len(entries)].astype(np.int32).tobytes()],
                "values": pa.array([values], pa.binary()),
            }
        )

    return pack_block
