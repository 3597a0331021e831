"""Pack document pieces into training sequences to reduce padding."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from forkcast.llm.bins import best_fit_decreasing, improve_by_swaps
from forkcast.llm.tokens import Vocabulary, tokenize_documents
from forkcast.sources.scratch import materialise_table

SEQUENCE_BITS = 32
PIECE_ORDER = [
    ("length", "descending"),
    ("doc_id", "ascending"),
    ("piece", "ascending"),
    ("ids_crc32", "ascending"),
]


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 4096,
    pieces_per_task: int = 16384,
    with_ids: bool = False,
) -> DataFrame:
    """Bin-pack documents (`doc_id`, `text`) into sequences of at most `capacity` tokens, splitting only longer ones.

    Returns the rows of `tokenize_documents` with a `sequence_id` and an `offset` in that sequence, contiguous from 0.
    Pieces are repartitioned round-robin to balance their count and length distribution across tasks. Each task runs
    best-fit decreasing, then eliminates sequences with a local search of moves and swaps.

    Null or empty text yields only the end token. Duplicate rows are each packed, and null ids get no special handling.
    Ties in length are broken by id. Other columns are ignored. Empty input produces empty output.
    """
    pieces = materialise_table(tokenize_documents(docs, vocabulary, capacity, with_ids))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if partition_pieces := collect_partition_pieces(batches):
            lengths = partition_pieces["length"].to_pylist()
            bins = improve_by_swaps(
                best_fit_decreasing(lengths, capacity), lengths, capacity
            )
            packed, bin_indices, offsets = arrange_pieces_by_bin(partition_pieces, bins)
            packed = packed.append_column(
                "sequence_id", pa.array(first_sequence_id() + bin_indices)
            )
            yield from packed.append_column("offset", pa.array(offsets)).to_batches()

    repartitioned = pieces.repartition(max(1, -(-pieces.count() // pieces_per_task)))
    return repartitioned.mapInArrow(
        pack_partition, f"{pieces.schema.toDDL()}, sequence_id bigint, offset bigint"
    )


def collect_partition_pieces(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    """Collect a partition's pieces, sorted so that task retries are deterministic. Return None if there are none."""
    collected = list(batches)
    return pa.Table.from_batches(collected).sort_by(PIECE_ORDER) if collected else None


def first_sequence_id() -> int:
    """Return the first sequence id in the range reserved for the current partition."""
    return TaskContext.get().partitionId() << SEQUENCE_BITS


def arrange_pieces_by_bin(
    pieces: pa.Table, bins: list[list[int]]
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return the pieces ordered by bin, along with each piece's bin index and offset within that bin."""
    packed = pieces.take(np.concatenate(bins))
    piece_counts = np.array([*map(len, bins)])
    lengths = packed["length"].to_numpy()
    bin_indices = np.repeat(np.arange(len(bins)), piece_counts)
    starts = np.cumsum(lengths) - lengths
    return (
        packed,
        bin_indices,
        starts - starts[np.cumsum(piece_counts) - piece_counts][bin_indices],
    )
