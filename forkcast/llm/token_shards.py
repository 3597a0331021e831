"""Store packed token ids as shard files that a trainer can memory-map.

Each shard has two files. `<name>.ids.npy` is the token id matrix, one row per sequence. `<name>.segments.npz` contains:
- `position_ids`: a matrix of the same shape that resets to 0 at each segment and is 0 for padding;
- `cu_seqlens`: cumulative segment lengths, starting at 0 and excluding padding;
- `row_starts`: the index of each row's first segment, followed by the total segment count;
- `doc_ids`, `has_doc_id` and `pieces`: the source document and chunk index of each segment.

Only shards listed in the `manifest` table are part of the output. Failed or retried tasks may leave orphan files.
"""

import io
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.llm.bins import best_fit_decreasing
from forkcast.llm.packing import (
    SEQUENCE_BITS,
    first_sequence_id,
    arrange_pieces_by_bin,
    collect_partition_pieces,
)
from forkcast.llm.storage import resolve_uri, resolve_filesystem, working_folder
from forkcast.llm.tables import text_or_empty
from forkcast.llm.tokens import Vocabulary, ids_crc32, tokenize_documents

MANIFEST = "shard string, first_sequence_id bigint, n_sequences bigint, n_segments bigint, n_tokens bigint"
SEQUENCES = (
    "sequence_id bigint, n_tokens bigint, ids_crc32 bigint, doc_ids array<bigint>, pieces array<int>, "
    "cu_seqlens array<int>, input_ids binary, position_ids binary"
)
# Estimated per-chunk overhead on top of the token ids, so that shards of very short documents also stay small.
PIECE_BYTES = 64
ROWS_AT_ONCE = 512


def write_token_shards(
    docs: DataFrame,
    vocabulary: Vocabulary,
    path: str,
    capacity: int = 4096,
    pad_id: int = 0,
    text_bytes: int = 1 << 24,
) -> DataFrame:
    """Pack documents (integer `doc_id`, `text`) using best-fit decreasing, write the shards and return the manifest.

    `path` must be on storage shared by all executors and must not already contain a manifest. Each shard covers about
    `text_bytes` of text. Texts are tokenised once, and a single round-robin shuffle balances the ids across shards.

    Only documents longer than `capacity` tokens are split, and no tokens are dropped. Null or empty text produces only
    the end-of-document id. Duplicate rows are kept. Ties on length are broken by id, nulls last. Other columns are
    ignored, and empty input produces an empty manifest.
    """
    path, id_type = (
        resolve_uri(path, working_folder(docs.sparkSession)),
        vocabulary.id_type,
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if chunks := collect_partition_pieces(batches):
            packed, rows, offsets = arrange_pieces_by_bin(
                chunks, best_fit_decreasing(chunks["length"].to_pylist(), capacity)
            )
            ids = np.full((rows[-1] + 1, capacity), pad_id, id_type)
            position_range = np.arange(
                capacity, dtype="<u2" if capacity <= 1 << 16 else "<u4"
            )
            position_ids = np.zeros(ids.shape, position_range.dtype)
            for row, offset, id_bytes in zip(rows, offsets, packed["ids"]):
                chunk = np.frombuffer(id_bytes.as_buffer(), id_type)
                ids[row, offset : offset + len(chunk)] = chunk
                position_ids[row, offset : offset + len(chunk)] = position_range[
                    : len(chunk)
                ]
            segments = {
                "position_ids": position_ids,
                "cu_seqlens": np.append(0, np.cumsum(packed["length"].to_numpy())),
                "row_starts": np.searchsorted(rows, np.arange(len(ids) + 1)),
                "doc_ids": packed["doc_id"].fill_null(0).to_numpy(),
                "has_doc_id": packed["doc_id"].is_valid().to_numpy(),
                "pieces": packed["piece"].to_numpy(),
            }
            yield _write_shard(path, ids, segments)

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    total_bytes = (
        docs.agg(
            F.sum(F.octet_length(text_or_empty()).cast("long") + PIECE_BYTES)
        ).first()[0]
        or 0
    )
    chunks_df = tokenize_documents(docs, vocabulary, capacity).repartition(
        total_bytes // text_bytes + 1
    )
    chunks_df.mapInArrow(write_partition, MANIFEST).write.parquet(f"{path}/manifest")
    return read_manifest(docs.sparkSession, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per shard under `path`, with its name, first sequence id and counts."""
    return spark.read.schema(MANIFEST).parquet(f"{path}/manifest")


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the shards under `path`, returning one row per sequence.

    `doc_ids` and `pieces` identify the segments, and `cu_seqlens` gives their boundaries, from 0 to `n_tokens`.
    `input_ids` and `position_ids` hold the matrix rows as bytes, including padding; `ids_crc32` excludes padding.
    """
    path = resolve_uri(path, working_folder(spark))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(
                    f"{path}/{shard['shard']}", shard["first_sequence_id"]
                )

    manifest = read_manifest(spark, path)
    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        read_partition, SEQUENCES
    )


def _write_shard(
    path: str, ids: np.ndarray, segments: dict[str, np.ndarray]
) -> pa.RecordBatch:
    """Write both shard files under a name unique to this task attempt, and return the manifest row."""
    filesystem, folder = resolve_filesystem(path)
    name = f"shard-{first_sequence_id() >> SEQUENCE_BITS:06d}-{uuid.uuid4().hex[:12]}"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(f"{folder}/{name}.ids.npy") as sink:
        np.save(sink, ids)
    with filesystem.open_output_stream(
        f"{folder}/{name}.segments.npz"
    ) as sink, io.BytesIO() as archive:
        np.savez_compressed(archive, **segments)
        sink.write(archive.getvalue())
    counts = {
        "n_sequences": len(ids),
        "n_segments": len(segments["pieces"]),
        "n_tokens": segments["cu_seqlens"][-1],
    }
    return pa.RecordBatch.from_pylist(
        [{"shard": name, "first_sequence_id": first_sequence_id(), **counts}]
    )


def _read_shard(path: str, first_id: int) -> Iterator[pa.RecordBatch]:
    filesystem, shard_prefix = resolve_filesystem(path)
    with filesystem.open_input_file(f"{shard_prefix}.ids.npy") as source:
        ids = np.load(source)
    with filesystem.open_input_file(f"{shard_prefix}.segments.npz") as source:
        segments = dict(np.load(source))
    doc_ids = pa.array(segments["doc_ids"], mask=~segments["has_doc_id"])
    for offset in range(0, len(ids), ROWS_AT_ONCE):
        rows, starts = (
            slice(offset, offset + ROWS_AT_ONCE),
            segments["row_starts"][offset : offset + ROWS_AT_ONCE + 1],
        )
        cu_seqlens = [
            segments["cu_seqlens"][start : end + 1]
            for start, end in zip(starts, starts[1:])
        ]
        cu_seqlens = [(bounds - bounds[0]).astype(np.int32) for bounds in cu_seqlens]
        yield pa.record_batch(
            {
                "sequence_id": first_id + offset + np.arange(len(cu_seqlens)),
                "n_tokens": [int(bounds[-1]) for bounds in cu_seqlens],
                "ids_crc32": [
                    ids_crc32(row[: bounds[-1]])
                    for row, bounds in zip(ids[rows], cu_seqlens)
                ],
                "doc_ids": pa.ListArray.from_arrays(starts, doc_ids),
                "pieces": pa.ListArray.from_arrays(starts, segments["pieces"]),
                "cu_seqlens": cu_seqlens,
                "input_ids": [row.tobytes() for row in ids[rows]],
                "position_ids": [
                    row.tobytes() for row in segments["position_ids"][rows]
                ],
            }
        )
