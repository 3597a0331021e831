"""Compact, lossless binary encoding of TF-IDF vectors as their underlying integer counts.

A term's code combines its document frequency (`df`) with its rank among the city's terms with the same `df`. IDFs can
therefore be recovered from the packed vector alone, so tasks can compare vectors without loading the vocabulary,
provided they were packed with the same one.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, Window
from pyspark.sql import functions as F

RANK_BITS = 32
HEADER_BYTES = 8
# Each entry has three fields of this type: the delta-encoded `df`, the rank and the term count.
FIELD = np.dtype("<u4")
ENTRY_BYTES = 3 * FIELD.itemsize
VECTOR_BATCH_SIZE = 512


def term_code() -> Column:
    """Return the code for each vocabulary `term`, with `df` in the high bits and the rank in the low bits."""
    rank = F.row_number().over(Window.partitionBy("city", "df").orderBy("term")) - 1
    return F.shiftleft("df", RANK_BITS) + rank


def pack_counts(
    n_users: Column | str, codes: Column | str, tfs: Column | str
) -> Column:
    """Serialize a vector's term codes and counts. `n_users` is the number of users the vocabulary was built from."""
    return F.arrow_udf(_pack, "binary")(n_users, codes, tfs)


def unpack_counts(packed: pa.ChunkedArray) -> pa.Table:
    """Deserialize packed vectors into `terms` (term codes) and `weights` (TF-IDF) columns."""
    schema = pa.schema(
        {"terms": pa.list_(pa.int64()), "weights": pa.list_(pa.float64())}
    )
    batches = (
        packed[start : start + VECTOR_BATCH_SIZE]
        for start in range(0, len(packed), VECTOR_BATCH_SIZE)
    )
    return pa.Table.from_batches(
        [_unpack(batch.to_pylist()) for batch in batches], schema
    )


def _pack(n_users: pa.Array, codes: pa.Array, tfs: pa.Array) -> pa.Array:
    packed = []
    for user_count, row_codes, row_tfs in zip(n_users.to_pylist(), codes, tfs):
        order = np.argsort(row_codes.values.to_numpy())
        dfs, ranks = np.divmod(row_codes.values.to_numpy()[order], 1 << RANK_BITS)
        counts = row_tfs.values.cast(pa.uint32()).to_numpy()[order]
        entries = np.column_stack([np.diff(dfs, prepend=0), ranks, counts]).astype(
            FIELD
        )
        # Group bytes by significance (byte shuffle) so that most form runs of zeros, which compress well.
        packed.append(
            user_count.to_bytes(HEADER_BYTES)
            + zlib.compress(entries.view(np.uint8).T.tobytes(), 1)
        )
    return pa.array(packed, pa.binary())


def _unpack(packed: list[bytes]) -> pa.RecordBatch:
    planes = [
        np.frombuffer(zlib.decompress(blob[HEADER_BYTES:]), np.uint8).reshape(
            ENTRY_BYTES, -1
        )
        for blob in packed
    ]
    sizes = np.array([row_planes.shape[1] for row_planes in planes])
    offsets = np.append(0, np.cumsum(sizes))
    df_deltas, ranks, tfs = np.ascontiguousarray(np.hstack(planes).T).view(FIELD).T
    prefix_sums = np.append(0, np.cumsum(df_deltas, dtype=np.int64))
    dfs = prefix_sums[1:] - prefix_sums[offsets[:-1]].repeat(sizes)
    n_users = np.repeat([int.from_bytes(blob[:HEADER_BYTES]) for blob in packed], sizes)
    columns = {
        "terms": (dfs << RANK_BITS) + ranks,
        "weights": tfs * (np.log((1 + n_users) / (1 + dfs)) + 1),
    }
    return pa.record_batch(
        {
            name: pa.ListArray.from_arrays(offsets, values)
            for name, values in columns.items()
        }
    )
