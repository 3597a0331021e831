"""Near-duplicate document detection with SimHash (Charikar, 2002), using a self-join of binary tries."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.llm.components import (
    EDGE_SCHEMA,
    propagate_component_min,
    union_components,
)
from forkcast.llm.tables import document_key, text_or_empty
from forkcast.operators.joins import lookup_join, union_all
from forkcast.sources.scratch import materialise_table

BITS = 64
SHINGLE_BATCH_SIZE = 1 << 15
PAIR_BATCH_SIZE = 1 << 16


def find_simhash_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    seed: int = 42,
    trie_size: int = 4096,
) -> DataFrame:
    """Group documents (`doc_id`, `text`) into connected components of fingerprints at most `max_distance` bits apart.

    Returns one row per input row: `doc_id`, `fingerprint`, `component_id` (the smallest id in the group), `kept` (true
    for the document with that id) and `document_key`. The search is exact for any `trie_size`, the maximum fingerprints
    per trie. Fingerprints are deduplicated before the search, and tasks emit spanning edges rather than all pairs.

    Null, empty and blank texts have fingerprint 0 and are matched normally. Long texts are not truncated. Duplicate
    rows get equal results. Null ids sort last, so `component_id` is null only if every id in the group is null.
    Ties on the smallest id keep the smaller key. Other columns are ignored. Empty input produces empty output.
    """
    if not 0 <= max_distance < BITS or shingle_words < 1:
        raise ValueError(
            f"max_distance must lie in 0..{BITS - 1}, and shingle_words be positive"
        )
    node = fingerprint(text_or_empty(), shingle_words, seed).alias("node")
    fingerprints = materialise_table(
        docs.select("doc_id", document_key().alias("document_key"), node)
    )
    sort_key = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "document_key")
    distinct_nodes = materialise_table(
        fingerprints.groupBy("node").agg(F.min(sort_key).alias("first"))
    )
    edges = find_hamming_edges(
        distinct_nodes.select(F.col("node").alias("fingerprint")),
        max_distance,
        trie_size,
    )
    return lookup_join(
        fingerprints, propagate_component_min(distinct_nodes, edges, "first"), ["node"]
    ).select(
        "doc_id",
        F.col("node").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
        (F.col("first.document_key") == F.col("document_key")).alias("kept"),
        "document_key",
    )


def fingerprint(text: Column, shingle_words: int = 4, seed: int = 42) -> Column:
    """Compute a signed 64-bit SimHash from the bits set in the XXH64 hashes of more than half of a text's shingles.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than `shingle_words` is a single shingle.
    """

    def compute_simhash(data: bytes) -> int:
        words = data.lower().split()
        shifted = (
            itertools.islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
        hashes = map(
            xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), itertools.repeat(seed)
        )
        votes = np.zeros(BITS, np.int64)
        while digests := b"".join(itertools.islice(hashes, SHINGLE_BATCH_SIZE)):
            bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS)
            votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(bits)
        return int.from_bytes(np.packbits(votes > 0).tobytes(), signed=True)

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(data.as_py() or b"") for data in texts], pa.int64()
        )

    return simhash(text.cast("binary"))


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, trie_size: int = 4096
) -> DataFrame:
    """Return edges (`node`, `parent`) spanning the components of distinct fingerprints at most `max_distance` bits apart."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for trie_ids, values in _rebatch_by_trie(batches):
            forest = TrieForest(trie_ids, values.view(np.uint64))
            roots = np.arange(len(values))
            for left, right in forest.close_pairs(max_distance):
                union_components(roots, left, right)
            leaves = forest.leaves.view(np.int64)
            has_parent = roots != np.arange(len(values))
            yield pa.record_batch(
                [leaves[has_parent], leaves[roots[has_parent]]],
                names=["node", "parent"],
            )

    assignments = _partition_into_tries(fingerprints, max_distance, trie_size)
    return (
        assignments.repartition("trie")
        .sortWithinPartitions("trie")
        .mapInArrow(search_partition, EDGE_SCHEMA)
    )


class TrieForest:
    """Path-compressed binary tries in flat arrays. Node `i` is leaf `i`; node `n + i` branches after leaf `i`."""

    def __init__(self, trie_ids: np.ndarray, values: np.ndarray):
        order = np.lexsort((values, trie_ids))
        trie_ids = trie_ids[order]
        self.leaves = values[order]
        n = len(values)
        suffix_masks = self.leaves[:-1] ^ self.leaves[1:]
        for shift in (1, 2, 4, 8, 16, 32):
            suffix_masks |= suffix_masks >> np.uint64(shift)
        # A node's path is any descendant leaf, masked to the common prefix of all its descendant leaves.
        self._path = np.concatenate([self.leaves, self.leaves[:-1]])
        self._mask = ~np.concatenate([np.zeros(n, np.uint64), suffix_masks])
        self._children = np.zeros((2, 2 * n - 1), np.int64)
        first_leaf = np.arange(2 * n - 1)
        last_leaf = np.arange(2 * n - 1)
        subtree_by_start = np.arange(n)
        subtree_by_end = np.arange(n)
        heights = np.where(
            trie_ids[:-1] == trie_ids[1:],
            np.bitwise_count(suffix_masks).astype(int),
            -1,
        )
        for height in np.unique(heights[heights >= 0]):
            splits = np.flatnonzero(heights == height)
            left_child, right_child = self._children[:, n + splits] = (
                subtree_by_end[splits],
                subtree_by_start[splits + 1],
            )
            first_leaf[n + splits], last_leaf[n + splits] = (
                first_leaf[left_child],
                last_leaf[right_child],
            )
            subtree_by_start[first_leaf[left_child]] = subtree_by_end[
                last_leaf[right_child]
            ] = (n + splits)
        self._forks = n + np.flatnonzero(heights >= 0)

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each pair of leaves in the same trie within Hamming distance `max_distance` once, in bounded batches.

        Any two leaves diverge at exactly one branch node, so traversal starts from the children of every branch node.
        It expands the shallower node of each pair and prunes the pair once the prefixes differ in too many bits.
        """
        n = len(self.leaves)
        stack = [tuple(self._children[:, self._forks])]
        while stack:
            left, right = stack.pop()
            distances = np.bitwise_count(
                (self._path[left] ^ self._path[right])
                & self._mask[left]
                & self._mask[right]
            )
            in_range = distances <= max_distance
            both_leaves = (left < n) & (right < n)
            yield left[in_range & both_leaves], right[in_range & both_leaves]
            left = left[in_range & ~both_leaves]
            right = right[in_range & ~both_leaves]
            expand_right = (left < n) | (self._mask[right] < self._mask[left])
            children = self._children[:, np.where(expand_right, right, left)].ravel()
            paired_nodes = np.tile(np.where(expand_right, left, right), 2)
            for start in range(0, len(children), PAIR_BATCH_SIZE):
                stack.append(
                    (
                        children[start : start + PAIR_BATCH_SIZE],
                        paired_nodes[start : start + PAIR_BATCH_SIZE],
                    )
                )


def _partition_into_tries(
    fingerprints: DataFrame, max_distance: int, trie_size: int
) -> DataFrame:
    """Replicate fingerprints into bounded-size tries so that every pair within `max_distance` shares at least one.

    Such a pair must match on one of `max_distance + 1` disjoint bit blocks, so there is one trie per block and value.
    Oversized tries are split recursively in the same way, using the bits their members do not already share.
    """
    pending = fingerprints.select(
        F.lit(0).cast("long").alias("trie"),
        "fingerprint",
        F.col("fingerprint").alias("free"),
    )
    n_free_bits, assigned = BITS, []
    while width := min(n_free_bits // (max_distance + 1), BITS // 2):
        blocks = F.array(
            *(
                _extract_bit_block(block * width, width)
                for block in range(max_distance + 1)
            )
        )
        pending, n_free_bits = (
            pending.select("fingerprint", F.inline(blocks)),
            n_free_bits - width,
        )
        oversized = materialise_table(
            pending.groupBy("trie")
            .count()
            .filter(F.col("count") > trie_size)
            .select("trie")
        )
        if oversized.isEmpty():
            break
        assigned.append(lookup_join(pending, oversized, ["trie"], "left_anti"))
        pending = materialise_table(
            lookup_join(pending, oversized, ["trie"], "left_semi")
        )
    return union_all(df.select("trie", "fingerprint") for df in [*assigned, pending])


def _extract_bit_block(start: int, width: int) -> Column:
    """Return the trie id for one block of the `free` bits, and the remaining bits with that block removed."""
    shifted = F.shiftrightunsigned("free", start)
    high_bits = F.shiftrightunsigned(shifted, width)
    low_bits = F.col("free").bitwiseAND((1 << start) - 1)
    trie_id = F.xxhash64("trie", F.lit(start), shifted.bitwiseAND((1 << width) - 1))
    return F.struct(
        trie_id.alias("trie"),
        F.shiftleft(high_bits, start).bitwiseOR(low_bits).alias("free"),
    )


def _rebatch_by_trie(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch (trie, fingerprint) rows, already sorted by trie, so that no trie is split across batches."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        if last_trie_start := np.searchsorted(buffer[0], buffer[0, -1]):
            yield buffer[:, :last_trie_start]
            buffer = buffer[:, last_trie_start:]
    if buffer.size:
        yield buffer
