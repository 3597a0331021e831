import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from forkcast.llm import components, queries, simhash
from forkcast.llm.tables import read_table
from tests.llm.corpus import (
    documents,
    generate_text,
    smallest_reachable,
    with_conflicting_columns,
)
from tests.support import configured


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def close_pairs(values, max_distance):
    return {
        (a, b)
        for a, b in itertools.combinations(sorted(values), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    }


def make_clustered_fingerprints(n_clusters, per_cluster):
    rng = random.Random(1)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(n_clusters))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        for _ in itertools.count()
    )
    return np.array(
        sorted(
            {
                centre ^ next(flip_masks)
                for centre in centres
                for _ in range(per_cluster)
            }
        ),
        np.uint64,
    )


@pytest.mark.parametrize("distance", [0, 1, 4, 9])
def test_trie_join_finds_each_close_pair_within_a_trie_once(distance):
    values = make_clustered_fingerprints(10, 60)
    forest = simhash.TrieForest(np.arange(len(values)) % 3, values)
    batches = (
        forest.leaves[np.column_stack(pairs)].tolist()
        for pairs in forest.close_pairs(distance)
    )
    actual = sorted(tuple(sorted(pair)) for batch in batches for pair in batch)
    assert actual == sorted(
        pair
        for trie in range(3)
        for pair in close_pairs(values[trie::3].tolist(), distance)
    )


@pytest.mark.parametrize("trie_size", [4096, 100])
def test_splitting_oversized_tries_preserves_connected_components(spark, trie_size):
    values = make_clustered_fingerprints(2, 500).view(np.int64).tolist()
    fingerprints = spark.createDataFrame(
        [(value,) for value in values], "fingerprint bigint"
    )
    edges = simhash.find_hamming_edges(fingerprints, 4, trie_size).collect()
    assert smallest_reachable(values, edges) == smallest_reachable(
        values, close_pairs(values, 4)
    )


def test_supplied_document_groups_match_brute_force(spark, supplied):
    docs = read_table(spark, supplied(0.01), "documents").collect()
    hashes = {row.doc_id: reference_simhash(row.text) for row in docs}
    edges = [
        (a, b)
        for a, b in itertools.combinations(hashes, 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= 4
    ]
    expected = [
        (n, f"{hashes[n]:016x}", root, n == root)
        for n, root in smallest_reachable(hashes, edges).items()
    ]
    assert any(hashes[a] != hashes[b] for a, b in edges)
    assert sorted(
        map(tuple, queries.simhash_duplicates(spark, supplied(0.01)).collect())
    ) == sorted(expected)


def test_handles_edge_case_documents(spark):
    long_text = generate_text(0, 70_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two  WORDS"),
        (5, "two\vwords"),
        (5, "two\vwords"),
    ]
    rows += [(None, "two words")]
    rows += [
        (6, "É a"),
        (7, "é a"),
        (8, long_text),
        (9, long_text + " end"),
        (None, "nameless"),
        (10, "a b c d e"),
    ]
    result = simhash.find_simhash_groups(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    roots = [1, 1, 1, 4, 4, 4, 4, 6, 7, 8, 8, None, 10]
    expected = [
        (n, reference_simhash(text), root, n == root)
        for (n, text), root in zip(rows, roots)
    ]
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id, row.kept)
        for row in result
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert simhash.find_simhash_groups(documents(spark, [])).isEmpty()


def test_connected_components_of_chain_and_star_graphs_across_partitions(spark):
    chain = random.Random(2).sample(range(-300, 300), 600)
    edges = [*itertools.pairwise(chain), *((5000, leaf) for leaf in range(1000, 2000))]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = dict(
            components.find_connected_components(
                spark.createDataFrame(edges, components.EDGE_SCHEMA)
            ).collect()
        )
    assert actual == dict.fromkeys(chain, -300) | dict.fromkeys(
        [5000, *range(1000, 2000)], 1000
    )
