import collections
import dataclasses
import itertools
import random
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from forkcast.llm import bins, queries, token_shards, tokens
from forkcast.llm.bins import best_fit_decreasing, improve_by_swaps
from forkcast.llm.packing import pack_documents
from forkcast.llm.tables import read_table
from forkcast.llm.token_shards import read_token_shards, write_token_shards
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

EDGE_CASE_TEXTS = [
    "",
    " \n",
    "It's 'tis A.B.",
    "a<|endoftext|>b <|ENDOFTEXT|>",
    "~ a~ ~~",
    "e ́ é ΟΔΟΣ İ",
    "a b\x1cc\0",
]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, None),
    (None, "no id"),
    (21, "twice"),
    (21, "twice"),
    (22, generate_text(0, 20_000)),
]
EDGE_CASE_ROWS += [(30 + n, "a " * n) for n in (62, 63, 64)]
SENTENCE = " Two  WORDS...\tor 3\r\nlines' worth: Café, of the 世界! "
LENGTHS = st.lists(st.integers(1, 50), max_size=40)


def make_encoder(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        vocabulary.end_id,
    ]


def expected_chunks(rows, vocabulary, capacity):
    encode = make_encoder(vocabulary)
    return [
        (doc_id, *chunk)
        for doc_id, text in rows
        for chunk in enumerate(itertools.batched(encode(text), capacity))
    ]


def assert_packed(actual, rows, capacity):
    """Assert that each chunk is packed once, without gaps. Return the number of sequences above the lower bound."""
    expected = [
        (
            doc_id,
            chunk_index,
            chunk_index * capacity,
            len(ids),
            zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
        )
        for doc_id, chunk_index, ids in expected_chunks(
            rows, queries.word_vocabulary(), capacity
        )
    ]
    assert collections.Counter(row[:5] for row in actual) == collections.Counter(
        expected
    )
    sequence_lengths = collections.Counter()
    for row in sorted(actual, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths) + sequence_lengths.total() // -capacity


def get_sequence_lengths(packed, lengths):
    assert sorted(itertools.chain(*packed)) == list(range(len(lengths)))
    return sorted(sum(lengths[item] for item in items) for items in packed)


@given(LENGTHS)
@settings(database=None)
def test_segment_tree_best_fit_matches_linear_scan(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        loads.append(0)
        loads[loads.index(max(load for load in loads if load + length <= 50))] += length
    assert get_sequence_lengths(best_fit_decreasing(lengths, 50), lengths) == sorted(
        filter(None, loads)
    )


@given(LENGTHS)
@example([3, 8, 8, 14, 14, 26, 26, 34])
@settings(database=None, deadline=None)
def test_swap_search_stops_at_lower_bound_or_local_optimum(lengths):
    packed = improve_by_swaps([[item] for item in range(len(lengths))], lengths, 50)
    assert all(0 < load <= 50 for load in get_sequence_lengths(packed, lengths))
    if 50 * len(packed) - sum(lengths) >= 50:
        for bin_a, bin_b in itertools.permutations(
            [[lengths[item] for item in items] for items in packed], 2
        ):
            for n_out, n_in in ((0, 1), (1, 1), (1, 2)):
                choices = itertools.combinations(bin_a, n_out), itertools.combinations(
                    bin_b, n_in
                )
                for outgoing, incoming in itertools.product(*choices):
                    delta = sum(incoming) - sum(outgoing)
                    assert (
                        not max(sum(bin_a), sum(bin_b))
                        < max(sum(bin_a) + delta, sum(bin_b) - delta)
                        <= 50
                    )


def test_swaps_reduce_best_fit_bin_count():
    lengths = [4, 4, 3, 3, 3, 3] * 10
    initial = best_fit_decreasing(lengths, 10)
    assert (len(initial), len(improve_by_swaps(initial, lengths, 10))) == (24, 20)


def test_swap_search_continues_past_thousands_of_unswappable_bins():
    lengths = [4000, 4000, 3000, 3000, 3000, 3000] * 10 + [
        7001 + n % 900 for n in range(3000)
    ]
    initial = best_fit_decreasing(lengths, 10_000)
    loads = get_sequence_lengths(improve_by_swaps(initial, lengths, 10_000), lengths)
    assert (len(initial), len(loads)) == (3024, 3020) and max(loads) <= 10_000


def test_full_task_of_medium_chunks_needs_few_searches_per_bin(monkeypatch):
    searches = itertools.count(1)
    original_search = bins._SwapCandidateIndex.best_trade
    monkeypatch.setattr(
        bins._SwapCandidateIndex,
        "best_trade",
        lambda *args: next(searches) and original_search(*args),
    )
    lengths = random.Random(0).choices(range(1000, 2201), k=16_384)
    initial = best_fit_decreasing(lengths, 4096)
    loads = get_sequence_lengths(improve_by_swaps(initial, lengths, 4096), lengths)
    assert (
        max(loads) <= 4096
        and len(loads) < min(6869, 0.97 * len(initial))
        and next(searches) < 15 * len(initial)
    )


@pytest.mark.parametrize("added", ["USER:", "New York", "Hi", "<|Turn|>"])
def test_added_token_ids_match_reference_tokenizer(added):
    tokenizer = Tokenizer.from_str(queries.word_vocabulary().definition)
    tokenizer.add_special_tokens([added])
    vocabulary = dataclasses.replace(
        queries.word_vocabulary(), definition=tokenizer.to_str()
    )
    texts = [f"{added} hi", f"so{added}, {added.lower()} {added.upper()}!", SENTENCE]
    encoded = tokens.Encoder(vocabulary).encode(pa.array(texts)).to_pylist()
    assert [np.frombuffer(ids, "<u2").tolist() for ids in encoded] == [
        *map(make_encoder(vocabulary), texts)
    ]
    assert vocabulary.is_wordwise() == (added == "<|Turn|>")


def test_shards_are_written_next_to_manifest_when_path_has_no_scheme(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_shards, "working_folder", lambda _: f"file:{tmp_path}")
    [shard] = write_token_shards(
        documents(spark, [(1, "a text")]), queries.word_vocabulary(), "out #1"
    ).collect()
    assert {"manifest", f"{shard.shard}.ids.npy"} < {
        path.name for path in (tmp_path / "out #1").iterdir()
    }
    assert read_token_shards(spark, "out #1").first().doc_ids == [1]


@pytest.mark.parametrize("file_name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(file_name, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_KNOWN_WORDS", 400)
    vocabulary = tokens.Vocabulary.load(file_name, end_id=70_000)
    encoder = tokens.Encoder(vocabulary)
    reference_encode = make_encoder(vocabulary)
    for texts in (
        [""],
        EDGE_CASE_TEXTS,
        [generate_text(1, 300), *EDGE_CASE_TEXTS],
        [generate_text(2, 900)],
        [generate_text(1, 300), SENTENCE],
    ):
        encoded = encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist()
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [
            *map(reference_encode, texts)
        ]


def test_supplied_documents_pack_into_minimum_number_of_sequences(spark, supplied):
    rows = (
        read_table(spark, supplied(0.01), "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert (
        assert_packed(
            queries.sequence_packing(spark, supplied(0.01)).collect(), rows, 4096
        )
        == 0
    )


def test_packs_edge_case_documents_across_multiple_tasks(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    actual = pack_documents(
        docs, queries.word_vocabulary(), 64, pieces_per_task=200
    ).collect()
    assert assert_packed(actual, EDGE_CASE_ROWS, 64) <= 4


def test_shards_store_every_token_with_its_segment_and_position(spark, tmp_path):
    vocabulary = tokens.Vocabulary.load("byte_bpe_50k.json", 50256)
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    manifest = write_token_shards(
        docs, vocabulary, str(tmp_path), capacity=64, pad_id=7, text_bytes=50_000
    ).collect()
    on_disk = []
    for shard in manifest:
        ids = np.load(tmp_path / f"{shard.shard}.ids.npy", mmap_mode="r")
        segments = np.load(tmp_path / f"{shard.shard}.segments.npz")
        bounds = segments["cu_seqlens"]
        is_token = np.arange(64) < np.diff(bounds[segments["row_starts"]])[:, None]
        assert (
            ids.shape == (shard.n_sequences, 64)
            and ids.dtype == np.uint16
            and (ids[~is_token] == 7).all()
        )
        assert segments["position_ids"][is_token].tolist() == [
            pos for n in np.diff(bounds) for pos in range(n)
        ]
        doc_ids = np.where(segments["has_doc_id"], segments["doc_ids"], None)
        on_disk += zip(
            doc_ids,
            segments["pieces"].tolist(),
            map(tuple, np.split(ids[is_token], bounds[1:-1])),
        )
    read_back = [
        (doc_id, chunk_index, tuple(np.frombuffer(row.input_ids, "<u2")[start:end]))
        for row in read_token_shards(spark, str(tmp_path)).collect()
        for doc_id, chunk_index, start, end in zip(
            row.doc_ids, row.pieces, row.cu_seqlens, row.cu_seqlens[1:]
        )
    ]
    expected = collections.Counter(expected_chunks(EDGE_CASE_ROWS, vocabulary, 64))
    assert (
        len(manifest) == 3
        and collections.Counter(on_disk) == collections.Counter(read_back) == expected
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_shards(docs, vocabulary, str(tmp_path))


def test_shards_of_supplied_documents_have_little_padding(spark, supplied):
    sequences = (
        queries.packed_token_shards(spark, supplied(0.01))
        .select("n_tokens", "doc_ids")
        .collect()
    )
    assert len({doc_id for row in sequences for doc_id in row.doc_ids}) == 1000
    assert sum(row.n_tokens for row in sequences) > 0.99 * 4096 * len(sequences)


def test_empty_input_produces_no_sequences(spark, tmp_path):
    assert (
        pack_documents(documents(spark, []), queries.word_vocabulary()).collect() == []
    )
    assert (
        write_token_shards(
            documents(spark, []), queries.word_vocabulary(), str(tmp_path)
        ).collect()
        == []
    )
    assert read_token_shards(spark, str(tmp_path)).collect() == []
