"""Check how much data a sharded model replicates to its blocks and how much of its own state it shuffles."""

import numpy as np
import pyarrow as pa
import pytest

from forkcast.operators import blocks, term_model


@pytest.fixture(scope="module")
def corpus(spark):
    terms = "transform(sequence(1, 30), n -> string(id * n % 41)) AS terms"
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            blocks,
            "block_count",
            lambda *_: 12 * max(spark.sparkContext.defaultParallelism, 8),
        )
        return blocks.Blocks(
            spark.range(1000).selectExpr("'all' AS group", "id", terms)
        )


def make_all_ones_model(corpus):
    return term_model.create_model(
        corpus, lambda keys: np.ones((len(keys), 3)), max_broadcast=0
    )


def test_shared_vocabulary_is_replicated_at_most_once_per_core(spark, corpus):
    assert make_all_ones_model(corpus)._n_bundles["all"] <= max(
        spark.sparkContext.defaultParallelism, 8
    )


def test_bundle_size_is_capped_for_disjoint_terms_or_many_entries(corpus, monkeypatch):
    n_blocks = corpus.n_blocks["all"]
    block_bytes = blocks.MAX_BUNDLE_BYTES // 3
    assert corpus.bundle_counts(
        {"all": block_bytes}, {"all": block_bytes * n_blocks}
    ) == {"all": n_blocks // 3}
    monkeypatch.setattr(blocks, "MAX_BUNDLE_ENTRY_BYTES", 1)
    assert corpus.bundle_counts({"all": 1}, {"all": 1}) == {"all": n_blocks}


def test_columns_are_pruned_for_blocks_but_retained_in_model(corpus):
    model = make_all_ones_model(corpus)
    totals = model.step(
        lambda _, vectors: (vectors, vectors.sum(axis=0)),
        lambda _, vectors, *sums: vectors + 1,
        reads=(),
    )
    df = model.transform(
        lambda _, vectors: pa.record_batch({"first": vectors[:1].tolist()}),
        "first array<double>",
        [0, 2],
    )
    assert not totals["all"].any() and {tuple(row.first) for row in df.collect()} == {
        (2, 0, 2)
    }
    assert {tuple(row.vector) for row in model.vectors().collect()} == {(2, 2, 2)}


def test_shard_shuffle_excludes_previous_step_sums(corpus, monkeypatch):
    model = make_all_ones_model(corpus)
    original_by_shard = term_model.JoinedModel._by_shard
    n_bytes = []

    def record_sums_bytes(self, df):
        if "sums" in df.columns:
            n_bytes.append(df.selectExpr("sum(length(sums))").first()[0])
        return original_by_shard(self, df)

    monkeypatch.setattr(term_model.JoinedModel, "_by_shard", record_sums_bytes)
    for _ in range(2):
        model.step(
            lambda _, vectors: (vectors, np.ones(1)),
            lambda _, vectors, *sums: vectors + 1,
        )
    assert n_bytes == [0, 0] and {
        tuple(row.vector) for row in model.vectors().collect()
    } == {(3, 3, 3)}
