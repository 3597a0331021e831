"""Tests for chaining consecutive waves of a training pass in a single query."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from forkcast.operators import blocks, contexts, term_model
from forkcast.operators.term_model import generate_random_vectors
from forkcast.sources import scratch
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a three-wave corpus where one group has a block in only one wave and another group has no terms."""
    terms = "if(id = 1, array(), transform(sequence(1, 30), n -> string(id * n % 41))) AS terms"
    documents = spark.range(100).selectExpr(
        "if(id < 2, string(id), 'large') AS group", "id", terms
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(blocks, "MIN_WAVE_TERMS", 900)
        return blocks.Blocks(documents, 500, in_waves=True)


def test_training_pass_checkpoints_model_once_for_multiple_waves(corpus, monkeypatch):
    original_replace = scratch.IterationCheckpoint.replace
    calls = []
    monkeypatch.setattr(
        scratch.IterationCheckpoint,
        "replace",
        lambda *args: calls.append(1) or original_replace(*args),
    )
    contexts.fit_embeddings(
        corpus, contexts.EmbeddingSettings(size=4, max_passes=1, downsampling=1), 0
    )
    # One checkpoint each for the initial vectors, the term frequencies and the training pass.
    assert corpus.n_waves == 3 and len(calls) == 3


def test_sweep_does_not_shuffle_blocks_in_any_wave(corpus, monkeypatch, capsys):
    model = term_model.create_model(
        corpus, lambda keys: np.ones((len(keys), 2)), max_broadcast=0
    )
    original_replace = scratch.IterationCheckpoint.replace
    monkeypatch.setattr(
        scratch.IterationCheckpoint,
        "replace",
        lambda self, df: df.explain() or original_replace(self, df),
    )
    model.sweep(
        lambda _, vectors: (vectors, np.ones(1)),
        lambda _, vectors, *sums: vectors,
        F.lit(True),
    )
    plan = capsys.readouterr().out
    assert (
        plan.count("FlatMapCoGroupsInArrow") == 3 and "ENSURE_REQUIREMENTS" not in plan
    )


def test_sweep_exactly_matches_sequential_steps(corpus, monkeypatch):
    def train_block(block, vectors):
        return np.sin(vectors) * (1 + block.number), np.array(
            [vectors.sum(), len(block.terms)]
        )

    def update(group, vectors, sums, totals):
        return vectors / 2 + sums + np.cos(totals[0])

    monkeypatch.setattr(term_model, "MAX_SHARD_BYTES", 600)
    monkeypatch.setattr(term_model, "WAVES_PER_QUERY", 2)
    sweep_model, step_model = (
        term_model.create_model(
            corpus, lambda keys: generate_random_vectors(keys, 2, 0), max_broadcast=0
        )
        for _ in range(2)
    )
    actual = sweep_model.sweep(train_block, update, F.lit(True))
    expected = [
        step_model.step(train_block, update, f"wave = {wave}")
        for wave in range(corpus.n_waves)
    ]
    np.testing.assert_equal(actual, expected)
    np.testing.assert_equal(
        sweep_model.step(train_block, update), step_model.step(train_block, update)
    )
    assert_same_rows(sweep_model.vectors(), step_model.vectors(), tolerance=0)
