"""Tests for term models that are sharded across the cluster."""

import numpy as np
import pytest

from forkcast.operators import blocks, contexts, term_model
from forkcast.sources import scratch
from tests.support import assert_same_rows, make_topic_reviews


@pytest.fixture(scope="module")
def corpus(spark):
    documents = make_topic_reviews(spark).selectExpr(
        "string(review_id % 2) AS group", "review_id AS id", "tokens AS terms"
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(blocks, "MIN_WAVE_TERMS", 15_000)
        return blocks.Blocks(documents, 4000, in_waves=True)


def test_sharded_model_matches_broadcast_model_when_trained_in_waves(
    corpus, monkeypatch
):
    monkeypatch.setattr(term_model, "MAX_SHARD_BYTES", 1000)
    settings = contexts.EmbeddingSettings(size=4, max_passes=1, downsampling=1)
    sharded, broadcast = (
        contexts.fit_embeddings(corpus, settings, threshold).vectors()
        for threshold in (0, 1 << 30)
    )
    assert_same_rows(sharded, broadcast, tolerance=1e-5)


def test_steps_retain_only_latest_checkpoint_and_those_returned_to_callers(
    corpus, tmp_path, monkeypatch
):
    def increment_vectors():
        model.step(
            lambda _, vectors: (vectors, np.ones(1)),
            lambda _, vectors, *sums: vectors + 1,
        )

    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    model = term_model.create_model(
        corpus, lambda keys: np.zeros((len(keys), 1)), max_broadcast=0
    )
    initial_vectors = model.vectors()
    for _ in range(3):
        increment_vectors()
    assert len(list(tmp_path.glob("table-*"))) == 2
    assert [
        {row.vector[0] for row in df.collect()}
        for df in (initial_vectors, model.vectors())
    ] == [{0}, {3}]
