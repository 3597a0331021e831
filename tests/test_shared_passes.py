"""Tests that sharing training passes across a parameter grid gives the same models as separate runs, in fewer scans."""

import numpy as np
import pytest

from forkcast.operators import embeddings, term_model
from forkcast.operators.blocks import Blocks
from forkcast.operators.embeddings import EmbeddingSettings, ParagraphVectors
from tests.support import assert_same_rows, make_topic_reviews


@pytest.fixture(scope="module")
def train(spark):
    return make_topic_reviews(spark).selectExpr(
        "if(review_id % 5 = 0, 'Village', 'Town') AS city",
        "string(review_id % 60) AS user_id",
        "review_id",
        "DATE'2014-01-01' AS review_date",
        "1 AS counts",
        "array_join(tokens, ' ') AS text",
        "array_distinct(tokens) AS terms",
    )


@pytest.fixture(scope="module")
def weights(train):
    columns = (
        "city AS group",
        "string(review_id) AS id",
        "terms",
        "array_repeat(0.3D, size(terms)) AS values",
    )
    return Blocks(train.filter("review_id > 0").selectExpr(*columns), block_terms=3000)


@pytest.fixture
def scans(monkeypatch):
    """Provide a helper that runs an action and returns its result and the number of times it scanned the blocks."""
    original_visit, calls = term_model._visit_with, []
    monkeypatch.setattr(
        term_model,
        "_visit_with",
        lambda *args: calls.append(1) or original_visit(*args),
    )

    def count_scans(action, *args):
        calls.clear()
        return action(*args), len(calls)

    return count_scans


def test_embedding_grid_scan_count_matches_longest_individual_run(
    train, scans, monkeypatch
):
    monkeypatch.setattr(embeddings, "PROFILE_TOKENS_PER_BLOCK", 8000)
    blocks = embeddings.build_profile_blocks(train, "text")
    grid = [
        EmbeddingSettings(4, 10, max_passes=1),
        EmbeddingSettings(8, 3, max_passes=3),
        EmbeddingSettings(5, 5, 2),
    ]
    grid_vectors, grid_scans = scans(embeddings.all_profile_vectors, blocks, grid)
    individual_vectors, individual_scans = zip(
        *(scans(embeddings.profile_vectors, blocks, settings) for settings in grid)
    )
    assert grid_scans == max(individual_scans) > min(individual_scans)
    for settings, vectors in zip(grid, individual_vectors):
        assert_same_rows(grid_vectors[settings], vectors)


def test_paragraph_vectors_grid_fit_matches_individual_fit(train):
    blocks = embeddings.build_profile_blocks(train, "text", tagged=True)
    grid = [
        EmbeddingSettings(4, 10, max_passes=1),
        EmbeddingSettings(6, 3, max_passes=2),
    ]
    grid_model = ParagraphVectors.fit_all(blocks, grid)[grid[1]]
    individual_model = ParagraphVectors.fit(blocks, grid[1])
    assert_same_rows(grid_model.users(), individual_model.users())
    assert_same_rows(
        grid_model.words(train, "text"), individual_model.words(train, "text")
    )
