"""Tests for the topic model on synthetic topics, and for retrieval jobs against NumPy using their saved models."""

import dataclasses
import itertools
import math

import numpy as np
import pytest
from forkcast.operators import embeddings, term_model
from tests.support import normalise_rows


def vocabulary(reviews):
    return (
        reviews.selectExpr("explode(tokens) AS term").distinct().filter("term <> 'the'")
    )


def test_loss_increase_is_not_treated_as_convergence():
    losses = iter([9, 8, 7, 6, 6.01, 5, 4.999, 1])
    term_model.train_until_converged(
        lambda *_: np.array([next(losses), 1]), 1, max_passes=20, tolerance=0.01
    )
    assert list(losses) == [1]


def assert_word_pairs_are_nearest_neighbours(words):
    vectors = normalise_rows(
        words.embedding[
            "pizza crust coffee latte beer pint entertainment music".split()
        ]
    )
    assert list(np.argmax(vectors @ vectors.T - 3 * np.eye(8), axis=1)) == [
        1,
        0,
        3,
        2,
        5,
        4,
        7,
        6,
    ]
