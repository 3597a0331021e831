"""Tests for scoring distinct visits without joining back to review rows."""

from forkcast import Inputs
from forkcast.operators.neighbours import Neighbourhoods, VisitLayout
from forkcast.operators.ratings import compute_baselines, rating_offsets
from forkcast.operators.splits import VISIT_KEY, filter_train_rows
from forkcast.plans.shared import load_splits, load_tfidf
from forkcast.sources.scratch import materialise_table
from tests.support import assert_same_rows


def test_visit_level_neighbour_counts_match_review_level_counts(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    splits = load_splits(inputs, ["Charlotte"])
    vectors = load_tfidf(inputs, splits, "text")
    offsets = materialise_table(rating_offsets(filter_train_rows(splits)))
    layout = Neighbourhoods(compute_baselines(splits, ["test"]), offsets)
    actual = (
        VisitLayout(layout.rows.select(*VISIT_KEY).distinct(), offsets)
        .kept(vectors)
        .select(*VISIT_KEY, "n_kept")
        .toArrow()
    )
    assert len(actual) > 0
    assert_same_rows(
        actual,
        layout.top_neighbours(vectors.drop("packed"))
        .select(*VISIT_KEY, "n_kept")
        .distinct(),
    )
