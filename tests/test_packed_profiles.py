"""Tests for which TF-IDF vector columns are shuffled and stored by jobs that only compute similarities."""

import re

from forkcast.operators import profiles, tiles
from forkcast.operators.neighbours import Neighbourhoods
from tests.support import assert_same_rows


def users_and_vectors(spark):
    users = spark.range(12).selectExpr("'Town' AS city", "string(id) AS user_id", "id")
    terms = "explode(array('all', concat('half', id % 2), concat('side', id div 6))) AS term"
    counts = (
        users.selectExpr("city", "user_id", terms, "id")
        .selectExpr("*", "id % 5 + length(term) AS tf")
        .drop("id")
    )
    return users, profiles.counts_to_tfidf_vectors(
        counts, profiles.vocabulary(counts, users).localCheckpoint()
    )


def test_pruning_to_packed_vectors_skips_aggregating_terms_and_weights(spark, capsys):
    tiles.prune_vector_columns(users_and_vectors(spark)[1]).explain()
    assert set(re.findall(r"partial_collect_list\((\w+)", capsys.readouterr().out)) == {
        "tf",
        "code",
    }


def test_packed_and_unpacked_vectors_give_same_weighted_results_for_hot_business(spark):
    users, vectors = users_and_vectors(spark)
    visits = users.selectExpr("city", "user_id", "'inn' AS business_id", "id")
    offsets = visits.selectExpr("*", "1L AS n_reviews", "id / 4 AS rating_offset").drop(
        "id"
    )
    layout = Neighbourhoods(
        visits.selectExpr("*", "id AS review_id", "1D AS baseline").drop("id"),
        offsets,
        8,
    )
    packed = tiles.prune_vector_columns(vectors).localCheckpoint()
    unpacked = vectors.drop("packed").localCheckpoint()
    assert_same_rows(layout.weighted(packed), layout.weighted(unpacked))
