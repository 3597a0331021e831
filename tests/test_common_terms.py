"""Test joining term counts to a vocabulary that Spark would not broadcast automatically."""

import pytest

from forkcast.operators import profiles
from tests.support import assert_same_rows


@pytest.fixture
def counts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    users = spark.range(60).selectExpr(
        "if(id < 35, 'Town', 'Village') AS city", "string(id) AS user_id", "id"
    )
    terms = "explode(array('all', concat('half', id % 2), concat('few', id % 5), concat('own', id))) AS term"
    yield users.selectExpr(
        "city", "user_id", terms, "id % 3 + 1 AS tf"
    ).localCheckpoint()
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_common_terms_are_broadcast_to_avoid_shuffling_counts(counts, capsys):
    profiles.counts_to_tfidf_vectors(
        counts, profiles.vocabulary(counts, counts).localCheckpoint()
    ).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_vectors_do_not_depend_on_how_many_terms_are_broadcast(counts, monkeypatch):
    terms = profiles.vocabulary(counts, counts).localCheckpoint()
    full_broadcast = profiles.counts_to_tfidf_vectors(counts, terms)
    monkeypatch.setattr(profiles, "MAX_BROADCAST_TERMS", 3)
    partial_broadcast = profiles.counts_to_tfidf_vectors(counts, terms)
    assert_same_rows(
        profiles.explode_tfidf(partial_broadcast),
        profiles.explode_tfidf(full_broadcast),
    )
    assert sorted(partial_broadcast.select("user_id", "packed").collect()) == sorted(
        full_broadcast.select("user_id", "packed").collect()
    )
