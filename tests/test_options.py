"""Tests for jobs run with non-default parameters."""

import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from forkcast import Inputs
from forkcast.plans import (
    corpus_sql,
    profiles,
    profiles_sql,
    similarity,
    similarity_sql,
)
from forkcast.plans.shared import Corpus
from forkcast.streaming import activity, activity_sql
from forkcast.streaming.runner import TriggerSettings
from tests.support import assert_same_rows, query_inputs


def test_category_profiles_support_custom_separator(spark, odd_dir):
    separator = "'\\|"
    rows = profiles.user_category_profiles(
        spark, odd_dir, separator=separator
    ).collect()
    default_profiles = query_inputs(profiles_sql.USER_CATEGORY_PROFILES, odd_dir)[
        "profile"
    ].to_pylist()
    assert sorted(row.profile.replace(separator, "") for row in rows) == sorted(
        default_profiles
    )
    assert all(row.profile.count(separator) == row.n_reviews - 1 for row in rows)


def test_most_similar_users_returns_matches_per_city_for_given_user(spark, odd_dir):
    actual = (
        similarity.most_similar_users(spark, odd_dir, user_id="u0", k=1)
        .orderBy("city")
        .toPandas()
    )
    expected = (
        query_inputs(similarity_sql.USER_COSINES, odd_dir)
        .to_pandas()
        .query("user_id == 'u0'")
    )
    assert list(actual.city) == ["Charlotte", "Pittsburgh"]
    np.testing.assert_allclose(actual.similarity, expected.groupby("city").value.max())


def test_most_similar_vectors_supports_custom_query_id(spark, odd_dir):
    [duplicate] = similarity.most_similar_vectors(
        spark, odd_dir, query_id=7, k=1
    ).collect()
    assert (duplicate.vec_id, duplicate.similarity) == (15, pytest.approx(1))
    assert similarity.most_similar_vectors(spark, odd_dir, query_id=0).collect() == []


def test_corpus_can_be_limited_to_first_n_businesses(spark, odd_dir):
    subset = Corpus(
        Inputs(spark, odd_dir), "Pittsburgh", n_businesses=2
    ).reviews.collect()
    numbered = query_inputs(corpus_sql.FIRST_BUSINESSES_SUBSET, odd_dir).to_pandas()
    assert sorted(row.review_id for row in subset) == sorted(
        numbered.review_id[numbered.business_no <= 2]
    )


def test_stream_with_trigger_interval_runs_until_stopped(spark, odd_dir):
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            activity.stream_rating_means,
            spark,
            odd_dir,
            pace=TriggerSettings(every_seconds=1),
        )
        while not spark.streams.active and not job.done():
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            assert not job.done()
        finally:
            query.stop()
    assert_same_rows(
        job.result(), query_inputs(activity_sql.STREAM_RATING_MEANS, odd_dir)
    )
