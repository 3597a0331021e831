"""Tests for bootstrap sampling, approximate distinct counts and approximate quantiles."""

import numpy as np
import pytest
from forkcast.plans import exploration, exploration_sql, predictions, preparation_sql
from tests.support import query_inputs


def test_bootstrap_samples_are_uniform_and_correctly_sized(spark, supplied):
    samples = predictions.bootstrap_samples(spark, supplied(0.01)).toPandas()
    warm_holdout = (
        query_inputs(preparation_sql.WARM_HOLDOUT, supplied(0.01))
        .to_pandas()
        .query("split == 'test'")
    )
    for city, rows in warm_holdout.groupby("city"):
        city_samples = samples[samples.city == city]
        n = len(rows)
        assert (
            set(city_samples.review_id) <= set(rows.review_id)
            and city_samples.review_id.nunique() >= 0.95 * n
        )
        assert (
            city_samples.groupby("sample_no").review_id.apply(frozenset).nunique() == 10
        )
        for _, sample in city_samples.groupby("sample_no"):
            assert sorted(sample.draw_no) == list(range(1, -(-4 * n // 5) + 1))
            assert abs(sample.review_id.nunique() - 0.551 * n) <= 2 * np.sqrt(n)


@pytest.fixture(params=["supplied", "odd"])
def data_dir(request, supplied, odd_dir):
    return odd_dir if request.param == "odd" else supplied(0.1)


def test_approx_city_reach_is_within_five_percent(spark, data_dir):
    estimated = (
        exploration.approx_city_reach(spark, data_dir)
        .toPandas()
        .set_index("city")
        .sort_index()
    )
    exact = (
        query_inputs(exploration_sql.TRUE_CITY_REACH, data_dir)
        .to_pandas()
        .set_index("city")
        .sort_index()
    )
    assert ((estimated - exact).abs() <= np.maximum(0.05 * exact, 2)).all(axis=None)


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    values_by_measure = (
        query_inputs(exploration_sql.ACTIVITY_VALUES, data_dir)
        .to_pandas()
        .groupby("measure")
        .value
    )
    rows = exploration.approx_activity_quantiles(spark, data_dir).collect()
    assert len(rows) == 15
    for row in rows:
        values = values_by_measure.get_group(row.measure)
        assert row.n_values == len(values) and row.estimate in set(values)
        assert (
            100 * (values < row.estimate).mean() - 0.5
            <= row.pct
            <= 100 * (values <= row.estimate).mean() + 0.5
        )
