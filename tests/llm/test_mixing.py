import collections
import random

import pytest
from pyspark.sql import functions as F

from forkcast.llm import mixing, queries
from forkcast.llm.mixing import round_robin_weights, weights_by_source, plan_mix
from tests.llm.corpus import documents, with_conflicting_columns


def make_random_length_documents(spark, counts_by_source):
    rng = random.Random(0)
    sources = [source for source, n in counts_by_source.items() for _ in range(n)]
    return documents(
        spark,
        [
            (n, "w " * rng.randint(1, 19), None, source)
            for n, source in enumerate(sources)
        ],
    )


def test_excess_quota_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {"Z": 900, "a": 10, "é": 130, "😀": 0, None: 160}
    docs = documents(
        spark,
        [
            (n, "w " * size, None, source)
            for n, (source, size) in enumerate(sizes.items())
        ],
    )
    targets = dict(
        plan_mix(docs, round_robin_weights((1, 2, 3)))
        .quotas.select("source", "target")
        .collect()
    )
    # Weights 1, 2, 3, 1, 2 split 1200. Three sources are capped immediately, and the null source after redistribution.
    assert targets == pytest.approx({"Z": 300, "a": 30, "é": 390, "😀": 0, None: 480})


def test_thresholds_match_full_sort_and_samples_are_nested_across_budgets(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "BUCKET_BITS", 5)
    docs = make_random_length_documents(
        spark, {"hot": 3000, "small": 400, "unwanted": 50}
    )
    mix = plan_mix(docs, weights_by_source({"hot": 3, "small": 1}), budgets=(0.2, 1.0))
    decisions = (
        mix.decisions()
        .join(mix.sizes.select("doc_id", "draw"), "doc_id")
        .toPandas()
        .sort_values("draw")
    )
    for _, group in decisions.groupby(["source", "budget"]):
        epochs, remainder = divmod(
            int(group.target.iloc[0] + 0.5), group.source_size.iloc[0]
        )
        assert list(group.copies) == list(
            epochs + (group["size"].cumsum() - group["size"] / 2 < remainder)
        )
    copies = decisions.pivot(index="doc_id", columns="budget", values="copies")
    assert (copies[0.2] <= copies[1.0]).all() and set(copies[1.0]) == {0, 1, 2, 3}
    for budget in mix.budgets:
        actual_copies = collections.Counter(
            row.doc_id for row in mix.apply(docs.repartition(5), budget).collect()
        )
        assert actual_copies == collections.Counter(copies[budget].to_dict())


def test_supplied_sources_are_sampled_close_to_their_targets(spark, supplied):
    decisions = queries.source_mix(spark, supplied(0.01)).toPandas()
    sources = decisions.groupby("source").agg(
        target=("target", "max"), taken=("taken", "sum"), largest=("size", "max")
    )
    assert len(decisions) == 1000 and (decisions.taken <= 3 * decisions["size"]).all()
    assert sources.target.sum() == pytest.approx(decisions["size"].sum())
    assert (abs(sources.taken - sources.target) <= sources.largest / 2 + 1).all()


def test_handles_edge_case_documents(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "a b\vc"),
        (3, "x y"),
        (3, "x y"),
        (4, "long " * 300_000),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    mix = plan_mix(docs, round_robin_weights((1, 2, 3)))
    assert sorted(row.taken for row in mix.decisions().collect()) == [
        0,
        0,
        2,
        2,
        2,
        300_000,
    ]
    assert mix.apply(docs).columns == docs.columns
    assert sorted(mix.apply(docs).collect(), key=repr) == sorted(
        docs.collect(), key=repr
    )
    with pytest.raises(ValueError, match="budgets"):
        mix.apply(docs, 0.5)


def test_duplicate_rows_are_sampled_together(spark):
    docs = documents(spark, [(1, "x", None, "a", 7)] * 10)
    mix = plan_mix(
        docs, weights_by_source({}, others=1), budgets=(0.3, 0.8), size=F.col("n_chars")
    )
    assert set(mix.decisions().select("budget", "taken").collect()) == {
        (0.3, 0),
        (0.8, 7),
    }


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_or_null_input_samples_nothing(spark, rows):
    decisions = (
        plan_mix(documents(spark, rows), round_robin_weights((1, 2, 3)))
        .decisions()
        .collect()
    )
    assert [row[:5] for row in decisions] == [(1, 0, 0, 0.0, 0)] * len(rows)
