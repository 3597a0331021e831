"""Tests for the operators that distribute hot keys and large groups across tasks."""

import itertools

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from forkcast import Inputs
from forkcast.operators import batching, joins, ordering, term_model
from forkcast.operators.blocks import Blocks
from forkcast.operators.splits import (
    CITIES,
    RATING_COLUMNS,
    filter_restaurant_reviews,
    filter_train_rows,
)
from forkcast.operators.tiles import Tiles
from forkcast.plans import preparation, profiles, profiles_sql
from forkcast.plans.shared import build_corpus, load_splits
from forkcast.sources.buckets import write_bucketed
from forkcast.sources.scratch import materialise
from tests.support import assert_same_rows, configured, query_inputs

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def get_final_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_skew_join_applies_between_aggregations_on_join_key(spark, capsys, how):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "xxhash64(id) AS load"
    )
    with configured(spark, LARGE_DATA_CONF):
        joined = (
            joins.lookup_join(df, df.groupBy("key").count(), ["key"], how)
            .groupBy("key")
            .agg(F.max(F.struct("*")))
        )
        assert "skew=true" in get_final_plan(joined, capsys)


def test_stored_batches_are_not_reshuffled(spark, capsys):
    df = batching.with_fresh_column_ids(
        materialise(spark.range(0, 500, 1, 3).selectExpr("int(id % 5) AS batch", "id"))
    )
    stored = batching.StoredBatches(df, "batch", {"all": 5})
    sizes = stored.cogroup(df.where("id < 50"), "batch > 0").applyInArrow(
        lambda left, right: pa.table({"own": [len(left)], "others": [len(right)]}),
        "own bigint, others bigint",
    )
    assert get_final_plan(sizes, capsys).count("Exchange") == 1
    assert sorted(sizes.collect()) == [(0, 10)] + [(100, 10)] * 4
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def get_cogroup_left_subplan(plan: str) -> str:
    """Return the part of the plan between a cogroup and the scan of its left input."""
    return plan.split("FlatMapCoGroupsInArrow")[1].split("Scan ExistingRDD")[0]


def test_joining_model_does_not_shuffle_blocks(spark, capsys):
    blocks = Blocks(
        spark.range(40).selectExpr(
            "'all' AS group", "id", "array(string(id % 7)) AS terms"
        ),
        10,
    )
    model = term_model.create_model(
        blocks, lambda keys: np.ones((len(keys), 2)), max_broadcast=0
    )
    sizes = model.transform(
        lambda block, _: pa.record_batch({"n": [len(block.sizes)]}), "n bigint"
    )
    assert "Exchange" not in get_cogroup_left_subplan(get_final_plan(sizes, capsys))
    assert sum(row.n for row in sizes.collect()) == 40


def test_stored_hot_key_vectors_are_not_reshuffled_for_comparison(
    spark, capsys, monkeypatch
):
    monkeypatch.setattr("forkcast.operators.tiles.USERS_PER_TASK", 200)
    users = spark.range(40).selectExpr(
        "'town' AS city", "string(id) AS user_id", "0 AS place", "array(1D) AS weights"
    )
    tiles = Tiles(users.drop("weights"), users.drop("weights"), "place", block_size=16)
    sums = tiles.compare(
        tiles.stored(users, crowded=True),
        lambda tile: {
            "target": np.arange(len(tile.similarities)),
            "total": tile.similarities.sum(axis=1),
        },
        {"total": "double"},
        crowded=True,
    )
    assert "Exchange" not in get_cogroup_left_subplan(get_final_plan(sums, capsys))
    assert sum(row.total for row in sums.collect()) == 40 * 40


def test_running_totals_accumulate_across_range_partitions(spark):
    rng = np.random.default_rng(0)
    values = [
        ("hot" if n % 10 else f"g{n % 7}", n, int(rng.integers(-5, 9)))
        for n in range(3000)
    ]
    df = spark.createDataFrame(values, "name string, n int, value int")
    totals = ordering.add_running_totals(
        df, ["name"], [F.desc("n")], {"total": F.col("value")}
    ).toPandas()
    totals = totals.sort_values("n", ascending=False)
    assert len(totals) == 3000 and totals.total.equals(
        totals.groupby("name").value.cumsum().astype("int64")
    )


def test_top_k_limits_each_group_before_shuffle(spark, capsys):
    top_df = ordering.top_k(
        spark.range(1000).selectExpr("id % 2 AS parity", "id"),
        ["parity"],
        [F.desc("id")],
        2,
    )
    assert "Partial" in get_final_plan(top_df, capsys)
    assert sorted(map(tuple, top_df.collect())) == [
        (0, 996, 2),
        (0, 998, 1),
        (1, 997, 2),
        (1, 999, 1),
    ]


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_CONF], ids=["broadcast", "in buckets"]
)
def test_cross_join_requests_scans_input_once(spark, capsys, settings):
    requests = [
        ("it's", [0.1]),
        ('"é"', [1 / 3]),
        ("c", []),
        (None, None),
        ("\\", [1e-300]),
    ] * 1000
    requests_df = spark.createDataFrame(requests, "word string, weights array<double>")
    with configured(spark, settings):
        pairs = joins.cross_join_requests(spark.range(3), requests_df, spread_by="id")
        plan = get_final_plan(pairs, capsys)
    assert (
        plan.count("Range") == 1
        and "Cartesian" not in plan
        and "NestedLoop" not in plan
    )
    expected = [(n, *request) for n, request in itertools.product(range(3), requests)]
    assert sorted(map(tuple, pairs.collect()), key=repr) == sorted(expected, key=repr)


def test_tfidf_weights_are_independent_of_review_chunk_size(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr("forkcast.operators.profiles.REVIEWS_PER_PIECE", 30)
    assert_same_rows(
        profiles.text_tfidf_profiles(spark, odd_dir),
        query_inputs(profiles_sql.TEXT_TFIDF_PROFILES, odd_dir),
    )


def test_business_filters_are_pushed_down(spark, odd_dir, capsys):
    inputs = Inputs(spark, odd_dir)
    filter_restaurant_reviews(inputs.reviews, inputs.businesses, CITIES).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "StringContains(categories,Restaurants)" in plan and "In(city" in plan


def test_splits_skip_unused_text_via_column_pruning_and_filter_pushdown(
    spark, odd_dir, capsys
):
    splits = load_splits(Inputs(spark, odd_dir), CITIES)
    with configured(spark, LARGE_DATA_CONF):
        assert "Join" not in get_final_plan(splits.select(*RATING_COLUMNS), capsys)
        filter_train_rows(splits).select("user_id", "text").explain("formatted")
    nodes = capsys.readouterr().out.split("\n\n")[1:]
    assert len([node for node in nodes if "Exchange" in node and "first#" in node]) == 1
    assert not [node for node in nodes if "Exchange" in node and "text#" in node]
    assert [
        node
        for node in nodes
        if "Filter" in node and "text#" in node and "2015" in node
    ]


@pytest.mark.parametrize("word_bits, most", [(20, 1010), (8, 1300), (1, 20_000)])
def test_bloom_filter_has_no_false_negatives(spark, monkeypatch, word_bits, most):
    monkeypatch.setattr(joins, "BLOOM_WORD_BITS", word_bits)
    matched_ids = [
        row.id
        for row in joins.bloom_semi_join(
            spark.range(20_000), spark.range(1000), "id"
        ).collect()
    ]
    assert sorted(matched_ids)[:1000] == list(range(1000)) and len(matched_ids) <= most


parametrize_text_readers = pytest.mark.parametrize(
    "read",
    [
        lambda inputs: build_corpus(inputs, "Pittsburgh"),
        lambda inputs: load_splits(inputs, ["Pittsburgh"]),
    ],
    ids=["corpus", "splits"],
)


@parametrize_text_readers
def test_text_is_shuffled_once_after_bloom_filter(spark, odd_dir, capsys, read):
    with configured(spark, LARGE_DATA_CONF):
        read(Inputs(spark, odd_dir)).select("review_id", "text").explain("formatted")
    nodes = capsys.readouterr().out.split("\n\n")[1:]
    [exchange_index] = [
        i
        for i, node in enumerate(nodes)
        if "Exchange" in node and ("first#" in node or "text#" in node)
    ]
    assert any(
        "BroadcastHashJoin" in node and "LeftSemi" in node
        for node in nodes[:exchange_index]
    )


@pytest.fixture(scope="module")
def bucketed_dir(spark, odd_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("buckets") / "it's new")
    report = {
        row.table_name: row[1:]
        for row in preparation.bucket_input_folder(spark, odd_dir, folder, 5).collect()
    }
    assert (
        report["reviews"] == (Inputs(spark, odd_dir).reviews.count(), 5)
        and "lemmas" in report
    )
    return folder


@parametrize_text_readers
def test_bucketed_text_is_not_shuffled(
    spark, odd_dir, bucketed_dir, capsys, monkeypatch, read
):
    # Simulate a saturated Bloom filter: at this size, every row passes.
    monkeypatch.setattr(joins, "BLOOM_WORD_BITS", 1)
    other_session = spark.newSession()
    with configured(other_session, LARGE_DATA_CONF):
        df = read(Inputs(other_session, bucketed_dir))
        df.explain("formatted")
        assert_same_rows(
            df.select(sorted(df.columns)),
            read(Inputs(spark, odd_dir)).select(sorted(df.columns)),
        )
    exchanges = [
        node for node in capsys.readouterr().out.split("\n\n")[1:] if "Exchange" in node
    ]
    assert exchanges and not [
        node for node in exchanges if "first#" in node or "text#" in node
    ]


def test_write_bucketed_never_overwrites_and_leaves_no_catalog_entry(
    spark, bucketed_dir
):
    with pytest.raises(FileExistsError):
        write_bucketed(
            spark.range(1), Inputs(spark, bucketed_dir).path("reviews"), "id", 2
        )
    assert (
        Inputs(spark, bucketed_dir).reviews.count() > 1000
        and spark.catalog.listTables() == []
    )
