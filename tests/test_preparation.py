"""Tests for the outputs and rerun behaviour of the preparation and update jobs."""

import csv
from pathlib import Path

import pyarrow as pa
import pytest

from forkcast import Outputs
from forkcast.plans import preparation, preparation_sql, updates, updates_sql
from forkcast.plans.shared import splits_table
from forkcast.sources.inputs import MissingColumnError
from tests import odd_site
from tests.support import (
    assert_same_rows,
    make_timestamp,
    read_inputs,
    query_inputs,
    write_inputs,
)


def test_rerun_overwrites_splits_and_partitions_are_individually_readable(
    spark, odd_dir, tmp_path
):
    preparation.prepare_city_splits(
        spark, odd_dir, tmp_path, ["Charlotte"], min_reviews=1
    )
    preparation.prepare_city_splits(spark, odd_dir, tmp_path)
    outputs = Outputs(spark, tmp_path)
    expected = query_inputs(preparation_sql.PREPARE_CITY_SPLITS, odd_dir)
    assert_same_rows(splits_table(outputs).read(), expected)

    [folder] = splits_table(outputs).folders()
    partition_df = spark.read.parquet(f"{folder}/city=Pittsburgh/split=val")
    assert partition_df.count() == len(
        expected.to_pandas().query("city == 'Pittsburgh' and split == 'val'")
    )

    funnel = (
        query_inputs(preparation_sql.PREPARATION_FUNNEL, odd_dir)
        .to_pandas()
        .set_index("outcome")
        .n_rows
    )
    reject_counts = dict(outputs.read("set_aside").groupBy("reason").count().collect())
    assert reject_counts == {"bad_date": funnel.bad_date, "bad_stars": funnel.bad_stars}


def test_preparation_raises_on_missing_column(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, businesses=pa.table({"business_id": ["b"], "city": ["Charlotte"]})
    )
    with pytest.raises(MissingColumnError, match="categories"):
        preparation.prepare_city_splits(spark, data_dir)


def test_split_files_have_header_and_contiguous_row_numbers(spark, odd_dir, tmp_path):
    summary = preparation.split_files_round_trip(spark, odd_dir, tmp_path).where(
        "city = 'Charlotte' AND split = 'train'"
    )
    [folder] = Outputs(spark, tmp_path).table("split_files").folders()
    row_numbers = []
    for path in Path(folder.removeprefix("file:")).glob(
        "city=Charlotte/split=train/*.csv"
    ):
        with path.open(newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file)
        assert header[:2] == ["row_no", "review_id"]
        row_numbers += [int(record[0]) for record in records]
    assert sorted(row_numbers) == list(range(summary.first().n_reviews))


def test_export_reports_duplicate_business_ids(spark, odd_dir, tmp_path):
    preparation.export_city_review_table(spark, odd_dir, tmp_path, "Charlotte")
    duplicates = Outputs(spark, tmp_path).read("repeated_businesses")
    assert dict(duplicates.select("business_id", "n_rows").collect()) == {
        "b0-0": 3,
        "B0-1": 2,
    }


def test_merging_updates_is_idempotent_and_order_independent(spark, odd_dir, tmp_path):
    tables = odd_site.make_tables()
    batches = [
        tables["review_updates"][4:],
        tables["review_updates"][:4],
        tables["review_updates"],
    ]
    for batch_index, batch in enumerate(batches):
        data_dir = write_inputs(
            tmp_path / str(batch_index), reviews=tables["reviews"], review_updates=batch
        )
        merged = updates.merge_review_updates(spark, data_dir, tmp_path / "out")
        if batch_index > 0:
            assert_same_rows(
                merged, query_inputs(updates_sql.MERGE_REVIEW_UPDATES, odd_dir)
            )


def test_incremental_refresh_matches_full_rebuild_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    merged = query_inputs(updates_sql.MERGE_REVIEW_UPDATES, odd_dir).drop_columns(
        "update_id"
    )
    merged_dir = write_inputs(
        tmp_path / "merged", **read_inputs(odd_dir) | {"reviews": merged}
    )
    for _ in range(2):
        changes = updates.refresh_city_splits(spark, odd_dir, tmp_path / "out")
        assert_same_rows(
            changes, query_inputs(updates_sql.REFRESH_CITY_SPLITS, odd_dir)
        )
        stored = splits_table(Outputs(spark, tmp_path / "out")).read()
        assert_same_rows(
            stored, query_inputs(preparation_sql.PREPARE_CITY_SPLITS, merged_dir)
        )


def test_refresh_writes_only_changed_rows(spark, odd_dir, tmp_path):
    changes = updates.refresh_city_splits(spark, odd_dir, tmp_path).toPandas()
    assert set(changes.status) == {"added", "removed", "changed", "kept"}
    _, upsert_dir = splits_table(Outputs(spark, tmp_path)).folders()
    written_ids = spark.read.parquet(upsert_dir).toPandas().review_id
    assert sorted(written_ids) == sorted(changes.query("status != 'kept'").review_id)


def test_later_batch_preserves_earlier_updates(spark, tmp_path):
    # Synthetic data: two frequent reviewers, and a review with a null date that is reassigned from one to the other.
    defaults = {
        "business_id": "b",
        "stars": 3,
        "review_date": "2014-01-01",
        "loaded_at": make_timestamp(0),
    }
    tables = {
        "reviews": [
            defaults | {"review_id": n, "user_id": "uv"[n // 22]} for n in range(44)
        ],
        "businesses": [
            {"business_id": "b", "city": "Charlotte", "categories": "['Restaurants']"}
        ],
        "reviewers": [{"user_id": "u"}, {"user_id": "v"}],
    }
    changes = [
        {"review_id": 0, "stars": 5},
        {"review_id": 99, "user_id": "v", "review_date": None},
    ]
    changes += [{"review_id": 1, "stars": 5}, {"review_id": 99, "review_date": None}]
    versions = [
        defaults | {"update_id": n, "user_id": "u"} | change
        for n, change in enumerate(changes)
    ]
    batches = [versions[:2], versions[2:3], versions[3:]]
    first, second, third = (
        write_inputs(tmp_path / str(n), **tables, review_updates=batches[n])
        for n in range(3)
    )

    updates.refresh_city_splits(spark, first, tmp_path / "out")
    # Simulate a second run that is interrupted after the merge step.
    updates.merge_review_updates(spark, second, tmp_path / "out")
    updates.refresh_city_splits(spark, third, tmp_path / "out")
    stored = splits_table(Outputs(spark, tmp_path / "out")).read().orderBy("review_id")
    assert (
        stored.select("stars_review", "counts").collect()
        == [(5, 23)] * 2 + [(3, 23)] * 20 + [(3, 22)] * 22
    )
