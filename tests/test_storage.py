from pathlib import Path
from types import SimpleNamespace

import pytest

from forkcast import Outputs
from forkcast.session import run_concurrently
from forkcast.sources import outputs, scratch
from forkcast.sources.files import matching

SCHEMA = "id int, value string"


def read_sorted_rows(table):
    return sorted(map(tuple, table.read().collect()))


def test_replace_overwrites_table_and_uncommitted_writes_are_ignored(spark, tmp_path):
    table = Outputs(spark, tmp_path).table("t", schema=SCHEMA)
    assert not table.exists() and read_sorted_rows(table) == []
    table.replace(spark.createDataFrame([(1, "old")], SCHEMA))
    table.replace(spark.createDataFrame([(2, "new")], SCHEMA))

    no_marker_options = dict.fromkeys(outputs.WRITE_SUCCESS_MARKER, False)
    spark.createDataFrame([(3, "half")], SCHEMA).write.save(
        f"{table.path}/000000002-full-0", **no_marker_options
    )
    assert read_sorted_rows(table) == [(2, "new")]

    table.append(spark.createDataFrame([(4, "more")], SCHEMA))
    assert read_sorted_rows(table) == [(2, "new"), (4, "more")]


def test_upserts_keep_latest_row_per_key_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(outputs, "UPSERTS_BEFORE_REWRITE", 3)
    table = Outputs(spark, tmp_path).table("t", key=["id"])
    expected = {}
    for step in range(6):
        changes = {step % 2: f"step {step}", 10 + step: None}
        table.upsert(spark.createDataFrame(changes.items(), SCHEMA))
        expected |= changes
        assert read_sorted_rows(table) == sorted(expected.items())
    assert table.n_writes() == 6 and len(table.folders()) == 3


def test_key_stays_deleted_across_compactions_until_reinserted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(outputs, "UPSERTS_BEFORE_REWRITE", 2)
    table = Outputs(spark, tmp_path).table("t", key=["id"], removal="value IS NULL")
    table.replace(spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], SCHEMA))
    for change, expected_ids in [
        ((1, None), [2, 3]),
        ((2, None), [3]),
        ((1, "back"), [1, 3]),
    ]:
        table.upsert(spark.createDataFrame([change], SCHEMA))
        assert [row[0] for row in read_sorted_rows(table)] == expected_ids


def test_reading_upserted_table_without_key_raises(spark, tmp_path):
    Outputs(spark, tmp_path).table("t", key=["id"]).upsert(
        spark.createDataFrame([(1, "a")], SCHEMA)
    )
    with pytest.raises(ValueError, match="key"):
        Outputs(spark, tmp_path).read("t")


def test_empty_partitioned_table_is_readable(spark, tmp_path):
    stored = Outputs(spark, tmp_path).write(
        "t", spark.createDataFrame([], SCHEMA), partition_by=["id"]
    )
    assert stored.columns == ["id", "value"] and stored.collect() == []


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Outputs(spark, tmp_path).read("t")


def test_context_exit_removes_only_scratch_tables_created_inside_it(spark):
    outer_df = scratch.materialise_table(spark.range(3))
    with scratch.passing_tables(spark):
        [scoped_df] = run_concurrently(
            spark, [lambda: scratch.materialise_table(spark.range(2))]
        )
        assert scoped_df.count() == 2
    assert outer_df.count() == 3 and not matching(spark, scoped_df.inputFiles()[0])


def session(master, settings):
    return SimpleNamespace(
        conf=settings,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_scratch_path_uses_configured_checkpoint_dir():
    assert scratch.new_scratch_path(
        session("yarn", {"spark.checkpoint.dir": "hdfs:///x"}), "t"
    ).startswith("hdfs:///x/")


def test_local_scratch_dir_fallback_requires_local_mode():
    assert Path(scratch.shared_folder(session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(session("yarn", {}))


def test_single_writer_caches_directory_listing(spark, tmp_path, monkeypatch):
    table = Outputs(spark, tmp_path).table("t", schema=SCHEMA, key=["id"])
    table.replace(spark.createDataFrame([(1, "old"), (2, "old")], SCHEMA))
    with table.as_sole_writer(), monkeypatch.context() as patch:
        patch.setattr(outputs, "matching", None)
        table.upsert(spark.createDataFrame([(2, "new")], SCHEMA))
        assert table.n_writes() == 2 and read_sorted_rows(table) == [
            (1, "old"),
            (2, "new"),
        ]
    assert table.n_writes() == 2 and read_sorted_rows(table) == [(1, "old"), (2, "new")]
