"""Tests for cleaning up shuffle files on executor disks in multi-query jobs."""

import time
from pathlib import Path

import pytest

from forkcast.sources import scratch
from tests.support import configured


def list_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


@pytest.mark.parametrize("store", [scratch.materialise_table, scratch.materialise])
def test_cleanup_session_removes_shuffle_files_after_materialisation(spark, store):
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        cleanup_session = scratch.create_shuffle_cleanup_session(spark)
    existing_files = list_shuffle_files(spark)
    df = cleanup_session.range(1000).repartition("id")
    stored = store(df)
    deadline = time.monotonic() + 10
    while list_shuffle_files(spark) - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert list_shuffle_files(spark) <= existing_files and stored.count() == 1000
    assert cleanup_session.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get(scratch.SHUFFLE_CLEANUP_SETTING) == "false"
