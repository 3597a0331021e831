"""Ingest raw CSV exports into typed tables."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.session import run_concurrently
from forkcast.sources import csv_exports
from forkcast.sources.inputs import Inputs
from forkcast.sources.outputs import Outputs
from forkcast.sources.scratch import materialise

TABLE_BY_KIND = {"business": "businesses", "user": "reviewers", "review": "reviews"}
MANIFEST_TABLE = "loaded_files"
MANIFEST_SCHEMA = "file_id bigint, kind string, n_accepted bigint, n_rejected bigint"


def ingest_export_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load new export files and return accepted and rejected record counts for every file.

    Appends to `businesses`, `reviewers`, `reviews`, `quarantine` and `loaded_files`. Each run first claims
    its files as a numbered batch. A restart appends that batch only to the tables still missing it, so each
    file is loaded exactly once, even if new files have arrived in the meantime.
    """
    files = Inputs(spark, data_dir).across_cores("export_files")
    outputs = Outputs(spark, output_dir)
    claims = outputs.table("claims", schema="file_id bigint, batch_no int")
    manifest = outputs.table(MANIFEST_TABLE, schema=MANIFEST_SCHEMA)

    unclaimed = files.select("file_id", F.lit(claims.n_writes()).alias("batch_no"))
    if claims.exists():
        unclaimed = unclaimed.join(claims.read(), "file_id", "left_anti")
    if not unclaimed.isEmpty():
        claims.append(unclaimed)
    for batch_no in range(manifest.n_writes(), claims.n_writes()):
        claimed = claims.read().filter(F.col("batch_no") == batch_no)
        _load_batch(files.join(claimed, "file_id", "left_semi"), batch_no, outputs)
    return manifest.read()


def parse_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, typed records from the review files, regardless of their character encoding."""
    return _parse(spark, data_dir, "review")


def parse_business_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, typed records from the business files."""
    return _parse(spark, data_dir, "business")


def parse_user_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, typed records from the user files."""
    return _parse(spark, data_dir, "user")


def rejected_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that would be quarantined, with source file and reason, without loading anything."""
    return csv_exports.get_rejected_records(
        csv_exports.parse_records(Inputs(spark, data_dir).across_cores("export_files"))
    )


def _parse(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    files = Inputs(spark, data_dir).across_cores("export_files")
    return csv_exports.get_accepted_records(csv_exports.parse_records(files), kind)


def _load_batch(files: DataFrame, batch_no: int, outputs: Outputs) -> None:
    """Idempotently append one batch to each table, updating the manifest last."""
    records = materialise(csv_exports.parse_records(files))

    def append_once(name: str, df: DataFrame) -> None:
        table = outputs.table(name)
        if table.n_writes() == batch_no:
            table.append(df)

    records_by_table = {
        name: csv_exports.get_accepted_records(records, kind)
        for kind, name in TABLE_BY_KIND.items()
    }
    records_by_table["quarantine"] = csv_exports.get_rejected_records(records)
    run_concurrently(
        outputs.spark,
        (functools.partial(append_once, *item) for item in records_by_table.items()),
    )
    append_once(MANIFEST_TABLE, csv_exports.count_records(files, records))
