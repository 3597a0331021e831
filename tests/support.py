"""Helpers for building small inputs and comparing results."""

import contextlib
import datetime
import math
import random
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from forkcast.sources.schemas import TABLE_SCHEMAS

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}


def make_timestamp(minutes: int) -> datetime.datetime:
    """Return a load timestamp offset by `minutes` from 2017-01-01 UTC."""
    return datetime.datetime(2017, 1, 1, tzinfo=datetime.UTC) + datetime.timedelta(
        minutes=minutes
    )


def add_parquet_file(
    data_dir: Path, table_name: str, rows: Iterable[Mapping] | pa.Table
) -> None:
    """Append a Parquet file to an input table. Columns missing from a row are written as null."""
    if not isinstance(rows, pa.Table):
        schema = pa.schema(
            {
                column: ARROW_TYPES[dtype]
                for column, dtype in TABLE_SCHEMAS[table_name].items()
            }
        )
        rows = pa.Table.from_pylist(list(rows), schema)
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def write_inputs(data_dir: Path, **tables: Iterable[Mapping] | pa.Table) -> str:
    """Write the given input tables to `data_dir`, creating all others as empty tables."""
    for name in TABLE_SCHEMAS:
        add_parquet_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def read_inputs(data_dir: str) -> dict[str, pa.Table]:
    """Read all input tables from `data_dir`."""
    return {name: pq.read_table(f"{data_dir}/{name}.parquet") for name in TABLE_SCHEMAS}


def make_topic_reviews(spark: SparkSession) -> DataFrame:
    """Build tokenised reviews on four topics (`review_id % 4`), plus three edge cases with negative IDs."""
    rng = random.Random(0)
    topics = [
        [f"theme{topic}_{word}" for word in range(12)] + ["the", "nice"]
        for topic in range(4)
    ]
    rows = [
        (n, rng.choices(topics[n % 4], k=3000 if n == 0 else rng.randint(20, 60)))
        for n in range(800)
    ]
    rows += [(-1, []), (-2, ["the"]), (-3, ["once"])]
    return spark.createDataFrame(rows, "review_id bigint, tokens array<string>")


def query_inputs(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name, table in read_inputs(data_dir).items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _is_close(left, right, tolerance), f"{left} != {right}"


def run_concurrently[K, V](
    jobs: Mapping[K, Callable[[], V]],
) -> Iterator[dict[K, Future[V]]]:
    """Run small jobs concurrently for a fixture, since a single job leaves most cores idle."""
    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(job) for name, job in jobs.items()}
        pool.shutdown(cancel_futures=True)


def normalise_rows(vectors: Iterable) -> np.ndarray:
    """Stack vectors into a matrix and L2-normalise each row, leaving zero vectors unchanged."""
    matrix = np.vstack(list(vectors)).astype(float)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


@contextlib.contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]):
    """Temporarily override Spark SQL settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _sorted_rows(table: pa.Table) -> list[list]:
    rows = [list(row.values()) for row in table.to_pylist()]
    return sorted(
        rows,
        key=lambda row: [
            repr(value) for value in row if not isinstance(value, float | list)
        ],
    )


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right
