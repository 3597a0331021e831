"""Output tables, one per subdirectory, with atomic writes that tolerate reruns and interruptions.

Each write goes to a new numbered directory under its table and is committed once Spark creates the
`_SUCCESS` marker. Readers therefore see the table either before or after a write, never a partial result, and
nothing is ever deleted or overwritten.
"""

import contextlib
import functools
import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forkcast.session import run_concurrently
from forkcast.sources.files import matching
from forkcast.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

FORMAT_OPTIONS = {
    # Allow partition directories from multiple appends to be read as one table.
    "parquet": {"ignoreInvalidPartitionPaths": True},
    # Round-trip all characters, including quotes, backslashes, line breaks and leading or trailing whitespace.
    "csv": {
        "header": True,
        "multiLine": True,
        "quoteAll": True,
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "mode": "FAILFAST",
        # Multiline CSV is not splittable (one task reads the whole file), so limit the file size.
        "maxRecordsPerFile": 200_000,
    },
}
WRITE_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}
UPSERTS_BEFORE_REWRITE = 20
LOGGED_ROWS = 50


class _Write(NamedTuple):
    number: int
    extent: str
    path: str

    @property
    def is_full(self) -> bool:
        return self.extent == "full"


@dataclass
class Table:
    """A stored table, consisting of its latest full snapshot plus subsequent appends and upserts.

    `schema` declares the columns to write and read, and defaults to the schema of the first DataFrame written.
    `key` names the columns that upserts match on. An upserted row matching the `removal` predicate deletes its key.
    """

    spark: SparkSession
    path: str
    schema: StructType | str | None = None
    partition_by: Sequence[str] = ()
    key: Sequence[str] = ()
    removal: str = "false"
    file_format: str = "parquet"

    def __post_init__(self) -> None:
        if isinstance(self.schema, str):
            self.schema = StructType.fromDDL(self.schema)
        self._remembered: list[_Write] | None = None

    @contextlib.contextmanager
    def as_sole_writer(self) -> Iterator[None]:
        """Cache the table's directory listing for the duration of the block. Assumes there are no other writers."""
        self._remembered = self._live_writes()
        try:
            yield
        finally:
            self._remembered = None

    def n_writes(self) -> int:
        """Return the number of committed writes. A job that writes once per batch resumes from this batch number."""
        commits = self._live_writes()
        return commits[-1].number + 1 if commits else 0

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.n_writes() > 0

    def folders(self) -> list[str]:
        """Return the directories that hold the current data. Older ones are superseded and safe to delete."""
        return [commit.path for commit in self._live_writes()]

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with `df` and return the stored rows."""
        return self._in_column_order(self._load([self._write(df, "full")]))

    def append(self, df: DataFrame) -> None:
        """Append rows atomically."""
        self._write(df, "part")

    def upsert(self, df: DataFrame) -> None:
        """Atomically update, insert or delete one row per key.

        Only the changed rows are written, except for a periodic compaction that rewrites the whole table to
        keep reads fast.
        """
        if len(self._live_writes()) < UPSERTS_BEFORE_REWRITE:
            self._write(df, "upsert")
        else:
            unchanged = self.read().join(df, list(self.key), "left_anti")
            self.replace(
                df.where(~F.expr(self.removal)).unionByName(
                    unchanged, allowMissingColumns=True
                )
            )

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        commits = self._live_writes()
        if not commits:
            if self.schema is None:
                raise FileNotFoundError(f"Nothing has been written to {self.path}")
            return (
                self.spark.range(0)
                .select(F.lit(None).cast(self.schema.toNullable()).alias("row"))
                .select("row.*")
            )
        if not self.key and any(commit.extent == "upsert" for commit in commits):
            raise ValueError(
                f"{self.path} holds upserts; read it with the key and layout it was written with"
            )
        if not self.key or commits[-1].is_full:
            return self._in_column_order(
                self._load([commit.path for commit in commits])
            )
        changes = self._load([commit.path for commit in commits if not commit.is_full])
        latest_row = F.max_by(F.struct(*changes.columns), "_metadata.file_path").alias(
            "row"
        )
        df = (
            changes.groupBy(*self.key)
            .agg(latest_row)
            .select("row.*")
            .where(~F.expr(self.removal))
        )
        if commits[0].is_full:
            df = df.unionByName(
                self._load([commits[0].path]).join(changes, list(self.key), "left_anti")
            )
        return self._in_column_order(df)

    def read_or_build(self, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, building and writing it first if it does not exist."""
        return self.read() if self.exists() else self.replace(build())

    def _write(self, df: DataFrame, mode: str) -> str:
        self.schema = self.schema or df.schema
        version = self.n_writes()
        path = f"{self.path}/{version:09d}-{mode}-{uuid.uuid4().hex[:8]}"
        writer = (
            df.select(*self.schema.names)
            .write.format(self.file_format)
            .partitionBy(*self.partition_by)
        )
        writer.options(**FORMAT_OPTIONS[self.file_format], **WRITE_SUCCESS_MARKER).save(
            path
        )
        if self._remembered is not None:
            previous_commits = [] if mode == "full" else self._remembered
            self._remembered = [*previous_commits, _Write(version, mode, path)]
        return path

    def _load(self, paths: list[str]) -> DataFrame:
        return self.spark.read.load(
            paths, self.file_format, self.schema, **FORMAT_OPTIONS[self.file_format]
        )

    def _in_column_order(self, df: DataFrame) -> DataFrame:
        """Restore the schema's column order, since Spark moves partition columns to the end."""
        return (
            df.select(*self.schema.names) if self.schema and self.partition_by else df
        )

    def _live_writes(self) -> list[_Write]:
        if self._remembered is not None:
            return self._remembered
        commits: list[_Write] = []
        for marker in matching(
            self.spark, f"{self.path}/[0-9]*-{{full,part,upsert}}-*/_SUCCESS"
        ):
            path = marker.removesuffix("/_SUCCESS")
            version, mode, _ = path.rsplit("/", 1)[1].split("-")
            if mode == "full":
                commits.clear()
            commits.append(_Write(int(version), mode, path))
        return commits


class Outputs:
    """Reader and writer for the tables under `output_dir`, by default a new directory on shared scratch storage."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.path = str(output_dir) if output_dir else new_scratch_path(spark, "output")

    def table(self, name: str, **table_options) -> Table:
        """Return the table called `name`. `table_options` are passed to `Table`."""
        return Table(self.spark, f"{self.path}/{name}", **table_options)

    def read(self, name: str, **table_options) -> DataFrame:
        """Read the current state of an output table."""
        return self.table(name, **table_options).read()

    def write(self, name: str, df: DataFrame, **table_options) -> DataFrame:
        """Replace a table and return the stored rows."""
        return self.table(name, **table_options).replace(df)

    def read_or_build(
        self, names: Sequence[str], build: Callable[[], Sequence[DataFrame]]
    ) -> list[DataFrame]:
        """Read a group of related tables, building and writing all of them first if any is missing."""
        tables = [self.table(name) for name in names]
        if all(table.exists() for table in tables):
            return [table.read() for table in tables]
        writes = [
            functools.partial(table.replace, df) for table, df in zip(tables, build())
        ]
        return run_concurrently(self.spark, writes)

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Write a report table and log its first rows."""
        stored_df = self.write(name, df)
        if log.isEnabledFor(logging.INFO):
            log.info(
                "%s\n%s",
                name,
                stored_df.limit(LOGGED_ROWS).toPandas().to_string(index=False),
            )
        return stored_df
