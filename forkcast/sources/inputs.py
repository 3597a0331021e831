"""Read input tables with a declared schema. Each table is one Parquet file or directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from forkcast.sources.buckets import read_parquet
from forkcast.sources.files import matching
from forkcast.sources.schemas import TABLE_SCHEMAS, to_ddl


class MissingColumnError(ValueError):
    """Raised when an input table is missing a declared column, which Spark would silently read as nulls."""


def require_columns(df: DataFrame, table: str, path: str) -> None:
    """Raise `MissingColumnError` if `df`, read from `path`, is missing any declared column of `table`."""
    actual_columns = {column.lower() for column in df.columns}
    if missing := [
        column for column in TABLE_SCHEMAS[table] if column not in actual_columns
    ]:
        raise MissingColumnError(f"{path} lacks the column(s) {', '.join(missing)}")


def _table_property(name: str) -> property:
    return property(
        lambda inputs: inputs.read(name),
        doc=f"The {name} table, repeated rows included.",
    )


@dataclass(frozen=True)
class Inputs:
    """Reader for the tables under `data_dir`, each stored as `<name>.parquet`."""

    spark: SparkSession
    data_dir: str

    reviews = _table_property("reviews")
    businesses = _table_property("businesses")
    reviewers = _table_property("reviewers")
    review_updates = _table_property("review_updates")
    export_files = _table_property("export_files")
    stop_words = _table_property("stop_words")
    lemmas = _table_property("lemmas")
    topic_requests = _table_property("topic_requests")
    embeddings = _table_property("embeddings")

    def read(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return read_parquet(self.spark, self.path(name), to_ddl(TABLE_SCHEMAS[name]))

    def across_cores(self, name: str) -> DataFrame:
        """Read a table for expensive work right after the scan, repartitioning if it has fewer files than cores."""
        df = self.read(name)
        n_cores = self.spark.sparkContext.defaultParallelism
        return df.repartition(n_cores) if len(df.inputFiles()) < n_cores else df

    def stream(self, name: str, batch_bytes: int) -> DataFrame:
        """Read a table as a file stream, with about `batch_bytes` per micro-batch."""
        reader = self.spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name])).option(
            "maxBytesPerTrigger", batch_bytes
        )
        # The file source requires a directory or a glob. Braces create a glob that also matches a single file.
        return reader.parquet(f"{self.data_dir}/{{{name}}}.parquet")

    def present(self) -> list[str]:
        """Return the names of the tables that exist in `data_dir`."""
        return [name for name in TABLE_SCHEMAS if matching(self.spark, self.path(name))]

    def require(self, *names: str) -> "Inputs":
        """Raise `MissingColumnError` if any of the named tables is missing a declared column."""
        for name in names:
            require_columns(
                self.spark.read.parquet(self.path(name)), name, self.path(name)
            )
        return self

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.data_dir}/{name}.parquet"
