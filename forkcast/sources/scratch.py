"""Materialise intermediate results on shared storage so that they survive executor loss."""

import contextlib
import contextvars
import functools
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from forkcast.sources.files import resolve_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_temp_table_paths: contextvars.ContextVar[list[str]] = contextvars.ContextVar(
    "passing_tables"
)


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="forkcast-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return _get_local_temp_dir().name


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Write `rows` to a reliable checkpoint so that it can be reused without recomputation."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


def materialise_partitioned(rows: DataFrame) -> DataFrame:
    """Like `materialise`, but preserve partitioning and sort order so that downstream plans avoid another shuffle.

    A checkpoint retains these only when adaptive query execution (AQE) is off. AQE is disabled in a separate session
    so that concurrent jobs are unaffected.
    """
    non_aqe_session = rows.sparkSession.newSession()
    non_aqe_session.conf.set("spark.sql.adaptive.enabled", "false")
    return _rebind_to_session(
        materialise(_rebind_to_session(rows, non_aqe_session)), rows.sparkSession
    )


def _rebind_to_session(rows: DataFrame, spark: SparkSession) -> DataFrame:
    view_name = f"rows_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def materialise_table(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Like `materialise`, but write Parquet and read it back with `spark` (by default the DataFrame's own session).

    This enables column pruning and gives Spark accurate size statistics, so it can broadcast a small table without
    first shuffling the other side of a join. Iterative jobs need this too: a checkpoint keeps its plan's size
    estimate, which every join multiplies.
    """
    spark = spark or rows.sparkSession
    return _write_and_reload(new_scratch_path(spark, "table"), rows, spark)


def _write_and_reload(path: str, rows: DataFrame, spark: SparkSession) -> DataFrame:
    rows.write.parquet(path)
    _temp_table_paths.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


class IterationCheckpoint:
    """A Parquet checkpoint for iterative jobs. Like `materialise_table`, but deletes superseded versions."""

    def __init__(self, rows: DataFrame):
        self._removable: str | None = None
        self.replace(rows)

    def replace(self, rows: DataFrame) -> None:
        """Write `rows` as the new version, then delete the previous one unless it was retained with `kept`.

        `rows` may be derived from the previous version.
        """
        spark = rows.sparkSession
        path = new_scratch_path(spark, "table")
        self.rows = _write_and_reload(path, rows, spark)
        if self._removable:
            file_system, previous_dir = resolve_path(spark, self._removable)
            file_system.delete(previous_dir, True)
        self._removable = path

    def kept(self) -> DataFrame:
        """Return the current version and retain its files so that it stays readable after `replace`."""
        self._removable = None
        return self.rows


def release_shuffles(spark: SparkSession) -> None:
    """Trigger garbage collection on the driver, since Spark only then removes the shuffle files of finished jobs."""
    spark._jvm.System.gc()


def create_shuffle_cleanup_session(spark: SparkSession) -> SparkSession:
    """Create a session with the config of `spark` that deletes each query's shuffle files as soon as it finishes.

    Intended for jobs that run many queries, each of which persists its result. Concurrent jobs are unaffected.
    """
    cleanup_session = spark.newSession()
    inherited_conf = cleanup_session.conf.getAll
    for key, value in (spark.conf.getAll | {SHUFFLE_CLEANUP_SETTING: "true"}).items():
        if inherited_conf.get(key) != value:
            # A reused session may list static configs that can only be set at application startup.
            with contextlib.suppress(AnalysisException):
                cleanup_session.conf.set(key, value)
    return cleanup_session


@contextlib.contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Track the temporary tables that `materialise_table` writes within this block and delete them on exit."""
    temp_paths: list[str] = []
    token = _temp_table_paths.set(temp_paths)
    try:
        yield
    finally:
        _temp_table_paths.reset(token)
        for path in temp_paths:
            file_system, table_dir = resolve_path(spark, path)
            file_system.delete(table_dir, True)
