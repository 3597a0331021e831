"""The `warc` Spark data source for reading and writing WARC archives.

Records are parsed in three stages, stopping once the schema and filters have what they need:

1. `file` and the WARC headers, named in snake_case (`warc_target_uri`).
2. `http_head`, `http_status` and the HTTP headers, in snake_case with an `http_` prefix (`http_content_type`).
3. The raw `payload`; `body`, which is the dechunked and decompressed payload; and `body_fault`.

Any header can be included in the schema. Each stage's header filters are evaluated before the next stage is parsed.

Spark reuses one reader per load, so filters pushed down by one query would leak into all later ones. Pushdown
therefore requires the `push_filters` option, which `read_warc` sets for a load whose filters are fixed.
"""

import dataclasses
import gzip
import io
import operator
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forkcast.llm import http_messages
from forkcast.llm.storage import resolve_uri, resolve_filesystem, working_folder
from forkcast.llm.warc_records import (
    Block,
    WarcFormatError,
    encode_record,
    encode_gzip_member,
    read_records,
)

COLUMNS = (
    "warc_type",
    "warc_record_id",
    "warc_date",
    "warc_target_uri",
    "warc_payload_digest",
    "warc_refers_to",
    "content_type",
    "content_length",
    "file",
    "http_head",
    "payload",
)
BLOCK_COLUMNS = ("http_head", "payload")
BINARY_COLUMNS = (*BLOCK_COLUMNS, "body")
CONTENT_COLUMNS = (*BINARY_COLUMNS, "body_fault")
COLUMN_TYPES = {"content_length": "bigint", "http_status": "int"} | dict.fromkeys(
    BINARY_COLUMNS, "binary"
)
ARCHIVE_SUFFIXES = (".warc", ".warc.gz", ".wet", ".wet.gz", ".wat", ".wat.gz")
COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, choices: value in choices
    or (None if None in choices else False),
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}
BATCH_BYTES = 1 << 23
ROW_BYTES = 1 << 10
BUFFER_BYTES = 1 << 20
# Estimated cost of opening a file, expressed as an equivalent number of bytes read.
OPEN_BYTES = 1 << 18

RowPredicate = Callable[[dict], bool | None]


def register(spark: SparkSession) -> None:
    """Register the `warc` format with the session and enable filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(
        type(
            "SessionWarcSource",
            (WarcDataSource,),
            {"working_folder": working_folder(spark)},
        )
    )


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = COLUMNS,
    where: Column | None = None,
    **options,
) -> DataFrame:
    """Read records matching `where` from one archive or all archives under a folder. Missing headers are null.

    Options:
    - `partition_bytes`: maximum bytes read per task, unless a single file is larger.
    - `skip_damaged`: keep a corrupt archive's records up to the point of corruption instead of failing.
    - `max_body_bytes`: maximum decompressed body size. If a body exceeds it or cannot be decoded, `body` is null and
      `body_fault` gives the reason; `payload` is still complete.
    """
    register(spark)
    schema = ", ".join(
        f"{column} {COLUMN_TYPES.get(column, 'string')}" for column in columns
    )
    options = {
        "min_partitions": spark.sparkContext.defaultParallelism,
        "push_filters": True,
    } | options
    records = spark.read.format("warc").schema(schema).options(**options).load(path)
    # This always-true, non-deterministic predicate stops Spark from pushing later filters into the shared reader.
    return (records if where is None else records.where(where)).where(
        F.spark_partition_id() >= 0
    )


def write_warc(records: DataFrame, path: str, **options) -> None:
    """Write one record per row to new archives in the folder `path`. Files become visible once all tasks succeed.

    Options: `gzip_level` (0 for uncompressed files) and `file_bytes`, the size at which a task rolls to a new file.
    """
    register(records.sparkSession)
    records.write.format("warc").mode("append").options(**options).save(path)


class WarcDataSource(datasource.DataSource):
    """Reads and writes archives on any filesystem that Arrow supports. Must be registered through `register`."""

    working_folder: str

    def __init__(self, options: dict[str, str]):
        super().__init__(
            {**options, "path": resolve_uri(options["path"], self.working_folder)}
        )

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(
            f"{column} {COLUMN_TYPES.get(column, 'string')}" for column in COLUMNS
        )

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "Archives are never overwritten; append, or name a new folder"
            )
        if "body" in schema.names and "payload" not in schema.names:
            raise ValueError(
                "Records are written from http_head and payload; body is only derived from them"
            )
        return WarcWriter(self.options)


class WarcReader(datasource.DataSourceReader):
    """Assigns whole files to each partition. Archives are not splittable, as records must be located sequentially."""

    def __init__(self, options: dict[str, str], schema: StructType):
        self._path = options["path"]
        self._schema = to_arrow_schema(schema)
        self._partition_bytes = int(options.get("partition_bytes", 1 << 27))
        self._min_partitions = int(options.get("min_partitions", 1))
        self._skip_damaged = options.get("skip_damaged", "false").lower() == "true"
        self._max_body_bytes = int(options.get("max_body_bytes", 1 << 27))
        self._takes_filters = options.get("push_filters", "false").lower() == "true"
        self._wants_body = "body" in schema.names or "body_fault" in schema.names
        self._wants_payload = self._wants_body or "payload" in schema.names
        self._wants_head = not all(map(_is_record_metadata, schema.names))
        self._record_tests: list[RowPredicate] = []
        self._http_tests: list[RowPredicate] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        self._record_tests, self._http_tests, residual_filters = [], [], []
        for condition in filters:
            if self._takes_filters and (
                predicate := _build_header_predicate(condition)
            ):
                (
                    self._record_tests
                    if _is_record_metadata(_get_filter_column(condition))
                    else self._http_tests
                ).append(predicate)
            else:
                residual_filters.append(condition)
        return residual_filters

    def partitions(self) -> list[datasource.InputPartition]:
        archives = _list_archives(self._path)
        total_bytes = sum(archive.size + OPEN_BYTES for archive in archives)
        target_bytes = min(self._partition_bytes, total_bytes / self._min_partitions)
        file_groups = [[]]
        group_bytes = 0
        for archive in sorted(
            archives, key=lambda file_info: (-file_info.size, file_info.path)
        ):
            if file_groups[-1] and group_bytes + archive.size > target_bytes:
                file_groups.append([])
                group_bytes = 0
            file_groups[-1].append(archive.path)
            group_bytes += archive.size + OPEN_BYTES
        return [datasource.InputPartition(file_group) for file_group in file_groups]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for path in partition.value:
            for row in self._rows(path):
                rows.append(row)
                size += ROW_BYTES + sum(
                    len(row.get(column) or b"") for column in BINARY_COLUMNS
                )
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, self._schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _rows(self, path: str) -> Iterator[dict]:
        with io.BufferedReader(
            resolve_filesystem(self._path)[0].open_input_file(path), BUFFER_BYTES
        ) as source:
            try:
                for headers, read_block in read_records(source):
                    if row := self._row(path, headers, read_block):
                        yield row
            except (WarcFormatError, EOFError, zlib.error, gzip.BadGzipFile) as error:
                if not self._skip_damaged:
                    raise WarcFormatError(f"{path}: {error}") from error

    def _row(
        self, path: str, headers: dict[str, str], read_block: Block
    ) -> dict | None:
        """Parse a record into a row, returning None as soon as a pushed-down filter rejects it."""
        length = int(headers["content_length"])
        row = {
            column: value
            for column, value in headers.items()
            if _is_record_metadata(column)
        }
        row |= {"file": path, "content_length": length}
        if not all(predicate(row) for predicate in self._record_tests):
            return None
        if (self._wants_head or self._http_tests) and row.get(
            "content_type", ""
        ).startswith("application/http"):
            row |= http_messages.parse_head(http_messages.read_head(read_block))
        if not all(predicate(row) for predicate in self._http_tests):
            return None
        if self._wants_payload:
            row["payload"] = read_block(length)[len(row.get("http_head", b"")) :]
        if self._wants_body:
            row["body"], row["body_fault"] = http_messages.decode_body(
                row, row["payload"], self._max_body_bytes
            )
        return row


@dataclasses.dataclass
class WrittenFiles(datasource.WriterCommitMessage):
    """Commit message listing the archives written by one task."""

    names: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes hidden staging files per task attempt, and renames those from successful attempts on commit."""

    def __init__(self, options: dict[str, str]):
        self._path = options["path"]
        self._gzip_level = int(options.get("gzip_level", 4))
        self._file_bytes = int(options.get("file_bytes", 1 << 27))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        filesystem, folder = resolve_filesystem(self._path)
        records = (
            self._encoded(row) for batch in iterator for row in batch.to_pylist()
        )
        names = []
        for first_record in records:
            filesystem.create_dir(folder)
            suffix = ".warc.gz" if self._gzip_level else ".warc"
            names.append(
                f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}{suffix}"
            )
            with filesystem.open_output_stream(
                f"{folder}/_{names[-1]}", compression=None, buffer_size=BUFFER_BYTES
            ) as sink:
                bytes_written = sink.write(first_record)
                while bytes_written < self._file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += sink.write(record)
        return WrittenFiles(names)

    def commit(self, messages: list[WrittenFiles]) -> None:
        filesystem, folder = resolve_filesystem(self._path)
        filesystem.create_dir(folder)
        for message in messages:
            for name in message.names:
                filesystem.move(f"{folder}/_{name}", f"{folder}/{name}")

    def _encoded(self, row: dict) -> bytes:
        headers = {
            column: value
            for column, value in row.items()
            if _is_record_metadata(column) and column != "file"
        }
        record = encode_record(
            headers, b"".join(row.get(column) or b"" for column in BLOCK_COLUMNS)
        )
        return (
            encode_gzip_member(record, self._gzip_level) if self._gzip_level else record
        )


def _list_archives(path: str) -> list[fs.FileInfo]:
    """Return the file at `path`, or recursively list the non-hidden archives under it."""
    filesystem, root = resolve_filesystem(path)
    if (root_info := filesystem.get_file_info(root)).is_file:
        return [root_info]
    return [
        file_info
        for file_info in filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        if file_info.is_file and file_info.path.endswith(ARCHIVE_SUFFIXES)
        if not any(
            name.startswith(("_", "."))
            for name in file_info.path.removeprefix(root).split("/")
        )
    ]


def _is_record_metadata(column: str) -> bool:
    """Return whether a column is available without reading the record's content block."""
    return (
        not column.startswith(http_messages.COLUMN_PREFIX)
        and column not in CONTENT_COLUMNS
    )


def _get_filter_column(condition: datasource.Filter) -> str:
    return (
        _get_filter_column(condition.child)
        if isinstance(condition, datasource.Not)
        else condition.attribute[0]
    )


def _build_header_predicate(condition: datasource.Filter) -> RowPredicate | None:
    """Convert a filter to a header predicate with SQL null semantics, or return None if it needs more than headers."""
    if isinstance(condition, datasource.Not):
        child_predicate = _build_header_predicate(condition.child)
        return child_predicate and (
            lambda row: None if (result := child_predicate(row)) is None else not result
        )
    column = _get_filter_column(condition)
    if column in CONTENT_COLUMNS:
        return None
    if isinstance(condition, datasource.IsNull | datasource.IsNotNull):
        return lambda row: (row.get(column) is None) == isinstance(
            condition, datasource.IsNull
        )
    if isinstance(condition, datasource.EqualNullSafe):
        return lambda row: row.get(column) == condition.value
    compare = COMPARISONS.get(type(condition))
    return compare and (
        lambda row: (
            None if row.get(column) is None else compare(row[column], condition.value)
        )
    )
