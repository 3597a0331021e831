"""Parallel reader for CSV files of any size, including those with line breaks in quoted fields.

Spark's CSV source reads a multiline file in a single task. This module uses the text source to split the file into
line-aligned byte ranges, sized by `spark.sql.files.maxPartitionBytes`. A task cannot know whether its range starts
inside quotes, and heuristics fail on field values that look like CSV. Each task therefore parses its range under both
initial quote states, tracking for each how many records start in the range and whether it ends inside quotes. Prefix
sums over the ranges then resolve each range's actual initial state and record number offset.

The files are scanned once. Only headers and fragments of records that cross a range or batch boundary are shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forkcast.sources.scratch import materialise_table

MAX_RECORD_BYTES = 1 << 29

# A quote starts a quoted field only as its first character. Elsewhere in an unquoted field (5" pie) it is a literal.
QUOTED = r'(?:[^"]|"")*'
UNQUOTED = r'(?:[^",][^,]*)?'
UP_TO_LAST_OPENING = rf'(?:(?:"{QUOTED}")?{UNQUOTED},)*"'
# Patterns for lines that end inside quotes, keyed by the quote state at the start of the line.
ENDING_INSIDE = {
    "outside": rf"\A{UP_TO_LAST_OPENING}{QUOTED}\z",
    "inside": rf'\A(?:{QUOTED}"{UNQUOTED},{UP_TO_LAST_OPENING})?{QUOTED}\z',
}
ORIGIN = ("file", "written_at", "start", "range")
CASE = "struct<n_begun bigint, is_blank boolean, is_whole boolean, ends_inside boolean>"


class CsvFormatError(ValueError):
    """Raised when CSV files cannot be read as a single table."""


@dataclass(frozen=True)
class CsvRecords:
    """The header and data records of a set of CSV files.

    Both DataFrames have `file`, `written_at`, `record_no` (0 for the header), `record` (raw bytes without the line
    ending), and `is_cut_off`, which is true if the file ends inside a quoted field of that record.
    """

    headers: DataFrame
    rows: DataFrame


def read_records(spark: SparkSession, path: str) -> CsvRecords:
    """Read the CSV records at `path`. The result matches a sequential read regardless of how the files are split.

    Records end with LF or CRLF, and empty lines are skipped. The charset must be ASCII-compatible for line endings,
    commas and quotes.
    """
    return assemble_records(read_fragments(spark, path))


def read_fragments(spark: SparkSession, path: str) -> DataFrame:
    """Scan the files once into fragments: consecutive lines with ORIGIN columns and a CASE per initial quote state."""
    file = F.col("_metadata.file_path")
    start = F.col("_metadata.file_block_start")
    origin = (
        file,
        F.col("_metadata.file_modification_time"),
        start,
        F.xxhash64(file, start),
    )
    lines = (
        spark.read.text(path, lineSep="\n")
        .select(*origin, F.col("value").cast("binary"))
        .toDF(*ORIGIN, "bytes")
    )
    schema = f"{lines.schema.toDDL()}, line_no bigint, ends_batch boolean, outside {CASE}, inside {CASE}"
    # Store the few fragments that may need merging in a separate column, so column pruning skips all other bytes.
    is_complete = " AND ".join(
        f"{case}.is_whole AND {case}.n_begun > 1" for case in ENDING_INSIDE
    )
    byte_cols = {
        "plain": F.expr(f"if({is_complete}, bytes, NULL)"),
        "bytes": F.expr(f"if({is_complete}, NULL, bytes)"),
    }
    return materialise_table(
        lines.mapInArrow(_build_fragments, schema).withColumns(byte_cols)
    )


def assemble_records(pieces: DataFrame) -> CsvRecords:
    """Resolve each range's initial quote state, number the records, and merge those that span multiple fragments."""
    resolved = (
        pieces.join(materialise_table(_resolve_range_starts(pieces)), "range")
        .withColumn("true_case", F.expr("if(begins_inside, inside, outside)"))
        .selectExpr("*", "true_case.*", "n_before + true_case.n_begun - 1 AS record_no")
        .filter("NOT is_blank")
    )
    needs_merge = F.expr("NOT is_whole OR record_no = 0")
    merged = materialise_table(_merge_fragments(resolved.filter(needs_merge)))
    complete = resolved.filter(~needs_merge).selectExpr(
        "file", "written_at", "record_no", "nvl(plain, bytes)", "false"
    )
    rows = merged.filter("record_no > 0").union(complete)
    return CsvRecords(
        _strip_line_ending(merged.filter("record_no = 0")), _strip_line_ending(rows)
    )


def compute_quote_states(lines: pa.Array, initial_states: np.ndarray) -> np.ndarray:
    """Return whether a quote is open before each line and after the last, with one column per initial state.

    Each line preserves the state, flips it, or resets it to a fixed value. The state at any point is therefore the
    state after the last reset (or the initial state if there is none), XOR the parity of the flips since then.
    """
    from_outside, from_inside = (
        np.append(False, pc.match_substring_regex(lines, pattern))
        for pattern in ENDING_INSIDE.values()
    )
    parity = np.logical_xor.accumulate(from_outside & ~from_inside)
    last_reset = np.maximum.accumulate(
        np.arange(len(parity)) * (from_outside == from_inside)
    )[:, None]
    return (
        np.where(last_reset > 0, (from_outside ^ parity)[last_reset], initial_states)
        ^ parity[:, None]
    )


def _build_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate lines that belong to the same record under both initial quote states.

    Once the two states converge, which usually happens quickly, fragments correspond to records.
    """
    current_range = None
    for lines in _split_by_range(batches):
        if lines["range"][0].as_py() != current_range:
            current_range = lines["range"][0].as_py()
            n_lines = 0
            n_records = 0
            initial_states = np.array([False, True])
        states = compute_quote_states(lines["bytes"], initial_states)
        bounds = np.union1d(np.flatnonzero(~states.all(axis=1)), [0, len(lines)])
        joined = pc.binary_join(
            pa.ListArray.from_arrays(bounds, lines["bytes"].cast(pa.binary())), b"\n"
        )
        begins_outside = ~states[bounds[:-1]]
        ends_inside = states[bounds[1:]]
        is_blank = (
            begins_outside & np.array(pc.is_in(joined, pa.array([b"", b"\r"])))[:, None]
        )
        n_begun = n_records + np.cumsum(begins_outside & ~is_blank, axis=0)

        flags = np.stack([is_blank, begins_outside & ~ends_inside, ends_inside])
        field_names = ["n_begun", "is_blank", "is_whole", "ends_inside"]
        cases = (
            pa.StructArray.from_arrays(
                [n_begun[:, case], *flags[:, :, case]], field_names
            )
            for case in range(2)
        )
        yield pa.record_batch(
            [
                *lines.select(ORIGIN).take(bounds[:-1]),
                joined,
                n_lines + bounds[:-1],
                bounds[1:] == len(lines),
                *cases,
            ],
            [*ORIGIN, "bytes", "line_no", "ends_batch", *ENDING_INSIDE],
        )
        n_lines = n_lines + len(lines)
        n_records = n_begun[-1]
        initial_states = states[-1]


def _split_by_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bounds = [
            0,
            *np.flatnonzero(np.diff(batch["range"].to_numpy())) + 1,
            len(batch),
        ]
        yield from (batch[start:end] for start, end in zip(bounds, bounds[1:]))


def _resolve_range_starts(pieces: DataFrame) -> DataFrame:
    """Compute each range's initial quote state (`begins_inside`) and how many records start before it (`n_before`).

    Uses the same logic as `compute_quote_states`. The windows hold one row per range, about 8,000 per terabyte.
    """
    last_fragment = F.expr("max_by(struct(outside, inside), line_no) AS last")
    ranges = (
        pieces.filter("ends_batch")
        .groupBy(*ORIGIN)
        .agg(last_fragment)
        .select(*ORIGIN, "last.*")
    )
    running_window = Window.partitionBy("file").orderBy("start")
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)

    flips = F.expr("int(outside.ends_inside AND NOT inside.ends_inside)")
    reset_state = F.expr(
        "if(outside.ends_inside = inside.ends_inside, int(inside.ends_inside) + n_flips, NULL)"
    )
    state = (
        F.zeroifnull(F.last(reset_state, ignorenulls=True).over(preceding_window))
        + F.col("n_flips")
        - flips
    )
    n_begun = F.expr("if(begins_inside, inside, outside).n_begun")
    return (
        ranges.withColumn("n_flips", F.sum(flips).over(running_window))
        .withColumn("begins_inside", state % 2 == 1)
        .select(
            "range",
            "begins_inside",
            F.zeroifnull(F.sum(n_begun).over(preceding_window)).alias("n_before"),
        )
    )


def _merge_fragments(pieces: DataFrame) -> DataFrame:
    """Merge fragments into complete records.

    Sizes are checked first, because an unclosed quote could turn the rest of a file into a single record.
    """
    records = pieces.groupBy("file", "written_at", "record_no")
    sizes = records.agg(F.expr("sum(length(bytes)) AS n_bytes"))
    if oversized := sizes.filter(F.col("n_bytes") > MAX_RECORD_BYTES).first():
        raise CsvFormatError(
            f"Record {oversized.record_no} of {oversized.file} has {oversized.n_bytes} bytes; is a quote left open?"
        )
    return records.agg(
        F.expr(
            "listagg(bytes, X'0A') WITHIN GROUP (ORDER BY start, line_no) AS record"
        ),
        F.expr("max_by(ends_inside, struct(start, line_no)) AS is_cut_off"),
    )


def _strip_line_ending(records: DataFrame) -> DataFrame:
    trimmed = (
        "substring(record, 1, length(record) - int(substring(record, -1) = X'0D'))"
    )
    return records.withColumn("record", F.expr(trimmed))
