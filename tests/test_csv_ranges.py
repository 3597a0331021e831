"""Compare parallel reads of single CSV files with Python's csv module. All test files are synthetic."""

import csv
import gzip
import io
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forkcast import Outputs, cli
from forkcast.plans.preparation import split_files
from forkcast.sources import csv_ranges
from forkcast.sources.csv_exports import split_fields
from forkcast.sources.csv_ranges import (
    CsvFormatError,
    compute_quote_states,
    read_records,
)
from forkcast.sources.csv_tables import read_csv_table, read_traced_table
from forkcast.sources.schemas import BUSINESS_SCHEMA, REVIEW_SCHEMA, USER
from tests.support import configured

RANGE_BYTES = "spark.sql.files.maxPartitionBytes"
BATCH_LINES = "spark.sql.execution.arrow.maxRecordsPerBatch"


def parse_csv_sequentially(content: str) -> list[list[str | None]]:
    return [
        [field or None for field in record]
        for record in csv.reader(io.StringIO(content, newline=""))
        if record
    ]


def make_edge_case_csv(n_records: int) -> str:
    """Build a CSV with CSV-like field values, long quote-free runs, stray quotes, blank lines and mixed LF/CRLF."""
    rng = random.Random(n_records)
    texts = [
        '"1,a,b\n2,c,d\n3,e,f\n"',
        '"x""\n""4"",""g""\r\n"',
        '5" pie',
        '"\n\n\r\n"',
        '"a"b"c',
        '""',
        '","',
        "é",
    ]
    texts += ['"' + "7,no,quote\n" * 12 + '"', "plain", '"\\"', '"""\n"""']
    line_endings = ["\n", "\r\n", "\n\n", "\r\n\r\n"]
    records = (
        f"{n},{rng.choice(texts)},{rng.choice(texts)}{rng.choice(line_endings)}"
        for n in range(n_records)
    )
    return '\n\r\nid,"two\nlines",other\n' + "".join(records) + "last,without,an end"


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text('a,"', max_size=7), min_size=1, max_size=8))
def test_quote_states_match_sequential_reader(lines):
    states = compute_quote_states(
        pa.array([line.encode() for line in lines]), np.array([False, True])
    )
    for n_lines, line_states in enumerate(states):
        for opening_quote, in_quotes in zip(("", '"'), line_states):
            prefix = opening_quote + "".join(f"{line}\n" for line in lines[:n_lines])
            assert in_quotes == (
                parse_csv_sequentially(f"{prefix}probe,")[-1] != ["probe", None]
            )


@pytest.mark.parametrize(
    "n_records, range_bytes, batch_lines",
    [(0, 2, 100), (6, 7, 2), (30, 41, 100), (200, 997, 3), (5000, 40_000, 1000)],
)
def test_parallel_read_matches_sequential_for_any_partitioning(
    spark, tmp_path, n_records, range_bytes, batch_lines
):
    content = make_edge_case_csv(n_records)
    (tmp_path / "one.csv").write_bytes(content.encode())
    with configured(spark, {RANGE_BYTES: range_bytes, BATCH_LINES: batch_lines}):
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 5
        fragments = csv_ranges.read_fragments(spark, str(tmp_path / "one.csv"))
    records = csv_ranges.assemble_records(fragments)
    actual = records.headers.union(records.rows).select(
        "record_no", split_fields(F.col("record").cast("string"))
    )
    assert sorted(map(tuple, actual.collect())) == list(
        enumerate(parse_csv_sequentially(content))
    )


def test_complete_records_are_not_shuffled(spark, tmp_path, capsys):
    (tmp_path / "one.csv").write_text(make_edge_case_csv(100))
    read_records(spark, str(tmp_path)).rows.explain()
    assert "Exchange" not in capsys.readouterr().out.replace("BroadcastExchange", "")


def test_directory_read_numbers_records_per_file_and_requires_matching_headers(
    spark, tmp_path
):
    header = ",".join(USER)
    (tmp_path / "a.csv").write_bytes(
        f'﻿{header}\nu1,Zoë,1,"[\n]",0,0,0\nu2,,1,[],0,0,"0'.encode()
    )
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress(f"{header.upper()}\r\nu3,short\r\n".encode())
    )
    (tmp_path / "c.csv").write_bytes(b"")
    rows = (
        read_traced_table(spark, str(tmp_path), "reviewers")
        .orderBy("user_id")
        .collect()
    )
    assert [
        (row.source_file.rsplit("/")[-1], row.record_no, row.user_name, row.misfits)
        for row in rows
    ] == [
        ("a.csv", 1, "Zoë", {}),
        ("a.csv", 2, None, {"*": "unclosed_quote"}),
        ("b.csv.gz", 1, "short", {"*": "wrong_field_count"}),
    ]
    (tmp_path / "d.csv").write_text(",".join(reversed(USER)))
    with pytest.raises(CsvFormatError, match="different headers"):
        read_csv_table(spark, str(tmp_path), "reviewers")


def test_unclosed_quote_exceeding_max_record_size_raises(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_ranges, "MAX_RECORD_BYTES", 1000)
    (tmp_path / "one.csv").write_text('id,text\n1,fine\n2,"open\n' + "3,lost\n" * 200)
    with pytest.raises(CsvFormatError, match="Record 2 of"):
        read_records(spark, str(tmp_path))


def test_split_csv_files_writes_splits_and_keeps_first_duplicate(spark, tmp_path):
    reviews = [
        f'{n},u,b,4,2014-01-01,"€ {n}\r\n{n + 100},u,b,1,2014-01-01,x,0,0,0",0,0,0'
        for n in range(20)
    ]
    reviews += [
        "0,u,b,1,2016-01-01,later,0,0,0",
        "none,u,b,4,2014-01-01,x,0,0,0",
        "20,u,b,2,2016-01-01,,many,1.5,0",
    ]
    dumps = {
        "business": [
            ",".join(BUSINESS_SCHEMA),
            "b,,Town,Restaurants,4,1",
            "b,,Elsewhere,[],4,1",
            "c,,Town,[],good,1",
        ],
        "user": [",".join(USER), "u,,1,[],0,0,0"],
        "review": [",".join(REVIEW_SCHEMA), *reviews],
    }
    options = [
        "--charset",
        "ISO-8859-15",
        "--cities",
        "Town",
        "--output-dir",
        str(tmp_path / "out"),
    ]
    for name, lines in dumps.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode("ISO-8859-15"))
        options += [f"--{name}-path", str(tmp_path / name)]
    cli.main(["split_csv_files", *options])

    outputs = Outputs(spark, tmp_path / "out")
    rows = sorted(
        split_files(outputs, traced=True)
        .read()
        .select("review_id", "record_no", "split", "text")
        .collect()
    )
    assert len(rows) == 21 and rows[-1] == (20, 23, "test", None)
    assert rows[0] == (0, 1, "train", "€ 0\r\n100,u,b,1,2014-01-01,x,0,0,0")
    assert outputs.read("city_businesses").collect() == [("Town", 2)]
    assert sorted(
        outputs.read("misfit_values")
        .filter("n_misfits > 0 OR column_name = 'text'")
        .collect()
    ) == [
        ("businesses", "stars", 1, 3, "good"),
        ("reviews", "funny", 1, 23, "1.5"),
        ("reviews", "review_id", 1, 22, "none"),
        ("reviews", "text", 0, None, None),
        ("reviews", "useful", 1, 23, "many"),
    ]
