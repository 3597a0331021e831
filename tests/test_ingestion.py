"""Tests for CSV ingestion. All export files, including the deliberately malformed ones, are synthetic."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from forkcast import Outputs
from forkcast.plans import ingestion
from forkcast.plans.csv_loading import load_csv_files
from forkcast.plans.preparation import prepare_city_splits
from forkcast.sources.buckets import is_bucketed
from forkcast.sources.csv_tables import read_csv_table
from forkcast.sources.inputs import Inputs, MissingColumnError
from forkcast.sources.outputs import Table
from forkcast.sources.schemas import REVIEW_SCHEMA
from tests.support import add_parquet_file, make_timestamp, read_inputs

HEADER = ",".join(REVIEW_SCHEMA) + "\n"


def make_export_row(file_id, content, kind="review", charset="UTF-8"):
    content = content if isinstance(content, bytes) else content.encode(charset)
    name = f"{kind}_{file_id}.csv"
    return dict(
        file_id=file_id,
        file_name=name,
        kind=kind,
        charset=charset,
        content=content,
        loaded_at=make_timestamp(0),
    )


def test_text_round_trips_across_charsets_and_dialects(spark, tmp_path):
    rng, files, expected = random.Random(1), [], []
    for file_id, (charset, special_chars) in enumerate(
        [("UTF-8", "🍕好"), ("ISO-8859-1", "¤½"), ("ISO-8859-15", "€œŸ")] * 4
    ):
        tokens = [*special_chars, *'aé ,"\\\t', "\n", "\r\n", "null", "N/A"]
        texts = ["".join(rng.choices(tokens, k=size)) for size in [*range(30), 50_000]]
        records = [
            [n, "u", None, 5, "2015-02-30", text or None, -1, None, 0]
            for n, text in enumerate(texts)
        ]
        buffer = io.StringIO(newline="")
        quoting = [csv.QUOTE_MINIMAL, csv.QUOTE_ALL][file_id % 2]
        line_ending = ["\n", "\r\n"][file_id // 6]
        csv.writer(buffer, quoting=quoting, lineterminator=line_ending).writerows(
            [list(REVIEW_SCHEMA), *records]
        )
        files.append(make_export_row(file_id, buffer.getvalue(), charset=charset))
        expected += [
            (file_id, record_no, *record) for record_no, record in enumerate(records, 1)
        ]
    add_parquet_file(tmp_path, "export_files", files)
    assert (
        sorted(map(tuple, ingestion.parse_review_files(spark, str(tmp_path)).collect()))
        == expected
    )


def test_malformed_records_are_quarantined_with_reason(spark, tmp_path):
    records = {
        '1,u,b,5,d,5" pie,0,0,0': None,
        "2,u,b,5,d,t,0,0": "wrong_field_count",
        "3,u,b,5,d,t,0,0,0,": "wrong_field_count",
        " ": "wrong_field_count",
        '"",u,b,5,d,t,0,0,0': "empty_id",
        "4,u,b,five,d,t,0,0,0": "bad_stars",
        "5,u,b,4.0,d,t,0,0,0": "bad_stars",
        "6,u,b, 4,d,t,0,0,0": "bad_stars",
        "7,u,b,4,d,t,2147483648,0,0": "bad_useful",
        '8,,,,,"a"b\rc,,,': None,
        '9,u,b,4,d,t,0,0,"0""\n10,u,b,4,d,t,0,0,0': "unclosed_quote",
    }
    business_csv = "header\nb1,n,c,[],3.5,7\nb2,n,c,[],NaN,7\nb3,n,c,[],1e1,7"
    files = [
        make_export_row(1, "\n" + HEADER + "\n\r\n".join(records)),
        make_export_row(2, HEADER.encode() + b"11,u,b,1,d,\xff\xc3,0,0,0"),
        make_export_row(3, HEADER),
        make_export_row(4, ""),
        make_export_row(5, business_csv, kind="business"),
        make_export_row(6, business_csv, kind="tip"),
        make_export_row(7, business_csv, kind="business", charset="cp1252"),
        make_export_row(
            8, "header\r\nu1,Zoë,3,[],0,,-2\r\n", kind="user", charset="ISO-8859-1"
        ),
    ]
    add_parquet_file(tmp_path, "export_files", files)
    ingestion_log = ingestion.ingest_export_files(
        spark, str(tmp_path), tmp_path / "out"
    )
    counts = [
        (row.n_accepted, row.n_rejected) for row in sorted(ingestion_log.collect())
    ]
    assert counts == [(2, 9), (1, 0), (0, 0), (0, 0), (1, 2), (0, 0), (0, 0), (1, 0)]

    outputs = Outputs(spark, tmp_path / "out")
    reasons = dict(
        outputs.read("quarantine")
        .filter("file_id = 1")
        .select("record_no", "reason")
        .collect()
    )
    assert reasons == {
        record_no: reason
        for record_no, reason in enumerate(records.values(), 1)
        if reason
    }
    texts = dict(outputs.read("reviews").select("review_id", "text").collect())
    assert texts == {1: '5" pie', 8: "ab\rc", 11: "��"}
    assert tuple(outputs.read("businesses").first()) == (
        5,
        1,
        "b1",
        "n",
        "c",
        "[]",
        3.5,
        7,
    )
    assert tuple(outputs.read("reviewers").first()) == (
        8,
        1,
        "u1",
        "Zoë",
        3,
        "[]",
        0,
        None,
        -2,
    )


def test_every_supplied_record_is_parsed_or_rejected(spark, supplied):
    parsed = {}
    for job in (
        ingestion.parse_review_files,
        ingestion.parse_business_files,
        ingestion.parse_user_files,
    ):
        parsed |= {row[:2]: row[2:] for row in job(spark, supplied(0.01)).collect()}
    rejected = (
        ingestion.rejected_export_records(spark, supplied(0.01))
        .select("file_id", "record_no")
        .collect()
    )

    records = {}
    for file in read_inputs(supplied(0.01))["export_files"].to_pylist():
        lines = io.StringIO(
            file["content"].decode(file["charset"], "replace"), newline=""
        )
        records |= {
            (file["file_id"], n): fields
            for n, fields in enumerate(filter(None, csv.reader(lines)))
            if n
        }
    assert sorted([*parsed, *rejected]) == sorted(records)
    assert 0 < len(rejected) < len(parsed) / 10
    for key, values in parsed.items():
        assert ["" if value is None else str(value) for value in values] == records[key]


def test_restart_ingests_each_file_exactly_once(spark, tmp_path, monkeypatch):
    add_parquet_file(
        tmp_path,
        "export_files",
        [make_export_row(1, HEADER + "1,u,b,5,d,t,0,0,0\nshort")],
    )
    original_append = Table.append

    def fail_on_quarantine_write(table, df):
        if table.path.endswith("quarantine"):
            raise InterruptedError
        original_append(table, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", fail_on_quarantine_write)
        ingestion.ingest_export_files(spark, str(tmp_path), tmp_path / "out")

    add_parquet_file(
        tmp_path, "export_files", [make_export_row(2, HEADER + "2,u,b,5,d,t,0,0,0")]
    )
    for _ in range(2):
        ingestion_log = ingestion.ingest_export_files(
            spark, str(tmp_path), tmp_path / "out"
        )
    outputs = Outputs(spark, tmp_path / "out")
    assert sorted(map(tuple, ingestion_log.collect())) == [
        (1, "review", 1, 1),
        (2, "review", 1, 0),
    ]
    assert sorted(row.review_id for row in outputs.read("reviews").collect()) == [1, 2]
    assert outputs.read("quarantine").count() == 1


@pytest.mark.parametrize(
    "charset, text", [("UTF-8", "🍕"), ("ISO-8859-1", "½ ¤"), ("ISO-8859-15", "œ €")]
)
def test_csv_columns_are_matched_by_header(spark, tmp_path, charset, text):
    header = "date,extra,review_id,user_id,business_id,stars,text,useful,funny,cool"
    (tmp_path / "part.csv").write_bytes(
        f'{header}\n2016-01-01,x,7,u,b,five,"{text},\n""\\",1,,3\n'.encode(charset)
    )
    with pytest.raises(MissingColumnError, match="review_date"):
        read_csv_table(spark, str(tmp_path), "reviews", charset)
    [review] = read_csv_table(
        spark, str(tmp_path), "reviews", charset, {"review_date": F.col("date")}
    ).collect()
    assert (
        review[:-1] == (7, "u", "b", None, "2016-01-01", f'{text},\n"\\', 1, None, 3)
        and review.loaded_at
    )


@pytest.mark.parametrize("n_buckets", [None, 3])
def test_load_csv_files_creates_input_directory(spark, tmp_path, n_buckets):
    # Synthetic CSV dumps.
    reviews = "".join(f'{n},u,b,4,2014-01-01," é""\r\nnull",,0,-1\n' for n in range(20))
    dumps = {
        "b.csv": "city,business_id,business_name,categories,stars,review_count\nCharlotte,b,,Restaurants,NaN,1\n",
        "u.csv": "user_id,user_name,review_count,friends,useful,funny,cool\nu,N/A,1,[],0,0,0\n",
        "r.csv": "review_id,user_id,business_id,stars,review_date,text,useful,funny,cool\n"
        + reviews,
    }
    for name, content in dumps.items():
        (tmp_path / name).write_bytes(content.encode("ISO-8859-1"))
    businesses, users, reviews, data_dir = (
        str(tmp_path / name) for name in [*dumps, "loaded"]
    )
    with pytest.raises(MissingColumnError, match="review_id"):
        load_csv_files(spark, businesses, users, users, "ISO-8859-1", data_dir)

    report = load_csv_files(
        spark, businesses, users, reviews, "ISO-8859-1", data_dir, n_buckets
    )
    assert is_bucketed(Inputs(spark, data_dir).reviews, "review_id") == bool(n_buckets)
    column_stats = {row[:2]: row[2:] for row in report.collect()}
    assert len(column_stats) == 22 and column_stats["reviews", "text"] == (
        20,
        0,
        1,
        180,
        20,
        None,
        None,
    )
    assert column_stats["reviews", "review_id"] == (20, 0, 20, None, None, 0, 19)
    assert column_stats["businesses", "stars"] == (1, 0, 1, None, None, None, None)
    assert prepare_city_splits(spark, data_dir).count() == 20
