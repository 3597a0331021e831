import collections
import random

import pytest

import corpus_pipeline
from forkcast.llm.chat import audit_examples, build_prefix_examples
from forkcast.llm.licenses import scan_licenses
from forkcast.llm.tables import read_table
from forkcast.session import run_concurrently
from forkcast.sources.scratch import materialise_table
from tests.llm.corpus import documents, generate_text, with_conflicting_columns


def ids(df):
    return collections.Counter(row.doc_id for row in df.select("doc_id").collect())


def test_each_stage_removes_exactly_the_expected_documents(spark):
    clean = [
        (
            n,
            generate_text(n, 200, ("en", "de")[n % 2]),
            ("en", "de")[n % 2],
            "aab"[n % 3],
        )
        for n in range(90)
    ]
    clean += [
        (None, generate_text(100, 200), "en", None),
        (101, generate_text(101, 200), None, "a"),
    ]
    clean += [(102, generate_text(102, 30_000), "en", "a")]
    # Synthetic rows to be filtered out: low-quality texts, digit-only texts and duplicates.
    low_quality = [
        (200, None),
        (201, "too short", "en"),
        (202, "again and " * 100, "en"),
    ]
    digits = [
        (n, " ".join(map(str, random.Random(n).choices(range(100), k=200))), "zxx")
        for n in range(300, 340)
    ]
    duplicates = [
        clean[0],
        (400, *clean[1][1:]),
        (401, clean[-1][1] + " thing", "en", "b"),
    ]
    docs = with_conflicting_columns(
        documents(spark, clean + low_quality + digits + duplicates)
    )

    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialise_table(stage(spark, results[-1], "unused")))
    _, quality_filtered, lang_filtered, deduped, mixed, packed = results
    assert all(result.columns == docs.columns for result in results[:-1])
    for result, rows in (
        (quality_filtered, clean + digits + duplicates),
        (lang_filtered, clean + duplicates),
        (deduped, clean),
    ):
        assert ids(result) == collections.Counter(row[0] for row in rows)
    assert (
        set(ids(mixed)) < set(ids(deduped)) and ids(mixed)[None] == ids(mixed)[2] == 3
    )
    assert ids(packed.where("piece = 0")) == ids(mixed)


def test_downstream_stages_handle_null_empty_long_and_duplicate_texts_in_isolation(
    spark,
):
    rows = [
        (1, None, "en"),
        (2, "", "en"),
        (3, generate_text(3, 20_000), "en"),
        (None, generate_text(5, 80, "de"), "de"),
    ]
    rows += [(4, generate_text(4, 80), "en")] * 2
    docs = with_conflicting_columns(documents(spark, rows))
    stages = (
        lambda stage=stage: stage(spark, docs, "unused").collect()
        for _, stage in corpus_pipeline.STAGES[1:]
    )
    *outputs, packed = run_concurrently(spark, stages)
    lang_filtered, deduped, mixed = (
        collections.Counter(row.doc_id for row in output) for output in outputs
    )
    assert lang_filtered == {3: 1, 4: 2, None: 1} and deduped == {
        1: 1,
        3: 1,
        4: 1,
        None: 1,
    }
    assert (mixed[3], mixed[4], mixed[None]) == (1, 2, 1)
    assert collections.Counter(row.doc_id for row in packed if row.piece == 0) == ids(
        docs
    )
    assert {row.doc_id for row in packed if row.length == 1} == {1, 2} and max(
        row.piece for row in packed
    ) > 1


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_every_stage_handles_empty_input(spark, stage):
    assert stage(spark, documents(spark, []), "unused").collect() == []


def test_pipeline_packs_supplied_documents_into_nearly_full_sequences(spark, supplied):
    chunks = corpus_pipeline.run(spark, supplied(0.001))
    sequence_lengths = [
        row[1] for row in chunks.groupBy("sequence_id").sum("length").collect()
    ]
    assert (
        max(sequence_lengths) <= 4096
        and sum(sequence_lengths) > 0.97 * 4096 * len(sequence_lengths) > 100_000
    )


def test_formatting_and_licence_scans_use_no_python_udfs_or_rdds(
    spark, supplied, capsys
):
    audit_examples(
        build_prefix_examples(read_table(spark, supplied(0.001), "conversations"))
    ).explain()
    scan_licenses(read_table(spark, supplied(0.001), "documents")).explain()
    plans = capsys.readouterr().out
    assert "FileScan" in plans and not any(
        node in plans for node in ("EvalPython", "InPandas", "InArrow", "RDD")
    )
