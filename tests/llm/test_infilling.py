import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forkcast.llm import queries, queries_sql, tables
from forkcast.llm.infilling import Sentinels, apply_fill_in_middle, restore_text
from forkcast.llm.utf8_index import MultibyteCharIndex
from tests.llm.corpus import documents, query_corpus, with_conflicting_columns
from tests.support import assert_same_rows


def expected_infilling_row(doc_id, text, unit, percent):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "line" else list(text)
    digest = hashlib.sha256(
        f"7:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= percent:
        return doc_id, len(units), "plain", None, None, text, text
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = (
        "".join(segment) for segment in (units[:start], units[start:end], units[end:])
    )
    form, context = (
        ("spm", f"<S>{suffix}<P>{prefix}")
        if draws[3] % 100 < 50
        else ("psm", f"<P>{prefix}<S>{suffix}")
    )
    return (
        doc_id,
        len(units),
        form,
        len(prefix),
        len(middle),
        f"{context}<M>{middle}",
        text,
    )


def collect_with_restored_text(examples, sentinels=Sentinels()):
    return examples.withColumn(
        "original", restore_text(F.col("text"), F.col("form"), sentinels)
    ).collect()


@given(
    st.text(st.characters(codec="utf-8") | st.sampled_from("a\x7f\x80߿ࠀ￿\U00010000"))
)
def test_index_converts_offsets_and_stores_only_multibyte_chars(text):
    index = MultibyteCharIndex(np.frombuffer(text.encode(), np.uint8))
    char_offsets = np.arange(len(text) + 1)
    byte_offsets = np.array([len(text[:n].encode()) for n in char_offsets])
    assert list(index.to_bytes(char_offsets)) == list(byte_offsets) and list(
        index.to_chars(byte_offsets)
    ) == list(char_offsets)
    assert len(index) == sum(not character.isascii() for character in text)


def test_infilling_digests_match_reference_sql(spark, supplied):
    expected = query_corpus(queries_sql.INFILLING_DIGESTS, supplied(0.01))
    assert_same_rows(queries.infilling_digests(spark, supplied(0.01)), expected)


@pytest.mark.parametrize("unit, percent", [("line", 100), ("char", 100), ("char", 50)])
def test_edge_case_texts_match_brute_force_and_round_trip(
    spark, monkeypatch, unit, percent
):
    monkeypatch.setattr(tables, "TEXT_BYTES_AT_ONCE", 500)
    rng = random.Random(0)
    fragments = [*"aé好🍕\n\n\r\x00 <>", "é", "<P", "S>", "<M"]
    texts = [
        None,
        "",
        "\n",
        "\n\n",
        "no line feed",
        "a <S> b\nc",
        "<p>",
        "long é\n" * 200_000,
        "🍕" * 300_000,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(400)]
    rows = [(n - 3, text) for n, text in enumerate(texts)] + [
        (None, "no\nid\n"),
        (500, "a\nb"),
        (500, "a\nb"),
    ]
    actual = collect_with_restored_text(
        apply_fill_in_middle(
            with_conflicting_columns(documents(spark, rows)), unit, percent
        )
    )
    assert [tuple(row) for row in actual] == [
        expected_infilling_row(*row, unit, percent) for row in rows
    ]
    assert {row.form for row in actual} == {"plain", "psm", "spm"} and any(
        row.middle_chars == 0 for row in actual
    )


def test_handles_custom_sentinels_and_invalid_utf8(spark):
    sentinels = Sentinels("<|fim▁prefix|>", "<|fim▁middle|>", "<|fim▁suffix|>")
    # Deliberately invalid UTF-8: a multibyte character truncated after its first byte.
    docs = spark.range(20).selectExpr(
        "id AS doc_id", "'<P> a' || string(X'C3') || 'b' AS text"
    )
    actual = collect_with_restored_text(
        apply_fill_in_middle(docs, "char", spm_percent=0, sentinels=sentinels),
        sentinels,
    )
    assert {(row.form, row.n_units, row.original) for row in actual} == {
        ("psm", 7, "<P> a�b")
    }
    assert all(row.text.startswith(sentinels.prefix) for row in actual)


@pytest.mark.parametrize(
    "marks",
    [
        ("<P>", "<P>", "<S>"),
        ("", "<M>", "<S>"),
        ("|p|", "<M>", "<S>"),
        ("ab", "bc", "x"),
    ],
)
def test_rejects_overlapping_sentinels(marks):
    with pytest.raises(ValueError, match="overlap"):
        Sentinels(*marks)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert apply_fill_in_middle(documents(spark, rows)).collect() == [
        (1, 0, "plain", None, None, "")
    ] * len(rows)


def test_plan_has_no_shuffle(spark, capsys):
    apply_fill_in_middle(documents(spark, [(1, "a\nb")])).explain()
    assert "Exchange" not in capsys.readouterr().out
