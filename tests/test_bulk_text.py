"""Check that chunk-based tokenisation matches word-by-word tokenisation."""

import pyarrow as pa
from pyspark.sql import functions as F

from forkcast.functions import bulk_text, text
from forkcast.operators.corpus import Lemmatiser
from tests.test_text import EXPECTED_TOKENS, evaluate_column


def test_repeated_chunk_is_tokenised_once():
    seen = []
    texts = pa.array(["left out", "ab ab c", None, "", "c  ab"])[1:]
    tokens = bulk_text.tokenize_by_chunk(
        texts, lambda chunk: seen.append(chunk) or list(chunk)
    )
    assert tokens.to_pylist() == [list("ababc"), None, [], list("cab")] and sorted(
        seen
    ) == ["", "ab", "c"]


def test_bulk_social_tokens_match_expected_tokens(spark):
    assert evaluate_column(
        spark, bulk_text.social_tokens("text"), EXPECTED_TOKENS
    ) == list(EXPECTED_TOKENS.values())


def test_unicode_tokenisation_matches_native_spark(spark):
    # Synthetic texts embed every character from the Unicode planes that contain letters in both a word and a URL.
    characters = [chr(code) for code in range(0x33000) if not 0xD800 <= code < 0xE000]
    rows = [
        (" ".join(f"a{char}b http://a{char}b" for char in characters[offset::500]),)
        for offset in range(500)
    ]
    texts = spark.createDataFrame([*rows, (None,)], "text string")
    tokens_match = bulk_text.social_tokens("text").eqNullSafe(
        text.social_tokens("text")
    )
    words_match = bulk_text.extract_words(F.col("text")).eqNullSafe(
        text.word_runs("text")
    )
    assert set(map(tuple, texts.select(tokens_match, words_match).collect())) == {
        (True, True)
    }


def test_lemmatiser_uses_first_entry_and_keeps_form_when_lemma_is_null(spark):
    entries = [("was", "be"), ("was", "wa"), ("pies", None), (None, "it")]
    lemmatise = Lemmatiser(spark.createDataFrame(entries, "form string, lemma string"))
    row = lemmatise(
        spark.createDataFrame([(1, "Was pies")], "review_id bigint, text string")
    ).first()
    assert (row.tokens, row.n_replaced) == (["be", "pies"], 1)
