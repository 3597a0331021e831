"""Batched Arrow UDF versions of the tokenizers in `text`, for use on whole corpora.

Tokens never contain spaces, and most space-delimited chunks repeat. Each batch is therefore split on spaces and
dictionary-encoded, so the regex runs once per distinct chunk instead of once per word.
"""

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql import functions as F

from forkcast.functions import text

# Python may recognize letters that are unassigned in Spark's Unicode version. Spark's classification takes precedence.
UNASSIGNED = r"\p{Cn}"
TOKEN = re.compile(
    text.TOKEN.replace(text.WORD_CHARACTER, r"\w").replace(
        text.NOT_SPACE, r"[\S\x1c-\x1f]"
    )
)
WORD_PATTERN = re.compile(r"\w{2,}")


def social_tokens(column: str, replacements: Broadcast | None = None) -> Column:
    """Tokenize like `text.social_tokens`, substituting any tokens found in the broadcast `replacements` dict."""

    @F.arrow_udf("array<string>")
    def tokenize(texts: pa.Array) -> pa.Array:
        lookup = replacements.value if replacements else {}
        return tokenize_by_chunk(
            texts,
            lambda chunk: [lookup.get(token, token) for token in TOKEN.findall(chunk)],
        )

    pretokenized = F.when(
        F.col(column).rlike(UNASSIGNED), F.array_join(text.social_tokens(column), " ")
    )
    return tokenize(F.coalesce(pretokenized, F.lower(column), F.lit("")))


def extract_words(texts: Column) -> Column:
    """Extract the same words as `text.word_runs`, using a batched Arrow UDF."""

    @F.arrow_udf("array<string>")
    def find_words(batch: pa.Array) -> pa.Array:
        return tokenize_by_chunk(batch, WORD_PATTERN.findall)

    return find_words(F.regexp_replace(texts, UNASSIGNED, " "))


def tokenize_by_chunk(
    texts: pa.Array, tokenizer: Callable[[str], list[str]]
) -> pa.Array:
    """Apply `tokenizer` to each distinct chunk and concatenate the tokens per text. Null texts stay null."""
    chunks = pc.split_pattern(texts, " ")
    encoded = chunks.values.dictionary_encode()
    tokens = pa.array(
        list(map(tokenizer, encoded.dictionary.to_pylist())), pa.list_(pa.string())
    ).take(encoded.indices)
    offsets = np.asarray(tokens.offsets)[np.asarray(chunks.offsets)]
    return pa.ListArray.from_arrays(offsets, tokens.values, mask=texts.is_null())
