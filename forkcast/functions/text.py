"""Text tokenization and cleaning. Letters, numbers and whitespace follow their Unicode definitions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_CHARACTER = r"[\p{L}\p{N}_]"
NOT_SPACE = r"\P{IsWhite_Space}"

# Token patterns for informal text, in priority order. Groups use possessive quantifiers so that
# very long tokens cannot overflow the regex engine's stack.
TOKEN_KINDS = {
    "link": rf"https?://{NOT_SPACE}+",
    "handle or hashtag": rf"[@#]{WORD_CHARACTER}+",
    "emoticon": r"[:;=]-?[()dp]",
    "number, time or date": r"[0-9]+(?:[.,:/][0-9]+)++",
    "word": rf"{WORD_CHARACTER}+(?:['-]{WORD_CHARACTER}+)*+",
    "ellipsis": r"\.{2,}",
    "any other character": NOT_SPACE,
}
# Fast path: plain words and spaces make up most text, so handle them before trying the full set of patterns.
TOKEN = f"[a-z]+(?= )|(?! )(?:{'|'.join(TOKEN_KINDS.values())})"


def word_count(text: Column | str) -> Column:
    """Count whitespace-separated words, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"{NOT_SPACE}+")), F.lit(0))


def word_runs(text: Column | str) -> Column:
    """Extract all sequences of two or more letters, numbers or underscores, in order."""
    return F.regexp_extract_all(text, F.lit(f"{WORD_CHARACTER}{{2,}}"), 0)


def terms(text: Column | str) -> Column:
    """Extract the lowercase words used for term weighting."""
    return word_runs(F.lower(text))


def social_tokens(text: Column | str) -> Column:
    """Lowercase and tokenize, preserving links, hashtags, emoticons and contractions. Null yields an empty array."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN), 0)


def remove_symbol_tokens(tokens: Column | str) -> Column:
    """Drop tokens that consist of a single punctuation mark or symbol."""
    return F.filter(
        tokens, lambda token: (F.length(token) != 1) | token.rlike(WORD_CHARACTER)
    )


def replace_symbols_with_spaces(text: Column | str) -> Column:
    """Replace each line feed, punctuation mark and symbol with a space."""
    return F.regexp_replace(text, r"[^\p{L}\p{N}_\p{IsWhite_Space}]|\n", " ")
