"""Fill-in-the-middle (FIM; Bavarian et al., 2022): move a span of text to the end so that a model learns to infill.

Texts stay UTF-8 encoded throughout. Split points are converted between byte and code point offsets using a sparse
index of non-ASCII characters, and the parts are zero-copy views of the batch's buffer. No shuffle is required.
"""

import itertools
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.llm.tables import iter_bounded_batches, text_or_empty
from forkcast.llm.utf8_index import MultibyteCharIndex

LINE_FEED = ord("\n")
DIGITS_PER_DRAW = 8
PREFIX, MIDDLE, SUFFIX = range(3)
# Part order for each format. Every format except plain writes a sentinel before each part.
FIM_FORMATS = {
    "plain": (PREFIX, MIDDLE, SUFFIX),
    "psm": (PREFIX, SUFFIX, MIDDLE),
    "spm": (SUFFIX, PREFIX, MIDDLE),
}


@dataclass(frozen=True)
class Sentinels:
    """Tokens that mark the start of each part.

    No token may contain another or start with the ending of any token, or a split could create a spurious sentinel.
    """

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        prefixes = tuple(
            token[:length] for token in tokens for length in range(1, len(token))
        )
        is_nested = any(
            inner in outer for inner, outer in itertools.permutations(tokens, 2)
        )
        if is_nested or any(token.endswith(prefixes) for token in tokens):
            raise ValueError(
                f"The sentinels {tokens} overlap, so texts could not be restored"
            )


def apply_fill_in_middle(
    docs: DataFrame,
    unit: str = "line",
    percent: int = 100,
    spm_percent: int = 50,
    seed: int = 7,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Split `percent` of the documents (`doc_id`, `text`) at two line or character boundaries and reorder the parts.

    Returns one row per input row: `doc_id`, `n_units`, `form` (one of FIM_FORMATS; spm for `spm_percent` of the split
    documents), `prefix_chars` and `middle_chars` (in code points, null if plain) and the new `text`. A line includes
    its line feed. The split points and format derive from the SHA-256 of seed and id, so task retries are
    deterministic.

    Null text is treated as empty. Empty texts and texts containing a sentinel stay plain. Split points are sampled
    over the full length of a text, however long, and equal split points give an empty middle. Invalid UTF-8 is
    replaced with U+FFFD. A null id is hashed as an empty string, and duplicate rows get identical results. Other
    columns are ignored; empty input produces empty output.
    """
    if unit not in SPLITTERS_BY_UNIT:
        raise ValueError(
            f"Unknown unit {unit!r}; choose from {', '.join(SPLITTERS_BY_UNIT)}"
        )
    digest = F.sha2(
        F.concat(
            F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
        ),
        256,
    )
    texts = docs.select(
        "doc_id",
        F.make_valid_utf8(text_or_empty()).alias("text"),
        digest.alias("digest"),
    )
    split_draw_a, split_draw_b, fim_draw, format_draw = (
        F.conv(
            F.substring("digest", 1 + n * DIGITS_PER_DRAW, DIGITS_PER_DRAW), 16, 10
        ).cast("long")
        for n in range(4)
    )
    is_plain = (F.col("text") == "") | (fim_draw % 100 >= percent)
    for token in astuple(sentinels):
        is_plain |= F.col("text").contains(token)
    form = (
        F.when(is_plain, "plain")
        .when(format_draw % 100 < spm_percent, "spm")
        .otherwise("psm")
    )
    with_draws = texts.select(
        "doc_id",
        "text",
        form.alias("form"),
        split_draw_a.alias("one_cut"),
        split_draw_b.alias("other_cut"),
    )

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _apply_fim_to_batch(batch, unit, sentinels)
            for batch in iter_bounded_batches(batches)
        )

    id_column = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"
    schema = f"{id_column}, n_units bigint, form string, prefix_chars bigint, middle_chars bigint, text string"
    return with_draws.mapInArrow(transform, schema)


def restore_text(
    text: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the original text using only the `text` and `form` returned by `apply_fill_in_middle`."""
    tokens = astuple(sentinels)
    original = F.when(form == "plain", text)
    for name in ("psm", "spm"):
        first, second, last = FIM_FORMATS[name]
        head = F.substring_index(text, tokens[last], 1)
        text_through = {
            first: F.substring_index(head, tokens[second], 1),
            second: head,
            last: text,
        }
        parts = (
            F.substring_index(text_through[part], tokens[part], -1)
            for part in FIM_FORMATS["plain"]
        )
        original = original.when(form == name, F.concat(*parts))
    return original


def _compute_line_splits(
    data: np.ndarray, bounds: np.ndarray, index: MultibyteCharIndex, draws: np.ndarray
):
    """Return each text's line count and its two split points as byte offsets into `data`."""
    line_offsets = np.union1d(np.flatnonzero(data == LINE_FEED) + 1, bounds)
    text_offsets = np.searchsorted(line_offsets, bounds)
    return (
        np.diff(text_offsets),
        line_offsets[_sample_split_points(text_offsets, draws)],
    )


def _compute_char_splits(
    data: np.ndarray, bounds: np.ndarray, index: MultibyteCharIndex, draws: np.ndarray
):
    """Return each text's code point count and its two split points as byte offsets into `data`."""
    text_offsets = index.to_chars(bounds)
    return np.diff(text_offsets), index.to_bytes(
        _sample_split_points(text_offsets, draws)
    )


SPLITTERS_BY_UNIT = {"line": _compute_line_splits, "char": _compute_char_splits}


def _sample_split_points(text_offsets: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Return two sorted split points per text, in units from the batch start. Text n starts at `text_offsets[n]`."""
    return text_offsets[:-1, None] + np.sort(
        draws % (np.diff(text_offsets)[:, None] + 1), axis=1
    )


def _apply_fim_to_batch(
    batch: pa.RecordBatch, unit: str, sentinels: Sentinels
) -> pa.RecordBatch:
    texts = batch["text"].cast(pa.string())
    n_texts = len(batch)
    _, offsets, buffer = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + n_texts + 1
    ].astype(np.int64)
    buffer = buffer[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    data = np.frombuffer(buffer, np.uint8)

    index = MultibyteCharIndex(data)
    draws = np.column_stack([batch["one_cut"], batch["other_cut"]])
    n_units, split_points = SPLITTERS_BY_UNIT[unit](data, bounds, index, draws)
    starts = np.column_stack([bounds[:-1], split_points])
    prefix_chars, middle_chars = np.diff(index.to_chars(starts), axis=1).T

    part_bounds = pa.py_buffer(np.append(starts, bounds[-1]).astype(np.int32))
    parts = pa.StringArray.from_buffers(starts.size, part_bounds, buffer)
    tokens = pa.array(astuple(sentinels))
    orders = np.array(list(FIM_FORMATS.values()))[
        pc.index_in(batch["form"], pa.array(list(FIM_FORMATS))).to_numpy()
    ]
    is_plain = pc.equal(batch["form"], "plain")
    segments = []
    for part in orders.T:
        segments += [
            pc.if_else(is_plain, "", tokens.take(part)),
            parts.take(3 * np.arange(n_texts) + part),
        ]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_units": n_units,
            "form": batch["form"],
            "prefix_chars": pc.if_else(is_plain, None, prefix_chars),
            "middle_chars": pc.if_else(is_plain, None, middle_chars),
            "text": pc.binary_join_element_wise(*segments, ""),
        }
    )
