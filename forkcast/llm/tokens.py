"""Tokenise documents and split the token ids into chunks that fit a training sequence."""

import json
import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forkcast.functions.matrices import expand_ranges
from forkcast.llm.broadcasts import broadcast_with_code
from forkcast.llm.tables import iter_bounded_batches, text_or_empty

WORDS_AT_ONCE = 128
MAX_KNOWN_WORDS = 1 << 21
SEPARATOR = "~"
LATIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
PUNCTUATION = '!"#$%&()*+,-./:;=?'
# Pipeline of a tokenizer that lowercases, drops whitespace and never merges letters with trailing punctuation.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# A bracketed added token never spans words, and a word that contains one is neither lowercased nor split.
BRACKETED_TOKEN = re.compile(r"<[!-~]*>|\[[!-~]*\]")


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition in the `tokenizers` JSON format, and its end-of-document token id."""

    definition: str
    end_id: int
    id_type: np.dtype

    @classmethod
    def load(
        cls, file_name: str, end_id: int, folder: str | None = None
    ) -> "Vocabulary":
        """Load a tokenizer from `folder` (default: TOKENIZER_DIR). Executors get the content, so need no local file."""
        definition = Path(folder or os.environ["TOKENIZER_DIR"], file_name).read_text(
            encoding="utf-8"
        )
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(definition, end_id, np.dtype("<u2" if max_id < 1 << 16 else "<u4"))

    def is_wordwise(self) -> bool:
        """Return whether encoding word by word is guaranteed to match encoding the full text, regardless of case."""
        config = json.loads(self.definition)
        return (
            config.get("normalizer")
            == {"type": "Sequence", "normalizers": WORDWISE_NORMALIZERS}
            and config.get("pre_tokenizer")
            == {"type": "Sequence", "pretokenizers": WORDWISE_PRE_TOKENIZERS}
            and not config["model"].get("dropout")
            and all(
                BRACKETED_TOKEN.fullmatch(token["content"])
                for token in config.get("added_tokens", [])
            )
        )


def tokenize_documents(
    docs: DataFrame, vocabulary: Vocabulary, max_length: int, with_ids: bool = True
) -> DataFrame:
    """Tokenise documents (`doc_id`, `text`), append the end-of-document id, and split every `max_length` ids.

    Returns one row per chunk: `doc_id`, `piece` (0-based chunk index), `start` (token offset in the document),
    `length`, `ids_crc32` (over the ids as little-endian uint32) and, if `with_ids` is set, `ids` as bytes of the
    vocabulary's `id_type`. No tokens are dropped. Null or empty text produces only the end-of-document id.
    Each row is treated as a separate document, regardless of its id.
    """
    if max_length < 1:
        raise ValueError("max_length must be positive")
    encoder_bc = broadcast_with_code(docs.sparkSession, Encoder(vocabulary))
    id_type = vocabulary.id_type

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches):
            token_ids = [
                np.frombuffer(ids.as_buffer(), id_type)
                for ids in encoder_bc.value.encode(batch["text"])
            ]
            rows, indices = expand_ranges(
                np.zeros(len(batch), int),
                -(-np.array([*map(len, token_ids)]) // max_length),
            )
            chunks = [
                token_ids[row][start : start + max_length]
                for row, start in zip(rows, indices * max_length)
            ]
            columns = {
                "doc_id": batch["doc_id"].take(rows),
                "piece": indices.astype(np.int32),
                "start": indices * max_length,
                "length": [*map(len, chunks)],
                "ids_crc32": [*map(ids_crc32, chunks)],
            }
            yield pa.record_batch(
                columns
                | ({"ids": [chunk.tobytes() for chunk in chunks]} if with_ids else {})
            )

    id_column = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"
    schema = (
        f"{id_column}, piece int, start bigint, length bigint, ids_crc32 bigint"
        + ", ids binary" * with_ids
    )
    return docs.select(
        "doc_id", F.make_valid_utf8(text_or_empty()).alias("text")
    ).mapInArrow(tokenize_partition, schema)


def ids_crc32(ids: np.ndarray) -> int:
    """Return the unsigned CRC-32 of the ids encoded as little-endian uint32."""
    return zlib.crc32(ids.astype("<u4"))


class Encoder:
    """Batch text encoder. When broadcast, it persists for the lifetime of the Python worker.

    If the tokenizer `is_wordwise`, ids are cached per word and only cache misses are tokenised. Most words repeat, so
    this is several times faster. Other tokenizers encode each text in full.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._is_wordwise = vocabulary.is_wordwise()
        self._tokenizer = None
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids, followed by the end-of-document id, as bytes."""
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._vocabulary.definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        if self._is_wordwise:
            words = pc.ascii_split_whitespace(texts.cast(pa.string()))
            dict_encoded = words.flatten().dictionary_encode()
            parts = _split_trailing_punctuation(
                dict_encoded.dictionary
            ).dictionary_encode()
            part_ids = self._of_words(parts.dictionary).take(parts.indices)
            word_ids = pc.binary_join(
                pa.ListArray.from_arrays(np.arange(0, len(parts) + 1, 2), part_ids), b""
            )
            ids = pc.binary_join(
                pa.ListArray.from_arrays(
                    words.offsets, word_ids.take(dict_encoded.indices)
                ),
                b"",
            )
        else:
            ids = pa.array([self._whole(text.as_py()) for text in texts], pa.binary())
        return pc.binary_join_element_wise(
            ids, self._packed([self._vocabulary.end_id]), b""
        )

    def _of_words(self, words: pa.Array) -> pa.Array:
        if len(self._words) > MAX_KNOWN_WORDS:
            self._words, self._ids = self._words[:0], self._ids[:0]
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        batches = (
            misses[start : start + WORDS_AT_ONCE].to_pylist()
            for start in range(0, len(misses), WORDS_AT_ONCE)
        )
        self._ids = pa.concat_arrays(
            [
                self._ids,
                *(pa.array(self._apart(batch), pa.binary()) for batch in batches),
            ]
        )
        self._words = pa.concat_arrays([self._words, misses])
        return self._ids.take(cache_indices)

    def _apart(self, words: list[str]) -> list[bytes]:
        """Encode separator-joined words in one call, falling back to one call per word if the split is ambiguous."""
        id_type = self._vocabulary.id_type
        joined = self._whole(f" {SEPARATOR} ".join(words))
        sep_ids = np.frombuffer(self._whole(SEPARATOR), id_type)
        ends = (
            np.flatnonzero(np.frombuffer(joined, id_type) == sep_ids[:, None])
            * id_type.itemsize
        ).tolist()
        if len(sep_ids) != 1 or len(ends) != len(words) - 1:
            return [*map(self._whole, words)]
        return [
            joined[start + id_type.itemsize : end]
            for start, end in zip([-id_type.itemsize, *ends], [*ends, None])
        ]

    def _whole(self, text: str) -> bytes:
        return self._packed(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        )

    def _packed(self, ids: list[int]) -> bytes:
        return np.array(ids, self._vocabulary.id_type).tobytes()


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each Latin word into its ASCII-lowercased letters and trailing punctuation; others become (word, "")."""
    stems = pc.ascii_rtrim(words, PUNCTUATION)
    is_latin = pc.match_substring_regex(stems, LATIN_WORD)
    lowercased = pc.if_else(is_latin, pc.ascii_lower(words), words)
    lengths = pc.binary_length(words).to_numpy()
    split_points = np.where(is_latin, pc.binary_length(stems), lengths)
    offsets = np.append(
        0, np.cumsum(np.column_stack([split_points, lengths - split_points]))
    ).astype(np.int32)
    return pa.StringArray.from_buffers(
        2 * len(words), pa.py_buffer(offsets), lowercased.buffers()[2]
    )
