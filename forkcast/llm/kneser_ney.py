"""Interpolated modified Kneser-Ney language models (Chen and Goodman, 1998), one per language.

Symbols are UTF-8 bytes, so no tokenizer is needed and nothing is out of vocabulary. Each n-gram is encoded as an
integer: a leading 1, then one byte per symbol. The model is unpruned and holds every n-gram in its corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.llm.broadcasts import broadcast_with_code
from forkcast.llm.stretches import (
    PIECE_BITS,
    TextBuffer,
    group_by_label,
    run_length_encode,
    iter_text_buffers,
)
from forkcast.llm.tables import text_or_empty
from forkcast.operators.batching import with_fresh_column_ids
from forkcast.operators.joins import lookup_join
from forkcast.sources.scratch import materialise_table

# Start- and end-of-text markers. Neither byte occurs in valid UTF-8.
START, END = b"\xfe", b"\xff"
N_SYMBOLS = 256
MAX_ORDER = 6
# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
ENTRIES_PER_SHARD = 1 << 14
MAX_BROADCAST_NGRAMS = 1 << 22
BINS_PER_DOUBLING = 8
MAX_BUFFERED_COUNTS = 1 << 21
NGRAMS_PER_BLOCK = 1 << 16
MODEL_FIELDS = ("hash", "mass", "total", "spare")
# The five XXH64 prime constants.
PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)

# Partial counts for one language: (language key, n-grams, counts).
NgramCounts = tuple[int, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class NgramModel:
    """A sharded n-gram model. `shards` is a regular table with one row of hash-sorted parallel arrays per hash range.

    `mass` is an n-gram's discounted count. For a context, `total` is the summed count of its continuations and `spare`
    is the backoff mass that discounting reserves for the next lower order. `occurrences` holds the `language`, `gram`
    and count `n` of the highest-order n-grams, and is only used to choose which ones to broadcast.
    """

    shards: DataFrame
    occurrences: DataFrame
    order: int

    def score(
        self,
        docs: DataFrame,
        passthrough: Column,
        max_broadcast: int = MAX_BROADCAST_NGRAMS,
    ) -> DataFrame:
        """Score each (`lang`, `text`) row, returning `carry`, `n_symbols` and the per-symbol `log_perplexity`.

        `carry` holds the `passthrough` column, and `n_symbols` counts the text's bytes plus the end marker.

        Texts are read once and never shuffled, regardless of model size. A text's loss is the sum of its n-gram losses.
        Losses for up to `max_broadcast` of the most frequent n-grams (12 bytes each) are broadcast and summed map-side;
        the rest are fetched with a join. Scores do not depend on this limit. Languages missing from the model use a
        uniform distribution over bytes.
        """
        frequent_losses = (
            self.losses(self._most_frequent(max_broadcast)).toArrow().sort_by("hash")
        )
        order = self.order
        broadcast_losses = broadcast_with_code(
            docs.sparkSession,
            PrecomputedLosses(
                *(column.to_numpy() for column in frequent_losses.columns)
            ),
        )

        @F.arrow_udf("known_loss double, gram array<bigint>, n array<bigint>")
        def sum_known_losses(languages: pa.Array, texts: pa.Array) -> pa.Array:
            return broadcast_losses.value.add_up(languages, texts, order)

        texts = docs.select(
            passthrough.alias("carry"), _language_key(), _text_as_bytes()
        )
        row_id = F.monotonically_increasing_id()
        partial_sums = texts.select(
            "carry",
            "language",
            _n_symbols(),
            sum_known_losses("language", "text").alias("sums"),
        )
        partial_scores = materialise_table(
            partial_sums.select(
                row_id.alias("row"), "carry", "language", "n_symbols", "sums.*"
            )
        )

        rare_ngrams = partial_scores.select(
            "row", "language", F.inline(F.arrays_zip("gram", "n"))
        )
        losses = self.losses(
            materialise_table(rare_ngrams.select("language", "gram").distinct())
        )
        joined = lookup_join(
            rare_ngrams.select(
                "row", "n", F.xxhash64("language", "gram").alias("hash")
            ),
            losses,
            ["hash"],
        )
        rare_losses = materialise_table(
            joined.groupBy("row").agg(F.expr("sum(n * double(loss)) AS rare_loss"))
        )
        mean_loss = (F.col("known_loss") + F.zeroifnull("rare_loss")) / F.col(
            "n_symbols"
        )
        return partial_scores.join(rare_losses, "row", "left").select(
            "carry", "n_symbols", mean_loss.alias("log_perplexity")
        )

    def losses(self, ngrams: DataFrame) -> DataFrame:
        """Return the `hash` and `loss` (negative log-probability) of distinct highest-order (`language`, `gram`) rows.

        N-grams are hash-partitioned into blocks, and each block fetches only the model entries it needs. N-grams that
        differ only in their first two symbols share most entries, so they are assigned to the same block.
        """
        order = self.order
        n_blocks = math.ceil(ngrams.count() / NGRAMS_PER_BLOCK)
        if not n_blocks:
            return ngrams.limit(0).select(
                F.col("gram").alias("hash"), F.lit(0).cast("float").alias("loss")
            )
        suffix = F.col("gram").bitwiseAND((1 << 8 * max(order - 2, 0)) - 1)
        block_id = F.pmod(F.xxhash64("language", suffix), F.lit(n_blocks))
        blocks = ngrams.select(block_id.alias("block"), "language", "gram")

        def build_lookup_keys(block: pa.Table) -> pa.Table:
            hash_arrays = []
            for language, language_ngrams in _split_ngrams_by_language(block):
                suffixes = np.unique(
                    np.concatenate(
                        [
                            _ngram_suffix(language_ngrams, length)
                            for length in range(1, order + 1)
                        ]
                    )
                )
                hash_arrays.append(
                    _xxhash64(np.union1d(suffixes, suffixes >> 8), language)
                )
            hashes = np.concatenate(hash_arrays)
            return pa.table(
                {"block": pa.repeat(block["block"][0], len(hashes)), "hash": hashes}
            )

        def score_block(block: pa.Table, entries: pa.Table) -> pa.Table:
            index = SortedHashIndex(
                *(
                    column.to_numpy()
                    for column in entries.select(MODEL_FIELDS).sort_by("hash").columns
                )
            )
            return pa.concat_tables(
                pa.table(
                    {
                        "hash": _xxhash64(language_ngrams, language),
                        "loss": index.losses(language, language_ngrams, order),
                    }
                )
                for language, language_ngrams in _split_ngrams_by_language(block)
            )

        lookup_keys = blocks.groupBy("block").applyInArrow(
            build_lookup_keys, "block bigint, hash bigint"
        )
        block_entries = lookup_join(
            lookup_keys,
            self.shards.select(F.inline(F.arrays_zip(*MODEL_FIELDS))),
            ["hash"],
        )
        cogrouped = (
            with_fresh_column_ids(blocks)
            .groupBy("block")
            .cogroup(with_fresh_column_ids(block_entries).groupBy("block"))
        )
        return cogrouped.applyInArrow(score_block, "hash bigint, loss float")

    def _most_frequent(self, limit: int) -> DataFrame:
        """Return up to `limit` of the most frequent n-grams, using a count threshold from a histogram (< 512 bins)."""
        count_bin = F.floor(F.log2("n") * BINS_PER_DOUBLING)
        histogram = sorted(
            self.occurrences.groupBy(count_bin).count().collect(), reverse=True
        )
        n_bins = np.searchsorted(
            np.cumsum([ngram_count for _, ngram_count in histogram]),
            limit,
            side="right",
        )
        return self.occurrences.filter(
            count_bin >= histogram[n_bins - 1][0] if n_bins else F.lit(False)
        )


@dataclass(frozen=True)
class PrecomputedLosses:
    """Losses for a subset of the highest-order n-grams, sorted by hash."""

    hash: np.ndarray
    loss: np.ndarray

    def add_up(
        self, languages: pa.Array, texts: pa.Array, order: int
    ) -> pa.StructArray:
        """Sum each text's precomputed losses into `known_loss`, and list each unmatched `gram` with its count `n`."""
        known_losses = np.zeros(len(texts))
        rare_ngrams = [np.empty(0, np.int64)] * len(texts)
        for language, buffer in _iter_language_buffers(languages, texts, order):
            packed_keys = np.sort(
                (_extract_ngrams(buffer, order) << PIECE_BITS | buffer.pieces())[
                    buffer.counted()
                ]
            )
            ngrams, counts = run_length_encode(packed_keys >> PIECE_BITS)
            piece_ids = np.bitwise_and(
                packed_keys, (1 << PIECE_BITS) - 1, out=packed_keys
            )
            [losses] = _lookup_by_hash(
                self.hash, _xxhash64(ngrams, language), [self.loss], np.nan
            )
            is_rare = np.isnan(losses)
            occurrence_losses = np.repeat(np.nan_to_num(losses), counts)
            np.add.at(
                known_losses,
                buffer.rows,
                np.bincount(piece_ids, occurrence_losses, len(buffer.rows)),
            )

            source_rows = buffer.rows[piece_ids[np.repeat(is_rare, counts)]]
            sort_indices = np.argsort(source_rows, kind="stable")
            rows, sizes = run_length_encode(source_rows[sort_indices])
            for row, row_ngrams in zip(
                rows,
                np.split(
                    np.repeat(ngrams[is_rare], counts[is_rare])[sort_indices],
                    np.cumsum(sizes),
                ),
            ):
                rare_ngrams[row] = np.concatenate([rare_ngrams[row], row_ngrams])
        rare_counts = [
            (
                run_length_encode(np.sort(row_ngrams))
                if len(row_ngrams)
                else (row_ngrams, row_ngrams)
            )
            for row_ngrams in rare_ngrams
        ]
        list_columns = (
            pa.array([pair[i] for pair in rare_counts], pa.list_(pa.int64()))
            for i in range(2)
        )
        return pa.StructArray.from_arrays(
            [known_losses, *list_columns], names=["known_loss", "gram", "n"]
        )


@dataclass(frozen=True)
class SortedHashIndex:
    """A task-local index of model entries, sorted by hash for binary search."""

    hash: np.ndarray
    mass: np.ndarray
    total: np.ndarray
    spare: np.ndarray

    def losses(self, language: int, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the negative log of `probabilities` for each n-gram."""
        return -np.log(self.probabilities(language, ngrams, order)).astype(np.float32)

    def probabilities(
        self, language: int, ngrams: np.ndarray, length: int
    ) -> np.ndarray:
        """Return the conditional probability of each n-gram's last symbol given its context."""
        if length == 0:
            return np.full(len(ngrams), 1 / N_SYMBOLS)
        suffixes, inverse = np.unique(
            _ngram_suffix(ngrams, length - 1), return_inverse=True
        )
        lower_order_probs = self.probabilities(language, suffixes, length - 1)[inverse]
        [discounted_count] = _lookup_by_hash(
            self.hash, _xxhash64(ngrams, language), [self.mass]
        )
        context_total, backoff_mass = _lookup_by_hash(
            self.hash, _xxhash64(ngrams >> 8, language), [self.total, self.spare]
        )
        return np.divide(
            discounted_count + backoff_mass * lower_order_probs,
            context_total,
            out=lower_order_probs,
            where=context_total > 0,
        )


def fit_ngram_model(docs: DataFrame, order: int = 5) -> NgramModel:
    """Fit a model on all (`lang`, `text`) rows. A null `lang` is a separate language; a null `text` counts as empty."""
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie in 1..{MAX_ORDER}")
    occurrences = _count_ngrams(docs, order)
    counts = _compute_adjusted_counts(occurrences, order)
    discount = F.element_at("discounts", F.least("n", F.lit(3)).cast("int"))
    zero = F.lit(0.0)

    def build_entry(ngram: Column, *values: Column) -> Column:
        return F.struct(
            *(
                value.alias(name)
                for name, value in zip(
                    MODEL_FIELDS, [F.xxhash64("language", ngram), *values]
                )
            )
        )

    ngram_entry = build_entry(F.col("gram"), F.col("n") - discount, zero, zero)
    context_entry = build_entry(
        F.shiftright("gram", 8), zero, F.col("n").cast("double"), discount
    )
    discounts = materialise_table(_estimate_discounts(counts))
    entries = (
        lookup_join(counts, discounts, ["language", "length"])
        .select(F.inline(F.array(ngram_entry, context_entry)))
        .groupBy("hash")
        .agg(*(F.sum(name).cast("float").alias(name) for name in MODEL_FIELDS[1:]))
    )
    ngram_count = discounts.agg(F.sum("n_grams")).first()[0] or 0
    shard_bits = math.ceil(math.log2(2 + ngram_count / ENTRIES_PER_SHARD))
    sorted_entries = F.sort_array(F.collect_list(F.struct(*MODEL_FIELDS)))
    shards = entries.groupBy(F.shiftright("hash", 64 - shard_bits).alias("shard")).agg(
        sorted_entries.alias("entries")
    )
    arrays = (F.col("entries")[name].alias(name) for name in MODEL_FIELDS)
    return NgramModel(
        materialise_table(shards.select("shard", *arrays)), occurrences, order
    )


def _count_ngrams(docs: DataFrame, order: int) -> DataFrame:
    """Return the count `n` per `language` and highest-order `gram`, pre-aggregating map-side in a bounded buffer."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_counts: list[NgramCounts] = []
        for batch in batches:
            for language, buffer in _iter_language_buffers(
                batch["language"], batch["text"], order
            ):
                pending_counts.append(
                    (
                        language,
                        *run_length_encode(
                            np.sort(_extract_ngrams(buffer, order)[buffer.counted()])
                        ),
                    )
                )
                if (
                    _count_entries(pending_counts) >= MAX_BUFFERED_COUNTS
                    and _count_entries(
                        pending_counts := [*_merge_counts(pending_counts)]
                    )
                    >= MAX_BUFFERED_COUNTS // 2
                ):
                    yield from map(_counts_to_record_batch, pending_counts)
                    pending_counts = []
        yield from map(_counts_to_record_batch, _merge_counts(pending_counts))

    partial_counts = docs.select(_language_key(), _text_as_bytes()).mapInArrow(
        count_partition, "language bigint, gram bigint, n bigint"
    )
    return materialise_table(
        partial_counts.groupBy("language", "gram").agg(F.sum("n").alias("n"))
    )


def _compute_adjusted_counts(occurrences: DataFrame, order: int) -> DataFrame:
    """Return the adjusted count `n` per `language`, `length` and `gram`.

    The highest order uses raw counts. Lower orders use continuation counts: the number of distinct preceding symbols.
    """
    # Texts are left-padded, so every lower-order n-gram is a suffix of a highest-order one.
    lengths = F.explode(F.lit(list(range(1, order))).cast("array<int>"))
    suffix_template = "gram & (shiftleft(1L, 8 * ({0})) - 1) | shiftleft(1L, 8 * ({0}))"
    continuation_counts = (
        occurrences.withColumn("length", lengths)
        .select(
            "language",
            "length",
            F.expr(suffix_template.format("length + 1")).alias("gram"),
        )
        .distinct()
        .groupBy(
            "language", "length", F.expr(suffix_template.format("length")).alias("gram")
        )
        .agg(F.count("*").alias("n"))
    )
    return occurrences.withColumn("length", F.lit(order)).unionByName(
        materialise_table(continuation_counts)
    )


def _merge_counts(partial_counts: list[NgramCounts]) -> Iterator[NgramCounts]:
    for language in {part[0] for part in partial_counts}:
        ngrams, counts = np.hstack(
            [part[1:] for part in partial_counts if part[0] == language]
        )
        unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
        yield language, unique_ngrams, np.bincount(inverse, counts).astype(np.int64)


def _count_entries(partial_counts: list[NgramCounts]) -> int:
    return sum(len(ngrams) for _, ngrams, _ in partial_counts)


def _counts_to_record_batch(part: NgramCounts) -> pa.RecordBatch:
    language, ngrams, counts = part
    return pa.record_batch(
        [np.full(len(ngrams), language), ngrams, counts],
        names=["language", "gram", "n"],
    )


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate the three `discounts` per language and length from the number of n-grams with each count from 1 to 4."""
    count_of_counts = {n: F.count_if(F.col("n") == n) for n in range(1, 5)}
    ratio = F.try_divide(
        count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2]
    )
    estimates = F.array(
        *(
            n
            - (n + 1) * ratio * F.try_divide(count_of_counts[n + 1], count_of_counts[n])
            for n in range(1, 4)
        )
    )
    discounts_df = counts.groupBy("language", "length").agg(
        estimates.alias("discounts"), F.count("*").alias("n_grams")
    )
    valid_discounts = F.when(
        F.forall("discounts", lambda discount: discount > 0), F.col("discounts")
    )
    return discounts_df.withColumn(
        "discounts", F.coalesce(valid_discounts, F.lit(list(FALLBACK_DISCOUNTS)))
    )


def _language_key() -> Column:
    return F.xxhash64(F.isnull("lang"), "lang").alias("language")


def _text_as_bytes() -> Column:
    return text_or_empty().cast("binary").alias("text")


def _n_symbols() -> Column:
    return (F.octet_length("text").cast("long") + 1).alias("n_symbols")


def _iter_language_buffers(
    languages: pa.Array, texts: pa.Array, order: int
) -> Iterator[tuple[int, TextBuffer]]:
    for language, indexed_texts in group_by_label(languages.to_pylist(), texts).items():
        for buffer in iter_text_buffers(
            ((row, text.as_py()) for row, text in indexed_texts),
            START * (order - 1),
            END,
        ):
            yield language, buffer


def _split_ngrams_by_language(table: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    table = table.sort_by("language")
    languages, sizes = run_length_encode(table["language"].to_numpy())
    return zip(languages, np.split(table["gram"].to_numpy(), np.cumsum(sizes)))


def _lookup_by_hash(
    hashes: np.ndarray,
    lookup_keys: np.ndarray,
    columns: list[np.ndarray],
    default: float = 0,
) -> list[np.ndarray]:
    """Binary-search the sorted `hashes` for `lookup_keys` and return their `columns` values, or `default` if absent."""
    if not len(hashes):
        return [np.full(len(lookup_keys), float(default)) for _ in columns]
    indices = np.searchsorted(hashes, lookup_keys).clip(max=len(hashes) - 1)
    is_found = hashes[indices] == lookup_keys
    return [
        np.where(is_found, column[indices], np.float64(default)) for column in columns
    ]


def _extract_ngrams(buffer: TextBuffer, order: int) -> np.ndarray:
    """Extract the n-gram ending at each symbol, using an eight-byte sliding window."""
    windows = np.ndarray(
        len(buffer.symbols), ">i8", bytes(7) + buffer.symbols, strides=(1,)
    )
    return _ngram_suffix(windows.astype(np.int64), order)


def _ngram_suffix(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & (1 << 8 * length) - 1 | 1 << 8 * length


def _xxhash64(ngrams: np.ndarray, language: int) -> np.ndarray:
    """Reproduce Spark's `xxhash64(language, gram)`: hash each value with XXH64, seeded with the previous hash."""

    def rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
        return values << bits | values >> 64 - bits

    state = np.array([42], np.uint64)
    for values in (np.array([language], np.int64), ngrams):
        state = (
            state + PRIMES[4] + 8
            ^ rotate_left(values.view(np.uint64) * PRIMES[1], 31) * PRIMES[0]
        )
        state = rotate_left(state, 27) * PRIMES[0] + PRIMES[3]
        state = (state ^ state >> 33) * PRIMES[1]
        state = (state ^ state >> 29) * PRIMES[2]
        state ^= state >> 32
    return state.view(np.int64)
