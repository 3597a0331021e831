"""Language identification by multinomial naive Bayes over hashed character n-grams."""

import itertools
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.llm.broadcasts import broadcast_with_code
from forkcast.llm.copies import find_duplicate_groups, text_key
from forkcast.llm.quality import IQR_PER_STDDEV
from forkcast.llm.stretches import (
    PIECE_BITS,
    TextBuffer,
    group_by_label,
    run_length_encode,
    iter_text_buffers,
)
from forkcast.llm.tables import unique_column_name, text_or_empty
from forkcast.sources.scratch import materialise_table

UNDETERMINED = "und"
LONGEST_NGRAM = 4
BUCKET_BITS = 17
MIN_BUCKET_BITS = 8
MAX_MATRIX_VALUES = 1 << 26
GAP = 0
MIN_FIT_SPREAD = 0.1
# Odd multipliers: EXTEND adds a character to an n-gram's polynomial hash, and SPREAD distributes hashes over buckets.
EXTEND = np.uint32(0x01000193)
SPREAD = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """A naive Bayes language classifier.

    `log_likelihoods` has one row per language and one column per hash bucket; buckets unseen in all languages are 0.
    `log_floors` holds each language's log-likelihood for an unseen n-gram.
    """

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    bucket_bits: int
    log_floors: np.ndarray
    smoothing: float

    def guess(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct of the predicted language, `lang_pred`, and its posterior probability, `score`.

        The result is `und` with score 0 if the text is null or has no letters, or if the model has no languages.
        Ties go to the language whose name sorts first.
        """
        broadcast_model = broadcast_with_code(spark, self)

        @F.arrow_udf("lang_pred string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            return broadcast_model.value.classify(_decode_texts(texts))

        return predict_language(text.cast("binary"))

    def classify(
        self, texts: list[str], labels: list[str | None] | None = None
    ) -> pa.StructArray:
        """Classify one batch as `guess` does, multiplying the sparse n-gram count matrix by the log-probabilities.

        With `labels`, also return each text's `size` (n-gram count), `fit` (mean n-gram log-likelihood under the
        predicted language) and `own_fit` (the same under the labelled language, if the model includes it). `own_fit`
        is leave-one-out: the text's n-grams are subtracted from the training counts, so it scores like unseen text.
        """
        predictions = np.full(len(texts), UNDETERMINED, object)
        metrics = np.zeros((4, len(texts)))
        rows = [row for row, text in enumerate(texts) if any(map(str.isalpha, text))]
        if self.languages and rows:
            language_to_index = {
                language: index for index, language in enumerate(self.languages)
            }
            label_indices = labels and np.array(
                [language_to_index.get(labels[row], 0) for row in rows]
            )
            likelihoods, (sizes, n_unseen, leave_one_out) = self._add_up(
                [texts[row] for row in rows], label_indices
            )
            log_joint = likelihoods + self.log_priors[:, None]
            predicted_indices = log_joint.argmax(axis=0)
            predictions[rows] = np.array(self.languages, object)[predicted_indices]
            fit_totals = [
                likelihoods[predicted_indices, np.arange(len(rows))]
                + n_unseen * self.log_floors[predicted_indices],
                leave_one_out,
            ]
            scores = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
            metrics[:, rows] = [scores, sizes, *fit_totals / np.maximum(sizes, 1)]
        fields = ["score"] if labels is None else ["score", "size", "fit", "own_fit"]
        columns = [pa.array(predictions, pa.string()), *metrics[: len(fields)]]
        return pa.StructArray.from_arrays(columns, names=["lang_pred", *fields])

    def _add_up(self, texts: list[str], own: np.ndarray | None) -> list[np.ndarray]:
        """Sum each text's log-likelihood under every language.

        Given `own`, the index of each text's labelled language, also compute its n-gram count, unseen n-gram count
        and leave-one-out log-likelihood under that language.
        """
        totals = np.zeros((len(self.languages) + 3, len(texts)))
        for buffer in _iter_padded_buffers(enumerate(texts)):
            packed_keys, counts = run_length_encode(
                np.sort(_hash_ngrams(buffer, self.bucket_bits))
            )
            piece_ids, keys_per_piece = run_length_encode(
                packed_keys >> self.bucket_bits
            )
            buckets, rows = (packed_keys & (1 << self.bucket_bits) - 1).astype(
                np.intp
            ), buffer.rows[piece_ids]
            bucket_weights = (weights[buckets] for weights in self.log_likelihoods)
            extra_stats = []
            if own is not None:
                label_weights = self.log_likelihoods.take(
                    np.repeat(own[rows] << self.bucket_bits, keys_per_piece) + buckets
                )
                log_floors = np.repeat(self.log_floors[own[rows]], keys_per_piece)
                is_unseen = label_weights == 0
                scaled_train_counts = np.exp(
                    np.where(is_unseen, 0, label_weights - log_floors)
                )
                extra_stats = [
                    1,
                    is_unseen,
                    log_floors
                    + np.log(
                        np.maximum(scaled_train_counts - counts / self.smoothing, 1)
                    ),
                ]
            for sums, per_ngram in zip(
                totals, itertools.chain(bucket_weights, extra_stats)
            ):
                np.add.at(
                    sums,
                    rows,
                    np.add.reduceat(
                        per_ngram * counts, np.cumsum(keys_per_piece) - keys_per_piece
                    ),
                )
        return np.split(totals, [len(self.languages)])


def fit_language_model(
    labelled: DataFrame, bucket_bits: int | None = None, smoothing: float = 0.5
) -> LanguageModel:
    """Train on the full `text` of every row with a non-null `lang`. Rows are not deduplicated.

    Counts are pre-aggregated map-side, so language skew adds no cost. The matrix is capped at MAX_MATRIX_VALUES
    values (256 MiB), which bounds the data collected and broadcast. `bucket_bits` defaults to 17, minus one for each
    doubling of the language count beyond 512. An explicit value that would exceed the cap raises ValueError.
    """
    if bucket_bits is not None and not 1 <= bucket_bits <= 32 - PIECE_BITS:
        raise ValueError(f"bucket_bits must lie in 1..{32 - PIECE_BITS}")
    labelled = labelled.filter(F.isnotnull("lang"))
    min_bits = bucket_bits or MIN_BUCKET_BITS
    max_languages = MAX_MATRIX_VALUES >> min_bits
    doc_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"More than {max_languages} languages do not fit with {min_bits} bucket bits; use fewer bits"
        )
    bucket_bits = bucket_bits or min(
        BUCKET_BITS, (MAX_MATRIX_VALUES // max(len(doc_counts), 1)).bit_length() - 1
    )
    n_buckets = 1 << bucket_bits
    language_to_index = {language: index for index, language in enumerate(doc_counts)}

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for language, texts in group_by_label(
                batch["lang"].to_pylist(), _decode_texts(batch["text"])
            ).items():
                for buffer in _iter_padded_buffers(texts):
                    bucket_counts = np.bincount(
                        _hash_ngrams(buffer, bucket_bits) & n_buckets - 1,
                        minlength=n_buckets,
                    )
                    totals[language] = totals.get(language, 0) + bucket_counts
        for language, counts in totals.items():
            seen_buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                [
                    language_to_index[language] * n_buckets + seen_buckets,
                    counts[seen_buckets],
                ],
                names=["cell", "n"],
            )

    texts = labelled.select("lang", text_or_empty().cast("binary").alias("text"))
    flat_indices, totals = (
        texts.mapInArrow(count_partition, "cell bigint, n bigint")
        .groupBy("cell")
        .sum("n")
        .toArrow()
        .columns
    )
    counts = np.zeros((len(language_to_index), n_buckets), np.float32)
    counts.ravel()[flat_indices.to_numpy()] = totals.to_numpy()
    # Buckets unseen in all languages carry no signal; smoothing them would favour the language with the least text.
    seen_buckets = counts.any(axis=0)
    smoothed = counts[:, seen_buckets] + smoothing
    language_totals = smoothed.sum(axis=1, dtype=np.float64)
    counts[:, seen_buckets] = np.log(smoothed / language_totals[:, None])
    log_floors = np.log(smoothing / np.maximum(language_totals, smoothing))
    class_counts = np.array(list(doc_counts.values()), float)
    return LanguageModel(
        tuple(language_to_index),
        np.log(class_counts / class_counts.sum()),
        counts,
        bucket_bits,
        log_floors,
        smoothing,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score`, predicted by `LanguageModel.guess` from each row's full `text` alone.

    Existing columns with those names are overwritten. Other columns and duplicate rows are preserved, and empty
    input produces empty output.
    """
    prediction_col = unique_column_name(docs, "guess")
    classified = docs.withColumn(
        prediction_col, model.guess(docs.sparkSession, F.col("text"))
    )
    return classified.withColumns(
        {name: F.col(prediction_col)[name] for name in ("lang_pred", "score")}
    ).drop(prediction_col)


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    max_stddevs_below: float = 5.0,
) -> DataFrame:
    """Keep the (`lang`, `text`) rows confidently classified as a known language, preserving all columns.

    The score must reach `min_score`, but it only compares known languages with each other. A text's fit must therefore
    also be at most `max_stddevs_below` robust standard deviations below the median for rows labelled with its predicted
    language, with a wider tolerance for shorter-than-typical texts. Languages with no baseline from
    `fit_language_baselines` are filtered on score alone.

    A model with no languages cannot assess confidence, so it drops only texts without letters.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    broadcast_model = broadcast_with_code(docs.sparkSession, model)

    @F.arrow_udf(
        "lang_pred string, score double, size double, fit double, own_fit double"
    )
    def classify_batch(texts: pa.Array, labels: pa.Array) -> pa.Array:
        return broadcast_model.value.classify(_decode_texts(texts), labels.to_pylist())

    # Materialise to shared storage before fitting baselines, so n-grams are hashed once and no text is shuffled.
    prediction_col = unique_column_name(docs, "guess")
    classified = materialise_table(
        docs.withColumn(
            prediction_col, classify_batch(F.col("text").cast("binary"), "lang")
        )
    )
    prediction = F.col(prediction_col)
    baselines = fit_language_baselines(
        classified.filter(F.col("lang").isin(*model.languages)).select(
            "lang", "text", f"{prediction_col}.*"
        )
    )
    baselines_by_index = F.lit(
        [
            list(baselines.get(language, (-np.inf, 0.0, 0.0)))
            for language in model.languages
        ]
    )
    baseline = F.get(
        baselines_by_index,
        F.array_position(F.lit(list(model.languages)), prediction["lang_pred"]).cast(
            "int"
        )
        - 1,
    )
    tolerance_factor = F.sqrt(
        F.greatest(F.try_divide(baseline[2], prediction["size"]), F.lit(1.0))
    )
    meets_baseline = (
        prediction["fit"]
        >= baseline[0] - max_stddevs_below * baseline[1] * tolerance_factor
    )
    return classified.filter(
        (prediction["lang_pred"] != UNDETERMINED)
        & (prediction["score"] >= min_score)
        & meets_baseline
    ).drop(prediction_col)


def fit_language_baselines(
    classified: DataFrame,
) -> dict[str, tuple[float, float, float]]:
    """Return the median and robust standard deviation of `own_fit`, and the median `size`, for each `lang`.

    Texts without letters are excluded. Each group from `find_duplicate_groups` counts once, so a heavily duplicated
    text cannot dominate the baseline.
    """
    deduplicated = (
        find_duplicate_groups(classified)
        .one_row_each(classified.select("lang", text_key(), "own_fit", "size"))
        .filter("size > 0")
    )
    quartiles = F.percentile(F.round("own_fit", 3), [0.25, 0.5, 0.75])
    baselines = deduplicated.groupBy("lang").agg(
        quartiles[1],
        F.greatest(
            (quartiles[2] - quartiles[0]) / IQR_PER_STDDEV, F.lit(MIN_FIT_SPREAD)
        ),
        F.exp(F.median(F.round(F.log("size"), 2))),
    )
    return {row[0]: row[1:] for row in baselines.collect()}


def _decode_texts(texts: pa.Array) -> list[str]:
    return [(data.as_py() or b"").decode(errors="replace") for data in texts]


def _iter_padded_buffers(texts) -> Iterator[TextBuffer]:
    return iter_text_buffers(texts, " " * (LONGEST_NGRAM - 1), " ")


def _hash_ngrams(buffer: TextBuffer, bucket_bits: int) -> np.ndarray:
    """Return a bit-packed (piece ID, bucket) key for each n-gram of each lower-cased word, including its boundaries."""
    code_points = np.frombuffer(buffer.symbols.encode("utf-32-le"), np.uint32)
    translation_table = np.zeros(code_points.max() + 1, np.uint32)
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    translation_table[unique_code_points] = [
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else GAP
        for c in map(chr, unique_code_points)
    ]
    symbols = translation_table[code_points]
    piece_offsets = buffer.pieces() << bucket_bits
    count_mask = buffer.counted()
    is_letter = symbols != GAP
    hashes = np.ones_like(symbols)
    is_valid = count_mask & is_letter
    packed_keys = []
    for lag in range(LONGEST_NGRAM):
        hashes = hashes * EXTEND + np.roll(symbols, lag)
        packed_keys.append(
            (piece_offsets | hashes * SPREAD >> 32 - bucket_bits)[is_valid]
        )
        if lag == 0:
            is_valid = count_mask & (is_letter | np.roll(is_letter, 1))
        else:
            is_valid = is_valid & np.roll(is_letter, lag)
    return np.concatenate(packed_keys)
