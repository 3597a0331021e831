"""Word embeddings trained on context windows, and user embeddings as mean word vectors or paragraph vectors."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.functions import text
from forkcast.functions.matrices import from_matrix
from forkcast.functions.vectors import vector_sum
from forkcast.operators.blocks import Block, Blocks, term_key
from forkcast.operators.contexts import (
    EmbeddingSettings,
    fit_embedding_grid,
    fit_embeddings,
    get_tag_indices,
)
from forkcast.operators.profiles import build_profile_chunks
from forkcast.operators.splits import USER
from forkcast.operators.term_model import MAX_BROADCAST_BYTES
from forkcast.sources.scratch import materialise

PROFILE_TOKENS_PER_BLOCK = 200_000
PROFILES_PER_BATCH = 128
# Fraction of the mean vector to subtract, making cosines more discriminative. Kept below 1 to avoid zero vectors.
CENTRING = 0.9

PROFILE_SETTINGS = EmbeddingSettings()
CORPUS_SETTINGS = EmbeddingSettings(window=5, max_passes=100, downsampling=1e-3)


def word_vectors(
    reviews: DataFrame,
    settings: EmbeddingSettings = CORPUS_SETTINGS,
    max_broadcast: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Train an `embedding` for each distinct token. Context windows never cross review boundaries."""

    def compute_weighted_sum(vectors: np.ndarray) -> np.ndarray:
        weights = vectors[:, -1] * settings.chances(vectors[:, -1])
        return np.append(weights @ vectors[:, : settings.size], weights.sum())

    blocks = Blocks(
        reviews.selectExpr("'' AS group", "review_id AS id", "tokens AS terms"),
        in_waves=True,
    )
    model = fit_embeddings(blocks, settings, max_broadcast)
    total = model.total(compute_weighted_sum).get("", np.ones(settings.size + 1))
    scaled_mean = F.lit((CENTRING * total[:-1] / total[-1]).tolist())
    embedding = F.zip_with(
        F.slice("vector", 1, settings.size),
        scaled_mean,
        lambda value, mean: value - mean,
    )
    word_counts = (
        reviews.selectExpr("explode(tokens) AS word")
        .groupBy("word")
        .agg(F.expr("count(*) AS n_occurrences"))
    )
    words_with_vectors = word_counts.withColumn("key", term_key("word")).join(
        model.vectors(), "key"
    )
    return words_with_vectors.select(
        "word", "n_occurrences", embedding.alias("embedding")
    )


def build_profile_blocks(
    train: DataFrame,
    source: str,
    max_window_settings: EmbeddingSettings = PROFILE_SETTINGS,
    tagged: bool = False,
) -> Blocks:
    """Pack each user's ordered profile tokens into blocks for `profile_vectors`, or for paragraph vectors if `tagged`.

    Very long profiles span several blocks. All contexts are preserved for windows up to that of `max_window_settings`.
    """
    documents = _tokenise_profiles(train, source).selectExpr(
        "city AS group",
        "user_id AS id",
        "struct(review_date, review_id) AS position",
        "tokens AS terms",
    )
    return Blocks(
        materialise(documents),
        PROFILE_TOKENS_PER_BLOCK,
        margin=max_window_settings.margin,
        tagged=tagged,
    )


def profile_vectors(
    blocks: Blocks,
    settings: EmbeddingSettings = PROFILE_SETTINGS,
    max_broadcast: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return one vector per user, trained only on their city's profiles, or a zero vector if `n_tokens` is 0.

    Each is the mean of the profile's word vectors, with frequent words downweighted as in training. Unlike a
    paragraph vector, it can be aggregated across profile chunks and gives good results after only four passes.
    """
    return all_profile_vectors(blocks, [settings], max_broadcast)[settings]


def all_profile_vectors(
    blocks: Blocks,
    grid: Sequence[EmbeddingSettings],
    max_broadcast: int = MAX_BROADCAST_BYTES,
) -> dict[EmbeddingSettings, DataFrame]:
    """Compute `profile_vectors` for each configuration in `grid`, sharing passes over the blocks."""
    schema = (
        "city string, user_id string, n_tokens bigint, mass double, sums array<double>"
    )
    embedding_and_frequency_idx = {
        settings: [*range(settings.size), 2 * settings.size] for settings in grid
    }
    partial_sums = fit_embedding_grid(blocks, grid, max_broadcast).transform(
        _sum_profiles, schema, embedding_and_frequency_idx
    )
    return {
        settings: _average_chunk_vectors(df) for settings, df in partial_sums.items()
    }


@dataclass(frozen=True)
class ParagraphVectors:
    """Distributed-memory paragraph vectors (Le and Mikolov, 2014): each context includes its user's vector."""

    pieces: DataFrame
    vectors: DataFrame
    settings: EmbeddingSettings

    @classmethod
    def fit(
        cls, blocks: Blocks, settings: EmbeddingSettings = PROFILE_SETTINGS
    ) -> "ParagraphVectors":
        """Fit the model on tagged blocks from `build_profile_blocks`."""
        return cls.fit_all(blocks, [settings])[settings]

    @classmethod
    def fit_all(
        cls, blocks: Blocks, grid: Sequence[EmbeddingSettings]
    ) -> dict[EmbeddingSettings, "ParagraphVectors"]:
        """Fit a model for each configuration in `grid`, sharing passes over the blocks."""
        if not blocks.tagged:
            raise ValueError("Paragraph vectors need tagged blocks")
        model = fit_embedding_grid(blocks, grid, MAX_BROADCAST_BYTES)
        chunk_vectors = model.transform(
            _extract_paragraph_vectors,
            "city string, user_id string, n_tokens bigint, own array<double>",
        )
        return {
            settings: cls(chunk_vectors[settings], vectors, settings)
            for settings, vectors in model.vectors().items()
        }

    def users(self) -> DataFrame:
        """Return each user's paragraph vector, with the same schema as `profile_vectors`."""
        return (
            self.pieces.groupBy(*USER)
            .agg(F.expr("sum(n_tokens) AS n_tokens"), F.expr("first(own) AS own"))
            .selectExpr(
                *USER,
                "n_tokens",
                "transform(own, x -> if(n_tokens > 0, x, 0D)) AS weights",
            )
        )

    def words(self, train: DataFrame, source: str) -> DataFrame:
        """Return the `embedding` of each `word` per city, given the profiles the model was trained on."""
        words = (
            _tokenise_profiles(train, source)
            .selectExpr("city AS group", "explode(tokens) AS word")
            .distinct()
        )
        words_with_vectors = words.withColumn("key", term_key("word")).join(
            self.vectors, ["group", "key"]
        )
        return words_with_vectors.selectExpr(
            "group AS city",
            "word",
            f"slice(vector, 1, {self.settings.size}) AS embedding",
        )


def _average_chunk_vectors(pieces: DataFrame) -> DataFrame:
    return (
        pieces.groupBy(*USER)
        .agg(
            F.expr("sum(n_tokens) AS n_tokens"),
            F.expr("sum(mass) AS mass"),
            vector_sum("sums").alias("sums"),
        )
        .selectExpr(
            *USER,
            "n_tokens",
            "transform(sums, x -> if(mass > 0, x / mass, 0D)) AS weights",
        )
    )


def _tokenise_profiles(train: DataFrame, source: str) -> DataFrame:
    document = (
        text.replace_symbols_with_spaces(source) if source == "text" else F.col(source)
    )
    return build_profile_chunks(train, source).withColumn(
        "tokens", text.social_tokens(document)
    )


def _sum_profiles(
    block: Block, vectors: np.ndarray, settings: EmbeddingSettings
) -> pa.RecordBatch:
    block, keep_probs = block.without_margins(), settings.chances(vectors[:, -1])
    weighted_vectors = vectors[:, : settings.size] * keep_probs[:, None]
    sums = np.vstack(
        [
            counts @ weighted_vectors[term_idx]
            for _, term_idx, counts in block.dense_batches(PROFILES_PER_BATCH)
        ]
    )
    weight_sums = np.bincount(block.owners, keep_probs[block.terms], len(sums)).astype(
        np.float64
    )
    return pa.record_batch(
        _get_user_columns(block) | {"mass": weight_sums, "sums": from_matrix(sums)}
    )


def _extract_paragraph_vectors(
    block: Block, vectors: np.ndarray, settings: EmbeddingSettings
) -> pa.RecordBatch:
    user_vectors = from_matrix(vectors[get_tag_indices(block), : settings.size])
    return pa.record_batch(
        _get_user_columns(block.without_margins()) | {"own": user_vectors}
    )


def _get_user_columns(block: Block) -> dict:
    return {
        "city": pa.repeat(block.group, len(block.sizes)),
        "user_id": block.ids,
        "n_tokens": block.sizes,
    }
