"""Train embeddings by predicting each word from its context, over any number of blocks in parallel.

The model is continuous bag of words (CBOW) with negative sampling (Mikolov et al., 2013). Spark ML's Word2Vec would
keep the whole vocabulary in one process, fit one corpus at a time and slow down in proportion to the window size;
here a window of 100 costs the same as a window of 5.

Each block trains a local copy of its words' vectors in sequential mini-batches. Averaging the copies makes no more
progress than a single block, and summing them overshoots. Instead, each block returns sums over its mini-batches: each
vector's gradient, and the curvature shared by all vectors in a layer. These are merged with a Newton step. The merge
uses only sums, and converges as well with hundreds of small blocks as with a few large ones.
"""

import functools
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from forkcast.functions.matrices import (
    view_as_complex,
    put_rows,
    factorize_indices,
    sum_rows_by_group,
)
from forkcast.operators.blocks import Block, Blocks
from forkcast.operators.shared_passes import TrainingStep, MultiModelTrainer
from forkcast.operators.term_model import (
    TermModel,
    has_converged,
    log_pass_loss,
    generate_random_vectors,
)

WORDS_PER_BATCH = 1024
NEGATIVE_SAMPLES_PER_BATCH = 64
NEGATIVE_SAMPLING_EXPONENT = 0.75
LEARNING_RATE = 0.2
# Added to every curvature, so that rarely observed vectors take small steps.
STEP_DAMPING = 2.0
# Document vectors (tags) are initialised close to zero.
TAG_START_SCALE = 1e-3


@dataclass(frozen=True)
class EmbeddingSettings:
    """Embedding hyperparameters. Words more frequent than `downsampling` are subsampled; there is no minimum count.

    Training stops after `max_passes`, or once a pass's relative loss improvement falls below `tolerance`.
    """

    size: int = 100
    window: int = 10
    max_passes: int = 4
    tolerance: float = 0.02
    downsampling: float = 1e-4
    negatives: int = 5
    seed: int = 0
    batch_size: int = WORDS_PER_BATCH

    @property
    def margin(self) -> int:
        """The number of tokens needed to fill a window after subsampling, with failure probability below 1e-10."""
        return math.ceil((2 * self.window + 50) / self.chances(np.ones(1))[0])

    def chances(self, frequencies: np.ndarray) -> np.ndarray:
        """Return the probability that subsampling keeps each word, given its relative corpus frequency."""
        ratio = np.divide(
            self.downsampling,
            frequencies,
            out=np.zeros(len(frequencies)),
            where=frequencies > 0,
        )
        return np.minimum(np.sqrt(ratio) + ratio, 1)


def fit_embeddings(
    blocks: Blocks, settings: EmbeddingSettings, max_broadcast: int
) -> TermModel:
    """Fit a model whose vectors concatenate a word's embedding, output weights and frequency (0 for a tag)."""
    return fit_embedding_grid(blocks, [settings], max_broadcast).wide


def fit_embedding_grid(
    blocks: Blocks, grid: Sequence[EmbeddingSettings], max_broadcast: int
) -> MultiModelTrainer[EmbeddingSettings]:
    """Fit the `fit_embeddings` model for each config in `grid`, using only as many passes as the slowest one needs."""
    for config in grid:
        if blocks.margin is not None and blocks.margin < config.margin:
            raise ValueError(
                f"A window of {config.window} needs blocks with a margin of {config.margin}"
            )

    groups = set(blocks.n_blocks)
    trainer = MultiModelTrainer(
        blocks,
        {config: functools.partial(_init_vectors, settings=config) for config in grid},
        max_broadcast,
    )
    trainer.step(
        dict.fromkeys(grid, TrainingStep(_count_words, _set_frequencies, groups, 1, 1)),
        reads={},
    )

    losses: dict[EmbeddingSettings, list[float]] = {config: [] for config in grid}
    for pass_no in range(max(config.max_passes for config in grid)):
        active = [
            config
            for config in losses
            if pass_no < config.max_passes
            and not has_converged(losses[config], config.tolerance)
        ]
        if not active:
            break
        steps = {
            config: _build_training_step(config, pass_no, groups, blocks.tagged)
            for config in active
        }
        waves = trainer.sweep(steps)
        for config in active:
            wave_totals = [
                sum((totals[:2] for totals in wave[config].values()), np.zeros(2))
                for wave in waves
            ]
            losses[config].append(log_pass_loss(pass_no, wave_totals))
    return trainer


def subsample_words(
    block: Block, keep_probs: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the words kept by subsampling, their document indices and a mask of the non-margin words.

    For a given seed, sampling depends only on a word's document and position, so overlapping chunks agree on it.
    """
    doc_indices, (positions, is_owned) = block.owners, block.positions()
    keep_mask = (
        generate_random_vectors(block.id_keys[doc_indices] + positions, 1, seed)[:, 0]
        < keep_probs[block.terms]
    )
    return block.terms[keep_mask], doc_indices[keep_mask], is_owned[keep_mask]


def get_context_batch(
    doc_indices: np.ndarray, offset: int, window: int, batch_size: int = WORDS_PER_BATCH
) -> tuple[slice, np.ndarray, np.ndarray, np.ndarray]:
    """Return the word slice for the batch at `offset`, its target mask, and the start and end of each context window.

    The slice extends `window` words past both ends of the batch, so contexts are truncated only at document boundaries.
    """
    span = slice(max(offset - window, 0), offset + batch_size + window)
    doc_indices = doc_indices[span]
    positions = np.arange(len(doc_indices))
    starts = np.maximum(
        positions - window, np.searchsorted(doc_indices, doc_indices, "left")
    )
    ends = np.minimum(
        positions + window + 1, np.searchsorted(doc_indices, doc_indices, "right")
    )
    return span, (positions + span.start - offset) // batch_size == 0, starts, ends


def get_tag_indices(block: Block) -> np.ndarray:
    """Return the index of each document's tag vector in a tagged block."""
    return np.searchsorted(block.keys, block.id_keys)


def _init_vectors(keys: np.ndarray, settings: EmbeddingSettings) -> np.ndarray:
    embeddings = (
        generate_random_vectors(keys, settings.size, settings.seed) - 0.5
    ) / np.sqrt(settings.size)
    return np.hstack(
        [embeddings, np.zeros((len(keys), settings.size + 1))], dtype=np.float32
    )


def _build_training_step(
    settings: EmbeddingSettings, pass_no: int, groups: set[str], tagged: bool
) -> TrainingStep:
    train_fn = functools.partial(
        _train_block, settings=settings, pass_no=pass_no, tagged=tagged
    )
    sums_per_layer = settings.size + 1
    totals_per_layer = 1 + sums_per_layer + settings.size**2
    return TrainingStep(
        train_fn,
        _apply_newton_update,
        groups,
        2 * sums_per_layer,
        2 + 2 * totals_per_layer,
    )


def _count_words(block: Block, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    counts = np.bincount(block.without_margins().terms, minlength=len(vectors))
    return counts[:, None], counts.sum(keepdims=True)


def _set_frequencies(
    group: str, vectors: np.ndarray, counts: np.ndarray, total: np.ndarray
) -> np.ndarray:
    return np.hstack(
        [
            vectors[:, :-1] * np.where(counts > 0, 1, TAG_START_SCALE),
            counts / np.maximum(total, 1),
        ]
    )


def _sum_context_windows(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Sum the rows in each position's window [start, end), excluding the position's own row."""
    prefix_sums = np.zeros((len(rows) + 1, rows.shape[1]), rows.dtype)
    np.cumsum(view_as_complex(rows), axis=0, out=view_as_complex(prefix_sums)[1:])
    sums = prefix_sums.take(ends, axis=0)
    sums -= prefix_sums.take(starts, axis=0)
    sums -= rows
    return sums


def _sigmoid(scores: np.ndarray) -> np.ndarray:
    """Apply the sigmoid in place, overwriting `scores`."""
    scores *= 0.5
    np.tanh(scores, out=scores)
    scores *= 0.5
    scores += 0.5
    return scores


def _log_loss(errors: np.ndarray) -> float:
    """Return the total log loss. Multiplying up to four likelihoods per logarithm saves work and cannot underflow."""
    likelihoods = 1 - errors
    np.maximum(likelihoods, np.finfo(np.float32).eps, out=likelihoods)
    return -float(
        np.log(
            likelihoods.reshape(math.gcd(likelihoods.size, 4), -1).prod(axis=0)
        ).sum()
    )


class _LayerState:
    """A block's local copy of one layer (embeddings or output weights) and its accumulators for the merge.

    Each vector's curvature is approximated as a share of the layer's curvature, proportional to its `evidence`.
    """

    def __init__(self, vectors: np.ndarray):
        self._start = np.array(vectors, np.float32, order="C")
        self.vectors = self._start.copy()
        self._seen = np.ones(len(vectors), np.float32)
        self._gradients, self._drifts = np.zeros_like(self._start), np.zeros_like(
            self._start
        )
        self.evidence = np.zeros((len(vectors), 1), np.float32)
        self.curvature = np.zeros((vectors.shape[1], vectors.shape[1]))

    def bend(self, other_vectors: np.ndarray, errors: np.ndarray) -> None:
        """Accumulate curvature from the other layer's vectors. Each error bounds the derivative of its sigmoid."""
        self.curvature += other_vectors.T @ (other_vectors * errors)

    def ascend(
        self,
        words: np.ndarray,
        gradients: np.ndarray,
        evidence: np.ndarray,
        rate: float,
    ) -> None:
        """Take an AdaGrad-style ascent step. The decaying step size keeps a batch's frequent words stable."""
        unique_words, inverse = factorize_indices(words)
        steps = sum_rows_by_group(inverse, gradients, len(unique_words))
        previous = self.vectors.take(unique_words, axis=0)
        evidence = np.bincount(inverse, evidence).astype(np.float32)[:, None]
        drifts = previous - self._start.take(unique_words, axis=0)
        drifts *= evidence
        for totals, increment in (
            (self._gradients, steps),
            (self._drifts, drifts),
            (self.evidence, evidence),
        ):
            rows = totals.take(unique_words, axis=0)
            rows += increment
            put_rows(totals, unique_words, rows)
        self._seen[unique_words] += np.vecdot(steps, steps)
        steps *= (rate / np.sqrt(self._seen[unique_words]))[:, None]
        steps += previous
        put_rows(self.vectors, unique_words, steps)

    def sums(self) -> np.ndarray:
        """Return each vector's gradient sum, extrapolated back to the initial vector, followed by its evidence."""
        mean_curvature = (self.curvature / (self.evidence.sum() or 1)).astype(
            np.float32
        )
        return np.hstack(
            [self._gradients + self._drifts @ mean_curvature, self.evidence]
        )


def _train_block(
    block: Block,
    vectors: np.ndarray,
    settings: EmbeddingSettings,
    pass_no: int,
    tagged: bool,
):
    """Train on one block. Return both layers' per-term sums, and an array of the loss, word count and layer totals."""
    rng = np.random.default_rng([settings.seed, pass_no, block.number])
    frequencies = vectors[:, -1]
    keep_probs = settings.chances(frequencies)
    all_words, doc_indices, is_owned = subsample_words(
        block, keep_probs, settings.seed * settings.max_passes + pass_no
    )
    all_tags = get_tag_indices(block)[doc_indices] if tagged else None
    # Across all blocks, words are sampled in proportion to a power of their frequency, however small each block is.
    counts = np.bincount(block.terms, minlength=len(vectors))
    noise_cdf = np.cumsum(
        counts
        * np.where(counts > 0, frequencies, 1) ** (NEGATIVE_SAMPLING_EXPONENT - 1)
    )
    input_layer, output_layer = layers = [
        _LayerState(weights) for weights in np.hsplit(vectors[:, :-1], 2)
    ]

    loss = 0.0
    rate = LEARNING_RATE / (1 + pass_no)
    neg_weight = settings.negatives / NEGATIVE_SAMPLES_PER_BATCH
    for offset in rng.permutation(np.arange(0, len(all_words), settings.batch_size)):
        # Sampling the window size gives nearby words more weight than distant ones.
        window = rng.integers(1, settings.window + 1)
        span, is_target, starts, ends = get_context_batch(
            doc_indices, offset, window, settings.batch_size
        )
        if not (is_target := is_target & is_owned[span]).any():
            continue
        words = all_words[span]
        context_weights = (1 / np.maximum(ends - starts - 1 + tagged, 1)).astype(
            np.float32
        )[:, None]
        contexts = _sum_context_windows(
            input_layer.vectors.take(words, axis=0), starts, ends
        )
        if tagged:
            contexts += input_layer.vectors.take(all_tags[span], axis=0)
        contexts *= context_weights

        # Negative samples are shared across the batch, so each is weighted as a fraction of a sample.
        negatives = np.searchsorted(
            noise_cdf, rng.random(NEGATIVE_SAMPLES_PER_BATCH) * noise_cdf[-1]
        )
        output_words = np.append(words, negatives)
        output_vectors = output_layer.vectors.take(output_words, axis=0)
        pos_vectors = output_vectors[: len(words)]
        neg_vectors = output_vectors[len(words) :]
        pos_errors = ((1 - _sigmoid(np.vecdot(contexts, pos_vectors))) * is_target)[
            :, None
        ]
        neg_errors = _sigmoid(contexts @ neg_vectors.T)
        neg_errors[~is_target] = 0
        loss += _log_loss(pos_errors) + neg_weight * _log_loss(neg_errors)
        neg_errors *= neg_weight

        errors = np.append(pos_errors, neg_errors.sum(axis=0))
        output_layer.bend(contexts, pos_errors + neg_errors.sum(axis=1, keepdims=True))
        output_grads = np.empty((len(errors), settings.size), np.float32)
        np.multiply(pos_errors, contexts, out=output_grads[: len(words)])
        output_grads[len(words) :] = -(neg_errors.T @ contexts)
        output_layer.ascend(output_words, output_grads, errors, rate)
        input_layer.bend(output_vectors, errors[:, None])
        context_grads = np.multiply(pos_errors, pos_vectors, out=pos_vectors)
        context_grads -= neg_errors @ neg_vectors
        context_grads *= context_weights
        input_layer.ascend(
            words, _sum_context_windows(context_grads, starts, ends), is_target, rate
        )
        if tagged:
            # A tag sees few draws of negative samples, so cancel out each draw's mean to avoid fitting sampling noise.
            correction = (
                neg_errors.sum(axis=1, keepdims=True)
                * context_weights
                * (neg_errors.sum(axis=0) @ neg_vectors / (neg_errors.sum() or 1))
            )
            input_layer.ascend(
                all_tags[span],
                context_grads + correction,
                is_target * context_weights[:, 0],
                rate=0.0,
            )

    sums = [layer.sums() for layer in layers]
    totals = [loss, is_owned.sum()]
    for layer, layer_sums in zip(layers, sums):
        totals += [
            layer.evidence.sum(),
            layer_sums[frequencies == 0].sum(axis=0),
            layer.curvature.ravel(),
        ]
    return np.hstack(sums), np.hstack(totals)


def _apply_newton_update(
    group: str, vectors: np.ndarray, sums: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Apply a damped Newton step to each vector. Tag gradients are centred, so words learn their common component."""
    active_rows = np.flatnonzero(sums.any(axis=1))
    merged = vectors[active_rows]
    sums = sums[active_rows]
    is_tag = vectors[active_rows, -1:] == 0
    for layer, layer_sums, layer_totals in zip(
        np.hsplit(merged[:, :-1], 2), np.hsplit(sums, 2), np.split(totals[2:], 2)
    ):
        [total_evidence], tag_sums, curvature = np.split(
            layer_totals, [1, 1 + layer_sums.shape[1]]
        )
        evidence = layer_sums[:, -1:]
        gradients = layer_sums[:, :-1] - is_tag * evidence * tag_sums[:-1] / (
            tag_sums[-1] or 1
        )
        eigenvalues, eigenvectors = np.linalg.eigh(
            curvature.reshape(layer.shape[1], -1) / (total_evidence or 1)
        )
        layer += (
            gradients
            @ eigenvectors
            / (STEP_DAMPING + evidence * np.abs(eigenvalues))
            @ eigenvectors.T
        )
    updated = vectors.copy()
    updated[active_rows] = merged
    return updated
