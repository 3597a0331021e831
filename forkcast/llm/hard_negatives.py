"""Mine hard negatives for contrastive training: rows with a different label that score just below an anchor's positive.

Anchors are scored against all candidates in tiles of bounded size. Each pair is encoded as a binary key that sorts by
anchor, descending score and id, and the keys are sorted during the shuffle. A single pass then opens a score window
for each positive and assigns each negative to the windows containing it, so an anchor's pairs are never buffered.

A pair outside its window's top k within a tile cannot be in the global top k. Pruning those pairs per tile does not
change the result, and limits the shuffle to a few dozen keys per anchor and tile.
"""

import itertools
import math
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.llm.integer_vectors import (
    inner_products,
    quantize_embeddings,
    to_padded_matrix,
)
from forkcast.operators.batching import with_fresh_column_ids
from forkcast.operators.ordering import top_k
from forkcast.sources.scratch import materialise_table

VALUES_PER_BLOCK = 1 << 21
MAX_SCORES_PER_BATCH = 1 << 21
# Key layout: anchor id, negated score, is-negative flag, vector id. The bias makes byte order match numeric order.
# Positives sort first on ties, so a window that includes its own positive's score opens before the tied negatives.
KEY, BIAS, ANCHOR_BYTES = ">QQ?Q", 1 << 63, 8
PAIR_SCHEMA = "anchor_id bigint, score bigint, vec_id bigint"
TRIPLET_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


@dataclass(frozen=True)
class MiningConfig:
    """Positives per anchor, negatives per positive, and the score window as percentages of the positive's score."""

    n_positives: int = 5
    n_negatives: int = 10
    low_percent: int = 30
    high_percent: int = 90

    def __post_init__(self) -> None:
        if (
            min(self.n_positives, self.n_negatives) < 1
            or not 0 <= self.low_percent < self.high_percent <= 100
        ):
            raise ValueError(
                "Both counts must be positive, and 0 <= low_percent < high_percent <= 100"
            )

    def window(self, positive_score: int) -> tuple[int, int]:
        """Return the inclusive (low, high) score bounds for negatives. If `positive_score` < 0, then low > high."""
        return (
            -(-self.low_percent * positive_score // 100),
            self.high_percent * positive_score // 100,
        )


@dataclass(frozen=True)
class _AnchorScores:
    """One anchor's scores against a tile's rows in id order, with masks for same-label and non-self rows."""

    scores: np.ndarray
    is_alike: np.ndarray
    is_other: np.ndarray
    positive_scores: list[int] | None


def mine_hard_negatives(
    anchors: DataFrame,
    candidates: DataFrame,
    config: MiningConfig = MiningConfig(),
    scale: int = 256,
    values_per_block: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Mine hard negatives from `candidates` for each of the `anchors`. Both have `vec_id`, `embedding` and `label`.

    Scores are inner products of vectors from `quantize_embeddings`, ranked descending with ties broken by smaller id.
    An anchor's positives are the top-ranked rows with the same label, excluding itself. For each positive, returns
    the top-ranked rows with a different label within its inclusive score window: `anchor_id`, `positive_id`, `rank`
    (1-based), `negative_id`, `positive_score` and `negative_score`. A positive scoring 0 gets only negatives that
    also score 0, and one scoring below 0 gets none.

    Rows with a null id, label or vector, or a null or non-finite value, are dropped, and duplicate rows count once.
    Short or empty vectors are zero-padded. Tiling ignores labels, so a frequent label or vector does not cause skew.
    Other columns are ignored; the result is empty if either input is empty.
    """
    anchors, candidates = (
        materialise_table(
            quantize_embeddings(df.filter(F.isnotnull("label")), scale, "label")
        )
        for df in (anchors, candidates)
    )
    tiles = _Tiles(anchors, candidates, values_per_block)

    def select_positives(anchor: _AnchorScores) -> np.ndarray:
        return _top_n_indices(
            np.flatnonzero(anchor.is_alike & anchor.is_other),
            anchor.scores,
            config.n_positives,
        )

    def select_negatives(anchor: _AnchorScores) -> np.ndarray:
        windows = {config.window(score) for score in anchor.positive_scores}
        eligible = np.flatnonzero(
            (anchor.scores >= min(windows)[0]) & ~anchor.is_alike & anchor.is_other
        )
        scores = anchor.scores[eligible]
        per_window = (
            eligible[(low <= scores) & (scores <= high)] for low, high in windows
        )
        return np.unique(
            np.concatenate(
                [
                    _top_n_indices(idx, anchor.scores, config.n_negatives)
                    for idx in per_window
                ]
            )
        )

    same_label = tiles.pairs(
        anchors.withColumn("positive_scores", F.lit(None).cast("array<bigint>")),
        select_positives,
    )
    positives = materialise_table(
        top_k(
            same_label, ["anchor_id"], [F.desc("score"), "vec_id"], config.n_positives
        )
    )
    scores = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list("score").alias("positive_scores")
    )
    negatives = tiles.pairs(anchors.join(scores, "vec_id"), select_negatives)
    pairs = positives.select("anchor_id", "score", F.lit(False), "vec_id").union(
        negatives.select("anchor_id", "score", F.lit(True), "vec_id")
    )

    spark = candidates.sparkSession
    keys = pairs.rdd.map(
        lambda pair: (encode_sort_key(*pair), None)
    ).repartitionAndSortWithinPartitions(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        lambda key: zlib.crc32(key[:ANCHOR_BYTES]),
    )
    triplets = keys.keys().mapPartitions(
        lambda sorted_keys: stream_triplets(sorted_keys, config)
    )
    return spark.createDataFrame(triplets, TRIPLET_SCHEMA, verifySchema=False)


def encode_sort_key(
    anchor_id: int, score: int, is_negative: bool, vec_id: int
) -> bytes:
    """Encode a pair as bytes that sort by anchor, descending score, positives before negatives, then id."""
    return struct.pack(KEY, BIAS + anchor_id, BIAS - score, is_negative, BIAS + vec_id)


def unpack_key(key: bytes) -> tuple[int, int, bool, int]:
    """Decode a key produced by `encode_sort_key`."""
    anchor_id, score, is_negative, vec_id = struct.unpack(KEY, key)
    return anchor_id - BIAS, BIAS - score, is_negative, vec_id - BIAS


@dataclass
class _ScoreWindow:
    positive_id: int
    positive_score: int
    low: int
    high: int
    n_given: int = 0


def stream_triplets(
    keys: Iterable[bytes], config: MiningConfig
) -> Iterator[tuple[int, ...]]:
    """Yield `mine_hard_negatives` rows from sorted keys, keeping only the current anchor's windows in memory."""
    for anchor_id, pairs in itertools.groupby(
        map(unpack_key, keys), lambda pair: pair[0]
    ):
        windows: list[_ScoreWindow] = []
        for _, score, is_negative, vec_id in pairs:
            if not is_negative:
                if len(windows) < config.n_positives:
                    windows.append(_ScoreWindow(vec_id, score, *config.window(score)))
                continue
            for window in windows:
                if (
                    window.low <= score <= window.high
                    and window.n_given < config.n_negatives
                ):
                    window.n_given += 1
                    yield anchor_id, window.positive_id, window.n_given, vec_id, window.positive_score, score


class _Tiles:
    """A blocked cross join. Both sides are hashed by id into blocks; a tile pairs one block from each side."""

    def __init__(
        self, anchors: DataFrame, candidates: DataFrame, values_per_block: int
    ):
        n_rows, dim = candidates.agg(F.count("*"), F.max(F.size("vector"))).first()
        self._rows, self._width = candidates, dim or 1
        self._n_anchor_blocks, self._n_row_blocks = (
            max(1, math.ceil(count * self._width / values_per_block))
            for count in (anchors.count(), n_rows)
        )

    def pairs(
        self, anchors: DataFrame, selector: Callable[[_AnchorScores], np.ndarray]
    ) -> DataFrame:
        """Pair each anchor with the rows that `selector` returns in each tile. The result follows PAIR_SCHEMA."""
        dim = self._width

        def score_tile(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
            candidates = candidates.sort_by("vec_id")
            ids = candidates["vec_id"].to_numpy()
            results = [np.empty((3, 0), np.int64)]
            for anchor_id, anchor in _iter_anchor_scores(anchors, candidates, dim):
                selected = selector(anchor)
                results.append(
                    np.array(
                        [
                            np.full(len(selected), anchor_id),
                            anchor.scores[selected],
                            ids[selected],
                        ]
                    )
                )
            return pa.table(
                list(np.hstack(results)), names=["anchor_id", "score", "vec_id"]
            )

        def replicate(
            df: DataFrame, block_col: str, n_blocks: int, other_col: str, n_other: int
        ) -> DataFrame:
            blocks = {
                block_col: f"pmod(hash(vec_id, 1), {n_blocks})",
                other_col: f"explode(sequence(0, {n_other - 1}))",
            }
            return with_fresh_column_ids(
                df.withColumns({name: F.expr(expr) for name, expr in blocks.items()})
            )

        anchor_spec = ("anchor_block", self._n_anchor_blocks)
        row_spec = ("row_block", self._n_row_blocks)
        left = replicate(anchors, *anchor_spec, *row_spec).groupBy(
            "anchor_block", "row_block"
        )
        right = replicate(self._rows, *row_spec, *anchor_spec).groupBy(
            "anchor_block", "row_block"
        )
        return left.cogroup(right).applyInArrow(score_tile, PAIR_SCHEMA)


def _iter_anchor_scores(
    anchors: pa.Table, rows: pa.Table, dim: int
) -> Iterator[tuple[int, _AnchorScores]]:
    classes = rows["label"].unique()
    ids = rows["vec_id"].to_numpy()
    labels = _encode_labels(rows["label"], classes)
    matrix = to_padded_matrix(rows["vector"], dim)
    for batch in anchors.to_batches(max(1, MAX_SCORES_PER_BATCH // max(len(rows), 1))):
        metadata = zip(
            batch["vec_id"].to_pylist(),
            _encode_labels(batch["label"], classes),
            batch["positive_scores"].to_pylist(),
        )
        products = inner_products(to_padded_matrix(batch["vector"], dim), matrix)
        for (anchor_id, label, positive_scores), scores in zip(metadata, products):
            yield anchor_id, _AnchorScores(
                scores, labels == label, ids != anchor_id, positive_scores
            )


def _encode_labels(labels: pa.Array | pa.ChunkedArray, classes: pa.Array) -> np.ndarray:
    return pc.index_in(labels, classes).fill_null(-1).to_numpy()


def _top_n_indices(indices: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    """Return the `n` highest-scoring of the ascending `indices`, with ties broken by the lower index."""
    if len(indices) > n:
        indices = indices[scores[indices] >= np.partition(scores[indices], -n)[-n]]
    return indices[np.argsort(-scores[indices], kind="stable")[:n]]
