"""User-based collaborative filtering: predict a user's rating of a business from its previous reviewers.

The candidates for a prediction are the business's training rows. Rows by the same user share a similarity
and offset, so they are collapsed into one candidate with weight `n_reviews`. Each prediction is the user's
baseline plus an adjustment derived from the candidates' offsets. The `uncapped` value is also returned.
"""

import functools
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forkcast.functions.reviews import cap_prediction
from forkcast.operators import crowds
from forkcast.operators.batching import StoredBatches
from forkcast.operators.cones import ConeTree, TraversalResult
from forkcast.operators.joins import lookup_join, union_all
from forkcast.operators.ordering import add_running_totals
from forkcast.operators.ratings import compute_baselines, rating_offsets
from forkcast.operators.splits import BUSINESS_KEY, USER, VISIT_KEY, filter_train_rows
from forkcast.operators.tiles import (
    CANDIDATES_PER_TILE,
    Tile,
    Tiles,
    prune_vector_columns,
)
from forkcast.sources.scratch import materialise_table

PERCENTILE = 0.8
# Similarities are quantised to integer "levels" (9 decimals) for ranking, so floating-point error cannot break ties.
LEVELS_PER_UNIT = 10**9
# Enough bins to isolate any single level in two passes.
SEARCH_BINS = 1 << 16
# Fine bins emit nearly one row per pair, which costs far more than the cosine. Above this weight, use coarse bins.
MAX_FINE_WEIGHT = 1024
COARSE_BINS = 16
# Maximum difference between two offsets, given that each is a difference of ratings from 1 to 5.
OFFSET_SPAN = 8
# Cone tree leaf size and initial search sample size, as fractions of the candidate block size.
LEAF_SHARE = 0.25
SAMPLE_SHARE = 0.75
# Half-width of the initial bracket around the sample percentile, in standard errors.
BRACKET_ERRORS = 3
# Maximum number of candidates per review to rank with a single sort.
MAX_SORTED_CANDIDATES = 1 << 20


class VisitLayout:
    """Tiled layout of distinct user-business `visits` against their candidates in the materialised `offsets`."""

    def __init__(
        self,
        visits: DataFrame,
        offsets: DataFrame,
        block_size: int = CANDIDATES_PER_TILE,
    ):
        candidates = offsets.select(*VISIT_KEY, "n_reviews", "rating_offset")
        self._tiles = Tiles(visits, candidates, "business_id", block_size=block_size)
        self._block_size = block_size

    def kept(
        self, vectors: DataFrame, percentile: float = PERCENTILE, max_error: float = 0.0
    ) -> DataFrame:
        """For each visit with candidates, sum those above the similarity percentile into `n_kept` and `kept_offsets`."""
        tile_fn = functools.partial(_apply_percentile_rule, percentile=percentile)
        sums = self._tiles.compare(
            vectors,
            tile_fn,
            {"n_kept": "bigint", "kept_offsets": "double"},
            crowded=False,
        )
        if self._tiles.any_crowded:
            sums = sums.unionByName(
                _search_percentile_cutoffs(
                    *self._start_search(vectors, percentile), percentile, max_error
                )
            )
        return sums

    def _start_search(
        self, vectors: DataFrame, percentile: float
    ) -> tuple[ConeTree, DataFrame]:
        """Build the candidate cone tree and the targets' initial brackets for crowded businesses."""
        targets, candidates = self._tiles.crowded_members()
        users = targets.select(*USER).union(candidates.select(*USER)).distinct()
        vectors = materialise_table(
            lookup_join(prune_vector_columns(vectors), users, USER, "left_semi")
        )
        tree = ConeTree(candidates, vectors, math.ceil(self._block_size * LEAF_SHARE))
        return tree, _first_brackets(
            targets, candidates, vectors, percentile, self._block_size
        )


class Neighbourhoods(VisitLayout):
    """Tiled layout of the rows to predict against their candidates, reusable with any user vectors.

    `df` must contain city, user_id, business_id and baseline; `offsets` is the materialised output of
    `ratings.rating_offsets`. All results are exact regardless of `block_size`.
    """

    def __init__(
        self, df: DataFrame, offsets: DataFrame, block_size: int = CANDIDATES_PER_TILE
    ):
        candidate_counts = offsets.groupBy(*BUSINESS_KEY).agg(
            F.expr("sum(n_reviews) AS n_candidates")
        )
        self.rows = materialise_table(
            lookup_join(df, candidate_counts, BUSINESS_KEY, "left").fillna(
                0, ["n_candidates"]
            )
        )
        super().__init__(self.rows.select(*VISIT_KEY).distinct(), offsets, block_size)

    @classmethod
    def of_splits(
        cls, splits: DataFrame, held_out: Sequence[str] = ("test",)
    ) -> "Neighbourhoods":
        """Build neighbourhoods for the warm-start rows of the `held_out` splits, with training rows as candidates."""
        return cls(
            compute_baselines(splits, held_out),
            materialise_table(rating_offsets(filter_train_rows(splits))),
        )

    def top_neighbours(
        self, vectors: DataFrame, percentile: float = PERCENTILE, max_error: float = 0.0
    ) -> DataFrame:
        """Predict ratings from the mean offset of the `n_kept` candidates ranked above the similarity percentile.

        With `max_error`, the search for a crowded business stops early once the unresolved candidates cannot
        change a prediction by more than that many stars. All candidates are still taken into account.
        """
        return self._shifted(
            self.kept(vectors, percentile, max_error), "kept_offsets", "n_kept"
        )

    def spared_pairs(
        self, vectors: DataFrame, percentile: float = PERCENTILE
    ) -> DataFrame:
        """Count each crowded business's user pairs (`n_pairs`) and those pruned by the cone tree (`n_spared`).

        The search evaluates pruned pairs only for its sample and cone axes, or for the few targets whose
        initial bracket misses the cutoff.
        """
        target_counts, candidate_counts = (
            df.groupBy(*BUSINESS_KEY).agg(F.count("*").alias(name))
            for df, name in zip(self._tiles.crowded_members(), ("n_targets", "n_users"))
        )
        pruned = _traverse_tree(*self._start_search(vectors, percentile)).outside
        pruned_counts = pruned.groupBy(*BUSINESS_KEY).agg(
            F.expr("sum(n_users) AS n_spared")
        )
        counts = target_counts.join(candidate_counts, list(BUSINESS_KEY)).join(
            pruned_counts, list(BUSINESS_KEY), "left"
        )
        return counts.selectExpr(
            *BUSINESS_KEY,
            "n_targets * n_users AS n_pairs",
            "zeroifnull(n_spared) AS n_spared",
        )

    def weighted(self, vectors: DataFrame) -> DataFrame:
        """Predict ratings from the similarity-weighted mean offset.

        When similarities are non-negative, the sums are linear in the vectors, so the cost per prediction
        does not grow with the number of candidates.
        """
        output_types = {"weight_sum": "double", "weighted_offsets": "double"}
        sums = self._tiles.compare(
            vectors, _compute_weighted_sums, output_types, crowded=False
        )
        may_be_signed = self._tiles.any_crowded and "packed" not in vectors.columns
        if may_be_signed and not vectors.filter("array_min(weights) < 0").isEmpty():
            partial_sums = self._tiles.compare(
                vectors, _compute_weighted_sums, output_types, crowded=True
            )
            sums = sums.unionByName(
                partial_sums.groupBy(*VISIT_KEY).agg(
                    *(F.sum(name).alias(name) for name in output_types)
                )
            )
        elif self._tiles.any_crowded:
            factors = {
                "weight_sum": "n_reviews",
                "weighted_offsets": "n_reviews * rating_offset",
            }
            sums = sums.unionByName(
                crowds.compute_similarity_sums(
                    *self._tiles.crowded_members(), vectors, factors
                )
            )
        return self._shifted(sums, "weighted_offsets", "weight_sum")

    def both_rules(self, vectors: DataFrame) -> DataFrame:
        """Return `top_neighbours` with a `weighted_prediction` column, for external vectors that may be signed."""
        weighted_predictions = self.weighted(vectors).selectExpr(
            "review_id", "prediction AS weighted_prediction"
        )
        return self.top_neighbours(vectors).join(weighted_predictions, "review_id")

    def _shifted(self, sums: DataFrame, offsets: str, weight: str) -> DataFrame:
        joined = lookup_join(self.rows, sums, VISIT_KEY, "left").fillna(0, [weight])
        uncapped = F.col("baseline") + F.zeroifnull(F.try_divide(offsets, weight))
        return joined.withColumns(
            {"uncapped": uncapped, "prediction": cap_prediction(uncapped)}
        ).drop(offsets)


def rank_candidates(
    targets: DataFrame,
    train: DataFrame,
    vectors: DataFrame,
    percentile: float = PERCENTILE,
    block_size: int = CANDIDATES_PER_TILE,
) -> DataFrame:
    """Return all candidates for each review in `targets`, with their similarity and percentile rank.

    The output has one row per review-candidate pair. It is needed only to explain predictions, not to compute them.
    """
    columns = [*VISIT_KEY, "review_id"]
    tiles = Tiles(
        targets.select(*columns),
        train.select(*columns),
        "business_id",
        "review_id",
        block_size,
    )
    list_pairs = functools.partial(
        tiles.compare,
        vectors,
        _rank_pairs,
        {"similarity": "double", "level": "bigint", "pct_rank": "double"},
        of_target=["review_id"],
        of_candidate={"review_id": "candidate_review_id", "user_id": "neighbour_id"},
    )
    pairs = list_pairs(crowded=False)
    if tiles.any_crowded:
        unranked = list_pairs(crowded=True).drop("pct_rank")
        candidate_counts = tiles.crowded_members()[1].groupBy(*BUSINESS_KEY).count()
        if candidate_counts.filter(F.col("count") > MAX_SORTED_CANDIDATES).isEmpty():
            pairs = pairs.unionByName(_rank_by_sorting(unranked))
        else:
            pairs = pairs.unionByName(_rank_across_tiles(materialise_table(unranked)))
    is_kept = (F.col("pct_rank") > percentile).alias("is_kept")
    return pairs.select(
        "review_id",
        "candidate_review_id",
        "neighbour_id",
        "similarity",
        "pct_rank",
        is_kept,
    )


def _first_brackets(
    targets: DataFrame,
    candidates: DataFrame,
    vectors: DataFrame,
    percentile: float,
    block_size: int,
) -> DataFrame:
    """Estimate `low` and `high` levels that bracket each target's cutoff with high probability.

    Candidates are sampled in proportion to their weight, so high-weight candidates are always included.
    A bracket that misses the cutoff requires extra passes but does not affect correctness.
    """
    sample_size = math.ceil(block_size * SAMPLE_SHARE)
    strides = candidates.groupBy(*BUSINESS_KEY).agg(
        F.expr(f"ceil(sum(n_reviews) / {sample_size}) AS stride")
    )
    sample = (
        lookup_join(candidates, strides, BUSINESS_KEY)
        .filter("pmod(xxhash64(business_id, user_id), stride) < n_reviews")
        .selectExpr(*VISIT_KEY, "greatest(n_reviews, stride) AS n_reviews", "stride")
    )
    estimates = Tiles(targets, sample, "business_id", block_size=block_size).compare(
        vectors,
        functools.partial(_estimate_bracket, percentile=percentile),
        {"low": "bigint", "high": "bigint"},
    )
    estimates = estimates.groupBy(*VISIT_KEY).agg(
        F.expr("min(low) AS low"), F.expr("max(high) AS high")
    )
    brackets = targets.join(estimates, list(VISIT_KEY), "left").fillna(
        {"low": -LEVELS_PER_UNIT, "high": LEVELS_PER_UNIT}
    )
    return materialise_table(brackets)


def _traverse_tree(tree: ConeTree, brackets: DataFrame) -> TraversalResult:
    cosine_bounds = {
        "least": (F.col("low") - 1) / LEVELS_PER_UNIT,
        "most": (F.col("high") + 1) / LEVELS_PER_UNIT,
    }
    return tree.walk(
        brackets.withColumns(cosine_bounds).select(*VISIT_KEY, *cosine_bounds)
    )


def _search_percentile_cutoffs(
    tree: ConeTree, brackets: DataFrame, percentile: float, max_error: float
) -> DataFrame:
    """Apply the percentile rule to targets whose candidates do not fit in one tile.

    A traversal aggregates cones outside a target's bracket into overflow bins, and vectors are joined to the remaining
    leaves once. Each pass bins those leaves' candidates and narrows the bracket to the bin containing the percentile,
    until that bin is a single level or its error bound is within `max_error`. The tree is traversed again only for
    targets whose cutoff falls in an overflow bin.
    """
    results = []
    is_converged = F.expr(f"low = high OR error_bound <= {max_error}D")
    n_bins_expr = (
        f"if(weight > {MAX_FINE_WEIGHT}, {COARSE_BINS}, {SEARCH_BINS}) AS n_bins"
    )
    while not brackets.isEmpty():
        traversal = _traverse_tree(tree, brackets)
        retry_brackets = []
        vectors = traversal.leaves.stored(tree.vectors)
        brackets = brackets.withColumn("n_bins", F.lit(COARSE_BINS))
        while not brackets.isEmpty():
            boundary_bins = materialise_table(
                _find_boundary_bins(_bins(traversal, vectors, brackets), percentile)
            )
            results.append(
                boundary_bins.filter(is_converged).select(
                    *VISIT_KEY, "n_kept", "kept_offsets"
                )
            )
            retry_brackets.append(
                boundary_bins.filter(~is_converged)
                .filter("is_pool")
                .select(*VISIT_KEY, "low", "high")
            )
            brackets = (
                boundary_bins.filter(~is_converged)
                .filter("NOT is_pool")
                .selectExpr(*VISIT_KEY, "low", "high", n_bins_expr)
            )
        brackets = union_all(retry_brackets)
    return union_all(results)


def _bins(
    traversal: TraversalResult, vectors: StoredBatches, brackets: DataFrame
) -> DataFrame:
    """Bin all candidates of each target. `brackets` must lie within those used for the traversal."""
    output_types = {
        "bin": "bigint",
        "low": "bigint",
        "high": "bigint",
        "weight": "bigint",
        "offsets": "double",
    }
    bin_expr = f"if(side < 0, -1L, {SEARCH_BINS}L) AS bin"
    overflow_bins = traversal.outside.join(brackets, list(VISIT_KEY)).selectExpr(
        *VISIT_KEY, bin_expr, "low", "high", "weight", "offsets"
    )
    return traversal.leaves.compare(
        vectors, _bin_bracket, output_types, of_target=VISIT_KEY, only_targets=brackets
    ).unionByName(overflow_bins)


def _find_boundary_bins(partial_bins: DataFrame, percentile: float) -> DataFrame:
    """Find the bin containing each target's percentile, and the kept totals assuming that bin is a single level."""
    target_window = Window.partitionBy(*VISIT_KEY)
    higher_bins_window = target_window.orderBy(F.desc("bin")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    bins = (
        partial_bins.groupBy(*VISIT_KEY, "bin")
        .agg(
            F.expr("sum(weight) AS weight"),
            F.expr("sum(offsets) AS offsets"),
            # The two overflow bins cover all levels outside the bracket, in case the cutoff falls there.
            F.expr(f"min(if(bin < 0, -{LEVELS_PER_UNIT}, low)) AS low"),
            F.expr(f"max(if(bin < {SEARCH_BINS}, high, {LEVELS_PER_UNIT})) AS high"),
        )
        .withColumns(
            {
                "total": F.sum("weight").over(target_window),
                "weight_above": F.zeroifnull(F.sum("weight").over(higher_bins_window)),
                "offsets_above": F.zeroifnull(
                    F.sum("offsets").over(higher_bins_window)
                ),
            }
        )
        .withColumn("last_rank", F.expr("total - weight_above"))
    )
    is_kept = f"(last_rank - (weight - 1) / 2) / total > {percentile}D"
    contains_percentile = f"last_rank / total > {percentile}D AND (last_rank - weight) / total <= {percentile}D"
    return bins.filter(contains_percentile).selectExpr(
        *VISIT_KEY,
        "low",
        "high",
        "weight",
        f"bin IN (-1, {SEARCH_BINS}) AS is_pool",
        f"{OFFSET_SPAN} * weight / (weight_above + weight) AS error_bound",
        f"weight_above + if({is_kept}, weight, 0) AS n_kept",
        f"offsets_above + if({is_kept}, offsets, 0) AS kept_offsets",
    )


def _rank_by_sorting(pairs: DataFrame) -> DataFrame:
    """Compute each pair's percentile rank within its review, using a single shuffle."""
    rank_window = Window.partitionBy("review_id").orderBy("level")
    last_rank = F.count("*").over(
        rank_window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = F.count("*").over(
        rank_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return pairs.withColumn(
        "pct_rank", (F.rank().over(rank_window) + last_rank) / 2 / total
    )


def _rank_across_tiles(pairs: DataFrame) -> DataFrame:
    """Compute each pair's percentile rank within its review, scaling to any number of candidates."""
    tie_counts = pairs.groupBy("review_id", "level").agg(F.expr("count(*) AS n_tied"))
    totals = pairs.groupBy("review_id").agg(F.expr("count(*) AS total"))
    ranks = add_running_totals(
        tie_counts, ["review_id"], ["level"], {"last_rank": F.col("n_tied")}
    )
    ranks = lookup_join(ranks, totals, ["review_id"]).selectExpr(
        "review_id", "level", "(last_rank - (n_tied - 1) / 2) / total AS pct_rank"
    )
    return lookup_join(pairs, ranks, ["review_id", "level"])


class _TieGroups:
    """A tile's candidates grouped by target and similarity level, sorted ascending by both."""

    def __init__(self, levels: np.ndarray, weights: np.ndarray):
        self.order = np.argsort(levels, axis=1)
        sorted_levels = np.take_along_axis(levels, self.order, axis=1)
        is_group_start = np.ones(levels.shape, bool)
        is_group_start[:, 1:] = sorted_levels[:, 1:] != sorted_levels[:, :-1]
        self._starts = np.flatnonzero(is_group_start)
        self.target = self._starts // levels.shape[1]
        self.level = sorted_levels.ravel()[self._starts]
        self.weight = self.sum(weights)
        self.total = weights.sum()
        self.last_rank = np.cumsum(self.weight) - self.target * self.total
        self.pct_rank = (self.last_rank - (self.weight - 1) / 2) / self.total

    def sum(self, candidate_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(candidate_values[self.order].ravel(), self._starts)


def _quantise_similarities(tile: Tile) -> np.ndarray:
    return np.rint(tile.similarities * LEVELS_PER_UNIT).astype(np.int32)


def _apply_percentile_rule(tile: Tile, percentile: float) -> dict[str, np.ndarray]:
    """Sum the weights and weighted offsets of each target's candidates above the percentile, within one tile."""
    weights = tile.candidates["n_reviews"]
    ties = _TieGroups(_quantise_similarities(tile), weights)
    is_kept = ties.pct_rank > percentile
    return {
        "target": np.arange(len(tile.similarities)),
        "n_kept": np.bincount(ties.target, is_kept * ties.weight),
        "kept_offsets": np.bincount(
            ties.target, is_kept * ties.sum(weights * tile.candidates["rating_offset"])
        ),
    }


def _estimate_bracket(tile: Tile, percentile: float) -> dict[str, np.ndarray]:
    """Estimate lower and upper bounds on each target's percentile level from a sample of candidates."""
    ties = _TieGroups(_quantise_similarities(tile), tile.candidates["n_reviews"])
    targets = np.arange(len(tile.similarities))
    std_error = math.sqrt(
        max(percentile * (1 - percentile), 0)
        * ties.total
        * (tile.candidates["stride"][0] - 1)
    )
    ranks = np.clip(
        percentile * ties.total + np.array([-1, 1]) * (BRACKET_ERRORS * std_error + 1),
        1,
        ties.total,
    )
    low, high = (
        ties.level[np.searchsorted(np.cumsum(ties.weight), targets * ties.total + rank)]
        for rank in ranks
    )
    return {"target": targets, "low": low, "high": high}


def _bin_bracket(tile: Tile) -> dict[str, np.ndarray]:
    """Aggregate levels, weights and offsets into `n_bins` bins per target bracket, plus an overflow bin on each side."""
    weights = tile.candidates["n_reviews"]
    low = tile.targets["low"]
    high = tile.targets["high"]
    ties = _TieGroups(
        np.clip(_quantise_similarities(tile), low[:, None] - 1, high[:, None] + 1),
        weights,
    )
    n_bins = tile.targets["n_bins"][ties.target]
    bin_idx = (ties.level - low[ties.target]) * n_bins // (high - low + 1)[ties.target]
    bins = np.maximum(bin_idx * (SEARCH_BINS // n_bins), -1)
    starts = np.flatnonzero(
        np.append(True, (np.diff(ties.target) != 0) | (np.diff(bins) != 0))
    )
    return {
        "target": ties.target[starts],
        "bin": bins[starts],
        "low": ties.level[starts],
        "high": np.maximum.reduceat(ties.level, starts),
        "weight": np.add.reduceat(ties.weight, starts),
        "offsets": np.add.reduceat(
            ties.sum(weights * tile.candidates["rating_offset"]), starts
        ),
    }


def _compute_weighted_sums(tile: Tile) -> dict[str, np.ndarray]:
    weights = tile.candidates["n_reviews"]
    return {
        "target": np.arange(len(tile.similarities)),
        "weight_sum": np.abs(tile.similarities) @ weights,
        "weighted_offsets": tile.similarities
        @ (weights * tile.candidates["rating_offset"]),
    }


def _rank_pairs(tile: Tile) -> dict[str, np.ndarray]:
    ties = _TieGroups(
        _quantise_similarities(tile), np.ones(tile.similarities.shape[1], np.int64)
    )
    return {
        "target": np.repeat(ties.target, ties.weight),
        "candidate": ties.order.ravel(),
        "similarity": np.take_along_axis(tile.similarities, ties.order, axis=1).ravel(),
        "level": np.repeat(ties.level, ties.weight),
        "pct_rank": np.repeat(ties.pct_rank, ties.weight),
    }
