"""Mix sources to target weights using hash-threshold sampling. Uses only DataFrame functions.

Each document gets a sampling hash. A source is repeated for a whole number of epochs, and documents whose hash is below
a threshold are included once more. The threshold comes from token histograms over hash buckets, which avoids sorting
documents or shuffling their text. Hashes are independent of the budget, so a smaller mix is a subset of a larger one.
"""

import functools
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkcast.llm.tables import unique_column_name, text_or_empty
from forkcast.operators.joins import lookup_join, union_all
from forkcast.operators.ordering import add_row_numbers
from forkcast.sources.scratch import materialise_table

DRAW_BITS = 60
BUCKET_BITS = 10
QUOTA = ["source_key", "budget"]


def word_count() -> Column:
    """Count the words in `text`, splitting on ASCII whitespace."""
    return F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+"))


def weights_by_source(
    weights: Mapping[str | None, float], others: float = 0.0
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds each source's `weight` from `weights`, defaulting to `others`."""

    def add_case(cases: Column, source: str | None) -> Column:
        return cases.when(F.col("source").eqNullSafe(source), weights[source])

    weight = functools.reduce(add_case, weights, F.when(F.lit(False), None)).otherwise(
        others
    )
    return lambda sources: sources.withColumn("weight", weight)


def round_robin_weights(cycle: Sequence[float]) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that assigns the weights in `cycle` round-robin to sources in code point order, nulls last."""
    weight = F.get(F.lit(list(cycle)), (F.col("place") % len(cycle)).cast("int"))
    return (
        lambda sources: add_row_numbers(sources, [], ["source_key"], "place")
        .withColumn("weight", weight)
        .drop("place")
    )


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan. `quotas` has `source`, `budget`, `source_size`, `target`, `epochs` and `threshold`."""

    sizes: DataFrame
    quotas: DataFrame
    budgets: tuple[float, ...]
    seed: int

    def decisions(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, `taken`, `copies` and `source` per document and `budget`."""
        joined = lookup_join(self.sizes, self.quotas, ["source_key"])
        copies = F.col("epochs") + (F.col("draw") < F.col("threshold")).cast("long")
        sampled_tokens = (copies * F.col("size")).alias("taken")
        return joined.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_tokens,
            copies.alias("copies"),
            "source",
            "budget",
        )

    def apply(self, docs: DataFrame, budget: float | None = None) -> DataFrame:
        """Sample and repeat the rows of `docs` for one of the planned budgets, by default the first."""
        budget = self.budgets[0] if budget is None else budget
        if budget not in self.budgets:
            raise ValueError(
                f"The mix was planned for the budgets {self.budgets}, not for {budget}"
            )
        key_col, quota_col, copy_col = (
            unique_column_name(docs, name) for name in ("source_key", "quota", "copy")
        )
        quotas = self.quotas.filter(F.col("budget") == budget)
        quotas = quotas.select(
            F.col("source_key").alias(key_col),
            F.struct("epochs", "threshold").alias(quota_col),
        )
        copies = F.col(quota_col)["epochs"] + (
            _sampling_hash(self.seed) < F.col(quota_col)["threshold"]
        ).cast("long")
        repeated = F.explode(F.array_repeat(F.lit(True), copies.cast("int")))
        return (
            docs.withColumn(key_col, _source_key())
            .join(quotas, key_col)
            .withColumn(copy_col, repeated)
            .drop(key_col, quota_col, copy_col)
        )


def plan_mix(
    docs: DataFrame,
    assign_weights: Callable[[DataFrame], DataFrame],
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of documents (`doc_id`, `source`, `text`) for each of `budgets`, given as fractions of total tokens.

    `assign_weights` adds a `weight` column to a DataFrame with one row per source. Each budget is allocated by weight,
    with every source capped at `max_epochs` times its size and the excess redistributed to the others. A source
    deviates from its target, rounded to a whole token, by at most half of one document. `size` is a document's token
    count and defaults to its word count. The result is deterministic given the rows and `seed`.

    Null or empty text has size 0, and long text is not truncated. A null source is a separate source, and null ids get
    no special handling. Duplicate rows all count; they share a hash, so they are sampled together as one document.
    Other columns are ignored here and preserved by `MixPlan.apply`. Empty input produces an empty mix.
    """
    size = F.zeroifnull(word_count() if size is None else size).cast("long")
    key = _source_key().alias("source_key")
    sampling_hash = _sampling_hash(seed).alias("draw")
    sizes = materialise_table(
        docs.select("doc_id", "source", key, size.alias("size"), sampling_hash)
    )
    sources = materialise_table(
        assign_weights(
            sizes.groupBy("source_key", "source").agg(
                F.sum("size").alias("source_size")
            )
        )
    )
    budgets = tuple(dict.fromkeys(map(float, budgets)))
    targets = union_all(
        _allocate_token_targets(sources, budget, max_epochs) for budget in budgets
    ).withColumns(
        {
            "epochs": F.expr("bigint(round(target)) div greatest(source_size, 1)"),
            "need": F.expr("bigint(round(target)) % greatest(source_size, 1)"),
        }
    )
    thresholds = _find_sampling_thresholds(
        sizes, targets.filter("need > 0").select(*QUOTA, "need")
    )
    quotas = (
        targets.join(thresholds, QUOTA, "left").fillna({"threshold": 0}).drop("need")
    )
    return MixPlan(sizes.drop("source"), materialise_table(quotas), budgets, seed)


def _allocate_token_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by water-filling: raise the tokens per unit weight until uncapped sources absorb the excess."""
    limit = F.col("source_size") * float(max_epochs)
    weight = F.col("weight").cast("double")
    level = 0.0
    while True:
        is_capped = limit < weight * level
        remaining_tokens = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, limit).otherwise(0.0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_tokens, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumns(
                {"budget": F.lit(budget), "target": F.least(limit, weight * level)}
            )
        level = next_level


def _find_sampling_thresholds(sizes: DataFrame, remainders: DataFrame) -> DataFrame:
    """For each quota, find the hash `threshold` below which the token total is closest to `need`.

    Each pass sums tokens by the next bits of the hash, within the boundary bucket of the previous pass.
    """
    candidates = sizes.filter("size > 0").select("source_key", "size", "draw")
    resolved = []
    pending = remainders.withColumn("prefix", F.lit(0).cast("long"))
    preceding_buckets = (
        Window.partitionBy("source_key", "prefix")
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    for shift in range(DRAW_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        candidates = candidates.withColumn(
            "prefix", F.shiftright("draw", shift + BUCKET_BITS)
        )
        if resolved:
            candidates = materialise_table(
                lookup_join(candidates, pending, ["source_key", "prefix"], "left_semi")
            )
        histogram = (
            candidates.groupBy(
                "source_key", "prefix", F.shiftright("draw", shift).alias("bucket")
            )
            .agg(
                F.sum("size").alias("tokens"),
                F.min("draw").alias("lowest"),
                F.max("draw").alias("highest"),
            )
            .withColumn("before", F.zeroifnull(F.sum("tokens").over(preceding_buckets)))
        )
        quota_buckets = histogram.join(pending, ["source_key", "prefix"]).withColumn(
            "need", F.expr("need - before")
        )
        boundary = materialise_table(
            quota_buckets.filter("need >= 0 AND need < tokens")
        )
        threshold = F.col("lowest") + F.expr("2 * need > tokens").cast("long")
        resolved.append(
            boundary.filter("lowest = highest").select(
                *QUOTA, threshold.alias("threshold")
            )
        )
        pending = boundary.filter("lowest < highest").select(
            *QUOTA, "need", F.col("bucket").alias("prefix")
        )
        if pending.isEmpty():
            break
    return union_all(resolved)


def _source_key() -> Column:
    """Encode `source` as a non-null join key that preserves its sort order, with nulls last."""
    return F.concat_ws("", F.isnull("source").cast("int"), "source")


def _sampling_hash(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - DRAW_BITS
    )
