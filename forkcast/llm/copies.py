"""Group duplicate texts so that each group counts once when training on a corpus, regardless of its row count."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.llm.components import find_connected_components
from forkcast.llm.simhash import fingerprint, find_hamming_edges
from forkcast.llm.tables import text_or_empty
from forkcast.operators.joins import bloom_semi_join, lookup_join, bloom_anti_join
from forkcast.sources.scratch import materialise_table


@dataclass(frozen=True)
class DuplicateGroups:
    """`texts` holds every distinct `text_key`; `leaders` holds each group's representative key and its `n_rows`.

    Groups are assigned by hash to fold 0 or 1, and both tables have a `fold` column.
    """

    texts: DataFrame
    leaders: DataFrame

    def one_row_each(self, df: DataFrame) -> DataFrame:
        """Deduplicate on `text_key` and keep only the row for each group's leader."""
        return df.dropDuplicates(["text_key"]).join(
            self.leaders, "text_key", "left_semi"
        )

    def one_text_each(self, docs: DataFrame) -> DataFrame:
        """Return the `lang`, `text` and `fold` of each group's leader. Only candidate duplicates are shuffled."""
        keyed = docs.select("lang", "text", text_key())
        singletons = self.leaders.filter("n_rows = 1 AND NOT is_moved")
        duplicate_keys = materialise_table(
            self.texts.select("text_key").join(singletons, "text_key", "left_anti")
        )
        deduplicated = bloom_semi_join(
            keyed, duplicate_keys, "text_key"
        ).dropDuplicates(["text_key"])
        deduplicated = deduplicated.join(
            self.leaders.select("text_key", "fold").hint("merge"), "text_key"
        )
        unique_docs = bloom_anti_join(keyed, duplicate_keys, "text_key").withColumn(
            "fold", _text_hash_fold()
        )
        return unique_docs.unionByName(deduplicated).drop("text_key")

    def with_folds(self, df: DataFrame) -> DataFrame:
        """Add `fold` to rows with `text` and `text_key`. Shuffles only texts whose fold a near-duplicate may change."""
        overrides = materialise_table(
            self.texts.filter("is_moved").select("text_key", "fold")
        )
        candidates = lookup_join(
            bloom_semi_join(df, overrides, "text_key"), overrides, ["text_key"], "left"
        )
        combined = bloom_anti_join(df, overrides, "text_key").unionByName(
            candidates, allowMissingColumns=True
        )
        return combined.withColumn("fold", F.coalesce("fold", _text_hash_fold()))


def find_duplicate_groups(docs: DataFrame, max_distance: int = 4) -> DuplicateGroups:
    """Group all (`lang`, `text`) rows as `find_simhash_groups` does, then split each group by language.

    A group's leader is its most frequent text, with ties broken by the largest key. Its fold is determined by the
    hash of its shortest text across all languages.
    """
    text = text_or_empty()
    rank = F.struct(
        F.octet_length(text).alias("size"),
        F.xxhash64(text).alias("draw"),
        _text_hash_fold().alias("fold"),
    )
    fingerprints = docs.select(
        "lang", text_key(), rank.alias("rank"), fingerprint(text).alias("node")
    )
    texts = materialise_table(fingerprints.groupBy(*fingerprints.columns).count())
    distinct = materialise_table(
        texts.select(F.col("node").alias("fingerprint")).distinct()
    )
    with_roots = lookup_join(
        texts,
        find_connected_components(find_hamming_edges(distinct, max_distance)),
        ["node"],
        "left",
    )
    with_roots = with_roots.withColumn("root", F.coalesce("root", "node"))
    assigned = lookup_join(
        with_roots,
        with_roots.groupBy("root").agg(F.min("rank")["fold"].alias("fold")),
        ["root"],
    )
    assigned = materialise_table(
        assigned.withColumn("is_moved", F.expr("fold != rank.fold")).drop(
            "rank", "node"
        )
    )
    leader = F.max(F.struct("count", "text_key", "is_moved")).alias("leader")
    leaders = assigned.groupBy("lang", "root", "fold").agg(
        leader, F.sum("count").alias("n_rows")
    )
    leaders = leaders.select(
        "lang", "fold", "n_rows", "leader.text_key", "leader.is_moved"
    )
    return DuplicateGroups(
        assigned.select("text_key", "fold", "is_moved"), materialise_table(leaders)
    )


def text_key() -> Column:
    """Return a 64-bit hash of `lang` and `text`. Null text is treated as empty."""
    return F.xxhash64(F.isnull("lang"), "lang", text_or_empty()).alias("text_key")


def _text_hash_fold() -> Column:
    return F.pmod(F.xxhash64(text_or_empty()), F.lit(2))
