"""Loaders shared across jobs for the city splits, TF-IDF vectors and topic corpus."""

import threading
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.operators import corpus, profiles, splits
from forkcast.operators.tiles import prune_vector_columns
from forkcast.sources.inputs import Inputs
from forkcast.sources.outputs import Outputs, Table
from forkcast.sources.schemas import to_ddl
from forkcast.sources.scratch import materialise, materialise_table

RAW_TABLES = ("reviews", "businesses", "reviewers")


def splits_table(outputs: Outputs) -> Table:
    """Return the stored splits table, partitioned by city and split, including upserts from later refreshes."""
    table_options = {
        "partition_by": ("city", "split"),
        "key": ["review_id"],
        "removal": "user_id IS NULL",
    }
    return outputs.table("splits", schema=to_ddl(splits.SPLIT_COLUMNS), **table_options)


def load_splits(
    inputs: Inputs, cities: Sequence[str], splits_dir: str | None = None
) -> DataFrame:
    """Load the splits for `cities`. Repeated reads are cheap as long as the `text` column is not selected.

    The splits are recomputed unless `splits_dir` points to the output directory of `prepare_city_splits`.
    """
    if splits_dir is None:
        active = splits.filter_active_user_reviews(
            inputs.reviews, inputs.businesses, inputs.reviewers, cities
        )
        return splits.build_city_splits(active, inputs.reviews)
    table = splits_table(Outputs(inputs.spark, splits_dir))
    if not table.exists():
        raise FileNotFoundError(
            f"{splits_dir} holds no splits; run prepare_city_splits first"
        )
    return table.read().filter(F.col("city").isin(*cities))


def load_tfidf(inputs: Inputs, splits_df: DataFrame, source: str) -> DataFrame:
    """Build the training users' TF-IDF vectors and materialise them for reuse."""
    return materialise(
        profiles.build_tfidf_vectors(
            splits.filter_train_rows(splits_df), source, inputs.stop_words
        )
    )


def load_packed_tfidf(inputs: Inputs, splits_df: DataFrame, source: str) -> DataFrame:
    """Build the same vectors as `load_tfidf`, keeping only the packed form needed to compute similarities."""
    vectors = profiles.build_tfidf_vectors(
        splits.filter_train_rows(splits_df), source, inputs.stop_words
    )
    return materialise_table(prune_vector_columns(vectors))


class TfidfCache:
    """Thread-safe cache of `load_tfidf` results by source, shared by models that use the same splits."""

    def __init__(self, inputs: Inputs, splits_df: DataFrame):
        self._inputs, self._prepared = inputs, splits_df
        self._loading = {source: threading.Lock() for source in profiles.SOURCES}
        self._loaded: dict[str, DataFrame] = {}

    def __call__(self, source: str) -> DataFrame:
        with self._loading[source]:
            if source not in self._loaded:
                self._loaded[source] = load_tfidf(self._inputs, self._prepared, source)
            return self._loaded[source]


def build_corpus(inputs: Inputs, city: str) -> DataFrame:
    """Build the query plan that selects the city's long restaurant reviews from the raw tables."""
    return corpus.filter_long_reviews(
        inputs.reviews, inputs.businesses, inputs.reviewers, city
    )


class Corpus:
    """A city's long restaurant reviews, tokenised once. `n_businesses` limits the businesses included to reduce cost.

    `reviews` contains `review_id`, `categories`, `tokens` and any additional `columns`.
    """

    def __init__(
        self, inputs: Inputs, city: str, *columns: str, n_businesses: int | None = None
    ):
        self._inputs = inputs
        reviews = build_corpus(inputs, city)
        if n_businesses is not None:
            reviews = corpus.filter_first_businesses(reviews, n_businesses)
        self.lemmatise = corpus.Lemmatiser(inputs.lemmas)
        self.reviews = materialise(
            self.lemmatise(reviews).select(
                "review_id", "categories", "tokens", *columns
            )
        )

    @cached_property
    def vocabulary(self) -> DataFrame:
        """The corpus vocabulary, materialised on first access."""
        return materialise_table(
            corpus.vocabulary(
                self.reviews, self._inputs.stop_words, self._inputs.lemmas
            )
        )
