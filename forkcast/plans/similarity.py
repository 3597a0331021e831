"""Similarity search jobs for users and profile embeddings."""

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.operators import embeddings, similar
from forkcast.operators.joins import union_all
from forkcast.operators.profiles import SOURCES
from forkcast.operators.splits import CITIES, USER, filter_train_rows
from forkcast.plans.shared import load_splits, load_tfidf
from forkcast.session import run_concurrently
from forkcast.sources.inputs import Inputs
from forkcast.sources.outputs import Outputs


def most_similar_users(
    spark: SparkSession,
    data_dir: str,
    cities: Sequence[str] = CITIES,
    user_id: str | None = None,
    k: int = 10,
) -> DataFrame:
    """Return the `k` users most similar to `user_id` by text TF-IDF. Defaults to each city's lowest user id."""
    neighbours = similar.closest_users(
        _load_text_vectors(Inputs(spark, data_dir), cities), user_id, k
    )
    return neighbours.select("city", "place", "user_id", "neighbour_id", "similarity")


def approx_similar_users(
    spark: SparkSession, data_dir: str, cities: Sequence[str] = CITIES, k: int = 10
) -> DataFrame:
    """Return each user's `k` approximate nearest neighbours in the same city by text TF-IDF."""
    neighbours = similar.nearest_users(
        _load_text_vectors(Inputs(spark, data_dir), cities), k, similar.WHOLE_CITY_USERS
    )
    return neighbours.select("city", "user_id", "neighbour_id", "place", "similarity")


def similar_users_by_paragraph_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cities: Sequence[str] = CITIES,
    sources: Sequence[str] = SOURCES,
    k: int = 10,
    splits_dir: str | None = None,
) -> DataFrame:
    """Fit paragraph vectors on the users' training profiles and return each user's nearest neighbours.

    Writes `user_vectors/<profile>`, `word_vectors/<profile>` and `similar_users`. A user without tokens gets a zero
    vector and an empty neighbour list, and never appears as a neighbour.
    """
    outputs = Outputs(spark, output_dir)
    train_df = filter_train_rows(
        load_splits(Inputs(spark, data_dir), cities, splits_dir)
    )

    def build_neighbour_lists(source: str) -> DataFrame:
        model = embeddings.ParagraphVectors.fit(
            embeddings.build_profile_blocks(train_df, source, tagged=True)
        )
        users = outputs.write(f"user_vectors/{source}", model.users())
        outputs.write(f"word_vectors/{source}", model.words(train_df, source))
        neighbours = similar.nearest_users(
            users.filter("n_tokens > 0"), k, similar.WHOLE_CITY_USERS, by_recall=True
        )
        sorted_neighbours = F.expr(
            "sort_array(collect_list(struct(place, neighbour_id, similarity))) AS listed"
        )
        return users.join(
            neighbours.groupBy(*USER).agg(sorted_neighbours), list(USER), "left"
        ).selectExpr(
            "city",
            f"'{source}' AS profile",
            "user_id",
            "n_tokens",
            "weights AS embedding",
            "coalesce(listed.neighbour_id, array()) AS neighbour_ids",
            "coalesce(listed.similarity, array()) AS similarities",
        )

    results = run_concurrently(
        spark, (functools.partial(build_neighbour_lists, source) for source in sources)
    )
    return outputs.write("similar_users", union_all(results), partition_by=["city"])


def most_similar_vectors(
    spark: SparkSession,
    data_dir: str,
    query_id: int | None = None,
    k: int = 10,
    size: int = similar.EMBEDDING_SIZE,
) -> DataFrame:
    """Return the `k` stored embeddings nearest to `query_id`. Defaults to the valid embedding with the lowest id."""
    valid_df = similar.usable_embeddings(Inputs(spark, data_dir).embeddings, size)
    return similar.closest_embeddings(valid_df, query_id, k).select(
        "place", "query_id", "vec_id", "similarity"
    )


def _load_text_vectors(inputs: Inputs, cities: Sequence[str]) -> DataFrame:
    return load_tfidf(inputs, load_splits(inputs, cities), "text")
