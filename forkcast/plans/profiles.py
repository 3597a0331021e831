"""Jobs that build user profiles and profile vectors from the training split only.

If `splits_dir` is set, the jobs read the output of `prepare_city_splits` instead of recomputing the splits.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.functions import text
from forkcast.operators import embeddings, nmf, profiles
from forkcast.operators.splits import CITIES, filter_train_rows
from forkcast.plans.shared import load_splits, load_tfidf
from forkcast.sources.inputs import Inputs
from forkcast.sources.outputs import Outputs


def user_text_profiles(
    spark: SparkSession,
    data_dir: str,
    cities: Sequence[str] = CITIES,
    splits_dir: str | None = None,
) -> DataFrame:
    """Concatenate each user's review text per city, replacing punctuation and symbols with spaces."""
    train_df = filter_train_rows(
        load_splits(Inputs(spark, data_dir), cities, splits_dir)
    )
    return profiles.concat_profiles(
        train_df, text.replace_symbols_with_spaces("text"), " "
    )


def user_category_profiles(
    spark: SparkSession,
    data_dir: str,
    cities: Sequence[str] = CITIES,
    separator: str = "",
    splits_dir: str | None = None,
) -> DataFrame:
    """Concatenate the category lists of the restaurants each user reviewed, per city."""
    train_df = filter_train_rows(
        load_splits(Inputs(spark, data_dir), cities, splits_dir)
    )
    return profiles.concat_profiles(train_df, F.col("categories"), separator)


def profile_vocabulary(
    spark: SparkSession,
    data_dir: str,
    cities: Sequence[str] = CITIES,
    source: str = "text",
    splits_dir: str | None = None,
) -> DataFrame:
    """Return each city's profile vocabulary, filtered by minimum and maximum document frequency."""
    inputs = Inputs(spark, data_dir)
    train_df = filter_train_rows(load_splits(inputs, cities, splits_dir))
    return profiles.vocabulary(
        profiles.count_terms(train_df, source, inputs.stop_words), train_df
    )


def text_tfidf_profiles(
    spark: SparkSession,
    data_dir: str,
    cities: Sequence[str] = CITIES,
    splits_dir: str | None = None,
) -> DataFrame:
    """Return the L2-normalised TF-IDF weights of each user's review text, one row per term."""
    return _build_tfidf_entries(Inputs(spark, data_dir), cities, "text", splits_dir)


def category_tfidf_profiles(
    spark: SparkSession,
    data_dir: str,
    cities: Sequence[str] = CITIES,
    splits_dir: str | None = None,
) -> DataFrame:
    """Return the L2-normalised TF-IDF weights of each user's reviewed categories, one row per term."""
    return _build_tfidf_entries(
        Inputs(spark, data_dir), cities, "categories", splits_dir
    )


def nmf_text_factors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cities: Sequence[str] = CITIES,
    n_components: int = 100,
    splits_dir: str | None = None,
) -> DataFrame:
    """Factorise each city's text TF-IDF matrix into user and term factors with NMF. Writes `nmf_factors`."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    return _write_nmf_factors(inputs, outputs, cities, "text", n_components, splits_dir)


def nmf_category_factors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cities: Sequence[str] = CITIES,
    n_components: int = 100,
    splits_dir: str | None = None,
) -> DataFrame:
    """Factorise each city's category TF-IDF matrix with NMF. Writes `nmf_factors`."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    return _write_nmf_factors(
        inputs, outputs, cities, "categories", n_components, splits_dir
    )


def profile_embeddings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cities: Sequence[str] = CITIES,
    source: str = "text",
    vector_size: int = 100,
    window_size: int = 10,
    splits_dir: str | None = None,
) -> DataFrame:
    """Train a dense embedding for each user from the word contexts in their profile. Writes `profile_embeddings`."""
    train_df = filter_train_rows(
        load_splits(Inputs(spark, data_dir), cities, splits_dir)
    )
    settings = embeddings.EmbeddingSettings(vector_size, window_size)
    vectors = embeddings.profile_vectors(
        embeddings.build_profile_blocks(train_df, source, settings), settings
    )
    embeddings_df = vectors.withColumnRenamed("weights", "embedding")
    return Outputs(spark, output_dir).write(
        "profile_embeddings", embeddings_df, partition_by=["city"]
    )


def _build_tfidf_entries(
    inputs: Inputs, cities: Sequence[str], source: str, splits_dir: str | None = None
) -> DataFrame:
    train_df = filter_train_rows(load_splits(inputs, cities, splits_dir))
    return profiles.explode_tfidf(
        profiles.build_tfidf_vectors(train_df, source, inputs.stop_words)
    )


def _write_nmf_factors(
    inputs: Inputs,
    outputs: Outputs,
    cities: Sequence[str],
    source: str,
    n_components: int,
    splits_dir: str | None = None,
) -> DataFrame:
    splits_df = load_splits(inputs, cities, splits_dir)
    tfidf = load_tfidf(inputs, splits_df, source)
    model = nmf.factorise(nmf.weight_blocks(tfidf), nmf.NmfSettings(n_components))
    return outputs.write(
        "nmf_factors",
        model.both_sides(filter_train_rows(splits_df), tfidf),
        partition_by=["side"],
    )
