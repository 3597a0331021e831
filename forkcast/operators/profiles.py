"""User profiles from review texts or category lists, as strings and as TF-IDF vectors.

A user vector DataFrame has `city`, `user_id` and `weights`; sparse vectors also have `terms`. TF-IDF vectors include
`packed`, the serialised form sent to similarity tasks, so any code that modifies their weights must drop that column.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.functions import text
from forkcast.functions.packed_counts import pack_counts, term_code
from forkcast.operators.joins import bloom_semi_join, lookup_join
from forkcast.operators.ordering import add_running_totals
from forkcast.operators.splits import USER
from forkcast.sources.scratch import materialise_table

SOURCES = ("text", "categories")
REVIEWS_PER_PIECE = 2000
MIN_USERS_PER_TERM = 5
MAX_SHARE_PER_TERM = 0.8
MAX_BROADCAST_TERMS = 1 << 17


def concat_profiles(train: DataFrame, piece: Column, separator: str) -> DataFrame:
    """Concatenate the non-null `piece` values into one string per city and user, oldest review first.

    This collects all of a user's values into a single row. No model reads these strings; they all
    process individual reviews and scale to any number of reviews per user.
    """
    profile_sql = f"listagg(piece, string(X'{separator.encode().hex()}')) WITHIN GROUP (ORDER BY review_date, review_id)"
    return (
        train.withColumn("piece", piece)
        .groupBy(*USER)
        .agg(
            F.expr("count(*) AS n_reviews"),
            F.expr(f"coalesce({profile_sql}, '') AS profile"),
        )
    )


def build_profile_chunks(train: DataFrame, source: str) -> DataFrame:
    """Return rows whose `source` strings, tokenised separately, yield the tokens of the concatenated profile.

    Each row has a chunk number, `piece`. Most profiles fit in one chunk, but very active users are salted
    across several, so that a chunk always fits in a single task.
    """
    if source not in SOURCES:
        raise ValueError(
            f"Unknown profile {source!r}; choose from {', '.join(SOURCES)}"
        )
    if (
        source == "categories"
        and not train.filter(F.col(source).rlike(rf"{text.WORD_CHARACTER}\z")).isEmpty()
    ):
        train = _merge_boundary_words(train)
    return train.withColumn(
        "piece",
        F.expr(f"pmod(xxhash64(review_id), ceil(counts / {REVIEWS_PER_PIECE}))"),
    )


def count_terms(train: DataFrame, source: str, stop_words: DataFrame) -> DataFrame:
    """Compute each user's term frequencies (`tf`) over the `source` column, excluding stop words.

    Strings are repartitioned by chunk before tokenising, which shuffles far less data than the exploded
    terms would. Only the counts of users with multiple chunks need a second shuffle.
    """
    chunks = build_profile_chunks(train, source).repartition(*USER, "piece")
    occurrences = chunks.select(
        *USER, "piece", "counts", F.explode(text.terms(source)).alias("term")
    )
    term_counts = occurrences.groupBy(*occurrences.columns).agg(
        F.expr("count(*) AS tf")
    )
    stop_terms = stop_words.filter("stop_list = 'profile'").selectExpr("word AS term")
    chunk_counts = materialise_table(
        term_counts.join(stop_terms, "term", "left_anti").drop("piece")
    )

    is_single_chunk = F.col("counts") <= REVIEWS_PER_PIECE
    merged_counts = (
        chunk_counts.filter(~is_single_chunk)
        .groupBy(*USER, "term")
        .agg(F.expr("sum(tf) AS tf"))
    )
    return merged_counts.unionByName(
        chunk_counts.filter(is_single_chunk).drop("counts")
    )


def vocabulary(
    counts: DataFrame,
    train: DataFrame,
    min_users: int = MIN_USERS_PER_TERM,
    max_share: float = MAX_SHARE_PER_TERM,
) -> DataFrame:
    """Return each city's terms within the document frequency bounds, with their smoothed `idf`."""
    user_counts = train.groupBy("city").agg(
        F.expr("count(DISTINCT user_id) AS n_users")
    )
    doc_frequencies = (
        counts.groupBy("city", "term")
        .agg(F.expr("count(*) AS df"))
        .filter(F.col("df") >= min_users)
    )
    return (
        lookup_join(doc_frequencies, user_counts, ["city"])
        .filter(F.col("df") <= F.col("n_users") * max_share)
        .withColumn("idf", F.expr("ln((1 + n_users) / (1 + df)) + 1"))
    )


def build_tfidf_vectors(
    train: DataFrame, source: str, stop_words: DataFrame
) -> DataFrame:
    """Build a sparse, L2-normalised vector for each user with any vocabulary term, with raw counts as `tfs`.

    Counts are aggregated by term first, so a vector's size is bounded by the vocabulary size regardless of
    how much the user wrote.
    """
    counts = count_terms(train, source, stop_words)
    return counts_to_tfidf_vectors(counts, materialise_table(vocabulary(counts, train)))


def counts_to_tfidf_vectors(counts: DataFrame, terms: DataFrame) -> DataFrame:
    """Convert `count_terms` output to TF-IDF vectors using a `vocabulary`, which may be fitted on other users."""
    # Collect each field into its own array, all in the same order, so unused ones are pruned before the shuffle.
    array_aggs = (
        F.collect_list(field).alias(f"{field}s")
        for field in ("term", "tf", "raw", "code")
    )
    return (
        _join_vocabulary(counts, terms)
        .withColumn("raw", F.expr("tf * idf"))
        .groupBy(*USER, "n_users")
        .agg(*array_aggs, F.expr("sqrt(sum(raw * raw)) AS length"))
        .withColumn("weights", F.expr("transform(raws, raw -> raw / length)"))
        .withColumn("packed", pack_counts("n_users", "codes", "tfs"))
        .select(*USER, "terms", "tfs", "weights", "packed")
    )


def explode_tfidf(tfidf: DataFrame) -> DataFrame:
    """Explode TF-IDF vectors into one row per user and term."""
    return tfidf.selectExpr(
        *USER, "inline(arrays_zip(terms, tfs, weights)) AS (term, tf, weight)"
    )


def explode_vectors(user_vectors: DataFrame) -> DataFrame:
    """Return one row per non-zero `weight`, preserving other columns. For dense vectors, `term` is the index."""
    if "terms" in user_vectors.columns:
        explode_sql = "inline(arrays_zip(terms, weights)) AS (term, weight)"
    else:
        explode_sql = "posexplode(weights) AS (term, weight)"
    return (
        user_vectors.selectExpr("*", explode_sql)
        .drop("terms", "tfs", "weights", "packed")
        .filter("weight <> 0")
    )


def _join_vocabulary(counts: DataFrame, terms: DataFrame) -> DataFrame:
    """Inner-join term counts to the vocabulary, adding `idf`, `n_users` and `code`.

    The most frequent terms account for most rows. A bounded number of them is broadcast, so only the counts of
    rare terms are shuffled for the join, regardless of vocabulary size.
    """
    join_keys = ["city", "term"]
    encoded_terms = terms.select(
        "city", "term", "idf", "n_users", term_code().alias("code")
    )
    if terms.count() <= MAX_BROADCAST_TERMS:
        return counts.join(F.broadcast(encoded_terms), join_keys)
    encoded_terms = materialise_table(encoded_terms)
    common_terms = materialise_table(
        encoded_terms.orderBy(F.desc("code"), "city").limit(MAX_BROADCAST_TERMS)
    )
    rare_terms = materialise_table(
        encoded_terms.join(common_terms, join_keys, "left_anti")
    )
    return counts.join(F.broadcast(common_terms), join_keys).unionByName(
        lookup_join(bloom_semi_join(counts, rare_terms, "term"), rare_terms, join_keys)
    )


def _merge_boundary_words(train: DataFrame) -> DataFrame:
    """Move each category list's trailing word to the start of the next list.

    Lists are concatenated without a separator, so a word can span two. Stringified lists end in a bracket and are unaffected.
    """
    last_word = F.reverse(
        F.regexp_extract(F.reverse("categories"), rf"\A{text.WORD_CHARACTER}*", 0)
    )
    split_lists = train.select(
        *USER,
        "review_date",
        "review_id",
        "counts",
        "categories",
        last_word.alias("tail"),
    )
    split_lists = split_lists.withColumn(
        "head", F.expr("left(categories, length(categories) - length(tail))")
    )
    return (
        add_running_totals(
            split_lists,
            USER,
            ["review_date", "review_id"],
            {"n_heads": F.expr("int(head <> '')")},
        )
        .selectExpr(
            "*", "stack(2, n_heads - 1, head, n_heads, tail) AS (list_no, part)"
        )
        .filter("part <> ''")
        .groupBy(*USER, "counts", "list_no")
        .agg(
            F.expr(
                "listagg(part) WITHIN GROUP (ORDER BY review_date, review_id) AS categories"
            ),
            F.expr("max(review_date) AS review_date"),
            F.expr("max_by(review_id, struct(review_date, review_id)) AS review_id"),
        )
    )
