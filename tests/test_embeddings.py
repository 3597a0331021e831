import collections

import numpy as np
import pytest

from forkcast import Inputs
from forkcast.functions import text
from forkcast.operators import blocks, contexts, embeddings
from forkcast.operators.splits import filter_train_rows
from forkcast.plans import profiles, profiles_sql
from forkcast.plans.shared import load_splits
from tests.support import (
    assert_same_rows,
    query_inputs,
    make_topic_reviews,
    normalise_rows,
)


@pytest.mark.parametrize(
    "wave_terms", [10**9, 10_000], ids=["one wave", "several waves"]
)
def test_word_vectors_cluster_by_topic(spark, monkeypatch, wave_terms):
    monkeypatch.setattr(blocks, "MIN_WAVE_TERMS", wave_terms)
    settings = embeddings.EmbeddingSettings(size=16, window=5, downsampling=1)
    words = embeddings.word_vectors(make_topic_reviews(spark), settings).toPandas()
    vectors = normalise_rows(words.embedding)
    assert "once" in set(words.word) and np.allclose(np.linalg.norm(vectors, axis=1), 1)

    has_topic = words.word.str.contains("_").to_numpy()
    topics = words.word.str.split("_").str[0].to_numpy()[has_topic]
    cosines = vectors[has_topic] @ vectors[has_topic].T
    assert (
        cosines[topics[:, None] == topics].min()
        > cosines[topics[:, None] != topics].max()
    )


def test_joined_and_broadcast_vocabularies_give_same_vectors(spark):
    reviews = make_topic_reviews(spark)
    settings = embeddings.EmbeddingSettings(size=4, max_passes=2)
    joined = embeddings.word_vectors(reviews, settings, max_broadcast=0)
    assert_same_rows(joined, embeddings.word_vectors(reviews, settings), tolerance=1e-4)


@pytest.mark.parametrize(
    "source, sql",
    [
        ("text", profiles_sql.USER_TEXT_PROFILES),
        ("categories", profiles_sql.USER_CATEGORY_PROFILES),
    ],
    ids=["text", "categories"],
)
def test_chunked_training_counts_every_profile_token(
    spark, odd_dir, monkeypatch, source, sql
):
    monkeypatch.setattr(blocks, "PIECE_TERMS", 300)
    monkeypatch.setattr(embeddings, "PROFILE_TOKENS_PER_BLOCK", 500)
    train = filter_train_rows(load_splits(Inputs(spark, odd_dir), ["Charlotte"]))
    users = embeddings.profile_vectors(
        embeddings.build_profile_blocks(train, source)
    ).toPandas()

    full_profiles = spark.createDataFrame(query_inputs(sql, odd_dir)).where(
        "city = 'Charlotte'"
    )
    tokens_by_user = dict(
        full_profiles.select("user_id", text.social_tokens("profile")).collect()
    )
    assert dict(zip(users.user_id, users.n_tokens)) == {
        user: len(tokens) for user, tokens in tokens_by_user.items()
    }
    vectors = np.vstack(users.weights)
    assert vectors.shape[1] == 100 and np.isfinite(vectors).all()
    assert list(vectors.any(axis=1)) == list(users.n_tokens > 0)


def test_embedding_neighbours_have_high_tfidf_similarity(spark, supplied):
    users = profiles.profile_embeddings(
        spark, supplied(0.1), cities=["Scottsdale"]
    ).toPandas()
    entries = (
        query_inputs(profiles_sql.TEXT_TFIDF_PROFILES, supplied(0.1))
        .to_pandas()
        .query("city == 'Scottsdale'")
    )
    tfidf = (
        entries.pivot(index="user_id", columns="term", values="weight")
        .reindex(users.user_id)
        .fillna(0)
        .to_numpy()
    )
    tfidf_similarity = tfidf @ tfidf.T
    is_self = np.eye(len(users), dtype=bool)
    nearest = np.argsort(
        normalise_rows(users.embedding) @ normalise_rows(users.embedding).T
        - 3 * is_self
    )[:, -10:]
    assert (
        np.take_along_axis(tfidf_similarity, nearest, axis=1).mean()
        > 2 * tfidf_similarity[~is_self].mean()
    )


@pytest.mark.parametrize("reach", [1, 5, 100])
def test_context_windows_span_batch_boundaries(reach):
    doc_ids = np.repeat([0, 1, 2], [1022, 1500, 600])
    actual = []
    for offset in range(0, len(doc_ids), contexts.WORDS_PER_BATCH):
        batch_slice, is_predicted, starts, ends = contexts.get_context_batch(
            doc_ids, offset, reach
        )
        actual += zip(
            starts[is_predicted] + batch_slice.start,
            ends[is_predicted] + batch_slice.start,
        )
    bounds = [0, 1022, 2522, 3122]
    assert actual == [
        (max(i - reach, bounds[n]), min(i + reach + 1, bounds[n + 1]))
        for i, n in enumerate(doc_ids)
    ]


def test_identical_profiles_get_identical_vectors_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "PROFILE_TOKENS_PER_BLOCK", 500)
    reviews = (
        make_topic_reviews(spark)
        .where("review_id BETWEEN 1 AND 40")
        .selectExpr("*", "explode(array(1, 2)) AS twin")
    )
    train = reviews.selectExpr(
        "'Town' AS city",
        "concat(review_id, '-', twin) AS user_id",
        "review_id",
        "DATE'2014-01-01' AS review_date",
        "1 AS counts",
        "array_join(tokens, ' ') AS text",
    )
    corpus = embeddings.build_profile_blocks(train, "text")
    vectors = np.vstack(
        embeddings.profile_vectors(corpus).toPandas().sort_values("user_id").weights
    )
    assert corpus.n_blocks["Town"] > 3
    np.testing.assert_allclose(vectors[::2], vectors[1::2], atol=1e-12)


def count_training_examples(corpus, settings) -> collections.Counter:
    """Count the (user, word, full context) examples in one pass, assuming each word has a corpus frequency of 0.2."""
    examples = collections.Counter()
    for block in blocks.unpack_blocks(corpus.frame.toArrow().to_batches()):
        words, doc_ids, is_target = contexts.subsample_words(
            block, settings.chances(np.full(len(block.keys), 0.2)), seed=3
        )
        _, _, starts, ends = contexts.get_context_batch(
            doc_ids, 0, settings.window, len(doc_ids) + 1
        )
        keys = block.keys[words].tolist()
        examples.update(
            (block.id_keys[doc_ids[i]], keys[i], *keys[starts[i] : ends[i]])
            for i in is_target.nonzero()[0]
        )
    return examples


def test_chunking_long_profile_preserves_contexts(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "PROFILE_TOKENS_PER_BLOCK", 500)
    train = make_topic_reviews(spark).selectExpr(
        "'Town' AS city",
        "if(review_id % 10 = 9, string(review_id % 7), 'busy') AS user_id",
        "review_id",
        "date_add(DATE'2014-01-01', int(pmod(review_id * 37 + 20, 50))) AS review_date",
        "1 AS counts",
        "array_join(tokens, ' ') AS text",
    )
    settings = embeddings.EmbeddingSettings(size=4, downsampling=1e-2, max_passes=1)
    unchunked = embeddings.build_profile_blocks(train, "text", settings, tagged=True)
    monkeypatch.setattr(blocks, "PIECE_TERMS", 1000)
    chunked = embeddings.build_profile_blocks(train, "text", settings, tagged=True)

    sizes = np.concatenate(
        [
            block.sizes
            for block in blocks.unpack_blocks(chunked.frame.toArrow().to_batches())
        ]
    )
    assert len(sizes) > 30 and sizes.max() == 1000 + 2 * settings.margin
    expected = count_training_examples(unchunked, settings)
    assert (
        expected.total() > 5000
        and count_training_examples(chunked, settings) == expected
    )
    users = embeddings.ParagraphVectors.fit(chunked, settings).users().collect()
    assert len(users) == 8 and sum(user.n_tokens for user in users) == unchunked.n_terms
    with pytest.raises(ValueError, match="margin"):
        embeddings.ParagraphVectors.fit(chunked)
