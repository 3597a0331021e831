import collections
import math
import random

import pytest
import regex

import corpus_pipeline
from forkcast.llm import language_id, queries, stretches
from forkcast.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language_confidence,
)
from forkcast.llm.tables import read_table
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

TRAINING_ROWS = [
    (n, generate_text(n, 6, lang), lang)
    for n, lang in enumerate(["en", "en", "de", "ru"])
]


def extract_ngrams(text):
    words = [f" {word} " for word in regex.findall(r"[\p{L}\p{M}]+", text.lower())]
    ngrams = (
        word[start : start + n]
        for word in words
        for n in range(1, 5)
        for start in range(len(word) - n + 1)
    )
    return [ngram for ngram in ngrams if ngram != " "]


def plain_bayes(text):
    counts = collections.defaultdict(collections.Counter)
    n_documents = collections.Counter()
    for _, train_text, lang in TRAINING_ROWS:
        counts[lang].update(extract_ngrams(train_text))
        n_documents[lang] += 1
    vocab = set().union(*counts.values())
    joint = {
        lang: n_documents[lang]
        * math.prod(
            (freqs[ngram] + 0.5) / (freqs.total() + 0.5 * len(vocab))
            for ngram in extract_ngrams(text)
            if ngram in vocab
        )
        for lang, freqs in counts.items()
    }
    best_lang = max(joint, key=joint.get)
    return {
        "lang_pred": best_lang,
        "score": pytest.approx(joint[best_lang] / sum(joint.values()), abs=1e-4),
    }


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        with_conflicting_columns(documents(spark, [*TRAINING_ROWS, (9, "unlabelled")])),
        bucket_bits=19,
    )


@pytest.mark.parametrize("stretch_size", [1 << 21, 3])
def test_scores_match_naive_bayes_regardless_of_chunk_size(
    model, monkeypatch, stretch_size
):
    monkeypatch.setattr(stretches, "STRETCH_SIZE", stretch_size)
    texts = ["e", "IN, t!", "ge 42 an", "st-ü", "да n"]
    assert model.classify(texts).to_pylist() == [*map(plain_bayes, texts)]


def test_accuracy_on_held_out_documents(spark, supplied):
    predictions = queries.language_predictions(spark, supplied(0.01))
    rows = (
        predictions.join(read_table(spark, supplied(0.01), "documents"), "doc_id")
        .filter("held_out")
        .collect()
    )
    assert 200 < len(rows) < 300 and sum(
        row.lang_pred == row.lang for row in rows
    ) >= 0.97 * len(rows)


def test_handles_edge_case_documents(spark, model):
    mostly_german = generate_text(1, 2000) + " " + generate_text(2, 400_000, "de")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! ́"),
        (4, mostly_german, "en"),
        (None, "кода"),
        (5, "thing"),
        (5, "thing"),
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, (6, "世界")]))
    actual = identify_languages(docs, model).select("lang_pred", "score").collect()
    assert [row.lang_pred for row in actual] == [
        "und",
        "und",
        "und",
        "de",
        "ru",
        "en",
        "en",
        "en",
    ]
    assert [row.score for row in actual[:4]] == [0, 0, 0, 1] and actual[
        -1
    ].score == pytest.approx(0.5)
    filtered = filter_by_language_confidence(docs, model)
    assert filtered.columns == docs.columns and [
        row.doc_id for row in filtered.sort("doc_id").collect()
    ] == [None, 4, 5, 5]


def test_filter_drops_long_texts_in_unseen_languages_and_keeps_clean_texts(spark):
    clean = [
        (n, generate_text(n, 40 + n, lang), lang)
        for n, lang in enumerate(["en", "de"] * 40 + ["ru"] * 2)
    ]
    clean += [
        (100, generate_text(100, 3000)),
        (101, generate_text(101, 4, "de")),
        (102, generate_text(102, 300, "ru")),
    ]
    clean += [(n, *clean[1][1:]) for n in range(200, 400)]
    # Two synthetic languages: one in a known script, and one in an unseen script mixed with some known words.
    rng = random.Random(0)
    syllables = "ta ne si lo ka hu ri go an el".split()
    latin = " ".join("".join(rng.choices(syllables, k=3)) for _ in range(500))
    greek = (
        " ".join("".join(rng.choices("αβγδεικλμνο", k=5)) for _ in range(500))
        + " "
        + generate_text(0, 200)
    )
    docs = documents(spark, [*clean, (-1, latin), (-2, greek)])
    assert (
        min(
            fit_language_model(docs).classify([latin, greek]).field("score").to_pylist()
        )
        > 0.99
    )
    filtered = corpus_pipeline.filter_language(spark, docs, "unused")
    assert sorted(row.doc_id for row in filtered.collect()) == [row[0] for row in clean]


def test_ties_are_broken_alphabetically(spark):
    tied_model = fit_language_model(
        documents(
            spark, [(1, "same", "b"), (2, "same", "a"), (3, None, "a"), (4, "", "b")]
        )
    )
    assert tied_model.classify(["same"]).to_pylist() == [
        {"lang_pred": "a", "score": 0.5}
    ]


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = fit_language_model(documents(spark, []))
    assert identify_languages(documents(spark, [(1, "text")]), empty_model).first()[
        -2:
    ] == ("und", 0.0)
    filtered = filter_by_language_confidence(
        documents(spark, [(1, "text"), (2, "12"), (3, None)]), empty_model
    )
    assert [row.doc_id for row in filtered.collect()] == [1]
    assert identify_languages(documents(spark, []), model).collect() == []


def test_rejects_matrix_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_MATRIX_VALUES", 2 << 17)
    with pytest.raises(ValueError, match="More than 2 languages"):
        fit_language_model(documents(spark, TRAINING_ROWS), bucket_bits=17)


def test_reduces_bucket_count_for_many_languages(spark):
    model = fit_language_model(
        documents(spark, [(n, chr(0x4E00 + n) * 9, f"l{n}") for n in range(600)])
    )
    assert (len(model.languages), model.bucket_bits) == (600, 16)
    assert model.classify([chr(0x4E00 + 599) * 5]).field("lang_pred").to_pylist() == [
        "l599"
    ]


def test_own_fit_is_leave_one_out_log_likelihood(model):
    (_, text, lang), (_, other_text, _) = TRAINING_ROWS[:2]
    log_floor = model.log_floors[model.languages.index(lang)]
    other_counts = collections.Counter(extract_ngrams(other_text))
    [actual] = model.classify([text], [lang]).to_pylist()
    for name, counts in (
        ("own_fit", other_counts),
        ("fit", other_counts + collections.Counter(extract_ngrams(text))),
    ):
        log_likelihood = sum(
            log_floor + math.log(1 + counts[ngram] / 0.5)
            for ngram in extract_ngrams(text)
        )
        assert actual[name] * actual["size"] == pytest.approx(log_likelihood, rel=1e-5)
