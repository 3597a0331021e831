import pytest

from forkcast.functions import text
from forkcast.functions.categories import has_label
from forkcast.functions.reviews import split_or_reject_reason
from forkcast.operators import bayes, corpus
from forkcast.sources.inputs import Inputs
from tests.support import assert_same_rows

# Synthetic inputs, each covering one tokenisation rule or one conflict between rules.
EXPECTED_TOKENS = {
    None: [],
    " \u00a0\t\r\n": [],
    "See HTTPS://a.example/B?c=:) now": ["see", "https://a.example/b?c=:)", "now"],
    "@Cook #1 # @": ["@cook", "#1", "#", "@"],
    ":-) ;P =( :-x note:done": [":-)", ";p", "=(", ":", "-", "x", "note", ":d", "one"],
    "3.5/5 7:30pm 1,,2 4x4": ["3.5/5", "7:30", "pm", "1", ",", ",", "2", "4x4"],
    "don't gluten-free a--b it’s 'x'": [
        "don't",
        "gluten-free",
        "a",
        "-",
        "-",
        "b",
        "it",
        "’",
        "s",
        "'",
        "x",
        "'",
    ],
    "so.... ok. ": ["so", "....", "ok", "."],
    "CAFÉ cafe\u0301 ½ 🍕🍕 很好": ["café", "cafe", "\u0301", "½", "🍕", "🍕", "很好"],
}


def evaluate_column(spark, column, values):
    df = spark.createDataFrame([(value,) for value in values], "text string")
    return [row[0] for row in df.select(column).collect()]


def test_social_tokens_applies_rules_in_precedence_order(spark):
    assert evaluate_column(spark, text.social_tokens("text"), EXPECTED_TOKENS) == list(
        EXPECTED_TOKENS.values()
    )


def test_tokenisers_handle_very_long_tokens(spark):
    long_tokens = [
        "a-" * 100_000 + "a",
        "1." * 100_000 + "1",
        "é𝒜" * 100_000,
        "http://" + "x🍕" * 100_000,
    ]
    assert evaluate_column(spark, text.social_tokens("text"), long_tokens) == [
        [token] for token in long_tokens
    ]
    assert evaluate_column(spark, text.word_count("text"), long_tokens) == [1] * 4
    assert evaluate_column(spark, text.terms("text"), long_tokens[2:3]) == [
        long_tokens[2:3]
    ]


def test_word_count_splits_on_unicode_whitespace(spark):
    assert evaluate_column(
        spark, text.word_count("text"), [None, "", " a\u00a0b\u3000c\r\nd ", "a\u200bb"]
    ) == [0, 0, 4, 1]


def test_replacing_symbols_preserves_length_case_and_non_newline_whitespace(spark):
    assert evaluate_column(
        spark, text.replace_symbols_with_spaces("text"), ["A-b\r\n\té_🍕!"]
    ) == ["A b\r \té_  "]


def test_split_assignment_rejects_invalid_dates_and_stars(spark):
    cases = [
        ("2014-12-31", 1, "train"),
        ("2015-01-01", 5, "val"),
        ("2016-02-29", 3, "test"),
        ("2015-02-29", 3, "bad_date"),
        ("2016-7-4", 3, "bad_date"),
        ("2016-07-04\n", 3, "bad_date"),
        (None, None, "bad_date"),
        ("2016-07-04", 0, "bad_stars"),
        ("2016-07-04", None, "bad_stars"),
    ]
    reviews = spark.createDataFrame(
        cases, "review_date string, stars int, expected string"
    )
    assert [row[0] for row in reviews.select(split_or_reject_reason()).collect()] == [
        case[2] for case in cases
    ]


def test_unknown_label_raises(spark):
    with pytest.raises(ValueError, match="street_food"):
        has_label("street_food")


def test_lemmatiser_does_not_chain_replacements(spark):
    lemmas = spark.createDataFrame(
        [("was", "wa"), ("wa", "w"), ("fish", "fish")], "form string, lemma string"
    )
    reviews = spark.createDataFrame(
        [(1, "Was wa, fish :) a!"), (2, None)], "review_id bigint, text string"
    )
    rows = corpus.Lemmatiser(lemmas)(reviews).select("tokens", "n_replaced").collect()
    assert [tuple(row) for row in rows] == [
        (["wa", "w", "fish", ":)", "a"], 2),
        ([], 0),
    ]


def test_lemmatiser_join_fallback_matches_broadcast_lookup(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    reviews = inputs.reviews.select("review_id", "text").distinct()
    join_lemmatiser = corpus.Lemmatiser(inputs.lemmas, max_broadcast=2)
    broadcast_lemmatiser = corpus.Lemmatiser(inputs.lemmas)
    assert_same_rows(join_lemmatiser(reviews), broadcast_lemmatiser(reviews))


def test_naive_bayes_matches_hand_computed_probabilities(spark):
    rows = [
        (1, ["crust", "crust"], "['Pizza']"),
        (2, ["crust", "rice"], "['Pizza']"),
        (3, ["rice"], "['Thai']"),
    ]
    reviews = spark.createDataFrame(
        rows, "review_id bigint, tokens array<string>, categories string"
    )
    model = bayes.fit(
        reviews,
        spark.createDataFrame([("crust",), ("rice",)], "term string"),
        ["pizza_italian"],
    )
    # Prior times the likelihoods of crust and rice being present or absent. P(present): 3/4, 2/4 for pizza, else 1/3, 2/3.
    joint_pizza = [2 / 3 * 3 / 4 * 2 / 4, 2 / 3 * 3 / 4 * 2 / 4, 2 / 3 * 1 / 4 * 2 / 4]
    joint_other = [1 / 3 * 1 / 3 * 1 / 3, 1 / 3 * 1 / 3 * 2 / 3, 1 / 3 * 2 / 3 * 2 / 3]
    scored = bayes.NaiveBayesScorer(model).score(reviews).orderBy("review_id").collect()
    assert [row.probability for row in scored] == pytest.approx(
        [a / (a + b) for a, b in zip(joint_pizza, joint_other)]
    )
