"""Bernoulli naive Bayes over review terms, trained for multiple category labels at once.

The model is a DataFrame with one row per label and term, so it has no size limit. Spark ML's NaiveBayes would
hold it in a single process, fit one label at a time and smooth the class priors.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.functions.categories import label_columns, lookup_label_value
from forkcast.operators.corpus import extract_candidate_terms
from forkcast.operators.joins import lookup_join

TAGGED_LABELS = ("beverage", "pizza_italian")

# Weights quantised to this grid sum without rounding error, so scores do not depend on summation order.
WEIGHT_GRID = 2.0**-44


def fit(
    reviews: DataFrame, terms: DataFrame, labels: Sequence[str] = TAGGED_LABELS
) -> DataFrame:
    """Estimate the class-conditional probabilities of each term, for every label that has both classes."""
    labelled = reviews.select("tokens", *label_columns(labels))
    count_exprs = [
        F.expr("count(*) AS n_reviews"),
        *(F.expr(f"count_if(is_{label} = 1) AS {label}") for label in labels),
    ]
    class_counts = labelled.agg(*count_exprs).first()
    doc_freqs = (
        labelled.withColumn(
            "term", F.explode(F.array_distinct(extract_candidate_terms()))
        )
        .groupBy("term")
        .agg(*count_exprs)
    )
    label_structs = (
        F.struct(
            F.lit(label).alias("label"),
            F.expr(f"{class_counts[label]}L AS n_positive"),
            F.expr(f"{class_counts.n_reviews - class_counts[label]}L AS n_negative"),
            F.expr(f"{label} AS positive_with"),
            F.expr(f"n_reviews - {label} AS negative_with"),
        )
        for label in labels
    )
    return (
        terms.join(doc_freqs, "term", "left")
        .fillna(0)
        .select("term", F.inline(F.array(*label_structs)))
        .filter("n_positive > 0 AND n_negative > 0")
        .selectExpr(
            "label",
            "* EXCEPT (label)",
            "(positive_with + 1) / (n_positive + 2) AS p_positive",
            "(negative_with + 1) / (n_negative + 2) AS p_negative",
        )
    )


class NaiveBayesScorer:
    """Scores reviews with a model returned by `fit`.

    The log odds are a baseline (the log odds of an empty review) plus a weight for each term in the review.
    Scoring cost therefore scales with review length rather than vocabulary size.
    """

    def __init__(self, model: DataFrame):
        absent_log_ratio = "ln((1 - p_positive) / (1 - p_negative))"
        baseline_log_odds = F.expr(
            f"ln(max(n_positive) / max(n_negative)) + sum({absent_log_ratio})"
        )
        self._empty_odds = dict(model.groupBy("label").agg(baseline_log_odds).collect())
        weight = F.expr(
            f"rint((ln(p_positive / p_negative) - {absent_log_ratio}) / {WEIGHT_GRID}) * {WEIGHT_GRID}"
        )
        label_weights = (
            F.max(F.when(F.col("label") == label, weight)).alias(label)
            for label in self._empty_odds
        )
        self._weights = model.groupBy("term").agg(
            F.struct(*label_weights).alias("weights")
        )

    def score(self, reviews: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return one row per label and review with `log_odds`, `probability`, `predicted` and the `keep` columns."""
        review_terms = reviews.select(
            "review_id",
            *keep,
            F.explode_outer(F.array_distinct(extract_candidate_terms())).alias("term"),
        )
        map_entries = ", ".join(
            f"'{label}', {baseline}D + coalesce(sum(weights.{label}), 0)"
            for label, baseline in self._empty_odds.items()
        )
        return (
            lookup_join(review_terms, self._weights, ["term"], "left")
            .groupBy("review_id", *keep)
            .agg(F.expr(f"cast(map({map_entries}) AS map<string, double>) AS odds"))
            .selectExpr("review_id", *keep, "explode(odds) AS (label, log_odds)")
            .selectExpr(
                "*",
                "1 / (1 + exp(-log_odds)) AS probability",
                "int(log_odds > 0) AS predicted",
            )
        )

    def score_with_truth(
        self, reviews: DataFrame, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Like `score`, but add the ground-truth label from each review's `categories` as `actual`."""
        labelled = reviews.select("review_id", "tokens", *keep, *label_columns())
        label_cols = [
            column for column in labelled.columns if column not in reviews.columns
        ]
        return (
            self.score(labelled, [*keep, *label_cols])
            .withColumn("actual", lookup_label_value())
            .drop(*label_cols)
        )
