"""Document quality filters based on length, repetition and per-language perplexity."""

import collections
import itertools
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.llm.copies import find_duplicate_groups, text_key
from forkcast.llm.kneser_ney import NgramModel, fit_ngram_model
from forkcast.llm.tables import document_key, text_or_empty
from forkcast.operators.joins import lookup_join
from forkcast.sources.scratch import materialise_table

METRIC_NAMES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_terms",
)
SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
PUNCTUATION = string.punctuation.encode()
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
# UTF-8 lead bytes of kana and Han characters, which are written without spaces.
IDEOGRAPH_BYTES = bytes(range(0xE3, 0xEA))
REPEAT_WINDOW = 5
# The interquartile range of a normal distribution, in standard deviations.
IQR_PER_STDDEV = 1.349
MIN_SPREAD = 0.2


def evaluate_quality(
    docs: DataFrame,
    model: NgramModel | None = None,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    stddevs_below: float = 5.0,
    stddevs_above: float = 5.0,
    min_groups_per_fold: int = 8,
) -> DataFrame:
    """Evaluate documents (`doc_id`, `text`, `lang`) using heuristic rules and held-out perplexity.

    Returns one row per input row: `doc_id`, the first five `text_metrics`, `base_failed` (too few words, or too many
    in repeated passages), `kept`, `log_perplexity`, its accepted band (`band_low` to `band_high`) and `document_key`.
    Text below the band is templated or repetitive; text above it is a keyword list, noise, or in an unknown language.
    Perplexity is normalised per term; per byte, predictable filler such as rows of symbols would mask low-quality text.

    Each language's band spans the given number of robust standard deviations around its median log-perplexity. It does
    not drop a fixed fraction, so a clean corpus loses nothing. It widens for unusually short texts, whose scores vary
    more. Every row is evaluated, but each group from `find_duplicate_groups` counts once in the band and the default
    model. Otherwise, heavily duplicated text would be memorised and skew the baseline.

    By default, groups are split into two folds and each fold is scored by a model trained on the other, because a model
    gives low perplexity to noise it was trained on. The model covers all languages, so clean text may mix them.
    A null language, or one with fewer than `min_groups_per_fold` groups in either fold, falls back to the global band
    across all languages. If the whole corpus is below that minimum, no band can be estimated and the bounds are infinite.

    Null text is treated as empty and fails; long text is not truncated. Bounds are inclusive. Duplicate rows get equal
    results, and null ids get no special handling. Other columns are ignored. Empty input produces empty output.
    """
    groups = find_duplicate_groups(docs)
    scoring_input = docs.select(
        "doc_id", "lang", F.col("lang").alias("label"), "text", text_key()
    )
    if model is None:
        model = fit_ngram_model(
            groups.one_text_each(docs).withColumn("lang", F.expr("string(fold)"))
        )
        scoring_input = groups.with_folds(scoring_input).withColumn(
            "lang", F.expr("string(1 - fold)")
        )

    metrics = text_metrics().alias("measures")
    scored = model.score(
        scoring_input,
        F.struct(
            "doc_id", "label", document_key().alias("document_key"), "text_key", metrics
        ),
    )
    per_term_score = (
        F.col("log_perplexity")
        * F.col("n_symbols")
        / (F.col("carry.measures.n_terms") + 1)
    )
    length = F.col("n_symbols").alias("length")
    scores = materialise_table(
        scored.select("carry.*", length, per_term_score.alias("log_perplexity"))
    )

    has_enough_groups = (
        F.least(*(F.count_if(F.col("fold") == fold) for fold in (0, 1)))
        >= min_groups_per_fold
    ).alias("has_enough")
    common_langs = (
        groups.leaders.groupBy("lang").agg(has_enough_groups).filter("has_enough")
    )
    scores = lookup_join(
        scores,
        materialise_table(common_langs.selectExpr("lang AS label", "lang AS band")),
        ["label"],
        "left",
    )
    baseline_scores = groups.one_row_each(scores).withColumn(
        "band", F.expr("explode(array_distinct(array(band, NULL)))")
    )
    baselines = materialise_table(
        compute_perplexity_baselines(
            baseline_scores.withColumn("language", F.struct("band"))
        )
    )
    with_baselines = lookup_join(
        scores.withColumn("language", F.struct("band")), baselines, ["language"]
    ).select("*", "measures.*")

    stddev = F.col("spread") * F.sqrt(
        F.greatest(F.col("usual_length") / F.col("length"), F.lit(1.0))
    )
    low = F.col("centre") - stddevs_below * stddev
    high = F.col("centre") + stddevs_above * stddev
    if not groups.leaders.agg(has_enough_groups).first().has_enough:
        low, high = F.lit(-np.inf), F.lit(np.inf)
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    return with_baselines.select(
        "doc_id",
        *METRIC_NAMES[:-1],
        base_failed.alias("base_failed"),
        (~base_failed & F.col("log_perplexity").between(low, high)).alias("kept"),
        "log_perplexity",
        low.alias("band_low"),
        high.alias("band_high"),
        "document_key",
    )


def compute_perplexity_baselines(scores: DataFrame) -> DataFrame:
    """Compute the median (`centre`) and robust stddev (`spread`) of `log_perplexity`, and `usual_length`, per `language`.

    Quartiles are exact over values rounded to three decimals, so each language needs at most a few thousand counters.
    """
    quartiles = F.percentile(F.round("log_perplexity", 3), [0.25, 0.5, 0.75])
    return scores.groupBy("language").agg(
        quartiles[1].alias("centre"),
        F.greatest(
            (quartiles[2] - quartiles[0]) / IQR_PER_STDDEV, F.lit(MIN_SPREAD)
        ).alias("spread"),
        F.exp(F.median(F.round(F.log("length"), 2))).alias("usual_length"),
    )


def text_metrics() -> Column:
    """Return a struct of counts for `text`, splitting words on ASCII whitespace.

    `n_words`: words; `word_chars`: code points in words; `n_symbols`: characters in SYMBOLS; `n_dup_lines`: non-blank
    lines that duplicate an earlier line; `n_repeat_words`: words in any 5-gram that occurs more than once;
    `n_terms`: words that are not purely ASCII punctuation, plus one for each kana or Han character.
    """

    @F.arrow_udf(", ".join(f"{name} bigint" for name in METRIC_NAMES))
    def metrics_udf(texts: pa.Array) -> pa.Array:
        metrics = np.array(
            [_compute_metrics(text.as_py()) for text in texts], np.int64
        ).reshape(-1, len(METRIC_NAMES))
        return pa.StructArray.from_arrays(list(metrics.T), names=METRIC_NAMES)

    return metrics_udf(text_or_empty().cast("binary"))


def _compute_metrics(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, WHITE_SPACE + CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(text.translate(None, PUNCTUATION).split())
        + len(text)
        - len(text.translate(None, IDEOGRAPH_BYTES)),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(
        zip(*(itertools.islice(words, offset, None) for offset in range(REPEAT_WINDOW)))
    )
    if len(set(ngrams)) == len(ngrams):
        return 0
    counts = np.fromiter(map(collections.Counter(ngrams).get, ngrams), np.int64)
    return np.count_nonzero(np.convolve(counts > 1, np.ones(REPEAT_WINDOW, int)))
