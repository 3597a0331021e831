"""Detect licence statements in text with ordered signature rules, using only built-in DataFrame functions."""

import functools
import json
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkcast.llm.license_rules import RULES, LicenseRule
from forkcast.llm.tables import document_key, text_or_empty

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
RULE_TYPE = (
    "struct<rule:int,label:string,confidence:double,pinned:boolean,pattern:string>"
)


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Scan whole documents (`doc_id`, `text`) for licences.

    Returns `doc_id`, `n_words`, `detections`, `labels` (distinct and sorted), `score` (the highest confidence, or 0)
    and `document_key`. `detections` is a sorted array of structs: `start` and `end` (0-based word offsets, end
    exclusive), `label`, `confidence`, `pinned` and `rule` (the index into `rules`).

    Text is normalized to lower-case, single-spaced words, so line breaks, comment markers and punctuation are
    ignored. A rule runs only on texts that contain one of its keywords. A detection contained in another is dropped;
    identical spans are resolved by higher confidence, then by rule order. Where the remaining detections overlap, the
    one with lower confidence is dropped. Detections of pinned rules are always kept. Only detections are shuffled.

    Null text is treated as empty and has no detections. Duplicate rows are reported once, and a null id is treated
    like any other id. Other columns are ignored; empty input gives an empty result.
    """
    matches = _suppress_weaker_overlaps(
        _suppress_contained_matches(_find_rule_matches(docs, rules)),
        {rule.confidence for rule in rules},
    )
    detection = F.struct("start", "end", "label", "confidence", "pinned", "rule")
    detections = F.sort_array(
        F.collect_set(F.when(F.col("stands") | F.col("pinned"), detection))
    )
    return (
        matches.groupBy("document_key", "doc_id", "n_words")
        .agg(detections.alias("detections"))
        .select(
            "doc_id",
            "n_words",
            "detections",
            F.sort_array(F.array_distinct("detections.label")).alias("labels"),
            F.coalesce(F.array_max("detections.confidence"), F.lit(0.0)).alias("score"),
            "document_key",
        )
    )


def _find_rule_matches(docs: DataFrame, rules: Sequence[LicenseRule]) -> DataFrame:
    """Return one row per rule match, or a single row with null match columns for a document with no matches."""
    rules_by_keyword = {}
    for rule_index, rule in enumerate(rules):
        whole_word_pattern = f"(?<![^ ])(?:{rule.pattern})(?![^ ])"
        for keyword in rule.keywords.split():
            rules_by_keyword.setdefault(keyword, []).append(
                {**rule._asdict(), "rule": rule_index, "pattern": whole_word_pattern}
            )
    rule_lookup = F.from_json(
        F.lit(json.dumps(rules_by_keyword)), f"map<string,array<{RULE_TYPE}>>"
    )

    normalized_text = F.trim(
        F.regexp_replace(
            F.translate(text_or_empty(), UPPER_CASE, UPPER_CASE.lower()),
            SEPARATORS,
            " ",
        )
    )
    texts = docs.select(
        "doc_id", document_key().alias("document_key"), normalized_text.alias("plain")
    )
    texts = texts.withColumn("words", F.split("plain", " "))
    keywords = F.array_intersect("words", F.map_keys(rule_lookup))
    candidate_rules = F.array_distinct(
        F.flatten(F.transform(keywords, lambda keyword: rule_lookup[keyword]))
    )
    matching_rules = F.filter(
        candidate_rules, lambda rule: F.regexp_like("plain", rule["pattern"])
    )
    n_words = F.when(F.col("plain") != "", F.size("words")).otherwise(0).cast("long")
    doc_columns = ["doc_id", "document_key", "n_words"]
    doc_rules = texts.withColumn("n_words", n_words).select(
        *doc_columns, "plain", F.inline_outer(matching_rules)
    )

    # Normalized text contains no angle brackets, so they are safe to use as match delimiters.
    marked = doc_rules.withColumn(
        "marked",
        F.split(F.regexp_replace("plain", F.col("pattern"), F.lit("<$0>")), " "),
    )
    starts = F.array_compact(
        F.transform("marked", lambda word, index: F.when(word.startswith("<"), index))
    )
    ends = F.array_compact(
        F.transform("marked", lambda word, index: F.when(word.endswith(">"), index + 1))
    )
    spans = F.inline_outer(F.arrays_zip(starts.alias("start"), ends.alias("end")))
    return marked.select(*doc_columns, "rule", "label", "confidence", "pinned", spans)


def _suppress_contained_matches(matches: DataFrame) -> DataFrame:
    """Add a `stands` flag that is false for matches contained in another, using a running maximum of `end`."""
    preceding_window = _preceding_rows_window(
        F.col("start"), F.desc("end"), F.desc("confidence"), F.col("rule")
    )
    return matches.withColumn(
        "stands", F.col("end") > F.zeroifnull(F.max("end").over(preceding_window))
    )


def _suppress_weaker_overlaps(matches: DataFrame, confidences: set[float]) -> DataFrame:
    """Clear `stands` where an unsuppressed match of higher confidence overlaps, using one window in each direction."""
    forward_window = _preceding_rows_window(F.col("start"))
    backward_window = _preceding_rows_window(F.desc("start"))

    def has_stronger_overlap(confidence: float) -> Column:
        is_stronger = F.col("stands") & (F.col("confidence") > confidence)
        overlaps_earlier = F.max(F.when(is_stronger, F.col("end"))).over(
            forward_window
        ) > F.col("start")
        overlaps_later = F.min(F.when(is_stronger, F.col("start"))).over(
            backward_window
        ) < F.col("end")
        return (F.col("confidence") == confidence) & F.coalesce(
            overlaps_earlier | overlaps_later, F.lit(False)
        )

    is_suppressed = functools.reduce(
        operator.or_, map(has_stronger_overlap, sorted(confidences)[:-1]), F.lit(False)
    )
    return matches.withColumn("stands", F.col("stands") & ~is_suppressed)


def _preceding_rows_window(*order_by: Column) -> Window:
    return (
        Window.partitionBy("document_key")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
