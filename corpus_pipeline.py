"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage fits any models or statistics it needs on its own input. All stages except the last preserve the input
columns, regardless of their names, and return an empty result for empty input. No stage truncates long texts.
"""

from pyspark.sql import DataFrame, SparkSession

from forkcast.llm import queries
from forkcast.llm.language_id import fit_language_model, filter_by_language_confidence
from forkcast.llm.mixing import round_robin_weights, plan_mix
from forkcast.llm.packing import pack_documents
from forkcast.llm.quality import evaluate_quality
from forkcast.llm.simhash import find_simhash_groups
from forkcast.llm.tables import filter_documents, read_table
from forkcast.sources.scratch import materialise_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, too short, repetitive or outside the perplexity range for their language.

    Each text is scored by a model that was not trained on it. Empty texts are dropped, long texts use their mean
    score, and range bounds are inclusive. Duplicate rows are either all kept or all dropped.
    """
    return filter_documents(docs, evaluate_quality(docs))


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or do not confidently match a language in the `lang` column.

    Rows with a null `lang` are classified like any other. Empty texts and texts where two languages tie are dropped.
    Long texts are scored on all their n-grams. Duplicate rows are either all kept or all dropped.
    """
    return filter_by_language_confidence(docs, fit_language_model(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate with SimHash, keeping the row with the smallest id in each near-duplicate group.

    Null and empty texts form one group, and every shingle of a long text contributes to its fingerprint. If different
    texts share an id, the one with the smaller key is kept. At most one copy of a duplicate row is kept.
    """
    return filter_documents(
        docs,
        find_simhash_groups(docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE),
        once=True,
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times to approximate the target source weights. Null counts as a source.

    Long texts are never split. Null and empty texts have zero weight. Duplicate rows are sampled equally often.
    """
    return plan_mix(
        docs, round_robin_weights(queries.SOURCE_WEIGHTS), max_epochs=queries.MAX_EPOCHS
    ).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences. An upsampled document is packed once per occurrence.

    Null and empty texts encode to just the EOS token, and long texts are chunked. Length ties are broken by id.
    """
    return pack_documents(docs, queries.word_vocabulary(), queries.MAX_SEQUENCE_LENGTH)


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents under `sf_dir`, materialising each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise_table(stage(spark, docs, sf_dir))
    return docs
