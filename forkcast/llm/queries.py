"""Queries that run each operator with production settings on its full input table under `data_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.llm.chat import audit_examples, build_prefix_examples
from forkcast.llm.embedding_dedup import find_embedding_groups
from forkcast.llm.hard_negatives import mine_hard_negatives
from forkcast.llm.infilling import apply_fill_in_middle, restore_text
from forkcast.llm.language_id import fit_language_model, identify_languages
from forkcast.llm.licenses import scan_licenses
from forkcast.llm.metric_search import build_index
from forkcast.llm.mixing import round_robin_weights, plan_mix
from forkcast.llm.packing import pack_documents
from forkcast.llm.quality import evaluate_quality
from forkcast.llm.simhash import find_simhash_groups
from forkcast.llm.tables import read_table
from forkcast.llm.token_shards import read_token_shards, write_token_shards
from forkcast.llm.tokens import Vocabulary
from forkcast.llm.web_archive import archive_pages, read_archived_pages
from forkcast.sources.scratch import new_scratch_path

MAX_SEQUENCE_LENGTH = 4096
SOURCE_WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
# Selects the query vectors for similarity search and the anchors for hard negative mining.
QUERY_SAMPLE_FILTER = "vec_id % 100 = 0"


def word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the tokenizer used to build sequences. `tokenizer_dir` defaults to TOKENIZER_DIR."""
    return Vocabulary.load("word_bpe_49k.json", end_id=1, folder=tokenizer_dir)


def chat_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand all conversations into examples and return per-conversation digests computed from those examples."""
    return chat_digests_of(read_table(spark, data_dir, "conversations"))


def chat_digests_of(turns: DataFrame) -> DataFrame:
    """Compute `chat_digests` for any DataFrame of turns."""
    return audit_examples(build_prefix_examples(turns, keep_tail=True))


def packed_token_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as packed token id matrices, then read every sequence back from the shards."""
    path = output_dir or new_scratch_path(spark, "token-shards")
    docs = read_table(spark, data_dir, "documents")
    write_token_shards(docs, word_vocabulary(tokenizer_dir), path, MAX_SEQUENCE_LENGTH)
    return read_token_shards(spark, path)


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back."""
    path = output_dir or new_scratch_path(spark, "warc")
    archive_pages(read_table(spark, data_dir, "pages"), path, min_revisit_bytes=100)
    return read_archived_pages(spark, path)


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return pack_documents(
        read_table(spark, data_dir, "documents"),
        word_vocabulary(tokenizer_dir),
        MAX_SEQUENCE_LENGTH,
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, with the count and positions of pinned phrase matches."""
    pinned_matches = F.filter("detections", lambda detection: detection["pinned"])
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(pinned_matches).cast("long").alias("n_base"),
        F.array_min(pinned_matches["start"]).cast("long").alias("first_word"),
        F.array_max(pinned_matches["start"]).cast("long").alias("last_word"),
        F.array_join(
            F.sort_array(F.array_distinct(pinned_matches["label"])), ","
        ).alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix the size of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return (
        plan_mix(docs, round_robin_weights(SOURCE_WEIGHTS), max_epochs=MAX_EPOCHS)
        .decisions()
        .drop("budget")
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = find_simhash_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
        "kept",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, and its group."""
    return find_embedding_groups(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.98
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, perplexity under a model trained on the corpus, and filter result."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).drop(
        "document_key"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the `held_out` quarter of the corpus."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth vector, return the top ten other vectors in the full table by inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return build_index(embeddings, scale=1024).search(
        embeddings.filter(QUERY_SAMPLE_FILTER), k=10
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth vector, mine five positives from the full table and ten hard negatives per positive."""
    return hard_negatives_of(read_table(spark, data_dir, "embeddings"))


def hard_negatives_of(embeddings: DataFrame) -> DataFrame:
    """Compute `hard_negatives` for any DataFrame of embeddings."""
    return mine_hard_negatives(
        embeddings.filter(QUERY_SAMPLE_FILTER), embeddings, scale=256
    )


def infilling_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line-level fill-in-the-middle split, with digests of the output and restored text."""
    return apply_fill_in_middle(
        read_table(spark, data_dir, "documents"), unit="line"
    ).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("text"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )
