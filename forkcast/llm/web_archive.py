"""Store web pages in WARC archives, deduplicating identical payloads."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.llm.tables import text_or_empty
from forkcast.llm.warc_source import read_warc, write_warc
from forkcast.operators.joins import bloom_semi_join, lookup_join, bloom_anti_join
from forkcast.sources.scratch import materialise_table

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
UNKNOWN_URI = "about:blank"


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime.datetime | None = None,
    **options,
) -> None:
    """Write one record per page (`page_id`, `url`, `html`) to the shared folder `path`, using `write_warc` options.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id becomes a response record,
    and the rest become revisit records that refer to it. Deduplication runs on digests, so a very common payload causes
    no task skew. Revisits are written from those digests, and responses from their pages' original partitions.

    Null html becomes an empty payload and a null url becomes `about:blank`. Long pages are not truncated. Null ids
    sort last, and ties on page id are broken by record id. Duplicate rows produce identical records. Other columns are
    ignored, and empty input produces an empty folder.
    """
    payload = text_or_empty("html").cast("binary")
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest")
    )
    hashed_pages = hashed_pages.withColumn(
        "record_id", _record_id(F.to_json(F.struct("page_id", "url", "digest")))
    )
    hashed_pages = hashed_pages.withColumn("n_bytes", F.length("payload"))
    digests = materialise_table(hashed_pages.drop("payload"))
    sort_key = F.struct(
        F.isnull("page_id").alias("nameless"), "page_id", "record_id", "url"
    )
    by_digest = digests.filter(F.col("n_bytes") >= min_revisit_bytes).groupBy("digest")
    canonical_pages = (
        by_digest.agg(F.min(sort_key).alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    revisits = materialise_table(
        lookup_join(digests, canonical_pages, ["digest"]).filter(
            "record_id != first.record_id"
        )
    )

    is_revisit = F.isnotnull("first")
    captured_at_utc = (captured_at or datetime.datetime.now(datetime.UTC)).astimezone(
        datetime.UTC
    )
    columns = {
        "warc_type": F.when(is_revisit, "revisit").otherwise("response"),
        "warc_record_id": F.col("record_id"),
        "warc_date": F.lit(f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}"),
        "warc_target_uri": F.coalesce("url", F.lit(UNKNOWN_URI)),
        "warc_page_id": F.col("page_id"),
        "warc_payload_digest": F.concat(F.lit("sha256:"), "digest"),
        "warc_profile": F.when(is_revisit, REVISIT_PROFILE),
        "warc_refers_to": F.col("first.record_id"),
        "warc_refers_to_target_uri": F.col("first.url"),
        "content_type": F.lit("application/http; msgtype=response"),
        "http_head": F.format_string(HTTP_HEAD, "n_bytes").cast("binary"),
        "payload": F.col("payload"),
    }
    records = _exclude_revisits(hashed_pages, digests, revisits).unionByName(
        revisits, allowMissingColumns=True
    )
    write_warc(
        records.select(*(value.alias(name) for name, value in columns.items())),
        path,
        **options,
    )


def read_archived_pages(
    spark: SparkSession, path: str, with_html: bool = False
) -> DataFrame:
    """Read the output of `archive_pages` as one row per record, resolving each revisit to its response.

    Returns `page_id`, `payload_bytes`, `payload_digest` (SHA-256 of the stored payload), `record_type`, `refers_to`
    (for a revisit, the page id of its response), `url` and, if `with_html` is set, `html`.
    Each payload is decoded once.
    """
    page_id = F.col("warc_page_id").try_cast("long")
    record_type = F.col("warc_type")
    html_columns = [F.col("payload").cast("string").alias("html")] if with_html else []
    id_columns = ["warc_type", "warc_record_id", "warc_page_id"]
    responses = read_warc(
        spark, path, [*id_columns, "payload"], record_type == "response"
    )
    payloads = responses.select(
        F.col("warc_record_id").alias("stored_in"),
        page_id.alias("stored_for"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        *html_columns,
    ).distinct()
    header_columns = [*id_columns, "warc_refers_to", "warc_target_uri"]
    records = read_warc(
        spark, path, header_columns, record_type.isin("response", "revisit")
    )
    records = records.withColumn(
        "stored_in", F.coalesce("warc_refers_to", "warc_record_id")
    )
    return lookup_join(records, payloads, ["stored_in"], "left").select(
        page_id.alias("page_id"),
        "payload_bytes",
        "payload_digest",
        record_type.alias("record_type"),
        F.when(record_type == "revisit", F.col("stored_for")).alias("refers_to"),
        F.nullif("warc_target_uri", F.lit(UNKNOWN_URI)).alias("url"),
        *["html"] * with_html,
    )


def _exclude_revisits(
    pages: DataFrame, digests: DataFrame, revisits: DataFrame
) -> DataFrame:
    """Drop revisits with a Bloom filter to avoid a shuffle, then recover its false positives with a second filter."""
    candidates = bloom_semi_join(digests.select("record_id"), revisits, "record_id")
    false_positives = materialise_table(
        candidates.join(revisits, "record_id", "left_anti")
    )
    responses = bloom_anti_join(pages, revisits, "record_id")
    if false_positives.isEmpty():
        return responses
    return responses.unionByName(
        bloom_semi_join(pages, false_positives, "record_id").join(
            false_positives, "record_id", "left_semi"
        )
    )


def _record_id(record_key: Column) -> Column:
    """Derive a deterministic version 8 UUID from the key's digest, so that retried tasks write the same ids."""
    return F.regexp_replace(
        F.sha2(record_key, 256),
        "(.{8})(.{4})(.{3})(.{3})(.{12}).*",
        "<urn:uuid:$1-$2-8$3-8$4-$5>",
    )
