"""Parse typed records from raw CSV exports stored in a binary column, one file per row.

Spark's CSV source reads paths rather than column values and does not support ISO-8859-15, so the files are
decoded and split with column expressions. No Python runs per record.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.sources import schemas

SCHEMA_BY_KIND = {
    "business": schemas.BUSINESS_SCHEMA,
    "user": schemas.USER,
    "review": schemas.REVIEW_SCHEMA,
}
CHARSETS = ("UTF-8", "ISO-8859-1", "ISO-8859-15")

# The eight bytes that decode differently in ISO-8859-1 and ISO-8859-15.
LATIN_1_CHARACTERS = "¤¦¨´¸¼½¾"
LATIN_9_CHARACTERS = "€ŠšŽžŒœŸ"

# All quantifiers are possessive, so a field of any length is matched without backtracking.
# An unclosed quote consumes the rest of the file.
INSIDE_QUOTES = r'(?:[^"]++|"")*+'
UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n))*+"
FIELD = rf'(?:"{INSIDE_QUOTES}"?+)?+{UNQUOTED}'
RECORD = rf"({FIELD}(?:,{FIELD})*+)(?:\r?\n|\z)"
CLOSED_FIELD = rf'(?:"{INSIDE_QUOTES}"|(?!")){UNQUOTED}'
CLOSED_RECORD = rf"\A{CLOSED_FIELD}(?:,{CLOSED_FIELD})*+\z"

NUMERIC_PATTERNS = {
    "int": r"\A[+-]?[0-9]+\z",
    "bigint": r"\A[+-]?[0-9]+\z",
    "double": r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z",
}


def decode(content: Column, charset: Column) -> Column:
    """Decode file content, replacing invalid bytes with U+FFFD. Return null for an unsupported charset."""
    latin_1 = F.decode(content, "ISO-8859-1")
    return (
        F.when(charset == "UTF-8", F.make_valid_utf8(content.cast("string")))
        .when(charset == "ISO-8859-1", latin_1)
        .when(
            charset == "ISO-8859-15",
            F.translate(latin_1, LATIN_1_CHARACTERS, LATIN_9_CHARACTERS),
        )
    )


def split_fields(record: Column) -> Column:
    """Split a CSV record into an array of values, with null for empty fields."""
    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({FIELD})"), 1),
        _unquote_field,
    )


def parse_records(files: DataFrame) -> DataFrame:
    """Return one row per non-header record, with its number, raw text, `fields`, and `reason` if rejected."""
    raw_records = F.regexp_extract_all(
        decode(F.col("content"), F.col("charset")), F.lit(RECORD), 1
    )
    records = files.filter(F.col("kind").isin(*SCHEMA_BY_KIND)).select(
        "file_id",
        "file_name",
        "kind",
        F.posexplode(F.array_remove(raw_records, "")).alias("record_no", "record"),
    )
    # Exploding a one-element array stops Catalyst from re-parsing the record in every pushed-down predicate.
    fields = F.explode(F.array(split_fields(F.col("record"))))
    return (
        records.filter("record_no > 0")
        .withColumn("fields", fields)
        .withColumns(
            {"record_no": F.expr("bigint(record_no)"), "reason": _rejection_reason()}
        )
    )


def get_accepted_records(records: DataFrame, kind: str) -> DataFrame:
    """Return the valid records of the given `kind`, with one typed column per field."""
    columns = [
        F.get("fields", i).try_cast(dtype).alias(name)
        for i, (name, dtype) in enumerate(SCHEMA_BY_KIND[kind].items())
    ]
    return (
        records.filter(F.col("kind") == kind)
        .filter("reason IS NULL")
        .select("file_id", "record_no", *columns)
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the invalid records with their raw text and rejection reason."""
    return records.filter("reason IS NOT NULL").drop("fields")


def count_records(files: DataFrame, records: DataFrame) -> DataFrame:
    """Count accepted and rejected records per file. Files with no records get zero counts."""
    outcomes = records.selectExpr("file_id", "kind", "reason IS NULL AS is_sound")
    return (
        outcomes.unionByName(files.select("file_id", "kind"), allowMissingColumns=True)
        .groupBy("file_id", "kind")
        .agg(
            F.expr("count_if(is_sound) AS n_accepted"),
            F.expr("count_if(NOT is_sound) AS n_rejected"),
        )
    )


def _unquote_field(raw: Column) -> Column:
    """Unquote a field, returning null if it is empty. Text after the closing quote is preserved."""
    quoted_text = F.regexp_extract(raw, rf'\A"({INSIDE_QUOTES})', 1)
    unquoted = F.concat(
        F.replace(quoted_text, F.lit('""'), F.lit('"')),
        F.substr(raw, F.length(quoted_text) + 3),
    )
    return (
        F.when(raw.isin("", '""'), None)
        .when(raw.startswith('"'), unquoted)
        .otherwise(raw)
    )


def _rejection_reason() -> Column:
    reason = F.when(~F.col("record").rlike(CLOSED_RECORD), "unclosed_quote")
    for kind, columns in SCHEMA_BY_KIND.items():
        reason = reason.when(
            (F.col("kind") == kind) & (F.size("fields") != len(columns)),
            "wrong_field_count",
        )
    reason = reason.when(F.get("fields", 0).isNull(), "empty_id")
    for kind, columns in SCHEMA_BY_KIND.items():
        for position, (name, dtype) in enumerate(columns.items()):
            if dtype in NUMERIC_PATTERNS:
                value = F.get("fields", position)
                is_number = (
                    value.rlike(NUMERIC_PATTERNS[dtype])
                    & value.try_cast(dtype).isNotNull()
                )
                reason = reason.when(
                    (F.col("kind") == kind) & value.isNotNull() & ~is_number,
                    f"bad_{name}",
                )
    return reason
