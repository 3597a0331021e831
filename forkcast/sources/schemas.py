"""Schemas of the input tables."""

from collections.abc import Mapping

VOTE_COLUMNS = {"useful": "int", "funny": "int", "cool": "int"}

REVIEW_SCHEMA = {
    "review_id": "bigint",
    "user_id": "string",
    "business_id": "string",
    "stars": "int",
    "review_date": "string",
    "text": "string",
    **VOTE_COLUMNS,
}

BUSINESS_SCHEMA = {
    "business_id": "string",
    "business_name": "string",
    "city": "string",
    "categories": "string",
    "stars": "double",
    "review_count": "int",
}

USER = {
    "user_id": "string",
    "user_name": "string",
    "review_count": "int",
    "friends": "string",
    **VOTE_COLUMNS,
}

TABLE_SCHEMAS = {
    "reviews": {**REVIEW_SCHEMA, "loaded_at": "timestamp"},
    "businesses": BUSINESS_SCHEMA,
    "reviewers": USER,
    "review_updates": {
        "update_id": "bigint",
        **REVIEW_SCHEMA,
        "loaded_at": "timestamp",
    },
    "export_files": {
        "file_id": "bigint",
        "file_name": "string",
        "kind": "string",
        "charset": "string",
        "content": "binary",
        "loaded_at": "timestamp",
    },
    "stop_words": {"word": "string", "stop_list": "string"},
    "lemmas": {"form": "string", "lemma": "string"},
    "topic_requests": {"request_id": "bigint", "word": "string", "label": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<float>"},
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
