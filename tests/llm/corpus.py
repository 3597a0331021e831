"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Hashable, Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.llm.tables import SCHEMAS

SYLLABLES = {
    "en": "th er on ing ed st an re ly wh".split(),
    "de": "sch ung ein keit ü ä ge tz ich pf".split(),
    "ru": "ко на ст ли жи да ый щу ве ро".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "document_key _document_key node parent root first kept score guess lang_pred size draw source_key quota copy "
    "length language words plain start end label count digest payload vector turns fingerprint carry _key_hash "
    "row floor home subtree entry distance block rank place query_id anchor_id row_block positive_scores form n_units"
).split()


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate `n_words` synthetic words from the syllables defined for `lang`."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (id, text, language, source) tuples, padding omitted fields with null."""
    return spark.createDataFrame(
        [(*row, *[None] * (5 - len(row))) for row in rows], SCHEMAS["documents"]
    )


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build an embeddings DataFrame from (id, vector, label) tuples. An omitted label is null."""
    return spark.createDataFrame(
        [(*row, *[None] * (3 - len(row))) for row in rows], SCHEMAS["embeddings"]
    )


def query_corpus(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return pa.table(connection.sql(sql))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add dummy columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def smallest_reachable(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, found by merging sets."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
