"""Similarity sums for crowded businesses, at a per-target cost independent of the number of candidates.

A weighted sum of similarities equals a single dot product with the sum of the candidates' scaled unit
vectors. That sum is aggregated once per business and term, which avoids a pairwise join of users. Vectors are
shuffled without being exploded, and each block of users emits or looks up each distinct term only once.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from forkcast.functions.packed_counts import unpack_counts
from forkcast.operators.batching import with_fresh_column_ids
from forkcast.operators.joins import lookup_join
from forkcast.operators.splits import BUSINESS_KEY, USER, VISIT_KEY
from forkcast.operators.tiles import encode_vectors
from forkcast.sources.schemas import to_ddl
from forkcast.sources.scratch import materialise_table

USERS_PER_BLOCK = 4096

BLOCK = (*BUSINESS_KEY, "block")


def compute_similarity_sums(
    targets: DataFrame,
    candidates: DataFrame,
    vectors: DataFrame,
    factors: Mapping[str, str],
) -> DataFrame:
    """Sum factor * similarity over each target's candidates, for each named SQL expression in `factors`."""

    def compute_partial_sums(block: pa.Table) -> pa.Table:
        row_idx, term_idx, terms, weights = _unit_entries(block)
        products = {name: weights * block[name].to_numpy()[row_idx] for name in factors}
        return _build_term_table(
            block,
            terms,
            {
                name: _sum_by_index(term_idx, products[name], len(terms))
                for name in factors
            },
        )

    def get_distinct_terms(block: pa.Table) -> pa.Table:
        return _build_term_table(block, _unit_entries(block)[2], {})

    def compute_dot_products(block: pa.Table, totals: pa.Table) -> pa.Table:
        row_idx, term_idx, terms, weights = _unit_entries(block)
        totals_idx = (
            pc.index_in(terms, totals["term"])
            .fill_null(len(totals))
            .to_numpy()[term_idx]
        )
        products = {
            name: weights * np.append(totals[name].to_numpy(), 0)[totals_idx]
            for name in factors
        }
        sums = {
            name: _sum_by_index(row_idx, products[name], len(block)) for name in factors
        }
        return pa.table({name: block[name] for name in VISIT_KEY} | sums)

    factors_df = candidates.selectExpr(
        *VISIT_KEY,
        *(f"double(zeroifnull({sql})) AS {name}" for name, sql in factors.items()),
    )
    target_blocks = materialise_table(
        _assign_blocks(targets.select(*VISIT_KEY), vectors)
    )
    column_types = dict(target_blocks.dtypes)
    sum_types = dict.fromkeys(factors, "double")
    term_types = {name: column_types[name] for name in BLOCK} | {"term": "bigint"}
    partial_sums = _group_by_block(_assign_blocks(factors_df, vectors)).applyInArrow(
        compute_partial_sums, to_ddl(term_types | sum_types)
    )
    totals = partial_sums.groupBy(*BUSINESS_KEY, "term").agg(
        *(F.sum(name).alias(name) for name in factors)
    )
    matched_totals = lookup_join(
        _group_by_block(target_blocks).applyInArrow(
            get_distinct_terms, to_ddl(term_types)
        ),
        totals,
        [*BUSINESS_KEY, "term"],
    )
    schema = to_ddl({name: column_types[name] for name in VISIT_KEY} | sum_types)
    return (
        _group_by_block(target_blocks)
        .cogroup(_group_by_block(matched_totals))
        .applyInArrow(compute_dot_products, schema)
    )


def _assign_blocks(visits: DataFrame, vectors: DataFrame) -> DataFrame:
    """Hash each user to a `block` within the business and join their vector, dropping users without one."""
    block_counts = visits.groupBy(*BUSINESS_KEY).agg(
        F.expr(f"ceil(count(*) / {USERS_PER_BLOCK}) AS n_blocks")
    )
    bucketed = lookup_join(visits, block_counts, BUSINESS_KEY).withColumn(
        "block", F.expr("pmod(xxhash64(user_id), n_blocks)")
    )
    return lookup_join(bucketed.drop("n_blocks"), encode_vectors(vectors), USER)


def _group_by_block(df: DataFrame) -> GroupedData:
    return with_fresh_column_ids(df).groupBy(*BLOCK)


def _unit_entries(
    block: pa.Table,
) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """Flatten a block's vectors into (row indices, term indices, distinct terms, L2-normalised weights)."""
    vectors = (
        unpack_counts(block["packed"]) if "packed" in block.column_names else block
    )
    sizes = pc.list_value_length(vectors["weights"]).fill_null(0).to_numpy()
    row_idx = np.repeat(np.arange(len(sizes)), sizes)
    weights = pc.list_flatten(vectors["weights"]).to_numpy()
    if "terms" in vectors.column_names:
        terms = pc.list_flatten(vectors["terms"]).combine_chunks()
    else:
        terms = pa.array(np.arange(len(row_idx)) - (np.cumsum(sizes) - sizes)[row_idx])
    encoded = pc.dictionary_encode(terms)
    norms = np.sqrt(_sum_by_index(row_idx, weights**2, len(sizes)))
    return (
        row_idx,
        encoded.indices.to_numpy(),
        encoded.dictionary,
        weights / np.where(norms > 0, norms, 1)[row_idx],
    )


def _sum_by_index(indices: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    return np.bincount(indices, values, n_groups).astype(np.float64, copy=False)


def _build_term_table(
    block: pa.Table, terms: pa.Array, sums: dict[str, np.ndarray]
) -> pa.Table:
    return pa.table(
        {name: pa.repeat(block[name][0], len(terms)) for name in BLOCK}
        | {"term": terms}
        | sums
    )
