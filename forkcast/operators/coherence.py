"""Topic coherence, measured as the normalised pointwise mutual information (NPMI) of the top terms (Bouma, 2009).

One scan of the corpus blocks counts term pairs for all topics of any number of models. Tasks emit only counts.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.functions.matrices import MAX_DENSE_VALUES, to_matrix
from forkcast.operators.blocks import Block, Blocks, term_key, unpack_blocks


def with_coherence(
    topics: DataFrame, id_cols: Sequence[str], blocks: Blocks
) -> DataFrame:
    """Add `coherence`, the mean NPMI over all pairs of a row's `top_terms`, and `n_reviews`, the corpus size.

    NPMI ranges from -1 (the terms never co-occur in a review) to 1 (they only occur together). `topics` has one row
    per topic, identified by `id_cols`. All topics must have the same number of terms, and at least two. The term
    lists are broadcast, since their size depends on the model settings rather than the corpus.
    """
    topic_table = topics.select(
        *id_cols, F.transform("top_terms", term_key).alias("keys")
    ).toArrow()
    n_reviews = sum(blocks.n_rows.values())
    topic_ids = topic_table.select(id_cols)
    broadcast_keys = topics.sparkSession.sparkContext.broadcast(
        to_matrix(topic_table["keys"])
    )

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_topics, n_terms = broadcast_keys.value.shape
        zeros = np.zeros((n_topics, n_terms, n_terms), np.int64)
        cooccurrences = sum(
            (
                _count_cooccurrences(block, broadcast_keys.value)
                for block in unpack_blocks(batches)
            ),
            zeros,
        )
        rows, first_terms, second_terms = np.nonzero(
            np.triu(np.ones(cooccurrences.shape, bool), 1)
        )
        counts = {
            "pair": first_terms * n_terms + second_terms,
            "both": cooccurrences[rows, first_terms, second_terms],
            "first": cooccurrences[rows, first_terms, first_terms],
            "second": cooccurrences[rows, second_terms, second_terms],
        }
        yield from pa.table(
            {name: topic_ids[name].take(rows) for name in id_cols} | counts
        ).to_batches()

    schema = f"{topics.select(*id_cols).schema.toDDL()}, pair bigint, both bigint, first bigint, second bigint"
    partial_counts = blocks.frame.filter(F.lit(len(topic_table) > 0)).mapInArrow(
        count_pairs, schema
    )
    p_xy, p_x, p_y = (F.sum(name) / n_reviews for name in ("both", "first", "second"))
    npmi = (
        F.when(p_xy == 0, -1.0)
        .when(p_xy == 1, 1.0)
        .otherwise(F.log(p_xy / (p_x * p_y)) / -F.log(p_xy))
    )
    pair_scores = partial_counts.groupBy(*id_cols, "pair").agg(npmi.alias("score"))
    topic_scores = pair_scores.groupBy(*id_cols).agg(F.expr("avg(score) AS coherence"))
    return topics.join(topic_scores, list(id_cols)).withColumn(
        "n_reviews", F.lit(n_reviews).cast("long")
    )


def _count_cooccurrences(block: Block, topic_keys: np.ndarray) -> np.ndarray:
    """Count the documents in the block that contain both terms, for every term pair of each topic."""
    keys, key_indices = np.unique(topic_keys, return_inverse=True)
    block, term_to_key_index = block.against(keys, np.arange(len(keys)))
    cooccurrences = np.zeros((*topic_keys.shape, topic_keys.shape[1]), np.int64)
    for documents, terms, counts in block.dense_batches(
        max(1, MAX_DENSE_VALUES // topic_keys.size)
    ):
        incidence = np.zeros((len(keys), len(documents)), np.float32)
        incidence[term_to_key_index[terms]] = counts.T > 0
        topic_incidence = incidence[key_indices]
        cooccurrences += (topic_incidence @ topic_incidence.mT).astype(np.int64)
    return cooccurrences
