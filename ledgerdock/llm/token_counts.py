"""Token counting by dynamic programming over a trie of pre-tokens, without materializing the tokens."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerdock.llm.arrays import reduce_segments, struct_array
from ledgerdock.llm.columns import apply_chunked_udf, with_struct_fields
from ledgerdock.llm.pieces import Lattice, Vocabulary

# Bytes of text per chunk; one trie is built for each chunk.
_TRIE_BYTES = 4 * 2**20


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens`` and ``log_prob`` (natural log) for each text's most likely segmentation, and ``n_pre_tokens``.

    Ties are broken by fewest tokens. All three columns are 0 for a null or empty text. Returns one row per input row
    and replaces existing columns with these names. Requires no shuffle and broadcasts only the vocabulary.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def compute_token_stats(texts: pa.Array) -> pa.Array:
        lattice = Lattice(broadcast_vocab.value, texts)
        scores, counts = _viterbi_forward(
            lattice, broadcast_vocab.value.log_probs[lattice.pieces]
        )
        return struct_array(
            n_tokens=reduce_segments(
                np.add, counts[lattice.terminals], lattice.token_bounds
            ),
            n_pre_tokens=np.diff(lattice.token_bounds),
            log_prob=reduce_segments(
                np.add, scores[lattice.terminals], lattice.token_bounds
            ),
        )

    schema = "n_tokens bigint, n_pre_tokens bigint, log_prob double"
    return with_struct_fields(
        docs,
        apply_chunked_udf(compute_token_stats, schema, "text", slab_bytes=_TRIE_BYTES),
    )


def _viterbi_forward(
    lattice: Lattice, edge_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the score and token count of the best segmentation ending at each lattice node."""
    scores = np.zeros(lattice.node_count)
    counts = np.zeros(lattice.node_count, np.int64)
    for nodes, edges, offsets in lattice.levels():
        sources = lattice.sources[edges]
        candidate_scores = scores[sources] + edge_scores[edges]
        scores[nodes] = np.maximum.reduceat(candidate_scores, offsets)
        is_best = candidate_scores == scores[lattice.targets[edges]]
        counts[nodes] = (
            np.minimum.reduceat(
                np.where(is_best, counts[sources], lattice.node_count), offsets
            )
            + 1
        )

    scores_view = memoryview(scores)
    counts_view = memoryview(counts)
    for node, incoming_edges in lattice.chained(edge_scores):
        cost, count = min(
            [
                (-(scores_view[source] + score), counts_view[source])
                for source, score in incoming_edges
            ]
        )
        scores_view[node], counts_view[node] = -cost, count + 1
    return scores, counts
