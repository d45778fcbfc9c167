"""Context-tree weighting over bytes, computed from n-gram counts and partitioned across tasks by subtree.

Each byte is decomposed into eight binary decisions. Each decision has a tree of contexts, from 0 to ``depth`` preceding
bytes. A node averages its own Krichevsky-Trofimov (KT) estimate with the product of its children, giving a mixture over
all pruned trees. See Willems, Shtarkov and Tjalkens, "The context-tree weighting method: basic properties", 1995.

An n-gram is packed into an integer, from the most significant byte: the symbol, the preceding byte, and so on.
A node uses the same encoding, with the symbol replaced by a leading 1 followed by the bits decided so far. Dropping a
node's least significant byte gives its parent.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerdock.functions.sql import named_columns
from ledgerdock.llm.arrays import (
    lengths_to_offsets,
    to_byte_buffer,
    is_run_start,
    concat_ranges,
)
from ledgerdock.llm.columns import add_package_to_worker_path

DEPTHS = range(2, 7)
GRAMS_PER_GROUP = 5_000

# Sentinel byte that never occurs in UTF-8. It pads the start of a text and is predicted as the end-of-text symbol.
EDGE = 0xFF


def extract_byte_ngrams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram for each byte and end-of-text symbol, along with the per-text offsets."""
    data, offsets = to_byte_buffer(texts)
    lengths = np.diff(offsets)
    starts = offsets[:-1] + depth * np.arange(len(texts))
    padded = np.full(len(data) + depth * len(texts) + 8, EDGE, np.uint8)
    padded[concat_ranges(starts + depth, lengths)] = data
    windows = np.ndarray(len(padded) - 7, "<i8", padded, strides=(1,)) & (
        256 ** (depth + 1) - 1
    )
    return windows[concat_ranges(starts, lengths + 1)], lengths_to_offsets(lengths + 1)


def with_ngram_log_probs(grams: DataFrame, ngram_count: int, depth: int) -> DataFrame:
    """Add a ``log_prob`` column with the log10 probability of each n-gram's symbol given its context.

    ``grams`` has ``ngram_count`` distinct values of ``key``, each with a training ``count``, which may be 0.

    Each subtree rooted at two bytes of context is weighted in a single task and has at most ``256 ** (depth - 1)``
    n-grams, regardless of corpus size. The top two levels have at most 65,536 nodes, and are collected and broadcast.
    """
    spark = grams.sparkSession
    add_package_to_worker_path(spark)
    subtree = f"shiftright(key, {8 * (depth - 2)}) & 65535"
    groups = grams.groupBy(
        *named_columns(
            subtrees=f"pmod(xxhash64({subtree}), {ngram_count // GRAMS_PER_GROUP + 1})"
        )
    )

    def summarise_subtrees(table: pa.Table) -> pa.Table:
        roots = [root for root, *_ in _compute_subtree_weights(table, depth)]
        parts = [
            [root.nodes >> 8, *root.tallies.T, root.log_weighted] for root in roots
        ]
        return pa.table(
            [np.concatenate(column) for column in zip(*parts)],
            ["node", "zeros", "ones", "log_weighted"],
        )

    summary_df = groups.applyInArrow(
        summarise_subtrees,
        "node bigint, zeros double, ones double, log_weighted double",
    )
    totals = (
        summary_df.groupBy("node")
        .sum("zeros", "ones", "log_weighted")
        .toArrow()
        .sort_by("node")
    )
    top_levels_bc = spark.sparkContext.broadcast(
        _compute_top_level_weights(*(column.to_numpy() for column in totals.columns))
    )

    def append_log_probs(table: pa.Table) -> pa.Table:
        top_probs, remaining_weight = top_levels_bc.value
        log_prob = np.zeros(len(table))
        for roots, root_idx, bit, subtree_prob in _compute_subtree_weights(
            table, depth
        ):
            parent = roots.nodes[root_idx] >> 8
            log_prob += np.log10(
                top_probs[parent, bit] + remaining_weight[parent] * subtree_prob
            )
        return table.append_column("log_prob", pa.array(log_prob))

    return groups.applyInArrow(
        append_log_probs, ", ".join([*map(" ".join, grams.dtypes), "log_prob double"])
    )


@dataclass(frozen=True)
class _TreeLevel:
    """The sorted nodes at one tree depth, with their counts of zeros and ones and their weighted log probabilities.

    ``own_weight`` is the posterior probability that a node is a leaf, given that it is in the tree.
    """

    nodes: np.ndarray
    tallies: np.ndarray
    log_weighted: np.ndarray
    own_weight: np.ndarray

    @classmethod
    def weighted(
        cls, nodes: np.ndarray, bit_counts: np.ndarray, log_children: np.ndarray
    ) -> _TreeLevel:
        log_kt = _log_kt_estimate(bit_counts)
        log_total = np.logaddexp(log_kt, log_children)
        return cls(
            nodes, bit_counts, log_total - math.log(2), np.exp(log_kt - log_total)
        )

    def above(self) -> tuple[_TreeLevel, np.ndarray]:
        """Return the parent level (one less byte of context) and the index of each node's parent in it."""
        is_first_child = is_run_start(self.nodes >> 8)
        run_starts = np.flatnonzero(is_first_child)
        sums = (
            np.add.reduceat(values, run_starts)
            for values in (self.tallies, self.log_weighted)
        )
        return (
            _TreeLevel.weighted(self.nodes[run_starts] >> 8, *sums),
            is_first_child.cumsum() - 1,
        )

    def own_part(self) -> np.ndarray:
        """Return each node's KT estimates for bits 0 and 1, scaled by its posterior weight."""
        return (self.tallies + 0.5) * (
            self.own_weight / (self.tallies.sum(axis=1) + 1)
        )[:, None]


def _compute_subtree_weights(
    table: pa.Table, depth: int
) -> Iterator[tuple[_TreeLevel, np.ndarray, np.ndarray, np.ndarray]]:
    """For each of the eight bit positions, yield the roots and each n-gram's root index, bit and bit probability."""
    keys = table["key"].to_numpy()
    counts = table["count"].to_numpy()
    symbols = keys >> 8 * depth
    contexts = keys & (256**depth - 1)
    for remaining_bits in range(8, 0, -1):
        bit = symbols >> (remaining_bits - 1) & 1
        nodes, node_idx = np.unique(
            (256 | symbols) >> remaining_bits << 8 * depth | contexts,
            return_inverse=True,
        )
        bit_counts = np.bincount(2 * node_idx + bit, counts, 2 * len(nodes)).reshape(
            -1, 2
        )
        level = _TreeLevel(
            nodes, bit_counts, _log_kt_estimate(bit_counts), np.ones(len(nodes))
        )
        probability = level.own_part()[node_idx, bit]
        for _ in range(depth - 2):
            level, parent_idx = level.above()
            node_idx = parent_idx[node_idx]
            probability = (
                level.own_part()[node_idx, bit]
                + (1 - level.own_weight[node_idx]) * probability
            )
        yield level, node_idx, bit, probability


def _compute_top_level_weights(
    nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, log_children: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per depth-1 node, the bit probabilities contributed by depths 0 and 1 and the weight of deeper levels."""
    first_level = _TreeLevel.weighted(
        nodes, np.column_stack([zeros, ones]), log_children
    )
    root_level, parent_idx = first_level.above()
    child_weight = 1 - root_level.own_weight[parent_idx]
    top_probs = np.zeros((2**16, 2))
    remaining_weight = np.zeros(2**16)
    top_probs[nodes] = (
        root_level.own_part()[parent_idx]
        + child_weight[:, None] * first_level.own_part()
    )
    remaining_weight[nodes] = child_weight * (1 - first_level.own_weight)
    return top_probs, remaining_weight


def _log_kt_estimate(bit_counts: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a sequence with the given counts of zeros and ones."""
    return (
        _log_gamma(bit_counts + 0.5).sum(axis=1)
        - _log_gamma(bit_counts.sum(axis=1) + 1)
        - math.log(math.pi)
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    encoded = pa.array(values.ravel()).dictionary_encode()
    results = np.array(
        [math.lgamma(value) for value in encoded.dictionary.to_numpy().tolist()]
    )
    return results[encoded.indices.to_numpy()].reshape(values.shape)
