"""Encode texts by sampling distinct SentencePiece segmentations, and decode them.

Adding Gumbel noise to each segmentation's log probability and taking the top ``k`` is equivalent to sampling without
replacement. A* search finds the top ``k`` without enumerating the rest by generating the noise top-down. See Maddison
et al., "A* sampling", 2014, and Kool et al., "Stochastic beams and where to find them", 2019.

The search runs backward from the end of each text, using the forward scores as an exact heuristic. A hypothesis's best
child inherits its priority, so each entry popped from the agenda is extended directly to a complete segmentation, and
the siblings along that path are added to the agenda. These steps are vectorized across all texts in a chunk.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerdock.llm.arrays import (
    lengths_to_offsets,
    list_array,
    offsets_to_segment_ids,
    reduce_segments,
    splitmix64,
    struct_array,
    bits_to_uniform,
)
from ledgerdock.llm.columns import (
    add_package_to_worker_path,
    apply_chunked_iterator_udf,
    with_struct_fields,
)
from ledgerdock.llm.pieces import Lattice, Vocabulary

# Log probabilities are summed in fixed point so that a text's result does not depend on the preceding texts.
_FIXED_POINT_UNIT = 2.0**-32


def sample_segmentations(
    docs: DataFrame,
    vocabulary: Vocabulary,
    samples: int = 2,
    alpha: float = 0.5,
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add ``segmentations`` in sampling order and a ``round_trip`` flag that is true if all decode to the text.

    Each text gets ``samples`` distinct segmentations, or all of them if fewer exist. A null or empty text gets one
    empty segmentation. Each has ``piece_ids``, ``log_prob`` and ``log_inclusion`` (the log inclusion probability).
    Weighting by ``exp(log_prob - log_inclusion)`` gives unbiased estimates of means over all segmentations. Returns
    one row per input row, replaces existing columns with either output name, and does not shuffle.

    Args:
        alpha: Smoothing exponent applied to the probabilities. Lower values give more varied segmentations.
        key: Column used to seed each row. Rows with the same key and text get the same samples in any task.
    """
    if samples < 1:
        raise ValueError("samples must be at least 1")
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(texts: pa.Array, keys: pa.Array) -> pa.Array:
        return _encode(broadcast_vocab.value, texts, keys.to_numpy(), samples, alpha)

    segmentation_type = (
        "struct<piece_ids: array<int>, log_prob: double, log_inclusion: double>"
    )
    schema = f"segmentations array<{segmentation_type}>, round_trip boolean"
    return with_struct_fields(
        docs,
        apply_chunked_iterator_udf(
            encode, schema, "text", F.xxhash64(F.lit(seed), key)
        ),
    )


def decode_pieces(piece_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of piece ids to text, skipping nulls and unknown ids and replacing invalid UTF-8."""
    spark = SparkSession.active()
    add_package_to_worker_path(spark)
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)

    def decode(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        valid_idx = np.flatnonzero(
            (ids >= 0) & (ids < len(broadcast_vocab.value.spellings))
        )
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        return broadcast_vocab.value.spell(
            ids[valid_idx], np.searchsorted(valid_idx, offsets)
        )

    return F.make_valid_utf8(F.arrow_udf(decode, "binary")(piece_ids).cast("string"))


def _encode(
    vocabulary: Vocabulary,
    texts: pa.Array,
    keys: np.ndarray,
    samples: int,
    alpha: float,
) -> pa.Array:
    lattice = Lattice(vocabulary, texts)
    search = _AStarSearch(lattice, alpha * vocabulary.log_probs[lattice.pieces], keys)
    paths, threshold = search.best(samples)

    segmentations = []
    round_trip = np.ones(len(texts), bool)
    for path in paths:
        ids = lattice.pieces[path.edges].astype(np.int32)
        matches_input = pc.equal(
            vocabulary.spell(ids, path.bounds), texts.cast(pa.binary())
        )
        round_trip &= matches_input.to_numpy(zero_copy_only=False) | (
            path.priority == -np.inf
        )
        id_lists = list_array(ids, path.bounds)
        log_inclusion = _gumbel_log_survival(path.log_prob - threshold)
        segmentations.append(
            struct_array(
                piece_ids=id_lists, log_prob=path.log_prob, log_inclusion=log_inclusion
            )
        )
    has_sample = np.column_stack([path.priority > -np.inf for path in paths])
    text_idx, sample_idx = np.nonzero(has_sample)
    by_text = pa.concat_arrays(segmentations).take(sample_idx * len(texts) + text_idx)
    return struct_array(
        segmentations=list_array(by_text, lengths_to_offsets(has_sample.sum(axis=1))),
        round_trip=round_trip,
    )


@dataclass(frozen=True)
class _SegmentationPath:
    """One segmentation for each text that has any left, plus the agenda entries created while finding it.

    Each step has one entry: the hypothesis that shares the path's suffix after that step, then takes an edge that is
    not in the ``tried`` bitmask. The entry's priority is its score in ``offers``, truncated at the path's priority.
    """

    priority: np.ndarray
    log_prob: np.ndarray
    bounds: np.ndarray
    ends: np.ndarray
    edges: np.ndarray
    log_behind: np.ndarray
    tried: np.ndarray
    offers: np.ndarray


class _AStarSearch:
    """Gumbel-perturbed A* search over the lattice for a batch of texts."""

    def __init__(
        self, lattice: Lattice, edge_scores: np.ndarray, keys: np.ndarray
    ) -> None:
        self._lattice = lattice
        self._keys = keys
        self._streams = 0
        forward = _forward_scores(lattice, edge_scores)
        edge_log_probs = np.minimum(
            forward[lattice.sources] + edge_scores - forward[lattice.targets], 0
        )
        self._units = np.rint(edge_log_probs / _FIXED_POINT_UNIT).astype(np.int64)
        self._chances = np.exp(edge_log_probs)

        # For each edge: its index among its node's incoming edges, and the probability mass before and after it.
        self._slots = np.arange(len(edge_scores)) - lattice.edge_bounds[lattice.targets]
        edges_by_slot = [
            np.flatnonzero(self._slots == slot)
            for slot in range(1, self._slots.max(initial=0) + 1)
        ]
        mass_before = np.zeros(len(edge_scores))
        self._after = np.zeros(len(edge_scores))
        for edges in edges_by_slot:
            mass_before[edges] = mass_before[edges - 1] + self._chances[edges - 1]
        for edges in reversed(edges_by_slot):
            self._after[edges - 1] = self._after[edges] + self._chances[edges]
        self._log_others = _safe_log(mass_before + self._after)

    def best(self, num_paths: int) -> tuple[list[_SegmentationPath], np.ndarray]:
        """Return the top ``num_paths`` paths and the priority of the next best path."""
        lattice = self._lattice
        text_count = len(self._keys)
        priority = _gumbel_noise(self._new_stream())
        edge_by_end = np.full(lattice.text_bounds[-1] + 1, -1)
        prefix_ends = lattice.text_bounds[1:]
        nodes = np.zeros(text_count, np.intp)
        paths = []
        for _ in range(num_paths):
            self._dive(edge_by_end, nodes, prefix_ends)
            paths.append(self._expand(edge_by_end, prefix_ends, priority))
            priority, edge_by_end, nodes, prefix_ends = self._pop(paths)
        return paths, priority

    def _new_stream(self) -> np.ndarray:
        """Return fresh random bits for each text, seeded only by its key."""
        self._streams += 1
        return splitmix64(self._keys, self._streams)

    def _dive(
        self, edge_by_end: np.ndarray, nodes: np.ndarray, prefix_ends: np.ndarray
    ) -> None:
        """Complete the hypotheses at ``nodes`` in place by segmenting each text's prefix up to ``prefix_ends``.

        Following the best child is equivalent to sampling an edge by its probability. Pre-tokens are independent, so
        they are all processed together.
        """
        lattice = self._lattice
        stream = self._new_stream()
        token_text_ids = offsets_to_segment_ids(lattice.token_bounds)
        pending_tokens = np.flatnonzero(
            lattice.token_ends <= prefix_ends[token_text_ids]
        )
        mid_token_texts = np.flatnonzero(nodes)
        text_ids = np.concatenate([token_text_ids[pending_tokens], mid_token_texts])
        positions = np.concatenate(
            [lattice.token_ends[pending_tokens], prefix_ends[mid_token_texts]]
        )
        nodes = np.concatenate(
            [lattice.terminals[pending_tokens], nodes[mid_token_texts]]
        )
        is_chained = nodes >= lattice.first_chained
        for text_id, position, node in zip(
            text_ids[is_chained], positions[is_chained], nodes[is_chained]
        ):
            back_offsets = np.arange(lattice.chain_depths[node - lattice.first_chained])
            edges = self._draw_edges(
                node - back_offsets,
                stream[[text_id]],
                position - back_offsets - lattice.text_bounds[text_id],
            )
            steps = _follow_strides(lattice.lengths[edges])
            edge_by_end[position - steps] = edges[steps]

        text_ids = text_ids[~is_chained]
        positions = positions[~is_chained]
        nodes = nodes[~is_chained]
        while len(nodes):
            edges = self._draw_edges(
                nodes, stream[text_ids], positions - lattice.text_bounds[text_ids]
            )
            edge_by_end[positions] = edges
            active = np.flatnonzero(nodes := lattice.sources[edges])
            text_ids = text_ids[active]
            positions = positions[active] - lattice.lengths[edges[active]]
            nodes = nodes[active]

    def _draw_edges(
        self, nodes: np.ndarray, streams: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Sample one incoming edge per node by probability, seeded by the stream and the position in the text."""
        uniforms = bits_to_uniform(splitmix64(streams, positions))
        edges = self._lattice.edge_bounds[nodes]
        active = np.flatnonzero(uniforms < self._after[edges])
        while len(active):
            edges[active] += 1
            active = active[uniforms[active] < self._after[edges[active]]]
        return edges

    def _expand(
        self, edge_by_end: np.ndarray, prefix_ends: np.ndarray, priority: np.ndarray
    ) -> _SegmentationPath:
        """Build the path completed by `_dive`, with a perturbed score for the siblings of each newly sampled edge."""
        ends = np.flatnonzero(edge_by_end >= 0)
        edges = edge_by_end[ends]
        offsets = np.searchsorted(ends, self._lattice.text_bounds, "right")
        lengths = np.diff(offsets)
        prefix_sums = lengths_to_offsets(self._units[edges])
        suffix_log_probs = (
            np.repeat(prefix_sums[offsets[1:]], lengths) - prefix_sums[1:]
        ) * _FIXED_POINT_UNIT
        positions = ends - np.repeat(self._lattice.text_bounds[:-1], lengths)
        noise = _gumbel_noise(
            splitmix64(np.repeat(self._new_stream(), lengths), positions)
        )
        sibling_scores = np.where(
            ends <= np.repeat(prefix_ends, lengths),
            suffix_log_probs + self._log_others[edges] + noise,
            -np.inf,
        )
        log_prob = np.diff(prefix_sums[offsets]) * _FIXED_POINT_UNIT
        return _SegmentationPath(
            priority,
            log_prob,
            offsets,
            ends,
            edges,
            suffix_log_probs,
            1 << self._slots[edges],
            sibling_scores,
        )

    def _pop(
        self, paths: list[_SegmentationPath]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Pop each text's best agenda entry and return its priority, edges by end position, node and prefix end."""
        lattice = self._lattice
        best_scores = [
            reduce_segments(np.maximum, path.offers, path.bounds, -np.inf)
            for path in paths
        ]
        priorities = np.array(
            [
                _truncate_gumbel(score, path.priority)
                for score, path in zip(best_scores, paths)
            ]
        )
        priority = priorities.max(axis=0)
        best_path_idx = np.where(priority > -np.inf, priorities.argmax(axis=0), -1)

        edge_by_end = np.full(lattice.text_bounds[-1] + 1, -1)
        nodes = np.zeros(len(priority), np.intp)
        prefix_ends = lattice.text_bounds[:-1].copy()
        uniforms = bits_to_uniform(self._new_stream())
        noise = _gumbel_noise(self._new_stream())
        for text_id in np.flatnonzero(best_path_idx >= 0).tolist():
            path = paths[best_path_idx[text_id]]
            start, stop = path.bounds[text_id : text_id + 2]
            step = start + path.offers[start:stop].argmax()
            edge_by_end[path.ends[step:stop]] = path.edges[step:stop]
            edge_by_end[path.ends[step]] = edge = self._take_sibling(
                path, step, uniforms[text_id], noise[text_id]
            )
            nodes[text_id], prefix_ends[text_id] = (
                lattice.sources[edge],
                path.ends[step] - lattice.lengths[edge],
            )
        return priority, edge_by_end, nodes, prefix_ends

    def _take_sibling(
        self, path: _SegmentationPath, step: int, uniform: float, noise: float
    ) -> int:
        """Sample the untried edge that inherits an entry's priority, and requeue the rest at a lower priority."""
        node = self._lattice.targets[path.edges[step]]
        tried_mask = int(path.tried[step])
        start, stop = self._lattice.edge_bounds[node : node + 2]
        slot_probs = enumerate(self._chances[start:stop].tolist())
        untried = {
            slot: prob
            for slot, prob in slot_probs
            if prob and not tried_mask >> slot & 1
        }
        uniform *= sum(untried.values())
        for slot, prob in untried.items():
            if (uniform := uniform - prob) < 0:
                break
        del untried[slot]
        path.tried[step] |= 1 << slot
        score = (
            path.log_behind[step] + np.log(sum(untried.values())) + noise
            if untried
            else -np.inf
        )
        path.offers[step] = _truncate_gumbel(score, path.offers[step])
        return start + slot


def _forward_scores(lattice: Lattice, edge_scores: np.ndarray) -> np.ndarray:
    """Compute each node's forward score: the log of the total weight of all segmentations ending there."""
    forward = np.zeros(lattice.node_count)
    for nodes, edges, edge_offsets in lattice.levels():
        forward[nodes] = np.logaddexp.reduceat(
            forward[lattice.sources[edges]] + edge_scores[edges], edge_offsets
        )

    forward_view = memoryview(forward)
    for node, incoming_edges in lattice.chained(edge_scores):
        max_score = max(
            log_weights := [
                forward_view[source] + score for source, score in incoming_edges
            ]
        )
        forward_view[node] = max_score + math.log(
            sum([math.exp(log_weight - max_score) for log_weight in log_weights])
        )
    return forward


def _follow_strides(strides: np.ndarray) -> np.ndarray:
    """Return the positions visited by starting at 0 and repeatedly advancing by the current position's stride."""
    strides_view = memoryview(strides)
    position = 0
    positions = []
    while position < len(strides_view):
        positions.append(position)
        position += strides_view[position]
    return np.array(positions)


def _gumbel_noise(bits: np.ndarray) -> np.ndarray:
    return -np.log(-np.log(bits_to_uniform(bits)))


def _truncate_gumbel(gumbel: np.ndarray, upper_bound: np.ndarray) -> np.ndarray:
    """Convert a Gumbel sample to one from the same distribution truncated at ``upper_bound``."""
    return -np.logaddexp(-gumbel, -upper_bound)


def _gumbel_log_survival(margin: np.ndarray) -> np.ndarray:
    """Return ``log P(G + margin > 0)`` for Gumbel noise ``G``. For very negative margins this reduces to ``margin``."""
    return np.where(
        margin < -30, margin, np.log(-np.expm1(-np.exp(margin.clip(-30, 30))))
    )


def _safe_log(values: np.ndarray) -> np.ndarray:
    return np.log(values, out=np.full_like(values, -np.inf), where=values > 0)
