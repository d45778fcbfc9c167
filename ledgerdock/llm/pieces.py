"""A SentencePiece vocabulary as a unigram model, and the lattice of all segmentations of a batch of texts.

Texts are split into pre-tokens at boundaries that no piece can span. The distinct pre-tokens are stored in a trie, and
the lattice is built on that trie: a node is a prefix, and its incoming edges are the pieces that can end it. Results
computed for a node are therefore shared by every pre-token with that prefix. A pre-token too long for the trie is
stored as a separate chain of nodes, one per byte, with edges defined the same way.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from ledgerdock.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    to_byte_buffer,
    is_run_start,
    offsets_to_segment_ids,
    concat_ranges,
)

DEFAULT_MODEL = "piece_bpe_32k.model"

MAX_TRIE_DEPTH = 1_024
"""Longer pre-tokens are stored as chains, since levels with few nodes vectorize poorly. Does not affect results."""


class Trie:
    """A prefix tree of distinct, non-empty byte strings. Node 0 is the root, and nodes are numbered in level order."""

    def __init__(self, strings: pa.Array) -> None:
        data, offsets = to_byte_buffer(strings)
        order = pc.sort_indices(strings).to_numpy().astype(np.intp)
        positions = offsets[order]
        ends = offsets[order + 1]
        nodes = np.zeros(len(order), np.intp)
        self._node_at = np.zeros(len(data) + 1, np.intp)
        origins, node_count = [np.array([len(data)])], 1
        while len(positions):
            is_new = is_run_start(nodes << 8 | data[positions])
            self._node_at[positions] = nodes = is_new.cumsum() + (node_count - 1)
            origins.append(positions[is_new])
            node_count += len(origins[-1])
            has_next = (positions := positions + 1) < ends
            positions = positions[has_next]
            ends = ends[has_next]
            nodes = nodes[has_next]

        self._origins = np.concatenate(origins)
        self._levels = lengths_to_offsets(np.array([len(level) for level in origins]))
        self._depths = offsets_to_segment_ids(self._levels)
        self.last_bytes = np.append(data, np.uint8(0))[self._origins]
        self.parents = self.ancestors(np.arange(node_count), 1)
        self.terminals = self._node_at[offsets[1:] - 1]

    def __len__(self) -> int:
        return len(self._origins)

    def levels(self) -> Iterator[slice]:
        """Yield a slice of node IDs for each depth below the root."""
        return (
            slice(start, stop) for start, stop in pairwise(self._levels[1:].tolist())
        )

    def ancestors(self, nodes: np.ndarray, distances: np.ndarray | int) -> np.ndarray:
        """Return the ancestor ``distances`` levels above each node."""
        return self._node_at[
            np.where(
                distances < self._depths[nodes], self._origins[nodes] - distances, -1
            )
        ]


@dataclass(frozen=True)
class Vocabulary:
    """The bytes and log probability of each piece, indexed by ID. ``byte_ids`` are the 256 byte-fallback pieces.

    Texts get one leading space and are not normalized, so decoding is lossless. A character that has no piece is
    encoded with byte fallback.
    """

    spellings: pa.Array
    log_probs: np.ndarray
    byte_ids: np.ndarray

    @classmethod
    def load(cls, path: str | Path | None = None) -> Vocabulary:
        """Load a model with byte fallback, by default `DEFAULT_MODEL` in the ``TOKENIZER_DIR`` directory.

        A unigram model's scores are used directly. A BPE model has only ranks, which are converted to probabilities
        using Zipf's law.
        """
        model = SentencePieceProcessor(
            model_file=str(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
        )
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(
                "the model has no byte fallback, so it cannot spell every text"
            )

        def decode_piece(piece_id: int) -> bytes:
            if (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_unused(piece_id)
            ):
                return b""
            piece = model.id_to_piece(piece_id)
            return (
                bytes.fromhex(piece[3:5])
                if model.is_byte(piece_id)
                else piece.replace("▁", " ").encode()
            )

        scores = np.array([model.get_score(i) for i in range(len(model))])
        if np.all(scores == scores.round()):
            is_ranked = np.array(
                [
                    bool(decode_piece(i)) and not model.is_byte(i)
                    for i in range(len(model))
                ]
            )
            zipf_weights = 1 / np.where(is_ranked, is_ranked.cumsum(), len(model))
            scores = np.log(zipf_weights / zipf_weights.sum())
        scores[byte_ids] = scores.min()
        return cls(
            pa.array(map(decode_piece, range(len(model))), pa.binary()),
            scores,
            np.array(byte_ids),
        )

    def spell(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode sequences of piece IDs to bytes and strip the added leading space. Control pieces are skipped."""
        data, piece_offsets = to_byte_buffer(self.spellings.take(ids))
        decoded = binary_array(data, piece_offsets[offsets])
        return pc.if_else(
            pc.starts_with(decoded, " "),
            pc.binary_replace_slice(decoded, 0, 1, b""),
            decoded,
        )

    @cached_property
    def matcher(self) -> _AhoCorasickMatcher:
        """The piece matcher, built once on each worker that receives the vocabulary."""
        return _AhoCorasickMatcher(self)


class _AhoCorasickMatcher:
    """An Aho-Corasick automaton that maps each state to the pieces ending there."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        pieces = vocabulary.spellings.to_pylist()
        byte_ids = vocabulary.byte_ids.tolist()
        fallbacks = {bytes([byte]): piece_id for byte, piece_id in enumerate(byte_ids)}
        ids = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if piece and fallbacks.get(piece) != piece_id
        }

        def find_suffix_ids(piece: bytes) -> list[int]:
            suffixes = [
                piece[start:] for start in range(len(piece)) if piece[start:] in ids
            ]
            needs_fallback = bool(piece) and (
                not suffixes or len(suffixes[-1].decode()) > 1
            )
            return [ids[suffix] for suffix in suffixes] + (
                [fallbacks[piece[-1:]]] if needs_fallback else []
            )

        suffix_ids = [find_suffix_ids(piece) for piece in pieces]
        self.endings = np.array(
            [piece_id for piece_ids in suffix_ids for piece_id in piece_ids]
        )
        self.ending_bounds = lengths_to_offsets(
            np.array([len(piece_ids) for piece_ids in suffix_ids])
        )
        self.lengths = np.array([len(piece) for piece in pieces])

        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        for first, second in {pair for piece in ids for pair in pairwise(piece)}:
            self._may_cut[first, second] = False
        self._build_automaton(fallbacks | ids)

    def pre_token_bounds(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Return pre-token byte offsets, splitting texts between characters that are not adjacent in any piece."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut.reshape(-1)[
            data[:-1].astype(np.intp) << 8 | data[1:]
        ]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def states_along(self, data: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Return the state after each byte of the pre-tokens. The lookback is bounded by the maximum piece length."""
        states = np.zeros(len(data), np.intp)
        for distance in reversed(range(self.lengths.max())):
            positions = np.flatnonzero(depths > distance)
            states[positions] = self.moves[
                states[positions], data[positions - distance]
            ]
        return states

    def _build_automaton(self, ids: dict[bytes, int]) -> None:
        trie = Trie(pa.array(list(ids), pa.binary()))
        self.moves = np.zeros((len(trie), 256), np.min_scalar_type(len(trie)))
        self.longest = np.full(len(trie), -1)
        self.longest[trie.terminals] = list(ids.values())
        fail_links = np.zeros(len(trie), np.intp)
        for level in trie.levels():
            parents = trie.parents[level]
            last_bytes = trie.last_bytes[level]
            fail_links[level] = self.moves[fail_links[parents], last_bytes]
            self.moves[parents, last_bytes] = np.arange(level.start, level.stop)
            self.moves[level] = self.moves[fail_links[level]]
            self.longest[level] = np.where(
                self.longest[level] < 0,
                self.longest[fail_links[level]],
                self.longest[level],
            )


class Lattice:
    """The segmentation lattice of a batch of texts.

    Attributes:
        text_bounds: The byte offsets of the texts. ``token_ends`` holds the end byte offset of each pre-token.
        token_bounds: The offsets of the texts into the pre-tokens. ``terminals`` holds each pre-token's final node.
        edge_bounds: The offsets of each node's incoming edges, which are ordered longest piece first. ``sources``
            and ``pieces`` hold each edge's source node and piece ID.
        first_chained: The first chain node, after the trie nodes. ``chain_depths`` holds each chain node's prefix
            length in bytes.
    """

    def __init__(self, vocabulary: Vocabulary, texts: pa.Array) -> None:
        matcher = vocabulary.matcher
        data, offsets = to_byte_buffer(texts)
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], ord(" "))
        self.text_bounds = offsets + lengths_to_offsets(non_empty)

        token_offsets = matcher.pre_token_bounds(data, self.text_bounds)
        tokens = binary_array(data, token_offsets).dictionary_encode()
        is_long = pc.binary_length(tokens.dictionary).to_numpy() > MAX_TRIE_DEPTH
        self._trie = trie = Trie(tokens.dictionary.filter(~is_long))
        chains, chain_offsets = to_byte_buffer(tokens.dictionary.filter(is_long))
        self.first_chained = len(trie)
        self.chain_depths = concat_ranges(1, np.diff(chain_offsets))
        terminals = np.empty(len(is_long), np.intp)
        terminals[~is_long], terminals[is_long] = (
            trie.terminals,
            len(trie) + chain_offsets[1:] - 1,
        )
        self.token_ends, self.token_bounds = token_offsets[1:], np.searchsorted(
            token_offsets, self.text_bounds
        )
        self.terminals = terminals[tokens.indices.to_numpy()]

        states = np.zeros(len(trie), np.intp)
        for level in trie.levels():
            states[level] = matcher.moves[
                states[trie.parents[level]], trie.last_bytes[level]
            ]
        longest_matches = matcher.longest[
            np.append(states[1:], matcher.states_along(chains, self.chain_depths))
        ]
        in_degrees = np.diff(matcher.ending_bounds)[longest_matches]
        self.node_count = len(trie) + len(chains)
        self.edge_bounds = np.append(0, lengths_to_offsets(in_degrees))
        self.pieces = matcher.endings[
            concat_ranges(matcher.ending_bounds[longest_matches], in_degrees)
        ]
        self.targets, self.lengths = (
            offsets_to_segment_ids(self.edge_bounds),
            matcher.lengths[self.pieces],
        )

        n_trie_edges = self.edge_bounds[len(trie)]
        targets = self.targets[n_trie_edges:]
        lengths = self.lengths[n_trie_edges:]
        chain_sources = np.where(
            lengths < self.chain_depths[targets - len(trie)], targets - lengths, 0
        )
        self.sources = np.append(
            trie.ancestors(self.targets[:n_trie_edges], self.lengths[:n_trie_edges]),
            chain_sources,
        )

    def levels(self) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Yield each trie level in topological order: its nodes, their edges, and each node's offset into those edges."""
        for nodes in self._trie.levels():
            start = self.edge_bounds[nodes.start]
            stop = self.edge_bounds[nodes.stop]
            yield nodes, slice(start, stop), self.edge_bounds[nodes] - start

    def chained(
        self, edge_scores: np.ndarray
    ) -> Iterator[tuple[int, Iterator[tuple[int, float]]]]:
        """Yield each chain node with the ``(source, score)`` of its incoming edges, to complete a forward pass."""
        offsets, sources, scores = map(
            memoryview, (self.edge_bounds, self.sources, edge_scores)
        )
        for node, (start, stop) in enumerate(
            pairwise(offsets[self.first_chained :]), self.first_chained
        ):
            yield node, zip(sources[start:stop], scores[start:stop])
