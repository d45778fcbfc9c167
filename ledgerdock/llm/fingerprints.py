"""Text fingerprints and span comparisons based on polynomial prefix hashes.

A text's prefix array holds the hash of each of its prefixes, modulo two primes. Two entries give the hash of any span,
and binary search finds the longest common extension of two positions. See Karp and Rabin, "Efficient randomized
pattern-matching algorithms", 1987. Positions (0-based) and lengths count code points. The hashes are not cryptographic.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerdock.llm.arrays import (
    TEXT_CHUNK_BYTES,
    binary_array,
    lengths_to_offsets,
    to_code_points,
    concat_ranges,
)
from ledgerdock.llm.columns import apply_chunked_udf, sanitize_text

# (prime modulus, base) for each polynomial hash.
POLYNOMIALS = ((2_147_483_647, 1_583_458_089), (2_147_483_629, 1_103_515_245))

# A fingerprint stores prefix and suffix hashes at checkpoint lengths: 1 to 9, then eight lengths per doubling.
_CHECKPOINTS_PER_DOUBLING = 8
_CHECKPOINT_LENGTHS = np.array(
    [((8 + i % 8) << (i // 8)) - 7 for i in range(28 * _CHECKPOINTS_PER_DOUBLING)]
)
_HEADER_FIELDS = 3


class PrefixHashes:
    """Prefix hash arrays for a batch of concatenated texts, with the per-text offsets in ``bounds``."""

    def __init__(self, texts: pa.Array) -> None:
        code_points, self.bounds = to_code_points(texts)
        self._size = len(code_points)
        self._powers = [
            _powers(base, prime, max(self._size.bit_length(), 21))
            for prime, base in POLYNOMIALS
        ]
        coefficients = code_points + np.int64(1)
        terms = (coefficients * powers[: self._size] for powers in self._powers)
        self._sums = [
            lengths_to_offsets(term - term // prime * prime)
            for term, (prime, _) in zip(terms, POLYNOMIALS)
        ]

    def of_spans(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return position-independent hashes of the given spans, with one row per polynomial."""
        rows = []
        for sums, powers, (prime, base) in zip(self._sums, self._powers, POLYNOMIALS):
            shifted = (
                (sums[starts + lengths] - sums[starts])
                % prime
                * powers[self._size - starts]
                % prime
            )
            rows.append(shifted * pow(base, -self._size, prime) % prime)
        return np.array(rows)

    def of_windows(self, length: int) -> np.ndarray:
        """Pack both hashes of each sliding window into one key. Keys are only comparable within the returned array."""
        keys = np.zeros(max(self._size - length + 1, 0), np.int64)
        for sums, powers, (prime, _) in zip(self._sums, self._powers, POLYNOMIALS):
            hashes = sums[length:] - sums[:-length]
            hashes -= hashes // prime * prime
            hashes *= powers[self._size : length - 1 : -1]
            hashes -= hashes // prime * prime
            keys <<= 31
            keys |= hashes
        return keys

    def equal(
        self, left_starts: np.ndarray, right_starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Check each pair of spans for equality by comparing their hashes."""
        return (
            self.of_spans(left_starts, lengths) == self.of_spans(right_starts, lengths)
        ).all(axis=0)

    def common_extension(
        self, left_starts: np.ndarray, right_starts: np.ndarray, max_len: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest common extension of each pair of positions, capped at ``max_len``."""
        min_len = np.zeros_like(max_len)
        while np.any(min_len < max_len):
            mid = (min_len + max_len + 1) // 2
            is_match = self.equal(left_starts, right_starts, mid)
            min_len = np.where(is_match, mid, min_len)
            max_len = np.where(is_match, max_len, mid - 1)
        return min_len


def fingerprint(text: Column | str) -> Column:
    """Return a hex fingerprint whose size is logarithmic in the text length. Null is treated as empty.

    It consists of four-byte fields: the text length, the two full-text hashes, and a prefix hash and a suffix hash
    for each checkpoint length.
    """
    return F.lower(F.hex(apply_chunked_udf(_compute_fingerprints, "binary", text)))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate from two fingerprints the fraction of the longer text covered by a common prefix or suffix.

    Returns 1 only for equal texts, and null if either input is null. Both lengths are found by binary search and rounded
    down to a checkpoint, losing less than a ninth. If the texts are available, `overlap` also counts interior matches.
    """

    def compute_similarity(pair: Column) -> Column:
        lengths = [
            F.conv(F.hex(F.substring(pair[side], 1, 4)), 16, 10).cast("bigint")
            for side in (0, 1)
        ]
        shared_len = F.least(
            _common_affix_length(pair, 0) + _common_affix_length(pair, 1), *lengths
        )
        return F.when(pair[0] == pair[1], 1.0).when(
            pair[0] != pair[1], shared_len / F.greatest(*lengths)
        )

    return F.transform(
        F.array(F.array(F.unhex(left), F.unhex(right))), compute_similarity
    )[0]


def overlap(left: Column | str, right: Column | str, min_span: int = 16) -> Column:
    """Return the exact overlap as a fraction of the longer text. Null is treated as empty, and equal texts return 1.

    A code point is shared if it is in the common prefix or suffix, or in a span of at least ``min_span`` that occurs
    anywhere in the other text. The smaller of the two texts' counts is used, so repetition does not inflate the score.
    """
    if min_span < 1:
        raise ValueError("min_span must be at least 1")

    def compute_overlap(*columns: pa.Array) -> pa.Array:
        hashes = PrefixHashes(pa.concat_arrays(columns))
        shared_len = _count_shared_code_points(hashes, min_span).min(axis=0)
        max_len = np.diff(hashes.bounds).reshape(2, -1).max(axis=0)
        return pa.array(np.where(max_len > 0, shared_len / max_len.clip(1), 1.0))

    return apply_chunked_udf(
        compute_overlap,
        "double",
        left,
        sanitize_text(right),
        slab_bytes=TEXT_CHUNK_BYTES // 4,
    )


def common_extension(
    left: Column | str, left_start: Column, right: Column | str, right_start: Column
) -> Column:
    """Return the exact match length in code points from the given positions; 0 if either is null or out of bounds."""

    def compute_extension(*columns: pa.Array) -> pa.Array:
        hashes, positions, max_len = _locate_span_pairs(*columns)
        return pa.array(hashes.common_extension(*positions, max_len.clip(0)))

    return apply_chunked_udf(
        compute_extension, "bigint", left, sanitize_text(right), left_start, right_start
    )


def spans_equal(
    left: Column | str,
    left_start: Column,
    right: Column | str,
    right_start: Column,
    length: Column,
) -> Column:
    """Check whether two spans are equal; false if a start or the length is null, or a span is out of bounds."""

    def compare_spans(*columns: pa.Array) -> pa.Array:
        hashes, positions, max_len = _locate_span_pairs(*columns[:-1])
        lengths = _to_int64_array(columns[-1])
        in_bounds = (lengths >= 0) & (lengths <= max_len)
        return pa.array(in_bounds & hashes.equal(*positions, lengths * in_bounds))

    return apply_chunked_udf(
        compare_spans,
        "boolean",
        left,
        sanitize_text(right),
        left_start,
        right_start,
        length,
    )


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    hashes = PrefixHashes(texts)
    starts = hashes.bounds[:-1]
    ends = hashes.bounds[1:]
    counts = np.searchsorted(_CHECKPOINT_LENGTHS, ends - starts, "right")
    offsets = lengths_to_offsets(_HEADER_FIELDS + 2 * counts)
    fields = np.empty(offsets[-1], ">u4")
    fields[offsets[:-1] + np.arange(_HEADER_FIELDS)[:, None]] = [
        ends - starts,
        *hashes.of_spans(starts, ends - starts),
    ]

    lengths = _CHECKPOINT_LENGTHS[concat_ranges(0, counts)]
    affix_starts = np.column_stack(
        [np.repeat(starts, counts), np.repeat(ends, counts) - lengths]
    )
    fields[concat_ranges(offsets[:-1] + _HEADER_FIELDS, 2 * counts)] = hashes.of_spans(
        affix_starts, lengths[:, None]
    )[0].ravel()
    return binary_array(fields.view(np.uint8), 4 * offsets)


def _common_affix_length(pair: Column, affix: int) -> Column:
    """Return the longest checkpoint length at which two fingerprints share a prefix (``affix`` 0) or suffix (1)."""

    def advance(matched: Column, stride: Column) -> Column:
        position = 4 * (_HEADER_FIELDS + 2 * (matched + stride - 1) + affix) + 1
        left, right = (F.substring(pair[side], position, 4) for side in (0, 1))
        return F.when(
            (F.length(left) > 0) & (left == right), matched + stride
        ).otherwise(matched)

    strides = F.array(
        *(
            F.lit(2**power)
            for power in reversed(range(len(_CHECKPOINT_LENGTHS).bit_length()))
        )
    )
    return F.expr(f"array(0L, {', '.join(map(str, _CHECKPOINT_LENGTHS))})")[
        F.aggregate(strides, F.lit(0), advance)
    ]


def _count_shared_code_points(hashes: PrefixHashes, min_span: int) -> np.ndarray:
    """Count each text's code points shared with its pair in two concatenated columns. Returns one row per column."""
    starts = hashes.bounds[:-1].reshape(2, -1)
    ends = hashes.bounds[1:].reshape(2, -1)
    keys = hashes.of_windows(min_span)
    match_lengths = np.zeros(hashes.bounds[-1] + 1, np.int32)
    min_lengths = (ends - starts).min(axis=0)
    for pair in np.flatnonzero(min_lengths >= min_span):
        left, right = (
            slice(start, end - min_span + 1)
            for start, end in zip(starts[:, pair], ends[:, pair])
        )
        match_lengths[left], match_lengths[right] = _among(
            keys[left], keys[right]
        ), _among(keys[right], keys[left])
    match_lengths *= min_span

    # Common prefixes and suffixes longer than min_span are already covered by the window matches.
    max_affix_len = min_lengths.clip(max=min_span)
    candidate_lens = np.minimum(np.arange(min_span + 1)[:, None], max_affix_len)
    suffix_len = (
        candidate_lens
        * hashes.equal(
            ends[0] - candidate_lens, ends[1] - candidate_lens, candidate_lens
        )
    ).max(axis=0)
    for positions, lengths in (
        (starts, hashes.common_extension(*starts, max_affix_len)),
        (ends - suffix_len, suffix_len),
    ):
        np.maximum.at(match_lengths, positions.ravel(), np.tile(lengths, 2))

    positions = np.flatnonzero(match_lengths)
    covered_ends = np.maximum.accumulate(positions + match_lengths[positions])
    newly_covered = np.minimum(
        np.diff(covered_ends, prepend=0), match_lengths[positions]
    )
    return np.diff(
        lengths_to_offsets(newly_covered)[np.searchsorted(positions, hashes.bounds)]
    ).reshape(2, -1)


def _among(keys: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Test each key for membership in ``others``, using a hash table on the low bits and a sorted overflow array."""
    mask = 2 ** (len(others).bit_length() + 1) - 1
    table = np.full(mask + 1, -1)
    slots = others & mask
    table[slots] = others
    found = table[keys & mask] == keys
    if len(overflow := np.sort(others[table[slots] != others])):
        table[overflow & mask] = -2
        collisions = np.flatnonzero(table[keys & mask] == -2)
        found[collisions] |= (
            overflow.take(np.searchsorted(overflow, keys[collisions]), mode="clip")
            == keys[collisions]
        )
    return found


def _locate_span_pairs(
    left: pa.Array, right: pa.Array, left_start: pa.Array, right_start: pa.Array
) -> tuple[PrefixHashes, np.ndarray, np.ndarray]:
    """Return both columns' hashes, absolute start positions and each pair's max span length (-1 if out of bounds)."""
    hashes = PrefixHashes(pa.concat_arrays([left, right]))
    starts = np.append(_to_int64_array(left_start), _to_int64_array(right_start))
    lengths = np.diff(hashes.bounds)
    in_bounds = (starts >= 0) & (starts <= lengths)
    max_len = np.where(in_bounds, lengths - starts, -1).reshape(2, -1).min(axis=0)
    return hashes, (hashes.bounds[:-1] + starts * in_bounds).reshape(2, -1), max_len


def _to_int64_array(column: pa.Array) -> np.ndarray:
    return column.cast(pa.int64()).fill_null(-1).to_numpy()


@lru_cache(maxsize=len(POLYNOMIALS))
def _powers(base: int, prime: int, doublings: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    for _ in range(doublings):
        powers = np.append(powers, powers * pow(base, len(powers), prime) % prime)
    return powers.astype(np.int32)
