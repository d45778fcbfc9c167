"""NumPy representations of text batches, for processing on executors.

Ragged arrays are stored as one flat array plus ``offsets``: segment ``i`` is ``offsets[i]:offsets[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

TEXT_CHUNK_BYTES = 2**20
_BYTES_PER_ROW = 512

# The increment and the two multipliers of the SplitMix64 generator.
_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = TEXT_CHUNK_BYTES
) -> Iterator[slice]:
    """Slice a batch at row boundaries into chunks of about ``chunk_bytes`` bytes to limit memory usage."""
    row_sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _BYTES_PER_ROW
    chunk_starts = run_starts(lengths_to_offsets(row_sizes)[:-1] // chunk_bytes)
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *chunk_starts[1:].tolist(), len(texts)])
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(is_run_start(values))


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, fill_value: float = 0
) -> np.ndarray:
    """Reduce each segment separately, so its result is independent of the other segments in the batch."""
    is_nonempty = offsets[1:] > offsets[:-1]
    results = np.full((len(is_nonempty), *values.shape[1:]), fill_value, values.dtype)
    results[is_nonempty] = ufunc.reduceat(values, offsets[:-1][is_nonempty])
    return results


def splitmix64(seeds: np.ndarray, counter: np.ndarray | int = 0) -> np.ndarray:
    """Return the 64-bit value at position ``counter`` in each seed's random stream. Deterministic on task retry."""
    bits = (
        seeds.astype(np.uint64, copy=False)
        + np.atleast_1d(counter + 1).astype(np.uint64) * _SPLITMIX_INCREMENT
    )
    for shift, multiplier in zip((30, 27), _SPLITMIX_MULTIPLIERS):
        bits ^= bits >> shift
        bits *= multiplier
    bits ^= bits >> 31
    return bits


def bits_to_uniform(bits: np.ndarray) -> np.ndarray:
    """Map the upper 52 of 64 random bits to a uniform float in the open interval (0, 1)."""
    return ((bits >> 12).view(np.int64) + 0.5) * 2.0**-52


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and offsets of ``texts``, which must not contain nulls."""
    _, offsets_buffer, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets. Inverse of `to_byte_buffer`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build an Arrow struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat Unicode code points and offsets of ``texts``, which must not contain nulls."""
    concatenated = to_byte_buffer(texts)[0].tobytes().decode()
    return np.frombuffer(concatenated.encode("utf-32-le"), "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words: ``index`` points into ``distinct``, and ``bounds`` holds the per-text offsets."""

    distinct: pa.Array
    index: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Split texts on ASCII whitespace and dictionary-encode the words."""
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        word_counts = pc.list_value_length(word_lists).fill_null(0).to_numpy()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy().astype(np.intp),
            lengths_to_offsets(word_counts),
        )

    def distinct_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        word_bytes = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
