"""A distributed Bloom filter, stored as a table so that it need not fit on one machine.

Each key sets a few bits in one 64-bit word, and each row holds a block of words. The filter is built with an
aggregation and probed with a join. At 16 bits per key, the false positive rate is about 1 in 250.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerdock.functions.sql import named_columns, row_hash
from ledgerdock.scratch import materialize

KEYS_PER_WORD = 4
BITS_SET_PER_KEY = 6
WORDS_PER_BLOCK = 16


@dataclass(frozen=True)
class BloomFilter:
    """A partitioned filter: ``sizes`` holds each ``block_count``, and ``blocks`` the ``words`` of each ``block``."""

    sizes: DataFrame
    blocks: DataFrame


def build_bloom_filter(
    df: DataFrame, key: Sequence[str], partition_column: str
) -> BloomFilter:
    """Build a Bloom filter over the ``key`` columns.

    Each value of ``partition_column``, one of the key columns, gets its own filter sized for its key count,
    so partitions can be rebuilt or probed independently.
    """
    block_count = f"ceil(count(*) / {KEYS_PER_WORD * WORDS_PER_BLOCK})"
    sizes = materialize(
        df.groupBy(partition_column).agg(*named_columns(block_count=block_count))
    )
    masks = df.join(sizes.join_side, partition_column).selectExpr(
        partition_column, *_bit_position_exprs(key)
    )
    words = ", ".join(
        f"bit_or(if(word = {word}, mask, 0))" for word in range(WORDS_PER_BLOCK)
    )
    return BloomFilter(
        sizes.rows,
        masks.groupBy(partition_column, "block").agg(
            *named_columns(words=f"array({words})")
        ),
    )


def probe_bloom_filter(
    df: DataFrame,
    bloom: BloomFilter,
    key: Sequence[str],
    partition_column: str,
    output_column: str,
) -> DataFrame:
    """Add ``output_column``: false if the key is definitely absent from the filter, true if it may be present."""
    return (
        df.join(materialize(bloom.sizes).join_side, partition_column, "left")
        .selectExpr(*df.columns, *_bit_position_exprs(key))
        .join(bloom.blocks, [partition_column, "block"], "left")
        .selectExpr(*df.columns, f"(words[word] & mask) <=> mask AS {output_column}")
    )


def _bit_position_exprs(key: Sequence[str]) -> list[str]:
    """Return SQL for a key's block, word and bitmask. Partitions with no filter use the raw hash to avoid skew."""
    block_hash = row_hash(key)
    bit_hash = row_hash(key, seed=1)
    bits = (
        f"shiftleft(1L, int(shiftright({bit_hash}, {6 * n}) & 63))"
        for n in range(BITS_SET_PER_KEY)
    )
    return [
        f"nvl(pmod({block_hash}, block_count), {block_hash}) AS block",
        f"int(pmod(shiftright({bit_hash}, {6 * BITS_SET_PER_KEY}), {WORDS_PER_BLOCK})) AS word",
        f"{' | '.join(bits)} AS mask",
    ]
