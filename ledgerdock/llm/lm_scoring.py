"""Document scoring with language models trained on the corpus itself.

The model is byte-level context-tree weighting; the baseline is a word unigram model with add-one smoothing. Both reduce
to a lookup table of log probabilities that grows with the corpus. The most frequent keys are broadcast and the rest
are joined. Lookups are exact either way, no text is shuffled, and hot keys never reach the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerdock.functions.sql import named_columns
from ledgerdock.llm.arrays import (
    EncodedWords,
    list_array,
    reduce_segments,
    iter_chunk_slices,
    struct_array,
)
from ledgerdock.llm.columns import (
    map_batches,
    apply_chunked_udf,
    sanitize_text,
    with_struct_fields,
)
from ledgerdock.llm.context_tree import (
    DEPTHS,
    with_ngram_log_probs,
    extract_byte_ngrams,
)
from ledgerdock.scratch import Materialized, materialize

# A word's key is 63 bits of its hash with the sign bit set, so it is negative. An n-gram's key is its packed value.
_WORD_BIT = np.int64(-(2**63))
_END_OF_TEXT_KEY = -1

# Log probabilities are summed as integer multiples of this unit, so results do not depend on summation order.
_FIXED_POINT_UNIT = 2.0**-32

# Counts are pre-aggregated in Python and flushed once the buffer exceeds this many keys.
_MAX_BUFFERED_KEYS = 1_000_000


def score_with_context_tree(
    docs_df: DataFrame,
    held_out: Column,
    depth: int = 4,
    broadcast_keys: int = 2_000_000,
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score all documents.

    Tokens are the ASCII-lowercased words plus an end-of-text token, which is the only token of a null or empty text.
    The byte model sees the words joined by single spaces. Each input row yields one output row, and duplicates all
    count in training. A null ``held_out`` is treated as true. Other input columns are dropped. The output columns are:

    - ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training) and the total ``train_tokens``.
    - ``base_score`` and ``score``: the text's log10 probability under the word model and the byte model, respectively.
    - ``n_bytes``, including end-of-text, and the code length in ``bits_per_byte``, which is 8 with no training data.

    Args:
        depth: Maximum context length in bytes, from 2 to 6.
        broadcast_keys: Maximum number of model keys to broadcast, at 17 bytes per key. Does not affect the results.
    """
    if depth not in DEPTHS:
        raise ValueError(f"depth must be from {DEPTHS[0]} to {DEPTHS[-1]}")
    texts_df = docs_df.select(
        "doc_id",
        F.coalesce(held_out, F.lit(True)).alias("held_out"),
        sanitize_text().alias("text"),
    )
    counts = _count_keys(texts_df, depth)
    model_df = _compute_log_probabilities(counts, depth)

    is_common = F.col("rank") > _find_rare_rank_cutoff(model_df, broadcast_keys)
    common_scores_df = with_struct_fields(
        texts_df, _score_common_keys(model_df.filter(is_common), depth)
    ).drop("text")
    partial_scores = materialize(
        common_scores_df.withColumn("row", F.monotonically_increasing_id())
    )
    rare_keys_df = partial_scores.rows.selectExpr(
        "row", "explode(rare_tokens || rare_grams) AS key"
    )
    sum_cols = named_columns(
        rare_base="sum(if(key < 0, units, 0))", rare="sum(if(key < 0, 0, units))"
    )
    joined_df = rare_keys_df.join(model_df.filter(~is_common), "key")
    rare_scores_df = joined_df.groupBy("row").agg(
        *sum_cols, *named_columns(rare_known="count_if(known)")
    )
    score_expr = f"(units + nvl(rare, 0)) * {_FIXED_POINT_UNIT!r}D"
    return partial_scores.rows.join(rare_scores_df, "row", "left").selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known + nvl(rare_known, 0) AS n_known",
        f"{counts.measures['tokens']}L AS train_tokens",
        f"(base_units + nvl(rare_base, 0)) * {_FIXED_POINT_UNIT!r}D AS base_score",
        f"{score_expr} AS score",
        "n_bytes",
        f"-{score_expr} * log2(10) / n_bytes AS bits_per_byte",
    )


class _EncodedKeys(NamedTuple):
    """Dictionary-encoded keys for a batch of texts: ``index`` points into ``distinct``, ``bounds`` holds offsets."""

    distinct: np.ndarray
    index: np.ndarray
    bounds: np.ndarray


def _extract_keys(texts: pa.Array, depth: int) -> tuple[_EncodedKeys, _EncodedKeys]:
    """Return the token keys and the byte n-gram keys for a batch of texts."""
    words = EncodedWords.of(pc.ascii_lower(texts))
    distinct_keys = np.append(
        words.distinct_hashes().view(np.int64) | _WORD_BIT, _END_OF_TEXT_KEY
    )
    token_idx = np.insert(words.index, words.bounds[1:], len(distinct_keys) - 1)
    tokens = _EncodedKeys(
        distinct_keys, token_idx, words.bounds + np.arange(len(texts) + 1)
    )

    normalized_texts = pc.binary_join(
        list_array(words.distinct.cast(pa.string()).take(words.index), words.bounds),
        " ",
    )
    ngrams, offsets = extract_byte_ngrams(normalized_texts, depth)
    encoded = pa.array(ngrams).dictionary_encode()
    return tokens, _EncodedKeys(
        encoded.dictionary.to_numpy(),
        encoded.indices.to_numpy().astype(np.intp),
        offsets,
    )


class _KeyAccumulator:
    """Running sums by key, stored in sorted arrays because they use far less memory than a hash table."""

    def __init__(self) -> None:
        self.columns = {
            name: np.zeros(0, np.int64) for name in ("key", "count", "uses")
        }

    def add(self, key: np.ndarray, **increments: np.ndarray) -> None:
        """Increment the sums for existing keys and insert new ones. The values in ``key`` must be distinct."""
        order = np.argsort(key)
        positions, ends = (
            np.searchsorted(self.columns["key"], key[order], side)
            for side in ("left", "right")
        )
        is_new = positions == ends
        for name, values in increments.items():
            self.columns[name][positions[~is_new]] += values[order[~is_new]]
        for name, values in {"key": key, **increments}.items():
            self.columns[name] = np.insert(
                self.columns[name], positions[is_new], values[order[is_new]]
            )


def _count_keys(texts_df: DataFrame, depth: int) -> Materialized:
    """Count the occurrences of each ``key`` in the training set (``count``) and in all texts (``uses``)."""

    def count_batch(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        totals = _KeyAccumulator()
        for chunk in iter_chunk_slices(batch["text"]):
            held_out = batch["held_out"][chunk].to_numpy(zero_copy_only=False)
            for keys in _extract_keys(batch["text"][chunk], depth):
                counts = np.bincount(keys.index, minlength=len(keys.distinct))
                held_out_counts = np.bincount(
                    keys.index[np.repeat(held_out, np.diff(keys.bounds))],
                    minlength=len(counts),
                )
                totals.add(
                    key=keys.distinct, count=counts - held_out_counts, uses=counts
                )
            if len(totals.columns["key"]) > _MAX_BUFFERED_KEYS or chunk.stop == len(
                batch
            ):
                yield pa.table(totals.columns)
                totals = _KeyAccumulator()

    partial_counts_df = map_batches(
        texts_df.drop("doc_id"), count_batch, "key bigint, count bigint, uses bigint"
    )
    return materialize(
        partial_counts_df.groupBy("key").agg(
            *named_columns(count="sum(count)", uses="sum(uses)")
        ),
        tokens="nvl(sum(if(key < 0, count, 0)), 0)",
        vocabulary="count_if(key < 0 AND count > 0)",
        grams="count_if(key >= 0)",
    )


def _compute_log_probabilities(counts: Materialized, depth: int) -> DataFrame:
    """Return both models as ``key``, fixed-point log probability ``units``, ``known`` flag and frequency ``rank``."""
    denominator = counts.measures["tokens"] + counts.measures["vocabulary"] + 1
    words_df = counts.rows.filter("key < 0").selectExpr(
        "*", f"log10((count + 1) / {denominator}D) AS log_prob"
    )
    ngrams_df = with_ngram_log_probs(
        counts.rows.filter("key >= 0"), counts.measures["grams"], depth
    )
    units_expr = f"bigint(rint(log_prob / {_FIXED_POINT_UNIT!r}D))"
    columns = named_columns(
        units=units_expr, known="key < 0 AND count > 0", rank="int(4 * log2(uses))"
    )
    return materialize(words_df.unionByName(ngrams_df).select("key", *columns)).rows


def _find_rare_rank_cutoff(model_df: DataFrame, key_budget: int) -> int:
    """Return the lowest rank with at most ``key_budget`` keys above it."""
    for rank, key_count in sorted(
        model_df.groupBy("rank").count().collect(), reverse=True
    ):
        if (key_budget := key_budget - key_count) < 0:
            return rank
    return -1


def _score_common_keys(common_df: DataFrame, depth: int) -> Column:
    """Return each text's partial sums over the keys in ``common_df``, plus its unmatched token and n-gram keys."""
    collected = common_df.drop("rank").toArrow().sort_by("key")
    sentinel_row = {"key": np.iinfo(np.int64).max, "units": 0, "known": False}
    columns = {
        name: np.append(collected[name].to_numpy(), value)
        for name, value in sentinel_row.items()
    }
    lookup_bc = common_df.sparkSession.sparkContext.broadcast(columns)

    def look_up_keys(keys: _EncodedKeys) -> tuple[np.ndarray, pa.Array]:
        """Return each distinct key's lookup table row (the sentinel row for rare keys) and each text's rare keys."""
        order = np.argsort(keys.distinct)
        rows = np.empty_like(order)
        rows[order] = np.searchsorted(lookup_bc.value["key"], keys.distinct[order])
        rows[lookup_bc.value["key"][rows] != keys.distinct] = -1
        rare_positions = np.flatnonzero((rows < 0)[keys.index])
        return rows, list_array(
            keys.distinct[keys.index[rare_positions]],
            np.searchsorted(rare_positions, keys.bounds),
        )

    def sum_per_text(column: str, keys: _EncodedKeys, rows: np.ndarray) -> np.ndarray:
        return reduce_segments(
            np.add,
            lookup_bc.value[column][rows].astype(np.int64)[keys.index],
            keys.bounds,
        )

    def score_texts(texts: pa.Array) -> pa.Array:
        tokens, ngrams = _extract_keys(texts, depth)
        (token_rows, rare_tokens), (ngram_rows, rare_ngrams) = look_up_keys(
            tokens
        ), look_up_keys(ngrams)
        return struct_array(
            n_tokens=np.diff(tokens.bounds),
            n_known=sum_per_text("known", tokens, token_rows),
            n_bytes=np.diff(ngrams.bounds),
            base_units=sum_per_text("units", tokens, token_rows),
            units=sum_per_text("units", ngrams, ngram_rows),
            rare_tokens=rare_tokens,
            rare_grams=rare_ngrams,
        )

    sum_fields = ", ".join(
        f"{name} bigint"
        for name in ("n_tokens", "n_known", "n_bytes", "base_units", "units")
    )
    return apply_chunked_udf(
        score_texts,
        f"{sum_fields}, rare_tokens array<bigint>, rare_grams array<bigint>",
        "text",
    )
