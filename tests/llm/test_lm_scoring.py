"""Tests for language model scoring, verified against textbook reference implementations."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerdock.llm import context_tree
from ledgerdock.llm.lm_scoring import score_with_context_tree
from tests.llm.corpus import (
    COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_prose,
    split_words,
)
from tests.support import frame


def get_bits_with_context(text, depth):
    """Yield ``(context, bit)`` pairs. The context is the byte's earlier bits, then the preceding bytes, nearest first."""
    stream = (
        b"\xff" * depth + " ".join(split_words(text, lower=True)).encode() + b"\xff"
    )
    for offset in range(depth, len(stream)):
        bits = f"{stream[offset]:08b}"
        yield from (
            ((bits[:i], *stream[offset - depth : offset][::-1]), int(bits[i]))
            for i in range(8)
        )


class SequentialContextTree:
    """Reference context-tree weighting model. Updates bit by bit and predicts from a ratio of weighted probabilities."""

    def __init__(self):
        self.counts = defaultdict(lambda: [0, 0])
        self.own = defaultdict(float)
        self.children = defaultdict(float)
        self.weighted = defaultdict(float)

    def log_prob(self, context, bit, learn=False):
        log_ratio = None
        for node in (context[:length] for length in range(len(context), 0, -1)):
            log_kt = self.own[node] + math.log(
                (self.counts[node][bit] + 0.5) / (sum(self.counts[node]) + 1)
            )
            log_children = (
                log_kt if log_ratio is None else self.children[node] + log_ratio
            )
            log_weighted = np.logaddexp(log_kt, log_children) - math.log(2)
            log_ratio = log_weighted - self.weighted[node]
            if learn:
                self.counts[node][bit] += 1
                self.own[node], self.children[node], self.weighted[node] = (
                    log_kt,
                    log_children,
                    log_weighted,
                )
        return log_ratio


@pytest.mark.parametrize(("depth", "broadcast_keys"), [(2, 0), (4, 60), (6, 10**6)])
def test_scores_match_reference_models_for_any_broadcast_limit(
    spark, monkeypatch, depth, broadcast_keys
):
    monkeypatch.setattr(context_tree, "GRAMS_PER_GROUP", 50)
    rng = random.Random(depth)
    texts = (
        [text and text[:100] for text in EDGE_CASE_TEXTS]
        + [generate_prose(rng, 1) for _ in range(8)]
        + ["Same again."] * 3
    )
    rows = collect_sorted(
        score_with_context_tree(
            documents(spark, texts), F.col("doc_id") % 3 == 2, depth, broadcast_keys
        )
    )

    tree = SequentialContextTree()
    train_counts = Counter()
    for text in (text for doc_id, text in enumerate(texts) if doc_id % 3 != 2):
        train_counts.update([*split_words(text, lower=True), None])
        for context, bit in get_bits_with_context(text, depth):
            tree.log_prob(context, bit, learn=True)
    for row, text in zip(rows, texts, strict=True):
        token_counts = [
            train_counts[token] for token in [*split_words(text, lower=True), None]
        ]
        base_score = sum(
            math.log10((count + 1) / (train_counts.total() + len(train_counts) + 1))
            for count in token_counts
        )
        log_probs = [
            tree.log_prob(context, bit)
            for context, bit in get_bits_with_context(text, depth)
        ]
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row["train_tokens"] == train_counts.total()
        assert (row["base_score"], row["score"]) == pytest.approx(
            (base_score, sum(log_probs) / math.log(10)), abs=1e-6
        )
        assert row["bits_per_byte"] == pytest.approx(
            -8 * np.mean(log_probs) / math.log(2)
        )


def test_held_out_prose_has_fewer_bits_per_byte_than_shuffled_text(spark):
    rng = random.Random(1)
    prose = generate_prose(rng, 20)
    texts = [prose, "".join(rng.sample(prose, len(prose))), generate_prose(rng, 20_000)]
    prose_row, shuffled_row, _ = collect_sorted(
        score_with_context_tree(documents(spark, texts), F.col("doc_id") < 2)
    )
    assert prose_row["bits_per_byte"] < 2.5 < 5 < shuffled_row["bits_per_byte"]


def test_untrained_model_uses_eight_bits_per_byte_and_scores_duplicate_ids_separately(
    spark,
):
    docs_df = frame(spark, COLUMNS, [(None, "a"), (None, "b c"), (1, "a"), (1, "a")])
    rows = score_with_context_tree(
        docs_df, F.col("doc_id") > 0, broadcast_keys=0
    ).collect()
    assert sorted((row.n_tokens, row.n_known, row.base_score) for row in rows) == [
        (2, 0, 0)
    ] * 3 + [(3, 0, 0)]
    assert [row.bits_per_byte for row in rows] == pytest.approx([8] * 4)
    with pytest.raises(ValueError, match="depth"):
        score_with_context_tree(docs_df, F.lit(False), depth=9)
