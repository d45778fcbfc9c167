"""Tests for token counts and segmentation sampling, using exhaustive enumeration and round trips."""

from __future__ import annotations

import math
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerdock.llm.piece_sampling import decode_pieces, sample_segmentations
from ledgerdock.llm.pieces import DEFAULT_MODEL
from ledgerdock.llm.token_counts import count_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, generate_prose

SHORT_TEXTS = [
    "a",
    "the cat",
    "  in 42",
    "naïve\n",
    "𓀀▁x",
    "<s>",
    "other",
    "others",
    "otherwise",
]


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


@pytest.fixture(scope="module")
def all_segmentations(model, vocabulary):
    """Return a function that maps every segmentation of a text to its log probability."""
    normal_ids = (
        n
        for n in range(len(model))
        if not (model.is_byte(n) or model.is_control(n) or model.is_unknown(n))
    )
    ids_by_piece = {
        model.id_to_piece(piece_id).replace("▁", " "): (piece_id,)
        for piece_id in normal_ids
    }

    def enumerate_segmentations(text):
        if not text:
            return [()]
        byte_fallback = tuple(
            model.piece_to_id(f"<0x{byte:02X}>") for byte in text[0].encode()
        )
        prefixes = {1: byte_fallback} | {
            size: ids_by_piece[text[:size]]
            for size in range(1, len(text) + 1)
            if text[:size] in ids_by_piece
        }
        return [
            prefix + suffix
            for size, prefix in prefixes.items()
            for suffix in enumerate_segmentations(text[size:])
        ]

    return lambda text: {
        pieces: vocabulary.log_probs[list(pieces)].sum()
        for pieces in enumerate_segmentations(f" {text}")
    }


def compute_probabilities(scores, alpha):
    total = sum(math.exp(alpha * score) for score in scores.values())
    return {pieces: math.exp(alpha * score) / total for pieces, score in scores.items()}


def test_token_counts_match_most_likely_segmentation(
    spark, vocabulary, all_segmentations
):
    *rows, null_row, empty_row = collect_sorted(
        count_tokens(documents(spark, [*SHORT_TEXTS, None, ""]).coalesce(1), vocabulary)
    )
    for row in rows:
        scores = all_segmentations(row["text"])
        best = max(scores, key=scores.get)
        assert (row["n_tokens"], row["log_prob"]) == (
            len(best),
            pytest.approx(scores[best]),
        )
    assert {
        (row["n_tokens"], row["n_pre_tokens"], row["log_prob"])
        for row in (null_row, empty_row)
    } == {(0, 0, 0)}


def test_token_counts_are_additive_and_close_to_sentencepiece_encoder(
    spark, vocabulary, model
):
    text = "The committee postponed its decision until the weather improved, and everyone went home."
    single_row, repeated_row = collect_sorted(
        count_tokens(documents(spark, [text, " ".join([text] * 20_000)]), vocabulary)
    )
    assert repeated_row["n_tokens"] == 20_000 * single_row["n_tokens"]
    assert single_row["n_tokens"] == pytest.approx(len(model.encode(text)), abs=1)


def test_sample_size_above_population_returns_each_segmentation_once(
    spark, vocabulary, all_segmentations
):
    for row in collect_sorted(
        sample_segmentations(
            documents(spark, ["a", "in 42", "𓀀▁x", "to be"]), vocabulary, samples=20
        )
    ):
        sampled = [
            (tuple(sample["piece_ids"]), math.exp(sample["log_prob"]))
            for sample in row["segmentations"]
        ]
        expected = compute_probabilities(all_segmentations(row["text"]), alpha=0.5)
        assert len(sampled) == len(expected)
        assert dict(sampled) == pytest.approx(expected)
        assert [sample["log_inclusion"] for sample in row["segmentations"]] == [
            0
        ] * len(sampled)


def test_samples_without_replacement_with_unbiased_weights(
    spark, vocabulary, all_segmentations
):
    probs = compute_probabilities(all_segmentations("to be"), alpha=0.05)
    num_trials = 12_000
    rows = collect_sorted(
        sample_segmentations(
            documents(spark, ["to be"] * num_trials), vocabulary, samples=3, alpha=0.05
        )
    )
    first_draw_freqs = Counter()
    second_draw_freqs = Counter()
    weights = Counter()
    for row in rows:
        pieces = [tuple(sample["piece_ids"]) for sample in row["segmentations"]]
        assert len(set(pieces)) == 3
        first_draw_freqs[pieces[0]] += 1 / num_trials
        second_draw_freqs[pieces[1]] += 1 / num_trials
        for piece_ids, sample in zip(pieces, row["segmentations"]):
            weights[piece_ids] += (
                math.exp(sample["log_prob"] - sample["log_inclusion"]) / num_trials
            )

    odds = {pieces: prob / (1 - prob) for pieces, prob in probs.items()}
    second_draw_probs = {
        pieces: prob * (sum(odds.values()) - odds[pieces])
        for pieces, prob in probs.items()
    }
    assert dict(first_draw_freqs) == pytest.approx(probs, abs=0.012)
    assert dict(second_draw_freqs) == pytest.approx(second_draw_probs, abs=0.012)
    assert dict(weights) == pytest.approx(probs, abs=0.012)


def test_samples_round_trip_and_are_independent_of_partitioning(
    spark, vocabulary, model
):
    rng = random.Random(1)
    long_text = generate_prose(rng, 5_000)
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *SHORT_TEXTS,
            "xо" + "то" * 100_000,
            *[generate_prose(rng, 30)] * 2,
            long_text,
        ],
    )
    encoded_df = sample_segmentations(docs_df.coalesce(1), vocabulary, samples=3)
    rows = collect_sorted(encoded_df)
    for row in rows:
        assert row["round_trip"]
        assert {
            model.decode(sample["piece_ids"]) for sample in row["segmentations"]
        } == {row["text"] or ""}
    assert rows[0]["segmentations"] == [
        {"piece_ids": [], "log_prob": 0, "log_inclusion": 0}
    ]
    assert rows[-2]["segmentations"] != rows[-3]["segmentations"]
    assert (
        collect_sorted(
            sample_segmentations(docs_df.repartition(7), vocabulary, samples=3)
        )
        == rows
    )

    samples_df = encoded_df.select("text", F.inline("segmentations"))
    decoded_rows = samples_df.select(
        "text", decode_pieces("piece_ids", vocabulary)
    ).collect()
    assert [decoded for _, decoded in decoded_rows] == [
        text or "" for text, _ in decoded_rows
    ]


def test_long_run_counts_and_samples_match_full_lattice_reference(
    spark, vocabulary, model
):
    piece_to_id = {
        model.id_to_piece(piece_id).replace("▁", " "): piece_id
        for piece_id in range(len(model))
    }
    texts = [
        "-" * 3_001,
        "information" * 300,
        "то" * 1_500,
        f"a {'there' * 250} b {'=' * 1_025} {'there' * 250}",
    ]
    docs_df = documents(spark, texts).coalesce(1)
    for row in collect_sorted(
        sample_segmentations(
            count_tokens(docs_df, vocabulary), vocabulary, samples=3, alpha=0.5
        )
    ):
        text, viterbi, forward_scores = f" {row['text']}", [(0, 0)], [0]
        for end in range(1, len(text) + 1):
            starts = [
                start
                for start in range(max(end - 32, 0), end)
                if text[start:end] in piece_to_id
            ]
            edges = [
                (start, vocabulary.log_probs[piece_to_id[text[start:end]]])
                for start in starts
            ]
            viterbi.append(
                min(
                    (viterbi[start][0] - score, viterbi[start][1] + 1)
                    for start, score in edges
                )
            )
            forward_scores.append(
                np.logaddexp.reduce(
                    [forward_scores[start] + 0.5 * score for start, score in edges]
                )
            )
        assert (-row["log_prob"], row["n_tokens"]) == pytest.approx(viterbi[-1])
        assert row["round_trip"]
        assert len({tuple(sample["piece_ids"]) for sample in row["segmentations"]}) == 3
        for sample in row["segmentations"]:
            score = 0.5 * vocabulary.log_probs[sample["piece_ids"]].sum()
            assert sample["log_prob"] == pytest.approx(score - forward_scores[-1])


def test_decodes_null_special_and_invalid_ids_without_error(spark, vocabulary, model):
    word_id = model.piece_to_id("▁the")
    lead_byte_id = model.piece_to_id("<0xC3>")
    ids_df = spark.sql(
        f"SELECT explode(array(NULL, array(1, NULL, {word_id}, -5, 99999, 2), array({lead_byte_id}))) AS ids"
    )
    assert [
        text for (text,) in ids_df.select(decode_pieces("ids", vocabulary)).collect()
    ] == ["", "the", "�"]
