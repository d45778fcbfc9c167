"""Tests for SetSketch registers, and for near-duplicate detection against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from ledgerdock.limits import MAX_BROADCAST_ROWS
from ledgerdock.llm import near_duplicates
from ledgerdock.llm.arrays import lengths_to_offsets, splitmix64
from ledgerdock.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from ledgerdock.llm.set_sketch import JaccardLikelihood, merge, sketch
from tests.llm.corpus import (
    COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_words,
    split_words,
)
from tests.support import to_multiset, frame


def compute_sketch_registers(*sets):
    return sketch(
        splitmix64(np.concatenate(sets).astype(int)),
        lengths_to_offsets([len(elements) for elements in sets]),
        256,
    )


def get_shingles(text):
    words = split_words(text, lower=True)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def compute_expected_components(texts, threshold_percent):
    shingles, labels = [get_shingles(text) for text in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingles[a] & shingles[b])
        if (
            overlap
            and labels[a] != labels[b]
            and 100 * overlap
            >= threshold_percent * (len(shingles[a]) + len(shingles[b]) - overlap)
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def apply_random_edits(rng, words, num_edits, replacements=None):
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(
            replacements or [f"edit{rng.random()}"]
        )
    return words


def make_edge_case_corpus():
    """Build a corpus of edited copies, sliding windows, templated pages, and pairs at both similarity thresholds."""
    rng = random.Random(1)
    original, window_source, template = (
        generate_words(rng, size) for size in (110, 400, 60)
    )
    word_lists = [
        apply_random_edits(
            rng, original, rng.randint(1, 4), rng.choice([None, ["the"]])
        )
        for _ in range(160)
    ]
    word_lists += [window_source[start : start + 100] for start in range(0, 200, 6)]
    word_lists += [
        template + generate_words(rng, rng.randint(3, 25)) for _ in range(60)
    ]
    for size in (79, 80, 84, 85):
        words = [f"{size}.{i}" for i in range(104)]
        word_lists += [words, words[: size + 4]]
    long_words = generate_words(rng, 40_000)
    texts = [
        " ".join(words)
        for words in [
            *word_lists,
            *word_lists[:20],
            long_words,
            apply_random_edits(rng, long_words, 30),
        ]
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two words",
        "words two",
        "a a a a a",
        "a a a a",
    ]
    return rng.sample(texts, len(texts))


def test_sketch_of_union_equals_merged_sketches():
    small, large, union, empty = compute_sketch_registers(
        np.arange(3), np.arange(2, 900), np.arange(900), np.arange(0)
    )
    assert np.array_equal(merge(small, large), union)
    assert np.array_equal(merge(small, empty), small)


@pytest.mark.parametrize(
    ("first", "second", "shared"),
    [(9, 9, 8), (500, 400, 400), (300, 600, 150), (50, 50, 0)],
)
def test_jaccard_estimates_are_accurate_with_no_false_negatives_at_threshold(
    first, second, shared
):
    starts = range(0, 200_000, 1_000)
    true_jaccard = shared / (first + second - shared)
    left_sketches = compute_sketch_registers(
        *(start + np.arange(first) for start in starts)
    )
    right_sketches = compute_sketch_registers(
        *(start + first - shared + np.arange(second) for start in starts)
    )
    likelihood = JaccardLikelihood(
        left_sketches,
        right_sketches,
        np.full(len(starts), first),
        np.full(len(starts), second),
    )
    assert (left_sketches == right_sketches).mean() == pytest.approx(
        true_jaccard, abs=0.01
    )
    assert likelihood.estimate().mean() == pytest.approx(true_jaccard, abs=0.01)
    assert likelihood.estimate().std() < 0.03
    assert set(likelihood.may_reach(0.8, 5e-6)) == {true_jaccard >= 0.8}


@pytest.mark.parametrize(
    ("percent", "block_load", "broadcast_limit"),
    [(80, 256_000, "1000000"), (85, 25_000, "0")],
    ids=["roomy", "crowded"],
)
def test_groups_match_brute_force_comparison(
    spark, settings, monkeypatch, percent, block_load, broadcast_limit
):
    settings({MAX_BROADCAST_ROWS.name: broadcast_limit})
    monkeypatch.setattr(near_duplicates, "BLOCK_LOAD", block_load)
    texts = make_edge_case_corpus()
    rows = collect_sorted(
        find_near_duplicate_groups(documents(spark, texts), SimilarityConfig(percent))
    )
    assert [row["n_shingles"] for row in rows] == [
        len(get_shingles(text)) for text in texts
    ]
    assert [row["component_id"] for row in rows] == compute_expected_components(
        texts, percent
    )
    assert all(row["kept"] == (row["doc_id"] == row["component_id"]) for row in rows)


def test_large_near_duplicate_group_needs_few_comparisons_per_document(
    spark, monkeypatch
):
    original_compare = near_duplicates._compare
    tile_sizes = []

    def compare_spy(tiles_df, *args):
        tile_sizes.extend(
            size
            for *_, size in tiles_df.groupBy("owner", "low", "high").count().collect()
        )
        return original_compare(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_compare", compare_spy)
    rng = random.Random(2)
    original = generate_words(rng, 150)
    texts = [
        " ".join(apply_random_edits(rng, original, 1 if i % 3 else 8))
        for i in range(3_000)
    ]
    group_sizes_df = (
        find_near_duplicate_groups(documents(spark, texts))
        .groupBy("component_id")
        .count()
    )
    assert max(size for _, size in group_sizes_df.collect()) == 2_000
    bucket_memberships = len(texts) * (
        SimilarityConfig().registers // SimilarityConfig().band_size
    )
    assert sum(tile_sizes) < bucket_memberships / 3
    assert max(tile_sizes) < len(texts) / 3


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    rows = [
        (3, "a b"),
        (3, "a b"),
        (4, "A  b"),
        (None, "a b"),
        (None, "c"),
        (None, "c"),
        (4, "d"),
        (5, None),
        (6, ""),
    ]
    docs_df = frame(spark, COLUMNS, rows).selectExpr("*", "7 AS node", "8 AS row")
    expected = [(3, "a b"), (None, "c"), (4, "d"), (5, None), (6, "")]
    assert to_multiset(drop_near_duplicates(docs_df)) == to_multiset(
        (*row, 7, 8) for row in expected
    )
