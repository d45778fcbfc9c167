"""Tests for source mixing: target sizes, quota splitting and sharding."""

from __future__ import annotations

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from ledgerdock.llm.jobs import rotating_weights
from ledgerdock.llm.mixing import (
    MixConfig,
    compute_capped_targets,
    sample_multivariate_hypergeometric,
    mix_sources,
    feistel_permute,
    split_quotas,
)
from tests.llm.corpus import COLUMNS, generate_words, split_words
from tests.support import to_multiset, frame

COLUMNS_WITH_SOURCE = {**COLUMNS, "source": "string"}


def test_excess_is_redistributed_until_no_source_exceeds_its_cap():
    assert compute_capped_targets([1_000, 10, 100, 500], [1, 3, 2, 0], MixConfig()) == [
        1_280,
        30,
        300,
        0,
    ]
    assert compute_capped_targets([10, 20], [1, 1], MixConfig(share=9)) == [30, 60]
    with pytest.raises(ValueError, match="negative"):
        compute_capped_targets([1], [-1], MixConfig())


@examples(deadline=None, max_examples=40)
@given(
    st.lists(st.integers(0, 300), min_size=1, max_size=6),
    st.integers(1, 40),
    st.integers(-5, 5),
)
def test_quota_split_is_exact_balanced_and_independent_of_shard_range(
    quotas, num_shards, seed
):
    quotas = np.array(quotas)
    _, offsets, counts = map(
        np.array, zip(*split_quotas(quotas, num_shards, range(num_shards), seed))
    )
    assert np.array_equal(
        np.vstack([offsets, quotas]), np.vstack([0 * quotas, counts.cumsum(axis=0)])
    )
    assert counts.min() >= 0
    assert np.ptp(counts.sum(axis=1)) <= 1
    ((_, _, single_shard_counts),) = split_quotas(
        quotas, num_shards, range(num_shards // 2, num_shards // 2 + 1), seed
    )
    assert np.array_equal(single_shard_counts, counts[num_shards // 2])


@pytest.mark.parametrize("scale", [100, 10**9])
def test_samples_are_hypergeometric_for_any_population_size(scale):
    rng = np.random.default_rng(1)
    counts = np.array([1, 0, 3, 6]) * scale
    sample_size = 500
    samples = np.array(
        [
            sample_multivariate_hypergeometric(rng, counts, sample_size)
            for _ in range(2_000)
        ]
    )
    proportions = counts / counts.sum()
    total = counts.sum()
    assert set(samples.sum(axis=1)) == {sample_size}
    assert samples.mean(axis=0) == pytest.approx(sample_size * proportions, rel=0.01)
    assert samples.var(axis=0) == pytest.approx(
        sample_size
        * proportions
        * (1 - proportions)
        * (total - sample_size)
        / (total - 1),
        rel=0.12,
    )


@pytest.mark.parametrize("limit", [1, 2, 5, 64, 1_000])
def test_feistel_permute_is_bijective(limit):
    permuted = feistel_permute(
        np.arange(limit), np.full(limit, limit), np.full(limit, 7)
    ).tolist()
    assert sorted(permuted) == list(range(limit))
    assert limit < 10 or permuted != sorted(permuted)


def test_shards_meet_targets_with_whole_documents_regardless_of_partitioning(spark):
    rng = random.Random(1)
    sources = ["web"] * 400 + ["books"] * 200 + ["Code"] * 150 + [None] * 10
    rows = [
        (doc_id, " ".join(generate_words(rng, rng.randint(0, 30))), name)
        for doc_id, name in enumerate(sources)
    ]
    rows += [rows[0], (None, "no id", "web"), (5, None, "silent")]
    docs_df = frame(spark, COLUMNS_WITH_SOURCE, rows)
    config = MixConfig(block_size=20, shards=6)
    weights = {"web": 1, "books": 3, "Code": 0, None: 2, "silent": 1}
    mix = mix_sources(docs_df, weights, config)
    mixed_rows = mix.rows.collect()

    source_sizes, sampled_sizes = Counter(), Counter()
    for counter, records in ((source_sizes, rows), (sampled_sizes, mixed_rows)):
        for _, text, source, *_ in records:
            counter[source] += len(split_words(text))
    remaining_budget = source_sizes.total() - 3 * source_sizes[None]
    targets = {
        "web": remaining_budget / 4,
        "books": 3 * remaining_budget / 4,
        "Code": 0,
        None: 3 * source_sizes[None],
        "silent": 0,
    }
    assert to_multiset(mix.targets) == to_multiset(
        (source, source_sizes[source], target) for source, target in targets.items()
    )
    assert all(
        abs(sampled_sizes[source] - target) <= 16 for source, target in targets.items()
    )
    for epoch in range(3):
        assert to_multiset(
            row[:3] for row in mixed_rows if row.epoch == epoch
        ) <= to_multiset(rows)
    assert {row.epoch for row in mixed_rows} == {0, 1, 2}

    shards = [
        [row.source for row in shard]
        for _, shard in groupby(mixed_rows, lambda row: row.shard)
    ]
    assert [shard.count("books") / len(shard) for shard in shards] == pytest.approx(
        [0.72] * 6, abs=0.15
    )
    assert all(len(list(groupby(shard))) > len(shard) / 4 for shard in shards)
    assert to_multiset(
        mix_sources(docs_df.repartition(5), weights, config).rows
    ) == to_multiset(mixed_rows)


def test_heavily_duplicated_row_is_downsampled_evenly_across_shards(spark):
    docs_df = spark.range(70_000).selectExpr(
        "1L AS doc_id", "'two words' AS text", "'web' AS source"
    )
    shard_counts_df = (
        mix_sources(docs_df, {"web": 1}, MixConfig(share=0.5, block_size=10, shards=7))
        .rows.groupBy("shard")
        .count()
    )
    assert to_multiset(shard_counts_df) == to_multiset(
        (shard, 5_000) for shard in range(7)
    )


def test_weights_are_assigned_to_sources_round_robin():
    assert rotating_weights(["Z", "a", "b", None]) == {"Z": 1, "a": 2, "b": 3, None: 1}
