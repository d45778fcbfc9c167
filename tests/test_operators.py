"""Test the generic operators against brute-force results, using small chunks to exercise chunk boundaries."""

from __future__ import annotations

import itertools
import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest

from ledgerdock.operators import reachability
from ledgerdock.operators.as_of import (
    VersionedTable,
    collect_padded_date_blocks,
    collect_date_blocks,
)
from ledgerdock.operators.bloom import build_bloom_filter, probe_bloom_filter
from ledgerdock.operators.components import connected_components
from ledgerdock.operators.minhash import find_similar_sets
from ledgerdock.operators.ordered import (
    with_group_row_numbers,
    with_preceding_aggregates,
    with_global_row_numbers,
)
from ledgerdock.operators.quantiles import amount_quantiles
from ledgerdock.operators.sampling import sample_per_group
from ledgerdock.operators.templates import learn_templates, mask_values
from ledgerdock.plans.screening import approx_existing_key_screen
from tests.support import to_multiset, frame


def day(epoch_day):
    return date(1970, 1, 1) + timedelta(epoch_day)


@pytest.fixture
def chance():
    return random.Random(5)


@pytest.fixture
def many_partitions(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_running_totals_carry_across_chunks(spark, chance):
    rows = [
        (g, at, chance.choice([None, -2, 1, 9]))
        for g in "ab"
        for at in chance.sample(range(-40, 40), 50)
    ]
    df = frame(spark, {"g": "string", "at": "bigint", "v": "int"}, rows)
    expected = []
    for g, at, v in rows:
        preceding = [
            row[2] for row in rows if row[0] == g and row[1] < at and row[2] is not None
        ]
        expected.append((g, at, v, sum(preceding), max(preceding, default=None)))
    assert to_multiset(
        with_preceding_aggregates(
            df, ["g"], "at", sums={"s": "v"}, maxima={"m": "v"}, chunk_size=7
        )
    ) == to_multiset(expected)


def test_global_row_numbers_are_consecutive_across_partitions(
    spark, chance, many_partitions
):
    values = chance.sample(range(-1000, 1000), 300)
    numbered_df = with_global_row_numbers(
        frame(spark, {"v": "int"}, zip(values)), ["v"], "n", first=10
    )
    assert to_multiset(numbered_df) == to_multiset(
        zip(sorted(values), itertools.count(10))
    )


def test_group_row_numbers_are_consecutive_across_partitions(
    spark, chance, many_partitions
):
    groups = {
        "large": chance.sample(range(10**12), 300),
        "one": [5],
        "small": [3, 1, 2],
    }
    df = frame(
        spark,
        {"g": "string", "v": "bigint"},
        [(g, v) for g, values in groups.items() for v in values],
    )
    expected = [
        (g, v, n)
        for g, values in groups.items()
        for n, v in enumerate(sorted(values), 1)
    ]
    assert to_multiset(with_group_row_numbers(df, ["g"], ["v"], "n")) == to_multiset(
        expected
    )


def test_as_of_join_picks_effective_version_with_latest_start(spark, chance):
    periods = [
        (
            k,
            start,
            chance.choice([None, start - 1, start, start + 5, start + 63, start + 130]),
        )
        for k in range(6)
        for start in chance.sample([-130, -65, -64, -1, 0, 1, 62, 63, 64, 100], 4)
    ]
    rows = [
        (k, day(start), None if end is None else day(end)) for k, start, end in periods
    ]
    versions = VersionedTable(
        frame(spark, {"k": "int", "since": "date", "until": "date"}, rows),
        "k",
        "since",
        "until",
    )

    def get_effective_start(key, as_of):
        return max(
            (
                since
                for k, since, until in rows
                if k == key and since <= as_of <= (until or as_of)
            ),
            default=None,
        )

    fact_rows = [
        (key, day(epoch_day))
        for key in [None, *range(7)]
        for epoch_day in range(-140, 240)
    ]
    facts_df = frame(spark, {"key": "int", "on_day": "date"}, fact_rows)
    blocks = collect_date_blocks(facts_df.select("on_day"))
    assert sorted(blocks) == collect_padded_date_blocks(
        [day(0)], days_before=140, days_after=239
    )
    joined_df = versions.timeline(["since"], blocks).attach(
        facts_df, "key", "on_day", since="since"
    )
    assert to_multiset(joined_df) == to_multiset(
        (key, as_of, get_effective_start(key, as_of)) for key, as_of in fact_rows
    )
    snapshot_df = versions.in_force_on(f"DATE '{day(63)}'").select("k", "since")
    assert to_multiset(snapshot_df) == to_multiset(
        (k, get_effective_start(k, day(63)))
        for k in range(6)
        if get_effective_start(k, day(63))
    )


def test_connected_components_of_chain_star_and_ring(spark, chance):
    nodes = chance.sample(range(-10_000, 10_000), 255)
    chain = nodes[:150]
    star = nodes[150:250]
    ring = nodes[250:]
    edges = [
        *itertools.pairwise(chain),
        *((star[0], node) for node in star),
        *itertools.pairwise(ring * 2),
    ]
    components_df = connected_components(
        frame(spark, {"a": "bigint", "b": "bigint"}, edges)
    )
    assert to_multiset(components_df) == to_multiset(
        (node, min(component), len(component))
        for component in (chain, star, ring)
        for node in component
    )


def test_earliest_arrivals_with_pruning_and_shortcuts(spark, chance, monkeypatch):
    monkeypatch.setattr(reachability, "STEPS_BETWEEN_PRUNINGS", 3)
    monkeypatch.setattr(reachability, "STEPS_BEFORE_SHORTCUTS", 1)
    chain_edges = [(node, node + 1, day(node // 9)) for node in range(40)]
    unreachable_edges = [(40, 41, day(0)), (41, 42, day(9))]
    random_edges = [
        (chance.randrange(50, 65), chance.randrange(50, 65), day(chance.randrange(6)))
        for _ in range(40)
    ]
    edges = [*chain_edges, *unreachable_edges, *random_edges, (0, 30, day(8))]
    start_dates = {0: day(0), 50: day(1)}

    expected = dict(start_dates)
    for _, (source, target, edge_date) in itertools.product(edges, edges):
        if expected.get(source, date.max) <= edge_date < expected.get(target, date.max):
            expected[target] = edge_date
    arrivals_df = reachability.find_earliest_arrivals(
        frame(spark, {"source": "bigint", "target": "bigint", "day": "date"}, edges),
        frame(spark, {"node": "bigint", "day": "date"}, start_dates.items()),
    )
    assert to_multiset(arrivals_df) == to_multiset(expected.items())


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(40_000).selectExpr(
        "id", "if(id < 39000, id % 3, 9) AS section"
    )
    bloom_filter = build_bloom_filter(
        keys_df.filter("id < 20000"), ["id", "section"], "section"
    )
    probed_df = probe_bloom_filter(
        keys_df, bloom_filter, ["id", "section"], "section", "maybe"
    )
    positive_counts = dict(
        probed_df.filter("maybe").groupBy(probed_df.id < 20_000).count().collect()
    )
    assert positive_counts[True] == 20_000
    assert positive_counts[False] < 0.01 * 20_000


def test_existing_key_filter_is_pruned_to_incoming_date_partitions(
    spark, table_folders
):
    screened_df = approx_existing_key_screen(spark, str(table_folders["sample"]))
    scanned_partitions = {
        path.split("/")[-2]
        for path in screened_df.inputFiles()
        if "/posting_key_filter/" in path
    }
    assert scanned_partitions
    assert scanned_partitions <= {
        f"oper_date={row.oper_date}" for row in screened_df.collect()
    }


def test_find_similar_sets_returns_pairs_with_jaccard_similarity(spark):
    sets = {
        1: range(3000),
        2: range(3000),
        3: range(300, 3300),
        4: range(2000, 5000),
        5: [-1],
        6: [-1, -1],
        7: [None],
    }
    df = frame(
        spark,
        {"s": "int", "x": "int"},
        [(s, x) for s, elements in sets.items() for x in elements],
    )
    similarities = {
        (a, b): similarity
        for a, b, similarity in find_similar_sets(df, "s", ["x"], 0.55).collect()
    }
    assert similarities == pytest.approx(
        {(1, 2): 1, (1, 3): 27 / 33, (2, 3): 27 / 33, (5, 6): 1}, abs=0.06
    )


def test_similarity_is_exact_for_small_sets(spark):
    df = spark.range(2_000 * 7).selectExpr(
        "id div 7 * 2 + int(id % 7 > 2) AS s", "id div 7 * 4 + (id % 7) % 4 AS x"
    )
    assert to_multiset(find_similar_sets(df, "s", ["x"], 0.55)) == to_multiset(
        (set_id, set_id + 1, 0.75) for set_id in range(0, 4_000, 2)
    )


def test_quantiles_preserve_decimal_precision(spark):
    amounts = [
        Decimal("99999999999999000") + Decimal(cents * 7) / 100 for cents in range(2000)
    ]
    df = frame(
        spark,
        {"g": "int", "amount": "decimal(20,2)"},
        [(1, amount) for amount in [*amounts, None]],
    )
    quantiles = amount_quantiles(df, "g", "amount", [1, 50, 99]).collect()
    assert sorted(row.percent_point for row in quantiles) == [1, 50, 99]
    for row in quantiles:
        assert bisect_left(amounts, row.amount) < bisect_right(amounts, row.amount)
        assert bisect_right(amounts, row.amount) == pytest.approx(
            20 * row.percent_point, abs=11
        )


def test_stratified_sample_has_exact_size_and_is_unbiased_and_deterministic(spark):
    df = spark.range(20_102).selectExpr(
        "id", "CASE WHEN id < 20000 THEN 0 WHEN id < 20101 THEN 1 ELSE 2 END AS g"
    )
    sample = sample_per_group(df, "g", ["id"], one_in=20, rows_per_lot=300).collect()
    assert Counter((row.g, row.group_rows) for row in set(sample)) == {
        (0, 20_000): 1000,
        (1, 101): 6,
        (2, 1): 1,
    }
    assert sum(row.id < 10_000 for row in sample) == pytest.approx(
        500, abs=2 * math.sqrt(1000)
    )
    assert to_multiset(
        sample_per_group(df.repartition(3), "g", ["id"], one_in=20, rows_per_lot=300)
    ) == to_multiset(sample)


def test_templates_mask_values_without_merging_distinct_errors(spark):
    # These log messages are synthetic.
    expected = {
        "no file at /in/a.csv": "no file at *",
        "no file at /in/b.csv": "no file at *",
        "bad date '31.02.2024' in row 17": "bad date * in row *",
        "key (7, 2024-02-09) exists\nparameters: ((1, 'x'), (2, 'y'))": "key * exists",
        **{
            f"office {name} is not reachable": "office * is not reachable"
            for name in ("north", "south", "east")
        },
        "disk is full": "disk is full",
        "disk is missing": "disk is missing",
    }
    messages_df = frame(spark, {"text": "string"}, zip(expected)).selectExpr(
        "text", f"{mask_values('text')} AS message"
    )
    assert (
        dict(
            messages_df.join(learn_templates(messages_df), "message")
            .select("text", "template")
            .collect()
        )
        == expected
    )
