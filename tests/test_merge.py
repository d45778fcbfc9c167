"""Property-based tests for deduplication and upsert, checked against dict-based reference implementations."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerdock.operators.dedupe import FIRST_DELIVERY_ORDER, dedupe_by_key
from ledgerdock.operators.merge import (
    batch_wins,
    latest_delivery_wins,
    merge_rows,
    filter_new_keys,
    update_only,
    upsert,
)
from tests.support import to_multiset, get_executed_plan, frame

ROW_SCHEMA = {"k": "int", "a": "int", "b": "int"}
DELIVERY_SCHEMA = {"file_id": "bigint", "row_no": "bigint", "k": "int", "a": "int"}

keys = st.integers(0, 5)
values = st.none() | st.integers(0, 2)
table_states = st.dictionaries(keys, st.tuples(values, values))
delivered_lines = st.dictionaries(
    st.tuples(st.integers(1, 3), st.integers(1, 6)), st.tuples(keys, values), min_size=4
)
hypothesis_settings = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)


def state_to_rows(state):
    return [(key, *row) for key, row in state.items()]


def simulate_sequential_load(rows):
    """Return the result of loading files in order: for each key, the first row from its latest file."""
    state = {}
    for row in sorted(rows, key=lambda row: (row[0], -row[1])):
        state[row[2]] = row
    return state.values()


@hypothesis_settings
@given(table_states, table_states)
def test_upsert_replaces_whole_rows_and_is_idempotent(spark, existing, batch):
    batch_df = frame(spark, ROW_SCHEMA, state_to_rows(batch))
    merged_df = upsert(
        frame(spark, ROW_SCHEMA, state_to_rows(existing)), batch_df, ["k"]
    )
    assert to_multiset(merged_df) == to_multiset(state_to_rows(existing | batch))
    assert to_multiset(upsert(merged_df, batch_df, ["k"])) == to_multiset(
        state_to_rows(existing | batch)
    )
    assert to_multiset(
        merge_rows(
            frame(spark, ROW_SCHEMA, state_to_rows(existing)),
            batch_df,
            ["k"],
            batch_wins,
        )
    ) == to_multiset(merged_df)


@hypothesis_settings
@given(table_states, delivered_lines)
def test_partial_upsert_matches_sequential_load(spark, existing, incoming):
    rows = [
        (file_id, row_no, key, a, row_no)
        for (file_id, row_no), (key, a) in incoming.items()
    ]
    expected = {key: (*row, "untouched") for key, row in existing.items()}
    for file_id in (1, 2, 3):
        for _, _, key, a, b in simulate_sequential_load(
            row for row in rows if row[0] == file_id
        ):
            expected[key] = (
                a,
                expected[key][1] if key in expected else b,
                "matched" if key in existing else "inserted",
            )
    batch_df = frame(spark, {**DELIVERY_SCHEMA, "b": "int"}, rows)
    merged_df = merge_rows(
        frame(spark, ROW_SCHEMA, state_to_rows(existing)),
        batch_df,
        ["k"],
        update_only(["a"]),
    )
    assert to_multiset(merged_df.select(*ROW_SCHEMA, "outcome")) == to_multiset(
        state_to_rows(expected)
    )


@hypothesis_settings
@given(delivered_lines, st.randoms(use_true_random=False))
def test_latest_delivery_wins_regardless_of_batching_or_duplicates(
    spark, incoming, rng
):
    rows = [(*lineage, *row) for lineage, row in incoming.items()] * 2
    rng.shuffle(rows)
    split_index = rng.randrange(len(rows))
    target_df = frame(spark, DELIVERY_SCHEMA, [])
    for batch in (rows[:split_index], rows[split_index:]):
        target_df = merge_rows(
            target_df,
            frame(spark, DELIVERY_SCHEMA, batch).repartition(3),
            ["k"],
            latest_delivery_wins,
        )
    assert to_multiset(target_df) == to_multiset(simulate_sequential_load(rows))


def test_any_delivery_overwrites_rows_without_lineage(spark):
    existing_df = frame(spark, DELIVERY_SCHEMA, [(None, None, 1, 10)])
    batch_df = frame(spark, DELIVERY_SCHEMA, [(-5, 1, 1, None)])
    assert to_multiset(
        merge_rows(existing_df, batch_df, ["k"], latest_delivery_wins)
    ) == to_multiset([(-5, 1, 1, None)])


def test_dedupe_can_keep_first_delivery_and_treats_null_keys_as_equal(spark):
    df = frame(
        spark,
        DELIVERY_SCHEMA,
        [(2, 1, None, 20), (1, 9, None, 19), (1, 3, None, 13), (2, 2, 7, 22)],
    )
    assert to_multiset(dedupe_by_key(df, ["k"], FIRST_DELIVERY_ORDER)) == to_multiset(
        [(1, 3, None, 13), (2, 2, 7, 22)]
    )


def test_filter_new_keys_is_null_safe(spark):
    existing_df = frame(spark, ROW_SCHEMA, [(1, None, 0)])
    batch_df = frame(spark, ROW_SCHEMA, [(1, None, 5), (1, 2, 5)])
    assert to_multiset(
        filter_new_keys(existing_df, batch_df, ["k", "a"])
    ) == to_multiset([(1, 2, 5)])


@pytest.mark.parametrize("column", ["k", "absent"])
def test_update_only_rejects_key_and_unknown_columns(spark, column):
    with pytest.raises(ValueError, match=column):
        merge_rows(
            frame(spark, ROW_SCHEMA, []),
            frame(spark, ROW_SCHEMA, []),
            ["k"],
            update_only([column]),
        )


def test_dedupe_drops_duplicates_before_shuffle(spark):
    df = spark.range(1000).selectExpr("id AS file_id", "id AS row_no", "id % 2 AS k")
    after_shuffle, before_shuffle = get_executed_plan(dedupe_by_key(df, ["k"])).split(
        "Exchange hashpartitioning"
    )
    assert "WindowGroupLimit" in before_shuffle
    assert "WindowGroupLimit" in after_shuffle
