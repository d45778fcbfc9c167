"""Tests for quarantine, append-only and resumable loads, and for rollback. All data is synthetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from ledgerdock.feeds import BALANCES
from ledgerdock.loading import resumable
from ledgerdock.loading.append_only import append_files, insert_new_keys
from ledgerdock.loading.changes import roll_back_upserts, upsert_columns
from ledgerdock.loading.loader import load_feed
from ledgerdock.loading.quarantine import load_with_quarantine, quarantine_table
from ledgerdock.loading.resumable import ResumableLoad
from ledgerdock.loading.takeover import bootstrap_history
from ledgerdock.operators.conform import get_valid_rows
from ledgerdock.storage.tables import DatePartitionedTable
from tests.balances import (
    amounts,
    collect_audit_rows,
    make_balance_record,
    read_data_files,
    delivery,
)
from tests.support import to_multiset, frame


@pytest.fixture
def history(spark):
    return frame(spark, BALANCES.columns, [(date(2024, 2, 9), 1, 34, Decimal(100))])


@pytest.fixture
def stocked(warehouse, history):
    bootstrap_history(warehouse, BALANCES, history)
    return warehouse


def test_history_is_bootstrapped_only_once(stocked, history):
    assert not bootstrap_history(stocked, BALANCES, history)
    assert amounts(stocked) == [(1, "100.00")]


def test_invalid_rows_are_quarantined_once_with_raw_values(spark, stocked):
    first = [
        make_balance_record(1, 1),
        make_balance_record(2, 1),
        make_balance_record(3, 1),
    ]
    second = [make_balance_record(2, 2), make_balance_record("03", "2,5")]
    files = delivery(spark, {1: first, 2: second})
    outcomes = (
        load_with_quarantine(stocked, files).orderBy("file_id", "row_no").collect()
    )
    assert [row.outcome for row in outcomes] == [
        "replaced",
        "superseded",
        "inserted",
        "inserted",
        "quarantined",
    ]
    assert collect_audit_rows(
        stocked, "file_id", "rows_written", "rows_quarantined"
    ) == [(1, 3, 0), (2, 1, 1)]

    load_with_quarantine(stocked, files)
    assert amounts(stocked) == [(1, "1.00"), (2, "2.00"), (3, "1.00")]
    quarantined_row = (
        2,
        2,
        "09.02.2024",
        "03",
        "34",
        "2,5",
        "balance_out:bad_number",
        None,
        None,
    )
    assert to_multiset(quarantine_table(stocked, BALANCES).read()) == to_multiset(
        [quarantined_row]
    )


def test_inserting_new_keys_does_not_rewrite_existing_files(spark, stocked):
    files_before = read_data_files(stocked.target(BALANCES))
    files = delivery(
        spark,
        {
            1: [
                make_balance_record(1, 1),
                make_balance_record(2, "x"),
                make_balance_record(2, ""),
            ],
            2: [make_balance_record(2, 2), make_balance_record(3, 3)],
        },
    )
    for _ in range(2):
        insert_new_keys(stocked, files)
        assert amounts(stocked) == [(1, "100.00"), (2, None), (3, "3.00")]
    assert files_before.items() <= read_data_files(stocked.target(BALANCES)).items()


def test_only_appended_files_cause_key_conflicts_for_later_files(spark, stocked):
    accounts_by_file = {
        1: [1, 2],
        2: [2, 3],
        3: [3, 4],
        4: [4, 5],
        5: [2, 5, 6],
        6: [7, 7],
        7: [8, "x"],
        8: [6, 7, 8],
    }
    files = delivery(
        spark,
        {
            n: [make_balance_record(account, n) for account in accounts]
            for n, accounts in accounts_by_file.items()
        },
    )
    assert sorted(to_multiset(append_files(stocked, files))) == [
        (1, "conflict", 1, 0, 1),
        (2, "appended", 0, 2, 3),
        (3, "conflict", 1, 0, 3),
        (4, "appended", 0, 2, 5),
        (5, "conflict", 2, 0, 5),
        (6, "duplicate", 0, 0, 5),
        (7, "invalid", 0, 0, 5),
        (8, "appended", 0, 3, 8),
    ]
    assert [amount for _, amount in amounts(stocked)] == [
        "100.00",
        *["2.00"] * 2,
        *["4.00"] * 2,
        *["8.00"] * 3,
    ]
    conditions = dict(collect_audit_rows(stocked, "file_id", "condition_text"))
    assert conditions[3].endswith("key 2024-02-09|3 is stored already")
    assert conditions[6].endswith("key 2024-02-09|7 occurs more than once")


def test_write_count_is_independent_of_overlapping_file_chain_length(
    spark, warehouse, written_plans
):
    def append_and_count_writes(file_ids):
        written_plans.clear()
        files = delivery(
            spark,
            {
                n: [make_balance_record(n, 1), make_balance_record(n + 1, 1)]
                for n in file_ids
            },
        )
        appended_df = append_files(warehouse, files).filter("status = 'appended'")
        assert to_multiset(appended_df.select("file_id")) == to_multiset(
            zip(file_ids[::2])
        )
        return len(written_plans)

    assert append_and_count_writes(range(4)) == append_and_count_writes(range(100, 160))


@pytest.mark.parametrize(
    ("owner", "step"),
    [
        (resumable, "judge"),
        (DatePartitionedTable, "merge"),
        (resumable, "append_audit"),
    ],
    ids=["after staging", "before the upsert", "before the audit"],
)
def test_load_interrupted_at_any_step_resumes_with_correct_counts(
    spark, stocked, monkeypatch, owner, step
):
    def interrupt(*_):
        raise InterruptedError

    records = {
        1: [make_balance_record(1, 1), make_balance_record(2, 1)],
        2: [make_balance_record(3, "x")],
        3: [make_balance_record(2, 3), make_balance_record(3, 3)],
    }
    files = delivery(spark, records)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(owner, step, interrupt)
        ResumableLoad(stocked, files, "nightly").finish()

    resumed_load = ResumableLoad(stocked, files, "nightly")
    resumed_load.finish()
    assert sorted(to_multiset(resumed_load.progress()).elements()) == [
        (1, 2, "loaded", 1, 1, 2),
        (2, 2, "rejected", 0, 0, 2),
        (3, 2, "loaded", 1, 1, 3),
    ]
    assert amounts(stocked) == [(1, "1.00"), (2, "3.00"), (3, "3.00")]
    assert collect_audit_rows(stocked, "file_id") == [(1,), (2,), (3,)]


def test_rollback_changes_only_rows_last_written_by_reverted_files(
    spark, stocked, history
):
    records = {
        1: [
            make_balance_record(1, 1),
            make_balance_record(2, 1),
            make_balance_record(3, 1),
        ],
        2: [
            make_balance_record(3, 2),
            make_balance_record(4, 2),
            make_balance_record(5, 2, "10.02.2024"),
        ],
        3: [make_balance_record(4, 2), make_balance_record(6, 3, "11.02.2024")],
    }
    files = delivery(spark, records)
    target = stocked.target(BALANCES)
    load_feed(stocked, BALANCES, lambda _: files)
    files_before = read_data_files(target)

    def roll_back():
        retained_files_df = frame(spark, {"file_id": "bigint"}, [(2,)])
        actions_df = roll_back_upserts(
            target, history, get_valid_rows(files.rows, BALANCES), retained_files_df
        )
        return to_multiset(
            actions_df.select(
                "account_rk", "action", "balance_out", "undone_balance_out"
            )
        )

    assert roll_back() == to_multiset(
        [(1, "restore", 100, 1), (2, "delete", None, 1), (6, "delete", None, 3)]
    )
    assert not roll_back()
    assert target.dates() == {date(2024, 2, 9), date(2024, 2, 10)}
    assert {
        path.parent.name
        for path, _ in files_before.items() & read_data_files(target).items()
    } == {"on_date=2024-02-10"}

    load_feed(
        stocked, BALANCES, lambda _: delivery(spark, {4: [make_balance_record(9, 4)]})
    )
    assert amounts(stocked) == [
        (1, "100.00"),
        (3, "2.00"),
        (4, "2.00"),
        (9, "4.00"),
        (5, "2.00"),
    ]
    assert spark.table(target.name).count() == 5


def test_partial_upsert_keeps_target_compatible_with_later_loads(spark, stocked):
    load_feed(
        stocked,
        BALANCES,
        lambda _: delivery(
            spark,
            {1: [make_balance_record(2, 1), make_balance_record(3, 1, "10.02.2024")]},
        ),
    )
    target = stocked.target(BALANCES)
    files_before = read_data_files(target)
    batch_df = get_valid_rows(
        delivery(spark, {2: ["09.02.2024;1;35;7", "09.02.2024;4;35;7"]}).rows, BALANCES
    )
    merged_df = upsert_columns(target, batch_df, ["balance_out"]).select(
        "account_rk", "currency_rk", "outcome"
    )
    assert to_multiset(merged_df) == to_multiset(
        [
            (1, 34, "matched"),
            (2, 34, "untouched"),
            (3, 34, "untouched"),
            (4, 35, "inserted"),
        ]
    )
    assert {
        path.parent.name
        for path, _ in files_before.items() & read_data_files(target).items()
    } == {"on_date=2024-02-10"}

    load_feed(
        stocked, BALANCES, lambda _: delivery(spark, {3: [make_balance_record(2, 3)]})
    )
    assert amounts(stocked) == [(1, "7.00"), (2, "3.00"), (4, "7.00"), (3, "1.00")]
