"""Crash recovery tests: a crash at any commit step causes no data loss for later readers or writers.

All records are synthetic.
"""

from __future__ import annotations

import itertools

import pytest

from ledgerdock.feeds import BALANCES
from ledgerdock.loading.append_only import append_files, insert_new_keys
from ledgerdock.loading.loader import load_feed
from ledgerdock.loading.quarantine import load_with_quarantine
from ledgerdock.loading.resumable import ResumableLoad
from ledgerdock.operators.conform import cast_and_validate, get_valid_rows
from ledgerdock.operators.merge import latest_delivery_wins
from ledgerdock.shared_path import SharedPath
from ledgerdock.storage.warehouse import Warehouse
from ledgerdock.streaming.landing import StreamRunner
from ledgerdock.streaming.loads import UpsertStream
from tests.balances import amounts, make_balance_record, delivery

DAYS = "08.02.2024", "09.02.2024"


def apply_stream_batch(warehouse, files):
    UpsertStream(StreamRunner(warehouse), BALANCES).apply(
        cast_and_validate(files.rows, BALANCES), batch_id=0
    )


WRITERS = {
    "upsert": lambda warehouse, files: load_feed(warehouse, BALANCES, lambda _: files),
    "insert new keys": insert_new_keys,
    "append": append_files,
    "quarantine": load_with_quarantine,
    "resume": lambda warehouse, files: ResumableLoad(
        warehouse, files, "nightly"
    ).finish(),
    "stream": apply_stream_batch,
}


class SimulatedCrash(BaseException):
    """Simulate process termination by bypassing ``except Exception`` handlers."""


def crash_before_rename(rename_index, write_fn):
    """Run ``write_fn``, injecting a crash before the given zero-based rename, and return whether it crashed."""
    original_move_to = SharedPath.move_to
    rename_counter = itertools.count()

    def move_or_crash(path, destination):
        if next(rename_counter) == rename_index:
            raise SimulatedCrash
        original_move_to(path, destination)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(SharedPath, "move_to", move_or_crash)
        try:
            write_fn()
        except SimulatedCrash:
            return True
    return False


def make_balance_rows(spark, account):
    return get_valid_rows(
        delivery(
            spark, {account: [make_balance_record(account, 1, day) for day in DAYS]}
        ).rows,
        BALANCES,
    )


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.root, warehouse.prefix)


@pytest.mark.parametrize("way", ["merge", "append"])
def test_interrupted_commit_is_atomic_across_date_partitions(spark, warehouse, way):
    target = warehouse.target(BALANCES)
    expected_accounts = [0]
    target.append(make_balance_rows(spark, 0))
    write_fn = {
        "merge": lambda df: target.merge(df, latest_delivery_wins),
        "append": target.append,
    }[way]
    for step in itertools.count():
        crashed = crash_before_rename(
            step, lambda: write_fn(make_balance_rows(spark, step + 1))
        )
        expected_accounts += [step + 1] if step else []
        assert [
            account for account, _ in amounts(reopen_warehouse(warehouse))
        ] == expected_accounts * len(DAYS)
        assert spark.table(target.name).count() == len(expected_accounts) * len(DAYS)
        if not crashed:
            break
    assert step > len(DAYS)


@pytest.mark.parametrize("writer", WRITERS)
def test_writer_recovers_commit_with_missing_partition_before_writing(
    spark, warehouse, writer
):
    target = warehouse.target(BALANCES)
    target.append(make_balance_rows(spark, 1))
    assert crash_before_rename(
        2, lambda: target.merge(make_balance_rows(spark, 2), latest_delivery_wins)
    )
    assert (
        sum("=" in name for name in SharedPath(spark, target.location).child_names())
        == 1
    )

    WRITERS[writer](
        reopen_warehouse(warehouse),
        delivery(spark, {3: [make_balance_record(3, 1, day) for day in DAYS]}),
    )
    assert [account for account, _ in amounts(warehouse)] == [1, 2, 3] * len(DAYS)
