"""Tests for incremental loads from a landing zone. All data is synthetic."""

from __future__ import annotations

import pytest

from ledgerdock.feeds import BALANCES
from ledgerdock.loading import loader
from ledgerdock.loading.loader import LoadError, LoadOptions
from ledgerdock.loading.new_files import load_new_files
from ledgerdock.session import run_concurrently
from ledgerdock.sources.landing_zone import SENDER_ID, LandingZone
from tests.balances import amounts


@pytest.fixture
def deliver(tmp_path):
    def write_file(batch_id, file_id, balances, filename="a.csv"):
        folder = (
            tmp_path
            / "zone"
            / BALANCES.name
            / f"batch={batch_id}"
            / f"file_id={file_id}"
        )
        folder.mkdir(parents=True, exist_ok=True)
        if balances is not None:
            records = (
                f"1;09.01.2018;{account};35;{amount}\n"
                for account, amount in balances.items()
            )
            (folder / filename).write_text(
                ";ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT\n" + "".join(records)
            )

    return write_file


@pytest.fixture
def load(spark, warehouse, tmp_path):
    options = LoadOptions(on_error="record", retries=0)
    return lambda path=f"{tmp_path}/zone": load_new_files(
        warehouse, LandingZone(spark, path), options, [BALANCES]
    )


def verdicts(warehouse):
    audit_df = warehouse.audit_table().read().orderBy("id")
    return [tuple(row) for row in audit_df.selectExpr(SENDER_ID, "status").collect()]


def test_latest_load_wins_regardless_of_file_id_and_skips_audited_files(
    deliver, load, warehouse, tmp_path
):
    deliver(1, 9, {1: 9, 2: 9, 3: 9})
    deliver(1, 10, {2: 10, 3: 10, 4: 10})
    deliver(1, 11, {1: '"11'})
    load()
    # This is uncompressed text with a .gz extension, so any scan that opens it will fail.
    deliver(1, 10, {}, "b.csv.gz")
    deliver(1, 5, {3: 5})
    deliver(2, 9, {4: 29})
    load()
    load(f"file://{tmp_path}/zone/")
    assert sorted(amounts(warehouse)) == [
        (1, "9.00"),
        (2, "10.00"),
        (3, "5.00"),
        (4, "29.00"),
    ]
    assert verdicts(warehouse) == [
        (9, "loaded"),
        (10, "loaded"),
        (11, "read_failed"),
        (5, "loaded"),
        (9, "loaded"),
    ]


def test_loaded_but_unaudited_files_are_reprocessed_in_order(deliver, load, warehouse):
    def fail_audit_write(*_):
        raise OSError("no audit")

    deliver(1, 2, {1: 2})
    with pytest.MonkeyPatch.context() as patch, pytest.raises(LoadError):
        patch.setattr(loader, "append_audit", fail_audit_write)
        load()
    deliver(1, 1, {1: 1, 2: 1})
    load()
    assert sorted(amounts(warehouse)) == [(1, "2.00"), (2, "1.00")]
    assert verdicts(warehouse) == [(1, "loaded"), (2, "loaded")]


def test_concurrent_runs_load_each_file_once(spark, deliver, load, warehouse):
    deliver(1, 1, {1: 1})
    run_concurrently(spark, load, load)
    assert verdicts(warehouse) == [(1, "loaded")]


def test_missing_zone_loads_nothing_and_empty_file_is_marked_read_failed(
    deliver, load, warehouse
):
    load()
    deliver(1, 1, None)
    load()
    assert verdicts(warehouse) == [(1, "read_failed")]
