"""Tests for the daily load: upserts, file rejection and audit logging. All records are synthetic."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import datetime, timedelta, timezone
from functools import partial

import pytest

from ledgerdock.feeds import ACCOUNTS, BALANCES, CURRENCIES, EXCHANGE_RATES, FEEDS, Feed
from ledgerdock.functions.field_types import INT, Field, Text
from ledgerdock.functions.sql import named_columns
from ledgerdock.loading.loader import LoadError, LoadOptions, load_all, load_feed
from ledgerdock.loading.verdicts import Strictness, validate_files
from ledgerdock.monitoring.audit_trail import daily_summary, in_local_time
from ledgerdock.operators.conform import cast_and_validate
from ledgerdock.plans.loads import run_daily_load
from ledgerdock.session import map_concurrently
from ledgerdock.shared_path import SharedPath
from ledgerdock.storage.audit import Attempt, append_audit, read_run_audit_rows
from ledgerdock.storage.warehouse import STAGING, Warehouse
from tests.balances import (
    amounts,
    collect_audit_rows,
    make_balance_record,
    read_data_files,
    delivery,
)
from tests.support import to_multiset

CONTINUE_ON_ERROR = LoadOptions(on_error="record", retry_delay_seconds=0)


def load(warehouse, files, options=CONTINUE_ON_ERROR):
    return load_feed(
        warehouse, BALANCES, lambda _: delivery(warehouse.spark, files), options
    )


def test_corrections_replace_whole_rows_and_survive_older_file_reload(warehouse):
    initial_files = {
        1: [
            make_balance_record(1, "38318.13"),
            make_balance_record(2, 5),
            make_balance_record("02", 6),
            make_balance_record(3, 7),
        ]
    }
    load(warehouse, initial_files)
    assert amounts(warehouse) == [(1, "38318.13"), (2, "5.00"), (3, "7.00")]

    load(
        warehouse,
        {
            2: [
                make_balance_record("+1", "38318.14", "2024-02-09"),
                make_balance_record(3, "NULL"),
                make_balance_record(4, 8),
            ]
        },
    )
    corrected = [(1, "38318.14"), (2, "5.00"), (3, None), (4, "8.00")]
    assert amounts(warehouse) == corrected

    load(warehouse, initial_files)
    assert amounts(warehouse) == corrected
    assert collect_audit_rows(warehouse, "file_id", "rows_read", "rows_written") == [
        (1, 4, 3),
        (2, 3, 3),
        (1, 4, 3),
    ]
    staging_df = warehouse.spark.table(
        f"{warehouse.namespace(STAGING)}.{BALANCES.name}"
    )
    assert to_multiset(staging_df.select("file_id")) == to_multiset([(1,)] * 4)


def test_corrections_overwrite_only_update_columns(spark, warehouse):
    feed = replace(BALANCES, update_columns=("balance_out",))
    for file_id, record in enumerate(["09.02.2024;1;34;10", "09.02.2024;1;35;"]):
        load_feed(warehouse, feed, partial(delivery, spark, {file_id: [record]}))
    assert to_multiset(
        warehouse.read(feed).select("currency_rk", "balance_out")
    ) == to_multiset([(34, None)])


def test_loads_new_feed_from_definition_alone(spark, warehouse):
    offices_feed = Feed(
        "offices",
        (Field("code", Text(4)), Field("staff", INT)),
        key=("code",),
        stored_by_date=False,
    )
    summary = load_all(
        warehouse,
        partial(delivery, spark, {1: ["007;3", "7;4", "007;5"]}),
        feeds=[offices_feed],
    )
    assert to_multiset(summary) == to_multiset([("offices", 1, 0, 0, 2, 2)])
    assert to_multiset(warehouse.read(offices_feed)) == to_multiset(
        [("007", 3), ("7", 4)]
    )


def test_rejected_files_are_audited_before_raising_and_leave_target_unchanged(
    warehouse,
):
    load(warehouse, {1: [make_balance_record(1, 1)]})
    files_before = read_data_files(warehouse.target(BALANCES))
    invalid_records = [
        make_balance_record(2, 2, "31.02.2024"),
        make_balance_record(2, "2,5"),
        make_balance_record("", 2),
        make_balance_record(2**31, 2),
    ]
    with pytest.raises(LoadError, match="row 2 has on_date:bad_date"):
        load(
            warehouse,
            {
                file_id: [make_balance_record(1, 9), record]
                for file_id, record in enumerate(invalid_records, 2)
            },
            LoadOptions(),
        )

    assert read_data_files(warehouse.target(BALANCES)) == files_before
    assert collect_audit_rows(warehouse, "status", "condition_text") == [
        ("loaded", "ft_balance_f: read ok. ft_balance_f: target updated."),
        ("read_failed", "row 2 has on_date:bad_date"),
        ("write_failed", "ft_balance_f: read ok. row 2 has balance_out:bad_number"),
        ("write_failed", "ft_balance_f: read ok. row 2 has account_rk:null_key"),
        ("write_failed", "ft_balance_f: read ok. row 2 has account_rk:int_range"),
    ]
    status_totals_df = (
        daily_summary(warehouse.audit_table().read())
        .groupBy()
        .sum("succeeded", "read_failed", "write_failed")
    )
    assert to_multiset(status_totals_df) == to_multiset([(1, 1, 3)])


@pytest.mark.parametrize(
    ("strictness", "loaded"),
    [
        (Strictness.KEPT_ROWS, {1, 2, 3}),
        (Strictness.ALL_ROWS, {1, 2}),
        (Strictness.UNIQUE_KEYS, {1}),
    ],
)
def test_strictness_controls_rejection_of_duplicate_keys_and_invalid_duplicates(
    spark, strictness, loaded
):
    valid = "2024-01-01;2024-01-31;7;30102810;A;34;810"
    too_long = valid + "0"
    non_numeric = valid.replace(";34;", ";x;")
    files = {
        1: [valid],
        2: [valid, valid],
        3: [valid, too_long],
        4: [too_long, valid],
        5: [valid, non_numeric],
    }
    accounts = delivery(spark, files, ACCOUNTS)
    validation_results = validate_files(
        accounts, cast_and_validate(accounts.rows, ACCOUNTS), strictness
    ).collect()
    assert {row.file_id: row.status == "loaded" for row in validation_results} == {
        file_id: file_id in loaded for file_id in files
    }


def test_aborted_attempt_is_audited_and_retried(warehouse, caplog):
    errors = [OSError("share is offline")]

    def flaky_source(_):
        if errors:
            raise errors.pop()
        return delivery(
            warehouse.spark,
            {1: [make_balance_record(account, 1) for account in range(7)]},
        )

    with caplog.at_level(logging.INFO, "ledgerdock"):
        load_feed(
            warehouse, BALANCES, flaky_source, replace(CONTINUE_ON_ERROR, preview=True)
        )
    assert len(amounts(warehouse)) == 7
    assert collect_audit_rows(warehouse, "attempt", "status") == [
        (1, "aborted"),
        (2, "loaded"),
    ]
    assert sum("balance_out=" in message for message in caplog.messages) == 5


@pytest.mark.parametrize("on_error", ["raise", "record"])
def test_aborted_feed_fails_run_without_blocking_other_feeds(warehouse, on_error):
    def source(feed):
        if feed is EXCHANGE_RATES:
            raise OSError("share is offline")
        return delivery(warehouse.spark, {1: ["34;2024-01-01;;036;   "]}, feed)

    with pytest.raises(
        LoadError, match="md_exchange_rate_d: OSError: share is offline"
    ):
        load_all(
            warehouse,
            source,
            LoadOptions(on_error=on_error, retries=0),
            [EXCHANGE_RATES, CURRENCIES],
        )
    assert to_multiset(
        warehouse.read(CURRENCIES).select("currency_code", "code_iso_char")
    ) == to_multiset([("036", "   ")])
    assert sorted(collect_audit_rows(warehouse, "status")) == [
        ("aborted",),
        ("loaded",),
    ]


def test_no_lost_updates_when_concurrent_runs_exceed_staging_slots(warehouse):
    files_per_run = [
        {file_id: [make_balance_record(0, file_id), make_balance_record(file_id, 1)]}
        for file_id in (4, 1, 3, 2)
    ]
    map_concurrently(
        warehouse.spark, lambda files: load(warehouse, files), files_per_run
    )
    assert amounts(warehouse) == [
        (0, "4.00"),
        (1, "1.00"),
        (2, "1.00"),
        (3, "1.00"),
        (4, "1.00"),
    ]
    assert sorted(collect_audit_rows(warehouse, "file_id", "status")) == [
        (file_id, "loaded") for file_id in (1, 2, 3, 4)
    ]
    assert len(set(collect_audit_rows(warehouse, "id"))) == 4


def test_daily_load_rerun_leaves_targets_unchanged(spark, warehouse, table_folders):
    def run_load():
        summary = to_multiset(
            run_daily_load(spark, str(table_folders["odd"]), warehouse)
        )
        return summary, [to_multiset(warehouse.read(feed)) for feed in FEEDS]

    first_result = run_load()
    file_count = len(collect_audit_rows(warehouse, "id"))
    assert run_load() == first_result
    assert len(set(collect_audit_rows(warehouse, "id"))) == 2 * file_count


def test_audit_append_reads_no_earlier_files_and_ids_increase_after_partial_write(
    spark, warehouse, monkeypatch
):
    def append_and_get_ids(run_id):
        columns = named_columns(
            table_name="'t'",
            file_id="id",
            csv_path="'/in'",
            status="'loaded'",
            reason="''",
        )
        append_audit(warehouse, spark.range(3).select(*columns), Attempt(run_id))
        return [
            row.id
            for row in read_run_audit_rows(warehouse, run_id)
            .orderBy("file_id")
            .collect()
        ]

    first_ids = append_and_get_ids("first")
    with monkeypatch.context() as patch:
        write_text = SharedPath.write_text
        patch.setattr(
            SharedPath, "write_text", lambda path, text: write_text(path, text[:1])
        )
        partial_write_ids = append_and_get_ids("broken / off")
    third_ids = append_and_get_ids("third")
    for path in read_data_files(warehouse.audit_table()):
        path.write_text("made unreadable for the test")
    ids = first_ids + partial_write_ids + third_ids + append_and_get_ids("fourth")
    assert len(ids) == 12
    assert ids == sorted(set(ids))


def test_warehouse_can_be_reopened_after_empty_initial_load(spark, warehouse):
    load(warehouse, {})
    assert (
        Warehouse(spark, warehouse.root, f"next_{warehouse.prefix}").create([BALANCES])
        == []
    )
    assert not warehouse.audit_table().has_files()


def test_audit_timestamps_are_utc_and_start_defaults_to_current_second(warehouse):
    load_result_df = warehouse.spark.range(1).select(
        *named_columns(
            table_name="'t'",
            file_id="1L",
            csv_path="'/in'",
            status="'loaded'",
            reason="string(NULL)",
        )
    )
    moscow_time = datetime(2024, 3, 10, 5, 30, tzinfo=timezone(timedelta(hours=3)))
    append_audit(warehouse, load_result_df, Attempt(started_at=moscow_time))
    append_audit(warehouse, load_result_df, Attempt(started_at=None))

    explicit_row, default_row = (
        warehouse.audit_table().read().orderBy("id").toArrow().to_pylist()
    )
    assert explicit_row["time_start_load"] == datetime(2024, 3, 10, 2, 30)
    assert default_row["time_start_load"] == default_row["time_end_load"].replace(
        microsecond=0
    )
    local_time_rows = (
        in_local_time(warehouse.audit_table().read()).toArrow().to_pylist()
    )
    assert local_time_rows[-1]["time_start_load"] == datetime(2024, 3, 10, 5, 30)
