"""Jobs for alternative merge strategies, change tracking and rollback."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerdock.feeds import ACCOUNTS, BALANCES, POSTINGS
from ledgerdock.functions.accounting import total
from ledgerdock.functions.sql import named_columns
from ledgerdock.loading import changes
from ledgerdock.loading.append_only import append_files, insert_new_keys
from ledgerdock.loading.serial_ids import assign_serial_ids
from ledgerdock.operators.conform import get_latest_valid_rows
from ledgerdock.operators.merge import batch_wins, latest_delivery_wins, union_all
from ledgerdock.operators.ordered import share_number
from ledgerdock.plans.history import create_temp_warehouse
from ledgerdock.scratch import materialize
from ledgerdock.sources.table_folder import TableFolder
from ledgerdock.storage.tables import DatePartitionedTable, SnapshotTable
from ledgerdock.storage.warehouse import DETAIL, LOGS, Warehouse


def upsert_amount_only(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ("balance_out",)
) -> DataFrame:
    """Upsert the current balances, updating the amount of existing rows but preserving their currency.

    ``outcome`` indicates whether a row was inserted, matched by the feed, or left untouched.
    """
    inputs = TableFolder(spark, data_dir)
    target = create_temp_warehouse(inputs, BALANCES).target(BALANCES)
    return changes.upsert_columns(target, inputs.current(BALANCES), columns).select(
        *BALANCES.columns, "outcome"
    )


def insert_ignore_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append only the postings whose key is new, and return the table with each row's source file id.

    Use this for closed periods, in which existing postings are immutable.
    """
    inputs = TableFolder(spark, data_dir)
    warehouse = create_temp_warehouse(inputs, POSTINGS)
    insert_new_keys(warehouse, inputs.delivery(POSTINGS))
    return (
        warehouse.target(POSTINGS)
        .read()
        .selectExpr(*POSTINGS.columns, "file_id AS source_file_id")
    )


def append_fail_on_conflict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the balance files, enforcing the primary key, and report the status of each file.

    A conflict with an existing key fails the entire file, like a plain database INSERT.
    """
    inputs = TableFolder(spark, data_dir)
    return append_files(
        create_temp_warehouse(inputs, BALANCES), inputs.delivery(BALANCES)
    )


def upsert_touched_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current postings, rewriting only the affected date partitions, and report the changes per date.

    The result shows which past dates a delivery affects, and therefore which daily reports are stale.
    """
    inputs = TableFolder(spark, data_dir)
    target = create_temp_warehouse(inputs, POSTINGS).target(POSTINGS)
    return changes.upsert_by_date(
        target, inputs.current(POSTINGS), POSTINGS, debet_total=total("debet_amount")
    )


def publish_account_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the merged account table as a new snapshot, retaining the previous one, and return the diff.

    Readers switch versions atomically and never see a partially merged table.
    """
    inputs = TableFolder(spark, data_dir)
    table = Warehouse.temporary(spark).table(
        SnapshotTable, DETAIL, ACCOUNTS.name, ACCOUNTS.columns, ACCOUNTS.key
    )
    old_version = table.publish(inputs.history(ACCOUNTS))
    new_version = table.merge(inputs.current(ACCOUNTS), batch_wins)
    return changes.diff_versions(
        table.read_version(old_version), table.read_version(new_version), ACCOUNTS
    )


def assign_surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate ids to new postings, starting after the highest existing id.

    Row numbers restart in every file, so they cannot identify a posting on their own.
    """
    inputs = TableFolder(spark, data_dir)
    sort_columns = ["oper_date", "id", "credit_account_rk", "debet_account_rk"]
    return assign_serial_ids(
        inputs.history(POSTINGS), inputs.valid(POSTINGS), POSTINGS, sort_columns
    )


def balance_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a change log of each balance file's inserts and updates, with old and new values.

    No-op updates are omitted. Consumers can read this log incrementally instead of rescanning the whole table.
    """
    inputs = TableFolder(spark, data_dir)
    change_log_df = changes.build_change_log(
        inputs.history(BALANCES), inputs.valid(BALANCES), BALANCES
    )
    return Warehouse.temporary(spark).replace(
        LOGS, f"{BALANCES.name}_changes", change_log_df
    )


def roll_back_balance_loads(
    spark: SparkSession, data_dir: str, cut_off: date = date(2024, 3, 5)
) -> DataFrame:
    """Load the balances, roll back the runs after ``cut_off``, and return the deleted and restored rows.

    Use this to recover when a sender reports that its files have been incorrect since a given date.
    """
    inputs = TableFolder(spark, data_dir)
    retained_files_df = inputs.expected_files().filter(f"run_date <= DATE '{cut_off}'")
    target = create_temp_warehouse(inputs, BALANCES).target(BALANCES)
    source_df = materialize(inputs.valid(BALANCES)).rows
    target.merge(source_df, latest_delivery_wins)
    return changes.roll_back_upserts(
        target, inputs.history(BALANCES), source_df, retained_files_df
    ).drop("undone_currency_rk")


def compact_posting_table(
    spark: SparkSession, data_dir: str, file_bytes: int = 128 * 2**20
) -> DataFrame:
    """Append new postings in three batches, compact the small files, and report control totals and file counts per date.

    Late-arriving postings add a small file to many partitions every day, which slows down subsequent scans.
    """
    inputs = TableFolder(spark, data_dir)
    num_batches = 3
    target = create_temp_warehouse(inputs, POSTINGS).target(POSTINGS)
    source_df = materialize(inputs.current(POSTINGS)).rows
    batch_expr = share_number(source_df, "file_id", num_batches)
    for batch_no in range(num_batches):
        target.append_new(source_df.filter(f"{batch_expr} = {batch_no}"))

    def build_file_count_expr() -> str:
        entries = ", ".join(
            f"DATE '{day}', {file_count}L"
            for day, file_count in target.file_counts().items()
        )
        return f"map({entries})[oper_date]" if entries else "0L"

    before_expr = build_file_count_expr()
    target.compact(file_bytes)
    return _compute_control_totals(target).select(
        "*",
        *named_columns(files_before=before_expr, files_after=build_file_count_expr()),
    )


def recover_interrupted_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an upsert that crashes before its commit and then just after it, followed by another writer's append.

    Returns the control totals seen by a new reader after each phase, which show that the upsert is atomic.
    """
    inputs = TableFolder(spark, data_dir)
    warehouse = create_temp_warehouse(inputs, POSTINGS)
    raw_df = inputs.raw(POSTINGS)
    is_last_file = raw_df.file_id == raw_df.agg({"file_id": "max"}).first()[0]
    batch_df = materialize(
        get_latest_valid_rows(raw_df.filter(~is_last_file), POSTINGS)
    ).rows

    def reopen_target() -> DatePartitionedTable:
        return Warehouse(spark, warehouse.root, warehouse.prefix).target(POSTINGS)

    def snapshot_totals(phase: str) -> DataFrame:
        return materialize(
            _compute_control_totals(reopen_target()).selectExpr(
                f"'{phase}' AS phase", "*"
            )
        ).rows

    phase_totals = []
    for phase, crash_step in (("aborted", "written"), ("committed", "committed")):
        with (target := reopen_target()).crashing_after(crash_step):
            target.merge(batch_df, batch_wins, rows_per_key=1)
        phase_totals.append(snapshot_totals(phase))
    reopen_target().append_new(
        get_latest_valid_rows(raw_df.filter(is_last_file), POSTINGS)
    )
    return union_all([*phase_totals, snapshot_totals("continued")])


def _compute_control_totals(postings: DatePartitionedTable) -> DataFrame:
    totals = named_columns(
        row_count="count(*)",
        credit_total=total("credit_amount"),
        debet_total=total("debet_amount"),
    )
    return postings.read().groupBy("oper_date").agg(*totals)
