"""Streaming jobs that replay stored tables in several batches and restart after each batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerdock.feeds import ACCOUNTS, BALANCES, POSTINGS
from ledgerdock.plans.history import create_temp_warehouse
from ledgerdock.sources.table_folder import TableFolder
from ledgerdock.storage.warehouse import Warehouse
from ledgerdock.streaming.failures import FailureWindowStream
from ledgerdock.streaming.landing import StreamRunner, replay
from ledgerdock.streaming.loads import (
    DistinctVersionStream,
    QuarantineStream,
    UpsertStream,
)
from ledgerdock.streaming.postings import DailyTotalsStream, PendingPostingStream


def stream_upsert_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert balances as they arrive, and return the balance table with the ID of the file that last wrote each row.

    A late-arriving older file never overwrites a newer correction.
    """
    inputs = TableFolder(spark, data_dir)
    job = UpsertStream(StreamRunner(create_temp_warehouse(inputs, BALANCES)), BALANCES)
    replay(job.start, [inputs.raw(BALANCES)], order="file_id")
    return job.target.read().selectExpr(*BALANCES.columns, "file_id AS source_file_id")


def stream_dedupe_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the posting stream, emitting each distinct version of a posting exactly once."""
    job = DistinctVersionStream(StreamRunner(Warehouse.temporary(spark)), POSTINGS)
    replay(job.start, [TableFolder(spark, data_dir).raw(POSTINGS)], order="file_id")
    return job.versions.read()


def stream_quarantine_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate incoming account rows, stage the valid ones, and return the quarantined invalid rows."""
    job = QuarantineStream(StreamRunner(Warehouse.temporary(spark)), ACCOUNTS)
    replay(job.start, [TableFolder(spark, data_dir).raw(ACCOUNTS)], order="file_id")
    return job.quarantine.read().selectExpr(
        "file_id",
        "row_no",
        "account_rk",
        "account_number",
        "size(split(reasons, ',')) AS fault_count",
        "reasons",
    )


def stream_daily_posting_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain control totals per business date over the posting stream; corrections replace earlier amounts."""
    job = DailyTotalsStream(StreamRunner(Warehouse.temporary(spark)))
    replay(job.start, [TableFolder(spark, data_dir).raw(POSTINGS)], order="file_id")
    return job.totals.read()


def stream_unknown_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the posting stream against the account stream, and return postings that still have an unknown account."""
    inputs = TableFolder(spark, data_dir)
    job = PendingPostingStream(StreamRunner(Warehouse.temporary(spark)))
    job.add_known_accounts(inputs.history(ACCOUNTS))
    replay(job.start, [inputs.raw(POSTINGS), inputs.raw(ACCOUNTS)], order="file_id")
    return job.pending.read()


def stream_audit_failure_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the audit log and flag one-hour sliding windows in which a table has a high load failure rate."""
    job = FailureWindowStream(StreamRunner(Warehouse.temporary(spark)))
    replay(job.start, [TableFolder(spark, data_dir).audit_history()], order="id")
    return job.windows.read()
