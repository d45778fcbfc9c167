"""Jobs that check data integrity within and across the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerdock.feeds import ACCOUNTS, BALANCES, CURRENCIES, LEDGER_ACCOUNTS, POSTINGS
from ledgerdock.loading.changes import merge_all_dates
from ledgerdock.operators.merge import union_all
from ledgerdock.quality import accounts, bookings
from ledgerdock.quality.constraints import count_constraint_violations
from ledgerdock.sources.table_folder import HISTORY_TABLES, TableFolder


def check_stored_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows that violate key, not-null, length or range constraints, which Parquet does not enforce."""
    inputs = TableFolder(spark, data_dir)
    return union_all(
        count_constraint_violations(inputs.history(feed), feed)
        for feed in HISTORY_TABLES
    )


def find_orphan_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings and balances whose account is unknown, or not valid on their date.

    The warehouse has no foreign keys, and such rows are excluded from account-level reports.
    """
    inputs = TableFolder(spark, data_dir)
    return accounts.orphan_accounts(
        inputs.history(POSTINGS), inputs.history(BALANCES), inputs.history(ACCOUNTS)
    )


def check_account_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report account versions that are inconsistent with the currency list or the chart of accounts."""
    inputs = TableFolder(spark, data_dir)
    currencies_df = inputs.current(CURRENCIES)
    ledger_accounts_df = inputs.current(LEDGER_ACCOUNTS)
    return accounts.unlisted_codes(
        inputs.history(ACCOUNTS), currencies_df, ledger_accounts_df
    )


def check_account_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps, overlaps and reversed validity periods in the account history.

    An upsert stores periods as received and never closes the previous period.
    """
    return accounts.period_problems(TableFolder(spark, data_dir).history(ACCOUNTS))


def merge_account_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse monthly account snapshots into one validity period per unchanged state."""
    return accounts.merge_validity_periods(
        TableFolder(spark, data_dir).history(ACCOUNTS)
    )


def find_double_booked_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings that are duplicated under different IDs once the feed is loaded.

    These duplicates occur when a file is resent with shifted row numbers, and they inflate turnover.
    """
    inputs = TableFolder(spark, data_dir)
    return bookings.double_booked_postings(
        merge_all_dates(inputs.history(POSTINGS), inputs.current(POSTINGS), POSTINGS)
    )


def find_missing_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the open accounts that have no usable month-end balance.

    The month cannot be closed until these balances are delivered.
    """
    inputs = TableFolder(spark, data_dir)
    return bookings.missing_closing_balances(
        inputs.history(ACCOUNTS), inputs.history(BALANCES)
    )


def check_double_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the postings whose debit and credit sides do not balance."""
    inputs = TableFolder(spark, data_dir)
    return bookings.unbalanced_postings(
        inputs.history(POSTINGS), inputs.history(ACCOUNTS)
    )


def reconcile_balances_with_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find balances that do not reconcile with the previous balance and the intervening postings.

    Each mismatch indicates an incorrect balance, or missing or duplicate postings.
    """
    inputs = TableFolder(spark, data_dir)
    return bookings.unexplained_balances(
        inputs.history(BALANCES), inputs.history(POSTINGS), inputs.history(ACCOUNTS)
    )
