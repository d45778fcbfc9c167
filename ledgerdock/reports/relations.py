"""Shared views of the bank's tables: versioned dimensions, exchange rates, and debit and credit entries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerdock.functions.sql import named_columns
from ledgerdock.operators.as_of import Timeline, VersionedTable
from ledgerdock.operators.dedupe import LATEST_DELIVERY_ORDER


def build_account_versions(accounts: DataFrame) -> VersionedTable:
    """Wrap accounts as a versioned table keyed by ``account_rk``."""
    return VersionedTable(
        accounts, "account_rk", "data_actual_date", "data_actual_end_date"
    )


def build_currency_versions(currencies: DataFrame) -> VersionedTable:
    """Wrap currencies as a versioned table keyed by ``currency_rk``."""
    return VersionedTable(
        currencies, "currency_rk", "data_actual_date", "data_actual_end_date"
    )


def build_chart_versions(chart: DataFrame) -> VersionedTable:
    """Wrap the chart of accounts as a versioned table keyed by ``ledger_account``."""
    return VersionedTable(chart, "ledger_account", "start_date", "end_date")


def build_rate_timeline(rates: DataFrame, date_blocks: Sequence[int]) -> Timeline:
    """Build each currency's daily ``rate`` timeline, using the latest delivery to break ties on start date.

    ``rates`` must include ``file_id`` and ``row_no``, which both current rows and the target table provide.
    """
    quotes = rates.filter("reduced_cource IS NOT NULL").withColumnRenamed(
        "reduced_cource", "rate"
    )
    versions = VersionedTable(
        quotes,
        "currency_rk",
        "data_actual_date",
        "data_actual_end_date",
        LATEST_DELIVERY_ORDER,
    )
    return versions.timeline(["rate"], date_blocks)


def unpivot_posting_sides(postings: DataFrame) -> DataFrame:
    """Unpivot postings into debit and credit rows (``oper_date``, ``side``, ``account_rk``, ``amount``) in one scan."""
    return postings.selectExpr(
        "oper_date",
        """stack(2, 'debet', debet_account_rk, debet_amount, 'credit', credit_account_rk, credit_amount)
           AS (side, account_rk, amount)""",
    )


def compute_daily_movements(postings: DataFrame) -> DataFrame:
    """Compute ``net`` (debits minus credits) per ``account_rk`` and ``on_date``.

    The result has at most one row per account and day, so a window partitioned by account is
    bounded by the number of days, regardless of posting volume.
    """
    return (
        unpivot_posting_sides(postings)
        .groupBy("account_rk", *named_columns(on_date="oper_date"))
        .agg(*named_columns(net="sum(if(side = 'debet', amount, -amount))"))
    )
