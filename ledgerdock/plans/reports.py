"""Reporting jobs for registers, turnover and positions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerdock.feeds import (
    ACCOUNTS,
    BALANCES,
    CURRENCIES,
    EXCHANGE_RATES,
    LEDGER_ACCOUNTS,
    POSTINGS,
)
from ledgerdock.loading.changes import merge_affected_dates
from ledgerdock.reports import positions, registers, turnover
from ledgerdock.sources.table_folder import TableFolder
from ledgerdock.storage.warehouse import Warehouse


def account_register_as_of(
    spark: SparkSession, data_dir: str, day: date = date(2024, 1, 15)
) -> DataFrame:
    """List the accounts valid as of ``day``, with their currency, ledger account and last known balance."""
    inputs = TableFolder(spark, data_dir)
    currencies = inputs.current(CURRENCIES)
    chart = inputs.current(LEDGER_ACCOUNTS)
    return registers.build_account_register(
        inputs.history(ACCOUNTS), inputs.history(BALANCES), currencies, chart, day
    )


def enrich_postings_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each posting with both accounts as of the posting date and both amounts in home currency."""
    inputs = TableFolder(spark, data_dir)
    rates = inputs.current(EXCHANGE_RATES)
    return registers.enriched_postings(
        inputs.history(POSTINGS), inputs.history(ACCOUNTS), rates
    )


def account_daily_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily account turnover table, then incrementally refresh the dates affected by the feed."""
    inputs = TableFolder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    history = inputs.history(POSTINGS)
    turnover.refresh_daily_turnover(warehouse, history)
    affected_postings = merge_affected_dates(
        history, inputs.current(POSTINGS), POSTINGS
    )
    return turnover.refresh_daily_turnover(warehouse, affected_postings).read()


def roll_forward_daily_balances(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2023, 12, 1),
    last_day: date = date(2024, 1, 31),
) -> DataFrame:
    """Write each account's daily closing balances, derived from its opening balance and subsequent postings.

    For most accounts, the feed only provides month-end balances.
    """
    inputs = TableFolder(spark, data_dir)
    balances = turnover.compute_daily_balances(
        inputs.history(BALANCES),
        inputs.history(POSTINGS),
        inputs.history(ACCOUNTS),
        first_day,
        last_day,
    )
    return (
        Warehouse.temporary(spark)
        .refresh_mart("account_daily_balance", balances, BALANCES.key)
        .read()
    )


def ledger_turnover_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly turnover sheet per ledger account, in home currency."""
    inputs = TableFolder(spark, data_dir)
    sheet = turnover.turnover_sheet(
        inputs.history(POSTINGS),
        inputs.history(BALANCES),
        inputs.history(ACCOUNTS),
        inputs.current(EXCHANGE_RATES),
    )
    return (
        Warehouse.temporary(spark)
        .refresh_mart("turnover_sheet", sheet, ["month_start", "ledger_account"])
        .read()
    )


def ledger_balance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate home-currency balances at each level of the chart of accounts."""
    inputs = TableFolder(spark, data_dir)
    chart = inputs.current(LEDGER_ACCOUNTS)
    rates = inputs.current(EXCHANGE_RATES)
    return positions.chart_rollup(
        inputs.history(BALANCES), inputs.history(ACCOUNTS), chart, rates
    )


def daily_currency_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net assets against liabilities per date and currency, and convert the position to home currency.

    Positions without an exchange rate are kept with a null converted amount, so missing rates stay visible.
    """
    inputs = TableFolder(spark, data_dir)
    rates = inputs.current(EXCHANGE_RATES)
    return positions.currency_positions(
        inputs.history(BALANCES), inputs.history(ACCOUNTS), rates
    )
