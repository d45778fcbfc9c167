"""Accounts and postings enriched with point-in-time attributes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from ledgerdock.feeds import POSTINGS
from ledgerdock.functions.accounting import LEDGER_ACCOUNT, at_rate
from ledgerdock.functions.sql import named_columns
from ledgerdock.operators.as_of import collect_date_blocks
from ledgerdock.reports.relations import (
    build_account_versions,
    build_chart_versions,
    build_currency_versions,
    build_rate_timeline,
)
from ledgerdock.scratch import materialize
from ledgerdock.session import run_concurrently, map_concurrently


def build_account_register(
    accounts: DataFrame,
    balances: DataFrame,
    currencies: DataFrame,
    chart: DataFrame,
    as_of_date: date,
) -> DataFrame:
    """Return the accounts effective on ``as_of_date``, with their currency, ledger account and latest known balance."""
    date_literal = f"DATE '{as_of_date}'"
    lookups = [
        build_currency_versions(currencies)
        .in_force_on(date_literal)
        .select("currency_rk", "code_iso_char"),
        build_chart_versions(chart)
        .in_force_on(date_literal)
        .select("ledger_account", "ledger_account_name"),
    ]
    currency_codes, ledger_names = map_concurrently(
        accounts.sparkSession, materialize, lookups
    )
    latest_balances = (
        balances.filter(f"on_date <= {date_literal} AND balance_out IS NOT NULL")
        .groupBy("account_rk")
        .agg(
            *named_columns(
                balance_date="max(on_date)", balance_out="max_by(balance_out, on_date)"
            )
        )
    )
    account_columns = ["account_rk", "account_number", "char_type", "currency_rk"]
    return (
        build_account_versions(accounts)
        .in_force_on(date_literal)
        .selectExpr(*account_columns, f"{LEDGER_ACCOUNT} AS ledger_account")
        .join(latest_balances, "account_rk", "left")
        .join(currency_codes.join_side, "currency_rk", "left")
        .join(ledger_names.join_side, "ledger_account", "left")
        .select(
            *account_columns,
            "ledger_account",
            "code_iso_char",
            "ledger_account_name",
            "balance_date",
            "balance_out",
        )
    )


def enriched_postings(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return each posting's key with the account number, currency and home-currency amount of both sides."""
    date_blocks = collect_date_blocks(postings.select("oper_date"))
    account_timeline, rate_timeline = run_concurrently(
        postings.sparkSession,
        lambda: build_account_versions(accounts).timeline(
            ["account_number", "currency_rk"], date_blocks
        ),
        lambda: build_rate_timeline(rates, date_blocks),
    )
    enriched_df = postings
    columns = list(POSTINGS.key)
    for side in ("debet", "credit"):
        number_column = f"{side}_account_number"
        currency_column = f"{side}_currency_rk"
        rate_column = f"{side}_rate"
        aliases = {number_column: "account_number", currency_column: "currency_rk"}
        enriched_df = account_timeline.attach(
            enriched_df, f"{side}_account_rk", "oper_date", skew_of=postings, **aliases
        )
        enriched_df = rate_timeline.attach(
            enriched_df, currency_column, "oper_date", **{rate_column: "rate"}
        )
        columns += [
            number_column,
            currency_column,
            f"{at_rate(f'{side}_amount', rate_column)} AS {side}_home_amount",
        ]
    return enriched_df.selectExpr(*columns)
