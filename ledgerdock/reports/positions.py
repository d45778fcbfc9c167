"""Balances aggregated by currency and by the chart of accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerdock.functions.accounting import (
    LEDGER_ACCOUNT,
    at_rate,
    total,
    total_at_rate,
)
from ledgerdock.functions.sql import named_columns
from ledgerdock.operators.as_of import collect_date_blocks
from ledgerdock.reports.relations import (
    build_account_versions,
    build_chart_versions,
    build_rate_timeline,
)
from ledgerdock.session import run_concurrently

CHART_LEVELS = ("chapter", "section_number", "ledger1_account", "ledger_account")


def currency_positions(
    balances: DataFrame, accounts: DataFrame, rates: DataFrame
) -> DataFrame:
    """Sum assets and liabilities per date and currency, with the net position in home currency where a rate exists."""
    date_blocks = collect_date_blocks(balances.select("on_date"))
    account_timeline, rate_timeline = run_concurrently(
        balances.sparkSession,
        lambda: build_account_versions(accounts).timeline(["char_type"], date_blocks),
        lambda: build_rate_timeline(rates, date_blocks),
    )
    valid_balances = balances.dropna(subset=["currency_rk", "balance_out"])
    enriched_df = account_timeline.attach(
        valid_balances, "account_rk", "on_date", char_type="char_type"
    )
    positions = (
        enriched_df.filter("char_type IN ('A', 'P')")
        .groupBy("on_date", "currency_rk")
        .agg(
            *named_columns(
                account_count="count(*)",
                assets=total("balance_out", where="char_type = 'A'"),
                liabilities=total("balance_out", where="char_type = 'P'"),
            )
        )
    )
    positions_with_rates = rate_timeline.attach(
        positions, "currency_rk", "on_date", rate="rate"
    )
    return positions_with_rates.selectExpr(
        "*", f"{total_at_rate('assets - liabilities', 'rate')} AS net_home"
    )


def chart_rollup(
    balances: DataFrame, accounts: DataFrame, chart: DataFrame, rates: DataFrame
) -> DataFrame:
    """Roll up home-currency balances per date at every ``depth`` of the chart, from bank total to ledger account.

    Balances are pre-aggregated per ledger account, so only those totals are exploded to the parent levels.
    """
    date_blocks = collect_date_blocks(balances.select("on_date"))
    account_versions = build_account_versions(
        accounts.selectExpr("*", f"{LEDGER_ACCOUNT} AS ledger")
    )
    account_timeline, chart_timeline, rate_timeline = run_concurrently(
        balances.sparkSession,
        lambda: account_versions.timeline(["char_type", "ledger"], date_blocks),
        lambda: build_chart_versions(chart).timeline(CHART_LEVELS, date_blocks),
        lambda: build_rate_timeline(rates, date_blocks),
    )
    enriched_df = account_timeline.attach(
        balances, "account_rk", "on_date", char_type="char_type", ledger="ledger"
    )
    enriched_df = chart_timeline.attach(
        enriched_df, "ledger", "on_date", **{level: level for level in CHART_LEVELS}
    )
    ledger_totals = (
        rate_timeline.attach(
            enriched_df.filter("ledger_account IS NOT NULL"),
            "currency_rk",
            "on_date",
            rate="rate",
        )
        .selectExpr("*", f"{at_rate('balance_out', 'rate')} AS value")
        .groupBy("on_date", "char_type", *CHART_LEVELS)
        .agg(
            *named_columns(
                row_count="count(*)",
                unvalued="count_if(value IS NULL)",
                amount="sum(value)",
            )
        )
    )
    path_sql = ", ".join(f"nvl(string({level}), '?')" for level in CHART_LEVELS)
    return (
        ledger_totals.selectExpr(
            "*", f"explode(sequence(0, {len(CHART_LEVELS)})) AS depth"
        )
        .groupBy(
            "on_date",
            "depth",
            *named_columns(node=f"array_join(slice(array({path_sql}), 1, depth), '/')"),
        )
        .agg(
            *named_columns(
                balance_rows="sum(row_count)",
                unvalued_rows="sum(unvalued)",
                assets=total("amount", where="char_type = 'A'"),
                liabilities=total("amount", where="char_type = 'P'"),
            )
        )
    )
