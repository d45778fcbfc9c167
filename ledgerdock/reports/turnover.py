"""Turnover and derived balances, stored as tables that are refreshed incrementally by date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from ledgerdock.functions.accounting import (
    DEBIT_SIGN,
    LEDGER_ACCOUNT,
    at_rate,
    cast_to_money,
    total,
)
from ledgerdock.functions.sql import date_in_predicate, named_columns
from ledgerdock.operators.as_of import VersionedTable, collect_padded_date_blocks
from ledgerdock.operators.by_date import count_by_date
from ledgerdock.operators.merge import union_all
from ledgerdock.reports.relations import (
    compute_daily_movements,
    unpivot_posting_sides,
    build_rate_timeline,
)
from ledgerdock.session import run_concurrently
from ledgerdock.storage.tables import DatePartitionedTable
from ledgerdock.storage.warehouse import Warehouse

NO_LEDGER_ACCOUNT = -1

_MAX_DAYS_IN_MONTH = 31


def compute_daily_turnover(postings: DataFrame) -> DataFrame:
    """Compute debit and credit counts and totals per date and account."""
    return (
        unpivot_posting_sides(postings)
        .groupBy("oper_date", "account_rk")
        .agg(
            *named_columns(
                debet_count="count_if(side = 'debet')",
                debet_turnover=total("amount", where="side = 'debet'"),
                credit_count="count_if(side = 'credit')",
                credit_turnover=total("amount", where="side = 'credit'"),
            )
        )
    )


def refresh_daily_turnover(
    warehouse: Warehouse, postings: DataFrame
) -> DatePartitionedTable:
    """Overwrite the daily turnover mart for the dates in ``postings``, which must include all postings for those dates."""
    return warehouse.refresh_mart(
        "account_daily_turnover",
        compute_daily_turnover(postings),
        ["oper_date", "account_rk"],
    )


def compute_daily_balances(
    balances: DataFrame,
    postings: DataFrame,
    accounts: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Compute each account's daily closing balance over a period from its first known balance and later postings.

    The running sum covers only days with a movement; the gaps are forward-filled afterwards.
    """
    start_literal = f"DATE '{start_date}'"
    end_literal = f"DATE '{end_date}'"
    debit_signs = accounts.groupBy("account_rk").agg(
        *named_columns(debit_sign=f"max_by({DEBIT_SIGN}, data_actual_date)")
    )
    opening_balances = (
        balances.filter(f"balance_out IS NOT NULL AND on_date <= {end_literal}")
        .groupBy("account_rk")
        .agg(
            *named_columns(
                opened="min(on_date)", opening="min_by(balance_out, on_date)"
            )
        )
        .join(debit_signs.filter("debit_sign IS NOT NULL"), "account_rk")
    )
    movements = compute_daily_movements(
        postings.filter(f"oper_date <= {end_literal}")
    ).join(opening_balances, "account_rk")
    balance_changes = opening_balances.selectExpr(
        "account_rk", "opened AS day", f"{cast_to_money('opening')} AS step"
    ).union(
        movements.filter("on_date > opened").selectExpr(
            "account_rk", "on_date", cast_to_money("debit_sign * net")
        )
    )
    account_window = "OVER (PARTITION BY account_rk ORDER BY day)"
    balance_intervals = balance_changes.selectExpr(
        "account_rk",
        f"greatest(day, {start_literal}) AS first_day",
        f"nvl(date_sub(lead(day) {account_window}, 1), {end_literal}) AS last_day",
        f"sum(step) {account_window} AS balance_out",
    )
    return balance_intervals.filter("first_day <= last_day").selectExpr(
        "explode(sequence(first_day, last_day)) AS on_date", "account_rk", "balance_out"
    )


def turnover_sheet(
    postings: DataFrame, balances: DataFrame, accounts: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compute home-currency opening balance, turnover and closing balance per ledger account and month with postings.

    Account attributes come from the latest version as of month end, even if that version has expired.
    """
    month_counts = count_by_date(
        postings.selectExpr("trunc(oper_date, 'month') AS month_start"), "month_start"
    )
    entries = union_all(
        [
            _build_turnover_entries(postings),
            _build_balance_entries(balances, list(month_counts)),
        ]
    )
    date_blocks = collect_padded_date_blocks(
        month_counts, days_before=1, days_after=_MAX_DAYS_IN_MONTH - 1
    )

    valid_to_expr = "date_sub(lead(data_actual_date) OVER (PARTITION BY account_rk ORDER BY data_actual_date), 1)"
    account_history = accounts.selectExpr(
        "*", f"{valid_to_expr} AS latest_until", f"{LEDGER_ACCOUNT} AS ledger_account"
    )
    account_versions = VersionedTable(
        account_history, "account_rk", "data_actual_date", "latest_until"
    )
    account_timeline, rate_timeline = run_concurrently(
        postings.sparkSession,
        lambda: account_versions.timeline(
            ["currency_rk", "ledger_account"], date_blocks
        ),
        lambda: build_rate_timeline(rates, date_blocks),
    )
    entries = account_timeline.attach(
        entries,
        "account_rk",
        "last_day(month_start)",
        currency_rk="currency_rk",
        ledger_account="ledger_account",
    )
    entries = rate_timeline.attach(entries, "currency_rk", "day", rate="rate")
    return (
        entries.selectExpr("*", f"{at_rate('amount', 'rate')} AS value")
        .groupBy(
            "month_start",
            *named_columns(ledger_account=f"nvl(ledger_account, {NO_LEDGER_ACCOUNT})"),
        )
        .agg(
            *named_columns(
                opening_balance=total("value", where="kind = 'opening'"),
                debet_turnover=total("value", where="kind = 'debet'"),
                credit_turnover=total("value", where="kind = 'credit'"),
                closing_balance=total("value", where="kind = 'closing'"),
                unvalued_entries="count_if(value IS NULL)",
            )
        )
    )


def _build_turnover_entries(postings: DataFrame) -> DataFrame:
    return unpivot_posting_sides(postings).selectExpr(
        "trunc(oper_date, 'month') AS month_start",
        "side AS kind",
        "oper_date AS day",
        "account_rk",
        "amount",
    )


def _build_balance_entries(balances: DataFrame, months: list[date]) -> DataFrame:
    """Emit each month-end balance as that month's closing entry and the next month's opening entry."""
    stack_expr = "stack(2, trunc(on_date, 'month'), 'closing', date_add(on_date, 1), 'opening') AS (month_start, kind)"
    entries = balances.filter("on_date = last_day(on_date)").selectExpr(
        stack_expr, "on_date AS day", "account_rk", "balance_out AS amount"
    )
    return entries.filter(date_in_predicate("month_start", months))
