"""Completeness and reconciliation checks for postings and balances."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerdock.feeds import POSTINGS
from ledgerdock.functions.accounting import DEBIT_SIGN, cast_to_money
from ledgerdock.functions.sql import date_literal_list, named_columns
from ledgerdock.operators.as_of import collect_date_blocks
from ledgerdock.operators.by_date import count_by_date
from ledgerdock.operators.merge import union_all
from ledgerdock.reports.relations import build_account_versions, compute_daily_movements

# An account has at most a few rows per day here, so window partitions are bounded by the number of dates.
_BY_ACCOUNT_AND_DAY = "PARTITION BY account_rk ORDER BY on_date"


def double_booked_postings(postings: DataFrame) -> DataFrame:
    """Find groups of duplicate postings that differ only by ID, with the excess debit amount."""
    groups = postings.groupBy(*POSTINGS.field_names).agg(
        *named_columns(first_id="min(id)", last_id="max(id)", posting_count="count(*)")
    )
    return groups.filter("posting_count > 1").selectExpr(
        "oper_date",
        "credit_account_rk",
        "debet_account_rk",
        "first_id",
        "last_id",
        "credit_amount",
        "debet_amount",
        "posting_count",
        f"{cast_to_money('debet_amount * (posting_count - 1)')} AS excess_debet",
    )


def unbalanced_postings(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find postings with a ``missing_amount``, ``opposite_signs``, or ``unequal`` amounts in the same currency.

    Accounts are looked up only for postings whose amounts differ or include a null.
    """
    currencies = build_account_versions(accounts).timeline(
        ["currency_rk"], collect_date_blocks(postings.select("oper_date"))
    )
    candidates = postings.filter("(debet_amount = credit_amount) IS NOT TRUE")
    enriched = currencies.attach(
        candidates, "debet_account_rk", "oper_date", debet_currency="currency_rk"
    )
    enriched = currencies.attach(
        enriched,
        "credit_account_rk",
        "oper_date",
        candidates,
        credit_currency="currency_rk",
    )
    problem_expr = """CASE WHEN debet_amount IS NULL OR credit_amount IS NULL THEN 'missing_amount'
                      WHEN sign(debet_amount) * sign(credit_amount) < 0 THEN 'opposite_signs'
                      WHEN debet_currency = credit_currency THEN 'unequal' END"""
    return (
        enriched.selectExpr(*POSTINGS.columns, f"{problem_expr} AS problem")
        .filter("problem IS NOT NULL")
        .selectExpr(
            "*",
            f"if(problem = 'unequal', {cast_to_money('debet_amount - credit_amount')}, NULL) AS difference",
        )
    )


def missing_closing_balances(accounts: DataFrame, balances: DataFrame) -> DataFrame:
    """Find open accounts with a missing or null month-end balance, along with their last known balance.

    Only month ends present in ``balances`` are checked.
    """
    month_ends = count_by_date(
        balances.filter("on_date = last_day(on_date)"), "on_date"
    )
    open_dates_expr = f"""filter(CAST(array({date_literal_list(month_ends)}) AS array<date>),
                         day -> data_actual_date <= day AND day <= data_actual_end_date)"""
    expected_keys = accounts.selectExpr(
        "account_rk", f"explode({open_dates_expr}) AS on_date", "true AS is_due"
    )
    known_balance_expr = "if(balance_out IS NULL, NULL, struct(on_date, balance_out))"
    timeline = union_all(
        [expected_keys, balances.select("account_rk", "on_date", "balance_out")]
    ).selectExpr(
        "*",
        f"max(if(is_due, NULL, on_date)) OVER ({_BY_ACCOUNT_AND_DAY}) AS last_reported",
        f"max({known_balance_expr}) OVER ({_BY_ACCOUNT_AND_DAY}) AS last_known",
    )
    missing = timeline.filter(
        "is_due AND NOT last_known.on_date <=> on_date"
    ).selectExpr(
        "on_date",
        "account_rk",
        "if(last_reported = on_date, 'null_amount', 'absent') AS problem",
        "last_known.on_date AS last_known_date",
        "last_known.balance_out AS last_known_balance",
    )
    return missing.distinct()


def unexplained_balances(
    balances: DataFrame, postings: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Find balances that do not reconcile with the account's previous balance and the postings in between."""
    reported_balances = balances.filter("balance_out IS NOT NULL").select(
        "account_rk", "on_date", "balance_out"
    )
    balance_pairs = (
        union_all([reported_balances, compute_daily_movements(postings)])
        .selectExpr("*", f"nvl(sum(net) OVER ({_BY_ACCOUNT_AND_DAY}), 0) AS net_so_far")
        .filter("balance_out IS NOT NULL")
        .selectExpr(
            "account_rk",
            "on_date",
            "balance_out",
            f"lag(on_date) OVER ({_BY_ACCOUNT_AND_DAY}) AS previous_date",
            f"lag(balance_out) OVER ({_BY_ACCOUNT_AND_DAY}) AS previous_balance",
            f"net_so_far - lag(net_so_far) OVER ({_BY_ACCOUNT_AND_DAY}) AS net",
        )
    )
    account_types = build_account_versions(accounts).timeline(
        ["char_type"], collect_date_blocks(balances.select("on_date"))
    )
    return (
        account_types.attach(
            balance_pairs, "account_rk", "on_date", debit_sign=DEBIT_SIGN
        )
        .selectExpr(
            "account_rk",
            "on_date",
            "previous_date",
            "balance_out",
            f"{cast_to_money('previous_balance + debit_sign * net')} AS expected_balance",
        )
        .filter("balance_out != expected_balance")
        .selectExpr(
            "*", f"{cast_to_money('balance_out - expected_balance')} AS difference"
        )
    )
