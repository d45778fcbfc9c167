"""Validity period and referential integrity checks for accounts. The warehouse enforces none of these constraints.

An account has at most one version per start date, so window partitions are bounded by the number of dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerdock.functions.accounting import LEDGER_ACCOUNT
from ledgerdock.functions.sql import PRECEDING_ROWS, named_columns
from ledgerdock.operators.as_of import collect_date_blocks
from ledgerdock.operators.merge import union_all
from ledgerdock.reports.relations import build_chart_versions, build_currency_versions
from ledgerdock.session import run_concurrently

_IS_REVERSED = "data_actual_end_date < data_actual_date"
_TRACKED_COLUMNS = ["account_number", "char_type", "currency_rk", "currency_code"]


def orphan_accounts(
    postings: DataFrame, balances: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Find accounts that are ``unknown`` or ``out_of_period`` on the date a posting or balance references them.

    References are pre-aggregated per account and day, then unioned with the account's versions into one timeline.
    """
    unpivot_expr = "stack(2, 'debet', debet_account_rk, 'credit', credit_account_rk) AS (used_as, account_rk)"
    balance_refs = balances.selectExpr(
        "on_date AS day", "'balance' AS used_as", "account_rk"
    )
    account_refs = postings.selectExpr("oper_date AS day", unpivot_expr).unionByName(
        balance_refs
    )
    versions = accounts.selectExpr(
        "account_rk", "data_actual_date AS day", "data_actual_end_date AS last_day"
    )
    timeline = union_all(
        [account_refs.groupBy("account_rk", "used_as", "day").count(), versions]
    ).selectExpr(
        "*",
        "max(last_day) OVER (PARTITION BY account_rk ORDER BY day) AS covered_until",
        "bool_or(used_as IS NULL) OVER (PARTITION BY account_rk) AS is_known",
    )
    return (
        timeline.filter(
            "used_as IS NOT NULL AND (covered_until IS NULL OR covered_until < day)"
        )
        .groupBy("account_rk", "used_as")
        .agg(
            *named_columns(
                problem="if(bool_or(is_known), 'out_of_period', 'unknown')",
                broken_references="sum(count)",
                first_date="min(day)",
                last_date="max(day)",
            )
        )
    )


def unlisted_codes(
    accounts: DataFrame, currencies: DataFrame, chart: DataFrame
) -> DataFrame:
    """Find versions with an unknown currency or ledger account, or a currency code mismatch, on their start date."""
    date_blocks = collect_date_blocks(accounts.select("data_actual_date"))
    currency_timeline, ledger_timeline = run_concurrently(
        accounts.sparkSession,
        lambda: build_currency_versions(currencies).timeline(
            ["currency_code"], date_blocks
        ),
        lambda: build_chart_versions(chart).timeline([], date_blocks),
    )
    enriched = currency_timeline.attach(
        accounts,
        "currency_rk",
        "data_actual_date",
        has_currency="true",
        listed_code="currency_code",
    )
    enriched = ledger_timeline.attach(
        enriched, LEDGER_ACCOUNT, "data_actual_date", has_ledger="true"
    )
    problems_expr = """array(CASE WHEN has_currency IS NULL THEN 'unknown_currency'
                             WHEN NOT listed_code <=> currency_code THEN 'code_mismatch' END,
                        CASE WHEN has_ledger IS NULL THEN 'unknown_ledger' END)"""
    return (
        enriched.selectExpr("*", f"explode({problems_expr}) AS problem")
        .filter("problem IS NOT NULL")
        .selectExpr(
            "data_actual_date",
            "account_rk",
            "problem",
            "account_number",
            "currency_code",
            "if(problem = 'code_mismatch', listed_code, NULL) AS listed_code",
        )
    )


def period_problems(accounts: DataFrame) -> DataFrame:
    """Find versions that are ``reversed``, ``overlap`` earlier ones or follow a ``gap``, with the number of days."""
    problem_expr = f"""CASE WHEN {_IS_REVERSED} THEN 'reversed'
                       WHEN data_actual_date <= covered_until THEN 'overlap'
                       WHEN datediff(data_actual_date, covered_until) > 1 THEN 'gap' END"""
    day_count_expr = """CASE problem
        WHEN 'reversed' THEN datediff(data_actual_date, data_actual_end_date)
        WHEN 'overlap' THEN datediff(least(data_actual_end_date, covered_until), data_actual_date) + 1
        ELSE datediff(data_actual_date, covered_until) - 1 END"""
    return (
        _with_max_prior_end_date(accounts, ["account_rk"])
        .selectExpr("*", f"{problem_expr} AS problem")
        .filter("problem IS NOT NULL")
        .selectExpr(
            "account_rk",
            "data_actual_date",
            "problem",
            f"{day_count_expr} AS day_count",
            "if(problem = 'reversed', NULL, covered_until) AS covered_until",
        )
    )


def merge_validity_periods(accounts: DataFrame) -> DataFrame:
    """Merge an account's overlapping or adjacent versions with identical tracked values into one period."""
    group_columns = ["account_rk", *_TRACKED_COLUMNS]
    new_period_flag = "if(datediff(data_actual_date, covered_until) <= 1, 0, 1)"
    period_expr = f"sum({new_period_flag}) OVER (PARTITION BY {', '.join(group_columns)} ORDER BY data_actual_date)"
    return (
        _with_max_prior_end_date(accounts.filter(f"NOT {_IS_REVERSED}"), group_columns)
        .selectExpr("*", f"{period_expr} AS period")
        .groupBy(*group_columns, "period")
        .agg(
            *named_columns(
                valid_from="min(data_actual_date)",
                valid_to="max(data_actual_end_date)",
                version_count="count(*)",
            )
        )
        .select(
            "account_rk", "valid_from", "valid_to", *_TRACKED_COLUMNS, "version_count"
        )
    )


def _with_max_prior_end_date(
    accounts: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Add ``covered_until``, the latest end date among the group's earlier-starting, non-reversed versions."""
    prior_window = f"OVER (PARTITION BY {', '.join(group_columns)} ORDER BY data_actual_date {PRECEDING_ROWS})"
    valid_end_expr = f"if({_IS_REVERSED}, NULL, data_actual_end_date)"
    return accounts.selectExpr(
        "*", f"max({valid_end_expr}) {prior_window} AS covered_until"
    )
