"""Test data quality checks and reports against hand-calculated results for a small synthetic bank dataset."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from ledgerdock.feeds import (
    ACCOUNTS,
    BALANCES,
    EXCHANGE_RATES,
    LINEAGE_COLUMNS,
    POSTINGS,
)
from ledgerdock.monitoring import audit_trail
from ledgerdock.quality import accounts as account_checks
from ledgerdock.quality import bookings
from ledgerdock.quality.constraints import count_constraint_violations
from ledgerdock.quality.models import fit_account_types, suggest_account_types
from ledgerdock.reports import positions, turnover
from ledgerdock.storage.warehouse import AUDIT_COLUMNS
from tests.balances import delivery
from tests.support import to_multiset, frame

CASH, DEPOSIT, DOLLARS, STRANGER = 1, 2, 3, 9
HOME, USD = 34, 35
NEW_YEARS_EVE = date(2023, 12, 31)


def january_date(day):
    return date(2024, 1, day)


@pytest.fixture(scope="module")
def accounts(spark):
    rows = [
        (NEW_YEARS_EVE, january_date(31), CASH, "20202810", "A", HOME, "810"),
        (NEW_YEARS_EVE, january_date(31), DEPOSIT, "42301810", "P", HOME, "810"),
        (NEW_YEARS_EVE, january_date(10), DOLLARS, "20202840", "A", USD, "840"),
        (january_date(14), january_date(31), DOLLARS, "20202840", "A", USD, "840"),
        (january_date(20), january_date(22), DOLLARS, "20202840", "A", USD, "840"),
    ]
    return frame(spark, ACCOUNTS.columns, rows)


@pytest.fixture(scope="module")
def postings(spark):
    rows = [
        (1, january_date(2), DEPOSIT, CASH, 100, 100),
        (2, january_date(2), DEPOSIT, CASH, 100, 100),
        (1, january_date(4), CASH, DEPOSIT, 30, 35),
        (1, january_date(12), STRANGER, DOLLARS, None, 2),
    ]
    return frame(spark, POSTINGS.columns, rows)


@pytest.fixture(scope="module")
def balances(spark):
    rows = [
        (NEW_YEARS_EVE, CASH, HOME, 1000),
        (NEW_YEARS_EVE, DEPOSIT, HOME, 400),
        (NEW_YEARS_EVE, DOLLARS, USD, 10),
        (january_date(31), CASH, HOME, 1170),
        (january_date(31), DEPOSIT, HOME, 570),
    ]
    return frame(spark, BALANCES.columns, rows)


@pytest.fixture(scope="module")
def rates(spark):
    rows = [
        (1, 1, 1, NEW_YEARS_EVE, None, HOME, 1, "643"),
        (1, 2, 2, january_date(1), None, USD, Decimal("90.0025"), "840"),
    ]
    return frame(spark, {**LINEAGE_COLUMNS, **EXCHANGE_RATES.columns}, rows)


def test_turnover_sheet_converts_entries_at_posting_date_rate(
    postings, balances, accounts, rates
):
    assert to_multiset(
        turnover.turnover_sheet(postings, balances, accounts, rates).drop("month_start")
    ) == to_multiset(
        [
            (20202, 1000, Decimal("380.01"), 30, 1170, 1),
            (42301, 400, 35, 200, 570, 0),
            (turnover.NO_LEDGER_ACCOUNT, 0, 0, 0, 0, 1),
        ]
    )


def test_debits_increase_assets_and_decrease_liabilities(postings, balances, accounts):
    daily_balances_df = turnover.compute_daily_balances(
        balances, postings, accounts, january_date(1), january_date(4)
    )
    expected = {
        CASH: [1000, 1200, 1200, 1170],
        DEPOSIT: [400, 600, 600, 565],
        DOLLARS: [10] * 4,
    }
    assert to_multiset(daily_balances_df) == to_multiset(
        (january_date(day), account, amount)
        for account, amounts in expected.items()
        for day, amount in enumerate(amounts, 1)
    )


def test_position_value_is_null_without_exchange_rate(balances, accounts, rates):
    opening_df = positions.currency_positions(balances, accounts, rates).filter(
        f"on_date = '{NEW_YEARS_EVE}'"
    )
    assert to_multiset(opening_df.drop("on_date")) == to_multiset(
        [(HOME, 2, 1000, 400, 1, 600), (USD, 1, 10, 0, None, None)]
    )


def test_detects_duplicate_and_unbalanced_postings(postings, accounts):
    duplicates_df = bookings.double_booked_postings(postings).select(
        "first_id", "last_id", "excess_debet"
    )
    assert to_multiset(duplicates_df) == to_multiset([(1, 2, 100)])
    unbalanced_df = bookings.unbalanced_postings(postings, accounts).select(
        "oper_date", "problem", "difference"
    )
    assert to_multiset(unbalanced_df) == to_multiset(
        [(january_date(4), "unequal", 5), (january_date(12), "missing_amount", None)]
    )


def test_detects_unreconciled_and_missing_balances(postings, balances, accounts):
    unreconciled_df = bookings.unexplained_balances(balances, postings, accounts)
    assert to_multiset(unreconciled_df) == to_multiset(
        [(DEPOSIT, january_date(31), NEW_YEARS_EVE, 570, 565, 5)]
    )
    missing_df = bookings.missing_closing_balances(accounts, balances)
    assert to_multiset(missing_df) == to_multiset(
        [(january_date(31), DOLLARS, "absent", NEW_YEARS_EVE, 10)]
    )


def test_period_and_orphan_checks_detect_validity_gaps(postings, balances, accounts):
    problems_df = account_checks.period_problems(accounts).select(
        "data_actual_date", "problem", "day_count"
    )
    assert to_multiset(problems_df) == to_multiset(
        [(january_date(14), "gap", 3), (january_date(20), "overlap", 3)]
    )
    merged_df = account_checks.merge_validity_periods(accounts).filter(
        f"account_rk = {DOLLARS}"
    )
    assert to_multiset(merged_df.select("valid_to", "version_count")) == to_multiset(
        [(january_date(10), 1), (january_date(31), 2)]
    )
    orphans_df = account_checks.orphan_accounts(postings, balances, accounts).select(
        "account_rk", "used_as", "problem"
    )
    assert to_multiset(orphans_df) == to_multiset(
        [(STRANGER, "credit", "unknown"), (DOLLARS, "debet", "out_of_period")]
    )


def test_counts_constraint_violations_in_rows_that_bypassed_loader(spark):
    rows = [
        (january_date(1), None, 1, "1" * 21, "A", 2**31, "810"),
        (january_date(1), january_date(2), 1, "1", "A", 34, "810"),
    ]
    violations_df = count_constraint_violations(
        frame(spark, ACCOUNTS.columns, [*rows, (None, *rows[1][1:])]), ACCOUNTS
    )
    assert to_multiset(
        violations_df.filter("bad_rows > 0").drop("table_name")
    ) == to_multiset(
        [
            ("data_actual_date", "null_key", 1, 3),
            ("data_actual_date,account_rk", "duplicate_key", 1, 3),
            ("data_actual_end_date", "null_required", 1, 3),
            ("account_number", "too_long", 1, 3),
            ("currency_rk", "int_range", 1, 3),
        ]
    )


def test_predicts_types_of_unseen_accounts_from_account_number_only(spark, accounts):
    lines = [
        f";;;{account_number};{delivered_type};;"
        for account_number, delivered_type in [
            ("20202978", "P"),
            ("42301978", ""),
            ("777", "P"),
        ]
    ]
    suggestions_df = suggest_account_types(
        delivery(spark, {1: lines}, ACCOUNTS).rows, fit_account_types(accounts)
    )
    expected = [(1, "P", "A"), (2, None, "P"), (3, "P", "A")]
    assert to_multiset(
        suggestions_df.select("row_no", "delivered_type", "suggested_type")
    ) == to_multiset(expected)


def test_detects_failure_streaks_and_overlapping_attempts(spark):
    attempts = [
        (0, 2, "lost"),
        (1, 3, None),
        (3, 9, "target updated"),
        (4, 5, "lost"),
        (4, 6, "Target Updated"),
    ]
    rows = [
        (
            audit_id,
            "t",
            "/in/a.csv",
            datetime(2024, 1, 2, start),
            datetime(2024, 1, 2, end),
            text,
        )
        for audit_id, (start, end, text) in enumerate(attempts)
    ]
    audit_df = frame(spark, AUDIT_COLUMNS, rows)
    streaks_df = audit_trail.failure_streaks(audit_df).selectExpr(
        "first_id", "failures", "hour(mended_at)"
    )
    assert to_multiset(streaks_df) == to_multiset([(0, 2, 3), (3, 2, None)])
    assert to_multiset(
        audit_trail.find_overlapping_attempts(audit_df).drop("table_name")
    ) == to_multiset([(1, 1, 1), (3, 2, 2), (4, 2, 2)])
