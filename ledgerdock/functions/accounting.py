"""Spark SQL expressions for exact monetary arithmetic and accounting conventions."""

from __future__ import annotations

# Debits increase asset accounts ('A'); credits increase liability accounts ('P').
DEBIT_SIGN = "CASE char_type WHEN 'A' THEN 1 WHEN 'P' THEN -1 END"

# The first five digits of an account number identify its ledger account in the chart of accounts.
LEDGER_ACCOUNT = "if(account_number RLIKE '^[0-9]{5}', try_cast(substr(account_number, 1, 5) AS int), NULL)"


def cast_to_money(amount: str) -> str:
    """Cast an amount to the decimal type used for reported totals."""
    return f"CAST({amount} AS decimal(38,2))"


def total(amount: str, where: str = "true") -> str:
    """Sum a group's amounts, optionally filtered by ``where``. Evaluates to zero if there are no values to sum."""
    return cast_to_money(f"coalesce(sum(if({where}, {amount}, NULL)), 0)")


def at_rate(amount: str, rate: str) -> str:
    """Convert a single stored amount to the base currency, rounding to the cent with ties away from zero."""
    return cast_to_money(f"round({amount} * {rate}, 2)")


def total_at_rate(amount: str, rate: str) -> str:
    """Convert a total of up to 27 digits to the base currency, with the same rounding as `at_rate`.

    A direct product exceeds 38 digits of precision, so Spark would first reduce its scale to six, which can
    change the result by a cent. Multiplying by the rate's integer and fractional parts separately is exact.
    """
    narrowed_amount = f"CAST({amount} AS decimal(29,2))"
    fractional_part = f"CAST({rate} % 1 AS decimal(8,8))"
    integer_part = f"CAST({rate} - {fractional_part} AS decimal(8,0))"
    return cast_to_money(
        f"{narrowed_amount} * {integer_part} + round({narrowed_amount} * {fractional_part}, 2)"
    )
