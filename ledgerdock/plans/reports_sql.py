"""DuckDB reference queries for the jobs in `reports`, using their default dates."""

from __future__ import annotations

from ledgerdock.feeds import CURRENCIES, LEDGER_ACCOUNTS, POSTINGS
from ledgerdock.plans.feeds_sql import (
    RATES,
    current,
    in_force,
    ledger_account_sql,
    rate,
    total,
    upsert_sql,
)


def _ledger_account_as_of_sql(date_expr: str) -> str:
    join_condition = f"v.ledger_account = {ledger_account_sql('a.account_number')}"
    return in_force(
        "current_md_ledger_account_s", join_condition, date_expr, "start_date, end_date"
    )


ACCOUNT_REGISTER_AS_OF = f"""
WITH {current(CURRENCIES)}, {current(LEDGER_ACCOUNTS)}
SELECT a.account_rk, a.account_number, a.char_type, a.currency_rk, {ledger_account_sql("a.account_number")} AS ledger_account,
       c.code_iso_char, l.ledger_account_name, b.on_date AS balance_date, b.balance_out
FROM (SELECT DISTINCT account_rk, DATE '2024-01-15' AS day FROM ds_account) k
JOIN {in_force("ds_account", "v.account_rk = k.account_rk", "k.day")} a ON true
LEFT JOIN {in_force("current_md_currency_d", "v.currency_rk = a.currency_rk", "k.day")} c ON true
LEFT JOIN {_ledger_account_as_of_sql("k.day")} l ON true
ASOF LEFT JOIN (SELECT * FROM ds_balance WHERE balance_out IS NOT NULL) b
ON b.account_rk = a.account_rk AND k.day >= b.on_date"""

ENRICH_POSTINGS_AS_OF = f"""
WITH {RATES}
SELECT id, oper_date, credit_account_rk, debet_account_rk,
       d.account_number AS debet_account_number, d.currency_rk AS debet_currency_rk,
       round(debet_amount * {rate("d.currency_rk", "p.oper_date")}, 2)::DECIMAL(38,2) AS debet_home_amount,
       c.account_number AS credit_account_number, c.currency_rk AS credit_currency_rk,
       round(credit_amount * {rate("c.currency_rk", "p.oper_date")}, 2)::DECIMAL(38,2) AS credit_home_amount
FROM ds_posting p
LEFT JOIN {in_force("ds_account", "v.account_rk = p.debet_account_rk", "p.oper_date")} d ON true
LEFT JOIN {in_force("ds_account", "v.account_rk = p.credit_account_rk", "p.oper_date")} c ON true"""

ACCOUNT_DAILY_TURNOVER = f"""
WITH {current(POSTINGS)},
postings AS ({upsert_sql(POSTINGS, "ds_posting", "current_ft_posting_f")})
SELECT oper_date, account_rk, count(is_debet) AS debet_count, {total("debet_amount")} AS debet_turnover,
       count(is_credit) AS credit_count, {total("credit_amount")} AS credit_turnover
FROM (SELECT oper_date, debet_account_rk AS account_rk, true AS is_debet, debet_amount FROM postings
      UNION ALL BY NAME
      SELECT oper_date, credit_account_rk AS account_rk, true AS is_credit, credit_amount FROM postings)
GROUP BY oper_date, account_rk"""

ROLL_FORWARD_DAILY_BALANCES = """
WITH openings AS (
    SELECT DISTINCT ON (account_rk) account_rk, on_date AS opened, balance_out AS opening
    FROM ds_balance WHERE balance_out IS NOT NULL ORDER BY on_date),
kinds AS (SELECT DISTINCT ON (account_rk) account_rk, char_type FROM ds_account ORDER BY data_actual_date DESC),
days AS (
    SELECT *, unnest(generate_series(DATE '2023-12-01', DATE '2024-01-31', INTERVAL 1 DAY))::DATE AS on_date
    FROM openings JOIN kinds USING (account_rk) WHERE char_type IN ('A', 'P')),
moves AS (
    SELECT debet_account_rk AS account_rk, oper_date, debet_amount AS amount FROM ds_posting
    UNION ALL SELECT credit_account_rk, oper_date, -credit_amount FROM ds_posting)
SELECT on_date, account_rk, sum(amount)::DECIMAL(38,2) AS balance_out
FROM (SELECT on_date, account_rk, opening AS amount FROM days WHERE on_date >= opened
      UNION ALL
      SELECT on_date, account_rk, if(char_type = 'A', amount, -amount)
      FROM days JOIN moves USING (account_rk) WHERE oper_date > opened AND oper_date <= on_date)
GROUP BY on_date, account_rk"""

LEDGER_TURNOVER_SHEET = f"""
WITH {RATES},
postings AS (SELECT *, date_trunc('month', oper_date)::DATE AS month_start FROM ds_posting),
months AS (SELECT DISTINCT month_start FROM postings),
entries AS (
    SELECT month_start, 'debet' AS kind, oper_date AS day, debet_account_rk AS account_rk, debet_amount AS amount
    FROM postings
    UNION ALL SELECT month_start, 'credit', oper_date, credit_account_rk, credit_amount FROM postings
    UNION ALL SELECT month_start, 'opening', on_date, account_rk, balance_out
              FROM months JOIN ds_balance ON on_date = month_start - 1
    UNION ALL SELECT month_start, 'closing', on_date, account_rk, balance_out
              FROM months JOIN ds_balance ON on_date = last_day(month_start)),
valued AS (
    SELECT month_start, kind, coalesce({ledger_account_sql("a.account_number")}, -1) AS ledger_account,
           round(amount * {rate("a.currency_rk", "e.day")}, 2) AS worth
    FROM entries e
    ASOF LEFT JOIN ds_account a ON a.account_rk = e.account_rk AND last_day(month_start) >= a.data_actual_date)
SELECT month_start, ledger_account,
       {total("worth", "kind = 'opening'")} AS opening_balance, {total("worth", "kind = 'debet'")} AS debet_turnover,
       {total("worth", "kind = 'credit'")} AS credit_turnover, {total("worth", "kind = 'closing'")} AS closing_balance,
       count(*) - count(worth) AS unvalued_entries
FROM valued GROUP BY month_start, ledger_account"""

LEDGER_BALANCE_ROLLUP = f"""
WITH {RATES}, {current(LEDGER_ACCOUNTS)},
valued AS (
    SELECT on_date, a.char_type, round(balance_out * {rate("b.currency_rk", "b.on_date")}, 2) AS worth,
           [coalesce(part, '?') FOR part IN
            [chapter, section_number::VARCHAR, ledger1_account::VARCHAR, ledger_account::VARCHAR]] AS parts,
           unnest([0, 1, 2, 3, 4]) AS depth
    FROM ds_balance b
    JOIN {in_force("ds_account", "v.account_rk = b.account_rk", "b.on_date")} a ON true
    JOIN {_ledger_account_as_of_sql("b.on_date")} l ON true)
SELECT on_date, depth, coalesce(array_to_string(parts[1:depth], '/'), '') AS node, count(*) AS balance_rows,
       count(*) - count(worth) AS unvalued_rows,
       {total("worth", "char_type = 'A'")} AS assets, {total("worth", "char_type = 'P'")} AS liabilities
FROM valued GROUP BY on_date, depth, node"""

DAILY_CURRENCY_POSITION = f"""
WITH {RATES},
positions AS (
    SELECT on_date, b.currency_rk, count(*) AS account_count,
           {total("balance_out", "char_type = 'A'")} AS assets, {total("balance_out", "char_type = 'P'")} AS liabilities
    FROM ds_balance b JOIN {in_force("ds_account", "v.account_rk = b.account_rk", "b.on_date")} a ON true
    WHERE b.currency_rk IS NOT NULL AND balance_out IS NOT NULL AND char_type IN ('A', 'P')
    GROUP BY on_date, b.currency_rk)
SELECT *, round((assets - liabilities) * rate, 2)::DECIMAL(38,2) AS net_home
FROM (SELECT *, {rate("p.currency_rk", "p.on_date")} AS rate FROM positions p)"""
