"""DuckDB reference queries for the jobs in `integrity`."""

from __future__ import annotations

from ledgerdock.feeds import CURRENCIES, LEDGER_ACCOUNTS, POSTINGS
from ledgerdock.plans.feeds_sql import current, in_force, ledger_account_sql, upsert_sql

_VIOLATION_CONDITIONS = {
    "null_key": "{} IS NULL",
    "null_required": "{} IS NULL",
    "int_range": "{} NOT BETWEEN -2147483648 AND 2147483647",
}


def _constraint_violations_sql(
    feed_name: str,
    table: str,
    key: str,
    max_lengths: dict[str, int],
    **columns_by_rule: str,
) -> str:
    count_exprs = {(key, "duplicate_key"): f"count(*) - count(DISTINCT ({key}))"}
    for rule, columns in {"null_key": key, **columns_by_rule}.items():
        count_exprs |= {
            (name, rule): f"count_if({_VIOLATION_CONDITIONS[rule].format(name)})"
            for name in columns.split(",")
        }
    count_exprs |= {
        (name, "too_long"): f"count_if(length({name}) > {limit})"
        for name, limit in max_lengths.items()
    }
    return " UNION ALL ".join(
        f"""SELECT '{feed_name}' AS table_name, '{name}' AS column_name, '{rule}' AS rule,
                   coalesce({count_expr}, 0)::BIGINT AS bad_rows, count(*) AS checked_rows FROM {table}"""
        for (name, rule), count_expr in count_exprs.items()
    )


CHECK_STORED_CONSTRAINTS = " UNION ALL ".join(
    [
        _constraint_violations_sql(
            "ft_balance_f",
            "ds_balance",
            "on_date,account_rk",
            {},
            int_range="account_rk,currency_rk",
        ),
        _constraint_violations_sql(
            "ft_posting_f",
            "ds_posting",
            "id,oper_date,credit_account_rk,debet_account_rk",
            {},
            int_range="credit_account_rk,debet_account_rk",
        ),
        _constraint_violations_sql(
            "md_account_d",
            "ds_account",
            "data_actual_date,account_rk",
            {"account_number": 20, "char_type": 1, "currency_code": 3},
            int_range="account_rk,currency_rk",
            null_required="data_actual_end_date,account_number,char_type,currency_rk,currency_code",
        ),
    ]
)

FIND_ORPHAN_ACCOUNTS = """
WITH uses AS (
    SELECT debet_account_rk AS account_rk, 'debet' AS used_as, oper_date AS day FROM ds_posting
    UNION ALL SELECT credit_account_rk, 'credit', oper_date FROM ds_posting
    UNION ALL SELECT account_rk, 'balance', on_date FROM ds_balance)
SELECT account_rk, used_as,
       if(account_rk IN (SELECT account_rk FROM ds_account), 'out_of_period', 'unknown') AS problem,
       count(*) AS broken_references, min(day) AS first_date, max(day) AS last_date
FROM uses u
WHERE NOT EXISTS (SELECT 1 FROM ds_account a
                  WHERE a.account_rk = u.account_rk AND day BETWEEN data_actual_date AND data_actual_end_date)
GROUP BY account_rk, used_as"""

CHECK_ACCOUNT_REFERENCES = f"""
WITH {current(CURRENCIES)}, {current(LEDGER_ACCOUNTS)}
SELECT a.data_actual_date, a.account_rk, if(c.currency_rk IS NULL, 'unknown_currency', 'code_mismatch') AS problem,
       a.account_number, a.currency_code, c.currency_code AS listed_code
FROM ds_account a
LEFT JOIN {in_force("current_md_currency_d", "v.currency_rk = a.currency_rk", "a.data_actual_date")} c ON true
WHERE c.currency_code IS DISTINCT FROM a.currency_code
UNION ALL
SELECT data_actual_date, account_rk, 'unknown_ledger', account_number, currency_code, NULL
FROM ds_account a
WHERE NOT EXISTS (SELECT 1 FROM current_md_ledger_account_s
                  WHERE ledger_account = {ledger_account_sql("a.account_number")}
                    AND a.data_actual_date BETWEEN start_date AND coalesce(end_date, a.data_actual_date))"""

CHECK_ACCOUNT_PERIODS = """
WITH versions AS (
    SELECT account_rk, data_actual_date, data_actual_end_date AS last_day,
           (SELECT max(b.data_actual_end_date) FROM ds_account b
            WHERE b.account_rk = a.account_rk AND b.data_actual_date < a.data_actual_date
              AND b.data_actual_date <= b.data_actual_end_date) AS reach
    FROM ds_account a)
SELECT account_rk, data_actual_date, 'reversed' AS problem, (data_actual_date - last_day)::INT AS day_count,
       NULL::DATE AS covered_until
FROM versions WHERE last_day < data_actual_date
UNION ALL
SELECT account_rk, data_actual_date, 'overlap', (least(last_day, reach) - data_actual_date + 1)::INT, reach
FROM versions WHERE data_actual_date <= last_day AND data_actual_date <= reach
UNION ALL
SELECT account_rk, data_actual_date, 'gap', (data_actual_date - reach - 1)::INT, reach
FROM versions WHERE data_actual_date <= last_day AND data_actual_date > reach + 1"""

MERGE_ACCOUNT_VERSIONS = """
WITH versions AS (
    SELECT *, (account_rk, account_number, char_type, currency_rk, currency_code) AS state
    FROM ds_account WHERE data_actual_date <= data_actual_end_date),
openers AS (
    SELECT state, data_actual_date FROM versions a
    WHERE NOT EXISTS (SELECT 1 FROM versions b
                      WHERE b.state = a.state AND b.data_actual_date < a.data_actual_date
                        AND b.data_actual_end_date + 1 >= a.data_actual_date))
SELECT account_rk, o.data_actual_date AS valid_from, max(data_actual_end_date) AS valid_to,
       account_number, char_type, currency_rk, currency_code, count(*) AS version_count
FROM versions v ASOF JOIN openers o ON v.state = o.state AND v.data_actual_date >= o.data_actual_date
GROUP BY ALL"""

FIND_DOUBLE_BOOKED_POSTINGS = f"""
WITH {current(POSTINGS)}
SELECT oper_date, credit_account_rk, debet_account_rk, min(id) AS first_id, max(id) AS last_id,
       credit_amount, debet_amount, count(*) AS posting_count,
       (sum(debet_amount) - debet_amount)::DECIMAL(38,2) AS excess_debet
FROM ({upsert_sql(POSTINGS, "ds_posting", "current_ft_posting_f")})
GROUP BY oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount HAVING posting_count > 1"""

FIND_MISSING_BALANCES = """
WITH due AS (
    SELECT DISTINCT on_date, account_rk
    FROM (SELECT DISTINCT on_date FROM ds_balance WHERE day(on_date + 1) = 1)
    JOIN ds_account ON on_date BETWEEN data_actual_date AND data_actual_end_date)
SELECT d.on_date, d.account_rk, if(b.account_rk IS NULL, 'absent', 'null_amount') AS problem,
       k.on_date AS last_known_date, k.balance_out AS last_known_balance
FROM due d
LEFT JOIN ds_balance b ON b.account_rk = d.account_rk AND b.on_date = d.on_date
ASOF LEFT JOIN (SELECT * FROM ds_balance WHERE balance_out IS NOT NULL) k
ON k.account_rk = d.account_rk AND d.on_date > k.on_date
WHERE b.balance_out IS NULL"""

CHECK_DOUBLE_ENTRY = f"""
SELECT p.*,
       CASE WHEN debet_amount IS NULL OR credit_amount IS NULL THEN 'missing_amount'
            WHEN least(debet_amount, credit_amount) < 0 AND greatest(debet_amount, credit_amount) > 0
            THEN 'opposite_signs'
            WHEN d.currency_rk = c.currency_rk AND debet_amount <> credit_amount THEN 'unequal' END AS problem,
       CASE WHEN problem = 'unequal' THEN (debet_amount - credit_amount)::DECIMAL(38,2) END AS difference
FROM ds_posting p
LEFT JOIN {in_force("ds_account", "v.account_rk = p.debet_account_rk", "p.oper_date")} d ON true
LEFT JOIN {in_force("ds_account", "v.account_rk = p.credit_account_rk", "p.oper_date")} c ON true
WHERE problem IS NOT NULL"""

RECONCILE_BALANCES_WITH_POSTINGS = f"""
WITH pairs AS (
    SELECT *, lag(on_date) OVER w AS previous_date, lag(balance_out) OVER w AS previous_balance
    FROM ds_balance WHERE balance_out IS NOT NULL WINDOW w AS (PARTITION BY account_rk ORDER BY on_date)),
moved AS (
    SELECT b.*, a.char_type,
           (SELECT coalesce(sum(debet_amount), 0) FROM ds_posting
            WHERE debet_account_rk = b.account_rk AND oper_date > previous_date AND oper_date <= on_date)
           - (SELECT coalesce(sum(credit_amount), 0) FROM ds_posting
              WHERE credit_account_rk = b.account_rk AND oper_date > previous_date AND oper_date <= on_date) AS net
    FROM pairs b JOIN {in_force("ds_account", "v.account_rk = b.account_rk", "b.on_date")} a ON true
    WHERE previous_date IS NOT NULL AND a.char_type IN ('A', 'P'))
SELECT account_rk, on_date, previous_date, balance_out,
       (previous_balance + if(char_type = 'A', net, -net))::DECIMAL(38,2) AS expected_balance,
       balance_out - expected_balance AS difference
FROM moved WHERE difference <> 0"""
