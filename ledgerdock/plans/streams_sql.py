"""DuckDB reference queries for the output of the jobs in `streams` after all rows have arrived."""

from __future__ import annotations

from ledgerdock.feeds import ACCOUNTS, BALANCES, POSTINGS
from ledgerdock.plans.feeds_sql import current, total, typed

STREAM_UPSERT_BALANCES = f"""
WITH {current(BALANCES)}
SELECT on_date, account_rk, currency_rk, balance_out, file_id AS source_file_id FROM current_ft_balance_f
UNION ALL BY NAME SELECT * FROM ds_balance ANTI JOIN current_ft_balance_f USING (on_date, account_rk)"""

STREAM_DEDUPE_POSTINGS = f"""
WITH {typed(POSTINGS)}
SELECT DISTINCT id, oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount
FROM typed_ft_posting_f WHERE valid"""

STREAM_QUARANTINE_ACCOUNTS = f"""
WITH {typed(ACCOUNTS)}
SELECT file_id, row_no, account_rk_text AS account_rk, account_number_text AS account_number,
       len(regexp_extract_all(reasons, ':'))::INT AS fault_count, reasons
FROM typed_md_account_d WHERE NOT valid"""

STREAM_DAILY_POSTING_TOTALS = f"""
WITH {current(POSTINGS)},
deliveries AS (
    SELECT id, oper_date, credit_account_rk, debet_account_rk, count(DISTINCT file_id) AS files
    FROM typed_ft_posting_f WHERE valid GROUP BY ALL)
SELECT oper_date, count(*) AS postings, count(*) FILTER (WHERE files > 1) AS resent_postings,
       {total("credit_amount")} AS credit_total, {total("debet_amount")} AS debet_total
FROM current_ft_posting_f JOIN deliveries USING (id, oper_date, credit_account_rk, debet_account_rk)
GROUP BY oper_date"""

STREAM_UNKNOWN_ACCOUNTS = f"""
WITH {typed(POSTINGS)}, {typed(ACCOUNTS)},
known AS (SELECT account_rk FROM ds_account UNION SELECT account_rk FROM typed_md_account_d WHERE valid),
checked AS (
    SELECT *, debet_account_rk NOT IN (FROM known) AS no_debet, credit_account_rk NOT IN (FROM known) AS no_credit
    FROM typed_ft_posting_f WHERE valid)
SELECT id, oper_date, credit_account_rk, debet_account_rk,
       CASE WHEN no_debet AND no_credit THEN 'both' WHEN no_debet THEN 'debet' ELSE 'credit' END AS unknown_side,
       min(file_id) AS first_file_id
FROM checked WHERE no_debet OR no_credit GROUP BY ALL"""

STREAM_AUDIT_FAILURE_WINDOWS = """
WITH placed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, time_start_load) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM load_audit WHERE table_name IS NOT NULL AND time_start_load IS NOT NULL)
SELECT window_start, table_name, count(*) AS attempts,
       count(*) FILTER (WHERE coalesce(condition_text, '') NOT LIKE '%target updated%') AS failures,
       failures >= 2 AND 4 * failures >= attempts AS alert
FROM placed GROUP BY window_start, table_name"""
