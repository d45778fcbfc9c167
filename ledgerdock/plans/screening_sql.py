"""DuckDB reference queries for the jobs in `screening`. For approximate jobs, they compute the exact baseline."""

from __future__ import annotations

from ledgerdock.feeds import ACCOUNTS, POSTINGS
from ledgerdock.plans.feeds_sql import current, missing, typed

EXACT_DISTINCT_ACCOUNTS = """
SELECT period_name, count(*) // 2 AS postings, count(DISTINCT account_rk) AS active_accounts
FROM (SELECT account_rk, unnest([oper_date::VARCHAR, strftime(oper_date, '%Y-%m'), 'all']) AS period_name
      FROM (SELECT oper_date, unnest([debet_account_rk, credit_account_rk]) AS account_rk FROM ds_posting))
GROUP BY period_name"""

SORTED_AMOUNTS_BY_FILE = f"""
WITH {typed(POSTINGS)}
SELECT file_id, list(debet_amount ORDER BY debet_amount) AS amounts
FROM typed_ft_posting_f WHERE valid AND debet_amount IS NOT NULL GROUP BY file_id"""

EXACT_ROWS_BY_ACCOUNT = f"""
WITH {typed(POSTINGS)}
SELECT 'debet' AS side, debet_account_rk AS account_rk, count(*) AS row_count
FROM typed_ft_posting_f WHERE valid GROUP BY ALL
UNION ALL SELECT 'credit', credit_account_rk, count(*) FROM typed_ft_posting_f WHERE valid GROUP BY ALL"""

EXACT_FILE_OVERLAP = f"""
WITH {typed(POSTINGS)},
items AS (
    SELECT *, count(*) OVER (PARTITION BY file_id) AS size
    FROM (SELECT DISTINCT file_id, concat(oper_date, '|', credit_account_rk, '|', debet_account_rk, '|',
                                          credit_amount, '|', debet_amount) AS item
          FROM typed_ft_posting_f WHERE valid))
SELECT a.file_id AS earlier_file_id, b.file_id AS later_file_id, count(*) / (a.size + b.size - count(*)) AS similarity
FROM items a JOIN items b ON a.item = b.item AND a.file_id < b.file_id
GROUP BY a.file_id, b.file_id, a.size, b.size"""

EXACT_EXISTING_KEYS = f"""
WITH {current(POSTINGS)}
SELECT id, oper_date, credit_account_rk, debet_account_rk, s.id IS NOT NULL AS is_stored
FROM current_ft_posting_f LEFT JOIN ds_posting s USING (id, oper_date, credit_account_rk, debet_account_rk)"""

POSTINGS_WITH_DATE_ROWS = (
    "SELECT *, count(*) OVER (PARTITION BY oper_date) AS date_rows FROM ds_posting"
)

LINKED_ACCOUNT_GROUPS = """
WITH RECURSIVE links AS (
    SELECT debet_account_rk AS a, credit_account_rk AS b FROM ds_posting
    INTERSECT SELECT credit_account_rk, debet_account_rk FROM ds_posting),
accounts AS (SELECT DISTINCT unnest([debet_account_rk, credit_account_rk]) AS account_rk FROM ds_posting),
reach AS (
    SELECT account_rk, account_rk AS origin FROM accounts
    UNION SELECT b, origin FROM reach JOIN links ON a = account_rk WHERE origin < b)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT account_rk, min(origin) AS group_id FROM reach GROUP BY account_rk)"""

TRACE_ORPHAN_FUNDS = """
WITH RECURSIVE chains AS (
    SELECT credit_account_rk AS account_rk, oper_date AS day, true AS direct
    FROM ds_posting WHERE debet_amount > 0 AND debet_account_rk NOT IN (SELECT account_rk FROM ds_account)
    UNION
    SELECT credit_account_rk, oper_date, false
    FROM chains JOIN ds_posting ON debet_account_rk = account_rk AND oper_date >= day AND debet_amount > 0)
SELECT account_rk, min(day) AS first_date, bool_or(direct) AS direct
FROM chains WHERE account_rk IN (SELECT account_rk FROM ds_account) GROUP BY account_rk"""

SCORE_INCOMING_AMOUNTS = f"""
WITH {current(POSTINGS)},
history AS (SELECT *, ln(debet_amount::DOUBLE) AS x FROM ds_posting WHERE debet_amount > 0),
own AS (
    SELECT debet_account_rk, avg(x) AS mean, stddev_samp(x) AS spread FROM history
    GROUP BY debet_account_rk HAVING count(*) >= 20 AND count(DISTINCT debet_amount) > 1),
overall AS (SELECT avg(x) AS mean, stddev_samp(x) AS spread FROM history HAVING count(DISTINCT debet_amount) > 1)
SELECT id, oper_date, credit_account_rk, debet_account_rk, if(own.mean IS NULL, 'overall', 'account') AS model_used,
       exp(coalesce(own.mean, overall.mean)) AS typical_amount, coalesce(own.spread, overall.spread) AS log_spread,
       abs(ln(debet_amount::DOUBLE) - coalesce(own.mean, overall.mean)) > 4 * log_spread AS outlier
FROM current_ft_posting_f LEFT JOIN own USING (debet_account_rk) LEFT JOIN overall ON true
WHERE debet_amount > 0"""

CHECK_VOLUME_AGAINST_HISTORY = f"""
WITH {current(POSTINGS)},
history AS (SELECT oper_date, count(*) AS volume FROM ds_posting GROUP BY oper_date),
days AS (
    SELECT oper_date,
           (SELECT count(*) FROM current_ft_posting_f c WHERE c.oper_date = d.oper_date) AS postings,
           (SELECT median(volume) FROM history h WHERE isodow(h.oper_date) = isodow(d.oper_date)) AS expected_postings
    FROM (SELECT unnest(generate_series(DATE '2024-02-01', DATE '2024-03-31', INTERVAL 1 DAY))::DATE AS oper_date) d)
SELECT *, CASE WHEN expected_postings IS NULL THEN 'unknown' WHEN 2 * postings < expected_postings THEN 'low'
               WHEN 2 * postings > 3 * expected_postings THEN 'high' ELSE 'usual' END AS verdict
FROM days"""

SUGGEST_ACCOUNT_TYPE = f"""
WITH votes AS (
    SELECT account_number[1:5] AS beginning, count(*) FILTER (WHERE char_type = 'A') AS assets,
           count(*) FILTER (WHERE char_type = 'P') AS liabilities
    FROM ds_account GROUP BY beginning)
SELECT DISTINCT file_id, row_no, CASE WHEN char_type IN ('A', 'P') THEN char_type END AS delivered_type,
       CASE WHEN liabilities > assets THEN 'P' ELSE 'A' END AS suggested_type,
       coalesce((assets + 1) / (assets + liabilities + 2), 0.5) AS asset_probability
FROM md_account_d LEFT JOIN votes ON beginning = account_number[1:5]
WHERE NOT {missing(ACCOUNTS.field("account_number"))}"""
