"""DuckDB reference queries for the jobs in `merges`."""

from __future__ import annotations

from ledgerdock.feeds import ACCOUNTS, BALANCES, POSTINGS
from ledgerdock.plans.feeds_sql import current, judged, total, typed, upsert_sql

UPSERT_AMOUNT_ONLY = f"""
WITH {current(BALANCES)}
SELECT on_date, account_rk, s.currency_rk, c.balance_out, 'matched' AS outcome
FROM ds_balance s JOIN current_ft_balance_f c USING (on_date, account_rk)
UNION ALL
SELECT on_date, account_rk, currency_rk, balance_out, 'untouched'
FROM ds_balance ANTI JOIN current_ft_balance_f USING (on_date, account_rk)
UNION ALL
SELECT on_date, account_rk, currency_rk, balance_out, 'inserted'
FROM current_ft_balance_f ANTI JOIN ds_balance USING (on_date, account_rk)"""

INSERT_IGNORE_POSTINGS = f"""
WITH {typed(POSTINGS)}
SELECT DISTINCT ON (id, oper_date, credit_account_rk, debet_account_rk) * FROM (
    SELECT id, oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount,
           file_id AS source_file_id
    FROM typed_ft_posting_f WHERE valid
    UNION ALL BY NAME SELECT * FROM ds_posting)
ORDER BY source_file_id NULLS FIRST"""

APPEND_FAIL_ON_CONFLICT = f"""
WITH RECURSIVE {judged(BALANCES)},
queue AS (SELECT *, row_number() OVER (ORDER BY file_id) AS turn FROM files_ft_balance_f),
claims AS (
    SELECT file_id, held, list(file_id) OVER (PARTITION BY on_date, account_rk) AS claimants
    FROM kept_ft_balance_f
    LEFT JOIN (SELECT on_date, account_rk, true AS held FROM ds_balance) USING (on_date, account_rk)),
steps AS (
    SELECT 0::BIGINT AS turn, []::BIGINT[] AS appended, NULL::VARCHAR AS status, 0::BIGINT AS met
    UNION ALL
    SELECT turn, if(outcome = 'appended', list_append(appended, file_id), appended), outcome, met
    FROM (SELECT *, CASE WHEN any_invalid THEN 'invalid' WHEN any_duplicate THEN 'duplicate'
                         WHEN met > 0 THEN 'conflict' ELSE 'appended' END AS outcome
          FROM (SELECT q.*, s.appended,
                       (SELECT count(*) FROM claims c
                        WHERE c.file_id = q.file_id AND (c.held OR list_has_any(c.claimants, s.appended))) AS met
                FROM steps s JOIN queue q ON q.turn = s.turn + 1)))
SELECT file_id, status, if(status = 'conflict', met, 0) AS conflicting_keys,
       if(status = 'appended', rows_read, 0) AS rows_appended,
       ((SELECT count(*) FROM ds_balance) + sum(rows_appended) OVER (ORDER BY turn))::BIGINT AS target_rows
FROM steps JOIN queue USING (turn)"""

UPSERT_TOUCHED_DATES = f"""
WITH {current(POSTINGS)},
pairs AS (
    SELECT oper_date, s.id IS NOT NULL AS held, c.id IS NOT NULL AS sent,
           s.credit_amount IS NOT DISTINCT FROM c.credit_amount
           AND s.debet_amount IS NOT DISTINCT FROM c.debet_amount AS same,
           if(sent, c.debet_amount, s.debet_amount) AS amount
    FROM ds_posting s FULL JOIN current_ft_posting_f c USING (id, oper_date, credit_account_rk, debet_account_rk))
SELECT oper_date, count(*) FILTER (WHERE held) AS rows_before, count(*) FILTER (WHERE NOT held) AS inserted,
       count(*) FILTER (WHERE held AND sent AND NOT same) AS updated,
       count(*) FILTER (WHERE held AND sent AND same) AS unchanged,
       count(*) AS rows_after, {total("amount")} AS debet_total, bool_or(sent) AS touched
FROM pairs GROUP BY oper_date"""

PUBLISH_ACCOUNT_SNAPSHOT = f"""
WITH {current(ACCOUNTS)}
SELECT c.* EXCLUDE (file_id, row_no), if(s.account_rk IS NULL, 'inserted', 'updated') AS change_type,
       concat_ws(',', CASE WHEN s.data_actual_end_date <> c.data_actual_end_date THEN 'data_actual_end_date' END,
                      CASE WHEN s.account_number <> c.account_number THEN 'account_number' END,
                      CASE WHEN s.char_type <> c.char_type THEN 'char_type' END,
                      CASE WHEN s.currency_rk <> c.currency_rk THEN 'currency_rk' END,
                      CASE WHEN s.currency_code <> c.currency_code THEN 'currency_code' END) AS changed_columns
FROM current_md_account_d c
LEFT JOIN ds_account s ON s.account_rk = c.account_rk AND s.data_actual_date = c.data_actual_date
WHERE change_type = 'inserted' OR changed_columns <> ''"""

ASSIGN_SURROGATE_IDS = f"""
WITH {current(POSTINGS)}
SELECT id, oper_date, credit_account_rk, debet_account_rk,
       (SELECT coalesce(max(id), 0) FROM ds_posting)
       + row_number() OVER (ORDER BY oper_date, id, credit_account_rk, debet_account_rk) AS serial_id
FROM current_ft_posting_f ANTI JOIN ds_posting USING (id, oper_date, credit_account_rk, debet_account_rk)"""

BALANCE_CHANGE_LOG = f"""
WITH {typed(BALANCES)},
states AS (
    (SELECT DISTINCT ON (file_id, on_date, account_rk) file_id, on_date, account_rk, currency_rk, balance_out
     FROM typed_ft_balance_f WHERE valid ORDER BY row_no)
    UNION ALL BY NAME SELECT * FROM ds_balance)
SELECT file_id, on_date, account_rk, if(row_number() OVER w = 1, 'insert', 'update') AS change_type,
       lag(currency_rk) OVER w AS old_currency_rk, currency_rk AS new_currency_rk,
       lag(balance_out) OVER w AS old_balance_out, balance_out AS new_balance_out
FROM states
WINDOW w AS (PARTITION BY on_date, account_rk ORDER BY file_id NULLS FIRST)
QUALIFY file_id IS NOT NULL AND (change_type = 'insert' OR old_currency_rk IS DISTINCT FROM new_currency_rk
                                 OR old_balance_out IS DISTINCT FROM new_balance_out)"""

ROLL_BACK_BALANCE_LOADS = f"""
WITH {current(BALANCES)},
early AS (
    SELECT DISTINCT ON (file_id, on_date, account_rk) * FROM typed_ft_balance_f
    WHERE valid AND file_id IN (SELECT file_id FROM feed_files WHERE run_date <= DATE '2024-03-05')
    ORDER BY row_no),
present AS ({upsert_sql(BALANCES, "ds_balance", "current_ft_balance_f")}),
wanted AS ({upsert_sql(BALANCES, "ds_balance", "early")})
SELECT on_date, account_rk, if(w.on_date IS NULL, 'delete', 'restore') AS action,
       w.currency_rk, w.balance_out, p.balance_out AS undone_balance_out
FROM present p LEFT JOIN wanted w USING (on_date, account_rk)
WHERE w.on_date IS NULL OR p.currency_rk IS DISTINCT FROM w.currency_rk
   OR p.balance_out IS DISTINCT FROM w.balance_out"""

_POSTING_KEY = ", ".join(POSTINGS.key)
_CONTROL_TOTALS = f"""oper_date, count(*) AS row_count,
       {total("credit_amount")} AS credit_total, {total("debet_amount")} AS debet_total"""

TOTALS_AFTER_APPENDING = f"""
WITH {current(POSTINGS)}
SELECT {_CONTROL_TOTALS}
FROM (FROM ds_posting UNION ALL BY NAME FROM current_ft_posting_f ANTI JOIN ds_posting USING ({_POSTING_KEY}))
GROUP BY oper_date"""

RECOVER_INTERRUPTED_COMMIT = f"""
WITH {typed(POSTINGS)},
sound AS (
    SELECT DISTINCT {", ".join(POSTINGS.columns)}, file_id, file_id = (SELECT max(file_id) FROM ft_posting_f) AS is_last
    FROM typed_ft_posting_f WHERE valid),
merged AS ({upsert_sql(POSTINGS, batch="(FROM sound WHERE NOT is_last)", history="ds_posting")})
SELECT phase, {_CONTROL_TOTALS} FROM (
    SELECT 'aborted' AS phase, * FROM ds_posting
    UNION ALL BY NAME SELECT unnest(['committed', 'continued']) AS phase, * FROM merged
    UNION ALL BY NAME SELECT 'continued' AS phase, * FROM sound ANTI JOIN merged USING ({_POSTING_KEY}) WHERE is_last)
GROUP BY phase, oper_date"""
