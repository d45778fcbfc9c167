"""DuckDB reference queries for the jobs in `loads`."""

from __future__ import annotations

from ledgerdock.feeds import (
    ACCOUNTS,
    BALANCES,
    CURRENCIES,
    EXCHANGE_RATES,
    LEDGER_ACCOUNTS,
    POSTINGS,
    Feed,
)
from ledgerdock.plans.feeds_sql import (
    CHART_RECORDS,
    LENIENT_RECORDS,
    UPLOADS,
    current,
    fields_by_name,
    ctes_for_all_feeds,
    judged,
    typed,
    union_all_feeds,
    upsert_sql,
)
from ledgerdock.sources.table_folder import HISTORY_TABLES


def _final_target_sql(
    feed: Feed, history_table: str | None, refused: str = "rejected"
) -> str:
    batch_sql = f"(SELECT * FROM kept_{feed.name} JOIN files_{feed.name} USING (file_id) WHERE NOT ({refused}))"
    return upsert_sql(feed, history_table, batch_sql)


def _target_after_load_sql(feed: Feed, refused: str = "rejected") -> str:
    return f"WITH {judged(feed)} {_final_target_sql(feed, HISTORY_TABLES.get(feed), refused)}"


def _target_after_uploads_sql(
    feed: Feed, history_table: str | None, refused: str
) -> str:
    source_sql = f"""(SELECT upload_id AS file_id, line_no AS row_no, fields[1] AS id, {fields_by_name(feed)}
                FROM upload_records
                WHERE table_name = '{feed.name}' AND list_sort(header_names) = {sorted(feed.field_names)})"""
    return f"WITH {UPLOADS}, {judged(feed.with_id_field(), source_sql)} {_final_target_sql(feed, history_table, refused)}"


def _run_summary_sql(feed: Feed) -> str:
    return f"""
    SELECT '{feed.name}' AS table_name,
           count(*) FILTER (WHERE coalesce(NOT rejected, arrived_at IS NOT NULL)) AS files_loaded,
           count(*) FILTER (WHERE rejected) AS files_rejected,
           count(*) FILTER (WHERE rejected IS NULL AND arrived_at IS NULL) AS files_missing,
           coalesce(sum(key_count) FILTER (WHERE NOT rejected), 0)::BIGINT AS rows_upserted,
           (SELECT count(*) FROM ({_final_target_sql(feed, HISTORY_TABLES.get(feed))})) AS target_rows
    FROM files_{feed.name} FULL JOIN (SELECT * FROM feed_files WHERE table_name = '{feed.name}') USING (file_id)"""


def _landed(feed: Feed) -> str:
    """Build validation CTEs for the uploads (run 1) and feed files (run 2), with ``[run_no, id]`` as ``file_id``."""
    source_sql = f"""(SELECT [1, upload_id] AS file_id, record_no AS row_no, fields[1] AS id, {fields_by_name(feed)}
                FROM lenient_records JOIN lenient_headers USING (upload_id, table_name)
                WHERE table_name = '{feed.name}' AND record_no > header_no
                  AND list_sort(header_names) = {sorted(feed.field_names)}
                UNION ALL
                SELECT [2, file_id], row_no, row_no::VARCHAR, {", ".join(feed.field_names)} FROM {feed.name})"""
    return judged(feed.with_id_field(), source_sql)


def _landing_outcomes_sql(feed: Feed) -> str:
    name = feed.name
    return f"""
    SELECT file_id[1]::INT AS run_no, '{name}' AS table_name, file_id[2] AS file_id,
           if(readable AND rejected IS NOT TRUE, 'loaded', 'rejected') AS status,
           if(status = 'loaded', coalesce(key_count, 0), 0) AS rows_written, coalesce(stored, 0) AS rows_surviving
    FROM (SELECT [1, upload_id] AS file_id, list_sort(header_names) = {sorted(feed.field_names)} AS readable
          FROM whole_uploads LEFT JOIN lenient_headers USING (upload_id, table_name) WHERE table_name = '{name}'
          UNION SELECT [2, file_id], true FROM {name})
    LEFT JOIN files_{name} USING (file_id)
    LEFT JOIN (SELECT file_id, count(*) AS stored
               FROM (SELECT max(file_id) AS file_id FROM kept_{name} JOIN files_{name} USING (file_id)
                     WHERE NOT rejected GROUP BY {", ".join(feed.key)})
               GROUP BY file_id) USING (file_id)"""


LOAD_LANDING_FOLDER = f"WITH {LENIENT_RECORDS}, {ctes_for_all_feeds(_landed)} {union_all_feeds(_landing_outcomes_sql)}"

RUN_DAILY_LOAD = (
    f"WITH {ctes_for_all_feeds(judged)} {union_all_feeds(_run_summary_sql)}"
)

CREATE_WAREHOUSE_TABLES = """
SELECT table_name, layer, column_count, key_columns, stored_rows::BIGINT AS stored_rows FROM (VALUES
    ('ft_balance_f', 'ds', 4, 'account_rk,on_date', (SELECT count(*) FROM ds_balance)),
    ('ft_posting_f', 'ds', 6, 'credit_account_rk,debet_account_rk,id,oper_date', (SELECT count(*) FROM ds_posting)),
    ('md_account_d', 'ds', 7, 'account_rk,data_actual_date', (SELECT count(*) FROM ds_account)),
    ('md_currency_d', 'ds', 5, 'currency_rk,data_actual_date', 0),
    ('md_exchange_rate_d', 'ds', 6, 'currency_rk,data_actual_date,id', 0),
    ('md_ledger_account_s', 'ds', 28, 'ledger_account,start_date', 0),
    ('load_audit', 'logs', 6, 'id', (SELECT count(*) FROM load_audit))
) AS t(table_name, layer, column_count, key_columns, stored_rows)"""

LOAD_FT_BALANCE_F = _target_after_load_sql(BALANCES)
LOAD_FT_POSTING_F = _target_after_load_sql(POSTINGS)
LOAD_MD_ACCOUNT_D = _target_after_load_sql(ACCOUNTS)
LOAD_MD_CURRENCY_D = _target_after_load_sql(CURRENCIES)
LOAD_MD_EXCHANGE_RATE_D = _target_after_load_sql(EXCHANGE_RATES)
LOAD_MD_LEDGER_ACCOUNT_S = _target_after_load_sql(LEDGER_ACCOUNTS)
UPSERT_STRICT = _target_after_load_sql(BALANCES, refused="any_invalid OR any_duplicate")
LOAD_BALANCE_CSV_FILES = _target_after_uploads_sql(
    BALANCES, "ds_balance", refused="rejected"
)
LOAD_POSTING_CSV_FILES = _target_after_uploads_sql(
    POSTINGS, None, refused="any_invalid"
)

LOAD_CHART_CSV_FILES = f"""
WITH {CHART_RECORDS},
headers AS (
    SELECT DISTINCT ON (upload_id) upload_id, line_no AS header_line, malformed AS bad_header,
           [lower(f) FOR f IN fields[2:]] AS header_names
    FROM chart_records ORDER BY line_no),
readable AS (
    SELECT upload_id AS file_id, line_no AS row_no, {fields_by_name(LEDGER_ACCOUNTS)}
    FROM chart_records JOIN headers USING (upload_id)
    WHERE line_no > header_line AND NOT malformed AND NOT bad_header AND len(fields) = len(header_names) + 1
      AND list_sort(header_names) = {sorted(LEDGER_ACCOUNTS.field_names)}),
{current(LEDGER_ACCOUNTS, "readable")}
SELECT * EXCLUDE (file_id, row_no) FROM current_md_ledger_account_s"""

STAGE_TYPED_POSTINGS = f"""
WITH {typed(POSTINGS)}
SELECT file_id, id, oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount, valid AS is_valid
FROM typed_ft_posting_f"""

LOAD_POSTINGS_WITH_QUARANTINE = f"""
WITH {typed(POSTINGS)},
lines AS (
    SELECT *, max(file_id) FILTER (WHERE valid)
              OVER (PARTITION BY id, oper_date, credit_account_rk, debet_account_rk) AS last_file
    FROM typed_ft_posting_f
    LEFT JOIN (SELECT id, oper_date, credit_account_rk, debet_account_rk, true AS held FROM ds_posting)
    USING (id, oper_date, credit_account_rk, debet_account_rk))
SELECT file_id, row_no, count(*) AS copies,
       CASE WHEN NOT valid THEN 'quarantined' WHEN file_id < last_file THEN 'superseded'
            WHEN held THEN 'replaced' ELSE 'inserted' END AS outcome,
       reasons
FROM lines GROUP BY ALL"""

EARLIER_AUDIT_IDS = "SELECT id FROM load_audit ORDER BY id"

# Audit ids may have gaps, so this query returns every column of `append_load_audit` except ``audit_id``.
EXPECTED_FILE_OUTCOMES = f"""
WITH {ctes_for_all_feeds(judged)},
files AS ({union_all_feeds(lambda feed: f"SELECT '{feed.name}' AS table_name, * FROM files_{feed.name}")})
SELECT file_id, table_name, csv_path,
       CASE WHEN files.rows_read IS NULL AND arrived_at IS NULL THEN 'missing' WHEN bad_date THEN 'read_failed'
            WHEN rejected THEN 'write_failed' ELSE 'loaded' END AS status,
       coalesce(files.rows_read, 0) AS rows_read,
       CASE WHEN NOT rejected THEN key_count ELSE 0 END AS rows_written
FROM feed_files LEFT JOIN files USING (table_name, file_id)"""

RESUME_STOPPED_LOAD = f"""
WITH {judged(POSTINGS)},
applied AS (
    SELECT file_id,
           held IS NULL AND file_id = min(file_id)
           OVER (PARTITION BY id, oper_date, credit_account_rk, debet_account_rk) AS is_new
    FROM kept_ft_posting_f JOIN files_ft_posting_f USING (file_id)
    LEFT JOIN (SELECT id, oper_date, credit_account_rk, debet_account_rk, true AS held FROM ds_posting)
    USING (id, oper_date, credit_account_rk, debet_account_rk)
    WHERE NOT any_invalid),
effects AS (
    SELECT file_id, any_invalid, count(*) FILTER (WHERE is_new) AS keys_inserted,
           count(*) FILTER (WHERE NOT is_new) AS keys_replaced
    FROM files_ft_posting_f LEFT JOIN applied USING (file_id) GROUP BY ALL)
SELECT file_id, if(row_number() OVER (ORDER BY file_id) <= count(*) OVER () // 2, 1, 2) AS attempt,
       if(any_invalid, 'rejected', 'loaded') AS status, keys_inserted, keys_replaced,
       ((SELECT count(*) FROM ds_posting) + sum(keys_inserted) OVER (ORDER BY file_id))::BIGINT AS target_rows
FROM effects"""

OVERLAPPING_LOAD_RUNS = f"""
WITH {judged(BALANCES)}
SELECT DISTINCT ON (on_date, account_rk) * FROM (
    SELECT on_date, account_rk, currency_rk, balance_out, file_id AS source_file_id
    FROM kept_ft_balance_f JOIN files_ft_balance_f USING (file_id) WHERE NOT rejected
    UNION ALL BY NAME SELECT * FROM ds_balance)
ORDER BY source_file_id DESC NULLS LAST"""
