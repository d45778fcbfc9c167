"""DuckDB reference queries for the jobs in `monitoring`."""

from __future__ import annotations

from ledgerdock.feeds import BALANCES, POSTINGS, Feed
from ledgerdock.plans.feeds_sql import (
    ctes_for_all_feeds,
    judged,
    total,
    typed,
    union_all_feeds,
)


def _freshness_sql(feed: Feed) -> str:
    files_subquery = f"(SELECT * FROM feed_files WHERE table_name = '{feed.name}')"
    return f"""
    SELECT '{feed.name}' AS table_name, count(*) AS expected_files, count(*) - count(arrived_at) AS missing_files,
           count(arrived_at) FILTER (WHERE file_id NOT IN (SELECT file_id FROM {feed.name})) AS empty_files,
           (SELECT coalesce(max(len(outage)), 0)
            FROM (SELECT unnest(string_split(string_agg(if(arrived_at IS NULL, 'x', ' '), '' ORDER BY file_id), ' '))
                  FROM {files_subquery}) t(outage)) AS longest_outage,
           max(arrived_at) AS last_arrival,
           (SELECT max({feed.key_date}) FROM typed_{feed.name} WHERE valid) AS newest_date
    FROM {files_subquery}"""


def _resent_files_sql(feed: Feed) -> str:
    return f"""
    SELECT '{feed.name}' AS table_name, file_id, min(file_id) OVER (PARTITION BY content) AS original_file_id,
           len(content) AS distinct_rows
    FROM (SELECT file_id, list([row_no::VARCHAR, {", ".join(feed.field_names)}] ORDER BY row_no) AS content
          FROM (SELECT DISTINCT * FROM {feed.name}) GROUP BY file_id)
    QUALIFY original_file_id < file_id"""


FEED_FRESHNESS = f"WITH {ctes_for_all_feeds(typed)} {union_all_feeds(_freshness_sql)}"

FIND_RESENT_FILES = union_all_feeds(_resent_files_sql)

REPORT_LATE_POSTINGS = f"""
WITH {typed(POSTINGS)},
firsts AS (
    SELECT DISTINCT ON (id, oper_date, credit_account_rk, debet_account_rk) *
    FROM typed_ft_posting_f ANTI JOIN ds_posting USING (id, oper_date, credit_account_rk, debet_account_rk)
    WHERE valid ORDER BY file_id)
SELECT oper_date, count(*) AS postings, count(*) FILTER (WHERE run_date - oper_date > 1) AS late_postings,
       max(run_date - oper_date)::INT AS max_lag_days,
       {total("debet_amount", "run_date - oper_date > 1")} AS late_debet_total
FROM firsts JOIN feed_files USING (file_id) GROUP BY oper_date"""

REPORT_UNRECOVERED_KEYS = f"""
WITH {judged(BALANCES)},
loaded AS (SELECT * FROM kept_ft_balance_f JOIN files_ft_balance_f USING (file_id) WHERE NOT rejected),
fates AS (
    SELECT file_id, has_key,
           (SELECT min(l.file_id) FROM loaded l
            WHERE l.on_date = k.on_date AND l.account_rk = k.account_rk AND l.file_id > k.file_id) AS saviour
    FROM kept_ft_balance_f k JOIN files_ft_balance_f USING (file_id) WHERE rejected)
SELECT file_id,
       (SELECT count(DISTINCT row_no) FROM typed_ft_balance_f t
        WHERE t.file_id = fates.file_id AND NOT t.has_key) AS keyless_rows,
       count(*) FILTER (WHERE has_key) AS key_count, count(saviour) AS recovered_keys,
       key_count - recovered_keys AS open_keys, CASE WHEN open_keys = 0 THEN max(saviour) END AS recovered_by
FROM fates GROUP BY file_id"""

# Moscow has been UTC+3 with no daylight saving time since October 2014.
AUDIT_DAILY_SUMMARY = """
WITH attempts AS (
    SELECT (coalesce(time_start_load, time_end_load) + INTERVAL 3 HOUR)::DATE AS local_date,
           coalesce(table_name, 'unknown') AS table_name,
           CASE WHEN condition_text LIKE '%target updated%' THEN 'ok'
                WHEN condition_text LIKE '%read ok%' THEN 'write' ELSE 'read' END AS outcome,
           epoch_us(time_end_load) - epoch_us(time_start_load) AS micros
    FROM load_audit)
SELECT local_date, table_name, count(*) AS attempts, count(*) FILTER (WHERE outcome = 'ok') AS succeeded,
       count(*) FILTER (WHERE outcome = 'write') AS write_failed,
       count(*) FILTER (WHERE outcome = 'read') AS read_failed,
       coalesce(sum(micros) FILTER (WHERE micros >= 0), 0)::BIGINT AS total_micros,
       max(micros) FILTER (WHERE micros >= 0) AS max_micros
FROM attempts WHERE local_date IS NOT NULL GROUP BY local_date, table_name"""

AUDIT_FAILURE_STREAKS = """
WITH attempts AS (
    SELECT *, coalesce(condition_text LIKE '%target updated%', false) AS ok,
           row_number() OVER w AS place, lead(time_start_load) OVER w AS next_start
    FROM load_audit WHERE csv_path IS NOT NULL AND time_start_load IS NOT NULL
    WINDOW w AS (PARTITION BY csv_path ORDER BY time_start_load, id))
SELECT first(id ORDER BY place) AS first_id, csv_path, count(*) AS failures, min(time_start_load) AS first_start,
       max(time_start_load) AS last_start, last(next_start ORDER BY place) AS mended_at
FROM (SELECT *, place - row_number() OVER (PARTITION BY csv_path ORDER BY place) AS streak FROM attempts WHERE NOT ok)
GROUP BY csv_path, streak HAVING failures >= 2"""

AUDIT_OVERLAPPING_LOADS = """
WITH attempts AS (SELECT * FROM load_audit WHERE time_end_load > time_start_load)
SELECT a.id, a.table_name, count(*) AS running_same_table,
       count(*) FILTER (WHERE a.csv_path = b.csv_path) AS running_same_path
FROM attempts a JOIN attempts b
ON a.table_name = b.table_name AND a.id <> b.id
   AND b.time_start_load <= a.time_start_load AND a.time_start_load < b.time_end_load
GROUP BY a.id, a.table_name"""

FAILED_ATTEMPTS = "SELECT id FROM load_audit WHERE coalesce(condition_text, '') NOT LIKE '%target updated%'"
