"""DuckDB reference queries for the jobs in `file_checks`."""

from __future__ import annotations

from ledgerdock.feeds import BALANCES, LEDGER_ACCOUNTS, Feed
from ledgerdock.plans.feeds_sql import (
    CHART_RECORDS,
    UPLOADS,
    cells_cte,
    current,
    fields_by_name,
    ctes_for_all_feeds,
    judged,
    missing,
    total,
    typed,
    union_all_feeds,
)


def _quoted_field_sql(field_name: str) -> str:
    raw_expr = (
        f"r.fields[list_position([lower(f) FOR f IN h.fields[2:]], '{field_name}') + 1]"
    )
    malformed_or_missing = f"r.malformed OR h.malformed OR {missing(LEDGER_ACCOUNTS.field(field_name), raw_expr)}"
    return f"CASE WHEN NOT ({malformed_or_missing}) THEN {raw_expr} END AS {field_name}"


def _first_rows_sql(feed: Feed) -> str:
    field_exprs = ", ".join(
        f"if({missing(field)}, '', {field.name})" for field in feed.fields
    )
    return f"""SELECT '{feed.name}' AS table_name, file_id,
                      (row_number() OVER (PARTITION BY file_id ORDER BY row_no))::INT AS row_rank,
                      row_no, concat_ws(';', {field_exprs}) AS row_text
               FROM (SELECT DISTINCT * FROM {feed.name}) QUALIFY row_rank <= 5"""


def _duplicate_keys_sql(feed: Feed) -> str:
    return f"""SELECT '{feed.name}' AS table_name, file_id, concat_ws('|', {", ".join(feed.key)}) AS key_text,
                      count(*) AS row_count, count(DISTINCT row_no) AS distinct_lines, min(row_no) AS first_row_no
               FROM typed_{feed.name} WHERE has_key GROUP BY ALL HAVING row_count > 1"""


SCAN_QUOTED_CSV = f"""
WITH {CHART_RECORDS}
SELECT r.upload_id, r.line_no, r.line_count, r.malformed,
       {_quoted_field_sql("ledger_account")}, {_quoted_field_sql("ledger_account_name")}
FROM chart_records r JOIN (SELECT DISTINCT ON (upload_id) * FROM chart_records ORDER BY line_no) h
ON r.upload_id = h.upload_id AND r.line_no > h.line_no"""

CHECK_CSV_HEADERS = f"""
WITH {UPLOADS},
feeds AS ({union_all_feeds(lambda feed: f"SELECT '{feed.name}' AS table_name, {feed.field_names} AS declared")}),
uploads AS (
    SELECT upload_id, table_name, declared, coalesce(header_names, []) AS found
    FROM (SELECT DISTINCT upload_id, table_name FROM upload_lines) JOIN feeds USING (table_name)
    LEFT JOIN upload_headers USING (upload_id, table_name))
SELECT upload_id, table_name,
       coalesce(array_to_string([n FOR n IN declared IF NOT list_contains(found, n)], ','), '') AS missing_names,
       list_unique([n FOR n IN found IF NOT list_contains(declared, n)])::INT AS unknown_names,
       list_unique([n FOR n IN found IF len([m FOR m IN found IF m = n]) > 1])::INT AS doubled_names,
       CASE WHEN found = declared THEN 'exact'
            WHEN missing_names = '' AND unknown_names + doubled_names = 0 THEN 'reordered'
            ELSE 'rejected' END AS verdict
FROM uploads"""

FIND_RAGGED_RECORDS = f"""
WITH {UPLOADS}
SELECT upload_id, line_no, table_name, width::INT AS expected_fields, len(fields)::INT AS found_fields,
       if(len(fields) < width, 'short', 'long') AS problem, content AS record_text
FROM upload_records WHERE table_name IN ('ft_balance_f', 'ft_posting_f') AND len(fields) <> width"""

INFER_STAGING_TYPES = rf"""
WITH {cells_cte()},
kinds AS (
    SELECT *, regexp_full_match(raw, '[+-]?\d+\.\d+') AS fractional,
           regexp_full_match(raw, '[+-]?\d+') AND try_cast(raw AS BIGINT) IS NOT NULL AS whole
    FROM cells WHERE NOT is_date)
SELECT table_name, file_id, column_name,
       CASE WHEN bool_or(NOT missing AND NOT fractional AND NOT whole) THEN 'text'
            WHEN bool_and(NOT missing AND whole) THEN 'bigint' ELSE 'double' END AS inferred_type,
       if(inferred_type = 'text', 0,
          count(*) FILTER (WHERE text_limit IS NOT NULL AND regexp_matches(raw, '^0\d'))) AS zeros_lost
FROM kinds GROUP BY table_name, file_id, column_name"""

PREVIEW_FEED_FILES = union_all_feeds(_first_rows_sql)

PROFILE_FEED_COLUMNS = f"""
WITH {cells_cte()}
SELECT table_name, column_name, count(*) AS row_count, count(*) FILTER (WHERE missing) AS missing_rows,
       count(*) FILTER (WHERE missing AND raw <> '') AS token_rows,
       count(*) FILTER (WHERE regexp_full_match(raw, ' +')) AS blank_rows,
       count(DISTINCT raw) FILTER (WHERE NOT missing) AS distinct_values,
       (max(length(raw)) FILTER (WHERE NOT missing))::INT AS max_length,
       count(*) FILTER (WHERE NOT missing AND fault IS NULL AND length(raw) > text_limit) AS cut_rows
FROM cells GROUP BY table_name, column_name"""

PROFILE_DATE_FORMATS = f"""
WITH {cells_cte()}
SELECT table_name, file_id, column_name,
       count(day) FILTER (WHERE contains(raw, '.')) AS day_first_rows,
       count(day) FILTER (WHERE contains(raw, '-')) AS iso_rows,
       count(*) FILTER (WHERE missing) AS missing_rows, count(*) FILTER (WHERE fault = 'bad_date') AS bad_rows,
       count(*) FILTER (WHERE try_strptime(raw, '%m.%d.%Y')::DATE <> day) AS ambiguous_rows,
       min(day) AS min_date, max(day) AS max_date
FROM cells WHERE is_date GROUP BY table_name, file_id, column_name"""

VALIDATE_FEED_FILES = f"""
WITH {cells_cte()}
SELECT table_name, file_id, column_name, fault, count(DISTINCT row_no) AS bad_rows, min(row_no) AS first_row_no,
       first(raw ORDER BY row_no) AS first_value
FROM cells WHERE fault IS NOT NULL GROUP BY table_name, file_id, column_name, fault"""

REPORT_DUPLICATE_KEYS = (
    f"WITH {ctes_for_all_feeds(typed)} {union_all_feeds(_duplicate_keys_sql)}"
)

DEDUPE_BALANCE_FILES = f"""
WITH {typed(BALANCES)}
SELECT file_id, on_date, account_rk, min(row_no) AS row_no,
       first(t.currency_rk ORDER BY t.row_no) AS currency_rk, first(t.balance_out ORDER BY t.row_no) AS balance_out,
       count(*) - 1 AS dropped_rows, count(DISTINCT concat(t.currency_rk, '|', t.balance_out)) > 1 AS conflicting
FROM typed_ft_balance_f t WHERE has_key GROUP BY file_id, on_date, account_rk"""

RECONCILE_FEED_WITH_TARGET = f"""
WITH {current(BALANCES)},
pairs AS (
    SELECT on_date, s.account_rk IS NOT NULL AS held, c.account_rk IS NOT NULL AS sent,
           s.currency_rk IS NOT DISTINCT FROM c.currency_rk
           AND s.balance_out IS NOT DISTINCT FROM c.balance_out AS same,
           s.balance_out AS held_amount, c.balance_out AS sent_amount
    FROM ds_balance s FULL JOIN current_ft_balance_f c USING (on_date, account_rk))
SELECT on_date, count(*) FILTER (WHERE NOT held) AS only_in_feed, count(*) FILTER (WHERE NOT sent) AS only_in_target,
       count(*) FILTER (WHERE held AND sent AND same) AS equal_rows,
       count(*) FILTER (WHERE held AND sent AND NOT same) AS different_rows,
       {total("sent_amount")} AS feed_total, {total("held_amount")} AS target_total
FROM pairs GROUP BY on_date"""

EXPORT_BALANCES_CSV = """
SELECT DISTINCT on_date, 0::BIGINT AS line_no, ';ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT' AS line_text
FROM ds_balance
UNION ALL
SELECT on_date, row_number() OVER (PARTITION BY on_date ORDER BY account_rk) AS line_no,
       concat(line_no, ';', strftime(on_date, '%d.%m.%Y'), ';', account_rk, ';', currency_rk, ';', balance_out)
FROM ds_balance"""

# Covers every output column of `preflight_balance_uploads` except the ``reason`` text.
BALANCE_UPLOAD_STATUSES = f"""
WITH {UPLOADS},
balance_records AS (
    SELECT upload_id AS file_id, line_no AS row_no, len(fields) <> width AS ragged, {fields_by_name(BALANCES)}
    FROM upload_records WHERE table_name = 'ft_balance_f'),
{judged(BALANCES, "balance_records")}
SELECT upload_id, table_name,
       CASE WHEN list_sort(header_names) IS DISTINCT FROM {sorted(BALANCES.field_names)} THEN 'read_failed'
            WHEN bad_date OR ragged THEN 'read_failed' WHEN rejected THEN 'write_failed' ELSE 'loaded' END AS status,
       coalesce(f.rows_read, 0) AS rows_read, if(status = 'loaded', coalesce(key_count, 0), 0) AS rows_written
FROM (SELECT DISTINCT upload_id, table_name FROM upload_lines WHERE table_name = 'ft_balance_f')
LEFT JOIN (SELECT DISTINCT file_id AS upload_id, ragged FROM balance_records WHERE ragged) USING (upload_id)
LEFT JOIN upload_headers USING (upload_id, table_name) LEFT JOIN files_ft_balance_f f ON file_id = upload_id"""
