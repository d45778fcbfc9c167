"""Feed rules in DuckDB SQL, as common table expressions (CTEs) shared by the ``*_sql`` modules.

They share only the field declarations with the Spark code, and favor readability over performance.
"""

from __future__ import annotations

from collections.abc import Callable

from ledgerdock.feeds import EXCHANGE_RATES, FEEDS, Feed
from ledgerdock.functions.field_types import Date, Field, FixedPoint, Integer


def missing(field: Field, raw_expr: str | None = None) -> str:
    """Build a predicate for whether ``raw_expr`` (by default the field's column) is null, empty or a null token."""
    null_tokens = ", ".join(f"'{token}'" for token in field.null_tokens)
    return f"(coalesce({raw_expr or field.name}, '') IN ('', {null_tokens}))"


def _typed_value_sql(field: Field) -> str:
    raw_col = f"{field.name}_text"
    field_type = field.type
    if isinstance(field_type, Date):
        parsed_date = f"try_strptime({raw_col}, ['%d.%m.%Y', '%Y-%m-%d'])::DATE"
        format_rule = (
            rf"regexp_full_match({raw_col}, '\d\d\.\d\d\.\d{{4}}|\d{{4}}-\d\d-\d\d')"
        )
        return f"CASE WHEN {format_rule} AND year({parsed_date}) BETWEEN 1678 AND 2261 THEN {parsed_date} END"
    if isinstance(field_type, Integer):
        return rf"CASE WHEN regexp_full_match({raw_col}, '[+-]?\d+') THEN try_cast({raw_col} AS INT)::{field_type.stored_as} END"
    if isinstance(field_type, FixedPoint):
        format_rule = rf"[+-]?\d{{1,{field_type.precision - field_type.scale}}}(\.\d{{1,{field_type.scale}}})?"
        return f"CASE WHEN regexp_full_match({raw_col}, '{format_rule}') THEN try_cast({raw_col} AS {field_type.stored_as}) END"
    within_limit = f"regexp_full_match(substr({raw_col}, {field_type.limit + 1}), ' *')"
    return f"CASE WHEN NOT {missing(field, raw_col)} AND {within_limit} THEN substr({raw_col}, 1, {field_type.limit}) END"


def _fault(feed: Feed, field: Field) -> str:
    raw_col = f"{field.name}_text"
    invalid_error = {
        Date: "'bad_date'",
        Integer: rf"if(regexp_full_match({raw_col}, '[+-]?\d+'), 'int_range', 'bad_number')",
        FixedPoint: "'bad_number'",
    }.get(type(field.type), "'too_long'")
    missing_error = f"CASE WHEN {field.name in feed.key} THEN 'null_key' WHEN {field.required} THEN 'null_required' END"
    return f"CASE WHEN {missing(field, raw_col)} THEN {missing_error} WHEN {field.name} IS NULL THEN {invalid_error} END"


def typed(feed: Feed, source: str | None = None) -> str:
    """Build ``typed_<feed>``: parsed fields with ``_text`` and ``_fault``, plus ``reasons``, ``valid``, ``has_key``."""
    row_id = "row_no AS id," if feed.keeps_row_number else ""
    raw_cols = ", ".join(f"{name} AS {name}_text" for name in feed.field_names)
    typed_cols = ", ".join(
        f"{_typed_value_sql(field)} AS {field.name}" for field in feed.fields
    )
    error_cols = ", ".join(
        f"{_fault(feed, field)} AS {field.name}_fault" for field in feed.fields
    )
    reasons = ", ".join(f"'{name}:' || {name}_fault" for name in feed.field_names)
    has_key = " AND ".join(f"{name} IS NOT NULL" for name in feed.key)
    return f"""typed_{feed.name} AS (
        SELECT *, nullif(concat_ws(',', {reasons}), '') AS reasons, reasons IS NULL AS valid, {has_key} AS has_key
        FROM (SELECT *, {error_cols}
              FROM (SELECT *, {typed_cols}
                    FROM (SELECT file_id, row_no, {row_id} {raw_cols} FROM {source or feed.name}))))"""


def current(feed: Feed, source: str | None = None) -> str:
    """Build the `typed` CTE and ``current_<feed>``, one valid row per key: latest file first, then earliest line."""
    return f"""{typed(feed, source)}, current_{feed.name} AS (
        SELECT DISTINCT ON ({", ".join(feed.key)}) file_id, row_no, {", ".join(feed.columns)}
        FROM typed_{feed.name} WHERE valid ORDER BY file_id DESC, row_no)"""


def judged(feed: Feed, source: str | None = None) -> str:
    """Build the `typed` CTE, ``kept_<feed>`` (first row per file and key) and ``files_<feed>`` (validation results)."""
    name = feed.name
    return f"""{typed(feed, source)},
    kept_{name} AS (SELECT DISTINCT ON (file_id, {", ".join(feed.key)}) * FROM typed_{name} ORDER BY row_no),
    files_{name} AS (
        SELECT file_id, rows_read, key_count, bad_date, any_invalid, rows_read > key_count AS any_duplicate,
               bad_date OR bad_number_or_key OR kept_invalid AS rejected
        FROM (SELECT file_id, count(*) AS rows_read, bool_or(NOT valid) AS any_invalid,
                     bool_or(coalesce(reasons, '') LIKE '%:bad_date%') AS bad_date,
                     bool_or(coalesce(reasons, '') LIKE '%:bad_number%' OR NOT has_key) AS bad_number_or_key
              FROM typed_{name} GROUP BY file_id)
        JOIN (SELECT file_id, count(*) AS key_count, bool_or(NOT valid) AS kept_invalid
              FROM kept_{name} GROUP BY file_id) USING (file_id))"""


def upsert_sql(feed: Feed, history: str | None, batch: str) -> str:
    """Build a query for the target table after upserting ``batch`` (one row per file and key) in file order."""
    columns = ", ".join(feed.columns)
    key_cols = ", ".join(feed.key)
    latest = f"(SELECT DISTINCT ON ({key_cols}) {columns} FROM {batch} ORDER BY file_id DESC)"
    if history is None:
        return f"SELECT * FROM {latest}"
    return f"SELECT * FROM {latest} UNION ALL SELECT {columns} FROM {history} ANTI JOIN {latest} USING ({key_cols})"


def fields_by_name(feed: Feed) -> str:
    """Build a select list that extracts each feed field from ``fields`` by its position in ``header_names``."""
    return ", ".join(
        f"fields[list_position(header_names, '{name}') + 1] AS {name}"
        for name in feed.field_names
    )


def ctes_for_all_feeds(build_cte: Callable[[Feed], str]) -> str:
    """Build the CTEs for every feed as a comma-separated list."""
    return ", ".join(build_cte(feed) for feed in FEEDS)


def union_all_feeds(build_query: Callable[[Feed], str]) -> str:
    """Build a query for every feed and combine them with UNION ALL."""
    return " UNION ALL ".join(f"({build_query(feed)})" for feed in FEEDS)


def cells_cte() -> str:
    """Build the `typed` CTEs for all feeds and ``cells``, which unpivots them to one row per field value."""

    def build_cell_struct(field: Field) -> str:
        name = field.name
        return f"""{{column_name: '{name}', raw: {name}_text, fault: {name}_fault,
                     missing: {missing(field, f"{name}_text")}, is_date: {isinstance(field.type, Date)},
                     day: {name if isinstance(field.type, Date) else "NULL"}::DATE,
                     text_limit: {getattr(field.type, "limit", "NULL")}::INT}}"""

    def build_unpivot_query(feed: Feed) -> str:
        structs = ", ".join(build_cell_struct(field) for field in feed.fields)
        return f"""SELECT '{feed.name}' AS table_name, file_id, row_no, unnest([{structs}], recursive := true)
                   FROM typed_{feed.name}"""

    return f"{ctes_for_all_feeds(typed)}, cells AS ({union_all_feeds(build_unpivot_query)})"


def in_force(
    table: str,
    condition: str,
    as_of_date: str,
    period_cols: str = "data_actual_date, data_actual_end_date",
) -> str:
    """Build a lateral subquery for the latest version ``v`` that meets ``condition`` and is valid on ``as_of_date``."""
    start_col, end_col = period_cols.split(", ")
    return f"""LATERAL (SELECT * FROM {table} v
                        WHERE {condition} AND v.{start_col} <= {as_of_date} AND (v.{end_col} IS NULL OR {as_of_date} <= v.{end_col})
                        ORDER BY v.{start_col} DESC LIMIT 1)"""


def rate(currency: str, as_of_date: str) -> str:
    """Build a scalar subquery for a currency's exchange rate on ``as_of_date``. Requires the `RATES` CTEs."""
    return f"""(SELECT r.reduced_cource FROM current_md_exchange_rate_d r
                WHERE r.currency_rk = {currency} AND r.reduced_cource IS NOT NULL AND r.data_actual_date <= {as_of_date}
                  AND (r.data_actual_end_date IS NULL OR {as_of_date} <= r.data_actual_end_date)
                ORDER BY r.data_actual_date DESC, r.file_id DESC, r.row_no LIMIT 1)"""


def ledger_account_sql(account_number: str) -> str:
    """Build an expression that extracts the ledger account (the first five digits) from an account number."""
    return rf"try_cast(regexp_extract({account_number}, '^\d{{5}}') AS INT)"


def total(amount: str, where: str = "true") -> str:
    """Build a filtered sum that defaults to zero instead of null."""
    return f"coalesce(sum({amount}) FILTER (WHERE {where}), 0)::DECIMAL(38,2)"


RATES = current(EXCHANGE_RATES)

UPLOADS = r"""upload_texts AS (
        SELECT upload_id, table_name, line_no, regexp_replace(line_text, '\r$', '') AS content,
               string_split(content, ';') AS fields
        FROM upload_lines),
    upload_headers AS (
        SELECT DISTINCT ON (upload_id, table_name) upload_id, table_name, line_no AS header_line,
               len(fields) AS width, [lower(f) FOR f IN fields[2:]] AS header_names
        FROM upload_texts WHERE content <> '' ORDER BY line_no),
    upload_records AS (
        SELECT * FROM upload_texts JOIN upload_headers USING (upload_id, table_name)
        WHERE content <> '' AND line_no > header_line)"""

CHART_RECORDS = f"""{UPLOADS},
quoted AS (
    SELECT *, sum(len(regexp_extract_all(content, '"'))) OVER (PARTITION BY upload_id ORDER BY line_no) % 2 = 0 AS ends
    FROM upload_texts WHERE table_name = 'md_ledger_account_s'),
numbered AS (
    SELECT *, sum(ends::INT) OVER (PARTITION BY upload_id ORDER BY line_no) - ends::INT AS record_no FROM quoted),
joined AS (
    SELECT upload_id, min(line_no) AS line_no, count(*)::INT AS line_count,
           string_agg(content, chr(10) ORDER BY line_no) AS record
    FROM numbered GROUP BY upload_id, record_no HAVING record <> ''),
chart_records AS (
    SELECT *, NOT regexp_full_match(record || ';', '(("([^"]|"")*"|[^";]*);)*') AS malformed,
           [if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(record || ';', '("(?:[^"]|"")*"|[^";]*);', 1)] AS fields
    FROM joined)"""

_LENIENT_FIELD = r'(?:"(?:[^"]|"")*")?(?:[^";\n][^;\n]*)?'
_LENIENT_RECORD = rf"{_LENIENT_FIELD}(?:;{_LENIENT_FIELD})*\n"
_QUOTED_AND_REST = r'(?s)^(?:"((?:[^"]|"")*)")?(.*)'

# A quote opens a quoted value only at the start of a field. An upload with an unclosed quote yields no records.
LENIENT_RECORDS = f"""{UPLOADS},
whole_uploads AS (
    SELECT upload_id, table_name, string_agg(content || chr(10), '' ORDER BY line_no) AS content
    FROM upload_texts GROUP BY upload_id, table_name),
lenient_records AS (
    SELECT upload_id, table_name, record_no,
           [replace(regexp_extract(f, '{_QUOTED_AND_REST}', 1), '""', '"') || regexp_extract(f, '{_QUOTED_AND_REST}', 2)
            FOR f IN regexp_extract_all(record, '({_LENIENT_FIELD})[;\\n]', 1)] AS fields
    FROM (SELECT upload_id, table_name, unnest(records) AS record, generate_subscripts(records, 1) AS record_no
          FROM (SELECT *, regexp_extract_all(content, '{_LENIENT_RECORD}') AS records
                FROM whole_uploads WHERE regexp_full_match(content, '(?:{_LENIENT_RECORD})*')))
    WHERE record <> chr(10)),
lenient_headers AS (
    SELECT DISTINCT ON (upload_id, table_name) upload_id, table_name, record_no AS header_no,
           [lower(f) FOR f IN fields[2:]] AS header_names
    FROM lenient_records ORDER BY record_no)"""
