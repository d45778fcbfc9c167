"""Loads that quarantine invalid rows instead of rejecting entire files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerdock.feeds import LINEAGE_COLUMNS, Feed
from ledgerdock.functions.sql import named_columns
from ledgerdock.loading.staging import staged_rows
from ledgerdock.loading.verdicts import summarize_file_outcomes
from ledgerdock.operators.dedupe import dedupe_by_key
from ledgerdock.operators.lookup import lookup_join
from ledgerdock.operators.merge import get_merge_rule, union_all
from ledgerdock.scratch import materialize
from ledgerdock.sources.delivery import UNSPLIT_COLUMNS, Delivery
from ledgerdock.storage.audit import Attempt, append_audit
from ledgerdock.storage.tables import Table
from ledgerdock.storage.warehouse import LOGS, Warehouse

_LINE_KEY = list(LINEAGE_COLUMNS)


def quarantine_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the table that holds a feed's invalid lines in raw form, with their rejection ``reasons``.

    Lines of a malformed record are stored unparsed in ``line_text``, with the ``first_line`` of that record.
    """
    columns = {**feed.with_id_field().raw_columns, "reasons": "string"}
    return warehouse.table(
        Table,
        LOGS,
        f"{feed.name}_quarantine",
        columns,
        _LINE_KEY,
        bookkeeping=UNSPLIT_COLUMNS,
    )


def load_with_quarantine(warehouse: Warehouse, delivery: Delivery) -> DataFrame:
    """Upsert valid rows, quarantine invalid rows, and audit both counts per file.

    Rerunning the load adds no rows to the target or the quarantine table.

    Returns:
        One row per input line: ``file_id``, ``row_no``, its number of ``copies``, its ``outcome``
        (``inserted``, ``replaced``, ``superseded`` by another line, or ``quarantined``) and ``reasons``.
    """
    attempt, feed = Attempt(), delivery.feed
    target = warehouse.target(feed)
    with staged_rows(warehouse, delivery) as staged, warehouse.locked(feed.name):
        valid_rows = staged.filter("reasons IS NULL").drop("reasons")
        line_outcomes = materialize(
            _classify_lines(staged, valid_rows, target.read_rivals(valid_rows), feed)
        ).rows
        quarantine_table(warehouse, feed).append_new(
            _fetch_raw_lines(line_outcomes.filter("reasons IS NOT NULL"), delivery)
        )
        target.merge(valid_rows, get_merge_rule(feed))
    file_outcomes = summarize_file_outcomes(
        delivery,
        line_outcomes,
        summary="count_if(reasons IS NULL) || ' rows loaded, ' || count(reasons) || ' quarantined'",
        rows_read="sum(copies)",
        rows_written="count_if(reasons IS NULL)",
        rows_quarantined="count(reasons)",
    )
    append_audit(warehouse, file_outcomes, attempt)
    return line_outcomes


def _classify_lines(
    staged: DataFrame, valid_rows: DataFrame, existing: DataFrame, feed: Feed
) -> DataFrame:
    upsert_outcomes = (
        dedupe_by_key(valid_rows.select(*_LINE_KEY, *feed.key), feed.key)
        .join(
            existing.selectExpr(*feed.key, "true AS is_stored"), list(feed.key), "left"
        )
        .selectExpr(*_LINE_KEY, "if(is_stored, 'replaced', 'inserted') AS outcome")
    )
    copy_count = named_columns(copies="count(*)")
    valid_lines = (
        valid_rows.groupBy(*_LINE_KEY)
        .agg(*copy_count)
        .join(upsert_outcomes, _LINE_KEY, "left")
        .fillna("superseded", ["outcome"])
    )
    invalid_lines = (
        staged.filter("reasons IS NOT NULL")
        .groupBy(*_LINE_KEY, "reasons")
        .agg(*copy_count)
    )
    return union_all(
        [valid_lines, invalid_lines.selectExpr("*", "'quarantined' AS outcome")]
    )


def _fetch_raw_lines(invalid_lines: DataFrame, delivery: Delivery) -> DataFrame:
    """Fetch the raw text of lines flagged as invalid in staging, which is cheaper than revalidating all input."""
    raw = (
        delivery.rows.selectExpr("*", "string(row_no) AS id")
        if delivery.feed.keeps_row_number
        else delivery.rows
    )
    return lookup_join(
        raw,
        materialize(invalid_lines.select(*_LINE_KEY, "reasons")),
        _LINE_KEY,
        "inner",
    )
