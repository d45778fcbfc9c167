"""Pre-load validation of uploaded CSV files.

``uploads`` has one row per line: ``upload_id``, ``table_name``, ``line_no`` and ``line_text``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerdock.feeds import FEEDS, LINEAGE_COLUMNS, Feed
from ledgerdock.functions.sql import string_literal_list, string_literal
from ledgerdock.loading.verdicts import validate_files
from ledgerdock.operators.conform import cast_and_validate
from ledgerdock.scratch import materialize
from ledgerdock.sources import delimited
from ledgerdock.sources.csv_files import Dialect, parse_csv_lines
from ledgerdock.sources.text_files import Lines

_UPLOAD_KEY = ["upload_id", "table_name"]


def detect_header_drift(uploads: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Classify each upload's header against the feed schema as ``exact``, ``reordered`` or ``rejected``, with the reason."""
    when_clauses = " ".join(
        f"WHEN {string_literal(feed.name)} THEN array({string_literal_list(feed.field_names)})"
        for feed in feeds
    )
    headers = _extract_headers(
        delimited.parse_unquoted_records(_filter_by_feeds(uploads, feeds), _UPLOAD_KEY),
        _UPLOAD_KEY,
    )
    return headers.selectExpr(
        "*", f"CASE table_name {when_clauses} END AS declared"
    ).select(*_UPLOAD_KEY, *delimited.compare_header_names("declared"))


def find_field_count_mismatches(uploads: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return unquoted records whose field count differs from the header's. A load would pad or truncate them."""
    records = delimited.parse_unquoted_records(
        _filter_by_feeds(uploads, feeds), _UPLOAD_KEY
    )
    headers = materialize(_extract_headers(records, _UPLOAD_KEY).drop("names"))
    return (
        delimited.get_data_records(records, headers, _UPLOAD_KEY)
        .filter("array_size(fields) != width")
        .selectExpr(
            "upload_id",
            "line_no",
            "table_name",
            "width AS expected_fields",
            "array_size(fields) AS found_fields",
            "if(array_size(fields) < width, 'short', 'long') AS problem",
            "record_text",
        )
    )


def parse_quoted_fields(
    uploads: DataFrame, feed: Feed, field_names: Sequence[str]
) -> DataFrame:
    """Parse a feed's uploads as quoted CSV, returning each record's position, malformed flag and requested fields."""
    records = delimited.parse_quoted_records(
        _filter_by_feeds(uploads, [feed]), ["upload_id"]
    )
    headers = materialize(
        _extract_headers(records.rows, ["upload_id"]).select(
            "upload_id", "header_line", *delimited.get_field_positions(field_names)
        )
    )
    metadata_columns = ["upload_id", "line_no", "line_count", "malformed"]
    field_exprs = (
        f"if({feed.field(name).is_present}, {name}, NULL) AS {name}"
        for name in field_names
    )
    return delimited.extract_named_fields(
        records, headers, ["upload_id"], field_names
    ).selectExpr(*metadata_columns, *field_exprs)


def validate_uploads(uploads: DataFrame, feed: Feed, dialect: Dialect) -> DataFrame:
    """Dry-run the load of a feed's uploads, returning the ``status``, ``reason`` and row counts for each."""
    lines = _filter_by_feeds(uploads, [feed]).withColumnRenamed("upload_id", "file_id")
    delivery = parse_csv_lines(
        Lines(lines), feed, dialect, "uploads", csv_path="'upload ' || file_id"
    )
    typed_df = materialize(
        cast_and_validate(delivery.rows, delivery.feed).select(
            *LINEAGE_COLUMNS, *feed.key, "reasons"
        )
    ).rows
    return validate_files(delivery, typed_df).selectExpr(
        "file_id AS upload_id",
        "table_name",
        "status",
        "reason",
        "rows_read",
        "rows_written",
    )


def _extract_headers(records: DataFrame, upload_key: Sequence[str]) -> DataFrame:
    return delimited.parse_headers(
        delimited.get_header_candidates(records, upload_key), upload_key
    )


def _filter_by_feeds(uploads: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    return uploads.filter(
        f"table_name IN ({string_literal_list(feed.name for feed in feeds)})"
    )
