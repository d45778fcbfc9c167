"""Type casting and validation of raw text against a feed's schema.

Inputs are raw rows: ``file_id``, ``row_no`` and the feed's fields as strings. Except for
`get_latest_valid_rows`, these functions need no shuffle and also support streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerdock.feeds import LINEAGE_COLUMNS, Feed
from ledgerdock.functions.field_types import Field
from ledgerdock.operators.dedupe import LATEST_DELIVERY_ORDER, dedupe_by_key

# Optional raw column with the reason a source could not parse a record into fields. If set, the row is invalid.
RECORD_ERROR_COLUMN = "record_fault"


def cast_and_validate(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Cast every row to the feed's types, using null for missing or invalid fields.

    ``reasons`` lists a row's errors as comma-separated ``column:error`` pairs; it is null for a valid row.
    """
    parsed = raw_df.selectExpr(
        "*", *(f"{field.value} AS _{field.name}" for field in feed.fields)
    )
    error_exprs = {
        field.name: _fault(feed, field, f"_{field.name} IS NOT NULL")
        for field in feed.fields
    }
    value_exprs = (f"_{name} AS {name}" for name in feed.field_names)
    return _with_error_reasons(parsed, error_exprs).selectExpr(
        *_lineage_exprs(feed), *value_exprs, "reasons"
    )


def get_valid_rows(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the rows that pass validation, cast to the feed's types."""

    def cast_validated_field(field: Field) -> str:
        converted = field.type.convert(field.name)
        return (
            converted
            if _is_mandatory(feed, field)
            else f"if({field.is_present}, {converted}, NULL)"
        )

    value_exprs = (
        f"{cast_validated_field(field)} AS {field.name}" for field in feed.fields
    )
    return raw_df.filter(_is_valid_record(raw_df, feed)).selectExpr(
        *_lineage_exprs(feed), *value_exprs
    )


def get_invalid_rows(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the rows that fail validation, with their raw values and error ``reasons``."""
    error_exprs = {field.name: field_error_expr(feed, field) for field in feed.fields}
    return _with_error_reasons(
        raw_df.filter(f"NOT {_is_valid_record(raw_df, feed)}"), error_exprs
    )


def get_latest_valid_rows(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return one valid row per key, preferring the latest file and then the earliest line within it."""
    return dedupe_by_key(get_valid_rows(raw_df, feed), feed.key, LATEST_DELIVERY_ORDER)


def is_valid(feed: Feed) -> str:
    """Return a SQL predicate that checks all fields of a raw row are valid. It never evaluates to null."""

    def is_valid_field(field: Field) -> str:
        nullable = "false" if _is_mandatory(feed, field) else "true"
        return f"if({field.is_present}, {field.type.accepts(field.name)}, {nullable})"

    return f"({' AND '.join(is_valid_field(field) for field in feed.fields)})"


def has_key(feed: Feed) -> str:
    """Return a SQL predicate that checks all key fields of a typed row are present and valid."""
    return f"({' AND '.join(f'{name} IS NOT NULL' for name in feed.key)})"


def field_error_expr(feed: Feed, field: Field) -> str:
    """Return a SQL expression over raw rows that gives the field's error code, or null if it is valid."""
    return _fault(
        feed, field, f"{field.is_present} AND {field.type.accepts(field.name)}"
    )


def _fault(feed: Feed, field: Field, has_value: str) -> str:
    if field.name in feed.key:
        missing_error = "'null_key'"
    else:
        missing_error = "'null_required'" if field.required else "NULL"
    return (
        f"CASE WHEN {has_value} THEN NULL "
        f"WHEN {field.is_present} THEN {field.type.fault(field.name)} ELSE {missing_error} END"
    )


def _with_error_reasons(df: DataFrame, error_exprs: dict[str, str]) -> DataFrame:
    """Add ``reasons`` via a temporary column; inlining it twice makes the generated code too large for the JIT."""
    field_errors = ", ".join(
        f"'{name}:' || {error}" for name, error in error_exprs.items()
    )
    record_error = (
        f"'record:' || {RECORD_ERROR_COLUMN}"
        if RECORD_ERROR_COLUMN in df.columns
        else "NULL"
    )
    with_reasons = df.selectExpr(
        "*", f"coalesce({record_error}, concat_ws(',', {field_errors})) AS _reasons"
    )
    return with_reasons.selectExpr(*df.columns, "nullif(_reasons, '') AS reasons")


def _is_valid_record(raw_df: DataFrame, feed: Feed) -> str:
    return (
        f"({RECORD_ERROR_COLUMN} IS NULL AND {is_valid(feed)})"
        if RECORD_ERROR_COLUMN in raw_df.columns
        else is_valid(feed)
    )


def _is_mandatory(feed: Feed, field: Field) -> bool:
    return field.required or field.name in feed.key


def _lineage_exprs(feed: Feed) -> list[str]:
    return (
        [*LINEAGE_COLUMNS, "row_no AS id"]
        if feed.keeps_row_number
        else list(LINEAGE_COLUMNS)
    )
