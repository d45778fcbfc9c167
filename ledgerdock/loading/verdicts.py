"""File-level validation: determine which files in a delivery can be loaded before writing to any target."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerdock.feeds import LINEAGE_COLUMNS, Feed
from ledgerdock.functions.sql import key_text, named_columns, empty_dataframe
from ledgerdock.operators.conform import has_key, cast_and_validate
from ledgerdock.operators.lookup import lookup_join
from ledgerdock.operators.merge import union_all
from ledgerdock.scratch import materialize
from ledgerdock.session import map_concurrently
from ledgerdock.sources.delivery import FILE_COLUMNS, Delivery
from ledgerdock.storage.audit import LOADED, MISSING, READ_FAILED, WRITE_FAILED

_IS_UNPARSEABLE = "contains(reasons, ':bad_date') OR startswith(reasons, 'record:')"
_IS_FILE_MISSING = "rows_read IS NULL AND NOT arrived"
_FILE_ERROR = f"if({_IS_FILE_MISSING}, 'no file at ' || csv_path, file_fault)"


class Strictness(Enum):
    """Which validation errors cause a file to be rejected. Rejection always applies to the entire file."""

    KEPT_ROWS = "kept_rows"
    """An invalid date, number or key in any row, or any validation error in the first row for a key."""

    ALL_ROWS = "all_rows"
    """Any validation error in any row."""

    UNIQUE_KEYS = "unique_keys"
    """Any validation error in any row, or a duplicate key, even from copies of the same line."""


@dataclass(frozen=True)
class ValidationResult:
    """The result of validating a delivery.

    Attributes:
        verdicts: The materialized result of `validate_files`.
        accepted: The valid rows of the files that passed validation.
        key_count: The sum of those files' distinct key counts.
        rows_per_key: An upper bound on the number of accepted rows per key.
    """

    verdicts: DataFrame
    accepted: DataFrame
    key_count: int
    rows_per_key: int


def judge(
    delivery: Delivery, staged: DataFrame, strictness: Strictness
) -> ValidationResult:
    """Validate a staged delivery's files, materialize the results, and select the rows to load."""
    is_accepted = f"status = '{LOADED}'"
    file_results = materialize(
        validate_files(delivery, staged, strictness),
        key_count="nvl(sum(rows_written), 0)",
        rows_per_key=f"nvl(sum(if({is_accepted}, most_copies, 0)), 0)",
    )
    valid_rows = staged.filter("reasons IS NULL").drop("reasons")
    accepted = lookup_join(
        valid_rows,
        file_results.select("file_id", where=is_accepted),
        ["file_id"],
        "left_semi",
    )
    return ValidationResult(file_results.rows, accepted, **file_results.measures)


def validate_files(
    delivery: Delivery, staged: DataFrame, strictness: Strictness = Strictness.KEPT_ROWS
) -> DataFrame:
    """Return one validation result for each file that has rows or was expected.

    Args:
        staged: The delivery's typed rows with their ``reasons``. This DataFrame is scanned twice.

    Returns:
        ``table_name``, ``file_id``, ``csv_path``, ``status``, the rejection ``reason``,
        ``repeats_key`` (true if a duplicate key is the only error), ``most_copies`` (an upper bound on
        rows per key), ``rows_read``, and ``rows_written`` (the distinct key count if accepted, otherwise 0).
    """
    return _derive_file_statuses(
        _join_listed_files(
            _aggregate_validation_stats(staged, delivery.feed, strictness), delivery
        )
    )


def summarize_file_outcomes(
    delivery: Delivery, rows: DataFrame, summary: str, rows_read: str, **counts: str
) -> DataFrame:
    """Summarize each file's outcome for a load that skips invalid rows and accepts the rest.

    Args:
        summary: A SQL aggregate over a file's ``rows`` that produces a human-readable summary.
        rows_read: A SQL aggregate for the input row count.
        counts: SQL aggregates for additional count columns in the audit table.
    """
    file_stats = rows.groupBy("file_id").agg(
        *named_columns(summary=summary, rows_read=rows_read, **counts)
    )
    status = f"""CASE WHEN {_IS_FILE_MISSING} THEN '{MISSING}'
                      WHEN file_fault IS NOT NULL THEN '{READ_FAILED}'
                      ELSE '{LOADED}' END"""
    outcome_columns = named_columns(
        status=status, reason=f"nvl({_FILE_ERROR}, summary)"
    )
    return (
        _join_listed_files(file_stats, delivery)
        .select("*", *outcome_columns)
        .fillna(0, ["rows_read", *counts])
    )


def validate_expected_files(
    expected_files: DataFrame, raw_by_feed: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Like `validate_files`, but only for ``expected_files``, which may span multiple feeds."""

    def compute_feed_stats(feed: Feed) -> DataFrame:
        typed = cast_and_validate(raw_by_feed[feed], feed).select(
            *LINEAGE_COLUMNS, *feed.key, "reasons"
        )
        file_stats = _aggregate_validation_stats(
            materialize(typed).rows, feed, Strictness.KEPT_ROWS
        )
        return materialize(file_stats.withColumn("table_name", F.lit(feed.name))).rows

    file_stats = union_all(
        map_concurrently(
            expected_files.sparkSession, compute_feed_stats, list(raw_by_feed)
        )
    )
    listed_files = expected_files.selectExpr(
        "*", "arrived_at IS NOT NULL AS arrived", "string(NULL) AS file_fault"
    )
    return _derive_file_statuses(
        listed_files.join(file_stats, ["table_name", "file_id"], "left")
    )


def _join_listed_files(file_stats: DataFrame, delivery: Delivery) -> DataFrame:
    listed_files = (
        delivery.files
        if delivery.files is not None
        else empty_dataframe(file_stats.sparkSession, FILE_COLUMNS)
    )
    return file_stats.join(listed_files, "file_id", "full").withColumns(
        {
            "table_name": F.lit(delivery.feed.name),
            "csv_path": F.coalesce("csv_path", F.lit(delivery.path)),
        }
    )


def _derive_file_statuses(file_stats: DataFrame) -> DataFrame:
    status = f"""CASE WHEN {_IS_FILE_MISSING} THEN '{MISSING}'
                      WHEN file_fault IS NOT NULL OR unreadable THEN '{READ_FAILED}'
                      WHEN blamed_row IS NOT NULL OR repeated_key IS NOT NULL THEN '{WRITE_FAILED}'
                      ELSE '{LOADED}' END"""
    reason = f"""coalesce({_FILE_ERROR},
                          'row ' || blamed_row || ' has ' || reasons,
                          'key ' || repeated_key || ' occurs more than once')"""
    return file_stats.selectExpr("*", f"{status} AS status").selectExpr(
        "table_name",
        "file_id",
        "csv_path",
        "status",
        f"{reason} AS reason",
        "repeated_key IS NOT NULL AND blamed_row IS NULL AND file_fault IS NULL AS repeats_key",
        "most_copies",
        "coalesce(rows_read, 0) AS rows_read",
        f"if(status = '{LOADED}', coalesce(key_count, 0), 0) AS rows_written",
    )


def _aggregate_validation_stats(
    staged: DataFrame, feed: Feed, strictness: Strictness
) -> DataFrame:
    """Compute each file's counts, the row that caused its rejection, and a duplicate key if keys must be unique.

    Rows are pre-aggregated in small groups before grouping by file, so a very large file or heavily duplicated
    line does not cause skew. Only fixed-width values are aggregated, so both stages use hash aggregation.
    """
    if strictness is Strictness.UNIQUE_KEYS:
        partial_stats = _aggregate_by_key(staged, feed, strictness)
        duplicate_key = key_text(
            f"min_by({name}, if(row_count > 1, kept_row, NULL))" for name in feed.key
        )
    else:
        partial_stats = (
            _aggregate_by_line_block(staged)
            if feed.has_key_per_line
            else _aggregate_by_key(staged, feed, strictness)
        )
        duplicate_key = "''"
    file_stats = partial_stats.groupBy("file_id").agg(
        *named_columns(
            rows_read="sum(row_count)",
            key_count="sum(key_count)",
            most_copies="max(row_count - key_count + 1)",
            unreadable="min(unreadable_row) IS NOT NULL",
            blamed_row="nvl(min(unreadable_row), min(fatal_row))",
            repeated_key=f"nullif({duplicate_key}, '')",
        )
    )
    invalid_rows = staged.filter("reasons IS NOT NULL").selectExpr(
        "file_id", "row_no AS blamed_row", "reasons"
    )
    return file_stats.join(invalid_rows.distinct(), ["file_id", "blamed_row"], "left")


def _aggregate_by_key(
    staged: DataFrame, feed: Feed, strictness: Strictness
) -> DataFrame:
    first_invalid = _first_matching_row_no("reasons IS NOT NULL")
    first_hard_error = _first_matching_row_no(
        f"contains(reasons, ':bad_number') OR NOT {has_key(feed)}"
    )
    ignore_soft_errors = (
        f"{first_invalid} > min(row_no)"
        if strictness is Strictness.KEPT_ROWS
        else "false"
    )
    return staged.groupBy("file_id", *feed.key).agg(
        *named_columns(
            row_count="count(*)",
            key_count="1",
            kept_row="min(row_no)",
            unreadable_row=_first_matching_row_no(_IS_UNPARSEABLE),
            fatal_row=f"if({ignore_soft_errors}, {first_hard_error}, {first_invalid})",
        )
    )


def _aggregate_by_line_block(staged: DataFrame) -> DataFrame:
    """Aggregate a feed keyed by line, where every row is kept, counting distinct lines with one bitmap per 64 lines."""
    return staged.groupBy("file_id", F.shiftright("row_no", 6)).agg(
        *named_columns(
            row_count="count(*)",
            key_count="bit_count(bit_or(shiftleft(1L, int(row_no & 63))))",
            unreadable_row=_first_matching_row_no(_IS_UNPARSEABLE),
            fatal_row=_first_matching_row_no("reasons IS NOT NULL"),
        )
    )


def _first_matching_row_no(condition: str) -> str:
    return f"min(if({condition}, row_no, NULL))"
