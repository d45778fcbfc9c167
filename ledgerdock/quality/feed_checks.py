"""Dry-run checks that report what a load would reject, drop or change."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ledgerdock.feeds import Feed
from ledgerdock.functions.accounting import total
from ledgerdock.functions.sql import key_text, named_columns, string_literal
from ledgerdock.operators.conform import (
    field_error_expr,
    has_key,
    is_valid,
    cast_and_validate,
)
from ledgerdock.operators.merge import join_snapshots, union_all


def summarize_rule_violations(raw_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count invalid lines per file, field and error, and report the first one's row number and raw value."""

    def unpivot_field_errors(feed: Feed, raw_df: DataFrame) -> DataFrame:
        stack_args = ", ".join(
            f"'{field.name}', {field_error_expr(feed, field)}, {field.name}"
            for field in feed.fields
        )
        return raw_df.filter(f"NOT {is_valid(feed)}").selectExpr(
            f"{string_literal(feed.name)} AS table_name",
            "file_id",
            "row_no",
            f"stack({len(feed.fields)}, {stack_args}) AS (column_name, fault, text)",
        )

    violations = union_all(
        unpivot_field_errors(feed, raw_df) for feed, raw_df in raw_by_feed.items()
    ).filter("fault IS NOT NULL")
    return (
        violations.distinct()
        .groupBy("table_name", "file_id", "column_name", "fault")
        .agg(
            *named_columns(
                bad_rows="count(*)",
                first_row_no="min(row_no)",
                first_value="min_by(text, row_no)",
            )
        )
    )


def find_duplicate_keys(raw_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return keys that are duplicated within a file, with their row and distinct line counts."""

    def find_feed_duplicates(feed: Feed, raw_df: DataFrame) -> DataFrame:
        distinct_lines_expr = (
            "1L" if feed.has_key_per_line else "count(DISTINCT row_no)"
        )
        return (
            _parse_rows_with_key(raw_df, feed)
            .groupBy("file_id", *feed.key)
            .agg(
                *named_columns(
                    row_count="count(*)",
                    distinct_lines=distinct_lines_expr,
                    first_row_no="min(row_no)",
                )
            )
            .filter("row_count > 1")
            .selectExpr(
                f"{string_literal(feed.name)} AS table_name",
                "file_id",
                f"{key_text(feed.key)} AS key_text",
                "row_count",
                "distinct_lines",
                "first_row_no",
            )
        )

    return union_all(
        find_feed_duplicates(feed, raw_df) for feed, raw_df in raw_by_feed.items()
    )


def kept_rows(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate to the first row per file and key, counting dropped rows and flagging conflicting values."""
    conflict_exprs = (
        f"(min({name}) < max({name}) OR count({name}) NOT IN (0, count(*)))"
        for name in feed.value_names
    )
    return (
        _parse_rows_with_key(raw_df, feed)
        .groupBy("file_id", *feed.key)
        .agg(
            *named_columns(
                row_no="min(row_no)",
                **{name: f"min_by({name}, row_no)" for name in feed.value_names},
                dropped_rows="count(*) - 1",
                conflicting=f"nvl({' OR '.join(conflict_exprs)}, false)",
            )
        )
    )


def compare_with_target(
    source_df: DataFrame, target_df: DataFrame, feed: Feed, amount_column: str
) -> DataFrame:
    """Reconcile source and target per key date: unmatched, equal and differing row counts, plus control totals."""
    return (
        join_snapshots(target_df, source_df, feed.key, feed.value_names)
        .groupBy(feed.key_date)
        .agg(
            *named_columns(
                only_in_feed="count_if(old IS NULL)",
                only_in_target="count_if(new IS NULL)",
                equal_rows="count_if(old = new)",
                different_rows="count_if(old != new)",
                feed_total=total(f"new.{amount_column}"),
                target_total=total(f"old.{amount_column}"),
            )
        )
    )


def _parse_rows_with_key(raw_df: DataFrame, feed: Feed) -> DataFrame:
    return cast_and_validate(raw_df, feed).filter(has_key(feed))
