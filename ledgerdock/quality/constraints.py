"""Validate stored rows against the constraints declared by their feed.

Parquet does not enforce constraints, so rows that bypassed the load jobs, such as migrated history,
may violate rules that a database would have enforced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerdock.feeds import Feed
from ledgerdock.functions.field_types import Integer, Text
from ledgerdock.functions.sql import named_columns, string_literal


def count_constraint_violations(target: DataFrame, feed: Feed) -> DataFrame:
    """Return ``bad_rows`` and ``checked_rows`` counts for each ``rule`` and column of a target table.

    When several rows share a key, all but one count as ``duplicate_key``.
    """
    conditions = _build_violation_conditions(feed)
    counts_sql = ", ".join(
        f"struct('{column}', '{rule}', count_if({condition}))"
        for (column, rule), condition in conditions.items()
    )
    row_violations = target.agg(
        *named_columns(rules=f"array({counts_sql})", checked_rows="count(*)")
    ).selectExpr("inline(rules) AS (column_name, rule, bad_rows)", "checked_rows")
    key_violations = (
        target.groupBy(*feed.key)
        .count()
        .agg(
            *named_columns(
                column_name=string_literal(",".join(feed.key)),
                rule="'duplicate_key'",
                bad_rows="nvl(sum(count - 1), 0)",
                checked_rows="nvl(sum(count), 0)",
            )
        )
    )
    return row_violations.unionByName(key_violations).selectExpr(
        f"{string_literal(feed.name)} AS table_name", "*"
    )


def _build_violation_conditions(feed: Feed) -> dict[tuple[str, str], str]:
    """Map each row-level (column, rule) pair to the SQL condition that detects a violation."""
    conditions = {(name, "null_key"): f"{name} IS NULL" for name in feed.key}
    for field in feed.fields:
        if field.required:
            conditions[field.name, "null_required"] = f"{field.name} IS NULL"
        if isinstance(field.type, Text):
            conditions[field.name, "too_long"] = (
                f"length({field.name}) > {field.type.limit}"
            )
        if isinstance(field.type, Integer):
            conditions[field.name, "int_range"] = (
                f"NOT try_cast({field.name} AS int) <=> {field.name}"
            )
    return conditions
