"""Data profiling of raw text values across multiple feeds.

Each function takes a mapping from feed to raw rows. The rows are unpivoted into one long-format table,
so that all fields of all feeds share one scan and one aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from ledgerdock.feeds import Feed
from ledgerdock.functions.field_types import (
    DATE,
    Field,
    Text,
    is_day_first,
    matches_fully,
)
from ledgerdock.functions.sql import named_columns, string_literal
from ledgerdock.operators.dedupe import top_n_per_key
from ledgerdock.operators.merge import union_all
from ledgerdock.scratch import materialize

_FILE_KEY = ["table_name", "file_id"]
_ROW_NUMBERS_PER_PAGE = 1024


def profile_columns(raw_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return each field's maximum length and its missing, null-token, blank, exact distinct and truncated counts."""
    value_counts = (
        _unpivot_fields(raw_by_feed)
        .groupBy("table_name", "column_name", "text_limit", "text", "present")
        .count()
    )
    return value_counts.groupBy("table_name", "column_name").agg(
        *named_columns(
            row_count="sum(count)",
            missing_rows=_count_if_sql("NOT present"),
            token_rows=_count_if_sql("NOT present AND text != ''"),
            blank_rows=_count_if_sql("present AND rtrim(text) = ''"),
            distinct_values="count_if(present)",
            max_length="max(if(present, length(text), NULL))",
            cut_rows=_count_if_sql(
                "present AND length(text) > text_limit AND length(rtrim(text)) <= text_limit"
            ),
        )
    )


def detect_date_formats(raw_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count values by format per file and date field, including those a month-first parser would misread.

    Dates have low cardinality within a file, so values are counted first and each distinct one is parsed once.
    """
    date_values = _unpivot_fields(raw_by_feed, lambda field: field.type == DATE)
    value_counts = date_values.groupBy(
        *_FILE_KEY, "column_name", "text", "present"
    ).count()
    parsed_df = value_counts.selectExpr(
        "*",
        f"if(present AND {DATE.well_formed('text')}, {DATE.convert('text')}, NULL) AS value",
        f"{is_day_first('text')} AS day_first",
    )
    return parsed_df.groupBy(*_FILE_KEY, "column_name").agg(
        *named_columns(
            day_first_rows=_count_if_sql("value IS NOT NULL AND day_first"),
            iso_rows=_count_if_sql("value IS NOT NULL AND NOT day_first"),
            missing_rows=_count_if_sql("NOT present"),
            bad_rows=_count_if_sql("present AND value IS NULL"),
            ambiguous_rows=_count_if_sql(
                "day_first AND day(value) <= 12 AND day(value) != month(value)"
            ),
            min_date="min(value)",
            max_date="max(value)",
        )
    )


def infer_column_types(raw_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Report the inferred type per file and non-date field, and how many values would lose leading zeros."""
    type_rank_expr = f"""CASE WHEN NOT present THEN 2
                           WHEN NOT {matches_fully("text", "[+-]?[0-9]+(?:[.][0-9]+)?")} THEN 3
                           WHEN contains(text, '.') THEN 2
                           WHEN length(text) > 18 AND try_cast(text AS bigint) IS NULL THEN 3
                           ELSE 1 END"""
    field_stats = (
        _unpivot_fields(raw_by_feed, lambda field: field.type != DATE)
        .groupBy(*_FILE_KEY, "column_name")
        .agg(
            *named_columns(
                widest=f"max({type_rank_expr})",
                leading_zeros="count_if(text_limit IS NOT NULL AND text RLIKE '^0[0-9]')",
            )
        )
    )
    return field_stats.selectExpr(
        *_FILE_KEY,
        "column_name",
        "elt(widest, 'bigint', 'double', 'text') AS inferred_type",
        "if(widest = 3, 0, leading_zeros) AS zeros_lost",
    )


def get_first_rows(
    raw_by_feed: Mapping[Feed, DataFrame], num_rows: int = 5
) -> DataFrame:
    """Return the first ``num_rows`` distinct rows of each file as ``;``-delimited text.

    The pages containing them are identified from row numbers alone, so only those pages' text is shuffled.
    """

    def format_lines(feed: Feed, raw_df: DataFrame) -> DataFrame:
        concat_args = ", ".join(
            f"if({field.is_present}, {field.name}, '')" for field in feed.fields
        )
        return raw_df.selectExpr(
            f"{string_literal(feed.name)} AS table_name",
            "file_id",
            f"row_no div {_ROW_NUMBERS_PER_PAGE} AS page",
            "row_no",
            f"concat_ws(';', {concat_args}) AS row_text",
        )

    lines = union_all(
        format_lines(feed, raw_df) for feed, raw_df in raw_by_feed.items()
    )
    first_pages = materialize(
        top_n_per_key(
            lines.select(*_FILE_KEY, "page").distinct(),
            _FILE_KEY,
            "page",
            num_rows,
            "page_rank",
        )
    )
    candidates = (
        lines.join(first_pages.join_side, [*_FILE_KEY, "page"])
        .select(*lines.columns)
        .distinct()
    )
    return top_n_per_key(candidates, _FILE_KEY, "row_no", num_rows, "row_rank").select(
        *_FILE_KEY, "row_rank", "row_no", "row_text"
    )


def _unpivot_fields(
    raw_by_feed: Mapping[Feed, DataFrame],
    field_filter: Callable[[Field], bool] = lambda _: True,
) -> DataFrame:
    def build_stack_row(field: Field) -> str:
        limit = field.type.limit if isinstance(field.type, Text) else "int(NULL)"
        return f"'{field.name}', {field.name}, {field.is_present}, {limit}"

    def unpivot_feed(feed: Feed, raw_df: DataFrame) -> DataFrame:
        stack_rows = [
            build_stack_row(field) for field in feed.fields if field_filter(field)
        ]
        return raw_df.selectExpr(
            f"{string_literal(feed.name)} AS table_name",
            "file_id",
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (column_name, text, present, text_limit)",
        )

    return union_all(unpivot_feed(feed, raw_df) for feed, raw_df in raw_by_feed.items())


def _count_if_sql(condition: str) -> str:
    return f"sum(if({condition}, count, 0))"
