"""Running totals and row numbers over groups that are too large for one task.

A plain window function sorts a whole group in one task. These operators split each group into consecutive
chunks that are processed independently, exchanging only one summary row per chunk.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerdock.functions.sql import PRECEDING_ROWS, named_columns
from ledgerdock.scratch import Materialized, materialize

CHUNK_SIZE = 65_536

# monotonically_increasing_id() stores the row index within a partition in this many low bits.
_PARTITION_SHIFT = 33


def with_preceding_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    position_col: str,
    *,
    sums: dict[str, str] | None = None,
    maxima: dict[str, str] | None = None,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Add sums and maxima over the rows that precede each row in its group.

    Args:
        df: The input DataFrame, which is read twice.
        group_cols: Grouping columns, which must not contain nulls.
        position_col: An integer column that orders a group and is unique within it.
        sums: Output column names mapped to the expressions to sum; 0 for a group's first row.
        maxima: Output column names mapped to the expressions to take the maximum of; null for a group's first row.
        chunk_size: The number of consecutive positions that are sorted together.
    """
    sums, maxima = sums or {}, maxima or {}
    aggregates = {name: ("sum", expr) for name, expr in sums.items()}
    aggregates |= {name: ("max", expr) for name, expr in maxima.items()}
    chunk_key = [*group_cols, "_chunk"]
    chunk_window = (
        f"OVER (PARTITION BY {', '.join(group_cols)} ORDER BY _chunk {PRECEDING_ROWS})"
    )
    row_window = f"OVER (PARTITION BY {', '.join(chunk_key)} ORDER BY {position_col} {PRECEDING_ROWS})"

    chunked_df = df.selectExpr("*", f"{position_col} div {chunk_size} AS _chunk")
    preceding_chunks_df = (
        chunked_df.groupBy(*chunk_key)
        .agg(
            *named_columns(
                **{
                    name: f"{agg_func}({expr})"
                    for name, (agg_func, expr) in aggregates.items()
                }
            )
        )
        .selectExpr(
            *chunk_key,
            *(
                f"{agg_func}({name}) {chunk_window} AS _{name}"
                for name, (agg_func, _) in aggregates.items()
            ),
        )
    )
    return chunked_df.join(preceding_chunks_df, chunk_key).selectExpr(
        *df.columns,
        *(
            f"nvl(_{name}, 0) + nvl(sum({expr}) {row_window}, 0) AS {name}"
            for name, expr in sums.items()
        ),
        *(
            f"greatest(_{name}, max({expr}) {row_window}) AS {name}"
            for name, expr in maxima.items()
        ),
    )


def with_sort_position(
    df: DataFrame, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a unique integer that increases in ``order_cols`` order and may have gaps.

    A sort samples the data to choose its partition bounds, so the result is materialized to keep the values stable.
    """
    return materialize(
        df.orderBy(*order_cols).withColumn(output_col, F.monotonically_increasing_id())
    ).rows


def with_running_sum(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], **sums: str
) -> DataFrame:
    """Like `with_preceding_aggregates`, for any ordering. Chunks use an added sort ``position`` to avoid skew."""
    return with_preceding_aggregates(
        with_sort_position(df, [*group_cols, *order_cols], "position"),
        group_cols,
        "position",
        sums=sums,
    )


def with_global_row_numbers(
    df: DataFrame, order_cols: Sequence[str], output_col: str, first: int = 1
) -> DataFrame:
    """Add consecutive row numbers in ``order_cols`` order. Only one count per sorted partition is collected."""
    indexed_df = with_sort_position(df, order_cols, "_position").selectExpr(
        *df.columns,
        f"CAST(shiftright(_position, {_PARTITION_SHIFT}) AS int) AS _partition",
        f"_position & {2**_PARTITION_SHIFT - 1} AS _index",
    )
    row_counts = dict(indexed_df.groupBy("_partition").count().collect())
    offsets = accumulate(
        (
            row_counts.get(partition, 0)
            for partition in range(max(row_counts, default=0))
        ),
        initial=first,
    )
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_partition]"
    return indexed_df.selectExpr(*df.columns, f"{offset_expr} + _index AS {output_col}")


def with_group_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Number each group's rows from 1 in ``order_cols`` order. A global sort spreads large groups across tasks."""
    sorted_df = with_sort_position(df, [*group_cols, *order_cols], output_col)
    indexed_df = sorted_df.selectExpr(
        "*", f"shiftright({output_col}, {_PARTITION_SHIFT}) AS _partition"
    )
    offsets_df = compute_segment_offsets(
        indexed_df, group_cols, ["_partition"], output_col
    ).join_side
    return indexed_df.join(offsets_df, [*group_cols, "_partition"]).selectExpr(
        *df.columns, f"{output_col} + _shift AS {output_col}"
    )


def compute_segment_offsets(
    df: DataFrame,
    group_cols: Sequence[str],
    segment_cols: Sequence[str],
    counter_col: str,
    **aggregates: str,
) -> Materialized:
    """Compute the ``_shift`` that turns each segment's consecutive counter into a 1-based row number in its group.

    Args:
        df: A materialized DataFrame, so that the counter is unchanged when it is joined with the result.
        segment_cols: The columns that identify and order the segments within a group.
        aggregates: Additional output columns, as SQL aggregates over a segment.
    """
    cumulative_window = f"OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {', '.join(segment_cols)})"
    return materialize(
        df.groupBy(*group_cols, *segment_cols)
        .agg(
            *named_columns(
                _lowest=f"min({counter_col})", _size="count(*)", **aggregates
            )
        )
        .selectExpr(
            *group_cols,
            *segment_cols,
            *aggregates,
            f"sum(_size) {cumulative_window} - _size + 1 - _lowest AS _shift",
        )
    )


def share_number(df: DataFrame, column: str, num_buckets: int) -> str:
    """Return a SQL expression for the 0-based approximate quantile bucket of a numeric column."""
    bounds = df.approxQuantile(
        column, [bucket / num_buckets for bucket in range(1, num_buckets)], 0.01
    )
    bucket_expr = " + ".join(f"if({column} > {bound!r}D, 1, 0)" for bound in bounds)
    return f"({bucket_expr or 0})"
