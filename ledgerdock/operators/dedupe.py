"""Deterministic deduplication by key, using an explicit sort order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Later files override earlier ones; within a file, the earliest line takes precedence. Rows with no
# source file, such as migrated history, rank below all delivered rows.
LATEST_DELIVERY_ORDER = "file_id DESC NULLS LAST, row_no"
FIRST_DELIVERY_ORDER = "file_id, row_no"


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order_by: str, n: int, rank_column: str
) -> DataFrame:
    """Return the first ``n`` rows per key in the SQL sort order ``order_by``, numbered in ``rank_column``.

    Spark also applies the limit before the shuffle, so even a heavily skewed key
    shuffles at most ``n`` rows per task.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order_by}) AS {rank_column}"
    return df.selectExpr("*", rank_expr).filter(f"{rank_column} <= {n}")


def dedupe_by_key(
    df: DataFrame, key: Sequence[str], order_by: str = LATEST_DELIVERY_ORDER
) -> DataFrame:
    """Keep the first row per key, with all its columns. Null key values are treated as equal."""
    return top_n_per_key(df, key, order_by, 1, "_rank").drop("_rank")
