"""Deterministic stratified sampling with an exact sample size per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerdock.functions.sql import named_columns, row_hash
from ledgerdock.scratch import materialize

ROWS_PER_BUCKET = 50_000


def sample_per_group(
    df: DataFrame,
    group_col: str,
    key_cols: Sequence[str],
    one_in: int,
    seed: int = 0,
    rows_per_lot: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Uniformly sample ``ceil(n / one_in)`` of each group's ``n`` rows, and add ``n`` as ``group_rows``.

    Hashes of the unique key ``key_cols`` assign a group's rows to buckets and order each bucket, so the sample
    does not depend on storage order. Buckets are consumed in order until the sample size is reached. Counting
    their rows first means that only the required buckets are shuffled, and that no task sorts more than one.
    """
    group_sizes = materialize(
        df.groupBy(group_col).agg(*named_columns(group_rows="count(*)"))
    )
    bucketed_df = df.join(group_sizes.join_side, group_col).selectExpr(
        "*",
        f"pmod({row_hash(key_cols, 2 * seed)}, group_rows div {rows_per_lot} + 1) AS _lot",
    )
    sample_size = f"(group_rows + {one_in - 1}) div {one_in}"
    preceding_count = (
        f"sum(count) OVER (PARTITION BY {group_col} ORDER BY _lot) - count"
    )
    bucket_counts_df = bucketed_df.groupBy(group_col, "group_rows", "_lot").count()
    bucket_quotas = materialize(
        bucket_counts_df.selectExpr(
            group_col, "_lot", f"{sample_size} - ({preceding_count}) AS _take"
        ).filter("_take > 0")
    )

    order_by = ", ".join([row_hash(key_cols, 2 * seed + 1), *key_cols])
    return (
        bucketed_df.join(bucket_quotas.join_side, [group_col, "_lot"])
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {group_col}, _lot ORDER BY {order_by}) AS _rank",
        )
        .filter("_rank <= _take")
        .select(*df.columns, "group_rows")
    )
