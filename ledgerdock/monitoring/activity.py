"""Approximate account activity metrics, using bounded-size sketches that can be merged across tasks and days."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerdock.functions.sql import named_columns

# 2^14 registers: at most 16 KiB per day, with a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# Keeps the error of each estimated count below 0.1% of the total row count.
MAX_TRACKED_ACCOUNTS = 3000
# Midpoint between accounts that are clearly hot (1% of rows) and those that clearly are not (0.5%).
HOT_ACCOUNT_MIN_SHARE = 0.0075

_SIDES = ("debet", "credit")
# Merge sketches in groups first to limit fan-in, so no single task receives one from every upstream task.
_TASK_GROUP = "spark_partition_id() div 1000"


def build_daily_sketches(postings: DataFrame) -> DataFrame:
    """Return each date's ``postings`` count and a HyperLogLog sketch of its debit and credit ``accounts``."""
    sketch_exprs = ", ".join(
        f"hll_sketch_agg({side}_account_rk, {DISTINCT_SKETCH_BITS})" for side in _SIDES
    )
    return (
        postings.groupBy("oper_date", *named_columns(task_group=_TASK_GROUP))
        .agg(*named_columns(postings="count(*)", accounts=f"hll_union({sketch_exprs})"))
        .groupBy("oper_date")
        .agg(
            *named_columns(postings="sum(postings)", accounts="hll_union_agg(accounts)")
        )
    )


def active_accounts(sketches: DataFrame) -> DataFrame:
    """Roll up `build_daily_sketches` into posting counts and estimated distinct accounts by day, month and overall."""
    period_expr = "explode(array(string(oper_date), date_format(oper_date, 'yyyy-MM'), 'all')) AS period_name"
    return (
        sketches.selectExpr(period_expr, "postings", "accounts")
        .groupBy("period_name")
        .agg(
            *named_columns(
                postings="sum(postings)",
                active_accounts="hll_sketch_estimate(hll_union_agg(accounts))",
            )
        )
    )


def find_hot_accounts(
    postings: DataFrame, min_share: float = HOT_ACCOUNT_MIN_SHARE
) -> DataFrame:
    """Estimate in a single pass which accounts appear in at least ``min_share`` of all postings on a given side."""
    top_k = int(1 / min_share) + 1
    sketch_exprs = {
        side: f"approx_top_k_accumulate({side}_account_rk, {MAX_TRACKED_ACCOUNTS})"
        for side in _SIDES
    }
    top_k_exprs = {
        side: f"approx_top_k_estimate(approx_top_k_combine({side}, {MAX_TRACKED_ACCOUNTS}), {top_k})"
        for side in _SIDES
    }
    return (
        postings.groupBy(*named_columns(task_group=_TASK_GROUP))
        .agg(*named_columns(row_count="count(*)", **sketch_exprs))
        .groupBy(*named_columns(has_rows="row_count > 0"))
        .agg(*named_columns(total_rows="sum(row_count)", **top_k_exprs))
        .selectExpr(
            "total_rows", "stack(2, 'debet', debet, 'credit', credit) AS (side, top)"
        )
        .selectExpr("side", "inline(top) AS (account_rk, estimated_rows)", "total_rows")
        .filter(f"estimated_rows >= {min_share} * total_rows")
    )
