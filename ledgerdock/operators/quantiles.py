"""Approximate quantiles of amounts, returned as actual input values with full decimal precision."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerdock.functions.field_types import AMOUNT
from ledgerdock.functions.sql import named_columns
from ledgerdock.scratch import materialize

# A quantile's relative rank error is at most 1 / ACCURACY.
ACCURACY = 2000
_GRID_STEPS = 500
# A double holds 15 significant digits, so amounts below this bound round-trip to the cent.
_IS_EXACT = "abs(rough) < 1e13"


def amount_quantiles(
    df: DataFrame, group_col: str, amount_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the approximate quantile ``amount`` and exact ``value_count`` per group and ``percent_point``.

    Spark's quantile sketch merges across tasks, but stores doubles. A second pass runs only if a quantile is
    too large for double precision, and selects it from the amounts that round to the same double.
    """
    values_df = df.selectExpr(group_col, f"{amount_col} AS value").filter(
        "value IS NOT NULL"
    )
    fractions = ", ".join(f"{percentile}D / 100" for percentile in percentiles)
    stack_args = ", ".join(
        f"{percentile}, found[{index}]" for index, percentile in enumerate(percentiles)
    )
    estimates = materialize(
        values_df.groupBy(group_col)
        .agg(
            *named_columns(
                value_count="count(*)",
                found=f"percentile_approx(double(value), array({fractions}), {ACCURACY})",
            )
        )
        .selectExpr(
            group_col,
            f"stack({len(percentiles)}, {stack_args}) AS (percent_point, rough)",
            "value_count",
        )
    )
    key_cols = [group_col, "percent_point", "value_count"]
    exact_df = estimates.rows.filter(_IS_EXACT).selectExpr(
        *key_cols, f"CAST(rough AS {AMOUNT.stored_as}) AS amount"
    )
    if estimates.rows.filter(f"NOT {_IS_EXACT}").isEmpty():
        return exact_df
    return exact_df.union(
        _restore_precision(
            values_df.join(estimates.join_side.filter(f"NOT {_IS_EXACT}"), group_col),
            key_cols,
        )
    )


def _restore_precision(values_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Rank amounts that round to the same double by their offset from it, which is small enough to be exact."""
    base = "CAST(rough AS decimal(22,2))"
    grid = ", ".join(f"{step}D / {_GRID_STEPS}" for step in range(_GRID_STEPS + 1))
    residual = f"if(double(value) = rough, double(value - {base}), NULL)"
    ties_df = values_df.groupBy(*key_cols, "rough").agg(
        *named_columns(
            below="count_if(double(value) < rough)",
            tied="count_if(double(value) = rough)",
            distances=f"percentile_approx({residual}, array({grid}), {ACCURACY})",
        )
    )
    rank_fraction = (
        "least(greatest((value_count * percent_point / 100 - below) / tied, 0), 1)"
    )
    offset = f"CAST(distances[int({rank_fraction} * {_GRID_STEPS})] AS decimal(22,2))"
    return ties_df.selectExpr(
        *key_cols, f"CAST({base} + {offset} AS {AMOUNT.stored_as}) AS amount"
    )
