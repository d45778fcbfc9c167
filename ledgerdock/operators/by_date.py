"""Row counts by date, and balanced repartitioning based on those counts."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerdock.functions.sql import date_in_predicate, row_hash
from ledgerdock.limits import ROWS_PER_TASK
from ledgerdock.scratch import Materialized, materialize

# Even a small batch uses up to this many tasks, because each task writes its dates sequentially.
MAX_TASKS_FOR_FEW_ROWS = 32
# Opening a file costs about as much as writing one slice, so dates are never split more finely than that.
SLICES_PER_TASK = 200

TASK_COLUMN = "_task"


def count_by_date(df: DataFrame, date_column: str) -> dict[date, int]:
    """Collect the row count for each date. The date range bounds the result size."""
    return dict(df.groupBy(date_column).count().collect())


def materialize_with_date_predicate(
    batch: DataFrame, date_column: str
) -> tuple[Materialized, str]:
    """Materialize a batch and return it with a predicate that prunes history scans to the batch's dates."""
    materialized = materialize(batch, dates=f"collect_set({date_column})")
    return materialized, date_in_predicate(date_column, materialized.measures["dates"])


def repartition_by_date(
    df: DataFrame, date_column: str, key: Sequence[str], counts: Mapping[date, int]
) -> DataFrame:
    """Repartition rows into evenly sized tasks, spreading each date over as few tasks as possible.

    Each date gets a contiguous range proportional to its write cost, and the combined range is split evenly.
    A hash of the key determines a row's offset within its date. Small dates therefore share a task, large dates
    span several, and rows with the same key are colocated. The added `TASK_COLUMN` holds the partition ID;
    grouping by it and the key needs no further shuffle.

    Args:
        counts: Approximate row count per date. Must not be empty.
    """
    spark = df.sparkSession
    rows_per_task = ROWS_PER_TASK.of(spark)
    slice_size = math.ceil(rows_per_task / SLICES_PER_TASK)
    *starts, total_cost = accumulate(
        (count + slice_size for count in counts.values()), initial=0
    )
    num_tasks = max(
        math.ceil(total_cost / rows_per_task),
        min(spark.sparkContext.defaultParallelism, MAX_TASKS_FOR_FEW_ROWS),
    )
    ranges_sql = ", ".join(
        f"(DATE '{day}', {start}L, {count}L)"
        for (day, count), start in zip(counts.items(), starts)
    )
    ranges_df = F.broadcast(
        spark.sql(f"VALUES {ranges_sql} AS spans({date_column}, _start, _count)")
    )
    task_id = f"int((_start + pmod({row_hash(key)}, _count) div {slice_size} * {slice_size}) div {math.ceil(total_cost / num_tasks)})"
    assigned = df.join(ranges_df, date_column, "left").selectExpr(
        *df.columns, f"nvl({task_id}, 0) AS {TASK_COLUMN}"
    )
    return assigned.repartitionById(num_tasks, TASK_COLUMN)
