"""Key-based merges and upserts of a batch into stored rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerdock.feeds import Feed
from ledgerdock.functions.sql import named_columns
from ledgerdock.operators.dedupe import LATEST_DELIVERY_ORDER, dedupe_by_key

MergeRule = Callable[[DataFrame, Sequence[str]], DataFrame]
"""Takes the output of `union_stored_and_batch` and the key columns, and returns one row per retained key."""


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_stored_and_batch(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Union stored and batch rows, adding an ``is_stored`` flag."""
    return union_all(
        [
            stored.selectExpr("*", "true AS is_stored"),
            batch.selectExpr("*", "false AS is_stored"),
        ]
    )


def merge_rows(
    stored: DataFrame, batch: DataFrame, key: Sequence[str], rule: MergeRule
) -> DataFrame:
    """Merge a batch into the stored rows with a single shuffle."""
    return rule(union_stored_and_batch(stored, batch), key).drop("is_stored")


def batch_wins(rivals: DataFrame, key: Sequence[str]) -> DataFrame:
    """Insert new keys and overwrite the entire row for existing keys. Batch keys must be unique."""
    return dedupe_by_key(rivals, key, "is_stored")


def latest_delivery_wins(rivals: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the row from the latest delivery for each key. The batch may contain duplicate keys.

    Stored rows are ranked by their original ``file_id`` and ``row_no``. The merge is therefore idempotent
    and independent of batch order, and an old file never overwrites a correction.
    """
    return dedupe_by_key(rivals, key, f"{LATEST_DELIVERY_ORDER}, is_stored")


def update_only(columns: Sequence[str]) -> MergeRule:
    """Build a rule like `latest_delivery_wins` that updates only ``columns``, including to null.

    Other columns stay as stored or first delivered. ``outcome`` is ``inserted``, ``matched`` or ``untouched``.
    """

    def rule(rivals: DataFrame, key: Sequence[str]) -> DataFrame:
        value_columns = [name for name in rivals.columns if name not in key]
        if invalid_columns := [name for name in columns if name not in value_columns]:
            raise ValueError(
                f"only columns outside the key can be updated, not {invalid_columns}"
            )
        updated_columns = [*columns, "file_id", "row_no"]
        preserved_columns = [
            name for name in value_columns if name not in updated_columns
        ]
        aggs = named_columns(
            latest=f"max_by(struct({', '.join(updated_columns)}), struct(file_id, ~row_no, NOT is_stored))",
            earliest=f"min_by(struct({', '.join(preserved_columns)}), struct(NOT is_stored, file_id, row_no))",
            outcome="if(every(is_stored), 'untouched', if(any(is_stored), 'matched', 'inserted'))",
        )
        return (
            rivals.groupBy(*key)
            .agg(*aggs)
            .select(*key, "earliest.*", "latest.*", "outcome")
        )

    return rule


def get_merge_rule(feed: Feed) -> MergeRule:
    """Return the rule for merging a feed's deliveries into its target table."""
    return (
        latest_delivery_wins
        if feed.update_columns is None
        else update_only(feed.update_columns)
    )


def upsert(stored: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert like `batch_wins`, using an anti join. On the batch side, only keys are shuffled or broadcast."""
    unmatched = stored.join(batch.select(*key), list(key), "left_anti")
    return unmatched.unionByName(batch.select(*stored.columns)).select(*stored.columns)


def filter_new_keys(
    stored: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not already stored, using null-safe equality."""
    stored_keys = stored.selectExpr(*(f"{name} AS _stored_{name}" for name in key))
    keys_match = " AND ".join(f"{name} <=> _stored_{name}" for name in key)
    return batch.join(stored_keys, F.expr(keys_match), "left_anti")


def join_snapshots(
    old: DataFrame,
    new: DataFrame,
    key: Sequence[str],
    value_columns: Sequence[str],
    how: str = "full",
) -> DataFrame:
    """Join two snapshots that each have unique keys.

    Returns the key and the structs ``old`` and ``new`` of ``value_columns``; a struct is null when the key
    is missing from that side. Use ``old <=> new`` for a null-safe comparison.
    """
    struct_expr = f"struct({', '.join(value_columns)})"
    return old.selectExpr(*key, f"{struct_expr} AS old").join(
        new.selectExpr(*key, f"{struct_expr} AS new"), list(key), how
    )
