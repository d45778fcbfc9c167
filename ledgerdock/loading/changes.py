"""Change tracking for loads: per-file change logs, version diffs and rollback."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerdock.feeds import Feed
from ledgerdock.functions.sql import named_columns
from ledgerdock.operators.by_date import materialize_with_date_predicate
from ledgerdock.operators.dedupe import dedupe_by_key
from ledgerdock.operators.lookup import lookup_join
from ledgerdock.operators.merge import (
    batch_wins,
    join_snapshots,
    union_all,
    update_only,
    upsert,
)
from ledgerdock.scratch import materialize
from ledgerdock.storage.tables import DatePartitionedTable


def build_change_log(existing: DataFrame, incoming: DataFrame, feed: Feed) -> DataFrame:
    """Replay valid rows against a target and list each file's inserts and updates, excluding no-op updates.

    Returns ``file_id``, the key, ``change_type``, and an ``old_`` and a ``new_`` column per value. After
    deduplication a key has at most one row per file, which bounds the window size. The target is pruned to the
    incoming dates and filtered to the incoming keys before the window is applied.
    """
    deduped, date_predicate = materialize_with_date_predicate(
        dedupe_by_key(incoming, ["file_id", *feed.key], "row_no"), feed.key_date
    )
    matched = existing.filter(date_predicate).join(
        deduped.join_side, list(feed.key), "left_semi"
    )
    value_struct = f"struct({', '.join(feed.value_names)})"
    window = f"OVER (PARTITION BY {', '.join(feed.key)} ORDER BY file_id NULLS FIRST)"
    versions = union_all([matched.select(*feed.columns), deduped.rows]).selectExpr(
        "file_id",
        *feed.key,
        f"{value_struct} AS new",
        f"lag({value_struct}) {window} AS old",
    )
    return versions.filter("file_id IS NOT NULL AND NOT old <=> new").selectExpr(
        "file_id",
        *feed.key,
        "if(old IS NULL, 'insert', 'update') AS change_type",
        *(
            f"{side}.{name} AS {side}_{name}"
            for name in feed.value_names
            for side in ("old", "new")
        ),
    )


def diff_versions(old: DataFrame, new: DataFrame, feed: Feed) -> DataFrame:
    """Return the rows inserted or updated in the new version, with their ``changed_columns``."""
    diff_exprs = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')" for name in feed.value_names
    )
    joined = join_snapshots(old, new, feed.key, feed.value_names, how="right")
    return joined.filter("NOT old <=> new").selectExpr(
        *(name if name in feed.key else f"new.{name}" for name in feed.columns),
        "if(old IS NULL, 'inserted', 'updated') AS change_type",
        f"if(old IS NULL, '', concat_ws(',', {diff_exprs})) AS changed_columns",
    )


def upsert_by_date(
    target: DatePartitionedTable, batch: DataFrame, feed: Feed, **totals: str
) -> DataFrame:
    """Upsert a batch with unique keys, rewriting only its date partitions, and return stats for every target date.

    Args:
        totals: Output column names mapped to SQL aggregates over each date's rows after the upsert.

    Returns:
        The date, ``rows_before``, the counts of rows ``inserted``, ``updated`` and redelivered
        ``unchanged``, ``rows_after``, the ``totals``, and whether the date was ``touched``.
    """
    batch = materialize(batch).rows
    count_exprs = {
        "inserted": "count_if(old IS NULL)",
        "updated": "count_if(old IS NOT NULL AND NOT old <=> new)",
        "unchanged": "count_if(old <=> new)",
    }
    with target.locked():
        joined = join_snapshots(
            target.read_rivals(batch), batch, feed.key, feed.value_names, how="right"
        )
        change_counts = materialize(
            joined.groupBy(feed.key_date).agg(*named_columns(**count_exprs))
        )
        target.merge(batch, batch_wins, rows_per_key=1)

    totals_after = (
        target.read()
        .groupBy(feed.key_date)
        .agg(*named_columns(rows_after="count(*)", **totals))
    )
    return (
        totals_after.join(change_counts.join_side, feed.key_date, "left")
        .fillna(0, list(count_exprs))
        .selectExpr(
            feed.key_date,
            "rows_after - inserted AS rows_before",
            *count_exprs,
            "rows_after",
            *totals,
            "inserted + updated + unchanged > 0 AS touched",
        )
    )


def upsert_columns(
    target: DatePartitionedTable, batch: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Upsert a batch with unique keys into its date partitions, updating only the given ``columns`` of matched rows.

    Returns the target's rows with their ``outcome``: ``inserted``, ``matched`` or ``untouched``.
    """
    key = list(target.key)
    incoming, date_predicate = materialize_with_date_predicate(
        batch, target.partition_column
    )
    with target.locked():
        existing = target.read_dates(incoming.measures["dates"]).selectExpr(
            *key, "'matched' AS outcome"
        )
        outcomes = materialize(
            incoming.rows.select(*key)
            .join(existing, key, "left")
            .fillna("inserted", ["outcome"])
        )
        target.merge(incoming.rows, update_only(columns), rows_per_key=1)
        merged = target.read()
    candidate_predicate = f"file_id IS NOT NULL AND {date_predicate}"
    candidates = merged.filter(candidate_predicate).join(
        outcomes.join_side, key, "left"
    )
    return union_all(
        [candidates, merged.filter(f"NOT ({candidate_predicate})")]
    ).fillna("untouched", ["outcome"])


def merge_affected_dates(
    existing: DataFrame, batch: DataFrame, feed: Feed
) -> DataFrame:
    """Return the result of upserting a batch with unique keys, limited to the dates in the batch."""
    incoming, date_predicate = materialize_with_date_predicate(batch, feed.key_date)
    return upsert(existing.filter(date_predicate), incoming.rows, feed.key)


def merge_all_dates(existing: DataFrame, batch: DataFrame, feed: Feed) -> DataFrame:
    """Like `merge_affected_dates`, but also return rows from unaffected dates, which bypass the join."""
    incoming, date_predicate = materialize_with_date_predicate(batch, feed.key_date)
    merged = upsert(existing.filter(date_predicate), incoming.rows, feed.key)
    return merged.unionByName(
        existing.filter(f"{feed.key_date} IS NULL OR NOT {date_predicate}")
    )


def roll_back_upserts(
    target: DatePartitionedTable,
    history: DataFrame,
    upserted: DataFrame,
    retained_files: DataFrame,
) -> DataFrame:
    """Roll back the upserts of every file whose ``file_id`` is not in ``retained_files``.

    Each row last written by a rolled-back file is restored to its latest version in the retained files or
    ``history``, or deleted if there is none. Only affected date partitions are rewritten. The rollback is idempotent.

    Args:
        history: Snapshot of the target before the valid rows in ``upserted`` were applied.

    Returns:
        The keys whose values changed, with the ``action`` (``delete`` or ``restore``), the current values,
        and the pre-rollback values as ``undone_`` columns.
    """
    key = list(target.key)
    value_columns = [name for name in target.columns if name not in target.key]
    retained_ids = materialize(retained_files.select("file_id"))

    def filter_rollback_rows(df: DataFrame) -> DataFrame:
        return lookup_join(
            df.filter("file_id IS NOT NULL"), retained_ids, ["file_id"], "left_anti"
        )

    with target.locked():
        existing = target.read_rivals(filter_rollback_rows(upserted))
        rolled_back, date_predicate = materialize_with_date_predicate(
            filter_rollback_rows(existing), target.partition_column
        )
        candidates = union_all(
            [history, lookup_join(upserted, retained_ids, ["file_id"], "left_semi")]
        ).filter(date_predicate)
        restored = materialize(
            dedupe_by_key(candidates.join(rolled_back.join_side, key, "left_semi"), key)
        ).rows
        tombstones = rolled_back.rows.selectExpr(*key, "true AS deletes")
        target.merge(
            union_all([restored, tombstones]), _restore_or_delete, rows_per_key=2
        )

    joined = join_snapshots(rolled_back.rows, restored, key, value_columns, how="left")
    return joined.filter("NOT old <=> new").selectExpr(
        *key,
        "if(new IS NULL, 'delete', 'restore') AS action",
        *(f"new.{name}" for name in value_columns),
        *(f"old.{name} AS undone_{name}" for name in value_columns),
    )


def _restore_or_delete(rivals: DataFrame, key: Sequence[str]) -> DataFrame:
    return dedupe_by_key(rivals, key, "is_stored, deletes NULLS FIRST").filter(
        "deletes IS NULL"
    )
