"""Append-only loads: insert new keys, skip or reject existing ones, and never update stored rows."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerdock.functions.sql import key_text, named_columns
from ledgerdock.loading.staging import staged_rows
from ledgerdock.loading.verdicts import Strictness, judge, summarize_file_outcomes
from ledgerdock.operators.dedupe import FIRST_DELIVERY_ORDER
from ledgerdock.scratch import Materialized, materialize
from ledgerdock.sources.delivery import Delivery
from ledgerdock.storage.audit import (
    LOADED,
    MISSING,
    WRITE_FAILED,
    Attempt,
    append_audit,
)
from ledgerdock.storage.warehouse import Warehouse

# Sentinel file id for existing rows. It sorts first, so their keys take precedence over every incoming file.
_STORED_FILE_ID = f"{-(2**63)}L"

MAX_KEY_OVERLAP_ENTRIES = 1_000_000
"""Maximum total number of file entries that `_find_key_overlap_groups` may return for one delivery."""


def insert_new_keys(warehouse: Warehouse, delivery: Delivery) -> None:
    """Append the first valid row for each key that is not in the target, and audit each file."""
    attempt, feed = Attempt(), delivery.feed
    target = warehouse.target(feed)
    with staged_rows(warehouse, delivery) as staged:
        with warehouse.locked(feed.name):
            target.append_new(
                staged.filter("reasons IS NULL").drop("reasons"), FIRST_DELIVERY_ORDER
            )
        summary = "count_if(reasons IS NULL) || ' rows offered, ' || count(reasons) || ' skipped as faulty'"
        append_audit(
            warehouse,
            summarize_file_outcomes(delivery, staged, summary, rows_read="count(*)"),
            attempt,
        )


def append_files(warehouse: Warehouse, delivery: Delivery) -> DataFrame:
    """Append files in arrival order, enforcing the primary key, and audit each file.

    An entire file is rejected if it is ``invalid``, contains a ``duplicate`` key, or has a key ``conflict``
    with the target, including files appended before it. Otherwise it is ``appended``.

    Returns:
        One row per file with its ``status``, ``conflicting_keys``, ``rows_appended``, and running ``target_rows``.
    """
    attempt, feed = Attempt(), delivery.feed
    target = warehouse.target(feed)
    with staged_rows(warehouse, delivery) as staged:
        validation = judge(delivery, staged, Strictness.UNIQUE_KEYS)
        incoming = validation.accepted
        with warehouse.locked(feed.name):
            rows_before = target.read().count()
            conflicts = _find_conflicting_files(
                _find_key_overlap_groups(
                    target.read_rivals(incoming), incoming, feed.key
                )
            )
            target.append(incoming.join(conflicts, "file_id", "left_anti"))

    outcomes = validation.verdicts.join(conflicts, "file_id", "left").selectExpr(
        "table_name",
        "file_id",
        "csv_path",
        "repeats_key",
        "rows_read",
        f"if(conflicting_keys > 0, '{WRITE_FAILED}', status) AS status",
        "coalesce(reason, 'key ' || conflicting_key || ' is stored already') AS reason",
        "if(conflicting_keys > 0, 0, rows_written) AS rows_written",
        "coalesce(conflicting_keys, 0) AS conflicting_keys",
    )
    append_audit(warehouse, outcomes, attempt)
    return outcomes.selectExpr(
        "file_id",
        f"""CASE WHEN status = '{LOADED}' THEN 'appended' WHEN status = '{MISSING}' THEN status
                 WHEN conflicting_keys > 0 THEN 'conflict' WHEN repeats_key THEN 'duplicate'
                 ELSE 'invalid' END AS status""",
        "conflicting_keys",
        "rows_written AS rows_appended",
        f"{rows_before} + sum(rows_written) OVER (PARTITION BY table_name ORDER BY file_id) AS target_rows",
    )


def _find_key_overlap_groups(
    existing: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> Materialized:
    """Find the distinct sets of files that share a key.

    Keys are unique within each incoming file, so group size is bounded by the number of files. Returns one
    row per group, with its ``files``, the number of shared ``keys`` and an ``example`` key.
    """
    file_keys = incoming.select("file_id", *key).union(
        existing.selectExpr(_STORED_FILE_ID, *key)
    )
    files_by_key = file_keys.groupBy(*key).agg(
        *named_columns(files="sort_array(collect_list(file_id))")
    )
    overlap_groups = files_by_key.filter("size(files) > 1").groupBy("files")
    aggregates = named_columns(keys="count(*)", example=f"min({key_text(key)})")
    return materialize(
        overlap_groups.agg(*aggregates), claims="nvl(sum(size(files)), 0)"
    )


def _find_conflicting_files(overlap_groups: Materialized) -> DataFrame:
    """Return the files that share a key with the target or with an earlier accepted file.

    Each file's outcome depends on the files before it. Overlap groups are file-level rather than row-level, so they
    are resolved in one ordered pass on the driver, however long the chain of overlapping files is.
    """
    if overlap_groups.measures["claims"] > MAX_KEY_OVERLAP_ENTRIES:
        raise ValueError(
            f"the files overlap in more than {MAX_KEY_OVERLAP_ENTRIES} ways; append them in several deliveries"
        )
    groups_by_file = defaultdict(list)
    for group in overlap_groups.rows.collect():
        for file_id in group.files:
            groups_by_file[file_id].append(group)

    accepted_keys, conflicts = set(), []
    for file_id, groups in sorted(groups_by_file.items()):
        if conflict_counts := {
            group.example: group.keys
            for group in groups
            if group.example in accepted_keys
        }:
            conflicts.append(
                {
                    "file_id": file_id,
                    "conflicting_keys": sum(conflict_counts.values()),
                    "conflicting_key": min(conflict_counts),
                }
            )
        else:
            accepted_keys.update(group.example for group in groups)
    schema = "array<struct<file_id: bigint, conflicting_keys: bigint, conflicting_key: string>>"
    conflict_columns = F.inline(F.from_json(F.lit(json.dumps(conflicts)), schema))
    return F.broadcast(
        overlap_groups.rows.sparkSession.range(1).select(conflict_columns)
    )
