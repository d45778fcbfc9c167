"""Loads that can be interrupted at any point and resumed from persisted state."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame

from ledgerdock.functions.sql import Columns, named_columns, string_literal
from ledgerdock.loading.staging import staged_rows
from ledgerdock.loading.verdicts import Strictness, judge
from ledgerdock.operators.merge import filter_new_keys, get_merge_rule
from ledgerdock.scratch import materialize
from ledgerdock.shared_path import SharedPath
from ledgerdock.sources.delivery import Delivery
from ledgerdock.storage.audit import (
    READ_FAILED,
    WRITE_FAILED,
    Attempt,
    append_audit,
    read_run_audit_rows,
)
from ledgerdock.storage.tables import Table
from ledgerdock.storage.warehouse import LOGS, Warehouse

PROGRESS_TABLE = "load_progress"
PROGRESS_COLUMNS: Columns = {
    "run_id": "string",
    "table_name": "string",
    "file_id": "bigint",
    "keys_inserted": "bigint",
    "keys_replaced": "bigint",
    "target_rows": "bigint",
}


class ResumableLoad:
    """A single attempt at the run ``run_id``. A new instance with the same id resumes the run.

    Files go through three durable steps: record merge metrics, upsert into the target, and write the audit
    row that marks the file as finished. The first step is skipped for files that already have metrics, and
    the second is idempotent, so an interruption never loses, duplicates or miscounts a file.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        delivery: Delivery,
        run_id: str,
        strictness: Strictness = Strictness.ALL_ROWS,
    ) -> None:
        self._warehouse = warehouse
        self._delivery = delivery
        self._feed = delivery.feed
        self._target = warehouse.target(delivery.feed)
        self._strictness = strictness
        self._this_run = f"run_id = {string_literal(run_id)} AND table_name = {string_literal(self._feed.name)}"
        self._progress = warehouse.table(
            Table,
            LOGS,
            PROGRESS_TABLE,
            PROGRESS_COLUMNS,
            ["run_id", "table_name", "file_id"],
        )
        self.attempt = Attempt(run_id, self._next_attempt_number(run_id))

    def finish(self, files: str = "true") -> None:
        """Load the unfinished files whose ``file_id`` matches the SQL predicate ``files``."""
        remaining = self._unfinished(files)
        with staged_rows(self._warehouse, remaining) as staged:
            validation = judge(remaining, staged, self._strictness)
            with self._warehouse.locked(self._feed.name):
                self._record_effects(validation.verdicts, validation.accepted)
                self._target.merge(
                    validation.accepted,
                    get_merge_rule(self._feed),
                    validation.rows_per_key,
                )
        append_audit(self._warehouse, validation.verdicts, self.attempt)

    def stage(self, files: str = "true") -> DataFrame:
        """Stage the matching unfinished files without loading them. The next `finish` overwrites the staged rows."""
        with staged_rows(self._warehouse, self._unfinished(files)) as staged:
            return staged

    def progress(self) -> DataFrame:
        """Return one row per finished file with the attempt that finished it, its status and its merge metrics."""
        metrics = self._progress.read().filter(self._this_run)
        return (
            self._finished()
            .join(metrics, "file_id")
            .selectExpr(
                "file_id",
                "attempt",
                f"if(status IN ('{READ_FAILED}', '{WRITE_FAILED}'), 'rejected', status) AS status",
                "keys_inserted",
                "keys_replaced",
                "target_rows",
            )
        )

    def _next_attempt_number(self, run_id: str) -> int:
        attempts_dir = f"{self._warehouse.root}/_attempts/{self._feed.name}/{run_id}"
        spark = self._warehouse.spark
        return next(
            n
            for n in itertools.count(1)
            if SharedPath(spark, f"{attempts_dir}/{n}").create_if_absent()
        )

    def _finished(self) -> DataFrame:
        audit_rows = read_run_audit_rows(self._warehouse, self.attempt.run_id)
        return audit_rows.filter(self._this_run).select("file_id", "attempt", "status")

    def _unfinished(self, files: str) -> Delivery:
        finished_ids = materialize(self._finished().select("file_id")).join_side
        return self._delivery.only_files(files).narrowed(
            lambda df: df.join(finished_ids, "file_id", "left_anti")
        )

    def _record_effects(self, file_results: DataFrame, batch: DataFrame) -> None:
        """Record per-file merge metrics. A new key counts as inserted by its first file and replaced by later ones."""
        key, target = self._feed.key, self._target
        first_file_by_key = batch.groupBy(*key).agg(
            *named_columns(file_id="min(file_id)")
        )
        insert_counts = (
            filter_new_keys(target.read_rivals(batch), first_file_by_key, key)
            .groupBy("file_id")
            .count()
        )
        metrics = (
            file_results.join(insert_counts, "file_id", "left")
            .fillna(0, ["count"])
            .selectExpr(
                f"{string_literal(self.attempt.run_id)} AS run_id",
                "table_name",
                "file_id",
                "count AS keys_inserted",
                "rows_written - count AS keys_replaced",
                f"{target.read().count()} + sum(count) OVER (PARTITION BY table_name ORDER BY file_id) AS target_rows",
            )
        )
        with self._warehouse.locked(PROGRESS_TABLE):
            recorded = self._progress.read().filter(self._this_run)
            self._progress.append(metrics.join(recorded, "file_id", "left_anti"))
