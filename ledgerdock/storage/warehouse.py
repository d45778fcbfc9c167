"""Warehouse layout: namespaces, feed target tables, staging tables and the audit table."""

from __future__ import annotations

import logging
import threading
import uuid
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from functools import reduce
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession

from ledgerdock.feeds import FEEDS, LINEAGE_COLUMNS, Feed
from ledgerdock.functions.sql import Columns, named_columns, string_literal
from ledgerdock.scratch import register_cleanup, create_scratch_folder
from ledgerdock.shared_path import SharedPath
from ledgerdock.storage.locks import Lock, Lease, hold_any
from ledgerdock.storage.tables import (
    DatePartitionedTable,
    RunLog,
    SchemaDriftError,
    SnapshotTable,
    Table,
)

logger = logging.getLogger(__name__)

AnyTable = TypeVar("AnyTable", bound=Table)

# Warehouse layers. Each is a namespace in the catalog and a folder under the root.
DETAIL = "ds"
STAGING = "temp"
LOGS = "logs"
MARTS = "dm"

MAX_ACTIVE_RUNS = 3

AUDIT_TABLE = "load_audit"
AUDIT_COLUMNS: Columns = {
    "id": "bigint",
    "table_name": "string",
    "csv_path": "string",
    "time_start_load": "timestamp_ntz",
    "time_end_load": "timestamp_ntz",
    "condition_text": "string",
}
AUDIT_DETAILS: Columns = {
    "run_id": "string",
    "attempt": "int",
    "batch_id": "bigint",
    "file_id": "bigint",
    "status": "string",
    "rows_read": "bigint",
    "rows_written": "bigint",
    "rows_quarantined": "bigint",
    "run_key": "string",
}


class MixedFileIdsError(RuntimeError):
    """A delivery's file ids are not comparable with those already in the target table."""


class Warehouse:
    """A collection of tables under one root folder. Missing tables are created on first access.

    Args:
        root: A folder accessible to every executor.
        prefix: Namespace prefix that lets multiple warehouses share a catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        self.spark = spark
        self.root = SharedPath(spark, root).absolute()
        self.prefix = prefix
        self._tables: dict[tuple[str, str], Table] = {}
        self._layers: set[str] = set()
        self._creating = threading.RLock()

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in scratch space, for dry runs and one-off jobs."""
        warehouse = cls(
            spark,
            create_scratch_folder(spark, "warehouse"),
            prefix=f"scratch_{uuid.uuid4().hex[:12]}_",
        )

        def drop_namespaces() -> None:
            for layer in warehouse._layers:
                spark.sql(f"DROP DATABASE IF EXISTS {warehouse.prefix}{layer} CASCADE")

        register_cleanup(drop_namespaces)
        return warehouse

    def create(self, feeds: Iterable[Feed] = FEEDS) -> list[SchemaDriftError]:
        """Create the namespaces, target tables and audit table if they do not exist.

        Existing objects are never dropped, truncated or altered. Schema drift errors for target tables
        are logged and returned; loads into those tables fail until they are migrated manually.
        """
        for layer in (DETAIL, STAGING, LOGS):
            self.namespace(layer)
        self.audit_table()
        drift_errors = []
        for feed in feeds:
            try:
                self.target(feed)
            except SchemaDriftError as error:
                logger.warning("%s", error)
                drift_errors.append(error)
        return drift_errors

    def describe(self, feeds: Iterable[Feed] = FEEDS) -> DataFrame:
        """Return one summary row for each target table and the audit table, as queried through the catalog."""
        tables = [(DETAIL, feed.name, self.target(feed)) for feed in feeds]
        tables.append((LOGS, AUDIT_TABLE, self.audit_table()))
        return reduce(
            DataFrame.unionByName, (self._describe(*table) for table in tables)
        )

    def namespace(self, layer: str) -> str:
        """Return a layer's catalog namespace, creating it if needed."""
        name = f"{self.prefix}{layer}"
        with self._creating:
            if layer not in self._layers:
                location = string_literal(f"{self.root}/{layer}")
                self.spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {location}"
                )
                self._layers.add(layer)
        return name

    def table(
        self,
        table_cls: type[AnyTable],
        layer: str,
        name: str,
        columns: Columns,
        key: Sequence[str],
        **options: Any,
    ) -> AnyTable:
        """Get or create a table. ``options`` are passed to the ``table_cls`` constructor."""
        with self._creating:
            if (layer, name) not in self._tables:
                full_name = f"{self.namespace(layer)}.{name}"
                table = table_cls(
                    self.spark,
                    full_name,
                    self.folder(layer, name),
                    self._lock(name),
                    columns,
                    key,
                    **options,
                )
                table.create()
                self._tables[layer, name] = table
            return self._tables[layer, name]

    def target(self, feed: Feed) -> DatePartitionedTable | SnapshotTable:
        """Return a feed's target table. Lineage columns record the file and line that last wrote each row."""
        table_cls = DatePartitionedTable if feed.stored_by_date else SnapshotTable
        return self.table(
            table_cls,
            DETAIL,
            feed.name,
            feed.columns,
            feed.key,
            bookkeeping=LINEAGE_COLUMNS,
        )

    def claim_id_kind(self, feed: Feed, id_kind: str) -> None:
        """Record the kind of file id that orders a target's rows, and reject any other kind afterwards.

        Timestamp-based ids are much higher than sender-assigned ids, so if they were mixed, later corrections with
        sender-assigned ids would never take effect.
        """
        markers_path = SharedPath(self.spark, f"{self.root}/_file_ids/{feed.name}")
        if markers_path.child(id_kind).exists():
            return
        with self.locked(feed.name):
            for other in set(markers_path.child_names()) - {id_kind}:
                raise MixedFileIdsError(
                    f"{feed.name} is ranked by file ids from the {other}, not from the {id_kind}"
                )
            markers_path.child(id_kind).create_if_absent()

    def audit_table(self) -> RunLog:
        """Return the audit table, which has one row per file load attempt."""
        return self.table(
            RunLog, LOGS, AUDIT_TABLE, AUDIT_COLUMNS, ["id"], bookkeeping=AUDIT_DETAILS
        )

    def read(self, feed: Feed) -> DataFrame:
        """Read the declared columns of a feed's target table."""
        return self.target(feed).read().select(*feed.columns)

    def replace(self, layer: str, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the data and schema of a staging or derived table, and read it back."""
        folder = self.folder(layer, name)
        rows.write.saveAsTable(
            f"{self.namespace(layer)}.{name}",
            format="parquet",
            mode="overwrite",
            path=folder,
        )
        return self.spark.read.schema(rows.schema).parquet(folder)

    def refresh_mart(
        self, name: str, rows: DataFrame, key: Sequence[str]
    ) -> DatePartitionedTable:
        """Overwrite the partitions present in ``rows`` in a mart partitioned by the date column in its key."""
        table = self.table(DatePartitionedTable, MARTS, name, dict(rows.dtypes), key)
        table.replace_dates(rows)
        return table

    def folder(self, layer: str, name: str) -> str:
        """Return the storage location of a table in the given layer."""
        return f"{self.root}/{layer}/{name}"

    def locked(self, name: str) -> AbstractContextManager[Lease]:
        """Block until the named table's exclusive write lock is acquired."""
        return self._lock(name).held(self.spark)

    def staging_slot(self, feed: Feed) -> AbstractContextManager[str]:
        """Wait for a staging table that no other run is using, and yield its name.

        Each feed has `MAX_ACTIVE_RUNS` staging tables, which limits its number of concurrent loads.
        """
        extra_slots = [f"{feed.name}_{slot}" for slot in range(2, MAX_ACTIVE_RUNS + 1)]
        return hold_any(
            self.spark, f"{self.root}/_locks/staging", [feed.name, *extra_slots]
        )

    def _lock(self, name: str) -> Lock:
        return Lock(f"{self.root}/_locks/tables", name)

    def _describe(self, layer: str, name: str, table: Table) -> DataFrame:
        stored_df = self.spark.table(table.name)
        return stored_df.agg(
            *named_columns(
                table_name=string_literal(name),
                layer=string_literal(layer),
                column_count=str(
                    len(set(stored_df.columns) - table.bookkeeping.keys())
                ),
                key_columns=string_literal(",".join(sorted(table.key))),
                stored_rows="count(*)",
            )
        )
