"""Streaming ingestion of a feed's raw rows.

Corrections can arrive years late, so no watermark can bound the state of these jobs. State is instead kept
in date-partitioned tables, and each micro-batch reads only the partitions for its own dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerdock.feeds import LINEAGE_COLUMNS, Feed
from ledgerdock.functions.sql import named_columns, string_literal
from ledgerdock.operators.conform import (
    get_invalid_rows,
    cast_and_validate,
    get_valid_rows,
)
from ledgerdock.operators.merge import get_merge_rule
from ledgerdock.sources.delivery import SENDER_IDS
from ledgerdock.storage.audit import LOADED, Attempt, append_audit, read_run_audit_rows
from ledgerdock.storage.tables import DatePartitionedTable, Table
from ledgerdock.storage.warehouse import DETAIL, LOGS, STAGING
from ledgerdock.streaming.landing import StreamRunner


class UpsertStream:
    """Upserts valid rows into the feed's target table as they arrive, and audits each micro-batch.

    Key conflicts are resolved by file and line order, so a late-arriving old file never overwrites a newer correction.
    """

    def __init__(self, runner: StreamRunner, feed: Feed) -> None:
        self._streams, self._feed = runner, feed
        self.name = f"{feed.name}_upsert"
        self.target = runner.warehouse.target(feed)

    def start(self, raw_df: DataFrame) -> list[StreamingQuery]:
        """Start or resume the query on a stream of raw rows."""
        return [
            self._streams.for_each_batch(
                self.name, cast_and_validate(raw_df, self._feed), self.apply
            )
        ]

    def apply(self, typed_df: DataFrame, batch_id: int) -> None:
        """Load one micro-batch idempotently: reprocessing it changes neither the target nor the audit trail."""
        warehouse = self._streams.warehouse
        attempt = Attempt(run_id=f"{self.name}-{batch_id}")
        warehouse.claim_id_kind(self._feed, SENDER_IDS)
        staged_df = warehouse.replace(STAGING, self.name, typed_df)
        self.target.merge(
            staged_df.filter("reasons IS NULL").drop("reasons"),
            get_merge_rule(self._feed),
        )
        if read_run_audit_rows(warehouse, attempt.run_id).isEmpty():
            audit_columns = named_columns(
                table_name=string_literal(self._feed.name),
                batch_id=str(batch_id),
                file_id="max(file_id)",
                csv_path="string(NULL)",
                status=string_literal(LOADED),
                reason=f"'batch {batch_id} skipped ' || count(reasons) || ' faulty rows'",
                rows_read="count(*)",
                rows_written="count_if(reasons IS NULL)",
            )
            append_audit(warehouse, staged_df.agg(*audit_columns), attempt)


class DistinctVersionStream:
    """Appends each distinct row version exactly once, regardless of how often or how late it is redelivered."""

    def __init__(self, runner: StreamRunner, feed: Feed) -> None:
        self._streams, self._feed = runner, feed
        self.name = f"{feed.name}_versions"
        self.versions = runner.warehouse.table(
            DatePartitionedTable,
            DETAIL,
            self.name,
            feed.columns,
            [*feed.key, *feed.value_names],
        )

    def start(self, raw_df: DataFrame) -> list[StreamingQuery]:
        """Start or resume the query on a stream of raw rows."""
        return [
            self._streams.for_each_batch(
                self.name, get_valid_rows(raw_df, self._feed), self.apply
            )
        ]

    def apply(self, df: DataFrame, batch_id: int) -> None:
        """Append the row versions not already in the table. Reprocessing a micro-batch adds no rows."""
        self.versions.append_new(
            self._streams.warehouse.replace(
                STAGING, self.name, df.select(*self._feed.columns)
            )
        )


class QuarantineStream:
    """Routes valid rows to ``staged`` with typed columns, and invalid rows to ``quarantine`` in raw form.

    Both tables are written by Spark's file sink, whose commit log provides exactly-once output.
    """

    def __init__(self, runner: StreamRunner, feed: Feed) -> None:
        self._streams, self._feed = runner, feed
        warehouse = runner.warehouse
        self.staged = warehouse.table(
            Table,
            STAGING,
            f"{feed.name}_landed",
            {**LINEAGE_COLUMNS, **feed.columns},
            [],
        )
        self.quarantine = warehouse.table(
            Table,
            LOGS,
            f"{feed.name}_landed_quarantine",
            {**feed.raw_columns, "reasons": "string"},
            [],
        )

    def start(self, raw_df: DataFrame) -> list[StreamingQuery]:
        """Start or resume both queries on a stream of raw rows."""
        return [
            self._sink("sound", get_valid_rows(raw_df, self._feed), self.staged),
            self._sink("faulty", get_invalid_rows(raw_df, self._feed), self.quarantine),
        ]

    def _sink(self, suffix: str, rows: DataFrame, table: Table) -> StreamingQuery:
        return self._streams.writer(f"{self._feed.name}_{suffix}", rows).start(
            table.location, format="parquet"
        )
