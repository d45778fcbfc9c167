"""Monitor the audit trail for one-hour windows in which a table has a high load failure rate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerdock.functions.sql import Columns, named_columns
from ledgerdock.monitoring.audit_trail import SUCCEEDED
from ledgerdock.operators.merge import batch_wins
from ledgerdock.storage.tables import SnapshotTable
from ledgerdock.storage.warehouse import LOGS, STAGING
from ledgerdock.streaming.landing import VERSIONS_KEPT, StreamRunner

WINDOW_LENGTH = "1 hour"
WINDOW_SLIDE = "15 minutes"
ALERT_MIN_FAILURES = 2
ALERT_MIN_FAILURE_RATE = 0.25

_WINDOW_COLUMNS: Columns = {
    "window_start": "timestamp_ntz",
    "table_name": "string",
    "attempts": "bigint",
    "failures": "bigint",
    "alert": "boolean",
}


class FailureWindowStream:
    """Maintains per-table attempt and failure counts over sliding ``windows``, with an ``alert`` flag.

    There is no watermark, so late rows are never dropped. State is one row per table per 15 minutes: it
    grows with time, not with the number of attempts.
    """

    name = "failure_windows"

    def __init__(self, runner: StreamRunner) -> None:
        self._streams = runner
        self.windows = runner.warehouse.table(
            SnapshotTable,
            LOGS,
            self.name,
            _WINDOW_COLUMNS,
            ["window_start", "table_name"],
            versions_kept=VERSIONS_KEPT,
        )

    def start(self, audit_df: DataFrame) -> list[StreamingQuery]:
        """Start or resume the query on a stream of audit rows."""
        windows_df = (
            audit_df.dropna(subset=["table_name", "time_start_load"])
            .selectExpr("table_name", "time_start_load", f"NOT {SUCCEEDED} AS failed")
            .groupBy(
                F.window("time_start_load", WINDOW_LENGTH, WINDOW_SLIDE), "table_name"
            )
            .agg(*named_columns(attempts="count(*)", failures="count_if(failed)"))
            .selectExpr(
                "window.start AS window_start",
                "table_name",
                "attempts",
                "failures",
                f"failures >= greatest({ALERT_MIN_FAILURES}, {ALERT_MIN_FAILURE_RATE} * attempts) AS alert",
            )
        )
        return [self._streams.for_each_batch(self.name, windows_df, self.apply)]

    def apply(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert the window counts updated by a micro-batch."""
        self.windows.merge(
            self._streams.warehouse.replace(STAGING, self.name, updates_df), batch_wins
        )
