"""Write and query the audit trail."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from ledgerdock.functions.sql import named_columns
from ledgerdock.storage.warehouse import Warehouse

# File load statuses.
LOADED = "loaded"
MISSING = "missing"
READ_FAILED = "read_failed"
WRITE_FAILED = "write_failed"
# The attempt failed for a reason unrelated to the contents of its files.
ABORTED = "aborted"

# Load progress markers used in condition_text. Older audit rows have no status.
READ_OK = "read ok"
TARGET_UPDATED = "target updated"

_CONDITION_TEXT = f"""concat_ws(' ',
    if(status IN ('{LOADED}', '{WRITE_FAILED}'), table_name || ': {READ_OK}.', NULL),
    if(status = '{LOADED}', table_name || ': {TARGET_UPDATED}.', NULL),
    reason)"""


def utc_now() -> datetime:
    """Return the current UTC time."""
    return datetime.now(timezone.utc)


def new_run_id() -> str:
    """Generate a unique id for looking up a run's audit rows."""
    return uuid.uuid4().hex


@dataclass(frozen=True)
class Attempt:
    """A single attempt of a run. If ``started_at`` is None, the audit uses the end time truncated to the second."""

    run_id: str = field(default_factory=new_run_id)
    number: int = 1
    started_at: datetime | None = field(default_factory=utc_now)


def append_audit(warehouse: Warehouse, outcomes: DataFrame, attempt: Attempt) -> None:
    """Append one audit row per outcome. New ids exceed all existing ids and increase with ``file_id``.

    Args:
        outcomes: ``table_name``, ``file_id``, ``csv_path``, ``status`` and ``reason``, plus any of
            the audit table's row count columns.
    """
    ended_at = utc_now()
    table = warehouse.audit_table()
    with table.locked():
        audit_columns = named_columns(
            id=f"{table.last_id()} + 1L + monotonically_increasing_id()",
            attempt=str(attempt.number),
            time_start_load=_utc_literal(
                attempt.started_at or ended_at.replace(microsecond=0)
            ),
            time_end_load=_utc_literal(ended_at),
            condition_text=_CONDITION_TEXT,
        )
        table.append(
            outcomes.orderBy("file_id", "table_name").select("*", *audit_columns),
            attempt.run_id,
        )


def read_run_audit_rows(warehouse: Warehouse, run_id: str) -> DataFrame:
    """Return the audit rows from all attempts of a run."""
    return warehouse.audit_table().read_run(run_id)


def get_processed_paths(warehouse: Warehouse) -> DataFrame:
    """Return the ``csv_path`` of every file that was loaded or rejected."""
    is_processed = f"status IN ('{LOADED}', '{READ_FAILED}', '{WRITE_FAILED}')"
    return warehouse.audit_table().read().filter(is_processed).select("csv_path")


def _utc_literal(timestamp: datetime) -> str:
    return f"TIMESTAMP_NTZ '{timestamp.astimezone(timezone.utc):%Y-%m-%d %H:%M:%S.%f}'"
