"""The common interface between sources and loads."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from ledgerdock.feeds import Feed
from ledgerdock.functions.sql import Columns

FILE_COLUMNS: Columns = {
    "file_id": "bigint",
    "csv_path": "string",
    "arrived": "boolean",
    "file_fault": "string",
}

# Optional columns for unparseable records: the record's starting line number and the raw text.
UNSPLIT_COLUMNS: Columns = {"first_line": "bigint", "line_text": "string"}

SENDER_IDS = "sender"
CLOCK_IDS = "clock"
LOAD_ORDER_IDS = "load-order"


@dataclass(frozen=True)
class Delivery:
    """A set of files for one feed, parsed into fields but not yet cast to their types.

    Attributes:
        feed: The feed definition used to read the rows.
        rows: ``file_id``, ``row_no`` and the feed's fields as strings.
        path: The source path, recorded in the audit trail for files with no path of their own.
        files: File-level metadata with the `FILE_COLUMNS` schema, identifying expected files
            that never arrived and files that are unreadable.
        id_kind: How the file ids were assigned, if any file arrived. A target accepts only one kind.
    """

    feed: Feed
    rows: DataFrame
    path: str
    files: DataFrame | None = None
    id_kind: str | None = SENDER_IDS

    def narrowed(self, file_filter: Callable[[DataFrame], DataFrame]) -> Delivery:
        """Return a copy with a ``file_id`` filter applied to both the rows and the file metadata."""
        files = None if self.files is None else file_filter(self.files)
        return replace(self, rows=file_filter(self.rows), files=files)

    def only_files(self, condition: str) -> Delivery:
        """Return a copy filtered by a SQL condition on ``file_id``."""
        return self.narrowed(lambda df: df.filter(condition))


Source = Callable[[Feed], Delivery]
"""Fetches a feed's delivery. Called within each load attempt so that failures are audited."""
