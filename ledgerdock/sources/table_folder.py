"""Read a folder of input tables, each stored as ``NAME.parquet``, using declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerdock.feeds import ACCOUNTS, BALANCES, FEEDS, POSTINGS, Feed
from ledgerdock.functions.sql import Columns, schema_ddl, string_literal
from ledgerdock.operators.conform import get_latest_valid_rows, get_valid_rows
from ledgerdock.sources.delivery import Delivery
from ledgerdock.storage.warehouse import AUDIT_COLUMNS

# Tables holding each target's contents from before the delivered files were loaded.
HISTORY_TABLES = {
    BALANCES: "ds_balance",
    POSTINGS: "ds_posting",
    ACCOUNTS: "ds_account",
}

EXPECTED_FILE_COLUMNS: Columns = {
    "file_id": "bigint",
    "table_name": "string",
    "run_date": "date",
    "csv_path": "string",
    "arrived_at": "timestamp_ntz",
}
UPLOAD_COLUMNS: Columns = {
    "upload_id": "bigint",
    "line_no": "bigint",
    "table_name": "string",
    "line_text": "string",
}


@dataclass(frozen=True)
class TableFolder:
    """Delivered feeds, uploads and warehouse history, stored as tables under ``path``."""

    spark: SparkSession
    path: str

    def raw(self, feed: Feed) -> DataFrame:
        """Return all raw rows of a feed, with fields as strings."""
        return self._read(feed.name, feed.raw_columns)

    def all_raw(self) -> dict[Feed, DataFrame]:
        """Return the raw rows of every feed."""
        return {feed: self.raw(feed) for feed in FEEDS}

    def valid(self, feed: Feed) -> DataFrame:
        """Return the rows that pass validation, cast to their declared types."""
        return get_valid_rows(self.raw(feed), feed)

    def current(self, feed: Feed) -> DataFrame:
        """Return the latest valid row for each key."""
        return get_latest_valid_rows(self.raw(feed), feed)

    def history(self, feed: Feed) -> DataFrame:
        """Return the target table's contents from before the delivered files were loaded."""
        return self._read(HISTORY_TABLES[feed], feed.columns)

    def expected_files(self) -> DataFrame:
        """Return one row per file expected by a run; ``arrived_at`` is null if it never arrived."""
        return self._read("feed_files", EXPECTED_FILE_COLUMNS)

    def uploads(self) -> DataFrame:
        """Return the unparsed lines of CSV files uploaded by offices."""
        return self._read("upload_lines", UPLOAD_COLUMNS)

    def audit_history(self) -> DataFrame:
        """Return one row per previous file load attempt."""
        return self._read("load_audit", AUDIT_COLUMNS)

    def delivery(self, feed: Feed) -> Delivery:
        """Return the feed's non-empty files as a delivery. Raise ValueError on a schema mismatch."""
        actual_columns = dict(self.spark.read.parquet(self._path(feed.name)).dtypes)
        if actual_columns != feed.raw_columns:
            raise ValueError(
                f"{feed.name} has ({schema_ddl(actual_columns)}), not ({schema_ddl(feed.raw_columns)})"
            )
        return Delivery(feed, self.raw(feed), self._path(feed.name))

    def expected_delivery(self, feed: Feed) -> Delivery:
        """Like `delivery`, but also include expected files that are empty or missing."""
        delivery = self.delivery(feed)
        files = (
            self.expected_files()
            .filter(f"table_name = {string_literal(feed.name)}")
            .selectExpr(
                "file_id",
                "csv_path",
                "arrived_at IS NOT NULL AS arrived",
                "string(NULL) AS file_fault",
            )
        )
        return Delivery(feed, delivery.rows, delivery.path, files)

    def _path(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def _read(self, name: str, columns: Columns) -> DataFrame:
        return self.spark.read.schema(schema_ddl(columns)).parquet(self._path(name))
