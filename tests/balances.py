"""Helpers for building synthetic balance deliveries from compact records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import SparkSession

from ledgerdock.feeds import BALANCES, Feed
from ledgerdock.sources.delivery import Delivery
from ledgerdock.storage.tables import Table
from ledgerdock.storage.warehouse import Warehouse
from tests.support import frame


def make_raw_rows(files: Mapping[int, Sequence[str]]) -> list[tuple]:
    """Build raw rows from each file's ``;``-delimited records, prepending the file ID and row number."""
    return [
        (file_id, row_no, *record.split(";"))
        for file_id, records in files.items()
        for row_no, record in enumerate(records, 1)
    ]


def delivery(
    spark: SparkSession, files: Mapping[int, Sequence[str]], feed: Feed = BALANCES
) -> Delivery:
    """Build a delivery from the output of `make_raw_rows`."""
    return Delivery(feed, frame(spark, feed.raw_columns, make_raw_rows(files)), "/in")


def make_balance_record(
    account: object, amount: object, day: str = "09.02.2024"
) -> str:
    """Build a ``;``-delimited balance record."""
    return f"{day};{account};34;{amount}"


def amounts(warehouse: Warehouse) -> list[tuple[int, str | None]]:
    """Return the account and amount of each stored balance, sorted by key."""
    rows = (
        warehouse.read(BALANCES)
        .selectExpr("on_date", "account_rk", "string(balance_out)")
        .collect()
    )
    return [(account, amount) for _, account, amount in sorted(rows)]


def collect_audit_rows(warehouse: Warehouse, *columns: str) -> list[tuple]:
    """Collect the given columns from the audit table, sorted by ID."""
    return [
        tuple(row)[1:]
        for row in sorted(
            warehouse.audit_table().read().select("id", *columns).collect()
        )
    ]


def read_data_files(table: Table) -> dict[Path, bytes]:
    """Return the contents of a table's Parquet files, keyed by path."""
    return {
        path: path.read_bytes()
        for path in Path(urlparse(table.location).path).rglob("*.parquet")
    }
