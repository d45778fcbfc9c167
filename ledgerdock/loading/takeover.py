"""Bootstrap a warehouse from the tables of the legacy warehouse it replaces."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerdock.feeds import Feed
from ledgerdock.storage.tables import Table
from ledgerdock.storage.warehouse import AUDIT_TABLE, Warehouse


def bootstrap_history(warehouse: Warehouse, feed: Feed, history: DataFrame) -> bool:
    """Seed a feed's target with typed, unvalidated rows unless it was already written. Return whether it was seeded."""
    with warehouse.locked(feed.name):
        return _bootstrap_table(warehouse.target(feed), history)


def bootstrap_audit_trail(warehouse: Warehouse, history: DataFrame) -> bool:
    """Like `bootstrap_history`, but for the audit table. New ids continue from the imported ones."""
    with warehouse.locked(AUDIT_TABLE):
        return _bootstrap_table(warehouse.audit_table(), history)


def _bootstrap_table(table: Table, rows: DataFrame) -> bool:
    if table.has_files():
        return False
    table.append(rows)
    return True
