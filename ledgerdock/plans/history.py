"""Bootstrap a warehouse from the historical data in a folder of input tables."""

from __future__ import annotations

from collections.abc import Sequence

from ledgerdock.feeds import Feed
from ledgerdock.loading.takeover import bootstrap_history
from ledgerdock.session import map_concurrently
from ledgerdock.sources.table_folder import HISTORY_TABLES, TableFolder
from ledgerdock.storage.warehouse import Warehouse


def create_tables_with_history(
    warehouse: Warehouse, inputs: TableFolder, feeds: Sequence[Feed]
) -> Warehouse:
    """Create any missing tables, and seed each feed's new target table with its historical data, if any."""
    warehouse.create(feeds)
    feeds_with_history = [feed for feed in feeds if feed in HISTORY_TABLES]
    map_concurrently(
        inputs.spark,
        lambda feed: bootstrap_history(warehouse, feed, inputs.history(feed)),
        feeds_with_history,
    )
    return warehouse


def create_temp_warehouse(inputs: TableFolder, *feeds: Feed) -> Warehouse:
    """Create a temporary warehouse with the given feeds' target tables seeded from historical data."""
    return create_tables_with_history(Warehouse.temporary(inputs.spark), inputs, feeds)
