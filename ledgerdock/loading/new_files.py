"""Incremental loading of files that have arrived in a landing zone since the last run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerdock.feeds import FEEDS, Feed
from ledgerdock.functions.sql import named_columns, string_literal
from ledgerdock.loading.loader import LoadOptions, load_all
from ledgerdock.operators.merge import union_all
from ledgerdock.scratch import materialize
from ledgerdock.sources.landing_zone import LandingZone
from ledgerdock.storage.audit import get_processed_paths
from ledgerdock.storage.warehouse import Warehouse


def load_new_files(
    warehouse: Warehouse,
    zone: LandingZone,
    options: LoadOptions = LoadOptions(),
    feeds: Sequence[Feed] = FEEDS,
    run_id: str | None = None,
) -> DataFrame:
    """Run `load_all` on files not yet audited. They take precedence over all earlier loads, regardless of their ids.

    Load numbers continue from the last audit id, which has increased by at least one for every earlier file. An
    aborted run leaves its files unaudited, and the next run reprocesses them with equal or higher numbers. A lock
    serializes runs so that no two assign the same numbers.
    """
    with warehouse.locked("landing_zone"):
        processed_paths = materialize(get_processed_paths(warehouse)).rows
        audit_table = warehouse.audit_table()
        with audit_table.locked():
            last_id = audit_table.last_id()
        return load_all(
            warehouse,
            lambda feed: zone.new_files(feed, processed_paths, last_id),
            options,
            feeds,
            run_id,
        )


def with_surviving_row_count(
    warehouse: Warehouse, audit_rows: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Add ``rows_surviving`` to audit rows: the number of each file's target rows not overwritten by a later file."""

    def count_rows_by_file(feed: Feed) -> DataFrame:
        aggregates = named_columns(
            table_name=string_literal(feed.name), rows_surviving="count(*)"
        )
        return warehouse.target(feed).read().groupBy("file_id").agg(*aggregates)

    row_counts = union_all(count_rows_by_file(feed) for feed in feeds)
    return audit_rows.join(row_counts, ["table_name", "file_id"], "left").fillna(
        0, ["rows_surviving"]
    )
