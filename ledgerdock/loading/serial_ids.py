"""Batch assignment of sequential ids, in place of a database sequence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerdock.feeds import Feed
from ledgerdock.operators.by_date import materialize_with_date_predicate
from ledgerdock.operators.merge import filter_new_keys
from ledgerdock.operators.ordered import with_global_row_numbers


def assign_serial_ids(
    existing: DataFrame, incoming: DataFrame, feed: Feed, order_by: Sequence[str]
) -> DataFrame:
    """Return the new incoming keys, each with a ``serial_id`` continuing from the maximum existing ``id``."""
    incoming_keys, date_predicate = materialize_with_date_predicate(
        incoming.select(*feed.key).distinct(), feed.key_date
    )
    new_keys = filter_new_keys(
        existing.filter(date_predicate), incoming_keys.rows, feed.key
    )
    max_id = existing.agg({"id": "max"}).first()[0] or 0
    return with_global_row_numbers(new_keys, order_by, "serial_id", first=max_id + 1)
