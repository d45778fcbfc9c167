"""The first step of every load: cast a delivery's rows and write them to a staging table."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from ledgerdock.operators.conform import cast_and_validate
from ledgerdock.sources.delivery import Delivery
from ledgerdock.storage.warehouse import STAGING, Warehouse


@contextmanager
def staged_rows(warehouse: Warehouse, delivery: Delivery) -> Iterator[DataFrame]:
    """Overwrite a staging table with the delivery's typed rows, and lock it until the context exits.

    The raw text is parsed only once. The table is retained afterwards for debugging failed loads.
    """
    if delivery.id_kind:
        warehouse.claim_id_kind(delivery.feed, delivery.id_kind)
    with warehouse.staging_slot(delivery.feed) as staging_table:
        yield warehouse.replace(
            STAGING, staging_table, cast_and_validate(delivery.rows, delivery.feed)
        )
