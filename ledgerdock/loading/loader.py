"""Feed load pipeline: read, cast, stage, validate each file, upsert, audit.

All files in a delivery are processed as one batch, so the number of Spark jobs does not grow
with the number of files. The result is the same as applying them one by one in arrival order.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame

from ledgerdock.feeds import FEEDS, Feed
from ledgerdock.functions.sql import named_columns, string_literal
from ledgerdock.loading.staging import staged_rows
from ledgerdock.loading.verdicts import Strictness, judge
from ledgerdock.operators.merge import get_merge_rule, union_all
from ledgerdock.session import map_concurrently
from ledgerdock.sources.delivery import Delivery, Source
from ledgerdock.storage import audit
from ledgerdock.storage.audit import (
    Attempt,
    append_audit,
    read_run_audit_rows,
    new_run_id,
)
from ledgerdock.storage.tables import SchemaDriftError
from ledgerdock.storage.warehouse import MixedFileIdsError, Warehouse

logger = logging.getLogger(__name__)

PREVIEW_ROWS = 5


class LoadError(RuntimeError):
    """Some files failed to load. Raised only after the remaining files are loaded and all files are audited."""


@dataclass(frozen=True)
class LoadOptions:
    """Validation and error-handling options for a load.

    Attributes:
        strictness: Which validation errors cause a file to be rejected.
        on_error: Whether rejected or missing files raise `LoadError`, or are only recorded.
        retries: Maximum number of retries after an aborted attempt. Rejected files are not retried.
        retry_delay_seconds: The delay before each retry.
        preview: Whether to log the first rows read.
    """

    strictness: Strictness = Strictness.KEPT_ROWS
    on_error: Literal["raise", "record"] = "raise"
    retries: int = 1
    retry_delay_seconds: float = 5.0
    preview: bool = False


def load_feed(
    warehouse: Warehouse,
    feed: Feed,
    source: Source,
    options: LoadOptions = LoadOptions(),
    run_id: str | None = None,
) -> DataFrame:
    """Load a feed's delivery into its target and return the validation result for each file.

    Loading is idempotent, and concurrent runs may finish in any order.
    """
    file_results = _load_with_retries(
        warehouse, feed, source, options, run_id or new_run_id()
    )
    if options.on_error == "raise":
        failure = (
            file_results.filter(f"status != '{audit.LOADED}'")
            .orderBy("file_id")
            .first()
        )
        if failure:
            raise LoadError(
                f"{feed.name}: {failure.csv_path} is {failure.status}: {failure.reason}"
            )
    return file_results


def load_all(
    warehouse: Warehouse,
    source: Source,
    options: LoadOptions = LoadOptions(),
    feeds: Sequence[Feed] = FEEDS,
    run_id: str | None = None,
) -> DataFrame:
    """Create any missing tables, load all feeds concurrently, and return the result of `summarize_run`.

    A failing feed does not block the others. If every attempt for a feed aborts, `LoadError` is raised at the end
    regardless of ``on_error``, since none of its files has a validation result.
    """
    run_id = run_id or new_run_id()
    warehouse.create(feeds)

    def try_load_feed(feed: Feed) -> str | None:
        try:
            load_feed(warehouse, feed, source, options, run_id)
        except LoadError as error:
            return str(error)
        except Exception as error:
            return f"{feed.name}: {_describe(error)}"
        return None

    failures = [
        failure
        for failure in map_concurrently(warehouse.spark, try_load_feed, feeds)
        if failure
    ]
    if failures:
        raise LoadError("\n".join(failures))
    return summarize_run(warehouse, run_id, feeds)


def summarize_run(
    warehouse: Warehouse, run_id: str, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Summarize a run's audit rows per feed, along with each target's current row count."""
    audit_rows = read_run_audit_rows(warehouse, run_id).select(
        "table_name", "status", "rows_written"
    )
    target_counts = (_count_target_rows(warehouse, feed) for feed in feeds)
    return (
        union_all([audit_rows, *target_counts])
        .groupBy("table_name")
        .agg(
            *named_columns(
                files_loaded=f"count_if(status = '{audit.LOADED}')",
                files_rejected=f"count_if(status IN ('{audit.READ_FAILED}', '{audit.WRITE_FAILED}'))",
                files_missing=f"count_if(status = '{audit.MISSING}')",
                rows_upserted="coalesce(sum(rows_written), 0)",
                target_rows="sum(target_rows)",
            )
        )
    )


def _load_with_retries(
    warehouse: Warehouse, feed: Feed, source: Source, options: LoadOptions, run_id: str
) -> DataFrame:
    attempt = Attempt(run_id)
    while True:
        try:
            return _load_once(warehouse, source(feed), options, attempt)
        except Exception as error:
            logger.exception(
                "attempt %d to load %s broke off", attempt.number, feed.name
            )
            append_audit(
                warehouse, _build_aborted_result(warehouse, feed, error), attempt
            )
            if attempt.number > options.retries or isinstance(
                error, MixedFileIdsError | SchemaDriftError
            ):
                raise
        time.sleep(options.retry_delay_seconds)
        attempt = Attempt(run_id, attempt.number + 1)


def _load_once(
    warehouse: Warehouse, delivery: Delivery, options: LoadOptions, attempt: Attempt
) -> DataFrame:
    feed = delivery.feed
    target = warehouse.target(feed)
    with staged_rows(warehouse, delivery) as staged:
        if options.preview:
            for row in staged.orderBy("file_id", "row_no").take(PREVIEW_ROWS):
                logger.info("%s: %s", feed.name, row)
        validation = judge(delivery, staged, options.strictness)
        if validation.key_count:
            target.merge(
                validation.accepted, get_merge_rule(feed), validation.rows_per_key
            )
    append_audit(warehouse, validation.verdicts, attempt)
    logger.info("%s: upserted %d rows", feed.name, validation.key_count)
    return validation.verdicts


def _build_aborted_result(
    warehouse: Warehouse, feed: Feed, error: Exception
) -> DataFrame:
    return warehouse.spark.range(1).select(
        *named_columns(
            table_name=string_literal(feed.name),
            file_id="bigint(NULL)",
            csv_path="string(NULL)",
            status=string_literal(audit.ABORTED),
            reason=string_literal(_describe(error)),
        )
    )


def _describe(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"


def _count_target_rows(warehouse: Warehouse, feed: Feed) -> DataFrame:
    name = string_literal(feed.name)
    try:
        return warehouse.read(feed).agg(
            *named_columns(table_name=name, target_rows="count(*)")
        )
    except SchemaDriftError:
        return warehouse.spark.range(1).select(
            *named_columns(table_name=name, target_rows="bigint(NULL)")
        )
