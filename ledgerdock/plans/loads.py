"""Jobs that create the warehouse and load files into it."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ledgerdock.feeds import (
    ACCOUNTS,
    BALANCES,
    CURRENCIES,
    EXCHANGE_RATES,
    FEEDS,
    LEDGER_ACCOUNTS,
    POSTINGS,
    Feed,
)
from ledgerdock.functions.sql import string_literal
from ledgerdock.loading.loader import LoadOptions, load_all, load_feed
from ledgerdock.loading.new_files import load_new_files, with_surviving_row_count
from ledgerdock.loading.quarantine import load_with_quarantine
from ledgerdock.loading.resumable import ResumableLoad
from ledgerdock.loading.staging import staged_rows
from ledgerdock.loading.takeover import bootstrap_audit_trail
from ledgerdock.loading.verdicts import Strictness, validate_expected_files
from ledgerdock.operators.merge import union_all
from ledgerdock.operators.ordered import share_number
from ledgerdock.plans.history import create_tables_with_history, create_temp_warehouse
from ledgerdock.scratch import materialize, create_scratch_folder
from ledgerdock.session import run_concurrently, map_concurrently
from ledgerdock.sources.csv_files import CsvArchive, Dialect
from ledgerdock.sources.export import format_csv_lines
from ledgerdock.sources.landing_zone import SENDER_ID, LandingZone
from ledgerdock.sources.table_folder import TableFolder
from ledgerdock.sources.text_files import write_text_files
from ledgerdock.storage.audit import (
    LOADED,
    Attempt,
    append_audit,
    read_run_audit_rows,
    new_run_id,
)
from ledgerdock.storage.warehouse import MAX_ACTIVE_RUNS, Warehouse

_GO_ON = LoadOptions(on_error="record")
_UNQUOTED = Dialect(quoted=False)


def run_daily_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create the warehouse, load and audit every file of all feeds, and summarise the run per feed.

    Rerunning on the same ``warehouse`` appends audit rows but leaves the target tables unchanged.
    """
    inputs = TableFolder(spark, data_dir)
    warehouse = create_tables_with_history(
        warehouse or Warehouse.temporary(spark), inputs, FEEDS
    )
    return load_all(warehouse, inputs.expected_delivery, _GO_ON)


def create_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create all tables, import historical data, rerun table creation as the next run would, and describe the tables.

    Every run starts by creating missing tables, so this must be idempotent and never drop, truncate or alter a table.
    """
    inputs = TableFolder(spark, data_dir)
    warehouse = create_temp_warehouse(inputs, *FEEDS)
    bootstrap_audit_trail(warehouse, inputs.audit_history())
    reopened = Warehouse(spark, warehouse.root, warehouse.prefix)
    reopened.create()
    return reopened.describe()


def load_ft_balance_f(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the balance files and return the balance table.

    Later files overwrite earlier rows with the same key, and a rejected file leaves the table unchanged.
    """
    return _load_and_read_target(TableFolder(spark, data_dir), BALANCES)


def load_ft_posting_f(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the posting files, with the row number as id, and return the posting table.

    The id is part of the key, so a posting resent with a different row number is inserted as a new row.
    """
    return _load_and_read_target(TableFolder(spark, data_dir), POSTINGS)


def load_md_account_d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the account files and return the account table.

    All fields are required. Account numbers and codes remain strings, and validity periods are not closed or repaired.
    """
    return _load_and_read_target(TableFolder(spark, data_dir), ACCOUNTS)


def load_md_currency_d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the currency files and return the currency table.

    Codes keep their leading zeros, and a code containing only spaces is treated as a regular value.
    """
    return _load_and_read_target(TableFolder(spark, data_dir), CURRENCIES)


def load_md_exchange_rate_d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exchange rate files, with the row number as id, and return the rate table."""
    return _load_and_read_target(TableFolder(spark, data_dir), EXCHANGE_RATES)


def load_md_ledger_account_s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the chart of accounts files and return the ledger account table.

    Length limits on the Cyrillic names count characters, not bytes.
    """
    return _load_and_read_target(TableFolder(spark, data_dir), LEDGER_ACCOUNTS)


def upsert_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the balance files without deduplication, rejecting any file that contains a duplicate key.

    Use this for sources where a duplicate key indicates a bad extract.
    """
    options = replace(_GO_ON, strictness=Strictness.UNIQUE_KEYS)
    return _load_and_read_target(TableFolder(spark, data_dir), BALANCES, options)


def load_balance_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the uploaded balance files into a folder, load them from there, and return the balance table.

    Column order and spelling vary by office, so each file is parsed using its own header. Short records are padded
    and long ones are truncated.
    """
    inputs = TableFolder(spark, data_dir)
    warehouse, archive = run_concurrently(
        spark,
        lambda: create_temp_warehouse(inputs, BALANCES),
        lambda: _unpack_uploads(inputs, BALANCES, _UNQUOTED),
    )
    load_feed(warehouse, BALANCES, archive.delivery, _GO_ON)
    return warehouse.read(BALANCES)


def load_posting_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the uploaded posting files into a folder and load them into an empty table, with the first column as id."""
    archive = _unpack_uploads(TableFolder(spark, data_dir), POSTINGS, _UNQUOTED)
    warehouse = Warehouse.temporary(spark)
    load_feed(
        warehouse,
        POSTINGS,
        archive.delivery,
        replace(_GO_ON, strictness=Strictness.ALL_ROWS),
    )
    return warehouse.read(POSTINGS)


def load_chart_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the uploaded chart of accounts files, load their valid records, and return the ledger account table.

    Quoted fields may span lines. Records with malformed quoting, a wrong field count or invalid values are quarantined.
    """
    archive = _unpack_uploads(
        TableFolder(spark, data_dir), LEDGER_ACCOUNTS, Dialect(allow_ragged=False)
    )
    warehouse = Warehouse.temporary(spark)
    load_with_quarantine(warehouse, archive.delivery(LEDGER_ACCOUNTS))
    return warehouse.read(LEDGER_ACCOUNTS)


def load_landing_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all feeds from one landing zone in two incremental runs, and report each file's surviving row count.

    Office uploads arrive before the first run and the bank's files before the second. Each run relies only on state
    persisted in the warehouse and loads only new files. The most recently loaded file wins, regardless of its id.
    """
    inputs = TableFolder(spark, data_dir)
    zone = LandingZone(spark, create_scratch_folder(spark, "landing"))
    warehouse = create_temp_warehouse(inputs, *FEEDS)

    def deliver_and_load(
        run_no: int, get_lines: Callable[[Feed], DataFrame]
    ) -> DataFrame:
        map_concurrently(
            spark,
            lambda feed: write_text_files(
                get_lines(feed), zone.batch_folder(feed, run_no)
            ),
            FEEDS,
        )
        reopened = Warehouse(spark, warehouse.root, warehouse.prefix)
        run_id = new_run_id()
        load_new_files(reopened, zone, _GO_ON, run_id=run_id)
        return read_run_audit_rows(reopened, run_id).selectExpr(
            "*", f"{run_no} AS run_no"
        )

    audit_dfs = [
        deliver_and_load(1, lambda feed: _read_upload_lines(inputs, feed)),
        deliver_and_load(2, lambda feed: format_csv_lines(inputs.raw(feed), feed)),
    ]
    return with_surviving_row_count(warehouse, union_all(audit_dfs)).selectExpr(
        "run_no",
        "table_name",
        f"{SENDER_ID} AS file_id",
        f"if(status = '{LOADED}', status, 'rejected') AS status",
        "rows_written",
        "rows_surviving",
    )


def stage_typed_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the posting staging table with every delivered row, cast to the target types where possible.

    Invalid rows are kept, with nulls in their invalid fields, so that rejected files can be inspected.
    """
    delivery = TableFolder(spark, data_dir).delivery(POSTINGS)
    with staged_rows(Warehouse.temporary(spark), delivery) as staged_df:
        return staged_df.selectExpr(
            "file_id", *POSTINGS.columns, "reasons IS NULL AS is_valid"
        )


def load_postings_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid postings from every file, quarantine the invalid ones, and report the outcome of each row.

    This prevents one bad row from blocking a whole day's postings.
    """
    inputs = TableFolder(spark, data_dir)
    return load_with_quarantine(
        create_temp_warehouse(inputs, POSTINGS), inputs.delivery(POSTINGS)
    )


def append_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one audit row per expected file, using the validation rules of the daily load.

    Missing files also get a row. No target table is written.
    """
    inputs = TableFolder(spark, data_dir)
    attempt = Attempt()
    warehouse = Warehouse.temporary(spark)
    bootstrap_audit_trail(warehouse, inputs.audit_history())
    append_audit(
        warehouse,
        validate_expected_files(inputs.expected_files(), inputs.all_raw()),
        attempt,
    )
    return read_run_audit_rows(warehouse, attempt.run_id).selectExpr(
        "file_id",
        "id AS audit_id",
        "table_name",
        "csv_path",
        "status",
        "rows_read",
        "rows_written",
    )


def resume_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a restart: stop a posting load halfway, with the next file staged, and resume it in a new attempt.

    Returns the persisted progress, which shows that no file was lost, partially applied or audited twice.
    """
    inputs = TableFolder(spark, data_dir)
    run_id = new_run_id()
    warehouse = create_temp_warehouse(inputs, POSTINGS)
    delivery = inputs.delivery(POSTINGS)

    file_ids = materialize(delivery.rows.select("file_id").distinct())
    if (
        middle_file := file_ids.rows.orderBy("file_id")
        .offset(file_ids.row_count // 2)
        .first()
    ):
        interrupted_load = ResumableLoad(warehouse, delivery, run_id)
        interrupted_load.finish(f"file_id < {middle_file.file_id}")
        interrupted_load.stage(f"file_id = {middle_file.file_id}")

    resumed_load = ResumableLoad(
        Warehouse(spark, warehouse.root, warehouse.prefix), delivery, run_id
    )
    resumed_load.finish()
    return resumed_load.progress()


def overlapping_load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the balance files across three concurrent load runs and return the resulting table.

    The result matches a single run regardless of completion order. ``source_file_id`` is the file that last wrote the row.
    """
    inputs = TableFolder(spark, data_dir)
    warehouse = create_temp_warehouse(inputs, BALANCES)
    delivery = inputs.delivery(BALANCES)
    shard_expr = share_number(delivery.rows, "file_id", MAX_ACTIVE_RUNS)

    def load_shard(shard_no: int) -> None:
        load_feed(
            warehouse,
            BALANCES,
            lambda _: delivery.only_files(f"{shard_expr} = {shard_no}"),
            _GO_ON,
        )

    map_concurrently(spark, load_shard, range(MAX_ACTIVE_RUNS))
    return (
        warehouse.target(BALANCES)
        .read()
        .selectExpr(*BALANCES.columns, "file_id AS source_file_id")
    )


def _load_and_read_target(
    inputs: TableFolder, feed: Feed, options: LoadOptions = _GO_ON
) -> DataFrame:
    warehouse = create_temp_warehouse(inputs, feed)
    load_feed(warehouse, feed, inputs.delivery, options)
    return warehouse.read(feed)


def _unpack_uploads(inputs: TableFolder, feed: Feed, dialect: Dialect) -> CsvArchive:
    archive = CsvArchive(
        inputs.spark, create_scratch_folder(inputs.spark, "uploads"), dialect
    )
    write_text_files(_read_upload_lines(inputs, feed), archive.folder(feed))
    return archive


def _read_upload_lines(inputs: TableFolder, feed: Feed) -> DataFrame:
    return (
        inputs.uploads()
        .filter(f"table_name = {string_literal(feed.name)}")
        .withColumnRenamed("upload_id", "file_id")
    )
