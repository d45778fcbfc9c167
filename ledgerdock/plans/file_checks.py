"""Jobs that validate and profile source files before loading, and export data to files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerdock.feeds import BALANCES, LEDGER_ACCOUNTS, POSTINGS
from ledgerdock.quality import csv_checks, feed_checks, profiles
from ledgerdock.scratch import create_scratch_folder
from ledgerdock.sources.csv_files import Dialect
from ledgerdock.sources.export import export_csv_files, read_exported_lines
from ledgerdock.sources.table_folder import TableFolder


def scan_quoted_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the uploaded charts of accounts, whose quoted fields contain delimiters, quotes and line breaks."""
    uploads = TableFolder(spark, data_dir).uploads()
    return csv_checks.parse_quoted_fields(
        uploads, LEDGER_ACCOUNTS, ["ledger_account", "ledger_account_name"]
    )


def check_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each upload's header with its feed's declared schema.

    This detects renamed or dropped columns before a load rejects the file.
    """
    return csv_checks.detect_header_drift(TableFolder(spark, data_dir).uploads())


def find_ragged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records of balance and posting uploads that have too few or too many fields.

    A load would silently pad or truncate them.
    """
    return csv_checks.find_field_count_mismatches(
        TableFolder(spark, data_dir).uploads(), [BALANCES, POSTINGS]
    )


def preflight_balance_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each office's balance upload would pass a load that rejects ragged records, and if not, why."""
    strict_dialect = Dialect(quoted=False, allow_ragged=False)
    return csv_checks.validate_uploads(
        TableFolder(spark, data_dir).uploads(), BALANCES, strict_dialect
    )


def infer_staging_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the column types that schema inference would assign to each file, and any loss of leading zeros.

    This shows what to expect from tools that infer types, and why the feeds declare explicit schemas.
    """
    return profiles.infer_column_types(TableFolder(spark, data_dir).all_raw())


def preview_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of every source file."""
    return profiles.get_first_rows(TableFolder(spark, data_dir).all_raw())


def profile_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field of every feed: missing values, blanks, distinct values and lengths.

    This shows whether the declared types and limits still fit the incoming data.
    """
    return profiles.profile_columns(TableFolder(spark, data_dir).all_raw())


def profile_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's date formats, and how many dates a month-first parser would misread."""
    return profiles.detect_date_formats(TableFolder(spark, data_dir).all_raw())


def validate_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all key, required-field, date, number and length violations, by file and column.

    A load reports only the first error in a file; this dry run lets the sender fix them all at once.
    """
    return feed_checks.summarize_rule_violations(TableFolder(spark, data_dir).all_raw())


def report_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the primary keys that occur more than once within a file, for all feeds.

    A load keeps the first row per key and silently drops the rest.
    """
    return feed_checks.find_duplicate_keys(TableFolder(spark, data_dir).all_raw())


def dedupe_balance_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each balance file by key, reporting the number of dropped rows and whether their values conflict."""
    return feed_checks.kept_rows(TableFolder(spark, data_dir).raw(BALANCES), BALANCES)


def reconcile_feed_with_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare incoming and stored balances per date, by key and by control totals.

    This previews how much a load would change without loading any data.
    """
    inputs = TableFolder(spark, data_dir)
    return feed_checks.compare_with_target(
        inputs.current(BALANCES), inputs.history(BALANCES), BALANCES, "balance_out"
    )


def export_balances_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored balances as one feed file per date, and return the lines read back."""
    export_dir = f"{create_scratch_folder(spark, 'export')}/{BALANCES.name}"
    export_csv_files(
        TableFolder(spark, data_dir).history(BALANCES), BALANCES, export_dir
    )
    return read_exported_lines(spark, BALANCES, export_dir)
